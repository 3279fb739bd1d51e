"""Hand-written cases for the shop's rules, on small tables built here.

All ids, names, e-mails and request bodies below are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bazaar.functions.ranking import prefix_sums
from bazaar.operators import  merges, reports
from bazaar.sources.requests import parse_requests
from bazaar.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 6, 1, 12, 0, 0)


def table(spark, name, rows):
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


def product(pid, **kw):
    base = dict(id=pid, name=f"Item {pid}", slug=f"item-{pid}", description="plain goods",
                category_id="c1", price=Decimal("100.00"), sale_price=None, sku=None, stock=5,
                keywords=[], is_bestseller=False, is_visible=True, stock_status="upcoming",
                created_at=T0, updated_at=T0)
    base.update(kw)
    return base


def log(spark, *reqs):
    """Request rows: (method, path, user_id, body dict or None, query)."""
    rows = []
    for i, (method, path, user, body, *query) in enumerate(reqs, start=1):
        rows.append(dict(seq=i * 10, request_ts=T0 + dt.timedelta(minutes=i), method=method,
                         path=path, query=query[0] if query else None, user_id=user,
                         body=None if body is None else json.dumps(body)))
    return parse_requests(table(spark, "request_log", rows))


def cats(spark):
    return table(spark, "categories", [dict(id="c1", name="Goods", slug="goods", created_at=T0)])


def users(spark):
    return table(spark, "shop_users", [dict(id="u1", full_name="Test User", email="u1@example.test",
                                            password_hash="x", role="user", created_at=T0)])


def addresses(spark):
    return table(spark, "shop_addresses", [dict(
        id="a1", user_id="u1", name="Home", phone="1", address_line1="1 Road", city="Town",
        state="State", country="India", pincode="700001", is_default=True, created_at=T0)])


def checkout(items):
    return ("POST", "/store/orders", "u1", {"address_id": "a1", "items": items})


def test_cart_adds_accumulate(spark):
    prods = table(spark, "products", [product("p1")])
    parsed = log(spark, ("POST", "/store/cart", "u1", {"product_id": "p1", "quantity": 4}),
                 ("POST", "/store/cart", "u1", {"product_id": "p1", "quantity": 4}),
                 ("POST", "/store/cart", "u1", {"product_id": "p1", "quantity": 6}))
    cart, outcomes = merges.merge_carts(parsed, prods)
    assert [(r.quantity) for r in cart.collect()] == [8]
    assert {r.seq: r.outcome for r in outcomes.collect()}[30] == "INSUFFICIENT_STOCK"


def test_cart_set_and_remove(spark):
    prods = table(spark, "products", [product("p1")])
    parsed = log(spark, ("PUT", "/store/cart/p1", "u1", {"quantity": 2}),
                 ("POST", "/store/cart", "u1", {"product_id": "p1"}),
                 ("PUT", "/store/cart/p1", "u1", {"quantity": 7}),
                 ("POST", "/store/cart", "u1", {"product_id": "p1", "quantity": 2}),
                 ("DELETE", "/store/cart/p1", "u1", None),
                 ("DELETE", "/store/cart/p1", "u1", None),
                 ("POST", "/store/cart", "u1", {"product_id": "p1", "quantity": 3}))
    cart, outcomes = merges.merge_carts(parsed, prods)
    got = {r.seq: r.outcome for r in outcomes.collect()}
    assert [got[s] for s in (10, 20, 30, 40, 50, 60, 70)] == [
        "NOT_IN_CART", "ADDED", "SET", "ADDED", "REMOVED", "NOT_IN_CART", "ADDED"]
    assert [(r.quantity, r.created_at) for r in cart.collect()] == [(3, T0 + dt.timedelta(minutes=7))]


def test_default_address_cleared_and_not_promoted(spark):
    parsed = log(spark, ("POST", "/profile/addresses", "u1",
                         {"name": "B", "phone": "2", "address": "2 Road", "city": "T", "state": "S",
                          "pincode": "7", "is_default": True}))
    after, _ = merges.merge_addresses(parsed, addresses(spark), table(spark, "shop_orders", []))
    new_id = [r.id for r in after.collect() if r.id != "a1"][0]
    parsed = log(spark, ("POST", "/profile/addresses", "u1",
                         {"name": "B", "phone": "2", "address": "2 Road", "city": "T", "state": "S",
                          "pincode": "7", "is_default": True}),
                 ("DELETE", f"/profile/addresses/{new_id}", "u1", None))
    after, _ = merges.merge_addresses(parsed, addresses(spark), table(spark, "shop_orders", []))
    assert [(r.id, r.is_default) for r in after.collect()] == [("a1", False)]


@pytest.fixture
def catalog_tables(spark):
    prods = table(spark, "products", [
        product("p1", name="Brass Lamp", keywords=["tag7"], is_bestseller=True, sale_price=Decimal("50")),
        product("p2", name="50% Cotton_Saree", description="soft"),
        product("p3", name="Hidden Lamp", is_visible=False)])
    return prods, cats(spark), table(spark, "product_images", [])


def test_dashboard_of_empty_tables(spark):
    row = reports.dashboard(table(spark, "shop_orders", []), table(spark, "products", []),
                            dt.date(2025, 5, 31)).collect()[0]
    assert all(v == 0 for v in row.asDict().values())


def test_cancelled_paid_order_counts_as_revenue(spark):
    o = table(spark, "shop_orders", [dict(id="o1", user_id="u1", status="cancelled",
                                          total_amount=Decimal("50.00"), payment_status="paid",
                                          payment_method="cod", address_id="a1", created_at=T0)])
    row = reports.dashboard(o, table(spark, "products", []), dt.date(2025, 6, 1)).collect()[0]
    assert (row.total_revenue, row.orders_today, row.revenue_this_month) == (
        Decimal("50.00"), 1, Decimal("50.00"))


def test_route_matching_prefers_literal_segments(spark):
    parsed = log(spark, ("POST", "/store/admin/orders/manual", None, {}),
                 ("PUT", "/store/admin/orders/o1", None, {}),
                 ("GET", "/store/cart/", None, None),
                 ("POST", "/products/images/p1/i1", None, "{not json"))
    got = {r.seq: (r.route, r.param_a, r.param_b, r.body_status) for r in parsed.collect()}
    assert got[10] == ("/store/admin/orders/manual", None, None, "OK")
    assert got[20] == ("/store/admin/orders/:a", "o1", None, "OK")
    assert got[30][0] == "UNKNOWN"
    assert got[40] == ("/products/images/:a/:b", "p1", "i1", "MALFORMED")


def test_cart_quantities_beyond_the_column_are_refused_one_by_one(spark):
    prods = table(spark, "products", [product("p1", stock=2**31 - 1)])
    parsed = log(spark, ("POST", "/store/cart", "u1", {"product_id": "p1"}),
                 ("PUT", "/store/cart/p1", "u1", {"quantity": 2**31 - 3}),
                 ("POST", "/store/cart", "u1", {"product_id": "p1", "quantity": 5}),
                 ("POST", "/store/cart", "u1", {"product_id": "p1", "quantity": 2}))
    cart, outcomes = merges.merge_carts(parsed, prods)
    assert [r.quantity for r in cart.collect()] == [2**31 - 1]
    assert {r.seq: r.outcome for r in outcomes.collect()} == {10: "ADDED", 20: "SET", 30: "QUANTITY_TOO_LARGE", 40: "ADDED"}


def test_addresses_stay_as_they_are_without_a_caller(spark):
    parsed = log(spark, ("PUT", "/profile/addresses/a1", None, {"name": "Other"}), ("DELETE", "/profile/addresses/a1", None, None))
    after, outcomes = merges.merge_addresses(parsed, addresses(spark), table(spark, "shop_orders", []))
    assert [r.name for r in after.collect()] == ["Home"]
    assert {r.outcome for r in outcomes.collect()} == {"NOT_FOUND"}


def test_prefix_sums_with_an_outlier(spark):
    rows = [("a", i, 1) for i in range(500)] + [("a", 10**15, 1), ("b", 3, 1)]
    found = prefix_sums(spark.createDataFrame(rows, "k string, at long, n long").withColumn("n", F.col("n")), ["k"], "at", {"before": F.col("n")})
    assert {(r.k, r["at"]): r.before for r in found.collect()} == {("a", i): i for i in range(500)} | {("a", 10**15): 500, ("b", 3): 0}
