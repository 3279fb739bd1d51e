"""Order jobs over one snapshot folder: the order requests of the log judged
against the exported tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import orders as O
from bazaar.operators.catalog import search_term_report
from bazaar.operators.changes import replace_products
from bazaar.operators.customers import abandoned_carts
from bazaar.operators.demand import forecast_product_demand
from bazaar.operators.merges import merge_carts
from bazaar.session import work_dir
from bazaar.sources.requests import form_param
from bazaar.sources.snapshot import publish, published_tables
from bazaar.sources.tables import Shop


def _orders(spark: SparkSession, root: str) -> tuple[Shop, DataFrame, DataFrame]:
    shop = Shop(spark, root)
    requests = O.order_requests(shop.requests()).checkpoint()
    return shop, requests, O.order_request_lines(requests).checkpoint()


def order_request_lines_job(spark: SparkSession, root: str) -> DataFrame:
    _, _, lines = _orders(spark, root)
    return lines


def price_order_requests_job(spark: SparkSession, root: str) -> DataFrame:
    shop, _, lines = _orders(spark, root)
    return O.price_lines(lines, shop.products)


def allocate_stock_job(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of the stock-checked requests; the stock left per product
    after the last request is written alongside."""
    shop, requests, lines = _orders(spark, root)
    outcomes, stock_left, _ = O.allocate_stock(requests, lines, shop.products)
    outcomes = outcomes.checkpoint()
    publish({"allocation_outcomes": outcomes, "stock_left": stock_left},
            work_dir(spark, "allocate-stock"), "v1")
    return outcomes


def decrement_stock_job(spark: SparkSession, root: str) -> DataFrame:
    """New stock per product after the accepted requests, written as the
    products table of the next snapshot."""
    shop, requests, lines = _orders(spark, root)
    _, _, accepted = O.allocate_stock(requests, lines, shop.products)
    stock = O.stock_after(accepted.select("seq", "product_id", "quantity"), shop.products,
                          requests.select("seq", "request_ts")).checkpoint()
    products = (shop.products.drop("stock", "updated_at")
                .join(stock.withColumnRenamed("product_id", "id").drop("touched"), "id"))
    publish({"products": products}, work_dir(spark, "decrement-stock"), "v1")
    return stock


def _channel_job(spark: SparkSession, root: str, channels: list[str], job: str,
                 snapshots: str | None = None) -> DataFrame:
    """Judge the requests of ``channels`` and publish the changed tables
    (orders, lines, stock; users and addresses for guest orders) together with
    the outcomes as one snapshot version.

    ``snapshots`` is the folder that keeps these tables from run to run: a
    later run starts from them and judges only requests without an outcome, so
    no order is added and no stock taken twice.  Without it the run stands alone.
    """
    shop, requests, lines = _orders(spark, root)
    target = snapshots or work_dir(spark, job)
    before = published_tables(spark, target, "orders")
    products, users, addresses = (before.get(n, shop.table(n)) for n in ("products", "shop_users", "shop_addresses"))
    chosen = requests.filter(F.col("channel").isin(channels))
    if before:
        chosen = chosen.join(before["order_outcomes"].select("seq"), "seq", "left_anti").checkpoint()
    outcomes, accepted_lines = O.process_orders(
        chosen, lines.join(chosen.select("seq"), "seq", "left_semi"), products, users, addresses)
    outcomes = outcomes.checkpoint()
    accepted_lines = accepted_lines.checkpoint()
    resolved = None
    tables = dict(before)
    if "guest" in channels:
        resolved = O.resolve_customers(chosen, users,
                                       outcomes.filter(F.col("outcome") == "ACCEPTED").select("seq"))
        resolved = resolved.checkpoint()
        new_users, new_addresses = O.guest_rows(outcomes, resolved)
        tables["shop_users"] = users.unionByName(new_users)
        tables["shop_addresses"] = addresses.unionByName(new_addresses)
    new_orders, new_items = O.new_order_rows(outcomes, accepted_lines, resolved)
    tables["shop_orders"] = before.get("shop_orders", shop.shop_orders).unionByName(new_orders)
    tables["order_items"] = before.get("order_items", shop.once("order_items")).unionByName(new_items)
    stocked = accepted_lines.join(outcomes.filter(F.col("channel") != "manual").select("seq"),
                                  "seq", "left_semi")
    if stocked.take(1):
        stock = O.stock_after(stocked.select("seq", "product_id", "quantity"), products,
                              requests.select("seq", "request_ts"))
        tables["products"] = (products.drop("stock", "updated_at")
                              .join(stock.withColumnRenamed("product_id", "id").drop("touched"), "id"))
    if resolved is None:
        judged = outcomes.withColumn("created", F.lit(None).cast("boolean"))
    else:
        judged = outcomes.join(resolved.select("seq", "created"), "seq", "left")
    tables["order_outcomes"] = before["order_outcomes"].unionByName(judged) if before else judged
    folder = publish(tables, target, "orders")
    return spark.read.schema(judged.schema).parquet(f"{folder}/order_outcomes").filter(F.col("channel").isin(channels))


def checkout_orders_job(spark: SparkSession, root: str) -> DataFrame:
    out = _channel_job(spark, root, ["checkout"], "checkout-orders")
    return out.select("seq", "outcome", "total_amount", "payment_method")


def record_manual_orders_job(spark: SparkSession, root: str) -> DataFrame:
    out = _channel_job(spark, root, ["manual"], "manual-orders")
    shop, requests, lines = _orders(spark, root)
    counts = (lines.filter(F.col("line_no").isNotNull()).groupBy("seq")
              .agg(F.count(F.lit(1)).cast("int").alias("_n")))
    return (out.join(counts, "seq", "left")
            .select("seq", "outcome", "total_amount",
                    F.when(F.col("outcome") == "ACCEPTED", F.coalesce("_n", F.lit(0)))
                    .cast("int").alias("lines")))


def resolve_guests_job(spark: SparkSession, root: str) -> DataFrame:
    shop, requests, _ = _orders(spark, root)
    return O.resolve_customers(requests, shop.shop_users).drop("email")


def guest_orders_job(spark: SparkSession, root: str) -> DataFrame:
    out = _channel_job(spark, root, ["guest"], "guest-orders")
    return out.select("seq", "outcome", "total_amount",
                      ((F.col("outcome") == "ACCEPTED") & F.coalesce("created", F.lit(False)))
                      .alias("new_user"))


def process_order_requests_job(spark: SparkSession, root: str, snapshots: str | None = None) -> DataFrame:
    """Outcomes of all channels' requests; ``snapshots`` keeps orders and stock from run to run."""
    out = _channel_job(spark, root, ["checkout", "manual", "guest"], "order-run", snapshots)
    return out.select("seq", "channel", "outcome", "total_amount")


def order_outcome_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Requests, lines and money of the order run per channel and outcome."""
    shop, requests, lines = _orders(spark, root)
    outcomes, _ = O.process_orders(requests, lines, shop.products, shop.shop_users, shop.shop_addresses)
    return O.outcome_summary(outcomes, lines, O.price_lines(lines, shop.products))


def stock_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    """Stock of every product before and after each accepted order and replacement."""
    shop, requests, lines = _orders(spark, root)
    _, _, changes = replace_products(shop.requests(), shop.products, shop.categories)
    resets = changes.select("seq", "product_id", F.col("new_stock").alias("stock")).checkpoint()
    outcomes, accepted = O.process_orders(requests, lines, shop.products, shop.shop_users, shop.shop_addresses, resets)
    return O.stock_timeline(outcomes, accepted, shop.products, resets)


def _purchases(spark: SparkSession, root: str) -> tuple[Shop, DataFrame]:
    shop, requests, lines = _orders(spark, root)
    return shop, O.checkout_purchases(requests, lines, shop.products, shop.shop_users, shop.shop_addresses).checkpoint()


def abandoned_carts_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers who left products in their cart without ordering them."""
    shop, purchases = _purchases(spark, root)
    cart, _ = merge_carts(shop.requests(), shop.products, created_seq=True)
    return abandoned_carts(cart, purchases, shop.products, shop.shop_users)


def search_term_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Searches, searchers, matching products and later buyers of every search term."""
    shop, purchases = _purchases(spark, root)
    searches = (shop.requests_to("GET", "/products/search")
                .select("seq", "user_id", form_param("query", "query").alias("term")))
    return search_term_report(searches, purchases, shop.products, shop.categories)


def forecast_product_demand_job(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 5, 1)) -> DataFrame:
    """Expected units of every product in the month from ``as_of``; the error beside
    that of a simple average is written alongside."""
    shop = Shop(spark, root)
    forecast, errors = forecast_product_demand(shop.products, shop.once("order_items"), shop.once("shop_orders"), as_of)
    publish({"forecast": forecast, "errors": errors}, work_dir(spark, "demand-forecast"), as_of.isoformat())
    return forecast
