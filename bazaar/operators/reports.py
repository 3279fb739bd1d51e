"""Order reporting: the admin dashboard, ledger, order detail views, order
histories and per-customer and per-month summaries.

Order lines are aggregated per order before they meet the orders table, so
a join never multiplies orders by lines, and every summary aggregates with
map-side partial combine (a heavy buyer is summed locally first).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.ranking import scalable_position, sorted_structs, with_global_position

ADDRESS_FIELDS = ["name", "phone", "address_line1", "address_line2", "city", "state",
                  "country", "pincode"]


def _day_bounds(as_of: dt.date) -> tuple[Column, Column, Column, Column]:
    day = F.lit(as_of).cast("timestamp")
    next_day = F.lit(as_of + dt.timedelta(days=1)).cast("timestamp")
    month_start = F.lit(as_of.replace(day=1)).cast("timestamp")
    next_month = F.add_months(F.lit(as_of.replace(day=1)), 1).cast("timestamp")
    return day, next_day, month_start, next_month


def dashboard(orders: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """The ten dashboard figures for the day ``as_of`` (UTC), in one row.

    Orders and products are scanned once each and folded into a single
    aggregation of conditional counts and sums; empty tables give zeros.
    """
    day, next_day, month_start, next_month = _day_bounds(as_of)
    ts = F.col("created_at")
    o = orders.select(
        F.lit(1).alias("is_order"), ts, "status", "payment_status", "total_amount",
        F.lit(None).cast("int").alias("stock"))
    p = products.select(
        F.lit(0).alias("is_order"), F.lit(None).cast("timestamp").alias("created_at"),
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("payment_status"),
        F.lit(None).cast("decimal(10,2)").alias("total_amount"), "stock")
    both = o.unionByName(p)
    is_order = F.col("is_order") == 1
    in_day = (ts >= day) & (ts < next_day)
    in_month = (ts >= month_start) & (ts < next_month)
    paid = F.col("payment_status") == "paid"

    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    def money(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("total_amount"))),
                          F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)")

    return both.agg(
        count_if(is_order).alias("total_orders"),
        count_if(is_order & in_day).alias("orders_today"),
        count_if(is_order & in_month).alias("orders_this_month"),
        count_if(is_order & (F.col("status") == "delivered")).alias("fulfilled_orders"),
        count_if(is_order & (F.col("status") == "pending")).alias("pending_orders"),
        count_if(is_order & (F.col("status") == "out_for_delivery")).alias("in_delivery"),
        money(is_order & paid).alias("total_revenue"),
        money(is_order & paid & in_month).alias("revenue_this_month"),
        count_if(~is_order).alias("total_products"),
        count_if(~is_order & (F.col("stock") == 0)).alias("out_of_stock"))


def order_ledger(orders: DataFrame, users: DataFrame, per_page: int = 20) -> DataFrame:
    """All orders of known users newest first, with order number, customer
    name, position and page."""
    named = orders.join(users.select(F.col("id").alias("user_id"),
                                     F.col("full_name").alias("customer_name")), "user_id")
    ranked = with_global_position(
        named.select(F.col("id").alias("order_id"), "status", "total_amount", "created_at",
                     "customer_name"),
        [F.col("created_at").desc(), F.col("order_id").asc()])
    return ranked.select(
        "order_id", "position", F.ceil(F.col("position") / per_page).cast("long").alias("page"),
        F.concat(F.lit("ORD-"), F.col("order_id")).alias("order_number"),
        "status", "total_amount", "created_at", "customer_name")


def _line_lists(items: DataFrame, fields: dict[str, Column], slugs: DataFrame | None = None) -> DataFrame:
    """order_id -> array of line structs ordered by item id."""
    lines = items.dropDuplicates(["id"])
    if slugs is not None:
        lines = lines.join(slugs, "product_id", "left")
    payload = [c.alias(n) for n, c in fields.items()]
    return (lines.groupBy("order_id")
            .agg(sorted_structs(F.collect_list(F.struct(F.col("id").alias("_id"), *payload)),
                                *fields.keys()).alias("items")))


def _empty_if_null(col: str, element: str) -> Column:
    return F.coalesce(F.col(col), F.array().cast(f"array<{element}>"))


def order_details_admin(orders: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Every order of a known user with customer name and email and its
    frozen line items {name, quantity, price} ordered by item id."""
    lists = _line_lists(items, {"name": F.col("product_name_snapshot"),
                                "quantity": F.col("quantity"),
                                "price": F.col("price_snapshot")})
    cust = users.select(F.col("id").alias("user_id"), F.col("full_name").alias("customer_name"),
                        "email")
    return (orders.join(cust, "user_id")
            .join(lists.withColumnRenamed("order_id", "id"), "id", "left")
            .select(F.col("id").alias("order_id"), "user_id", "status", "total_amount",
                    "payment_status", "payment_method", "address_id", "created_at",
                    "customer_name", "email",
                    _empty_if_null("items", "struct<name:string,quantity:int,price:decimal(10,2)>")
                    .alias("items")))


def _address_structs(addresses: DataFrame) -> DataFrame:
    return addresses.select(F.col("id").alias("address_id"),
                            F.struct(*ADDRESS_FIELDS).alias("address"))


def _slugs(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), F.col("slug").alias("product_slug"))


def order_history(orders: DataFrame, addresses: DataFrame, items: DataFrame,
                  products: DataFrame) -> DataFrame:
    """Every customer's orders newest first with the current delivery address
    and frozen lines carrying the products' current slugs."""
    lists = _line_lists(items, {"quantity": F.col("quantity"), "price": F.col("price_snapshot"),
                                "name": F.col("product_name_snapshot"),
                                "product_slug": F.col("product_slug")}, _slugs(products))
    joined = (orders.withColumnRenamed("id", "order_id")
              .join(_address_structs(addresses), "address_id")
              .join(lists, "order_id", "left")
              .withColumn("_newest_first", F.lit(0) - F.unix_micros("created_at")))
    # One buyer places a large share of all orders: number each customer's
    # orders in slices of time rather than in one task per customer.
    numbered = scalable_position(joined, ["user_id"], "_newest_first",
                                 [F.col("_newest_first").asc(), F.col("order_id").asc()])
    return (numbered
            .select("user_id", "position", "order_id",
                    F.concat(F.lit("ORD-"), F.col("order_id")).alias("order_number"),
                    "status", "total_amount", "payment_status", "payment_method", "address",
                    _empty_if_null("items", "struct<quantity:int,price:decimal(10,2),"
                                   "name:string,product_slug:string>").alias("items")))


def order_details_customer(orders: DataFrame, addresses: DataFrame, items: DataFrame,
                           products: DataFrame, lookups: DataFrame) -> DataFrame:
    """Orders for (order_id, user_id) lookups, only where that user owns the order."""
    keys = lookups.select("order_id", "user_id").filter(
        F.col("order_id").isNotNull() & F.col("user_id").isNotNull()).distinct()
    owned = orders.withColumnRenamed("id", "order_id").join(keys, ["order_id", "user_id"],
                                                            "left_semi")
    lists = _line_lists(items.join(owned.select("order_id"), "order_id", "left_semi"),
                        {"quantity": F.col("quantity"), "price_snapshot": F.col("price_snapshot"),
                         "product_name_snapshot": F.col("product_name_snapshot"),
                         "product_slug": F.col("product_slug")}, _slugs(products))
    return (owned.join(_address_structs(addresses), "address_id")
            .join(lists, "order_id", "left")
            .select("order_id", "user_id", "status", "total_amount", "payment_status",
                    "payment_method", "created_at", "address",
                    _empty_if_null("items", "struct<quantity:int,price_snapshot:decimal(10,2),"
                                   "product_name_snapshot:string,product_slug:string>")
                    .alias("items")))


def customer_order_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer: orders, paid orders and total, first/last order, lines, units."""
    per_order = (items.dropDuplicates(["id"]).groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("_lines"),
                      F.sum(F.col("quantity").cast("long")).alias("_units")))
    paid = F.col("payment_status") == "paid"
    return (orders.join(per_order.withColumnRenamed("order_id", "id"), "id", "left")
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(paid, 1)).alias("paid_orders"),
                 F.coalesce(F.sum(F.when(paid, F.col("total_amount"))),
                            F.lit(0)).cast("decimal(20,2)").alias("paid_total"),
                 F.min("created_at").alias("first_order_at"),
                 F.max("created_at").alias("last_order_at"),
                 F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
                 F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("units")))


def month_of(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(F.to_date(ts), "month")


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Orders, paid orders, paid revenue and refunded amount per month."""
    paid = F.col("payment_status") == "paid"
    refunded = F.col("payment_status") == "refunded"
    return (orders.groupBy(month_of(F.col("created_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(paid, 1)).alias("paid_orders"),
                 F.coalesce(F.sum(F.when(paid, F.col("total_amount"))), F.lit(0))
                 .cast("decimal(20,2)").alias("paid_revenue"),
                 F.coalesce(F.sum(F.when(refunded, F.col("total_amount"))), F.lit(0))
                 .cast("decimal(20,2)").alias("refunded_amount")))


def approx_order_total_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 order totals per month (rank error
    at most n/accuracy), with the exact order count."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy(month_of(F.col("created_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("month", "orders",
                    F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
                    F.col("_q")[2].cast("decimal(10,2)").alias("p99")))
