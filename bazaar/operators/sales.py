"""Sales analytics from frozen order-line prices.

Every figure is computed in two aggregation steps: first per (group, order),
which collapses repeated products within an order, then per group.  Both steps
combine map-side, so the busiest products are summed locally before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.reports import month_of

GROSS = "decimal(38,2)"


def order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct order lines whose order exists, with the order's created_at."""
    return (items.dropDuplicates(["id"])
            .join(orders.select(F.col("id").alias("order_id"), "created_at"), "order_id"))


def _line_amount() -> F.Column:
    return (F.col("quantity").cast("decimal(10,0)") * F.col("price_snapshot"))


def product_sales_summary(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, units and exact gross amount per product."""
    per_order = (order_lines(items, orders)
                 .groupBy("product_id", "order_id")
                 .agg(F.sum(F.col("quantity").cast("long")).alias("_units"),
                      F.sum(_line_amount()).alias("_gross")))
    return (per_order.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("_units").cast("long").alias("units"),
                 F.sum("_gross").cast(GROSS).alias("gross")))


def category_sales_monthly(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and gross per (current) category and order month."""
    lines = (order_lines(items, orders)
             .join(products.select(F.col("id").alias("product_id"), "category_id"),
                   "product_id", "left")
             .withColumn("month", month_of(F.col("created_at"))))
    per_order = (lines.groupBy("category_id", "month", "order_id")
                 .agg(F.sum(F.col("quantity").cast("long")).alias("_units"),
                      F.sum(_line_amount()).alias("_gross")))
    return (per_order.groupBy("category_id", "month")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("_units").cast("long").alias("units"),
                 F.sum("_gross").cast(GROSS).alias("gross")))


def frequently_bought_together(items: DataFrame, orders: DataFrame, min_orders: int = 3) -> DataFrame:
    """Product pairs found together in at least ``min_orders`` orders.

    A product can only be in such a pair when it alone appears in that many
    orders, so baskets are first pruned to those products (the a-priori
    rule); pairs are then counted by a self-join on the order id.
    """
    baskets = order_lines(items, orders).select("order_id", "product_id").distinct()
    frequent = (baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") >= min_orders).select("product_id"))
    pruned = baskets.join(frequent, "product_id", "left_semi")
    a = pruned.select("order_id", F.col("product_id").alias("product_a"))
    b = pruned.select("order_id", F.col("product_id").alias("product_b"))
    return (a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .filter(F.col("orders") >= min_orders))


def reconcile_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored total is not the exact sum of their distinct lines."""
    sums = (items.dropDuplicates(["id"]).groupBy("order_id")
            .agg(F.sum(_line_amount()).alias("_sum")))
    lines_total = F.coalesce("_sum", F.lit(0)).cast(GROSS)
    return (orders.dropDuplicates(["id"]).join(sums, F.col("id") == F.col("order_id"), "left")
            .select(F.col("id").alias("order_id"), "payment_status", "total_amount",
                    lines_total.alias("lines_total"),
                    (F.col("total_amount") - lines_total).cast(GROSS).alias("difference"))
            .filter(F.col("difference") != 0))


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order, how many of its customers order in each later month.

    Orders shrink to one row per customer and month before anything else."""
    active = (orders.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
              .select("user_id", month_of(F.col("created_at")).alias("month")).distinct())
    first = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    after = F.months_between("month", "cohort_month").cast("int")
    counts = (active.join(first, "user_id").groupBy("cohort_month", after.alias("months_after"))
              .agg(F.count(F.lit(1)).alias("customers")))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_after", "customers", "cohort_size")
