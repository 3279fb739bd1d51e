"""Nested JSON documents of orders, for export to other systems.

Every order becomes one JSON object with its customer, delivery address and
frozen line items.  Null fields are written as null (Spark's JSON writer
drops them unless told otherwise), money is a string with two decimals and
timestamps are ISO-8601 UTC with milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}
ITEM_FIELDS = ["id", "product_id", "quantity", "price_snapshot", "product_name_snapshot",
               "product_slug"]


def _money(col: str) -> Column:
    return F.col(col).cast("decimal(10,2)").cast("string")


def order_documents(orders: DataFrame, users: DataFrame, addresses: DataFrame,
                    items: DataFrame, products: DataFrame) -> DataFrame:
    """order_id and its JSON document, one row per distinct order id."""
    lines = (items.dropDuplicates(["id"])
             .join(products.select(F.col("id").alias("product_id"),
                                   F.col("slug").alias("product_slug")), "product_id", "left")
             .groupBy("order_id")
             .agg(F.array_sort(F.collect_list(F.struct(
                 "id", "product_id", "quantity", _money("price_snapshot").alias("price_snapshot"),
                 "product_name_snapshot", "product_slug"))).alias("items")))
    customers = users.select(F.col("id").alias("_uid"),
                             F.struct("id", "full_name", "email").alias("customer"))
    addr_cols = addresses.columns
    addrs = addresses.select(F.col("id").alias("_aid"), F.struct(*addr_cols).alias("address"))
    once = orders.dropDuplicates(["id"])
    doc = F.struct(
        *[(_money(c) if c == "total_amount" else F.col(c)).alias(c) for c in orders.columns],
        F.col("customer"), F.col("address"),
        F.coalesce(F.col("items"), F.array().cast(
            "array<struct<id:string,product_id:string,quantity:int,price_snapshot:string,"
            "product_name_snapshot:string,product_slug:string>>")).alias("items"))
    return (once.join(customers, F.col("user_id") == F.col("_uid"), "left")
            .join(addrs, F.col("address_id") == F.col("_aid"), "left")
            .join(lines.withColumnRenamed("order_id", "id"), "id", "left")
            .select(F.col("id").alias("order_id"), F.to_json(doc, JSON_OPTIONS).alias("document")))


def write_documents(documents: DataFrame, target: str) -> None:
    """One JSON document per line, in text files under ``target``."""
    documents.select("document").write.mode("overwrite").text(target)
