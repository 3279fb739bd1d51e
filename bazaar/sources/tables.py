"""Typed access to the shop's table exports.

Each export is read with its declared schema, never an inferred one, so a
renamed or retyped column fails at the scan instead of deep inside a plan.
The declared rules of each table (not-null columns, string lengths, enums,
unique keys and references) live here too; ``check_constraints`` reads them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.session import apply_settings

ID = T.StringType()
TEXT = T.StringType()
TS = T.TimestampType()
MONEY = T.DecimalType(10, 2)

# Declared value sets of the shop's enum columns.
ROLES = ["user", "admin"]
ORDER_STATUSES = ["pending", "confirmed", "processing", "shipped",
                  "out_for_delivery", "delivered", "cancelled", "returned"]
PAYMENT_STATUSES = ["pending", "paid", "failed", "refunded"]
PAYMENT_METHODS = ["cod", "upi", "card", "netbanking", "wallet"]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(("id", ID), ("name", TEXT), ("slug", TEXT), ("created_at", TS)),
    "products": _schema(
        ("id", ID), ("name", TEXT), ("slug", TEXT), ("description", TEXT),
        ("category_id", ID), ("price", MONEY), ("sale_price", MONEY), ("sku", TEXT),
        ("stock", T.IntegerType()), ("weight", TEXT), ("size_or_dimensions", TEXT),
        ("keywords", T.ArrayType(T.StringType())), ("is_bestseller", T.BooleanType()),
        ("is_visible", T.BooleanType()), ("stock_status", TEXT),
        ("created_at", TS), ("updated_at", TS)),
    "product_images": _schema(
        ("id", ID), ("product_id", ID), ("image_url", TEXT), ("alt_text", TEXT),
        ("sort_order", T.IntegerType())),
    "shop_users": _schema(
        ("id", ID), ("full_name", TEXT), ("email", TEXT), ("phone", TEXT),
        ("password_hash", TEXT), ("role", TEXT), ("otp", TEXT), ("created_at", TS)),
    "shop_addresses": _schema(
        ("id", ID), ("user_id", ID), ("name", TEXT), ("phone", TEXT),
        ("address_line1", TEXT), ("address_line2", TEXT), ("city", TEXT),
        ("state", TEXT), ("country", TEXT), ("pincode", TEXT),
        ("is_default", T.BooleanType()), ("created_at", TS)),
    "shop_orders": _schema(
        ("id", ID), ("user_id", ID), ("status", TEXT), ("total_amount", MONEY),
        ("payment_status", TEXT), ("payment_method", TEXT), ("address_id", ID),
        ("created_at", TS)),
    "order_items": _schema(
        ("id", ID), ("order_id", ID), ("product_id", ID), ("quantity", T.IntegerType()),
        ("price_snapshot", MONEY), ("product_name_snapshot", TEXT)),
    "wishlists": _schema(("id", ID), ("user_id", ID), ("product_id", ID), ("created_at", TS)),
    "product_views": _schema(("id", ID), ("product_id", ID), ("user_id", ID), ("viewed_at", TS)),
    "product_notifications": _schema(
        ("id", ID), ("user_id", ID), ("product_id", ID), ("notified", T.BooleanType()),
        ("created_at", TS)),
    "blogs": _schema(
        ("id", ID), ("title", TEXT), ("slug", TEXT), ("content", TEXT),
        ("featured_image", TEXT), ("meta_title", TEXT), ("meta_description", TEXT),
        ("created_at", TS), ("updated_at", TS)),
    "newsletters": _schema(
        ("email", TEXT), ("id", ID), ("is_subscribed", T.BooleanType()), ("subscribed_at", TS),
        ("unsubscribed_at", TS), ("created_at", TS), ("updated_at", TS)),
    "deletion_requests": _schema(
        ("seq", T.LongType()), ("requested_at", TS), ("kind", TEXT), ("target_id", ID)),
    "request_log": _schema(
        ("seq", T.LongType()), ("request_ts", TS), ("method", TEXT), ("path", TEXT),
        ("query", TEXT), ("user_id", ID), ("body", TEXT)),
}

# Tables derived by jobs of this package (not exported by the shop).
DERIVED_SCHEMAS: dict[str, T.StructType] = {
    "cart": _schema(("user_id", ID), ("product_id", ID), ("quantity", T.IntegerType()),
                    ("created_at", TS)),
}

SHOP_TABLES = ["categories", "products", "product_images", "shop_users", "shop_addresses",
               "shop_orders", "order_items", "wishlists", "product_views",
               "product_notifications", "blogs"]


@dataclass(frozen=True)
class Rules:
    """Declared rules of one table."""

    not_null: list[str]
    lengths: dict[str, int] = field(default_factory=dict)
    enums: dict[str, list[str]] = field(default_factory=dict)
    unique: list[tuple[str, ...]] = field(default_factory=list)
    references: dict[str, str] = field(default_factory=dict)


# The shop's declared rules: not-null columns, string(n) lengths, enum
# columns, unique columns or pairs, and references (column -> parent table).
RULES: dict[str, Rules] = {
    "categories": Rules(
        not_null=["id", "name", "slug", "created_at"],
        lengths={"name": 255, "slug": 255}, unique=[("slug",)]),
    "products": Rules(
        not_null=["id", "name", "slug", "description", "category_id", "price", "stock",
                  "is_bestseller", "is_visible", "created_at", "updated_at"],
        lengths={"name": 500, "slug": 500, "sku": 100, "weight": 50,
                 "size_or_dimensions": 255},
        unique=[("slug",), ("sku",)], references={"category_id": "categories"}),
    "product_images": Rules(
        not_null=["id", "product_id", "image_url", "sort_order"],
        lengths={"alt_text": 500}, references={"product_id": "products"}),
    "shop_users": Rules(
        not_null=["id", "full_name", "email", "password_hash", "role", "created_at"],
        lengths={"full_name": 255, "email": 255, "phone": 20, "otp": 10},
        enums={"role": ROLES}, unique=[("email",)]),
    "shop_addresses": Rules(
        not_null=["id", "user_id", "name", "phone", "address_line1", "city", "state",
                  "country", "pincode", "is_default", "created_at"],
        lengths={"name": 255, "phone": 20, "city": 100, "state": 100, "country": 100,
                 "pincode": 10},
        references={"user_id": "shop_users"}),
    "shop_orders": Rules(
        not_null=["id", "user_id", "status", "total_amount", "payment_status",
                  "payment_method", "address_id", "created_at"],
        enums={"status": ORDER_STATUSES, "payment_status": PAYMENT_STATUSES,
               "payment_method": PAYMENT_METHODS},
        references={"user_id": "shop_users", "address_id": "shop_addresses"}),
    "order_items": Rules(
        not_null=["id", "order_id", "product_id", "quantity", "price_snapshot",
                  "product_name_snapshot"],
        lengths={"product_name_snapshot": 500},
        references={"order_id": "shop_orders", "product_id": "products"}),
    "wishlists": Rules(
        not_null=["id", "user_id", "product_id", "created_at"],
        unique=[("user_id", "product_id")],
        references={"user_id": "shop_users", "product_id": "products"}),
    "product_views": Rules(
        not_null=["id", "product_id", "viewed_at"],
        references={"product_id": "products", "user_id": "shop_users"}),
    "product_notifications": Rules(
        not_null=["id"], unique=[("user_id", "product_id")],
        references={"user_id": "shop_users", "product_id": "products"}),
    "blogs": Rules(
        not_null=["id", "title", "slug", "content", "created_at", "updated_at"],
        lengths={"title": 500, "slug": 500, "meta_title": 255, "meta_description": 500},
        unique=[("slug",)]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one export with its declared schema."""
    schema = SCHEMAS.get(name) or DERIVED_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def once_by(df: DataFrame, key: str) -> DataFrame:
    """One row for each key.

    Copies are few, so rows go to their key's task as they are: looking for copies before
    that would sort each piece of the files in memory and find hardly any."""
    return df.repartition(key).dropDuplicates([key])


def tables_version(spark: SparkSession, root: str, *names: str) -> tuple:
    """Rows, bytes and latest change of the tables' files; differs once an export was replaced."""
    state = []
    for name in names:
        files = read_table(spark, root, name).select("_metadata.file_modification_time", "_metadata.file_size")
        state.append(tuple(files.agg(F.count("*"), F.sum("file_size"), F.max("file_modification_time")).first()))
    return tuple(state)


# The parsed request log of each (application, export folder) with the version
# of the table that it was read from; a changed table is parsed anew.
_PARSED_LOGS: dict[tuple[str, str], tuple[tuple, DataFrame]] = {}


class Shop:
    """Lazy, typed access to the tables under one snapshot folder.

    ``shop.products`` is the raw export; ``shop.once("order_items")`` keeps one
    row per id for the tables whose repeated ids are redelivered copies.
    """

    ONCE_KEYS = {"order_items": "id", "product_views": "id", "request_log": "seq"}

    def __init__(self, spark: SparkSession, root: str):
        apply_settings(spark)
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def requests(self) -> DataFrame:
        """The request log parsed once for each state of its files (see
        ``parse_requests``) and checkpointed, so the jobs that read it share
        one typed copy and their plans stay short."""
        from bazaar.session import checkpoint_root
        from bazaar.sources.requests import parse_requests
        if "_requests" not in self._cache:
            key = (self.spark.sparkContext.applicationId, self.root.rstrip("/"))
            version = tables_version(self.spark, self.root, "request_log")
            if key not in _PARSED_LOGS or _PARSED_LOGS[key][0] != version:
                checkpoint_root(self.spark)
                _PARSED_LOGS[key] = version, parse_requests(self.request_log).checkpoint()
            self._cache["_requests"] = _PARSED_LOGS[key][1]
        return self._cache["_requests"]

    def requests_to(self, method: str, route: str) -> DataFrame:
        """The parsed requests of one route, with method and path filtered at
        the scan; bodies are only read if the caller uses them."""
        from bazaar.sources.requests import parse_requests, route_requests
        fixed = route.split(":")[0]
        path = F.col("path") == route if fixed == route else F.col("path").startswith(fixed)
        log = self.request_log.filter((F.col("method") == method) & path)
        return route_requests(parse_requests(log), method, route)

    def once(self, name: str) -> DataFrame:
        """The table with redelivered copies (same key) collapsed to one row."""
        return once_by(self.table(name), self.ONCE_KEYS.get(name, "id"))
