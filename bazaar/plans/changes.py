"""Change jobs over one snapshot folder: the request log applied to the tables.

Each function takes (spark, root), reads the exports and the request log under
``root`` and returns the job's result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import changes
from bazaar.session import work_dir
from bazaar.sources.snapshot import publish
from bazaar.sources.tables import Shop


def _shop(spark: SparkSession, root: str) -> tuple[Shop, DataFrame]:
    shop = Shop(spark, root)
    return shop, shop.requests()


def _publish(spark: SparkSession, job: str, tables: dict[str, DataFrame]) -> None:
    """Write a job's changed tables and outcome rows as one snapshot version."""
    publish(tables, work_dir(spark, job), "v1")


def conform_product_inputs_job(spark: SparkSession, root: str) -> DataFrame:
    _, parsed = _shop(spark, root)
    return changes.conform_products(parsed).drop("request_ts")


def insert_products_job(spark: SparkSession, root: str) -> DataFrame:
    shop, parsed = _shop(spark, root)
    outcomes, created = changes.insert_products(parsed, shop.products, shop.categories)
    outcomes = outcomes.checkpoint()
    _publish(spark, "insert-products", {"products": shop.products.unionByName(created),
                                        "outcomes": outcomes})
    return outcomes


def replace_products_job(spark: SparkSession, root: str) -> DataFrame:
    shop, parsed = _shop(spark, root)
    after, outcomes, stock_changes = changes.replace_products(parsed, shop.products, shop.categories)
    after = after.checkpoint()
    _publish(spark, "replace-products", {"products": after.drop("last_seq"), "outcomes": outcomes,
                                         "stock_changes": stock_changes})
    return after.select(F.col("id").alias("product_id"), "name", "slug", "sku", "price",
                        "sale_price", "stock", "is_visible", "stock_status", "updated_at",
                        "last_seq")


def merge_categories_job(spark: SparkSession, root: str) -> DataFrame:
    shop, parsed = _shop(spark, root)
    after, outcomes = changes.merge_categories(parsed, shop.categories, shop.products)
    after = after.checkpoint()
    _publish(spark, "merge-categories", {"categories": after, "outcomes": outcomes})
    return after


def merge_blogs_job(spark: SparkSession, root: str) -> DataFrame:
    shop, parsed = _shop(spark, root)
    after, outcomes = changes.merge_blogs(parsed, shop.blogs)
    after = after.checkpoint()
    _publish(spark, "merge-blogs", {"blogs": after, "outcomes": outcomes})
    return after.select("slug", "id", "title", "content", "featured_image", "meta_title",
                        "meta_description", "created_at", "updated_at")


# ---------------------------------------------------------------------------
# Accounts, wishlists, carts, addresses, images, orders and sign-ups


def subscribe_newsletter_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.merges import subscribe_newsletter
    _, parsed = _shop(spark, root)
    outcomes, subscribers = subscribe_newsletter(parsed)
    outcomes = outcomes.checkpoint()
    _publish(spark, "newsletter", {"newsletters": subscribers, "outcomes": outcomes})
    return outcomes


def update_newsletter_subscribers_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored newsletter list after the logged sign-ups, written with
    one outcome per request."""
    from bazaar.operators.merges import update_newsletter_subscribers
    shop, parsed = _shop(spark, root)
    outcomes, subscribers = update_newsletter_subscribers(parsed, shop.newsletters)
    subscribers = subscribers.checkpoint()
    _publish(spark, "newsletter-list", {"newsletters": subscribers, "outcomes": outcomes})
    return subscribers.drop("id")


def delete_users_and_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Requested deletions carried out in order, with the changed tables
    published together."""
    from bazaar.operators.integrity import delete_users_and_orders
    shop = Shop(spark, root)
    names = ["shop_users", "shop_addresses", "shop_orders", "wishlists", "product_notifications"]
    tables = {name: shop.table(name) for name in names}
    tables |= {name: shop.once(name) for name in ("order_items", "product_views")}
    outcomes, after = delete_users_and_orders(shop.deletion_requests, tables)
    _publish(spark, "deletions", {**after, "outcomes": outcomes})
    return outcomes


def merge_duplicate_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose emails differ only in case or outer white space folded into
    one; the changed tables and the mapping of ids are published together."""
    from bazaar.operators.integrity import BELONGINGS, merge_duplicate_accounts
    shop = Shop(spark, root)
    report, mapping, after = merge_duplicate_accounts(shop.once("shop_users"), {name: shop.once(name) for name in BELONGINGS.values()})
    _publish(spark, "merged-accounts", {**after, "merged_accounts": mapping})
    return report


def import_users_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.merges import import_users
    shop, parsed = _shop(spark, root)
    outcomes, new_users = import_users(parsed, shop.shop_users)
    outcomes = outcomes.checkpoint()
    _publish(spark, "import-users", {"shop_users": shop.shop_users.unionByName(new_users),
                                     "outcomes": outcomes})
    return outcomes


def patch_users_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.merges import patch_users
    shop, parsed = _shop(spark, root)
    return patch_users(parsed, shop.shop_users)


def set_order_status_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.merges import set_order_status
    shop, parsed = _shop(spark, root)
    after, outcomes = set_order_status(parsed, shop.shop_orders)
    after = after.checkpoint()
    _publish(spark, "order-status", {"order_status": after, "outcomes": outcomes})
    return after


def patch_orders_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.merges import patch_orders
    shop, parsed = _shop(spark, root)
    after, _ = patch_orders(parsed, shop.shop_orders, shop.shop_addresses)
    return after


def merge_wishlists_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.merges import merge_wishlists
    shop, parsed = _shop(spark, root)
    after, outcomes = merge_wishlists(parsed, shop.wishlists, shop.products)
    after = after.checkpoint()
    _publish(spark, "merge-wishlists", {"wishlists": after, "outcomes": outcomes})
    return after


def merge_carts_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.merges import merge_carts
    shop, parsed = _shop(spark, root)
    cart, outcomes = merge_carts(parsed, shop.products)
    cart = cart.checkpoint()
    _publish(spark, "merge-carts", {"cart": cart, "outcomes": outcomes})
    return cart


def cart_contents_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.customers import cart_contents
    from bazaar.operators.merges import merge_carts
    shop, parsed = _shop(spark, root)
    cart, _ = merge_carts(parsed, shop.products)
    return cart_contents(cart, shop.products, shop.categories, shop.product_images)


def subscribe_restock_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.merges import subscribe_restock
    shop, parsed = _shop(spark, root)
    outcomes, new_entries = subscribe_restock(parsed, shop.products, shop.product_notifications)
    outcomes = outcomes.checkpoint()
    _publish(spark, "restock-signups", {
        "product_notifications": shop.product_notifications.unionByName(new_entries),
        "outcomes": outcomes})
    return outcomes


def delete_products_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.merges import delete_products
    shop, parsed = _shop(spark, root)
    outcomes, after = delete_products(parsed, shop.products, shop.product_images, shop.wishlists,
                                      shop.once("product_views"), shop.product_notifications,
                                      shop.once("order_items"))
    outcomes = outcomes.checkpoint()
    _publish(spark, "delete-products", {**after, "outcomes": outcomes})
    return outcomes


def merge_product_images_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.merges import merge_product_images
    shop, parsed = _shop(spark, root)
    after, outcomes = merge_product_images(parsed, shop.product_images, shop.products)
    after = after.checkpoint()
    _publish(spark, "merge-images", {"product_images": after, "outcomes": outcomes})
    return after


def merge_addresses_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.merges import merge_addresses
    shop, parsed = _shop(spark, root)
    after, outcomes = merge_addresses(parsed, shop.shop_addresses, shop.shop_orders)
    after = after.checkpoint()
    _publish(spark, "merge-addresses", {"shop_addresses": after, "outcomes": outcomes})
    return after.select("id", "user_id", "name", "phone", "address_line1", "address_line2",
                        "city", "pincode", "is_default")
