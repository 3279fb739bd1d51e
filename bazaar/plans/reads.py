"""Read jobs over one snapshot folder.

Each function takes (spark, root) — the folder holding the table exports —
loads what it needs, derives its keys from the request log where the job
answers logged requests, and returns the result DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import catalog
from bazaar.sources.requests import form_param
from bazaar.sources.tables import Shop


def parse_request_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed request rows; unreadable bodies go to a quarantine table."""
    from bazaar.session import work_dir
    from bazaar.sources.requests import parse_request_log
    rows, quarantine = parse_request_log(Shop(spark, root).request_log)
    quarantine.write.mode("overwrite").parquet(work_dir(spark, "request-quarantine"))
    return rows


def search_products_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    terms = (shop.requests_to("GET", "/products/search")
             .select(form_param("query", "query").alias("term")))
    return catalog.search_products(terms, shop.products, shop.categories, shop.product_images)


def _browse_params(shop: Shop) -> DataFrame:
    return catalog.browse_requests(shop.requests_to("GET", "/products/products"))


def browse_products_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return catalog.browse_products(_browse_params(shop), shop.products, shop.categories,
                                   shop.product_images, shop.wishlists)


def browse_page_totals_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return catalog.browse_page_totals(_browse_params(shop), shop.products, shop.categories)


def wishlist_counts_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return catalog.wishlist_counts(shop.products, shop.wishlists)


def product_details_by_slug_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return catalog.product_details_by_slug(shop.products, shop.categories, shop.product_images)


def product_details_by_id_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    ids = (shop.requests_to("GET", "/products/id/:a")
           .select(F.col("param_a").alias("product_id")))
    return catalog.product_details_by_id(shop.products, shop.product_images, ids)


def product_galleries_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.product_galleries(Shop(spark, root).product_images)


def list_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.list_categories(Shop(spark, root).categories)


def blog_page_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.blog_page(Shop(spark, root).blogs)


def blogs_by_slug_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    slugs = (shop.requests_to("GET", "/blogs/:a")
             .select(F.coalesce(F.try_url_decode("param_a"), F.col("param_a")).alias("slug")))
    return catalog.blogs_by_slug(shop.blogs, slugs)


# ---------------------------------------------------------------------------
# Customers

def user_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.customers import user_profiles
    shop = Shop(spark, root)
    callers = shop.requests_to("GET", "/api/auth/me").select("user_id")
    return user_profiles(shop.shop_users, callers)


def address_books_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.customers import address_books
    return address_books(Shop(spark, root).shop_addresses)


def wishlist_contents_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.customers import wishlist_contents
    shop = Shop(spark, root)
    return wishlist_contents(shop.wishlists, shop.products, shop.categories, shop.product_images)


# ---------------------------------------------------------------------------
# Orders

AS_OF = dt.date(2025, 5, 31)


def dashboard_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.reports import dashboard
    shop = Shop(spark, root)
    return dashboard(shop.shop_orders, shop.products, AS_OF)


def order_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.reports import order_ledger
    shop = Shop(spark, root)
    return order_ledger(shop.shop_orders, shop.shop_users)


def order_details_admin_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.reports import order_details_admin
    shop = Shop(spark, root)
    return order_details_admin(shop.shop_orders, shop.shop_users, shop.order_items)


def order_history_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.reports import order_history
    shop = Shop(spark, root)
    return order_history(shop.shop_orders, shop.shop_addresses, shop.order_items, shop.products)


def order_details_customer_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.reports import order_details_customer
    shop = Shop(spark, root)
    lookups = (shop.requests_to("GET", "/store/orders/:a")
               .select(F.col("param_a").alias("order_id"), "user_id"))
    return order_details_customer(shop.shop_orders, shop.shop_addresses, shop.order_items,
                                  shop.products, lookups)


def customer_order_summary_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.reports import customer_order_summary
    shop = Shop(spark, root)
    return customer_order_summary(shop.shop_orders, shop.order_items)


def monthly_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.reports import monthly_revenue
    return monthly_revenue(Shop(spark, root).shop_orders)


def approx_order_total_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.reports import approx_order_total_quantiles
    return approx_order_total_quantiles(Shop(spark, root).shop_orders)


def reconcile_order_totals_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.sales import reconcile_order_totals
    shop = Shop(spark, root)
    return reconcile_order_totals(shop.shop_orders, shop.order_items)


def customer_retention_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.sales import customer_retention
    return customer_retention(Shop(spark, root).shop_orders)


def product_sales_summary_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.sales import product_sales_summary
    shop = Shop(spark, root)
    return product_sales_summary(shop.order_items, shop.shop_orders)


def category_sales_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.sales import category_sales_monthly
    shop = Shop(spark, root)
    return category_sales_monthly(shop.order_items, shop.shop_orders, shop.products)


def frequently_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.sales import frequently_bought_together
    shop = Shop(spark, root)
    return frequently_bought_together(shop.order_items, shop.shop_orders)


# ---------------------------------------------------------------------------
# Views

def _events(shop: Shop) -> DataFrame:
    from bazaar.operators.views import kept_views
    return kept_views(shop.product_views, shop.products, shop.shop_users)


def daily_product_views_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.views import daily_product_views
    return daily_product_views(_events(Shop(spark, root)))


def top_viewed_products_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.views import top_viewed_products
    return top_viewed_products(_events(Shop(spark, root)))


def view_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.views import view_sessions
    return view_sessions(_events(Shop(spark, root)))


def view_to_order_conversion_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.views import view_to_order_conversion
    shop = Shop(spark, root)
    return view_to_order_conversion(_events(shop), shop.order_items, shop.shop_orders)


def approx_distinct_viewers_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.views import approx_distinct_viewers
    return approx_distinct_viewers(_events(Shop(spark, root)))


def approx_heavy_hitter_products_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.views import heavy_hitter_products
    return heavy_hitter_products(_events(Shop(spark, root)))


RESTOCK_DEMAND_WINDOW = (dt.date(2025, 6, 1), dt.date(2025, 7, 1))


def restock_demand_job(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.views import restock_demand
    shop = Shop(spark, root)
    from bazaar.operators.views import kept_views
    start, end = RESTOCK_DEMAND_WINDOW
    # Copies of an event share its viewed_at, so the time window can be
    # applied at the scan, before copies are collapsed.
    in_window = shop.product_views.filter(
        (F.col("viewed_at") >= F.lit(start).cast("timestamp"))
        & (F.col("viewed_at") < F.lit(end).cast("timestamp")))
    return restock_demand(shop.products, shop.product_notifications, shop.wishlists,
                          kept_views(in_window, shop.products, shop.shop_users), start, end)


def recommend_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten recommendations per shop user from views, wishlists and orders,
    leaving out what the user already ordered."""
    from bazaar.operators import recommend as rec
    shop = Shop(spark, root)
    signals = rec.interactions(_events(shop), shop.wishlists, shop.order_items, shop.shop_orders)
    return rec.recommend(signals, shop.shop_users, shop.products,
                         exclude=rec.ordered_pairs(shop.order_items, shop.shop_orders))
