"""Account, wishlist, cart, address, image, order-status and sign-up changes
from the request log.

Each operator takes the parsed request rows and the current tables and
returns the next table(s) and one outcome row per request.  The result is
the one that applying the requests one at a time in seq order would give,
but no operator walks the requests one by one: the order is carried by
windows over (key, seq) or by ``min``/``max_by`` aggregates per key, so all
keys are processed in parallel, and aggregates combine map-side where a key
is hot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import json as J
from bazaar.functions.ids import derived_id
from bazaar.session import stored
from bazaar.sources.requests import route_requests
from bazaar.sources.tables import ORDER_STATUSES

MALFORMED = "MALFORMED"
MOST_UNITS = 2**31 - 1  # of a cart line


def _is_object() -> Column:
    return F.col("body_status") == "OK"


def bad_body() -> Column:
    """A body that cannot be read: not a JSON object where one is needed
    (POST and PUT), or unreadable on any method."""
    return ((F.col("body_status") == "MALFORMED")
            | ((F.col("body_status") == "NONE") & F.col("method").isin("POST", "PUT")))


def _first_per_key(reqs: DataFrame, key: str, eligible: Column) -> DataFrame:
    """The earliest eligible request per key, as (key, _first_seq).

    ``min`` combines map-side, so a key repeated by many requests is reduced
    before the shuffle."""
    return (reqs.filter(eligible).groupBy(key).agg(F.min("seq").alias("_first_seq")))


# ---------------------------------------------------------------------------
# Newsletter and registrations


def subscribe_newsletter(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Newsletter sign-ups: (outcomes, subscribers).

    outcomes: seq, email, outcome (MALFORMED, EMAIL_REQUIRED, SUBSCRIBED,
    ALREADY_SUBSCRIBED).  subscribers: email, subscribed_at, seq.
    """
    reqs = (route_requests(parsed, "POST", "/extras/newsletter")
            .withColumn("email", F.when(_is_object(), J.string("doc", "email")))
            .withColumn("_ok", _is_object() & F.coalesce(F.length("email") > 0, F.lit(False))))
    first = _first_per_key(reqs, "email", F.col("_ok"))
    out = reqs.join(first, "email", "left")
    outcome = (F.when(~_is_object(), MALFORMED)
               .when(~F.col("_ok"), "EMAIL_REQUIRED")
               .when(F.col("seq") == F.col("_first_seq"), "SUBSCRIBED")
               .otherwise("ALREADY_SUBSCRIBED"))
    outcomes = out.select("seq", "email", outcome.alias("outcome"))
    subscribers = (out.filter(F.col("seq") == F.col("_first_seq"))
                   .select("email", F.col("request_ts").alias("subscribed_at"), "seq"))
    return outcomes, subscribers


def update_newsletter_subscribers(parsed: DataFrame, newsletters: DataFrame
                                  ) -> tuple[DataFrame, DataFrame]:
    """Sign-ups applied to the stored list: (outcomes, next list).

    The first sign-up of an email adds it or brings it back; any later one
    finds it subscribed and changes nothing.
    """
    outcomes, first = subscribe_newsletter(parsed)
    stored = newsletters.select(F.col("email"), F.col("is_subscribed").alias("_was"))
    outcomes = outcomes.join(stored, "email", "left").select("seq", "email", F.when(
        F.col("outcome") != "SUBSCRIBED", F.col("outcome"))
        .when(F.col("_was"), "ALREADY_SUBSCRIBED")
        .when(~F.col("_was"), "RESUBSCRIBED").otherwise("SUBSCRIBED").alias("outcome"))
    asked = first.select("email", F.col("subscribed_at").alias("_at"), F.col("seq").alias("_seq"))
    both = newsletters.withColumn("_stored", F.lit(True)).join(asked, "email", "full")
    new = F.col("_stored").isNull()
    back = F.col("_at").isNotNull() & ~F.coalesce("is_subscribed", F.lit(True))
    return outcomes, both.select(
        "email", F.when(new, derived_id("newsletters", "_seq")).otherwise(F.col("id")).alias("id"),
        F.when(new | back, True).otherwise(F.col("is_subscribed")).alias("is_subscribed"),
        F.when(new, F.col("_at")).otherwise(F.col("subscribed_at")).alias("subscribed_at"),
        F.when(~back, F.col("unsubscribed_at")).alias("unsubscribed_at"),
        F.when(new, F.col("_at")).otherwise(F.col("created_at")).alias("created_at"),
        F.when(new | back, F.col("_at")).otherwise(F.col("updated_at")).alias("updated_at"))


def import_users(parsed: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sign-ups: (outcomes, new_users).  The first valid request per exact
    email not held by an existing user creates the user."""
    reqs = route_requests(parsed, "POST", "/api/auth/register")
    fields = {c: J.nonempty_string("doc", c) for c in ("full_name", "email", "password_hash", "phone")}
    reqs = reqs.select("seq", "request_ts", "body_status",
                       *[v.alias(k) for k, v in fields.items()],
                       F.when(_is_object(), J.string("doc", "email")).alias("body_email"))
    complete = (_is_object() & F.col("full_name").isNotNull() & F.col("email").isNotNull()
                & F.col("password_hash").isNotNull())
    reqs = reqs.withColumn("_ok", complete)
    existing = users.select("email").filter(F.col("email").isNotNull()).distinct() \
        .withColumn("_taken", F.lit(True))
    first = _first_per_key(reqs, "email", F.col("_ok"))
    out = reqs.join(first, "email", "left").join(existing, "email", "left")
    created = F.col("_ok") & F.col("_taken").isNull() & (F.col("seq") == F.col("_first_seq"))
    outcome = (F.when(~_is_object(), MALFORMED)
               .when(~F.col("_ok"), "MISSING_FIELDS")
               .when(created, "CREATED")
               .otherwise("EMAIL_TAKEN"))
    outcomes = out.select("seq", F.col("body_email").alias("email"), outcome.alias("outcome"))
    new_users = out.filter(created).select(
        derived_id("shop_users", "seq").alias("id"), "full_name", "email", "phone",
        "password_hash", F.lit("user").alias("role"), F.lit(None).cast("string").alias("otp"),
        F.col("request_ts").alias("created_at"))
    return outcomes, new_users


def patch_users(parsed: DataFrame, users: DataFrame) -> DataFrame:
    """Profile edits: per user and field, the highest-seq non-empty value wins.

    Returns every user with final full_name, phone and last_seq."""
    reqs = (route_requests(parsed, "PUT", "/api/auth/profile").filter(_is_object())
            .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi"))
    name = J.nonempty_string("doc", "full_name")
    phone = J.nonempty_string("doc", "phone")
    latest = reqs.groupBy("user_id").agg(
        F.max_by(name, F.when(name.isNotNull(), F.col("seq"))).alias("_name"),
        F.max_by(phone, F.when(phone.isNotNull(), F.col("seq"))).alias("_phone"),
        F.max("seq").alias("last_seq"))
    return (users.join(latest.withColumnRenamed("user_id", "id"), "id", "left")
            .select(F.col("id").alias("user_id"),
                    F.coalesce("_name", "full_name").alias("full_name"),
                    F.coalesce("_phone", "phone").alias("phone"), "last_seq"))


# ---------------------------------------------------------------------------
# Orders


def set_order_status(parsed: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Admin status changes: the valid change with the highest seq wins.

    Returns (orders_status, outcomes): order_id, status, last_seq per order;
    and seq, order_id, outcome (UPDATED, INVALID_STATUS, NOT_FOUND, MALFORMED).
    """
    reqs = route_requests(parsed, "PUT", "/store/admin/orders/:a") \
        .withColumn("order_id", F.col("param_a")) \
        .withColumn("status", F.when(_is_object(), J.string("doc", "status")))
    known = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_known"))
    judged = reqs.join(known, "order_id", "left").withColumn(
        "outcome", F.when(~_is_object(), MALFORMED)
        .when(~F.coalesce(F.col("status").isin(ORDER_STATUSES), F.lit(False)), "INVALID_STATUS")
        .when(F.col("_known").isNull(), "NOT_FOUND")
        .otherwise("UPDATED"))
    last = (judged.filter(F.col("outcome") == "UPDATED").groupBy("order_id")
            .agg(F.max_by("status", "seq").alias("_status"), F.max("seq").alias("last_seq")))
    after = (orders.select(F.col("id").alias("order_id"), "status")
             .join(last, "order_id", "left")
             .select("order_id", F.coalesce("_status", "status").alias("status"), "last_seq"))
    return after, judged.select("seq", "order_id", "outcome")


def patch_orders(parsed: DataFrame, orders: DataFrame, addresses: DataFrame,
                 statuses: list[str] = ORDER_STATUSES) -> tuple[DataFrame, DataFrame]:
    """Partial order edits of status, payment status, payment method and
    address, by the order's owner; the address must also be the owner's.

    Each field takes the value of the highest-seq accepted request that sets
    it.  Returns (orders_after, outcomes) with outcome UPDATED, EMPTY_PATCH,
    INVALID_VALUE, NOT_FOUND (order not the caller's), ADDRESS_NOT_FOUND or
    MALFORMED."""
    from bazaar.sources.tables import PAYMENT_METHODS, PAYMENT_STATUSES
    reqs = (route_requests(parsed, "PUT", "/store/admin/orders/:a")
            .withColumn("order_id", F.col("param_a")))
    vals = {c: F.when(_is_object(), J.nonempty_string("doc", c))
            for c in ("status", "payment_status", "payment_method", "address_id")}
    reqs = reqs.select("seq", "order_id", "user_id", "body_status",
                       *[v.alias(k) for k, v in vals.items()])
    owned = orders.select(F.col("id").alias("order_id"), F.col("user_id").alias("_owner"))
    addr = addresses.select(F.col("id").alias("address_id"), F.col("user_id").alias("_addr_owner"))
    bad_value = ((F.col("status").isNotNull() & ~F.col("status").isin(statuses))
                 | (F.col("payment_status").isNotNull() & ~F.col("payment_status").isin(PAYMENT_STATUSES))
                 | (F.col("payment_method").isNotNull() & ~F.col("payment_method").isin(PAYMENT_METHODS)))
    empty = (F.col("status").isNull() & F.col("payment_status").isNull()
             & F.col("payment_method").isNull() & F.col("address_id").isNull())
    judged = (reqs.join(owned, "order_id", "left").join(addr, "address_id", "left")
              .withColumn("outcome", F.when(~_is_object(), MALFORMED)
                          .when(empty, "EMPTY_PATCH")
                          .when(bad_value, "INVALID_VALUE")
                          .when(F.col("_owner").isNull() | (F.col("_owner") != F.col("user_id"))
                                | F.col("user_id").isNull(), "NOT_FOUND")
                          .when(F.col("address_id").isNotNull()
                                & (F.col("_addr_owner").isNull()
                                   | (F.col("_addr_owner") != F.col("user_id"))), "ADDRESS_NOT_FOUND")
                          .otherwise("UPDATED")))
    ok = judged.filter(F.col("outcome") == "UPDATED")
    fields = ["status", "payment_status", "payment_method", "address_id"]
    last = ok.groupBy("order_id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"_{c}") for c in fields],
        F.max("seq").alias("last_seq"))
    after = (orders.withColumnRenamed("id", "order_id").join(last, "order_id", "left")
             .select("order_id", "user_id", *[F.coalesce(f"_{c}", c).alias(c) for c in fields],
                     "total_amount", "created_at", "last_seq"))
    return after, judged.select("seq", "order_id", "outcome")


# ---------------------------------------------------------------------------
# Wishlists


def merge_wishlists(parsed: DataFrame, wishlists: DataFrame, products: DataFrame
                    ) -> tuple[DataFrame, DataFrame]:
    """Wishlist adds and removes as set membership per (user, product).

    After any add with a known product the pair is present, after any remove
    it is absent, whatever the outcome; so an operation's outcome depends
    only on the previous such operation (``lag`` over the pair's requests),
    seeded from the stored table.  Returns (wishlist_after, outcomes)."""
    adds = (route_requests(parsed, "POST", "/store/wishlist")
            .withColumn("product_id", F.when(_is_object(), J.string("doc", "product_id")))
            .withColumn("op", F.lit("add")))
    removes = (route_requests(parsed, "DELETE", "/store/wishlist/:a")
               .withColumn("product_id", F.col("param_a")).withColumn("op", F.lit("remove")))
    reqs = adds.unionByName(removes).filter(F.col("user_id").isNotNull())
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    reqs = reqs.join(known, "product_id", "left")
    stored = wishlists.select("user_id", "product_id", F.lit(True).alias("_stored"),
                              F.col("created_at").alias("_stored_at")).dropDuplicates(["user_id", "product_id"])
    effective = ~bad_body() & ((F.col("op") == "remove") | F.col("_known").isNotNull())
    eff = reqs.filter(effective & F.col("product_id").isNotNull()).join(
        stored, ["user_id", "product_id"], "left")
    pair = Window.partitionBy("user_id", "product_id").orderBy("seq")
    before = F.coalesce(F.lag(F.col("op") == "add").over(pair),
                        F.col("_stored").isNotNull())
    eff = eff.withColumn("_present_before", before)
    eff = eff.withColumn("outcome", F.when(F.col("op") == "add",
                                           F.when(F.col("_present_before"), "ALREADY_PRESENT")
                                           .otherwise("ADDED"))
                         .otherwise(F.when(F.col("_present_before"), "REMOVED").otherwise("NOT_FOUND")))
    refused = (reqs.join(eff.select("seq"), "seq", "left_anti")
               .select("seq", "user_id", "product_id",
                       F.when(bad_body(), MALFORMED)
                       .otherwise("PRODUCT_NOT_FOUND").alias("outcome")))
    outcomes = eff.select("seq", "user_id", "product_id", "outcome").unionByName(refused)
    final = (eff.groupBy("user_id", "product_id")
             .agg(F.max_by("op", "seq").alias("_last_op"),
                  F.max_by("request_ts", F.when(F.col("outcome") == "ADDED", F.col("seq")))
                  .alias("_added_at"),
                  F.max(F.when(F.col("outcome") == "REMOVED", 1)).alias("_removed")))
    after = (wishlists.select("user_id", "product_id", "created_at")
             .dropDuplicates(["user_id", "product_id"])
             .join(final, ["user_id", "product_id"], "full")
             .filter(F.col("_last_op").isNull() | (F.col("_last_op") == "add"))
             .select("user_id", "product_id",
                     F.when(F.col("_removed").isNotNull() | F.col("created_at").isNull(),
                            F.col("_added_at")).otherwise(F.col("created_at")).alias("created_at")))
    return after, outcomes


# ---------------------------------------------------------------------------
# Carts


def _refuse_too_large(changes: DataFrame) -> DataFrame:
    """Cart requests with those adds refused (QUANTITY_TOO_LARGE) that would take a line's
    quantity beyond the column's range; smaller adds after them still count.

    Only lines whose quantities sum to more are folded in order, all others stay as they are."""
    line = ["user_id", "product_id", "_segment"]
    counted = changes.filter(F.col("outcome").isin("ADDED", "SET"))
    large = counted.groupBy(*line).agg(F.sum("qty").alias("_all")).filter(F.col("_all") > MOST_UNITS)
    start = F.struct(F.lit(0).cast("long").alias("q"), F.array().cast("array<bigint>").alias("refused"))

    def step(so_far: Column, add: Column) -> Column:
        fits = so_far["q"] + add["qty"] <= MOST_UNITS
        return F.struct(F.when(fits, so_far["q"] + add["qty"]).otherwise(so_far["q"]).alias("q"),
                        F.when(fits, so_far["refused"]).otherwise(F.array_append(so_far["refused"], add["seq"])).alias("refused"))

    refused = (counted.join(large, line, "left_semi").groupBy(*line)
               .agg(F.array_sort(F.collect_list(F.struct("seq", F.col("qty").cast("long").alias("qty")))).alias("_adds"))
               .select(F.explode(F.aggregate("_adds", start, step)["refused"]).alias("seq"), F.lit(True).alias("_refused")))
    return (changes.join(refused, "seq", "left")
            .withColumn("outcome", F.when(F.col("_refused"), "QUANTITY_TOO_LARGE").otherwise(F.col("outcome")))
            .drop("_refused"))


def cart_adds(parsed: DataFrame) -> DataFrame:
    """The requests that add to carts, with their product_id and quantity (qty)."""
    return (route_requests(parsed, "POST", "/store/cart")
            .withColumn("product_id", F.when(_is_object(), J.string("doc", "product_id")))
            .withColumn("op", F.lit("add"))
            .withColumn("qty", F.when(J.kind("doc", "quantity").isNull(), F.lit(1))
                        .otherwise(J.integer("doc", "quantity"))))


def _with_stock(reqs: DataFrame, products: DataFrame, stock_at: DataFrame | None) -> DataFrame:
    """Requests with the stock of their product, null when there is no such product; ``stock_at``
    (seq, stock) gives it as of each request."""
    if stock_at is not None:
        return reqs.join(stock_at.select("seq", F.col("stock").alias("_stock")), "seq", "left")
    return reqs.join(products.select(F.col("id").alias("product_id"), F.col("stock").alias("_stock")), "product_id", "left")


def merge_carts(parsed: DataFrame, products: DataFrame, stock_at: DataFrame | None = None,
                created_seq: bool = False) -> tuple[DataFrame, DataFrame]:
    """Carts built from add, set and remove requests (carts start empty).

    A line is present after an add and absent after a remove that found it;
    a set changes only the quantity.  So presence before a request is the
    last add/remove before it (``last`` over the line's requests), sets and
    removes are accepted exactly when the line is present, and the quantity
    is a running sum of adds that restarts at every accepted set or remove.
    Returns (cart, outcomes); with ``created_seq`` the cart also names the
    request that created each line."""
    adds = cart_adds(parsed)
    sets = (route_requests(parsed, "PUT", "/store/cart/:a")
            .withColumn("product_id", F.col("param_a")).withColumn("op", F.lit("set"))
            .withColumn("qty", J.integer("doc", "quantity")))
    removes = (route_requests(parsed, "DELETE", "/store/cart/:a")
               .withColumn("product_id", F.col("param_a")).withColumn("op", F.lit("remove"))
               .withColumn("qty", F.lit(None).cast("int")))
    reqs = adds.unionByName(sets).unionByName(removes).filter(F.col("user_id").isNotNull())
    reqs = _with_stock(reqs, products, stock_at)
    qty_ok = F.col("qty").isNotNull() & (F.col("qty") >= 1)
    static = (F.when(bad_body(), MALFORMED)
              .when((F.col("op") != "remove") & ~qty_ok, "INVALID_QUANTITY")
              .when((F.col("op") == "add") & F.col("_stock").isNull(), "PRODUCT_NOT_FOUND")
              .when((F.col("op") == "add") & (F.col("_stock") < F.col("qty")), "INSUFFICIENT_STOCK"))
    reqs = reqs.withColumn("_static", static)
    eff = reqs.filter(F.col("_static").isNull() & F.col("product_id").isNotNull())
    line = Window.partitionBy("user_id", "product_id").orderBy("seq")
    before = line.rowsBetween(Window.unboundedPreceding, -1)
    upto = line.rowsBetween(Window.unboundedPreceding, 0)
    presence_op = F.when(F.col("op").isin("add", "remove"), F.col("op"))
    eff = eff.withColumn("_present_before",
                         F.coalesce(F.last(presence_op, ignorenulls=True).over(before) == "add",
                                    F.lit(False)))
    accepted = (F.col("op") == "add") | F.col("_present_before")
    eff = eff.withColumn("outcome", F.when(accepted, F.when(F.col("op") == "add", "ADDED")
                                           .when(F.col("op") == "set", "SET").otherwise("REMOVED"))
                         .otherwise("NOT_IN_CART"))
    reset = F.col("outcome").isin("SET", "REMOVED")
    eff = eff.withColumn("_segment", F.sum(F.when(reset, 1).otherwise(0)).over(upto))
    eff = _refuse_too_large(eff)
    segment = Window.partitionBy("user_id", "product_id", "_segment").orderBy("seq")
    seg_upto = segment.rowsBetween(Window.unboundedPreceding, 0)
    eff = eff.withColumn("_qty_after", F.sum(F.when(F.col("outcome").isin("ADDED", "SET"),
                                                    F.col("qty")).otherwise(0)).over(seg_upto))
    created = (F.col("op") == "add") & ~F.col("_present_before")
    final = (eff.groupBy("user_id", "product_id")
             .agg(F.max_by(F.struct(F.col("_qty_after").alias("q"),
                                    F.col("outcome").alias("o")), "seq").alias("_last"),
                  F.max_by("request_ts", F.when(created, F.col("seq"))).alias("created_at"),
                  F.max(F.when(created, F.col("seq"))).alias("created_seq"),
                  F.max(F.when(F.col("op").isin("add", "remove"), F.col("seq"))).alias("_p_seq"),
                  F.max_by("op", F.when(F.col("op").isin("add", "remove"), F.col("seq")))
                  .alias("_p_op")))
    cart = (final.filter(F.col("_p_op") == "add")
            .select("user_id", "product_id", F.col("_last.q").cast("int").alias("quantity"),
                    "created_at", *(["created_seq"] if created_seq else [])))
    outcomes = (eff.select("seq", "user_id", "product_id", "outcome")
                .unionByName(reqs.filter(F.col("_static").isNotNull())
                             .select("seq", "user_id", "product_id",
                                     F.col("_static").alias("outcome"))))
    return cart, outcomes


# ---------------------------------------------------------------------------
# Back-in-stock sign-ups


def restock_signups(parsed: DataFrame) -> DataFrame:
    """The back-in-stock requests of known callers, with their product_id."""
    return (route_requests(parsed, "POST", "/products/notify-me")
            .filter(F.col("user_id").isNotNull())
            .withColumn("product_id", F.when(_is_object(), J.string("doc", "product_id"))))


def subscribe_restock(parsed: DataFrame, products: DataFrame, notifications: DataFrame,
                      stock_at: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Back-in-stock sign-ups: (outcomes, new_entries).

    The first SUBSCRIBED-eligible request of a new (user, product) pair is
    the one that subscribes; later ones and pairs already waiting are
    ALREADY_SUBSCRIBED and change nothing."""
    reqs = _with_stock(restock_signups(parsed), products, stock_at)
    waiting = (notifications.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
               .select("user_id", "product_id").distinct().withColumn("_waiting", F.lit(True)))
    judged = reqs.join(waiting, ["user_id", "product_id"], "left")
    static = (F.when(~_is_object(), MALFORMED)
              .when(F.col("product_id").isNull() | (F.col("product_id") == ""), "PRODUCT_REQUIRED")
              .when(F.col("_stock").isNull(), "PRODUCT_NOT_FOUND")
              .when(F.col("_stock") > 0, "IN_STOCK")
              .when(F.col("_waiting").isNotNull(), "ALREADY_SUBSCRIBED"))
    judged = judged.withColumn("_static", static)
    first = (judged.filter(F.col("_static").isNull())
             .groupBy("user_id", "product_id").agg(F.min("seq").alias("_first_seq")))
    judged = judged.join(first, ["user_id", "product_id"], "left")
    outcome = F.coalesce(F.col("_static"),
                         F.when(F.col("seq") == F.col("_first_seq"), "SUBSCRIBED")
                         .otherwise("ALREADY_SUBSCRIBED"))
    outcomes = judged.select("seq", "user_id", "product_id", outcome.alias("outcome"))
    new_entries = (judged.filter(F.col("_static").isNull() & (F.col("seq") == F.col("_first_seq")))
                   .select(derived_id("product_notifications", "seq").alias("id"), "user_id",
                           "product_id", F.lit(False).alias("notified"),
                           F.col("request_ts").alias("created_at")))
    return outcomes, new_entries


# ---------------------------------------------------------------------------
# Product deletes and images


def delete_products(parsed: DataFrame, products: DataFrame, images: DataFrame,
                    wishlists: DataFrame, views: DataFrame, notifications: DataFrame,
                    items: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Product deletes with their children, blocked once ordered.

    Returns (outcomes, tables_after) where tables_after maps products,
    product_images, wishlists, product_views and product_notifications to
    their new contents."""
    reqs = route_requests(parsed, "DELETE", "/products/products/:a") \
        .select("seq", F.col("param_a").alias("product_id"))
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known")).distinct()
    ordered = items.select("product_id").distinct().withColumn("_ordered", F.lit(True))
    judged = reqs.join(known, "product_id", "left").join(ordered, "product_id", "left")
    first = (judged.filter(F.col("_known").isNotNull() & F.col("_ordered").isNull())
             .groupBy("product_id").agg(F.min("seq").alias("_first_seq")))
    judged = judged.join(first, "product_id", "left").withColumn(
        "outcome", F.when(F.col("_known").isNull(), "NOT_FOUND")
        .when(F.col("_ordered").isNotNull(), "BLOCKED")
        .when(F.col("seq") == F.col("_first_seq"), "DELETED")
        .otherwise("NOT_FOUND"))
    # Kept, and all children counted together: otherwise every table's joins would repeat these
    # inside the same tasks, and the memory of their many sorts adds up.
    judged = stored(judged.select("seq", "product_id", "outcome"))
    gone = judged.filter(F.col("outcome") == "DELETED").select("product_id")
    children = {"images_removed": images, "wishlists_removed": wishlists, "views_removed": views,
                "notifications_removed": notifications}
    removed = reduce(DataFrame.unionByName, [df.select("product_id", "id", F.lit(name).alias("_name"))
                                             for name, df in children.items()])
    counts = (removed.join(gone, "product_id", "left_semi").distinct().groupBy("product_id")
              .agg(*[F.count(F.when(F.col("_name") == name, F.col("id"))).alias(name) for name in children]))
    deleted = F.col("outcome") == "DELETED"
    out = judged.join(counts, "product_id", "left").select(
        "seq", "product_id", "outcome",
        *[F.when(deleted, F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in children])
    after = {
        "products": products.join(gone.withColumnRenamed("product_id", "id"), "id", "left_anti"),
        "product_images": images.join(gone, "product_id", "left_anti"),
        "wishlists": wishlists.join(gone, "product_id", "left_anti"),
        "product_views": views.join(gone, "product_id", "left_anti"),
        "product_notifications": notifications.join(gone, "product_id", "left_anti"),
    }
    return out, after


def merge_product_images(parsed: DataFrame, images: DataFrame, products: DataFrame
                         ) -> tuple[DataFrame, DataFrame]:
    """Image inserts, updates and deletes in seq order: (images_after, outcomes).

    An image keeps its product, so whether an update or delete matches is
    fixed per request; an image stops existing at its first matching
    delete, so updates count only before it and the last of them wins."""
    posts = route_requests(parsed, "POST", "/products/images/:a")
    puts = route_requests(parsed, "PUT", "/products/images/:a/:b")
    dels = route_requests(parsed, "DELETE", "/products/images/:a/:b")
    url = J.nonempty_string("doc", "image_url")
    alt = J.string("doc", "alt_text")
    order = F.coalesce(J.integer("doc", "sort_order"), F.lit(0))
    known = products.select(F.col("id").alias("param_a"), F.lit(True).alias("_known")).distinct()
    posts = posts.join(known, "param_a", "left").withColumn(
        "outcome", F.when(~_is_object(), MALFORMED)
        .when(F.col("_known").isNull() | url.isNull(), "REFUSED").otherwise("ADDED"))
    added = posts.filter(F.col("outcome") == "ADDED").select(
        derived_id("product_images", "seq").alias("id"), F.col("param_a").alias("product_id"),
        url.alias("image_url"), alt.alias("alt_text"), order.cast("int").alias("sort_order"))
    match = images.select(F.col("id").alias("param_b"), F.col("product_id").alias("param_a"),
                          F.lit(True).alias("_match"))
    changes = (puts.withColumn("op", F.lit("update")).unionByName(dels.withColumn("op", F.lit("delete")))
               .join(match, ["param_a", "param_b"], "left")
               .withColumn("_ok", F.col("_match").isNotNull() & ~bad_body()
                           & ((F.col("op") == "delete") | url.isNotNull())))
    first_delete = (changes.filter(F.col("_ok") & (F.col("op") == "delete"))
                    .groupBy("param_b").agg(F.min("seq").alias("_deleted_at")))
    changes = changes.join(first_delete, "param_b", "left").withColumn(
        "outcome", F.when(bad_body(), MALFORMED)
        .when(~F.col("_ok"), "NOT_FOUND")
        .when(F.col("_deleted_at").isNotNull() & (F.col("seq") > F.col("_deleted_at")), "NOT_FOUND")
        .when(F.col("op") == "delete", "DELETED").otherwise("UPDATED"))
    last = (changes.filter(F.col("outcome") == "UPDATED").groupBy("param_b")
            .agg(F.max_by(F.struct(url.alias("image_url"), alt.alias("alt_text"),
                                   order.cast("int").alias("sort_order")), "seq").alias("_v")))
    deleted = changes.filter(F.col("outcome") == "DELETED").select(F.col("param_b").alias("id"))
    kept = (images.join(deleted, "id", "left_anti")
            .join(last.withColumnRenamed("param_b", "id"), "id", "left")
            .select("id", "product_id",
                    F.when(F.col("_v").isNotNull(), F.col("_v.image_url")).otherwise(F.col("image_url")).alias("image_url"),
                    F.when(F.col("_v").isNotNull(), F.col("_v.alt_text")).otherwise(F.col("alt_text")).alias("alt_text"),
                    F.when(F.col("_v").isNotNull(), F.col("_v.sort_order")).otherwise(F.col("sort_order")).alias("sort_order")))
    outcomes = (posts.select("seq", "outcome")
                .unionByName(changes.select("seq", "outcome")))
    return kept.unionByName(added), outcomes


# ---------------------------------------------------------------------------
# Address books

ADDRESS_TEXT = ["name", "phone", "address_line1", "address_line2", "city", "state", "country",
                "pincode"]


def merge_addresses(parsed: DataFrame, addresses: DataFrame, orders: DataFrame
                    ) -> tuple[DataFrame, DataFrame]:
    """Address creations, edits and deletions by their owners, in seq order.

    Returns (addresses_after, outcomes).  An address keeps its owner, so the
    owner check is fixed per request; an address ends at its first accepted
    delete.  Each field takes its last accepted non-null value.  is_default
    is decided by the latest event that touches it: the address's own
    setting, or any other address of the same user being made default.
    Orders with a ``seq`` use their address from that request on."""
    posts = route_requests(parsed, "POST", "/profile/addresses").filter(F.col("user_id").isNotNull())
    puts = route_requests(parsed, "PUT", "/profile/addresses/:a")
    dels = route_requests(parsed, "DELETE", "/profile/addresses/:a")
    s = {c: J.string("doc", c) for c in ("name", "phone", "address", "address_line2", "city",
                                          "state", "country", "pincode", "address_line1")}
    required = ["name", "phone", "address", "city", "state", "pincode"]
    post_ok = _is_object()
    for c in required:
        post_ok = post_ok & F.coalesce(F.length(s[c]) > 0, F.lit(False))
    posts = posts.withColumn("outcome", F.when(~_is_object(), MALFORMED)
                             .when(~post_ok, "MISSING_FIELDS").otherwise("CREATED"))
    created = posts.filter(F.col("outcome") == "CREATED").select(
        "seq", "request_ts", derived_id("shop_addresses", "seq").alias("id"), "user_id",
        s["name"].alias("name"), s["phone"].alias("phone"), s["address"].alias("address_line1"),
        F.when(F.length(s["address_line2"]) > 0, s["address_line2"]).alias("address_line2"),
        s["city"].alias("city"), s["state"].alias("state"),
        F.when(F.length(s["country"]) > 0, s["country"]).otherwise(F.lit("India")).alias("country"),
        s["pincode"].alias("pincode"),
        F.coalesce(J.boolean("doc", "is_default") == F.lit(True), F.lit(False)).alias("is_default"))
    # Addresses made earlier in the same batch can be edited or deleted too.
    owner = (addresses.select(F.col("id").alias("param_a"), F.col("user_id").alias("_owner"),
                              F.lit(None).cast("long").alias("_born"))
             .unionByName(created.select(F.col("id").alias("param_a"), F.col("user_id").alias("_owner"),
                                         F.col("seq").alias("_born"))))
    since = F.coalesce("seq", F.lit(-1)) if "seq" in orders.columns else F.lit(-1)
    in_use = orders.groupBy(F.col("address_id").alias("param_a")).agg(F.min(since).alias("_used_from"))
    changes = (puts.withColumn("op", F.lit("update")).unionByName(dels.withColumn("op", F.lit("delete")))
               .join(owner, "param_a", "left").join(in_use, "param_a", "left"))
    # A request without a user is nobody's: the comparison is then null, not false.
    mine = (F.coalesce(F.col("_owner") == F.col("user_id"), F.lit(False))
            & (F.col("_born").isNull() | (F.col("seq") > F.col("_born"))))
    changes = changes.withColumn(
        "_static", F.when(bad_body(), MALFORMED)
        .when(~mine, "NOT_FOUND")
        .when((F.col("op") == "delete") & (F.col("_used_from") < F.col("seq")), "IN_USE"))
    first_delete = (changes.filter(F.col("_static").isNull() & (F.col("op") == "delete"))
                    .groupBy("param_a").agg(F.min("seq").alias("_deleted_at")))
    changes = changes.join(first_delete, "param_a", "left").withColumn(
        "outcome", F.coalesce(F.col("_static"),
                              F.when(F.col("_deleted_at").isNotNull()
                                     & (F.col("seq") > F.col("_deleted_at")), "NOT_FOUND"),
                              F.when(F.col("op") == "delete", "DELETED").otherwise("UPDATED")))
    upd = changes.filter(F.col("outcome") == "UPDATED")
    # PUT bodies name the first line either way; a present, non-null field replaces.
    line1 = F.coalesce(s["address_line1"], s["address"])
    upd_vals = {"name": s["name"], "phone": s["phone"], "address_line1": line1,
                "address_line2": s["address_line2"], "city": s["city"], "state": s["state"],
                "country": s["country"], "pincode": s["pincode"]}
    last = upd.groupBy("param_a").agg(
        *[F.max_by(v, F.when(v.isNotNull(), F.col("seq"))).alias(f"_{k}") for k, v in upd_vals.items()])
    # Default-flag events: (user, address, seq, value).
    flag = J.boolean("doc", "is_default")
    own_events = (upd.filter(flag.isNotNull())
                  .select(F.col("_owner").alias("user_id"), F.col("param_a").alias("id"), "seq",
                          flag.alias("value"))
                  .unionByName(created.select("user_id", "id", "seq",
                                              F.col("is_default").alias("value"))))
    setters = own_events.filter("value")
    # Per user: the latest default-setting event, and the latest one of a
    # different address, so each address finds the latest setter other than itself.
    top = setters.groupBy("user_id").agg(F.max_by(F.struct("seq", "id"), "seq").alias("_t1"))
    second = (setters.join(top, "user_id")
              .filter(F.col("id") != F.col("_t1.id"))
              .groupBy("user_id").agg(F.max("seq").alias("_s2")))
    own_last = own_events.groupBy("id").agg(F.max_by(F.struct("seq", "value"), "seq").alias("_own"))
    deleted = changes.filter(F.col("outcome") == "DELETED").select(F.col("param_a").alias("id"))
    base = addresses.select("id", "user_id", *ADDRESS_TEXT, "is_default", "created_at") \
        .unionByName(created.select("id", "user_id", *ADDRESS_TEXT, "is_default",
                                    F.col("request_ts").alias("created_at")))
    merged = (base.join(deleted, "id", "left_anti")
              .join(last.withColumnRenamed("param_a", "id"), "id", "left")
              .join(own_last, "id", "left").join(top, "user_id", "left").join(second, "user_id", "left"))
    other_setter = F.when(F.col("_t1.id") != F.col("id"), F.col("_t1.seq")).otherwise(F.col("_s2"))
    own_seq = F.col("_own.seq")
    is_default = (F.when(other_setter.isNotNull() & (own_seq.isNull() | (other_setter > own_seq)), F.lit(False))
                  .when(own_seq.isNotNull(), F.col("_own.value"))
                  .otherwise(F.col("is_default")))
    after = merged.select("id", "user_id",
                          *[F.coalesce(f"_{c}", c).alias(c) for c in ADDRESS_TEXT],
                          is_default.alias("is_default"), "created_at")
    outcomes = (posts.select("seq", "outcome").unionByName(changes.select("seq", "outcome")))
    return after, outcomes
