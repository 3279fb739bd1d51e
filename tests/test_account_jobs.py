"""Deletions, the newsletter list and the outcome summary against one-at-a-time models."""

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from bazaar.plans import changes, orders
from bazaar.sources.tables import Shop

TABLES = ["shop_users", "shop_addresses", "shop_orders", "order_items", "wishlists",
          "product_notifications", "product_views"]


def apply_deletions(requests, tables):
    """tables: name -> {id: row}; changed in place, request by request."""
    out = {}
    for seq, kind, target in sorted(requests):
        pick = lambda table, key: {i for i, r in tables[table].items() if r.get(key) == target}
        row = [None] * 5
        if kind == "order" and target in tables["shop_orders"]:
            items = pick("order_items", "order_id")
            for i in items:
                del tables["order_items"][i]
            del tables["shop_orders"][target]
            outcome, row = "DELETED", [len(items), 0, 0, 0, 0]
        elif kind == "user" and target in tables["shop_users"]:
            homes = pick("shop_addresses", "user_id")
            if any(o["user_id"] == target or o["address_id"] in homes for o in tables["shop_orders"].values()):
                outcome = "BLOCKED"
            else:
                row = [0]
                for table in ("shop_addresses", "wishlists", "product_notifications"):
                    hit = pick(table, "user_id")
                    row.append(len(hit))
                    for i in hit:
                        del tables[table][i]
                views = pick("product_views", "user_id")
                for i in views:
                    tables["product_views"][i]["user_id"] = None
                row.append(len(views))
                del tables["shop_users"][target]
                outcome = "DELETED"
        else:
            outcome = "NOT_FOUND"
        out[seq] = (outcome, *row)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_newsletter_list_equals_one_at_a_time(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    shop = Shop(spark, root)
    names = ["is_subscribed", "subscribed_at", "unsubscribed_at", "created_at", "updated_at"]
    model = {r.email: [r[n] for n in names] for r in shop.newsletters.collect()}
    asked = shop.once("request_log").filter("method = 'POST' and path = '/extras/newsletter'").orderBy("seq")
    for r in asked.collect():
        try:
            body = json.loads(r.body or "")
        except ValueError:
            continue
        email = body.get("email") if isinstance(body, dict) else None
        if not isinstance(email, str) or not email:
            continue
        if email not in model:
            model[email] = [True, r.request_ts, None, r.request_ts, r.request_ts]
        elif model[email][0] is False:
            model[email] = [True, model[email][1], None, model[email][3], r.request_ts]
    found = changes.update_newsletter_subscribers_job(spark, root).collect()
    assert len(found) == len(model)
    assert {r.email: [r[n] for n in names] for r in found} == model


def test_outcome_summary_adds_up(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    summary = {(r.channel, r.outcome): r for r in orders.order_outcome_summary_job(spark, root).collect()}
    run = orders.process_order_requests_job(spark, root).groupBy("channel", "outcome").agg(
        F.count("*").alias("n"), F.sum("total_amount").alias("total")).collect()
    assert {k: r.requests for k, r in summary.items()} == {(r.channel, r.outcome): r.n for r in run}
    for r in run:
        if r.outcome == "ACCEPTED":
            assert summary[r.channel, r.outcome].amount == (r.total or Decimal(0))
