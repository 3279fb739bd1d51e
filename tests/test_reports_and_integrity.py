"""Approximate figures within their bounds, integrity reports, exports,
snapshots and plan shape."""

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

from bazaar.operators import reports
from bazaar.plans import reads
from bazaar.sources import snapshot
from bazaar.sources.tables import Shop
from tests import models as M
from tests.test_cases import table


def test_order_total_quantiles_rank_bounds(spark, sf):
    orders = M.rows(sf, "shop_orders")
    by_month = {}
    for o in orders:
        month = o["created_at"].astimezone(dt.timezone.utc).date().replace(day=1)
        by_month.setdefault(month, []).append(o["total_amount"])
    got = reads.approx_order_total_quantiles_job(spark, sf).collect()
    assert {r.month for r in got} == set(by_month)
    for r in got:
        totals = sorted(by_month[r.month])
        n = len(totals)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, t in enumerate(totals) if t == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_snapshot_published_together(spark, sf):
    shop = Shop(spark, sf)
    root = tempfile.mkdtemp(prefix="run-")
    snapshot.publish({"categories": shop.categories, "blogs": shop.blogs}, root, "v1")
    assert snapshot.read_published(spark, root, "v1", "blogs").count() == shop.blogs.count()
    assert os.path.isdir(os.path.join(root, "_published", "v1"))


def test_dashboard_scans_each_table_once(spark, sf):
    plan = reads.dashboard_kpis_job(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2


def test_read_jobs_use_no_python(spark, sf):
    for name in ("browse_products", "search_products", "order_history", "view_sessions",
                 "daily_product_views", "dashboard_kpis", "wishlist_contents"):
        plan = getattr(reads, f"{name}_job")(spark, sf)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_ledger_positions_are_dense(spark, sf):
    rows = reads.order_ledger_job(spark, sf).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    first = min(rows, key=lambda r: r.position)
    assert first.created_at == max(r.created_at for r in rows)
    assert all(r.page == (r.position + 19) // 20 for r in rows)


def test_month_is_utc(spark):
    o = table(spark, "shop_orders", [dict(id="o1", user_id="u", status="pending",
                                          total_amount=Decimal("1.00"), payment_status="paid",
                                          payment_method="cod", address_id="a",
                                          created_at=dt.datetime(2025, 5, 31, 23, 59, 59))])
    row = reports.monthly_revenue(o).collect()[0]
    assert row.month == dt.date(2025, 5, 1)
