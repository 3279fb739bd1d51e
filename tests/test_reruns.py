"""A second run over the snapshots of the first adds no order and no alert."""

import datetime as dt

from pyspark.sql import functions as F

from bazaar.plans import orders
from bazaar.session import work_dir
from bazaar.sources import snapshot
from bazaar.streaming import views as view_streams


def _rows(tables, names):
    return {name: sorted(map(str, tables[name].collect())) for name in names}


def test_orders_are_taken_once(spark, data_root):
    kept = work_dir(spark, "test-orders")
    names = ["shop_orders", "order_items", "products", "shop_users"]
    first = orders.process_order_requests_job(spark, f"{data_root}/sf0.001", kept)
    outcomes, before = sorted(first.collect()), _rows(snapshot.published_tables(spark, kept, "orders"), names)
    assert any(r.outcome == "ACCEPTED" for r in outcomes)
    again = orders.process_order_requests_job(spark, f"{data_root}/sf0.001", kept)
    assert sorted(again.collect()) == outcomes
    assert _rows(snapshot.published_tables(spark, kept, "orders"), names) == before


def test_republishing_leaves_readers_their_tables(spark):
    kept = work_dir(spark, "test-publish")
    snapshot.publish({"a": spark.range(3)}, kept, "v")
    reader = snapshot.read_published(spark, kept, "v", "a")
    snapshot.publish({"a": spark.range(5)}, kept, "v")
    assert reader.count() == 3 and snapshot.read_published(spark, kept, "v", "a").count() == 5


def test_views_exactly_72_hours_late_count(spark):
    folder, at = work_dir(spark, "test-late"), dt.datetime(2025, 5, 10, 12)
    products = spark.createDataFrame([("p",)], "id string")
    users = spark.createDataFrame([("u",)], "id string")
    for i, when in enumerate([at, at - dt.timedelta(hours=72), at - dt.timedelta(hours=72)]):
        event = spark.createDataFrame([(f"e{i}", "p", "u", when)], "id string, product_id string, user_id string, viewed_at timestamp")
        event.coalesce(1).write.mode("append").parquet(f"{folder}/in")
        view_streams.start_hourly_counts(spark, f"{folder}/in", products, users, f"{folder}/out", f"{folder}/state").awaitTermination()
    assert view_streams.read_hourly_counts(spark, f"{folder}/out").agg(F.sum("views")).first()[0] == 3
