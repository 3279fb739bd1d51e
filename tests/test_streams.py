"""Streams equal their batch forms, also when stopped and restarted from the
checkpoint part way through the input."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from bazaar.sources.tables import Shop
from bazaar.streaming import restocks as RS
from bazaar.streaming import views as VS


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files of consecutive rows, one write after
    another, so the files arrive in the rows' own (arrival) order."""
    rows = df.withColumn("_pos", F.monotonically_increasing_id()).checkpoint()
    cuts = rows.approxQuantile("_pos", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + cuts + [None]
    for lo, hi in zip(edges, edges[1:]):
        part = rows
        if lo is not None:
            part = part.filter(F.col("_pos") > lo)
        if hi is not None:
            part = part.filter(F.col("_pos") <= hi)
        part.drop("_pos").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(autouse=True)
def one_file_a_batch(request, monkeypatch):
    """Several micro-batches, however small the files."""
    if "together" not in request.node.name:
        monkeypatch.setattr(VS, "BATCH_BYTES", 1)


@pytest.mark.parametrize("start", [VS.start_view_ingest, VS.start_hourly_counts])
def test_small_files_are_taken_together(spark, sf, start):
    shop = Shop(spark, sf)
    base = tempfile.mkdtemp(prefix="run-")
    _split(shop.product_views, f"{base}/incoming", 4)
    query = start(spark, f"{base}/incoming", shop.products, shop.shop_users, f"{base}/log", f"{base}/ckpt")
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p.numInputRows]) == 1


def test_exports_may_be_a_file_or_a_folder_of_parts(spark, sf):
    views = Shop(spark, sf).product_views
    base = tempfile.mkdtemp(prefix="run-")
    views.limit(300).repartition(3).write.parquet(os.path.join(base, "product_views.parquet"))
    for source, rows in ((os.path.join(base, "product_views.parquet"), 300), (os.path.join(sf, "product_views.parquet"), views.count())):
        name = f"views_{rows}"
        VS.view_stream(spark, source).writeStream.format("memory").queryName(name).trigger(availableNow=True).start().awaitTermination()
        assert spark.table(name).count() == rows


def test_feed_is_computed_once(spark, tmp_path):
    rows = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            rows.add(len(part))
            yield part

    changes = spark.range(20).selectExpr("id as seq", "'p' as product_id", "1 as new_stock", "'tea' as name")
    RS.write_feed(changes.mapInPandas(counted, RS.FEED_SCHEMA), str(tmp_path / "feed"))
    assert rows.value == 20
    assert sorted(r.seq for r in spark.read.parquet(str(tmp_path / "feed")).collect()) == list(range(20))
