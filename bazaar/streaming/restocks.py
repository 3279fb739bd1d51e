"""Restock detection and the back-in-stock outbox as a stream.

The stock-change feed (seq, product_id, new_stock, name) is read as a file
stream.  Each product's last applied stock and seq are kept in state by
``applyInPandasWithState``; a change at or below the stored seq is a replay
and is ignored.  The outbox is written per micro-batch, keyed by
notification id: a notification already in the outbox is never written again,
so replays and later restocks of the same product add no message.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bazaar.operators.restocks import restock_alerts
from bazaar.session import stored
from bazaar.sources.snapshot import read_if_written

FEED_SCHEMA = "seq bigint, product_id string, new_stock int, name string"
RESTOCK_SCHEMA = "seq bigint, product_id string, old_stock int, new_stock int, name string"
STATE_SCHEMA = "last_stock int, last_seq bigint"


def _restocks_of_product(key: tuple, batches: Iterator[pd.DataFrame],
                         state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply one product's changes of a micro-batch in seq order.

    Most products have one or two changes, so plain rows are far faster than frames."""
    changes = sorted((row for part in batches for row in zip(*(part[c] for c in ("seq", "new_stock", "name", "start_stock")))),
                     key=itemgetter(0))
    stock = None
    if state.exists:
        stock, last_seq = state.get
        changes = [row for row in changes if row[0] > last_seq]
    if not changes:
        return
    if stock is None:
        stock = changes[0][3]
    hits = []
    for seq, new_stock, name, _ in changes:
        if stock == 0 and new_stock > 0:
            hits.append((seq, key[0], stock, new_stock, name))
        stock = new_stock
    state.update((int(stock), int(changes[-1][0])))
    if hits:
        yield pd.DataFrame(hits, columns=["seq", "product_id", "old_stock", "new_stock", "name"])


def restock_stream(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Streaming restocks from a streaming stock-change feed."""
    # Ship the per-product function by value so Python workers need not
    # have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    start = products.select(F.col("id").alias("product_id"), F.col("stock").alias("start_stock"))
    return (feed.join(start, "product_id")
            .groupBy("product_id")
            .applyInPandasWithState(_restocks_of_product, RESTOCK_SCHEMA, STATE_SCHEMA,
                                    "append", GroupStateTimeout.NoTimeout))


def start_restock_pipeline(spark: SparkSession, feed_dir: str, products: DataFrame,
                           notifications: DataFrame, users: DataFrame, out_dir: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run restock detection and the outbox over the feed folder.

    Each micro-batch writes its restocks to out_dir/restocks/batch=<id> and
    its new messages to out_dir/outbox/batch=<id>; a replayed batch
    rewrites its own folders and skips notifications other batches sent."""
    feed = (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1)
            .parquet(feed_dir))
    restocks = restock_stream(feed, products)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint()
        batch.write.mode("overwrite").parquet(f"{out_dir}/restocks/batch={batch_id}")
        alerts = restock_alerts(batch, notifications, users)
        sent = _sent_before(spark, f"{out_dir}/outbox", batch_id)
        if sent is not None:
            alerts = alerts.join(sent, "notification_id", "left_anti")
        alerts.write.mode("overwrite").parquet(f"{out_dir}/outbox/batch={batch_id}")

    writer = (restocks.writeStream.outputMode("append").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _sent_before(spark: SparkSession, outbox: str, batch_id: int):
    sent = read_if_written(spark, outbox)
    return None if sent is None else sent.filter(F.col("batch") != batch_id).select("notification_id")


def read_restocks(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/restocks").drop("batch")


def read_outbox(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/outbox").drop("batch")


def write_feed(changes: DataFrame, feed_dir: str, chunks: int = 4) -> None:
    """Write a stock-change feed in seq order as ``chunks`` files, one after
    the other, so a file stream takes them in seq order."""
    ordered = stored(changes.select("seq", "product_id", "new_stock", "name"))
    bounds = ordered.approxQuantile("seq", [i / chunks for i in range(1, chunks)], 0.0)
    edges = [None] + sorted(set(bounds)) + [None]
    for lo, hi in zip(edges, edges[1:]):
        part = ordered
        if lo is not None:
            part = part.filter(F.col("seq") > lo)
        if hi is not None:
            part = part.filter(F.col("seq") <= hi)
        part.coalesce(1).write.mode("append").parquet(feed_dir)
