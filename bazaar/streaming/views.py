"""Product-view streams: the view-log ingest and hourly view counts.

Both read the raw view events as a file stream and join them to the current
product and user tables (stream-static semi joins).  Both sinks are
idempotent per micro-batch, so a query stopped at any point and restarted
from its checkpoint ends with the same content as an uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaar.operators.views import append_view_log, kept_views
from bazaar.sources.tables import SCHEMAS

LATENESS = "73 hours"  # events may come 72 hours late, and rows at the watermark itself are dropped
BATCH_BYTES = 256 << 20  # files that one micro-batch takes


def view_stream(spark: SparkSession, source: str) -> DataFrame:
    """Raw view events as a stream from ``source``, a file or a folder of part files, taken in arrival order.

    A micro-batch takes files of up to BATCH_BYTES together, as each one reads the product and user tables anew."""
    folder, name = source.rstrip("/").rsplit("/", 1)
    # As a pattern of one name: file streams take a plain path for a folder.
    return (spark.readStream.schema(SCHEMAS["product_views"]).option("maxBytesPerTrigger", BATCH_BYTES)
            .parquet(f"{folder}/{{{name}}}"))


def start_view_ingest(spark: SparkSession, source: str, products: DataFrame, users: DataFrame,
                      sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stream view events into the view log at ``sink`` (partitioned by
    view_date).  No event is dropped for lateness; ids already in the log are
    skipped, so replayed micro-batches add nothing twice."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_view_log(kept_views(batch, products, users), sink)

    writer = (view_stream(spark, source).writeStream
              .foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hourly_view_counts(events: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Streaming hourly counts per product by event time.

    The watermark stays behind the 72 hours that events may be late, so none
    of them is dropped; redelivered copies (same id, same viewed_at) are
    removed with state that the watermark bounds."""
    known = (events.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi"))
    anonymous = known.filter(F.col("user_id").isNull())
    logged = known.filter(F.col("user_id").isNotNull()).join(
        users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    return (anonymous.unionByName(logged)
            .withWatermark("viewed_at", LATENESS)
            .dropDuplicates(["id", "viewed_at"])
            .groupBy(F.window("viewed_at", "1 hour").alias("w"), "product_id")
            .agg(F.count(F.lit(1)).alias("views"))
            .select("product_id", F.col("w.start").alias("window_start"), "views"))


def start_hourly_counts(spark: SparkSession, source: str, products: DataFrame, users: DataFrame,
                        sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain hourly counts: each micro-batch writes the windows it updated
    (their full running counts) under sink/batch=<id>; a replayed batch
    rewrites the same folder.  ``read_hourly_counts`` keeps the latest value
    per window."""
    counts = hourly_view_counts(view_stream(spark, source),
                                products, users)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current count per (product, hour): the value of the latest batch."""
    updates = spark.read.parquet(sink)
    return (updates.groupBy("product_id", "window_start")
            .agg(F.max_by("views", "batch").alias("views")))
