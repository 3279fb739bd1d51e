"""Requests that wait for one another, split into groups that a single pass decides.

Rules that depend on the outcome of earlier requests can be taken one request at a time as long as
few requests are concerned.  ``decide`` hands each group of linked requests to one task, which walks
it in order, together with other small groups; groups of more than ONE_PASS rows are left to the caller.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import stored

ONE_PASS = 50_000  # rows that one task decides in order
TOGETHER = 10_000  # rows of small groups that one call takes, about


def linked_groups(links: DataFrame) -> DataFrame:
    """links (seq, key): the group of each seq, which is the smallest seq that shared keys lead to.

    Labels spread to all requests of a key, then each takes the label of its label, so that long
    chains need few repetitions."""
    links = stored(links.distinct())
    labels = links.select("seq", F.col("seq").alias("group")).distinct()
    while True:
        least = links.join(labels, "seq").groupBy("key").agg(F.min("group").alias("group"))
        near = stored(links.join(least, "key").groupBy("seq").agg(F.min("group").alias("group")))
        ahead = near.select(F.col("seq").alias("group"), F.col("group").alias("_next"))
        now = stored(near.join(ahead, "group").select("seq", F.col("_next").alias("group")))
        if now.join(labels.withColumnRenamed("group", "_was"), "seq").filter("group <> _was").isEmpty():
            return now
        labels = now


def decide(rows: DataFrame, links: Callable[[], DataFrame], walk: Callable[[pd.DataFrame], pd.DataFrame],
           schema: str, beside: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The outcome of every request (seq, ...) in ``rows`` whose group fits in one pass.

    ``walk`` takes the rows of one or more whole groups and gives the outcomes with the given schema.  Up to
    ONE_PASS rows count as one group; more are split by ``links`` (seq, key).  ``beside`` turns
    (seq, group) into further rows that a group needs."""
    total = rows.count()
    if total <= ONE_PASS:
        grouped = rows.withColumn("group", F.lit(0).cast("long"))
    else:
        grouped = rows.join(linked_groups(links()), "seq")
        # Most groups have a few rows only, for which a call of their own would take far longer than the walk.
        shared = -1 - F.pmod(F.xxhash64("group"), F.lit(-(-total // TOGETHER)))
        calls = grouped.groupBy("group").count().filter(F.col("count") <= ONE_PASS).select(
            "group", F.when(F.col("count") * 10 > TOGETHER, F.col("group")).otherwise(shared).alias("_call"))
        grouped = stored(grouped.join(calls, "group").drop("group").withColumnRenamed("_call", "group"))
    if beside is not None:
        grouped = grouped.unionByName(beside(grouped), allowMissingColumns=True)
    return stored(grouped.groupBy("group").applyInPandas(walk, schema))
