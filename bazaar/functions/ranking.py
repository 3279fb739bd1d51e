"""Ordering helpers: positions over whole tables and sorted nested arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import checkpoint_root


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows of ``df`` 1..n in ``order`` without a single-partition window.

    The sort is range-partitioned across the cluster and materialised with a
    reliable checkpoint, so partitions and their row order are fixed; each row
    then gets (rows in earlier partitions) + (its index in its partition) + 1.
    Only one count per partition is aggregated, never the rows themselves.
    """
    checkpoint_root(df.sparkSession)
    frozen = df.orderBy(*order).checkpoint(eager=True)
    tagged = frozen.withColumn("_mid", F.monotonically_increasing_id())
    tagged = (tagged.withColumn("_pid", F.shiftright("_mid", 33))
              .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    per_part = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_part.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_pid", "_offset")
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_idx") + 1).cast("long"))
            .drop("_mid", "_pid", "_idx", "_offset"))


def sorted_structs(values: Column, *fields: str) -> Column:
    """``array_sort`` of collected structs, then keep only ``fields``.

    Collect ``struct(sort keys..., payload...)`` and sort it; the struct's
    field order is the sort order.
    """
    arr = F.array_sort(values)
    return F.transform(arr, lambda s: F.struct(*[s[f].alias(f) for f in fields]))


def position_within(partition: list[str], order: list[Column]) -> Column:
    """1-based position within a partition key, in ``order``."""
    return F.row_number().over(Window.partitionBy(*partition).orderBy(*order))


def slice_cuts(df: DataFrame, order: str, slices: int = 64) -> list[int]:
    """Values of the long column ``order`` that cut the rows into slices of about equal row counts."""
    found = df.agg(F.percentile_approx(order, [i / slices for i in range(1, slices)])).first()[0]
    return sorted(set(found or ()))


def prefix_sums(df: DataFrame, keys: list[str], order: str, values: dict[str, Column],
                within: list[Column] | None = None, cuts: list[int] | None = None,
                latest: bool = False) -> DataFrame:
    """Add, for each row, the sum of each of ``values`` over the rows with the
    same ``keys`` that come before it (0 when there is none), or, with
    ``latest``, the largest value (null when there is none).

    Rows are ordered by the long column ``order`` (unique within a key), or,
    when ``within`` is given, by those columns, of which ``order`` must be a
    non-decreasing function (rows tied on ``order`` are then ordered by
    ``within``).  A two-level scan, so that one key holding a large share of
    the rows is spread over many tasks: rows are cut into slices of ``order``
    with about as many rows each; slice totals are combined per key before they
    move; a window over the (few) slices of a key gives each slice's offset; and
    a window inside each (key, slice) adds the rows before it.  ``cuts`` may be
    passed when already known.
    """
    combine, empty = (F.max, F.lit(None)) if latest else (F.sum, F.lit(0))
    join = (lambda a, b: F.greatest(a, b)) if latest else (lambda a, b: a + b)
    if cuts is None:
        cuts = slice_cuts(df, order)
    above = [(F.col(order) > cut).cast("int") for cut in cuts]
    while len(above) > 1:  # added in pairs, which keeps the expression flat
        above = [sum(above[i + 1:i + 2], above[i]) for i in range(0, len(above), 2)]
    tagged = df.withColumn("_slice", above[0] if above else F.lit(0))
    totals = tagged.groupBy(*keys, "_slice").agg(
        *[combine(v).alias(f"_total_{name}") for name, v in values.items()])
    over_slices = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_slice", *[
        F.coalesce(combine(f"_total_{name}").over(over_slices), empty).alias(f"_offset_{name}")
        for name in values])
    inside = Window.partitionBy(*keys, "_slice").orderBy(*(within or [F.col(order)])).rowsBetween(
        Window.unboundedPreceding, -1)
    joined = tagged.join(offsets, [*keys, "_slice"])
    for name, v in values.items():
        joined = joined.withColumn(
            name, join(F.col(f"_offset_{name}"), F.coalesce(combine(v).over(inside), empty)))
    return joined.drop("_slice", *[f"_offset_{name}" for name in values])


def scalable_position(df: DataFrame, keys: list[str], order: str, within: list[Column],
                      name: str = "position") -> DataFrame:
    """1-based position within ``keys`` in the order ``within``, computed with
    ``prefix_sums`` so a key holding a large share of the rows (a very busy
    customer) is numbered by many tasks.  ``order`` is a long column that is
    non-decreasing along ``within``."""
    counted = prefix_sums(df, keys, order, {"_before": F.lit(1)}, within)
    return counted.withColumn(name, (F.col("_before") + 1).cast("int")).drop("_before")
