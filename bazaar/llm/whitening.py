"""Whitening of embeddings over their distinct values.

An entry c counts as the whole number floor(64 * c) + 1000000, so that equal vectors can be grouped
and sums are exact.  Each distinct vector is kept once with the number of its copies; its weight in
the fit is one, or that number.  The covariance is a weighted product of centred vectors, summed over
tasks.  Each distinct vector is whitened once, and the rows of the table are joined back to it.  Vectors
that more than one in HOT rows share are few, so they are joined by broadcast and no task gets all copies.

Vectors that are null or empty, hold null or non-finite entries, or have another length than most,
are left out.  Entries beyond 2^53 count as 2^53.  Components without variance can't be whitened and
are left out, so a table with one distinct vector, or none, has no rows.  Repeated ids stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.components import saved

SCALE, SHIFT = 64, 1_000_000
LIMIT = 2.0**53
HOT = 200
SMALL = 1 << 20  # distances up to which squares of thousands of entries fit in 64 bits


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and x, the whole numbers of each usable vector."""
    entries = F.col("embedding").cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    whole = F.transform(entries, lambda c: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(c * SCALE).cast("double"))).cast("long") + SHIFT)
    return vectors.where(usable & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long"), whole.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact weighted sums of each dimension."""
    total = 0
    for part in _parts(batches):
        total = total + (_matrix(part["x"]).astype(object) * part["weight"].to_numpy().astype(object)[:, None]).sum(axis=0)
    if not isinstance(total, int):
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(map(Decimal, total), pa.decimal128(38, 0))], ["dimension", "total"])


def _product(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Sum of the given matrices, one row an entry."""
    total = sum(matrices)
    if not np.isscalar(total):
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())], ["i", "j", "value"])


def _matrix_sum(parts: DataFrame, size: int) -> np.ndarray:
    """The size x size matrix whose entries' parts are given; its size depends on the vectors' length alone."""
    found = parts.groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros((size, size))
    total[found["i"].to_numpy(), found["j"].to_numpy()] = found["value"].to_numpy()
    return total


class Centre:
    """Exact distances from the mean total / n."""

    def __init__(self, totals: list[int], n: int):
        self.n = n
        self.whole = np.array([total // n for total in totals], np.int64)
        self.rest = [total % n for total in totals]

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - np.array(self.rest, float) / self.n

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of (n * x - total)^2 over the dimensions, exact; null where it doesn't fit in 64 bits."""
        y = x - self.whole
        rest = np.array(self.rest, object)
        if np.abs(y).max(initial=0) >= SMALL:
            y = y.astype(object)
        squares = (y * y).sum(axis=1).astype(object)
        crossed = (y.astype(object) * rest).sum(axis=1) if self.n * y.shape[1] >= 1 << 42 else (y * rest.astype(np.int64)).sum(axis=1).astype(object)
        found = self.n * self.n * squares - 2 * self.n * crossed + (rest * rest).sum()
        return [value if value < 1 << 63 else None for value in found.tolist()]


def whiten(vectors: DataFrame, components: int = 16, count_copies: bool = False) -> DataFrame:
    """Whitened values of each usable vector, one row a component, numbered from 1 by falling variance.

    vec_id, component, n (the fit's total weight), deviation (squared distance of n times the vector
    from the fit's sum), whitened, explained (the component's share of the variance) and identity_error
    (the largest entry of the whitened vectors' covariance less the identity).
    """
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = whole_vectors(vectors)
    weight = F.count("*") if count_copies else F.lit(1).cast("long")
    distinct = saved(rows.groupBy("x").agg(F.count("*").alias("copies"), weight.alias("weight")))
    usual = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("rows"), F.sum("weight").alias("n")).orderBy(F.desc("rows"), "length").first()
    nothing = vectors.sparkSession.createDataFrame([], columns)
    if not usual:
        return nothing
    n, length = usual.n, usual.length
    distinct = distinct.where(F.size("x") == length)
    totals = distinct.select("x", "weight").mapInArrow(_sums, "dimension int, total decimal(38,0)").groupBy("dimension").agg(F.sum("total").alias("total"))
    centre = Centre([int(r.total) for r in totals.orderBy("dimension").collect()], n)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centred = ((centre.centred(_matrix(part["x"])), part["weight"].to_numpy()) for part in _parts(batches))
        return _product((y * weight[:, None]).T @ y for y, weight in centred)

    covariance = _matrix_sum(distinct.select("x", "weight").mapInArrow(spread, "i int, j int, value double"), length) / n
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1], axes[:, ::-1]
    kept = min(components, int((variances > variances[0] * length * 1e-12).sum()))
    if not kept:
        return nothing
    projection = axes[:, :kept] / np.sqrt(variances[:kept])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            x = _matrix(part["x"])
            values = centre.centred(x) @ projection
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, kept), pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([part["x"], part["copies"], part["weight"], pa.array(centre.deviations(x), pa.int64()), lists], ["x", "copies", "weight", "deviation", "values"])

    whitened = saved(distinct.mapInArrow(project, "x array<long>, copies long, weight long, deviation long, values array<double>"))

    def spread_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centred = ((_matrix(part["values"]), part["weight"].to_numpy()) for part in _parts(batches))
        return _product((z * weight[:, None]).T @ z for z, weight in centred)

    identity = _matrix_sum(whitened.select("values", "weight").mapInArrow(spread_again, "i int, j int, value double"), kept) / n
    error = float(np.abs(identity - np.eye(kept)).max())

    hot = F.broadcast(whitened.where(F.col("copies") * HOT > usual.rows))
    usual_ones = rows.join(hot, "x", "left_anti").join(whitened, "x")
    found = rows.join(hot, "x").unionByName(usual_ones)
    shares = F.array(*map(F.lit, (variances[:kept] / np.trace(covariance)).tolist()))
    return found.select("vec_id", "deviation", F.posexplode("values").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", shares[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))
