"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

A vector gets one more component that brings all to the same length, so that the largest inner
product is the least distance.  Each table cuts a few Gaussian projections into cells.  A query
visits cells in the order of their estimated chance to hold a near vector, until these chances
add up to SUCCESS; inner products in double precision rank what the tables' cells hold.

Vectors that are null, zero, of another length than most, or hold a null or non-finite component
take no part.  Equal vectors rank by vec_id.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

TABLES, PROJECTIONS, WIDTH = 2, 2, 0.9
NEAR, SUCCESS = 1.1, 0.85  # distance of a near vector, when all have length 1
ROWS = 200_000  # vectors, or queries, that meet in one task at most, about


def _hashes(dims: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(7)
    return random.standard_normal((TABLES, dims + 1, PROJECTIONS)), random.uniform(0, WIDTH, (TABLES, PROJECTIONS))


def _cell_key(table: int, cells: np.ndarray) -> np.ndarray:
    key = np.full(cells.shape[:-1], table, np.int64)
    for j in range(PROJECTIONS):
        key = key * 1000 + np.clip(cells[..., j], -499, 499) + 499
    return key


def own_cells(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The cell of each vector in each table."""
    unit = vectors / longest
    unit = np.hstack([unit, np.sqrt(np.maximum(0, 1 - (unit**2).sum(axis=1)))[:, None]])
    a, b = _hashes(vectors.shape[1])
    return np.stack([_cell_key(t, np.floor((unit @ a[t] + b[t]) / WIDTH).astype(np.int64)) for t in range(TABLES)], axis=1)


def visited_cells(query: np.ndarray) -> list[int]:
    """Cells of all tables, likeliest first, until their chances reach SUCCESS in each."""
    unit = np.append(query / np.linalg.norm(query), 0)
    a, b = _hashes(len(query))
    found = []
    for t in range(TABLES):
        at = (unit @ a[t] + b[t]) / WIDTH
        reach = math.ceil(4 * NEAR / WIDTH)
        options = []
        for x in at:
            cells = range(math.floor(x) - reach, math.floor(x) + reach + 1)
            below = [0.5 * math.erf((c - x) * WIDTH / NEAR / math.sqrt(2)) for c in [*cells, cells[-1] + 1]]
            options.append([(high - low, c) for c, low, high in zip(cells, below, below[1:])])
        ranked = sorted(((math.prod(p for p, _ in pick), [c for _, c in pick]) for pick in itertools.product(*options)), reverse=True)
        total = 0.0
        for chance, cells in ranked:
            found.append(int(_cell_key(t, np.array(cells))))
            total += chance
            if total >= SUCCESS:
                break
    return found


def best_of_cell(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best vectors of a cell for each query that visits it."""
    out = []
    if len(vectors) and len(queries):
        ids, x = vectors["vec_id"].to_numpy(), np.stack(vectors["vector"]).astype(float)
        for at in range(0, len(queries), 256):
            own = queries["vec_id"].to_numpy()[at : at + 256]
            scores = np.stack(queries["vector"][at : at + 256]).astype(float) @ x.T
            scores[own[:, None] == ids[None, :]] = -np.inf
            for i, row in enumerate(scores):
                use = np.arange(len(ids))
                if len(ids) > k:
                    use = np.nonzero(row >= np.partition(row, -k)[-k])[0]
                use = use[np.lexsort((ids[use], -row[use]))][:k]
                use = use[row[use] > -np.inf]
                out.append(pd.DataFrame({"query_id": own[i], "vec_id": ids[use], "score": row[use]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})


def nearest(embeddings: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the k nearest rows found for each query row."""
    vector = F.col("embedding").cast("array<double>")
    sound = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = embeddings.select("vec_id", vector.alias("vector"), is_query.alias("is_query")).where(sound)
    size = rows.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("square")).orderBy(F.desc("n"), "dims").first()
    dims, n, longest = (size.dims, size.n, math.sqrt(size.square)) if size else (0, 0, 1.0)
    rows = rows.where(F.size("vector") == dims)
    blocks = 1 + n // ROWS

    def place(queries: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                x = np.stack(batch.column(1).to_numpy(zero_copy_only=False))
                cells = [visited_cells(v) for v in x] if queries else own_cells(x, longest).tolist()
                at = np.repeat(np.arange(len(x)), [len(c) for c in cells])
                yield pa.RecordBatch.from_arrays([pa.array([c for own in cells for c in own], pa.int64()), batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at))], ["cell", "vec_id", "vector"])
        return run

    def side(part: DataFrame, queries: bool) -> DataFrame:
        """Blocks of vectors meet blocks of queries; each row goes to every block of the other side."""
        own, other = ("q", "v") if queries else ("v", "q")
        dealt = part.select("vec_id", "vector").mapInArrow(place(queries), "cell long, vec_id long, vector array<double>")
        return dealt.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("cell", "v", "q")

    met = side(rows, False).cogroup(side(rows.where("is_query"), True)).applyInPandas(lambda a, b: best_of_cell(a, b, k), "query_id long, vec_id long, score double")
    merged = met.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return merged.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
