"""Mixing sources to target weights by Pfair scheduling.

Each source's documents form blocks.  Block k of a source with weight w may run from slot
floor(k / w) and must be done by slot ceil((k + 1) / w); the open block with the earliest deadline
runs first.  So at every slot each source is less than one block from its weight, however long the
mix is.  Weights are compared as whole numbers without rounding.

The plan has one row for each slot, that is for one block.  A slot depends on all slots before
it, so one task writes the plan, in small parts; documents meet it in a join.

Blocks are single documents up to PLANNED rows and grow with the table up to BLOCK, so that the first
block of a very small source doesn't draw the mix out.

The mix is as long as it takes to use every document; documents of sources with more weight than rows
come again, numbered by `pass`.  A null source is a source of its own.  Sources without weight are
left out.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import stored

BLOCK = 32  # documents at most
BUCKETS = 1024  # parts that a source is numbered in
PART = 50_000  # slots that are planned at a time
PLANNED = 1_000_000  # slots up to which a block is a single document


def whole_weights(weights: list[float]) -> list[int]:
    """Whole numbers in exactly the proportions of the weights."""
    if any(not 0 <= w < math.inf for w in weights):
        raise ValueError("weights must be finite and not negative")
    exact = [Fraction(w) for w in weights]
    scale = math.lcm(*(x.denominator for x in exact))
    return [int(x * scale) for x in exact]


def planned(weights: list[int], blocks: list[int]) -> Iterator[tuple[int, int]]:
    """(source, block) of each slot, until every source has had its number of blocks."""
    total = sum(weights)
    deadline = lambda s, k: -(-(k + 1) * total // weights[s])
    ready = [(deadline(s, 0), s, 0) for s, w in enumerate(weights) if w]
    heapq.heapify(ready)
    later: list[tuple[int, int, int]] = []  # by release
    unfinished = sum(blocks[s] > 0 for _, s, _ in ready)
    slot = 0
    while unfinished:
        while later and later[0][0] <= slot:
            _, s, k = heapq.heappop(later)
            heapq.heappush(ready, (deadline(s, k), s, k))
        _, s, k = heapq.heappop(ready)
        yield s, k
        unfinished -= k + 1 == blocks[s]
        slot += 1
        heapq.heappush(later, ((k + 1) * total // weights[s], s, k + 1))


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None, exponent: float = 0.8, block: int | None = None) -> DataFrame:
    """docs with the columns pass, block and slot; by default a source weighs its row count to the power `exponent`."""
    spark = docs.sparkSession
    part = F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS))
    counts = docs.groupBy(F.col("source").alias("of"), part.alias("bucket")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("of").orderBy("bucket")) - F.col("n")
    counts = counts.select("of", F.col("bucket").alias("of_bucket"), before.alias("before"), F.sum("n").over(Window.partitionBy("of")).alias("rows")).checkpoint()
    sizes = sorted(((r.of, r.rows) for r in counts.select("of", "rows").distinct().collect()), key=str)  # one row a source
    block = block or max(1, min(BLOCK, sum(n for _, n in sizes) // PLANNED))
    shares = whole_weights([(weights or {}).get(s, 0.0) if weights is not None else n**exponent for s, n in sizes])
    total = sum(shares)
    if not total:
        return docs.select("*", F.lit(0).cast("long").alias("pass"), F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("slot")).limit(0)
    blocks = [-(-n // block) for _, n in sizes]
    longest = max(-(-b * total // w) for b, w in zip(blocks, shares) if w)
    most = [-(-longest * w // total) for w in shares]  # blocks that a source can have by then
    turns = spark.createDataFrame([(name, s, -(-most[s] * block // n)) for s, (name, n) in enumerate(sizes) if shares[s]], "name string, turn int, passes long")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            slots, at = planned(shares, blocks), 0
            while some := list(itertools.islice(slots, PART)):
                own, k = zip(*some)
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), pa.array(k, pa.int64()), pa.array(range(at, at + len(some)), pa.int64())], ["of_turn", "of_block", "slot"])
                at += len(some)

    slots = stored(spark.range(1, numPartitions=1).mapInArrow(plan, "of_turn int, of_block long, slot long"))

    # The places are found on narrow rows, so that texts only move to meet them and into their final order.
    until = F.sum("copies").over(Window.partitionBy("source", part).orderBy("doc_id"))
    rows = docs.groupBy("source", "doc_id").agg(F.count("*").alias("copies")).withColumns({"_bucket": part, "_until": until})
    rows = rows.join(F.broadcast(turns), F.col("source").eqNullSafe(F.col("name")))
    rows = rows.join(counts, F.col("source").eqNullSafe(F.col("of")) & (F.col("_bucket") == F.col("of_bucket")))
    rows = rows.select("*", F.posexplode(F.sequence(F.col("_until") - F.col("copies"), F.col("_until") - 1)).alias("copy", "_place"))
    rows = rows.withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.col("passes") - 1)))
    rows = rows.withColumn("block", F.floor((F.col("before") + F.col("_place") + F.col("pass") * F.col("rows")) / block))
    rows = rows.join(slots, (F.col("turn") == F.col("of_turn")) & (F.col("block") == F.col("of_block")))
    key = F.struct("source", "doc_id").alias("_of")
    uses = rows.groupBy(key).agg(F.collect_list(F.struct("copy", "pass", "block", "slot")).alias("_uses"))
    found = docs.select("*", key).join(uses, "_of").withColumn("_copy", F.row_number().over(Window.partitionBy("_of").orderBy("_of")) - 1)
    own = F.filter("_uses", lambda use: use["copy"] == F.col("_copy"))
    return found.select(*docs.columns, F.explode(own).alias("_use")).select(*docs.columns, "_use.pass", "_use.block", "_use.slot")


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """The mix with the columns of docs; its files, read in turn, have the slots in order."""
    return mix(docs).repartitionByRange("slot").sortWithinPartitions("slot", "doc_id").select(*docs.columns)
