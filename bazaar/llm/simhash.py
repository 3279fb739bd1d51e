"""SimHash near-duplicate groups, with candidates from Golay-code fuzzy hashing.

A text's fingerprint has 64 bits, cut into three segments.  If two fingerprints differ in at
most four bits, two of the three segments together differ in at most two, so some value
lies within one bit of both.  Each fingerprint therefore emits, for every pair of segments, the
Golay codewords that it and its one-bit neighbours decode to; fingerprints within reach meet
under a common key and are verified by their exact distance.

Null and empty texts have fingerprint zero.  Repeated rows come back as often as they came in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.components import component_labels

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width; a Golay word has 23 bits
GENERATOR = 0b110001110101  # of the (23, 12) Golay code
LARGEST_DISTANCE = 4


def _remainder(words: np.ndarray) -> np.ndarray:
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GENERATOR << (bit - 11))
    return rest


def _error_patterns() -> np.ndarray:
    """The error of up to three bits behind each of the 2048 remainders."""
    ones = [0] + [1 << i for i in range(23)]
    errors = np.array(sorted({a ^ b ^ c for a in ones for b in ones for c in ones if len({a, b, c} - {0}) == bin(a ^ b ^ c).count("1")}))
    table = np.zeros(2048, np.int64)
    table[_remainder(errors)] = errors
    return table


ERRORS = _error_patterns()


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword within three bits of each 23-bit word."""
    return (words ^ ERRORS[_remainder(words)]) >> 11


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of each fingerprint: (row of the fingerprint, key)."""
    rows, keys = [], []
    parts = [((fingerprints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    own = [nearest_codeword(part) for part in parts]
    near = [np.stack([nearest_codeword(part ^ (1 << i)) for i in range(width)], axis=1) for part, (_, width) in zip(parts, SEGMENTS)]
    for pair, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
        found = np.concatenate([
            ((own[a] << 12) | own[b])[:, None],
            (near[a] << 12) | own[b][:, None],
            (own[a][:, None] << 12) | near[b],
        ], axis=1)
        found.sort(axis=1)
        fresh = np.ones(found.shape, bool)
        fresh[:, 1:] = found[:, 1:] != found[:, :-1]
        rows.append(np.nonzero(fresh)[0])
        keys.append(found[fresh] | (pair << 24))
    return np.concatenate(rows), np.concatenate(keys)


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority vote, bit by bit, over the hashes of the word shingles."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z change, only ASCII space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    votes, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    spans = list(zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()))
    for at in range(0, len(spans), 8192):
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans[at : at + 8192]], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(spans), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 4, row: Column | None = None) -> DataFrame:
    """doc_id and the fingerprint, as a signed long, of each whole text; with `row`, a long, also that as row_id."""
    more = [] if row is None else [row.alias("row_id")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle) for text in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints), *batch.columns[2:]], ["doc_id", "fingerprint", *batch.schema.names[2:]])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *more).mapInArrow(run, "doc_id long, fingerprint long" + ", row_id long" * len(more))


def near_links(prints: DataFrame, distance: int = LARGEST_DISTANCE) -> DataFrame:
    """Pairs of distinct fingerprints (node, fingerprint) at most `distance` bits apart, by node."""
    if not 0 <= distance <= LARGEST_DISTANCE:
        raise ValueError(f"distance must be 0 to {LARGEST_DISTANCE}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                node, bits = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                rows, keys = fuzzy_keys(bits.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(node[rows]), pa.array(bits[rows])], ["key", "node", "bits"])

    keyed = prints.select("node", "fingerprint").mapInArrow(run, "key long, node long, bits long")
    a, b = keyed.alias("a"), keyed.alias("b")
    close = (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node")) & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= distance)
    return a.hint("merge").join(b, close).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = LARGEST_DISTANCE) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id reachable over near links."""
    prints = with_fingerprints(docs, shingle).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    labels = component_labels(near_links(nodes, distance))
    classes = nodes.join(labels, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The row with the smallest doc_id of each near-duplicate group; one without doc_id only if no row of the group has one.

    Rows are told apart by doc_id and a hash of all columns, so different texts may share a doc_id.
    """
    row_id = F.xxhash64(*docs.columns)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("first_doc"), F.col("row_id").alias("first_row"))
    nodes = with_fingerprints(docs, row=row_id).groupBy("fingerprint").agg(F.min(row).alias("row"))
    nodes = nodes.select(F.col("fingerprint").alias("node"), "fingerprint", "row").checkpoint()
    groups = nodes.join(component_labels(near_links(nodes)), "node", "left").groupBy(F.coalesce("component", "node")).agg(F.min("row").alias("row"))
    rows = docs.withColumn("_row", row_id).join(groups.select("row.*"), F.col("doc_id").eqNullSafe(F.col("first_doc")) & (F.col("_row") == F.col("first_row")), "left_semi")
    return rows.dropDuplicates(["doc_id", "_row"]).select(*docs.columns)
