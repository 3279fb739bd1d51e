"""Alignment of two tokenizers over a corpus, and how usual each pair of aligned tokens is.

Both tokenizers cut a text's bytes; places where both end a token bound the groups, and all tokens
of one side in a group are linked with all of the other.  How many documents hold an id pair is
counted with runs that spill to files: tasks sort the pairs of their documents by bucket of the first
id, first id, second id and document, and write them as zstd-packed runs.  The pair counts of a
bucket's runs meet in k-way heap merges, FAN runs at a time; as pairs lie in the order of their first
id, its largest count is known as soon as its pairs have passed.  Each run then streams its counts
back to its documents.

Frequent ids don't gather in one task: a run brings one count for a pair, however many documents
have it, and the way back takes FAN runs at a time.

Null and empty texts, and texts that a tokenizer changes, have no tokens, and zeros everywhere.
Every row counts as a document, rows without doc_id or with a repeated one too.  An empty table
gives no rows.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.components import saved
from bazaar.llm.vocabularies import merge_ranks

BUCKETS = 32  # by the first id; more for corpora whose distinct pairs of one bucket don't fit in memory
FAN = 64  # runs that a task merges
RUN_LINKS = 2_000_000  # after which a task writes a run
BATCH_BYTES = 2_000_000  # of texts that are aligned at once
ID_BITS, ROW_BITS = 18, 22  # of a token id and of a document's place in a run
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG = 200_000  # characters
WIDE = 4096  # links of a group from which equal ids are joined before they are paired
DOCUMENT = "run long, place long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
RUN = "bucket int, pairs binary, links binary"
SCHEMA = pa.schema([(name, pa.string() if kind == "string" else pa.binary() if kind == "binary" else pa.int32() if kind == "int" else pa.int64()) for name, kind in (column.split() for column in f"{DOCUMENT}, {RUN}".split(", "))])
COUNTED = pa.schema([("bucket", pa.int32()), ("run", pa.int64()), ("pairs", pa.binary())])


def packed(*columns: np.ndarray) -> bytes:
    """Columns of equal length as one zstd frame, each stored as differences."""
    steps = [np.diff(column.astype(np.int64), prepend=0) for column in columns]
    return zstandard.compress(np.concatenate(steps).tobytes(), 1)


def unpacked(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int64).reshape(columns, -1).cumsum(axis=1)


@lru_cache(2)
def _slow_encoder(path: str):
    library = tokenizers.Tokenizer.from_file(path)
    library.encode_special_tokens = True
    library.no_padding()
    library.no_truncation()
    return lambda text: library.encode(text, add_special_tokens=False).ids


class Side:
    """A tokenizer as a function from texts to ids, with the bytes of each id."""

    def __init__(self, path: str):
        if path.endswith(".model"):
            self.model = sentencepiece.SentencePieceProcessor(model_file=path)
            ids = range(self.model.get_piece_size())
            self.bytes = [bytes([int(self.model.id_to_piece(i)[1:-1], 16)]) if self.model.is_byte(i) else self.model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
            self.encode = lambda texts: self.model.encode(texts, num_threads=1)
        else:
            ranks = merge_ranks(path)
            self.model = tiktoken.Encoding(path, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
            self.bytes = [b""] * (max(ranks.values()) + 1)
            for token, i in ranks.items():
                self.bytes[i] = token
            # The fast library's split fails on some hundred thousand spaces in a row, the other's doesn't.
            self.encode = lambda texts: [(self.model.encode_ordinary if len(text) < LONG else _slow_encoder(path))(" " + text) for text in texts]
        if len(self.bytes) > 1 << ID_BITS:
            raise ValueError(f"{path} has more than {1 << ID_BITS} ids")
        self.sizes = np.fromiter(map(len, self.bytes), np.int64, len(self.bytes))


@lru_cache(2)
def _side(path: str) -> Side:
    return Side(path)


class Aligned:
    """Groups and links of a batch of texts.

    The texts are laid end to end, so that a text's last byte is a common end of both sides and one
    pass over the token ends of all texts finds every group.
    """

    def __init__(self, texts: list[str | None], a: Side, b: Side):
        self.a_ids = [[] for _ in texts]
        self.b_ids = [[] for _ in texts]
        full = [i for i, text in enumerate(texts) if text]
        for i, left, right in zip(full, a.encode([texts[i] for i in full]), b.encode([texts[i] for i in full])):
            given = (" " + texts[i]).encode()
            if b"".join(map(a.bytes.__getitem__, left)) == given == b"".join(map(b.bytes.__getitem__, right)):
                self.a_ids[i], self.b_ids[i] = left, right
        self.n_a, self.n_b = (np.fromiter(map(len, ids), np.int64, len(texts)) for ids in (self.a_ids, self.b_ids))
        self.left, self.right = (np.concatenate([np.zeros(0, np.int64), *map(np.array, ids)]).astype(np.int64) for ids in (self.a_ids, self.b_ids))
        a_ends, b_ends = a.sizes[self.left].cumsum(), b.sizes[self.right].cumsum()
        a_common, b_common = np.isin(a_ends, b_ends, assume_unique=True), np.isin(b_ends, a_ends, assume_unique=True)
        self.a_stops, self.b_stops = np.nonzero(a_common)[0] + 1, np.nonzero(b_common)[0] + 1  # one for each group
        self.in_a, self.in_b = np.diff(self.a_stops, prepend=0), np.diff(self.b_stops, prepend=0)
        self.row = np.repeat(np.arange(len(texts)), self.n_a)[self.a_stops - 1]
        self.n_groups = np.bincount(self.row, minlength=len(texts))
        self.n_links = np.zeros(len(texts), np.int64)
        np.add.at(self.n_links, self.row, self.in_a * self.in_b)
        self.a_common, self.b_common = a_common, b_common

    def texts(self) -> Iterator[str]:
        """a1,a2|b1;a3|b2,b3 for each text: the ids of each group, first side first."""
        group_a = np.repeat(np.arange(len(self.a_stops)), self.in_a)
        group_b = np.repeat(np.arange(len(self.b_stops)), self.in_b)
        order = np.empty(len(self.left) + len(self.right), np.int64)
        order[np.arange(len(self.left)) + (self.b_stops - self.in_b)[group_a]] = 2 * self.left + self.a_common
        order[np.arange(len(self.right)) + self.a_stops[group_b]] = (2 * self.right + self.b_common) | 1 << 40
        at = np.concatenate([[0], np.cumsum(self.n_a + self.n_b)]).tolist()
        for start, stop in zip(at, at[1:]):
            yield "".join(map(WRITTEN.__getitem__, order[start:stop].tolist()))[:-1]

    def links(self) -> tuple[np.ndarray, ...]:
        """(row, first id, second id, times) of the links; a link may come in several parts."""
        wide = self.in_a * self.in_b > WIDE
        small = ~wide
        rows, counts = self.row[small], (self.in_a * self.in_b)[small]
        group = np.repeat(np.arange(len(rows)), counts)
        place = np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)
        first, second = np.divmod(place, self.in_b[small][group])
        parts = [(rows[group], self.left[(self.a_stops - self.in_a)[small][group] + first], self.right[(self.b_stops - self.in_b)[small][group] + second], np.ones(len(group), np.int32))]
        for g in np.nonzero(wide)[0]:
            ids, times = np.unique(self.left[self.a_stops[g] - self.in_a[g] : self.a_stops[g]], return_counts=True)
            others, other_times = np.unique(self.right[self.b_stops[g] - self.in_b[g] : self.b_stops[g]], return_counts=True)
            parts.append((np.full(len(ids) * len(others), self.row[g]), np.repeat(ids, len(others)), np.tile(others, len(ids)), np.outer(times, other_times).ravel()))
        return tuple(map(np.concatenate, zip(*parts)))


class _Written(dict):
    """An id with the mark that follows it: a comma within a group's side, else | or ; by side."""

    def __missing__(self, code: int) -> str:
        end = ("|", ";")[code >> 40] if code & 1 else ","
        self[code] = text = f"{(code & (1 << 40) - 1) >> 1}{end}"
        return text


WRITTEN = _Written()


def _keys(rows: np.ndarray, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
    """Bucket of the first id, first id, second id and row in one number."""
    sides = firsts % BUCKETS << ID_BITS | firsts // BUCKETS
    return (sides << ID_BITS | seconds) << ROW_BITS | rows


def _runs(code: np.ndarray, times: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """(bucket, pairs, links) of a run: pairs as (code, documents), links as (place, times), in the order of the pairs."""
    order = np.argsort(code)
    code, times = code[order], times[order]
    fresh = np.nonzero(np.diff(code, prepend=-1))[0]
    times = np.add.reduceat(times, fresh, dtype=np.int64)
    code, rows = code[fresh] >> ROW_BITS, code[fresh] & (1 << ROW_BITS) - 1
    cuts = np.searchsorted(code >> 2 * ID_BITS, np.arange(BUCKETS + 1))
    for bucket, (start, stop) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())):
        if start < stop:
            pairs, documents = np.unique(code[start:stop], return_counts=True)
            yield bucket, packed(pairs, documents), packed(rows[start:stop], times[start:stop])


def _merged(runs: list[np.ndarray]) -> np.ndarray:
    """Pairs and their documents over all runs, by a k-way merge that takes one first id at a time."""
    parts = []
    for codes, documents in runs:
        sides = codes >> ID_BITS
        cuts = [0, *(np.nonzero(np.diff(sides))[0] + 1).tolist(), len(codes)]
        parts.append(((side, i, start, stop) for i, side, start, stop in zip(repeat(len(parts)), sides[cuts[:-1]].tolist(), cuts, cuts[1:])))
    merged = []
    for _, same in groupby(heapq.merge(*parts), key=lambda part: part[0]):
        codes, documents = np.concatenate([runs[i][:, start:stop] for _, i, start, stop in same], axis=1)
        order = np.argsort(codes)
        fresh = np.nonzero(np.diff(codes[order], prepend=-1))[0]
        merged.append((codes[order][fresh], np.add.reduceat(documents[order], fresh)))
    return np.concatenate(merged, axis=1)


def _merge_group(table: pa.Table) -> pa.Table:
    pairs = packed(*_merged([unpacked(data, 2) for data in table["pairs"].to_pylist()]))
    return pa.table([[table["bucket"][0].as_py()], [min(table["run"].to_pylist())], [pairs]], schema=COUNTED)


def _way_back(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """Each document's links whose pair is its first id's most usual one, and the sum of its links' counts."""
    codes, documents = unpacked(counts["pairs"][0].as_py(), 2)
    starts = np.nonzero(np.diff(codes >> ID_BITS, prepend=-1))[0]
    most = np.repeat(np.maximum.reduceat(documents, starts), np.diff(starts, append=len(codes)))
    found = []
    for run, pairs, links in zip(runs["run"].to_pylist(), runs["pairs"].to_pylist(), runs["links"].to_pylist()):
        own, sizes = unpacked(pairs, 2)
        rows, times = unpacked(links, 2)
        at = np.repeat(np.searchsorted(codes, own), sizes)
        order = np.argsort(rows, kind="stable")
        fresh = np.nonzero(np.diff(rows[order], prepend=-1))[0]
        best, total = (np.add.reduceat(values[order], fresh) for values in (times * (documents[at] == most[at]), times * documents[at]))
        found.append(pa.table([np.full(len(fresh), run), rows[order][fresh], best, total], ["run", "place", "n_best", "count_sum"]))
    return pa.concat_tables(found)


def align(docs: DataFrame, first: str, second: str) -> DataFrame:
    """How the tokens of two tokenizer files meet in each text.

    doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair is in as many documents
    as any pair of their first id), count_sum (documents that hold the pair, summed over the links)
    and groups_sha256, a digest of what `token_groups` writes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _side(first), _side(second)
        number, held, place, size = TaskContext.get().partitionId() << 32, [], 0, 0
        for ids, texts in _portions(batches):
            found = Aligned(texts, a, b)
            digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in found.texts()]
            columns = [np.full(len(ids), number), np.arange(place, place + len(ids)), pa.array(ids, pa.int64()), found.n_a, found.n_b, found.n_groups, found.n_links, digests]
            yield _batch(columns)
            rows, firsts, seconds, times = found.links()
            held.append((_keys(rows + place, firsts, seconds), times))
            place, size = place + len(ids), size + len(rows)
            if size > RUN_LINKS or place > 1 << ROW_BITS - 1:
                yield _spilled(number, held)
                number, held, place, size = number + 1, [], 0, 0
        if size:
            yield _spilled(number, held)

    table = saved(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, f"{DOCUMENT}, {RUN}"))
    runs = table.where("bucket is not null")
    counts = runs.select("bucket", "run", "pairs")
    spread = left = runs.groupBy("bucket").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    while True:
        part = F.pmod(F.xxhash64("run"), F.lit(-(-left // FAN) or 1))
        counts = saved(counts.groupBy("bucket", part.alias("part")).applyInArrow(_merge_group, "bucket int, run long, pairs binary"))
        if left <= FAN:
            break
        left = counts.groupBy("bucket").count().agg(F.max("count")).first()[0]
    parts = -(-spread // FAN) or 1
    counts = counts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    runs = runs.select("bucket", F.pmod(F.xxhash64("run"), F.lit(parts)).cast("int").alias("part"), "run", "pairs", "links")
    back = runs.groupBy("bucket", "part").cogroup(counts.groupBy("bucket", "part")).applyInArrow(_way_back, "run long, place long, n_best long, count_sum long")
    sums = back.groupBy("run", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return table.where("bucket is null").join(sums, ["run", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_best", "count_sum")), "groups_sha256")


def token_groups(docs: DataFrame, first: str, second: str) -> DataFrame:
    """doc_id and `groups`, a1,a2|b1;a3|b2,b3: the ids of each group of both sides, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _portions(batches):
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(Aligned(texts, _side(first), _side(second)).texts(), pa.string())], ["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, groups string")


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Ids and texts of some rows at a time, fewer where texts are long."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        step = np.concatenate([[0], sizes]).cumsum()[:-1] // BATCH_BYTES
        cuts = [0, *(np.nonzero(np.diff(step))[0] + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            if start < stop:
                part = batch.slice(start, stop - start)
                yield part.column(0).to_pylist(), part.column(1).to_pylist()


def _batch(columns: list) -> pa.RecordBatch:
    """A batch of the spilled table; columns that are missing at the end are null."""
    arrays = [pa.array(column, field.type) for column, field in zip(columns, SCHEMA)]
    return pa.RecordBatch.from_arrays([*arrays, *(pa.nulls(len(arrays[0]), field.type) for field in list(SCHEMA)[len(arrays):])], schema=SCHEMA)


def _spilled(run: int, held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    found = list(_runs(*map(np.concatenate, zip(*held))))
    nothing = [None] * len(found)
    return _batch([[run] * len(found), *[nothing] * 7, *zip(*found)])
