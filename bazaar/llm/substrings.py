"""Removal of word passages that repeat across documents.

A window is WINDOW consecutive words.  Its minimiser is the least hash of the GRAM-word runs in
it; consecutive windows with the same minimiser form one string.  Equal strings count once, with
their first document, before any text moves, and minimisers that only one document has are dropped.
Where a minimiser has several strings, these travel packed to its bucket, and sorting their windows
gives the first document of each.  A bucket of more than BUCKET strings is spread over tasks by its
windows instead, with the same result.  A window that starts in a document with a smaller
doc_id marks its words for removal.

Null, empty and short texts have no windows and stay as they are, as do rows without doc_id.
Of rows with the same doc_id none counts as earlier than the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.components import saved

WINDOW, GRAM = 50, 16
BUCKET = 2000  # strings of a minimiser that one task sorts at most
MIX = np.uint64(0x9E3779B97F4A7C15)
STRING = pa.schema([("minimiser", pa.int64()), ("string_id", pa.int64()), ("strings", pa.int64()), ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("string", pa.binary())])
FOUND = pa.schema([("minimiser", pa.int64()), ("string_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("first_doc", pa.int64())])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()  # of bytes: splits on ASCII white space only


def edges(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends once they are joined by a space."""
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    return np.concatenate([[0], ends[:-1] + 1]), ends


def string_id(string: bytes) -> int:
    return xxhash.xxh3_64_intdigest(string) - (1 << 63)


def window_digests(string: bytes) -> list[bytes]:
    starts, ends = edges(string.split(b" "))
    return [xxhash.xxh3_128_digest(string[a:b]) for a, b in zip(starts.tolist(), ends[WINDOW - 1 :].tolist())]


def window_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(minimiser, first window, number of windows) of each run of windows that share a minimiser."""
    if len(words) < WINDOW:
        return []
    grams = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    step = 1
    while step < GRAM:
        grams = (grams[:-step] * MIX) ^ (grams[step:] + (grams[step:] >> np.uint64(29)))
        step *= 2
    least = np.lib.stride_tricks.sliding_window_view(grams, WINDOW - GRAM + 1).min(axis=1).view(np.int64)
    cuts = np.concatenate([[0], np.nonzero(np.diff(least))[0] + 1, [len(least)]])
    return list(zip(least[cuts[:-1]].tolist(), cuts[:-1].tolist(), np.diff(cuts).tolist()))


def _run_sites(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "text_id", "minimiser", "string_id", "start", "windows"]
    kinds = [pa.int64()] * 4 + [pa.int32()] * 2
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            rows = []
            for doc, text_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2)):
                words = words_of(text.as_py())
                runs = window_runs(words)
                if runs:
                    joined = b" ".join(words)
                    starts, ends = edges(words)
                    rows += [(doc, text_id, least, string_id(joined[starts[start] : ends[start + windows + WINDOW - 2]]), start, windows) for least, start, windows in runs]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = []
            for row in batch.slice(at, 256).to_pylist():
                words = words_of(row["text"])
                for run in row["runs"]:
                    string = b" ".join(words[run["start"] : run["start"] + run["windows"] + WINDOW - 1])
                    rows.append((run["minimiser"], run["string_id"], run["strings"], row["doc_id"], run["last_doc"], string))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), STRING)], schema=STRING)


def first_documents(strings: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same first document: (string, first window, last window, document)."""
    found = [window_digests(string) for string in strings]
    counts = [len(own) for own in found]
    low, high = np.frombuffer(b"".join(digest for own in found for digest in own), np.uint64).reshape(-1, 2).T
    row = np.repeat(np.arange(len(strings)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum([0, *counts[:-1]]), counts)
    order = np.lexsort((docs[row], low, high))
    fresh = np.concatenate([[True], (np.diff(low[order]) != 0) | (np.diff(high[order]) != 0)])
    first = np.empty(len(row), np.int64)
    first[order] = docs[row][order][np.nonzero(fresh)[0]][np.cumsum(fresh) - 1]
    cuts = np.nonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(first) != 0)]))[0]
    last = np.concatenate([cuts[1:], [len(row)]]) - 1
    return row[cuts], place[cuts], place[last], first[cuts]


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted by minimiser, the rows of a minimiser stay together; several small ones share a step."""

    def done(rows: pa.Table) -> pa.RecordBatch:
        row, first, last, doc = first_documents(rows["string"].to_pylist(), rows["first_doc"].to_numpy())
        later = doc < rows["last_doc"].to_numpy()[row]
        row, first, last, doc = row[later], first[later], last[later], doc[later]
        columns = rows["minimiser"].to_numpy()[row], rows["string_id"].to_numpy()[row], first, last, doc
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, FOUND)], schema=FOUND)

    held: list[pa.RecordBatch] = []
    for whole in batches:
        for at in range(0, whole.num_rows, 2000):
            batch = whole.slice(at, 2000)
            keys = batch.column(0).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # where the last minimiser begins
            if held and (cut or held[-1].column(0)[-1].as_py() != keys[0]):
                yield done(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif cut:
                yield done(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
    if held:
        yield done(pa.Table.from_batches(held))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each window of the strings."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            found = [window_digests(string) for string in part.column(5).to_pylist()]
            row = np.repeat(np.arange(len(found)), [len(own) for own in found])
            place = np.concatenate([np.arange(len(own)) for own in found])
            digests = pa.array([digest for own in found for digest in own], pa.binary())
            yield pa.RecordBatch.from_arrays([digests, pa.array(place, pa.int32()), *(part.column(i).take(pa.array(row)) for i in (0, 1, 3, 4))], ["window", "place", "minimiser", "string_id", "own_doc", "last_doc"])


def _firsts_of_large(strings: DataFrame) -> DataFrame:
    """What _buckets finds, by grouping single windows, so that a bucket needs no task of its own."""
    windows = strings.mapInArrow(_windows, "window binary, place int, minimiser long, string_id long, own_doc long, last_doc long")
    firsts = windows.groupBy("window").agg(F.min("own_doc").alias("first_doc"), F.max("last_doc").alias("latest")).where("first_doc < latest").drop("latest")
    return windows.join(firsts, "window").where("first_doc < last_doc").select("minimiser", "string_id", F.col("place").alias("first"), F.col("place").alias("last"), "first_doc")


def _texts(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_id"), text.alias("text"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, text_id and `cuts`, the word ranges (first, last) that an earlier document has as well."""
    texts = _texts(docs).where("doc_id is not null")
    sites = saved(texts.mapInArrow(_run_sites, "doc_id long, text_id long, minimiser long, string_id long, start int, windows int"))
    first = F.min(F.struct("doc_id", "text_id", "start", "windows")).alias("at")
    strings = saved(sites.groupBy("minimiser", "string_id").agg(first, F.max("doc_id").alias("last_doc")).select("minimiser", "string_id", "at.*", "last_doc"))
    buckets = strings.groupBy("minimiser").agg(F.count("*").alias("strings"), F.min("doc_id").alias("a"), F.max("last_doc").alias("b")).where("a < b").select("minimiser", "strings")
    shared = saved(strings.join(buckets, "minimiser"))

    alone = shared.where("strings = 1").select("minimiser", "string_id", F.lit(0).alias("first"), (F.col("windows") - 1).alias("last"), F.col("doc_id").alias("first_doc"))
    runs = shared.where("strings > 1").groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("start", "windows", "minimiser", "string_id", "strings", "last_doc")).alias("runs"))
    packed = saved(texts.join(runs, ["doc_id", "text_id"]).mapInArrow(_packed, "minimiser long, string_id long, strings long, first_doc long, last_doc long, string binary"))
    small = packed.where(F.col("strings") <= BUCKET).repartition("minimiser").sortWithinPartitions("minimiser")
    small = small.mapInArrow(_buckets, "minimiser long, string_id long, first int, last int, first_doc long")
    firsts = alone.union(small).union(_firsts_of_large(packed.where(F.col("strings") > BUCKET)))

    cuts = sites.join(firsts, ["minimiser", "string_id"]).where("first_doc < doc_id")
    span = F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last") + WINDOW - 1).alias("last"))
    return cuts.groupBy("doc_id", "text_id").agg(F.collect_set(span).alias("cuts"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words, joined by a space (`kept_text`; as it was where nothing went); text_id is a hash of the whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = []
                for row in batch.slice(at, 512).to_pylist():
                    words = words_of(row["text"])
                    keep = np.ones(len(words), bool)
                    for cut in row["cuts"] or ():
                        keep[cut["first"] : cut["last"] + 1] = False
                    gone = len(words) - int(keep.sum())
                    kept = b" ".join(words if not gone else [w for w, k in zip(words, keep) if k])
                    rows.append((row["doc_id"], len(words), gone, hashlib.sha256(kept).hexdigest(), kept.decode() if gone else row["text"], row["text_id"]))
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()), ("kept_text", pa.string()), ("text_id", pa.int64())])
    cuts = repeated_passages(docs)
    return _texts(docs).join(cuts, ["doc_id", "text_id"], "left").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string, text_id long")
