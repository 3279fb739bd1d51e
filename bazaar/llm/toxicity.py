"""Toxicity by the votes of the nearest labelled texts.

All words of the examples, and the beginnings of these words, span a TF-IDF space with document
frequencies from all documents.  Terms weigh more the more surely they occur with one label only;
none is left out.  An inverted index finds the exact nearest examples by cosine: postings of rare
terms are added up in full, those of common terms only in blocks of examples whose largest
weights can still reach the nearest found so far.  Votes weigh by nearness, and the share of toxic
votes becomes a probability by what the examples show when left out.  The nearest examples are
returned as evidence.

At most EXAMPLES labelled rows are learnt from, one per doc_id.  Null and empty texts, and texts
without any word of the examples, get the rate of such examples and no evidence.  Without labels,
or with one kind only, every score is 0.  Repeated rows are each scored; other columns are ignored.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import stored

EXAMPLES, NEAREST, EVIDENCE, BLOCK = 4000, 80, 5, 128
FIRST = 3  # blocks that are looked through before others are ruled out, beside those that the votes fill
TOGETHER = 128  # texts that are compared with the examples at once
COMMON = 1 / 16  # of all examples, from which a term's weights are kept by block
TELLING = 4  # by how much more a term weighs for each unit by which its log odds surely differ from those of all examples
BEGINNINGS = (4, 5, 6)  # letters
REMEMBERED = 200_000  # strings between spaces of which a worker keeps the terms
WORD = re.compile(r"[^\W_]+")
SCORES = "doc_id long, score double, nearest array<struct<doc_id:long,toxic:int,similarity:double>>"


def word_terms(word: str) -> list[str]:
    """A word and its beginnings, which end in a hyphen."""
    return [word, *(word[:size] + "-" for size in BEGINNINGS if len(word) > size)]


class Vocabulary(dict):
    """The numbers of the terms in each string between spaces, remembered by string."""

    def __init__(self, terms: list[str]):
        super().__init__()
        self.at = {term: i for i, term in enumerate(terms)}

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        if len(self) > REMEMBERED:
            self.clear()
        found = tuple(self.at[t] for word in WORD.findall(chunk) for t in word_terms(word) if t in self.at)
        if len(chunk) < 100:
            self[chunk] = found
        return found

    def count(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The known terms of a text, ascending, and how often each occurs."""
        chunks = (text or "").lower().split()
        return np.unique(np.fromiter(itertools.chain.from_iterable(map(self.__getitem__, chunks)), np.int64), return_counts=True)


def calibrated(shares: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising shares with the toxic rate around each, by isotonic regression."""
    steps: list[list[float]] = []  # sum of shares, toxic rows, rows
    for share in np.unique(shares):
        same = toxic[shares == share]
        steps.append([share * len(same), same.sum(), len(same)])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    x, y, n = np.array(steps).T
    return x / n, np.maximum.accumulate((y + toxic.mean()) / (n + 1))


class Index:
    """Examples as (doc_id, toxic, terms, counts); terms are numbers below the length of idf."""

    def __init__(self, idf: np.ndarray, examples: list[tuple[int, int, np.ndarray, np.ndarray]]):
        bare = [toxic for _, toxic, at, _ in examples if not len(at)]
        self.bare = (sum(bare) + 0.1) / (len(bare) + 1)
        examples = [e for e in examples if len(e[2])]
        toxic = np.array([e[1] for e in examples])
        seen, bad = (np.bincount(np.concatenate([e[2] for e in examples if e[1] >= least]), minlength=len(idf)) for least in (0, 1))
        odds = np.log((bad + 0.5) / (seen - bad + 0.5)) - np.log((toxic.sum() + 0.5) / ((1 - toxic).sum() + 0.5))
        doubt = 2 * np.sqrt(1 / (bad + 0.5) + 1 / (seen - bad + 0.5))
        self.weight = idf * (1 + TELLING * np.maximum(0, np.abs(odds) - doubt))
        self.dense = np.full(len(idf), -1)
        common = np.nonzero(seen > COMMON * len(examples))[0]
        self.dense[common] = np.arange(len(common))

        vectors = [self.vector(at, n) for _, _, at, n in examples]
        order = self.by_likeness(vectors)
        self.ids, self.toxic = np.array([examples[i][0] for i in order]), toxic[order]
        vectors = [vectors[i] for i in order]
        blocks = -(-len(order) // BLOCK)
        self.common = np.zeros((blocks, len(common), BLOCK), np.float32)
        rare = []
        for i, (at, w) in enumerate(vectors):
            kept = self.dense[at] >= 0
            self.common[i // BLOCK, self.dense[at[kept]], i % BLOCK] = w[kept]
            rare.append((at[~kept], np.full((~kept).sum(), i), w[~kept]))
        term, example, w = (np.concatenate(x) for x in zip(*rare))
        by_term = np.argsort(term, kind="stable")
        self.example, self.posting = example[by_term].astype(np.int32), w[by_term]
        self.start = np.searchsorted(term[by_term], np.arange(len(idf) + 1))
        self.largest = self.common.max(axis=2).T.copy()
        self.votes = min(NEAREST, max(15, len(order) // 40))
        left_out = (self.nearest(vectors[i : i + TOGETHER], np.arange(i, min(i + TOGETHER, len(vectors)))) for i in range(0, len(vectors), TOGETHER))
        shares = np.array([self.share(*found) for some in left_out for found in some])
        self.steps, self.rates = calibrated(shares, self.toxic)

    def by_likeness(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Examples in an order that puts those near the same one of a few together."""
        near = np.zeros((len(vectors), 8))
        for j, i in enumerate(np.linspace(0, len(vectors) - 1, 8).astype(int)):
            pivot = np.zeros(len(self.weight), np.float32)
            pivot[vectors[i][0]] = vectors[i][1]
            near[:, j] = [w @ pivot[at] for at, w in vectors]
        return np.argsort(near.argmax(axis=1), kind="stable")

    def vector(self, at: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = (1 + np.log(counts)) * self.weight[at]
        return at, (weights / np.linalg.norm(weights)).astype(np.float32)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], skip: np.ndarray | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """The places and cosines of each vector's nearest examples, exactly; ties go to the earlier place.

        Vectors that need the same block are multiplied with it together.  skip has one place for each
        vector that may not be found.
        """
        blocks, size = len(self.common), len(vectors)
        owner = np.repeat(np.arange(size), [len(at) for at, _ in vectors])
        at, weights = (np.concatenate(x) for x in zip(*vectors))
        dense = self.dense[at]
        query = np.zeros((size, self.common.shape[1]), np.float32)
        query[owner[dense >= 0], dense[dense >= 0]] = weights[dense >= 0]
        owner, at, weights = (x[dense < 0] for x in (owner, at, weights))
        sizes = self.start[at + 1] - self.start[at]
        postings = np.repeat(self.start[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        places = np.repeat(owner * blocks * BLOCK, sizes) + self.example[postings]
        scores = np.bincount(places, np.repeat(weights, sizes) * self.posting[postings], size * blocks * BLOCK).reshape(size, blocks, BLOCK)

        bounds = query @ self.largest + scores.max(axis=2)
        first = min(blocks, self.votes // BLOCK + FIRST)
        wanted = np.zeros((size, blocks), bool)
        np.put_along_axis(wanted, np.argpartition(-bounds, first - 1, axis=1)[:, :first], True, axis=1)
        done = np.zeros_like(wanted)
        for _ in range(2):  # the likeliest blocks, then all that can still hold a nearer example
            for block in np.nonzero(wanted.any(axis=0))[0]:
                rows = np.nonzero(wanted[:, block])[0]
                scores[rows, block] += query[rows] @ self.common[block]
            done |= wanted
            if skip is not None:
                scores[np.arange(size), skip // BLOCK, skip % BLOCK] = 0
            ranked = np.where(done[:, :, None], scores, 0).reshape(size, -1)
            least = np.partition(ranked, -self.votes, axis=1)[:, -self.votes]
            wanted = ~done & (bounds >= least[:, None] - 1e-6)
        out = []
        for row, low in zip(ranked, least):
            found = np.nonzero((row >= low) & (row > 0))[0]
            found = found[np.argsort(-row[found], kind="stable")][: self.votes]
            out.append((found, row[found]))
        return out

    def share(self, found: np.ndarray, cosines: np.ndarray) -> float:
        votes = cosines / (1.05 - np.minimum(cosines, 1))
        return float(votes @ self.toxic[found] / votes.sum()) if len(found) else 0.0

    def score(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[float, list[dict]]]:
        """The chance to be toxic, and the nearest examples, of each text's terms and counts."""
        out = [(float(self.bare), [])] * len(texts)
        known = [i for i, (at, _) in enumerate(texts) if len(at)]
        for some in (known[i : i + TOGETHER] for i in range(0, len(known), TOGETHER)):
            for i, (found, cosines) in zip(some, self.nearest([self.vector(*texts[i]) for i in some])):
                evidence = [{"doc_id": int(self.ids[j]), "toxic": int(self.toxic[j]), "similarity": float(c)} for j, c in zip(found[:EVIDENCE], cosines)]
                out[i] = float(np.interp(self.share(found, cosines), self.steps, self.rates)), evidence
        return out


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [[t for word in WORD.findall((x.as_py() or "").lower()) for t in word_terms(word)] for x in batch.column(2)]
        counted = [np.unique(np.array(t, object), return_counts=True) if t else ([], []) for t in terms]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([list(t) for t, _ in counted], pa.list_(pa.string())), pa.array([list(n) for _, n in counted], pa.list_(pa.int64()))], ["doc_id", "toxic", "terms", "counts"])


def _counted(texts: DataFrame, terms: list[str]) -> DataFrame:
    """The numbers of the given terms in each text, ascending, and how often each occurs."""
    held = texts.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(held.value)
        for batch in batches:
            found = [vocabulary.count(x.as_py()) for x in batch.column(1)]
            ends = pa.array(np.cumsum([0, *(len(at) for at, _ in found)]), pa.int32())
            columns = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int64), *x]), pa.int32())) for x in zip(*found)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(columns or [pa.array([], pa.list_(pa.int32()))] * 2)], ["doc_id", "terms", "counts"])

    return texts.mapInArrow(run, "doc_id long, terms array<int>, counts array<int>")


def _document_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    """In how many of all texts each of ``size`` terms occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size, np.int64)
        for batch in batches:
            seen += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        at = np.nonzero(seen)[0]
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["term", "n"])

    found = counted.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()  # a row per term of the examples
    frequency = np.ones(size)
    frequency[found["term"].to_numpy()] = found["n"].to_numpy()
    return frequency


def fit(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, Index] | None:
    """The index of at most EXAMPLES rows of labels (doc_id, toxic) with their texts, and its terms in all texts.

    Texts are taken apart once: their counted terms are written and serve frequencies and scores."""
    chosen = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["labelled"]).orderBy(F.xxhash64("labelled"), "labelled").limit(EXAMPLES)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    examples = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).groupBy("doc_id").agg(F.first("toxic").alias("toxic"), F.min("text").alias("text"))
    rows = examples.mapInArrow(_example_terms, "doc_id long, toxic int, terms array<string>, counts array<long>").toArrow().sort_by("doc_id").combine_chunks()
    toxic = rows["toxic"].to_numpy()
    if not rows.num_rows or toxic.min() == toxic.max():
        return None
    column = rows["terms"].combine_chunks()
    coded = column.flatten().dictionary_encode()
    if not len(coded):
        return None
    terms, at = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
    counts = rows["counts"].combine_chunks().flatten().to_numpy()
    ends = np.cumsum(column.value_lengths().to_numpy())[:-1]
    counted = stored(_counted(texts, terms))
    idf = np.log(1 + counted.count() / _document_frequencies(counted, len(terms)))
    return counted, Index(idf, list(zip(rows["doc_id"].to_pylist(), toxic.tolist(), np.split(at, ends), np.split(counts, ends))))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, score (0 to 1) and the nearest examples of each whole text."""
    fitted = fit(docs, labels)
    if fitted is None:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0.0).alias("score"), F.array().cast("array<struct<doc_id:long,toxic:int,similarity:double>>").alias("nearest"))
    counted, index = fitted
    held = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.int32()), ("similarity", pa.float64())]))
        for batch in batches:
            ends = np.cumsum(batch.column(1).value_lengths().to_numpy())[:-1]
            terms, counts = (np.split(column.flatten().to_numpy(), ends) for column in batch.columns[1:])
            scored = held.value.score(list(zip(terms, counts)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s for s, _ in scored], pa.float64()), pa.array([e for _, e in scored], nearest)], ["doc_id", "score", "nearest"])

    return counted.mapInArrow(run, SCORES)
