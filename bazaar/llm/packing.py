"""Packing of documents into training sequences of several context sizes.

A document is its token ids and an end token.  Whole windows of the largest context are cut off
first; the rest of a document goes to the smallest context that holds it.  Windows open with the
longest document left and are filled with the longest ones that fit their gap, so long windows take
documents of shorter tiers.  A document is cut only where none fits a gap of more than SLACK tokens.
Windows below the largest context are always full.  Sequences of one context and of similar
attention cost form a step, so that workers side by side finish together.

Each task packs its own documents, a bounded pool at a time.  What can't fill a window at the end of
a task, less than the largest context, is packed in a second pass over all tasks' rests; each of its
few tasks leaves at most one padded sequence.

Null and empty texts are an end token alone.  Rows without doc_id, or with the same one, are packed
like all others.  An empty table has no sequences.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.bpe import WORD_SPLIT
from bazaar.llm.components import saved
from bazaar.llm.vocabularies import merge_ranks

CONTEXTS = (512, 1024, 2048, 4096)
SLACK = 16  # tokens of the largest context that may stay empty
POOL_TOKENS, POOL_DOCUMENTS = 2_000_000, 20_000  # that a task chooses from at a time
# WORD_SPLIT for lower-case ASCII texts, which needs no Unicode tables and so takes less than half the time.
ASCII_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\x09-\x0D 0-9a-z]+")
STEP_WINDOWS = 8  # windows of the largest context, or as many tokens in shorter ones, in a step
PIECES = "doc_id long, start long, ids array<int>, doc_tokens long, sequence_id long, offset long, context int, step_id long"
SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.list_(pa.int32())), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("context", pa.int32()), ("step_id", pa.int64())])


@lru_cache(1)
def _encoder(path: str):
    """A function from a text to its packed ids.

    A word's end is a mark of its own, which merges with the last letter before all else.
    """
    merges = tiktoken.Encoding(path, pat_str=r"[^\x00]+\x00", mergeable_ranks=merge_ranks(path), special_tokens={})
    library = tokenizers.Tokenizer.from_file(path)
    library.no_padding()
    library.no_truncation()
    odd = regex.compile("|".join(["\0", *(regex.escape(token.content) for token in library.get_added_tokens_decoder().values())]))

    def encode(text: str) -> bytes:
        if odd.search(text):
            return np.array(library.encode(text, add_special_tokens=False).ids, np.int32).tobytes()
        if text.isascii():
            words = ASCII_SPLIT.findall(text.lower())
        else:
            words = WORD_SPLIT.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        return np.array(merges.encode_ordinary("\0".join([*words, ""])), np.int32).tobytes()

    return encode


class Packer:
    """Packs pieces (length, doc_id, start, ids, doc_tokens) of one task into windows."""

    def __init__(self, first_id: int):
        self.next_sequence = self.next_step = first_id
        self.pool: list[tuple] = []  # by length
        self.tokens = 0

    def add(self, doc_id: int | None, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        # The running number decides between equal lengths, so that ids are never compared.
        insort(self.pool, (len(ids), -start, len(self.pool), doc_id, ids, doc_tokens), key=lambda piece: piece[:2])
        self.tokens += len(ids)

    def settled(self) -> Iterator[tuple]:
        """Rows of three quarters of the pool once it is full; the rest keeps the choice wide."""
        if self.tokens >= POOL_TOKENS or len(self.pool) >= POOL_DOCUMENTS:
            yield from self.rows(self.tokens // 4)

    def _take(self, at: int) -> tuple:
        piece = self.pool.pop(at)
        self.tokens -= piece[0]
        return piece

    def _cut(self, length: int) -> tuple:
        """The first `length` tokens of the longest document; its rest stays."""
        size, start, number, doc_id, ids, doc_tokens = self._take(-1)
        self.add(doc_id, length - start, ids[length:], doc_tokens)
        return length, start, number, doc_id, ids[:length], doc_tokens

    def windows(self, keep: int = 0, last: bool = False) -> Iterator[tuple[int, list[tuple]]]:
        """(context, pieces) of each window, until `keep` tokens or less than a window are left."""
        while self.pool and self.tokens > keep:
            longest = self.pool[-1][0]
            context = next((size for size in CONTEXTS if size >= longest), CONTEXTS[-1])
            if self.tokens < context:  # a shorter window takes a part of the longest document
                context = max((size for size in CONTEXTS if size <= self.tokens), default=0)
                if not context:
                    if last:
                        yield CONTEXTS[-1], [self._take(-1) for _ in range(len(self.pool))]
                    return
            gap, pieces = context, []
            while gap > (SLACK if context == CONTEXTS[-1] else 0):
                fits = bisect_right(self.pool, gap, key=lambda piece: piece[0])
                pieces.append(self._take(fits - 1) if fits else self._cut(gap))
                gap -= pieces[-1][0]
            yield context, pieces

    def rows(self, keep: int = 0, last: bool = False) -> Iterator[tuple]:
        """The pieces of all windows with their sequence, place and step."""
        by_context: dict[int, list] = {}
        for context, pieces in self.windows(keep, last):
            by_context.setdefault(context, []).append((sum(piece[0] ** 2 for piece in pieces), len(by_context.get(context, ())), pieces))
        for context, found in sorted(by_context.items()):
            found.sort(reverse=True)
            side_by_side = STEP_WINDOWS * CONTEXTS[-1] // context
            for i, (_, _, pieces) in enumerate(found):
                offset = 0
                for length, start, _, doc_id, ids, doc_tokens in pieces:
                    yield doc_id, -start, ids, doc_tokens, self.next_sequence, offset, context, self.next_step + i // side_by_side
                    offset += length
                self.next_sequence += 1
            self.next_step += -(-len(found) // side_by_side)

    def rest(self) -> Iterator[tuple]:
        for _, start, _, doc_id, ids, doc_tokens in self.pool:
            yield doc_id, -start, ids, doc_tokens, None, None, None, None


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    held, tokens = [], 0

    def batch() -> pa.RecordBatch:
        columns = list(zip(*held))
        ends = np.cumsum([0, *map(len, columns[2])]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(columns[2])))
        return pa.RecordBatch.from_arrays([ids if i == 2 else pa.array(column, field.type) for i, (column, field) in enumerate(zip(columns, SCHEMA))], schema=SCHEMA)

    for row in rows:
        held.append(row)
        tokens += len(row[2])
        if tokens > 500_000 or len(held) >= 5000:
            yield batch()
            held, tokens = [], 0
    if held:
        yield batch()


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Pieces of all documents: doc_id, start, ids, doc_tokens, sequence_id, offset, context and step_id.

    `start` and `doc_tokens` count the document's tokens before the piece and in all, the end token
    included; `offset` is the piece's place in its sequence.
    """
    largest = CONTEXTS[-1]

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(packed(batches))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encode = _encoder(tokenizer)
        packer = Packer(TaskContext.get().partitionId() << 32)
        end = np.array([end_id], np.int32).tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = np.frombuffer(encode(text.as_py() or "") + end, np.int32)
                    for start in range(0, len(ids), largest):
                        packer.add(doc_id, start, ids[start : start + largest], len(ids))
                        yield from packer.settled()
        yield from packer.rows()
        yield from packer.rest()

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(repacked(batches))

    def repacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        packer = Packer((1 << 62) + (TaskContext.get().partitionId() << 32))
        for batch in batches:
            for doc_id, start, ids, doc_tokens in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), batch.column(3).to_pylist()):
                packer.add(doc_id, start, ids.values.to_numpy(), doc_tokens)
                yield from packer.settled()
        yield from packer.rows(last=True)

    pieces = saved(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(first, PIECES))
    rests = pieces.where("sequence_id is null")
    tokens = rests.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0))).first()[0]
    spread = rests.repartition(1 + tokens // POOL_TOKENS, F.xxhash64("doc_id", "start")).sortWithinPartitions("doc_id", "start")
    return pieces.where("sequence_id is not null").union(spread.mapInArrow(again, PIECES))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with their length and the CRC-32 of their ids (unsigned 32-bit, little-endian) in place of the ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends = ids.offsets.to_numpy()
            values = ids.values.to_numpy().astype("<u4", copy=False)
            digests = [zlib.crc32(values[a:b]) for a, b in zip(ends.tolist(), ends[1:].tolist())]
            others = [name for name in batch.schema.names if name != "ids"]
            columns = [batch.column(name) for name in others] + [pa.array(np.diff(ends), pa.int64()), pa.array(digests, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*others, "length", "ids_crc32"])

    return pieces.mapInArrow(run, PIECES.replace("ids array<int>, ", "") + ", length long, ids_crc32 long")
