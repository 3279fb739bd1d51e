"""Token counts, encoding and decoding with public byte-pair vocabularies.

`count_tokens` merges pairs with a heap over a linked list and only counts.  `encode` finds the
same merges by longest matches and backtracking, and `decode` cuts token texts out of one
string by an offset table.  All read a tokenizer file in the `tokenizers` JSON layout, whose
path every executor must see.  Null and empty texts have no tokens.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BYTE_LEVEL_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
WORD_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
SPACE = regex.compile(r"\p{White_Space}+")
SEPARATORS = regex.compile(r"[\x1C-\x1F]")  # str.split() takes these for spaces as well, tokenizers do not
WORD_END = "</w>"
REMEMBERED = 500_000  # words of which a worker keeps the result


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


LETTERS = {b: letter for b, letter in enumerate(byte_letters())}


def _letters(word: str) -> str:
    return word.encode().decode("latin-1").translate(LETTERS)


class Remembered(dict):
    """Results by word; starts anew when full."""

    def __init__(self, make, most: int = REMEMBERED):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, word):
        if len(self) >= self.most:
            self.clear()
        value = self.make(word)
        if len(word) < 100:
            self[word] = value
        return value


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after all merges: the number at first less one for each merge."""
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None]
    heapq.heapify(heap)
    left, end = len(symbols), len(symbols)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j >= end or (symbols[i], symbols[j]) != pair:
            continue
        symbols[i], symbols[j] = pair[0] + pair[1], None
        after[i] = k = after[j]
        after[j] = end
        left -= 1
        if k < end:
            before[k] = i
        for a, b in ((before[i], i), (i, k)):
            if a >= 0 and b < end and (rank := ranks.get((symbols[a], symbols[b]))) is not None:
                heapq.heappush(heap, (rank, a, (symbols[a], symbols[b])))
    return left


@lru_cache(2)
def _counter(path: str):
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ranks = {tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])}
    special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
    sizes = Remembered(lambda word: merged_length(list(_letters(word)), ranks))

    def count(text: str) -> int:
        parts = special.split(text)
        return len(parts) - 1 + sum(sum(map(sizes.__getitem__, BYTE_LEVEL_SPLIT.findall(part))) for part in parts)

    return count


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of each whole text under a byte-level vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer)
        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column(2))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(map(count, texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size, F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


class Backtracking:
    """Exact merges of a word from longest token matches.

    A token sequence is the merge result if each neighbouring pair would stay as it is on its own.
    So take the longest token at each place, step to the next shorter one where it doesn't suit
    the token before, and go back a token where none does.
    A word's last letter is a letter of its own here, as merges tell it apart.
    """

    LAST = 0x10000  # added to the code of a word's last letter

    def __init__(self, spec: dict):
        vocab = spec["model"]["vocab"]
        inner = {self._inner(token): i for token, i in vocab.items()}
        self.parts: dict[int, tuple[int, int, int]] = {}
        self.merged: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(spec["model"]["merges"]):
            pair = vocab[a], vocab[b]
            token = vocab[a + b]
            self.merged[pair] = rank, token
            self.parts.setdefault(token, (rank, *pair))
        self.size = {i: len(text) for text, i in inner.items()}
        self.suits = Remembered(lambda pair: self._stays(*pair), 100_000)
        reached = {text: i for text, i in inner.items() if len(text) == 1 or i in self.parts}
        self.tokens = ahocorasick.Automaton()
        for text, i in reached.items():
            self.tokens.add_word(text, i)
        self.tokens.make_automaton()
        self.shorter = {}
        for text, i in reached.items():
            self.shorter[i] = next((reached[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in reached), None)

    def _inner(self, token: str) -> str:
        if token.endswith(WORD_END) and len(token) > len(WORD_END):
            token = token[: -len(WORD_END)]
            return token[:-1] + chr(ord(token[-1]) + self.LAST)
        return token

    def _stays(self, a: int, b: int) -> bool:
        """Whether the texts of a and b, side by side, merge to just these two tokens.

        Undo the later of the two tokens' last merges step by step; a merge across the border that
        comes before the undone one would have taken its place.
        """
        limit = 1 << 60
        while True:
            across = self.merged.get((a, b))
            if across and across[0] < limit:
                return False
            left, right = self.parts.get(a, (-1,)), self.parts.get(b, (-1,))
            if left[0] < 0 and right[0] < 0:
                return True
            if left[0] > right[0]:
                limit, a = left[0], left[2]
            else:
                limit, b = right[0] + 1, right[1]  # at the same rank, the merge further left comes first

    def encode(self, word: str) -> list[int]:
        letters = _letters(word)
        letters = letters[:-1] + chr(ord(letters[-1]) + self.LAST)
        longest = [None] * len(letters)
        for end, token in self.tokens.iter(letters):
            longest[end - self.size[token] + 1] = token
        found: list[int] = []
        dead = bytearray(len(letters) + 1)
        at, token = 0, longest[0]
        while at < len(letters):
            while token is not None and (dead[at + self.size[token]] or found and not self.suits[found[-1], token]):
                token = self.shorter[token]
            if token is None:
                dead[at] = 1
                token = found.pop()
                at -= self.size[token]
                token = self.shorter[token]
            else:
                found.append(token)
                at += self.size[token]
                token = longest[at] if at < len(letters) else None
        return found


@lru_cache(2)
def _encoder(path: str):
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    merges = Backtracking(spec)
    packed = lambda ids: np.array(ids, np.int32).tobytes()  # a list takes several times the memory
    words = Remembered(lambda word: packed(merges.encode(word)), 100_000)
    chunks = Remembered(lambda chunk: b"".join(map(words.__getitem__, WORD_SPLIT.findall(chunk))), 200_000)  # no word has a space
    special = {t["content"]: packed([t["id"]]) for t in spec["added_tokens"]}
    border = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else regex.compile("((?!))")

    def encode(text: str) -> np.ndarray:
        ids: list[bytes] = []
        for i, part in enumerate(border.split(text)):
            if i % 2:
                ids.append(special[part])
                continue
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            split = SPACE.split(plain) if SEPARATORS.search(plain) else plain.split()
            ids.append(b"".join(map(chunks.__getitem__, split)))
        return np.frombuffer(b"".join(ids), np.int32)

    return encode


def encode(docs: DataFrame, tokenizer: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the token ids of each whole text under a vocabulary with word ends, and the columns to keep."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = _encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = [to_ids(text.as_py() or "") for text in part.column(1)]
                ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids, *part.columns[2:]], ["doc_id", "ids", *keep])

    rows = docs.select("doc_id", F.col("text").cast("string"), *keep)
    kept = "".join(f", `{field.name}` {field.dataType.simpleString()}" for field in rows.schema.fields[2:])
    return rows.mapInArrow(run, f"doc_id long, ids array<int>{kept}")


@lru_cache(2)
def _token_texts(path: str) -> tuple[bytes, list[slice]]:
    """All token texts in one UTF-8 string, and where each id's text lies."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    by_id = {i: token for token, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    texts = [by_id.get(i, "").encode() for i in range(max(by_id) + 1)]
    at = np.cumsum([0, *map(len, texts)]).tolist()
    return b"".join(texts), list(map(slice, at, at[1:]))


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds `decoded` to doc_id and ids: the token texts with a space between, as the file names no decoder."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, at = _token_texts(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = part.column(1)
                decoded = []
                for k in range(len(rows)):
                    ids = rows[k].values.to_numpy().tolist() if rows[k].is_valid else ()
                    decoded.append(b" ".join(map(texts.__getitem__, map(at.__getitem__, ids))).decode())
                yield pa.RecordBatch.from_arrays([part.column(0), rows, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
