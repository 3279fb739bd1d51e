"""Packing, whitening and tokenizer alignment against plain Python over small tables."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm import alignment, bpe, jobs, packing, whitening
from tests.llm.test_corpus_operators import ODD, SCHEMA

#: Made-up rows: a long word, a text that a tokenizer changes, special strings, and a repeated and a missing id.
MORE = [(11, "▁ under <|endoftext|> <s> <0x41>", "en", "a", 1, "x"), (12, "plain <|endoftext|> text <s>", "en", "a", 1, "x"),
        (12, "same id again", "en", "a", 1, "x"), (None, "no id", "en", "a", 1, "x"), (13, "ab" * 40_000, "en", "a", 1, "x"), (14, "word " * 9000, "en", "a", 1, "x")]


@pytest.fixture(scope="module")
def docs(spark, data_root):
    given = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).withColumn("component_id", F.lit("x"))
    moved = given.withColumn("doc_id", F.col("doc_id") + 100)
    return spark.createDataFrame(ODD + MORE, SCHEMA).unionByName(moved).withColumn("ids", F.lit(1)).repartition(4).persist()


def test_ascii_texts_are_split_like_all_others():
    # Made-up text: every pair of ASCII characters, and contractions.
    text = "".join(chr(a) + chr(b) for a in range(128) for b in range(128)).lower() + " it's we'll 'd'm'xx 12ab_c"
    assert packing.ASCII_SPLIT.findall(text) == bpe.WORD_SPLIT.findall(text)


def test_packed_pieces_are_whole_documents_with_little_padding(docs):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_LEVEL_FILE))
    given = Counter((r.doc_id, tuple(library.encode(r.text or "", add_special_tokens=False).ids) + (2,)) for r in docs.select("doc_id", "text").collect())
    pieces = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_LEVEL_FILE)).persist()
    rows = pieces.collect()
    by_doc = defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
    for doc_id, found in by_doc.items():
        own = [ids for (i, ids), times in given.items() if i == doc_id for _ in range(times)]
        assert sum(len(r.ids) for r in found) == sum(map(len, own))
        if len(own) == 1:
            assert tuple(i for r in sorted(found, key=lambda r: r.start) for i in r.ids) == own[0]
            ends = np.cumsum([0] + [len(r.ids) for r in sorted(found, key=lambda r: r.start)])
            assert [r.start for r in sorted(found, key=lambda r: r.start)] == ends[:-1].tolist()
    assert by_doc.keys() == {i for i, _ in given}
    sequences, steps = defaultdict(list), defaultdict(set)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, len(r.ids)))
        steps[r.step_id].add((r.sequence_id, r.context))
    sizes = []
    for found in sequences.values():
        found.sort()
        assert [offset for offset, _ in found] == np.cumsum([0] + [size for _, size in found])[:-1].tolist()
        sizes.append(sum(size for _, size in found))
    assert max(sizes) <= 4096
    padded = sum(0 if size & (size - 1) == 0 else 4096 - size for size in sizes)
    assert padded <= 4096 + packing.SLACK * len(sizes)
    for found in steps.values():
        assert len({context for _, context in found}) == 1 and sum(context for _, context in found) <= packing.STEP_WINDOWS * 4096
    digests = {(r.doc_id, r.start): (r.length, r.ids_crc32) for r in packing.piece_digests(pieces).collect() if r.doc_id and r.doc_id > 100}
    assert digests == {(r.doc_id, r.start): (len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in rows if r.doc_id and r.doc_id > 100}


def test_full_pools_are_packed_before_the_end(docs, monkeypatch):
    encode = packing._encoder(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_LEVEL_FILE))
    monkeypatch.setattr(packing, "POOL_TOKENS", 9000)
    packer, found = packing.Packer(0), []
    texts = [r.text or "" for r in docs.select("text").collect()]
    ids = [np.frombuffer(one, np.int32)[:4096] for one in map(encode, texts)]
    for i, one in enumerate(ids):
        if len(one):
            packer.add(i, 0, one, len(one))
            found += packer.settled()
            assert packer.tokens < 9000
    found += [*packer.rows(), *packer.rest()]
    assert sum(len(row[2]) for row in found) == sum(map(len, ids)) and packer.tokens < 512


def test_whitening_equals_a_dense_fit(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(300, 20)) * np.linspace(0.1, 1, 20)
    rows = [(i, base[i % 250 if i % 3 else 0].tolist(), "x") for i in range(900)]
    odd = [(1000, None, "x"), (1001, [0.1] * 19 + [None], "x"), (1002, [float("nan")] * 20, "x"), (1003, [float("inf")] + [0.0] * 19, "x"), (1004, [], "x"), (1005, [1.0, 2.0], "x"), (7, base[7].tolist(), "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, x string").repartition(3)
    x = {i: np.floor(64 * np.array(v)).astype(int) + 1_000_000 for i, v, _ in rows}
    fit = np.array(sorted({tuple(v) for v in x.values()}))
    n, total = len(fit), [sum(map(int, column)) for column in fit.T]
    variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    found = whitening.whiten(table).collect()
    assert Counter(r.vec_id for r in found) == {i: 32 if i == 7 else 16 for i in x}
    for r in found:
        own = x[r.vec_id]
        k = len(variances) - r.component
        assert r.n == n and r.deviation == sum((n * int(a) - s) ** 2 for a, s in zip(own, total))
        assert abs(abs(r.whitened) - abs((own - fit.mean(axis=0)) @ axes[:, k]) / variances[k] ** 0.5) < 1e-6
        assert abs(r.explained - variances[k] / variances.sum()) < 1e-9 and r.identity_error < 1e-9
    counted = whitening.whiten(table, components=1, count_copies=True).first()
    assert counted.n == 901


def test_whitening_of_few_or_extreme_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).collect() == []
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect() == []
    found = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0]), (3, [3e30, 2.0])], schema)).collect()
    assert {r.vec_id for r in found} == {1, 2, 3} and {r.component for r in found} == {1} and {r.deviation for r in found} == {None}


def test_centre_is_exact():
    totals, x = [10**15 + 7, -(10**15)], np.array([[2**40, -5], [3, 2**30], [1, 1]])
    for n in (3, 10**12):
        wanted = [sum((n * int(a) - t) ** 2 for a, t in zip(row, totals)) for row in x]
        assert whitening.Centre(totals, n).deviations(x) == [w if w < 2**63 else None for w in wanted]


@pytest.mark.parametrize("run_links,fan", [(alignment.RUN_LINKS, alignment.FAN), (500, 3)])
def test_alignment_equals_a_scan(docs, monkeypatch, run_links, fan):
    tokenizers, pieces = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    monkeypatch.setattr(alignment, "RUN_LINKS", run_links)
    monkeypatch.setattr(alignment, "FAN", fan)
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (jobs.BYTE_LEVEL_FILE, jobs.PIECE_FILE))
    a, b = tokenizers.Tokenizer.from_file(first), pieces.SentencePieceProcessor(model_file=second)
    a.encode_special_tokens = True
    letters = {letter: bytes([i]) for i, letter in bpe.LETTERS.items()}
    vocab = {i: b"".join(letters.get(c, b"?") for c in token) for token, i in a.get_vocab().items()}
    texts = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect() if not r.text or len(r.text) < 50_000 or r.doc_id == 13]

    def groups(text):
        if not text:
            return []
        left = [(i, vocab[i]) for i in a.encode(" " + text, add_special_tokens=False).ids]
        right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
        if not b"".join(t for _, t in left) == (" " + text).encode() == b"".join(t for _, t in right):
            return []
        found, own, other, at, bt = [], [], [], 0, 0
        left, right = iter(left), iter(right)
        while True:
            if at <= bt and (token := next(left, None)):
                own.append(token[0])
                at += len(token[1])
            elif token := next(right, None):
                other.append(token[0])
                bt += len(token[1])
            else:
                return found
            if at == bt:
                found.append((own, other))
                own, other = [], []

    held = [(doc_id, groups(text)) for doc_id, text in texts]
    links = [Counter((x, y) for own, other in found for x in own for y in other) for _, found in held]
    count = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    wanted, written = Counter(), Counter()
    for (doc_id, found), own in zip(held, links):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found)
        written[doc_id, text] += 1
        wanted[doc_id, sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), sum(own.values()), sum(n for p, n in own.items() if count[p] == most[p[0]]),
               sum(n * count[p] for p, n in own.items()), hashlib.sha256(text.encode()).hexdigest() if text else ""] += 1
    given = docs.where("text is null or length(text) < 50000 or doc_id = 13")
    assert Counter(map(tuple, alignment.align(given, first, second).collect())) == wanted
    if fan > 3:
        assert Counter(map(tuple, alignment.token_groups(given, first, second).collect())) == written


def test_empty_tables_have_no_rows(docs):
    none = docs.limit(0)
    folder = os.environ["TOKENIZER_DIR"]
    assert packing.pack(none, os.path.join(folder, jobs.WORD_LEVEL_FILE)).count() == 0
    assert alignment.align(none, os.path.join(folder, jobs.BYTE_LEVEL_FILE), os.path.join(folder, jobs.PIECE_FILE)).count() == 0
