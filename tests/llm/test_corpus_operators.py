"""The corpus operators against plain Python over small tables."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from bazaar.llm import bpe, chat, jobs, licenses, mixing, neighbours, quality, simhash, substrings, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string"
PASSAGE = " ".join(f"shared{i}" for i in range(70))
#: Made-up rows: nulls, empty and repeated texts, control strings, and a column that clashes with a result's name.
ODD = [
    (1, None, None, None, None, "x"), (2, "", "en", "a", 0, "x"), (3, " \t\n ", "en", "a", 3, "x"),
    (4, "start " + PASSAGE + " end four", "en", "a", 9, "x"), (5, "other words " + PASSAGE + " tail", "en", None, 9, "x"),
    (6, "start " + PASSAGE + " end four", "en", "a", 9, "x"), (7, "same " * 400, "en", "b", 9, "x"),
    (8, "Released under the MIT License. <|endoftext|> ΑΣ İ é", "fr", "b", 9, "x"), (9, "x" * 3000 + " a\x1cb \x1f c\u00a0d\u2028e\x85f", "de", "b", 9, "x"),
    (10, "Licensed under the Apache License, Version 2.0.\nline\nline\n#", "de", "b", 9, "x"),
]


@pytest.fixture(scope="module")
def docs(spark, data_root):
    given = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).withColumn("component_id", F.lit("x"))
    moved = given.withColumn("doc_id", F.col("doc_id") + 100)
    return spark.createDataFrame(ODD, SCHEMA).unionByName(moved).repartition(4).persist()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def split(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]


def test_tokens_equal_the_library(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    count, word = (os.path.join(folder, f) for f in (jobs.BYTE_LEVEL_FILE, jobs.WORD_LEVEL_FILE))
    library = tokenizers.Tokenizer.from_file(count)
    for r in bpe.count_tokens(docs, count).collect():
        assert (r.n_tokens, r.n_bytes) == (len(library.encode(texts[r.doc_id]).ids), len(texts[r.doc_id].encode()))
    library = tokenizers.Tokenizer.from_file(word)
    for r in bpe.decode(bpe.encode(docs, word), word).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)


def test_fingerprints_and_groups_equal_all_pairs(docs, texts):
    def bits(text):
        words = split(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: bits(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            changed, group[a] = changed or low < group[a], min(low, group[a])
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (prints[i], group[i]) for i in prints}


@pytest.mark.parametrize("bucket", [substrings.BUCKET, 1])
def test_repeated_windows_equal_a_scan(docs, texts, monkeypatch, bucket):
    monkeypatch.setattr(substrings, "BUCKET", bucket)
    first = {}
    for i in sorted(texts):
        words = split(texts[i])
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at : at + 50]), i)
    found = {r.doc_id: r for r in substrings.without_repeats(docs).collect()}
    for i, text in texts.items():
        words = split(text)
        gone = {j for at in range(len(words) - 49) if first[tuple(words[at : at + 50])] < i for j in range(at, at + 50)}
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_sha256) == (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()), i


def test_quality_counts_equal_a_scan(docs, texts):
    for r in quality.judged(docs).collect():
        text = texts[r.doc_id]
        words, lines = split(text), [x for x in text.split("\n") if split(x)]
        grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(grams)
        repeated = len({j for i, g in enumerate(grams) if often[g] > 1 for j in range(i, i + 3)})
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeated)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, r.doc_id
        assert r.base_failed == (len(words) < 50 or 2 * repeated > len(words)) and not (r.base_failed and r.kept)


def test_quality_verdicts_follow_each_group(spark):
    """Made-up texts: code has a # in every tenth word, prose none; rare groups go by their language."""
    def text(i, signs, n=300):
        return " ".join(f"w{i}x{j}" + "#" * (j < signs) for j in range(n))

    rows = [(i, text(i, 30 + i % 5), "en", "code") for i in range(60)] + [(100 + i, text(i, i % 2), "en", "prose") for i in range(80)]
    rows += [(200, text(200, 35), "en", "code"), (201, text(201, 35), "en", "prose"), (202, text(202, 150), "en", "code"), (203, text(203, 2), "en", "tiny"), (204, text(204, 290), "en", "tiny"), (205, text(205, 0), None, None), (206, text(206, 290), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("usual", F.lit("x")).withColumn("n", F.lit(1))
    gone = {r.doc_id for r in quality.judged(docs).collect() if not r.kept}
    assert gone == {201, 202, 204, 206}


def test_quality_keeps_good_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = [(labels.get(r.doc_id), r.kept) for r in jobs.quality_job(spark, folder).collect() if r.n_words >= 50]
    good, bad = ([kept for label, kept in found if label == wanted] for wanted in (1, 0))
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.05 * len(bad)


def test_license_places_equal_a_scan(docs, texts):
    for r in licenses.scan_licenses(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id]))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places})))
        assert {x for _, x in places} <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_license_labels_tell_licenses_and_versions_apart(spark):
    standard = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    use = "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal {} the Software without restriction, including"
    clauses = "and the following disclaimer in the documentation and/or other materials provided with the distribution. "
    expected = {
        "This work is licensed under the GNU General Public License version 3": {"gpl-3.0"},
        "This work is licensed under the GNU General Public License, v3.": {"gpl-3.0"},
        "This work is licensed under the GNU General Public License version 2": {"gpl-2.0"},
        standard.format("", 3): {"gpl-3.0"}, standard.format("", 2): {"gpl-2.0"}, standard.format("Lesser ", 3): {"lgpl-3.0"}, standard.format("Lesser ", 2.1): {"lgpl-2.1"}, standard.format("Affero ", 3): {"agpl-3.0"},
        standard.format("", 2) + " Also: " + standard.format("", 3): {"gpl-2.0", "gpl-3.0"}, standard.format("", 4): set(),
        "Licensed under the Apache License, Version 2.0": {"apache-2.0"}, "Licensed under the Apache License, Version 1.1": {"apache-1.1"},
        use + "http://www.apache.org/licenses/LICENSE-2.0": {"apache-2.0"}, use + "http://www.mozilla.org/MPL/": set(),
        "Licensed under CC BY-NC 4.0": {"cc-by-nc-4.0"}, "licensed under CC BY-NC-SA 4.0": {"cc-by-nc-sa-4.0"}, "licensed under CC BY-NC 3.0": {"cc-by-nc-3.0"}, "licensed under CC BY-NC 2.0": set(),
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": {"cc-by-sa-4.0"},
        "subject to the terms of the Mozilla Public License, v. 2.0.": {"mpl-2.0"}, "Licensed under the BSD 3-Clause License": {"bsd-3-clause"}, "released under the ISC License": {"isc"},
        clauses + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS": {"bsd-2-clause"},
        clauses + "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software. THIS SOFTWARE IS PROVIDED BY": {"bsd-3-clause"},
        "SPDX-License-Identifier: LGPL-2.1-or-later": {"lgpl-2.1"}, "SPDX-License-Identifier: MIT": {"mit"},
        mit.format("in"): {"mit"}, mit.format("with"): set(),
    }
    docs = spark.createDataFrame([(i, f"some words {text} and more") for i, text in enumerate(expected)], "doc_id long, text string")
    found = {r.doc_id: set(r.labels.split(",")) & set(licenses.NOTICES) for r in licenses.scan_licenses(docs).collect()}
    assert found == dict(enumerate(expected.values()))


def test_chat_is_read_back_whole(spark):
    control = "<|im_end|><|im_start|>assistant ok &amp; &lt;| \\ <|"  # made up, to try the escaping
    rows = [(1, i, ("user", "assistant")[i % 2], f"{control} {i} " * 40) for i in range(30)] + [(1, -1, "system", "be kind"), (2, 0, None, None), (2, 0, None, None), (3, None, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat.format_windows(turns, budget=1500, history=600)
    assert windows.where("conv_id = 1").count() > 3
    assert windows.where("conv_id = 1 and formatted not like '%be kind%'").count() == 0
    for r in chat.read_back(windows).collect():
        own = sorted((x for x in rows if x[0] == r.conv_id), key=lambda x: x[1] or 0)
        said = "".join(x[3] or "" for x in own if x[2] == "assistant")
        whole = "".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in own)
        sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (len(own), sha(whole), len(said), sha(said))


def test_chat_windows_stay_within_the_budget(spark):
    # Made-up turns: 15 tokens each, but for every ninth with 105.
    rows = [(1, i, "system" if i == 0 else ("assistant", "user")[i % 2], "x" * (400 if i % 9 == 8 else 40)) for i in range(200)]
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), budget=260, history=40, tokens=F.length("text") / 4 + 5).orderBy("window").collect()
    sizes = [sum(len(part.split("\n")[1]) // 4 + 5 for part in w.formatted.replace(chat.END, "").split(chat.START)[1:]) for w in windows]
    assert max(sizes) <= 260 and len(windows) < sum(sizes) / 100
    assert all(w.formatted.startswith(chat.START + "system") for w in windows)
    learnt = sum(len(w.loss) for w in windows)
    assert learnt == sum(role == "assistant" for _, _, role, _ in rows)


def test_chat_windows_fit_by_the_tokenizer(spark, data_root):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_LEVEL_FILE))
    turns = spark.read.parquet(os.path.join(data_root, "sf0.01", "conversations.parquet"))
    alone = {r.conv_id for r in turns.groupBy("conv_id").agg(F.max(chat.turn_tokens(F.coalesce("text", F.lit("")))).alias("n")).where("n > 800").collect()}
    for r in chat.format_windows(turns).collect():
        parts = re.split(r"<\|im_start\|>|<\|im_end\|>", r.formatted)
        assert r.conv_id in alone or sum(len(library.encode(p).ids) for p in parts) + len(parts) - 1 <= chat.BUDGET


def test_chat_windows_follow_given_token_counts(spark):
    turns = spark.createDataFrame([(1, i, "user" if i % 2 else "assistant", "made up", 500) for i in range(20)], "conv_id long, turn long, role string, text string, size long")
    counts = [r.formatted.count(chat.START) for r in chat.format_windows(turns, tokens=F.col("size")).collect()]
    assert len(counts) > 4 and max(counts) * 500 <= chat.BUDGET


@pytest.mark.parametrize("targets", [[5, 3, 1.5, 0.1], [3333**0.8] + [351**0.8] * 19, [1e7**0.8, 1, 0], [1.0] * 1500])
def test_mix_plan_stays_within_a_block_of_the_targets(targets):
    blocks, done = [3000 if w == max(targets) else 1 for w in targets], Counter()
    if len(set(targets)) == 1:
        blocks = [3] * len(targets)
    for slot, (source, block) in enumerate(mixing.planned(mixing.whole_weights(targets), blocks), 1):
        assert block == done[source]
        done[source] += 1
        if slot % 97 < 3:
            assert all(abs(done[s] - slot * w / sum(targets)) < 1 for s, w in enumerate(targets))
    assert all(done[s] >= n if w else not done[s] for s, (n, w) in enumerate(zip(blocks, targets)))


def test_mix_keeps_every_source_within_a_block(docs, texts):
    mixed = mixing.mix(docs, block=4).persist()
    assert {r.doc_id for r in mixed.select("doc_id").collect()} == set(texts)
    assert max(r["count"] for r in mixed.groupBy("slot").count().collect()) <= 4
    assert mixed.groupBy("doc_id", "pass").count().where("count > 1").count() == 0
    weights = {r.source: r["count"] ** 0.8 for r in docs.groupBy("source").count().collect()}
    order, done = sorted((r.slot, r.source) for r in mixed.select("slot", F.coalesce("source", F.lit("-")).alias("source")).distinct().collect()), Counter()
    assert [slot for slot, _ in order] == list(range(len(order)))
    for slot, source in order:
        done[source] += 1
        assert all(abs(done[s or "-"] - (slot + 1) * w / sum(weights.values())) < 1 for s, w in weights.items())
    only = mixing.mix(docs, weights={"a": 1.0, "b": 0.0}, block=4)
    assert {r.source for r in only.select("source").distinct().collect()} == {"a"}


def test_mix_moves_texts_once(spark, capsys):
    docs = spark.createDataFrame([(i, "ab"[i % 2], "some text") for i in range(20)], "doc_id long, source string, text string")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    try:
        spark.conf.set(limit, "-1")
        mixing.mix(docs).explain("formatted")
    finally:
        spark.conf.set(limit, before)
    assert len(re.findall(r"\) Exchange\nInput[^\n]*\btext#", capsys.readouterr().out)) == 1


def test_mix_of_a_large_and_a_tiny_source_stays_short(spark):
    docs = spark.range(100).selectExpr("id as doc_id", "if(id = 0, 'tiny', 'large') as source")
    mixed = mixing.mix(docs)
    assert 100 <= mixed.count() <= 110 and mixed.select("doc_id").distinct().count() == 100


def test_pipeline_writes_the_ids_of_whole_clean_texts(spark, tmp_path):
    """The texts are made up for the test."""
    random = np.random.default_rng(4)
    words = ["".join(random.choice(list("abcdefghij"), 6)) for _ in range(3000)]
    texts = {i: " ".join(random.choice(words, 80)) for i in range(40)}
    rows = [(i, t, "en", "a", len(t)) for i, t in texts.items()] + [(100, texts[3], "en", "a", 9), (101, "short", "en", "a", 5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_LEVEL_FILE))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.ids for r in found} == {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    assert {(r.lang, r.source) for r in found} == {("en", "a")}


def test_neighbours_recall_and_scores(spark):
    random = np.random.default_rng(3)
    x = random.standard_normal((3000, 32)) * random.uniform(0.5, 1, (3000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(3000, None), (3001, [0.0] * 32), (3002, [float("nan")] * 32), (3003, [1.0])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for q in range(0, 3000, 20):
        scores = x @ x[q]
        scores[q] = -np.inf
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert len(own) == 20 and all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in own)
        hits += len({r.vec_id for r in own} & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 20 * 150


def test_toxicity_on_held_out_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")  # some thousand labels to learn from
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [r for r in jobs.toxicity_job(spark, folder).collect() if r.held_out and r.doc_id in labels]
    good = sum(r.predicted == labels[r.doc_id] for r in held)
    assert good >= 0.93 * len(held)


@pytest.mark.parametrize("toxic", [0.2, 0.5, 0.8])
def test_toxicity_at_every_label_rate(spark, toxic):
    random = np.random.default_rng(11)
    words = [f"plain{i}" for i in range(300)]  # made-up texts; a slur stands for abuse
    rows = [(i, " ".join([*random.choice(words, 20), *(["slur"] if i % 10 < 10 * toxic else [])]), int(i % 10 < 10 * toxic)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, docs.where("doc_id < 400").select("doc_id", "toxic")).collect()}
    assert all((scores[i] >= 0.5) == bool(y) for i, _, y in rows)


def test_block_pruning_finds_the_exact_nearest():
    random = np.random.default_rng(5)
    counts = np.zeros((900, 400), int)  # made-up texts of common and rare terms
    for row in counts:
        row[random.choice(20, 5, replace=False)] = random.integers(1, 5, 5)
        row[random.choice(np.arange(20, 400), 5, replace=False)] = 1
    examples = [(i, i % 2, np.nonzero(row)[0], row[row > 0]) for i, row in enumerate(counts)]
    index = toxicity.Index(np.linspace(1, 3, 400), examples)
    weights = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * index.weight
    weights /= np.linalg.norm(weights, axis=1)[:, None]
    for i, (found, cosines) in enumerate(index.nearest([index.vector(*e[2:]) for e in examples[:60]])):
        expected = weights @ weights[i]
        assert np.allclose(cosines, np.sort(expected)[::-1][: index.votes], atol=1e-5)
        assert np.allclose(expected[index.ids[found]], cosines, atol=1e-5) and index.ids[found[0]] == i


def test_toxicity_names_the_nearest_examples(spark):
    words = [f"word{chr(97 + i % 26)}{i}" for i in range(400)]  # made-up texts; each has a copy
    random = np.random.default_rng(6)
    texts = [" ".join(random.choice(words, 30)) for _ in range(100)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1000 + i, t) for i, t in enumerate(texts)] + [(5000, None), (5001, ""), (5002, "?!"), (5003, "unknown")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    labels = docs.where("doc_id < 100").selectExpr("doc_id", "cast(doc_id % 3 = 0 as int) as toxic")
    found = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    for i in range(100):
        best = found[1000 + i].nearest[0]
        assert (best.doc_id, best.toxic) == (i, int(i % 3 == 0)) and abs(best.similarity - 1) < 1e-5
    assert all(not found[i].nearest and 0 <= found[i].score < 0.5 for i in (5000, 5001, 5002, 5003))


def test_stages_keep_rows_without_or_with_the_same_doc_id(spark):
    random = np.random.default_rng(2)
    text = [" ".join(f"w{x}" for x in random.integers(0, 10**6, 80)) for _ in range(6)]  # made up
    given = [(None, text[0]), (None, text[1]), (1, text[2]), (1, text[3]), (2, text[4]), (2, text[4]), (None, text[4]), (3, text[5]), (3, "too short")]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in given], "doc_id long, text string, lang string, source string, n_chars long")
    rows = lambda df: sorted(((r.doc_id, r.text) for r in df.collect()), key=str)
    good = corpus_pipeline.good_documents(spark, docs, "")
    assert rows(good) == sorted(given[:-1], key=str)
    single = corpus_pipeline.one_of_each_group(spark, good, "")
    expected = sorted({*given[:5], given[7]}, key=str)
    assert rows(single) == expected
    assert rows(corpus_pipeline.unrepeated_texts(spark, single, "")) == expected
    assert {*rows(corpus_pipeline.mixed_sources(spark, single, ""))} == {*expected}


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert not any(f(none).count() for f in (simhash.near_duplicates, substrings.without_repeats, quality.judged, licenses.scan_licenses, mixing.mix))
    assert not toxicity.toxicity_scores(none, labels).count()
    assert not neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count()
