"""License notices in texts, by diagonal voting.

The rolling hashes of a text's word k-grams meet those of known notices in a join.  Hits of one
notice vote for the offset between text and notice, that is for the place in the text where the
notice would begin; neighbouring places are merged, so that a few changed words do no harm.  The span
that begins there is then verified: enough of the notice must be covered, and the words that tell
the license and its version from others must all stand in the span, one after the other.  Phrases
that name a license are looked up as well.  Null and empty texts have no words and no labels.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Licenses whose name and version stand in a common form of words.
GNU = {
    "gpl-2.0": ("gnu general public license", "2"), "gpl-3.0": ("gnu general public license", "3"),
    "lgpl-2.0": ("gnu library general public license", "2"), "lgpl-2.1": ("gnu lesser general public license", "2 1"),
    "lgpl-3.0": ("gnu lesser general public license", "3"), "agpl-3.0": ("gnu affero general public license", "3"),
}
GNU_FORMS = [
    "this work is licensed under the [{name} version {version}]",
    "this work is licensed under the [{name} v{version}]",
    "you can redistribute it and or modify it under the terms of the [{name}] as published by the free software foundation either [version {version} of the license]",
    "you can redistribute it and or modify it under the terms of the [{name}] as published by the free software [foundation version {version}]",
    "you can redistribute it and or modify it under the terms of the [{name} version {version}] as published by the free software foundation",
]
CREATIVE_COMMONS = {
    "by": "attribution", "by-sa": "attribution sharealike", "by-nc": "attribution noncommercial", "by-nd": "attribution noderivatives",
    "by-nc-sa": "attribution noncommercial sharealike", "by-nc-nd": "attribution noncommercial noderivatives",
}
#: Well-known notices, in lower case without punctuation; what is in brackets tells them from other licenses.
NOTICES = {
    "apache-1.1": ["licensed under the [apache license version 1 1]"],
    "apache-2.0": [
        "licensed under the [apache license version 2 0]",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at http www [apache org licenses license 2 0]",
    ],
    "mit": [
        "released under [the mit license]",
        "permission is hereby granted free of charge to any person obtaining a copy of [this software and associated documentation files] the software to [deal in the software] without restriction",
    ],
    "mpl-2.0": [
        "this source code form is subject to the terms of the [mozilla public license v 2 0]",
        "licensed under the [mozilla public license version 2 0]",
        "licensed under the [mozilla public license 2 0]",
    ],
    "isc": [
        "released under [the isc license]",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted [provided that the above copyright notice and this permission notice appear in all copies]",
    ],
    "bsd": ["[redistribution and use in source and binary forms] with or without modification are permitted provided that the following conditions are met"],
    "bsd-2-clause": [
        "licensed under the [bsd 2 clause] license",
        "the following disclaimer in the documentation and or other materials [provided with the distribution this software is provided by]",
    ],
    "bsd-3-clause": [
        "licensed under the [bsd 3 clause] license",
        "[neither the name of] the copyright holder nor the names of its contributors may be used [to endorse or promote products derived from this software]",
    ],
}
NOTICES |= {label: [form.format(name=name, version=version) for form in GNU_FORMS] for label, (name, version) in GNU.items()}
NOTICES |= {
    f"cc-{terms}-{version}.0": [f"licensed under [cc {terms.replace('-', ' ')} {version} 0]", f"licensed under a [creative commons {name} {version} 0]"]
    for terms, name in CREATIVE_COMMONS.items() for version in (3, 4)
}
for _label in NOTICES.keys() - {"bsd"}:
    NOTICES[_label].append(f"spdx [license identifier {re.sub('[-.]', ' ', _label)}]")
GRAM = 3
NEAR = 3  # offsets at most so far apart belong to one place
COVERED = 0.6


def _hash_from(words: Column, x: Column, i: Column) -> Column:
    return F.xxhash64(x, *(F.get(words, i + j) for j in range(1, GRAM)))


def _grams(words: Column) -> Column:
    starts = F.slice(words, 1, F.greatest(F.size(words) - (GRAM - 1), F.lit(0)))
    return F.transform(starts, lambda x, i: _hash_from(words, x, i))


def _places(words: Column, phrase: str) -> Column:
    """Starts of the phrase; most texts lack its last word and are done at once."""
    first, *rest = phrase.split()
    at = F.filter(F.transform(words, lambda x, i: F.when(reduce(lambda a, b: a & b, [x == first, *(F.coalesce(F.get(words, i + j) == w, F.lit(False)) for j, w in enumerate(rest, 1))]), i)), lambda i: i.isNotNull())
    return F.when(F.array_contains(words, rest[-1]), at).otherwise(F.array().cast("array<int>"))


def telling_grams(notice: str) -> list[int]:
    """Places of the grams inside the brackets of a notice."""
    places, at = [], 0
    for i, part in enumerate(re.split(r"[\[\]]", notice)):
        size = len(part.split())
        places += range(at, at + size - GRAM + 1) if i % 2 else ()
        at += size
    return places


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row for each document: word count, phrase places, labels and the best verified notice's share."""
    spark = docs.sparkSession
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), upper, upper.lower())
    words = docs.select("doc_id", F.array_remove(F.split(text, WORD_BREAK), "").alias("words"))
    notices = [(label, n, re.sub(r"[\[\]]", "", notice).split(), telling_grams(notice)) for label, all_of in NOTICES.items() for n, notice in enumerate(all_of)]
    notices = spark.createDataFrame(notices, "label string, part int, words array<string>, telling array<int>")
    known = notices.select("label", "part", "telling", (F.size("words") - (GRAM - 1)).alias("grams"), F.posexplode(_grams(F.col("words"))).alias("place", "gram"))

    hits = words.select("doc_id", F.posexplode(_grams(F.col("words"))).alias("at", "gram")).join(F.broadcast(known), "gram")
    notice = ["doc_id", "label", "part", "grams", "telling"]
    votes = hits.groupBy(*notice, (F.col("at") - F.col("place")).alias("start")).agg(F.collect_set("place").alias("places"))
    span = Window.partitionBy(*notice).orderBy("start").rangeBetween(0, NEAR)
    spans = votes.select(*notice, F.array_distinct(F.flatten(F.collect_list("places").over(span))).alias("places"))
    spans = spans.where(F.size(F.array_except("telling", "places")) == 0).select("doc_id", "label", (F.size("places") / F.col("grams")).alias("share"))
    found = spans.groupBy("doc_id").agg(F.collect_set(F.when(F.col("share") >= COVERED, F.col("label"))).alias("found"), F.max("share").alias("share")).withColumnRenamed("doc_id", "found_id")

    base = words.select("doc_id", F.size("words").cast("long").alias("n_words"), *(_places(F.col("words"), phrase).alias(label) for phrase, label in PHRASES.items()))
    starts = F.concat(*(F.col(f"`{label}`") for label in PHRASES.values()))
    labels = F.array_compact(F.array(*(F.when(F.size(f"`{label}`") > 0, F.lit(label)) for label in PHRASES.values())))
    base = base.select("doc_id", "n_words", starts.alias("starts"), labels.alias("named"))
    return base.join(found, F.col("doc_id") == F.col("found_id"), "left").select(
        "doc_id", "n_words", F.size("starts").cast("long").alias("n_base"), F.array_min("starts").cast("long").alias("first_word"), F.array_max("starts").cast("long").alias("last_word"),
        F.array_join(F.array_sort("named"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("named", F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.greatest(F.coalesce("share", F.lit(0.0)), F.when(F.size("named") > 0, 1.0).otherwise(0.0)).alias("score"),
    )
