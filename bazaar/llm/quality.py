"""Quality rules whose limits follow each language and source.

Every text gets a few measures by DataFrame functions alone.  Quantile sketches of them, merged
per language and source, per language and over all, say how much of each is usual; a join brings
that to the documents.  A group of few documents goes by its language, and a language of few by all.
A text fails when it has more than is usual by more than chance explains for its length, so a single
sign in a short text does no harm, and very long texts are held to the usual share.

Null and empty texts have zero for every measure and fail the least length.  Null languages or sources
form groups of their own.  Repeated rows are each judged; columns other than doc_id, text, lang and
source are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
#: Counts with a limit: what each is a share of, and how many come with a single event (a repeated window has six words).
MEASURES = {"n_symbols": ("n_words", 1), "n_marks": ("n_words", 1), "n_repeat_words": ("n_words", 6), "n_dup_lines": ("n_lines", 1)}
UPPER, SPREADS = 0.85, 2.0  # usual is up to so many times the way from the median to this quantile
CHANCE = 3.0  # standard deviations
LEAST_GROUP = 30  # documents that can tell what is usual


def let(value: Column, body) -> Column:
    """body(value), with value computed once for each row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that the text has more than once.

    A window's hash and place share one long, so that one sort brings equal windows together.  The
    words of neighbours are compared, as little of the hash is left in very long texts.
    """
    def places(words: Column, room: Column) -> Column:
        stamp = lambda x, i: let(F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)), lambda h: h - F.pmod(h, room) + i)
        windows = F.sort_array(F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), stamp))
        key = lambda x: x - F.pmod(x, room)
        word = lambda x, j: F.get(words, (F.pmod(x, room) + j).cast("int"))
        same = lambda x, y: F.coalesce((key(x) == key(y)) & (word(x, 0) == word(y, 0)) & (word(x, 1) == word(y, 1)) & (word(x, 2) == word(y, 2)), F.lit(False))
        twice = lambda found: F.filter(found, lambda x, i: same(x, F.get(found, i + 1)) | same(x, F.get(found, i - 1)))
        return F.sort_array(F.transform(let(windows, twice), lambda x: F.pmod(x, room)))

    room = F.pow(F.lit(2.0), F.ceil(F.log2(F.size(words) + 2.0))).cast("long")
    covered = lambda at: F.aggregate(F.transform(at, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(at, i + 1) - x, F.lit(3).cast("long")))), F.lit(0).cast("long"), lambda a, b: a + b)
    return let(let(room, lambda room: places(words, room)), covered)


def measured(docs: DataFrame) -> DataFrame:
    """docs' key columns with the counts of each whole text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda signs: F.length(text) - F.length(F.translate(text, signs, ""))
    words = docs.select("doc_id", "lang", "source", words_of(text).alias("words"), count(SYMBOLS).cast("long").alias("n_symbols"), count("!").alias("n_marks"), let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"), F.greatest(F.size(F.split(text, "\n")), F.lit(1)).alias("n_lines"))
    return words.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols", "n_dup_lines", repeated_words(F.col("words")).alias("n_repeat_words"), "n_marks", "n_lines",
    )


def usual_shares(table: DataFrame) -> DataFrame:
    """For each of_lang and of_source, the usual share of every measure, from the narrowest group that is large enough."""
    share = lambda m, of: F.col(m) / F.greatest(of, F.lit(1))
    sketches = table.select("lang", "source", *(share(m, of).alias(m) for m, (of, _) in MEASURES.items())).rollup("lang", "source").agg(
        F.grouping_id().alias("width"), F.count("*").alias("n"), *(F.percentile_approx(m, [0.5, UPPER], 1000).alias(m) for m in MEASURES))
    usual = F.struct(*((F.col(m)[0] + SPREADS * (F.col(m)[1] - F.col(m)[0])).alias(m) for m in MEASURES))
    group = lambda width, lang, source: F.struct(F.lit(width).cast("long").alias("width"), lang.alias("lang"), source.alias("source"))
    lang, source, none = F.col("lang"), F.col("source"), F.lit(None).cast("string")
    found = sketches.select(F.struct("width", "lang", "source").alias("found"), "n", usual.alias("usual"))
    wider = sketches.where("width = 0").select(lang.alias("of_lang"), source.alias("of_source"), F.explode(F.array(group(0, lang, source), group(1, lang, none), group(3, none, none))).alias("asked"))
    met = wider.join(found, F.col("asked").eqNullSafe(F.col("found")))
    narrowest = F.when(F.col("n") >= LEAST_GROUP, F.col("found.width")).otherwise(7 - F.col("found.width"))
    return met.groupBy("of_lang", "of_source").agg(F.min_by("usual", narrowest).alias("usual"))


def judged(docs: DataFrame) -> DataFrame:
    """One row for each document: its counts, base_failed, and kept."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    table = measured(docs).withColumn("base_failed", failed).checkpoint()
    usual = usual_shares(table.where("not base_failed").withColumn("lang", F.col("lang").cast("string")).withColumn("source", F.col("source").cast("string")))
    rows = table.join(usual, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    over = F.lit(False)
    for m, (of, at_once) in MEASURES.items():
        expected = F.col(f"usual.{m}") * F.col(of)
        over = over | (F.col(m) > expected + CHANCE * at_once * F.sqrt(expected / at_once + 1))
    return rows.select(*table.columns[:8], "base_failed", (~F.col("base_failed") & ~F.coalesce(over, F.lit(False))).alias("kept"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that judged() keeps, with the columns of docs."""
    row = F.struct("doc_id", "lang", "source", F.xxhash64("text").alias("text_id"))  # also tells rows without doc_id, or with the same, apart
    kept = judged(docs.withColumn("doc_id", row)).where("kept").select("doc_id.*").distinct()
    same = [docs[c].eqNullSafe(kept[c]) for c in ("doc_id", "lang", "source")]
    return docs.join(kept, [F.xxhash64(docs["text"]) == kept["text_id"], *same], "left_semi")
