"""Conversations as training texts within a token budget.

Prefix sums of the turns' sizes cut a conversation into windows of whole turns.  Each window
repeats the system turn and the end of the window before it; only assistant turns that are new in
the window count for the loss.  Control strings inside roles and texts are escaped, and
`read_back` undoes that.  Null roles and texts count as empty, and turns of equal number go by role
and text.  A window stays within the budget unless the system turn and a single other turn exceed it.

Texts move once: all steps work on rows that are dealt out by conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
BUDGET, HISTORY = 2048, 256
MARKS = 6  # tokens of a turn beside its text


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescaped(text: Column) -> Column:
    back = F.replace(text, F.lit("&lt;|"), F.lit("<|"))
    return F.replace(F.replace(back, F.lit("&#10;"), F.lit("\n")), F.lit("&amp;"), F.lit("&"))


def turn_tokens(text: Column) -> Column:
    """An upper estimate of the tokens of a turn's escaped text and its marks, for byte-pair vocabularies.

    Two letters or spaces count as one token, every byte of other characters as one.
    """
    letters = " ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    others = F.octet_length(F.translate(text, letters, ""))
    return others + F.ceil((F.octet_length(text) - others) / 2) + MARKS


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens: Column | None = None) -> DataFrame:
    """conv_id, window, formatted, new_from (where what isn't repeated begins) and loss spans.

    tokens is the size of each row's turn by the tokenizer in use, marks included; without it, or where it is
    null, turn_tokens estimates the size.  A span has the first character (from 1) and the length of one assistant text in `formatted`.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    estimate = turn_tokens(escaped(text))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), (estimate if tokens is None else F.coalesce(tokens, estimate)).cast("long").alias("tokens"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("*", F.row_number().over(order).alias("place"), F.sum("tokens").over(running).alias("upto"))
    rows = rows.withColumn("leads", (F.col("place") == 1) & (F.col("role") == "system"))

    # A turn goes to the stretch that it starts in, unless it is longer than a stretch: then it stands alone.
    system = F.max(F.when(F.col("leads"), F.col("tokens")).otherwise(0)).over(running)
    stretch = F.greatest(F.lit(1), F.floor((F.lit(budget - history) - system) / 2))
    rows = rows.withColumn("stretch", stretch)
    cut = F.floor((F.col("upto") - F.col("tokens")) / F.col("stretch")) * 2 + (F.col("tokens") > F.col("stretch")).cast("int")
    rows = rows.withColumn("cut", cut).withColumn("starts", (F.col("cut") != F.lag("cut", 1, -1).over(order)).cast("int"))
    rows = rows.withColumn("window", F.sum("starts").over(running) - 1)
    rows = rows.withColumn("final", F.max("window").over(Window.partitionBy("conv_id")))
    rows = rows.withColumn("end", F.max("upto").over(Window.partitionBy("conv_id", "window")))

    goes = lambda window, kind: F.struct(window.alias("window"), F.lit(kind).alias("kind"))
    recent = F.col("end") - F.col("upto") + F.col("tokens") <= history
    again = (
        F.when(F.col("window") == F.col("final"), F.array())
        .when(F.col("leads"), F.transform(F.sequence(F.col("window") + 1, F.col("final")), lambda w: goes(w, 0)))
        .when(recent, F.array(goes(F.col("window") + 1, 1)))
        .otherwise(F.array())
    )
    rows = rows.withColumn("goes", F.explode(F.concat(F.array(goes(F.col("window"), 2)), again)))
    rows = rows.select("conv_id", "goes.window", "goes.kind", "place", "role", "text")

    head = F.concat(F.lit(START), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("&#10;")), F.lit("\n"))
    body = escaped(F.col("text"))
    piece = F.struct("kind", "place", F.concat(head, body, F.lit(END + "\n")).alias("all"), F.length(head).alias("head"), F.when((F.col("kind") == 2) & (F.col("role") == "assistant"), F.length(body)).alias("loss"))
    grouped = rows.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(piece)).alias("pieces"))
    step = lambda state, p: F.struct(
        (state.at + F.length(p["all"])).alias("at"),
        F.when(p.loss.isNull(), state.spans).otherwise(F.concat(state.spans, F.array(F.struct((state.at + p.head + 1).alias("first"), p.loss.alias("length"))))).alias("spans"),
    )
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,length:int>>").alias("spans"))
    repeated = F.aggregate(F.filter("pieces", lambda p: p.kind < 2), F.lit(0), lambda n, p: n + F.length(p["all"]))
    return grouped.select("conv_id", "window", F.array_join(F.transform("pieces", lambda p: p["all"]), "").alias("formatted"), (repeated + 1).alias("new_from"), F.aggregate("pieces", begin, step, lambda state: state.spans).alias("loss"))


def read_back(windows: DataFrame) -> DataFrame:
    """What the formatted windows hold, by conversation: digests of its turns and of its loss text."""
    learnt = F.array_join(F.transform("loss", lambda s: F.substring("formatted", s.first, s.length)), "")
    parts = windows.select("conv_id", F.struct("window", F.expr("substring(formatted, new_from)").alias("new"), learnt.alias("learnt"), F.length("formatted").alias("size")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("part.size").alias("formatted_chars"))
    whole = whole.select("conv_id", "formatted_chars", F.array_join("parts.new", "").alias("new"), unescaped(F.array_join("parts.learnt", "")).alias("learnt"))
    plain = unescaped(F.replace(F.replace("new", F.lit(START), F.lit("")), F.lit(END), F.lit("")))
    count = ((F.length("new") - F.length(F.replace("new", F.lit(START), F.lit("")))) / len(START)).cast("long")
    return whole.select("conv_id", count.alias("n_turns"), F.sha2(plain, 256).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
