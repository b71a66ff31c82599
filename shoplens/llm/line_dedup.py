"""Removes passages that repeat earlier ones, by winnowing over line hashes.

Passages begin and end anywhere in a text's own lines, so texts are wrapped anew: at every word begins
a line of a few words. Of the lines in a passage of ``min_words`` words, the first whose first word has the smallest
hash is its fingerprint. Equal passages have the same one, while most lines are no fingerprint.

Neighbouring passages with one fingerprint form a stretch. Places that share a fingerprint are matched in two steps:

- A stretch that stands earlier as a whole is repeated. This settles the inside of long
  copies with one row for many words.
- Where different stretches share a fingerprint, matches are extended word by word both ways: each of
  their passages is compared.

All words of repeated passages are removed; the first place of a passage stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import saved

#: Names a document: its id, the smallest long if it has none, and a hash of its text.
KEY = ["id", "text_key"]

#: White space between words: space and the control characters 0x09 to 0x0D.
WHITE = " \\t\\n\\u000B\\f\\r"


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc_id = F.col("doc_id").cast("long")
    return docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(-(1 << 63))).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def _with_words(keyed: DataFrame, *others: str) -> DataFrame:
    """Hashes of the words of all texts that have any."""
    trimmed = keyed.withColumn("text", F.trim("text", F.lit(" \t\n\v\f\r"))).where("text <> ''")
    return trimmed.select(*KEY, *others, F.transform(F.split("text", f"[{WHITE}]+"), lambda word: F.xxhash64(word)).alias("words"))


def _words_from(start: Column | int, n: Column | int) -> Column:
    """``n`` word hashes from number ``start`` on, fewer at the text's end."""
    return F.slice("words", F.lit(start) + 1, F.lit(n))


def _stretches(keyed: DataFrame, min_words: int) -> DataFrame:
    """``start, n, mark, content``: ``n`` passages from word ``start`` on that have the fingerprint ``mark``.

    Words become rows before they are compared, since Spark compiles expressions on rows but interprets functions on arrays.
    """
    line_words = 1 << max(0, (min_words // 3).bit_length() - 1)
    lines = min_words - line_words + 1
    last = F.size("words") - min_words
    start = F.col("start")
    # short texts go after this; tested before, or without "outer", all texts would be cut into words twice
    df = _with_words(keyed).select(*KEY, "words", F.explode_outer(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("start"))
    # a passage chooses another line than the one before it if that one's line has just left, or if the new line is less than all others
    both = _words_from(start - 1, lines + 1)
    ends = F.array_min(both).isin(F.get("words", start - 1), F.get("words", start + (lines - 1)))
    df = df.where(start.isNotNull() & F.when(start == 0, True).otherwise(ends & F.array_position(both, F.array_min(both)).isin(1, lines + 1)))
    df = df.withColumn("least", F.array_min(_words_from(start, lines)))
    df = df.withColumn("line", start + F.array_position(_words_from(start, lines), F.col("least")).cast("int") - 1)
    # how many more passages choose it, by halving: those until a lesser line comes
    df = df.withColumn("more", F.lit(0))
    for step in (1 << k for k in reversed(range(lines.bit_length()))):
        df = df.withColumn("more", F.col("more") + F.when(F.array_min(_words_from(start + lines + F.col("more"), step)) >= F.col("least"), step).otherwise(0))
    df = df.withColumn("n", F.least("more", F.col("line") - start, last - start) + 1)
    mark, content = _words_from(F.col("line"), line_words), _words_from(start, F.col("n") + (min_words - 1))
    return df.select(*KEY, "start", "n", F.xxhash64(mark).alias("mark"), F.xxhash64(content).alias("content"))


def _with_shared_mark(stretches: DataFrame) -> DataFrame:
    """Those whose fingerprint stands in another stretch too."""
    marks = stretches.groupBy("mark").agg(F.count("*").alias("places"))
    return stretches.join(marks.where("places > 1").select("mark"), "mark", "left_semi")


def _with_repeated(places: DataFrame, by: str, min_words: int) -> DataFrame:
    """Adds ``repeated``: whether what ``by`` names also stands earlier, without an overlap."""
    first = places.groupBy(by).agg(F.min(F.struct(*KEY, "start")).alias("first"))
    elsewhere = (F.col("id") != F.col("first.id")) | (F.col("text_key") != F.col("first.text_key"))
    return places.join(first, by).withColumn("repeated", elsewhere | (F.col("start") - F.col("first.start") >= min_words)).drop("first")


def _passages(keyed: DataFrame, stretches: DataFrame, min_words: int) -> DataFrame:
    """``start, content`` of every passage in the given stretches."""
    wanted = stretches.groupBy(KEY).agg(F.collect_set(F.struct("start", "n")).alias("wanted"))
    numbers = F.flatten(F.transform("wanted", lambda w: F.sequence(w["start"], w["start"] + w["n"] - 1)))
    df = _with_words(keyed.join(wanted, KEY), "wanted").select(*KEY, "words", F.explode_outer(numbers).alias("start"))
    return df.select(*KEY, "start", F.xxhash64(_words_from(F.col("start"), min_words)).alias("content"))


def repeated_words(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``id, text_key, start, stop``: runs of words, numbered from 0, that repeat earlier ones. They may overlap."""
    keyed = _keyed(docs)
    shared = saved(_with_shared_mark(saved(_stretches(keyed, min_words), "stretches")), "shared-stretches")
    judged = saved(_with_repeated(shared, "content", min_words), "judged-stretches")
    unlike = _with_shared_mark(judged.where("not repeated"))
    passages = _with_repeated(saved(_passages(keyed, unlike, min_words), "passages"), "content", min_words)
    runs = judged.where("repeated").select(*KEY, "start", "n").union(passages.where("repeated").select(*KEY, "start", F.lit(1)))
    return runs.select(*KEY, "start", (F.col("start") + F.col("n") + (min_words - 1)).alias("stop"))


def _kept_words(runs: DataFrame) -> DataFrame:
    """``kept, rest, n_removed`` per document: the runs of words between removed ones, and the first word after them all."""
    before = F.max("stop").over(Window.partitionBy(*KEY).orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    gaps = runs.withColumn("before", F.coalesce(before, F.lit(0)))
    gap = F.when(F.col("start") > F.col("before"), F.struct(F.col("before").alias("start"), (F.col("start") - F.col("before")).alias("n")))
    per_document = gaps.groupBy(KEY).agg(F.array_sort(F.collect_list(gap)).alias("kept"), F.max("stop").alias("rest"), F.sum(gap["n"]).alias("n_kept"))
    return per_document.select(*KEY, "kept", "rest", (F.col("rest") - F.coalesce("n_kept", F.lit(0))).alias("n_removed"))


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Per row ``doc_id, text, n_removed``, where ``text`` lacks the ``n_removed`` words of repeated passages.

    A word goes if it lies in ``min_words`` consecutive words that also stand earlier: in an earlier document, or in
    the same one without an overlap. White space does not matter for this, and what follows a removed word
    goes with it. "Earlier" goes by ``doc_id``, then by a hash of the text, then by place. A null text becomes an
    empty one. Rows without an id come first; rows equal in id and text count as one document and get the same
    result. A text must fit in a task's memory about ten times.
    """
    joined = _keyed(docs).join(_kept_words(saved(repeated_words(docs, min_words), "repeated-words")), KEY, "left")
    words = F.regexp_extract_all("text", F.lit(f"[^{WHITE}]+[{WHITE}]*"), F.lit(0))
    joined = joined.withColumn("words", F.when(F.col("rest").isNotNull(), words))
    runs = F.transform("kept", lambda run: F.array_join(F.transform(F.sequence(run["start"], run["start"] + run["n"] - 1), lambda k: F.get("words", k)), ""))
    after = F.array_join(F.slice("words", F.col("rest") + 1, F.size("words")), "")
    return joined.select(
        "doc_id",
        F.when(F.col("rest").isNull(), F.col("text")).otherwise(F.concat(F.array_join(runs, ""), after)).alias("text"),
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
    )
