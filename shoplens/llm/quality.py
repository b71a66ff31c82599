"""Document quality by rules on the text and by lines that a host repeats on many pages.

Menus, notices and other boilerplate stand on many pages of one host. Each line is named by
a hash of its words, and the pages of the host that carry it are counted. Lines above the
limits do not count as content, and a document that loses most of its words this way is rejected.

Pages with the same text count once. Near copies count each, since pages that differ in a few words only
may as well be menus with little else. The limit that grows with the host keeps the content of
small groups of near copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import saved
from shoplens.llm.words import blocks, find_words, flat_text, lower_ascii, span_hashes, window_starts

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 5

#: A document needs this many words.
MIN_WORDS = 10
#: At most this share of the words may stand in repeated windows, in percent.
MAX_REPEAT_PERCENT = 20
#: A line on more pages of a host than this, and on more than this share of them in percent, is boilerplate.
MAX_PAGES = 20
MAX_PAGES_PERCENT = 1
#: A document whose own lines hold less than this share of its words is depleted, in percent.
MIN_KEPT_PERCENT = 30

FEATURES = (
    "row long, doc_id long, host string, text_key long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "lines array<struct<line: long, n: int>>"
)


def _sums(flags: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(flags)]
    return total[end] - total[start]


def _repeats(doc: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which (doc, value) pairs come more than once, and which of them are not the first."""
    order = np.lexsort((value, doc))
    same = (doc[order][1:] == doc[order][:-1]) & (value[order][1:] == value[order][:-1])
    later, several = np.zeros(len(doc), bool), np.zeros(len(doc), bool)
    later[order[1:][same]] = True
    several[order[1:][same]] = several[order[:-1][same]] = True
    return several, later


def text_features(column: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """The counts of each text; then for each line with a word its text, the hash of its words and their number."""
    data, offsets = flat_text(column)
    words = find_words(data, offsets)
    doc, n_words = words.docs(), words.counts()
    hashes = span_hashes(data, words.start, words.end)
    chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]

    at = window_starts(words.first, REPEAT_WORDS)
    several, _ = _repeats(doc[at], span_hashes(hashes, at, at + REPEAT_WORDS))
    steps = np.zeros(len(doc) + 1, np.int64)
    np.add.at(steps, at[several], 1)
    np.add.at(steps, at[several] + REPEAT_WORDS, -1)
    repeated = np.cumsum(steps)[:-1] > 0

    breaks = data == 10
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[1:][breaks] = True  # a line begins after its predecessor's line feed
    begin = np.flatnonzero(edge)[:-1] if len(data) else np.zeros(0, np.int64)
    end = np.r_[begin[1:], len(data)]
    end = end - ((end > begin) & breaks[end - 1]) if len(data) else end
    first, after = np.searchsorted(words.start, begin), np.searchsorted(words.start, end)
    worded = after > first
    begin, end, first, after = (x[worded] for x in (begin, end, first, after))
    line_doc = doc[first]
    _, later = _repeats(line_doc, span_hashes(data, begin, end))
    normal = span_hashes(span_hashes(lower_ascii(data), words.start, words.end), first, after)

    counts = {
        "n_words": n_words,
        "word_chars": np.diff(np.r_[0, np.cumsum(chars[words.end] - chars[words.start])][words.first]),
        "n_symbols": _sums(np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8)), offsets[:-1], offsets[1:]),
        "n_dup_lines": np.bincount(line_doc[later], minlength=len(n_words)),
        "n_repeat_words": _sums(repeated, words.first[:-1], words.first[1:]),
    }
    return counts, line_doc, normal.view(np.int64), after - first


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    for batch in blocks(batches):
        counts, line_doc, line, n = text_features(batch.column("text"))
        first = np.searchsorted(line_doc, np.arange(len(batch) + 1)).astype(np.int32)
        lines = pa.StructArray.from_arrays([pa.array(line), pa.array(n.astype(np.int32))], names=["line", "n"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(row, row + len(batch))), batch.column("doc_id"), batch.column("host"), batch.column("text_key")]
            + [pa.array(c.astype(np.int64)) for c in counts.values()]
            + [pa.ListArray.from_arrays(pa.array(first), lines)],
            names=["row", "doc_id", "host", "text_key", *counts, "lines"],
        )
        row += len(batch)


def _frequent_lines(features: DataFrame, max_pages: int) -> DataFrame:
    """``host, line`` of the lines that too many different texts of a host have."""
    texts = features.groupBy("host", "text_key").agg(F.first("lines").alias("lines"))
    hosts = texts.groupBy("host").agg(F.count("*").alias("texts"))
    pages = texts.select("host", F.explode(F.array_distinct("lines.line")).alias("line")).groupBy("host", "line").agg(F.count("*").alias("pages"))
    often = pages.where(F.col("pages") > max_pages).join(hosts, "host")
    return often.where(100 * F.col("pages") > MAX_PAGES_PERCENT * F.col("texts")).select("host", "line")


def judge_quality(docs: DataFrame, host: str = "source", max_pages: int = MAX_PAGES) -> DataFrame:
    """Per row ``doc_id, n_words``, the counts below, ``base_failed, kept`` and ``n_boilerplate_words``.

    ``word_chars`` counts characters in words, ``n_symbols`` signs that mark-up leaves behind,
    ``n_dup_lines`` lines equal to an earlier one, ``n_repeat_words`` words in five-word windows
    that the text has more than once. ``base_failed`` marks texts that are too short or
    repetitive; ``kept`` needs enough content besides the host's boilerplate as well.

    Null and empty texts fail. Rows without a host are one host. A line counts once for each different text,
    however often the text holds it or comes itself.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    features = saved(docs.mapInArrow(_features, FEATURES), "quality-features")
    frequent = saved(_frequent_lines(features, max_pages), "frequent-lines")
    lines = features.select("row", "host", F.explode("lines").alias("l")).select("row", "host", "l.line", "l.n")
    lost = lines.join(frequent, ["host", "line"]).groupBy("row").agg(F.sum("n").alias("n_boilerplate_words"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.col("n_boilerplate_words")
    return (
        features.join(lost, "row", "left")
        .withColumn("n_boilerplate_words", F.coalesce("n_boilerplate_words", F.lit(0)))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (100 * left >= MIN_KEPT_PERCENT * F.col("n_words")))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_boilerplate_words")
    )
