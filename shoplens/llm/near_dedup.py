"""Near-duplicate documents by one-permutation MinHash.

Each text becomes a set of word shingles. One hash per shingle fills all bins of
the signature (no repeated hashing); empty bins borrow from a randomly chosen full
bin, the same one for every document, which keeps the estimate unbiased. Bands of
the signature name buckets. Within a bucket, documents are first compared with two
centres only, so the pairs grow with the bucket's size and not with its square:

- the member that shares most buckets with others, usually the text that the
  others were copied from;
- a member chosen by hash, another one in each bucket.

Pairs are then confirmed on the full shingle sets, and confirmed links form
components. Where a bucket's members end in several components, as with texts made from one
template, members outside its largest one are compared with all others that share one of
their rarest shingles. Two sets that are similar enough always do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.tables import id_and_text, saved
from shoplens.llm.words import blocks, find_words, flat_text, lower_ascii, mix, span_hashes, window_starts

BINS = 64
BAND_ROWS = 4

#: A shingle hash: 6 bits choose the bin, 44 are the value; 14 bits above them hold the document's place in a block.
HASH_BITS, VALUE_BITS = 50, 44


def shingle_sets(batch: pa.RecordBatch, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all documents, and each document's first one (one more offset than documents)."""
    data, offsets = flat_text(batch.column("text"))
    data = lower_ascii(data)
    words = find_words(data, offsets)
    hashes = span_hashes(data, words.start, words.end)
    at = window_starts(words.first, shingle_words)
    short = np.flatnonzero((words.counts() > 0) & (words.counts() < shingle_words))
    start = np.concatenate([at, words.first[short]])
    end = np.concatenate([at + shingle_words, words.first[short + 1]])
    doc = np.searchsorted(words.first, start, side="right") - 1
    keys = doc.astype(np.uint64) << np.uint64(HASH_BITS) | span_hashes(hashes, start, end) >> np.uint64(64 - HASH_BITS)
    keys = np.unique(keys)
    edges = np.arange(len(batch) + 1, dtype=np.uint64) << np.uint64(HASH_BITS)
    return keys, np.searchsorted(keys, edges)


def signatures(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of BINS minima per document that has shingles, in order."""
    group = keys >> np.uint64(VALUE_BITS)
    heads = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(keys) else np.zeros(0, np.int64)
    doc = (group[heads] >> np.uint64(HASH_BITS - VALUE_BITS)).astype(np.int64)
    row = np.cumsum(np.diff(first) > 0) - 1
    out = np.zeros((int(row[-1]) + 1 if len(row) else 0, BINS), np.uint64)
    full = np.zeros(out.shape, bool)
    cell = row[doc], (group[heads] & np.uint64(BINS - 1)).astype(np.int64)
    out[cell], full[cell] = keys[heads] & np.uint64((1 << VALUE_BITS) - 1), True
    empty_row, empty_bin = np.nonzero(~full)
    attempt = 0
    while len(empty_row):
        attempt += 1
        # after many random choices the bins are tried in turn, so that every row ends
        source = mix((empty_bin * 4096 + attempt).astype(np.uint64)).astype(np.int64) % BINS if attempt < 256 else (empty_bin + attempt) % BINS
        found = full[empty_row, source]
        out[empty_row[found], empty_bin[found]] = out[empty_row[found], source[found]]
        empty_row, empty_bin = empty_row[~found], empty_bin[~found]
    return out


def _set_keys(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """16 bytes naming each document's shingle set."""
    values = keys & np.uint64((1 << HASH_BITS) - 1)
    return np.stack([span_hashes(values, first[:-1], first[1:]), span_hashes(mix(values), first[:-1], first[1:])], axis=1)


def _key_array(names: np.ndarray) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(names), [None, pa.py_buffer(np.ascontiguousarray(names))]).cast(pa.binary())


def _sign(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            keys, first = shingle_sets(batch, shingle_words)
            size = np.diff(first)
            bands = signatures(keys, first).reshape(-1, BINS // BAND_ROWS, BAND_ROWS)
            name = mix(bands[:, :, 0] + np.arange(BINS // BAND_ROWS, dtype=np.uint64))
            for k in range(1, BAND_ROWS):
                name = mix(name ^ bands[:, :, k])
            ends = np.r_[0, np.cumsum((size > 0) * (BINS // BAND_ROWS))].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(size.astype(np.int64)),
                    _key_array(_set_keys(keys, first)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(name.reshape(-1).view(np.int64))),
                ],
                names=["doc_id", "text_key", "n_shingles", "set_key", "buckets"],
            )

    return run


def _sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            keys, first = shingle_sets(batch, shingle_words)
            values = (keys & np.uint64((1 << HASH_BITS) - 1)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [_key_array(_set_keys(keys, first)), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))],
                names=["set_key", "shingles"],
            )

    return run


def _bucket_members(sets: DataFrame) -> DataFrame:
    """``bucket, set_key, n_shingles, members`` of buckets with several members."""
    members = sets.select("set_key", "n_shingles", F.explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    return saved(members.join(sizes, "bucket"), "near-buckets")


def _centre_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a < b`` of shingle sets to confirm: each bucket's members with its two centres."""
    reach = members.groupBy("set_key").agg(F.sum("members").alias("reach"))
    members = members.join(reach, "set_key")
    centres = members.groupBy("bucket").agg(
        F.max(F.struct("reach", "set_key", "n_shingles")).alias("most"),
        F.max(F.struct(F.xxhash64("bucket", "set_key").alias("by"), "set_key", "n_shingles")).alias("any"),
    )
    centres = centres.select(
        "bucket",
        F.explode(F.array(*[F.struct(F.col(f"{c}.set_key").alias("key"), F.col(f"{c}.n_shingles").alias("n")) for c in ("most", "any")])).alias("c"),
    )
    near_size = F.least("n_shingles", "c.n") * 100 >= F.greatest("n_shingles", "c.n") * percent
    return (
        members.join(centres, "bucket")
        .where((F.col("set_key") != F.col("c.key")) & near_size)
        .select(F.least("set_key", "c.key").alias("a"), F.greatest("set_key", "c.key").alias("b"))
        .distinct()
    )


def _rare_shingle_pairs(members: DataFrame, roots: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a < b`` to confirm between the components that meet in a bucket.

    Shingles are ordered by how many sets have them. Sets that overlap enough share a shingle so
    early in both orders that the shingles from there on can still make up the overlap.
    """
    placed = members.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").select("bucket", "set_key", F.coalesce("root", "set_key").alias("root"))
    largest = (
        placed.groupBy("bucket", "root").agg(F.count("*").alias("n"))
        .groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("top"), F.count("*").alias("roots"))
        .where("roots > 1")
        .select("bucket", F.col("top.root").alias("largest"))
    )
    mixed = saved(placed.join(largest, "bucket").groupBy("set_key", "root").agg(F.max(F.col("root") != F.col("largest")).alias("loose")), "near-mixed")
    shingles = mixed.join(full, "set_key").select("set_key", F.explode("shingles").alias("shingle"))
    uses = shingles.groupBy("shingle").agg(F.count("*").alias("uses"))
    ordered = shingles.join(uses, "shingle").groupBy("set_key").agg(F.array_sort(F.collect_list(F.struct("uses", "shingle"))).alias("s"))
    ordered = ordered.withColumn("n", F.size("s"))
    early = F.slice("s", 1, F.floor(F.col("n") * (100 - percent) / 100).cast("int") + 1)
    rare = ordered.select("set_key", "n", F.posexplode(early).alias("at", "s")).where("s.uses > 1")
    rare = saved(rare.join(mixed, "set_key").select("set_key", "root", "loose", "n", "at", "s.shingle"), "near-rare-shingles")
    a, b = rare.where("loose").alias("a"), rare.alias("b")
    reaches = lambda side: (F.col(f"{side}.n") - F.col(f"{side}.at")) * (100 + percent) >= (F.col("a.n") + F.col("b.n")) * percent
    once = ~F.col("b.loose") | (F.col("a.set_key") < F.col("b.set_key"))
    near_size = F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent
    return (
        a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.root") != F.col("b.root")) & once & near_size & reaches("a") & reaches("b"))
        .select(F.least("a.set_key", "b.set_key").alias("a"), F.greatest("a.set_key", "b.set_key").alias("b"))
        .distinct()
    )


def _confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    side = lambda name: full.select(F.col("set_key").alias(name), F.col("shingles").alias(f"{name}_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(common * 100 >= (F.size("a_set") + F.size("b_set") - common) * percent)
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per row ``doc_id, n_shingles, component_id, kept``: groups of texts linked by Jaccard similarity.

    Two texts are linked when ``100 * |A and B| >= percent * |A or B|`` for their sets
    of distinct ``shingle_words``-word shingles (A-Z lower-cased). A text with fewer
    words is one shingle. ``component_id`` is the smallest ``doc_id`` reachable over
    links; the row that carries it is ``kept``.

    Texts without a word have no shingle and are linked with nothing. Rows with equal
    sets belong together without being compared. Rows that repeat a ``doc_id`` are
    judged one by one. A row without ``doc_id`` joins its group but never names it; alone,
    its component is null, and it is kept only then.
    """
    docs = id_and_text(docs).withColumn("text_key", F.xxhash64("text"))
    signed = saved(
        docs.mapInArrow(_sign(shingle_words), "doc_id long, text_key long, n_shingles long, set_key binary, buckets array<long>"), "near-signatures"
    )
    sets = saved(
        signed.where("n_shingles > 0")
        .groupBy("set_key", "n_shingles")
        .agg(F.min("doc_id").alias("first_id"), F.min("text_key").alias("text_key"), F.first("buckets").alias("buckets")),
        "near-sets",
    )
    members = _bucket_members(sets)
    wanted = members.select("set_key").distinct().join(sets, "set_key").select("text_key")
    full = docs.join(wanted, "text_key", "left_semi").mapInArrow(_sets(shingle_words), "set_key binary, shingles array<long>")
    full = saved(full.groupBy("set_key").agg(F.first("shingles").alias("shingles")), "near-full-sets")
    roots = saved(connected_components(_confirmed(_centre_pairs(members, percent), full, percent)), "near-roots")
    more = saved(_confirmed(_rare_shingle_pairs(members, roots, full, percent), full, percent), "near-links")
    if not more.isEmpty():
        links = roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more)
        roots = saved(connected_components(links), "near-roots")
    named = roots.join(sets.select(F.col("set_key").alias("node"), "first_id"), "node")
    lowest = named.groupBy("root").agg(F.min("first_id").alias("lowest"))
    joined = roots.join(lowest, "root").select(F.col("node").alias("set_key"), "lowest")
    labels = sets.join(joined, "set_key", "left").select("set_key", F.coalesce("lowest", "first_id").alias("component_id"))
    # rows without shingles must not meet under one key
    worded, blank = signed.where("n_shingles > 0"), signed.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    result = worded.join(labels, "set_key", "left").select(columns).union(blank.select(columns))
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
