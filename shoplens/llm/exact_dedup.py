"""Exact duplicates by an exchange of compressed fingerprints.

Senders sort short fingerprints of their texts, split them by owner and send each owner
one Golomb-coded list. The owner answers with a bitmap that marks the fingerprints it got
from several senders. Only marked texts, the suspects, are then moved and compared
byte by byte, so the exchange costs a few bytes for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import id_and_text, saved

FINGERPRINT_BITS = 48

#: An owner gets about this many fingerprints at most.
OWNER_LOAD = 1 << 20


def golomb_encode(values: np.ndarray) -> tuple[int, bytes]:
    """Ascending integers as Golomb-coded gaps: the number of remainder bits, and the code.

    The divisor is the power of two near the mean gap. All quotients come first, in unary
    with a zero after each, then all remainders.
    """
    gaps = np.diff(np.r_[0, values.astype(np.int64)])
    rest = int(np.log2(max(1.0, 0.69 * gaps.mean()))) if len(gaps) else 0
    ends = np.cumsum((gaps >> rest) + 1)
    unary = np.ones(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 0
    remainders = gaps[:, None] >> np.arange(rest)[::-1] & 1
    return rest, np.packbits(np.concatenate([unary, remainders.astype(np.uint8).reshape(-1)])).tobytes()


def golomb_decode(count: int, rest: int, code: bytes) -> np.ndarray:
    """The integers that ``golomb_encode`` packed."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    zeros = np.flatnonzero(bits == 0)[:count]
    quotients = np.diff(np.r_[-1, zeros]) - 1
    start = int(zeros[-1]) + 1 if count else 0
    remainders = bits[start : start + count * rest].reshape(count, rest).astype(np.int64) @ (1 << np.arange(rest, dtype=np.int64)[::-1])
    return np.cumsum((quotients << rest) + remainders)


def _send(owners: int):
    """A sender's distinct fingerprints as one coded list per owner; ``repeated`` marks those it holds more than once."""
    width = -(-(1 << FINGERPRINT_BITS) // owners)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = [batch.column("fingerprint").to_numpy(zero_copy_only=False) for batch in batches]
        if not sum(map(len, prints)):
            return
        prints, counts = np.unique(np.concatenate(prints), return_counts=True)
        owner = prints // width
        edges = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1], True])
        rows = []
        for start, end in zip(edges[:-1], edges[1:]):
            rest, code = golomb_encode(prints[start:end] - owner[start] * width)
            rows.append((TaskContext.get().partitionId(), int(owner[start]), end - start, rest, code, np.packbits(counts[start:end] > 1).tobytes()))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["sender", "owner", "n", "rest", "code", "repeated"]
        )

    return run


def _answer(lists: pd.DataFrame) -> pd.DataFrame:
    """An owner's bitmap for each list: set where other senders have the fingerprint too."""
    parts = [golomb_decode(row.n, row.rest, row.code) for row in lists.itertuples()]
    values, counts = np.unique(np.concatenate(parts), return_counts=True)
    shared = values[counts > 1]
    return lists[["sender", "owner"]].assign(shared=[np.packbits(np.isin(part, shared)).tobytes() for part in parts])


def _suspects(owners: int):
    """The fingerprints that a sender finds marked in its answers, or holds repeatedly itself."""
    width = -(-(1 << FINGERPRINT_BITS) // owners)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for row in batch.to_pylist():
                marks = np.frombuffer(row["shared"], np.uint8) | np.frombuffer(row["repeated"], np.uint8)
                marks = np.unpackbits(marks, count=row["n"]).astype(bool)
                found.append(golomb_decode(row["n"], row["rest"], row["code"])[marks] + row["owner"] * width)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], names=["fingerprint"])

    return run


def repeated_fingerprints(prints: DataFrame, owners: int) -> DataFrame:
    """The distinct values of the column ``fingerprint`` that come more than once.

    ``prints`` must be a stored table; each of its partitions is a sender.
    """
    lists = saved(
        prints.select("fingerprint").mapInArrow(_send(owners), "sender long, owner long, n long, rest int, code binary, repeated binary"),
        "fingerprint-lists",
    )
    answers = lists.groupBy("owner").applyInPandas(_answer, "sender long, owner long, shared binary")
    return lists.join(answers, ["sender", "owner"]).mapInArrow(_suspects(owners), "fingerprint long").distinct()


def exact_duplicates(docs: DataFrame, row: str | None = None) -> DataFrame:
    """Per row ``doc_id, keep_id, group_size, kept, text_sha256, row``: groups of identical texts.

    Of equal texts the row with the largest ``doc_id`` stays; ``keep_id`` is its id. A null
    text equals an empty one. Where that id repeats within the group, one of its rows
    is kept. A row without ``doc_id`` stays only if its whole group has none. ``row`` names a
    column with a unique long for each row, which tells equal rows apart; by default they are numbered.
    """
    docs = id_and_text(docs, F.monotonically_increasing_id() if row is None else F.col(row))
    fingerprint = F.shiftrightunsigned(F.xxhash64("text"), 64 - FINGERPRINT_BITS)
    digests = saved(
        docs.select("doc_id", "row", fingerprint.alias("fingerprint"), F.unhex(F.sha2("text", 256)).alias("digest")),
        "text-digests",
    )
    owners = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), digests.count() // OWNER_LOAD)
    suspects = saved(repeated_fingerprints(digests, owners), "suspects")
    groups = saved(
        docs.withColumn("fingerprint", fingerprint)
        .join(suspects, "fingerprint", "left_semi")
        .groupBy("text")  # compares bytes; equal rows of a task are combined before they move
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size"),
        "equal-texts",
    )
    keepers = digests.join(groups, "digest").where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).groupBy("digest").agg(F.min("row").alias("keep_row"))
    found = digests.join(groups.join(keepers, "digest"), "digest", "left")
    return found.select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "row",
    )
