"""Packs documents into training sequences of a fixed length with as little padding as possible.

Which piece goes where depends on lengths alone, so the plan is made from the number of
pieces of each length, however large the corpus is. First, a dominance
reduction fixes pairs that no other choice can beat; then best fit places the rest, largest
first. The plan says "pieces 500 to 799 of length 300 go to sequences 1,200 to 1,499 at offset
724"; each piece finds its own place from its length and its number among equals.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.pieces import token_ids, with_end
from shoplens.llm.tables import id_and_text, saved
from shoplens.llm.words import blocks

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


class Plan:
    """Runs of equally long pieces and the runs of sequences that take them."""

    def __init__(self, counts: dict[int, int]):
        self.left = {length: n for length, n in sorted(counts.items()) if n}
        self.given = defaultdict(int)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int]] = []  #: length, first piece, first sequence, offset

    def place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append((length, self.given[length], sequence, offset))
        self.given[length] += count
        self.left[length] -= count
        if not self.left[length]:
            del self.left[length]

    def open(self, count: int, *lengths: int) -> int:
        """New sequences that each hold pieces of these lengths; the first of them."""
        first, offset = self.sequences, 0
        self.sequences += count
        for length in lengths:
            self.place(length, count, first, offset)
            offset += length
        return first


def _smallest(lengths: list[int], left: dict[int, int], besides: int, count: int) -> list[int]:
    """The smallest pieces, at most ``count``, when one piece of length ``besides`` is taken away."""
    out: list[int] = []
    for length in lengths:
        out += [length] * min(count - len(out), left[length] - (length == besides))
        if len(out) == count:
            break
    return out


def _dominating(length: int, room: int, lengths: list[int], left: dict[int, int]) -> tuple[int, ...] | None:
    """A set with a piece of ``length`` that is at least as good as any other, if that can be proven.

    The set is the piece alone if nothing fits beside it. Otherwise it is the piece with the
    largest partner that fits, if whatever else could stand there instead is no longer in
    total than that partner: it could then take the partner's place in any other packing.
    """
    at = bisect_left(lengths, room + 1) - 1
    if at >= 0 and lengths[at] == length and left[length] == 1:
        at -= 1
    if at < 0:
        return (length,)
    partner = lengths[at]
    if partner == room:
        return length, partner
    small = _smallest(lengths, left, length, 3)
    if len(small) < 2 or small[0] + small[1] > room:
        return length, partner
    if len(small) == 3 and sum(small) <= room:
        return None  # three or more may fit: not decided here
    best, low, high = 0, 0, at
    while low <= high:
        same = low == high and left[lengths[low]] - (lengths[low] == length) < 2
        total = lengths[low] + lengths[high]
        if total > room or same:
            high -= 1
        else:
            best, low = max(best, total), low + 1
    return (length, partner) if partner >= best else None


def reduce_by_dominance(plan: Plan, capacity: int) -> None:
    """Fixes dominating sets, largest pieces first, until none can be proven."""
    found = True
    while found:
        found = False
        for length in sorted(plan.left, reverse=True):
            while length in plan.left and (chosen := _dominating(length, capacity - length, list(plan.left), plan.left)):
                found = True
                partner = chosen[-1] if len(chosen) > 1 else None
                if partner is None:
                    count = plan.left[length]
                elif partner == length:
                    count = plan.left[length] // 2
                else:
                    count = min(plan.left[length], plan.left[partner])
                if partner is not None and partner + length < capacity:
                    count = 1 if partner == length or min(plan.left[partner], plan.left[length]) < 3 else count - 2  # the proof needs the same neighbours
                plan.open(max(1, count), *chosen)


def best_fit(plan: Plan, capacity: int) -> None:
    """Places the remaining pieces, largest first, each in the fullest sequence that has room."""
    rooms: list[int] = []
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  #: by room: first sequence, number of sequences

    def add(room: int, first: int, count: int) -> None:
        if room:
            if not groups[room]:
                insort(rooms, room)
            groups[room].append((first, count))

    while plan.left:
        length = next(reversed(plan.left))
        n = plan.left[length]
        at = bisect_left(rooms, length)
        if at == len(rooms):
            each = min(capacity // length, n)
            count = n // each
            add(capacity - each * length, plan.open(count, *[length] * each), count)
            continue
        room = rooms[at]
        first, count = groups[room].pop()
        if not groups[room]:
            rooms.pop(at)
        taken = min(n, count)
        plan.place(length, taken, first, capacity - room)
        if taken < count:
            add(room, first + taken, count - taken)
        add(room - length, first, taken)


def plan_packing(counts: dict[int, int], capacity: int) -> Plan:
    """A plan for ``counts`` pieces of each length from 1 to ``capacity``."""
    plan = Plan(counts)
    reduce_by_dominance(plan, capacity)
    best_fit(plan, capacity)
    return plan


def _cut_documents(path: str, end_id: int, capacity: int):
    """Pieces of all documents; ``nth`` counts the pieces of equal length within the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in blocks(batches):
            ids, first = with_end(*token_ids(batch.column("text"), path), end_id)
            size = np.diff(first)
            pieces = -(-size // capacity)
            doc = np.repeat(np.arange(len(size)), pieces)
            number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            lead = (size - 1) % capacity + 1  # the first piece takes what does not fill a whole one
            start = np.where(number > 0, lead[doc] + (number - 1) * capacity, 0)
            length = np.where(number > 0, capacity, lead[doc])
            order = np.argsort(length, kind="stable")
            heads = np.searchsorted(length[order], np.arange(capacity + 2))
            nth = np.empty(len(doc), np.int64)
            nth[order] = np.arange(len(doc)) - heads[length[order]] + seen[length[order]]
            seen += np.diff(heads)
            data, begin = memoryview(ids.astype("<u4").tobytes()), first[doc] + start
            crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(number.astype(np.int32)), pa.array(start), pa.array(length)]
                + [pa.array(crc, pa.int64()), pa.array(np.full(len(doc), task, np.int32)), pa.array(nth)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"],
            )

    return run


def _look_up(runs: list[tuple[int, int, int, int]]):
    """Sequence and offset of each piece from its length and its number among all of that length."""
    length, first, sequence, offset = np.array(sorted(runs), np.int64).reshape(-1, 4).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = length << 48 | first
        for batch in batches:
            number = batch.column("number").to_numpy()
            at = np.searchsorted(key, batch.column("length").to_numpy() << 48 | number, side="right") - 1
            kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(sequence[at] + number - first[at]), pa.array(offset[at])],
                names=[*kept, "sequence_id", "offset"],
            )

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Per piece ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its ids and ``end_id``, so null and empty texts are one token long. Only
    documents longer than ``capacity`` are cut, into whole sequences after a first piece that holds
    the remainder. ``offset`` is the piece's place in its sequence, gapless from 0. Rows that
    repeat an id are packed one by one.
    """
    pieces = saved(id_and_text(docs).mapInArrow(_cut_documents(tokenizer_path, end_id, capacity), PIECES), "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    by_task = saved(by_task.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")), "piece-numbers")
    counts = {row.length: row.n for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # one row per length at most
    numbered = pieces.join(by_task, ["task", "length"]).withColumn("number", F.col("before") + F.col("nth"))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(
        _look_up(plan_packing(counts, capacity).runs),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
