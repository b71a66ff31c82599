"""Log-likelihood of whole documents under a gated recurrent language model trained on the corpus.

Word counts of all training documents come first. They number the model's words and price
all others: the model predicts "some other word", and the counts say which. Trainers
then learn from their own part of the documents and their parameters are averaged, a few times
with more documents each time, until every training document has been read.

A score is thus a true probability of the text, comparable with ``base_score``, the
probability under word counts alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm import gated
from shoplens.llm.tables import saved
from shoplens.llm.words import blocks, find_words, flat_text, lower_ascii, span_hashes

#: Every executor holds the counts of at most this many words; those of other words come by a join.
COMMON_WORDS = 200_000

#: Common words are found by so many leading bits of their hashes. Of words that share them, only the most frequent is common.
SLOT_BITS = 21

#: A task lays out documents with about this many words at once.
LAID_OUT = 8_000_000

#: Training documents are dealt into 16 parts; each round of averaging reads so many of them.
ROUNDS = (1, 3, 12)

#: Parameters travel in pieces of this many numbers.
SLICE = 8192


class Vocabulary(NamedTuple):
    """What every scorer needs to know of the word counts."""

    words: np.ndarray  #: hashes of common words
    counts: np.ndarray
    numbers: np.ndarray  #: the model's number of each common word, or that of other words
    model_counts: np.ndarray  #: by the model's number: how often it stands in training documents
    train_tokens: int
    distinct: int
    other_share: float  #: the sum of count + 1 over words that the model does not know, and 1 for new words


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts, A-Z lower-cased, as hashes, and each text's first one (and the total)."""
    data, offsets = flat_text(column)
    data = lower_ascii(data)
    words = find_words(data, offsets)
    return span_hashes(data, words.start, words.end).view(np.int64), words.first


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(word_hashes(b.column("text"))[0], return_counts=True) for b in blocks([batch])]
        if found:
            words, at = np.unique(np.concatenate([w for w, _ in found]), return_inverse=True)
            counts = np.bincount(at, weights=np.concatenate([n for _, n in found]), minlength=len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], names=["word", "n"])


def _slots(words: np.ndarray) -> np.ndarray:
    return (words.view(np.uint64) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def learn_vocabulary(counts: DataFrame, n_documents: int) -> Vocabulary:
    """From ``word, n`` of all training documents; ``n_documents`` is the number of their ends."""
    level = F.floor(F.log2("n") * 4)
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()  # a few hundred at most
    lowest, room = None, COMMON_WORDS
    for row in sorted(levels, reverse=True):
        room -= row.words
        if room < 0:
            break
        lowest = row.level
    common = counts.where(level >= lowest if lowest is not None else F.lit(False)).toArrow()
    words, n = common["word"].to_numpy(), common["n"].to_numpy()
    order = np.lexsort((words, -n))
    order = order[np.unique(_slots(words[order]), return_index=True)[1]]
    words, n = words[order], n[order]
    top = np.lexsort((words, -n))[: gated.WORDS - 2]
    numbers = np.full(len(words), gated.RARE, np.uint16)
    numbers[top] = np.arange(2, 2 + len(top))
    total, distinct = sum(row.n for row in levels), sum(row.words for row in levels)
    model_counts = np.zeros(gated.WORDS, np.int64)
    model_counts[gated.END], model_counts[2 : 2 + len(top)] = n_documents, n[top]
    model_counts[gated.RARE] = total - n[top].sum()
    return Vocabulary(
        words, n, numbers, model_counts, total + n_documents, distinct + (n_documents > 0), float(model_counts[gated.RARE] + distinct - len(top) + 1)
    )


def _finder(vocabulary: Vocabulary) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tells for each word whether it is common, its count and its number in the model."""
    slots = np.full(1 << SLOT_BITS, len(vocabulary.words), np.int32)
    slots[_slots(vocabulary.words)] = np.arange(len(vocabulary.words))
    words, counts = np.r_[vocabulary.words, 0], np.r_[vocabulary.counts, 0]
    numbers = np.r_[vocabulary.numbers, gated.RARE].astype(np.uint16)

    def find(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        place = slots.take(_slots(found))
        common = (words.take(place) == found) & (place < len(vocabulary.words))
        place[~common] = len(vocabulary.words)
        return common, counts.take(place), numbers.take(place)

    return find


def _with_ends(numbers: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(numbers, first[1:], gated.END), first + np.arange(len(first))


def _lay_out(parts: list[tuple[np.ndarray, np.ndarray]]) -> gated.Lanes:
    sizes = np.concatenate([np.diff(first) for _, first in parts])
    return gated.lay_out(np.concatenate([numbers for numbers, _ in parts]), np.r_[0, np.cumsum(sizes)])


def _train(vocabulary: Vocabulary, parameters: dict[str, np.ndarray]):
    """Learns from a task's documents; returns the parameters in slices, with the number of words they saw."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held, seen, total = {name: x.copy() for name, x in parameters.items()}, [], 0, 0
        find = _finder(vocabulary)

        def learn() -> None:
            if held:
                gated.run(own, _lay_out(held), train=True)
                held.clear()

        for batch in blocks(batches):
            words, first = word_hashes(batch.column("text"))
            held.append(_with_ends(find(words)[2], first))
            seen, total = seen + len(words), total + len(words) + len(batch)
            if seen > LAID_OUT:
                learn()
                seen = 0
        learn()
        if total:
            flat = np.concatenate([x.reshape(-1) for x in own.values()])
            slices = [flat[k : k + SLICE].tobytes() for k in range(0, len(flat), SLICE)]
            task = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(slices)), pa.int32()), pa.array([task] * len(slices), pa.int32())]
                + [pa.array([total] * len(slices), pa.int64()), pa.array(slices, pa.binary())],
                names=["slice", "task", "weight", "numbers"],
            )

    return run


def _mean(rows: pd.DataFrame) -> pd.DataFrame:
    numbers = np.stack([np.frombuffer(x, np.float32) for x in rows["numbers"]])
    mean = np.average(numbers, axis=0, weights=rows["weight"]).astype(np.float32)
    return pd.DataFrame({"slice": rows["slice"][:1], "task": rows["task"][:1] // 64, "weight": [rows["weight"].sum()], "numbers": [mean.tobytes()]})


def train_model(training: DataFrame, vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """Parameters learned from every row of ``training`` (``doc_id, text``)."""
    parameters = gated.new_parameters(vocabulary.model_counts)
    part, begin = F.pmod(F.xxhash64("doc_id", "text"), F.lit(sum(ROUNDS))), 0
    columns = "slice int, task int, weight long, numbers binary"
    for parts in ROUNDS:
        chosen = training.where((part >= begin) & (part < begin + parts))
        begin += parts
        trained = chosen.mapInArrow(_train(vocabulary, parameters), columns)
        groups = trained.groupBy("slice", F.floor(F.col("task") / 64)).applyInPandas(_mean, columns)
        found = groups.groupBy("slice").applyInPandas(_mean, columns).collect()  # one set of parameters
        if found:
            flat = np.concatenate([np.frombuffer(row.numbers, np.float32) for row in sorted(found, key=lambda row: row.slice)])
            edges = np.cumsum([x.size for x in parameters.values()])[:-1]
            parameters = {name: x.reshape(parameters[name].shape).copy() for name, x in zip(parameters, np.split(flat, edges))}
    return parameters


SCORED = (
    "row long, doc_id long, held_out boolean, n_tokens long, n_known long, model_logs double, common_logs double, other_logs double, "
    "n_other long, rare array<long>"
)


def _score(vocabulary: Vocabulary, parameters: dict[str, np.ndarray]):
    """The model's part of each document's score, and the words whose counts are still wanted."""

    def finish(held: list[dict], row: int) -> Iterator[pa.RecordBatch]:
        lanes = _lay_out([h["numbers"] for h in held])
        logs = gated.document_logs(lanes, gated.run(parameters, lanes, train=False)) / np.log(10)
        for h in held:
            n = len(h["columns"][0])
            own, logs = logs[:n], logs[n:]
            doc_id, held_out, *sums, rare = h["columns"]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(row, row + n)), doc_id, held_out, sums[0], sums[1], pa.array(own), *sums[2:], rare], names=[c.split()[0] for c in SCORED.split(", ")])
            row += n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, held, seen = TaskContext.get().partitionId() << 40, [], 0
        find = _finder(vocabulary)
        for batch in blocks(batches):
            words, first = word_hashes(batch.column("text"))
            common, counts, numbers = find(words)
            sums = lambda x: np.diff(np.r_[0, np.cumsum(x)][first])
            logs, other = np.log10(counts + 1.0), numbers == gated.RARE
            end = np.log10(vocabulary.model_counts[gated.END] + 1.0)
            rare = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(~common)][first].astype(np.int32)), pa.array(words[~common]))
            ends_known = int(vocabulary.model_counts[gated.END] > 0)
            columns = [np.diff(first) + 1, sums(common) + ends_known, sums(logs * ~other) + end, sums(logs * other), sums(other)]
            held.append({"numbers": _with_ends(numbers, first), "columns": [batch.column("doc_id"), batch.column("held_out"), *map(pa.array, columns), rare]})
            seen += len(words)
            if seen > LAID_OUT:
                yield from finish(held, row)
                row, held, seen = row + sum(len(h["columns"][0]) for h in held), [], 0
        if held:
            yield from finish(held, row)

    return run


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Per row ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``; scores are log10 probabilities.

    Rows where ``held_out`` is true are scored but not learned from; null counts as true. The
    end of a document is a token, so null and empty texts have one. ``n_known`` counts tokens
    that stand in training documents. Without training documents every word is new and both
    scores still have a value.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.coalesce(held_out, F.lit(True)).alias("held_out"))
    training = docs.where(~F.col("held_out")).select("doc_id", "text")
    counts = saved(training.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    vocabulary = learn_vocabulary(counts, training.count())
    scored = saved(docs.mapInArrow(_score(vocabulary, train_model(training, vocabulary)), SCORED), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"), F.count("*").alias("n_rare"))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    all_counts = float(np.log10(vocabulary.train_tokens + vocabulary.distinct + 1))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.train_tokens).cast("long").alias("train_tokens"),
        (F.col("common_logs") + F.col("other_logs") + rare_logs - F.col("n_tokens") * all_counts).alias("base_score"),
        (F.col("model_logs") + F.col("other_logs") + rare_logs - F.col("n_other") * float(np.log10(vocabulary.other_share))).alias("score"),
    )
