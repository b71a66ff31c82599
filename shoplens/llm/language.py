"""Language identification with error-correcting output codes.

Each language gets a codeword, and each bit of the codewords a binary classifier on
byte trigrams. A text's language is the one whose codeword fits the classifiers' votes
with the least loss, each vote weighted by how well that classifier tells that language. A few
wrong votes are thus corrected, and a text that fits two codewords is marked ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import id_and_text
from shoplens.llm.words import blocks, flat_text, lower_ascii

UNKNOWN = "und"
GRAM_BITS = 16

#: More learned languages than this point to a wrong column.
MAX_LANGUAGES = 256

#: A text is ambiguous when the best language's share of the score is below this.
CLEAR_SCORE = 0.6

#: Turns mean votes per trigram into losses; found on rows that were not learned from.
SHARPNESS = 6.0


class LanguageModel(NamedTuple):
    languages: list[str]
    code: np.ndarray  #: +1 or -1 for each language and bit
    trust: np.ndarray  #: weight of each bit for each language; rows add up to 1
    weights: np.ndarray  #: vote of each bit's classifier for each trigram


def codewords(n: int) -> np.ndarray:
    """Codewords of ``n`` languages: any two differ in half of the bits of a Hadamard code."""
    size = 1 << max(1, int(n).bit_length())
    code = np.ones((1, 1), np.int64)
    while len(code) < size:
        code = np.block([[code, code], [code, -code]])
    code = code[1 : n + 1]
    return code[:, np.abs(code.sum(0)) < n] if n > 1 else code[:, :1]


def trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams within each text, and each text's first one (and the total).

    ASCII characters other than letters count as a space; trigrams without a letter are left out.
    """
    data = lower_ascii(data)
    data = np.where((data >= 97) & (data <= 122) | (data >= 128), data, 32).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    middle = data[1:-1]
    grams = (data[:-2] * np.uint32(0x9E3779B1) + middle * np.uint32(0x85EBCA6B) + data[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(32 - GRAM_BITS)
    kept = middle != 32
    for edge in offsets[1:-1]:  # no trigram spans two texts
        kept[max(0, edge - 2) : edge] = False
    at = np.r_[0, np.cumsum(kept)]
    return grams[kept].astype(np.int64), at[np.minimum(offsets, len(kept))]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in blocks(batches):
        grams, first = trigrams(*flat_text(batch.column("text")))
        langs = batch.column("lang").dictionary_encode()
        names = langs.dictionary.to_pylist()
        of_text = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        found = np.bincount(np.repeat(of_text, np.diff(first)) << GRAM_BITS | grams, minlength=len(names) << GRAM_BITS).reshape(-1, 1 << GRAM_BITS)
        for name, row in zip(names, found):
            counts[name] = counts[name] + row if name in counts else row
    for name, row in counts.items():
        gram = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(gram), pa.string()), pa.array(gram), pa.array(row[gram])], names=["lang", "gram", "n"])


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """A model from all rows of ``labelled`` that have a ``lang``; languages weigh the same whatever their number of texts.

    Only trigram counts leave the executors, at most 65,536 for each language. No labelled
    row gives a model that knows no language.
    """
    labelled = labelled.select("text", F.col("lang").cast("string").alias("lang")).where("lang is not null and text is not null")
    languages = sorted(row.lang for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    counted = labelled.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), 1 << GRAM_BITS))
    at = {name: k for k, name in enumerate(languages)}
    counts[[at[name] for name in counted["lang"].to_pylist()], counted["gram"].to_numpy()] = counted["n"].to_numpy()
    share = (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, code, np.ones(code.shape), np.zeros((code.shape[1], 1 << GRAM_BITS)))
    yes, no = code > 0, code < 0
    weights = np.log(yes.T @ share / yes.sum(0)[:, None]) - np.log(no.T @ share / no.sum(0)[:, None])
    trust = np.maximum(share @ weights.T * code, 1e-6)  # the mean vote for the right side
    return LanguageModel(languages, code, trust / trust.sum(axis=1, keepdims=True), weights)


def language_scores(model: LanguageModel, votes: np.ndarray) -> np.ndarray:
    """Share of each language for rows of mean votes: the smaller the weighted loss, the larger."""
    # one language at a time, which bounds the memory however many there are
    fit = np.stack([-SHARPNESS * (np.logaddexp(0, -SHARPNESS * votes * code) @ trust) for code, trust in zip(model.code, model.trust)], axis=1)
    fit = np.exp(fit - fit.max(axis=1, keepdims=True))
    return fit / fit.sum(axis=1, keepdims=True)


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            data, offsets = flat_text(batch.column("text"))
            grams, first = trigrams(data, offsets)
            size = np.diff(first)
            full = np.flatnonzero(size)
            votes = np.zeros((len(batch), len(model.weights)))
            for bit, weight in enumerate(model.weights):
                if len(full):
                    votes[full, bit] = np.add.reduceat(weight[grams], first[:-1][full]) / size[full]
            letters = np.r_[0, np.cumsum((data | 32 >= 97) & (data | 32 <= 122))][offsets]
            worded = np.diff(letters) > 0
            for k in np.flatnonzero(~worded):  # perhaps letters outside ASCII
                worded[k] = any(map(str.isalpha, batch.column("text")[k].as_py()))
            if model.languages:
                share = language_scores(model, votes)
                best, score = share.argmax(axis=1), np.where(worded, share.max(axis=1), 0.0)
                names = [model.languages[b] if w else UNKNOWN for b, w in zip(best, worded)]
            else:
                names, score = [UNKNOWN] * len(batch), np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(score < CLEAR_SCORE)],
                names=["doc_id", "lang_pred", "score", "ambiguous"],
            )

    return run


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row ``doc_id, lang_pred, score, ambiguous``, from the whole text alone.

    ``score`` is between 0 and 1. A text that is null or has no letter gets ``und``, score 0
    and is ambiguous, and so does every text if the model knows no language.
    """
    return id_and_text(docs).mapInArrow(_predict(model), "doc_id long, lang_pred string, score double, ambiguous boolean")
