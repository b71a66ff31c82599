"""Rearranged documents against a plain version of the same rules, and back again."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from corpus_fixtures import make_docs
from odd_texts import ODD_TEXTS
from pyspark.sql import functions as F

from shoplens.llm.fill_in_middle import fill_in_middle, restored_text
from shoplens.llm.rank_index import WaveletMatrix


@pytest.mark.parametrize("n_classes", [1, 2, 3, 8, 9])
def test_ranks_count_every_class(n_classes):
    rng = np.random.default_rng(n_classes)
    for length in (0, 1, 63, 64, 65, 1000):
        classes = rng.integers(0, n_classes, length).astype(np.uint8)
        index, at = WaveletMatrix(classes, n_classes), np.arange(length + 1)
        for kind in range(n_classes):
            assert index.rank(kind, at).tolist() == np.r_[0, np.cumsum(classes == kind)].tolist()


def rearranged(doc_id, text, seed, fim, spm, ends):
    text = text or ""
    units = re.findall(f"[^{ends}]*[{ends}]|[^{ends}]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= fim:
        return len(units), "plain", None, None, text
    a, b = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if draws[3] % 100 < spm:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("fim, spm, ends", [(100, 50, "\n"), (60, 20, ".!?\n")])
def test_cuts_and_round_trips(make_docs, fim, spm, ends):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["a<M>b\nc", "<", "<P", "\n<S\n>"] + ["".join(rng.choices(["a ", "é", "日", "\n", ".", "!", "<", "P>", "\r\n", "😀"], k=rng.randint(0, 40))) for _ in range(400)]
    texts.append("line é\n" * 300000)
    rows = fill_in_middle(make_docs([*enumerate(texts), (None, "a\nb\nc")]), 7, fim, spm, ends)
    for row in rows.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect():
        text = "a\nb\nc" if row.doc_id is None else texts[row.doc_id]
        assert tuple(row)[1:6] == rearranged(row.doc_id, text, 7, fim, spm, ends), (text or "")[:80]
        assert row.restored == (text or "")


def test_empty_table_and_repeated_rows(make_docs):
    assert fill_in_middle(make_docs([]), 7).count() == 0
    assert len({tuple(r) for r in fill_in_middle(make_docs([(1, "a\nb\nc")] * 5), 7).collect()}) == 1
