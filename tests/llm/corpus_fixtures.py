"""Fixtures for tests of the corpus operators; test modules import them by name."""

from __future__ import annotations

import os

import pytest


@pytest.fixture()
def make_docs(spark):
    """A documents table from ``(doc_id, text)`` rows or ``(doc_id, text, lang, source)`` rows, in several partitions."""

    def make(rows):
        rows = [(*row, None, None)[:4] for row in rows]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
        return docs.selectExpr("*", "length(text) as n_chars", "'x' as row", "'x' as line", "1 as n").repartition(3)

    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
