"""The stages from raw documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from corpus_fixtures import make_docs
from odd_texts import ODD_TEXTS

from shoplens.llm.tables import saved


def apply(spark, docs, stages):
    for _, stage in stages:
        docs = stage(spark, saved(docs, "stage-input"), "")
    return docs


def test_stages_keep_columns_and_clean_documents(spark, make_docs):
    clean = [" ".join(f"en{k}{'abcdefgh'[j % 8]}word{j}" for j in range(60)) for k in range(20)]
    near = clean[0].replace("word59", "other")
    rows = [(k, t, "en", "a") for k, t in enumerate([*clean, clean[1], near])] + [(None, clean[2], "en", None), (1, clean[1], "en", "a")]
    docs = make_docs(rows + [(100 + k, t, None, None) for k, t in enumerate(ODD_TEXTS)])
    kept = apply(spark, docs, corpus_pipeline.STAGES[:-1])
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert len(set(texts)) == len(texts)
    assert set(clean[1:]) <= set(texts) and len({clean[0], near} & set(texts)) == 1


def test_empty_table(spark, make_docs):
    assert apply(spark, make_docs([]), corpus_pipeline.STAGES).count() == 0
