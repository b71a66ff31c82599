"""Intermediate tables."""

from __future__ import annotations

import pyarrow as pa
from corpus_fixtures import make_docs

from shoplens.llm.tables import BATCH_SETTING, saved


def test_stored_results_come_from_small_batches(spark, make_docs):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    docs = make_docs((k, "x" * 100_000) for k in range(300)).coalesce(1).select("text")
    assert max(r.size for r in saved(docs.mapInArrow(sizes, "size long"), "batch-sizes").collect()) < 5_000_000
    assert spark.conf.get(BATCH_SETTING, None) is None
