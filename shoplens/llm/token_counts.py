"""Token counts per document, for corpus budgets: only lengths leave the tokenizer.

Texts are encoded in batches of about equal bytes; long ones are cut at places where no
token can cross, so neither a batch nor a text sets the memory that is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.pieces import cut, piece_lengths
from shoplens.llm.tables import id_and_text
from shoplens.llm.words import blocks, flat_text


def _count(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = piece_lengths(path)
        for batch in blocks(batches):
            pieces = cut(batch.column("text"))
            size = np.array(lengths(pieces.distinct), np.int64)
            total = np.r_[0, np.cumsum(size[pieces.codes])]
            n_bytes = np.diff(flat_text(batch.column("text"))[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_bytes), pa.array(np.diff(total[pieces.first]))], names=["doc_id", "n_bytes", "n_tokens"]
            )

    return run


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Per row ``doc_id, n_bytes, n_tokens, over_limit``: size in UTF-8, tokens of the whole text, and whether they exceed ``limit``.

    Null and empty texts have no tokens. Strings of special tokens inside a text count as
    the tokenizer file says. Every row is counted on its own, so repeated ids stay apart.
    """
    counted = id_and_text(docs).mapInArrow(_count(tokenizer_path), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
