"""Token files: the corpus as flat unsigned integers, with 64-bit document offsets, to be memory-mapped.

Every file holds a range of documents in ascending ``doc_id`` order. A table lists
the files; prefix sums over it give each file's first place in the whole corpus, so
files are written at the same time and still number all tokens without a gap.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.pieces import token_ids, with_end
from shoplens.llm.tables import id_and_text, saved
from shoplens.llm.words import blocks
from shoplens.operators.storage import new_output_dir

#: Stands for a null doc_id in the files.
NO_ID = np.iinfo(np.int64).min

FILES = "part int, tokens string, documents string, width int, n_documents long, n_tokens long"


def _write(folder: str, path: str, end_id: int, width: int):
    """One token file and one document file per task, and the row that lists them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, where = fs.FileSystem.from_uri(folder)
        store.create_dir(where, recursive=True)
        name = uuid.uuid4().hex  # a repeated attempt writes files of its own; only listed files count
        tokens, documents = (f"{where}/{name}.{kind}" for kind in ("tokens", "documents"))
        total, rows = 0, 0
        with store.open_output_stream(tokens) as ids_out, store.open_output_stream(documents) as docs_out:
            for batch in blocks(batches):
                ids, first = with_end(*token_ids(batch.column("text"), path), end_id)
                ids_out.write(ids.astype(f"<u{width}").tobytes())
                doc_ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
                docs_out.write(np.stack([doc_ids, total + first[1:]], axis=1).astype("<i8").tobytes())
                total, rows = total + len(ids), rows + len(batch)
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "tokens": tokens, "documents": documents, "width": width, "n_documents": rows, "n_tokens": total}],
            schema=pa.schema([("part", pa.int32()), ("tokens", pa.string()), ("documents", pa.string()), ("width", pa.int32()), ("n_documents", pa.int64()), ("n_tokens", pa.int64())]),
        )

    return run


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, width: int = 4, folder: str | None = None) -> DataFrame:
    """Writes ``docs`` as token files and returns the table that lists them.

    ``width`` is the number of bytes of an id: 2 for vocabularies up to 65,536, else 4.
    ``folder`` must be reachable from every executor; the default is a new one under the
    shared checkpoint folder. The result has one row per file with its place ``start`` in
    the corpus. Null texts hold the end id alone. Documents without an id come first, and rows
    that repeat an id are ordered by their text.
    """
    folder = folder or new_output_dir(docs.sparkSession, "token-files")
    order = ["doc_id", F.xxhash64("text")]
    ranges = id_and_text(docs).repartitionByRange(*order).sortWithinPartitions(*order, "text")
    files = saved(ranges.mapInArrow(_write(folder, tokenizer_path, end_id, width), FILES), "token-file-list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.where("n_documents > 0").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _open(uri_or_path: str, folder_type: str) -> np.ndarray:
    """A stored array, memory-mapped where the file lies on a mounted disk."""
    store, where = fs.FileSystem.from_uri(uri_or_path)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(where, folder_type, "r") if os.path.getsize(where) else np.zeros(0, folder_type)
    with store.open_input_file(where) as source:
        return np.frombuffer(source.read(), folder_type)


def stored_documents(file: dict) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """``doc_id``, first place in the corpus and ids of each document of one listed file."""
    ids = _open(file["tokens"], f"<u{file['width']}")
    begin = 0
    for doc_id, end in _open(file["documents"], "<i8").reshape(-1, 2).tolist():
        yield None if doc_id == NO_ID else doc_id, file["start"] + begin, ids[begin:end]
        begin = end


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])
    for batch in batches:
        for file in batch.to_pylist():
            rows = [(doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for doc_id, start, ids in stored_documents(file)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def token_file_digests(files: DataFrame) -> DataFrame:
    """Reads listed files back: per document ``doc_id, start, n_tokens, ids_crc32``.

    ``ids_crc32`` is the checksum of the ids as little-endian unsigned 32-bit integers.
    """
    spread_out = files.repartition(max(1, files.count()))  # each file may go to another task
    return spread_out.mapInArrow(_digests, "doc_id long, start long, n_tokens long, ids_crc32 long")
