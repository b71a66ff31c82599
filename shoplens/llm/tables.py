"""Intermediate tables and input shapes shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.storage import new_output_dir


#: For each open ``tables_written`` its folders.
_open: list[list[str]] = []


@contextmanager
def tables_written() -> Iterator[list[str]]:
    """The folders of all tables that ``saved`` writes meanwhile, in order."""
    folders: list[str] = []
    _open.append(folders)
    try:
        yield folders
    finally:
        _open.pop()


def delete_tables(spark: SparkSession, folders: Iterable[str]) -> None:
    """Deletes folders from ``tables_written`` that nothing reads any more."""
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


#: Bytes of rows that go to a Python worker at once. Executor and worker both hold them, for each running task.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run meanwhile hand rows to Python in small batches, unless the session has a setting of its own."""
    if spark.conf.get(BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_SETTING)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared folder and read back.

    Later steps then read these rows instead of computing them again, also after
    an executor is lost.
    """
    spark = df.sparkSession
    folder = new_output_dir(spark, name)
    schema = df.schema
    with small_batches(spark):
        df.write.parquet(folder)
    for folders in _open:
        folders.append(folder)
    return spark.read.schema(schema).parquet(folder)


def id_and_text(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """The columns the operators read: ``doc_id`` as a long and ``text``, never null; with ``row`` also a column of that name."""
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")]
    return docs.select(*columns, *([] if row is None else [row.alias("row")]))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a tables folder."""
    return table(spark, tables_dir, "documents")
