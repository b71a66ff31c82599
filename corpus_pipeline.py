"""Prepares the ``documents`` table for language-model training, from raw texts to packed sequences.

Each stage reads the documents that its predecessor kept from Parquet files, and returns those it keeps with their
columns unchanged; the last returns the packing plan. Rows are judged one by one, so missing or
repeated ids do no harm, and an empty table passes through all stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.exact_dedup import exact_duplicates
from shoplens.llm.language import learn_languages, predict_language
from shoplens.llm.near_dedup import near_duplicates
from shoplens.llm.packing import pack_documents
from shoplens.llm.quality import judge_quality
from shoplens.llm.queries import tokenizer_file
from shoplens.llm.tables import delete_tables, documents, saved, tables_written


def _keep(docs: DataFrame, judge: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps; it gets them with a number each, and returns ``number, kept``.

    Only the numbers of the dropped rows are stored and joined. They are few, so Spark can send them to
    all tasks and need not move the texts, unless their table is too large for that. The
    number is a hash of a row's place in its Parquet file, so it stays the same however often
    the file is read. Were two of very many rows ever to share one, both would stay if either does.
    """
    number = "row"
    while number in docs.columns:
        number += "_"
    numbered = docs.withColumn(number, F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    with tables_written() as folders:
        judged = judge(numbered, number).toDF(number, "kept").groupBy(number).agg(F.max("kept").alias("kept"))
        dropped = saved(judged.where("not kept").select(number), "dropped-rows")
    delete_tables(docs.sparkSession, folders[:-1])
    return numbered.join(dropped, number, "left_anti").select(docs.columns)


def _by_number(docs: DataFrame, number: str) -> DataFrame:
    """Documents whose id is their number, for operators that identify rows by ``doc_id``."""
    return docs.select(F.col(number).alias("doc_id"), "text", "source")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without a letter and those that fit several languages equally well.

    The languages are learned from the rows that have a ``lang``; without any, there is nothing
    to tell texts apart by, and all rows stay.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs
    return _keep(docs, lambda rows, number: predict_language(_by_number(rows, number), model).select("doc_id", ~F.col("ambiguous")))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are too short, repeat themselves or consist of their source's boilerplate."""
    return _keep(docs, lambda rows, number: judge_quality(_by_number(rows, number)).select("doc_id", "kept"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with identical texts keeps the one with the largest id."""
    return _keep(docs, lambda rows, number: exact_duplicates(rows, number).select("row", "kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: five-word shingles that overlap by 80 percent or more."""
    return _keep(docs, lambda rows, number: near_duplicates(_by_number(rows, number), shingle_words=5, percent=80).select("doc_id", "kept"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in training sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=1024)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder; each one's result is stored before the next begins.

    Tables that no later stage reads are deleted on the way.
    """
    docs, before = documents(spark, sf_dir), []
    for name, stage in STAGES:
        with tables_written() as folders:
            docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        delete_tables(spark, before + folders[:-1])
        before = folders[-1:]
    return docs
