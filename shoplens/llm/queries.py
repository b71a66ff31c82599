"""The corpus operators applied to the tables ``documents``, ``pages`` and ``embeddings`` of a folder.

Each function takes the session and the folder. Tokenizer files come from the folder named
by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.bpe import bpe_round_trip
from shoplens.llm.exact_dedup import exact_duplicates
from shoplens.llm.fill_in_middle import fill_in_middle, restored_text
from shoplens.llm.language import learn_languages, predict_language
from shoplens.llm.line_dedup import remove_repeated_passages
from shoplens.llm.lm_scoring import score_documents
from shoplens.llm.near_dedup import near_duplicates
from shoplens.llm.packing import pack_documents
from shoplens.llm.quality import judge_quality
from shoplens.llm.tables import documents, table
from shoplens.llm.token_counts import token_counts as count_tokens
from shoplens.llm.token_files import token_file_digests, write_token_files
from shoplens.llm.url_filter import filter_urls
from shoplens.llm.whitening import whiten

#: Hosts and paths whose pages are known; the longest rule that fits a url decides.
SITE_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]

#: Words in the urls of gambling, adult, drug and advertising pages, which hold no useful text, and exceptions.
URL_PATTERNS = [
    *((f"^{word}^", "block") for word in ("casino", "casinos", "poker", "bets", "betting", "jackpot", "slots", "roulette")),
    *((f"^{word}^", "block") for word in ("adult", "porn", "porno", "xxx", "escort", "escorts", "nsfw", "hentai")),
    *((f"^{word}^", "block") for word in ("viagra", "cialis", "pills", "pharma-online", "cheap-meds")),
    *((f"^{word}^", "block") for word in ("spam", "ads", "adserver", "doubleclick", "popunder", "warez", "crackz")),
    *((f"^{phrase}^", "allow") for phrase in ("adult-education", "adult-learning", "young-adult")),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _share(parts: int) -> Column:
    """A fixed part from 0 to ``parts - 1`` for each document id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the corpus as token files and returns each document's place and checksum, read back from them."""
    return token_file_digests(write_token_files(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"), end_id=2, width=2))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out from training."""
    return score_documents(documents(spark, tables_dir), _share(7) == 2)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the labels is held out from training."""
    docs = documents(spark, tables_dir)
    held_out = _share(5) == 0
    predicted = predict_language(docs, learn_languages(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that earlier documents have."""
    return remove_repeated_passages(documents(spark, tables_dir), min_words=50)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with identical texts, and which one stays."""
    return exact_duplicates(documents(spark, tables_dir)).drop("row")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs overlap by 80 percent or more, and which one stays."""
    return near_duplicates(documents(spark, tables_dir), shingle_words=2, percent=80)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based quality of every document, with each source's boilerplate lines left out."""
    return judge_quality(documents(spark, tables_dir), host="source")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return count_tokens(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences of 1,024 tokens."""
    return pack_documents(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=1024)


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged at line ends for learning to fill in the middle, as digests of the result and of the text restored from it."""
    found = fill_in_middle(documents(spark, tables_dir), seed=7)
    restored = restored_text(F.col("output"), F.col("form"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be used, by their urls."""
    rules = "rule string, action string"
    return filter_urls(table(spark, tables_dir, "pages"), spark.createDataFrame(SITE_RULES, rules), spark.createDataFrame(URL_PATTERNS, rules))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 16 main components, each with variance 1."""
    return whiten(table(spark, tables_dir, "embeddings"), scale=64, most=16)


def bpe_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return bpe_round_trip(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
