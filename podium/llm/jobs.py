"""Runnable jobs over a folder of Parquet tables.

Each job takes (spark, data_dir) and works on the whole table it names:
documents (doc_id, text, lang, source), labels (doc_id, quality, toxic), pages
(page_id, url, html) or embeddings (vec_id, embedding), each stored as `<table>.parquet` in data_dir.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from podium.llm.divergence import source_divergence
from podium.llm.exact_copies import exact_copies
from podium.llm.fill_middle import cut_digests
from podium.llm.html_text import page_texts
from podium.llm.mixing import mixed_words
from podium.llm.near_copies import Similarity, near_copies
from podium.llm.nearest import nearest_to_every_hundredth
from podium.llm.pieces import encoding_digests
from podium.llm.quality import quality_scores
from podium.llm.toxicity import toxicity_scores
from podium.llm.url_filter import rule_table, url_verdicts
from podium.llm.warc import archive_round_trip

#: The vocabulary's file in the folder that TOKENIZER_DIR names.
VOCABULARY = "piece_bpe_32k.model"

#: Which pages to take: verdict, host and beginning of the path.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their 4-word shingles, directly or through others."""
    return near_copies(table(spark, data_dir, "documents"), Similarity(words=4, percent=85))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(table(spark, data_dir, "pages"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labelled ones that are not held out."""
    return toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    return encoding_digests(table(spark, data_dir, "documents"), vocabulary_file())


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    return archive_round_trip(table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixed_words(table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays."""
    return exact_copies(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is, learned from the labelled ones that are not held out."""
    return quality_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar vectors for every hundredth one."""
    return nearest_to_every_hundredth(table(spark, data_dir, "embeddings"))


def middles_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training."""
    return cut_digests(table(spark, data_dir, "documents"))


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to take by their URL, by URL_RULES and by links between hosts."""
    return url_verdicts(table(spark, data_dir, "pages"), rule_table(spark, URL_RULES))


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their choice of words."""
    return source_divergence(table(spark, data_dir, "documents"))
