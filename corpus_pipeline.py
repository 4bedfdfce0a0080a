"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before kept. Stages return rows with the columns of documents; the last
returns doc_id and ids. `run` writes every stage's result as Parquet and reads it
back for the next, so that a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.llm.exact_copies import without_copies
from podium.llm.jobs import table, vocabulary_file
from podium.llm.mixing import mixed_documents, repeating_weight
from podium.llm.near_copies import Similarity, one_of_each
from podium.llm.pieces import encode_texts
from podium.llm.quality import good_documents
from podium.llm.scratch import saved


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, table(spark, data_dir, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return without_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near copies: 80% of their 5-word shingles shared."""
    return one_of_each(docs, Similarity(words=5, percent=80))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so often that sources come near their target weights."""
    return mixed_documents(docs, repeating_weight())


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, with an end id."""
    return encode_texts(docs, vocabulary_file())


STAGES = [
    ("quality", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("mixing", mixing),
    ("encoding", encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
