"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(folds: int = 3, fold: int = 1) -> Column:
    """Whether a document is kept for testing: crc32 of its id as text falls into `fold`."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels of up to rows_per_class documents of each class, none held out.

    Documents are drawn by a hash of their id, so every run draws the same ones.
    The sample is what the driver fits a model on; its size doesn't grow with the
    data. Documents without text or label are not drawn.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out())
    known = known.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    drawn = None
    for value in (0, 1):
        one = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        drawn = one if drawn is None else drawn.unionByName(one)
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    # At most 2 * rows_per_class ids of 12 bytes each are broadcast.
    rows = texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "label").collect()
    rows.sort(key=lambda row: (row.doc_id, row.text))
    return [row.text for row in rows], [row.label for row in rows]
