"""Display labels for numeric codes, from a (code_type, code, label) table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_lookup(labels: DataFrame, code_type: str, code_name: str, label_name: str) -> DataFrame:
    """Labels of one code type as (code_name, label_name), one row per code.

    The table is small and fixed in size, so the optimizer broadcasts it by its
    size estimate; no hint is needed and none is forced."""
    return (labels.where(F.col("code_type") == code_type)
            .groupBy("code").agg(F.min("label").alias(label_name))
            .withColumnRenamed("code", code_name))


def attach_label(df: DataFrame, labels: DataFrame, code_type: str, code_col: str,
                 label_name: str) -> DataFrame:
    """Add `label_name`: the label of `code_col` under `code_type`, NULL when the
    code is NULL or has no label.  Never drops or repeats rows."""
    key = f"__{label_name}_code"
    lookup = label_lookup(labels, code_type, key, label_name)
    return df.join(lookup, df[code_col] == lookup[key], "left").drop(key)
