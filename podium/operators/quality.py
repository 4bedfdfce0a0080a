"""Declarative data tests as DataFrames of violations or failure counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where `col` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of `col` occurring more than once, with their count."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def check_grain(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Repeated combinations of `cols` (NULLs equal), with their count."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_relationship(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Non-NULL foreign key values with no parent row, with the number of child rows.

    The child is aggregated per key first, so only distinct keys are joined."""
    keys = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(pk).alias("__pk")).where(F.col("__pk").isNotNull())
    return keys.join(parents, keys[fk] == parents["__pk"], "left_anti")


def null_counts(df: DataFrame, model: str, cols: Sequence[str]) -> DataFrame:
    """(model, column_name, failures): NULL count per column, from one scan."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                 F.col(c).cast("bigint").alias("failures")) for c in cols])).alias("r")).select("r.*")


def repeated_values(df: DataFrame, model: str, col: str) -> DataFrame:
    """(model, column_name, value, occurrences) for each repeated non-NULL value."""
    return check_unique(df, col).select(F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                                        F.col(col).cast("string").alias("value"), "occurrences")
