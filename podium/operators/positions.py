"""Exact order statistics of large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def values_at(df: DataFrame, keys: Sequence[str], value: str, positions: Mapping[str, tuple[int, int]],
              rows: str = "rows", block: int = 4096) -> DataFrame:
    """Per group, its number of rows and the values at relative positions in ascending order.

    `positions` names each result column and its fraction (a, b): of n rows, the
    value at position ceil(n * a / b) is taken, at least the first. Repeated
    values count repeatedly, and NULL keys group together. Groups whose values are
    NULL have NULL results.

    Equal values are counted first. Their counts are then added up along the
    values, in blocks of `block` neighbouring values, so that no task sorts a
    whole group. `value` must be an integer.
    """
    group = F.struct(*keys)
    counts = (df.groupBy(group.alias("g"), F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("b", F.struct(F.floor(F.col("v") / block))))
    along = Window.partitionBy("g").orderBy("b")
    blocks = counts.groupBy("g", "b").agg(F.sum("n").alias("n")).select(
        "g", "b", (F.sum("n").over(along) - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy("g")).alias("total"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("g", "b").orderBy("v"))
    placed = counts.join(blocks, ["g", "b"]).select("g", "v", "n", "total", upto.alias("upto"))

    def at(a: int, b: int) -> F.Column:
        position = F.greatest(F.ceil(F.col("total") * a / b), F.lit(1))
        return F.max(F.when((position <= F.col("upto")) & (position > F.col("upto") - F.col("n")), F.col("v")))

    return (placed.groupBy("g").agg(F.max("total").alias(rows), *[at(*p).alias(name) for name, p in positions.items()])
            .select("g.*", rows, *positions))
