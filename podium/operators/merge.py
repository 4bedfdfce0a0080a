"""Incremental loading primitives: high-water marks and key-based upserts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.operators.dedup import latest_per_key
from podium.operators.ordering import OrderSpec

FLOOR_MARK = dt.datetime(1900, 1, 1)


class AmbiguousMergeError(RuntimeError):
    """A stored key matched more than one incoming row."""


def high_water_mark(df: DataFrame, ts: str, floor: dt.datetime = FLOOR_MARK) -> DataFrame:
    """One row, one column `mark`: the greatest `ts`, or `floor` when there is none."""
    return df.agg(F.coalesce(F.max(ts), F.lit(floor).cast("timestamp_ntz")).alias("mark"))


def high_water_filter(batch: DataFrame, ts: str, mark: DataFrame) -> DataFrame:
    """Rows strictly newer than the one-row `mark` (NULL `ts` never passes).

    The mark is an uncorrelated scalar subquery: Spark computes it once and
    compares every row with the value, with no join and nothing passed
    through the Python driver."""
    return batch.where(F.col(ts) > mark.select("mark").scalar())


def ambiguous_keys(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Stored keys matched by two or more batch rows."""
    repeated = batch.groupBy(key).count().where(F.col("count") > 1).select(key)
    return target.select(key).join(repeated, key, "left_semi").distinct()


def merge_replace(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """MERGE semantics on `key`: each stored row whose key matches one batch row is
    replaced by it, unmatched stored rows stay, unmatched batch rows are inserted
    (all copies).  Nothing is deleted.  The caller checks ambiguous_keys first."""
    stored_keys = target.select(key).distinct()
    kept = target.join(batch.select(key).distinct(), key, "left_anti")
    # One replacement per stored row: a key stored twice is replaced twice.
    replaced = target.select(key).join(batch, key, "inner")
    inserted = batch.join(stored_keys, key, "left_anti")
    cols = target.columns
    return kept.select(cols).unionByName(replaced.select(cols)).unionByName(inserted.select(cols))


def latest_batch_rows(batch: DataFrame, key: str, order: OrderSpec) -> DataFrame:
    """One batch row per key: the first under `order`."""
    return latest_per_key(batch, [key], order)


def merge_newer(target: DataFrame, batch: DataFrame, key: str, batch_ts: str,
                target_ts: str) -> tuple[DataFrame, DataFrame]:
    """Upsert where a batch row (one per key) wins only if its key is not stored or
    its `batch_ts` is later than the key's greatest stored `target_ts`.

    Returns (winners, merged): the batch rows that replace their key, and the
    whole merged table (winners plus the stored rows of all other keys)."""
    marks = target.groupBy(key).agg(F.max(target_ts).alias("__stored_ts"))
    winners = (batch.join(marks, key, "left")
               .where(F.col("__stored_ts").isNull() | (F.col(batch_ts) > F.col("__stored_ts")))
               .drop("__stored_ts"))
    cols = target.columns
    kept = target.join(winners.select(key), key, "left_anti")
    return winners.select(cols), kept.select(cols).unionByName(winners.select(cols))


def distinct_values(df: DataFrame, col: str) -> list:
    """The distinct values of `col`, NULL included: for columns that partition a
    table, such as the year, which have few."""
    return [row[0] for row in df.select(col).distinct().collect()]


def is_one_of(col: str, values: Sequence) -> Column:
    """Whether `col` is one of `values`, NULL matching NULL; never NULL itself."""
    found = F.coalesce(F.col(col).isin([v for v in values if v is not None]), F.lit(False))
    return found | F.col(col).isNull() if None in values else found


def with_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows of `df` whose `col` is one of `values`.  The values are literals, so
    partitions of `df` by `col` are pruned before they are read."""
    return df.where(is_one_of(col, values))
