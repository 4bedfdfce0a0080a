"""Calendar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_start(year: Column | str) -> Column:
    """1 January of the year."""
    return F.make_date(_col(year).cast("int"), F.lit(1), F.lit(1))


def date_spine(spark: SparkSession, start: dt.date = dt.date(2023, 1, 1), days: int = 2000,
               name: str = "calendar_date") -> DataFrame:
    """One row per day, gap-free, from `start` for `days` days."""
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def date_parts(d: Column | str) -> list[Column]:
    """Year, month and day of month as bigints."""
    d = _col(d)
    return [F.year(d).cast("bigint").alias("year"),
            F.month(d).cast("bigint").alias("month"),
            F.dayofmonth(d).cast("bigint").alias("day")]


def date_names(d: Column | str) -> list[Column]:
    """Three-letter English day and month names, such as 'Sun' and 'Jan'."""
    d = _col(d)
    return [F.dayname(d).alias("day_name"), F.monthname(d).alias("month_name")]
