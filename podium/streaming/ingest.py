"""Streaming loads of landed pages into bronze, and fact refresh by year.

Landed files are read as a file stream with a declared schema.  Each
micro-batch is merged into bronze with the latest-copy-per-page rule, which is
idempotent: a micro-batch delivered twice, or replayed after a restart, leaves
the table as it was.  Only the year partitions a batch touches are rewritten.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.merge import distinct_values, is_one_of, with_values
from podium.operators.stamps import build_time
from podium.plans import bronze
from podium.plans.loads import merge_batch_into_bronze
from podium.plans.models import Models
from podium.sources.schemas import BRONZE_SCHEMA, LANDING_SCHEMA, SLICE
from podium.sources.store import TableStore


def landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed page files as a stream, with the declared landing schema.

    `path` is a folder of Parquet files (new files are picked up as they land)
    or a single Parquet file, which is then read from its folder by name."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def has_null_part() -> Column:
    """Whether a page's slice key is incomplete."""
    return reduce(or_, [F.col(c).isNull() for c in SLICE])


def fact_for_years(spark: SparkSession, bronze_table: DataFrame, years: list[int | None],
                   run_ts: dt.datetime) -> DataFrame:
    """Fact rows of the given competition years, exactly as a full rebuild gives them.

    Rows with a non-NULL slice key depend only on bronze rows of their own
    year.  Rows whose slice key is NULL are deduplicated across years, so every
    bronze row with a NULL slice part joins the input; there are few."""
    others = bronze_table.where(~is_one_of("year", years) & has_null_part())
    scoped = with_values(bronze_table, "year", years).unionByName(others)
    return with_values(Models(spark, scoped, run_ts).fact_workout_scores, "competition_year", years)


def years_to_refresh(bronze_table: DataFrame, batch: DataFrame) -> list[int | None]:
    """Years whose fact rows may change after `batch` was merged: the years of its
    pages, plus every year holding a NULL slice part when one of its pages has one.

    They come from the landed rows, not from those that won the merge: a batch
    that is delivered again after a stop has no winners, but its fact rows may
    still be missing."""
    pages = batch.where(F.col("load_ts").isNotNull())
    years = pages.select(F.col("year").cast("bigint").alias("year"))
    if not pages.where(has_null_part()).isEmpty():
        years = years.unionByName(bronze_table.where(has_null_part()).select("year"))
    return distinct_values(years, "year")


def start_bronze_ingest(spark: SparkSession, source: DataFrame, store: TableStore, checkpoint: str,
                        refresh_fact: bool = False, src_sys: str = bronze.DEFAULT_SOURCE_SYSTEM,
                        begins: DataFrame | None = None):
    """Start the streaming merge of `source` into the store's bronze table
    (and, with `refresh_fact`, the fact partitions of touched years).
    Processes all available input, then stops.

    Where the store has no bronze table yet, the first micro-batch writes it: the pages of
    `begins`, with its own merged in. Likewise, a missing fact table is written whole."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        run_ts = build_time()
        merge_batch_into_bronze(store, batch, run_ts, src_sys, None if store.exists("bronze") else begins)
        if not refresh_fact:
            return
        current = store.read("bronze", BRONZE_SCHEMA)
        if not store.exists("fact_workout_scores"):
            Models(spark, current, run_ts).publish(store, ["fact_workout_scores"])
        else:
            years = years_to_refresh(current, batch)
            fact = fact_for_years(spark, current, years, run_ts)
            store.publish(fact, "fact_workout_scores", partition_by=["competition_year"],
                          replace=years)

    return (source.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())
