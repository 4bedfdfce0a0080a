"""Streaming jobs over the landed pages of a data folder.

Each job reads the landed files as a stream, processes all available input and
stops (an availableNow trigger), keeping its checkpoint in the cluster's
shared checkpoint folder.  Calling a job again resumes from the checkpoint:
input already processed is neither lost nor applied twice.  The published
table is returned as read back from storage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from podium.jobs import job_store
from podium.plans.models import Models
from podium.sources import tables
from podium.sources.schemas import BRONZE_SCHEMA
from podium.sources.store import TableStore, full_path, scoped_name, shared_root
from podium.streaming import ingest, summaries

PAGE_STATE_DDL = ("run_id string, year bigint, division bigint, scaled bigint, region bigint, "
                  "page bigint, pages bigint, valid_payloads bigint, entries bigint, "
                  "first_load_ts timestamp_ntz, last_load_ts timestamp_ntz")

FACT_REFRESH_COLUMNS = ["athlete_workout_sk", "athlete_key", "competition_key", "workout_number",
                        "workout_rank", "overall_rank", "overall_score", "source_page",
                        "src_upd_ts"]


def checkpoint_path(spark: SparkSession, data_dir: str, job: str) -> str:
    key = scoped_name(full_path(data_dir))
    return os.path.join(shared_root(spark), "podium", key, job, uuid.uuid4().hex)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _checkpoint_for(spark: SparkSession, data_dir: str, job: str, store: TableStore,
                    target: str, seed) -> str:
    """The checkpoint that belongs to the store's `target` table.

    A checkpoint and its target start together: when either is missing, the
    target is seeded by `seed()` and a new checkpoint folder is recorded next
    to it, so a restart never pairs a fresh target with old progress."""
    if store.exists(target) and store.exists("_checkpoint"):
        return store.read("_checkpoint").first()["path"]
    seed()
    path = checkpoint_path(spark, data_dir, job)
    store.publish(spark.createDataFrame([(path,)], "path string"), "_checkpoint")
    return path


def _ingest(spark: SparkSession, data_dir: str, job: str, max_files_per_trigger: int | None, refresh_fact: bool) -> TableStore:
    """Stream landed pages into the job's bronze table, which starts from the stored pages."""
    store, stored = job_store(spark, data_dir, job), tables.bronze_pages(spark, data_dir)

    def seed() -> None:
        # The first micro-batch writes a new table with its pages merged in; one without checkpoint starts again.
        if store.exists("bronze"):
            store.publish(stored, "bronze", partition_by=["year"])

    checkpoint = _checkpoint_for(spark, data_dir, job, store, "bronze", seed)
    source = ingest.landing_stream(spark, tables.table_path(data_dir, "landing_pages"), max_files_per_trigger)
    _run(ingest.start_bronze_ingest(spark, source, store, checkpoint, refresh_fact, begins=stored))
    if not store.exists("bronze"):
        store.publish(stored, "bronze", partition_by=["year"])
    if refresh_fact and not store.exists("fact_workout_scores"):
        Models(spark, store.read("bronze", BRONZE_SCHEMA)).publish(store, ["fact_workout_scores"])
    return store


def bronze_stream_ingest(spark: SparkSession, data_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed pages into bronze, merging each micro-batch by latest copy per page."""
    return _ingest(spark, data_dir, "bronze_stream_ingest", max_files_per_trigger, refresh_fact=False).read("bronze", BRONZE_SCHEMA)


def stream_fact_refresh(spark: SparkSession, data_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed pages into bronze and rebuild the fact partitions of the
    years each micro-batch touches."""
    store = _ingest(spark, data_dir, "stream_fact_refresh", max_files_per_trigger, refresh_fact=True)
    return store.read("fact_workout_scores").select(*FACT_REFRESH_COLUMNS)


def _stream_state(spark: SparkSession, data_dir: str, job: str, state_builder, key, partition,
                  max_files_per_trigger: int | None) -> TableStore:
    store = job_store(spark, data_dir, job)
    source = ingest.landing_stream(spark, tables.table_path(data_dir, "landing_pages"),
                                   max_files_per_trigger)
    state_schema = state_builder(source).schema

    def seed() -> None:
        # A new checkpoint starts from empty state, never from an older state table.
        store.publish(spark.createDataFrame([], state_schema), "state", partition_by=[partition])
        store.publish(spark.createDataFrame([(1,)], "started int"), "_started")

    checkpoint = _checkpoint_for(spark, data_dir, job, store, "_started", seed)

    def apply(updates: DataFrame, batch_id: int) -> None:
        state = summaries.upsert_state(store, "state", updates, key, partition)
        builder = summaries.run_summary if job == "stream_run_summary" else summaries.slice_summary
        store.publish(builder(state), "summary")

    query = (state_builder(source).writeStream.outputMode("update").foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)
    return store


def stream_run_summary(spark: SparkSession, data_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-run summary of landed pages."""
    store = _stream_state(spark, data_dir, "stream_run_summary", summaries.page_state,
                          summaries.RUN_PAGE_KEY, "run_id", max_files_per_trigger)
    if not store.exists("summary"):
        return summaries.run_summary(spark.createDataFrame([], PAGE_STATE_DDL))
    return store.read("summary")


def stream_slice_athletes(spark: SparkSession, data_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of distinct athletes and listings per slice."""
    store = _stream_state(spark, data_dir, "stream_slice_athletes", summaries.athlete_state,
                          summaries.SLICE_ATHLETE_KEY, "year", max_files_per_trigger)
    if not store.exists("summary"):
        return summaries.slice_summary(spark.createDataFrame(
            [], "year bigint, division bigint, scaled bigint, region bigint, competitor_id string, listings bigint"))
    return store.read("summary")
