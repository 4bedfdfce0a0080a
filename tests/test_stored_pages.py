"""Keeping the stored page table right: repair, validated loads, equal load times and reports on odd keys."""

import itertools
import tempfile

import pytest
from pyspark.sql import functions as F

from podium import jobs
from podium.operators.merge import AmbiguousMergeError
from podium.plans import bronze, reports, silver
from podium.plans.repair import repair_bronze
from podium.sources import tables
from podium.sources.schemas import BRONZE_SCHEMA
from podium.sources.store import TableStore
from podium.streaming import jobs as stream_jobs
from tests.conftest import T1, T2, entry, landing_df, page_row


def stored(spark, rows):
    return bronze.first_load(landing_df(spark, rows), T1)


def store_with(spark, scratch, pages):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-", dir=scratch))
    store.publish(pages, "bronze", partition_by=["year"])
    return store


def data_folder(spark, scratch, stored_rows, landed_rows):
    folder = tempfile.mkdtemp(prefix="pages-", dir=scratch)
    stored(spark, stored_rows).write.parquet(tables.table_path(folder, "bronze_pages"))
    landing_df(spark, landed_rows).write.parquet(tables.table_path(folder, "landing_pages"))
    return folder


def kept(df):
    return sorted(((r.year, r.page, r.run_id, r.payload) for r in df.select("year", "page", "run_id", "payload").collect()), key=repr)


def test_repair_keeps_one_row_per_page(spark, scratch):
    rows = [page_row("r1", 2024, 1, 1, [], T1, payload="a"), page_row("r1", 2024, 1, 2, [], T2, payload="old"),
            page_row("r2", 2024, 1, 2, [], T2, payload="new"), page_row("r2", 2024, 1, 2, [], T2, payload="new"),
            page_row("r3", 2024, 1, 2, [], T1, payload="older"), page_row("r1", None, 1, 1, [], T1, payload="x"), page_row("r1", 2023, 1, 1, [], T1)]
    pages = stored(spark, rows)
    # Page 1 of 2024 shares the stored key of page 2: both stay.
    wrong = pages.where("year = 2024 and page = 2").first().raw_page_sk
    store = store_with(spark, scratch, pages.withColumn("raw_page_sk", F.when(F.col("payload") == "a", wrong).otherwise(F.col("raw_page_sk"))))
    untouched = [f for f in store.read("bronze", BRONZE_SCHEMA).inputFiles() if "year=2023" in f]
    fixed = repair_bronze(store)
    assert kept(fixed) == sorted([(2024, 1, "r1", "a"), (2024, 2, "r2", "new"), (None, 1, "r1", "x"), (2023, 1, "r1", '{"leaderboardRows": []}')], key=repr)
    assert fixed.where(F.col("raw_page_sk") != bronze.page_key()).count() == 0
    assert kept(store.read("bronze_surplus", BRONZE_SCHEMA)) == [(2024, 2, "r1", "old"), (2024, 2, "r2", "new"), (2024, 2, "r3", "older")]
    files = fixed.inputFiles()
    assert untouched == [f for f in files if "year=2023" in f] != []
    assert repair_bronze(store).inputFiles() == files
    assert store.read("bronze_surplus", BRONZE_SCHEMA).count() == 3


def test_refused_copies_never_displace_a_page(spark, scratch):
    good, bad = [entry("1", 1, 1, 1, [(1, 1)])], '{"leaderboardRows": ['  # truncated, made up for the test
    later = T2.replace(day=5)
    folder = data_folder(spark, scratch, [page_row("r0", 2025, 1, p, good, T1) for p in (1, 2)], [
        page_row("r1", 2025, 1, 1, good, T2), page_row("r2", 2025, 1, 1, None, later, payload=bad),
        page_row("r2", 2025, 1, 2, None, later, payload=bad), page_row("r2", 2025, 1, 3, None, later, payload="{}"),
        page_row("r2", 2025, 1, 4, good, None), page_row("r2", None, 1, 5, good, later)])
    found = jobs.bronze_validated_load(spark, folder).select("page", "run_id")
    assert sorted(map(tuple, found.collect())) == [(1, "r1"), (2, "r0")]
    store = jobs.job_store(spark, folder, "bronze_validated_load")
    assert jobs.bronze_validated_load(spark, folder).count() == 2
    refused = store.read("landing_quarantine").select("page", "problems").collect()
    assert sorted(map(tuple, refused)) == [(1, ["malformed_payload"]), (2, ["malformed_payload"]), (3, ["no_rows_array"]),
                                           (4, ["missing_load_ts"]), (5, ["missing_key_part"])]


@pytest.mark.parametrize("job", ["bronze_stream_ingest", "bronze_validated_load"])
def test_merged_payloads_are_shuffled_once_and_not_sorted(spark, scratch, monkeypatch, job):
    good = [entry("1", 1, 1, 1, [(1, 1)])]
    folder = data_folder(spark, scratch, [page_row("r0", year, 1, 1, good, T1) for year in (2024, 2025)], [page_row("r1", 2025, 1, 1, good, T2)])
    plans, publish = [], TableStore.publish

    def noted(store, df, name, *args, gathered=False, **kwargs):
        if name == "bronze":
            plans.append((gathered, df._jdf.queryExecution().executedPlan().toString()))
        return publish(store, df, name, *args, gathered=gathered, **kwargs)

    monkeypatch.setattr(TableStore, "publish", noted)
    found = getattr(stream_jobs if job == "bronze_stream_ingest" else jobs, job)(spark, folder)
    assert kept(found) == [(2024, 1, "r0", found.where("year = 2024").first().payload), (2025, 1, "r1", found.where("year = 2025").first().payload)]
    [(gathered, plan)] = plans
    assert gathered and "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_refused_merge_raises(spark, scratch):
    copies = [page_row(run, 2025, 1, 1, [], T2) for run in ("r1", "r2")]
    folder = data_folder(spark, scratch, [page_row("r0", 2025, 1, 1, [], T1)], copies)
    with pytest.raises(AmbiguousMergeError):
        jobs.bronze_incremental_upsert(spark, folder)
    assert jobs.unambiguous_upsert(spark, folder).count() == 0


def test_slices_without_full_key_keep_the_smallest_division(spark):
    pages = stored(spark, [page_row("r", 2024, 5, 1, [], T1, scaled=None), page_row("r", 2025, 1, 1, [], T1, scaled=None)])
    assert [(r.competition_year, r.competition_division) for r in silver.silver_competition(pages).collect()] == [(2025, 1)]


def test_a_stale_key_of_two_pages_is_one_row(spark):
    pages = stored(spark, [page_row("r", 2025, 1, 3, [], T2), page_row("r", 2025, 1, 2, [], T1), page_row("r", 2025, 1, 1, [entry("1", 1, 1, 1, [])])])
    pages = pages.withColumn("raw_page_sk", F.when(F.col("page") > 1, "shared").otherwise("own"))
    assert [tuple(r) for r in reports.stale_trailing_pages(pages).collect()] == [("shared", 2025, 1, 0, 0, 2, 2, T2)]


def test_movement_covers_slices_that_lose_a_page(spark, scratch):
    folder = data_folder(spark, scratch, [page_row("r0", 2024, 1, 1, [entry("1", 1, 1, 1, [])], T1)],
                         [page_row("r1", 2025, 1, 1, [entry("2", 1, 3, 1, [])], T2)])
    # The stored page carries the key of the landed one, which therefore replaces it.
    wrong = stored(spark, [page_row("r1", 2025, 1, 1, [], T2)]).first().raw_page_sk
    other = tempfile.mkdtemp(prefix="pages-", dir=scratch)
    tables.bronze_pages(spark, folder).withColumn("raw_page_sk", F.lit(wrong)).write.parquet(tables.table_path(other, "bronze_pages"))
    tables.landing_pages(spark, folder).write.parquet(tables.table_path(other, "landing_pages"))
    assert sorted(map(tuple, jobs.leaderboard_movement(spark, other).collect())) == [
        ("2024|1|0|0", "1", 1, None, None), ("2025|1|0|0", "2", None, 3, None)]


def test_refetch_plan(spark):
    def listing(page, load_ts, *ids, payload=None):
        return page_row("r", 2025, 1, page, [entry(i, 1, 1, 1, []) for i in ids], load_ts, payload=payload)

    # Athletes 2 and 3 moved from page 2 to later loads of pages 4 and 6; pages 4 and 6 are equally new. Page 7 is truncated.
    pages = stored(spark, [listing(2, T1, "1", "2", "3", "3", None), listing(4, T2, "2", "9"), listing(6, T2, "3", "9", " 1"),
                           listing(7, T2, payload='{"leaderboardRows": ['), listing(8, T1)])
    assert sorted(tuple(r)[4:] for r in reports.refetch_plan(pages).collect()) == [
        (1, "missing", None, 0), (2, "outdated", T1, 2), (3, "missing", None, 0), (5, "missing", None, 0), (7, "unreadable", T2, 0)]


@pytest.mark.parametrize("job", ["bronze_repair", "bronze_upsert_latest_per_key", "bronze_validated_load", "refetch_plan"])
def test_a_new_table_is_written_once(spark, scratch, monkeypatch, job):
    listed = [entry("1", 1, 1, 1, [(1, 1)])]
    folder = data_folder(spark, scratch, [page_row(run, 2025, 1, 1, listed, T1) for run in ("r0", "r1")], [page_row("r2", 2025, 1, 2, listed, T2)])
    written, publish = [], TableStore.publish

    def noted(store, df, name, *args, **kwargs):
        if "payload" in df.columns:
            written.append(name)
        return publish(store, df, name, *args, **kwargs)

    monkeypatch.setattr(TableStore, "publish", noted)
    getattr(jobs, job)(spark, folder).collect()
    assert written == ["bronze"]
