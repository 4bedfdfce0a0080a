"""Incremental loads and streams: replay, batch splits, restarts and published tables."""

import glob
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from podium import jobs
from podium.plans import bronze
from podium.sources import tables
from podium.sources.schemas import BRONZE_SCHEMA
from podium.sources.store import PAGES_TOGETHER, VARIANTS_TOGETHER, TableStore
from podium.streaming import ingest
from podium.streaming import jobs as stream_jobs
from tests.compare import normalize
from tests.conftest import T1, T2, entry, golden_rows, landing_df, page_row

COLS = [c for c in BRONZE_SCHEMA.fieldNames() if c not in ("crt_ts", "upd_ts")]


def rows(df):
    return normalize([tuple(r) for r in df.select(COLS).collect()])


def split_landing(data_dir, parts):
    """Copy the landed pages into `parts` files of a new folder, as separate landings."""
    table = pq.read_table(tables.table_path(data_dir, "landing_pages"))
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_latest_per_key_is_idempotent_and_split_independent(spark, sf01):
    stored = tables.bronze_pages(spark, sf01)
    landing = tables.landing_pages(spark, sf01)
    run_ts = bronze.build_time()
    _, once = bronze.merge_latest_per_key(stored, landing, run_ts)
    _, twice = bronze.merge_latest_per_key(once, landing, run_ts)
    assert rows(once) == rows(twice)
    a = landing.where(F.col("run_id") < "run-202604")
    b = landing.where(~(F.col("run_id") < "run-202604") | F.col("run_id").isNull())
    _, first = bronze.merge_latest_per_key(stored, a, run_ts)
    _, split = bronze.merge_latest_per_key(first, b, run_ts)
    assert rows(split) == rows(once)


def test_upsert_job_rewrites_only_touched_years(spark, sf01):
    out = jobs.bronze_upsert_latest_per_key(spark, sf01)
    store = jobs.job_store(spark, sf01, "bronze_upsert_latest_per_key")
    years = {r[0] for r in tables.landing_pages(spark, sf01).select("year").distinct().collect()}
    listed = {d for d in os.listdir(store.path("bronze")) if d.startswith("year=")}
    assert listed == {f"year={y}" for y in tables.bronze_pages(spark, sf01)
                      .select("year").distinct().toPandas()["year"]} | {f"year={y}" for y in years}
    assert out.count() > 0
    assert not os.path.exists(store.path("_staging")) or os.listdir(store.path("_staging")) == []


def test_incremental_upsert_refuses_ambiguous_batches(spark, sf01):
    out = jobs.unambiguous_upsert(spark, sf01)
    landing = tables.landing_pages(spark, sf01)
    stored = tables.bronze_pages(spark, sf01)
    mark = stored.agg(F.max("src_upd_ts")).first()[0]
    batch = bronze.shape_pages(landing.where(F.col("load_ts") > mark), bronze.build_time())
    repeated = (batch.groupBy("raw_page_sk").count().where("count > 1")
                .join(stored.select("raw_page_sk"), "raw_page_sk", "left_semi"))
    if repeated.count():
        assert out.count() == 0
    else:
        assert out.count() >= stored.count()


def test_stream_ingest_equals_batch_and_survives_restarts(spark, sf01, scratch):
    folder = split_landing(sf01, 4)
    store = TableStore(spark, tempfile.mkdtemp(prefix="stream-", dir=scratch))
    store.publish(tables.bronze_pages(spark, sf01), "bronze", partition_by=["year"])
    checkpoint = os.path.join(scratch, "ckpt-" + os.path.basename(store.root))
    # First run stops after two files; the restart picks up the rest.
    partial = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    for f in sorted(os.listdir(folder))[:2]:
        shutil.copy(os.path.join(folder, f), partial)
    q = ingest.start_bronze_ingest(spark, ingest.landing_stream(spark, partial, 1), store, checkpoint)
    q.awaitTermination()
    for f in sorted(os.listdir(folder))[2:]:
        shutil.copy(os.path.join(folder, f), partial)
    q = ingest.start_bronze_ingest(spark, ingest.landing_stream(spark, partial, 1), store, checkpoint)
    q.awaitTermination()
    _, batch = bronze.merge_latest_per_key(tables.bronze_pages(spark, sf01),
                                           tables.landing_pages(spark, sf01), bronze.build_time())
    assert rows(store.read("bronze", BRONZE_SCHEMA)) == rows(batch)
    # A micro-batch delivered again changes nothing.
    ingest.merge_batch_into_bronze(store, spark.read.parquet(os.path.join(folder, "part-000.parquet")),
                                   bronze.build_time())
    assert rows(store.read("bronze", BRONZE_SCHEMA)) == rows(batch)


@pytest.mark.parametrize("job", ["bronze_stream_ingest", "stream_fact_refresh"])
def test_a_new_streamed_table_is_written_once(spark, scratch, monkeypatch, job):
    folder = tempfile.mkdtemp(prefix="pages-", dir=scratch)
    landing_df(spark, golden_rows()).write.parquet(tables.table_path(folder, "landing_pages"))
    bronze.first_load(landing_df(spark, golden_rows()[:1]), T1).write.parquet(tables.table_path(folder, "bronze_pages"))
    written, publish = [], TableStore.publish

    def noted(store, df, name, *args, **kwargs):
        written.append(name)
        return publish(store, df, name, *args, **kwargs)

    monkeypatch.setattr(TableStore, "publish", noted)
    found = getattr(stream_jobs, job)(spark, folder)
    assert written.count("bronze") == 1 and written.count("fact_workout_scores") == (job == "stream_fact_refresh")
    assert found.count() == (8 if job == "stream_fact_refresh" else 3)


def test_a_stream_without_landed_files_keeps_the_stored_pages(spark, scratch):
    folder = tempfile.mkdtemp(prefix="pages-", dir=scratch)
    os.makedirs(tables.table_path(folder, "landing_pages"))
    bronze.first_load(landing_df(spark, golden_rows()), T1).write.parquet(tables.table_path(folder, "bronze_pages"))
    assert stream_jobs.bronze_stream_ingest(spark, folder).count() == 3
    assert stream_jobs.stream_fact_refresh(spark, folder).count() == 8


def test_stream_jobs_resume_without_double_counting(spark, sf001):
    first = stream_jobs.stream_run_summary(spark, sf001).collect()
    again = stream_jobs.stream_run_summary(spark, sf001).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    a = stream_jobs.bronze_stream_ingest(spark, sf001)
    b = stream_jobs.bronze_stream_ingest(spark, sf001)
    assert rows(a) == rows(b)


def test_fact_refresh_by_year_equals_full_rebuild(spark, sf01):
    from podium.plans.models import Models
    streamed = stream_jobs.stream_fact_refresh(spark, sf01)
    _, merged = bronze.merge_latest_per_key(tables.bronze_pages(spark, sf01),
                                            tables.landing_pages(spark, sf01), bronze.build_time())
    full = Models(spark, merged).fact_workout_scores.select(*streamed.columns)
    assert normalize(map(tuple, streamed.collect())) == normalize(map(tuple, full.collect()))


def small_store(spark, scratch, landed):
    """A store with bronze and fact over made-up pages of 2024 and 2025."""
    from podium.plans.models import Models
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-", dir=scratch))
    pages = store.publish(bronze.first_load(landing_df(spark, landed), bronze.build_time()), "bronze", partition_by=["year"])
    store.publish(Models(spark, pages).fact_workout_scores, "fact_workout_scores", partition_by=["competition_year"])
    return store


def refresh(spark, scratch, store, landed):
    folder = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    landing_df(spark, landed).write.mode("append").parquet(folder)
    ingest.start_bronze_ingest(spark, ingest.landing_stream(spark, folder), store, tempfile.mkdtemp(dir=scratch),
                               refresh_fact=True).awaitTermination()


def fact_rows(df):
    return normalize(map(tuple, df.drop("crt_ts", "upd_ts").collect()))


def assert_fact_is_current(spark, store):
    from podium.plans.models import Models
    full = Models(spark, store.read("bronze", BRONZE_SCHEMA)).fact_workout_scores
    assert fact_rows(store.read("fact_workout_scores").select(full.columns)) == fact_rows(full)


OLD = [page_row("run-1", 2024, 1, 1, [entry("1", 1, 1, 1, [(1, 1)])], T1),
       page_row("run-1", 2025, 1, 1, [entry("2", 1, 1, 1, [(1, 1)])], T1)]


def test_fact_is_refreshed_after_a_stop_between_both_writes(spark, scratch):
    store = small_store(spark, scratch, OLD)
    new = [page_row("run-2", 2025, 1, 1, [entry("3", 1, 1, 1, [(1, 1), (2, 5)])], T2)]
    ingest.merge_batch_into_bronze(store, landing_df(spark, new), bronze.build_time())
    refresh(spark, scratch, store, new)  # the same pages are delivered again
    assert_fact_is_current(spark, store)
    assert store.read("fact_workout_scores").where("competition_year = 2025").count() == 2


def test_fact_of_a_year_without_scores_becomes_empty(spark, scratch):
    store = small_store(spark, scratch, OLD)
    refresh(spark, scratch, store, [page_row("run-2", 2025, 1, 1, [], T2)])
    assert_fact_is_current(spark, store)
    assert [r[0] for r in store.read("fact_workout_scores").select("competition_year").distinct().collect()] == [2024]


def test_merge_leaves_files_of_other_years(spark, scratch):
    store = small_store(spark, scratch, OLD)
    files = sorted(os.listdir(store.path("bronze/year=2024")))
    changed = sorted(os.listdir(store.path("bronze/year=2025")))
    ingest.merge_batch_into_bronze(store, landing_df(spark, [page_row("run-2", 2025, 1, 1, [], T2)]), bronze.build_time())
    assert sorted(os.listdir(store.path("bronze/year=2024"))) == files
    assert sorted(os.listdir(store.path("bronze/year=2025"))) != changed
    assert store.read("bronze", BRONZE_SCHEMA).count() == 2


def test_incremental_upsert_writes_newer_pages(spark, scratch):
    folder = tempfile.mkdtemp(prefix="pages-", dir=scratch)
    bronze.first_load(landing_df(spark, OLD), bronze.build_time()).write.parquet(tables.table_path(folder, "bronze_pages"))
    new = [page_row("run-2", 2025, 1, 1, [], T2), page_row("run-2", None, 1, 1, [], T2), page_row("run-0", 2024, 1, 1, [], T1)]
    landing_df(spark, new).write.parquet(tables.table_path(folder, "landing_pages"))
    for job in (jobs.bronze_incremental_upsert, jobs.bronze_upsert_latest_per_key):
        found = job(spark, folder).select("year", "run_id").collect()
        assert sorted(map(tuple, found), key=str) == [(2024, "run-1"), (2025, "run-2"), (None, "run-2")]


def test_stored_pages_are_read_in_small_groups(spark, scratch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-", dir=scratch))
    landed = landing_df(spark, [page_row("run-1", 2025, 1, page, [], T1) for page in range(1000)]).coalesce(1)
    pages = bronze.first_load(landed, bronze.build_time())
    store.publish(pages, "bronze", partition_by=["year"])
    store.publish(pages, "bronze", partition_by=["year"], replace=[2025])
    store.add(pages, "surplus")
    for name in ("bronze/year=2025", "surplus"):
        files = [pq.ParquetFile(f).metadata for f in glob.glob(store.path(f"{name}/*.parquet"))]
        groups = [meta.row_group(i).num_rows for meta in files for i in range(meta.num_row_groups)]
        assert sum(groups) == 1000 and max(groups) <= PAGES_TOGETHER


def test_stored_variants_are_written_in_small_groups(spark, scratch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-", dir=scratch))
    text = F.concat(F.lit('{"name": "'), F.col("id").cast("string"), F.lit('"}'))
    found = store.publish(spark.range(0, 12000, 1, 1).select("id", F.parse_json(text).alias("entry")), "_entries")
    [meta] = [pq.ParquetFile(f).metadata for f in glob.glob(store.path("_entries/*.parquet"))]
    assert [meta.row_group(i).num_rows for i in range(meta.num_row_groups)] == [VARIANTS_TOGETHER, VARIANTS_TOGETHER, 2000]
    assert found.where("variant_get(entry, '$.name', 'long') = id").count() == 12000
