"""Jobs that build from and into published tables: timed builds and the dashboard."""

import tempfile

from podium import jobs
from podium.plans import bronze
from podium.plans.dashboard import chart_data
from podium.plans.models import GOLD_TABLES, SILVER_TABLES, Models
from podium.sources import tables
from podium.sources.schemas import BRONZE_SCHEMA
from podium.sources.store import TableStore
from tests.conftest import T1, golden_rows, landing_df


def test_every_build_is_measured(spark, sf001):
    first, second = [jobs.model_build_timings(spark, sf001).collect() for _ in range(2)]
    names = ["bronze_pages", *SILVER_TABLES, *GOLD_TABLES]
    assert len(names) == 19 and sorted(r.model for r in first) == sorted(names)
    assert all(r.seconds > 0 for r in first + second)
    assert {r.model: r.rows for r in first} == {r.model: r.rows for r in second}
    assert not {r.seconds for r in first} & {r.seconds for r in second}
    store = jobs.job_store(spark, sf001, "model_build_timings")
    assert store.read("build_history").groupBy("built_at").count().collect()[0]["count"] == 19
    assert store.read("build_history").count() == 38
    # Counts are those of the models over the merged pages.
    models = Models(spark, store.read("bronze", BRONZE_SCHEMA))
    rows = {r.model: r.rows for r in first}
    assert rows["bronze_pages"] == models.bronze.count() == jobs.bronze_upsert_latest_per_key(spark, sf001).count()
    assert rows["silver_scores"] == rows["fact_workout_scores"] == models.silver_scores.count()
    assert rows["dim_date"] == 2000 and not store.exists("silver_scores") and store.exists("dim_athlete")
    assert spark.sql("select count(*) from silver_entries").first()[0] == rows["silver_entries"]


def test_dashboard_reads_published_tables_only(spark, sf001):
    out = jobs.dashboard_refresh(spark, sf001)
    store = jobs.job_store(spark, sf001, "dashboard_refresh")
    charts = chart_data(Models.from_store(spark, store), tables.code_labels(spark, sf001))
    for name, rows in charts.items():
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "json" not in plan.lower() and "payload" not in plan and "Generate" not in plan
        assert store.read(f"chart_{name}").count() == out.where(out.dataset == name).count() > 0


def test_gold_builds_store_entries_without_landed_scores(spark, scratch):
    pages = bronze.first_load(landing_df(spark, golden_rows()), T1)
    store = TableStore(spark, tempfile.mkdtemp(prefix="gold-", dir=scratch))
    models = Models(spark, pages, T1)
    expected = {tuple(r) for r in Models(spark, pages, T1).silver_entries.select("competition_key", "athlete_key", "scores_array").collect()}
    assert models.publish_all(store, silver_tables=False)["fact_workout_scores"].count() == 8
    assert "raw_scores" not in store.read("_entries").columns
    found = {tuple(r) for r in models.silver_entries.select("competition_key", "athlete_key", "scores_array").collect()}
    assert found == expected and any(text for _, _, text in found)
