"""The declared data tests on the golden example, clean and with a planted defect."""

from pyspark.sql import functions as F

from podium.plans import bronze
from podium.plans import quality_checks as qc
from podium.plans.models import Models
from tests.conftest import entry, golden_rows, landing_df, page_row
from tests.test_golden import RUN_TS


def report(spark, rows):
    m = Models(spark, bronze.first_load(landing_df(spark, rows), RUN_TS), RUN_TS)
    return {(r["model"], r["column_name"], r["rule"]): r["failures"]
            for r in qc.quality_report(m).collect()}


def test_all_declared_tests_pass_on_clean_rows(spark):
    got = report(spark, golden_rows())
    assert len(got) == 65
    assert sum(1 for k in got if k[2] == "not_null") == 41
    assert all(v == 0 for v in got.values())


def test_null_id_fails_key_checks_but_not_hash_checks(spark):
    rows = golden_rows()
    rows[1] = page_row("run-1", 2025, 1, 2, [
        entry("102", 1, 2, 4, [(1, 3), (2, 1)]), entry("103", 1, 3, 14, [(1, 2), (2, 12)]),
        entry("104", 1, 4, 30, []), entry(None, 9, 5, 40, [(3, 1)], entrant={"competitorId": None})])
    got = report(spark, rows)
    assert got[("silver_entries", "athlete_key", "not_null")] == 1
    assert got[("silver_scores", "athlete_key", "not_null")] == 1
    assert got[("dim_athlete", "athlete_key", "not_null")] == 1
    assert got[("dim_athlete", "athlete_sk", "not_null")] == 0
    assert got[("fact_workout_scores", "athlete_sk", "not_null")] == 0


def test_unique_and_orphan_checks(spark):
    m = Models(spark, bronze.first_load(landing_df(spark, golden_rows()), RUN_TS), RUN_TS)
    assert qc.unique_violations(m).count() == 0
    assert qc.fact_orphan_keys(m).count() == 0
    nn = {(r["model"], r["column_name"]): r["failures"] for r in qc.not_null_violations(m).collect()}
    assert len(nn) == 8 and all(v == 0 for v in nn.values())
    assert qc.leaderboard_conflicts(m.agg_leaderboard).where(F.col("versions") > 1).count() == 0


def test_analyses_over_a_published_build_equal_the_lazy_graph(spark, scratch):
    import tempfile

    from podium.plans import analytics
    from podium.sources.store import TableStore
    from tests.compare import normalize

    pages = bronze.first_load(landing_df(spark, golden_rows()), RUN_TS)
    store = TableStore(spark, tempfile.mkdtemp(prefix="build-", dir=scratch))
    store.publish(pages, "bronze", partition_by=["year"])
    lazy = Models(spark, store.read("bronze"), RUN_TS)
    Models(spark, store.read("bronze"), RUN_TS).publish_all(store)
    stored = Models.from_store(spark, store, RUN_TS)
    for fn in (analytics.athlete_consistency, analytics.workout_rank_spread):
        a = normalize(map(tuple, fn(lazy.fact_workout_scores).collect()))
        b = normalize(map(tuple, fn(stored.fact_workout_scores).collect()))
        assert a == b
    assert "Generate" not in stored.fact_workout_scores._jdf.queryExecution().executedPlan().toString()
