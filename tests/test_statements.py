"""Each job against its DuckDB statement, on the smallest tables and on the odd tables."""

import pytest

from podium import jobs
from podium.plans.statements import QUERY_SQL, STAMPED_QUERY_SQL
from podium.streaming import jobs as stream_jobs
from tests.compare import diff

STREAMING = {"bronze_stream_ingest", "stream_fact_refresh", "stream_run_summary",
             "stream_slice_athletes"}


def job(name):
    return getattr(stream_jobs if name in STREAMING else jobs, name)


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_matches_sql_statement(spark, sf001, name):
    assert diff(job(name)(spark, sf001), sf001, QUERY_SQL[name]) is None


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_matches_sql_statement_on_odd_rows(spark, odd_dir, name):
    assert diff(job(name)(spark, odd_dir), odd_dir, QUERY_SQL[name]) is None


@pytest.mark.parametrize("name", sorted(STAMPED_QUERY_SQL))
def test_stamped_models_match_apart_from_stamps(spark, odd_dir, name):
    df = job(name)(spark, odd_dir).drop("crt_ts", "upd_ts")
    assert diff(df, odd_dir, STAMPED_QUERY_SQL[name]) is None


def test_build_stamps_are_equal_within_a_run(spark, sf001):
    df = jobs.fact_workout_scores(spark, sf001)
    stamps = df.select("crt_ts", "upd_ts").distinct().collect()
    assert len(stamps) == 1 and stamps[0]["crt_ts"] == stamps[0]["upd_ts"]
