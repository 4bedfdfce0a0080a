"""A hand-built three-page example with known results, and its edge cases."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from podium.operators.merge import AmbiguousMergeError
from podium.plans import analytics, bronze
from podium.plans.models import Models
from tests.conftest import T1, T2, entry, golden_rows, landing_df, page_row

RUN_TS = dt.datetime(2026, 3, 3)


def labels(spark):
    # Display labels for a few codes, as the code_labels table holds them.
    return spark.createDataFrame([("division", 1, "Men"), ("division", 2, "Women"),
                                  ("scaled", 0, "Rx"), ("region", 0, "Worldwide")],
                                 "code_type string, code long, label string")


def build(spark, rows):
    pages = bronze.first_load(landing_df(spark, rows), RUN_TS)
    return Models(spark, pages, RUN_TS)


def test_model_row_counts(spark):
    m = build(spark, golden_rows())
    counts = {name: m.model(name).count() for name in [
        "silver_entries", "silver_scores", "silver_athlete", "silver_competition",
        "silver_division", "silver_region", "silver_scaled_type", "silver_workout", "silver_year",
        "dim_date", "fact_workout_scores", "agg_leaderboard", "dim_athlete", "dim_workout"]}
    assert m.bronze.count() == 3
    assert counts == {"silver_entries": 5, "silver_scores": 8, "silver_athlete": 5,
                      "silver_competition": 2, "silver_division": 2, "silver_region": 3,
                      "silver_scaled_type": 1, "silver_workout": 5, "silver_year": 1,
                      "dim_date": 2000, "fact_workout_scores": 8, "agg_leaderboard": 4,
                      "dim_athlete": 5, "dim_workout": 5}


def test_dedup_keeps_lowest_page_and_athlete_without_scores(spark):
    m = build(spark, golden_rows())
    e = {r["athlete_key"]: r for r in m.silver_entries.collect()}
    assert e["102"]["source_page"] == 1
    facts = {r["athlete_key"] for r in m.fact_workout_scores.collect()}
    assert "104" not in facts and "104" in e


def test_analyses(spark):
    m = build(spark, golden_rows())
    cons = {r["top_finishes"]: r["athletes"] for r in analytics.athlete_consistency(m.fact_workout_scores).collect()}
    assert cons == {1: 1, 2: 3}
    spread = {(r["competition_division"], r["workout_number"]): r["rank_spread"]
              for r in analytics.workout_rank_spread(m.fact_workout_scores).collect()}
    assert spread == {(1, 1): 2, (1, 2): 11, (2, 1): 0, (2, 2): 0}
    winners = {(r["division_name"], r["athlete_key"]) for r in analytics.division_winners(
        m.agg_leaderboard, m.dim_competition, m.dim_athlete, labels(spark)).collect()}
    assert winners == {("Men", "101"), ("Women", "201")}
    comp = {r["division_name"]: (r["avg_rank"], r["athletes"]) for r in
            analytics.division_competitiveness(m.agg_leaderboard, m.dim_competition, labels(spark)).collect()}
    assert comp == {"Men": (2.0, 3), "Women": (1.0, 1)}


def test_cleansing_of_entry_fields(spark):
    m = build(spark, golden_rows())
    r = [x for x in m.silver_entries.collect() if x["athlete_key"] == "101"][0]
    assert r["competitor_name"] == "Athlete 101" and r["gender"] == "M" and r["age"] == 29
    assert r["affiliate_id"] is None and r["affiliate_name"] is None
    assert r["profile_pic_s3_key"] is None and r["next_stage"] is None
    assert r["is_country_champion"] is True and r["is_highlighted"] is False
    assert json.loads(r["scores_array"])[0]["ordinal"] == 1


def test_first_load_keeps_duplicate_pages(spark):
    rows = golden_rows()
    assert bronze.first_load(landing_df(spark, rows + rows[:1]), RUN_TS).count() == 4
    assert bronze.first_load(landing_df(spark, rows + rows[:1]), RUN_TS,
                             on_duplicate="latest").count() == 3


def test_incremental_merge_replay_is_a_no_op(spark):
    stored = bronze.first_load(landing_df(spark, golden_rows()), RUN_TS)
    batch, merged = bronze.merge_incremental(stored, landing_df(spark, golden_rows()), RUN_TS)
    assert batch.count() == 0 and merged.count() == 3


def test_incremental_merge_refuses_ambiguous_match(spark):
    stored = bronze.first_load(landing_df(spark, golden_rows()), RUN_TS)
    again = [page_row("run-2", 2025, 1, 1, [entry("101", 1, 1, 3, [(1, 1)])], T2)] * 2
    with pytest.raises(AmbiguousMergeError):
        bronze.merge_incremental(stored, landing_df(spark, again), RUN_TS)
    batch, merged = bronze.merge_incremental(stored, landing_df(spark, again), RUN_TS,
                                             on_duplicate="latest")
    assert batch.count() == 1 and merged.count() == 3
    assert merged.where(F.col("run_id") == "run-2").count() == 1
    winners, merged = bronze.merge_latest_per_key(stored, landing_df(spark, again), RUN_TS)
    assert winners.count() == 1 and merged.count() == 3


def test_late_page_skipped_by_global_mark_but_not_per_key(spark):
    stored = bronze.first_load(landing_df(spark, golden_rows()), RUN_TS)
    late = [page_row("run-2", 2025, 1, 3, [entry("105", 1, 6, 50, [(1, 9)])], T1)]
    batch, merged = bronze.merge_incremental(stored, landing_df(spark, late), RUN_TS)
    assert batch.count() == 0 and merged.count() == 3
    winners, merged = bronze.merge_latest_per_key(stored, landing_df(spark, late), RUN_TS)
    assert winners.count() == 1 and merged.count() == 4


def test_latest_profile_is_latest_loaded(spark):
    rows = golden_rows() + [page_row("run-1", 2024, 1, 1, [
        entry("101", 1, 1, 3, [(1, 1)], name="Old Name")], T1)]
    m = build(spark, rows)
    names = {r["athlete_key"]: r["competitor_name"] for r in m.silver_athlete.collect()}
    assert names["101"] == "Athlete 101"


def test_json_null_id_forms_a_null_key_group(spark):
    rows = golden_rows()
    rows[1] = page_row("run-1", 2025, 1, 2, [
        entry("102", 1, 2, 4, [(1, 3), (2, 1)]), entry("103", 1, 3, 14, [(1, 2), (2, 12)]),
        entry("104", 1, 4, 30, []), entry(None, 9, 5, 40, [(3, 1)], entrant={"competitorId": None})])
    m = build(spark, rows)
    assert m.silver_entries.where(F.col("athlete_key").isNull()).count() == 1
    assert m.silver_scores.where(F.col("athlete_key").isNull()).count() == 1
    assert m.silver_athlete.where(F.col("athlete_key").isNull()).count() == 1
    assert m.fact_workout_scores.where(F.col("athlete_sk").isNull()).count() == 0


def test_conflicting_pages_repeat_the_leaderboard_key(spark):
    rows = golden_rows()
    rows[1] = page_row("run-1", 2025, 1, 2, [
        entry("102", 1, 3, 4, [(1, 3), (2, 1), (3, 5)]), entry("103", 1, 3, 14, [(1, 2), (2, 12)]),
        entry("104", 1, 4, 30, []), entry(None, 9, 5, 40, [(3, 1)])])
    m = build(spark, rows)
    sk = m.agg_leaderboard.groupBy("leaderboard_sk").count().where("count > 1")
    assert sk.count() == 1


def test_ordinal_text_variants(spark):
    rows = golden_rows()
    rows[0] = page_row("run-1", 2025, 1, 1, [entry("101", 1, 1, 3, [(1, 1), (2, 2), ("01", 4)]),
                                             entry("102", 1, 2, 4, [(1, 3), (2, 1)])])
    m = build(spark, rows)
    assert m.silver_scores.count() == 8
    assert m.silver_workout.count() == 6


def test_strict_age_fails_and_lenient_gives_null(spark):
    rows = golden_rows()
    rows[2] = page_row("run-1", 2025, 2, 1, [entry("201", 2, 1, 2, [(1, 1)], age="", division="2")])
    pages = bronze.first_load(landing_df(spark, rows), RUN_TS)
    with pytest.raises(Exception):
        Models(spark, pages, RUN_TS).silver_entries.select("age").collect()
    lenient = Models(spark, pages, RUN_TS, strict=False).silver_entries
    assert lenient.where(F.col("athlete_key") == "201").first()["age"] is None


def test_calendar(spark):
    m = build(spark, golden_rows())
    d = m.dim_date.orderBy("calendar_date").collect()
    assert d[0]["calendar_date"] == dt.date(2023, 1, 1) and d[0]["day_name"] == "Sun"
    assert d[0]["month_name"] == "Jan" and d[-1]["calendar_date"] == dt.date(2028, 6, 22)


def test_reload_without_an_athlete_drops_them(spark):
    stored = bronze.first_load(landing_df(spark, golden_rows()), RUN_TS)
    reload = [page_row("run-2", 2025, 1, 1, [entry("102", 1, 2, 4, [(1, 3), (2, 1)])], T2)]
    _, merged = bronze.merge_latest_per_key(stored, landing_df(spark, reload), RUN_TS)
    keys = {r["athlete_key"] for r in Models(spark, merged, RUN_TS).silver_entries.collect()}
    assert "101" not in keys and "102" in keys


def test_malformed_payloads_give_no_entries(spark):
    # Truncated JSON and an HTML error page, made up for the test.
    rows = golden_rows() + [page_row("run-1", 2025, 1, 3, [], payload='{"leaderboardRows": [')
                            , page_row("run-1", 2025, 1, 4, [], payload="<html>502</html>")]
    m = build(spark, rows)
    assert m.silver_entries.count() == 5
    assert m.silver_competition.count() == 2


def test_silver_models_as_views(spark):
    m = build(spark, golden_rows())
    views = m.register_views(prefix="golden_")
    assert "golden_silver_entries" in views
    assert spark.sql("SELECT count(*) FROM golden_silver_scores").first()[0] == 8
