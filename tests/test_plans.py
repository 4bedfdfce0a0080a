"""Physical plan checks: JVM-only expressions, pruned scans, one shuffle per dedup, no join in the fact."""

import pytest

from podium import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL = ["silver_entries", "silver_scores", "silver_athlete", "fact_workout_scores",
       "division_winners", "athlete_consistency", "workout_rank_spread", "quality_report",
       "slice_page_gaps", "score_parse_failures", "payload_entry_counts", "leaderboard_movement",
       "approx_rank_histogram", "fact_star_view"]


@pytest.mark.parametrize("name", ALL)
def test_no_python_evaluation(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_envelope_models_do_not_read_payloads(spark, sf001):
    for name in ("silver_competition", "silver_scaled_type"):
        text = plan(getattr(jobs, name)(spark, sf001))
        assert "payload" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_score_dedup_is_one_shuffle_with_a_partial_limit(spark, sf001):
    df = jobs.silver_scores(spark, sf001)
    df.collect()
    text = plan(df).split("== Initial Plan ==")[0]
    assert text.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("name", ["silver_entries", "silver_scores"])
def test_nothing_is_sorted_before_the_shuffle(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    df.collect()
    before_shuffle = plan(df).split("== Initial Plan ==")[0].split("Exchange hashpartitioning")[1]
    assert "Sort" not in before_shuffle and "Scan parquet" in before_shuffle


def test_workouts_are_found_per_page_before_any_score_is_sorted(spark, sf001):
    df = jobs.silver_workout(spark, sf001)
    df.collect()
    before_shuffle = plan(df).split("== Initial Plan ==")[0].split("Exchange hashpartitioning")[-1]
    assert "Sort" not in before_shuffle and "Scan parquet" in before_shuffle


def test_orphan_keys_choose_the_scores_once(spark, sf001):
    assert "__share" not in plan(jobs.fact_orphan_keys(spark, sf001))  # the scores' choice is in no part of the report


def test_chosen_scores_are_not_shuffled_again_to_be_written(spark, sf001, monkeypatch):
    hints, frame = [], type(spark.range(0))
    hint = frame.hint
    monkeypatch.setattr(frame, "hint", lambda df, *args: hints.append(args[0]) or hint(df, *args))
    assert jobs.fact_workout_scores(spark, sf001).count() == jobs.silver_scores(spark, sf001).count()
    assert hints == []


def test_fact_needs_no_join(spark, sf001):
    text = plan(jobs.fact_workout_scores(spark, sf001))
    # The published table is read back; check the plan that built it.
    from podium.plans.models import Models
    from podium.sources import tables
    built = plan(Models(spark, tables.bronze_pages(spark, sf001)).fact_workout_scores)
    assert "Join" not in built and "Scan parquet" in text


NO_PAIRS = ["late_page_report", "bronze_grain_check", "athlete_history", "slice_field_size",
            "division_competitiveness", "fact_star_view", "leaderboard_movement",
            "slice_load_freshness", "workout_completion_rates", "fact_orphan_keys"]


@pytest.mark.parametrize("name", NO_PAIRS)
def test_no_pairwise_joins(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_small_lookups_are_broadcast(spark, sf001):
    df = jobs.division_winners(spark, sf001)
    df.collect()
    final = plan(df).split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin" in final
