"""Runnable jobs: one function per warehouse job or report.

Every job takes a SparkSession and the folder holding the input tables
(`landing_pages`, `bronze_pages`, `code_labels` as Parquet) and returns a
DataFrame.  Jobs that publish tables write them under the session's SQL
warehouse folder, in a subfolder per input folder and job, and return the
published rows as read back from storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.merge import AmbiguousMergeError, with_values
from podium.operators.stamps import build_time
from podium.plans import analytics, athletes, bronze, identity, reports, workouts
from podium.plans import quality_checks as qc
from podium.plans.builds import timed_build
from podium.plans.dashboard import refresh_dashboard
from podium.plans.loads import merge_batch_into_bronze, touched_years
from podium.plans.models import Models
from podium.plans.payload_fields import field_profile
from podium.plans.refresh import refresh_gold
from podium.plans.repair import repair_bronze, split_copies
from podium.plans.strength import division_strength as slice_strength
from podium.sources import tables
from podium.sources.schemas import BRONZE_SCHEMA, SLICE
from podium.sources.store import TableStore, full_path, scoped_name, warehouse_root


def job_store(spark: SparkSession, data_dir: str, job: str) -> TableStore:
    """The table folder of `job` run over `data_dir`."""
    key = scoped_name(full_path(data_dir))
    return TableStore(spark, os.path.join(warehouse_root(spark), "podium", key, job))


def stored_models(spark: SparkSession, data_dir: str) -> Models:
    """The model graph over the stored bronze pages of `data_dir`."""
    return Models(spark, tables.bronze_pages(spark, data_dir))


# ---- bronze loads -----------------------------------------------------------------

def bronze_first_load(spark: SparkSession, data_dir: str,
                      src_sys: str = bronze.DEFAULT_SOURCE_SYSTEM) -> DataFrame:
    """First build of bronze from every landed page; replaces the bronze table."""
    store = job_store(spark, data_dir, "bronze_first_load")
    pages = bronze.first_load(tables.landing_pages(spark, data_dir), build_time(), src_sys)
    return store.publish(pages, "bronze", partition_by=["year"])


def bronze_target(spark: SparkSession, data_dir: str, job: str, target: str | None = None,
                  landing: DataFrame | None = None, src_sys: str = bronze.DEFAULT_SOURCE_SYSTEM) -> TableStore:
    """The store whose `bronze` table a load merges into.

    With `target` (a folder holding a `bronze` table, as in production), that
    table is merged in place.  Otherwise the job merges into a bronze table of its
    own, which starts from the stored pages of `data_dir` as they are now.

    `landing` is merged by latest copy per page; a new table is written once, with it merged in."""
    store = TableStore(spark, target) if target else job_store(spark, data_dir, job)
    begins = None if target and store.exists("bronze") else tables.bronze_pages(spark, data_dir)
    if landing is not None:
        merge_batch_into_bronze(store, landing, build_time(), src_sys, begins)
    elif begins is not None:
        store.publish(begins, "bronze", partition_by=["year"])
    return store


def bronze_incremental_upsert(spark: SparkSession, data_dir: str,
                              src_sys: str = bronze.DEFAULT_SOURCE_SYSTEM,
                              target: str | None = None) -> DataFrame:
    """Global strict high-water mark, then MERGE of newer landed pages by page key.

    Only the years the batch touches are rewritten.  When a stored page key is
    matched by several landed rows, AmbiguousMergeError is raised before anything
    is written."""
    store = bronze_target(spark, data_dir, "bronze_incremental_upsert", target)
    current = store.read("bronze", BRONZE_SCHEMA)
    batch, merged = bronze.merge_incremental(current, tables.landing_pages(spark, data_dir), build_time(), src_sys)
    years = touched_years(current, batch)
    store.publish(with_values(merged, "year", years), "bronze", partition_by=["year"], replace=years)
    return store.read("bronze", BRONZE_SCHEMA)


def unambiguous_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """As bronze_incremental_upsert, with no rows as the answer where that merge is refused."""
    try:
        return bronze_incremental_upsert(spark, data_dir)
    except AmbiguousMergeError:
        return spark.createDataFrame([], BRONZE_SCHEMA)


def bronze_upsert_latest_per_key(spark: SparkSession, data_dir: str,
                                 src_sys: str = bronze.DEFAULT_SOURCE_SYSTEM,
                                 target: str | None = None) -> DataFrame:
    """Latest landed copy per page, accepted only when newer than that page's
    stored copies; rewrites only touched years, through a staging copy."""
    store = bronze_target(spark, data_dir, "bronze_upsert_latest_per_key", target, tables.landing_pages(spark, data_dir), src_sys)
    return store.read("bronze", BRONZE_SCHEMA)


def bronze_validated_load(spark: SparkSession, data_dir: str,
                          src_sys: str = bronze.DEFAULT_SOURCE_SYSTEM,
                          target: str | None = None) -> DataFrame:
    """As bronze_upsert_latest_per_key, from landed rows without problems only.

    Refused rows go to the table `landing_quarantine` with their problems. Where the
    newest copy of a page is refused, the newest accepted one takes its place."""
    landing = tables.landing_pages(spark, data_dir)
    store = TableStore(spark, target) if target else job_store(spark, data_dir, "bronze_validated_load")
    store.add(reports.with_problems(landing).where(F.size("problems") > 0), "landing_quarantine")
    bronze_target(spark, data_dir, "bronze_validated_load", target, reports.clean_landing(landing), src_sys)
    return store.read("bronze", BRONZE_SCHEMA)


def bronze_repair(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One stored row per page with the right key; surplus copies move to `bronze_surplus`."""
    store = TableStore(spark, target) if target else job_store(spark, data_dir, "bronze_repair")
    return repair_bronze(store, None if target and store.exists("bronze") else tables.bronze_pages(spark, data_dir))


# ---- silver ---------------------------------------------------------------------

def silver_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_models(spark, data_dir).silver_entries


def silver_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_models(spark, data_dir).silver_scores


def silver_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_models(spark, data_dir).silver_athlete


def silver_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_models(spark, data_dir).silver_competition


def silver_division(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_models(spark, data_dir).silver_division


def silver_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_models(spark, data_dir).silver_region


def silver_scaled_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_models(spark, data_dir).silver_scaled_type


def silver_workout(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_models(spark, data_dir).silver_workout


def silver_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_models(spark, data_dir).silver_year


def flatten_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flatten_entries(tables.bronze_pages(spark, data_dir))


# ---- gold -------------------------------------------------------------------------

def _publish_model(spark: SparkSession, data_dir: str, name: str, job: str | None = None) -> DataFrame:
    models = stored_models(spark, data_dir)
    return models.publish(job_store(spark, data_dir, job or name), [name])[name]


def dim_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_model(spark, data_dir, "dim_athlete")


def dim_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_model(spark, data_dir, "dim_competition")


def dim_division(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_model(spark, data_dir, "dim_division")


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_model(spark, data_dir, "dim_region")


def dim_scaled_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_model(spark, data_dir, "dim_scaled_type")


def dim_workout(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_model(spark, data_dir, "dim_workout")


def fact_workout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_model(spark, data_dir, "fact_workout_scores")


def agg_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_model(spark, data_dir, "agg_leaderboard")


def fact_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    m = stored_models(spark, data_dir)
    return analytics.fact_star_view(m.fact_workout_scores, m.dim_athlete, m.dim_region, m.dim_date,
                                    tables.code_labels(spark, data_dir))


# ---- end-to-end builds ----------------------------------------------------------

def full_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed pages into the stored bronze (latest copy per page), publish
    all silver and gold models in dependency order, then run the declared tests.

    Returns one row per model: rows written, tests run and tests failed."""
    store = bronze_target(spark, data_dir, "full_model_build", landing=tables.landing_pages(spark, data_dir))
    models = Models(spark, store.read("bronze", BRONZE_SCHEMA))
    published = {"bronze": models.bronze, **models.publish_all(store)}
    results = store.publish(qc.quality_report(models), "quality_report")
    counts = None
    for name, df in published.items():
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("model"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    tests = results.groupBy("model").agg(F.count(F.lit(1)).alias("tests"),
                                         F.count_if(~F.col("passed")).alias("failed_tests"))
    return (counts.join(tests, "model", "left")
            .select("model", "rows", F.coalesce("tests", F.lit(0)).cast("bigint").alias("tests"),
                    F.coalesce("failed_tests", F.lit(0)).cast("bigint").alias("failed_tests")))


def model_build_timings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge landed pages, build every model, and return rows and seconds of each;
    the store's table `build_history` keeps the figures of all builds."""
    return timed_build(bronze_target(spark, data_dir, "model_build_timings", target), tables.landing_pages(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold tables over the stored pages, then the datasets of the dashboard's
    charts, computed from these tables alone."""
    store = bronze_target(spark, data_dir, "dashboard_refresh")
    Models(spark, store.read("bronze", BRONZE_SCHEMA)).publish_all(store, silver_tables=False)
    return refresh_dashboard(store, tables.code_labels(spark, data_dir))


def incremental_gold_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge landed pages, bring the published gold tables up to date for what that changed,
    and return how many rows of each were added, removed, changed and left as they were."""
    store = bronze_target(spark, data_dir, "incremental_gold_refresh", target)
    refresh_gold(store)  # so that only this load's changes are counted
    merge_batch_into_bronze(store, tables.landing_pages(spark, data_dir), build_time())
    return refresh_gold(store)


def winners_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """From landed pages alone: first-load bronze, publish the fact, leaderboard,
    athlete and competition dimensions, and report each slice's winners."""
    store = job_store(spark, data_dir, "winners_from_landing")
    pages = bronze.first_load(tables.landing_pages(spark, data_dir), build_time())
    stored = store.publish(pages, "bronze", partition_by=["year"])
    models = Models(spark, stored)
    models.publish(store, ["fact_workout_scores", "agg_leaderboard", "dim_athlete",
                           "dim_competition"])
    return analytics.division_winners(models.agg_leaderboard, models.dim_competition,
                                      models.dim_athlete, tables.code_labels(spark, data_dir))


# ---- analyses ---------------------------------------------------------------------

def athlete_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.athlete_consistency(stored_models(spark, data_dir).fact_workout_scores)


def workout_rank_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.workout_rank_spread(stored_models(spark, data_dir).fact_workout_scores)


def division_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    m = stored_models(spark, data_dir)
    return analytics.division_winners(m.agg_leaderboard, m.dim_competition, m.dim_athlete,
                                      tables.code_labels(spark, data_dir))


def division_competitiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    m = stored_models(spark, data_dir)
    return analytics.division_competitiveness(m.agg_leaderboard, m.dim_competition,
                                              tables.code_labels(spark, data_dir))


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    m = stored_models(spark, data_dir)
    return analytics.label_codes(m.dim_competition, tables.code_labels(spark, data_dir))


def top_n_per_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_n_per_slice(stored_models(spark, data_dir).silver_entries)


def athlete_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.athlete_history(stored_models(spark, data_dir).silver_entries)


def athlete_rank_change_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    history = analytics.athlete_history(stored_models(spark, data_dir).silver_entries)
    return analytics.athlete_rank_change_yoy(history)


def country_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.country_participation(stored_models(spark, data_dir).silver_entries)


def affiliate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.affiliate_summary(stored_models(spark, data_dir).silver_entries)


def approx_distinct_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_athletes(stored_models(spark, data_dir).silver_entries)


def approx_workout_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_workout_time_quantiles(stored_models(spark, data_dir).silver_scores)


def approx_rank_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_rank_histogram(_publish_model(spark, data_dir, "silver_scores", "approx_rank_histogram"))


def judge_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.judge_activity(stored_models(spark, data_dir).silver_scores)


def invalid_score_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.invalid_score_share(stored_models(spark, data_dir).silver_scores)


def age_group_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.age_group_distribution(stored_models(spark, data_dir).silver_entries)


def slice_field_size(spark: SparkSession, data_dir: str) -> DataFrame:
    m = stored_models(spark, data_dir)
    return analytics.slice_field_size(m.silver_competition, m.silver_entries, m.silver_scores,
                                      m.bronze)


def leaderboard_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank changes caused by merging the landed pages (latest copy per page).

    Only slices that gain or lose a page can change, so both builds of the entries
    read just those. A stored page may be replaced by one of another slice, where
    its key doesn't fit its parts."""
    stored = tables.bronze_pages(spark, data_dir)
    winners, merged = bronze.merge_latest_per_key(stored, tables.landing_pages(spark, data_dir),
                                                  build_time())
    replaced = stored.join(winners.select("raw_page_sk"), "raw_page_sk", "left_semi")
    slices = winners.select(*SLICE).unionByName(replaced.select(*SLICE)).dropna().distinct()
    old = Models(spark, stored.join(slices, SLICE, "left_semi")).silver_entries
    new = Models(spark, merged.join(slices, SLICE, "left_semi")).silver_entries
    return analytics.leaderboard_movement(old, new)


def multi_slice_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.multi_slice_athletes(stored_models(spark, data_dir).silver_entries)


def division_switchers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.division_switchers(stored_models(spark, data_dir).silver_entries)


def country_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.country_champions(stored_models(spark, data_dir).silver_entries)


def athlete_workout_ranks_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.athlete_workout_ranks_wide(stored_models(spark, data_dir).silver_scores)


def workout_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.workout_leaders(stored_models(spark, data_dir).silver_scores)


def next_stage_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.next_stage_entries(stored_models(spark, data_dir).silver_entries)


def affiliate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.affiliate_changes(stored_models(spark, data_dir).silver_entries)


def workout_completion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    m = stored_models(spark, data_dir)
    return analytics.workout_completion_rates(m.silver_entries, m.silver_scores)


def athlete_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each athlete's name, affiliate, region and country were, and from when to when."""
    return athletes.profile_history(tables.bronze_pages(spark, data_dir), tables.landing_pages(spark, data_dir))


def athlete_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return athletes.retention(stored_models(spark, data_dir).silver_entries)


def athlete_percentile_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return athletes.percentile_trend(analytics.athlete_history(stored_models(spark, data_dir).silver_entries))


def division_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strong each slice's field is, judged by athletes who took part in several slices."""
    return slice_strength(analytics.athlete_history(stored_models(spark, data_dir).silver_entries))


def athlete_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which athlete each stored entry belongs to, also where it states no id."""
    found = identity.entry_identities(stored_models(spark, data_dir).entries)
    return identity.resolve_athletes(job_store(spark, data_dir, "athlete_identity_resolution").publish(found, "_identities"))


def workout_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return workouts.score_distribution(stored_models(spark, data_dir).silver_scores)


def workout_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    return workouts.influence(stored_models(spark, data_dir).fact_workout_scores)


# ---- quality ------------------------------------------------------------------------

def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all models over the stored pages, then run every declared test."""
    models = stored_models(spark, data_dir)
    models.publish_all(job_store(spark, data_dir, "quality_report"))
    return qc.quality_report(models)


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.not_null_violations(stored_models(spark, data_dir))


def _parsed_once(spark: SparkSession, data_dir: str, job: str) -> Models:
    """The stored pages' models for checks that read several of them: payloads are parsed once."""
    models = stored_models(spark, data_dir)
    models.share_entries(job_store(spark, data_dir, job), raw_scores=False)
    return models


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.unique_violations(_parsed_once(spark, data_dir, "unique_violations"))


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys without a dimension row. The fact's keys are stored first, so that its scores are chosen once, not once per dimension."""
    models = _parsed_once(spark, data_dir, "fact_orphan_keys")
    keys = models.fact_workout_scores.select(*qc.FACT_REFERENCES)
    models.bind("fact_workout_scores", job_store(spark, data_dir, "fact_orphan_keys").publish(keys, "_fact_keys"))
    return qc.fact_orphan_keys(models)


def leaderboard_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.leaderboard_conflicts(stored_models(spark, data_dir).agg_leaderboard)


# ---- page reports -----------------------------------------------------------------

def landing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine landed rows that break the envelope or payload rules and pass
    the clean rows on as the load's input."""
    landing = tables.landing_pages(spark, data_dir)
    store = job_store(spark, data_dir, "landing_validation")
    store.publish(reports.clean_landing(landing), "landing_accepted")
    return store.publish(reports.landing_problems(landing), "landing_quarantine")


def late_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_pages(tables.bronze_pages(spark, data_dir),
                              tables.landing_pages(spark, data_dir))


def bronze_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.grain_check(tables.bronze_pages(spark, data_dir))


def payload_entry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payload_entry_counts(tables.bronze_pages(spark, data_dir))


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the stored and landed payloads, to notice when the source changes its format."""
    stored = tables.bronze_pages(spark, data_dir).select("payload", F.col("src_upd_ts").alias("seen"))
    landed = tables.landing_pages(spark, data_dir).select("payload", F.col("load_ts").alias("seen"))
    return field_profile(stored.unionByName(landed))


def moved_entries_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.moved_entries(reports.flatten_entries(tables.bronze_pages(spark, data_dir)))


def score_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_parse_failures(tables.bronze_pages(spark, data_dir))


def slice_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.page_gaps(tables.bronze_pages(spark, data_dir))


def refetch_plan(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the landed pages, then list what the fetcher should request again."""
    store = bronze_target(spark, data_dir, "refetch_plan", target, tables.landing_pages(spark, data_dir))
    pages, _ = split_copies(store, store.read("bronze", BRONZE_SCHEMA))
    return reports.refetch_plan(pages)


def stale_trailing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stale_trailing_pages(tables.bronze_pages(spark, data_dir))


def slice_load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.slice_load_freshness(tables.bronze_pages(spark, data_dir),
                                        tables.landing_pages(spark, data_dir))
