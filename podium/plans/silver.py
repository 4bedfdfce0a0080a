"""Silver: cleansed entities flattened from stored pages.

Pages are parsed once into a variant; leaderboard entries and their scores are
expanded with posexplode (a Generate node, no join), every field is read by a
typed path with its cleansing rule, and each entity keeps its latest row per
business key.  All models read bronze directly, so each one runs as
scan -> Generate -> shuffle on its key -> window.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.cleanse import (
    blank_to_null,
    lenient_flag,
    lenient_integer,
    sentinel_to_null,
    strict_flag,
    strict_integer,
    trim_spaces,
    upper_code,
)
from podium.functions.dates import year_start
from podium.functions.json import json_array, json_has, json_text, json_value, parse_payload
from podium.functions.keys import business_key
from podium.operators.dedup import latest_per_key
from podium.operators.nested import explode_array
from podium.operators.ordering import OrderSpec
from podium.operators.stamps import build_stamps

SRC = ["src_crt_ts", "src_upd_ts", "src_sys"]
CONTEXT = ["competition_year", "competition_division", "competition_scaled", "competition_region"]

ENTRY_COLUMNS = [
    "competition_key", "athlete_key", "affiliate_key", "region_key", "country_key", "division_key",
    *CONTEXT, "source_page", "competitor_id", "competitor_name", "first_name", "last_name", "gender",
    "age", "height", "weight", "status", "team_captain", "profile_pic_s3_key", "affiliate_id",
    "affiliate_name", "region_id", "region_name", "country_code", "country_name",
    "entrant_division_id", "overall_rank", "overall_score", "next_stage", "is_country_champion",
    "is_highlighted", "scores_array", *SRC, "crt_ts", "upd_ts",
]

SCORE_COLUMNS = [
    "competition_key", "athlete_key", "workout_key", "athlete_workout_key", "affiliate_key",
    "region_key", "country_key", "division_key", *CONTEXT, "competitor_id", "competitor_name",
    "first_name", "last_name", "gender", "age", "height", "weight", "affiliate_id", "affiliate_name",
    "region_id", "region_name", "country_code", "country_name", "entrant_division_id",
    "overall_rank", "overall_score", "next_stage", "workout_number", "workout_rank",
    "workout_score_raw", "workout_score_display", "time_seconds", "score_identifier", "judge_name",
    "judge_user_id", "heat", "lane", "workout_affiliate_name", "is_valid", "has_video",
    "is_scaled_workout", "workout_breakdown", "mobile_score_display", "source_page", *SRC,
    "crt_ts", "upd_ts",
]

ATHLETE_COLUMNS = [
    "athlete_key", "competitor_id", "competitor_name", "first_name", "last_name", "gender", "age",
    "height", "weight", "affiliate_id", "affiliate_name", "region_id", "region_name",
    "country_code", "country_name", "entrant_division_id", "athlete_status", "team_captain",
    "profile_pic_s3_key", *SRC,
]

# Deduplication orders; the trailing columns make every choice deterministic.
ENTRY_ORDER = [("src_upd_ts", "desc"), ("source_page", "asc"), ("run_id", "asc"),
               ("entry_position", "asc")]
SCORE_ORDER = ENTRY_ORDER + [("score_position", "asc")]
PROFILE_ORDER = [("src_upd_ts", "desc"), ("src_crt_ts", "desc"), ("competition_year", "desc"),
                 ("competition_division", "asc"), ("competition_scaled", "asc"),
                 ("competition_region", "asc"), ("source_page", "asc"), ("run_id", "asc"),
                 ("entry_position", "asc")]


SOURCE_ORDER = [("src_upd_ts", "desc"), ("src_crt_ts", "desc")]


class LatestRows(NamedTuple):
    """How a model chooses among its candidate rows: the first of each `key` under `order`."""

    key: str
    order: OrderSpec
    columns: list[str]

    def choose(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, [self.key], self.order).select(self.columns)

    def choose_by_year(self, rows: DataFrame) -> DataFrame:
        """The first row of each key and competition year, with all that `choose` needs.

        Choosing among these gives the same rows as choosing among all candidates."""
        wanted = dict.fromkeys(["competition_year", self.key, *[column for column, _ in self.order], *self.columns])
        return latest_per_key(rows, ["competition_year", self.key], self.order).select(*wanted)


def competition_key(prefix: str = "") -> F.Column:
    return business_key(*[F.col(prefix + c) for c in ("year", "division", "scaled", "region")])


# Each entry's scores array as landed JSON text (key order and form kept).
RAW_SCORES_TYPE = "struct<leaderboardRows: array<struct<scores: string>>>"


def entries(bronze: DataFrame) -> DataFrame:
    """Every element of payload.leaderboardRows of every bronze row, with page
    context, position and the entry as a variant.  Malformed payloads and
    non-array rows give no entries.

    `raw_scores` holds the entry's scores array as landed text; it is read
    only from payloads the variant parser accepted, and only models that use
    it pay for reading it (unused columns are pruned)."""
    doc = parse_payload("payload")
    raw_rows = F.when(doc.isNotNull(), F.from_json("payload", RAW_SCORES_TYPE)["leaderboardRows"])
    pages = bronze.select(
        "raw_page_sk", "run_id", "year", "division", "scaled", "region", "page", *SRC,
        doc.alias("doc"), raw_rows.alias("raw_rows"))
    flat = explode_array(pages, "doc", "$.leaderboardRows", "entry", "entry_position")
    raw = F.try_element_at(F.col("raw_rows"), F.col("entry_position") + 1)
    return flat.select("*", raw["scores"].alias("raw_scores")).drop("doc", "raw_rows")


# Entry and score fields read in one typed pass over each element.  Keys whose
# presence matters (a JSON null differs from an absent key) are read as variants.
ENTRANT_TEXT_FIELDS = ["competitorName", "firstName", "lastName", "gender", "age", "height",
                       "weight", "status", "teamCaptain", "profilePicS3key", "affiliateId",
                       "affiliateName", "regionName", "countryOfOriginCode",
                       "countryOfOriginName"]
ENTRANT_KEY_FIELDS = ["competitorId", "regionId", "divisionId"]
ENTRY_TYPE = (
    "struct<entrant: struct<"
    + ", ".join([f"{f}: variant" for f in ENTRANT_KEY_FIELDS]
                + [f"{f}: string" for f in ENTRANT_TEXT_FIELDS])
    + ">, overallRank: string, overallScore: string, nextStage: string, "
      "ui: struct<countryChampion: string, highlight: string>>"
)
SCORE_FIELDS = ["ordinal", "rank", "score", "scoreDisplay", "time", "scoreIdentifier", "judge",
                "judge_user_id", "heat", "lane", "affiliate", "valid", "video", "scaled",
                "breakdown", "mobileScoreDisplay"]
SCORE_TYPE = "struct<" + ", ".join(f"`{f}`: string" for f in SCORE_FIELDS) + ">"


def entry_fields(flat: DataFrame, strict: bool = True) -> DataFrame:
    """Typed, cleansed entry fields next to the page context.

    Each entry is cast once into a struct of its fields (one walk over the
    variant instead of one per field).  With `strict`, age, overall rank and
    score and the ui flags must be readable or the job fails; otherwise
    unreadable values become NULL."""
    e = F.col("__e")

    def field(path: str) -> F.Column:
        c = e
        for part in path.split("."):
            c = c.getField(part)
        return c

    def entrant(name: str) -> F.Column:
        if name in ENTRANT_KEY_FIELDS:
            return F.variant_get(field(f"entrant.{name}"), "$", "string")
        return field(f"entrant.{name}")

    def integer(text: F.Column, name: str) -> F.Column:
        return strict_integer(text, name) if strict else lenient_integer(text)

    def flag(text: F.Column, name: str) -> F.Column:
        return strict_flag(text, name) if strict else lenient_flag(text)

    scores = json_value("entry", "$.scores")
    typed = flat.select("*", F.try_variant_get("entry", "$", ENTRY_TYPE).alias("__e"))
    return typed.select(
        competition_key().alias("competition_key"),
        entrant("competitorId").alias("athlete_key"),
        sentinel_to_null(entrant("affiliateId")).alias("affiliate_key"),
        entrant("regionId").alias("region_key"),
        entrant("countryOfOriginCode").alias("country_key"),
        entrant("divisionId").alias("division_key"),
        F.col("year").alias("competition_year"),
        F.col("division").alias("competition_division"),
        F.col("scaled").alias("competition_scaled"),
        F.col("region").alias("competition_region"),
        F.col("page").alias("source_page"),
        entrant("competitorId").alias("competitor_id"),
        trim_spaces(entrant("competitorName")).alias("competitor_name"),
        trim_spaces(entrant("firstName")).alias("first_name"),
        trim_spaces(entrant("lastName")).alias("last_name"),
        upper_code(entrant("gender")).alias("gender"),
        integer(entrant("age"), "age").alias("age"),
        trim_spaces(entrant("height")).alias("height"),
        trim_spaces(entrant("weight")).alias("weight"),
        blank_to_null(entrant("status")).alias("status"),
        entrant("teamCaptain").alias("team_captain"),
        blank_to_null(entrant("profilePicS3key")).alias("profile_pic_s3_key"),
        sentinel_to_null(entrant("affiliateId")).alias("affiliate_id"),
        blank_to_null(entrant("affiliateName")).alias("affiliate_name"),
        entrant("regionId").alias("region_id"),
        trim_spaces(entrant("regionName")).alias("region_name"),
        entrant("countryOfOriginCode").alias("country_code"),
        trim_spaces(entrant("countryOfOriginName")).alias("country_name"),
        entrant("divisionId").alias("entrant_division_id"),
        integer(field("overallRank"), "overallRank").alias("overall_rank"),
        integer(field("overallScore"), "overallScore").alias("overall_score"),
        blank_to_null(field("nextStage")).alias("next_stage"),
        flag(field("ui.countryChampion"), "ui.countryChampion").alias("is_country_champion"),
        flag(field("ui.highlight"), "ui.highlight").alias("is_highlighted"),
        F.when(~F.is_variant_null(scores), F.col("raw_scores")).alias("scores_array"),
        *SRC, "raw_page_sk", "run_id", "entry_position", "entry",
    )


def entries_with(flat: DataFrame, key: str) -> DataFrame:
    """Entries whose entrant carries `key`, a JSON null value included.

    The key is looked up in the entry itself: a filter on typed fields would have Spark
    read all of them twice, once for the filter and once for the result."""
    return flat.where(json_has("entry", f"$.entrant.{key}"))


def athlete_entries(flat: DataFrame, strict: bool = True) -> DataFrame:
    """Typed entries whose entrant carries a competitorId key (a JSON null id
    counts, and gives a NULL athlete_key).  `flat` is the output of entries()."""
    return entry_fields(entries_with(flat, "competitorId"), strict)


def silver_entries(flat: DataFrame, run_ts: dt.datetime, strict: bool = True) -> DataFrame:
    """Latest cleansed entry per (competition_key, athlete_key)."""
    typed = athlete_entries(flat, strict)
    latest = latest_per_key(dealt_by_athlete(typed.drop("entry")), ["__year", "__share", "competition_key", "athlete_key"], ENTRY_ORDER)
    return latest.select(*[c for c in ENTRY_COLUMNS if c not in ("crt_ts", "upd_ts")],
                         *build_stamps(run_ts))


def dealt_by_athlete(typed: DataFrame) -> DataFrame:
    """Typed entries, those of one athlete and slice in one task, each year's in a share of all tasks.

    Adds `__year` and `__share`, which follow from competition_key and athlete_key. A window over these
    four columns and more needs no further shuffle, and a table of its rows by year gets few files.
    Nor are rows sorted before the shuffle, where a task may hold many thousand pages."""
    shares = max(1, int(typed.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4)
    year = F.when(F.col("competition_key").isNotNull(), F.col("competition_year"))  # without slice, years share one key
    share = F.pmod(F.xxhash64("competition_key", "athlete_key"), F.lit(shares))
    return typed.select("*", year.alias("__year"), share.alias("__share")).repartition("__year", "__share")


def score_rows(flat: DataFrame, strict: bool = True) -> DataFrame:
    """Every score element of every entry with a competitorId key, typed, with
    entry context; JSON null elements are kept with NULL score fields.

    Entries are shuffled with their scores inside, so that the context of an entry is moved
    and sorted once, not once per score before and after the shuffle."""
    typed = athlete_entries(flat, strict)
    scores = F.transform(json_array("entry", "$.scores"), lambda v: F.try_variant_get(v, "$", SCORE_TYPE))
    dealt = dealt_by_athlete(typed.select("*", scores.alias("__scores")).drop("entry"))
    # An inner explode would have Spark read all scores twice, once to drop entries without any.
    flat = dealt.select("*", F.posexplode_outer("__scores").alias("score_position", "__s")).where(F.col("score_position").isNotNull())
    s = F.col("__s")

    def text(name: str) -> F.Column:
        return s[name]

    ordinal = text("ordinal")
    return flat.select(
        "*",
        business_key(F.col("competition_key"), ordinal).alias("workout_key"),
        business_key(F.col("athlete_key"), F.col("competition_key"), ordinal).alias("athlete_workout_key"),
        lenient_integer(ordinal).alias("workout_number"),
        lenient_integer(text("rank")).alias("workout_rank"),
        text("score").alias("workout_score_raw"),
        text("scoreDisplay").alias("workout_score_display"),
        lenient_integer(text("time")).alias("time_seconds"),
        text("scoreIdentifier").alias("score_identifier"),
        blank_to_null(text("judge")).alias("judge_name"),
        blank_to_null(text("judge_user_id")).alias("judge_user_id"),
        blank_to_null(text("heat")).alias("heat"),
        blank_to_null(text("lane")).alias("lane"),
        blank_to_null(text("affiliate")).alias("workout_affiliate_name"),
        lenient_flag(text("valid")).alias("is_valid"),
        lenient_flag(text("video")).alias("has_video"),
        lenient_flag(text("scaled")).alias("is_scaled_workout"),
        blank_to_null(text("breakdown")).alias("workout_breakdown"),
        blank_to_null(text("mobileScoreDisplay")).alias("mobile_score_display"),
    ).drop("__scores", "__s")


def silver_scores(flat: DataFrame, run_ts: dt.datetime, strict: bool = True) -> DataFrame:
    """Latest cleansed score per (competition_key, athlete_key, workout_number);
    invalid scores are kept."""
    rows = score_rows(flat, strict)
    latest = latest_per_key(rows, ["__year", "__share", "competition_key", "athlete_key", "workout_number"], SCORE_ORDER)
    return latest.select(*[c for c in SCORE_COLUMNS if c not in ("crt_ts", "upd_ts")],
                         *build_stamps(run_ts))


# Models that keep the latest of several candidate rows. The functions named in their comments find the candidates.
LATEST = {
    "silver_athlete": LatestRows("athlete_key", PROFILE_ORDER, ATHLETE_COLUMNS),  # athlete_profiles
    "silver_competition": LatestRows("competition_key", [
        *SOURCE_ORDER, ("competition_division", "asc"), ("competition_scaled", "asc"), ("competition_region", "asc"),
        ("competition_year", "asc"), ("src_sys", "asc")], ["competition_key", *CONTEXT, *SRC]),  # page_slices
    "silver_division": LatestRows("division_id", [*SOURCE_ORDER, ("src_sys", "asc")], ["division_id", *SRC]),  # division_codes
    "silver_region": LatestRows("region_key", PROFILE_ORDER, ["region_key", "region_id", "region_name", *SRC]),  # region_names
    "silver_scaled_type": LatestRows("scaled_type_key", [*SOURCE_ORDER, ("src_sys", "asc")],
                                     ["scaled_type_key", "scaled_id", *SRC]),  # scaled_codes
    "silver_workout": LatestRows("workout_key", [
        *SOURCE_ORDER, *[(c, "asc") for c in CONTEXT], ("workout_number", "asc"), ("page", "asc"), ("run_id", "asc"),
        ("entry_position", "asc"), ("score_position", "asc")],
        ["competition_key", "workout_key", *CONTEXT, "workout_number", *SRC]),  # workout_ordinals
}


def athlete_profiles(flat: DataFrame, strict: bool = True) -> DataFrame:
    return athlete_entries(flat, strict).drop("entry").withColumnRenamed("status", "athlete_status")


def silver_athlete(flat: DataFrame, strict: bool = True) -> DataFrame:
    """Latest profile per athlete across all slices: latest loaded, not latest season."""
    return LATEST["silver_athlete"].choose(athlete_profiles(flat, strict))


def page_slices(bronze: DataFrame) -> DataFrame:
    return bronze.where(F.col("year").isNotNull()).select(
        competition_key().alias("competition_key"),
        F.col("year").alias("competition_year"),
        F.col("division").alias("competition_division"),
        F.col("scaled").alias("competition_scaled"),
        F.col("region").alias("competition_region"),
        *SRC)


def silver_competition(bronze: DataFrame) -> DataFrame:
    """One row per competition slice with a year, from the envelope alone."""
    return LATEST["silver_competition"].choose(page_slices(bronze))


def division_codes(bronze: DataFrame, flat: DataFrame) -> DataFrame:
    envelope = bronze.where(F.col("division").isNotNull()).select(
        F.col("division").cast("bigint").alias("division_id"), F.col("year").alias("competition_year"), *SRC)
    entrant = entry_fields(entries_with(flat, "divisionId"), strict=False).select(
        lenient_integer(F.col("entrant_division_id")).alias("division_id"), "competition_year", *SRC)
    return envelope.unionByName(entrant).where(F.col("division_id").isNotNull())


def silver_division(bronze: DataFrame, flat: DataFrame) -> DataFrame:
    """Every numeric division code seen in an envelope or on an entrant."""
    return LATEST["silver_division"].choose(division_codes(bronze, flat))


def region_names(flat: DataFrame) -> DataFrame:
    return entry_fields(entries_with(flat, "regionId"), strict=False).drop("entry")


def silver_region(flat: DataFrame) -> DataFrame:
    """Latest name per entrant region code, from every entry carrying a regionId."""
    return LATEST["silver_region"].choose(region_names(flat))


def scaled_codes(bronze: DataFrame) -> DataFrame:
    return bronze.where(F.col("scaled").isNotNull()).select(
        business_key(F.lit("scaled"), F.col("scaled")).alias("scaled_type_key"),
        F.col("scaled").alias("scaled_id"), F.col("year").alias("competition_year"), *SRC)


def silver_scaled_type(bronze: DataFrame) -> DataFrame:
    """One row per non-NULL scaled code seen in page envelopes."""
    return LATEST["silver_scaled_type"].choose(scaled_codes(bronze))


def workout_ordinals(flat: DataFrame) -> DataFrame:
    """Each ordinal text once per page, with the first place that has it: a page repeats its few ordinals in every
    entry, and all these scores would otherwise be sorted to choose a row."""
    flat = explode_array(flat, "entry", "$.scores", "score", "score_position")
    ordinal = F.col("ordinal")
    page = ["year", "division", "scaled", "region", *SRC, "page", "run_id"]
    place = F.shiftleft(F.col("entry_position").cast("bigint"), 32) + F.col("score_position")  # one number, so that Spark can hash
    return (flat.select("*", json_value("score", "$.ordinal").alias("ordinal_v"))
            .where(F.col("ordinal_v").isNotNull() & ~F.is_variant_null("ordinal_v"))
            .select(*page, json_text("score", "$.ordinal").alias("ordinal"), place.alias("place"))
            .groupBy(*page, "ordinal").agg(F.min("place").alias("place"))
            .select("*", F.shiftright("place", 32).cast("int").alias("entry_position"),
                    F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("score_position"))
            .select(
                competition_key().alias("competition_key"),
                business_key(competition_key(), ordinal).alias("workout_key"),
                F.col("year").alias("competition_year"),
                F.col("division").alias("competition_division"),
                F.col("scaled").alias("competition_scaled"),
                F.col("region").alias("competition_region"),
                lenient_integer(ordinal).alias("workout_number"),
                *SRC, "page", "run_id", "entry_position", "score_position"))


def silver_workout(flat: DataFrame) -> DataFrame:
    """One row per slice and ordinal text found in any score of any entry."""
    return LATEST["silver_workout"].choose(workout_ordinals(flat))


def silver_year(entries_model: DataFrame) -> DataFrame:
    """Competition years with 1 January, one row per distinct year and source stamp."""
    return (entries_model.where(F.col("competition_year").isNotNull())
            .select("competition_year", year_start("competition_year").alias("calendar_date"), *SRC)
            .distinct())
