"""Operational reports on landed and stored pages: validation, lateness, grain,
payload sizes, fetch completeness and stale pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.cleanse import lenient_flag, lenient_integer, trim_spaces
from podium.functions.json import array_length, json_array, json_has, json_text, parse_payload
from podium.operators.merge import high_water_mark
from podium.operators.nested import explode_array
from podium.plans.bronze import page_key
from podium.plans.silver import entries as explode_entries
from podium.sources.schemas import PAGE_KEY, SLICE

LANDING_PROBLEMS = ("missing_load_ts", "missing_key_part", "malformed_payload", "no_rows_array")


def with_problems(landing: DataFrame) -> DataFrame:
    """Landed rows with `problems`, the list of rules each one breaks; empty for clean rows."""
    doc = parse_payload("payload")
    rows_arr = json_array(doc, "$.leaderboardRows")
    checks = [
        ("missing_load_ts", F.col("load_ts").isNull()),
        ("missing_key_part", F.greatest(*[F.col(c).isNull() for c in PAGE_KEY])),
        ("malformed_payload", doc.isNull()),
        ("no_rows_array", doc.isNotNull() & rows_arr.isNull()),
    ]
    return landing.withColumn("problems", F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda p: p.isNotNull()))


def landing_problems(landing: DataFrame) -> DataFrame:
    """One row per landed row and problem it has; clean rows produce nothing."""
    return with_problems(landing).select("run_id", *PAGE_KEY, "load_ts", F.explode("problems").alias("problem"))


def clean_landing(landing: DataFrame) -> DataFrame:
    """Landed rows without any problem, ready to load."""
    doc = parse_payload("payload")
    ok = (F.col("load_ts").isNotNull()
          & ~F.greatest(*[F.col(c).isNull() for c in PAGE_KEY])
          & json_array(doc, "$.leaderboardRows").isNotNull())
    return landing.where(ok)


def late_pages(bronze: DataFrame, landing: DataFrame) -> DataFrame:
    """Landed rows that the global high-water mark would skip, with whether a
    per-page comparison would accept them."""
    mark = high_water_mark(bronze, "src_upd_ts")
    stored = bronze.groupBy("raw_page_sk").agg(F.max("src_upd_ts").alias("stored_upd_ts"))
    late = (landing.where(F.col("load_ts").isNull()
                          | (F.col("load_ts") <= mark.select("mark").scalar()))
            .select("*", page_key().alias("raw_page_sk")))
    out = late.join(stored, "raw_page_sk", "left")
    reason = F.when(F.col("load_ts").isNull(), "null_load_ts").otherwise("not_after_mark")
    accepted = (F.col("load_ts").isNotNull()
                & (F.col("stored_upd_ts").isNull() | (F.col("load_ts") > F.col("stored_upd_ts"))))
    return out.select("run_id", *PAGE_KEY, "load_ts", reason.alias("reason"), "stored_upd_ts",
                      accepted.alias("accepted_per_key"))


def _ordered_parts() -> F.Column:
    """Year, division, scaled, region and page as one value, for taking the least in a group, NULL last.

    The parts are equal across rows of one key when the key was computed from them;
    should a stored key disagree with its parts, reports show the least ones."""
    return F.struct(*[x for c in PAGE_KEY for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])


def grain_check(bronze: DataFrame) -> DataFrame:
    """Stored page keys occurring more than once, and whether the copies agree."""
    content = F.struct("run_id", *PAGE_KEY, "payload", "src_crt_ts", "src_upd_ts", "src_sys")
    parts = _ordered_parts()
    # Payloads are compared by digest, so that no payload text is shuffled.
    return (bronze.withColumn("payload", F.sha2("payload", 256)).groupBy("raw_page_sk")
            .agg(F.min(parts).alias("parts"),
                 F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("payload").alias("distinct_payloads"),
                 (F.count_distinct(content) == 1).alias("identical"),
                 F.max("src_upd_ts").alias("latest_upd_ts"))
            .where(F.col("copies") >= 2)
            .select("raw_page_sk", *[F.col(f"parts.{c}").alias(c) for c in PAGE_KEY], "copies",
                    "distinct_payloads", "identical", "latest_upd_ts"))


def payload_entry_counts(bronze: DataFrame) -> DataFrame:
    """Per stored row: valid JSON, entries, entries with an athlete id and scores,
    counted with higher-order functions on the parsed array (no explode)."""
    doc = parse_payload("payload")
    arr = json_array(doc, "$.leaderboardRows")
    with_id = array_length(F.filter(arr, lambda e: json_has(e, "$.entrant.competitorId")))
    scores = F.aggregate(arr, F.lit(0).cast("bigint"),
                         lambda acc, e: acc + F.coalesce(array_length(json_array(e, "$.scores")).cast("bigint"),
                                                         F.lit(0).cast("bigint")))
    return bronze.select(
        "raw_page_sk", *PAGE_KEY, "src_upd_ts",
        doc.isNotNull().alias("valid_json"),
        F.coalesce(array_length(arr).cast("bigint"), F.lit(0).cast("bigint")).alias("entries"),
        F.coalesce(with_id.cast("bigint"), F.lit(0).cast("bigint")).alias("entries_with_id"),
        F.coalesce(scores, F.lit(0).cast("bigint")).alias("scores"))


def flatten_entries(bronze: DataFrame) -> DataFrame:
    """Every entry of every stored page, before cleansing or deduplication."""
    e = F.col("entry")
    scores = json_array(e, "$.scores")
    return explode_entries(bronze).select(
        "raw_page_sk", "run_id", *PAGE_KEY, "src_upd_ts",
        F.col("entry_position").cast("bigint").alias("entry_position"),
        json_text(e, "$.entrant.competitorId").alias("competitor_id"),
        json_text(e, "$.overallRank").alias("overall_rank_text"),
        array_length(scores).cast("bigint").alias("score_count"))


def moved_entries(flat: DataFrame) -> DataFrame:
    """Athletes listed on two or more distinct pages of one slice."""
    rows = flat.where(F.col("competitor_id").isNotNull())
    for c in PAGE_KEY:
        rows = rows.where(F.col(c).isNotNull())
    return (rows.groupBy(*SLICE, "competitor_id")
            .agg(F.count_distinct("page").alias("pages"), F.min("page").alias("min_page"),
                 F.max("page").alias("max_page"),
                 F.count_distinct("overall_rank_text").alias("rank_values"))
            .where(F.col("pages") >= 2))


def page_gaps(bronze: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Runs of missing page numbers 1..max inside each stored slice.

    Pages are cut into blocks of `block_size` numbers so that no single task
    sorts a whole slice: gaps inside a block come from a lag within the block,
    gaps across blocks from a lag over per-block (min, max) summaries, which
    are few."""
    pages = bronze.select(*PAGE_KEY)
    for c in PAGE_KEY:
        pages = pages.where(F.col(c).isNotNull())
    pages = pages.distinct().withColumn("block", F.floor((F.col("page") - 1) / block_size))
    w_in = Window.partitionBy(*SLICE, "block").orderBy("page")
    inner = (pages.select("*", F.lag("page").over(w_in).alias("prev"))
             .where(F.col("prev").isNotNull() & (F.col("page") - F.col("prev") > 1))
             .select(*SLICE, (F.col("prev") + 1).alias("gap_start"), (F.col("page") - 1).alias("gap_end")))
    blocks = pages.groupBy(*SLICE, "block").agg(F.min("page").alias("lo"), F.max("page").alias("hi"))
    w_blk = Window.partitionBy(*SLICE).orderBy("block")
    across = (blocks.select("*", F.coalesce(F.lag("hi").over(w_blk), F.lit(0)).alias("prev_hi"))
              .where(F.col("lo") - F.col("prev_hi") > 1)
              .select(*SLICE, (F.col("prev_hi") + 1).alias("gap_start"), (F.col("lo") - 1).alias("gap_end")))
    gaps = inner.unionByName(across)
    return gaps.select(*SLICE, "gap_start", "gap_end",
                       (F.col("gap_end") - F.col("gap_start") + 1).alias("missing"))


def refetch_plan(pages: DataFrame) -> DataFrame:
    """What the page fetcher should request again, with the reason.

    `pages` has one row per page. A page is 'missing' if its number lies before its slice's
    last page but isn't stored, 'unreadable' if its payload isn't one JSON value, and 'outdated' if a
    page of the slice that was loaded later lists one of its athletes too: the board moved in between.
    `moved_athletes` counts these. Pages without a full key are left out."""
    pages = pages.dropna(subset=PAGE_KEY)
    stored = [F.col("src_upd_ts").alias("stored_upd_ts")]
    missing = page_gaps(pages).select(*SLICE, F.explode(F.sequence("gap_start", "gap_end")).alias("page"), F.lit("missing").alias("reason"),
                                      F.lit(None).cast("timestamp_ntz").alias("stored_upd_ts"), F.lit(0).cast("bigint").alias("moved_athletes"))
    unreadable = pages.where(parse_payload("payload").isNull()).select(
        *PAGE_KEY, F.lit("unreadable").alias("reason"), *stored, F.lit(0).cast("bigint").alias("moved_athletes"))

    listed = (explode_entries(pages).select(*PAGE_KEY, "src_upd_ts", json_text("entry", "$.entrant.competitorId").alias("athlete"))
              .where(F.col("athlete").isNotNull()).distinct())
    latest = F.max("src_upd_ts").over(Window.partitionBy(*SLICE, "athlete"))
    outdated = (listed.withColumn("latest", latest).where(F.col("src_upd_ts") < F.col("latest"))
                .groupBy(*PAGE_KEY, "src_upd_ts").agg(F.count(F.lit(1)).alias("moved_athletes"))
                .select(*PAGE_KEY, F.lit("outdated").alias("reason"), *stored, "moved_athletes"))
    return missing.unionByName(unreadable).unionByName(outdated)


def stale_trailing_pages(bronze: DataFrame) -> DataFrame:
    """Pages with no entries after a slice's last page with entries."""
    rows = bronze
    for c in PAGE_KEY:
        rows = rows.where(F.col(c).isNotNull())
    arr = json_array(parse_payload("payload"), "$.leaderboardRows")
    flagged = rows.select("raw_page_sk", *PAGE_KEY, "src_upd_ts",
                          F.coalesce(array_length(arr) > 0, F.lit(False)).alias("has_entries"))
    last = flagged.where("has_entries").groupBy(*SLICE).agg(F.max("page").alias("last_page"))
    keys = (flagged.groupBy("raw_page_sk")
            .agg(F.min(_ordered_parts()).alias("parts"), F.count(F.lit(1)).alias("copies"),
                 F.max("src_upd_ts").alias("src_upd_ts"), F.max("has_entries").alias("has_entries"))
            .where(~F.col("has_entries"))
            .select("raw_page_sk", *[F.col(f"parts.{c}").alias(c) for c in PAGE_KEY], "copies", "src_upd_ts"))
    return (keys.join(last, SLICE, "left").where(F.col("page") > F.coalesce("last_page", F.lit(0)))
            .select("raw_page_sk", *PAGE_KEY, "copies", "src_upd_ts"))


# Score fields read as numbers and as flags by the lenient conversions.
NUMBER_FIELDS = ("ordinal", "rank", "time")
FLAG_FIELDS = ("valid", "video", "scaled")


def score_parse_failures(bronze: DataFrame) -> DataFrame:
    """Non-blank raw score values that the lenient conversions turn into NULL."""
    flat = explode_array(explode_entries(bronze), "entry", "$.scores", "score", "score_position")
    cells = []
    for name in NUMBER_FIELDS + FLAG_FIELDS:
        raw = json_text("score", f"$.{name}")
        parsed = lenient_integer(raw) if name in NUMBER_FIELDS else lenient_flag(raw)
        failed = raw.isNotNull() & (trim_spaces(raw) != "") & parsed.isNull()
        cells.append(F.when(failed, F.struct(F.lit(name).alias("field"), raw.alias("raw_value"))))
    failures = flat.select(F.explode(F.filter(F.array(*cells), lambda c: c.isNotNull())).alias("f"))
    return (failures.groupBy(F.col("f.field").alias("field"), F.col("f.raw_value").alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def slice_load_freshness(bronze: DataFrame, landing: DataFrame) -> DataFrame:
    """Per slice seen in stored or landed pages: stored pages and their latest
    load, and landed rows newer than that load (what the next load refreshes).

    NULL slice parts group together.  Both sides are aggregated per slice before
    the slices are joined."""
    stored = bronze.groupBy(*SLICE).agg(F.count_distinct("page").alias("stored_pages"),
                                        F.max("src_upd_ts").alias("last_stored_ts"))
    per_page = landing.where(F.col("load_ts").isNotNull()).groupBy(*SLICE).agg(
        F.max("load_ts").alias("last_landed_ts"))
    landed = landing.where(F.col("load_ts").isNotNull()).select(*SLICE, "page", "load_ts")
    s = stored.select(*[F.col(c).alias(f"__s_{c}") for c in SLICE], "last_stored_ts")
    cond = None
    for c in SLICE:
        e = landed[c].eqNullSafe(s[f"__s_{c}"])
        cond = e if cond is None else cond & e
    newer = (landed.join(s, cond, "left")
             .where(F.col("last_stored_ts").isNull() | (F.col("load_ts") > F.col("last_stored_ts")))
             .groupBy(*SLICE).agg(F.count(F.lit(1)).alias("newer_landed_rows"),
                                  F.count_distinct("page").alias("newer_landed_pages")))
    keys = stored.select(*SLICE).unionByName(per_page.select(*SLICE)).distinct()

    def attach(left: DataFrame, right: DataFrame) -> DataFrame:
        r = right.select(*[F.col(c).alias(f"__r_{c}") for c in SLICE],
                         *[c for c in right.columns if c not in SLICE])
        on = None
        for c in SLICE:
            e = left[c].eqNullSafe(r[f"__r_{c}"])
            on = e if on is None else on & e
        return left.join(r, on, "left").drop(*[f"__r_{c}" for c in SLICE])

    out = attach(attach(attach(keys, stored), per_page), newer)
    return out.select(
        *SLICE,
        F.coalesce("stored_pages", F.lit(0)).cast("bigint").alias("stored_pages"),
        "last_stored_ts", "last_landed_ts",
        F.coalesce("newer_landed_rows", F.lit(0)).cast("bigint").alias("newer_landed_rows"),
        F.coalesce("newer_landed_pages", F.lit(0)).cast("bigint").alias("newer_landed_pages"))
