"""Bronze: landed pages typed, keyed and stamped, loaded once or merged incrementally."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.keys import surrogate_key
from podium.operators.merge import (
    AmbiguousMergeError,
    ambiguous_keys,
    high_water_filter,
    high_water_mark,
    latest_batch_rows,
    merge_newer,
    merge_replace,
)
from podium.operators.stamps import build_stamps, build_time, source_stamps
from podium.sources.schemas import BRONZE_COLUMNS, PAGE_KEY

# Source-system name stamped on bronze rows unless a load names another.
DEFAULT_SOURCE_SYSTEM = "leaderboard_api"

__all__ = ["DEFAULT_SOURCE_SYSTEM", "build_time", "first_load", "incremental_batch",
           "latest_copies", "merge_incremental", "merge_latest_per_key", "shape_pages"]

# Order that picks the one landed copy kept per page in a latest-per-key load.
LATEST_COPY_ORDER = [("src_upd_ts", "desc"), ("run_id", "desc"), ("payload", "desc")]


def page_key(prefix: str = "") -> F.Column:
    """raw_page_sk: hash of year, division, scaled, region and page."""
    return surrogate_key(*[F.col(prefix + c) for c in PAGE_KEY])


def shape_pages(landing: DataFrame, run_ts: dt.datetime,
                src_sys: str = DEFAULT_SOURCE_SYSTEM) -> DataFrame:
    """Landed pages in bronze shape: page key, envelope, payload text unchanged,
    source stamps from load_ts and build stamps.  No row is filtered."""
    return landing.select(
        page_key().alias("raw_page_sk"),
        "run_id",
        *[F.col(c).cast("bigint").alias(c) for c in PAGE_KEY],
        F.col("payload").cast("string").alias("payload"),
        *source_stamps(F.col("load_ts").cast("timestamp_ntz"), src_sys),
        *build_stamps(run_ts),
    )


def first_load(landing: DataFrame, run_ts: dt.datetime,
               src_sys: str = DEFAULT_SOURCE_SYSTEM, on_duplicate: str = "keep") -> DataFrame:
    """The first build of bronze: every landed row, duplicates included
    (on_duplicate="keep"), or one row per page key, the latest landed copy
    (on_duplicate="latest")."""
    shaped = shape_pages(landing, run_ts, src_sys)
    if on_duplicate == "latest":
        return latest_batch_rows(shaped, "raw_page_sk", LATEST_COPY_ORDER)
    if on_duplicate != "keep":
        raise ValueError(f"on_duplicate must be 'keep' or 'latest', not {on_duplicate!r}")
    return shaped


def incremental_batch(bronze: DataFrame, landing: DataFrame, run_ts: dt.datetime,
                      src_sys: str = DEFAULT_SOURCE_SYSTEM) -> DataFrame:
    """Landed rows newer than the global high-water mark of stored pages."""
    mark = high_water_mark(bronze, "src_upd_ts")
    return shape_pages(high_water_filter(landing, "load_ts", mark), run_ts, src_sys)


def find_ambiguous(bronze: DataFrame, batch: DataFrame) -> list[str]:
    """Up to ten stored page keys matched by two or more batch rows."""
    return [r[0] for r in ambiguous_keys(bronze, batch, "raw_page_sk").limit(10).collect()]


def merge_incremental(bronze: DataFrame, landing: DataFrame, run_ts: dt.datetime,
                      src_sys: str = DEFAULT_SOURCE_SYSTEM,
                      on_duplicate: str = "fail") -> tuple[DataFrame, DataFrame]:
    """Global strict mark, then MERGE by page key.

    Returns (batch, merged).  With on_duplicate="fail" (the default) a stored
    key matched by two or more batch rows raises AmbiguousMergeError before
    anything is written; with on_duplicate="latest" the batch first keeps one
    row per page key (latest load, then run, then payload)."""
    batch = incremental_batch(bronze, landing, run_ts, src_sys)
    if on_duplicate == "latest":
        batch = latest_batch_rows(batch, "raw_page_sk", LATEST_COPY_ORDER)
    elif on_duplicate != "fail":
        raise ValueError(f"on_duplicate must be 'fail' or 'latest', not {on_duplicate!r}")
    bad = find_ambiguous(bronze, batch)
    if bad:
        raise AmbiguousMergeError(f"stored page keys matched by several landed rows: {bad}")
    return batch, merge_replace(bronze, batch, "raw_page_sk").select(BRONZE_COLUMNS)


def latest_copies(landing: DataFrame, run_ts: dt.datetime,
                  src_sys: str = DEFAULT_SOURCE_SYSTEM) -> DataFrame:
    """One landed row per page key (latest load, then run, then payload); rows
    without a load time are ignored."""
    shaped = shape_pages(landing.where(F.col("load_ts").isNotNull()), run_ts, src_sys)
    return latest_batch_rows(shaped, "raw_page_sk", LATEST_COPY_ORDER)


def merge_latest_per_key(bronze: DataFrame, landing: DataFrame, run_ts: dt.datetime,
                         src_sys: str = DEFAULT_SOURCE_SYSTEM) -> tuple[DataFrame, DataFrame]:
    """Keep the latest landed copy per page; it replaces the page only if the page
    is not stored or the copy is later than every stored copy.

    Returns (winners, merged).  Idempotent, and independent of how landed rows
    are split into batches."""
    batch = latest_copies(landing, run_ts, src_sys)
    return merge_newer(bronze.select(BRONZE_COLUMNS), batch.select(BRONZE_COLUMNS),
                       "raw_page_sk", "src_upd_ts", "src_upd_ts")
