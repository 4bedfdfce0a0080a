"""Audit stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_time() -> dt.datetime:
    """Wall-clock UTC time without zone, to the microsecond, taken once per build."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def build_stamps(run_ts: dt.datetime) -> list[Column]:
    """crt_ts and upd_ts, equal within one build."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    return [ts.alias("crt_ts"), ts.alias("upd_ts")]


def source_stamps(load_ts: str | Column, system: str) -> list[Column]:
    """src_crt_ts and src_upd_ts copied from the load time, and the source system name."""
    c = F.col(load_ts) if isinstance(load_ts, str) else load_ts
    return [c.alias("src_crt_ts"), c.alias("src_upd_ts"), F.lit(system).alias("src_sys")]
