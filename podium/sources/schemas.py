"""Declared schemas of the input and bronze tables."""

from __future__ import annotations

from pyspark.sql import types as T

LANDING_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("division", T.LongType()),
    T.StructField("scaled", T.LongType()),
    T.StructField("region", T.LongType()),
    T.StructField("page", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("load_ts", T.TimestampNTZType()),
])

BRONZE_SCHEMA = T.StructType([
    T.StructField("raw_page_sk", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("division", T.LongType()),
    T.StructField("scaled", T.LongType()),
    T.StructField("region", T.LongType()),
    T.StructField("page", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("src_crt_ts", T.TimestampNTZType()),
    T.StructField("src_upd_ts", T.TimestampNTZType()),
    T.StructField("src_sys", T.StringType()),
    T.StructField("crt_ts", T.TimestampNTZType()),
    T.StructField("upd_ts", T.TimestampNTZType()),
])

CODE_LABELS_SCHEMA = T.StructType([
    T.StructField("code_type", T.StringType()),
    T.StructField("code", T.LongType()),
    T.StructField("label", T.StringType()),
])

BRONZE_COLUMNS = BRONZE_SCHEMA.fieldNames()
LANDING_COLUMNS = LANDING_SCHEMA.fieldNames()
PAGE_KEY = ["year", "division", "scaled", "region", "page"]
SLICE = ["year", "division", "scaled", "region"]

SCHEMAS = {
    "landing_pages": LANDING_SCHEMA,
    "bronze_pages": BRONZE_SCHEMA,
    "code_labels": CODE_LABELS_SCHEMA,
}
