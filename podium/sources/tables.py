"""Reading the input tables with their declared schemas.

Each table is one Parquet dataset named `<name>.parquet` under a data folder.
Declared schemas keep types stable (no inference) and let Spark prune columns
and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from podium.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table `name` from `data_dir`, with its declared schema when known."""
    path = table_path(data_dir, name)
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.select(*schema.fieldNames()) if schema is not None else df


def landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_pages")


def bronze_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_pages")


def code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "code_labels")
