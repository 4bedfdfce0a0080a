"""Published tables on shared storage.

A TableStore is a folder of Parquet tables.  Publishing replaces a whole table,
or, with `replace`, only the partitions with the given values, which is how
incremental loads rewrite only the years they touch.  A table is never overwritten while it is being read: new rows
are first written to a staging folder, and the staging copy is removed only
after the final write succeeded.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.operators.merge import distinct_values

#: How many pages a stored file keeps together. Spark reads up to 4096 rows at once, but never across
#: such groups; payloads of 100 KB would otherwise take several hundred MB in every task.
PAGES_TOGETHER = 256

#: The same for rows with variants. Spark stores each field of a variant as a column, and a task
#: holds the values and dictionaries of all these columns until such a group is full.
VARIANTS_TOGETHER = 5000


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from `spark.checkpoint.dir`; when the session has none, a folder under
    the SQL warehouse is taken."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = os.path.join(_strip_scheme(spark.conf.get("spark.sql.warehouse.dir")), "_checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return _strip_scheme(root)


def warehouse_root(spark: SparkSession) -> str:
    """The session's SQL warehouse folder, where published tables live."""
    return _strip_scheme(spark.conf.get("spark.sql.warehouse.dir"))


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def full_path(path: str) -> str:
    """`path` in a form that doesn't depend on the working folder; addresses such as hdfs://... stay as they are."""
    return path if "://" in path else os.path.abspath(path)


def scoped_name(*parts: str) -> str:
    """A short stable folder name derived from `parts` (such as an input path)."""
    return hashlib.sha1("\x1f".join(parts).encode()).hexdigest()[:12]


def writer_for(df: DataFrame) -> DataFrameWriter:
    """A writer for rows of `df`, in small groups if they hold whole pages or variants."""
    writer = df.write.option("compression", "zstd")
    if "payload" in df.columns:
        return writer.option("parquet.block.row.count.limit", PAGES_TOGETHER)
    if any(isinstance(field.dataType, T.VariantType) for field in df.schema):
        return writer.option("parquet.block.row.count.limit", VARIANTS_TOGETHER)
    return writer


class TableStore:
    """A folder of Parquet tables addressed by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def exists(self, name: str) -> bool:
        """Whether the table was written to its end; what a killed write left doesn't count."""
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(os.path.join(self.path(name), "_SUCCESS"))
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jpath)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        df = reader.parquet(self.path(name))
        return df.select(*schema.fieldNames()) if schema is not None else df

    def publish(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                replace: Sequence | None = None, gathered: bool = False) -> DataFrame:
        """Write `df` as table `name` and return the table as read back.

        `gathered` tells that few tasks hold rows of each partition already, so that
        they needn't be shuffled for it.

        With `replace`, values of the one partition column, only these partitions
        are replaced, and those without rows in `df` become empty; the rest of the
        table is left alone.  Rows are then written to a staging folder first, so
        `df` may read the table it replaces; the staging copy is removed after the
        final write."""
        schema = df.schema
        staging = None
        if replace is not None:
            staging = self.path(f"_staging/{name}-{uuid.uuid4().hex}")
            writer_for(df).mode("overwrite").parquet(staging)
            df = self.spark.read.schema(schema).parquet(staging)
            filled = distinct_values(df, partition_by[0])
        writer = writer_for(df).mode("overwrite")
        if partition_by:
            # Rows of one partition go to few tasks, and so to few files; large partitions are split.
            together = df if gathered else df.hint("rebalance", *[F.col(c) for c in partition_by])
            writer = writer_for(together).mode("overwrite").partitionBy(*partition_by)
        # Stated either way, so a session-wide default cannot turn a full
        # replacement into a partial one (or the reverse).
        writer = writer.option("partitionOverwriteMode", "static" if replace is None else "dynamic")
        writer.parquet(self.path(name))
        if staging is not None:
            for value in set(replace) - set(filled):
                folder = f"{partition_by[0]}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
                df.limit(0).drop(partition_by[0]).write.mode("overwrite").parquet(os.path.join(self.path(name), folder))
            self._remove(staging)
        return self.read(name, schema)

    def add(self, df: DataFrame, name: str) -> DataFrame:
        """Append the rows of `df` that table `name` doesn't hold yet, and return the table.

        For tables that only grow, such as what a load set aside: a load that runs
        again after a stop adds nothing twice."""
        if self.exists(name):
            def digest(rows: DataFrame) -> DataFrame:
                return rows.withColumn("__row", F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), 256))
            held = digest(self.read(name, df.schema)).select("__row")
            df = digest(df).join(held, "__row", "left_anti").drop("__row")
        writer_for(df).mode("append").parquet(self.path(name))
        return self.read(name, df.schema)

    def _remove(self, path: str) -> None:
        """Delete a folder this store created in the same run (staging only)."""
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(jpath, True)
