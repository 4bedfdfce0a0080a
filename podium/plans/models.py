"""The model graph: bronze -> silver -> gold, as lazy DataFrames.

`Models` wires the nineteen models over one bronze table.  Nothing runs until
a model is written or collected; each model is built at most once per
instance.  `publish_all` writes every model in dependency order and rebinds
the graph to the written tables, so later models read stored rows instead of
recomputing their parents.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.stamps import build_time
from podium.plans import gold, silver
from podium.sources.store import TableStore

# Published table names, in dependency order, with their partition columns.
SILVER_TABLES = {
    "silver_entries": None, "silver_scores": None, "silver_athlete": None,
    "silver_competition": None, "silver_division": None, "silver_region": None,
    "silver_scaled_type": None, "silver_workout": None, "silver_year": None,
}
GOLD_TABLES = {
    "dim_athlete": None, "dim_competition": None, "dim_division": None, "dim_region": None,
    "dim_scaled_type": None, "dim_workout": None, "dim_date": None,
    "fact_workout_scores": ["competition_year"], "agg_leaderboard": None,
}


class Models:
    """Lazy bronze -> silver -> gold graph over one bronze DataFrame."""

    def __init__(self, spark: SparkSession, bronze: DataFrame, run_ts: dt.datetime | None = None,
                 strict: bool = True):
        self.spark = spark
        self.bronze = bronze
        self.run_ts = run_ts or build_time()
        self.strict = strict
        self._bound: dict[str, DataFrame] = {}
        self._stored: set[str] = set()

    @classmethod
    def from_store(cls, spark: SparkSession, store: TableStore,
                   run_ts: dt.datetime | None = None) -> "Models":
        """The model graph over a store that a full build published: every
        published model is read from its table, so analyses scan stored rows
        instead of parsing pages again.  Models not in the store are still
        derived from its `bronze` table."""
        from podium.sources.schemas import BRONZE_SCHEMA

        models = cls(spark, store.read("bronze", BRONZE_SCHEMA), run_ts)
        for name in [*SILVER_TABLES, *GOLD_TABLES]:
            if store.exists(name):
                models.bind(name, store.read(name))
        return models

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._bound:
            self._bound[name] = build()
        return self._bound[name]

    def bind(self, name: str, df: DataFrame) -> None:
        """Use `df` (such as a stored table) as model `name` from now on."""
        self._bound[name] = df
        self._stored.add(name)

    # ---- shared intermediate -------------------------------------------------
    @property
    def entries(self) -> DataFrame:
        """Every leaderboard entry of every bronze row, with the entry as a variant."""
        return self._get("entries", lambda: silver.entries(self.bronze))

    # ---- silver ----------------------------------------------------------------
    @property
    def silver_entries(self) -> DataFrame:
        return self._get("silver_entries",
                         lambda: silver.silver_entries(self.entries, self.run_ts, self.strict))

    @property
    def silver_scores(self) -> DataFrame:
        return self._get("silver_scores",
                         lambda: silver.silver_scores(self.entries, self.run_ts, self.strict))

    @property
    def silver_athlete(self) -> DataFrame:
        return self._get("silver_athlete", lambda: silver.silver_athlete(self.entries, self.strict))

    @property
    def silver_competition(self) -> DataFrame:
        return self._get("silver_competition", lambda: silver.silver_competition(self.bronze))

    @property
    def silver_division(self) -> DataFrame:
        return self._get("silver_division", lambda: silver.silver_division(self.bronze, self.entries))

    @property
    def silver_region(self) -> DataFrame:
        return self._get("silver_region", lambda: silver.silver_region(self.entries))

    @property
    def silver_scaled_type(self) -> DataFrame:
        return self._get("silver_scaled_type", lambda: silver.silver_scaled_type(self.bronze))

    @property
    def silver_workout(self) -> DataFrame:
        return self._get("silver_workout", lambda: silver.silver_workout(self.entries))

    @property
    def silver_year(self) -> DataFrame:
        return self._get("silver_year", lambda: silver.silver_year(self.silver_entries))

    # ---- gold ------------------------------------------------------------------
    @property
    def dim_athlete(self) -> DataFrame:
        return self._get("dim_athlete", lambda: gold.dim_athlete(self.silver_athlete, self.run_ts))

    @property
    def dim_competition(self) -> DataFrame:
        return self._get("dim_competition",
                         lambda: gold.dim_competition(self.silver_competition, self.run_ts))

    @property
    def dim_division(self) -> DataFrame:
        return self._get("dim_division", lambda: gold.dim_division(self.silver_division, self.run_ts))

    @property
    def dim_region(self) -> DataFrame:
        return self._get("dim_region", lambda: gold.dim_region(self.silver_region, self.run_ts))

    @property
    def dim_scaled_type(self) -> DataFrame:
        return self._get("dim_scaled_type",
                         lambda: gold.dim_scaled_type(self.silver_scaled_type, self.run_ts))

    @property
    def dim_workout(self) -> DataFrame:
        return self._get("dim_workout", lambda: gold.dim_workout(self.silver_workout, self.run_ts))

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: gold.dim_date(self.spark, self.run_ts))

    @property
    def fact_workout_scores(self) -> DataFrame:
        return self._get("fact_workout_scores",
                         lambda: gold.fact_workout_scores(self.silver_scores, self.run_ts))

    @property
    def agg_leaderboard(self) -> DataFrame:
        return self._get("agg_leaderboard",
                         lambda: gold.agg_leaderboard(self.fact_workout_scores, self.run_ts))

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    # ---- publishing ------------------------------------------------------------
    def gathered(self, name: str) -> bool:
        """Whether few tasks hold the model's rows of each year: scores are dealt so when they are chosen, not when they are read."""
        return name == "fact_workout_scores" and "silver_scores" not in self._stored

    def register_views(self, names: list[str] | None = None, prefix: str = "") -> list[str]:
        """Publish models as session views (recomputed on every read), named
        `<prefix><model>`; silver models by default, as they are views by design."""
        registered = []
        for name in names or list(SILVER_TABLES):
            view = f"{prefix}{name}"
            self.model(name).createOrReplaceTempView(view)
            registered.append(view)
        return registered

    def publish(self, store: TableStore, names: list[str]) -> dict[str, DataFrame]:
        """Write the named models in the given order, rebinding each to its table."""
        parts = {**SILVER_TABLES, **GOLD_TABLES}
        out = {}
        for name in names:
            df = store.publish(self.model(name), name, partition_by=parts.get(name), gathered=self.gathered(name))
            self.bind(name, df)
            out[name] = df
        return out

    def share_entries(self, store: TableStore, raw_scores: bool = True) -> None:
        """Write the flattened entries once and have every entry-based model read
        them, so that each payload is parsed once per build.

        The landed text of each entry's scores is read by silver_entries alone. Builds without
        that model leave it out with `raw_scores=False`; should silver_entries be
        asked for after all, it is derived from the pages."""
        if raw_scores:
            self.bind("entries", store.publish(self.entries, "_entries"))
            return
        _ = self.silver_entries  # bound to the pages before the entries are bound to the table
        entries = store.publish(self.entries.drop("raw_scores"), "_entries")
        self.bind("entries", entries.withColumn("raw_scores", F.lit(None).cast("string")))

    def publish_all(self, store: TableStore, parallelism: int = 4, silver_tables: bool = True) -> dict[str, DataFrame]:
        """Write all silver and gold models, or with `silver_tables=False` the gold ones alone.

        Models are written in dependency waves (silver; dimensions and fact;
        leaderboard); the models of one wave are independent, and up to
        `parallelism` of their write jobs are submitted at once from driver
        threads, so small models do not wait on each other."""
        self.share_entries(store, raw_scores=silver_tables)
        waves = [list(SILVER_TABLES)] if silver_tables else []
        waves += [[n for n in GOLD_TABLES if n != "agg_leaderboard"], ["agg_leaderboard"]]
        out: dict[str, DataFrame] = {}
        parts = {**SILVER_TABLES, **GOLD_TABLES}
        for wave in waves:
            plans = {name: self.model(name) for name in wave}
            with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                futures = {name: pool.submit(store.publish, df, name, parts.get(name), gathered=self.gathered(name))
                           for name, df in plans.items()}
                for name in wave:
                    out[name] = futures[name].result()
            for name in wave:
                self.bind(name, out[name])
        return out
