"""Generic grain and relationship checks, on rows the test builds and on a shared table."""

import os

from podium.operators.quality import check_grain, check_relationship, check_unique
from tests.compare import duckdb_rows


def test_grain_and_unique_on_built_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None), (3, "c")], "k long, v string")
    assert {(r["k"], r["v"], r["occurrences"]) for r in check_grain(df, ["k", "v"]).collect()} == {
        (1, "a", 2), (2, None, 2)}
    assert {(r["v"], r["occurrences"]) for r in check_unique(df, "v").collect()} == {("a", 2)}


def test_relationship_reports_orphans_once_per_key(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (None,)], "fk long")
    parent = spark.createDataFrame([(2,), (None,)], "pk long")
    got = {(r["fk"], r["rows"]) for r in check_relationship(child, "fk", parent, "pk").collect()}
    assert got == {(1, 2)}


def test_grain_on_a_table_with_repeated_keys(spark, sf01):
    path = os.path.join(sf01, "lineitem.parquet")
    if not os.path.exists(path):
        import pytest
        pytest.skip("no lineitem table")
    li = spark.read.parquet(path)
    got = check_grain(li, ["l_orderkey", "l_linenumber"]).count()
    con_cols, rows = duckdb_rows(sf01, f"""
        SELECT count(*) FROM (SELECT l_orderkey, l_linenumber FROM read_parquet('{path}')
        GROUP BY ALL HAVING count(*) > 1)""")
    assert got == rows[0][0] and got > 0
