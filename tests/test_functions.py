"""Scalar cleansing rules and keys."""

from pyspark.sql import functions as F

from podium.functions import (
    blank_to_null,
    business_key,
    lenient_flag,
    lenient_integer,
    sentinel_to_null,
    strict_integer,
    surrogate_key,
    trim_spaces,
)
from podium.functions.json import parse_payload


def one(spark, col, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


def test_lenient_integer(spark):
    cases = {" 7 ": 7, "12.5": 13, "-12.5": -13, "1e2": 100, "": None, "12T": None,
             "1,000": None, None: None, "2.5": 3, "99999999999999999999999": None}
    for text, want in cases.items():
        assert one(spark, lenient_integer(F.col("x")), text) == want, text


def test_lenient_flag(spark):
    cases = {"1": True, "Y": True, "on": True, "TRUE": True, "0": False, "off": False,
             "n": False, "": None, "2": None, None: None, " yes ": True}
    for text, want in cases.items():
        assert one(spark, lenient_flag(F.col("x")), text) == want, text


def test_blank_and_sentinel(spark):
    assert one(spark, blank_to_null(F.col("x")), "  ") is None
    assert one(spark, blank_to_null(F.col("x")), " a ") == "a"
    assert one(spark, blank_to_null(F.col("x")), "\ta\n") == "\ta\n"
    assert one(spark, trim_spaces(F.col("x")), "") == ""
    assert one(spark, sentinel_to_null(F.col("x")), "None") is None
    for kept in ("none", " None", ""):
        assert one(spark, sentinel_to_null(F.col("x")), kept) == kept


def test_business_key(spark):
    df = spark.createDataFrame([(2025, 1, 0, 0), (2025, 1, None, 0)], "a long, b long, c long, d long")
    got = [r[0] for r in df.select(business_key("a", "b", "c", "d")).collect()]
    assert got == ["2025|1|0|0", None]


def test_surrogate_key_values(spark):
    df = spark.createDataFrame([(2025, 1, 0, 0, 1, "101", "2025|1|0|0", None)],
                               "y long, d long, s long, r long, p long, a string, c string, n string")
    r = df.select(surrogate_key("y", "d", "s", "r", "p").alias("page"),
                  surrogate_key("a").alias("ath"), surrogate_key("c").alias("comp"),
                  surrogate_key("n").alias("null"),
                  surrogate_key(surrogate_key("a"), surrogate_key("c")).alias("lb")).first()
    assert r["page"] == "dd57cd0e3b7c6208e4fe3c645b340edb"
    assert r["ath"] == "38b3eff8baf56627478ec76a704e9b52"
    assert r["comp"] == "9ec0fd65802400af9bd9fb382862cbd1"
    assert r["lb"] == "36a983463f34ea068741d36d7bb7bf62"
    assert r["null"] == "f14cc5cdce0420f4a5a6b6d9d7b85f39"


def test_strict_integer_fails_on_bad_text(spark):
    import pytest
    with pytest.raises(Exception):
        one(spark, strict_integer(F.col("x"), "age"), "")
    assert one(spark, strict_integer(F.col("x"), "age"), "29") == 29


def test_text_after_the_payload_makes_it_malformed(spark):
    # Made-up payloads; all but the first three are not one JSON value.
    texts = ['{"a":1}', " [1] ", "null", '{"a":1} trailing', '{"a":1}{"a":1}', '{"a":1}<html>', '{"a":1},2', "1,2", "", "{", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    valid = rows.where(parse_payload("text").isNotNull()).collect()
    assert sorted(row.i for row in valid) == [0, 1, 2]
