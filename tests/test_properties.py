"""Properties: results do not depend on partitioning, and the lenient readings
agree with a plain Python statement of the rules on arbitrary text."""

import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from podium.functions import lenient_flag, lenient_integer
from podium.plans.models import Models
from podium.sources import tables
from tests.compare import normalize


def python_integer(text):
    """Brute-force reading: spaces trimmed, decimal or exponent form, read as
    DECIMAL(38,0) (NULL when its integer digits exceed 38), rounded half away
    from zero, NULL outside the bigint range."""
    if text is None:
        return None
    t = text.strip(" ")
    if not t or any(c.isspace() or c == "_" for c in t):
        return None
    try:
        d = decimal.Decimal(t)
    except decimal.InvalidOperation:
        return None
    if not d.is_finite():
        return None
    _, digits, exponent = d.as_tuple()
    precision = 1 if d == 0 else len(digits)
    if precision + exponent > 38:
        return None
    with decimal.localcontext() as ctx:
        ctx.prec = 100
        v = int(d.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def python_flag(text):
    if text is None:
        return None
    t = text.strip(" ").lower()
    if t in ("true", "t", "yes", "y", "on", "1"):
        return True
    if t in ("false", "f", "no", "n", "off", "0"):
        return False
    return None


numbers = st.one_of(
    st.integers(-10 ** 6, 10 ** 6).map(str),
    st.decimals(-10 ** 6, 10 ** 6, allow_nan=False, allow_infinity=False, places=3).map(str),
    st.builds(lambda a, b: f"{a}e{b}", st.integers(-99, 99), st.integers(0, 4)),
    st.builds(lambda s, p: " " * p + s + " " * p, st.integers(-99, 99).map(str), st.integers(0, 2)),
    st.text(alphabet="0123456789.,eE- x", max_size=6),
    st.sampled_from(["0E38", "0.00E39", "1E100", "9.5E18", "-9.5E18", "1E18", "0E-5", ".5", "5."]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(numbers, min_size=50, max_size=50))
def test_lenient_integer_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(lenient_integer(F.col("x"))).collect()]
    assert got == [python_integer(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(["1", "0", "Y", "off", " On ", "TRUE", "2", "", "nope"]),
                          st.text(max_size=4)), min_size=50, max_size=50))
def test_lenient_flag_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(lenient_flag(F.col("x"))).collect()]
    assert got == [python_flag(v) for v in values]


def test_repartitioning_changes_nothing(spark, sf001):
    bronze = tables.bronze_pages(spark, sf001)
    a = Models(spark, bronze.repartition(1))
    b = Models(spark, bronze.repartition(7, "page"))
    b.run_ts = a.run_ts
    for name in ("silver_entries", "silver_scores", "silver_athlete", "silver_workout",
                 "agg_leaderboard"):
        x = normalize(map(tuple, a.model(name).drop("crt_ts", "upd_ts").collect()))
        y = normalize(map(tuple, b.model(name).drop("crt_ts", "upd_ts").collect()))
        assert x == y, name


def test_lenient_integer_edge_values(spark):
    values = ["0E38", "0.00E39", "1E100", "9.5E18", "-9.5E18", "1E18", "0E-5", ".5", "5.", "-0.5",
              "9223372036854775807", "9223372036854775808", "-9223372036854775808"]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(lenient_integer(F.col("x"))).collect()]
    assert got == [python_integer(v) for v in values]
