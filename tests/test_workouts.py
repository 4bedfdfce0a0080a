"""Score texts, exact order statistics and the weight of workouts."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from podium.functions.scores import score_unit, score_value
from podium.operators.positions import values_at
from podium.plans import workouts


def test_score_texts(spark):
    cases = {"7:30": ("seconds", 450), " 1:02:03 ": ("seconds", 3723), "75:00": ("seconds", 4500), "0:59": ("seconds", 59),
             "1:75:00": (None, None), "7:60": (None, None), "7:3": (None, None), "123456789:00": ("seconds", 7407407340),
             "1234567890:00": (None, None), "100 reps": ("reps", 100), "1REP": ("reps", 1), "5  Reps ": ("reps", 5),
             "5 reps.": (None, None), "5\treps": (None, None), "5 reps\n": (None, None), "--": (None, None), "": (None, None),
             "-5 reps": (None, None), "٣ reps": (None, None), None: (None, None)}
    rows = spark.createDataFrame([(text,) for text in cases], "t string").select("t", score_unit("t").alias("u"), score_value("t").alias("v"))
    assert {row.t: (row.u, row.v) for row in rows.collect()} == cases


def placed(values, a, b):
    return sorted(values)[max(math.ceil(len(values) * a / b), 1) - 1]


@settings(max_examples=8, deadline=None)
@given(st.integers(1, 9), st.randoms())
def test_values_at_positions(spark, block, rng):
    groups = {(k, j): [rng.randrange(-20, 20) for _ in range(rng.randrange(1, 30))] for k in ("a", None) for j in (1, None)}
    rows = spark.createDataFrame([(k, j, v) for (k, j), vs in groups.items() for v in vs], "k string, j int, v long")
    ask = {"low": (0, 1), "third": (1, 3), "half": (1, 2), "top": (1, 1)}
    out = {(r.k, r.j): tuple(r)[2:] for r in values_at(rows, ["k", "j"], "v", ask, block=block).collect()}
    assert out == {key: (len(vs), *[placed(vs, *p) for p in ask.values()]) for key, vs in groups.items()}


def scores(spark, rows):
    return spark.createDataFrame(rows, "competition_key string, workout_number long, workout_score_display string")


def test_distribution_with_tied_positions(spark):
    times = ["1:00", "1:00", "1:00", "2:00", "3:00"]
    rows = [("c", 1, t) for t in times] + [("c", 1, "10 reps"), ("c", 1, "--"), ("c", 1, None), ("c", None, "4:00"), (None, 1, "5 reps")]
    out = workouts.score_distribution(scores(spark, rows))
    assert out.columns == ["competition_key", "workout_number", "unit", "scores", "min_value", "q1_value", "median_value", "q3_value", "max_value"]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([
        ("c", 1, "seconds", 5, 60, 60, 60, 120, 180), ("c", 1, "reps", 1, 10, 10, 10, 10, 10), ("c", 1, None, 2, None, None, None, None, None),
        ("c", None, "seconds", 1, 240, 240, 240, 240, 240), (None, 1, "reps", 1, 5, 5, 5, 5, 5)], key=repr)


def test_influence(spark):
    ranks = {1: [(1, 1), (2, 2), (5, 5)], 2: [(1, 3), (2, 2), (3, 1)], 3: [(4, 1), (4, 2)], 4: [(1, 1)], 5: [(1, 2), (2, 2)],
             6: [(1, 1), (None, 2), (3, None)]}
    rows = [("c", "a", w, x, y) for w, pairs in ranks.items() for x, y in pairs] + [(None, "a", 1, 1, 1), ("c", None, 1, 9, 1), ("c", "a", None, 1, 1)]
    random.Random(1).shuffle(rows)
    fact = spark.createDataFrame(rows, "competition_key string, athlete_key string, workout_number long, workout_rank long, overall_rank long")
    out = {r.workout_number: (r.athletes, r.rank_correlation and round(r.rank_correlation, 12)) for r in workouts.influence(fact).collect()}
    assert out == {1: (3, 1.0), 2: (3, -1.0), 3: (2, None), 4: (1, None), 5: (2, None), 6: (1, None)}
