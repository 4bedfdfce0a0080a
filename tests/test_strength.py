"""Strength of slices, against the least-squares solution over all rows."""

import random

import numpy as np
import pytest

from podium.plans.strength import division_strength

HISTORY = "athlete_key string, competition_key string, percentile double"


def strengths(spark, rows):
    found = division_strength(spark.createDataFrame(rows, HISTORY)).collect()
    assert len({row.competition_key for row in found}) == len(found)
    return {row.competition_key: tuple(row)[1:] for row in found}


def plain_strengths(rows):
    """One equation per row, with a column for each athlete and each slice."""
    rows = [row for row in rows if row[1] is not None and row[2] is not None]
    athletes, slices = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    group = {s: s for s in slices}
    for _ in slices:
        for athlete in athletes:
            mine = [s for a, s, _ in rows if a == athlete]
            least = min(group[s] for s in mine)
            group.update(dict.fromkeys(mine, least))
    design = np.zeros((len(rows), len(athletes) + len(slices)))
    for i, (athlete, one, _) in enumerate(rows):
        design[i, athletes.index(athlete)] = design[i, len(athletes) + slices.index(one)] = 1
    effects = np.linalg.lstsq(design, np.array([r[2] for r in rows]), rcond=None)[0][len(athletes):]
    out = {}
    for i, one in enumerate(slices):
        mine = [a for a, s, _ in rows if s == one]
        shared = sum(any(a == b and s != one for b, s, _ in rows) for a in mine)
        alike = [effects[j] for j, other in enumerate(slices) if group[other] == group[one]]
        out[one] = (group[one], len(mine), shared, effects[i] - np.mean(alike))
    return out


def test_by_hand(spark):
    # "a" places 0.2 worse in s2 than in s1; s3 shares nobody; s4 has no usable row.
    rows = [("a", "s1", 0.1), ("a", "s2", 0.3), ("b", "s1", 0.9), ("c", "s3", 0.5), ("c", None, 0.1), ("a", "s4", None)]
    out = strengths(spark, rows)
    assert out == {"s1": ("s1", 2, 1, pytest.approx(-0.1)), "s2": ("s1", 1, 1, pytest.approx(0.1)), "s3": ("s3", 1, 0, 0.0)}


@pytest.mark.parametrize("seed", range(3))
def test_equals_least_squares(spark, seed):
    rng = random.Random(seed)
    # Two worlds of slices that no athlete links, and a chain within the second.
    rows = [(f"a{i}", f"x{s}", rng.random()) for i in range(40) for s in rng.sample(range(6), rng.choice([1, 1, 2, 4]))]
    rows += [(f"b{i}", f"é{s}", rng.random()) for i in range(9) for s in (i, i + 1)]
    rng.shuffle(rows)
    expected = plain_strengths(rows)
    found = strengths(spark, rows)
    assert found == {key: (*values[:3], pytest.approx(values[3], abs=1e-9)) for key, values in expected.items()}


def test_no_rows(spark):
    assert strengths(spark, []) == {}
