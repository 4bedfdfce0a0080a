"""Reading the score an athlete reached from its display text.

Workouts are scored for time, shown as `M:SS` or `H:MM:SS`, or for repetitions,
shown as `N reps`. Leading numbers have up to nine digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.functions.cleanse import trim_spaces

CLOCK = r"\A(?:([0-9]{1,9}):([0-5][0-9])|([0-9]{1,9})):([0-5][0-9])\z"
REPETITIONS = r"(?i)\A([0-9]{1,9}) *reps?\z"


def score_unit(text: Column | str) -> Column:
    """'seconds', 'reps', or NULL for text that is neither a time nor a number of repetitions."""
    t = trim_spaces(text)
    return F.when(t.rlike(CLOCK), "seconds").when(t.rlike(REPETITIONS), "reps")


def score_value(text: Column | str) -> Column:
    """Total seconds or repetitions; NULL where score_unit is NULL."""
    t = trim_spaces(text)

    def part(pattern: str, group: int) -> Column:
        return F.coalesce(F.regexp_extract(t, pattern, group).try_cast("bigint"), F.lit(0))

    minutes = part(CLOCK, 2) + part(CLOCK, 3)
    return (F.when(t.rlike(CLOCK), part(CLOCK, 1) * 3600 + minutes * 60 + part(CLOCK, 4))
            .when(t.rlike(REPETITIONS), part(REPETITIONS, 1)))
