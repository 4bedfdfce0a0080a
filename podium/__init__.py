"""podium: a Spark-native warehouse for open-competition leaderboards.

Paged leaderboard JSON lands as one row per fetched page.  podium loads the
pages into a bronze table (first load, incremental upsert, or a file stream),
flattens and cleanses them into silver entities, publishes a star schema of
dimensions, workout-level facts and a leaderboard aggregate, checks declared
data-quality rules and answers the analyses built on top (winners, athlete
consistency, workout separation, division competitiveness and more).

Every step is a DataFrame -> DataFrame function built from Spark's own
operators, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
