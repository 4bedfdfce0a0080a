"""Athletes over the years, on made-up pages with known results."""

import datetime as dt

from podium.plans import analytics, athletes, bronze
from podium.plans.models import Models
from tests.conftest import entry, landing_df, page_row

DAYS = [dt.datetime(2026, 3, day) for day in range(1, 9)]


def listing(day, name, year=2025, division=1, region=1, page=1, cid="7", **fields):
    return page_row("r", year, division, page, [entry(cid, region, 1, 1, [], name=name, entrant=fields)],
                    None if day is None else DAYS[day])


def versions(spark, stored, landed):
    rows = athletes.profile_history(bronze.first_load(landing_df(spark, stored), DAYS[0]), landing_df(spark, landed)).collect()
    return sorted((r.athlete_key, r.valid_from.day - 1, r.valid_to and r.valid_to.day - 1, r.is_current, r.competitor_name,
                   r.affiliate_id, r.region_id) for r in rows)


def test_a_profile_that_returns_is_a_new_version(spark):
    stored = [listing(0, "Ann"), listing(1, " Ann "), listing(2, "Anne"), listing(2, "Anne", page=2)]
    landed = [listing(4, "Ann"), listing(5, "Ann", affiliateId="12"), listing(5, "Ann", affiliateId="12"), listing(None, "Lost")]
    assert versions(spark, stored, landed) == [
        ("7", 0, 2, False, "Ann", None, "1"), ("7", 2, 4, False, "Anne", None, "1"), ("7", 4, 5, False, "Ann", None, "1"),
        ("7", 5, None, True, "Ann", "12", "1")]


def test_disagreeing_pages_of_one_load(spark):
    # The latest year counts, then the least profile with NULL last; other athletes and entries without id don't matter.
    stored = [listing(0, "A", year=2024), listing(0, "C"), listing(0, "B", division=2), listing(0, "B", division=3, affiliateId="9"),
              listing(1, "Z", cid=None), listing(1, "Y", cid="8")]
    assert versions(spark, stored, []) == [("7", 0, None, True, "B", "9", "1"), ("8", 1, None, True, "Y", None, "1")]


def models(spark, rows):
    return Models(spark, bronze.first_load(landing_df(spark, rows), DAYS[0]), DAYS[0])


def field(year, *ids, division=1):
    return page_row("r", year, division, 1, [entry(i, 1, rank + 1, 1, []) for rank, i in enumerate(ids)], DAYS[0])


def test_retention_has_every_later_year(spark):
    rows = [field(2022, "a", "b", "c"), field(2023, "b"), field(2023, "b", "d", division=2), field(2025, "a", "b"), field(None, "x")]
    out = sorted(map(tuple, athletes.retention(models(spark, rows).silver_entries).collect()))
    assert out == [(2022, 2022, 3, 3, 1.0), (2022, 2023, 3, 1, 1 / 3), (2022, 2025, 3, 2, 2 / 3),
                   (2023, 2023, 1, 1, 1.0), (2023, 2025, 1, 0, 0.0)]
    assert athletes.retention(models(spark, []).silver_entries).count() == 0


def test_percentiles_compare_with_the_last_year_present(spark):
    rows = [field(2020, "a", "b"), field(2023, "c", "a", "d", "e"), field(2023, "a", division=2), field(2024, "b")]
    history = analytics.athlete_history(models(spark, rows).silver_entries)
    out = {(r.athlete_key, r.competition_year): tuple(r)[2:] for r in athletes.percentile_trend(history).collect()}
    assert out["a", 2020] == (1, 0.5, None, None, None)
    assert out["a", 2023] == (2, 0.75, 2020, 0.5, 0.25)
    assert out["b", 2024] == (1, 1.0, 2020, 1.0, 0.0)
    assert len(out) == 7
