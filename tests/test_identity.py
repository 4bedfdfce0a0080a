"""Athletes of entries without id, and fields of payloads, on made-up pages with known results."""

from podium.plans import bronze
from podium.plans.identity import entry_identities, resolve_athletes
from podium.plans.payload_fields import field_profile
from podium.plans.silver import entries
from tests.conftest import T1, T2, entry, landing_df, page_row


def resolved(spark, *listed):
    pages = [page_row("r", 2025, 1, n, [e]) for n, e in enumerate(listed)]
    rows = resolve_athletes(entry_identities(entries(bronze.first_load(landing_df(spark, pages), T1)))).collect()
    return [(r.athlete_id, r.resolution, r.candidates) for r in sorted(rows, key=lambda r: r.page)]


def test_missing_ids_are_recovered_where_only_one_fits(spark):
    out = resolved(
        spark, entry(" 7 ", 1, 1, 1, [], name="Ann"), entry("7", 1, 1, 1, [], name="Ann "), entry(None, 1, 1, 1, [], name=" Ann"),
        entry(None, 2, 1, 1, [], name="Ann"), entry("8", 1, 1, 1, [], name="Bo"), entry("9", 1, 1, 1, [], name="Bo"),
        entry("  ", 1, 1, 1, [], name="Bo"), entry("5", 1, 1, 1, [], name=" "), entry(None, 1, 1, 1, [], name=""),
        entry(None, 1, 1, 1, [], name="Cy", entrant={"countryOfOriginCode": None}),
        entry(6, 1, 1, 1, [], name="Cy", entrant={"countryOfOriginCode": None, "gender": "M"}))
    assert out == [("7", "stated", None), ("7", "stated", None), ("7", "recovered", 1), (None, "unknown", 0), ("8", "stated", None),
                   ("9", "stated", None), (None, "ambiguous", 2), ("5", "stated", None), (None, "unknown", 0),
                   ("6", "recovered", 1), ("6", "stated", None)]


def test_fields_of_payloads(spark):
    rows = [('{"a": [{"b": 1}, {"b": "1"}, {"b": null}, {"b": 2.5}], "a.b": true}', T2), ('{"a": []}', T1), (" [[3]] ", None),
            ("{} {}", T1), ("[NaN]", T1), (None, T2), ("", T1), ("[" * 100_000, T1)]
    out = {(r.path, r.value_type): (r.occurrences, r.pages, r.first_seen, r.last_seen)
           for r in field_profile(spark.createDataFrame(rows, "payload string, seen timestamp_ntz")).collect()}
    assert out == {
        ("$", "object"): (2, 2, T1, T2), ("$", "array"): (1, 1, None, None), ("$", "malformed"): (5, 5, T1, T2),
        ("$.a", "array"): (2, 2, T1, T2), ("$.a[]", "object"): (4, 1, T2, T2), ("$.a[].b", "number"): (2, 1, T2, T2),
        ("$.a[].b", "string"): (1, 1, T2, T2), ("$.a[].b", "null"): (1, 1, T2, T2), ("$.a.b", "boolean"): (1, 1, T2, T2),
        ("$[]", "array"): (1, 1, None, None), ("$[][]", "number"): (1, 1, None, None)}
    assert field_profile(spark.createDataFrame([], "payload string, seen timestamp_ntz")).count() == 0
