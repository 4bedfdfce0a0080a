"""Which fields page payloads have, found without a list of expected ones."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Different fields that a task counts before it passes them on; payloads may use ids as keys.
FIELDS_IN_MEMORY = 100_000

TYPE_NAMES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_int=lambda digits: 0.0, parse_float=lambda digits: 0.0, parse_constant=_refuse)


def payload_fields(payload: str | None) -> Counter:
    """How often each (path, value type) occurs in one payload."""
    try:
        open_values = [("$", _DECODER.decode(payload))]
    except (TypeError, ValueError, RecursionError):
        return Counter([("$", "malformed")])
    found: Counter = Counter()
    while open_values:
        path, value = open_values.pop()
        found[path, TYPE_NAMES[type(value)]] += 1
        if isinstance(value, dict):
            open_values += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", element) for element in value]
    return found


def field_profile(pages: DataFrame) -> DataFrame:
    """path, value_type, occurrences, pages, first_seen and last_seen of every field in `pages` (payload, seen).

    '$' is the whole payload, '.' and a key a member, '[]' any element of an array.
    Text that isn't one JSON value, NULL included, counts as malformed at '$'. Of a key that is
    repeated within one object, the last value counts. Payloads are counted within each task, so only sums are shuffled."""
    schema = pa.schema([("path", pa.string()), ("value_type", pa.string()), ("occurrences", pa.int64()), ("pages", pa.int64()),
                        ("first_seen", pa.timestamp("us")), ("last_seen", pa.timestamp("us"))])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[int, int, dt.datetime | None, dt.datetime | None]] = {}

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, (*field, *sums))) for field, sums in found.items()], schema)

        for batch in batches:
            for payload, seen in zip(batch.column(0), batch.column(1).to_pylist()):
                for field, times in payload_fields(payload.as_py()).items():
                    occurrences, pages, first, last = found.get(field, (0, 0, None, None))
                    if seen is not None:
                        first, last = min(first or seen, seen), max(last or seen, seen)
                    found[field] = occurrences + times, pages + 1, first, last
                if len(found) > FIELDS_IN_MEMORY:
                    yield rows()
                    found.clear()
        yield rows()

    counts = pages.select("payload", "seen").mapInArrow(
        count, "path string, value_type string, occurrences long, pages long, first_seen timestamp_ntz, last_seen timestamp_ntz")
    return counts.groupBy("path", "value_type").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("pages").alias("pages"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
