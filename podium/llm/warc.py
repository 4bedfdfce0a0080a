"""Web archives: write pages as WARC records, index them, and read records back.

Writing returns an index with the archive, offset, length, URL and payload
digest of every record. Reading takes any selection of index rows, sorts it by
place and fetches neighbouring records with one byte-range read.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.arrow_text import sorted_groups
from podium.llm.scratch import new_path, saved

#: Records closer than this are fetched by one read, and a read ends at about this size.
GAP_BYTES, READ_BYTES = 64 << 10, 4 << 20

#: An archive file is closed beyond this size, and the next one begun.
ARCHIVE_BYTES = 1 << 30

_INDEX = "page_id long, url string, payload_digest string, archive string, offset long, length long"
_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _table(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    schema = _arrow_schema(ddl)
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
            revisit: bool, date: str) -> bytes:
    """One record: a response with its payload, or a revisit with the HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
               f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        # As captured, so that other readers find the same address; only what would break the header is encoded.
        headers.append("WARC-Target-URI: " + re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if revisit:
        headers += [f"WARC-Refers-To: <urn:page:{'' if refers_to is None else refers_to}>",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    headers += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
                f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _page_id(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.decode().rsplit("Content-Length: ", 1)[1])
    revisit = headers["WARC-Type"] == "revisit"
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    url = headers.get("WARC-Target-URI")
    return (_page_id(headers["WARC-Record-ID"]), url, headers["WARC-Type"],
            _page_id(headers["WARC-Refers-To"]) if revisit else None, size, digest, None if revisit else payload.decode())


def write_archives(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 0,
                   date: dt.datetime | None = None) -> DataFrame:
    """Write one WARC record per row of pages; returns the index of the records.

    `pages` has page_id, url and html; other columns are ignored. The payload is
    html in UTF-8 (NULL: empty). Of pages with equal payloads of at least
    `min_revisit_bytes`, the one with the smallest page_id becomes a response
    and the others revisits that refer to it; rows that repeat that page_id are
    all responses. Each task writes archives of its own to `folder` (default: a
    new one in the shared folder), every record compressed by itself. The index
    names only archives of tasks that ended well, so a task that runs again
    after a lost executor leaves no record twice.
    """
    folder = folder or new_path(pages.sparkSession, "archives")
    when = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1("html")).withColumn("bytes", F.octet_length("html"))
    first = (rows.groupBy("sha1", "bytes").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
             .where(F.col("bytes") >= min_revisit_bytes).where("copies > 1").drop("copies"))
    first = saved(first, "first-copies")  # a table of its own, so that Spark can split a page with very many copies
    rows = rows.join(first, ["sha1", "bytes"], "left").select(
        "page_id", "url", "first", (F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))).alias("revisit"),
        "html")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for page_id, url, refers_to, revisit, html in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None or offset > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                payload = html.encode()
                digest = payload_digest(payload)
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                record = packer.compress(_record(page_id, url, payload, digest, refers_to, revisit, when)) + packer.flush()
                out.write(record)
                index.append((page_id, url, digest, f"{folder}/{name}", offset, len(record)))
                offset += len(record)
            yield _table(index, _INDEX)
        if out is not None:
            out.close()

    return saved(rows.mapInArrow(write, _INDEX), "archive-index")


def _read_ranges(places: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Join sorted (offset, length) into reads: begin, end and the records inside."""
    inside: list[tuple[int, int]] = []
    begin = end = 0
    for offset, length in places:
        if inside and (offset - end > GAP_BYTES or end - begin > READ_BYTES):
            yield begin, end, inside
            inside = []
        if not inside:
            begin = offset
        inside.append((offset, length))
        end = max(end, offset + length)
    if inside:
        yield begin, end, inside


def read_records(index: DataFrame) -> DataFrame:
    """The records that these rows of an index point to, parsed and checked.

    Returns page_id, url, record_type (response or revisit), refers_to (page_id
    of the response, for revisits), payload_bytes and payload_digest (of the
    full payload, for revisits too) and payload (NULL for revisits).
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["archive", "part"]):
            store, path = fs.FileSystem.from_uri(group.column("archive")[0].as_py())
            places = list(zip(group.column("offset").to_pylist(), group.column("length").to_pylist()))
            with store.open_input_file(path) as archive:
                for begin, end, inside in _read_ranges(places):
                    data = archive.read_at(end - begin, begin)
                    yield _table([_parsed(zlib.decompress(data[o - begin:o - begin + n], 31)) for o, n in inside], _RECORDS)

    partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = index.select("archive", F.expr(f"offset div {16 * READ_BYTES}").alias("part"), "offset", "length")
    return (places.repartition(partitions, "archive", "part").sortWithinPartitions("archive", "part", "offset")
            .mapInArrow(read, _RECORDS))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write all pages to archives and read every record back, without the payloads.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    """
    return read_records(write_archives(pages)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
