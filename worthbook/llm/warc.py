"""Read and write deduplicated web archives in the WARC 1.1 format.

Duplicate payloads are found by shuffling page headers by payload digest. The page with the
smallest id is written as a ``response``. The others become ``revisit`` records, which reference it
and are built from the headers alone. Each record is a separate gzip member, as archive tools
expect. Files are written through Spark's commit protocol, so task retries leave no duplicates.

A null ``html`` is an empty payload. A null ``url`` is written as ``about:blank``, and whitespace
and control characters in a URL are percent-encoded. A null ``page_id`` sorts last. Among duplicate
rows, one becomes the response and the rest become revisits. Other columns are ignored, and an empty
table produces an archive with no records.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from worthbook.llm.rows import id_sort_key, row_key, replicate_rows
from worthbook.llm.text import BLOCK_BYTES, utf8
from worthbook.plans.joins import join_skewed
from worthbook.plans.workspace import checkpoint
from worthbook.sources.storage import change_extensions

# Below this payload size, a revisit record takes more space than it saves.
MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 5000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write one record per page to ``.warc.gz`` files in ``output_dir``, which must not exist."""
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select("page_id", "url", utf8("html").alias("payload"))
    key = row_key("page_id", "url", "payload")
    header_columns = {
        "row_key": key,
        "digest": F.sha2("payload", 256),
        "length": F.octet_length("payload"),
        "serial": F.monotonically_increasing_id(),
    }
    can_deduplicate = F.col("length") >= min_revisit_bytes
    headers = _with_originals(
        checkpoint(pages.withColumns(header_columns).drop("payload")), can_deduplicate
    )

    # Revisits must be able to recompute their original's record id, so that id omits the serial.
    unique_id = _record_id(warc_date, "row_key", "serial")
    responses = (
        replicate_rows(pages, key, headers, F.isnull("original"))
        .withColumns(header_columns)
        .withColumn(
            "record_id",
            F.when(can_deduplicate, _record_id(warc_date, "row_key")).otherwise(
                unique_id
            ),
        )
    )
    revisits = headers.where(F.isnotnull("original")).withColumns(
        {
            "record_id": unique_id,
            "original_id": _record_id(warc_date, "original.row_key"),
            "original_url": F.col("original.url"),
        }
    )
    records = responses.unionByName(revisits, allowMissingColumns=True)

    def compress_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [
                _gzip_without_last_byte(_serialise_record(record, warc_date))
                for record in batch.to_pylist()
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    compressed = records.drop("row_key", "serial", "original").mapInArrow(
        compress_records, "member binary"
    )
    writer = compressed.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )
    change_extensions(pages.sparkSession, output_dir, ".txt", ".warc.gz")


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read response and revisit records from a directory of ``.warc`` and ``.warc.gz`` files.

    The columns are ``page_id``, ``url``, ``record_type``, ``record_id``, ``original_id``,
    ``payload_digest`` and ``payload``, which is null for revisits. A corrupt file raises an error.
    """

    def parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for record in _parse_records(content.as_py()):
                buffer.append(record)
                buffered_bytes += len(record["payload"] or record["record_id"])
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    files = spark.read.load(input_dir, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return files.select("content").mapInArrow(
        parse_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill ``columns`` of each revisit from its response, whose page id becomes ``refers_to``.

    These columns are null if the referenced response is missing from ``records``.
    """
    is_revisit = F.col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    originals = responses.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    revisits = records.where(is_revisit).drop(*columns)
    resolved = join_skewed(revisits, originals, "original_id", how="left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _with_originals(headers: DataFrame, can_deduplicate: Column) -> DataFrame:
    """Add an ``original`` struct linking each duplicate to the first page with the same payload."""
    originals = (
        headers.where(can_deduplicate)
        .groupBy("digest")
        .agg(
            F.min(id_sort_key("page_id", "url", "row_key", "serial")).alias("original")
        )
    )
    is_duplicate = F.col("serial") != F.col("original.serial")
    joined = join_skewed(headers, originals, "digest", how="left")
    return checkpoint(
        joined.withColumn("original", F.when(is_duplicate, F.col("original")))
    )


def _record_id(warc_date: str, key: str, *extra_columns: str) -> Column:
    """Build a name-based UUID from the capture date, the row key and any extra columns."""
    digest = F.md5(
        F.concat_ws(" ", F.lit(warc_date), f"{key}.id", f"{key}.hash", *extra_columns)
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: str | None) -> str:
    return _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url or "about:blank")


def _serialise_record(record: dict, warc_date: str) -> bytes:
    block = _HTTP_HEADER_TEMPLATE.format(record["length"]).encode() + (
        record["payload"] or b""
    )
    fields = {
        "WARC-Type": "revisit" if record["original_id"] else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(record["url"]),
        "WARC-Page-ID": record["page_id"],
        "WARC-Payload-Digest": f"sha256:{record['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record["original_id"]:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record["original_id"],
            "WARC-Refers-To-Target-URI": _target_uri(record["original_url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and drop the final zero byte, which the text writer restores as ``lineSep``.

    A gzip member ends with the high byte of its uncompressed size. In the rare case that this is
    non-zero, an empty member is appended, which readers skip.
    """
    member = zlib.compress(record, level=1, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def _parse_records(content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot start with {version[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.lstrip(" \t")
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"the WARC record {fields['warc-record-id']} is cut off")
        record_type = fields["warc-type"]
        page_id = fields.get("warc-page-id", "")
        if record_type in ("response", "revisit"):
            yield {
                "page_id": (
                    int(page_id) if page_id.removeprefix("-").isdecimal() else None
                ),
                "url": fields.get("warc-target-uri"),
                "record_type": record_type,
                "record_id": fields["warc-record-id"],
                "original_id": fields.get("warc-refers-to"),
                "payload_digest": fields.get("warc-payload-digest"),
                "payload": (
                    block.partition(_BLANK_LINE)[2]
                    if record_type == "response"
                    else None
                ),
            }
