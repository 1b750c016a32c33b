"""Write WARC archives with payload deduplication, and read them with corruption recovery."""

from __future__ import annotations

import uuid
from base64 import b32encode
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from funnelscope.functions.columns import alias_columns, total
from funnelscope.llm.common.arrays import split_batches
from funnelscope.llm.common.rows import skew_safe_join
from funnelscope.llm.common.shipping import use_small_batches
from funnelscope.llm.common.storage import (
    create_output_dir,
    new_file,
    open_file,
    get_part_filename,
)
from funnelscope.llm.warc_records import (
    BLANK_LINE,
    Gap,
    Record,
    gzip_record,
    recover_records,
    sha1_base32,
)
from funnelscope.operators.skew import salted_join
from funnelscope.session import materialize

_PAGE_ID_HEADER = "Page-ID"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 1 << 23
_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
_PAYLOAD_PART_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "part": pa.int32(),
        "payload": pa.binary(),
    }
)


class WarcScanResult(NamedTuple):
    """Valid `records`, and `gaps` (corrupt ranges) with `file`, `offset`, `length` and `damage`."""

    records: DataFrame
    gaps: DataFrame


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    captured: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    gzip_level: int = 4,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new directory and list the files.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id becomes
    the response record, and the others become revisit records. Null ids rank lowest, and rows tied
    for the highest id all become responses. A null `html` is written as empty, and a null `url` as
    `about:blank`. Characters not allowed in a URI are percent-encoded. Other columns are ignored,
    and empty input produces no files. Each page is a single record regardless of size, and its task
    holds a few copies of it in memory while writing.
    """
    output_uri = create_output_dir(pages.sparkSession, folder)
    use_small_batches(pages.sparkSession)
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    payloads_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        *alias_columns(payload=payload, digest=F.unhex(F.sha2(payload, 256))),
    )
    dedup_groups = payloads_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    owners_df = dedup_groups.agg(
        *alias_columns(owner=F.max("page_id"), n_pages=F.count("*"))
    )
    duplicates_df = materialize(owners_df.where(F.col("n_pages") > 1).drop("n_pages"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            chunk.to_pylist() for chunk in split_batches(batches, "payload")
        )
        gzip_members = (
            gzip_record(*_build_page_record(date, **row), gzip_level) for row in rows
        )
        for file_index, first_member in zip(count(), gzip_members, strict=False):
            filename = get_part_filename(f"-{file_index:04d}.warc.gz")
            n_records = 0
            n_bytes = 0
            with new_file(output_uri, filename) as file:
                for member in chain([first_member], gzip_members):
                    n_records, n_bytes = n_records + 1, n_bytes + file.write(member)
                    if n_bytes >= file_bytes:
                        break
            yield pa.record_batch(
                {"file": [filename], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    joined_df = skew_safe_join(
        payloads_df, duplicates_df, "digest", spread_by="page_id"
    )
    # Sort deterministically so that a retried task writes identical files.
    sorted_df = joined_df.sortWithinPartitions("page_id", "digest", "url")
    return materialize(
        sorted_df.mapInArrow(
            write_partition, "file string, n_records long, n_bytes long"
        )
    )


def scan_warc(
    spark: SparkSession, folder: str, *, inline_bytes: int = 1 << 25
) -> DataFrame:
    """Return one row per record or gap in the `.warc` and `.warc.gz` files under `folder`.

    Gaps only populate `file`, `offset`, `length` and `damage`; records have a null `damage`. The
    digest is computed over the full payload, except for revisits, which use their declared digest.
    Every record gets a row, but `payload` is null if it exceeds `inline_bytes`; use `scan_payloads`
    to read those. Each file is streamed by a single task, because only a sequential read from the
    start can distinguish a real record from one embedded in a payload.
    """

    def to_entry_rows(found: Record | Gap) -> Iterator[dict[str, object]]:
        yield _build_entry_row(found, inline_bytes)

    entries_df = _scan(spark, folder, to_entry_rows, _ENTRY_SCHEMA)
    return entries_df.withColumn("page_id", F.col("page_id").try_cast("long"))


def scan_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return every valid record's full `payload`, split into rows of a few MB indexed by `part`."""

    def to_payload_rows(found: Record | Gap) -> Iterator[dict[str, object]]:
        if isinstance(found, Record):
            for part, chunk in enumerate(found.payload.pages()):
                yield {
                    "record_id": found.headers["warc-record-id"],
                    "part": part,
                    "payload": chunk,
                }

    return _scan(spark, folder, to_payload_rows, _PAYLOAD_PART_SCHEMA)


def split_records_and_gaps(entries: DataFrame) -> WarcScanResult:
    """Split `scan_warc` output into records and gaps, materializing it so files are read once."""
    materialized_df = materialize(entries)
    is_gap = F.col("damage").isNotNull()
    gaps_df = materialized_df.where(is_gap).select("file", "offset", "length", "damage")
    return WarcScanResult(materialized_df.where(~is_gap).drop("damage"), gaps_df)


def validate_record_count(files: DataFrame, records: DataFrame) -> None:
    """Raise `OSError` if the record count differs from the one `write_warc` reported in `files`."""
    n_written = files.agg(total("n_records")).first()[0]
    n_read = records.count()
    if n_read != n_written:
        raise OSError(f"{n_written} records were written, but {n_read} read back")


def _scan(
    spark: SparkSession,
    folder: str,
    describe: Callable[[Record | Gap], Iterator[dict[str, object]]],
    schema: pa.Schema,
) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )

    def read_file(uri: str) -> Iterator[dict[str, object]]:
        with open_file(uri) as file:
            for entry in recover_records(file):
                location = {
                    "file": uri,
                    "offset": entry.start,
                    "length": entry.end - entry.start,
                }
                yield from (location | row for row in describe(entry))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        uris = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        for row in chain.from_iterable(map(read_file, uris)):
            rows.append(row)
            n_bytes += (
                1_000 + len(row.get("url") or "") + len(row.get("payload") or b"")
            )
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return files_df.select("path").mapInArrow(read_partition, from_arrow_schema(schema))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response to get `payload_bytes` and the page id (as `refers_to`).

    Both are null if the response record is missing.
    """
    responses_df = records.where(F.col("record_type") == "response")
    originals_df = responses_df.groupBy(
        F.col("record_id").alias("refers_to_record")
    ).agg(
        *alias_columns(refers_to=F.max("page_id"), payload_bytes=F.max("payload_bytes"))
    )
    is_revisit = F.col("record_type") == "revisit"
    revisits_df = records.where(is_revisit).drop("payload_bytes")
    resolved_df = salted_join(
        revisits_df, originals_df, ["refers_to_record"], "left", spread_by="record_id"
    )
    return records.where(~is_revisit).unionByName(resolved_df, allowMissingColumns=True)


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    owner: int | None,
) -> tuple[dict[str, object], bytes]:
    """Build a page's WARC headers and content block. A revisit's block has only HTTP headers."""

    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {record_page_id} {digest.hex()}').urn}>"

    is_revisit = owner is not None and owner != page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
        _PAGE_ID_HEADER: page_id,
    }
    if is_revisit:
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        headers["WARC-Refers-To"] = make_record_id(owner)
    http_template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    return headers, http_template % len(payload) + BLANK_LINE + (
        b"" if is_revisit else payload
    )


def _build_entry_row(found: Record | Gap, inline_bytes: int) -> dict[str, object]:
    if isinstance(found, Gap):
        return {"damage": found.reason}
    get_header = found.headers.get
    payload = found.payload
    if get_header("warc-type") == "revisit":
        digest = get_header("warc-payload-digest", "").partition(":")[2] or None
    else:
        digest = b32encode(payload.digest("sha1")).decode()
    return {
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "refers_to_record": get_header("warc-refers-to"),
        "page_id": get_header(_PAGE_ID_HEADER.lower()),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "payload_digest": digest,
        "payload_bytes": payload.size,
        "payload": b"".join(payload.pages()) if payload.size <= inline_bytes else None,
    }
