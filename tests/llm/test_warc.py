"""Tests for WARC writing and record recovery. All pages and corruption are synthetic."""

import gzip
import tracemalloc
import zlib
from hashlib import sha1
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelscope.llm import queries, warc, warc_records
from funnelscope.llm.warc_records import Gap, Record, gzip_record, recover_records
from tests.llm.support import random_text, sha1_base32, table
from tests.support.compare import assert_same_rows, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def member(number, block=None):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": number,
        "WARC-Date": "2020-01-01",
    }
    return gzip_record(
        headers, random_text(Random(number), 30).encode() if block is None else block, 6
    )


def plain(number, block=None):
    return gzip.decompress(member(number, block))


def summarize_records(data):
    recovered = list(recover_records(pa.BufferReader(data)))
    return [
        int(item.headers["warc-record-id"]) if isinstance(item, Record) else item
        for item in recovered
    ]


@settings(deadline=None, database=None)
@given(st.sampled_from([member, plain]), st.integers(0, 3), st.integers(1, 200))
def test_truncated_record_yields_one_gap(make_record, truncated_index, n_bytes):
    parts = [make_record(number) for number in range(4)]
    parts[truncated_index] = parts[truncated_index][:n_bytes]
    recovered = summarize_records(b"".join(parts))
    start = sum(map(len, parts[:truncated_index]))
    assert recovered.pop(truncated_index)[:2] == (start, start + n_bytes)
    assert recovered == [number for number in range(4) if number != truncated_index]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (member(9)[:-8] + bytes(8), "gzip member is corrupt"),
        (plain(9, b"true").replace(b"true", b"fake"), "digest does not match"),
        (
            plain(9, b"four").replace(b"Length: 4", b"Length: 3"),
            "record does not end at its",
        ),
        (
            plain(9, b"four").replace(b"Length: 4", b"Length: 99999"),
            "record is cut off",
        ),
        (
            plain(9, b"four").replace(b"Length: 4", b"Length: -4"),
            "content length is no number",
        ),
        (plain(9).replace(b"WARC-Date", b"Other"), "a required header is missing"),
        (gzip.compress(bytes(9 << 20)), "no version line"),
        (b"noise WARC/1.0\r\n \x1f\x8b\x08" * 1_000, "no version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_validation_failure_reports_byte_range_and_reason(damaged, reason):
    first, gap, *rest = summarize_records(member(1) + damaged + member(2) + plain(3))
    assert (first, rest) == (1, [2, 3])
    assert gap[:2] == (
        len(member(1)),
        len(member(1) + damaged),
    ) and gap.reason.startswith(reason)


def test_handles_nested_records_and_multi_record_gzip_members():
    assert summarize_records(plain(1, plain(2) + member(3)) + plain(4)) == [1, 4]
    first, gap, last = summarize_records(gzip.compress(plain(1) + b"noise" + plain(2)))
    assert (first, last) == (1, 2) and isinstance(gap, Gap)
    assert summarize_records(b"") == []


def test_300_mb_record_is_validated_and_hashed_in_bounded_memory():
    chunk = bytes(range(256)) * 4_096
    n_chunks = 300
    digest = sha1()
    for _ in range(n_chunks):
        digest.update(chunk)
    header = plain(2, b"").replace(
        sha1_base32(b"").encode(), digest.hexdigest().encode()
    )
    header = header[:-4].replace(b"Length: 0", b"Length: %d" % (n_chunks * len(chunk)))
    compressor = zlib.compressobj(1, wbits=31)
    large_member = (
        b"".join(map(compressor.compress, [header, *[chunk] * n_chunks, b"\r\n\r\n"]))
        + compressor.flush()
    )
    file = pa.BufferReader(member(1) + large_member + member(3))
    tracemalloc.start()
    try:
        _, record, last = recover_records(file)
        assert record.payload.digest("sha1") == digest.digest()
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()
    assert isinstance(last, Record)


@pytest.mark.parametrize("page_bytes", [1, 7, 64])
def test_recovery_is_independent_of_buffer_page_size(monkeypatch, page_bytes):
    multi_record_member = gzip.compress(plain(2) + plain(9)[:-9] + plain(3))
    data = member(1) + multi_record_member + member(8)[:-3] + plain(4)
    expected = summarize_records(data)
    monkeypatch.setattr(warc_records, "_PAGE_BYTES", page_bytes)
    assert summarize_records(data) == expected and [
        n for n in expected if isinstance(n, int)
    ] == [1, 2, 3, 4]


def test_long_url_and_multipart_payload_round_trip(spark, target):
    url = "http://a.test/" + "x" * (9 << 20)
    html = random_text(Random(2), 1_000) * 1_500
    files_df = warc.write_warc(
        table(spark, [(1, url, "small"), (2, "u", html)], PAGES_SCHEMA), target
    )
    records_df = warc.scan_warc(spark, target, inline_bytes=100)
    warc.validate_record_count(files_df, records_df)
    assert collect_sorted_tuples(
        records_df, "page_id", "url", "payload", "payload_bytes", "payload_digest"
    ) == [
        (1, url, b"small", 5, sha1_base32(b"small")),
        (2, "u", None, len(html), sha1_base32(html.encode())),
    ]
    large_df = records_df.filter("page_id = 2").select("record_id")
    parts = collect_sorted_tuples(
        warc.scan_payloads(spark, target).join(large_df, "record_id"), "part", "payload"
    )
    assert (
        len(parts) == 3 and b"".join(payload for _, payload in parts) == html.encode()
    )


def test_record_count_mismatch_raises(spark, tmp_path, monkeypatch):
    pages_df = table(spark, [(1, "u", "kept"), (2, "u", "lost")], PAGES_SCHEMA)
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")

    def faulty_gzip_record(headers, block, level):
        return gzip_record(headers, block, level)[
            : -1 if block.endswith(b"lost") else None
        ]

    monkeypatch.setattr(warc, "gzip_record", faulty_gzip_record)
    with pytest.raises(OSError, match="2 records were written, but 1 read back"):
        queries.archived_pages(spark, str(tmp_path))


def test_pages_round_trip_with_deduplicated_payloads(large_scale, target):
    long_text = random_text(Random(1), 100_000)
    rows = [(1, "http://a.test/ü x\r\nWARC-Type: forged", "<p>é\r\n\r\nWARC/1.1\r\n")]
    rows += [(2, None, long_text), (3, "", None), (4, "u", "")]
    rows += [(5, "u", "twice"), (5, "u", "twice"), (None, "u", "twice")]
    rows += [(number, "u", "hot") for number in range(10, 110)]
    files_df = warc.write_warc(
        table(large_scale, rows, PAGES_SCHEMA), target, file_bytes=4_000
    )
    records_df, gaps_df = warc.split_records_and_gaps(
        warc.scan_warc(large_scale, target)
    )
    assert gaps_df.isEmpty() and files_df.count() > 3

    refers_to = {3: 4, None: 5, **dict.fromkeys(range(10, 109), 109)}
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", b"") if page_id in refers_to else ("response", payload)
        )
        metadata = (
            len(payload),
            sha1_base32(payload),
            record_type,
            refers_to.get(page_id),
        )
        expected.append((page_id, *metadata, stored_payload))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_same_rows(warc.resolve_revisits(records_df).select(*columns), expected)
    assert (
        "http://a.test/%C3%BC%20x%0D%0AWARC-Type:%20forged",
    ) in collect_sorted_tuples(records_df, "url")
    with pytest.raises(FileExistsError):
        warc.write_warc(table(large_scale, rows, PAGES_SCHEMA), target)


def test_recovers_intact_records_from_corrupt_archive(spark, tmp_path):
    archive_dir = str(tmp_path / "with space")
    rows = [(number, "u", f"page {min(number, 28)}") for number in range(30)]
    warc.write_warc(table(spark, rows[::-1], PAGES_SCHEMA), archive_dir)
    (corrupted,) = warc.scan_warc(spark, archive_dir).filter("page_id = 29").collect()
    path = Path(archive_dir) / Path(corrupted.file).name
    data = bytearray(path.read_bytes())
    data[corrupted.offset + 40] ^= 0xFF
    path.write_bytes(data)

    records_df, gaps_df = warc.split_records_and_gaps(
        warc.scan_warc(spark, archive_dir)
    )
    assert collect_sorted_tuples(gaps_df, "file", "offset", "length") == [
        (corrupted.file, corrupted.offset, corrupted.length)
    ]
    recovered = collect_sorted_tuples(
        warc.resolve_revisits(records_df), "page_id", "record_type", "payload_bytes"
    )
    assert [row[0] for row in recovered] == list(range(29)) and recovered[28] == (
        28,
        "revisit",
        None,
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, target):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    warc.write_warc(table(spark, rows, PAGES_SCHEMA), target, min_revisit_bytes=3)
    revisits_df = warc.scan_warc(spark, target).filter("record_type = 'revisit'")
    assert collect_sorted_tuples(revisits_df, "page_id") == [(3,)]


def test_handles_empty_input(spark, target):
    assert warc.write_warc(table(spark, [], PAGES_SCHEMA), target).isEmpty()
    assert warc.resolve_revisits(
        warc.split_records_and_gaps(warc.scan_warc(spark, target)).records
    ).isEmpty()


def test_heavily_duplicated_page_does_not_skew_writes(large_scale, target):
    rows = [
        (n, None, "<p>Not found</p>" if n < 2_000 else f"<p>{n}</p>")
        for n in range(3_000)
    ]
    pages_df = table(large_scale, rows, "page_id long, url string, html string")
    record_counts = [
        count
        for (count,) in collect_sorted_tuples(
            warc.write_warc(pages_df, target), "n_records"
        )
    ]
    assert sum(record_counts) == 3_000 and max(record_counts) < 1_200
    records_df = warc.resolve_revisits(
        warc.split_records_and_gaps(warc.scan_warc(large_scale, target)).records
    )
    expected = [(n, 1_999 if n < 1_999 else None) for n in range(3_000)]
    assert_same_rows(records_df.select("page_id", "refers_to"), expected)
