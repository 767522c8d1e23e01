"""Test WARC reading and writing with synthetic pages and deliberately corrupted archives."""

import gzip
import io
from random import Random

import pyarrow as pa
import pytest

from offerhouse.llm.warc import read_archives, resolve_revisits, write_archives
from offerhouse.llm.warc_records import (
    format_record,
    gzip_member,
    labelled_digest,
    read_records,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.texts import make_df, with_conflicting_columns

RECORD_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"


def make_pages_df(spark, *rows):
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def make_warc_record(payload=b"abc", **headers):
    return format_record({"WARC-Type": "resource", **headers}, payload)


def collect_parse_errors(*members):
    return [record.problem for record in read_records(io.BytesIO(b"".join(members)))]


def test_round_trip_stores_duplicates_as_revisits(spark, tmp_path):
    archive_dir = str(tmp_path / "my archives")
    large_html = "ab" * 9_000_000
    pages_df = make_pages_df(
        spark,
        (1, "http://a.example/x y\r\nWARC-Type: forged", RECORD_LIKE_PAYLOAD),
        (2, None, None),
        (3, "u", ""),
        *[(4, "u", "same"), (9, "u", "same")] * 2,
        (None, "u", "same"),
        (None, "u", "alone"),
        (5, "u", large_html),
    )
    write_archives(with_conflicting_columns(pages_df), archive_dir)
    records_df = read_archives(spark, archive_dir)
    assert_rows_equal(
        resolve_revisits(records_df).drop("payload_digest"),
        [
            (1, len(RECORD_LIKE_PAYLOAD) + 1, "response", None, None),
            (2, 0, "revisit", 3, None),
            (3, 0, "response", None, None),
            *[(4, 4, "revisit", 9, None), (9, 4, "response", None, None)] * 2,
            (None, 4, "revisit", 9, None),
            (None, 5, "response", None, None),
            (5, len(large_html), "response", None, None),
        ],
    )
    streamed_df = read_archives(spark, archive_dir, stream_from_bytes=0)
    assert collect_rows(streamed_df.filter("page_id = 1"), "url", "payload") == [
        (
            "http://a.example/x%20y%0D%0AWARC-Type:%20forged",
            RECORD_LIKE_PAYLOAD.encode(),
        )
    ]
    decompressed = b"".join(
        gzip.decompress(part.read_bytes()) for part in tmp_path.glob("*/part-*")
    )
    assert decompressed.count(b"WARC-Record-ID") == 10

    unresolved_df = resolve_revisits(records_df.filter("page_id = 2"))
    assert collect_rows(unresolved_df, "refers_to", "problem") == [
        (None, "revisited response is missing")
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_pages_df(
        spark,
        *(
            (page_id, "u", html)
            for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
        ),
    )
    write_archives(pages_df, str(tmp_path / "out"), min_revisit_bytes=3)
    revisits_df = read_archives(spark, str(tmp_path / "out")).filter(
        "record_type = 'revisit'"
    )
    assert collect_rows(revisits_df, "page_id", "payload_digest") == [
        (2, labelled_digest(b"abc"))
    ]


def test_splits_large_partition_into_size_limited_archives(spark, tmp_path):
    payloads = [Random(n).randbytes(1 + n % 300).hex() + str(n) for n in range(1500)]
    pages_df = make_pages_df(
        spark, *((page_id, "u", html) for page_id, html in enumerate(payloads))
    ).coalesce(1)
    write_archives(pages_df, str(tmp_path / "out"), archive_bytes=200_000)
    sizes = [part.stat().st_size for part in tmp_path.glob("out/part-*")]
    assert len(sizes) > 3 and 150_000 < max(sizes) <= 200_000
    assert_rows_equal(
        read_archives(spark, str(tmp_path / "out")).select(
            "page_id", "payload", "problem"
        ),
        [(page_id, html.encode(), None) for page_id, html in enumerate(payloads)],
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    write_archives(make_pages_df(spark), str(tmp_path / "out"))
    assert resolve_revisits(read_archives(spark, str(tmp_path / "out"))).isEmpty()


def test_each_record_is_readable_from_its_offset():
    payloads = [Random(size).randbytes(size) for size in (0, 1, 900, 16_384, 100_000)]
    archive = b"".join(gzip_member(make_warc_record(payload)) for payload in payloads)
    records = list(read_records(io.BytesIO(archive)))
    assert [record.payload for record in records] == payloads
    assert [
        next(read_records(io.BytesIO(archive[record.offset :]))).payload
        for record in records
    ] == payloads


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (make_warc_record().replace(b"abc\r", b"abd\r"), "wrong block digest"),
        (
            make_warc_record(**{"WARC-Payload-Digest": labelled_digest(b"x")}),
            "wrong payload digest",
        ),
        (
            make_warc_record(
                **{"WARC-Payload-Digest": "MD5:900150983cd24fb0d6963f7d28e17f72"}
            ),
            None,
        ),
        (
            make_warc_record().replace(b"Length: 3", b"Length: 2"),
            "wrong content length",
        ),
        (
            make_warc_record().replace(b"Length: 3", b"Length: 99999999999"),
            "wrong content length",
        ),
        (make_warc_record() + make_warc_record(b"x" * 50_000), "wrong content length"),
        (
            make_warc_record().replace(b"Length: 3", b"Length: -3"),
            "no version or content length",
        ),
        (b"<html>", "headers do not end"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_malformed_record_and_continues_reading(content, problem):
    assert collect_parse_errors(
        gzip_member(content), gzip_member(make_warc_record())
    ) == [problem, None]


def test_stops_reading_at_corrupt_gzip_member():
    valid_member = gzip_member(make_warc_record())
    for corrupt_data in (
        valid_member[:-1],
        valid_member[:20],
        valid_member[:-8] + bytes(8) + valid_member,
        b"not gzip",
    ):
        assert collect_parse_errors(valid_member, corrupt_data) == [
            None,
            "damaged or cut-off gzip member",
        ]
