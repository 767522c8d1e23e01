"""Write web pages to WARC archives and read them back.

Archives are written with Spark's file writer, so any Spark-supported storage works and failed or
retried tasks leave no partial output. Each archive is read sequentially by a single task.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from offerhouse.llm.frames import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    broadcast_if_small,
    stored,
)
from offerhouse.llm.warc_records import (
    format_record,
    gzip_member,
    labelled_digest,
    read_records,
)

# Spark's writer rolls files by line count, so records are packed into lines of similar size.
_LINES_PER_ARCHIVE = 64

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# WARC headers that are also exposed as top-level columns.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "url": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    archive_bytes: int = 64 * 1024 * 1024,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per page to a new directory, in archives of up to ``archive_bytes``.

    An archive can exceed the limit only if a compressed record is larger than 1/64 of it. Capping
    the size lets a large partition be read back in parallel with Spark's built-in readers.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response and the rest as revisit records. Null HTML becomes an empty payload,
    and payloads are never truncated. A null URL becomes ``about:blank``; spaces and control
    characters in URLs are percent-encoded. A page with a null id is never a revisit target.
    Duplicate rows are all written, and rows tied for the largest id are all responses. Other
    columns are ignored, and empty input produces an empty archive.
    """
    limit_arrow_batch_size(pages_df.sparkSession)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages_df = pages_df.select(
        col(id_col).cast("long").alias("page_id"),
        make_valid_utf8(coalesce(url_col, lit("about:blank"))).alias("url"),
        coalesce(html_col, lit("")).cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    duplicates_df = (
        pages_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for line in _pack_members_into_lines(
            map(gzip_member, records), archive_bytes // _LINES_PER_ARCHIVE
        ):
            yield pa.record_batch({"line": pa.array([line], pa.binary())})

    annotated_df = pages_df.join(
        broadcast_if_small(stored(duplicates_df)), "content", "left"
    ).drop("content", "copies")
    lines_df = annotated_df.mapInArrow(serialize_batches, "line binary").select(
        col("line").cast("string")
    )
    writer = lines_df.write.option("maxRecordsPerFile", _LINES_PER_ARCHIVE)
    writer.text(output_dir, compression="none", lineSep="\0")


def _format_page_record(
    date: str, page_id: int | None, url: str, payload: bytes, original: int | None
) -> bytes:
    digest = labelled_digest(payload)
    is_revisit = original not in (None, page_id)

    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{target_page_id}/{digest}').urn}>"

    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url
        ),
        "WARC-Refers-To": make_record_id(original) if is_revisit else None,
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        headers, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _pack_members_into_lines(
    members: Iterable[bytes], max_bytes: int
) -> Iterator[bytes]:
    """Pack whole gzip members into lines of up to ``max_bytes``. Larger ones get their own line."""
    buffer = bytearray()
    for member in members:
        if buffer and len(buffer) + len(member) > max_bytes:
            yield _encode_as_line(buffer)
            buffer.clear()
        buffer += member
    if buffer:
        yield _encode_as_line(buffer)


def _encode_as_line(members: bytearray) -> bytes:
    """Strip the trailing zero byte, which the writer restores as the line separator.

    This is the most significant byte of the last record's length. It may be nonzero for records of
    16 MiB or more, in which case an empty gzip member is appended first. Readers skip that member.
    """
    return bytes(members + gzip_member(b"") if members[-1] else members)[:-1]


def read_archives(
    spark: SparkSession, path: str, *, stream_from_bytes: int = 128 * 1024 * 1024
) -> DataFrame:
    """Read the gzipped WARC archives at ``path`` into a DataFrame with one row per record.

    The columns are ``archive``, ``offset``, ``headers``, ``payload`` (null for revisits),
    ``problem``, and one per main header, including ``page_id``. ``problem`` is null if the record's
    framing and digests are valid; a corrupt record never fails the job. Empty archives produce no
    rows. Archives smaller than ``stream_from_bytes`` are loaded by Spark. The rest are streamed
    through Arrow's file systems, so task memory does not grow with archive size.
    """
    limit_arrow_batch_size(spark)
    files_df = spark.read.format("binaryFile").load(path)
    is_large = col("length") >= stream_from_bytes
    sources_df = files_df.where(~is_large).select("path", "content")
    sources_df = sources_df.unionByName(
        files_df.where(is_large).select("path"), allowMissingColumns=True
    )
    records_df = sources_df.mapInArrow(
        _parse_archive_batches, from_arrow_schema(_RECORD_SCHEMA)
    )
    headers = col("headers")
    header_columns = {
        column: headers[header] for column, header in _HEADER_COLUMNS.items()
    }
    return records_df.withColumns(
        {**header_columns, "page_id": headers["page-id"].try_cast("long")}
    )


def _parse_archive_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else _open_archive(path)
            )
            with stream:
                rows, buffered_bytes = [], 0
                for record in read_records(stream):
                    rows.append({"archive": path, **record._asdict()})
                    buffered_bytes += len(record.payload or b"") + 1024
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _open_archive(path: str) -> io.BufferedReader:
    filesystem, file_path = FileSystem.from_uri(quote(path, safe=":/@"))
    return io.BufferedReader(
        filesystem.open_input_stream(file_path, compression=None), BATCH_BYTES
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and
    ``problem`` for each response and revisit record.

    A revisit gets its payload size and ``refers_to`` page id from the referenced response. If no
    response matches on record id and digest, both are null and ``problem`` reports it. Malformed
    records with no type are also returned with their ``problem``.
    """
    index_df = stored(
        records_df.where(
            "record_type IN ('response', 'revisit') OR problem IS NOT NULL"
        ).select(
            *_HEADER_COLUMNS,
            "page_id",
            "problem",
            length("payload").cast("long").alias("size"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    join_keys = ["refers_to_record", "payload_digest"]
    revisits_df = index_df.where(is_revisit).drop("size")
    responses_df = index_df.where(~is_revisit).selectExpr(
        "record_id AS refers_to_record",
        "payload_digest",
        "page_id AS refers_to",
        "size",
    )
    referenced_df = responses_df.join(
        revisits_df.select(join_keys).distinct(), join_keys, "left_semi"
    ).distinct()
    missing_response_error = when(col("size").isNull(), "revisited response is missing")
    resolved_df = revisits_df.join(
        broadcast_if_small(stored(referenced_df)), join_keys, "left"
    )
    resolved_df = resolved_df.withColumn(
        "problem", coalesce("problem", missing_response_error)
    )
    return resolved_df.unionByName(
        index_df.where(~is_revisit), allowMissingColumns=True
    ).selectExpr(
        "page_id",
        "size AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )
