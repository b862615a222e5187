"""Read and write web archives in the WARC 1.1 format (ISO 28500).

Reads and writes use Spark's built-in file sources, so archives can be stored on any file system
Spark supports, task retries do not create duplicate output, and archives of any size are read as
a stream.
"""

import re
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from munipanel.llm.tasks import (
    MEGABYTE,
    Batches,
    arrow_row_type,
    batch_by_weight,
    map_batches,
)
from munipanel.operators.joins import LookupTable

# Below this payload size, a revisit record saves no space over a full response.
MIN_REVISIT_BYTES = 100

# The ``record_type`` assigned to malformed or truncated records.
DAMAGED = "damaged"

# The standard WARC profile for a revisit whose payload matches an earlier record.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CRLF = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_RECORD_MARKER = b"WARC/1."
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_HTTP_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(rb"\r\n[ \t]+")
_HOST_AND_PATH_PATTERN = r"^(?:[^:/?#]+://(?:[^/?#@]*@)?([^/?#]*))?/?([^#]*)"


def write_archives(
    pages: DataFrame, path: str, captured_at: datetime | None = None
) -> None:
    """Write rows of ``page_id``, ``url`` and ``html`` as gzipped WARC files in a new directory.

    Each page produces a request, a response linked to the request as concurrent, and a metadata
    record linked to the response. Payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the
    page with the smallest id keeps the response, and the others get a revisit that refers to it.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Spaces and
    control characters in URLs become ``%20``. A null ``page_id`` sorts last. Record ids are derived
    from the row and ``captured_at`` (default: now), so duplicate rows produce duplicate records.
    Payloads are never split across records, and empty input produces an archive with no records.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    url = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20"
    )
    captures = (
        pages.select(
            "page_id", url.alias("url"), F.coalesce("html", F.lit("")).alias("payload")
        )
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn(
            "capture",
            F.md5(F.concat_ws(" ", F.lit(warc_date), "digest", "url", "page_id")),
        )
    )
    sort_key = F.struct(F.isnull("page_id"), "page_id", "capture")
    duplicate_digests = (
        captures.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min(sort_key)["capture"].alias("original"), F.count("*").alias("pages"))
        .filter(F.col("pages") > 1)
    )
    with LookupTable(duplicate_digests.drop("pages"), "digest") as originals:
        writer = _format_transactions(originals.join(captures), warc_date).write
        writer.option("zlib.compress.level", "BEST_SPEED").text(
            path, "gzip", lineSep=2 * _CRLF
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``*.gz`` and ``*.warc`` files at ``path`` into one row per record.

    Returns ``record_id``, ``record_type``, ``captured_at``, ``target_uri``, the linked record ids
    ``concurrent_to`` and ``refers_to``, ``warc_headers`` and optional ``http_headers`` (as text for
    ``extract_header``), ``payload``, and the source ``archive`` and uncompressed ``offset``.

    Records are framed by Content-Length, so a payload may itself look like a record. Malformed or
    truncated data is returned as the payload of a ``damaged`` row, and parsing continues after it.
    Record boundaries can only be found by reading from the start of a file, so the splits of an
    uncompressed file are shuffled into the same partition. Files are streamed, not loaded in full.
    """
    sort_cols = ["path", "split", "number"]
    uncompressed = (
        _stretches(spark, path, "*.warc")
        .repartition("path")
        .sortWithinPartitions(*sort_cols)
    )
    chunks_df = (
        _stretches(spark, path, "*.gz").union(uncompressed).select("path", "content")
    )
    schema = "offset long, warc_headers string, http_headers string, payload binary, archive string"
    row_type = arrow_row_type(schema)

    def parse_batches(batches: Batches) -> Batches:
        chunks = (
            (archive, content.as_py())
            for batch in batches
            for archive, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            )
        )
        records = (
            (
                (offset, headers, http_headers, payload, archive),
                len(headers) + len(payload),
            )
            for archive, archive_chunks in groupby(chunks, itemgetter(0))
            for offset, headers, http_headers, payload in _parse_records(
                map(itemgetter(1), archive_chunks)
            )
        )
        yield from batch_by_weight(records, row_type, 4 * MEGABYTE)

    records_df = map_batches(chunks_df, parse_batches, schema)
    headers = F.col("warc_headers")
    return records_df.select(
        extract_header(headers, "WARC-Record-ID").alias("record_id"),
        F.coalesce(F.lower(extract_header(headers, "WARC-Type")), F.lit(DAMAGED)).alias(
            "record_type"
        ),
        extract_header(headers, "WARC-Date").try_cast("timestamp").alias("captured_at"),
        extract_header(headers, "WARC-Target-URI").alias("target_uri"),
        F.regexp_extract_all(
            headers, F.lit(_header_pattern("WARC-Concurrent-To"))
        ).alias("concurrent_to"),
        extract_header(headers, "WARC-Refers-To").alias("refers_to"),
        "*",
    )


def extract_header(headers: Column, name: str) -> Column:
    """Return the first value of header ``name`` (case-insensitive), or null if it is missing."""
    value = F.regexp_extract(F.concat(F.lit("\n"), headers), _header_pattern(name), 1)
    return F.get(F.array_remove(F.array(value), ""), 0)


def _header_pattern(name: str) -> str:
    return rf"\n(?i:\Q{name}\E):[ \t]*([^\r\n]*\S)"


def _stretches(spark: SparkSession, path: str, file_glob: str) -> DataFrame:
    """Read files as ``content`` chunks split on ``_RECORD_MARKER``, with their path and position."""
    return spark.read.text(
        path, lineSep=_RECORD_MARKER.decode(), pathGlobFilter=file_glob
    ).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("number"),
        F.col("value").cast("binary").alias("content"),
    )


def _format_transactions(pages: DataFrame, warc_date: str) -> DataFrame:
    """Serialise each page's three records as one string, without the trailing blank line."""

    def build_record_id(record_type: str, capture_col: str = "capture") -> Column:
        hash_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.+)"
        uuid_template = "<urn:uuid:$1-$2-3$3-8$4-$5>"
        return F.regexp_replace(
            F.md5(F.concat(F.lit(record_type), capture_col)),
            hash_pattern,
            uuid_template,
        )

    def format_record(
        record_type: Column, id_col: str, fields: Mapping[str, Column], block_col: str
    ) -> Column:
        common_fields = {
            "WARC-Record-ID": F.col(id_col),
            "WARC-Date": F.lit(warc_date),
            "WARC-Target-URI": url,
        }
        length_field = {"Content-Length": F.octet_length(block_col)}
        headers = _format_headers(
            {"WARC-Type": record_type, **common_fields, **fields, **length_field}
        )
        return F.concat(F.lit(f"WARC/1.1{_CRLF}"), headers, blank_line, block_col)

    url = F.col("url")
    blank_line = F.lit(_CRLF)
    page_id_field = {"Page-ID": F.col("page_id")}
    host, target = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    is_revisit = F.coalesce(F.col("original") != F.col("capture"), F.lit(False))
    content_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length("payload"),
    }
    prepared = pages.withColumns(
        {
            **{
                f"{kind}_id": build_record_id(kind)
                for kind in ("request", "response", "metadata")
            },
            "request": F.concat(
                F.lit("GET /"),
                target,
                F.lit(f" HTTP/1.1{_CRLF}"),
                _format_headers({"Host": host}),
                blank_line,
            ),
            "response": F.concat(
                F.lit(f"HTTP/1.1 200 OK{_CRLF}"),
                _format_headers(content_fields),
                blank_line,
                F.when(is_revisit, "").otherwise(F.col("payload")),
            ),
            "metadata": _format_headers(page_id_field),
        }
    )

    request_fields = {"Content-Type": F.lit("application/http; msgtype=request")}
    response_fields = {
        "WARC-Concurrent-To": F.col("request_id"),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("response", "original")),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        **page_id_field,
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    metadata_fields = {
        "WARC-Concurrent-To": F.col("response_id"),
        "Content-Type": F.lit("application/warc-fields"),
    }
    response_type = F.when(is_revisit, "revisit").otherwise("response")
    return prepared.select(
        F.concat_ws(
            2 * _CRLF,
            format_record(F.lit("request"), "request_id", request_fields, "request"),
            format_record(response_type, "response_id", response_fields, "response"),
            format_record(
                F.lit("metadata"), "metadata_id", metadata_fields, "metadata"
            ),
        )
    )


def _format_headers(fields: Mapping[str, Column]) -> Column:
    """Format each non-null field as a ``name: value`` header line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_CRLF))
        for name, value in fields.items()
    )
    return F.concat_ws("", *lines)


def _parse_records(
    chunks: Iterator[bytes],
) -> Iterator[tuple[int, str, str | None, bytes]]:
    """Yield (offset, WARC headers, HTTP headers, payload) from a file split on ``_RECORD_MARKER``."""
    leading_bytes = next(chunks)
    if leading_bytes.strip():
        yield 0, "", None, leading_bytes
    offset = len(leading_bytes)

    for chunk in chunks:
        buffer = bytearray(_RECORD_MARKER) + chunk
        # The marker can also occur inside a record, in which case its chunks are reassembled.
        is_record_start = chunk[1:3] == b"\r\n"
        while (
            is_record_start
            and _BLANK_LINE not in buffer
            and (next_chunk := next(chunks, None)) is not None
        ):
            buffer += _RECORD_MARKER + next_chunk
        start = buffer.find(_BLANK_LINE) + len(_BLANK_LINE)
        headers = _HEADER_FOLD_PATTERN.sub(b" ", buffer[:start])
        length_match = is_record_start and _CONTENT_LENGTH_PATTERN.search(headers)
        end = start + int(length_match[1]) if length_match else 0
        while len(buffer) < end and (next_chunk := next(chunks, None)) is not None:
            buffer += _RECORD_MARKER + next_chunk

        if not length_match or len(buffer) < end or buffer[end:].strip():
            yield offset, "", None, bytes(buffer)
        else:
            http_headers = None
            if _HTTP_CONTENT_TYPE_PATTERN.search(headers):
                separator = _HTTP_HEADER_END_PATTERN.search(buffer, start, end)
                body_start = separator.end() if separator else end
                http_headers = buffer[start:body_start].decode(errors="replace")
                start = body_start
            yield offset, headers.decode(errors="replace"), http_headers, bytes(
                buffer[start:end]
            )
        offset += len(buffer)
