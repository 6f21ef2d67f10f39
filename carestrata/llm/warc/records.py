"""Read WARC files (ISO 28500) into one row per record and parse the records into columns."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.llm.common.batches import SLICE_BYTES, map_partitions

_BLANK_LINE = "\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at `path`, returning each record's source `path` and raw `record` bytes.

    A task holds one file (at most 2 GB) in memory and decompresses it record by record. Corrupt files raise an error.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for records in _iter_record_batches(content.as_py(), file_path):
                    yield pa.record_batch(
                        {"path": [file_path] * len(records), "record": records}
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_partitions(files, extract_records, "path string, record binary")


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse each `record` into WARC fields, `http_status`, `http_headers` (one element per line) and `payload` bytes.

    Missing or unparseable fields are null, so a null, empty or malformed record produces a row of nulls.
    """
    record = F.col("record").cast("binary")
    with_headers = raw_records.select(
        record.alias("record"),
        *(
            F.substring_index(record.cast("string"), _BLANK_LINE, n)
            .cast("binary")
            .alias(f"head_{n}")
            for n in (1, 2)
        ),
    )

    def strip_headers(source_col: str, headers_col: str) -> Column:
        return F.substr(source_col, F.length(headers_col) + len(_BLANK_LINE) + 1)

    sections = with_headers.select(
        _unfold_headers(F.col("head_1")).alias("warc"),
        _unfold_headers(strip_headers("head_2", "head_1")).alias("http"),
        strip_headers("record", "head_2").alias("payload"),
    )
    warc = F.col("warc")
    status = F.regexp_extract("http", r"^HTTP/\S+ +(\d{3})", 1).try_cast("int")
    return sections.select(
        get_header(warc, "WARC-Record-ID").alias("record_id"),
        F.lower(get_header(warc, "WARC-Type")).alias("warc_type"),
        F.btrim(get_header(warc, "WARC-Target-URI"), F.lit("<>")).alias("target_uri"),
        F.try_to_timestamp(get_header(warc, "WARC-Date")).alias("warc_date"),
        get_header(warc, "WARC-Refers-To").alias("refers_to"),
        get_header(warc, "WARC-Payload-Digest").alias("payload_digest"),
        get_header(warc, "WARC-Truncated").alias("truncated"),
        status.alias("http_status"),
        F.when(
            status.isNotNull(), F.regexp_extract_all("http", F.lit(r"\n([^\r\n]+)"), 1)
        ).alias("http_headers"),
        F.when(status.isNotNull(), F.col("payload")).alias("payload"),
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching `name` (case-insensitive), or null if there is none."""
    return F.get(
        F.regexp_extract_all(headers, F.lit(rf"(?imd)^{name}:[ \t]*+([^\r\n]*\S)"), 1),
        0,
    )


def _unfold_headers(headers: Column) -> Column:
    return F.regexp_replace(
        F.make_valid_utf8(headers.cast("string")), r"\r\n[ \t]+", " "
    )


def _iter_record_batches(content: bytes, file_path: str) -> Iterator[list[bytes]]:
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    batch, batch_bytes, headers = [], 0, b""
    while line := stream.readline():
        if line.strip():
            headers += line
        elif headers:
            length_match = _CONTENT_LENGTH.search(headers)
            block = stream.read(int(length_match[1])) if length_match else b""
            if (
                not headers.startswith(b"WARC/")
                or not length_match
                or len(block) < int(length_match[1])
            ):
                break
            batch.append(headers + line + block)
            batch_bytes = batch_bytes + len(batch[-1])
            headers = b""
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if headers:
        raise ValueError(
            f"{file_path} holds a damaged record that starts with {headers[:60]!r}"
        )
    if batch:
        yield batch
