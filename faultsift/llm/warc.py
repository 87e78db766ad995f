"""Write pages as compressed web archives (WARC), and read archives of any size in parallel.

Tasks open the files through Arrow, which supports shared local directories, HDFS, S3 and GCS.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    least,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from faultsift.llm.frames import look_up
from faultsift.llm.warc_records import (
    BLANK_LINE,
    ArchiveReader,
    CorruptArchiveError,
    WarcRecord,
    encode_record,
)
from faultsift.operators.partitioning import materialize, get_parallelism
from faultsift.session import ship_package
from faultsift.sources import storage

# Extension header that stores the page ID.
PAGE_ID_HEADER = "WARC-Page-ID"
# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BATCH_BYTES = 8 << 20
_BUFFER_BYTES = 1 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a qualified Hadoop path (not percent-encoded)."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _encode_header_value(value: object) -> str | None:
    """Percent-encode spaces, line breaks and other characters that are unsafe in a header."""
    return None if value is None else quote(str(value), safe=string.punctuation)


def _encode_page_record(
    page: dict, original: dict | None, payload: bytes, date: str
) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()

    def make_record_id(capture: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((capture['id'], capture['url'], digest, date))).urn}>"

    def make_target_uri(capture: dict) -> str:
        return _encode_header_value(capture["url"] or "about:blank")

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": make_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_HEADER: _encode_header_value(page["id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if not original:
        return encode_record(headers, http_head + payload)
    headers |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": make_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(headers, http_head)


def _write_partition(
    output_dir: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition via a hidden temp file, so a failed attempt leaves no partial archive."""
    if (first_batch := next(batches, None)) is None:
        return
    fs, output_dir = _resolve_filesystem(output_dir)
    temp_path = f"{output_dir}/_attempt-{uuid.uuid4().hex}"
    n_written = 0
    with fs.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as archive:
        for batch in chain([first_batch], batches):
            for row in zip(batch["page"], batch["original"], batch["payload"]):
                archive.write(
                    _encode_page_record(*(value.as_py() for value in row), date)
                )
            n_written += len(batch)
    fs.move(
        temp_path, f"{output_dir}/part-{TaskContext.get().partitionId():05d}.warc.gz"
    )
    yield pa.record_batch({"records": [n_written]})


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> int:
    """Write one record per row to a new directory, one archive per task; return the record count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID
    gets the response record and the others get revisit records without a payload. Duplicate rows
    each get a record of the same type. A null payload is written as empty, a null or empty URL as
    `about:blank`, and a null ID sorts first and has no header. The directory appears only once it
    is complete.

    Args:
        date: The capture time to record. Defaults to the current time.
    """
    spark = pages_df.sparkSession
    storage.require_absent(spark, output_dir)
    ship_package(spark)
    url = make_valid_utf8(url_column).alias("url")
    captures_df = pages_df.select(
        struct(col(id_column).alias("id"), url).alias("page"),
        coalesce(col(payload_column).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    originals_df = materialize(
        captures_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
    )
    row_weight = 2 + coalesce(octet_length("original.url"), lit(0)) / 32
    lookup_size = originals_df.agg(F.sum(row_weight)).first()[0] or 0
    is_revisit = ~col("original.id").eqNullSafe(col("page.id"))
    records_df = look_up(
        captures_df, originals_df, "content", "left", spread_by="page", size=lookup_size
    ).select("page", when(is_revisit, col("original")).alias("original"), "payload")
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    with storage.publishing(spark, output_dir) as staging_dir:
        storage.make_folder(spark, staging_dir)
        write = partial(
            _write_partition, storage.qualify_path(spark, staging_dir), timestamp
        )
        return (
            records_df.mapInArrow(write, "records long")
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def _record_to_row(path: str, record: WarcRecord) -> dict:
    headers = record.headers
    http_head = None
    payload = record.block
    if headers.get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(BLANK_LINE)
        http_head = head.decode("latin-1")
    return {
        "path": path,
        "offset": record.start,
        "length": record.stop - record.start,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "http_head": http_head,
        "payload": payload,
    }


def _read_range(
    path: str, size: int, start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    fs, fs_path = _resolve_filesystem(path)
    rows, buffered_bytes = [], 0
    with io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES) as file:
        try:
            for record in ArchiveReader(file, size).records(start, stop):
                rows.append(_record_to_row(path, record))
                buffered_bytes += len(record.block) + record.stop - record.start
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}: {error}") from None
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for byte_range in batch.to_pylist():
            yield from _read_range(**byte_range)


def read_warc(spark: SparkSession, path: str, split_bytes: int = 32 << 20) -> DataFrame:
    """Read the `.warc.gz` files at or under a path, one row per record.

    Files are split into byte ranges. Each task scans its range for the gzip magic bytes, decodes
    each candidate to confirm a record boundary, and reads the records that start inside the range.
    Every record is therefore read exactly once, regardless of `split_bytes`. A corrupt or truncated
    file fails the job; an empty file or directory yields no rows.

    Columns: `path`, `offset` and `length` of the gzip member; `record_type`, `record_id`,
    `refers_to` and `url`; all `headers` by lowercase name; `http_head`, null unless the block is
    an HTTP message; and `payload`, the rest of the block as stored, which is empty for a revisit.
    """
    if split_bytes < 1:
        raise ValueError(f"split_bytes must be positive, not {split_bytes}")
    ship_package(spark)
    files_df = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    size = col("size")
    step = lit(split_bytes).cast("long")
    ranges_df = (
        files_df.select("path", col("length").alias("size"))
        .where(size > 0)
        .withColumn("start", explode_outer(sequence(lit(0), size - 1, step)))
        .withColumn("stop", least(col("start") + step, size))
    )
    total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        get_parallelism(spark), total_bytes // max(split_bytes, _BUFFER_BYTES)
    )
    return ranges_df.repartition(n_partitions).mapInArrow(
        _read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )
