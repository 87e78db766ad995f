import gzip
import io
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from faultsift.llm.warc import read_warc, write_warc
from faultsift.llm.warc_records import ArchiveReader, CorruptArchiveError, encode_record
from faultsift.sources.tables import from_rows
from tests.llm.building import prose, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def stored(block):
    """Encode a record at compression level 0, so nested gzip members appear verbatim in the file."""
    return gzip.compress(gzip.decompress(encode_record({}, block)), 0)


def read_blocks_by_range(content, split_bytes):
    reader = ArchiveReader(io.BytesIO(content), len(content))
    ranges = (
        (start, min(start + split_bytes, len(content)))
        for start in range(0, len(content), split_bytes)
    )
    return [
        record.block for start, stop in ranges for record in reader.records(start, stop)
    ]


@pytest.mark.parametrize("step", [1, 2, 7, 100, 10**6])
def test_each_record_is_read_exactly_once_for_any_split_size(step):
    nested_archive = encode_record({"WARC-Type": "resource"}, b"nested") * 3
    blocks = [
        b"",
        b"plain",
        b"\x1f\x8b\x08" * 5,
        nested_archive,
        gzip.compress(b"other"),
        b"\r\n\r\nWARC/1.1\r\n",
    ]
    assert read_blocks_by_range(b"".join(map(stored, blocks)), step) == blocks


def test_large_nested_archive_is_not_parsed_as_records():
    rng = random.Random(0)
    nested_archive = b"".join(
        encode_record({}, rng.randbytes(3000)) for _ in range(100)
    )
    content = (
        encode_record({}, b"first")
        + stored(nested_archive)
        + encode_record({}, b"last")
    )
    assert content.count(b"\x1f\x8b\x08") > 50
    assert read_blocks_by_range(content, 20_000) == [b"first", nested_archive, b"last"]


@pytest.mark.parametrize("step", [5, 150, 10**6])
def test_corrupt_archive_always_raises(step):
    # Synthetic archives, deliberately corrupted.
    record = encode_record({}, b"some text")
    multi_record_member = gzip.compress(gzip.decompress(record) * 2)
    bad_checksum = record[:-6] + bytes([record[-6] ^ 1]) + record[-5:]
    for corrupted in (record[:-3], b"junk", bad_checksum, multi_record_member):
        for content in (
            corrupted + record,
            record * 4 + corrupted + record,
            record * 4 + corrupted,
        ):
            with pytest.raises(CorruptArchiveError):
                read_blocks_by_range(content, step)


def test_pages_round_trip_and_duplicates_refer_to_max_page_id(
    spark, tmp_path, either_join
):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [(n, f"http://a/{n}", large_html) for n in range(40)] + [
        (39, "http://a/39", large_html)
    ]
    rows += [
        (None, "", large_html),
        (50, "http://b", small_html),
        (51, None, small_html),
        (52, None, None),
    ]
    rows += [
        (53, "http://é/a b\r\nWARC-Type: forged", ""),
        (54, "http://c", prose(0, 100_000)),
    ]
    archive_dir = tmp_path / "a b%20c"
    date = datetime(2024, 5, 6, tzinfo=UTC)
    pages = with_conflicting_columns(
        from_rows(spark, rows, PAGES_SCHEMA), "payload", "content"
    )
    assert write_warc(pages, str(archive_dir), date=date) == len(rows)
    assert all(
        gzip.decompress(f.read_bytes()).startswith(b"WARC/1.1\r\n")
        for f in archive_dir.iterdir()
    )

    records = read_warc(spark, str(archive_dir), split_bytes=1000).collect()
    assert sorted(records) == sorted(read_warc(spark, str(archive_dir)).collect())
    responses = {row.record_id: row for row in records if row.record_type == "response"}
    actual = Counter()
    for row in records:
        response = responses[row.refers_to or row.record_id]
        assert (
            row.headers["warc-payload-digest"]
            == response.headers["warc-payload-digest"]
        )
        assert row.headers["warc-date"] == "2024-05-06T00:00:00Z"
        assert row.record_type == "response" or (row.record_type, row.payload) == (
            "revisit",
            b"",
        )
        page_ids = (
            record.headers.get("warc-page-id", "None") for record in (row, response)
        )
        actual[*page_ids, response.payload] += 1
    assert actual == Counter(
        (
            str(page_id),
            str(39 if html == large_html else page_id),
            (html or "").encode(),
        )
        for page_id, _, html in rows
    )
    assert "http://%C3%A9/a%20b%0D%0AWARC-Type:%20forged" in {
        row.url for row in records
    }
    with pytest.raises(FileExistsError):
        write_warc(pages, str(archive_dir))


def test_empty_input_empty_file_and_truncated_file(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    assert write_warc(from_rows(spark, [], PAGES_SCHEMA), str(archive_dir)) == 0
    assert read_warc(spark, str(archive_dir)).count() == 0
    (archive_dir / "empty.warc.gz").touch()
    assert read_warc(spark, str(archive_dir)).count() == 0
    # A synthetic archive, deliberately truncated.
    (archive_dir / "cut.warc.gz").write_bytes(encode_record({}, b"text")[:-1])
    with pytest.raises(PythonException, match="cut.warc.gz"):
        read_warc(spark, str(archive_dir)).count()
