import gzip
import hashlib
import io
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from outyears.llm.queries import warc_round_trip
from outyears.llm.warc import (
    resolve_archived_pages,
    list_archives,
    read_archives,
    write_archives,
)
from outyears.llm.warc_records import (
    compute_labelled_digest,
    serialize_record,
    read_records,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import assert_matches_sql, documents, make_edge_case_rows

# Synthetic page content that mimics a WARC record boundary.
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        *make_edge_case_rows(),
        (200, FAKE_WARC_RECORD, None, "http://x.example/é a\r\nWARC-Type: metadata"),
    ]
    column_mapping = {"doc_id": "page_id", "text": "html", "source": "url"}
    return documents(spark, rows).withColumnsRenamed(column_mapping)


def resource(block: bytes, **fields: str) -> bytes:
    return serialize_record({"WARC-Type": "resource", **fields}, block, level=6)


def test_sample_pages_match_reference_sql(spark, small_dir):
    input_pages = pq.read_table(f"{small_dir}/pages.parquet")
    assert_matches_sql(
        warc_round_trip(spark, small_dir), "warc_round_trip", pages=input_pages
    )


def test_edge_case_pages_round_trip_byte_for_byte(spark, pages, tmp_path):
    archive_dir = tmp_path / "a crawl"
    records = read_archives(write_archives(pages, str(archive_dir)))
    input_pages = pages.select("page_id", "html").toArrow()
    assert_matches_sql(
        resolve_archived_pages(records), "warc_round_trip", pages=input_pages
    )
    payloads = set(collect_rows(records.filter("record_type = 'response'"), "payload"))
    assert payloads == {
        ((html or "").encode(),) for (html,) in collect_rows(pages, "html")
    }

    for load in (False, True):
        actual = read_archives(list_archives(spark, str(archive_dir), load))
        assert_same_rows(
            collect_rows(actual.drop("path")), collect_rows(records.drop("path"))
        )
    for archive in archive_dir.iterdir():
        assert gzip.decompress(archive.read_bytes()).startswith(b"WARC/1.1\r\n")
    with pytest.raises(FileExistsError):
        write_archives(pages, str(archive_dir))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(pages, tmp_path):
    archives = write_archives(pages, str(tmp_path), min_revisit_bytes=1)
    resolved_pages = resolve_archived_pages(read_archives(archives))
    revisits = collect_rows(
        resolved_pages.filter("record_type = 'revisit'"), "page_id", "refers_to"
    )
    assert_same_rows(revisits, [(101, -5), (102, -5), (102, -5), (None, -5)])


def test_reads_records_of_varying_sizes_with_correct_offsets():
    blocks = [
        random.Random(size).randbytes(size)
        for size in (0, 1, 16_200, 16_384, 300_000, 2)
    ]
    members = list(map(resource, blocks))
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [(record.payload, record.error) for record in records] == [
        (b, None) for b in blocks
    ]
    assert [record.offset for record in records] == [
        sum(map(len, members[:n])) for n in range(6)
    ]


# These records are intentionally corrupted.
@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (resource(b"cut off" * 50)[:-30], "unreadable gzip member"),
        (resource(b"checksum")[:-8] + bytes(8), "unreadable gzip member"),
        (b"not gzip \x1f\x8b\x08\xff at all", "unreadable gzip member"),
        (gzip.compress(b"<html>"), "no WARC version line"),
        (
            gzip.compress(b"WARC/1.0\r\nContent-Length: 2\r\n\r\nabc\r\n\r\n"),
            "Content-Length",
        ),
        (
            gzip.compress(gzip.decompress(resource(b"abc")).replace(b"abc", b"abd")),
            "block-digest",
        ),
        (
            resource(
                b"abc", **{"WARC-Payload-Digest": compute_labelled_digest(b"abd")}
            ),
            "payload-digest",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_corrupt_record_and_continues(damaged, error):
    first, corrupt, last = read_records(
        io.BytesIO(resource(b"first") + damaged + resource(b"last"))
    )
    assert (first.payload, first.error, last.payload, last.error) == (
        b"first",
        None,
        b"last",
        None,
    )
    assert error in corrupt.error


def test_reads_folded_headers_and_hex_digests_from_other_writers():
    digest = hashlib.sha256(b"abc").hexdigest()
    text = f"WARC/1.0\r\nwarc-block-digest:\r\n  sha256:{digest}\r\ncontent-length: 3\r\n\r\nabc"
    [record] = read_records(io.BytesIO(gzip.compress(text.encode() + b"\r\n\r\n")))
    assert (record.payload, record.error) == (b"abc", None)


def test_resolving_pages_fails_on_corrupt_archive(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(resource(b"cut off for the test")[:-5])
    with pytest.raises(PySparkException, match="unreadable gzip member"):
        resolve_archived_pages(read_archives(list_archives(spark, str(tmp_path))))


def test_handles_empty_table(pages, tmp_path):
    assert resolve_archived_pages(
        read_archives(write_archives(pages.limit(0), str(tmp_path)))
    ).isEmpty()
