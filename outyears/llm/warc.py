"""Write web pages to WARC archives and read them back.

Payloads are deduplicated: each is stored once, in the ``response`` record of the page with the
lowest ID. Other pages with the same payload get a ``revisit`` record that refers to it.

Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Every row produces a
record. Duplicate rows produce identical records, and a row with a null ID becomes a revisit if a
page with an ID has the same payload. Other columns are ignored. An empty table produces no
archives, and reading no archives produces no records.
"""

import io
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from outyears.llm.tasks import slices
from outyears.llm.warc_records import (
    HTTP_RESPONSE_CONTENT_TYPE,
    compute_labelled_digest,
    serialize_record,
    read_records,
)
from outyears.operators.joins import null_safe_join
from outyears.sources.filesystem import SharedPath, resolve_filesystem
from outyears.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"

# Maps output columns to the WARC header fields they are read from.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "date": "warc-date",
    "url": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "page_id": PAGE_ID_FIELD.lower(),
}
_RECORD_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64()}
    | dict.fromkeys(HEADER_COLUMNS, pa.string())
    | {"payload": pa.binary(), "error": pa.string()}
)
_BATCH_BYTES = 2**22
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 6,
) -> DataFrame:
    """Write rows of ``page_id``, ``url`` and ``html`` to a new or empty folder, one file per task.

    Each file is written under a temporary name and renamed when complete, and a retried task uses
    the same final name. Executors must be able to access the folder through PyArrow.

    Args:
        min_revisit_bytes: Payloads smaller than this are not deduplicated.
        captured_at: Capture time of all records. Defaults to now.
        compression_level: The gzip compression level.

    Returns:
        The ``path`` of each archive and its number of ``records``.
    """
    target = SharedPath(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    root_uri = target.qualified()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slices(batch["payload"])
        )
        members = (
            _build_gzip_member(page, date, compression_level)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        if (first := next(members, None)) is None:
            return
        task = TaskContext.get()
        filename = f"part-{task.partitionId():05}.warc.gz"
        fs, output_dir = resolve_filesystem(root_uri)
        fs.create_dir(output_dir)
        temp_path = f"{output_dir}/.{filename}.{task.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as archive:
            n_records = sum(1 for _ in map(archive.write, chain([first], members)))
        fs.move(temp_path, f"{output_dir}/{filename}")
        yield pa.record_batch(
            {"path": [f"{root_uri}/{filename}"], "records": [n_records]}
        )

    annotated_pages = _with_original_page(pages, min_revisit_bytes)
    return materialize(
        annotated_pages.mapInArrow(write_partition, "path string, records long"),
        "archives",
    )


def list_archives(
    spark: SparkSession, folder: str, include_content: bool = False
) -> DataFrame:
    """List the ``path`` of each archive under a folder, recursively.

    Args:
        include_content: Also load each file's ``content``, for storage that only Spark can access.
            Each file must then fit in a task's memory.
    """
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    return (
        reader.format("binaryFile")
        .load(folder)
        .select("path", *["content"] * include_content)
    )


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the listed archives into one row per record. Each archive is streamed by one task.

    Returns:
        ``path``, byte ``offset``, the ``HEADER_COLUMNS``, the stored ``payload`` and an ``error``,
        which is null unless the record's compression, framing or digests are invalid.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (archive for batch in batches for archive in batch.to_pylist()):
            for row in _iter_record_rows(**archive):
                rows.append(row)
                buffered_bytes += len(row["payload"] or b"") + 512
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    if "content" in archives.columns:
        archives = archives.select("path", "content")
    else:
        archives = archives.select("path").repartition(max(archives.count(), 1))
    return archives.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def resolve_archived_pages(records: DataFrame) -> DataFrame:
    """Resolve revisits to their responses. A corrupt record or dangling revisit raises an error.

    Returns:
        One row per response or revisit: ``page_id``, the full payload's ``payload_bytes`` and
        unprefixed ``payload_digest``, ``record_type``, and the page a revisit ``refers_to``.
    """
    corrupt_error = F.raise_error(
        F.format_string("%s at byte %d: %s", "path", "offset", "error")
    )
    record_type = F.when(F.col("error").isNull(), F.col("record_type")).otherwise(
        corrupt_error
    )
    headers = records.select(
        F.col("page_id").cast("long"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        record_type.alias("record_type"),
        F.coalesce("refers_to", "record_id").alias("response"),
    )
    headers = materialize(headers, "records")
    responses = headers.where(F.col("record_type") == "response")
    targets = responses.groupBy("response").agg(
        F.min("page_id").alias("refers_to"), F.min("payload_bytes").alias("full_bytes")
    )
    dangling_error = F.raise_error(
        F.format_string("no response %s for its revisit", "response")
    )
    revisits = headers.where(F.col("record_type") == "revisit")
    revisits = null_safe_join(revisits, targets, ["response"], "left")
    revisits = revisits.withColumn(
        "payload_bytes", F.coalesce("full_bytes", dangling_error)
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop(
        "response", "full_bytes"
    )


def _with_original_page(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the canonical page, as ``original``, to each page whose payload is deduplicated."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.col("url").cast("string"), F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content_key"),
    )
    canonical_page = F.min(
        F.struct(F.col("page_id").isNull().alias("last"), "page_id", "url")
    )
    originals = (
        hashed_pages.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content_key")
        .agg(canonical_page.alias("original"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
    )
    return hashed_pages.join(
        materialize(originals.drop("pages"), "originals"), "content_key", "left"
    )


def _build_gzip_member(page: dict, date: str, compression_level: int) -> bytes:
    payload = page["payload"]
    original = page["original"] or page
    is_revisit = original["page_id"] != page["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page, page["content_key"], date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation),
        "WARC-Payload-Digest": compute_labelled_digest(payload),
        "Content-Type": HTTP_RESPONSE_CONTENT_TYPE,
    }
    if page["page_id"] is not None:
        fields[PAGE_ID_FIELD] = page["page_id"]
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(original, page["content_key"], date)
        fields["WARC-Refers-To-Target-URI"] = quote(
            original["url"], safe=string.punctuation
        )
        fields["WARC-Refers-To-Date"] = date
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    return serialize_record(fields, block, compression_level)


def _make_record_id(page: dict, content_key: str, date: str) -> str:
    name = f"{page['url']} {page['page_id']} {content_key} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _iter_record_rows(path: str, content: bytes | None = None) -> Iterator[dict]:
    if content is None:
        fs, fs_path = resolve_filesystem(path)
        stream = fs.open_input_file(fs_path)
    else:
        stream = io.BytesIO(content)
    with io.BufferedReader(stream, 2**20) as buffered:
        for record in read_records(buffered):
            header = {
                name: record.fields.get(field) for name, field in HEADER_COLUMNS.items()
            }
            body = {
                "offset": record.offset,
                "payload": record.payload,
                "error": record.error,
            }
            yield {"path": path, **header, **body}
