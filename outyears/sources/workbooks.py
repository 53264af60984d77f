"""Parallel decoding of xlsx workbooks, one file at a time per task.

Python only extracts the raw cell text. Column naming, alignment and parsing are done in Spark.
"""

from collections.abc import Iterator
from itertools import islice
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from outyears.functions.text import base_name
from outyears.operators.sheets import with_column_names
from outyears.sources import xlsx
from outyears.sources.scratch import materialize

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

# Split long sheets into blocks so that Spark row size does not grow with file size.
LINES_PER_BLOCK = 500
LINES_PER_BATCH = 2_000

_LINE_TYPE = pa.struct([("sheet_row", pa.int32()), ("cells", pa.list_(pa.string()))])
_BLOCK_SCHEMA = pa.schema(
    [
        ("block", pa.int32()),
        ("reason", pa.string()),
        ("line_count", pa.int64()),
        ("header", pa.list_(pa.string())),
        ("lines", pa.list_(_LINE_TYPE)),
    ]
)


class DecodedWorkbooks(NamedTuple):
    """Materialized workbooks. Both DataFrames keep all delivery columns except ``content``.

    Attributes:
        files: One row per file: its ``columns`` and ``line_count``, or a ``reason`` if unreadable.
        lines: One packed line (see ``operators.sheets``) per data row below the header.
    """

    files: DataFrame
    lines: DataFrame

    def unreadable(self) -> DataFrame:
        return self.files.dropna(subset="reason").select(
            "file_id", "file_path", "reason"
        )


def decode_workbooks(
    files: DataFrame,
    width: int | None = None,
    header_within: int | None = None,
    with_lines: bool = True,
) -> DataFrame:
    """Decode the first sheet of each file's ``content`` into blocks, keeping the other columns.

    Every file produces ``block`` 0, and long sheets produce additional blocks. ``header`` is the
    first non-empty row, ``lines`` holds the data rows, and ``line_count`` is their total for the
    whole sheet. An unreadable file gets an error ``reason`` instead and does not fail the job.

    Args:
        width: Maximum number of columns to read, starting at column A.
        header_within: Skip leading rows until one has a value in this many initial columns.
        with_lines: If false, validate and count the lines but omit them from the output.
    """
    passthrough = files.drop("content").schema
    read_sheet = xlsx.read_first_sheet

    def iter_blocks(content: bytes) -> Iterator[dict]:
        rows, count, max_width, reason = read_sheet(content, width, header_within)
        if not count:
            yield {
                "block": 0,
                "reason": reason,
                "line_count": None if reason else 0,
                "lines": [],
            }
            return
        _, header = next(rows)
        metadata = {
            "line_count": count - 1,
            "header": header + [None] * (max_width - len(header)),
        }
        for block_index in range(
            max(ceil((count - 1) / LINES_PER_BLOCK) * with_lines, 1)
        ):
            lines = list(islice(rows, LINES_PER_BLOCK * with_lines))
            yield {**metadata, "block": block_index, "lines": lines}

    def build_batch(
        batch: pa.RecordBatch, file_indices: list[int], blocks: list[dict]
    ) -> pa.RecordBatch:
        file_rows = batch.select(passthrough.names).take(file_indices)
        decoded = pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)
        return pa.record_batch(
            file_rows.columns + decoded.columns, passthrough.names + _BLOCK_SCHEMA.names
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_indices, blocks, buffered_rows = [], [], 0
            for file_index, content in enumerate(batch["content"]):
                for block in iter_blocks(content.as_py() or b""):
                    file_indices.append(file_index)
                    blocks.append(block)
                    buffered_rows += len(block["lines"]) + 1
                    if buffered_rows >= LINES_PER_BATCH:
                        yield build_batch(batch, file_indices, blocks)
                        file_indices, blocks, buffered_rows = [], [], 0
            if blocks:
                yield build_batch(batch, file_indices, blocks)

    return files.mapInArrow(
        decode_batches, StructType([*passthrough, *from_arrow_schema(_BLOCK_SCHEMA)])
    )


def materialize_workbooks(files: DataFrame) -> DecodedWorkbooks:
    """Decode the files once and write the result to shared storage for downstream reuse."""
    blocks = with_column_names(decode_workbooks(files), F.col("header"))
    # A null ``sheet_row`` marks a file-level row, so file and line rows are written in one pass.
    lines = F.col("lines")
    with_file_row = F.when(F.col("block") == 0, F.array_prepend(lines, None)).otherwise(
        lines
    )
    rows = blocks.select("*", F.inline(with_file_row)).drop("block", "header", "lines")
    materialized = materialize(rows, "workbooks")
    is_file_row = F.col("sheet_row").isNull()
    return DecodedWorkbooks(
        materialized.where(is_file_row).drop("sheet_row", "years", "cells"),
        materialized.where(~is_file_row).drop("reason", "line_count"),
    )


def extract_sheet_headers(blocks: DataFrame) -> DataFrame:
    """Return ``position`` (A is 1), ``column_name`` and ``header_text`` per file and column."""
    first_blocks = with_column_names(blocks.where(F.col("block") == 0), F.col("header"))
    columns = first_blocks.select(
        "*", F.posexplode_outer("columns").alias("index", "column_name")
    )
    return (
        columns.where(F.col("column_name").isNotNull())
        .withColumns(
            {"position": F.col("index") + 1, "header_text": F.get("header", "index")}
        )
        .drop("index", "columns", "years", *_BLOCK_SCHEMA.names)
    )


def extract_price_sheet_rows(files: DataFrame) -> DataFrame:
    """Extract columns A to D of GDP and price index workbooks into the ``deflator_rows`` schema.

    The sheets start with merged title cells, so columns are selected by position. Data starts below
    the first row with a value in A to C. The vintage is the year prefix of the file name. An
    unreadable file fails the job, because an entire vintage's prices would be missing.
    """
    blocks = decode_workbooks(
        files.select("file_path", "content"), width=4, header_within=3
    )
    vintage = F.regexp_extract(base_name(F.col("file_path")), "^[0-9]{4}", 0).try_cast(
        "int"
    )
    read_error = F.raise_error(F.concat_ws(": ", "file_path", "reason"))
    lines = F.when(F.col("reason").isNull(), F.col("lines")).otherwise(read_error)
    return blocks.select("file_path", F.inline(lines)).select(
        (vintage.cast("bigint") * xlsx.MAX_ROWS + F.col("sheet_row")).alias("row_id"),
        vintage.alias("table_base_year"),
        "sheet_row",
        *(
            F.get("cells", index).alias(f"col_{letter}")
            for index, letter in enumerate("abcd")
        ),
    )
