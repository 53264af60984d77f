"""Parse CSV files with differing headers as text and align them by column name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outyears.functions.delimited import (
    csv_fields,
    extract_csv_header,
    split_csv_records,
    parse_field_values,
    split_raw_fields,
)
from outyears.operators.columns import prevent_filter_pushdown, pad_code_columns
from outyears.operators.sheets import (
    get_cell_by_name,
    collect_column_names,
    with_column_names,
)
from outyears.sources.scratch import materialize


def split_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into records and fields, materializing the result to avoid re-parsing.

    Returns:
        A pair of DataFrames: the valid data records as packed lines (see ``operators.sheets``),
        and the malformed records, whose field count differs from the header's, with their raw text.
    """
    parsed = _parse_records(files).withColumn(
        "fields", prevent_filter_pushdown(split_raw_fields(F.col("record")))
    )
    is_malformed = F.size("fields") != F.size("columns")
    records = materialize(
        parsed.withColumn("record", F.when(is_malformed, F.col("record"))), "records"
    )
    malformed_records = records.filter(F.col("record").isNotNull()).select(
        "file_path",
        F.col("sheet_row").alias("record_number"),
        F.size("fields").alias("field_count"),
        F.size("columns").alias("header_field_count"),
        "record",
    )
    valid_records = records.filter(F.col("record").isNull())
    lines = valid_records.withColumn("cells", parse_field_values(F.col("fields")))
    return lines.drop("record", "fields"), malformed_records


def parse_lookup_rows(
    files: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse manually maintained lookup files into one table of ``columns``, with codes padded.

    Columns missing from a file are null. A record is dropped if all of its file's named columns
    are null, including those not in ``columns``.

    Args:
        keep: Columns of ``files`` to pass through as the leading output columns.
    """
    lines = _parse_records(files, named_only=True).withColumn(
        "cells", csv_fields(F.col("record"))
    )
    named_values = F.zip_with(
        "columns", "cells", lambda name, cell: F.when(name.isNotNull(), cell)
    )
    non_empty = lines.filter(F.size(F.array_compact(named_values)) > 0)
    return pad_code_columns(
        non_empty.select(*keep, *(get_cell_by_name(c).alias(c) for c in columns))
    )


def get_lookup_columns(files: DataFrame) -> list[str]:
    """Return the normalised names of the columns that have a header."""
    return collect_column_names(_attach_header(files, named_only=True))


def _attach_header(files: DataFrame, named_only: bool) -> DataFrame:
    with_header = files.withColumn(
        "header", csv_fields(extract_csv_header(F.col("content").cast("string")))
    )
    with_names = with_column_names(with_header, F.col("header"))
    if named_only:
        names = F.zip_with(
            "header", "columns", lambda text, name: F.when(text.isNotNull(), name)
        )
        with_names = with_names.withColumn("columns", names)
    return with_names.drop("header")


def _parse_records(files: DataFrame, named_only: bool = False) -> DataFrame:
    """Return one row per data ``record``, numbered by ``sheet_row`` (the header is row 1)."""
    exploded = F.posexplode(split_csv_records(F.col("content").cast("string"))).alias(
        "index", "record"
    )
    data_records = (
        _attach_header(files, named_only)
        .select("*", exploded)
        .filter(F.col("index") > 0)
    )
    return data_records.withColumn("sheet_row", F.col("index") + 1).drop(
        "content", "index"
    )
