"""Stage raw downloads into the data directory used by the checks, reports and models.

Each job reads its files from a deliveries table in ``data_dir``, or from the ``raw_dir`` directory.
"""

import re
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outyears.functions.headers import column_year
from outyears.functions.numbers import dollars
from outyears.operators.columns import COLLISION_MARKER
from outyears.operators.sheets import get_cell_by_name, collect_column_names
from outyears.schema import (
    APPEND_NUMBER_COLUMN,
    INGESTION_COLUMNS,
    IDENTIFIER_COLUMNS,
    RELEASE_KEY,
    TABLE_SCHEMAS,
    TRANSITION_QUARTER,
    VINTAGES,
    YEAR_COLUMN_PATTERN,
    reported_years,
)
from outyears.sources.csv_files import get_lookup_columns, parse_lookup_rows
from outyears.sources.deliveries import (
    get_current_files,
    read_deliveries,
    read_workbooks,
    get_unrecognized_files,
)
from outyears.sources.filesystem import SharedPath
from outyears.sources.scratch import create_scratch_dir
from outyears.sources.tables import (
    read_table,
    table_path,
    write_table_idempotent,
    write_table,
)
from outyears.sources.workbooks import (
    DecodedWorkbooks,
    extract_price_sheet_rows,
    materialize_workbooks,
)
from outyears.sources.xlsx import MAX_ROWS

LOOKUP_FILES = {
    "budget_functions": "functions.csv",
    "department_codes": "departments.csv",
    "title_crosswalk": "crosswalk.csv",
}

# Vintage ranges for three successive incremental loads.
LOAD_VINTAGE_RANGES = (range(2008, 2019), range(2019, 2022), range(2022, 2023))

_LOAD_METADATA_COLUMNS = (*INGESTION_COLUMNS, *RELEASE_KEY, APPEND_NUMBER_COLUMN)


def stage_ledger_lines(
    spark: SparkSession,
    data_dir: str | None,
    raw_dir: str | None = None,
    out_dir: str | None = None,
    vintages: range = VINTAGES,
) -> DataFrame:
    """Union the current workbooks by column name into ``<out_dir>/ledger_lines.parquet``.

    The schema has the standard columns plus any extra identifier and year columns in the files;
    columns missing from a file are null. ``line_id`` is derived from ``file_id`` and
    ``sheet_row``, so it is stable across runs. Unrecognized and unreadable files are listed in
    ``<out_dir>/rejected_files``.
    """
    out_dir = out_dir or create_scratch_dir(spark, "lines")
    deliveries = read_workbooks(spark, data_dir, raw_dir, vintages)
    decoded = materialize_workbooks(get_current_files(deliveries))
    write_table_idempotent(
        decoded.unreadable().union(get_unrecognized_files(deliveries)),
        f"{out_dir}/rejected_files",
    )
    return write_table_idempotent(
        _build_wide_lines(decoded, vintages), table_path(out_dir, "ledger_lines")
    )


def stage_data_folder(
    spark: SparkSession,
    data_dir: str | None,
    raw_dir: str | None = None,
    out_dir: str | None = None,
    vintages: range = VINTAGES,
) -> DataFrame:
    """Stage ledger lines, price sheets and lookup tables into ``out_dir`` using only raw files.

    Staging is idempotent, and a missing lookup file produces an empty table.
    Returns a profile of the output: for each table and string column with any non-null value, the
    row, non-null and distinct counts, and the minimum and maximum values.
    """
    out_dir = out_dir or create_scratch_dir(spark, "data")
    price_files = read_deliveries(spark, data_dir, "deflator_workbooks", raw_dir)
    lookup_files = read_deliveries(spark, data_dir, "lookup_files", raw_dir)
    reference_tables = {"deflator_rows": extract_price_sheet_rows(price_files)}
    reference_tables |= {
        name: _build_lookup_table(lookup_files, name) for name in LOOKUP_FILES
    }
    tables = {
        name: write_table_idempotent(df, table_path(out_dir, name))
        for name, df in reference_tables.items()
    }
    tables["ledger_lines"] = stage_ledger_lines(
        spark, data_dir, raw_dir, out_dir, vintages
    )

    unpivoted_tables = (
        _unpivot_string_columns(df).withColumns(
            {"table_name": F.lit(name), "row_count": F.lit(df.count())}
        )
        for name, df in tables.items()
    )
    non_null_cells = reduce(DataFrame.union, unpivoted_tables).dropna(subset="text")
    row_count = F.col("row_count").cast("bigint").alias("row_count")
    return non_null_cells.groupBy("table_name", "column_name", row_count).agg(
        F.count("*").alias("filled_count"),
        F.count_distinct("text").alias("distinct_count"),
        F.min("text").alias("min_text"),
        F.max("text").alias("max_text"),
    )


def append_new_releases(
    spark: SparkSession,
    data_dir: str | None,
    raw_dir: str | None = None,
    out_dir: str | None = None,
    loads: Sequence[range] = LOAD_VINTAGE_RANGES,
) -> DataFrame:
    """Incrementally load ``<out_dir>/ledger_lines.parquet`` and profile its column completeness.

    Returns a row per release and sheet column, omitting columns that are null in every release.
    Each row has the ``first_load`` that populated the column, the release's non-null count and,
    for year columns, the total in dollars.
    """
    out_dir = out_dir or create_scratch_dir(spark, "appended")
    for vintages in loads:
        append_lines(
            read_workbooks(spark, data_dir, raw_dir, vintages), out_dir, vintages
        )

    lines = read_table(spark, out_dir, "ledger_lines")
    is_year = column_year(F.col("column_name")).isNotNull()
    grouped_cells = _unpivot_string_columns(lines, RELEASE_KEY).groupBy(
        "base_year", "budget_type", "column_name"
    )
    column_stats = grouped_cells.agg(
        F.count("text").alias("cells"), F.sum(dollars(F.col("text"))).alias("sum")
    )
    load_number = F.coalesce(
        *(F.when(F.col("base_year").isin(*v), n) for n, v in enumerate(loads, 1))
    )
    # Vintages written by an earlier run and not covered by these loads are assigned load 0.
    first_load = F.min(F.when(F.col("cells") > 0, F.coalesce(load_number, F.lit(0))))
    profile = column_stats.select(
        "base_year",
        "budget_type",
        "column_name",
        first_load.over(Window.partitionBy("column_name")).alias("first_load"),
        F.col("cells").alias("filled_count"),
        F.when(is_year, F.col("sum")).alias("amount"),
    )
    return profile.dropna(subset="first_load")


def append_lines(deliveries: DataFrame, out_dir: str, vintages: range) -> None:
    """Decode workbooks that have not been ingested yet and append their lines atomically.

    Each append creates a new partition with its own file manifest. It is written to a hidden
    temporary path and then renamed, leaving existing data unchanged.

    Raises:
        ValueError: If a workbook with stored lines was reissued. Appending it would duplicate them.
    """
    spark = deliveries.sparkSession
    path = table_path(out_dir, "ledger_lines")
    partitions = [
        name for name in SharedPath(spark, path).names() if name[0] not in "._"
    ]
    if not all(name.startswith(APPEND_NUMBER_COLUMN) for name in partitions):
        raise FileExistsError(f"{path} was staged at once, and cannot be appended to")
    manifest_paths = [f"{path}/{name}/_files/list" for name in partitions]
    ingested_files = None
    if partitions:
        by_path = spark.read.parquet(*manifest_paths).groupBy("file_path")
        ingested_files = by_path.agg(
            F.max(F.struct("fetched_at", "file_id", "line_count")).alias("last")
        )
        ingested_files = ingested_files.select("file_path", "last.*")
    decoded = materialize_workbooks(get_current_files(deliveries, ingested_files))
    if ingested_files is not None:
        if decoded.files.isEmpty():
            return
        if reissued := decoded.files.join(
            ingested_files.filter("line_count > 0"), "file_path"
        ).head():
            raise ValueError(
                f"{reissued.file_path} was reissued; stage the lines afresh"
            )

    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    write_table(_build_wide_lines(decoded, vintages), temp_path)
    write_table(decoded.files.drop("columns"), f"{temp_path}/_files/list")
    SharedPath(spark, temp_path).move_to(
        SharedPath(spark, f"{path}/{APPEND_NUMBER_COLUMN}={len(partitions) + 1}")
    )


def _build_wide_lines(decoded: DecodedWorkbooks, vintages: range) -> DataFrame:
    source_columns = collect_column_names(decoded.files)
    year_columns = {
        name for name in source_columns if re.fullmatch(YEAR_COLUMN_PATTERN, name)
    }
    year_columns |= {f"x{year}" for year in reported_years(vintages[-1])}
    extra_columns = [
        name
        for name in source_columns
        if name not in {*IDENTIFIER_COLUMNS, TRANSITION_QUARTER, *year_columns}
    ]
    columns = [
        *IDENTIFIER_COLUMNS,
        *extra_columns,
        TRANSITION_QUARTER,
        *sorted(year_columns),
    ]
    lines = decoded.lines.select(
        _line_id().alias("line_id"),
        "base_year",
        "budget_type",
        F.col("fetched_at").alias("received_at"),
        "file_id",
        "sheet_row",
        *(
            get_cell_by_name(name).alias(
                name + COLLISION_MARKER * (name in _LOAD_METADATA_COLUMNS)
            )
            for name in columns
        ),
    )
    if (
        collision := lines.filter("line_id < 0")
        .groupBy("line_id")
        .count()
        .filter("count > 1")
        .head()
    ):
        raise ValueError(
            f"two workbooks give the line id {collision.line_id}; rename one of them"
        )
    return lines


def _line_id() -> Column:
    """Derive a deterministic line ID from ``file_id`` and ``sheet_row``.

    Files numbered sequentially from 0 each get a dedicated range of ``MAX_ROWS`` IDs. Any other
    file ID, such as a path hash, is hashed to a range of negative IDs. Those ranges can overlap,
    although it is unlikely, so the caller checks them for collisions.
    """
    file_id = F.col("file_id")
    hashed_offset = F.pmod(F.xxhash64(file_id), F.lit(2**63 - MAX_ROWS)) + F.lit(
        -(2**63)
    )
    is_sequential = file_id.between(0, 2**63 // MAX_ROWS - 1)
    return F.when(is_sequential, file_id * MAX_ROWS).otherwise(hashed_offset) + (
        F.col("sheet_row") - 1
    )


def _build_lookup_table(lookup_files: DataFrame, table_name: str) -> DataFrame:
    """Parse a lookup table with its standard columns first, then any extra columns in its file."""
    files = lookup_files.filter(F.col("file_name") == LOOKUP_FILES[table_name])
    standard_columns = StructType.fromDDL(TABLE_SCHEMAS[table_name]).names
    return parse_lookup_rows(
        files, list(dict.fromkeys([*standard_columns, *get_lookup_columns(files)]))
    )


def _unpivot_string_columns(df: DataFrame, id_columns: Sequence[str] = ()) -> DataFrame:
    """Unpivot string columns into (``column_name``, ``text``) rows, preserving nulls."""
    string_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in id_columns
    ]
    column_names = F.split(F.lit(" ".join(string_columns)), " ")
    cells = df.selectExpr(
        *id_columns,
        f"posexplode(array(`{'`, `'.join(string_columns)}`)) AS (place, text)",
    )
    return cells.select(
        *id_columns, F.get(column_names, "place").alias("column_name"), "text"
    )
