"""Jobs that ingest raw files into staging tables.

Each job reads its files from a deliveries table in ``data_dir`` or from the directory ``raw_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from outyears.operators.reshape import pad_subfunction, unpivot_facts
from outyears.operators.sheets import melt_cells, with_identifier_columns
from outyears.schema import IDENTIFIER_COLUMNS, RELEASE_KEY, VINTAGES
from outyears.sources.csv_files import parse_lookup_rows, split_records
from outyears.sources.deliveries import (
    get_current_files,
    read_csv_editions,
    read_deliveries,
    read_workbooks,
    get_unrecognized_files,
)
from outyears.sources.scratch import create_scratch_dir
from outyears.sources.tables import write_table
from outyears.sources.workbooks import materialize_workbooks

# Normalized column names of the function, department and title lookup tables.
LOOKUP_COLUMNS = (
    "function_code",
    "function_title",
    "subfunction_code",
    "department_code",
    "name_of_agency",
    "crx_account",
    "account_crs",
    "source",
    "bureau_name",
    "public_law_title",
    "notes",
)


def ingest_ledger_workbooks(
    spark: SparkSession,
    data_dir: str | None,
    raw_dir: str | None = None,
    out_dir: str | None = None,
    vintages: range = VINTAGES,
) -> DataFrame:
    """Decode the current workbooks into ``<out_dir>/cells``, with one row per non-empty cell.

    Cells remain strings, preserving leading zeros and malformed values for downstream validation.
    Unrecognized and unreadable files are listed in ``<out_dir>/rejected_files``. There is no
    fallback to an older version of an unreadable file, because its figures have been withdrawn.
    """
    out_dir = out_dir or create_scratch_dir(spark, "workbooks")
    deliveries_df = read_workbooks(spark, data_dir, raw_dir, vintages)
    decoded = materialize_workbooks(get_current_files(deliveries_df))
    write_table(
        decoded.unreadable().union(get_unrecognized_files(deliveries_df)),
        f"{out_dir}/rejected_files",
    )
    cells_df = melt_cells(decoded.lines).select(
        "file_id", "base_year", "budget_type", "sheet_row", "column_name", "cell_text"
    )
    return write_table(cells_df, f"{out_dir}/cells")


def ingest_ledger_csv(
    spark: SparkSession,
    data_dir: str | None,
    raw_dir: str | None = None,
    out_dir: str | None = None,
    vintages: range = VINTAGES,
) -> DataFrame:
    """Load the current CSV editions into ``<out_dir>/facts``, partitioned by release.

    Records with too few or too many fields would assign amounts to the wrong years, so they are
    written unchanged to ``<out_dir>/quarantined_records`` with their file path and record number.
    """
    out_dir = out_dir or create_scratch_dir(spark, "csv")
    files_df = get_current_files(read_csv_editions(spark, data_dir, raw_dir, vintages))
    lines_df, malformed_df = split_records(files_df)
    write_table(malformed_df, f"{out_dir}/quarantined_records")
    facts_df = unpivot_facts(
        pad_subfunction(with_identifier_columns(lines_df, IDENTIFIER_COLUMNS))
    ).select(
        "file_path", "base_year", "budget_type", *IDENTIFIER_COLUMNS, "fy", "amount"
    )
    return write_table(facts_df, f"{out_dir}/facts", RELEASE_KEY)


def ingest_lookup_csv(
    spark: SparkSession, data_dir: str | None, raw_dir: str | None = None
) -> DataFrame:
    """Combine the manually maintained lookup files into one table of string columns.

    Column names are normalized and codes are padded.
    """
    files_df = read_deliveries(spark, data_dir, "lookup_files", raw_dir)
    return parse_lookup_rows(files_df, LOOKUP_COLUMNS, keep=["file_name"])
