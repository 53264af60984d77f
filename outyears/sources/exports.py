"""Timestamped CSV exports."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from outyears.functions.delimited import NULL_MARKER
from outyears.functions.numbers import as_plain_text
from outyears.schema import PRICE_PREFIXES
from outyears.settings import ExportOptions
from outyears.sources.filesystem import SharedPath
from outyears.sources.scratch import create_scratch_dir

# Legacy export headers, where they differ from the column names used here.
DOTTED_HEADERS = {
    "budget_type": "budget.type",
    "base_year": "base.year",
    "current_year_math": "current.year.math",
    "enacted_category": "enacted.category",
    "national_defense_yes_or_no": "national.defense.yes.or.no",
    "bca_revised_defense_category": "BCA.revised.defense.category",
    "bca_original_security_category": "BCA.original.security.category",
    "fy": "FY",
    "table_base_year": "table.base.year",
    "index_base_year": "index.base.year",
    "amount_gdp": "amount.gdp",
}

_CSV_OPTIONS = {
    "header": True,
    "nullValue": NULL_MARKER,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(
    df: DataFrame, name: str, options: ExportOptions, single_file: bool = False
) -> str | None:
    """Write ``<name>_Updated.<date>.<time>.csv`` and return its path, or None if export is off.

    The export is a directory of part files written in parallel, each with a header. Pass
    ``single_file`` for an inherently small dataset, such as a price series, to get one plain
    file. An existing export with the same name is never overwritten.
    """
    if not options.enabled:
        return None
    spark = df.sparkSession
    folder = options.folder or create_scratch_dir(spark, "exports")
    path = f"{folder}/{name}_Updated.{options.clock():%Y-%m-%d.%H%M}.csv"
    target = SharedPath(spark, path)
    if target.exists():
        raise FileExistsError(path)
    if single_file:
        df = df.coalesce(1).sortWithinPartitions(*df.columns)
    double_columns = [column for column, dtype in df.dtypes if dtype == "double"]
    df = df.withColumns(
        {column: as_plain_text(F.col(column)) for column in double_columns}
    )
    if options.dotted_headers:
        df = df.toDF(*map(dotted_header, df.columns))
    if single_file:
        _write_single_part(df, f"{folder}/_draft-{uuid.uuid4().hex}").move_to(target)
    else:
        df.write.csv(path, **_CSV_OPTIONS)
    return path


def read_export(
    spark: SparkSession, path: str, schema: StructType, dotted_headers: bool = False
) -> DataFrame:
    """Read an export with its original schema. Empty strings and ``NA`` may become null."""
    to_header = dotted_header if dotted_headers else str
    csv_schema = StructType(
        [StructField(to_header(field.name), field.dataType) for field in schema]
    )
    return (
        spark.read.schema(csv_schema)
        .csv(path, multiLine=True, **_CSV_OPTIONS)
        .toDF(*schema.names)
    )


def dotted_header(column: str) -> str:
    if column.startswith(PRICE_PREFIXES):
        return column.replace("_", ".")
    return DOTTED_HEADERS.get(column, column)


def _write_single_part(df: DataFrame, temp_dir: str) -> SharedPath:
    spark = df.sparkSession
    SharedPath(spark, temp_dir).create_temporary_folder()
    df.write.csv(f"{temp_dir}/csv", **_CSV_OPTIONS)
    [part] = [
        name
        for name in SharedPath(spark, f"{temp_dir}/csv").names()
        if name.endswith(".csv")
    ]
    return SharedPath(spark, f"{temp_dir}/csv/{part}")
