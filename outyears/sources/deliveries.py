"""Read downloaded files, map them to releases and deduplicate them by path.

A *delivery* is one download: ``file_id``, ``file_path``, ``fetched_at`` and ``content``.
"""

from collections.abc import Sequence
from fnmatch import translate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outyears.functions.text import base_name
from outyears.operators.joins import broadcast_if_small, null_safe_join
from outyears.schema import AUTHORITY, OUTLAYS, VINTAGES
from outyears.sources.filesystem import SharedPath, list_empty_files
from outyears.sources.scratch import materialize
from outyears.sources.tables import read_table, repartition_if_small, table_path

# The number that identifies each budget type in a release's file name.
FILE_NUMBERS = {AUTHORITY: 1, OUTLAYS: 2}

# Glob patterns for a download folder, keyed by the equivalent table. The release patterns are
# permissive so that misnamed copies are also read and reported.
FOLDER_PATTERNS = {
    "ledger_workbooks": ["*-[Dd][Bb]-*.[Xx][Ll][Ss]*"],
    "ledger_csv_files": ["*-[Dd][Bb]-*.[Cc][Ss][Vv]"],
    "deflator_workbooks": ["*_tbl.10.1.xlsx"],
    "lookup_files": ["functions.csv", "departments.csv", "crosswalk*.csv"],
}

UNRECOGNIZED_NAME_REASON = "the file name is not that of a release"


def read_deliveries(
    spark: SparkSession, data_dir: str | None, table: str, raw_dir: str | None = None
) -> DataFrame:
    """Read deliveries from ``table``, or from the matching files in ``raw_dir`` if given."""
    if raw_dir is not None:
        return read_folder(spark, raw_dir, FOLDER_PATTERNS[table])
    return read_table(spark, data_dir, table)


def read_folder(spark: SparkSession, folder: str, patterns: Sequence[str]) -> DataFrame:
    """Recursively read the files that match any of the glob patterns, as deliveries.

    Paths are relative to the folder and are hashed into file IDs. Modification time is used as the
    download time. Spark's scan skips zero-byte files, which failed downloads often leave behind.
    If any were skipped, they are listed on the executors and added with a null ``fetched_at``.
    """
    glob = "{" + ",".join(patterns) + "}"
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=glob
    )
    prefix_length = len(SharedPath(spark, folder).absolute().rstrip("/")) + 1
    absolute_path = F.regexp_replace("path", "^[^/]*:(//[^/]*)?", "")
    name = base_name(F.col("file_path"))
    deliveries = files.select(
        F.substr(absolute_path, F.lit(prefix_length + 1)).alias("file_path"),
        F.col("modificationTime").alias("fetched_at"),
        "content",
    )
    if files.count() < len(files._jdf.inputFiles()):
        matches_pattern = name.rlike(
            "|".join(f"^{translate(pattern)}" for pattern in patterns)
        )
        empty_files = list_empty_files(spark, folder).filter(
            matches_pattern & ~F.col("file_path").rlike("(^|/)[._]")
        )
        empty_files = materialize(empty_files, "empty").withColumn(
            "content", F.lit(b"")
        )
        deliveries = deliveries.unionByName(empty_files, allowMissingColumns=True)
    return deliveries.select(
        F.xxhash64("file_path").alias("file_id"), name.alias("file_name"), "*"
    )


def read_workbooks(
    spark: SparkSession,
    data_dir: str | None,
    raw_dir: str | None = None,
    vintages: range = VINTAGES,
    budget_types: Sequence[str] | None = None,
) -> DataFrame:
    """Read workbook deliveries, with the release parsed from each file name.

    Args:
        budget_types: Keep only files of these budget types. Unrecognized files are dropped too.
    """
    table = "ledger_workbooks"
    files = with_release_columns(
        read_deliveries(spark, data_dir, table, raw_dir), "xlsx", vintages
    )
    if budget_types is not None:
        files = files.filter(F.col("budget_type").isin(*budget_types))
    if raw_dir:
        return files
    return repartition_if_small(
        files, table_path(data_dir, table), "file_id", by_release=bool(budget_types)
    )


def read_csv_editions(
    spark: SparkSession,
    data_dir: str | None,
    raw_dir: str | None = None,
    vintages: range = VINTAGES,
) -> DataFrame:
    """Read all CSV deliveries, with the release parsed from each file name."""
    table = "ledger_csv_files"
    files = with_release_columns(
        read_deliveries(spark, data_dir, table, raw_dir), "csv", vintages
    )
    if raw_dir:
        return files
    return repartition_if_small(
        files, table_path(data_dir, table), "file_id", by_release=True
    )


def with_release_columns(
    deliveries: DataFrame, extension: str, vintages: range = VINTAGES
) -> DataFrame:
    """Add ``base_year`` and ``budget_type`` from the file name, or nulls if it is unrecognized."""
    pattern = rf"(?:\A|/)BUDGET-([0-9]{{4}})-DB-([12])\.{extension}\z"
    year, number = (
        F.regexp_extract("file_path", pattern, group).try_cast("int")
        for group in (1, 2)
    )
    is_supported = year.between(vintages[0], vintages[-1])
    budget_type = F.coalesce(
        *(F.when(number == n, name) for name, n in FILE_NUMBERS.items())
    )
    return deliveries.withColumns(
        {
            "base_year": F.when(is_supported, year),
            "budget_type": F.when(is_supported, budget_type),
        }
    )


def is_unrecognized_file() -> Column:
    return F.col("base_year").isNull()


def get_unrecognized_files(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that do not match any release, with a rejection ``reason``."""
    unrecognized = deliveries.filter(is_unrecognized_file())
    return unrecognized.select(
        "file_id", "file_path", F.lit(UNRECOGNIZED_NAME_REASON).alias("reason")
    )


def delivery_order_key() -> Column:
    """Return the sort key for a path's deliveries: download time, then ``file_id``."""
    return F.struct("fetched_at", "file_id")


def get_latest_per_path(deliveries: DataFrame) -> DataFrame:
    """Return each path's maximum ``delivery_order_key`` as ``newest``, without reading content."""
    return deliveries.groupBy("file_path").agg(
        F.max(delivery_order_key()).alias("newest")
    )


def get_current_files(
    deliveries: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return the latest delivery for each recognized path, whether or not it is readable.

    The few superseded deliveries are identified from metadata alone and removed with an anti join
    on ``file_id``. This avoids shuffling file contents unless there are too many IDs to broadcast.

    Args:
        existing: At most one earlier delivery per path. Only newer deliveries are returned.
    """
    recognized = deliveries.filter(~is_unrecognized_file())
    candidates = null_safe_join(
        recognized, get_latest_per_path(recognized), ["file_path"]
    )
    is_superseded = delivery_order_key() < F.col("newest")
    if existing is not None:
        candidates = candidates.join(
            existing.select("file_path", delivery_order_key().alias("held")),
            "file_path",
            "left",
        )
        is_superseded |= delivery_order_key() <= F.col("held")
    superseded_ids = materialize(
        candidates.filter(is_superseded).select("file_id"), "superseded"
    )
    return recognized.join(broadcast_if_small(superseded_ids), "file_id", "left_anti")
