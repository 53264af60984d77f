"""Manifests and audits of expected files, delivered files and their contents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outyears.functions.fiscal import index_base_year
from outyears.functions.headers import column_role
from outyears.functions.text import base_name
from outyears.operators.joins import null_safe_join
from outyears.schema import FIRST_VINTAGE, RELEASE_KEY, VINTAGES
from outyears.settings import Edition
from outyears.sources.deliveries import (
    FILE_NUMBERS,
    get_current_files,
    is_unrecognized_file,
    read_deliveries,
    read_workbooks,
)
from outyears.sources.tables import read_table
from outyears.sources.workbooks import decode_workbooks, extract_sheet_headers

ARCHIVE_URL = "https://archive.example/content/pkg"
DOWNLOAD_FOLDER = "./Data/Raw"

# Vintages through this one were published in the legacy .xls format and are converted on download.
LAST_XLS_VINTAGE = 2018


def ledger_manifest(
    spark: SparkSession,
    data_dir: str | None,
    raw_dir: str | None = None,
    edition: Edition = Edition(),
    archive_url: str = ARCHIVE_URL,
) -> DataFrame:
    """Return one row per expected release, with its download URL and delivered file count."""
    year = F.col("base_year")
    file_number_map = F.create_map(
        *(F.lit(item) for pair in FILE_NUMBERS.items() for item in pair)
    )
    releases_df = spark.range(
        edition.from_year, edition.to_year + 1, numPartitions=1
    ).select(
        F.col("id").cast("int").alias("base_year"),
        F.explode(file_number_map).alias("budget_type", "n"),
    )
    file_name = F.format_string(
        "BUDGET-%d-DB-%d.%s", year, "n", _published_extension(year)
    )
    expected_df = releases_df.select(
        "base_year",
        "budget_type",
        F.format_string(
            "%s/BUDGET-%d-DB/xls/%s", F.lit(archive_url), year, file_name
        ).alias("hyperlink"),
        F.concat(F.lit(f"{DOWNLOAD_FOLDER}/"), file_name).alias("file_name"),
    )
    delivered_df = (
        read_workbooks(spark, data_dir, raw_dir, edition.vintages)
        .groupBy(*RELEASE_KEY)
        .agg(
            F.count_distinct("file_path").alias("path_count"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    return expected_df.join(delivered_df, ["base_year", "budget_type"], "left").fillna(
        {"path_count": 0}
    )


def deflator_manifest(
    spark: SparkSession,
    data_dir: str,
    raw_dir: str | None = None,
    edition: Edition = Edition(),
) -> DataFrame:
    """Return one row per vintage, with its price workbook URL, index base year and delivery status.

    The URLs follow no pattern, so they are listed manually and list position determines the vintage.

    Raises:
        ValueError: If any vintage does not have exactly one URL.
    """
    vintage = F.col("table_base_year")
    links_df = (
        read_table(spark, data_dir, "deflator_links")
        .withColumn("table_base_year", F.col("list_position") + FIRST_VINTAGE - 1)
        .filter(vintage.between(edition.from_year, edition.to_year))
    )
    link_counts = dict(links_df.groupBy(vintage).count().collect())
    if invalid_vintages := [
        year for year in edition.vintages if link_counts.get(year) != 1
    ]:
        raise ValueError(
            f"these vintages do not have exactly one deflator link: {invalid_vintages}"
        )

    files_df = read_deliveries(spark, data_dir, "deflator_workbooks", raw_dir)
    file_names_df = files_df.select(
        base_name(F.col("file_path")).alias("name")
    ).distinct()
    stem = F.format_string("%d_tbl.10.1.", vintage)
    file_name = F.concat(
        F.lit(f"{DOWNLOAD_FOLDER}/"), stem, _published_extension(vintage)
    )
    return links_df.join(
        file_names_df, F.col("name") == F.concat(stem, F.lit("xlsx")), "left"
    ).select(
        vintage,
        "hyperlink",
        file_name.alias("file_name"),
        index_base_year(vintage, edition.index_bases).alias("index_base_year"),
        F.col("name").isNotNull().alias("delivered"),
    )


def workbook_layouts(
    spark: SparkSession,
    data_dir: str | None,
    raw_dir: str | None = None,
    vintages: range = VINTAGES,
) -> DataFrame:
    """Report schema drift: file count, spelling count and positions per release and normalized header.

    ``is_new`` marks the first vintage in which the column appears for a budget type.
    """
    files_df = get_current_files(read_workbooks(spark, data_dir, raw_dir, vintages))
    blocks_df = decode_workbooks(
        files_df.select(*RELEASE_KEY, "content"), with_lines=False
    )
    first_seen = F.min("base_year").over(
        Window.partitionBy("budget_type", "column_name")
    )
    return (
        extract_sheet_headers(blocks_df)
        .filter(F.col("header_text").isNotNull())
        .groupBy(*RELEASE_KEY, "column_name")
        .agg(
            column_role(F.col("column_name")).alias("column_role"),
            F.count("*").alias("file_count"),
            F.count_distinct("header_text").alias("spelling_count"),
            F.min("position").alias("min_position"),
            F.max("position").alias("max_position"),
        )
        .withColumn("is_new", F.col("base_year") == first_seen)
    )


def workbook_delivery_audit(
    spark: SparkSession,
    data_dir: str | None,
    raw_dir: str | None = None,
    vintages: range = VINTAGES,
) -> DataFrame:
    """Report the load status of every download, to help diagnose missing data.

    ``status`` is ``stray``, ``superseded``, ``unreadable``, ``empty`` or ``loaded``. ``same_as`` is
    the ID of an earlier byte-identical download of the same path. Only current files are decoded.
    """
    deliveries_df = read_workbooks(spark, data_dir, raw_dir, vintages)
    current_df = get_current_files(deliveries_df).select("file_id", "content")
    decoded_df = decode_workbooks(current_df, with_lines=False)

    duplicate_key = ["file_path", "digest"]
    hashed_df = deliveries_df.withColumn("digest", F.sha2("content", 256)).drop(
        "content"
    )
    duplicate_groups_df = (
        hashed_df.groupBy(*duplicate_key)
        .agg(F.min("file_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    status = (
        F.when(is_unrecognized_file(), "stray")
        .when(F.col("block").isNull(), "superseded")
        .when(F.col("reason").isNotNull(), "unreadable")
        .when(F.col("line_count") == 0, "empty")
        .otherwise("loaded")
    )
    duplicate_of = F.nullif(F.col("original"), F.col("file_id"))
    return (
        null_safe_join(hashed_df, duplicate_groups_df, duplicate_key, "left")
        .join(decoded_df, "file_id", "left")
        .select(
            "file_id",
            "file_path",
            status.alias("status"),
            "line_count",
            duplicate_of.alias("same_as"),
        )
    )


def _published_extension(vintage: Column) -> Column:
    return F.when(vintage > LAST_XLS_VINTAGE, "xlsx").otherwise("xls")
