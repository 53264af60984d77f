"""Jobs that compile decoded lines into the fact table."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from outyears.operators.classify import classify
from outyears.operators.facts import filter_to_edition
from outyears.operators.reshape import pad_subfunction, unpivot_amounts, get_year_range
from outyears.operators.series import (
    explode_by_year,
    nonzero_figures,
    aggregate_yearly_totals,
)
from outyears.plans.inputs import read_facts
from outyears.schema import ACCOUNT_KEY, AUTHORITY, RELEASE_KEY
from outyears.settings import Edition
from outyears.sources.scratch import materialize, create_scratch_dir
from outyears.sources.tables import read_lines, read_table, write_table


def tidy_ledger(
    spark: SparkSession, data_dir: str, edition: Edition = Edition()
) -> DataFrame:
    """Unpivot an edition into a dense long table with one row per line and year, including zeros."""
    lines = filter_to_edition(read_lines(spark, data_dir, spread_by="line_id"), edition)
    return unpivot_amounts(pad_subfunction(lines.drop("received_at")))


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line's function, defense flag and cap categories, regardless of its amounts."""
    functions = read_table(spark, data_dir, "budget_functions")
    return classify(read_lines(spark, data_dir), functions).select(
        "line_id",
        "base_year",
        "budget_type",
        "subfunction_code",
        "function_code",
        "function_title",
        "national_defense_yes_or_no",
        "bca_revised_defense_category",
        "bca_original_security_category",
        "security_category_rowwise",
    )


def edition_facts(
    spark: SparkSession, data_dir: str, edition: Edition = Edition()
) -> DataFrame:
    """Return the classified and deflated facts of an edition without writing them."""
    return read_facts(spark, data_dir, edition)


def ledger_all_vintages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    edition: Edition = Edition(),
) -> DataFrame:
    """Compile all vintages into ``<out_dir>/facts``, partitioned by release, and return the table."""
    facts = read_facts(spark, data_dir, edition, by_release=True)
    return write_table(
        facts, f"{out_dir or create_scratch_dir(spark, 'ledger')}/facts", RELEASE_KEY
    )


def authority_as_of(
    spark: SparkSession, data_dir: str, vintage: int = 2019
) -> DataFrame:
    """Return budget authority as of an earlier year, with its vintages, prices and column names."""
    return edition_facts(
        spark, data_dir, Edition(budget_type=AUTHORITY, to_year=vintage)
    )


def nest_account_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one nested record per budget type and account, with every release's nonzero totals.

    The records are written to ``<out_dir>/accounts`` to serve point lookups by account. They are
    read back, flattened and validated against the totals before the job reports success. Record
    size is bounded by vintages times years, regardless of how many lines the account has.
    """
    lines = read_lines(spark, data_dir, spread_by="line_id")
    years = get_year_range(lines)
    release_struct = F.struct("base_year", nonzero_figures(years).alias("figures"))
    totals = materialize(
        aggregate_yearly_totals(lines, [*RELEASE_KEY, *ACCOUNT_KEY], years), "totals"
    )
    records = totals.groupBy("budget_type", *ACCOUNT_KEY).agg(
        F.count("*").cast("int").alias("release_count"),
        F.sort_array(F.collect_list(release_struct)).alias("releases"),
    )
    stored_records = write_table(
        records, f"{out_dir or create_scratch_dir(spark, 'nested')}/accounts"
    )
    flat_totals = explode_by_year(
        totals.select(_release_account_hash(), "totals"), years
    )
    expected_checksum = _checksum(flat_totals.filter(F.col("amount") != 0))
    releases = stored_records.select("*", F.inline_outer("releases")).select(
        _release_account_hash(), "figures"
    )
    if _checksum(releases.select("*", F.inline("figures"))) != expected_checksum:
        raise RuntimeError(
            "the written account records do not flatten to the ledger's totals"
        )
    return stored_records


def _release_account_hash() -> Column:
    return F.xxhash64(*RELEASE_KEY, *ACCOUNT_KEY).alias("release")


def _checksum(df: DataFrame) -> Row:
    """Return the row count and an order-independent hash, to compare tables without a shuffle."""
    row_hash = F.xxhash64("release", "fy", "amount")
    return df.agg(F.count("*"), F.bit_xor(row_hash)).first()
