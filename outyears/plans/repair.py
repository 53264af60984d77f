"""Fix common data quality errors and publish the repaired ledger with a change log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outyears.functions.numbers import THOUSANDS, as_plain_text, dollars
from outyears.functions.text import row_fingerprint, pad_code
from outyears.operators.accounts import find_unit_errors
from outyears.operators.joins import broadcast_if_small, null_safe_join
from outyears.operators.reshape import (
    get_ledger_years,
    line_total,
    year_cells,
    get_year_range,
)
from outyears.operators.series import compute_line_totals
from outyears.schema import ACCOUNT_KEY, INGESTION_COLUMNS, RELEASE_KEY
from outyears.sources.scratch import materialize, create_scratch_dir
from outyears.sources.tables import read_lines, table_path, write_table_idempotent

# Floating-point sums depend on summation order, so allow this error relative to the gross amount.
SUM_TOLERANCE = 1e-11


def repair_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write repaired lines to ``<out_dir>/ledger_lines.parquet`` and return the change log.

    Three steps run in sequence. One- and two-digit agency codes are ``padded``. Duplicate lines are
    ``dropped``, keeping the first. Where a closed year's total is at least 100 times its typical
    amount, its largest cell is ``rescaled`` by dividing it by 1,000.

    ``<out_dir>/changes`` also stores the ``original`` and ``repaired`` value of each change. The
    job fails unless each release's original total plus ``amount_change`` matches its written total.
    """
    out_dir = out_dir or create_scratch_dir(spark, "repaired")
    lines = original = read_lines(spark, data_dir, spread_by="line_id")
    change_log = None
    for repair_step in (_pad_agency_codes, _drop_duplicate_lines, _fix_scale_errors):
        lines, changes = repair_step(lines)
        change_log = changes if change_log is None else change_log.union(changes)
    change_log = write_table_idempotent(change_log, f"{out_dir}/changes")
    repaired = write_table_idempotent(
        lines.select(original.columns), table_path(out_dir, "ledger_lines")
    )
    _reconcile(original, change_log, repaired)
    return change_log.drop("original", "repaired")


def _pad_agency_codes(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    code = F.col("agency_code")
    is_short = code.rlike(r"\A[0-9]{1,2}\z")
    change_log = _build_change_log(
        lines.filter(is_short), "padded", "agency_code", 0.0, code, pad_code(code)
    )
    return (
        lines.withColumn(
            "agency_code", F.when(is_short, pad_code(code)).otherwise(code)
        ),
        change_log,
    )


def _drop_duplicate_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate lines, shuffling only hashes and IDs. Log each dropped line in full as JSON."""
    source_columns = [name for name in lines.columns if name not in INGESTION_COLUMNS]
    digests = lines.select("line_id", row_fingerprint(source_columns).alias("digest"))
    digests = materialize(digests, "digests")
    first_ids = digests.groupBy("digest").agg(
        F.min("line_id").alias("first"), F.count("*").alias("n")
    )
    duplicates = null_safe_join(digests, first_ids.filter("n > 1"), ["digest"]).filter(
        "line_id > first"
    )
    duplicate_ids = broadcast_if_small(
        materialize(duplicates.select("line_id"), "copies")
    )
    dropped = lines.join(duplicate_ids, "line_id", "left_semi")
    row_json = F.to_json(F.struct(*source_columns))
    change_log = _build_change_log(
        dropped, "dropped", None, 0 - line_total(lines), row_json, None
    )
    return lines.join(duplicate_ids, "line_id", "left_anti"), change_log


def _fix_scale_errors(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    join_keys = [*RELEASE_KEY, *ACCOUNT_KEY]
    years = get_year_range(lines)
    inflated_totals = find_unit_errors(lines).filter(
        F.abs("amount") > F.col("typical_amount")
    )
    scale_errors = broadcast_if_small(
        materialize(inflated_totals.select(*join_keys, "fy"), "slips")
    )
    cell = F.get(year_cells(lines, years), F.col("fy") - years.start)
    cells = null_safe_join(lines, scale_errors, join_keys).select(
        *join_keys, "fy", "line_id", cell.alias("cell")
    )

    amount = dollars(F.col("cell"))
    largest = F.min(F.struct(-F.abs(amount), "line_id", "cell")).alias("largest")
    largest_cells = (
        cells.groupBy(*join_keys, "fy")
        .agg(largest)
        .select("*", "largest.line_id", "largest.cell")
    )
    name = F.format_string("x%d", "fy")
    rescaled = as_plain_text(amount / THOUSANDS**2)
    change_log = _build_change_log(
        largest_cells,
        "rescaled",
        name,
        amount / THOUSANDS - amount,
        F.col("cell"),
        rescaled,
    )
    change_log = materialize(change_log, "rescaled")

    patch_map = F.map_from_entries(F.collect_list(F.struct("column_name", "repaired")))
    patches = broadcast_if_small(
        change_log.groupBy("line_id").agg(patch_map.alias("cells"))
    )
    year_columns = [f"x{year}" for year in get_ledger_years(lines)]
    patched_columns = {
        name: F.expr(f"coalesce(cells['{name}'], {name})") for name in year_columns
    }
    return (
        lines.join(patches, "line_id", "left").withColumns(patched_columns),
        change_log,
    )


def _build_change_log(
    df: DataFrame, kind: str, name, amount_change, original, repaired
) -> DataFrame:
    def to_string_column(value: Column | str | None) -> Column:
        return F.lit(value).cast("string")

    return df.select(
        "line_id",
        "base_year",
        "budget_type",
        to_string_column(kind).alias("change_kind"),
        to_string_column(name).alias("column_name"),
        F.lit(amount_change).alias("amount_change"),
        to_string_column(original).alias("original"),
        to_string_column(repaired).alias("repaired"),
    )


def _reconcile(original: DataFrame, change_log: DataFrame, repaired: DataFrame) -> None:
    entries = (
        change_log.select(*RELEASE_KEY, F.col("amount_change").alias("amount"))
        .union(compute_line_totals(original, RELEASE_KEY))
        .union(
            compute_line_totals(repaired, RELEASE_KEY).withColumn(
                "amount", -F.col("amount")
            )
        )
    )
    totals = entries.groupBy(*RELEASE_KEY).agg(
        F.sum("amount").alias("difference"), F.sum(F.abs("amount")).alias("gross")
    )
    if mismatches := totals.filter(
        F.abs("difference") > SUM_TOLERANCE * F.col("gross")
    ).collect():
        raise RuntimeError(
            f"the repaired lines do not agree with the original and the log: {mismatches}"
        )
