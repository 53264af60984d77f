"""Data quality checks that report issues in ledger lines that compilation silently tolerates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outyears.functions.numbers import NUMBER_PATTERN, dollars, sum_if, sums
from outyears.functions.text import row_fingerprint, pad_code, normalize_name
from outyears.operators.accounts import find_unit_errors
from outyears.operators.classify import build_function_lookup, with_budget_function
from outyears.operators.reshape import (
    get_ledger_years,
    line_total,
    melt_years,
    pad_subfunction,
    year_cells,
)
from outyears.plans.inputs import read_price_series
from outyears.schema import (
    ACCOUNT_KEY,
    ACCOUNT_NAME_COLUMNS,
    INGESTION_COLUMNS,
    BEA_CATEGORIES,
    BUDGET_STATUSES,
    LATEST_VINTAGE,
    OUTLAYS,
    TRANSITION_QUARTER,
)
from outyears.sources.scratch import create_scratch_dir
from outyears.sources.tables import read_lines, read_table, write_table

CELL_KINDS = ("blank", "clean", "partial", "no_number")
CODE_LEVELS = ("agency", "bureau", "account")

_RELEASE_KEY = ("base_year", "budget_type")


def amount_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, clean, partially parsed and non-numeric year cells in each release."""
    lines_df = read_lines(spark, data_dir, spread_by="line_id")
    cell_arrays_df = lines_df.select(
        *_RELEASE_KEY,
        "line_id",
        year_cells(lines_df, get_ledger_years(lines_df)).alias("cells"),
    )
    cells_df = (
        cell_arrays_df.withColumn("kinds", F.transform("cells", _classify_cell))
        .select("*", F.posexplode_outer("cells").alias("index", "cell"))
        .withColumn("kind", F.get("kinds", "index"))
    )
    # Count each line only at its first cell of each kind. This avoids a distinct count, which
    # would shuffle every line.
    is_first_of_kind = F.array_position("kinds", F.col("kind")) == F.col("index") + 1
    return (
        cells_df.groupBy(*_RELEASE_KEY, "kind")
        .agg(
            F.get(F.lit(list(CELL_KINDS)), "kind").alias("cell_kind"),
            F.count("*").alias("cell_count"),
            F.count_if(is_first_of_kind).alias("line_count"),
            F.sum(dollars(F.col("cell"))).alias("amount"),
            F.min("line_id").alias("first_line_id"),
        )
        .drop("kind")
    )


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine lines whose identifiers would silently fail to match a join or classification rule.

    All lines are written unchanged to ``<out_dir>/lines`` in one pass, partitioned by ``verdict``
    (``accepted`` or ``quarantined``). Returns the quarantined lines, with ``broken_rules`` listing
    the columns that failed validation.
    """
    lines_df = read_lines(spark, data_dir, spread_by="line_id")
    functions_df = build_function_lookup(
        read_table(spark, data_dir, "budget_functions")
    )
    valid_codes_df = functions_df.select(F.col("subfunction_code").alias("listed_code"))
    rules = {
        "agency_code": F.col("agency_code").rlike(r"\A[0-9]{3}\z"),
        "bureau_code": F.col("bureau_code").rlike(r"\A[0-9]+\z"),
        "account_code": F.col("account_code").rlike(r"\A[0-9]+\z"),
        "subfunction_code": F.col("listed_code").isNotNull(),
        "bea_category": F.col("bea_category").isin(*BEA_CATEGORIES),
        "on_or_off_budget": F.col("on_or_off_budget").isin(*BUDGET_STATUSES),
    }
    violations = [
        F.when(~rule.eqNullSafe(True), name) for name, rule in sorted(rules.items())
    ]
    joined_df = lines_df.join(
        valid_codes_df,
        pad_code(F.col("subfunction_code")) == F.col("listed_code"),
        "left",
    )
    is_invalid = F.coalesce(*violations).isNotNull()
    validation_cols = {
        "broken_rules": F.when(is_invalid, F.array_compact(F.array(*violations))),
        "verdict": F.when(is_invalid, "quarantined").otherwise("accepted"),
    }
    path = f"{out_dir or create_scratch_dir(spark, 'quarantine')}/lines"
    stored_df = write_table(
        joined_df.withColumns(validation_cols).drop("listed_code"), path, ["verdict"]
    )
    quarantined_df = stored_df.filter(F.col("verdict") == "quarantined")
    return quarantined_df.select("line_id", *_RELEASE_KEY, "broken_rules")


def subfunction_coverage(
    spark: SparkSession, data_dir: str, vintage: int = LATEST_VINTAGE
) -> DataFrame:
    """Classify each subfunction code as ``matched``, ``unlisted`` (not in the lookup) or ``unused``.

    ``request_outlays`` is the total outlays requested under the code in ``vintage``.
    """
    in_request = (F.col("base_year") == vintage) & (F.col("budget_type") == OUTLAYS)
    usage_df = (
        pad_subfunction(read_lines(spark, data_dir))
        .groupBy("subfunction_code")
        .agg(
            F.count("*").alias("line_count"),
            F.min("base_year").alias("first_vintage"),
            F.max("base_year").alias("last_vintage"),
            F.sum(F.when(in_request, dollars(F.col(f"x{vintage}")))).alias(
                "request_outlays"
            ),
        )
    )
    functions_df = build_function_lookup(
        read_table(spark, data_dir, "budget_functions")
    )
    status = (
        F.when(F.col("function_code").isNull(), "unlisted")
        .when(F.col("line_count").isNull(), "unused")
        .otherwise("matched")
    )
    return (
        usage_df.join(functions_df, "subfunction_code", "full")
        .select(
            "subfunction_code",
            status.alias("status"),
            "function_code",
            *usage_df.columns[1:],
        )
        .fillna(0, ["line_count", "request_outlays"])
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines within each release and the dollar amount that the duplicates add.

    Lines are grouped by a hash of all published columns to avoid shuffling their cells and names.
    """
    lines_df = read_lines(spark, data_dir, spread_by="line_id")
    published_cols = [
        name for name in lines_df.columns if name not in INGESTION_COLUMNS
    ]
    hashed_df = lines_df.select(
        "line_id",
        *_RELEASE_KEY,
        *ACCOUNT_KEY,
        row_fingerprint(published_cols).alias("digest"),
        line_total(lines_df).alias("amount"),
    )
    groups_df = hashed_df.groupBy("digest", *_RELEASE_KEY, *ACCOUNT_KEY).agg(
        F.min("line_id").alias("first_line_id"),
        F.count("*").alias("copy_count"),
        ((F.count("*") - 1) * F.min("amount")).alias("surplus_amount"),
    )
    duplicates_df = groups_df.filter(F.col("copy_count") > 1)
    return duplicates_df.select(
        "first_line_id", *_RELEASE_KEY, *ACCOUNT_KEY, "copy_count", "surplus_amount"
    )


def code_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agency, bureau and account codes that map to multiple names within a vintage.

    ``usual_name`` is the most frequent name. A conflict is ``cosmetic`` if the names differ only in
    case and whitespace.
    """
    null_code = F.lit(None).cast("string")
    level_structs = [
        F.struct(
            F.lit(level).alias("code_level"),
            *ACCOUNT_KEY[:depth],
            *(null_code.alias(code_col) for code_col in ACCOUNT_KEY[depth:]),
            F.when(F.concat(*ACCOUNT_KEY[:depth]).isNotNull(), F.col(name_col)).alias(
                "name"
            ),
        )
        for depth, (level, name_col) in enumerate(
            zip(CODE_LEVELS, ACCOUNT_NAME_COLUMNS), start=1
        )
    ]
    group_cols = ["code_level", "base_year", *ACCOUNT_KEY]
    names_df = read_lines(spark, data_dir).select(
        "base_year", F.inline(F.array(*level_structs))
    )
    name_counts_df = (
        names_df.filter(F.col("name").isNotNull()).groupBy(*group_cols, "name").count()
    )
    return (
        name_counts_df.withColumn("squeezed", normalize_name(F.col("name")))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("name_count"),
            F.min_by("name", F.struct(-F.col("count"), "name")).alias("usual_name"),
            (F.sum("count") - F.max("count")).alias("other_lines"),
            (F.min("squeezed") == F.max("squeezed")).alias("cosmetic"),
        )
        .filter(F.col("name_count") > 1)
    )


def release_control_totals(
    spark: SparkSession, data_dir: str, vintage: int = LATEST_VINTAGE
) -> DataFrame:
    """Compute control totals that reconcile each release's lines with its facts.

    Reports lines that produce no facts, the dropped transition quarter amount, and facts with no
    matching budget function or no index in the price series for ``vintage``.
    """
    functions_df = read_table(spark, data_dir, "budget_functions")
    lines_df = with_budget_function(
        read_lines(spark, data_dir, spread_by="line_id"), functions_df
    )
    years = get_ledger_years(lines_df)
    # Scan from the latest year backwards, so the check short-circuits early for most lines.
    has_facts = F.exists(
        year_cells(lines_df, reversed(years)), lambda cell: dollars(cell) != 0
    )
    flagged_df = lines_df.withColumns(
        {"has_facts": has_facts, "quarter": dollars(F.col(TRANSITION_QUARTER))}
    )
    # Keep each line's first cell even if it is blank, to count both lines and facts in one pass.
    is_first_cell = F.col("fy") == years[0]
    cells_df = melt_years(flagged_df).filter(is_first_cell | (F.col("cell") != "0"))
    amount = F.col("amount")
    yearly_totals_df = (
        cells_df.withColumn("amount", dollars(F.col("cell")))
        .groupBy(*_RELEASE_KEY, "fy")
        .agg(
            F.count_if(is_first_cell).alias("line_count"),
            F.count_if(is_first_cell & ~F.col("has_facts")).alias("empty_lines"),
            F.count_if(amount != 0).alias("fact_count"),
            sum_if(amount > 0).alias("positive_amount"),
            sum_if(amount < 0).alias("negative_amount"),
            sum_if(is_first_cell, "quarter").alias("quarter_amount"),
            F.count_if((amount != 0) & F.col("function_code").isNull()).alias(
                "unmatched_facts"
            ),
        )
    )
    undeflated_count = F.when(F.col("index") != 0, 0).otherwise(F.col("fact_count"))
    measure_cols = [
        name for name in yearly_totals_df.columns if name not in (*_RELEASE_KEY, "fy")
    ]
    return (
        yearly_totals_df.join(read_price_series(spark, data_dir, vintage), "fy", "left")
        .groupBy(*_RELEASE_KEY)
        .agg(*sums(*measure_cols), F.sum(undeflated_count).alias("undeflated_facts"))
    )


def unit_slip_suspects(
    spark: SparkSession, data_dir: str, factor: float = 100.0, min_reports: int = 3
) -> DataFrame:
    """Find closed-year totals that are ``factor`` times above or below the median across releases.

    The usual cause is an amount entered in dollars rather than thousands. The median is taken over
    all releases that report a nonzero total for the year.
    """
    return find_unit_errors(
        read_lines(spark, data_dir, spread_by="line_id"), factor, min_reports
    )


def _classify_cell(cell: Column) -> Column:
    """Classify a cell and return the index of its kind in ``CELL_KINDS``."""
    return (
        F.when(cell.isNull() | (cell == ""), 0)
        .when((cell == "0") | cell.rlike(rf"\A{NUMBER_PATTERN}\z"), 1)
        .when(cell.rlike(NUMBER_PATTERN), 2)
        .otherwise(3)
    )
