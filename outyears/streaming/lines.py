"""Streaming jobs that append to a table as ledger lines arrive."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outyears.functions.fiscal import MICROS_PER_MINUTE
from outyears.functions.text import row_fingerprint
from outyears.operators.classify import with_defense_labels, with_budget_function
from outyears.operators.facts import with_budget_stage
from outyears.operators.joins import TILE_KEYS, salt_join_side, plan_skew_tiles
from outyears.operators.prices import deflated_column_name, with_real_amount
from outyears.operators.reshape import (
    line_total,
    pad_subfunction,
    unpivot_facts,
    with_amounts_at_offsets,
)
from outyears.plans.inputs import read_price_series
from outyears.schema import (
    ACCOUNT_KEY,
    INGESTION_COLUMNS,
    AUTHORITY,
    LATEST_VINTAGE,
    OUTLAYS,
    RELEASE_KEY,
)
from outyears.sources.scratch import materialize, create_scratch_dir
from outyears.sources.tables import read_table, repartition_if_small, table_path
from outyears.sources.versions import VersionedTable
from outyears.streaming.runner import (
    append_to_table,
    is_batch_uncommitted,
    stream_lines,
    update_table,
)

# Target number of lines per account and release on each side of a join task.
LINES_PER_TILE = 500

_PAIR_JOIN_KEY = ("base_year", *ACCOUNT_KEY, "bea_category", "subfunction_code")


def stream_facts_to_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    vintage: int = LATEST_VINTAGE,
) -> DataFrame:
    """Append classified, deflated facts to ``<out_dir>/facts``, partitioned by release.

    The original security category is omitted because it depends on lines that may not have arrived.
    """
    budget_functions = read_table(spark, data_dir, "budget_functions")
    lines = stream_lines(spark, data_dir, files_per_batch, vintage)
    lines = repartition_if_small(lines, table_path(data_dir, "ledger_lines"), "line_id")
    facts = with_budget_stage(
        unpivot_facts(
            with_defense_labels(with_budget_function(lines, budget_functions))
        )
    )
    deflated = with_real_amount(
        facts, read_price_series(spark, data_dir, vintage)
    ).select(
        "line_id",
        *RELEASE_KEY,
        *ACCOUNT_KEY,
        "function_code",
        "enacted_category",
        "national_defense_yes_or_no",
        "bca_revised_defense_category",
        "fy",
        "amount",
        F.col("real_amount").alias(deflated_column_name(vintage)),
    )
    return append_to_table(
        deflated, out_dir or create_scratch_dir(spark, "facts"), "facts", RELEASE_KEY
    )


def stream_drop_repeats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    vintage: int = LATEST_VINTAGE,
) -> DataFrame:
    """Append deduplicated lines to ``<out_dir>/lines``, regardless of how late duplicates arrive.

    The state store holds one digest per distinct line, covering all non-ingestion columns. Each
    task deduplicates locally before the shuffle, so a heavily duplicated line does not cause skew.
    Returns each stored line's codes and its total amount across years.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    lines = stream_lines(spark, data_dir, files_per_batch, vintage)
    data_columns = [name for name in lines.columns if name not in INGESTION_COLUMNS]
    hashed = lines.withColumn("digest", row_fingerprint(data_columns))
    locally_deduplicated = hashed.mapInArrow(deduplicate_batches, hashed.schema)
    deduplicated = locally_deduplicated.dropDuplicates(["digest"]).drop("digest")
    stored = append_to_table(
        deduplicated, out_dir or create_scratch_dir(spark, "distinct"), "lines"
    )
    return stored.select(
        "base_year",
        "budget_type",
        *ACCOUNT_KEY,
        "subfunction_code",
        line_total(stored).alias("amount"),
    )


def stream_authority_outlay_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    vintage: int = LATEST_VINTAGE,
    max_hours_apart: int = 720,
) -> DataFrame:
    """Join authority lines to matching outlay lines and append the pairs to ``<out_dir>/pairs``.

    Lines match if they share a vintage, account, category and subfunction, and were received at
    most ``max_hours_apart`` hours apart. To support arbitrarily late data, the join keys of all
    lines are retained in ``<out_dir>/lines``. Each micro-batch is joined only to stored lines in
    its own vintages and time range. Both directories are versioned tables.
    """
    out_dir = out_dir or create_scratch_dir(spark, "pairs")
    history = VersionedTable(spark, f"{out_dir}/lines", ["base_year"], merge_loads=True)
    max_gap_micros = max_hours_apart * 60 * MICROS_PER_MINUTE

    def find_new_pairs(batch: DataFrame, batch_id: int) -> DataFrame:
        if is_batch_uncommitted(history, batch_id):
            history.add(batch.withColumn("batch", F.lit(batch_id)), batch=batch_id)
        lines = history.read().withColumn("is_new", F.col("batch") == batch_id)
        bounds = (
            F.collect_set("base_year"),
            F.min("at") - max_gap_micros,
            F.max("at") + max_gap_micros,
        )
        vintages, start, end = lines.filter("is_new").agg(*bounds).first()
        in_range = F.col("base_year").isin(vintages) & F.col("at").between(start, end)
        return _pairs_with_new_lines(lines.filter(in_range), max_gap_micros)

    lines = pad_subfunction(stream_lines(spark, data_dir, files_per_batch, vintage))
    requests = with_amounts_at_offsets(
        lines.dropna(subset=list(_PAIR_JOIN_KEY)), amount=0
    ).select(
        *_PAIR_JOIN_KEY,
        "budget_type",
        "line_id",
        "amount",
        F.unix_micros("received_at").alias("at"),
    )
    pairs = VersionedTable(spark, f"{out_dir}/pairs")
    update_table(requests, pairs, out_dir, find_new_pairs)
    return pairs.read()


def _pairs_with_new_lines(lines: DataFrame, reach: int) -> DataFrame:
    """Return matching pairs at most ``reach`` microseconds apart with at least one new line."""
    left, right, join_key = _sides_in_tiles(lines, reach)
    joined = left.alias("authority").join(right.alias("outlay"), join_key)
    return joined.filter(
        F.abs(F.col("authority.at") - F.col("outlay.at")) <= reach
    ).select(
        F.col("authority.line_id").alias("authority_line_id"),
        F.col("outlay.line_id").alias("outlay_line_id"),
        "base_year",
        *ACCOUNT_KEY,
        F.col("authority.amount").alias("authority"),
        F.col("outlay.amount").alias("outlays"),
    )


def _sides_in_tiles(
    lines: DataFrame, reach: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return salted authority and outlay lines, and a join key matching each pair at most once.

    Timestamps are binned into slots of ``reach`` microseconds, and each outlay line is replicated
    to the two adjacent slots. Only new outlay lines join to authority lines from earlier batches.
    Keys that are skewed on either side, based on per-batch row counts, are salted into tiles.
    """
    join_key = [*_PAIR_JOIN_KEY, "slot", "is_new"]
    slot = F.expr(f"at div {max(reach, 1)}")
    left = lines.filter(F.col("budget_type") == AUTHORITY).withColumn("slot", slot)
    right = (
        lines.filter(F.col("budget_type") == OUTLAYS)
        .withColumn("slot", F.explode(F.array(slot - 1, slot, slot + 1)))
        .withColumn(
            "is_new", F.explode(F.expr("if(is_new, array(true, false), array(true))"))
        )
    )
    sides = [
        df.select(*join_key, F.lit(df is left).alias("left")) for df in (left, right)
    ]
    key_counts = (
        DataFrame.union(*sides)
        .groupBy(*join_key)
        .agg(
            F.count_if("left").alias("left_rows"),
            F.count_if(~F.col("left")).alias("right_rows"),
        )
    )
    tile_plan = materialize(plan_skew_tiles(key_counts, LINES_PER_TILE), "tiles")

    # Tiles are small but expensive to join, so AQE must not coalesce these partitions.
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_sides = (
        salt_join_side(df, tile_plan, side, F.col("line_id")).repartition(
            num_partitions, *join_key, *TILE_KEYS
        )
        for side, df in {"left": left, "right": right}.items()
    )
    return *salted_sides, [*join_key, *TILE_KEYS]
