"""Read and write Parquet tables at ``<data_dir>/<name>.parquet``, either a file or a directory."""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from outyears.functions.text import row_fingerprint
from outyears.operators.columns import clear_of_derived
from outyears.schema import APPEND_NUMBER_COLUMN, RELEASE_KEY, TABLE_SCHEMAS, VINTAGES
from outyears.session import preferring
from outyears.sources.filesystem import SharedPath

MIN_BYTES_TO_SPREAD = 2**19
BYTES_TO_BUSY_A_CORE = 2**23
MAX_FILES_TO_REPARTITION = 200
SINGLE_VINTAGE_FRACTION = 1 / len(VINTAGES)

# A task writes at most a few dozen releases. One concurrent writer per release avoids sorting the
# rows, which have already been exploded by year at that point.
PARTITIONED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "40"}


def table_path(data_dir: str | None, name: str) -> str:
    if data_dir is None:
        raise ValueError(f"this job needs a data folder with the table {name}")
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, falling back to its files' merged schema."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name), mergeSchema=True)


def read_lines(
    spark: SparkSession,
    data_dir: str,
    budget_type: str | None = None,
    vintage: int | None = None,
    spread_by: str | None = None,
    table: str = "ledger_lines",
) -> DataFrame:
    """Read ledger lines, optionally filtered by budget type, vintage or both.

    Args:
        spread_by: The key for ``repartition_if_small``, for jobs with expensive per-line work.
            Single-vintage reads always apply it with ``line_id``, because a vintage's lines are
            ingested together and so end up in few input splits.
    """
    lines = rename_reserved_columns(read_table(spark, data_dir, table))
    if budget_type is not None:
        lines = lines.filter(F.col("budget_type") == budget_type)
    if vintage is not None:
        lines = lines.filter(F.col("base_year") == vintage)
        return repartition_if_small(
            lines, table_path(data_dir, table), "line_id", SINGLE_VINTAGE_FRACTION
        )
    return (
        repartition_if_small(lines, table_path(data_dir, table), spread_by)
        if spread_by
        else lines
    )


def rename_reserved_columns(lines: DataFrame) -> DataFrame:
    """Rename identifiers that collide with derived columns and drop the append partition column."""
    renames = {
        old: new for old in lines.columns if (new := clear_of_derived(old)) != old
    }
    return lines.drop(APPEND_NUMBER_COLUMN).withColumnsRenamed(renames)


def repartition_if_small(
    df: DataFrame, path: str, key: str, share: float = 1.0, by_release: bool = False
) -> DataFrame:
    """Repartition across all cores if the source table is too small for full parallelism.

    A few megabytes of lines or workbooks fit in one input split but take many seconds to process.
    A large table already has enough splits and is not shuffled. Results are the same either way.

    Args:
        path: The path of the source table.
        key: A unique column to partition by.
        share: The approximate fraction of the table that will be read.
        by_release: Range-partition evenly by release and key, so that writing a table partitioned
            by release produces few files.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    sizes = list(
        islice(SharedPath(spark, path).file_sizes(), MAX_FILES_TO_REPARTITION + 1)
    )
    has_few_files = len(sizes) <= min(MAX_FILES_TO_REPARTITION, cores / share)
    if not (
        has_few_files
        and MIN_BYTES_TO_SPREAD < sum(sizes) * share < cores * BYTES_TO_BUSY_A_CORE
    ):
        return df
    if by_release:
        return df.repartitionByRange(cores, *RELEASE_KEY, key)
    return df.repartitionById(cores, F.hash(key))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and read it back. Fails if the table already exists."""
    spark = df.sparkSession
    with preferring(spark, PARTITIONED_WRITE_CONF):
        df.write.partitionBy(*partition_by).parquet(path)
    return _read_back(df, path)


def write_table_idempotent(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like ``write_table``, but skip the write if the table already holds exactly these rows."""
    if not SharedPath(df.sparkSession, path).exists():
        return write_table(df, path, partition_by)
    existing = _read_back(df, path)
    if _checksum(existing) != _checksum(df):
        raise FileExistsError(
            f"{path} holds other rows than these; write to a new folder"
        )
    return existing


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return (
        df.sparkSession.read.schema(df.schema).parquet(path).to(df.schema.toNullable())
    )


def _checksum(df: DataFrame) -> Row:
    row_hash = F.xxhash64(row_fingerprint(df.columns)).cast("decimal(38, 0)")
    return df.agg(F.count("*"), F.sum(row_hash)).first()
