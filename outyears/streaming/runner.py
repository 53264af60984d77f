"""Helpers to start streaming queries, process all available data and resume from checkpoints."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from outyears.schema import LATEST_VINTAGE, TABLE_SCHEMAS, build_ledger_schema
from outyears.session import is_local, preferring
from outyears.sources.filesystem import SharedPath
from outyears.sources.tables import (
    PARTITIONED_WRITE_CONF,
    rename_reserved_columns,
    read_table,
    table_path,
)
from outyears.sources.versions import VersionedTable

# Split a large backlog into several micro-batches to limit the work lost on failure.
BATCH_BYTES_PER_CORE = 2**28

# For state that grows with the ledger: store it on disk in RocksDB, use changelog checkpointing,
# and disable row count tracking, which costs an extra lookup per key.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read an input table as a file stream with an explicit schema."""
    reader = spark.readStream.schema(schema or TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
    path = table_path(data_dir, name)
    if SharedPath(spark, path).is_file():
        # The file source requires a directory or a glob, so pass a single file as a glob.
        path = table_path(data_dir, "{" + name + "}")
    return reader.parquet(path)


def stream_lines(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    vintage: int = LATEST_VINTAGE,
) -> DataFrame:
    """Read the ledger lines as a stream.

    The schema includes the standard columns for releases up to ``vintage``, plus any extra columns
    present in the table's files when the stream starts.
    """
    schema = StructType.fromDDL(build_ledger_schema(vintage))
    if any(SharedPath(spark, table_path(data_dir, "ledger_lines")).file_sizes()):
        source_schema = read_table(spark, data_dir, "ledger_lines").schema
        extra_fields = [
            field for field in source_schema if field.name not in schema.names
        ]
        schema = StructType([*schema, *extra_fields])
    return rename_reserved_columns(
        stream_table(spark, data_dir, "ledger_lines", files_per_batch, schema)
    )


def append_to_table(
    df: DataFrame, out_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append available rows exactly once to the Parquet table ``<out_dir>/<name>``; return it."""
    spark = df.sparkSession
    path = f"{out_dir}/{name}"
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    with preferring(spark, LARGE_STATE_CONF | PARTITIONED_WRITE_CONF):
        _run_available_now(spark, writer, out_dir)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def update_table(
    df: DataFrame,
    table: VersionedTable,
    out_dir: str,
    compute_changes: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch, batch_id: batch,
    mode: str = "append",
) -> None:
    """Run ``compute_changes`` on each available micro-batch and commit the result to ``table``.

    Writes are idempotent: the batch ID is committed with the changes, so a batch replayed after a
    failure is not applied twice.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_batch_uncommitted(table, batch_id):
            table.add(compute_changes(batch, batch_id), batch=batch_id)
        else:
            # Stateful operators commit their state only if the replayed batch is fully consumed.
            batch.write.format("noop").mode("append").save()

    _run_available_now(
        df.sparkSession,
        df.writeStream.outputMode(mode).foreachBatch(process_batch),
        out_dir,
    )


def is_batch_uncommitted(table: VersionedTable, batch_id: int) -> bool:
    return table.notes.get("batch", -1) < batch_id


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, out_dir: str
) -> None:
    # Shuffle partitions each have their own state stores and are never coalesced, so Spark's
    # default of 200 is far too many in local mode.
    local_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    checkpointed_writer = writer.option("checkpointLocation", f"{out_dir}/checkpoint")
    with preferring(spark, local_conf if is_local(spark) else {}):
        checkpointed_writer.trigger(availableNow=True).start().awaitTermination()
