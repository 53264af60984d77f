"""Scratch storage and caching for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from outyears.session import is_local
from outyears.sources.filesystem import SharedPath
from outyears.sources.tables import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory under ``spark.checkpoint.dir`` that is deleted on application exit."""
    folder = _new_scratch_path(spark, label)
    SharedPath(spark, folder).create_temporary_folder()
    return folder


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage, truncating its lineage and freezing its values.

    Downstream steps see the table's actual size, so Spark can tell whether it is safe to broadcast.
    """
    return write_table(rows, f"{create_scratch_dir(rows.sparkSession, label)}/rows")


@contextmanager
def short_lived_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a scratch directory deleted on context exit, for large tables not read afterwards."""
    folder = _new_scratch_path(spark, label)
    with SharedPath(spark, folder).new_folder():
        yield folder


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _new_scratch_path(spark: SparkSession, label: str) -> str:
    return f"{_get_scratch_root(spark).rstrip('/')}/outyears-{label}-{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if is_local(spark):
        return tempfile.gettempdir()
    raise ValueError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
    )
