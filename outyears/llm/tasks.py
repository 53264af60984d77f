"""Helpers for running NumPy code on executors in bounded-size batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from math import ceil
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outyears.sources.scratch import materialize

T = TypeVar("T")

SLICE_BYTES = 2**21
SLICE_ROWS = 1024
# Above this limit, each task processes several groups of rows sequentially.
MAX_TASKS = 2**17


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def assign_partitions(
    df: DataFrame, partition_col: str, key: Column, weight: Column, target_weight: int
) -> tuple[DataFrame, int]:
    """Assign rows to partitions of about ``target_weight``, with the ID in ``partition_col``.

    Rows are assigned by ``key``, a hash, so the result does not depend on the input partitioning.
    If one key's duplicates exceed ``target_weight``, rows are assigned by position instead. They
    are then materialized, so that a retried task finds each row in the same partition.

    Returns:
        The DataFrame with the added column, and the number of partitions.
    """
    duplicate_weight = F.sum(weight) - F.max(weight)
    key_weights = df.groupBy(key).agg(
        F.sum(weight).alias("weight"), duplicate_weight.alias("repeats")
    )
    total_weight, max_duplicate_weight = key_weights.agg(
        F.sum("weight"), F.max("repeats")
    ).first()
    n_partitions = ceil((total_weight or 1) / target_weight)

    def with_partition_id(hash_col: Column) -> DataFrame:
        return df.withColumn(
            partition_col, F.pmod(hash_col, F.lit(n_partitions)).cast("int")
        )

    if (max_duplicate_weight or 0) <= target_weight:
        return with_partition_id(key), n_partitions
    return (
        materialize(
            with_partition_id(F.xxhash64(F.monotonically_increasing_id())), "parts"
        ),
        n_partitions,
    )


def slices(
    values: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> list[slice]:
    """Slice a string or binary array evenly, up to about ``max_bytes`` each. No value is split."""
    weights = np.maximum(
        pc.binary_length(values).fill_null(0).to_numpy(), max_bytes / max_rows
    )
    total = weights.sum()
    targets = np.linspace(0, total, int(np.ceil(total / max_bytes)), endpoint=False)
    starts = np.searchsorted(np.cumsum(weights), targets, side="right")
    return [
        slice(*bounds) for bounds in pairwise(sorted({*starts.tolist(), len(values)}))
    ]


def broadcast(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a value of bounded size and return a function that loads it on an executor."""
    handle = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(handle.value)


def make_text_udf(
    load_transform: Callable[[], Callable[[pa.Array], pa.Array]], data_type: str
) -> Column:
    """Build a column by applying the function from ``load_transform`` to slices of ``text``."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = load_transform()
        for texts in batches:
            yield pa.concat_arrays(
                [transform(texts[row_slice]) for row_slice in slices(texts)]
            )
        release_arrow_memory()

    return F.arrow_udf(compute, data_type)(sanitized_text())


def release_arrow_memory() -> None:
    """Release unused buffers to the OS, since Arrow pools them and workers are long-lived."""
    pa.default_memory_pool().release_unused()


def make_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays([*map(pa.array, fields.values())], list(fields))
