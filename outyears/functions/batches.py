"""Vectorized parsing and aggregation of year columns in Arrow batches. Runs on executors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from outyears.functions.numbers import NUMBER_PATTERN, THOUSANDS


def dollars(cells: pa.Array) -> np.ndarray:
    """Parse each cell like ``numbers.dollars``. Integers take a fast path that skips the regex."""
    cells = cells.cast(pa.string()).fill_null("0")
    without_commas = pc.replace_substring(cells, ",", "")
    is_integer = pc.ascii_is_decimal(pc.ascii_ltrim(without_commas, "-"))
    for invalid_prefix in (",", "-,", "--"):
        is_integer = pc.and_not(is_integer, pc.starts_with(cells, invalid_prefix))
    thousands = (
        pc.if_else(is_integer, without_commas, "0").cast(pa.float64()).to_numpy().copy()
    )

    fallback_indices = pc.indices_nonzero(pc.invert(is_integer))
    matches = pc.extract_regex(
        cells.take(fallback_indices), f"(?P<number>{NUMBER_PATTERN})"
    )
    numbers = pc.replace_substring(matches.drop_null().field("number"), ",", "")
    thousands[fallback_indices.filter(matches.is_valid()).to_numpy()] = list(
        map(float, numbers.to_pylist())
    )
    return thousands * THOUSANDS


def sum_by_key(
    keys: pa.RecordBatch, amounts: Sequence[np.ndarray | pa.Array]
) -> list[pa.RecordBatch]:
    """Group by ``keys`` and return the sum of each amount column in the array column ``totals``."""
    amount_cols = [f"_amount_{i}" for i in range(len(amounts))]
    table = pa.table([*keys.columns, *amounts], [*keys.column_names, *amount_cols])
    grouped = table.group_by(keys.column_names, use_threads=False)
    sums = grouped.aggregate([(name, "sum") for name in amount_cols])

    column_major = pa.concat_arrays(
        [chunk for name in amount_cols for chunk in sums[f"{name}_sum"].chunks]
    )
    row_major = column_major.take(
        np.arange(len(column_major)).reshape(len(amount_cols), -1).T.ravel()
    )
    offsets = np.arange(len(sums) + 1, dtype=np.int32) * len(amount_cols)
    totals = pa.ListArray.from_arrays(offsets, row_major)
    return sums.select(keys.column_names).append_column("totals", totals).to_batches()
