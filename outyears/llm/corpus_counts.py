"""Compute the corpus-wide frequency of each document's n-grams.

A plain aggregate and join would shuffle one row per n-gram three times. Instead, documents are
partitioned into equal-sized *blocks*, and the key space is range-partitioned into the same number
of *shards*. Each block sends each shard one packed request with its distinct keys and receives
their totals in the same order. The ``asker`` column identifies the requesting block and ``asked``
identifies the target shard.

With very many blocks, requests would shrink to single keys, and a key present in every block would
skew its shard with one request per block. Above ``MAX_DIRECT_BLOCKS``, the per-block counts are
therefore emitted as plain rows, which Spark aggregates by key and joins back, splitting hot keys.
Both strategies count all documents.
"""

from collections.abc import Callable
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from outyears.llm.ragged import Ragged, distinct, find
from outyears.llm.tasks import MAX_TASKS, assign_partitions
from outyears.operators.joins import null_safe_join
from outyears.sources.scratch import materialize

BLOCK_BYTES = 2**22
BLOCKS_PER_TASK = 3
# At this limit a request holds about 20 keys, so packing still eliminates most shuffle rows.
MAX_DIRECT_BLOCKS = 2**15

CountKeysFn = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
FinalizeFn = Callable[[pa.Table, np.ndarray], pa.Table]

_REQUEST_SCHEMA = "asker int, asked int, keys binary, counts binary"
# Each key's value is 2 * total, plus 1 for the lowest-numbered block that requested the key.
_RESPONSE_SCHEMA = "asker int, asked int, totals binary"


def with_corpus_counts(
    docs: DataFrame,
    count_keys: CountKeysFn,
    finalize: FinalizeFn,
    schema: str,
    key_type=np.uint64,
) -> DataFrame:
    """Count keys across all documents, then compute a result from each block and its key totals.

    Args:
        docs: Documents with ``text`` and any other columns the two callbacks need. The callbacks
            also receive a ``block`` column.
        count_keys: Returns a block's distinct keys, as ascending 64-bit hashes, and their counts
            within the block.
        finalize: Returns the result for a block, given the corpus-wide total of each key returned
            by ``count_keys``.
        key_type: The dtype that keys are truncated to when sent to a shard. With ``np.uint32``,
            about one key in 10,000 collides with another and their counts are summed. A colliding
            key still gets the same total in every block.
    """

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return finalize(block, decode_totals(responses))

    blocks = DocumentBlocks(docs)
    return blocks.apply(finalize_block, schema, blocks.totals(count_keys, key_type))


class DocumentBlocks:
    """Documents partitioned into blocks that stay the same across passes.

    A pass can take the results of earlier passes as ``known``. Its function then receives a second
    argument with the rows of ``known`` whose ``asker`` matches the block.
    """

    def __init__(self, docs: DataFrame):
        row_hash = F.xxhash64(*docs.columns)
        row_bytes = F.octet_length("text") + 32
        docs, self._count = assign_partitions(
            docs, "block", row_hash, row_bytes, BLOCK_BYTES
        )
        self.spark = docs.sparkSession
        parallelism = self.spark.sparkContext.defaultParallelism
        self._tasks = min(
            max(ceil(self._count / BLOCKS_PER_TASK), parallelism),
            self._count,
            MAX_TASKS,
        )
        self._blocks = self._dealt(docs, "block")

    def apply(
        self, function: Callable, schema: str, known: DataFrame | None = None
    ) -> DataFrame:
        """Apply ``function`` to each block and return the combined output rows."""
        if known is None:
            return self._blocks.applyInArrow(lambda block: function(block), schema)
        cogrouped = self._blocks.cogroup(self._dealt(known, "asker"))
        return cogrouped.applyInArrow(
            lambda block, known_rows: function(block, known_rows), schema
        )

    def questions(self) -> Callable[[int, np.ndarray], pa.Table]:
        """Return an executor-side function that packs a block's ascending keys for ``look_up``."""
        n_shards = np.uint64(self._count)

        def build_requests(block_id: int, keys: np.ndarray) -> pa.Table:
            shard_ids, sizes = np.unique(
                (keys >> 32) * n_shards >> 32, return_counts=True
            )
            block_ids = np.full(len(shard_ids), block_id, np.int32)
            packed_keys = Ragged.of_lengths(keys, sizes)
            columns = [block_ids, shard_ids.astype(np.int32), packed_keys.to_arrow()]
            return pa.table(columns, ["asker", "asked", "keys"])

        return build_requests

    def look_up(self, requests_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Look up the keys requested by each ``asker`` in the ``key`` column of ``lookup_df``.

        Returns the matched ``keys`` and their ``values`` (doubles), both packed as binary.
        """
        schema = "asker int, keys binary, values binary"

        def build_responses(block_ids, keys: Ragged, values: np.ndarray) -> pa.Table:
            packed = keys.to_arrow(), Ragged(values, keys.offsets).to_arrow()
            return pa.table([block_ids, *packed], ["asker", "keys", "values"])

        def look_up_in_shard(requests: pa.Table, rows: pa.Table) -> pa.Table:
            keys = Ragged.from_arrow(requests["keys"], np.int64)
            indices = find(keys.values, rows["key"].to_numpy())
            matched_keys = Ragged.of_lengths(
                keys.values[indices >= 0], keys.count(indices >= 0)
            )
            return build_responses(
                requests["asker"],
                matched_keys,
                rows["value"].to_numpy()[indices[indices >= 0]],
            )

        def explode_requests(requests: pa.Table) -> pa.Table:
            keys = Ragged.from_arrow(requests["keys"], np.int64)
            block_ids = keys.per_value(requests["asker"].to_numpy())
            return pa.table({"asker": block_ids, "key": keys.values})

        def pack_response(rows: pa.Table) -> pa.Table:
            keys = Ragged.of_lengths(rows["key"].to_numpy(), [len(rows)])
            return build_responses(rows["asker"][:1], keys, rows["value"].to_numpy())

        if self._count > MAX_DIRECT_BLOCKS:
            keys_df = self._dealt(requests_df, "asker").applyInArrow(
                explode_requests, "asker int, key long"
            )
            return self._dealt(keys_df.join(lookup_df, "key"), "asker").applyInArrow(
                pack_response, schema
            )
        shard_id = F.shiftright(F.shiftrightunsigned("key", 32) * self._count, 32).cast(
            "int"
        )
        shards = self._dealt(lookup_df.withColumn("shard", shard_id), "shard")
        return (
            self._dealt(requests_df, "asked")
            .cogroup(shards)
            .applyInArrow(look_up_in_shard, schema)
        )

    def totals(
        self, count_keys: Callable, key_type=np.uint64, known: DataFrame | None = None
    ) -> DataFrame:
        """Return each block's corpus-wide key totals, for ``decode_totals`` or ``decode_responses``."""
        if self._count > MAX_DIRECT_BLOCKS:
            return self._totals_by_join(count_keys, known)
        n_shards = self._count

        def build_requests(block: pa.Table, *known_rows: pa.Table) -> pa.Table:
            return _build_shard_requests(
                block["block"][0].as_py(),
                *count_keys(block, *known_rows),
                n_shards,
                key_type
            )

        shards = self._dealt(
            self.apply(build_requests, _REQUEST_SCHEMA, known), "asked"
        )
        return shards.applyInArrow(
            lambda requests: _aggregate_shard_requests(requests, key_type),
            _RESPONSE_SCHEMA,
        )

    def _totals_by_join(
        self, count_keys: Callable, known: DataFrame | None
    ) -> DataFrame:
        def build_count_rows(block: pa.Table, *known_rows: pa.Table) -> pa.Table:
            keys, counts = count_keys(block, *known_rows)
            block_ids = np.full(len(keys), block["block"][0].as_py(), np.int32)
            columns = [block_ids, keys.view(np.int64), counts.astype(np.int64)]
            return pa.table(columns, ["asker", "key", "n"])

        def pack_response(rows: pa.Table) -> pa.Table:
            order = rows["key"].to_numpy().view(np.uint64).argsort()
            totals = _byte_shuffle(
                Ragged.of_lengths(rows["answer"].to_numpy()[order], [len(rows)])
            )
            block_id = rows["asker"][:1]
            return pa.table({"asker": block_id, "asked": block_id, "totals": totals})

        counts_df = materialize(
            self.apply(build_count_rows, "asker int, key long, n long", known),
            "tallies",
        )
        totals_df = counts_df.groupBy("key").agg(
            F.sum("n").alias("total"), F.min("asker").alias("first")
        )
        encoded_total = 2 * F.col("total") + (F.col("asker") == F.col("first")).cast(
            "long"
        )
        responses_df = null_safe_join(counts_df, totals_df, ["key"]).select(
            "asker", "key", encoded_total.alias("answer")
        )
        return self._dealt(responses_df, "asker").applyInArrow(
            pack_response, _RESPONSE_SCHEMA
        )

    def _dealt(self, df: DataFrame, partition_col: str) -> GroupedData:
        """Repartition by the id in ``partition_col`` and group by it.

        With so few, large groups, hash partitioning would give some tasks several times their
        share of the data.
        """
        return df.repartitionById(self._tasks, partition_col).groupBy(partition_col)


def decode_totals(responses: pa.Table) -> np.ndarray:
    """Return the totals for a block's keys, in the order the keys were requested."""
    return decode_responses(responses)[0]


def decode_responses(responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's total and whether this is the lowest-numbered block that requested it."""
    encoded_totals = _byte_unshuffle(responses.sort_by("asked")["totals"], np.int64)
    return encoded_totals >> 1, (encoded_totals & 1).astype(bool)


def _build_shard_requests(
    asker: int, keys: np.ndarray, counts: np.ndarray, n_shards: int, key_type: type
) -> pa.Table:
    """Build one request for each shard that owns any of the block's keys."""
    key_shards = ((keys >> 32) * np.uint64(n_shards) >> 32).astype(np.int32)
    shard_ids, sizes = np.unique(key_shards, return_counts=True)
    requests = {
        "asker": np.full(len(shard_ids), asker, np.int32),
        "asked": shard_ids,
        "keys": _byte_shuffle(Ragged.of_lengths(keys.astype(key_type), sizes)),
        "counts": _byte_shuffle(Ragged.of_lengths(counts.astype(np.uint32), sizes)),
    }
    return pa.table(requests)


def _aggregate_shard_requests(requests: pa.Table, key_type: type) -> pa.Table:
    """Sum a shard's counts by key and return one response per request."""
    sizes = pc.binary_length(requests["keys"]).to_numpy() // np.dtype(key_type).itemsize
    keys = Ragged.of_lengths(_byte_unshuffle(requests["keys"], key_type), sizes)
    key_indices = distinct(keys.values)[1]
    totals = np.bincount(
        key_indices, _byte_unshuffle(requests["counts"], np.uint32)
    ).astype(np.int64)
    block_ids = keys.per_value(requests["asker"].to_numpy())
    min_block_ids = np.full(len(totals), block_ids.max())
    np.minimum.at(min_block_ids, key_indices, block_ids)
    encoded_totals = Ragged(
        2 * totals[key_indices] + (min_block_ids[key_indices] == block_ids),
        keys.offsets,
    )
    return requests.select(["asker", "asked"]).append_column(
        "totals", _byte_shuffle(encoded_totals)
    )


def _byte_shuffle(numbers: Ragged) -> pa.Array:
    """Byte-shuffle each row: store the first byte of every number, then the second, and so on.

    Counts are small and a shard's keys share a prefix, so this produces long runs of identical
    bytes that compress very well.
    """
    byte_planes = numbers.values.view(np.uint8).reshape(-1, numbers.values.itemsize).T
    bounds = pairwise(numbers.offsets.tolist())
    rows = [
        np.ascontiguousarray(byte_planes[:, start:end]).tobytes()
        for start, end in bounds
    ]
    return pa.array(rows, pa.binary())


def _byte_unshuffle(rows: pa.ChunkedArray, dtype: type) -> np.ndarray:
    itemsize = np.dtype(dtype).itemsize
    byte_planes = [
        np.frombuffer(row, np.uint8).reshape(itemsize, -1)
        for row in [b"", *rows.to_pylist()]
    ]
    return np.stack(list(np.hstack(byte_planes)), axis=1).ravel().view(dtype)
