"""Versioned tables with atomic commits, so readers never see a partial write."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outyears.operators.joins import null_safe_join
from outyears.sources.filesystem import SharedPath
from outyears.sources.tables import write_table

# The maximum number of loads merged at read time before compaction is triggered.
MAX_LOADS = 8
NUM_BUCKETS = 4096


class VersionedTable:
    """A Parquet table with atomic commits.

    Each commit writes a new data directory (a *load*) and then a numbered manifest that lists the
    active loads. A run that fails in between leaves an unreferenced directory, and readers still
    see the previous version. Nothing is overwritten or deleted. Assumes a single writer at a time.

    Args:
        root: The table's root directory.
        partition_by: Partition columns for each load.
        key: Optional upsert key. A load's rows for a key replace all earlier rows with that key.
        bucketed: Sort each load by a hash of the key, so that ``read_keys`` can skip most of it.
        merge_loads: Compact loads automatically. Always enabled for tables with a key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: Sequence[str] = (),
        key: Sequence[str] = (),
        bucketed: bool = False,
        merge_loads: bool = False,
    ):
        self._spark = spark
        self.root = root
        self._partition_by = partition_by
        self._key = key
        self._bucket = (
            F.pmod(F.xxhash64(*key), F.lit(NUM_BUCKETS)) if bucketed else None
        )
        self._merge_loads = merge_loads or bool(key)
        self.version = self._last_version()
        self._current = self._listing(self.version)

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> dict:
        """The commit metadata of the current version, such as the writer's progress."""
        return self._current["notes"]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the current one by default."""
        return self._combine(*self._contents(version))

    def read_keys(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Read the stored rows whose keys appear in ``df``."""
        buckets = None
        if self._bucket is not None:
            buckets = [
                bucket for (bucket,) in df.select(self._bucket).distinct().collect()
            ]
        snapshot = self._combine(*self._contents(version), buckets)
        return null_safe_join(
            snapshot, df.select(*self._key).distinct(), self._key, "left_semi"
        )

    def replace(self, df: DataFrame, **notes) -> None:
        """Commit a version that contains only ``df``, which may be derived from ``read()``."""
        self._publish([self.stage(df)], df.schema, notes)

    def add(self, df: DataFrame, **notes) -> None:
        """Append ``df``, or upsert it if the table has a key. Cost scales with the rows added."""
        loads = [*self._current["loads"], self.stage(df)]
        if self._merge_loads and len(loads) > MAX_LOADS:
            loads = self._compact(loads, df.schema)
        self._publish(loads, df.schema, notes)

    def stage(self, df: DataFrame) -> str:
        """Write an uncommitted load and return its name."""
        load = f"{self.version + 1:08d}-{uuid.uuid4().hex}"
        if self._bucket is not None:
            df = df.withColumn("_bucket", self._bucket).repartition("_bucket")
            df = df.sortWithinPartitions(*self._partition_by, "_bucket")
        write_table(df, self._load_path(load), self._partition_by)
        return load

    def unused_loads(self) -> list[str]:
        """List the load directories not referenced by the current version, for retention cleanup."""
        all_loads = SharedPath(self._spark, f"{self.root}/loads").names()
        return [
            self._load_path(load)
            for load in all_loads
            if load not in self._current["loads"]
        ]

    def _compact(self, loads: list[str], schema: StructType) -> list[str]:
        """Compact recent loads. Rewrite an older load only once newer ones total half its size."""
        sizes = [
            SharedPath(self._spark, self._load_path(load)).size() for load in loads
        ]
        merge_start = len(loads) - 2
        while merge_start and sizes[merge_start - 1] <= 2 * sum(sizes[merge_start:]):
            merge_start -= 1
        return [
            *loads[:merge_start],
            self.stage(self._combine(loads[merge_start:], schema)),
        ]

    def _contents(self, version: int | None) -> tuple[list[str], StructType]:
        manifest = self._current if version is None else self._listing(version)
        if not manifest["loads"]:
            raise FileNotFoundError(f"no table has been published in {self.root}")
        return manifest["loads"], StructType.fromJson(manifest["schema"])

    def _combine(
        self, loads: list[str], schema: StructType, buckets: list[int] | None = None
    ) -> DataFrame:
        reader = self._spark.read.schema(
            StructType(list(schema)).add("_bucket", "long")
        )
        paths = list(map(self._load_path, loads))
        if self._key or self._partition_by:
            scans = enumerate(map(reader.parquet, paths))
            tagged_scans = (
                scan.withColumn("_load", F.lit(position)) for position, scan in scans
            )
            df = reduce(DataFrame.unionByName, tagged_scans)
        else:
            df = reader.parquet(*paths)
        if buckets:
            df = df.filter(f"_bucket IN ({', '.join(map(str, buckets))})")
        if self._key and len(loads) > 1:
            # Only the few keys updated after the first load can have superseded rows.
            updates = df.filter(F.col("_load") > 0).groupBy(*self._key)
            df = null_safe_join(
                df, updates.agg(F.max("_load").alias("_newest")), self._key, "left"
            )
            df = df.filter(F.col("_load") == F.coalesce("_newest", F.lit(0)))
        return df.to(schema.toNullable())

    def _publish(self, loads: list[str], schema: StructType, notes: dict) -> None:
        manifest = {"loads": loads, "schema": schema.jsonValue(), "notes": notes}
        temp_file = SharedPath(
            self._spark, f"{self._load_path(loads[-1])}/_version.json"
        )
        temp_file.create_text(json.dumps(manifest))
        temp_file.move_to(self._version_file(self.version + 1))
        self.version += 1
        self._current = manifest

    def _last_version(self) -> int:
        """Find the latest version by exponential search.

        Version numbers are contiguous, so there is no need to list the full history.
        """

        def is_missing(version: int) -> bool:
            return not self._version_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _listing(self, version: int) -> dict:
        if version == 0:
            return {"loads": [], "notes": {}}
        return json.loads(self._version_file(version).read_text())

    def _load_path(self, load: str) -> str:
        return f"{self.root}/loads/{load}"

    def _version_file(self, version: int) -> SharedPath:
        return SharedPath(self._spark, f"{self.root}/versions/{version:08d}.json")
