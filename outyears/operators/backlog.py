"""Detect lines not yet loaded into a table: new releases and late-arriving lines of older ones."""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from outyears.operators.joins import broadcast_if_small
from outyears.schema import BUDGET_TYPES, RELEASE_KEY
from outyears.session import preferring
from outyears.sources.scratch import short_lived_folder
from outyears.sources.tables import write_table
from outyears.sources.versions import VersionedTable

ReleaseKey = tuple[int, str]

MIN_LINES_PER_FILE = 1_000
MAX_LINES_PER_FILE = 200_000


class Backlog:
    """Source lines that have not been loaded into a table, regardless of arrival time.

    For each non-empty release, the table's metadata (``notes``) stores a row count, a checksum of
    the line ids and the directories that hold those ids. Releases whose count and checksum still
    match are skipped. For the rest, only the ids are compared, and only the new lines are read.
    Lines that have since been deleted from the source are tolerated.

    Attributes:
        releases: Releases with new lines, oldest first.
    """

    def __init__(self, table: VersionedTable, lines: DataFrame):
        self._lines = lines
        self._taken = {
            (year, kind): state for year, kind, *state in table.notes.get("taken", [])
        }
        self._folder = f"line_ids/{uuid.uuid4().hex}"
        ids = lines.select("base_year", "budget_type", "line_id")
        self._new = {
            release: stats
            for release, stats in _collect_release_checksums(ids).items()
            if [stats.lines, stats.checksum] != self._taken.get(release, [])[:2]
        }
        if self._new:
            ids = ids.filter(in_releases(self._new))
            if changed := self._new.keys() & self._taken.keys():
                paths = {
                    f"{table.root}/{name}"
                    for key in changed
                    for name in self._taken[key][2]
                }
                loaded_ids = ids.sparkSession.read.schema(ids.schema).parquet(*paths)
                ids = ids.join(
                    loaded_ids.filter(in_releases(changed)), "line_id", "left_anti"
                )
            self._ids = write_table(ids, f"{table.root}/{self._folder}")
            self._new = _collect_release_checksums(self._ids) if changed else self._new
        self.releases: list[ReleaseKey] = sorted(self._new)

    def lines(self, releases: Collection[ReleaseKey] | None = None) -> DataFrame:
        """Return the new lines of the given releases (default: all pending releases)."""
        releases = set(self.releases if releases is None else releases)
        new_release_lines = self._lines.filter(
            in_releases(releases - self._taken.keys())
        )
        if not (changed := releases & self._taken.keys()):
            return new_release_lines
        # Ids increase in load order, so this lower bound lets the scan skip already loaded lines.
        is_recent = F.col("line_id") >= min(
            self._new[release].first_id for release in changed
        )
        late_ids = broadcast_if_small(self._ids.filter(in_releases(changed)))
        candidates = self._lines.filter(in_releases(changed) & is_recent)
        return new_release_lines.unionByName(
            candidates.join(late_ids, "line_id", "left_semi")
        )

    @contextmanager
    def by_release(self) -> Iterator[DataFrame]:
        """Yield the new lines from a temporary table partitioned by release.

        In the source, a release shares a few input splits with other releases, so reading it would
        decode those too and leave most cores idle. The staged copy targets one file per core.
        """
        spark = self._lines.sparkSession
        max_lines = max((stats.lines for stats in self._new.values()), default=0)
        per_file = max(
            max_lines // spark.sparkContext.defaultParallelism + 1, MIN_LINES_PER_FILE
        )
        write_conf = {
            "spark.sql.files.maxRecordsPerFile": str(min(per_file, MAX_LINES_PER_FILE)),
            # Rows are too wide to keep a concurrent writer open for each release.
            "spark.sql.maxConcurrentOutputFileWriters": "0",
            "parquet.enable.dictionary": "false",
        }
        with short_lived_folder(spark, "backlog") as staging_dir:
            with preferring(spark, write_conf):
                lines = write_table(self.lines(), f"{staging_dir}/lines", RELEASE_KEY)
            yield lines

    def notes(self, releases: Collection[ReleaseKey] | None = None) -> dict:
        """Return the metadata to commit after loading the given releases (default: all pending)."""
        loaded = dict(self._taken)
        for release in self.releases if releases is None else releases:
            (count, checksum, folders), new = (
                loaded.get(release, (0, 0, [])),
                self._new[release],
            )
            loaded[release] = [
                count + new.lines,
                checksum ^ new.checksum,
                [*folders, self._folder],
            ]
        return {
            "taken": [[*release, *state] for release, state in sorted(loaded.items())]
        }


def in_releases(releases: Collection[ReleaseKey]) -> Column:
    """Build a predicate for the given releases that Spark can push down to the scan."""
    predicate = F.lit(False)
    for budget_type in BUDGET_TYPES:
        vintages = [vintage for vintage, kind in releases if kind == budget_type]
        predicate |= (F.col("budget_type") == budget_type) & F.col("base_year").isin(
            vintages
        )
    return predicate


def _collect_release_checksums(ids: DataFrame) -> dict[ReleaseKey, Row]:
    release_stats = ids.groupBy("base_year", "budget_type").agg(
        F.count("*").alias("lines"),
        F.bit_xor(F.xxhash64("line_id")).alias("checksum"),
        F.min("line_id").alias("first_id"),
    )
    return {(row.base_year, row.budget_type): row for row in release_stats.collect()}
