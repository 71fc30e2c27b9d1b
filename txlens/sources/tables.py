"""Parquet tables that support exactly-once streaming writes and concurrent reads.

Data is never overwritten. Each write goes to a new directory, which becomes visible to readers on commit.
A table supports one writer at a time and requires a file system with atomic directory renames.
"""

import re
import time
import uuid
from collections.abc import Container, Iterable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.plans.newest import get_latest_per_key
from txlens.plans.settings import by_default
from txlens.sources.folders import Folder

# Session settings for jobs that write large tables.
BULK_WRITE_SETTINGS = {
    # Faster to write than the default INT96, and has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Without concurrent writers, each task would first sort all its rows by partition and spill them.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Clean up shuffle files when a write completes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


class AppendTable:
    """An append-only table with one `batch_id=<n>` partition per micro-batch, readable by any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._empty = create_empty_df(spark, f"{schema}, batch_id bigint")
        self.uri = self._folder.uri

    def last_batch(self) -> int | None:
        """Return the highest committed batch ID, or None if there are no batches."""
        entries = (name.partition("=") for name in self._folder.names())
        return max(
            (int(value) for key, _, value in entries if key == "batch_id"), default=None
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return its persisted rows."""
        data_schema = self._empty.schema[:-1]
        batch_dir = self._folder / f"batch_id={batch_id}"
        if not batch_dir.exists():
            # Readers ignore names starting with an underscore, so the rename commits the batch atomically.
            staging_dir = self._folder / f"_pending-{uuid.uuid4().hex}"
            # Rows are mostly hexadecimal IDs, which Zstandard compresses by half and Snappy does not compress.
            df.select(*data_schema.names).write.parquet(
                staging_dir.path, compression="zstd"
            )
            staging_dir.move_to(batch_dir)
        return self._spark.read.schema(data_schema).parquet(batch_dir.path)

    def read(self) -> DataFrame:
        """Read all rows with their `batch_id`. A missing table reads as empty; other errors propagate."""
        if not self._folder.exists():
            return self._empty
        return self._spark.read.schema(self._empty.schema).parquet(self._folder.path)


# Version kinds: full base snapshot, rewritten base partitions, compacted changes since the base, single changeset.
_KINDS = _FULL, _PARTS, _GATHERED, _CHANGES = "full", "parts", "gathered", "changes"


class _Version(NamedTuple):
    number: int
    batch_id: int
    mark: int | None
    kind: str

    @property
    def name(self) -> str:
        mark_suffix = "" if self.mark is None else f"-mark{self.mark}"
        return f"v{self.number:08d}-batch{self.batch_id}{mark_suffix}-{self.kind}"

    @property
    def is_base(self) -> bool:
        return self.kind in (_FULL, _PARTS)


_VERSION_NAME = re.compile(
    rf"v(\d{{8,}})-batch(-?\d+)(?:-mark(-?\d+))?-({'|'.join(_KINDS)})"
)

# Measured in rows, because result tables compress too well for on-disk size to be a useful estimate.
SMALL_CHANGESET_THRESHOLD = 500_000
# Always rewrite the base if it has at most this many times as many rows as the uncompacted changesets.
_REWRITE_THRESHOLD = 8
# Key lookups on a sorted table read the matching rows plus at most two extra pages per key.
_SORTED_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": 128,
    "parquet.block.size": 4 << 20,
}


class VersionedTable:
    """A merge-on-read table supporting full replacement and upserts by `keys`, with one version directory per write.

    Each micro-batch writes only its changed rows, which readers merge with the base. Once `max_changes` changesets
    accumulate, they are compacted into one, or merged into the base if they are large relative to it.
    If `part` is set, the base is partitioned by it and only affected partitions are rewritten. It must be a
    low-cardinality integer SQL expression whose value never changes for a row. The base and compacted changesets
    are ordered by `sorted_by`, which should have few ties. A version is committed once it has a `_SUCCESS` marker.

    Versions written by this instance are deleted after being superseded for longer than `retention` (default:
    `spark.txlens.retentionSeconds`), so reads must finish within that time. Data from earlier runs is never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        *,
        part: str | None = None,
        sorted_by: Sequence[str] = (),
        max_changes: int = 32,
        retention: timedelta | None = None,
        write_options: Mapping[str, object] | None = None,
    ) -> None:
        self.name = path.rpartition("/")[2]
        self._spark = spark
        self._folder = Folder(spark, path)
        self._empty = create_empty_df(spark, schema)
        self._keys = list(keys)
        self._part = part
        self._sorted_by = list(sorted_by)
        self._max_changes = max_changes
        self._write_options = write_options or {}
        default_retention = float(
            spark.conf.get("spark.txlens.retentionSeconds", "600")
        )
        self._retention = (
            default_retention if retention is None else retention.total_seconds()
        )
        # Maps each directory written by this instance to the time it was superseded, or None if still active.
        self._written: dict[str, float | None] = {}

    def last_batch(self) -> int | None:
        """Return the batch ID of the latest committed version, or None if there is none."""
        latest = self._newest()
        return latest and latest.batch_id

    def last_mark(self) -> int | None:
        """Return the `mark` (e.g. a watermark) stored with the latest committed version."""
        latest = self._newest()
        return latest and latest.mark

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch has already been applied."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and last_batch_id >= batch_id

    def read(
        self,
        batch_column: str | None = None,
        as_of: int | None = None,
        parts: Container[int] | None = None,
    ) -> DataFrame:
        """Read the latest committed snapshot, optionally as of batch `as_of`. The result is empty if none exists.

        `batch_column` adds a column with the snapshot's batch ID. `parts` is a partition pruning hint, so rows
        from other partitions may still be returned.
        """
        versions = self._current(as_of)
        df = self._visible(self._merged(versions, parts))
        if batch_column is None:
            return df
        return df.withColumn(
            batch_column,
            F.lit(versions[-1].batch_id if versions else None).cast("bigint"),
        )

    def _merged(
        self, versions: Sequence[_Version], parts: Container[int] | None
    ) -> DataFrame:
        base_dirs = {
            part: folder
            for part, folder in self._base(versions).items()
            if parts is None or part in parts
        }
        changes = self._scan(
            version.name for version in versions if not version.is_base
        )
        if not versions or versions[-1].is_base:
            df = self._scan(base_dirs.values())
        elif not self._keys:
            df = self._scan(base_dirs.values()).union(changes)
        else:
            counts = self._changes_per_part(changes)
            affected_base = self._scan(
                base_dirs.pop(part) for part in counts if part in base_dirs
            )
            df = self._scan(base_dirs.values()).union(
                self._overlay(affected_base, changes, sum(counts.values()))
            )
        return df.drop("_version")

    def read_last_write(self) -> DataFrame:
        """Read only the rows written by the latest commit."""
        return self._scan(version.name for version in self._current()[-1:]).drop(
            "_version"
        )

    def replace(
        self, df: DataFrame, batch_id: int, mark: int | None = None, dealt: bool = False
    ) -> str:
        """Replace the table contents with `df` as of `batch_id`, and return the new version's path.

        Set `dealt` to skip the shuffle if `df` is already range-partitioned by the first `sorted_by` column.
        """
        return self._write(df, batch_id, mark, _FULL, dealt)

    def upsert(self, df: DataFrame, batch_id: int, mark: int | None = None) -> None:
        """Upsert `df` by the table's keys, skipping batches that have already been applied.

        If the table has no keys, the rows are appended.
        """
        versions = self._current()
        if not versions:
            self.replace(df, batch_id, mark)
        elif versions[-1].batch_id < batch_id:
            self._write(df, batch_id, mark, _CHANGES)
            if (
                sum(version.kind == _CHANGES for version in versions) + 1
                >= self._max_changes
            ):
                self._compact()

    def amend(self, df: DataFrame) -> None:
        """Write corrections to an existing table without advancing its batch ID."""
        self._write(df, self.last_batch(), self.last_mark(), _CHANGES)

    def _visible(self, df: DataFrame) -> DataFrame:
        """Hook for subclasses to filter out tombstone rows."""
        return df

    def _combined(self, df: DataFrame) -> DataFrame:
        """Hook for subclasses without keys to aggregate rows during compaction."""
        return df

    def _versions(self) -> list[_Version]:
        """List all versions, including uncommitted ones, newest first."""
        parsed = (
            match.groups()
            for match in map(_VERSION_NAME.fullmatch, self._folder.names())
            if match
        )
        versions = (
            _Version(int(number), int(batch), mark and int(mark), kind)
            for number, batch, mark, kind in parsed
        )
        return sorted(versions, reverse=True)

    def _is_finished(self, version: _Version) -> bool:
        return self._folder.holds(f"{version.name}/_SUCCESS")

    def _newest(self) -> _Version | None:
        return next(filter(self._is_finished, self._versions()), None)

    def _current(self, as_of: int | None = None) -> list[_Version]:
        """Return the latest full version, later partition rewrites and unmerged changesets, oldest first."""
        active: list[_Version] = []
        for version in self._versions():
            is_compacted = not version.is_base and active and active[0].kind != _CHANGES
            if (
                not is_compacted
                and (as_of is None or version.batch_id <= as_of)
                and self._is_finished(version)
            ):
                active.insert(0, version)
                if version.kind == _FULL:
                    break
        return active

    def _base(self, versions: Sequence[_Version]) -> dict[int, str]:
        """Map each partition to its latest base directory. An unpartitioned table uses partition 0."""
        base_names = [version.name for version in versions if version.is_base]
        if self._part is None:
            return {0: name for name in base_names}
        folders = (
            f"{name}/{entry}"
            for name in base_names
            for entry in (self._folder / name).names()
            if "=" in entry
        )
        return {int(folder.rpartition("=")[2]): folder for folder in folders}

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        if paths := [f"{self._folder.path}/{folder}" for folder in folders]:
            return self._spark.read.schema(
                f"{self._empty.schema.toDDL()}, _version bigint"
            ).parquet(*paths)
        return self._empty.selectExpr("*", "0L AS _version")

    def _changes_per_part(self, changes: DataFrame) -> dict[int, int]:
        return (
            dict(changes.groupBy(F.expr(self._part)).count().collect())
            if self._part
            else {0: changes.count()}
        )

    def _overlay(
        self, base: DataFrame, changes: DataFrame, change_count: int
    ) -> DataFrame:
        if not self._keys:
            return self._combined(base.union(changes))
        if change_count > SMALL_CHANGESET_THRESHOLD:
            versioned_rows = changes.union(base.withColumn("_version", F.lit(0)))
            return get_latest_per_key(versioned_rows, self._keys, "_version").select(
                *base.columns
            )
        # The keys of a small changeset can be broadcast, which avoids shuffling the base.
        unchanged = base.join(
            changes.select(*self._keys), self._keys, "left_anti"
        ).select(*base.columns)
        return unchanged.union(
            get_latest_per_key(changes, self._keys, "_version").select(*base.columns)
        )

    def _compact(self) -> None:
        """Compact the changesets, or merge them into the base once repeated compaction costs justify a rewrite.

        The amortized number of rows written per compaction grows with the square root of the base size.
        """
        versions = self._current()
        changes = self._scan(
            version.name for version in versions if not version.is_base
        )
        counts = self._changes_per_part(changes)
        change_count = sum(counts.values())
        uncompacted_count = self._scan(
            version.name for version in versions if version.kind == _CHANGES
        ).count()
        affected_base = self._scan(
            folder for part, folder in self._base(versions).items() if part in counts
        )
        if (
            _REWRITE_THRESHOLD * change_count**2
            < uncompacted_count * affected_base.count()
        ):
            base, kind = self._scan([]), _GATHERED
        else:
            base = affected_base
            kind = _PARTS if self._part else _FULL
        self._write(
            self._overlay(base, changes, change_count),
            versions[-1].batch_id,
            versions[-1].mark,
            kind,
        )

    def _write(
        self,
        df: DataFrame,
        batch_id: int,
        mark: int | None,
        kind: str,
        dealt: bool = False,
    ) -> str:
        version = _Version(
            max((existing.number for existing in self._versions()), default=0) + 1,
            batch_id,
            mark,
            kind,
        )
        path = f"{self._folder.path}/{version.name}"
        partition_columns = []
        df = df.select(*self._empty.columns)
        if not version.is_base:
            df = df.selectExpr("*", f"{version.number}L AS _version")
        elif self._part:
            df = df.selectExpr("*", f"{self._part} AS part")
            partition_columns = ["part"]
        writer = df.write
        if kind != _CHANGES and self._sorted_by:
            # With hash partitioning, every file would span the key range and each lookup would read a page per file.
            sort_columns = [*partition_columns, *self._sorted_by]
            partitioned_df = df if dealt else df.repartitionByRange(*sort_columns)
            writer = partitioned_df.sortWithinPartitions(*sort_columns).write.options(
                **_SORTED_PARQUET_OPTIONS
            )
        with by_default(df.sparkSession, BULK_WRITE_SETTINGS):
            writer.options(**self._write_options).partitionBy(
                *partition_columns
            ).parquet(path)
        self._written |= dict.fromkeys([version.name, *self._base([version]).values()])
        self._expire()
        return path

    def _expire(self) -> None:
        versions, now = self._current(), time.monotonic()
        active_dirs = {
            version.name
            for version in versions
            if version.kind != _PARTS or version == versions[-1]
        }
        for folder in self._base(versions).values():
            active_dirs |= {folder, folder.partition("/")[0]}
        for folder, superseded_at in list(self._written.items()):
            if superseded_at is None and folder not in active_dirs:
                self._written[folder] = now
            elif superseded_at is not None and now - superseded_at >= self._retention:
                (self._folder / folder).delete()
                del self._written[folder]
