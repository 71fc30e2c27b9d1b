"""Intermediate tables on shared storage that truncate lineage and survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from txlens.sources.folders import Folder

# This process's scratch folder in each checkpoint directory. Nothing outside these folders is ever deleted.
_scratch_folders: dict[str, Folder] = {}


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under `spark.checkpoint.dir`. What is written there lasts until the process ends."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    if checkpoint_dir not in _scratch_folders:
        _scratch_folders.setdefault(
            checkpoint_dir, Folder(spark, f"{checkpoint_dir}/txlens-{uuid.uuid4().hex}")
        )
    return f"{_scratch_folders[checkpoint_dir].path}/{prefix}-{uuid.uuid4().hex[:12]}"


@atexit.register
def release_scratch() -> None:
    """Delete all scratch data of this process. DataFrames that still read from it become unusable."""
    while _scratch_folders:
        _, folder = _scratch_folders.popitem()
        # At exit the JVM may already have shut down.
        with suppress(Py4JError, OSError):
            folder.delete()


@dataclass(frozen=True)
class Staged:
    """A table in scratch storage."""

    frame: DataFrame
    _path: str

    def release(self) -> None:
        """Delete the table now instead of at exit."""
        Folder(self.frame.sparkSession, self._path).delete()

    def succeeded_by(self, frame: DataFrame) -> "Staged":
        """Stage the next iteration's `frame`, which may depend on this table, then release this table."""
        next_staged = stage(frame)
        self.release()
        return next_staged


def stage(frame: DataFrame) -> Staged:
    """Write `frame` to scratch storage and read it back.

    Unlike a checkpointed RDD, the table supports column pruning, gives the planner accurate size statistics,
    and can be counted from its metadata.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "stage")
    # Without dictionary encoding, writes are faster and the file size better reflects the in-memory size.
    frame.write.option("parquet.enable.dictionary", False).parquet(path)
    return Staged(spark.read.schema(frame.schema).parquet(path), path)


@contextmanager
def on_disk(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` on executor disks until the context exits. Unlike staging, this preserves partitioning."""
    frame.persist(StorageLevel.DISK_ONLY)
    try:
        # The planner uses a cached table's partitioning only once the cache is materialized.
        frame.count()
        yield frame
    finally:
        frame.unpersist()
