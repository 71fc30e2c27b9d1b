"""A pre-partitioned edge table for iterative graph algorithms."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.plans.lookup import SALT_COLUMN, replicate_per_salt, add_salt, find_hot_keys
from txlens.plans.scratch import stage
from txlens.plans.sizing import (
    fits_broadcast,
    is_tiny,
    get_shuffle_partitions,
    estimate_task_count,
)

_SOURCE_KEY = ["user_id"]


class PartitionedEdges:
    """Edges from `user_id` to `counterparty_id`, partitioned once so that iterations never reshuffle them.

    Use as a context manager to release the staged table and its cached partitions on exit.
    """

    def __init__(self, links: DataFrame) -> None:
        self._staged = stage(links)
        self.table = self._staged.frame
        self._layouts: dict[int, tuple[DataFrame, DataFrame]] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for _hot_keys, partitioned in self._layouts.values():
            partitioned.unpersist()
        self._staged.release()

    def _layout(self, num_partitions: int) -> tuple[DataFrame, DataFrame]:
        """Return the hot keys and the cached edges, partitioned by source with the hot keys salted.

        A lost partition is recomputed from the staged table.
        """
        if num_partitions not in self._layouts:
            hot_keys = find_hot_keys(self.table, _SOURCE_KEY, num_partitions)
            salted = add_salt(
                self.table,
                hot_keys,
                _SOURCE_KEY,
                by=F.hash("counterparty_id", F.spark_partition_id()),
            )
            self._layouts[num_partitions] = (
                hot_keys,
                salted.repartition(num_partitions, *_SOURCE_KEY, SALT_COLUMN).persist(),
            )
        return self._layouts[num_partitions]

    def leaving(self, users: DataFrame) -> DataFrame:
        """Return the outgoing edges of `users`, joined with the source user's columns.

        `users` has at most one narrow row per node in this graph, so it is small whenever the edge table is.
        """
        if fits_broadcast(self.table) or fits_broadcast(users):
            return self.table.join(F.broadcast(users), _SOURCE_KEY)
        return self._joined(users, get_shuffle_partitions(self.table))

    def leaving_often(self, users: DataFrame) -> DataFrame:
        """Like `leaving`, but for many iterations over all users, where broadcasts would accumulate on the driver.

        Task metrics accumulate there too, so the task count is scaled to the size of the edge table.
        """
        return (
            self.leaving(users)
            if is_tiny(self.table)
            else self._joined(users, estimate_task_count(self.table))
        )

    def _joined(self, users: DataFrame, num_partitions: int) -> DataFrame:
        hot_keys, partitioned = self._layout(num_partitions)
        replicated = replicate_per_salt(users, hot_keys, _SOURCE_KEY).hint(
            "shuffle_hash"
        )
        return partitioned.join(replicated, [*_SOURCE_KEY, SALT_COLUMN]).drop(
            SALT_COLUMN
        )
