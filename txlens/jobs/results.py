"""The monitor's output folder: the transfer history, the seven result tables and their incremental updates."""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlens.functions.columns import floor_div
from txlens.functions.times import to_micros, shift_timestamp, slot
from txlens.model import (
    HISTORY_SCHEMA,
    PAIR_KEY,
    USER_DIRECTION_KEY,
    STANDARD_WINDOWS,
    TRANSFER_SCHEMA,
    WindowSpec,
)
from txlens.operators.activity import ACTIVITY_SCHEMA, LAST_SEEN_SCHEMA
from txlens.operators.legs import explode_directions
from txlens.operators.lifetime import (
    LIFETIME_SCHEMA,
    lifetime_metrics,
    merge_lifetime_metrics,
    compute_pair_totals,
)
from txlens.operators.panes import (
    PANE_SCHEMA,
    leg_panes,
    pane_width,
    pane_windows,
    panes_near,
    summed_panes,
    window_metrics_of_each,
)
from txlens.operators.windows import WINDOW_KEY, WINDOW_SCHEMA
from txlens.plans.concurrent import run_together
from txlens.plans.lookup import build_pushdown_filter, lookup
from txlens.plans.scratch import on_disk, stage
from txlens.plans.sizing import repartition_by_keys, estimate_task_count
from txlens.sources.folders import Folder
from txlens.sources.tables import SMALL_CHANGESET_THRESHOLD, AppendTable, VersionedTable

# The monitor's own batch IDs start at 0. Inherited IDs are shifted to at most this value, preserving their order.
INHERITED_BATCH_ID = -1
_INHERITED_SHIFT = 2**62

_PROCESSED_AT_FIELD = "processed_at timestamp"
# Time span of one partition of the window and pane tables, in microseconds.
_PERIOD = to_micros(timedelta(days=28))
# Slides per block. Stored runs of identical windows never cross a block boundary, so they fit a bigint bitmask.
_BLOCK = 64

# Metrics repeat across adjacent windows and timestamps across users. Zstandard compresses these patterns well, but
# dictionary encoding would obscure them.
WINDOW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    **{
        f"parquet.enable.dictionary#{name}": False
        for name in ("avg_amount", "total_amount", "window_start", "window_end")
    },
}


def with_processed_at(df: DataFrame) -> DataFrame:
    """Add a `processed_at` column with the current timestamp."""
    return df.withColumn("processed_at", F.current_timestamp())


class Metrics(ABC):
    """Persisted metrics over the whole history, supporting full rebuilds and incremental updates."""

    @abstractmethod
    def last_batch(self) -> int | None:
        """Return the ID of the last fully applied micro-batch, or None before the first build."""

    @abstractmethod
    def rebuild(self, history: DataFrame, batch_id: int) -> None:
        """Recompute and overwrite the metrics from a history that ends at `batch_id`."""

    @abstractmethod
    def _fold_in(
        self, new_transfers: DataFrame, last_applied_id: int, batch_id: int
    ) -> None:
        """Update the rows affected by `new_transfers`. The stored rows cover batches up to `last_applied_id`."""

    def advance(self, new_transfers: DataFrame, batch_id: int) -> None:
        """Idempotently apply `new_transfers`, which must contain all unapplied transfers up to `batch_id`."""
        last_applied_id = self.last_batch()
        if last_applied_id is None:
            self.rebuild(new_transfers, batch_id)
        elif last_applied_id < batch_id:
            self._fold_in(new_transfers, last_applied_id, batch_id)

    def catch_up(self, history: DataFrame, batch_id: int) -> None:
        """Apply all outstanding batches from the history, up to and including `batch_id`."""
        last_applied_id = self.last_batch()
        if last_applied_id is None:
            self.rebuild(history.filter(f"batch_id <= {batch_id}"), batch_id)
        elif last_applied_id < batch_id:
            # Materialise the new rows, or the planner would estimate their size as that of the whole history.
            new_transfers = stage(
                history.filter(
                    f"batch_id > {last_applied_id} AND batch_id <= {batch_id}"
                )
            )
            self.advance(new_transfers.frame, batch_id)
            new_transfers.release()


class MetricTable(VersionedTable):
    """A metrics table in which a row with a `tx_count` of 0 is a tombstone."""

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter("tx_count > 0")


class LifetimeTable(MetricTable, Metrics):
    """Persisted lifetime metrics.

    An auxiliary table records each sender-receiver pair and the batch that added it. This keeps distinct
    counterparty counts exact during incremental updates without rescanning the history.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(
            spark,
            f"{output}/lifetime",
            f"{LIFETIME_SCHEMA}, {_PROCESSED_AT_FIELD}",
            USER_DIRECTION_KEY,
            sorted_by=USER_DIRECTION_KEY,
        )
        self._pairs = VersionedTable(
            spark,
            f"{output}/lifetime_pairs",
            "send_id string, receive_id string, listed_in bigint",
            part="ceil(listed_in / 1024)",
            sorted_by=PAIR_KEY,
        )

    def rebuild(self, history: DataFrame, batch_id: int) -> None:
        # Spark reuses the persisted pair totals when computing the metrics, so the history is shuffled only once.
        with on_disk(compute_pair_totals(history)) as pair_totals:
            self.list_pairs(pair_totals, batch_id)
            self.replace(with_processed_at(lifetime_metrics(history)), batch_id)

    def list_pairs(self, history: DataFrame, batch_id: int) -> None:
        """Overwrite the pairs table with the distinct sender-receiver pairs in `history`."""
        self._pairs.replace(
            history.selectExpr(*PAIR_KEY, f"{batch_id}L AS listed_in").distinct(),
            batch_id,
        )

    def _fold_in(
        self, new_transfers: DataFrame, last_applied_id: int, batch_id: int
    ) -> None:
        pair_totals = stage(
            lookup(
                compute_pair_totals(new_transfers),
                self._pairs.read().filter(
                    build_pushdown_filter(new_transfers, "send_id")
                ),
                PAIR_KEY,
            )
        )
        new_pairs = pair_totals.frame.filter("listed_in IS NULL")
        self._pairs.upsert(
            new_pairs.selectExpr(*PAIR_KEY, f"{batch_id}L AS listed_in"), batch_id
        )

        # After a crash the pairs table may be ahead of the metrics, so a stored pair may not have been counted yet.
        legs = explode_directions(pair_totals.frame)
        increments = legs.selectExpr(
            "*",
            f"if(listed_in <= {last_applied_id}, 0L, 1L) AS distinct_counterparties",
        )
        stored = (
            self.read()
            .filter(build_pushdown_filter(legs, "user_id"))
            .join(
                legs.select(*USER_DIRECTION_KEY).distinct(),
                [*USER_DIRECTION_KEY],
                "left_semi",
            )
        )
        self.upsert(
            with_processed_at(
                merge_lifetime_metrics(
                    stored.unionByName(increments, allowMissingColumns=True)
                )
            ),
            batch_id,
        )
        pair_totals.release()


class WindowTable(MetricTable):
    """Persisted metrics for one sliding window spec, with one row per user, direction and window.

    Consecutive windows usually have identical metrics. The first row of such a run stores the run length in `_run`
    and the others store 0, so merging versions shuffles only the first rows. On write, `_start` and `_last_start`
    identify each row's run (see `txlens.plans.sliding`), and the input must contain every row of that run. If
    these columns are absent, each row is treated as a run of length 1.
    """

    def __init__(self, spark: SparkSession, output: str, spec: WindowSpec) -> None:
        self.spec = spec
        self._slide = to_micros(spec.slide)
        super().__init__(
            spark,
            f"{output}/windowed_{spec.label}",
            f"{WINDOW_SCHEMA}, {_PROCESSED_AT_FIELD}, _run int",
            WINDOW_KEY,
            part=f"unix_micros(window_start) DIV {_PERIOD}",
            write_options=WINDOW_WRITE_OPTIONS,
        )

    def read_around(self, df: DataFrame, as_of: int | None = None) -> DataFrame:
        """Read a superset of the rows matching the keys in `df`, pruning partitions and shuffling one row per run."""
        stored = self._merged(self._current(as_of), self._changes_per_part(df))
        blocks = self._with_block(df).select(*USER_DIRECTION_KEY, "_block").distinct()
        num_partitions = estimate_task_count(stored)
        runs, blocks = (
            side.repartition(num_partitions, *blocks.columns)
            for side in (self._first_rows(stored), blocks)
        )
        return self._visible(
            self._all_rows(runs.join(blocks, blocks.columns, "left_semi")).select(
                *stored.columns
            )
        )

    def with_stored(self, runs: DataFrame) -> DataFrame:
        """Intersect `runs` with the stored windows, adding their `previous_count` and `previous_amount`."""
        stored = self._first_rows(
            self._merged(self._current(), None).filter("tx_count > 0")
        ).selectExpr(
            *USER_DIRECTION_KEY,
            "_block",
            "window_start",
            "_run",
            "tx_count AS previous_count",
            "total_amount AS previous_amount",
        )
        blocks = F.sequence(
            *(
                floor_div(F.col(bound), _BLOCK * self._slide)
                for bound in ("_start", "_last_start")
            )
        )
        joined = stored.join(
            runs.withColumn("_block", F.explode(blocks)),
            [*USER_DIRECTION_KEY, "_block"],
        )
        overlap_bounds = {
            "_start": F.expr("greatest(_start, unix_micros(window_start))"),
            "_last_start": F.expr(
                f"least(_last_start, unix_micros(window_start) + (_run - 1) * {self._slide}L)"
            ),
        }
        return (
            joined.withColumns(overlap_bounds)
            .filter("_start <= _last_start")
            .drop("_block", "window_start", "_run")
        )

    def read_last_write(self) -> DataFrame:
        return super().read_last_write().drop("_run")

    def _visible(self, df: DataFrame) -> DataFrame:
        return super()._visible(df).drop("_run")

    def _with_block(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_block", slot("window_start", _BLOCK * self.spec.slide))

    def _first_rows(self, df: DataFrame) -> DataFrame:
        """Return the first row of each stored run. Rows from files without `_run` are runs of length 1."""
        return self._with_block(
            df.filter("_run IS NULL OR _run > 0").fillna(1, ["_run"])
        )

    def _all_rows(self, runs: DataFrame) -> DataFrame:
        """Expand runs to one row per window, inverting `_first_rows`. `_step` is the zero-based index in the run."""
        expanded = runs.selectExpr("*", "explode(sequence(0, _run - 1)) AS _step")
        start = F.expr(
            f"timestamp_micros(unix_micros(window_start) + _step * {self._slide}L)"
        )
        return expanded.withColumns(
            {
                "window_start": start,
                "window_end": shift_timestamp(start, self.spec.length),
            }
        )

    def _overlay(
        self, base: DataFrame, changes: DataFrame, change_count: int
    ) -> DataFrame:
        block_key = [*USER_DIRECTION_KEY, "_block"]
        columns = base.columns
        unchanged = base.limit(0)
        if change_count <= SMALL_CHANGESET_THRESHOLD:
            # The block keys of a small changeset can be broadcast, which avoids shuffling the unchanged blocks.
            changed_blocks = self._first_rows(changes).select(*block_key)
            stored = self._with_block(base)
            unchanged, base = (
                stored.join(changed_blocks, block_key, how).select(*columns)
                for how in ("left_anti", "left_semi")
            )
        runs = self._first_rows(changes.union(base.withColumn("_version", F.lit(0))))
        # Encode each run as a bitmask over its block. A window is superseded if a newer version sets the same bit.
        bit_offset = f"int(pmod(unix_micros(window_start) DIV {self._slide}, {_BLOCK}))"
        run_mask = F.expr(
            f"shiftleft(shiftrightunsigned(-1L, {_BLOCK} - _run), {bit_offset})"
        )
        newer_versions = (
            Window.partitionBy(*block_key)
            .orderBy(F.desc("_version"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        runs = repartition_by_keys(runs, *block_key).withColumn(
            "_hidden", F.zeroifnull(F.bit_or(run_mask).over(newer_versions))
        )
        runs = runs.withColumn("_hidden", F.col("_hidden").bitwiseAND(run_mask)).filter(
            F.col("_hidden") != run_mask
        )
        latest = self._all_rows(runs).filter(f"getbit(_hidden, {bit_offset}) = 0")
        latest = latest.withColumn(
            "_run",
            F.expr("CASE WHEN _hidden != 0 THEN 1 WHEN _step = 0 THEN _run ELSE 0 END"),
        )
        return latest.select(*columns).union(unchanged)

    def _write(
        self,
        df: DataFrame,
        batch_id: int,
        mark: int | None,
        kind: str,
        dealt: bool = False,
    ) -> str:
        if "_last_start" in df.columns:
            # Split runs at block boundaries, and at partition boundaries as partitions are read and merged separately.
            start_micros = "unix_micros(window_start)"
            slide = self._slide
            block_offset = f"pmod({start_micros} DIV {slide}, {_BLOCK})"
            period = f"({start_micros} DIV {_PERIOD})"
            period_end = f"if({period} < 0, {period} * {_PERIOD}, ({period} + 1) * {_PERIOD} - 1)"
            is_run_start = f"{start_micros} = _start OR {block_offset} = 0 OR ({start_micros} - {slide}) DIV {_PERIOD} != {period}"
            run_length = f"least((least(_last_start, {period_end}) - {start_micros}) DIV {slide} + 1, {_BLOCK} - {block_offset})"
            df = df.withColumn(
                "_run", F.expr(f"if({is_run_start}, int({run_length}), 0)")
            )
        elif "_run" not in df.columns:
            df = df.withColumn("_run", F.lit(1))
        return super()._write(df, batch_id, mark, kind, dealt)


class PaneTable(VersionedTable):
    """Persisted panes, partitioned by time and sorted by user. Each micro-batch adds only its partial aggregates."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sort_columns = (*USER_DIRECTION_KEY, "pane_start", "counterparty_id")
        super().__init__(
            spark,
            path,
            PANE_SCHEMA,
            part=f"unix_micros(pane_start) DIV {_PERIOD}",
            sorted_by=sort_columns,
        )

    def near(self, panes: DataFrame, length: timedelta) -> DataFrame:
        """Apply `panes_near` to the stored panes, pruning partitions by time and pushing down a filter on user."""
        period_bounds = (
            f"(unix_micros(pane_start) + {offset}) DIV {_PERIOD}"
            for offset in (-to_micros(length), to_micros(length))
        )
        periods = (
            panes.selectExpr(f"explode(sequence({', '.join(period_bounds)}))")
            .distinct()
            .collect()
        )
        stored = self.read(parts={period for (period,) in periods}).filter(
            build_pushdown_filter(panes, "user_id")
        )
        return panes_near(stored, panes, length)

    def _combined(self, df: DataFrame) -> DataFrame:
        return summed_panes(df)


class SlidingWindows(Metrics):
    """Window tables updated incrementally from a shared pane table, with support for arbitrarily late data.

    The panes are written last, so a batch replayed after a crash sees their pre-batch state.
    Jobs that maintain different windows in the same output folder each need a unique `name` for their pane table.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        specs: Sequence[WindowSpec],
        name: str = "window",
    ) -> None:
        self._spark = spark
        self.tables = [WindowTable(spark, output, spec) for spec in specs]
        # Use the same pane width for any subset of the standard windows, so they can be enabled or disabled later.
        self.width = pane_width([*STANDARD_WINDOWS, *specs])
        self.panes = PaneTable(
            spark, f"{output}/{name}_panes_{self.width.total_seconds():g}s"
        )

    def last_batch(self) -> int | None:
        last_applied_id = self.panes.last_batch()
        return (
            last_applied_id
            if last_applied_id is not None
            and all(table.has_batch(last_applied_id) for table in self.tables)
            else None
        )

    def rebuild(self, history: DataFrame, batch_id: int) -> None:
        with window_metrics_of_each(
            history, [table.spec for table in self.tables], self.width
        ) as (metrics, panes):
            table_metrics = zip(self.tables, metrics, strict=True)
            writes = [
                partial(table.replace, with_processed_at(df), batch_id)
                for table, df in table_metrics
            ]
            run_together(
                self._spark,
                [*writes, partial(self.panes.replace, panes, batch_id, dealt=True)],
            )

    def _fold_in(
        self, new_transfers: DataFrame, last_applied_id: int, batch_id: int
    ) -> None:
        new_panes = stage(leg_panes(new_transfers, self.width))
        max_length = max(table.spec.length for table in self.tables)
        # Sorting by distance lets the shorter windows skip most rows.
        stored_panes = stage(
            self.panes.near(new_panes.frame, max_length).sortWithinPartitions(
                "distance"
            )
        )

        def upsert_windows(table: WindowTable) -> None:
            nearby_panes = stored_panes.frame.filter(
                f"distance < {to_micros(table.spec.length)}"
            )
            table.upsert(
                with_processed_at(
                    pane_windows(new_panes.frame, table.spec, nearby_panes)
                ),
                batch_id,
            )

        run_together(
            self._spark, [partial(upsert_windows, table) for table in self.tables]
        )
        self.panes.upsert(new_panes.frame, batch_id)
        new_panes.release()
        stored_panes.release()


def history_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the append-only table of valid transfers from every micro-batch."""
    return AppendTable(spark, f"{output}/tx_history", TRANSFER_SCHEMA)


class MonitorHistory:
    """The full transfer history of an output folder: its own `stored` transfers plus any inherited history.

    The inherited source is recorded in the folder, so later jobs cannot update its tables from a different history.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self._notes = Folder(spark, f"{output}/_inherited")
        self.stored = history_table(spark, output)

    def inherited(self) -> str | None:
        """Return the URI of the inherited history, if any."""
        return self._note().get("uri")

    def inherit(self, uri: str, up_to: int | None = None) -> None:
        """Register `uri` as the inherited history, replacing any previous one.

        If `up_to` is set, `uri` is a snapshot of `read()` through that micro-batch and supersedes those batches too.
        """
        if uri != self.inherited():
            if up_to is None and self.last_batch() not in (None, INHERITED_BATCH_ID):
                raise ValueError(
                    f"a monitor has run here without {uri}; use a new output folder to start from it"
                )
            (self._notes / f"{len(self._notes.names()):06d}").write_text(
                json.dumps({"uri": uri, "up_to": up_to})
            )

    def last_batch(self) -> int | None:
        """Return the latest batch ID, or None if nothing is stored or inherited."""
        metadata = self._note()
        batch_ids = (
            self.stored.last_batch(),
            metadata.get("up_to"),
            INHERITED_BATCH_ID if metadata else None,
        )
        return max(
            (batch_id for batch_id in batch_ids if batch_id is not None), default=None
        )

    def read(self) -> DataFrame:
        """Return all transfers, reading the inherited history in place."""
        stored = self.stored.read()
        metadata = self._note()
        if not metadata:
            return stored
        inherited = (
            self._spark.read.schema(HISTORY_SCHEMA)
            .parquet(metadata["uri"])
            .select(*stored.columns)
        )
        if metadata["up_to"] is None:
            return stored.union(
                inherited.withColumn("batch_id", F.col("batch_id") - _INHERITED_SHIFT)
            )
        return stored.filter(F.col("batch_id") > metadata["up_to"]).union(inherited)

    def _note(self) -> dict:
        file_names = [name for name in self._notes.names() if name.isdigit()]
        return (
            json.loads((self._notes / file_names[-1]).read_text()) if file_names else {}
        )


def recent_users_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of the most recently seen users in the latest micro-batch."""
    return VersionedTable(spark, f"{output}/recent_users", LAST_SEEN_SCHEMA)


class ResultTables:
    """The result tables in one output folder."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        specs: Sequence[WindowSpec] = STANDARD_WINDOWS,
    ) -> None:
        self.recent_activity = VersionedTable(
            spark, f"{output}/recent_activity", ACTIVITY_SCHEMA
        )
        self.recent_users = recent_users_table(spark, output)
        self.lifetime = LifetimeTable(spark, output)
        self.sliding = SlidingWindows(spark, output, specs)
        self.windows = self.sliding.tables
        self.metrics: list[MetricTable] = [*self.windows, self.lifetime]
        self.all: list[VersionedTable] = [
            *self.metrics,
            self.recent_activity,
            self.recent_users,
        ]
        self.maintained: list[Metrics] = (
            [self.sliding, self.lifetime] if specs else [self.lifetime]
        )

    def labelled_windows(self) -> DataFrame:
        """Union all window tables, adding a `window_label` column to identify each."""
        labelled = (
            table.read().select(F.lit(table.spec.label).alias("window_label"), "*")
            for table in self.windows
        )
        return reduce(DataFrame.union, labelled)
