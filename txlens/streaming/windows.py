"""Standalone streaming queries, each maintaining one sliding-window table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txlens.functions.money import money_sum
from txlens.functions.times import to_micros, slot
from txlens.jobs.results import (
    PaneTable,
    SlidingWindows,
    WindowTable,
    with_processed_at,
)
from txlens.model import (
    PAIR_KEY,
    USER_DIRECTION_KEY,
    STANDARD_WINDOWS,
    THREE_HOURS,
    WindowSpec,
)
from txlens.operators.ingest import decode_transfers
from txlens.operators.legs import explode_directions
from txlens.operators.panes import leg_panes, pane_width, pane_windows, summed_panes
from txlens.operators.windows import WINDOW_COLUMNS
from txlens.plans.scratch import stage
from txlens.plans.settings import by_default
from txlens.streaming.job import StreamJob

# Spark's default state store keeps every open window and its sketch on the heap. RocksDB keeps them on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _decode_timestamped_transfers(records: DataFrame) -> DataFrame:
    return (
        decode_transfers(records)
        .select(*PAIR_KEY, "amount", "event_time")
        .filter("event_time IS NOT NULL")
    )


def start_windows_any_lateness(
    spark: SparkSession, job: StreamJob, spec: WindowSpec = THREE_HOURS
) -> StreamingQuery:
    """Maintain a window table that accepts arbitrarily late data, at the cost of retaining all panes."""
    windows = SlidingWindows(spark, job.output, [spec], name=f"window_{spec.label}")

    def update_windows(transfers: DataFrame, batch_id: int) -> None:
        staged_transfers = stage(transfers)
        windows.advance(staged_transfers.frame, batch_id)
        staged_transfers.release()

    return job.run(
        _decode_timestamped_transfers(job.records(spark)),
        update_windows,
        [*windows.tables, windows.panes],
    )


class WatermarkedWindows:
    """A window table that finalizes each window once the maximum event time is `spec.delay` past its end.

    The state consists of the panes of open windows, stored together with the watermark. An aggregation in
    Spark's state store would keep up to 168 rows with sketches per pane (see `start_stateful_windows`).
    """

    def __init__(self, spark: SparkSession, output: str, spec: WindowSpec) -> None:
        self._spec = spec
        self.windows = WindowTable(spark, output, spec)
        self.open_panes = PaneTable(spark, f"{output}/open_panes_{spec.label}")

    def process(self, transfers: DataFrame, batch_id: int) -> None:
        """Upsert the open windows affected by a micro-batch, then advance the watermark."""
        if self.open_panes.has_batch(batch_id):
            return
        length = to_micros(self._spec.length)
        delay = to_micros(self._spec.delay)
        old_watermark = (
            -(2**62)
            if (stored_watermark := self.open_panes.last_mark()) is None
            else stored_watermark
        )
        staged_transfers = stage(transfers)
        new_watermark = staged_transfers.frame.selectExpr(
            f"greatest(unix_micros(max(event_time)) - {delay}, {old_watermark})"
        ).first()[0]
        staged_panes = staged_transfers.succeeded_by(
            leg_panes(staged_transfers.frame, pane_width([self._spec]))
        )
        accepted_panes = staged_panes.frame.filter(
            f"unix_micros(pane_start) > {old_watermark - length}"
        )

        existing_panes = self.open_panes.near(accepted_panes, self._spec.length)
        updated_windows = pane_windows(
            accepted_panes, self._spec, existing_panes, ending_after=old_watermark
        )
        # Write the state last so that a replay sees the state from the previous batch.
        self.windows.upsert(with_processed_at(updated_windows), batch_id)
        if new_watermark // length > old_watermark // length:
            # Evict expired panes once per window length so that each pane is rewritten only once or twice.
            retained_panes = (
                self.open_panes.read()
                .unionByName(accepted_panes)
                .filter(f"unix_micros(pane_start) > {new_watermark - length}")
            )
            self.open_panes.replace(
                summed_panes(retained_panes), batch_id, mark=new_watermark
            )
        else:
            self.open_panes.upsert(accepted_panes, batch_id, mark=new_watermark)
        staged_panes.release()


def start_watermarked_windows(
    spark: SparkSession, job: StreamJob, specs: Sequence[WindowSpec] = STANDARD_WINDOWS
) -> list[StreamingQuery]:
    """Start one independent `WatermarkedWindows` query per spec, each with its own watermark delay and checkpoint."""
    queries = []
    for spec in specs:
        sub_job = job.part(spec.label)
        processor = WatermarkedWindows(spark, job.output, spec)
        tables = [processor.windows, processor.open_panes]
        queries.append(
            sub_job.run(
                _decode_timestamped_transfers(sub_job.records(spark)),
                processor.process,
                tables,
            )
        )
    return queries


def aggregate_window_metrics(transfers: DataFrame, spec: WindowSpec) -> DataFrame:
    """Compute window metrics as a watermarked streaming aggregation, with approximate distinct counterparty counts."""
    length, slide, delay = (
        f"{to_micros(span)} microseconds"
        for span in (spec.length, spec.slide, spec.delay)
    )
    return (
        explode_directions(transfers.select(*PAIR_KEY, "amount", "event_time"))
        .withWatermark("event_time", delay)
        # Co-locate legs that share windows so each task builds only its share of the sketches, regardless of file size.
        .repartition(*USER_DIRECTION_KEY, slot("event_time", spec.length))
        .groupBy(F.window("event_time", length, slide), *USER_DIRECTION_KEY)
        .agg(
            F.count("*").alias("tx_count"),
            money_sum("amount").alias("total_amount"),
            F.approx_count_distinct("counterparty_id").alias("distinct_counterparties"),
        )
        .selectExpr(
            "*",
            "total_amount / tx_count AS avg_amount",
            "window.start AS window_start",
            "window.end AS window_end",
        )
        .select(*WINDOW_COLUMNS)
    )


def start_stateful_windows(
    spark: SparkSession, job: StreamJob, spec: WindowSpec = THREE_HOURS
) -> StreamingQuery:
    """Upsert updates from `aggregate_window_metrics`. Best for low window overlap and short trigger intervals.

    Earlier transfers are never reread, but the state grows with window overlap. Unless the session configures
    a state store provider, the state is kept in RocksDB with bounded memory per executor.
    """
    table = WindowTable(spark, job.output, spec)

    def upsert_windows(updated_windows: DataFrame, batch_id: int) -> None:
        table.upsert(with_processed_at(updated_windows), batch_id)

    with by_default(spark, _ROCKSDB_STATE_SETTINGS):
        return job.run(
            aggregate_window_metrics(decode_transfers(job.records(spark)), spec),
            upsert_windows,
            [table],
            "update",
        )
