"""Archive old transfers from the live history while preserving lifetime metrics."""

import re
import uuid
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.functions.times import slot, slot_start
from txlens.model import DAY, HISTORY_SCHEMA, PAIR_KEY, USER_DIRECTION_KEY
from txlens.operators.legs import explode_directions
from txlens.operators.lifetime import merge_total_aggs, compute_pair_totals
from txlens.plans.concurrent import run_together
from txlens.sources.folders import Folder
from txlens.sources.tables import create_empty_df

RETENTION_DAYS = 90

_RUN_NAME = re.compile(r"run(\d{6,})-before(-?\d+)-batch(-?\d+)")
# Epoch day of 0001-01-01, used as the cutoff when no transfer has an event time.
_EARLIEST_DAY = -719_162


class _Run(NamedTuple):
    """An archive run, covering transfers dated before epoch day `cutoff` with a batch ID of at most `last_batch`."""

    number: int
    cutoff: int
    last_batch: int

    @property
    def name(self) -> str:
        return f"run{self.number:06d}-before{self.cutoff}-batch{self.last_batch}"

    def covers(self) -> Column:
        is_before_cutoff = F.col("event_time") < slot_start(F.lit(self.cutoff), DAY)
        return (
            F.col("event_time").isNotNull()
            & is_before_cutoff
            & (F.col("batch_id") <= self.last_batch)
        )


class Archive:
    """A transfer archive with one atomically committed directory per run.

    Each run stores its newly `archived` transfers, the remaining `live` history and the cumulative archived `totals`.
    Totals are stored per sender-receiver pair so that distinct counterparty counts stay exact.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._no_transfers = create_empty_df(spark, HISTORY_SCHEMA)

    def take_from(self, history: DataFrame, kept_days: int = RETENTION_DAYS) -> str:
        """Archive transfers dated more than `kept_days` before the latest event date and return the live history path.

        `history` is not modified. It may be a previous run's live history or still contain archived transfers, and it
        may include newer batches. In all cases, no transfer is archived or counted twice.
        """
        latest_day, last_batch = history.agg(
            slot(F.max("event_time"), DAY), F.max("batch_id")
        ).first()
        runs = self._runs()
        run = _Run(
            len(runs),
            _EARLIEST_DAY if latest_day is None else latest_day - kept_days,
            last_batch or 0,
        )
        if runs and run[1:] == runs[-1][1:]:
            return f"{self._folder.path}/{runs[-1].name}/live"
        for previous_run in runs:
            history = history.filter(~previous_run.covers())
        archived = history.filter(run.covers())
        totals = (
            self._totals()
            .unionByName(compute_pair_totals(archived))
            .groupBy(*PAIR_KEY)
            .agg(*merge_total_aggs())
        )
        staging_dir = self._folder / f"_pending-{uuid.uuid4().hex}"
        tables = {
            "archived": archived,
            "live": history.filter(~run.covers()),
            "totals": totals,
        }
        writes = [
            partial(df.write.parquet, f"{staging_dir.path}/{name}")
            for name, df in tables.items()
        ]
        run_together(self._spark, writes)
        staging_dir.move_to(self._folder / run.name)
        return f"{self._folder.path}/{run.name}/live"

    def archived(self) -> DataFrame:
        """Return all archived transfers."""
        return self._read("archived", self._runs(), self._no_transfers)

    def live(self) -> DataFrame:
        """Return the live transfers retained by the latest run."""
        return self._read("live", self._runs()[-1:], self._no_transfers)

    def lifetime_metrics(self) -> DataFrame:
        """Compute per-user metrics over live and archived transfers without scanning the archived rows."""
        archived_totals = self._totals().selectExpr("*", "tx_count AS archived_count")
        all_totals = archived_totals.unionByName(
            compute_pair_totals(self.live()).selectExpr("*", "0L AS archived_count")
        )
        aggs = [*merge_total_aggs(), F.sum("archived_count").alias("archived_count")]
        by_user_direction = explode_directions(
            all_totals.groupBy(*PAIR_KEY).agg(*aggs)
        ).groupBy(*USER_DIRECTION_KEY)
        return by_user_direction.agg(
            *aggs, F.count("*").alias("distinct_counterparties")
        ).selectExpr(
            *USER_DIRECTION_KEY,
            "archived_count",
            "tx_count - archived_count AS live_count",
            "tx_count",
            "total_amount",
            "total_amount / tx_count AS avg_amount",
            "first_event",
            "last_event",
            "distinct_counterparties",
        )

    def _totals(self) -> DataFrame:
        return self._read(
            "totals", self._runs()[-1:], compute_pair_totals(self._no_transfers)
        )

    def _runs(self) -> list[_Run]:
        return sorted(
            _Run(*map(int, match.groups()))
            for match in map(_RUN_NAME.fullmatch, self._folder.names())
            if match
        )

    def _read(
        self, table_name: str, runs: list[_Run], empty_df: DataFrame
    ) -> DataFrame:
        paths = [f"{self._folder.path}/{run.name}/{table_name}" for run in runs]
        return (
            self._spark.read.schema(empty_df.schema).parquet(*paths)
            if paths
            else empty_df
        )
