"""Sliding-window aggregates whose shuffle size does not grow with window overlap.

Grouping by `F.window` duplicates each row for every window that contains it: 168 times for a one-week window
with a one-hour slide. Here rows are pre-aggregated into *panes*, time intervals whose rows belong to the same windows
(Li et al., "No pane, no gain", 2005). A pane enters the sliding window once and leaves it once, so running
sums over those two *deltas* give every window. Aggregates are constant between deltas, and each such *run* of
identical windows is exploded to one row per window only after the last shuffle.

Only panes are sorted. A key has at most two panes per slide, so its load on a task is bounded by the time range,
regardless of its row count. All times are microseconds since the Unix epoch.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlens.functions.columns import window_by_keys
from txlens.functions.times import to_micros
from txlens.model import WindowSpec
from txlens.plans.sizing import repartition_by_keys

SPEC_COLUMNS = ("window_label", "_length", "_slide")
_PANE_COLUMNS = (*SPEC_COLUMNS, "_first", "_last")

# Only integers can be subtracted from a running sum without rounding error. The bound prevents overflow.
_IS_SAFE_INTEGER = f"value = rint(value) AND abs(value) < {2**44}"


def explode_specs(df: DataFrame, specs: Sequence[WindowSpec]) -> DataFrame:
    """Replicate each row once per spec, adding the spec's `window_label`, `_length` and `_slide`."""
    spec_literals = [
        (
            F.lit(spec.label).alias("window_label"),
            F.expr(f"{to_micros(spec.length)}L AS _length"),
            F.expr(f"{to_micros(spec.slide)}L AS _slide"),
        )
        for spec in specs
    ]
    if len(spec_literals) == 1:
        # Plain literals are constant-folded and dropped from the shuffle keys.
        return df.select("*", *spec_literals[0])
    return df.select(
        "*", F.inline(F.array(*(F.struct(*columns) for columns in spec_literals)))
    )


def _first_window_start(
    timestamp: str, length: str = "_length", slide: str = "_slide"
) -> str:
    """Return SQL for the start of the first window that contains `timestamp`."""
    return f"({timestamp} - {length} - pmod({timestamp} - {length}, {slide}) + {slide})"


def _last_start(timestamp: str, slide: str = "_slide") -> str:
    """Return SQL for the start of the last window that contains `timestamp`."""
    return f"({timestamp} - pmod({timestamp}, {slide}))"


def to_panes(
    df: DataFrame,
    keys: Sequence[str],
    specs: Sequence[WindowSpec],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Compute `row_count`, `sums` and the window range `_first` to `_last` per key, `event_time` pane and spec.

    Pre-aggregated input can supply its own `row_count` in `sums`.

    `gained` is 1 if the key enters the sliding window with this pane, and `lost` is 1 if it leaves with it.
    Summing these flags over a set's members gives an exact distinct count without collecting the set.
    """
    return explode_specs(_build_linked_panes(df, keys, specs, sums), specs).selectExpr(
        "* EXCEPT (_at, _before, _after)",
        *_window_range_exprs(),
        *_membership_flag_exprs(),
    )


def build_shared_panes(
    panes: DataFrame,
    keys: Sequence[str],
    member_column: str,
    specs: Sequence[WindowSpec],
) -> DataFrame:
    """Add the `to_panes` membership flags per key and member, as `gained_<n>` and `lost_<n>` for the n-th spec.

    Each pane must start at `_at` and cross no window boundary. The specs must not have gaps between windows.
    """
    # The hash speeds up the sort, as in `window_by_keys`. It excludes the member to keep a key's panes contiguous.
    member_window = Window.partitionBy(F.xxhash64(*keys), *keys, member_column).orderBy(
        "_at"
    )
    linked_panes = panes.withColumns(
        {
            "_before": F.lag("_at").over(member_window),
            "_after": F.lead("_at").over(member_window),
        }
    )
    flag_exprs = (
        _membership_flag_exprs(
            f"{to_micros(spec.length)}L", f"{to_micros(spec.slide)}L", f"_{n}"
        )
        for n, spec in enumerate(specs)
    )
    return linked_panes.selectExpr("* EXCEPT (_before, _after)", *chain(*flag_exprs))


def select_spec_panes(
    shared_panes: DataFrame, specs: Sequence[WindowSpec], spec_index: int
) -> DataFrame:
    """Convert the output of `build_shared_panes`, or an aggregate of it, to the panes of one spec."""
    flag_exprs = (f"{flag}_{spec_index} AS {flag}" for flag in ("gained", "lost"))
    return explode_specs(shared_panes, [specs[spec_index]]).selectExpr(
        "*", *_window_range_exprs(), *flag_exprs
    )


def _window_range_exprs() -> tuple[str, str]:
    return f"{_first_window_start('_at')} AS _first", f"{_last_start('_at')} AS _last"


def _membership_flag_exprs(
    length: str = "_length", slide: str = "_slide", suffix: str = ""
) -> list[str]:
    return [
        f"if({_last_start(earlier, slide)} + {slide} >= {_first_window_start(later, length, slide)}, 0, 1) AS {name}{suffix}"
        for name, earlier, later in (
            ("gained", "_before", "_at"),
            ("lost", "_at", "_after"),
        )
    ]


def _build_linked_panes(
    df: DataFrame,
    keys: Sequence[str],
    specs: Sequence[WindowSpec],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Aggregate per key and pane start `_at`, adding the previous and next pane starts as `_before` and `_after`."""
    if len(specs) > 1 and any(spec.length < spec.slide for spec in specs):
        raise ValueError(
            "windows with gaps between them cannot share panes with other windows"
        )
    timestamp = "unix_micros(event_time)"
    filtered = df.filter("event_time IS NOT NULL")
    boundaries = []
    for spec in specs:
        length = f"{to_micros(spec.length)}L"
        slide = f"{to_micros(spec.slide)}L"
        boundaries += [
            _last_start(timestamp, slide),
            f"{_first_window_start(timestamp, length, slide)} + {length} - {slide}",
        ]
        if spec.length < spec.slide:
            filtered = filtered.filter(f"pmod({timestamp}, {slide}) < {length}")
    # Panes start at every window boundary of every spec, so all specs share one aggregation and one sort.
    panes = filtered.groupBy(
        *keys, F.expr(f"greatest({', '.join(boundaries)}) AS _at")
    ).agg(
        *(
            F.sum(value).alias(name)
            for name, value in {"row_count": F.lit(1), **sums}.items()
        )
    )
    key_window = window_by_keys(*keys).orderBy("_at")
    adjacent_starts = {
        "_before": F.lag("_at").over(key_window),
        "_after": F.lead("_at").over(key_window),
    }
    return (repartition_by_keys(panes, *keys) if keys else panes).withColumns(
        adjacent_starts
    )


def merge_panes(
    panes: DataFrame, keys: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    """Roll up panes to the coarser `keys`, summing `sum_columns`."""
    return panes.groupBy(*_PANE_COLUMNS, *keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in sum_columns)
    )


def to_window_deltas(panes: DataFrame) -> DataFrame:
    """Emit two rows per pane: `_sign` 1 at the `_start` of its first window, and -1 one slide after its last."""
    return panes.selectExpr("*", "explode(array(1, -1)) AS _sign").selectExpr(
        "*", "if(_sign > 0, _first, _last + _slide) AS _start"
    )


def to_runs(
    panes: DataFrame,
    keys: Sequence[str],
    counters: Sequence[str] = (),
    dealt: bool = False,
) -> DataFrame:
    """Return one row per run of identical, non-empty windows, with starts from `_start` to `_last_start`.

    Each run has the number of `members` and the sums of the panes' `row_count`, integer `counters` and optional
    double `value`. The rare fractional, very large or non-finite value is excluded from the running sum. Its pane
    is exploded to each of its windows and the value is added there, so it cannot affect other windows.

    Set `dealt` if the panes are already partitioned by `keys`, to avoid another shuffle.
    """
    panes = panes if "value" in panes.columns else panes.withColumn("value", F.lit(0.0))
    starts = f"if({_IS_SAFE_INTEGER}, array(_first, _last + _slide), sequence(_first, _last + _slide, _slide))"
    # Repartitioning before exploding panes into deltas shuffles at most half as many rows.
    deltas = (panes if dealt else repartition_by_keys(panes, *keys)).selectExpr(
        "*", f"explode({starts}) AS _start"
    )
    sign = "CASE WHEN _start = _first THEN 1 WHEN _start > _last THEN -1 ELSE 0 END"
    delta_exprs = {name: f"{sign} * {name}" for name in ("row_count", *counters)}
    delta_exprs["members"] = f"{sign} * if(_start = _first, gained, lost)"

    key_window = window_by_keys(*keys, "window_label").orderBy("_start")
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    same_start_window = key_window.rangeBetween(0, 0)
    running_totals = deltas.select(
        *SPEC_COLUMNS,
        *keys,
        "_start",
        F.lead("_start").over(key_window).alias("_next"),
        *(
            F.expr(f"sum({delta})").over(running_window).alias(name)
            for name, delta in delta_exprs.items()
        ),
        F.expr(f"sum(if({_IS_SAFE_INTEGER}, {sign} * CAST(value AS bigint), 0))")
        .over(running_window)
        .alias("_whole"),
        F.expr(f"sum(if({_IS_SAFE_INTEGER} OR _start > _last, 0, value))")
        .over(same_start_window)
        .alias("_rest"),
    )
    return running_totals.filter("row_count > 0 AND _next > _start").selectExpr(
        *SPEC_COLUMNS,
        *keys,
        "_start",
        "_next - _slide AS _last_start",
        *delta_exprs,
        "_whole + _rest AS value",
    )


def explode_windows(runs: DataFrame) -> DataFrame:
    """Explode runs to one row per window, with `window_start` and `window_end`. This needs no shuffle."""
    return runs.selectExpr(
        "*", "explode(sequence(_start, _last_start, _slide)) AS _window"
    ).selectExpr(
        "*",
        "timestamp_micros(_window) AS window_start",
        "timestamp_micros(_window + _length) AS window_end",
    )
