"""DuckDB SQL fragments shared by the `_sql` modules. Most constants are CTEs for use in `WITH` clauses.

The queries expect the four input tables to be registered as views of the same name, and work in any session time zone.
"""

from txlens.model import MESSAGE_FIELDS


def cents(amount_expr: str) -> str:
    """Return SQL that converts a finite amount to integer cents, rounding half away from zero."""
    return f"CAST(round(CAST(CAST({amount_expr} AS VARCHAR) AS DECIMAL(35, 18)) * 100) AS BIGINT)"


def to_utc(timestamp_expr: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to a naive UTC timestamp."""
    return f"({timestamp_expr} AT TIME ZONE 'UTC')"


def build_legs_cte(table: str) -> str:
    """Build the `legs` CTE, with a sent and a received row for each transfer in `table`."""
    return f"""legs AS (
    SELECT send_id AS user_id, 'sent' AS direction, receive_id AS counterparty_id, * FROM {table}
    UNION ALL
    SELECT receive_id, 'received', send_id, * FROM {table})"""


LEGS = build_legs_cte("tx_history")

MEASURABLE = f"""used AS MATERIALIZED (
    SELECT *, {cents("amount")} AS cents, epoch_us(event_time) AS micros, row_number() OVER () AS row_id
    FROM tx_history WHERE event_time IS NOT NULL AND isfinite(amount))"""

SPECS = """specs AS (
    SELECT window_label, length * 60000000::BIGINT AS length, slide * 60000000::BIGINT AS slide,
           delay * 60000000::BIGINT AS delay
    FROM (VALUES ('3h', 180, 30, 20), ('7d', 7 * 1440, 60, 120), ('3w', 21 * 1440, 360, 720),
                 ('3mo', 90 * 1440, 1440, 2880)) AS in_minutes(window_label, length, slide, delay))"""

WINDOW_LEGS = """window_legs AS (
    SELECT *, make_timestamptz(start) AS window_start, make_timestamptz(start + length) AS window_end
    FROM (SELECT *, unnest(range(micros - (micros % slide + slide) % slide, micros - length, -slide)) AS start
          FROM (SELECT *, epoch_us(event_time) AS micros FROM legs), specs))"""

MEASURES = """avg(amount) AS avg_amount, count(*) AS tx_count, sum(amount) AS total_amount,
       count(DISTINCT counterparty_id) AS distinct_counterparties"""

LIFETIME = f"""lifetime AS (
    SELECT * EXCLUDE (span),
           total_amount / greatest(1, span / 3600) AS avg_hourly_lifetime,
           total_amount / greatest(1, span / 86400) AS avg_daily_lifetime,
           total_amount / greatest(1, span / 604800) AS avg_weekly_lifetime,
           total_amount / greatest(1, span / 2592000) AS avg_monthly_lifetime
    FROM (SELECT user_id, direction, {MEASURES},
                 min(event_time) AS first_event, max(event_time) AS last_event,
                 coalesce(floor(epoch(max(event_time))) - floor(epoch(min(event_time))), 0) AS span
          FROM legs GROUP BY user_id, direction))"""

THRESHOLD = """CASE WHEN count(*) > 5 THEN quantile_cont(amount, 0.95) FILTER (NOT isnan(amount))
            ELSE max(amount) FILTER (NOT isnan(amount)) END"""

VALIDATED = """judged AS (
    SELECT *, CASE
        WHEN coalesce(value, '') = '' THEN 'empty'
        WHEN json_type(message) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN (message ->> 'send_id') IS NULL THEN 'no_send_id'
        WHEN (message ->> 'receive_id') IS NULL THEN 'no_receive_id'
        WHEN (message ->> 'amount') IS NULL THEN 'no_amount'
        WHEN json_type(message, '$.amount') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             AND (message ->> 'amount') != 'NaN' THEN 'bad_amount' END AS reason
    FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS message FROM feed_records))"""

_FIELDS = ", ".join(
    f"TRY_CAST(message ->> '{name}' AS {dtype}) AS {name}"
    for name, dtype in MESSAGE_FIELDS.items()
)
_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"

DECODED = rf"""{VALIDATED},
decoded AS MATERIALIZED (
    SELECT *, TRY_CAST(CASE WHEN regexp_full_match(date, '{_ISO_TIMESTAMP_PATTERN}(Z|[+-]\d\d:\d\d)') THEN date
                            WHEN regexp_full_match(date, '{_ISO_TIMESTAMP_PATTERN}') THEN date || 'Z' END
                       AS TIMESTAMPTZ) AS event_time
    FROM (SELECT partition_id, record_offset, appended_at, {_FIELDS} FROM judged WHERE reason IS NULL))"""


def summary_columns() -> str:
    """Return SQL for the 30 user summary aggregates. Expects one row per leg for each `period` it belongs to."""

    def build_agg_exprs(period: str, direction: str) -> dict[str, str]:
        filter_clause = f"FILTER (period = '{period}' AND direction = '{direction}')"
        count = f"nullif(count(*) {filter_clause}, 0)"
        total = f"sum(CASE WHEN isfinite(amount) THEN round(amount * 1e6)::HUGEINT END) {filter_clause}"
        rounded_avg = f"sign({total}) * ((abs({total}) + 5000 * {count}) // (10000 * {count})) / 100"
        return {
            "avg": f"CASE WHEN isfinite(sum(amount) {filter_clause}) THEN {rounded_avg} ELSE sum(amount) {filter_clause} END",
            "count": count,
            "distinct": f"nullif(count(DISTINCT counterparty_id) {filter_clause}, 0)",
        }

    columns = {}
    for direction, counterparty_role in (
        ("sent", "receivers"),
        ("received", "senders"),
    ):
        measures = build_agg_exprs("lifetime", direction)
        columns[f"lifetime_{direction}_count"] = measures["count"]
        columns[f"lifetime_{direction}_avg"] = measures["avg"]
        columns[f"lifetime_distinct_{counterparty_role}"] = measures["distinct"]
    for period in ("3h", "7d", "3w", "3mo"):
        for direction in ("sent", "received"):
            columns |= {
                f"{period}_{direction}_{name}": expr
                for name, expr in build_agg_exprs(period, direction).items()
            }
    return ",\n".join(f'{expr} AS "{name}"' for name, expr in columns.items())
