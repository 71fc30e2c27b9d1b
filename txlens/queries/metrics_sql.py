"""DuckDB SQL equivalents of the queries in `txlens.queries.metrics`."""

from txlens.queries.shared_sql import (
    LEGS,
    LIFETIME,
    MEASURES,
    SPECS,
    WINDOW_LEGS,
    summary_columns,
)

TRANSFER_LEGS = f"""
WITH {LEGS}
SELECT user_id, event_time, amount, counterparty_id, direction, tx_type, tx_id FROM legs
"""

LIFETIME_METRICS = f"WITH {LEGS}, {LIFETIME} SELECT * FROM lifetime"


def _window_metrics_sql(label: str, specs_cte: str = SPECS) -> str:
    return f"""
WITH {LEGS}, {specs_cte}, {WINDOW_LEGS}
SELECT user_id, direction, {MEASURES}, window_start, window_end
FROM window_legs
WHERE window_label = '{label}'
GROUP BY ALL
"""


WINDOW_METRICS_3H = _window_metrics_sql("3h")
WINDOW_METRICS_7D = _window_metrics_sql("7d")
WINDOW_METRICS_3W = _window_metrics_sql("3w")
WINDOW_METRICS_3MO = _window_metrics_sql("3mo")
WINDOW_METRICS_CUSTOM = _window_metrics_sql(
    "custom",
    "specs AS (SELECT 'custom' AS window_label, 24 * 3600000000 AS length, 10 * 3600000000 AS slide)",
)

_TRAILING_LEGS = """trailing_legs AS (
    SELECT * FROM legs, specs, (SELECT max(event_time) AS as_of FROM tx_history)
    WHERE epoch_us(event_time) > epoch_us(as_of) - length)"""

TRAILING_METRICS = f"""
WITH {LEGS}, {SPECS}, {_TRAILING_LEGS}
SELECT window_label, user_id, direction, as_of, {MEASURES} FROM trailing_legs GROUP BY ALL
"""

LATEST_WINDOW_PER_USER = f"""
WITH {LEGS}, {SPECS}, {WINDOW_LEGS}
SELECT * FROM (
    SELECT window_label, user_id, direction, {MEASURES}, window_start, window_end FROM window_legs GROUP BY ALL)
QUALIFY window_end = max(window_end) OVER (PARTITION BY window_label, user_id, direction)
"""

COUNTERPARTY_DELTAS = f"""
WITH {LEGS}, {SPECS}, {WINDOW_LEGS},
members AS (SELECT DISTINCT window_label, user_id, direction, counterparty_id, start, slide FROM window_legs),
compared AS (
    SELECT window_label, user_id, direction, start,
           now.slide IS NOT NULL AS is_in, earlier.slide IS NOT NULL AS was_in
    FROM members AS now
    FULL JOIN (SELECT * REPLACE (start + slide AS start) FROM members) AS earlier
    USING (window_label, user_id, direction, counterparty_id, start))
SELECT window_label, user_id, direction, make_timestamptz(start) AS window_start,
       count(*) FILTER (is_in) AS distinct_counterparties,
       count(*) FILTER (NOT was_in) AS gained, count(*) FILTER (NOT is_in) AS lost
FROM compared
GROUP BY ALL
HAVING gained > 0 OR lost > 0
"""

USER_SUMMARY_TRAILING = f"""
WITH {LEGS}, {SPECS}, {_TRAILING_LEGS}
SELECT user_id, {summary_columns()}
FROM (SELECT 'lifetime' AS period, * FROM legs
      UNION ALL BY NAME
      SELECT window_label AS period, * FROM trailing_legs)
GROUP BY user_id
"""
