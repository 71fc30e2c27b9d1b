"""DuckDB SQL equivalents of the queries in `txlens.queries.dashboard`."""

from txlens.queries.shared_sql import (
    LEGS,
    MEASURES,
    SPECS,
    THRESHOLD,
    WINDOW_LEGS,
    summary_columns,
)

_DISPLAY_COLUMNS = "tx_id, send_id, receive_id, amount, date, tx_type, event_time"
_LATEST_FIRST_ORDER = "ORDER BY event_time DESC NULLS LAST, tx_id, send_id, receive_id, amount, date, tx_type"
_ANOMALY = """CASE WHEN tx_type = 'fraud_alert' THEN 'FRAUD'
            WHEN amount >= threshold AND NOT isnan(amount) THEN 'HIGH' ELSE '' END AS anomaly"""

RECENT_ACTIVITY = f"""
SELECT (row_number() OVER ({_LATEST_FIRST_ORDER}))::INTEGER AS row_no, {_DISPLAY_COLUMNS} FROM tx_history QUALIFY row_no <= 200
"""

USER_LAST_SEEN = f"WITH {LEGS} SELECT user_id, max(event_time) AS last_seen FROM legs GROUP BY user_id"

RECENT_USERS = f"{USER_LAST_SEEN} ORDER BY last_seen DESC NULLS LAST, user_id LIMIT 20"

FRESH_ACTIVITY = f"""
WITH readings AS (
    SELECT latest + to_seconds(wait) AS as_of, wait > 10 AS is_fallback
    FROM (SELECT max(event_time) AS latest FROM tx_history), (VALUES (-5), (10), (60)) AS waits(wait)
    WHERE latest IS NOT NULL)
SELECT as_of, {_DISPLAY_COLUMNS}, coalesce(tx_type = 'fraud_alert', false) AS is_fraud, is_fallback
FROM tx_history, readings
QUALIFY CASE WHEN is_fallback THEN row_number() OVER (PARTITION BY as_of {_LATEST_FIRST_ORDER}) <= 50
             ELSE event_time >= as_of - INTERVAL 10 SECONDS END
"""

LIVE_ACTIVITY_FLAGS = f"""
WITH readings AS (
    SELECT latest + to_seconds(wait) AS as_of
    FROM (SELECT max(event_time) AS latest FROM tx_history), (VALUES (0), (10), (60)) AS waits(wait)
    WHERE latest IS NOT NULL),
eligible AS (
    SELECT *, event_time >= as_of - INTERVAL 10 SECONDS AS fresh FROM tx_history, readings
    QUALIFY fresh OR NOT bool_or(fresh) OVER (PARTITION BY as_of)),
shown AS (
    SELECT *, (row_number() OVER (PARTITION BY as_of {_LATEST_FIRST_ORDER}))::INTEGER AS row_no FROM eligible
    QUALIFY row_no <= 50)
SELECT as_of, row_no, {_DISPLAY_COLUMNS}, {_ANOMALY}
FROM shown JOIN (SELECT as_of, {THRESHOLD} AS threshold FROM shown GROUP BY as_of) USING (as_of)
"""

REPLAY_FLAGS_BY_BATCH = f"""
WITH shown AS (
    SELECT *, (row_number() OVER (PARTITION BY batch_id {_LATEST_FIRST_ORDER}))::INTEGER AS row_no FROM tx_history
    QUALIFY row_no <= 50)
SELECT batch_id, row_no, {_DISPLAY_COLUMNS}, {_ANOMALY}
FROM shown JOIN (SELECT batch_id, {THRESHOLD} AS threshold FROM shown GROUP BY batch_id) USING (batch_id)
"""

FLAG_ANOMALIES = f"""
SELECT {_DISPLAY_COLUMNS}, threshold, {_ANOMALY} FROM tx_history, (SELECT {THRESHOLD} AS threshold FROM tx_history)
"""

FLAG_ANOMALIES_PER_SENDER = f"""
SELECT {_DISPLAY_COLUMNS}, threshold, {_ANOMALY}
FROM tx_history JOIN (SELECT send_id, {THRESHOLD} AS threshold FROM tx_history GROUP BY send_id) USING (send_id)
WHERE anomaly != ''
"""

WINDOW_DETAIL_RECENT_USERS = f"""
WITH {LEGS}, {SPECS}, {WINDOW_LEGS}
SELECT * FROM (
    SELECT window_label, user_id, direction, {MEASURES}, window_start, window_end
    FROM window_legs SEMI JOIN ({RECENT_USERS}) USING (user_id) GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY window_label ORDER BY window_end DESC, user_id, direction) <= 20
"""

REFRESH_DASHBOARD = f"""
WITH {LEGS}, {SPECS}, {WINDOW_LEGS}
SELECT user_id, {summary_columns()}
FROM (SELECT 'lifetime' AS period, * FROM legs SEMI JOIN ({RECENT_USERS}) USING (user_id)
      UNION ALL BY NAME
      SELECT window_label AS period, * FROM window_legs SEMI JOIN ({RECENT_USERS}) USING (user_id)
      QUALIFY start = max(start) OVER (PARTITION BY window_label, user_id, direction))
GROUP BY user_id
"""
