"""DuckDB SQL equivalents of the queries in `txlens.queries.upkeep`."""

from txlens.queries.shared_sql import (
    DECODED,
    LEGS,
    LIFETIME,
    MEASURES,
    SPECS,
    WINDOW_LEGS,
    build_legs_cte,
    to_utc,
)

HISTORY_QUALITY_BY_BATCH = """
SELECT batch_id, count(*) AS row_count,
       count(*) FILTER (event_time IS NULL) AS undated,
       count(*) FILTER (tx_id IS NULL) AS without_tx_id,
       count(*) FILTER (send_id = receive_id) AS self_transfers,
       count(*) FILTER (amount <= 0 OR NOT isfinite(amount)) AS odd_amounts,
       count(*) FILTER (tx_type IS NULL OR tx_type NOT IN ('transfer', 'fraud_alert')) AS unknown_types,
       count(tx_id) FILTER (batch_id > first_batch) AS redelivered,
       count(tx_id) - count(DISTINCT tx_id) AS repeats_within
FROM (SELECT *, min(batch_id) OVER (PARTITION BY tx_id) AS first_batch FROM tx_history)
GROUP BY batch_id
"""

DEDUPE_HISTORY = """
SELECT tx_id, send_id, receive_id, amount, event_time, batch_id,
       CASE WHEN tx_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY tx_id) END AS copies
FROM tx_history
QUALIFY tx_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY tx_id ORDER BY batch_id, event_time NULLS LAST, amount, send_id, receive_id)
"""

CONFLICTING_REDELIVERIES = """
SELECT tx_id, count(*) AS copies, count(DISTINCT [send_id, receive_id]) > 1 AS parties_differ,
       count(DISTINCT amount) > 1 AS amounts_differ, count(DISTINCT [event_time]) > 1 AS times_differ,
       min(amount) AS least_amount, max(amount) AS greatest_amount,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM tx_history
WHERE tx_id IS NOT NULL
GROUP BY tx_id
HAVING parties_differ OR amounts_differ OR times_differ
"""

MERGE_FEED_INTO_HISTORY = f"""
WITH {DECODED}
SELECT tx_id, send_id, receive_id, amount, event_time, tx_type, 'history' AS origin FROM tx_history
UNION ALL
SELECT tx_id, send_id, receive_id, amount, event_time, tx_type, 'feed'
FROM decoded ANTI JOIN tx_history USING (tx_id)
WHERE tx_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY appended_at, partition_id, record_offset) = 1
"""

COMPACT_HISTORY = f"""
SELECT coalesce({to_utc("event_time")}::DATE::VARCHAR, 'undated') AS event_day, count(*) AS row_count,
       count(DISTINCT tx_id) AS distinct_tx_ids, sum(amount) AS total_amount,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM tx_history
GROUP BY ALL
"""

REBUILD_SNAPSHOTS_FROM_HISTORY = f"""
WITH {LEGS}, {SPECS}, {WINDOW_LEGS},
stored AS (
    SELECT 'lifetime' AS table_name, user_id, direction, count(*) AS tx_count, sum(amount) AS total_amount
    FROM legs GROUP BY user_id, direction
    UNION ALL
    SELECT 'windowed_' || window_label, user_id, direction, count(*), sum(amount)
    FROM window_legs GROUP BY window_label, user_id, direction, start)
SELECT table_name, user_id, direction, count(*) AS row_count, sum(tx_count)::BIGINT AS count_sum,
       max(tx_count) AS count_max, sum(total_amount) AS amount_sum
FROM stored
GROUP BY ALL
"""

_PREVIOUS_LEG_COUNT = (
    "count(*) FILTER (batch_id < (SELECT max(batch_id) FROM tx_history))"
)

UPSERT_LIFETIME_METRICS = f"""
WITH {LEGS}, {LIFETIME},
changes AS (
    SELECT user_id, direction,
           CASE {_PREVIOUS_LEG_COUNT} WHEN 0 THEN 'inserted' WHEN count(*) THEN 'unchanged' ELSE 'updated' END
               AS change_kind
    FROM legs GROUP BY user_id, direction)
SELECT * FROM lifetime JOIN changes USING (user_id, direction)
"""

UPSERT_WINDOW_METRICS = f"""
WITH {LEGS}, {SPECS}, {WINDOW_LEGS}
SELECT *, CASE previous_count WHEN 0 THEN 'inserted' ELSE 'updated' END AS change_kind
FROM (SELECT user_id, direction, {MEASURES}, window_start, window_end, {_PREVIOUS_LEG_COUNT} AS previous_count
      FROM window_legs WHERE window_label = '3h' GROUP BY user_id, direction, window_start, window_end)
WHERE tx_count > previous_count
"""

ARCHIVE_OLD_HISTORY = f"""
WITH {LEGS}, newest AS (SELECT max({to_utc("event_time")})::DATE - 90 AS cutoff FROM tx_history)
SELECT user_id, direction, count(*) FILTER ({to_utc("event_time")} < cutoff) AS archived_count,
       count(*) - archived_count AS live_count, count(*) AS tx_count, sum(amount) AS total_amount,
       avg(amount) AS avg_amount, min(event_time) AS first_event, max(event_time) AS last_event,
       count(DISTINCT counterparty_id) AS distinct_counterparties
FROM legs, newest
GROUP BY user_id, direction
"""

RECOMPUTE_METRICS_AFTER_REPAIR = f"""
WITH marked AS MATERIALIZED (
    SELECT *, tx_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY tx_id ORDER BY batch_id, event_time NULLS LAST, amount, send_id, receive_id) AS kept
    FROM tx_history),
{build_legs_cte("marked")}, {SPECS}, {WINDOW_LEGS},
counted AS (
    SELECT 'lifetime' AS table_name, * FROM legs
    UNION ALL BY NAME
    SELECT 'windowed_' || window_label AS table_name, * FROM window_legs)
SELECT table_name, user_id, direction, window_start, count(*) AS previous_count, sum(amount) AS previous_amount,
       count(*) FILTER (kept) AS tx_count, sum(amount) FILTER (kept) AS total_amount,
       CASE tx_count WHEN 0 THEN 'deleted' ELSE 'updated' END AS change_kind
FROM counted
GROUP BY table_name, user_id, direction, window_start
HAVING tx_count < previous_count
"""
