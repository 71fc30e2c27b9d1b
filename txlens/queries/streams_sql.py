"""DuckDB SQL equivalents of the queries in `txlens.queries.streams`."""

from txlens.queries.accounts_sql import OPENING
from txlens.queries.shared_sql import (
    DECODED,
    LIFETIME,
    MEASURES,
    SPECS,
    WINDOW_LEGS,
    cents,
    build_legs_cte,
    to_utc,
)

_FEED_LEGS = f"{DECODED}, {build_legs_cte('decoded')}"
_WEEK = f"date_trunc('week', {to_utc('appended_at')})::DATE"

MONITOR_TRANSFER_STREAM = f"WITH {_FEED_LEGS}, {LIFETIME} SELECT * FROM lifetime"

EXPORT_RESULT_TABLES = f"""
WITH {DECODED}, stored AS (FROM tx_history UNION ALL BY NAME FROM decoded), {build_legs_cte("stored")}, {SPECS}, {WINDOW_LEGS},
last_week AS (SELECT max({_WEEK}) FROM feed_records),
exported AS (
    SELECT 'lifetime' AS table_name, user_id, count(*) AS tx_count, sum(amount) AS amount, 'all' AS end_day
    FROM legs GROUP BY user_id, direction
    UNION ALL
    SELECT 'windowed_' || window_label, user_id, count(*), sum(amount), {to_utc("window_end")}::DATE::VARCHAR
    FROM window_legs GROUP BY window_label, user_id, direction, window_end
    UNION ALL
    (SELECT 'recent_users', user_id, NULL, NULL, 'all' FROM legs WHERE {_WEEK} = (FROM last_week)
     GROUP BY user_id ORDER BY max(event_time) DESC NULLS LAST, user_id LIMIT 20)
    UNION ALL
    (SELECT 'recent_activity', NULL, NULL, amount, 'all' FROM decoded WHERE {_WEEK} = (FROM last_week)
     ORDER BY event_time DESC NULLS LAST, tx_id, send_id, receive_id, amount LIMIT 200))
SELECT table_name, end_day, count(*) AS row_count, nullif(count(DISTINCT user_id), 0) AS user_count,
       sum(tx_count)::BIGINT AS count_sum, max(tx_count) AS count_max,
       sum(CASE WHEN NOT isfinite(amount) THEN 0 ELSE amount END) AS amount_sum,
       sum((NOT isfinite(amount))::INTEGER)::BIGINT AS nonfinite_rows
FROM exported
GROUP BY ALL
"""

STREAM_FEED_TO_HISTORY = f"WITH {DECODED} SELECT * EXCLUDE (partition_id, record_offset, appended_at) FROM decoded"

STREAM_WINDOWS_WATERMARKED = f"""
WITH {_FEED_LEGS}, {SPECS}, {WINDOW_LEGS},
weeks AS (
    SELECT week_start,
           max(newest) OVER (ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before
    FROM (SELECT {_WEEK} AS week_start, max(epoch_us(event_time)) AS newest FROM decoded GROUP BY ALL))
SELECT window_label, user_id, direction, {MEASURES}, window_start, window_end
FROM window_legs JOIN weeks ON week_start = {_WEEK}
WHERE seen_before IS NULL OR seen_before < start + length + delay
GROUP BY ALL
"""

STREAM_WINDOWS_ANY_LATENESS = f"""
WITH {_FEED_LEGS}, {SPECS}, {WINDOW_LEGS}
SELECT user_id, direction, {MEASURES}, window_start, window_end
FROM window_legs
WHERE window_label = '3h'
GROUP BY ALL
"""

STREAM_FROM_LATEST_OFFSET = f"""
WITH {DECODED}
SELECT partition_id, record_offset, tx_id, send_id, receive_id, amount, event_time, tx_type
FROM decoded
WHERE appended_at > (SELECT max(appended_at) FROM feed_records) - INTERVAL 24 HOURS
"""

STREAM_RECENT_USERS = f"""
WITH {_FEED_LEGS}
SELECT * FROM (SELECT {_WEEK} AS week_start, user_id, max(event_time) AS last_seen FROM legs GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY last_seen DESC NULLS LAST, user_id) <= 20
"""

STREAM_DEDUPE_TRANSFERS = f"""
WITH {DECODED}
SELECT DISTINCT tx_id, send_id, receive_id, amount, event_time FROM decoded WHERE tx_id IS NOT NULL
UNION ALL
SELECT tx_id, send_id, receive_id, amount, event_time FROM decoded WHERE tx_id IS NULL
"""

STREAM_SCREEN_ALERTS = f"""
WITH {DECODED}
SELECT partition_id, record_offset, tx_id, send_id, receive_id, amount, event_time, bank AS sender_bank,
       CASE WHEN isfinite(amount) AND isfinite(income) AND income > 0 THEN amount / income END AS income_ratio,
       CASE WHEN tx_type = 'fraud_alert' THEN 'FRAUD'
            WHEN isfinite(amount) AND isfinite(spending) AND amount > greatest(1, 2 * spending)
            THEN 'ABOVE_PROFILE' END AS alert
FROM decoded LEFT JOIN accounts ON account_id = send_id
WHERE alert IS NOT NULL
"""


def _total_cents_sql(table: str, account_column: str) -> str:
    return f"(SELECT coalesce(sum({cents('amount')}), 0)::BIGINT FROM {table} WHERE {account_column} = user_id)"


STREAM_ACCOUNT_BALANCES = f"""
WITH {DECODED}, {OPENING},
stored AS (FROM tx_history WHERE isfinite(amount)),
streamed AS (FROM decoded WHERE isfinite(amount))
SELECT *, start_cents + credit_cents - debit_cents AS balance_cents
FROM (SELECT user_id AS account_id,
             opening_cents + {_total_cents_sql("stored", "receive_id")} - {_total_cents_sql("stored", "send_id")} AS start_cents,
             {_total_cents_sql("streamed", "send_id")} AS debit_cents,
             {_total_cents_sql("streamed", "receive_id")} AS credit_cents
      FROM opening)
"""

STREAM_ONWARD_TRANSFERS = f"""
WITH {DECODED},
used AS (
    FROM decoded WHERE event_time BETWEEN appended_at - INTERVAL 48 HOURS AND appended_at + INTERVAL 48 HOURS)
SELECT alert.tx_id AS alert_tx_id, alert.event_time AS alert_time, alert.amount AS alert_amount,
       alert.receive_id AS via_id, onward.tx_id AS onward_tx_id, onward.event_time AS onward_time,
       onward.amount AS onward_amount, onward.receive_id AS onward_receive_id
FROM used AS alert JOIN used AS onward ON onward.send_id = alert.receive_id
WHERE alert.tx_type = 'fraud_alert' AND onward.receive_id != onward.send_id
  AND onward.event_time > alert.event_time AND onward.event_time <= alert.event_time + INTERVAL 3 HOURS
"""
