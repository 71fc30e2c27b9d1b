"""DuckDB SQL for the exact values that the sketches in `txlens.queries.estimates` approximate."""

from txlens.queries.shared_sql import LEGS, MEASURABLE, SPECS, WINDOW_LEGS, to_utc

_DATE = f"{to_utc('event_time')}::DATE"

SORTED_AMOUNTS_PER_WEEK = f"""
WITH {MEASURABLE}
SELECT event_date, list(amount ORDER BY amount) AS amounts
FROM (SELECT DISTINCT {_DATE} AS event_date FROM used) JOIN used ON {_DATE} BETWEEN event_date - 6 AND event_date
GROUP BY event_date
ORDER BY event_date
"""

EXACT_MONTHLY_COUNTERPARTIES = f"""
WITH {LEGS}
SELECT user_id, direction, date_trunc('month', {_DATE})::DATE AS month_start, count(*) AS tx_count,
       count(DISTINCT {_DATE}) AS active_days, count(DISTINCT counterparty_id) AS distinct_counterparties
FROM legs
WHERE event_time IS NOT NULL
GROUP BY ALL
"""

EXACT_ACTIVE_NETWORK = f"""
WITH {LEGS}, {SPECS}, {WINDOW_LEGS}
SELECT window_start, count(*) FILTER (direction = 'sent') AS tx_count, count(DISTINCT send_id) AS active_senders,
       count(DISTINCT receive_id) AS active_receivers, count(DISTINCT user_id) AS active_users,
       count(DISTINCT (send_id, receive_id)) AS active_links
FROM window_legs
WHERE window_label = '7d'
GROUP BY window_start
"""

EXACT_DAILY_LEGS = f"""
WITH {LEGS}
SELECT *, (sum(leg_count) OVER (PARTITION BY event_date, direction))::BIGINT AS day_legs
FROM (SELECT {_DATE} AS event_date, direction, user_id, count(*) AS leg_count
      FROM legs WHERE event_time IS NOT NULL GROUP BY ALL)
"""
