"""DuckDB SQL equivalents of the queries in `txlens.queries.patterns`."""

from txlens.queries.shared_sql import (
    LEGS,
    MEASURABLE,
    SPECS,
    THRESHOLD,
    WINDOW_LEGS,
    cents,
)

_MICROS_PER_HOUR = 3_600_000_000

ALERT_RULE_BACKTEST = f"""
WITH used AS (
    SELECT *, tx_type IS NOT DISTINCT FROM 'fraud_alert' AS fraud FROM tx_history WHERE isfinite(amount)),
verdicts AS (
    SELECT 'high_overall' AS rule_name, fraud, amount >= (SELECT {THRESHOLD} FROM used) AS fired FROM used
    UNION ALL
    SELECT 'high_for_sender', fraud, amount >= threshold
    FROM used JOIN (SELECT send_id, {THRESHOLD} AS threshold FROM used GROUP BY send_id) USING (send_id)
    UNION ALL
    SELECT 'above_profile', fraud, coalesce(isfinite(spending) AND amount > greatest(1, 2 * spending), false)
    FROM used LEFT JOIN accounts ON account_id = send_id)
SELECT rule_name,
       count(*) FILTER (fired AND fraud) AS true_positives,
       count(*) FILTER (fired AND NOT fraud) AS false_positives,
       count(*) FILTER (NOT fired AND fraud) AS false_negatives,
       count(*) FILTER (NOT fired AND NOT fraud) AS true_negatives,
       avg(fraud::INTEGER) FILTER (fired) AS rule_precision,
       avg(fired::INTEGER) FILTER (fraud) AS rule_recall
FROM (VALUES ('high_overall'), ('high_for_sender'), ('above_profile')) AS rules(rule_name)
LEFT JOIN verdicts USING (rule_name)
GROUP BY rule_name
"""

_PERIOD_HOURS = {"3h": 3, "7d": 7 * 24, "3w": 21 * 24, "3mo": 90 * 24}
_COUNTS = ", ".join(
    f"count(*) OVER last_{label} AS count_{label}" for label in _PERIOD_HOURS
)
_SUMS = ", ".join(
    f"coalesce(sum(cents) OVER last_{label}, 0)::BIGINT AS cents_{label}"
    for label in _PERIOD_HOURS
)
_WINDOW_DEFINITIONS = ", ".join(
    f"last_{label} AS (PARTITION BY send_id ORDER BY micros RANGE BETWEEN {hours * _MICROS_PER_HOUR} PRECEDING AND 1 PRECEDING)"
    for label, hours in _PERIOD_HOURS.items()
)

SENDER_HISTORY_AT_TRANSFER = f"""
WITH {MEASURABLE}
SELECT tx_id, send_id, receive_id, amount, event_time, {_COUNTS}, {_SUMS},
       count(DISTINCT receive_id) OVER last_7d AS receivers_7d, max(event_time) OVER earlier AS previous_at
FROM used
WINDOW {_WINDOW_DEFINITIONS},
       earlier AS (PARTITION BY send_id ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

VELOCITY_SPIKES = f"""
WITH {MEASURABLE}, {LEGS}, {SPECS}, {WINDOW_LEGS},
sums AS (
    SELECT send_id, window_start, count(*) AS tx_count, sum({cents("amount")})::BIGINT AS window_cents
    FROM window_legs WHERE window_label = '3h' AND direction = 'sent' AND isfinite(amount) GROUP BY ALL),
rates AS (
    SELECT send_id, sum(cents) / greatest(1, (floor(max(micros) / 1e6) - floor(min(micros) / 1e6)) / 3600)
               AS hourly_cents
    FROM used GROUP BY send_id)
SELECT *, CASE WHEN hourly_cents > 0 THEN window_cents / (3 * hourly_cents) END AS spike_ratio
FROM sums JOIN rates USING (send_id)
QUALIFY row_number() OVER (PARTITION BY send_id ORDER BY window_cents DESC, window_start) = 1
"""

PEAK_FAN_IN_OUT = f"""
WITH {LEGS}, {SPECS}, {WINDOW_LEGS}
SELECT *
FROM (SELECT user_id, direction, window_start, count(DISTINCT counterparty_id) AS peak_counterparties,
             count(*) AS tx_count
      FROM window_legs WHERE window_label = '7d' GROUP BY ALL)
JOIN (SELECT user_id, direction, count(DISTINCT counterparty_id) AS all_counterparties
      FROM legs WHERE event_time IS NOT NULL GROUP BY ALL) USING (user_id, direction)
QUALIFY row_number() OVER (PARTITION BY user_id, direction ORDER BY peak_counterparties DESC, window_start) = 1
"""

NEW_PAYEE_HIGH_AMOUNTS = f"""
WITH {MEASURABLE},
firsts AS (SELECT send_id, receive_id, min(event_time) AS event_time FROM used GROUP BY ALL)
SELECT tx_id, send_id, receive_id, amount, event_time, tx_type, threshold,
       (SELECT count(*) FROM firsts WHERE firsts.send_id = used.send_id AND firsts.event_time < used.event_time)
           AS earlier_payees
FROM used SEMI JOIN firsts USING (send_id, receive_id, event_time), (SELECT {THRESHOLD} AS threshold FROM used)
WHERE amount >= threshold
"""

OUTFLOW_AFTER_ALERT = f"""
WITH {MEASURABLE}
SELECT alert.tx_id, alert.send_id, alert.receive_id, alert.amount, alert.event_time,
       count(onward.row_id) AS onward_count, coalesce(sum(onward.cents), 0)::BIGINT AS onward_cents,
       count(DISTINCT onward.receive_id) AS onward_receivers, min(onward.event_time) AS first_onward_at
FROM (SELECT * FROM used WHERE tx_type = 'fraud_alert') AS alert
LEFT JOIN (SELECT * FROM used WHERE send_id != receive_id) AS onward
  ON onward.send_id = alert.receive_id
 AND onward.micros > alert.micros AND onward.micros <= alert.micros + {3 * _MICROS_PER_HOUR}
GROUP BY alert.row_id, alert.tx_id, alert.send_id, alert.receive_id, alert.amount, alert.event_time
"""

TRANSFER_BURSTS = """
WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER in_order + INTERVAL 5 MINUTES, true) AS opens
    FROM tx_history WHERE event_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY send_id ORDER BY event_time)),
numbered AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY send_id ORDER BY event_time) AS run FROM marked)
SELECT send_id, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS tx_count,
       sum(amount) AS total_amount, count(DISTINCT receive_id) AS distinct_receivers,
       count(*) FILTER (tx_type = 'fraud_alert') AS fraud_count
FROM numbered
GROUP BY send_id, run
HAVING count(*) >= 3
"""
