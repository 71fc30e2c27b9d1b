"""DuckDB SQL equivalents of the queries in `txlens.queries.feed`."""

from txlens.queries.shared_sql import DECODED, VALIDATED, to_utc

DECODE_TRANSFER_MESSAGES = f"WITH {DECODED} SELECT * EXCLUDE (appended_at) FROM decoded"

QUARANTINE_REJECTED_RECORDS = f"""
WITH {VALIDATED}
SELECT partition_id, record_offset, appended_at, value, reason FROM judged WHERE reason IS NOT NULL
"""

FEED_OFFSET_GAPS = """
SELECT partition_id, lag(record_offset) OVER in_order + 1 AS first_missing, record_offset - 1 AS last_missing,
       record_offset - lag(record_offset) OVER in_order - 1 AS missing_count,
       lag(appended_at) OVER in_order AS before_at, appended_at AS after_at
FROM feed_records
WINDOW in_order AS (PARTITION BY partition_id ORDER BY record_offset)
QUALIFY missing_count > 0
"""

FEED_THROUGHPUT = """
SELECT *, (sum(message_count) OVER (ORDER BY interval_start))::BIGINT AS running_total
FROM (SELECT to_timestamp(floor(epoch(appended_at) / 10) * 10) AS interval_start, count(*) AS message_count
      FROM feed_records GROUP BY ALL)
"""

LATE_ARRIVAL_AUDIT = f"""
WITH {DECODED},
lags AS (
    SELECT appended_at, greatest(0, epoch_us(max(event_time) OVER earlier) - epoch_us(event_time)) / 1e6 AS lag
    FROM decoded
    WHERE event_time IS NOT NULL
    WINDOW earlier AS (ORDER BY epoch_us(appended_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT {to_utc("appended_at")}::DATE AS arrival_date, count(*) AS record_count,
       count(*) FILTER (lag > 20 * 60) AS over_20m, count(*) FILTER (lag > 2 * 3600) AS over_2h,
       count(*) FILTER (lag > 12 * 3600) AS over_12h, count(*) FILTER (lag > 48 * 3600) AS over_2d,
       floor(max(lag))::BIGINT AS max_lag_seconds
FROM lags
GROUP BY ALL
"""
