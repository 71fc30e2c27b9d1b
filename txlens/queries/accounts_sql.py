"""DuckDB SQL equivalents of the queries in `txlens.queries.accounts`."""

from txlens.queries.shared_sql import LEGS, cents, to_utc

ENRICH_PARTIES = """
SELECT tx_id, send_id, receive_id, amount, event_time,
       sender.account_id IS NOT NULL AS sender_known, sender.bank AS sender_bank,
       sender.income AS sender_income, sender.spending AS sender_spending,
       receiver.account_id IS NOT NULL AS receiver_known, receiver.bank AS receiver_bank,
       receiver.income AS receiver_income, receiver.spending AS receiver_spending
FROM tx_history
LEFT JOIN accounts AS sender ON sender.account_id = send_id
LEFT JOIN accounts AS receiver ON receiver.account_id = receive_id
"""

UNLISTED_PARTIES = f"""
WITH {LEGS}
SELECT user_id,
       count(*) FILTER (direction = 'sent') AS sent_count,
       count(*) FILTER (direction = 'received') AS received_count,
       coalesce(sum(amount) FILTER (direction = 'sent'), 0) AS sent_amount,
       coalesce(sum(amount) FILTER (direction = 'received'), 0) AS received_amount,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM legs ANTI JOIN accounts ON account_id = user_id
GROUP BY user_id
"""

MISSTATED_BANKS = f"""
WITH {LEGS}
SELECT account_id, bank, CASE direction WHEN 'sent' THEN send_entity ELSE receive_entity END AS stated_bank,
       count(*) AS tx_count, sum(amount) AS total_amount,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM legs JOIN accounts ON account_id = user_id
WHERE stated_bank != bank
GROUP BY ALL
"""

SCREEN_AMOUNTS = """
SELECT tx_id, send_id, receive_id, amount, event_time, tx_type, greatest(1, 2 * spending) AS normal_bound,
       CASE WHEN income > 0 AND isfinite(income) THEN amount / income END AS income_ratio
FROM tx_history JOIN accounts ON account_id = send_id
WHERE isfinite(amount) AND isfinite(spending) AND amount > greatest(1, 2 * spending)
"""

ACTIVITY_PROFILE = f"""
WITH observed AS (
    SELECT send_id AS account_id, count(*) AS sent,
           CASE WHEN hour({to_utc("event_time")}) BETWEEN 9 AND 18 THEN 'peak' ELSE 'off_peak' END AS day_part
    FROM tx_history WHERE event_time IS NOT NULL GROUP BY ALL),
expected AS (
    SELECT *, CASE WHEN income > 0 AND spending > 0 AND isfinite(income) AND isfinite(spending)
                   THEN least(1, multiplier * income / spending / 2592000) END AS expected_rate
    FROM accounts,
         (VALUES ('peak', 5, 36000), ('off_peak', 1, 50400)) AS parts(day_part, multiplier, duration),
         (SELECT coalesce({to_utc("max(event_time)")}::DATE - {to_utc("min(event_time)")}::DATE + 1, 0) AS day_count
          FROM tx_history))
SELECT account_id, day_part, coalesce(sent, 0) AS observed_count, expected_rate,
       expected_rate * day_count * duration AS expected_count,
       observed_count / nullif(expected_count, 0) AS activity_ratio
FROM expected LEFT JOIN observed USING (account_id, day_part)
"""

OPENING = f"""opening AS (
    SELECT account_id AS user_id, {cents("opening_balance")} AS opening_cents
    FROM accounts WHERE isfinite(opening_balance))"""

_POSTINGS = f"""{LEGS}, {OPENING},
postings AS (
    SELECT *, {cents("amount")} * CASE direction WHEN 'sent' THEN -1 ELSE 1 END AS change_cents
    FROM legs WHERE isfinite(amount))"""

RUNNING_BALANCE = f"""
WITH {_POSTINGS}
SELECT user_id, row_number() OVER so_far AS leg_no, event_time, tx_id, direction, change_cents,
       (opening_cents + sum(change_cents) OVER so_far)::BIGINT AS balance_cents
FROM postings JOIN opening USING (user_id)
WINDOW so_far AS (
    PARTITION BY user_id ORDER BY event_time NULLS LAST, tx_id NULLS LAST, direction DESC, amount
    ROWS UNBOUNDED PRECEDING)
"""

OVERDRAFT_AUDIT = f"""
SELECT user_id, leg_no, event_time, tx_id, -change_cents AS amount_cents,
       balance_cents - change_cents AS prior_cents
FROM ({RUNNING_BALANCE})
WHERE direction = 'sent' AND (prior_cents <= 0 OR prior_cents < amount_cents)
"""

DAILY_CLOSING_BALANCES = f"""
WITH {_POSTINGS},
dated AS (SELECT *, {to_utc("event_time")}::DATE AS posted FROM postings),
calendar AS (
    SELECT last_date - back::INTEGER AS balance_date
    FROM (SELECT {to_utc("max(event_time)")}::DATE AS last_date FROM tx_history), range(90) AS steps(back)
    WHERE last_date IS NOT NULL)
SELECT user_id, balance_date,
       coalesce(sum(change_cents) FILTER (posted = balance_date AND direction = 'received'), 0)::BIGINT
           AS in_cents,
       coalesce(-sum(change_cents) FILTER (posted = balance_date AND direction = 'sent'), 0)::BIGINT
           AS out_cents,
       (opening_cents + coalesce(sum(change_cents) FILTER (posted <= balance_date), 0))::BIGINT AS closing_cents
FROM (SELECT * FROM opening, calendar) LEFT JOIN dated USING (user_id)
GROUP BY user_id, balance_date, opening_cents
"""

INTERBANK_SETTLEMENT = f"""
SELECT *, forward_cents - backward_cents AS net_cents
FROM (SELECT {to_utc("event_time")}::DATE AS event_date,
             least(send_entity, receive_entity) AS first_bank,
             greatest(send_entity, receive_entity) AS second_bank,
             count(*) FILTER (send_entity < receive_entity) AS forward_count,
             coalesce(sum(cents) FILTER (send_entity < receive_entity), 0)::BIGINT AS forward_cents,
             count(*) FILTER (send_entity > receive_entity) AS backward_count,
             coalesce(sum(cents) FILTER (send_entity > receive_entity), 0)::BIGINT AS backward_cents
      FROM (SELECT *, {cents("amount")} AS cents FROM tx_history WHERE isfinite(amount))
      WHERE event_time IS NOT NULL AND send_entity != receive_entity
      GROUP BY ALL)
"""
