"""DuckDB SQL equivalents of the queries in `txlens.queries.network`."""

from txlens.queries.shared_sql import LEGS, build_legs_cte

_USERS = "users AS (SELECT send_id AS user_id FROM tx_history UNION SELECT receive_id FROM tx_history)"
_AMOUNT_WEIGHTED_EDGES = """links AS (
    SELECT send_id, receive_id, sum(amount) AS weight FROM tx_history
    WHERE amount > 0 AND isfinite(amount) AND send_id != receive_id GROUP BY ALL)"""

# Label each user in `legs` with the minimum user ID in their connected component.
_CONNECTED_COMPONENTS = """connected(user_id, root) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM legs
    UNION ALL
    SELECT legs.counterparty_id, min(improved.root)
    FROM connected AS improved
    JOIN legs ON legs.user_id = improved.user_id
    JOIN recurring.connected AS held ON held.user_id = legs.counterparty_id
    WHERE improved.root < held.root
    GROUP BY legs.counterparty_id)"""

COUNTERPARTY_EDGES = """
WITH edges AS (
    SELECT send_id, receive_id, count(*) AS tx_count, sum(amount) AS total_amount,
           count(*) FILTER (tx_type = 'fraud_alert') AS fraud_count,
           min(event_time) AS first_event, max(event_time) AS last_event
    FROM tx_history GROUP BY ALL)
SELECT edges.*, coalesce(back.tx_count, 0) AS reverse_count,
       row_number() OVER (PARTITION BY edges.send_id ORDER BY edges.tx_count DESC, edges.receive_id) AS payee_rank
FROM edges LEFT JOIN edges AS back ON back.send_id = edges.receive_id AND back.receive_id = edges.send_id
"""

COUNTERPARTY_DEGREES = f"""
WITH {LEGS},
flagged AS (SELECT receive_id FROM tx_history WHERE tx_type = 'fraud_alert' AND send_id != receive_id),
counted AS (
    SELECT user_id,
           count(DISTINCT partner) FILTER (direction = 'sent') AS out_degree,
           count(DISTINCT partner) FILTER (direction = 'received') AS in_degree,
           count(DISTINCT partner) AS degree,
           count(DISTINCT partner) FILTER (partner IN (FROM flagged)) AS flagged_partners
    FROM (SELECT *, nullif(counterparty_id, user_id) AS partner FROM legs) GROUP BY user_id)
SELECT user_id, out_degree, in_degree, out_degree + in_degree - degree AS mutual_count, degree, flagged_partners
FROM counted
"""

NETWORK_COMPONENTS = f"""
WITH RECURSIVE {LEGS}, {_CONNECTED_COMPONENTS}
SELECT user_id, root AS component_id, count(*) OVER (PARTITION BY root) AS component_size FROM connected
"""

FRAUD_RINGS = f"""
WITH RECURSIVE alerts AS (SELECT * FROM tx_history WHERE tx_type = 'fraud_alert'),
{build_legs_cte("alerts")}, {_CONNECTED_COMPONENTS}
SELECT root AS ring_id, count(DISTINCT user_id) AS member_count, count(DISTINCT send_id) AS sender_count,
       count(DISTINCT receive_id) AS receiver_count, count(*) FILTER (direction = 'sent') AS alert_count,
       sum(amount) FILTER (direction = 'sent') AS total_amount,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM legs JOIN connected USING (user_id)
GROUP BY root
"""

MONEY_FLOW_RANK = f"""
WITH RECURSIVE {_USERS}, {_AMOUNT_WEIGHTED_EDGES},
shares AS (SELECT *, weight / sum(weight) OVER (PARTITION BY send_id) AS share FROM links),
scores(iteration, user_id, score) AS (
    SELECT 0, user_id, 1 / count(*) OVER () FROM users
    UNION ALL
    SELECT iteration + 1, user_id,
           0.85 * coalesce(inflow, 0)
           + (0.15 + 0.85 * sum(CASE WHEN payer IS NULL THEN score ELSE 0 END) OVER ()) / count(*) OVER ()
    FROM scores
    LEFT JOIN (SELECT DISTINCT send_id AS payer FROM links) ON payer = user_id
    LEFT JOIN (SELECT receive_id, sum(score * share) AS inflow
               FROM scores JOIN shares ON send_id = user_id GROUP BY receive_id) ON receive_id = user_id
    WHERE iteration < 20)
SELECT user_id, score FROM scores WHERE iteration = 20
"""

HOPS_FROM_FRAUD = f"""
WITH RECURSIVE {_USERS},
reached(user_id, hops, nearest_source) USING KEY (user_id) AS (
    SELECT DISTINCT receive_id, 0, receive_id FROM tx_history WHERE tx_type = 'fraud_alert'
    UNION ALL
    SELECT receive_id, min(hops) + 1, min(nearest_source)
    FROM reached JOIN tx_history ON send_id = user_id
    WHERE receive_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY receive_id)
SELECT * FROM users LEFT JOIN reached USING (user_id)
"""

TRACE_FLAGGED_FUNDS = """
WITH RECURSIVE used AS (
    SELECT * FROM tx_history WHERE event_time IS NOT NULL AND amount > 0 AND isfinite(amount)),
trail_ends(user_id, ended_at) AS (
    SELECT receive_id, event_time FROM used WHERE tx_type = 'fraud_alert'
    UNION
    SELECT receive_id, min(event_time)
    FROM trail_ends JOIN used ON send_id = user_id AND event_time >= ended_at
    GROUP BY receive_id)
SELECT *, EXISTS (FROM used WHERE tx_type = 'fraud_alert' AND receive_id = user_id AND event_time = reached_at)
           AS direct
FROM (SELECT user_id, min(ended_at) AS reached_at FROM trail_ends GROUP BY user_id)
"""

PAYMENT_CYCLES = f"""
WITH {_AMOUNT_WEIGHTED_EDGES}
SELECT a.send_id AS user_1, b.send_id AS user_2, c.send_id AS user_3,
       least(a.weight, b.weight, c.weight) AS circled_amount
FROM links AS a
JOIN links AS b ON b.send_id = a.receive_id
JOIN links AS c ON c.send_id = b.receive_id AND c.receive_id = a.send_id
WHERE a.send_id < b.send_id AND a.send_id < c.send_id
"""
