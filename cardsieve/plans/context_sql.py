"""Reference SQL queries for :mod:`cardsieve.plans.context`."""

from cardsieve.plans.shared_sql import CLEAN_CTE, SETTLED_CTE

CUSTOMER_SPENDING_HISTORY = f"""
WITH {SETTLED_CTE},
pairs AS (
    SELECT t.tx_id, t.customer_id, h.tx_amount::DOUBLE AS amount,
        (epoch_us(t.tx_datetime) - epoch_us(h.tx_datetime)) / 1e6 AS age
    FROM settled t LEFT JOIN settled h ON h.customer_id = t.customer_id AND h.tx_datetime < t.tx_datetime)
SELECT tx_id, customer_id,
    count(*) FILTER (age <= 86400) AS n_1d,
    count(*) FILTER (age <= 7 * 86400) AS n_7d,
    count(*) FILTER (age <= 30 * 86400) AS n_30d,
    avg(amount) FILTER (age <= 86400) AS mean_1d,
    avg(amount) FILTER (age <= 7 * 86400) AS mean_7d,
    avg(amount) FILTER (age <= 30 * 86400) AS mean_30d,
    min(age) AS seconds_since_previous
FROM pairs GROUP BY tx_id, customer_id
"""

TERMINAL_FRAUD_HISTORY = f"""
WITH {SETTLED_CTE},
dated AS (SELECT *, tx_datetime::DATE AS tx_day FROM settled),
history AS (
    SELECT t.terminal_id, t.tx_day, count(*) FILTER (t.tx_day - h.tx_day <= 7) AS n_7d, count(*) AS n_30d,
        avg(tx_is_fraud) FILTER (t.tx_day - h.tx_day <= 7) AS fraud_rate_7d, avg(tx_is_fraud) AS fraud_rate_30d
    FROM (SELECT DISTINCT terminal_id, tx_day FROM dated) t
    JOIN dated h ON h.terminal_id = t.terminal_id AND t.tx_day - h.tx_day BETWEEN 1 AND 30
    WHERE tx_is_fraud IN (0, 1) GROUP BY t.terminal_id, t.tx_day)
SELECT tx_id, terminal_id, coalesce(n_7d, 0) AS n_7d, coalesce(n_30d, 0) AS n_30d, fraud_rate_7d, fraud_rate_30d
FROM dated LEFT JOIN history USING (terminal_id, tx_day)
"""

FRAUD_RINGS = f"""
WITH RECURSIVE {CLEAN_CTE},
links AS (SELECT DISTINCT customer_id, terminal_id FROM clean WHERE tx_is_fraud = 1 AND terminal_id <> 0),
rings(customer_id, ring_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM links
    UNION ALL
    SELECT b.customer_id, min(news.ring_id)
    FROM rings news JOIN links a ON a.customer_id = news.customer_id
    JOIN links b ON b.terminal_id = a.terminal_id
    JOIN recurring.rings known ON known.customer_id = b.customer_id
    WHERE news.ring_id < known.ring_id GROUP BY b.customer_id),
sizes AS (
    SELECT ring_id, count(DISTINCT customer_id) AS n_customers, count(DISTINCT terminal_id) AS n_terminals
    FROM rings JOIN links USING (customer_id) GROUP BY ring_id)
SELECT customer_id, ring_id, n_customers, n_terminals FROM rings JOIN sizes USING (ring_id)
"""

_RISK_STEPS = ",\n".join(f"""step_{step + 1} AS (
    SELECT e.node_kind, e.node_id, min(own.own_rate) AS own_rate,
        min(own.own_rate) / 2 + avg(neighbour.risk) / 2 AS risk
    FROM ends e JOIN step_0 own USING (node_kind, node_id)
    JOIN step_{step} neighbour ON neighbour.node_kind <> e.node_kind AND neighbour.node_id = e.neighbour_id
    GROUP BY e.node_kind, e.node_id)""" for step in range(10))

SPREAD_FRAUD_RISK = f"""
WITH {CLEAN_CTE},
ends AS (
    SELECT unnest(['customer', 'terminal']) AS node_kind, unnest([customer_id, terminal_id]) AS node_id,
        unnest([terminal_id, customer_id]) AS neighbour_id, tx_is_fraud
    FROM clean WHERE tx_is_fraud IN (0, 1) AND terminal_id <> 0),
step_0 AS (
    SELECT node_kind, node_id, avg(tx_is_fraud) AS own_rate, own_rate AS risk
    FROM ends GROUP BY node_kind, node_id),
{_RISK_STEPS}
SELECT * FROM step_10
"""

EXPOSED_CUSTOMERS = f"""
WITH {SETTLED_CTE},
paid AS (SELECT *, tx_is_fraud = 1 AND tx_fraud_scenario = 2 AS is_hit FROM settled WHERE terminal_id <> 0),
hits AS (
    SELECT *, tx_datetime > lag(tx_datetime) OVER (PARTITION BY terminal_id ORDER BY tx_datetime) + INTERVAL 168 HOURS
        AS after_pause
    FROM paid WHERE is_hit),
spells AS (
    SELECT terminal_id, min(tx_datetime) AS spell_start, max(tx_datetime) AS spell_end
    FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY terminal_id ORDER BY tx_datetime) AS n FROM hits)
    GROUP BY terminal_id, n)
SELECT terminal_id, spell_start, spell_end, customer_id, count(*) AS n_payments, count(*) FILTER (is_hit) AS n_hits,
    coalesce(sum(tx_amount::DOUBLE) FILTER (is_hit), 0) AS hit_amount
FROM spells JOIN paid USING (terminal_id) WHERE tx_datetime BETWEEN spell_start AND spell_end GROUP BY ALL
"""
