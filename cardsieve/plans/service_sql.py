"""SQL equivalents of the plans in :mod:`cardsieve.plans.service`."""

from cardsieve.plans.shared_sql import (
    F1,
    MISSED_AMOUNT,
    OUTCOME_COUNTS,
    SETTLED_CTE,
    WITHIN_LIMITS,
)

_DECIDED = f"""{SETTLED_CTE},
latest AS (FROM verdicts QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY verdict_id DESC) = 1),
decided AS (
    SELECT settled.*, model_version, score, received_at, coalesce(blocked, false) AS blocked,
        date_trunc('month', tx_datetime)::DATE AS tx_month
    FROM settled JOIN latest USING (tx_id) WHERE tx_is_fraud IN (0, 1))"""

DECISION_CONFUSION = f"""
WITH {_DECIDED},
cells AS (
    SELECT model_version, unnest(['tp', 'fp', 'fn', 'tn']) AS outcome, unnest([1, 0, 1, 0]) AS tx_is_fraud,
        unnest([true, true, false, false]) AS blocked
    FROM (SELECT DISTINCT model_version FROM decided))
SELECT model_version, outcome, count(tx_id) AS n_transactions, count(DISTINCT customer_id) AS n_customers,
    coalesce(sum(tx_amount::DOUBLE), 0) AS total_amount
FROM cells LEFT JOIN decided USING (model_version, tx_is_fraud, blocked) GROUP BY model_version, outcome
"""

DECISION_SCORES = f"""
WITH {_DECIDED}
SELECT *, tp / nullif(tp + fp, 0) AS precision_score, tp / nullif(tp + fn, 0) AS recall_score, {F1} AS f1,
    5 * tp / nullif(5 * tp + 4 * fn + fp, 0) AS f_beta,
    (tp::HUGEINT * tn - fp::HUGEINT * fn)
        / nullif(sqrt((tp + fp)::HUGEINT * (tp + fn) * (tn + fp) * (tn + fn)), 0) AS mcc
FROM (SELECT model_version, {OUTCOME_COUNTS} FROM decided GROUP BY model_version)
"""

ACCEPTANCE_LIMITS = f"""
WITH {_DECIDED}
SELECT tx_month, tp + fp + fn + tn AS n_total, fp + tn AS n_legitimate, fp, fn, missed_amount,
    20 * fp <= n_legitimate AS fp_ok, 50 * fn <= n_total AS fn_ok, missed_amount <= 500000 AS loss_ok,
    fp_ok AND fn_ok AND loss_ok AS accepted
FROM (SELECT tx_month, {OUTCOME_COUNTS}, {MISSED_AMOUNT} AS missed_amount FROM decided GROUP BY tx_month)
"""

BUSINESS_TOTALS = f"""
WITH {_DECIDED}
SELECT *, sum(saved_amount) OVER (ORDER BY tx_month) AS saved_to_date
FROM (
    SELECT tx_month, sum(tx_amount::DOUBLE) AS total_amount,
        count(*) FILTER (tx_is_fraud = 1 AND blocked) AS n_blocked_fraud,
        coalesce(sum(tx_amount::DOUBLE) FILTER (tx_is_fraud = 1 AND blocked), 0) AS saved_amount,
        {MISSED_AMOUNT} AS missed_amount, missed_amount / total_amount AS missed_share,
        avg(blocked::INTEGER) FILTER (tx_is_fraud = 0) AS false_block_rate
    FROM decided GROUP BY tx_month)
"""

RECALL_BY_SCENARIO = f"""
WITH {_DECIDED}
SELECT *, missed_amount / nullif(sum(missed_amount) OVER (PARTITION BY model_version), 0) AS loss_share
FROM (
    SELECT model_version, tx_fraud_scenario, count(*) AS n_fraud, count(*) FILTER (blocked) AS n_blocked,
        n_blocked / n_fraud AS recall_score, {MISSED_AMOUNT} AS missed_amount
    FROM decided WHERE tx_is_fraud = 1 GROUP BY model_version, tx_fraud_scenario)
"""

ROLLING_DECISION_QUALITY = f"""
WITH {_DECIDED},
calendar AS (
    SELECT unnest(generate_series(min(tx_datetime)::DATE, max(tx_datetime)::DATE, INTERVAL 1 DAY))::DATE AS tx_day
    FROM decided)
SELECT *, {F1} AS f1, NOT {WITHIN_LIMITS} AS alert
FROM (
    SELECT tx_day, {OUTCOME_COUNTS}
    FROM calendar LEFT JOIN decided ON tx_datetime::DATE BETWEEN tx_day - 6 AND tx_day GROUP BY tx_day)
"""

CHURN_AFTER_FALSE_BLOCKS = f"""
WITH {_DECIDED},
paid AS (SELECT *, date_trunc('month', tx_datetime)::DATE AS tx_month FROM settled),
members AS (
    SELECT customer_id, tx_month, bool_or((tx_is_fraud = 0 AND blocked) IS TRUE) AS falsely_blocked
    FROM paid JOIN latest USING (tx_id) GROUP BY customer_id, tx_month),
fates AS (
    SELECT *, NOT EXISTS (FROM paid p WHERE p.customer_id = m.customer_id AND p.tx_month > m.tx_month) AS churned
    FROM members m WHERE tx_month < (SELECT max(tx_month) FROM paid))
SELECT tx_month, falsely_blocked, count(*) AS n_customers, count(*) FILTER (churned) AS n_churned,
    n_churned / n_customers AS churn_rate
FROM fates GROUP BY tx_month, falsely_blocked
"""

THRESHOLD_SWEEP = f"""
WITH {_DECIDED},
tried AS (
    SELECT * REPLACE (score >= threshold_percent / 100 AS blocked)
    FROM (SELECT *, unnest(range(101))::INTEGER AS threshold_percent FROM decided WHERE score BETWEEN 0 AND 1))
SELECT model_version, threshold_percent, {OUTCOME_COUNTS}, {F1} AS f1, {MISSED_AMOUNT} AS missed_amount
FROM tried GROUP BY model_version, threshold_percent
"""

BEST_THRESHOLD = f"""
WITH {_DECIDED},
candidates AS (
    SELECT DISTINCT model_version, score AS threshold,
        count(*) FILTER (tx_is_fraud = 1) OVER at_least AS tp,
        count(*) FILTER (tx_is_fraud = 0) OVER at_least AS fp,
        count(*) FILTER (tx_is_fraud = 1) OVER whole - tp AS fn,
        count(*) FILTER (tx_is_fraud = 0) OVER whole - fp AS tn
    FROM decided WHERE score BETWEEN 0 AND 1
    WINDOW whole AS (PARTITION BY model_version), at_least AS (PARTITION BY model_version ORDER BY score DESC))
SELECT *, {F1} AS f1, {WITHIN_LIMITS} AS within_limits FROM candidates
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY within_limits DESC, f1 DESC, threshold DESC) = 1
"""

CHEAPEST_THRESHOLD = f"""
SELECT *, missed_amount + 1000 * fp AS cost, 20 * fp <= fp + tn AS fp_ok FROM ({THRESHOLD_SWEEP})
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY fp_ok DESC, cost, threshold_percent DESC) = 1
"""

RANKING_QUALITY = f"""
WITH {_DECIDED},
scored AS (FROM decided WHERE score BETWEEN 0 AND 1),
frauds AS (
    SELECT f.tx_id,
        avg((1 + sign(f.score - other.score)) / 2) FILTER (other.tx_is_fraud = 0) AS share_beaten,
        avg(other.tx_is_fraud) FILTER (other.score >= f.score) AS precision_so_far
    FROM scored f JOIN scored other USING (model_version) WHERE f.tx_is_fraud = 1 GROUP BY f.tx_id)
SELECT model_version, count(*) FILTER (tx_is_fraud = 1) AS n_fraud, count(*) FILTER (tx_is_fraud = 0) AS n_legitimate,
    avg(share_beaten) AS roc_auc, avg(precision_so_far) AS average_precision
FROM scored LEFT JOIN frauds USING (tx_id) GROUP BY model_version
"""

VERDICT_LATENCY = """
SELECT received_at::DATE AS received_day, model_version, count(*) AS n_verdicts,
    count(*) - count(decided_at) AS n_undecided,
    avg(decision) FILTER (decision >= 0) AS mean_decision_ms,
    max(decision) FILTER (decision >= 0) AS peak_decision_ms,
    avg(delivery) FILTER (delivery >= 0) AS mean_delivery_ms,
    max(delivery) FILTER (delivery >= 0) AS peak_delivery_ms
FROM (
    SELECT DISTINCT *, (epoch_us(decided_at) - epoch_us(received_at)) / 1000 AS decision,
        (epoch_us(notified_at) - epoch_us(sent_at)) / 1000 AS delivery
    FROM verdicts)
GROUP BY received_day, model_version
"""

VERDICT_COVERAGE = """
WITH paid AS (SELECT tx_id, count(*) AS n, max(tx_datetime) AS last_time FROM card_tx GROUP BY tx_id),
answered AS (
    SELECT tx_id, count(DISTINCT verdict_id) AS n, count(DISTINCT blocked) AS n_decisions
    FROM verdicts GROUP BY tx_id)
SELECT tx_id,
    CASE WHEN answered.n IS NULL AND last_time >= (SELECT min(received_at) FROM verdicts) THEN 'no_verdict'
         WHEN paid.n IS NULL THEN 'no_transaction'
         WHEN n_decisions = 0 THEN 'undecided' WHEN n_decisions = 2 THEN 'reversed' END AS problem,
    coalesce(paid.n, 0) AS n_tx_rows, coalesce(answered.n, 0) AS n_verdicts
FROM paid FULL JOIN answered USING (tx_id) WHERE tx_id IS NOT NULL AND problem IS NOT NULL
"""

SCORE_DRIFT = """
WITH scores AS (
    SELECT model_version, date_trunc('week', received_at)::DATE AS week_start, score, unnest(range(10)) AS bin_no
    FROM (SELECT DISTINCT * FROM verdicts) WHERE score BETWEEN 0 AND 1),
shares AS (
    SELECT model_version, week_start, bin_no, count(*) AS n, avg(score) AS mean,
        (count(*) FILTER (score >= bin_no / 10 AND (score < (bin_no + 1) / 10 OR bin_no = 9)) + 1) / (n + 10) AS a
    FROM scores GROUP BY model_version, week_start, bin_no)
SELECT model_version, week_start, min(n) AS n_scores, min(mean) AS mean_score, sum((a - b) * ln(a / b)) AS psi
FROM (SELECT *, first(a) OVER (PARTITION BY model_version, bin_no ORDER BY week_start) AS b FROM shares)
GROUP BY model_version, week_start
"""

COMPARE_ROLLOUT_VERSIONS = f"""
WITH {_DECIDED},
days AS (
    SELECT model_version, received_at::DATE AS day, count(*) AS n, count_if(tx_is_fraud = 1 AND blocked) AS tp,
        count_if(blocked <> (tx_is_fraud = 1)) AS e
    FROM decided GROUP BY ALL),
ranked AS (SELECT *, min(day) OVER (PARTITION BY model_version) AS since FROM days),
pairs AS (
    SELECT a.model_version AS old_version, b.model_version AS new_version, count(*) AS n_days,
        sum(a.n)::BIGINT AS n_old, sum(b.n)::BIGINT AS n_new,
        sum(a.tp) AS tp_old, sum(a.e) AS e_old, sum(b.tp) AS tp_new, sum(b.e) AS e_new
    FROM ranked a JOIN ranked b USING (day)
    WHERE (a.since, a.model_version) < (b.since, b.model_version) GROUP BY ALL),
rated AS (
    SELECT *, 2 * tp_old / nullif(2 * tp_old + e_old, 0) AS f1_old,
        2 * tp_new / nullif(2 * tp_new + e_new, 0) AS f1_new,
        4 * tp_old * e_old * (tp_old + e_old) / nullif((2 * tp_old + e_old) ** 4, 0) AS variance_old,
        4 * tp_new * e_new * (tp_new + e_new) / nullif((2 * tp_new + e_new) ** 4, 0) AS variance_new
    FROM pairs)
SELECT old_version, new_version, n_days, n_old, n_new, f1_old, f1_new, sqrt(variance_old + variance_new) AS std_error,
    CASE WHEN variance_old > 0 AND variance_new > 0 AND abs(f1_new - f1_old) > 1.96 * std_error
        THEN if(f1_new > f1_old, 'better', 'worse') ELSE 'unclear' END AS outcome
FROM rated
"""

# Isotonic regression (max-min formula): max over starts <= score of min over ends >= score of the range's fraud rate.
CALIBRATE_SCORES = f"""
WITH {_DECIDED},
cells AS (
    SELECT model_version, score, count(*) AS n_rows, count(*) FILTER (tx_is_fraud = 1) AS n_fraud
    FROM decided WHERE score BETWEEN 0 AND 1 GROUP BY ALL),
ranges AS (
    SELECT b.*, a.score AS start, sum(b.n_fraud) OVER so_far / sum(b.n_rows) OVER so_far AS rate
    FROM cells a JOIN cells b ON a.model_version = b.model_version AND a.score <= b.score
    WINDOW so_far AS (PARTITION BY a.model_version, a.score ORDER BY b.score))
SELECT model_version, score, n_rows, n_fraud, max(least_rate) AS fraud_probability
FROM (SELECT *, min(rate) OVER (PARTITION BY model_version, start ORDER BY score DESC) AS least_rate FROM ranges)
GROUP BY ALL
"""
