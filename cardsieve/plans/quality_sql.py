"""SQL equivalents of the plans in :mod:`cardsieve.plans.quality`."""

from cardsieve.plans.shared_sql import CLEAN_CTE, FINITE_AMOUNT, TRANSACTION_COLUMNS_SQL
from cardsieve.schema import (
    ID_COLUMNS,
    LABEL_COLUMNS,
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
)

HISTORY_OVERVIEW = """
SELECT count(*) AS n_rows, count(*) - count(tx_datetime) AS n_null_time,
    min(tx_datetime) AS first_time, max(tx_datetime) AS last_time
FROM card_tx
"""

COLUMN_COMPLETENESS = " UNION ALL ".join(
    f"""SELECT source_file, '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS column_type,
        count(*) AS n_rows, count({field.name}) AS n_filled, n_rows - n_filled AS n_null,
        count(*) FILTER ({field.name}::VARCHAR IN ('nan', '-nan')) AS n_nan, n_null / n_rows AS null_share
    FROM card_tx GROUP BY source_file"""
    for field in TRANSACTION_SCHEMA
)

DESCRIBE_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(finite) AS n_values, count(*) - count(x) AS n_null,
        count(x) - n_values AS n_not_finite, avg(finite) AS mean_value, stddev_samp(finite) AS stddev_value,
        min(finite) AS min_value, max(finite) AS max_value
    FROM (SELECT {name}::DOUBLE AS x, if(isfinite(x), x, NULL) AS finite FROM card_tx)"""
    for name in TRANSACTION_COLUMNS
    if name != "tx_datetime"
)

_VALUES = " UNION ALL ".join(
    [
        f"SELECT '{name}', {name}::BIGINT, NULL::FLOAT FROM clean"
        for name in (*ID_COLUMNS, *LABEL_COLUMNS)
    ]
    + ["SELECT 'tx_amount', NULL, tx_amount FROM clean"]
)

VALUE_FREQUENCIES = f"""
WITH {CLEAN_CTE}
SELECT *, count(*) AS n_rows FROM ({_VALUES}) v(column_name, int_value, amount_value) GROUP BY ALL
"""

FREQUENT_AND_RARE_VALUES = f"""
SELECT column_name, side,
    row_number() OVER (PARTITION BY column_name, side
        ORDER BY if(side = 'most', -n_rows, n_rows), int_value NULLS FIRST, amount_value NULLS FIRST
    )::INTEGER AS place,
    int_value, amount_value, n_rows
FROM (SELECT *, unnest(['most', 'least']) AS side FROM ({VALUE_FREQUENCIES}))
QUALIFY place <= 10
"""

TIME_RANGE_BY_FILE = """
SELECT source_file, count(*) AS n_rows, count(*) - count(tx_datetime) AS n_null_time,
    min(tx_datetime) AS first_time, max(tx_datetime) AS last_time, period_start,
    if(period_start IS NULL, NULL, count(*) FILTER (tx_datetime < period_start)) AS n_before,
    if(period_start IS NULL, NULL, count(*) FILTER (tx_datetime >= period_start + 30)) AS n_after
FROM (
    SELECT *, try_cast(regexp_extract(source_file, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS period_start
    FROM card_tx)
GROUP BY source_file, period_start
"""

_WITH_ORIGIN = """implied AS (SELECT *, tx_datetime - to_seconds(tx_time_in_seconds) AS moment FROM card_tx),
voted AS (
    SELECT *, (
        SELECT moment FROM implied WHERE moment IS NOT NULL
        GROUP BY moment ORDER BY count(*) DESC, moment LIMIT 1) AS origin
    FROM implied)"""

RESTORE_LOST_TIMES = f"""
WITH {_WITH_ORIGIN}
SELECT * EXCLUDE (moment, origin)
        REPLACE (coalesce(tx_datetime, origin + to_seconds(tx_time_in_seconds)) AS tx_datetime),
    tx_datetime IS NULL AND tx_time_in_seconds IS NOT NULL AND origin IS NOT NULL AS is_restored
FROM voted
"""

TIME_FIELD_CONSISTENCY = f"""
WITH {_WITH_ORIGIN}
SELECT source_file, origin, count(moment) AS n_checked, count(*) FILTER (moment <> origin) AS n_seconds_wrong,
    count(*) FILTER (tx_time_in_days <> floor(tx_time_in_seconds / 86400)) AS n_days_wrong,
    count(tx_time_in_seconds) FILTER (tx_datetime IS NULL) AS n_restorable
FROM voted GROUP BY source_file, origin
"""

DAILY_VOLUME = f"""
WITH {CLEAN_CTE},
calendar AS (
    SELECT unnest(generate_series(min(tx_datetime)::DATE, max(tx_datetime)::DATE, INTERVAL 1 DAY))::DATE AS tx_day
    FROM clean)
SELECT tx_day, count(customer_id) AS n_rows, count(DISTINCT customer_id) AS n_customers,
    coalesce(sum({FINITE_AMOUNT}), 0) AS total_amount,
    count(*) FILTER (tx_is_fraud = 1) / nullif(n_rows, 0) AS fraud_rate,
    count(*) FILTER (terminal_id = 0) / nullif(n_rows, 0) AS terminal_zero_share
FROM calendar LEFT JOIN clean ON tx_datetime::DATE = tx_day GROUP BY tx_day
"""

LOAD_PROFILE = """
SELECT moment::DATE AS tx_day, sum(n)::BIGINT AS n_rows, n_rows / 86400 AS mean_per_second,
    max(n) AS peak_per_second, first(moment ORDER BY n DESC, moment) AS peak_at,
    count(*) FILTER (n > 50) AS seconds_over_50, count(*) FILTER (n > 400) AS seconds_over_400
FROM (
    SELECT date_trunc('second', tx_datetime) AS moment, count(*) AS n FROM card_tx
    WHERE tx_datetime IS NOT NULL GROUP BY moment)
GROUP BY tx_day
"""

TX_ID_UNIQUENESS = f"""
SELECT source_file, sum(n)::BIGINT AS n_rows, coalesce(sum(n) FILTER (tx_id IS NULL), 0)::BIGINT AS n_null_ids,
    count(tx_id) AS n_ids, sum(versions)::BIGINT AS n_distinct_rows,
    count(tx_id) FILTER (n > 1) AS repeated_before, count(tx_id) FILTER (versions > 1) AS repeated_after,
    repeated_after = 0 AS is_unique
FROM (
    SELECT source_file, tx_id, count(*) AS n, count(DISTINCT ({TRANSACTION_COLUMNS_SQL})) AS versions
    FROM card_tx GROUP BY source_file, tx_id)
GROUP BY source_file
"""

REPEATED_TX_IDS = f"""
SELECT tx_id, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
    count(DISTINCT ({TRANSACTION_COLUMNS_SQL})) AS n_versions,
    CASE WHEN n_versions = 1 THEN 'copy'
         WHEN count(DISTINCT (tx_datetime, customer_id, terminal_id, tx_amount,
                              tx_time_in_seconds, tx_time_in_days)) = 1 THEN 'label'
         ELSE 'content' END AS kind
FROM card_tx WHERE tx_id IS NOT NULL GROUP BY tx_id HAVING count(*) > 1
"""

MISSING_TX_ID_RANGES = """
SELECT below + 1 AS first_missing, tx_id - 1 AS last_missing, tx_id - 1 - below AS n_missing
FROM (SELECT tx_id, lag(tx_id) OVER (ORDER BY tx_id) AS below FROM (SELECT DISTINCT tx_id FROM card_tx))
WHERE tx_id::HUGEINT - below > 1
"""

CROSS_FILE_DUPLICATES = f"""
WITH {CLEAN_CTE},
packed AS (
    SELECT source_file, ({TRANSACTION_COLUMNS_SQL}) AS content, {FINITE_AMOUNT} AS amount,
        count(*) OVER (PARTITION BY source_file) AS file_rows
    FROM clean)
SELECT a.source_file AS file_a, b.source_file AS file_b, count(*) AS n_shared,
    coalesce(sum(a.amount), 0) AS shared_amount, count(*) / min(b.file_rows) AS share_of_b
FROM packed a JOIN packed b ON a.content IS NOT DISTINCT FROM b.content AND a.source_file < b.source_file
GROUP BY file_a, file_b
"""

LABEL_BALANCE = f"""
WITH {CLEAN_CTE}
SELECT tx_is_fraud, tx_fraud_scenario, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
    n_rows / (SELECT count(*) FROM clean) AS row_share, avg({FINITE_AMOUNT}) AS mean_amount,
    (tx_is_fraud = 0 AND tx_fraud_scenario = 0 OR tx_is_fraud = 1 AND tx_fraud_scenario > 0) IS TRUE
        AS is_consistent
FROM clean GROUP BY tx_is_fraud, tx_fraud_scenario
"""

AMOUNT_HISTOGRAM = f"""
WITH {CLEAN_CTE}, bins AS (SELECT range::INTEGER AS bin_no, pow(2, range) AS lower_bound FROM range(-149, 128))
SELECT bin_no, lower_bound, count(*) AS n_rows, count(*) FILTER (tx_is_fraud = 1) AS n_fraud,
    n_fraud / n_rows AS fraud_rate,
    sum(count(*)) OVER (ORDER BY bin_no) / sum(count(*)) OVER () AS cumulative_share
FROM clean JOIN bins ON lower_bound <= tx_amount::DOUBLE AND tx_amount::DOUBLE < 2 * lower_bound
GROUP BY bin_no, lower_bound
"""

AMOUNT_DRIFT_BETWEEN_FILES = f"""
WITH {CLEAN_CTE},
used AS (
    SELECT source_file AS name, tx_amount::DOUBLE AS x, min(source_file) OVER () AS baseline_file
    FROM clean WHERE isfinite(tx_amount)),
pooled AS (
    SELECT source_file, baseline_file, x, name = source_file AS own
    FROM (SELECT DISTINCT name AS source_file FROM used WHERE name <> baseline_file)
    JOIN used ON name IN (source_file, baseline_file)),
curves AS (
    SELECT *, abs(count_if(own) OVER so_far / count_if(own) OVER whole
        - count_if(NOT own) OVER so_far / count_if(NOT own) OVER whole) AS distance
    FROM pooled WINDOW whole AS (PARTITION BY source_file), so_far AS (PARTITION BY source_file ORDER BY x))
SELECT source_file, baseline_file, count(*) FILTER (own) AS n_rows, count(*) FILTER (NOT own) AS n_baseline,
    avg(x) FILTER (own) / avg(x) FILTER (NOT own) AS mean_ratio, max(distance) AS ks_distance
FROM curves GROUP BY source_file, baseline_file
"""

ZERO_AMOUNT_RETRIES = """
WITH used AS (FROM card_tx WHERE tx_id IS NOT NULL AND tx_datetime IS NOT NULL AND customer_id >= 0)
SELECT z.*, p.tx_id AS next_tx_id, p.tx_amount AS next_amount,
    (epoch_us(p.tx_datetime) - epoch_us(z.tx_datetime)) / 1e6 AS gap_seconds
FROM (SELECT DISTINCT tx_id, customer_id, tx_datetime FROM used WHERE tx_amount = 0) z
LEFT JOIN (FROM used WHERE tx_amount > 0 AND isfinite(tx_amount)) p
    ON p.customer_id = z.customer_id AND p.tx_datetime > z.tx_datetime
QUALIFY row_number() OVER (
    PARTITION BY z.tx_id, z.customer_id, z.tx_datetime ORDER BY p.tx_datetime, p.tx_id, p.tx_amount) = 1
"""

SUSPICIOUS_TERMINALS = f"""
WITH {CLEAN_CTE},
terminals AS (
    SELECT terminal_id, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
        count(*) FILTER (tx_is_fraud = 1) / n_rows AS fraud_rate
    FROM clean WHERE terminal_id IS NOT NULL GROUP BY terminal_id)
SELECT terminal_id, n_rows, n_rows / sum(n_rows) OVER () AS row_share, n_customers, fraud_rate,
    CASE WHEN n_rows > 10 * median(n_rows) OVER () THEN 'busy'
         WHEN 10 * n_rows < median(n_rows) OVER () THEN 'rare' ELSE 'normal' END AS usage_flag
FROM terminals
"""

TERMINAL_SILENCES = """
WITH gaps AS (
    SELECT terminal_id, lag(tx_datetime) OVER (PARTITION BY terminal_id ORDER BY tx_datetime) AS silent_from,
        tx_datetime AS silent_until, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silence_seconds
    FROM (SELECT DISTINCT terminal_id, tx_datetime FROM card_tx)
    WHERE terminal_id IS NOT NULL AND tx_datetime IS NOT NULL)
SELECT terminal_id, count(*) OVER terminal AS n_gaps, silent_from, silent_until, silence_seconds,
    silence_seconds / avg(silence_seconds) OVER terminal AS times_usual
FROM gaps WHERE silent_from IS NOT NULL
WINDOW terminal AS (PARTITION BY terminal_id)
QUALIFY row_number() OVER (PARTITION BY terminal_id ORDER BY silence_seconds DESC, silent_from) = 1
"""

# The backlog after each second is the maximum excess of arrivals over capacity in any interval ending at that second.
PEAK_BACKLOG = """
WITH seconds AS (
    SELECT date_trunc('second', tx_datetime) AS start, count(*) AS n, sum(n) OVER (ORDER BY start)::BIGINT AS so_far
    FROM card_tx WHERE tx_datetime IS NOT NULL GROUP BY start),
balances AS (
    SELECT *, so_far - capacity * epoch(start)::BIGINT AS balance FROM seconds, (VALUES (50), (400)) c(capacity)),
backlogs AS (
    SELECT *, greatest(balance - min(balance - n + capacity) OVER (PARTITION BY capacity ORDER BY start), 0) AS backlog
    FROM balances)
SELECT capacity, start::DATE AS tx_day, sum(n)::BIGINT AS n_rows, sum(least(n, backlog))::BIGINT AS n_delayed,
    max(backlog) AS max_backlog, first(start ORDER BY backlog DESC, start) FILTER (backlog > 0) AS peak_at,
    ceil(max(backlog) / capacity)::BIGINT AS longest_wait_seconds
FROM backlogs GROUP BY capacity, tx_day
"""
