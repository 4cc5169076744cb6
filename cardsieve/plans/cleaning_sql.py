"""Reference SQL queries for :mod:`cardsieve.plans.cleaning`."""

from cardsieve.plans.shared_sql import (
    CLEAN_CTE,
    FINITE_AMOUNT,
    TRANSACTION_COLUMNS_SQL,
    FUNNEL_STAGES_QUERY,
    build_funnels_cte,
)
from cardsieve.schema import TRANSACTION_COLUMNS

DROP_FULL_DUPLICATES = "SELECT DISTINCT * FROM card_tx"

KEEP_TRUSTED_CUSTOMERS = "SELECT * FROM card_tx WHERE customer_id >= 0"

KEEP_POSITIVE_AMOUNTS = "SELECT * FROM card_tx WHERE tx_amount > 0 OR isnan(tx_amount)"

DROP_LABEL_CONFLICTS = """
SELECT * FROM (SELECT DISTINCT * FROM card_tx)
QUALIFY count(*) OVER (PARTITION BY source_file, tx_id, tx_datetime, customer_id, terminal_id, tx_amount,
    tx_time_in_seconds, tx_time_in_days, tx_fraud_scenario) = 1
"""

CLEAN_LOADED_TRANSACTIONS = f"WITH {CLEAN_CTE} SELECT * FROM clean"

LOADED_CLEANING_AUDIT = f"""
WITH {build_funnels_cte("card_tx", "(SELECT DISTINCT source_file FROM card_tx)")} {FUNNEL_STAGES_QUERY}
"""

REMOVAL_IMPACT = f"""
WITH fates AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY source_file, {TRANSACTION_COLUMNS_SQL}) > 1 THEN 'duplicate'
        WHEN customer_id IS NULL THEN 'null_customer' WHEN customer_id < 0 THEN 'negative_customer'
        WHEN tx_amount IS NULL THEN 'null_amount' WHEN tx_amount = 0 THEN 'zero_amount'
        WHEN tx_amount < 0 THEN 'negative_amount' ELSE 'kept' END AS outcome
    FROM card_tx)
SELECT outcome, count(*) AS n_rows, n_rows / (SELECT count(*) FROM card_tx) AS row_share,
    count(*) FILTER (tx_is_fraud = 1) AS n_fraud, n_fraud / n_rows AS fraud_rate,
    coalesce(sum(abs({FINITE_AMOUNT})), 0) AS absolute_amount
FROM fates GROUP BY outcome
"""

UPSERT_TRANSACTION_STORE = f"""
WITH {CLEAN_CTE}
SELECT *, min(source_file) OVER (PARTITION BY tx_id) AS first_file FROM clean WHERE tx_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY source_file DESC,
    {", ".join(f"{name} DESC NULLS LAST" for name in TRANSACTION_COLUMNS[1:])}) = 1
"""

RESEARCH_COPY = """
WITH vault AS (
    SELECT customer_id, row_number() OVER (ORDER BY min(tx_id) NULLS FIRST, customer_id) AS stand_in
    FROM card_tx WHERE customer_id >= 0 GROUP BY customer_id)
SELECT t.* REPLACE (if(t.customer_id < 0, -1, stand_in) AS customer_id)
FROM card_tx t LEFT JOIN vault v ON v.customer_id = t.customer_id
"""
