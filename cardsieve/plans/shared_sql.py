"""Shared common table expressions (CTEs) for the plans' SQL queries, in the DuckDB dialect.

The queries define each plan's expected output as directly as possible and are not optimized for scale.
They read from views named after the tables.
"""

TRANSACTION_COLUMNS_SQL = """tx_id, tx_datetime, customer_id, terminal_id, tx_amount,
    tx_time_in_seconds, tx_time_in_days, tx_is_fraud, tx_fraud_scenario"""

VALID_ROW_PREDICATE = "customer_id >= 0 AND (tx_amount > 0 OR isnan(tx_amount))"
PAYMENT_PREDICATE = "customer_id >= 0 AND tx_amount > 0 AND isfinite(tx_amount)"
FINITE_AMOUNT = "CASE WHEN isfinite(tx_amount) THEN tx_amount::DOUBLE END"

CLEAN_CTE = f"clean AS (SELECT DISTINCT * FROM card_tx WHERE {VALID_ROW_PREDICATE})"

SETTLED_CTE = f"""settled AS (
    SELECT * FROM (
        SELECT DISTINCT {TRANSACTION_COLUMNS_SQL} FROM card_tx
        WHERE tx_id IS NOT NULL AND tx_datetime IS NOT NULL AND {PAYMENT_PREDICATE})
    QUALIFY count(*) OVER (PARTITION BY tx_id) = 1)"""

OUTCOME_COUNTS = """count(*) FILTER (tx_is_fraud = 1 AND blocked) AS tp,
    count(*) FILTER (tx_is_fraud = 0 AND blocked) AS fp,
    count(*) FILTER (tx_is_fraud = 1 AND NOT blocked) AS fn,
    count(*) FILTER (tx_is_fraud = 0 AND NOT blocked) AS tn"""
MISSED_AMOUNT = (
    "coalesce(sum(tx_amount::DOUBLE) FILTER (tx_is_fraud = 1 AND NOT blocked), 0)"
)
F1 = "2 * tp / nullif(2 * tp + fp + fn, 0)"
WITHIN_LIMITS = "(20 * fp <= fp + tn AND 50 * fn <= tp + fp + fn + tn)"

SCORECARD_SCORE = """1 / (1 + exp(-(intercept + w_amount * ln(1 + tx_amount::DOUBLE)
    + if(hour(tx_datetime) <= 5, w_night, 0) + if(isodow(tx_datetime) >= 6, w_weekend, 0))))"""


def build_scoring_subquery(payments_table: str) -> str:
    """Build a subquery that adds ``model_id``, ``score`` and ``blocked`` to ``payments_table``."""
    return f"""(
    SELECT p.*, m.model_id, {SCORECARD_SCORE} AS score, coalesce(score >= threshold, false) AS blocked
    FROM {payments_table} p LEFT JOIN LATERAL (
        SELECT * FROM stored_models WHERE released_at <= p.tx_datetime
        ORDER BY released_at DESC, model_id DESC LIMIT 1) m ON true)"""


def build_parsed_lines_cte(table: str, cte_name: str = "parsed") -> str:
    """Build a CTE that parses each data line of the input files in ``table``; ``f`` holds the raw fields."""

    def parse_integer(field_index: int, data_type: str) -> str:
        return f"if(regexp_full_match(f[{field_index}], '[+-]?[0-9]+'), try_cast(f[{field_index}] AS {data_type}), NULL)"

    time_pattern = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return f"""{cte_name} AS (
    SELECT source_file, line_no, line_text, f,
        {parse_integer(1, "BIGINT")} AS tx_id,
        if(regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( {time_pattern}|T{time_pattern}Z)') AND f[2] >= '0001',
           try_cast(f[2][:19] AS TIMESTAMP), NULL) AS tx_datetime,
        {parse_integer(3, "INTEGER")} AS customer_id,
        {parse_integer(4, "INTEGER")} AS terminal_id,
        if(regexp_full_match(f[5], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)|NaN'),
           try_cast(f[5] AS FLOAT), NULL) AS tx_amount,
        {parse_integer(6, "INTEGER")} AS tx_time_in_seconds,
        {parse_integer(7, "INTEGER")} AS tx_time_in_days,
        {parse_integer(8, "TINYINT")} AS tx_is_fraud,
        {parse_integer(9, "TINYINT")} AS tx_fraud_scenario
    FROM (
        SELECT *, string_split(line_text, ',') AS f FROM {table}
        WHERE ends_with(source_file, '.txt') AND NOT starts_with(line_text, '#')
            AND trim(line_text, ' ' || chr(9)) <> ''))"""


PARSED_CTE = build_parsed_lines_cte("tx_lines")
INPUT_FILES_CTE = "input_files AS (SELECT DISTINCT source_file FROM tx_lines WHERE ends_with(source_file, '.txt'))"

LISTED_INPUTS_CTE = """listed AS (
    SELECT object_path[5:] AS source_file, size_bytes AS text_bytes,
        'clean/' || object_path[5:-5] || '.parquet' AS output_path
    FROM store_listing WHERE regexp_full_match(object_path, 'raw/[^/]*[.]txt')),
listed_inputs AS (
    SELECT *, output_path || '/_SUCCESS' IN (SELECT object_path FROM store_listing) AS is_done FROM listed)"""


def build_funnels_cte(rows_table: str, files_table: str) -> str:
    """Build the ``funnels`` CTE, which counts the rows remaining after each stage for every file in ``files_table``."""
    return f"""unique_rows AS (SELECT DISTINCT source_file, {TRANSACTION_COLUMNS_SQL} FROM {rows_table}),
funnels AS (
    SELECT source_file,
        (SELECT count(*) FROM {rows_table} r WHERE r.source_file = i.source_file) AS n0,
        (SELECT count(*) FROM unique_rows r WHERE r.source_file = i.source_file) AS n1,
        (SELECT count(*) FROM unique_rows r WHERE r.source_file = i.source_file AND customer_id >= 0) AS n2,
        (SELECT count(*) FROM unique_rows r WHERE r.source_file = i.source_file AND {VALID_ROW_PREDICATE}) AS n3
    FROM {files_table} i)"""


FUNNEL_STAGES_QUERY = """
SELECT source_file, stage_no, stage, rows_before, rows_after, rows_before - rows_after AS rows_removed
FROM (
    SELECT source_file, 1, 'full_duplicates', n0, n1 FROM funnels
    UNION ALL SELECT source_file, 2, 'negative_customer', n1, n2 FROM funnels
    UNION ALL SELECT source_file, 3, 'nonpositive_amount', n2, n3 FROM funnels
) stages(source_file, stage_no, stage, rows_before, rows_after)"""
