"""SQL equivalents of the plans in :mod:`cardsieve.plans.files`."""

from cardsieve.plans.shared_sql import (
    INPUT_FILES_CTE,
    LISTED_INPUTS_CTE,
    TRANSACTION_COLUMNS_SQL,
    PARSED_CTE,
    FUNNEL_STAGES_QUERY,
    VALID_ROW_PREDICATE,
    build_funnels_cte,
    build_parsed_lines_cte,
)
from cardsieve.schema import FILE_SCHEMA, TRANSACTION_COLUMNS

_FUNNELS = (
    f"{PARSED_CTE}, {INPUT_FILES_CTE}, {build_funnels_cte('parsed', 'input_files')}"
)

_UNREADABLE_FIELDS = " UNION ALL ".join(
    f"""SELECT source_file, line_no, '{name}' AS column_name, f[{position}] AS raw_text
    FROM parsed WHERE f[{position}] <> '' AND {name} IS NULL"""
    for position, name in enumerate(TRANSACTION_COLUMNS, start=1)
)

CLEANING_AUDIT_REPORT = f"WITH {_FUNNELS} {FUNNEL_STAGES_QUERY}"

CLEANING_TOTALS = f"""
WITH {_FUNNELS}
SELECT count(*) AS n_files,
    coalesce(sum(n0), 0)::BIGINT AS rows_in,
    coalesce(sum(n0 - n1), 0)::BIGINT AS removed_duplicates,
    coalesce(sum(n1 - n2), 0)::BIGINT AS removed_customer,
    coalesce(sum(n2 - n3), 0)::BIGINT AS removed_amount,
    removed_duplicates + removed_customer + removed_amount AS rows_removed,
    rows_in - rows_removed AS rows_out,
    100 * rows_removed / nullif(rows_in, 0) AS removed_percent
FROM funnels
"""

QUARANTINE_REMOVED_LINES = f"""
WITH {PARSED_CTE},
numbered AS (SELECT *, min(line_no) OVER (PARTITION BY source_file, {TRANSACTION_COLUMNS_SQL}) AS first_no FROM parsed)
SELECT source_file, line_no, line_text,
    CASE WHEN line_no > first_no THEN 'full_duplicates'
         WHEN customer_id IS NULL OR customer_id < 0 THEN 'negative_customer'
         WHEN tx_amount IS NULL OR tx_amount <= 0 THEN 'nonpositive_amount' END AS stage,
    nullif(first_no, line_no) AS duplicate_of
FROM numbered WHERE stage IS NOT NULL
"""

PARSE_ERRORS_BY_FILE = f"""
WITH {PARSED_CTE}, {INPUT_FILES_CTE}, unreadable AS ({_UNREADABLE_FIELDS}),
flagged AS (
    SELECT *, EXISTS (FROM unreadable u WHERE u.source_file = p.source_file AND u.line_no = p.line_no) AS bad
    FROM parsed p)
SELECT source_file, count(line_no) AS n_data_lines,
    count(*) FILTER (len(f) < 9) AS n_short,
    count(*) FILTER (len(f) > 9) AS n_long,
    count(*) FILTER (bad) AS n_unreadable,
    count(*) FILTER (bad OR len(f) <> 9) AS n_malformed,
    count(*) FILTER ((bad OR len(f) <> 9) AND {VALID_ROW_PREDICATE}) AS n_malformed_passing
FROM input_files LEFT JOIN flagged USING (source_file) GROUP BY source_file
"""

UNREADABLE_FIELD_VALUES = f"""
WITH {PARSED_CTE}
SELECT column_name, raw_text, count(*) AS n_lines, count(DISTINCT source_file) AS n_files,
    min(source_file) AS first_file, first(line_no ORDER BY source_file, line_no) AS first_line_no
FROM ({_UNREADABLE_FIELDS}) GROUP BY column_name, raw_text
"""

SAMPLE_FIRST_AND_LAST_FILE = f"""
WITH {PARSED_CTE}, {INPUT_FILES_CTE}
SELECT source_file, line_no, {TRANSACTION_COLUMNS_SQL} FROM parsed
WHERE source_file IN (SELECT min(source_file) FROM input_files UNION SELECT max(source_file) FROM input_files)
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY line_no) <= 10000
"""

PARSED_COLUMN_OVERVIEW = f"WITH {PARSED_CTE} " + " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS column_type,
        count(*) AS n_rows, count({field.name}) AS n_filled, n_rows - n_filled AS n_null,
        count(*) FILTER ({field.name}::VARCHAR = 'nan') AS n_nan, n_null / nullif(n_rows, 0) AS null_share
    FROM parsed"""
    for field in FILE_SCHEMA
)

INPUT_FILE_INVENTORY = f"""
WITH {LISTED_INPUTS_CTE},
sized AS (
    SELECT *, CASE WHEN is_done THEN (
        SELECT coalesce(sum(size_bytes), 0)::BIGINT FROM store_listing
        WHERE starts_with(object_path, output_path || '/')
            AND regexp_full_match(object_path[len(output_path) + 2:], '[^/]*[.]parquet')) END AS parquet_bytes
    FROM listed_inputs)
SELECT source_file, text_bytes, is_done, parquet_bytes,
    text_bytes / nullif(parquet_bytes, 0) AS compression_ratio,
    count(*) FILTER (starts_with(line_text, '#')) AS n_comment_lines,
    count(*) FILTER (trim(line_text, ' ' || chr(9)) = '') AS n_blank_lines,
    count(line_no) - n_comment_lines - n_blank_lines AS n_data_lines
FROM sized LEFT JOIN tx_lines USING (source_file)
GROUP BY source_file, text_bytes, is_done, parquet_bytes
"""

RESENT_FILE_CHANGES = f"""
WITH {PARSED_CTE}, {build_parsed_lines_cte("resent_lines", "resent")},
old_rows AS (SELECT DISTINCT source_file AS name, {TRANSACTION_COLUMNS_SQL} FROM parsed WHERE {VALID_ROW_PREDICATE}),
new_rows AS (SELECT DISTINCT source_file AS name, {TRANSACTION_COLUMNS_SQL} FROM resent WHERE {VALID_ROW_PREDICATE}),
unchanged AS (FROM old_rows INTERSECT FROM new_rows),
added AS (FROM new_rows EXCEPT FROM old_rows),
dropped AS (FROM old_rows EXCEPT FROM new_rows),
changed AS (SELECT name, tx_id FROM added INTERSECT SELECT name, tx_id FROM dropped)
SELECT source_file, source_file NOT IN (SELECT t.source_file FROM tx_lines t) AS is_new,
    (SELECT count(*) FROM unchanged WHERE name = source_file) AS rows_unchanged,
    (SELECT count(*) FROM added WHERE name = source_file) AS rows_added,
    (SELECT count(*) FROM dropped WHERE name = source_file) AS rows_dropped,
    (SELECT count(tx_id) FROM changed WHERE name = source_file) AS ids_changed
FROM (SELECT DISTINCT source_file FROM resent_lines WHERE ends_with(source_file, '.txt'))
"""
