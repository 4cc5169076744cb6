"""DuckDB reference implementations of the queries, where they can be expressed in plain SQL."""

_WORDS = r"regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+')"

BENCHMARK_CONTAINMENT = f"""
WITH item_words AS (SELECT DISTINCT item_id, {_WORDS} AS words FROM benchmark),
items AS (SELECT row_number() OVER () AS item, *, least(len(words), 5) AS width FROM item_words WHERE len(words) > 0),
item_shingles AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS n_shingles
    FROM (
        SELECT DISTINCT item, item_id, array_to_string(words[start : start + width - 1], ' ') AS shingle
        FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM items)
    )
),
document_shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[start : start + width - 1], ' ') FOR start IN range(1, len(words) - width + 2)]
    ) AS shingle
    FROM (SELECT doc_id, {_WORDS} AS words, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM documents)
),
contained AS (
    SELECT doc_id, item_id, count(*) / n_shingles AS containment
    FROM document_shingles JOIN item_shingles USING (shingle)
    GROUP BY doc_id, item, item_id, n_shingles
    HAVING 5 * count(*) >= 4 * n_shingles
)
SELECT doc_id, count(containment) > 0 AS contaminated, coalesce(max(containment), 0) AS max_containment,
    count(containment) AS n_items, coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS item_ids
FROM documents LEFT JOIN contained USING (doc_id)
GROUP BY doc_id"""

COSINE_COMPONENTS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS linked_id
    FROM usable one JOIN usable other ON len(one.vector) = len(other.vector) AND one.vec_id <> other.vec_id
    WHERE CASE WHEN len(one.vector) = len(other.vector) THEN list_cosine_similarity(one.vector, other.vector) END >= 0.9
),
reached AS (
    SELECT vec_id, vec_id AS reached_id FROM embeddings
    UNION
    SELECT links.vec_id, reached_id FROM links JOIN reached ON reached.vec_id = linked_id AND reached_id < links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(reached_id) AS component_id, min(reached_id) = vec_id AS kept
FROM reached
GROUP BY vec_id"""
