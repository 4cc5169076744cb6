"""Those results of :mod:`cardsieve.plans.models` that involve no learning, stated in SQL."""

from cardsieve.plans.shared_sql import (
    F1,
    OUTCOME_COUNTS,
    SCORECARD_SCORE,
    SETTLED_CTE,
    WITHIN_LIMITS,
    build_scoring_subquery,
)

SCORE_WITH_STORED_MODEL = f"""
WITH {SETTLED_CTE}
SELECT tx_id, model_id, score, blocked FROM {build_scoring_subquery("settled")}
"""

COMPARE_STORED_MODELS = f"""
WITH {SETTLED_CTE},
replayed AS (
    SELECT model_id, tx_is_fraud, {SCORECARD_SCORE} >= threshold AS blocked
    FROM stored_models LEFT JOIN settled ON true)
SELECT *, {F1} AS f1, {WITHIN_LIMITS} AS within_limits,
    row_number() OVER (ORDER BY f1 DESC NULLS LAST, model_id)::INTEGER AS place
FROM (SELECT model_id, {OUTCOME_COUNTS} FROM replayed GROUP BY model_id)
"""
