import pytest
from pyspark.sql.functions import col, lit

from cardsieve.llm import corpus
from cardsieve.llm.corpus import document_key, join_findings
from cardsieve.operators import joins
from cardsieve.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents, make_random_text

FLAGGED_ROWS = [
    (1, "repeated"),
    (1, "repeated"),
    (2, None),
    (None, "no id"),
    (None, None),
    (3, ""),
]
UNFLAGGED_ROWS = [(1, "same id"), (4, "repeated"), (None, "no id either"), (5, None)]
UNFLAGGED_ROWS += [(doc_id, make_random_text(doc_id, 3)) for doc_id in range(6, 600)]
JOIN_STRATEGIES = {
    "broadcast": [],
    "sieve": [(corpus, "MAX_BROADCAST_BYTES", 0)],
    "leaky sieve": [(corpus, "MAX_BROADCAST_BYTES", 0), (joins, "SIEVE_WORDS", 1)],
    "shuffle": [(corpus, "MAX_BROADCAST_BYTES", 0), (corpus, "MAX_SIEVED_FINDINGS", 0)],
}


def make_findings(spark, rows: list[tuple]):
    return make_documents(spark, rows).select(document_key()).distinct()


def count_shuffled_text_rows(plan) -> int:
    """Count the shuffle records written by exchanges that include the ``text`` column in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_text_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_text_rows(plan.plan())
    shuffles_text = (
        plan.nodeName() == "Exchange" and "text" in plan.schema().fieldNames()
    )
    n_written = (
        plan.metrics().apply("shuffleRecordsWritten").value() if shuffles_text else 0
    )
    return n_written + sum(
        count_shuffled_text_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


@pytest.mark.parametrize("way", JOIN_STRATEGIES)
def test_findings_match_documents_with_every_join_strategy(
    spark, as_on_a_cluster, monkeypatch, way
):
    for setting in JOIN_STRATEGIES[way]:
        monkeypatch.setattr(*setting)
    docs = make_documents(spark, FLAGGED_ROWS + UNFLAGGED_ROWS).withColumns(
        {"word": lit(0), "bits": lit(0)}
    )
    findings_df = make_findings(spark, FLAGGED_ROWS)

    for how in ("inner", "left_semi"):
        assert_same_rows(
            join_findings(docs, findings_df, how).select("doc_id", "text"), FLAGGED_ROWS
        )
    unmatched_df = join_findings(docs, findings_df, "left_anti")
    assert_same_rows(unmatched_df.select("doc_id", "text"), UNFLAGGED_ROWS)
    joined_df = join_findings(docs, findings_df, "left", "mark")
    expected = [(*row, row in FLAGGED_ROWS) for row in FLAGGED_ROWS + UNFLAGGED_ROWS]
    assert_same_rows(
        joined_df.select("doc_id", "text", col("mark").isNotNull()), expected
    )
    assert unmatched_df.dtypes == joined_df.drop("mark").dtypes == docs.dtypes


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_non_broadcast_join_shuffles_only_flagged_texts(
    spark, as_on_a_cluster, monkeypatch, how
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    docs = materialize(
        make_documents(spark, FLAGGED_ROWS + UNFLAGGED_ROWS).select("doc_id", "text"),
        "documents",
    )
    joined_df = join_findings(docs, make_findings(spark, FLAGGED_ROWS), how)
    joined_df.collect()
    assert count_shuffled_text_rows(
        joined_df._jdf.queryExecution().executedPlan()
    ) == len(FLAGGED_ROWS)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffled_texts_are_not_sorted(spark, as_on_a_cluster, monkeypatch, how):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    joined_df = join_findings(
        make_documents(spark, FLAGGED_ROWS + UNFLAGGED_ROWS),
        make_findings(spark, FLAGGED_ROWS),
        how,
    )
    assert "Sort" not in joined_df._jdf.queryExecution().executedPlan().toString()
