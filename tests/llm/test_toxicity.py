import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from cardsieve.llm import queries, toxicity
from cardsieve.llm.toxicity import fit_toxicity_chain
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents, make_random_text

LABEL_SCHEMA = "doc_id long, insult int, threat int, severe int"
CATEGORIES = ["insult", "threat", "severe"]
# Synthetic placeholders for offensive words.
INSULTS = ["grokhead", "snarfling", "blurp"]
THREATS = ["zapyou", "smitex"]
NON_TOXIC_WORDS = make_random_text(0, 500).split()


def make_labelled_rows(doc_ids: range) -> tuple[list[tuple], list[tuple]]:
    """Generate text and label rows. A text is labelled severe if it contains both an insult and a threat."""
    texts, labels = [], []
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        insult = rng.random() < 0.3
        threat = rng.random() < 0.3
        words = (
            rng.choices(NON_TOXIC_WORDS, k=30)
            + rng.choices(INSULTS, k=insult)
            + rng.choices(THREATS, k=threat)
        )
        texts.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels.append((doc_id, int(insult), int(threat), int(insult and threat)))
    return texts, labels


@pytest.fixture(scope="module")
def chain(spark):
    texts, labels = make_labelled_rows(range(600))
    texts += [
        texts[0],
        (None, "no id"),
        (900, None),
        (901, "no label"),
        (902, "labelled in part"),
    ]
    labels += [
        labels[0],
        (None, 1, 1, 1),
        (900, 1, 1, 1),
        (902, 0, None, None),
        (903, 1, 1, 1),
    ]
    return fit_toxicity_chain(
        make_documents(spark, texts),
        make_documents(spark, labels, LABEL_SCHEMA),
        CATEGORIES,
    )


def test_predicts_all_categories_on_unseen_texts(spark, chain):
    texts, labels = make_labelled_rows(range(1_000, 1_300))
    scored = sorted(chain.score(make_documents(spark, texts)).collect())
    predictions = np.array([row.probabilities for row in scored]) >= 0.5
    assert (predictions == np.array(labels)[:, 1:]).mean(axis=0).min() >= 0.99
    assert [row.rejected for row in scored] == predictions.any(axis=1).tolist()


def test_downstream_classifier_uses_upstream_predictions(chain):
    assert (chain.links[2].chain_weights[2:] > 2).all()


def test_downstream_classifiers_train_on_out_of_fold_probabilities(spark, monkeypatch):
    fit_calls, fit_link = [], toxicity._fit_link

    def fit_link_spy(features, upstream_probs, target):
        fit_calls.append(
            (
                fit_link(features, upstream_probs, target),
                features,
                upstream_probs,
                target,
            )
        )
        return fit_calls[-1][0]

    monkeypatch.setattr(toxicity, "_fit_link", fit_link_spy)
    texts, labels = make_labelled_rows(range(300))
    fit_toxicity_chain(
        make_documents(spark, texts),
        make_documents(spark, labels, LABEL_SCHEMA),
        CATEGORIES[:2],
        max_rows=200,
    )
    downstream_inputs = fit_calls[-1][2][:, 0]
    assert (
        len(downstream_inputs) == 200
        and (sum(target < 0 for *_, target in fit_calls[1:-1]) == 1).all()
    )
    for model, features, upstream_probs, target in fit_calls[1:-1]:
        assert (downstream_inputs == model.probabilities(features, upstream_probs))[
            target < 0
        ].all()


def test_edge_case_rows(spark, chain):
    long_toxic_text = f"{' '.join(NON_TOXIC_WORDS * 400)} GrokHead!"
    rows = [
        (1, None),
        (2, ""),
        (3, "123 ?!"),
        (None, "zapyou"),
        (4, long_toxic_text),
        (4, long_toxic_text),
        (5, " ".join(NON_TOXIC_WORDS[:30])),
    ]
    docs = make_documents(spark, rows)
    expected = [
        (1, False),
        (2, False),
        (3, False),
        (None, True),
        (4, True),
        (4, True),
        (5, False),
    ]
    assert_same_rows(chain.score(docs).select("doc_id", "rejected"), expected)
    assert_same_rows(
        chain.score(docs.filter("doc_id <= 3")).select("probabilities.*"),
        [(0.0, 0.0, 0.0)] * 3,
    )
    assert_same_rows(
        chain.drop_rejected(docs, reject=["insult"]),
        docs.filter("doc_id IS DISTINCT FROM 4"),
    )
    assert chain.score(make_documents(spark, [])).count() == 0


def test_keeps_all_documents_when_trained_without_labels(spark):
    docs = make_documents(spark, make_labelled_rows(range(20))[0])
    assert (
        fit_toxicity_chain(docs, make_documents(spark, [], LABEL_SCHEMA), CATEGORIES)
        .drop_rejected(docs)
        .count()
        == 20
    )


def test_query_precision_and_recall_on_held_out_documents(spark, data_root, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    is_held_out = pmod(F.hash("doc_id"), lit(3)) == 0
    labels.filter(~is_held_out).write.parquet(str(tmp_path / "labels.parquet"))
    ground_truth = labels.filter(is_held_out).select(
        "doc_id", col("toxic").alias("truth")
    )
    scored = queries.toxicity(spark, str(tmp_path)).join(ground_truth, "doc_id")
    predictions, ground_truth = np.array(scored.select("toxic", "truth").collect()).T
    assert (predictions & ground_truth).sum() >= 0.9 * max(
        predictions.sum(), ground_truth.sum()
    )
