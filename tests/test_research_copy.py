"""Tests for customer ID pseudonymization."""

from pathlib import Path
from urllib.parse import urlparse

from cardsieve.jobs.research_copy import PseudonymVault
from cardsieve.models.features import build_feature_table
from cardsieve.plans.cleaning import research_copy
from cardsieve.sources.scratch import get_shared_root
from cardsieve.sources.tables import read_transactions
from tests.builders import payment, transactions
from tests.compare import assert_same_rows


def test_customer_pseudonyms_are_stable_across_runs(spark, tmp_path):
    def pseudonymize_customers(*customer_ids):
        payments_df = transactions(
            spark,
            [
                payment(tx_id, customer_id=customer_id)
                for tx_id, customer_id in enumerate(customer_ids)
            ],
        )
        return (
            PseudonymVault(spark, str(tmp_path / "vault"))
            .pseudonymize(payments_df)
            .select("tx_id", "customer_id")
        )

    assert_same_rows(
        pseudonymize_customers(900, 500, 900, -500, None),
        enumerate([1, 2, 1, -1, None]),
    )
    assert_same_rows(pseudonymize_customers(0, 500, 700, 900), enumerate([3, 2, 4, 1]))


def test_pseudonymization_preserves_model_features(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    original_df = build_feature_table(read_transactions(spark, data_dir))
    pseudonymized_df = build_feature_table(research_copy(spark, data_dir))
    assert_same_rows(
        pseudonymized_df.drop("customer_id"), original_df.drop("customer_id")
    )


def test_research_copy_leaves_no_vault_in_shared_directory(spark, awkward_dir):
    assert research_copy(spark, awkward_dir).count() > 0
    assert not list(Path(urlparse(get_shared_root(spark)).path).rglob("vault-*"))
