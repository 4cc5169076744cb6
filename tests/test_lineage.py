"""Tests for training and scoring from text files, and for tracing model lineage. All test data is synthetic."""

from cardsieve.jobs.clean_files import clean_folder
from cardsieve.jobs.lineage import trace_model_lineage, train_on_store
from cardsieve.jobs.score_files import score_new_files
from cardsieve.models.classifier import UNTRAINED
from cardsieve.models.registry import ModelRegistry
from cardsieve.sources.cleaned_store import CleanedStore
from tests.builders import timestamp_at, payment, transactions, write_text_files
from tests.compare import assert_same_rows


def make_line(
    tx_id: int, day: int = 0, amount: float = 10.0, label: int | str = 0
) -> str:
    return f"{tx_id},{timestamp_at(days=day)},1,1,{amount},0,0,{label},0"


def test_lineage_traces_model_to_source_files_as_of_training(spark, tmp_path):
    initial_files = {
        "corrected.txt": [make_line(1)],
        "same.txt": [make_line(2), make_line(3)],
        "withdrawn.txt": [make_line(4)],
    }
    resent_files = {
        "corrected.txt": [make_line(1, amount=7.0)],
        "same.txt": [make_line(3), make_line(2), make_line(5, label="")],
    }
    store = CleanedStore(spark, str(tmp_path / "clean"))
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    for delivery, files in enumerate(
        [initial_files, resent_files | {"withdrawn.txt": []}], start=1
    ):
        clean_folder(
            spark,
            write_text_files(tmp_path / "raw", files),
            store.root.path,
            replace=True,
            delivery=delivery,
        )
        train_on_store(store, registry)

    lineage_df = trace_model_lineage(registry).select(
        "data_version", "delivery", "source_file", "total_amount", "is_current"
    )
    expected_v1 = [
        ("corrected.txt", 10.0, False),
        ("same.txt", 20.0, True),
        ("withdrawn.txt", 10.0, False),
    ]
    expected_v2 = [
        ("corrected.txt", 7.0, True),
        ("same.txt", 20.0, True),
        ("withdrawn.txt", 0.0, True),
    ]
    assert_same_rows(
        lineage_df,
        [(1, 1, *row) for row in expected_v1] + [(2, 2, *row) for row in expected_v2],
    )


def test_scores_only_new_canonical_payments_using_history_from_both_sources(
    spark, tmp_path
):
    history_df = transactions(spark, [payment(1), payment(2, tx_amount=0.0)])
    files = {
        "a.txt": [make_line(1), make_line(2, 1), make_line(3, 30), make_line(5, 2)],
        "b.txt": [make_line(3, 30), make_line(4, 32), make_line(5, 3)],
    }
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    registry.release(version := registry.save(UNTRAINED, "model"))
    run = score_new_files(
        write_text_files(tmp_path / "raw", files),
        history_df,
        registry,
        str(tmp_path / "out"),
    )

    assert_same_rows(
        run.decisions.select("tx_id", "source_file", "n_30d"),
        [(3, "a.txt", 2), (4, "b.txt", 1)],
    )
    assert run.versions == registry.versions() == [version] and run.report.count() == 2
