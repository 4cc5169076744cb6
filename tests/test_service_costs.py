"""Tests that the streaming service avoids redundant writes for large micro-batches."""

from cardsieve.models.classifier import UNTRAINED
from cardsieve.models.registry import ModelRegistry
from cardsieve.schema import TRANSACTION_COLUMNS
from cardsieve.sources.feeds import transaction_feed
from cardsieve.streaming import service
from tests.builders import timestamp_at, payment, transactions
from tests.traffic import measure_row_metrics


def test_large_micro_batch_writes_requests_and_totals_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(service, "MAX_BROADCAST_FINGERPRINTS", 0)
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    feed_dir = str(tmp_path / "feed")
    registry.release(registry.save(UNTRAINED, "model"))
    rows = [
        payment(
            n,
            customer_id=n % 50,
            terminal_id=n % 7,
            tx_datetime=timestamp_at(days=n % 20),
        )
        for n in range(200)
    ]
    transactions(spark, rows).select(*TRANSACTION_COLUMNS).coalesce(1).write.parquet(
        feed_dir
    )
    job = service.AntifraudService(
        spark, str(tmp_path / "service"), registry, period="month"
    )

    metrics = measure_row_metrics(
        spark, lambda: job.start(transaction_feed(spark, feed_dir)).awaitTermination()
    )
    assert job.answers().filter("status = 'scored'").count() == len(rows)
    # Each payment is written four times: as a transaction, a request, a decision and a verdict.
    assert metrics.written == 4 * len(rows) + job.totals.read().count()
