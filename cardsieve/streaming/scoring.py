"""Score streaming transactions with the scorecard in effect at each transaction's event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType, LongType
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.rules import is_scorable
from cardsieve.models.scorecards import apply_scorecards
from cardsieve.schema import SCORECARD_SCHEMA, TRANSACTION_SCHEMA, select_fields
from cardsieve.sources.journal import Journal
from cardsieve.sources.tables import read_parquet
from cardsieve.streaming.runner import start_job

_REQUEST_COLUMNS = ("tx_id", "tx_datetime", "tx_amount")
DECISION_SCHEMA = (
    select_fields(TRANSACTION_SCHEMA, _REQUEST_COLUMNS)
    .add("model_id", LongType())
    .add("score", DoubleType())
    .add("blocked", BooleanType())
)


def score_feed(
    transactions_df: DataFrame,
    model_store_path: str,
    root: str,
    *,
    every: str | None = None,
    period: str = "day"
) -> StreamingQuery:
    """Append one decision for each distinct combination of transaction ID, timestamp and amount.

    The scorecard table at ``model_store_path`` is reloaded for every batch, so a model release needs no restart.
    """
    spark = transactions_df.sparkSession
    journal = Journal.by_time(spark, root, DECISION_SCHEMA, period)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scorecards_df = read_parquet(spark, SCORECARD_SCHEMA, model_store_path)
        journal.append_unseen(
            batch_df, batch_id, lambda new_df: apply_scorecards(new_df, scorecards_df)
        )

    requests_df = transactions_df.filter(is_scorable()).select(*_REQUEST_COLUMNS)
    return start_job(
        requests_df, score_batch, root, every, fixed_settings={"period": period}
    )


def read_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Read the decisions written by :func:`score_feed`."""
    return Journal(spark, root, DECISION_SCHEMA).read()
