"""Clean and score newly delivered text files end to end."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardsieve.functions.rules import is_scorable
from cardsieve.jobs.clean_files import clean_folder
from cardsieve.jobs.import_files import to_loaded_schema
from cardsieve.jobs.training import Evaluation, evaluate, retrain_and_release
from cardsieve.models.features import HISTORY_DAYS, with_features
from cardsieve.models.registry import ModelRegistry
from cardsieve.operators.cleaning import get_canonical_payments_from_stored
from cardsieve.operators.history import with_customer_history
from cardsieve.sources.cleaned_store import CleanedStore
from cardsieve.sources.scratch import materialize, scratch_scope

_DECISION_COLUMNS = (
    "tx_id",
    "source_file",
    "tx_datetime",
    "tx_amount",
    "tx_is_fraud",
    "n_30d",
    "score",
    "blocked",
)


def score_new_files(
    input_folder: str, history_df: DataFrame, registry: ModelRegistry, output: str
) -> Evaluation:
    """Clean the files in a folder and score each canonical payment that is not already in ``history_df``.

    Uses the released model, or first trains one on ``history_df`` if there is none. Customer history combines
    ``history_df`` and the new files; ``n_30d`` is its 30-day payment count. Labels in the new files are used only
    for the report. Writes ``clean`` (the cleaned store), ``decisions`` and ``report`` (monthly F1 and the three
    business limits) under ``output``. A rerun skips already cleaned files and overwrites the two tables.
    """
    spark = history_df.sparkSession
    tx_time = col("tx_datetime")
    clean_folder(spark, input_folder, f"{output}/clean")
    incoming_df = to_loaded_schema(
        CleanedStore(spark, f"{output}/clean").read()
    ).filter(is_scorable())
    version = registry.released_version() or retrain_and_release(
        history_df, None, registry
    )
    with scratch_scope(spark):
        new_ids_df = (
            incoming_df.groupBy("tx_id")
            .agg(F.min("source_file").alias("source_file"))
            .join(history_df.select("tx_id").distinct(), "tx_id", "left_anti")
        )
        is_new = col("source_file").isNotNull()
        in_lookback = (
            tx_time
            >= incoming_df.agg(F.min(tx_time) - dt.timedelta(HISTORY_DAYS)).scalar()
        )
        canonical_df = (
            get_canonical_payments_from_stored(history_df.unionByName(incoming_df))
            .filter(in_lookback)
            .join(new_ids_df, "tx_id", "left")
        )
        enriched_df = with_customer_history(materialize(canonical_df, "settled"), (30,))
        payments_df = materialize(
            enriched_df.select(*canonical_df.columns, "n_30d"), "payments"
        )
        scored_df = registry.load(version).decide(
            with_features(payments_df, payments_df.filter(~is_new)).filter(is_new)
        )
        return evaluate([version], scored_df.select(*_DECISION_COLUMNS), output)
