"""End-to-end anti-fraud service: ingest and store requests, add history features, score them and log verdicts."""

import datetime as dt
import functools
import json
import logging
import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.metrics import PLANNED_PEAK_RATE
from cardsieve.functions.rules import is_scorable
from cardsieve.functions.slices import time_partition
from cardsieve.functions.times import midnight
from cardsieve.models import totals
from cardsieve.models.features import with_features_from_totals
from cardsieve.models.registry import ModelRegistry
from cardsieve.operators.joins import (
    MAX_BROADCAST_FINGERPRINTS,
    broadcast_if_small,
    prefilter,
)
from cardsieve.operators.periods import (
    explode_to_overlapping_periods,
    collect_slice_keys,
)
from cardsieve.operators.service_log import compute_daily_latency
from cardsieve.schema import (
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
    VERDICT_SCHEMA,
    select_fields,
)
from cardsieve.session import run_concurrently
from cardsieve.sources.feeds import verdict_feed
from cardsieve.sources.filesystem import Folder, TemporaryFolder, escape_glob
from cardsieve.sources.journal import Journal
from cardsieve.sources.scratch import cached, materialize, scratch_scope
from cardsieve.sources.snapshots import SnapshotTable
from cardsieve.sources.tables import save_table
from cardsieve.streaming.publishing import publish_verdicts, read_published_verdicts
from cardsieve.streaming.runner import start_job

log = logging.getLogger(__name__)

NO_MODEL = "none"
REQUEST_COLUMNS = ("tx_id", "tx_datetime", "customer_id", "terminal_id", "tx_amount")
LOG_SCHEMA = StructType(
    [*VERDICT_SCHEMA, *select_fields(TRANSACTION_SCHEMA, REQUEST_COLUMNS[2:])]
)

# A verdict id packs the batch id into the high bits, followed by the row number within a hash bucket and the bucket id.
_IDS_PER_BATCH, _ID_BUCKETS = 1 << 36, 1 << 12
# Layout version of the totals table. Older layouts store totals under different periods and would give wrong features.
_TOTALS_LAYOUT = 2


class AntifraudService:
    """Streaming service that answers each request exactly once, even if it is late, duplicated or relabelled.

    A request is a distinct combination of :data:`REQUEST_COLUMNS`. Each valid request gets a verdict in the
    ``verdicts`` log, which downstream reports and jobs can read. Scoring uses the history received so far and the
    same feature code as training. A batch reads only its customers' last 24 hours and their stored totals, never
    the full history. If ``labels_before`` is set, only labels of transactions before that date are used.
    All tables are stored under ``root``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        registry: ModelRegistry,
        period: str = "day",
        labels_before: dt.date | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.registry = registry
        self.period = period
        self.labels_before = labels_before
        self.transactions = Journal.by_time(
            spark, f"{root}/transactions", TRANSACTION_SCHEMA, period
        )
        self.requests = Journal.by_time(
            spark,
            f"{root}/requests",
            select_fields(TRANSACTION_SCHEMA, REQUEST_COLUMNS),
            period,
        )
        period_partition = time_partition(col("period"), period)
        self.totals = SnapshotTable(
            spark,
            f"{root}/totals",
            totals.TOTAL_SCHEMA,
            period_partition,
            totals.add_up,
        )
        self._log = Folder(spark, f"{root}/verdicts")
        self._throughput = Folder(spark, f"{root}/throughput")
        self._load_model = functools.lru_cache(maxsize=1)(registry.load)

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query that scores ``feed``. A newly released model takes effect from the next batch."""
        transactions_df = feed.select(*TRANSACTION_COLUMNS)
        settings = {"period": self.period, "totals": _TOTALS_LAYOUT}
        return start_job(
            transactions_df, self._serve, self.root, every, fixed_settings=settings
        )

    def start_publishing(self, every: str | None = None) -> StreamingQuery:
        """Start a separate streaming query that updates :meth:`published` from the verdict log."""
        self._log.touch("_open")
        return publish_verdicts(
            verdict_feed(self.spark, self._log.path),
            f"{self.root}/publishing",
            every=every,
        )

    def published(self) -> DataFrame:
        """Return the latest verdict for each payment, as published to the payment system."""
        return read_published_verdicts(self.spark, f"{self.root}/publishing")

    def verdicts(self) -> DataFrame:
        """Read the verdict log. Until a model is released, requests are approved unscored with model version 'none'."""
        reader = self.spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", True)
        return reader.parquet(
            *([escape_glob(self._log.path)] if self._log.exists() else [])
        )

    def report_latency(self) -> DataFrame:
        """Write the ``latency`` table with the mean and peak verdict latency per day and model version."""
        return save_table(
            compute_daily_latency(self.verdicts()), f"{self.root}/latency"
        )

    def answers(self) -> DataFrame:
        """Return every request with its ``status``: 'scored', 'no_model', or 'invalid' if it is not scorable."""
        has_model = col("model_version") != NO_MODEL
        decisions_df = (
            self.verdicts()
            .withColumnRenamed("sent_at", "tx_datetime")
            .select(
                *REQUEST_COLUMNS,
                when(has_model, "scored").otherwise("no_model").alias("status"),
                when(has_model, col("model_version")).alias("model_version"),
                "score",
                "blocked",
            )
        )
        invalid_df = self.requests.read().filter(~is_scorable().eqNullSafe(True))
        invalid_responses_df = invalid_df.withColumns(
            {"status": lit("invalid"), "blocked": lit(False)}
        )
        return decisions_df.unionByName(invalid_responses_df, allowMissingColumns=True)

    def throughput(self) -> DataFrame:
        """Return each batch's request count, duration and throughput, and whether it meets the planned peak rate."""
        schema = "batch_id long, n_answers long, seconds double"
        metrics_df = self.spark.read.schema(schema).json(self._throughput.path)
        rate = col("n_answers") / col("seconds")
        return metrics_df.withColumns(
            {"per_second": rate, "meets_peak": rate >= PLANNED_PEAK_RATE}
        )

    def _serve(self, batch_df: DataFrame, batch_id: int) -> None:
        start_time, received_at = time.monotonic(), _now()
        transactions_df, requests_df = run_concurrently(
            self.spark,
            lambda journal: journal.append_unseen(
                batch_df.select(journal.schema.names), batch_id
            ).rows,
            [self.transactions, self.requests],
        )
        # Keep retries idempotent: a replayed batch must not change verdicts that are already visible to readers.
        if not self._log.exists(f"batch-{batch_id}"):
            with scratch_scope(self.spark), TemporaryFolder(
                self.spark, self._log.path, "_draft"
            ) as staging_dir:
                decisions_df = self._decide(
                    requests_df.filter(is_scorable()),
                    transactions_df.filter(is_scorable()),
                    batch_id,
                )
                _to_verdict_log(decisions_df, batch_id, received_at).write.parquet(
                    staging_dir.path
                )
                self._log.rename(staging_dir.name, f"batch-{batch_id}")
        metrics = {
            "batch_id": batch_id,
            "n_answers": requests_df.count(),
            "seconds": time.monotonic() - start_time,
        }
        log.info(
            "batch %(batch_id)d: %(n_answers)d answers in %(seconds).1f s", metrics
        )
        if not self._throughput.exists(f"{batch_id}.json"):
            self._throughput.write_note(f"{batch_id}.json", json.dumps(metrics))

    def _decide(
        self, payments_df: DataFrame, labelled_df: DataFrame, batch_id: int
    ) -> DataFrame:
        if self.labels_before:
            labelled_df = labelled_df.filter(
                col("tx_datetime") < midnight(self.labels_before)
            )
        batch_totals_df = totals.customer_totals(payments_df).unionByName(
            totals.terminal_totals(payments_df, labelled_df)
        )
        with cached(batch_totals_df):
            self.totals.merge(batch_totals_df, batch_id, is_combined=True)
        version = self.registry.released_version()
        if not version:
            return payments_df.withColumns(
                {"model_version": lit(NO_MODEL), "blocked": lit(False)}
            )

        lookups = [
            lambda: self._with_last_day(payments_df, batch_id),
            lambda: self._totals_for(payments_df),
        ]
        recent_df, totals_df = run_concurrently(
            self.spark, lambda lookup: lookup(), lookups
        )
        decisions_df = self._load_model(version).decide(
            with_features_from_totals(recent_df, totals_df).filter("is_new")
        )
        columns = [
            *REQUEST_COLUMNS,
            lit(version).alias("model_version"),
            "score",
            "blocked",
        ]
        return materialize(decisions_df.select(columns), "decisions")

    def _with_last_day(self, payments_df: DataFrame, batch_id: int) -> DataFrame:
        customers_df = payments_df.select("customer_id", "tx_datetime")
        keys_df = explode_to_overlapping_periods(
            customers_df,
            self.period,
            before=dt.timedelta(days=1),
            after=dt.timedelta(0),
        )
        history_df = self.requests.look_up(
            keys_df, collect_slice_keys(keys_df), batch_id
        ).filter(is_scorable())
        new_df = payments_df.withColumn("is_new", lit(True))
        return new_df.unionByName(
            materialize(history_df, "last-day"), allowMissingColumns=True
        )

    def _totals_for(self, payments_df: DataFrame) -> DataFrame:
        keys_df = totals.get_lookup_keys(payments_df)
        period_counts_df = keys_df.groupBy("period").count()
        keys_per_slice = dict(
            period_counts_df.groupBy(self.totals.slice_by).sum("count").collect()
        )
        n_keys = sum(keys_per_slice.values())
        # With too many keys to prefilter on, materializing the result would only copy entire slices.
        if n_keys > MAX_BROADCAST_FINGERPRINTS:
            return self.totals.read(keys_per_slice)
        totals_df = self.totals.read(
            keys_per_slice,
            narrow=lambda stored_df: prefilter(stored_df, keys_df, n_keys),
        )
        return broadcast_if_small(materialize(totals_df, "totals"), n_keys)


def _now() -> Column:
    return lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def _to_verdict_log(
    decisions_df: DataFrame, batch_id: int, received_at: Column
) -> DataFrame:
    bucket = pmod(xxhash64(*REQUEST_COLUMNS), lit(_ID_BUCKETS))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*REQUEST_COLUMNS))
        .cast("long")
    )
    columns = {
        "verdict_id": batch_id * _IDS_PER_BATCH + row_number * _ID_BUCKETS + bucket,
        "sent_at": col("tx_datetime"),
        "received_at": received_at,
        "decided_at": greatest(_now(), received_at),
    }
    return decisions_df.withColumns(columns).to(LOG_SCHEMA)
