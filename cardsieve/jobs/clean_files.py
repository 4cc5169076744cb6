"""Clean transaction text files into a :class:`~cardsieve.sources.cleaned_store.CleanedStore`.

Each file is cleaned independently, so duplicates across files are retained. A single scan produces both the
per-stage row counts and the output. A file is marked complete only after its rows and counts are
written, so an interrupted run can be safely restarted.
"""

import logging
import posixpath
import time
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, when

from cardsieve.operators import audit
from cardsieve.operators.deliveries import CLEAN_FOLDER, RAW_FOLDER, get_input_statuses
from cardsieve.schema import select_fields
from cardsieve.session import run_concurrently
from cardsieve.sources.cleaned_store import (
    COUNTERS,
    MANIFEST_SCHEMA,
    CleanedStore,
    Draft,
)
from cardsieve.sources.filesystem import DirectoryEntry
from cardsieve.sources.scratch import cached
from cardsieve.sources.tables import create_local_dataframe
from cardsieve.sources.text_files import TextFolder, is_input_name

log = logging.getLogger(__name__)

# Small files are batched into one Spark job. Aim for this many batches per folder, within these size bounds.
TARGET_BATCH_COUNT = 64
MIN_WAVE_BYTES, MAX_WAVE_BYTES = 16 << 20, 2 << 30

# Per-stage row counts for each file cleaned in a run, keyed by file name.
Funnels = dict[str, dict[str, int]]


@dataclass(frozen=True)
class FileCleaner:
    """Cleans whole files from ``source`` into ``store``, using one Spark job per call.

    Attributes:
        replace: Reprocess redelivered files even if their output is already complete.
        delivery: Delivery number to store with every row.
    """

    source: TextFolder
    store: CleanedStore
    replace: bool = False
    delivery: int | None = None

    def is_pending(self, file_name: str) -> bool:
        """Check whether the file needs to be cleaned."""
        return self.replace or not self.store.is_complete(file_name)

    def clean_one(self, file_name: str) -> Funnels:
        """Clean one file with one scan and one shuffle, collecting row counts as observed metrics of the write."""
        start_time = time.monotonic()
        observation = Observation()
        row_counts_df = audit.count_parsed_row_occurrences(
            self.source.lines_of(file_name)
        ).observe(observation, *audit.funnel_counts())
        with self.store.draft(self.delivery) as draft:
            draft.write_file(
                file_name, audit.filter_valid_rows(row_counts_df).drop("source_file")
            )
            return self._complete(draft, {file_name: observation.get}, start_time)

    def clean_together(
        self, lines_df: DataFrame, expected: Iterable[str] = ()
    ) -> Funnels:
        """Clean the pending files in ``lines_df`` as one batch.

        A file listed in ``expected`` that has no lines gets an empty output, like any file with no valid rows.
        """
        start_time = time.monotonic()
        funnels = {name: dict.fromkeys(COUNTERS, 0) for name in expected}
        with cached(
            audit.count_parsed_row_occurrences(lines_df)
        ) as row_counts_df, self.store.draft(self.delivery) as draft:
            for row in audit.compute_funnel(row_counts_df).collect():
                funnels[row.source_file] = {
                    counter: row[counter] for counter in COUNTERS
                }
            funnels = {
                name: counts
                for name, counts in funnels.items()
                if self.is_pending(name)
            }
            if not funnels:
                return {}
            draft.write_files(
                list(funnels),
                audit.filter_valid_rows(row_counts_df).filter(
                    col("source_file").isin(*funnels)
                ),
            )
            return self._complete(draft, funnels, start_time)

    def _complete(self, draft: Draft, funnels: Funnels, start_time: float) -> Funnels:
        elapsed_seconds = time.monotonic() - start_time
        metrics = {
            name: {**counts, "text_bytes": self.source.folder.size_of(name)}
            for name, counts in funnels.items()
        }
        self.store.mark_complete(draft, metrics, elapsed_seconds)
        log.info(
            "cleaned %d file(s) from %s on in %.2f s",
            len(funnels),
            min(funnels),
            elapsed_seconds,
        )
        return funnels


def clean_file(spark: SparkSession, input_file: str, output_root: str) -> Funnels:
    """Clean one file, unless its output is already complete."""
    parent, name = posixpath.split(input_file.rstrip("/"))
    if not is_input_name(name):
        raise ValueError(f"not the name of a transaction file: {name}")
    cleaner = FileCleaner(
        TextFolder(spark, parent or "."), CleanedStore(spark, output_root)
    )
    if not cleaner.is_pending(name):
        log.info("%s is already clean", name)
        return {}
    return cleaner.clean_one(name)


def clean_folder(
    spark: SparkSession,
    input_folder: str,
    output_root: str,
    *,
    only: Collection[str] | None = None,
    replace: bool = False,
    delivery: int | None = None,
    wave_bytes: int | None = None,
    waves_at_once: int | None = None,
) -> Funnels:
    """Clean the input files in a folder that have no complete output yet. Completed files are not read.

    Rows are never compared across files, so the folder is processed in independent, concurrent batches.
    Regardless of folder size, each shuffle is limited to one batch, and an interruption or executor loss
    affects only the batches in progress.

    Args:
        only: Restrict the run to these input files. All of them must exist.
        replace: Reprocess redelivered files even if their output is already complete. Outputs
            of files that are not in the folder are left unchanged.
        delivery: Delivery number to store with every row.
        wave_bytes: Maximum input bytes per batch (one Spark job). A larger file gets its own batch.
        waves_at_once: Maximum number of concurrent batches. Defaults to enough to saturate the cluster.
    """
    cleaner = FileCleaner(
        TextFolder(spark, input_folder),
        CleanedStore(spark, output_root),
        replace,
        delivery,
    )
    inputs = {entry.name: entry for entry in cleaner.source.inputs()}
    if missing := set(only or ()) - inputs.keys():
        raise FileNotFoundError(f"not in {input_folder}: {', '.join(sorted(missing))}")
    requested_files = sorted(inputs if only is None else only)
    completed_files = set() if replace else set(cleaner.store.completed_files())
    pending_files = [
        inputs[name] for name in requested_files if name not in completed_files
    ]
    log.info("%d of %d files to clean", len(pending_files), len(requested_files))

    def clean_batch(batch: list[str]) -> Funnels:
        if len(batch) == 1:
            return cleaner.clean_one(batch[0])
        return cleaner.clean_together(cleaner.source.lines(batch), expected=batch)

    concurrency = waves_at_once or max(8, spark.sparkContext.defaultParallelism // 8)
    batch_results = run_concurrently(
        spark, clean_batch, _batch_files_by_size(pending_files, wave_bytes), concurrency
    )
    return {
        name: counts for funnels in batch_results for name, counts in funnels.items()
    }


def resume_from_listing(
    spark: SparkSession, listing_df: DataFrame, store_root: str
) -> DataFrame:
    """Resume an interrupted run using an object store listing of ``store_root``.

    Returns one row per listed input, with ``status`` 'cleaned' (plus input and output row counts) or 'skipped'.
    The success markers in storage are also checked, so a stale listing is safe to use.
    """
    inputs_df = get_input_statuses(listing_df)
    pending_files = [
        row.source_file
        for row in inputs_df.filter(~col("is_done")).select("source_file").collect()
    ]
    funnels = clean_folder(
        spark,
        f"{store_root}/{RAW_FOLDER}",
        f"{store_root}/{CLEAN_FOLDER}",
        only=pending_files,
    )
    return inputs_df.join(
        build_funnel_table(spark, funnels), "source_file", "left"
    ).select(
        "source_file",
        "output_path",
        when(col("rows_in").isNull(), "skipped").otherwise("cleaned").alias("status"),
        "rows_in",
        col(COUNTERS[-1]).alias("rows_out"),
    )


def build_funnel_table(spark: SparkSession, funnels: Funnels) -> DataFrame:
    """Convert a run's stage counts to a DataFrame for :func:`~cardsieve.operators.audit.build_stage_report`."""
    records = [{"source_file": name, **counts} for name, counts in funnels.items()]
    return create_local_dataframe(
        spark, records, select_fields(MANIFEST_SCHEMA, ["source_file", *COUNTERS])
    )


def _batch_files_by_size(
    inputs: Collection[DirectoryEntry], wave_bytes: int | None
) -> Iterator[list[str]]:
    if wave_bytes is None:
        wave_bytes = min(
            max(
                sum(entry.size_bytes for entry in inputs) // TARGET_BATCH_COUNT,
                MIN_WAVE_BYTES,
            ),
            MAX_WAVE_BYTES,
        )
    batch, current_bytes = [], 0
    for entry in inputs:
        if batch and current_bytes + entry.size_bytes > wave_bytes:
            yield batch
            batch, current_bytes = [], 0
        batch.append(entry.name)
        current_bytes += entry.size_bytes
    if batch:
        yield batch
