"""An append-only Parquet table that serves as both an exactly-once streaming sink and its deduplication state.

Duplicates must be detected no matter how late they arrive. Spark's state store would have to retain every
row on the executors indefinitely and shuffle all duplicates of a row to one task. Instead, each batch is
deduplicated first and then compared only with the segments whose ranges it overlaps::

    slice=NAME/batch=N/      rows from one batch; any Parquet reader can load these as one partitioned table
    _merged/NAME/ID/         compacted copy of several small segments, so lookups open fewer files
    _parts/NAME/K.json       manifest of a partition's segments and ranges after the K-th batch appended to it

A batch replayed after a restart overwrites only its own directories.
"""

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lit, spark_partition_id
from pyspark.sql.types import StructType

from cardsieve.functions.slices import plan_compaction, time_partition
from cardsieve.functions.times import epoch_micros
from cardsieve.operators import joins
from cardsieve.session import run_concurrently
from cardsieve.sources.filesystem import Folder
from cardsieve.sources.tables import (
    create_local_dataframe,
    read_parquet,
    replace_partitions,
)

# Maximum size of a compacted segment. This bounds the read amplification from a single late row.
MAX_MERGED_ROWS = 1_000_000
# Batches of at least BULK_ROWS shuffle only duplicate candidates, provided the other rows' files would average
# at least MIN_ROWS_PER_FILE rows. For smaller batches, the overhead outweighs the savings.
BULK_ROWS = 100_000
MIN_ROWS_PER_FILE = 5_000

# Broadcasting one fingerprint costs about as much as shuffling this many bytes of stored data.
_BYTES_WORTH_A_FINGERPRINT = 200
_NEVER_MERGED = -1
_RANGE_SCHEMA = (
    StructType()
    .add("slice", "string")
    .add("part", "string")
    .add("least", "long")
    .add("most", "long")
)


@dataclass(frozen=True)
class AppendResult:
    """The partitions a batch appended to, a scan of the appended rows, and whether bulk mode was used."""

    slices: Collection[str]
    rows: DataFrame
    is_bulk: bool = False


@dataclass(frozen=True)
class _Segment:
    """A directory of at most ``n_rows`` rows, with positions either between ``low`` and ``high`` or all null."""

    path: str
    last_batch: int
    n_rows: int
    low: int | None
    high: int | None
    level: int = 0


class Journal:
    """An append-only table at ``path`` with the given ``schema``, partitioned by the string expression ``slice_by``.

    ``position`` is an integer expression that generally increases with arrival order. Within a partition,
    it must be either always null or never null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        slice_by: Column | None = None,
        position: Column | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.slice_by = slice_by
        self.position = lit(position).cast("long")

    @classmethod
    def by_time(
        cls, spark: SparkSession, path: str, schema: StructType, period: str
    ) -> "Journal":
        """Create a journal partitioned and ordered by ``tx_datetime``."""
        return cls(
            spark,
            path,
            schema,
            time_partition(col("tx_datetime"), period),
            epoch_micros(col("tx_datetime")),
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, defaulting to the whole table."""
        names = (
            [entry.name for entry in self.folder.child("_parts").entries()]
            if partitions is None
            else partitions
        )
        return self._scan(
            [segment.path for name in names for segment in self._parts(name)]
        )

    def look_up(
        self, keys_df: DataFrame, partitions: Collection[str], batch_id: int
    ) -> DataFrame:
        """Return a superset of the rows from earlier batches that match ``keys_df`` on its key columns.

        ``keys_df`` must have a ``slice`` column naming one of ``partitions``. Optional ``low`` and ``high`` columns
        set the position range to search, which defaults to the row's own position. Segments outside these ranges
        are pruned. Segments with few lookup keys are filtered during the scan, so late rows do not cause entire
        old segments to be shuffled.
        """
        ranges = [
            dict(
                zip(
                    _RANGE_SCHEMA.names, (name, segment.path, segment.low, segment.high)
                )
            )
            for name in partitions
            for segment in self._parts(name, before=batch_id)
        ]
        if not ranges:
            return self._scan([])
        if "low" not in keys_df.columns:
            keys_df = keys_df.withColumns({"low": self.position, "high": self.position})
        ranges_df = joins.broadcast_if_small(
            create_local_dataframe(self.spark, ranges, _RANGE_SCHEMA), len(ranges)
        )
        is_out_of_range = (col("high") < col("least")) | (col("low") > col("most"))
        overlaps_df = keys_df.join(ranges_df, "slice").filter(
            ~is_out_of_range.eqNullSafe(True)
        )
        key_counts = dict(overlaps_df.groupBy("part").count().collect())

        prefilter_paths, n_keys = [], 0
        for segment_path in sorted(key_counts, key=key_counts.get):
            should_prefilter = (
                self.folder.size_of(segment_path)
                > key_counts[segment_path] * _BYTES_WORTH_A_FINGERPRINT
            )
            if (
                should_prefilter
                and n_keys + key_counts[segment_path]
                <= joins.MAX_BROADCAST_FINGERPRINTS
            ):
                prefilter_paths.append(segment_path)
                n_keys += key_counts[segment_path]
        unfiltered_df = self._scan(key_counts.keys() - prefilter_paths)
        if not prefilter_paths:
            return unfiltered_df
        prefilter_keys_df = overlaps_df.filter(col("part").isin(prefilter_paths)).drop(
            *_RANGE_SCHEMA.names, "low", "high"
        )
        return joins.prefilter(
            self._scan(prefilter_paths), prefilter_keys_df, n_keys
        ).unionByName(unfiltered_df)

    def append_unseen(
        self,
        batch_df: DataFrame,
        batch_id: int,
        enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> AppendResult:
        """Deduplicate ``batch_df`` and append the rows not already written by an earlier batch.

        Rows are compared on all columns of ``batch_df``; ``enrich`` adds the remaining columns to the new rows.
        """
        partition_stats = (
            batch_df.select(self.slice_by, self.position, spark_partition_id())
            .toDF("slice", "position", "task")
            .groupBy("slice")
            .agg(
                count("*"),
                F.min("position"),
                F.max("position"),
                F.max("task") - F.min("task") + 1,
            )
            .toDF("slice", "n_rows", "low", "high", "n_tasks")
            .collect()
        )
        segments = {
            name: _Segment(f"slice={name}/batch={batch_id}", batch_id, *stats)
            for name, *stats, _ in partition_stats
        }
        n_rows = sum(stats.n_rows for stats in partition_stats)
        n_files = sum(stats.n_tasks for stats in partition_stats)
        is_bulk = n_rows >= max(BULK_ROWS, MIN_ROWS_PER_FILE * n_files)
        existing_df = self.look_up(
            batch_df.withColumn("slice", self.slice_by), segments, batch_id
        ).select(batch_df.columns)
        if segments:
            partition_cols = [
                self.slice_by.alias("slice"),
                lit(batch_id).alias("batch"),
            ]
            output_df = enrich(
                _deduplicate_new_rows(batch_df, existing_df, is_bulk)
            ).select(*self.schema.names, *partition_cols)
            replace_partitions(
                output_df,
                self.folder.path,
                "slice",
                "batch",
                n_partitions=len(segments),
                in_place=is_bulk,
            )
        new_segments = {
            name: segment
            for name, segment in segments.items()
            if self.folder.exists(segment.path)
        }
        run_concurrently(
            self.spark,
            lambda name: self._record(name, new_segments[name]),
            new_segments,
        )
        return AppendResult(
            list(new_segments),
            self._scan([segment.path for segment in new_segments.values()]),
            is_bulk,
        )

    def _scan(self, segment_paths: Collection[str]) -> DataFrame:
        if not segment_paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return read_parquet(
            self.spark, self.schema, *map(self.folder.path_of, segment_paths)
        )

    def _parts(self, name: str, before: int | None = None) -> list[_Segment]:
        manifest_dir = self.folder.child(f"_parts/{name}")
        for version in range(manifest_dir.last_numbered_note(), 0, -1):
            segments = [
                _Segment(**entry)
                for entry in json.loads(manifest_dir.read_note(f"{version}.json"))
            ]
            if before is None or segments[-1].last_batch < before:
                return segments
        return []

    def _record(self, name: str, new_segment: _Segment) -> None:
        """Add a written segment to its partition's manifest, compacting it with the latest segments if needed."""
        segments = self._parts(name)
        manifest_dir = self.folder.child(f"_parts/{name}")
        if segments and segments[-1].last_batch == new_segment.last_batch:
            return
        n_to_compact, level = plan_compaction([segment.level for segment in segments])
        segments.append(new_segment)
        if n_to_compact:
            segments[-n_to_compact - 1 :] = self._merged(
                segments[-n_to_compact - 1 :],
                f"_merged/{name}/{uuid.uuid4().hex}",
                level,
            )
        manifest_dir.write_note(
            f"{manifest_dir.last_numbered_note() + 1}.json",
            json.dumps(list(map(asdict, segments))),
        )

    def _merged(
        self, segments: list[_Segment], path: str, level: int
    ) -> list[_Segment]:
        sealed, to_compact = [], list(segments)
        while sum(segment.n_rows for segment in to_compact) > MAX_MERGED_ROWS:
            sealed.append(replace(to_compact.pop(0), level=_NEVER_MERGED))
        if len(to_compact) < 2:
            return sealed + to_compact
        self._scan([segment.path for segment in to_compact]).coalesce(1).write.parquet(
            self.folder.path_of(path)
        )
        bounds = [
            bound
            for segment in to_compact
            for bound in (segment.low, segment.high)
            if bound is not None
        ]
        stats = (
            sum(segment.n_rows for segment in to_compact),
            min(bounds, default=None),
            max(bounds, default=None),
        )
        return [
            *sealed,
            _Segment(
                path,
                to_compact[-1].last_batch,
                *stats,
                _NEVER_MERGED if sealed else level,
            ),
        ]


def _deduplicate_new_rows(
    batch_df: DataFrame, existing_df: DataFrame, is_bulk: bool
) -> DataFrame:
    """Return the distinct rows of ``batch_df`` that are not in ``existing_df``."""

    def deduplicate(flagged_df: DataFrame) -> DataFrame:
        return flagged_df.groupBy(*batch_df.columns).agg(
            bool_and("is_new").alias("is_new")
        )

    combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
        batch_df.withColumn("is_new", lit(True))
    )
    if not is_bulk:
        return deduplicate(combined_df).filter("is_new").drop("is_new")
    unique_df, candidates_df = joins.split_duplicate_candidates(
        combined_df, batch_df.columns
    )
    # groupBy normalizes -0.0 to 0.0. Adding zero does the same for rows that bypass the aggregation.
    normalized_floats = {
        name: col(name) + lit(0).cast(dtype)
        for name, dtype in batch_df.dtypes
        if dtype in ("float", "double")
    }
    return (
        unique_df.withColumns(normalized_floats)
        .unionByName(deduplicate(candidates_df))
        .filter("is_new")
        .drop("is_new")
    )
