"""An updatable Parquet table with snapshot isolation for readers.

Overwriting partitions in place would destroy the rows needed to retry an interrupted update.
Instead, each update writes to a new directory and then commits a small manifest that lists the parts
of each partition (slice) in the new version::

    update-N-ID/slice=NAME/part-*.parquet
    _versions/N.json
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsieve.functions.slices import plan_compaction
from cardsieve.operators.joins import split_duplicate_candidates
from cardsieve.sources.filesystem import Folder
from cardsieve.sources.tables import repartition_for_write, read_parquet

# Partition name -> {update directory: compaction level}, with the oldest part first.
Parts = Mapping[str, Mapping[str, int]]


@dataclass(frozen=True)
class SnapshotVersion:
    """The manifest of one snapshot, including the ID of the last committed micro-batch."""

    number: int = 0
    last_batch: int = -1
    folders: Parts = field(default_factory=dict)


@dataclass
class SnapshotTable:
    """A versioned table at ``path``, partitioned by the string expression ``slice_by``. Single writer only.

    ``combine`` aggregates to one row per key. Its result must be the same whether or not parts are pre-aggregated.
    """

    spark: SparkSession
    path: str
    schema: StructType
    slice_by: Column | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None

    def __post_init__(self) -> None:
        self.folder = Folder(self.spark, self.path)
        self._notes = self.folder.child("_versions")

    def version(self) -> SnapshotVersion:
        """Return the latest committed version."""
        number = self._notes.last_numbered_note()
        return (
            SnapshotVersion(**json.loads(self._notes.read_note(f"{number}.json")))
            if number
            else SnapshotVersion()
        )

    def read(
        self,
        partitions: Collection[str] | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
        bulk_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Read the current snapshot of ``partitions`` (all by default). Later updates do not affect the scan.

        ``narrow`` may filter out whole keys before a partition's parts are combined.
        See :meth:`merge` for ``bulk_keys``.
        """
        selected = {
            name: parts
            for name, parts in self.version().folders.items()
            if partitions is None or name in partitions
        }
        multi_part = {name: parts for name, parts in selected.items() if len(parts) > 1}
        single_part_df = narrow(
            self._scan(
                {name: selected[name] for name in selected.keys() - multi_part.keys()}
            )
        )
        return (
            single_part_df.unionByName(
                self._combined(narrow(self._scan(multi_part)), bulk_keys)
            )
            if multi_part
            else single_part_df
        )

    def merge(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partitions: Collection[str] | None = None,
        bulk_keys: Sequence[str] = (),
        is_combined: bool = False,
    ) -> None:
        """Add ``df`` as a new part of each affected partition, unless ``batch_id`` is already committed.

        Existing rows are compacted only once enough parts accumulate. Pass ``partitions``, if known, to avoid
        an extra pass over ``df``. For a large stored table that is already laid out by partition, pass the key
        columns as ``bulk_keys`` so that only rows with potentially duplicate keys are shuffled and combined.
        Set ``is_combined`` if keys are unique within ``df`` to skip aggregation when no compaction is needed.
        """
        if partitions is None:
            partitions = {
                name for (name,) in df.select(self.slice_by).distinct().collect()
            }
        current = self.version()
        to_compact = {}
        levels = {}
        retained_parts = dict(current.folders)
        for name in partitions:
            parts = list(retained_parts.get(name, {}).items())
            n_to_compact, levels[name] = plan_compaction([level for _, level in parts])
            if n_to_compact:
                retained_parts[name], to_compact[name] = dict(
                    parts[:-n_to_compact]
                ), dict(parts[-n_to_compact:])
        if to_compact or not is_combined:
            df = self._combined(self._scan(to_compact).unionByName(df), bulk_keys)
        self._publish(
            current, retained_parts, df, levels, batch_id, in_place=bool(bulk_keys)
        )

    def replace(
        self, partitions: Collection[str], df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Overwrite ``partitions`` with ``df``, unless ``batch_id`` is already committed.

        ``df`` may also create new partitions, but must not contain rows for any other existing partition.
        """
        current = self.version()
        retained_parts = {
            name: parts
            for name, parts in current.folders.items()
            if name not in partitions
        }
        self._publish(
            current, retained_parts, df, dict.fromkeys(partitions, 0), batch_id
        )

    def superseded_paths(self) -> list[str]:
        """List the partition directories that a retention job may expire, excluding any in-progress update."""
        current = self.version()
        return [
            self.folder.path_of(f"{update_dir.name}/{part.name}")
            for update_dir in self.folder.entries()
            if update_dir.name.startswith("update-")
            and int(update_dir.name.split("-")[1]) <= current.number
            for part in self.folder.child(update_dir.name).entries()
            if part.is_folder
            and update_dir.name
            not in current.folders.get(part.name.removeprefix("slice="), {})
        ]

    def _combined(self, df: DataFrame, bulk_keys: Sequence[str]) -> DataFrame:
        if not bulk_keys:
            return self.combine(df)
        unique_df, duplicate_candidates_df = split_duplicate_candidates(df, bulk_keys)
        return unique_df.unionByName(self.combine(duplicate_candidates_df))

    def _scan(self, parts: Parts) -> DataFrame:
        paths = [
            self.folder.path_of(f"{update_dir}/slice={name}")
            for name in parts
            for update_dir in parts[name]
        ]
        return read_parquet(self.spark, self.schema, *paths)

    def _publish(
        self,
        current: SnapshotVersion,
        retained_parts: Parts,
        df: DataFrame,
        levels: Mapping[str, int],
        batch_id: int | None,
        in_place: bool = False,
    ) -> None:
        if not levels or (batch_id is not None and batch_id <= current.last_batch):
            return
        update_dir = f"update-{current.number + 1}-{uuid.uuid4().hex}"
        keyed_df = df.select(*self.schema.names, self.slice_by.alias("slice"))
        output_df = (
            keyed_df
            if in_place
            else repartition_for_write(keyed_df, "slice", len(levels))
        )
        output_df.write.partitionBy("slice").parquet(self.folder.path_of(update_dir))

        written = {
            e.name.removeprefix("slice=")
            for e in self.folder.child(update_dir).entries()
            if e.is_folder
        }
        if unexpected_partitions := written & retained_parts.keys() - levels.keys():
            raise ValueError(
                f"rows fall outside the slices that they are to replace: {sorted(unexpected_partitions)}"
            )
        next_version = SnapshotVersion(
            number=current.number + 1,
            last_batch=current.last_batch if batch_id is None else batch_id,
            folders={
                **retained_parts,
                **{
                    name: {
                        **retained_parts.get(name, {}),
                        update_dir: levels.get(name, 0),
                    }
                    for name in written
                },
            },
        )
        self._notes.write_note(
            f"{next_version.number}.json", json.dumps(asdict(next_version))
        )
