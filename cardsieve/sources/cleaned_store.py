"""Storage for cleaned data, with one independently replaceable Parquet output per input file.

Directory layout::

    STEM.parquet/part-*.parquet   cleaned rows from STEM.txt
    STEM.parquet/_SUCCESS         success marker, written last; the output is incomplete without it
    STEM.parquet/_JOB             ID of the job that wrote the output
    _manifest/*.json              stage counts, sizes, job ID and timing, one line per cleaned file
    _superseded/JOB/STEM.parquet  replaced output, kept until your retention job expires it
    _versions/N.json              data version: a snapshot of which job wrote each output
"""

import datetime as dt
import itertools
import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, substring_index
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cardsieve.functions import names
from cardsieve.functions.rules import RULES
from cardsieve.schema import FILE_SCHEMA, TRANSACTION_COLUMNS, select_fields
from cardsieve.session import run_concurrently
from cardsieve.sources.filesystem import Folder, TemporaryFolder, escape_glob
from cardsieve.sources.tables import repartition_for_write, read_parquet

COUNTERS = ("rows_in", "after_duplicates", *(rule.counter for rule in RULES))

MANIFEST_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        *[StructField(counter, LongType()) for counter in COUNTERS],
        StructField("text_bytes", LongType()),
        StructField("parquet_bytes", LongType()),
        StructField("completed_at", TimestampType()),
        # Small files share a job, and each records its full duration. Deduplicate by job_id before summing durations.
        StructField("job_id", StringType()),
        StructField("run_seconds", DoubleType()),
    ]
)

_STORED_SCHEMA = select_fields(FILE_SCHEMA, TRANSACTION_COLUMNS).add(
    "delivery", IntegerType()
)
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
_JOB_METADATA_FILE = "_JOB"


@dataclass(frozen=True)
class DataVersion:
    """A snapshot of the store at ``root``, mapping each file to its output's ``job_id`` and ``delivery``."""

    root: str
    number: int
    files: dict[str, dict]


class CleanedStore:
    """Reads and writes cleaned outputs under a root directory. Concurrent writes to the same file are not supported."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self._manifest = self.root.child("_manifest")

    def is_complete(self, source_file: str) -> bool:
        """Return whether the file's output has a success marker."""
        return self.root.has_file(
            f"{names.output_name(source_file)}/{names.SUCCESS_MARKER}"
        )

    def completed_files(self) -> list[str]:
        """Return the names of the input files whose outputs are complete."""
        outputs = [
            entry.name
            for entry in self.root.entries()
            if entry.name.endswith(names.OUTPUT_SUFFIX)
        ]
        source_files = [names.get_input_name(output) for output in outputs]
        return list(
            itertools.compress(
                source_files,
                run_concurrently(self.spark, self.is_complete, source_files),
            )
        )

    def read(self, source_files: Iterable[str] | None = None) -> DataFrame:
        """Read the cleaned rows for ``source_files``, defaulting to all completed files.

        The result has the transaction columns plus ``delivery`` (null unless specified during cleaning),
        ``source_file`` and ``output_name``.
        """
        selected_files = (
            self.completed_files() if source_files is None else source_files
        )
        return self._read_outputs(map(names.output_name, selected_files))

    def origins(self) -> dict[str, dict]:
        """Return the ``job_id`` and ``delivery`` of each complete output, keyed by source file."""
        completed = self.completed_files()
        return dict(
            zip(
                completed,
                run_concurrently(
                    self.spark, self._origin, map(names.output_name, completed)
                ),
            )
        )

    def save_version(self) -> DataVersion:
        """Snapshot the complete outputs as the next data version. Only metadata is written."""
        versions_dir = self.root.child("_versions")
        version = DataVersion(
            self.root.path, versions_dir.last_numbered_note() + 1, self.origins()
        )
        versions_dir.write_note(f"{version.number}.json", json.dumps(asdict(version)))
        return version

    def read_version(self, version: DataVersion) -> DataFrame:
        """Return the result of :meth:`read` as of ``version``, even if outputs have since been replaced."""

        def resolve_output_path(source_file: str) -> str:
            output = names.output_name(source_file)
            job_metadata = version.files[source_file]
            is_current = (
                self.root.exists(output) and self._origin(output) == job_metadata
            )
            return (
                output
                if is_current
                else f"_superseded/{job_metadata['job_id']}/{output}"
            )

        return self._read_outputs(
            run_concurrently(self.spark, resolve_output_path, version.files)
        )

    def _read_outputs(self, outputs: Iterable[str]) -> DataFrame:
        df = read_parquet(self.spark, _STORED_SCHEMA, *map(self.root.path_of, outputs))
        parent_dir_name = substring_index(
            substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        output_col = col("output_name")
        return (
            df.withColumn("output_name", parent_dir_name)
            .withColumn("output_name", names.decode_path_segment(output_col))
            .withColumn(
                "source_file",
                names.replace_suffix(
                    output_col, names.OUTPUT_SUFFIX, names.INPUT_SUFFIX
                ),
            )
            .select(*_STORED_SCHEMA.names, "source_file", "output_name")
        )

    def manifest(self) -> DataFrame:
        """Return the latest manifest record for each file, including stage counts, sizes and job duration."""
        manifest_files = [
            entry.name
            for entry in self._manifest.entries()
            if entry.name.endswith(".json")
        ]
        paths = [
            escape_glob(self._manifest.path_of(file_name))
            for file_name in manifest_files
        ]
        manifest_df = self.spark.read.schema(MANIFEST_SCHEMA).json(paths)
        latest_record = max_by(struct(*MANIFEST_SCHEMA.names), "completed_at")
        return (
            manifest_df.groupBy("source_file")
            .agg(latest_record.alias("latest"))
            .select("latest.*")
        )

    def draft(self, delivery: int | None = None) -> "Draft":
        """Return a staging directory for one job. Its outputs are not visible until :meth:`mark_complete`."""
        return Draft(self.root, delivery)

    def mark_complete(
        self,
        staging: "Draft",
        metrics: Mapping[str, Mapping[str, int]],
        run_seconds: float,
    ) -> None:
        """Commit staged outputs: move them into the store, record their metrics, and write success markers last."""
        job_metadata = {"job_id": uuid.uuid4().hex, "delivery": staging.delivery}
        run_metadata = {
            "completed_at": dt.datetime.now(dt.timezone.utc).isoformat(),
            "run_seconds": run_seconds,
            **job_metadata,
        }

        def promote_output(source_file: str) -> str:
            output = names.output_name(source_file)
            parquet_bytes = staging.size_of(output)
            staging.write_note(
                f"{output}/{_JOB_METADATA_FILE}", json.dumps(job_metadata)
            )
            if self.root.exists(output):
                previous_job_id = (
                    uuid.uuid4().hex
                    if self.root.has_file(output)
                    else self._origin(output)["job_id"]
                )
                self.root.rename(output, f"_superseded/{previous_job_id}/{output}")
            self.root.rename(f"{staging.name}/{output}", output)
            return json.dumps(
                {
                    "source_file": source_file,
                    **metrics[source_file],
                    "parquet_bytes": parquet_bytes,
                    **run_metadata,
                }
            )

        manifest_records = run_concurrently(self.spark, promote_output, metrics)
        self._manifest.write_note(
            f"{job_metadata['job_id']}.json", "\n".join(manifest_records)
        )
        markers = [
            f"{names.output_name(source_file)}/{names.SUCCESS_MARKER}"
            for source_file in metrics
        ]
        run_concurrently(self.spark, self.root.touch, markers)

    def _origin(self, output: str) -> dict:
        """Return an output's job ID and delivery, saving a new job ID if another program wrote the output."""
        metadata_path = f"{output}/{_JOB_METADATA_FILE}"
        if not self.root.exists(metadata_path):
            self.root.write_note(
                metadata_path,
                json.dumps({"job_id": uuid.uuid4().hex, "delivery": None}),
            )
        return json.loads(self.root.read_note(metadata_path))


class Draft(TemporaryFolder):
    """A staging directory for one job's uncommitted outputs."""

    def __init__(self, root: Folder, delivery: int | None) -> None:
        super().__init__(root.spark, root.path, "_staging")
        self.delivery = delivery

    def write_file(self, source_file: str, df: DataFrame) -> None:
        """Write ``df`` as the staged output for ``source_file``."""
        self._numbered(df).write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(
            self.path_of(names.output_name(source_file))
        )

    def write_files(self, source_files: Sequence[str], df: DataFrame) -> None:
        """Stage outputs for multiple files in one Spark job, partitioning ``df`` by its ``source_file`` column.

        A listed file with no rows gets an empty output, which replaces any stale rows from an earlier delivery.
        """
        parts_dir = self.child("parts")
        repartitioned_df = repartition_for_write(
            self._numbered(df), "source_file", len(source_files)
        )
        repartitioned_df.write.partitionBy("source_file").parquet(parts_dir.path)
        partition_dirs = {
            unquote(e.name.removeprefix("source_file=")): e.name
            for e in parts_dir.entries()
            if e.is_folder
        }

        def finalize_output(source_file: str) -> None:
            if source_file in partition_dirs:
                self.rename(
                    f"parts/{partition_dirs[source_file]}",
                    names.output_name(source_file),
                )
            else:
                self.write_file(
                    source_file, read_parquet(self.spark, df.drop("source_file").schema)
                )

        run_concurrently(self.spark, finalize_output, source_files)

    def _numbered(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.delivery is None
            else df.withColumn("delivery", lit(self.delivery).cast("int"))
        )
