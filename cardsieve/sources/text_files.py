"""Read a directory of transaction text files as lines tagged with their source file.

An input is any direct child of the directory whose name ends in ``.txt``: either a single file or a
directory of part files, as written by Spark and Hadoop. Use a different suffix while a file is still
being uploaded. Both LF and CRLF line endings are supported.
"""

import uuid
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    substring_index,
    unhex,
    when,
)

from cardsieve.functions.names import INPUT_SUFFIX, decode_path_segment
from cardsieve.operators.joins import broadcast_if_small
from cardsieve.sources.feeds import BATCH_BYTES, build_file_stream_reader
from cardsieve.sources.filesystem import DirectoryEntry, Folder, escape_glob
from cardsieve.sources.scratch import materialize


def is_input_name(name: str) -> bool:
    """Return whether ``name`` has the input file suffix (case-sensitive)."""
    return name.endswith(INPUT_SUFFIX)


def is_hidden(name: str) -> bool:
    """Return whether Spark's file listing skips ``name`` as a hidden file."""
    return name.startswith(("_", "."))


class TextFolder:
    """Read the inputs in a directory as DataFrames with ``source_file`` and ``line_text`` columns."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def inputs(self) -> list[DirectoryEntry]:
        """List the inputs and their sizes, sorted by name."""
        if not self.folder.exists():
            raise FileNotFoundError(self.folder.path)
        return [
            (
                replace(entry, size_bytes=self.folder.size_of(entry.name))
                if entry.is_folder
                else entry
            )
            for entry in self.folder.entries()
            if is_input_name(entry.name)
        ]

    def lines(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read the lines of the named inputs (all by default) without opening any other file."""
        return self._scan(names)

    def lines_of(self, name: str) -> DataFrame:
        """Read the lines of one input, avoiding the cost of parsing ``source_file`` from each row's path."""
        return self._scan([name]).withColumn("source_file", lit(name))

    def numbered_lines(self) -> DataFrame:
        """Read the lines of all inputs, each with its 1-based ``line_no`` within the input.

        Each task numbers the lines in the blocks it reads. Offsets come from a table with one row per
        block, so no file has to be sorted or read by a single task.
        """
        block_keys = ["part", "block_start"]
        position_cols = [
            col("_metadata.file_path").alias("part"),
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("serial"),
        ]
        lines_df = materialize(self._scan(None, *position_cols), "lines")
        lines_before = F.sum("n_lines").over(
            Window.partitionBy("source_file").orderBy(*block_keys)
        ) - col("n_lines")
        offsets_df = materialize(
            lines_df.groupBy("source_file", *block_keys)
            .agg(count("*").alias("n_lines"), F.min("serial").alias("first_serial"))
            .select(
                *block_keys, (lines_before + 1 - col("first_serial")).alias("shift")
            ),
            "blocks",
        )
        return lines_df.join(
            broadcast_if_small(offsets_df, offsets_df.count()), block_keys
        ).select(
            "source_file", (col("serial") + col("shift")).alias("line_no"), "line_text"
        )

    def arriving_lines(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the input lines, reading each file once and skipping hidden files (see :func:`is_hidden`)."""
        pattern = f"{escape_glob(self.folder.path)}/[!_.]*{INPUT_SUFFIX}"
        return self._named(
            build_file_stream_reader(self.spark, files_per_batch).text(
                pattern, lineSep="\n"
            )
        )

    def batches_are_whole_files(self, files_per_batch: int | None) -> bool:
        """Return whether a batch of :meth:`arriving_lines` is guaranteed to have each line of its files exactly once.

        A batch size limit can split a directory of part files across batches. Also, when a path in a batch
        contains a glob character, Spark 4.1 reads the other files in that batch more than once.
        """
        inputs = [entry for entry in self.folder.entries() if is_input_name(entry.name)]
        paths = [self.folder.path_of(entry.name) for entry in inputs]
        has_parts = any(entry.is_folder for entry in inputs)
        may_span_batches = has_parts and (
            files_per_batch or self.folder.size_of("") > BATCH_BYTES
        )
        return not may_span_batches and all(path == escape_glob(path) for path in paths)

    def _scan(self, names: Iterable[str] | None, *extra_cols: Column) -> DataFrame:
        names = (
            [entry.name for entry in self.inputs()] if names is None else list(names)
        )
        if unreadable := [name for name in names if not self.folder.can_open(name)]:
            raise ValueError(
                f"this file system cannot open a name with a colon; rename {', '.join(unreadable)}"
            )
        hidden_files = {
            name for name in names if is_hidden(name) and self.folder.has_file(name)
        }
        paths = [
            escape_glob(self.folder.path_of(name))
            for name in names
            if name not in hidden_files
        ]
        lines_df = self._named(self.spark.read.text(paths, lineSep="\n"), *extra_cols)
        return (
            lines_df.unionByName(self._scan_hidden(hidden_files, *extra_cols))
            if hidden_files
            else lines_df
        )

    def _scan_hidden(self, names: Iterable[str], *extra_cols: Column) -> DataFrame:
        """Read hidden files via hex-encoded ViewFs aliases, since Spark skips them even when named explicitly."""
        mount_table = f"inputs{uuid.uuid4().hex}"
        aliases = {name.encode().hex(): name for name in names}
        links = {
            f"fs.viewfs.mounttable.{mount_table}.link./{alias}": self.folder.uri_of(n)
            for alias, n in aliases.items()
        }
        text_df = self.spark.read.options(**links).text(
            [f"viewfs://{mount_table}/{alias}" for alias in aliases], lineSep="\n"
        )
        return text_df.select(
            unhex("_metadata.file_name").cast("string").alias("source_file"),
            _line_text(),
            *extra_cols,
        )

    def _named(self, text_df: DataFrame, *extra_cols: Column) -> DataFrame:
        depth = self.folder.path.count("/") + 2
        encoded_name = substring_index(
            substring_index("_metadata.file_path", "/", depth), "/", -1
        )
        encoded_df = text_df.select(
            encoded_name.alias("source_file"), _line_text(), *extra_cols
        )
        return encoded_df.withColumn(
            "source_file", decode_path_segment(col("source_file"))
        )


def _line_text() -> Column:
    line = col("value")
    return (
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text")
    )
