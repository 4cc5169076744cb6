"""Read and write token ids as flat binary files that a training job can memory-map.

Each part of the corpus consists of three headerless files of little-endian integers:

``NAME.tokens``   uint16 if the vocabulary fits, otherwise uint32: the concatenated token ids of its documents
``NAME.offsets``  uint64: each document's start offset within the part, followed by the end offset of the last one
``NAME.doc_ids``  int64: the id of each document

The ``manifest`` Parquet table in the same directory lists the parts in order, each with its ``base``, the number of
tokens in all preceding parts. It is written last and lists only files from task attempts that Spark accepted, so
orphaned files from a lost executor are never read.
"""

import math
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    octet_length,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from cardsieve.llm.batches import SPACE, SegmentEncoder, slices
from cardsieve.llm.corpus import sanitized_text
from cardsieve.sources.filesystem import Folder, escape_glob
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import write_table

TEXT_BYTES_PER_PART = 128 << 20
TOKENS_PER_BATCH = 1 << 20
MAX_REMEMBERED_BYTES = 96 << 20

_PART_SCHEMA = (
    "part int, name string, id_bytes int, n_docs long, n_without_id long, n_tokens long"
)
_SEGMENTS_AT_ONCE = 256
_PROBE_TEXT = "It's a test,  isn't it?\nYes. Café 12,5 -- e.g. <b> \n\n done.\n"


def write_token_files(
    docs: DataFrame,
    root: str,
    tokenizer_path: str,
    eos_id: int,
    encode_by_word: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, write the token files under ``root`` and return the manifest.

    ``tokenizer_path`` is a ``tokenizers`` JSON file; no special tokens, padding or truncation are applied.
    ``encode_by_word`` encodes each distinct word once per task, which is several times faster. It requires a
    tokenizer that pre-tokenizes on whitespace and punctuation; one that fails a check on sample text is rejected.
    ``root`` must be accessible to all executors and must not contain output from a previous run.

    Documents are sorted by ascending id, nulls first, then by text hash. Null or empty text produces only
    ``eos_id``. Duplicate rows are all written, other columns are ignored, and empty input produces no parts.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, root)
    if folder.exists("manifest"):
        raise FileExistsError(f"{root} holds token files already")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = _load_tokenizer(tokenizer_json)
    if not 0 <= eos_id < 1 << 32:
        raise ValueError("end_id must be an unsigned 32-bit integer")
    id_dtype = np.dtype(
        "<u2" if max(eos_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    )
    probe_ids, _ = _build_encoder(tokenizer, id_dtype, encode_by_word)(
        pa.array([_PROBE_TEXT])
    )
    if (
        probe_ids.tolist()
        != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    ):
        raise ValueError(
            f"the tokens of {tokenizer_path} reach across words, so it cannot encode by word"
        )
    root_uri = folder.path

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            encoder = _build_encoder(
                _load_tokenizer(tokenizer_json), id_dtype, encode_by_word
            )
            yield _write_part(chain([first_batch], batches), root_uri, encoder, eos_id)

    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_cores = spark.sparkContext.defaultParallelism
    n_parts = n_cores * max(1, math.ceil(n_bytes / TEXT_BYTES_PER_PART / n_cores))
    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    # Use the source partition id as a tiebreaker so that duplicates of one row can span several parts.
    ordered = texts.repartitionByRange(n_parts, *sort_keys, spark_partition_id())
    parts = materialize(
        ordered.sortWithinPartitions(*sort_keys).mapInArrow(write_part, _PART_SCHEMA),
        "token-parts",
    )
    preceding_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = parts.withColumn(
        "base", zeroifnull(F.sum("n_tokens").over(preceding_parts))
    )
    return write_table(manifest, folder.path_of("manifest"))


def read_token_files(
    spark: SparkSession, root: str, with_ids: bool = True
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    The checksum is computed over the ids as little-endian 32-bit integers, regardless of their stored width. Files
    on a mounted filesystem are memory-mapped; others use range reads.
    """
    root_uri = Folder(spark, root).path
    manifest = spark.read.parquet(escape_glob(f"{root_uri}/manifest"))

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            for batch in _read_part(root_uri, part):
                yield batch if with_ids else batch.drop_columns("ids")

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<long>" if with_ids else ""
    )
    return manifest.repartition(max(1, manifest.count())).mapInArrow(read_parts, schema)


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _build_encoder(
    tokenizer: Tokenizer, id_dtype: np.dtype, by_word: bool
) -> SegmentEncoder:
    # U+3000 is the highest whitespace code point, so the table's last entry covers all higher code points.
    is_non_space = np.array(
        [not chr(code_point).isspace() for code_point in range(0x3002)]
    )

    def is_word_boundary(before: np.ndarray, after: np.ndarray) -> np.ndarray:
        is_delimiter = (after == ord(".")) | (after == ord(",")) | (after == ord("\n"))
        follows_letter = (before >= ord("a")) & (before <= ord("z"))
        return by_word & (
            (after == SPACE) & is_non_space.take(before, mode="clip")
            | is_delimiter & follows_letter
        )

    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True

    def tokenize(texts: list[str]) -> list[np.ndarray]:
        return [
            np.array(enc.ids, id_dtype)
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_chunk(segments: list[str]) -> list[bytes]:
        """Encode segments. If tokens mark word ends, alphabetic words are encoded as one text, which is much faster."""
        words = [
            segment
            for segment in segments
            if suffix and by_word and segment[0] == " " and segment[1:].isalpha()
        ]
        (ids,) = tokenize(["".join(words)])
        end_offsets = ((np.flatnonzero(is_word_end[ids]) + 1) * ids.itemsize).tolist()
        data = ids.tobytes()
        spans = (
            zip(words, [0, *end_offsets], end_offsets)
            if len(end_offsets) == len(words)
            else ()
        )
        encoded = {word: data[start:end] for word, start, end in spans}
        remaining = [segment for segment in segments if segment not in encoded]
        encoded.update(zip(remaining, map(np.ndarray.tobytes, tokenize(remaining))))
        return [encoded[segment] for segment in segments]

    def encode(segments: list[str]) -> list[bytes]:
        chunks = (
            segments[start : start + _SEGMENTS_AT_ONCE]
            for start in range(0, len(segments), _SEGMENTS_AT_ONCE)
        )
        return list(chain.from_iterable(map(encode_chunk, chunks)))

    return SegmentEncoder(is_word_boundary, encode, id_dtype, MAX_REMEMBERED_BYTES)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_part(
    batches: Iterator[pa.RecordBatch],
    root_uri: str,
    encoder: SegmentEncoder,
    eos_id: int,
) -> pa.RecordBatch:
    filesystem, folder = _resolve_filesystem(root_uri)
    filesystem.create_dir(folder)
    part = TaskContext.get().partitionId()
    name = f"{part:06d}-{uuid.uuid4().hex}"
    n_docs = n_without_id = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, doc_ids_file = (
            stack.enter_context(
                filesystem.open_output_stream(f"{folder}/{name}.{extension}")
            )
            for extension in ("tokens", "offsets", "doc_ids")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            doc_ids_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            n_docs, n_without_id = (
                n_docs + len(batch),
                n_without_id + batch["doc_id"].null_count,
            )
            for texts in slices(batch["text"]):
                ids, offsets = encoder(texts)
                tokens_file.write(np.insert(ids, offsets[1:], eos_id))
                offsets_file.write(
                    (n_tokens + np.cumsum(np.diff(offsets) + 1)).astype("<u8")
                )
                n_tokens += len(ids) + len(texts)
    metadata = {
        "part": np.int32([part]),
        "name": [name],
        "id_bytes": np.int32([ids.itemsize]),
    }
    return pa.record_batch(
        metadata
        | {"n_docs": [n_docs], "n_without_id": [n_without_id], "n_tokens": [n_tokens]}
    )


def _read_part(root_uri: str, part: dict) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _resolve_filesystem(root_uri)

    def read_range(extension: str, dtype: str, start: int, end: int) -> np.ndarray:
        with filesystem.open_input_file(f"{folder}/{part['name']}.{extension}") as file:
            item_size = np.dtype(dtype).itemsize
            file.seek(start * item_size)
            return np.frombuffer(
                file.read_buffer((end - start) * item_size), dtype, end - start
            )

    offsets = read_range("offsets", "<u8", 0, part["n_docs"] + 1).astype(np.int64)
    batch_boundaries = [
        *np.unique(offsets[:-1] // TOKENS_PER_BATCH, return_index=True)[1],
        part["n_docs"],
    ]
    for start_doc, end_doc in zip(batch_boundaries, batch_boundaries[1:]):
        ids = read_range(
            "tokens", f"<u{part['id_bytes']}", offsets[start_doc], offsets[end_doc]
        ).astype("<u4")
        local_offsets = offsets[start_doc : end_doc + 1] - offsets[start_doc]
        is_null_id = np.arange(start_doc, end_doc) < part["n_without_id"]
        columns = {
            "doc_id": pa.array(
                read_range("doc_ids", "<i8", start_doc, end_doc), mask=is_null_id
            ),
            "start": part["base"] + offsets[start_doc:end_doc],
            "n_tokens": np.diff(local_offsets),
            "ids_crc32": [
                zlib.crc32(ids[start:end])
                for start, end in zip(local_offsets, local_offsets[1:])
            ],
            "ids": pa.ListArray.from_arrays(
                local_offsets.astype(np.int32), ids.astype(np.int64)
            ),
        }
        yield pa.record_batch(columns)
