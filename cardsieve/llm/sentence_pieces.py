"""SentencePiece encoding (streaming Viterbi search) and decoding.

The SentencePiece library is used only to load the model file and apply its normalisation rules.
"""

import math
from array import array
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from cardsieve.llm.batches import (
    SegmentEncoder,
    to_bytes_and_offsets,
    slices,
    lengths_to_offsets,
    to_python_strings,
)
from cardsieve.llm.corpus import sanitized_text

WORD_START = "▁"
MAX_REMEMBERED_PAIRS = 200_000
MAX_REMEMBERED_BYTES = 40 << 20

_UNKNOWN_PENALTY = 10.0
# Encoding and decoding a slice uses about 40 bytes of memory per byte of text.
_SLICE_WEIGHT = 4


class MergeOrder:
    """Checks which pieces can be adjacent in a BPE model, where scores are merge priorities.

    A piece sequence is the BPE encoding of its text if and only if that holds for every adjacent pair
    (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023), so only one path reaches each lattice node.
    """

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._histories: dict[str, list[tuple[str, str, float]]] = {}
        self._verdicts: dict[str, bool] = {}

    def allows(self, before: str, piece: str) -> bool:
        """Return whether ``piece`` can follow the piece ``before``, which is empty at the start of the text."""
        cache_key = f"{before} {piece}"
        is_allowed = self._verdicts.get(cache_key)
        if is_allowed is None:
            if len(self._verdicts) >= MAX_REMEMBERED_PAIRS:
                self._verdicts.clear()
            is_reachable = self._history(piece)[-1][0] == piece
            is_allowed = self._verdicts[cache_key] = is_reachable and (
                not before or self._stay_apart(before, piece)
            )
        return is_allowed

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each step of merging the characters of ``piece``."""
        if piece not in self._histories:
            symbols, steps = list(piece), []
            while not steps or steps[-1][2] > -math.inf:
                merge_scores = [
                    self._scores.get(left + right, -math.inf)
                    for left, right in zip(symbols, symbols[1:])
                ]
                steps.append(
                    (symbols[0], symbols[-1], max(merge_scores, default=-math.inf))
                )
                if merge_scores:
                    merge_idx = merge_scores.index(steps[-1][2])
                    symbols[merge_idx : merge_idx + 2] = [
                        symbols[merge_idx] + symbols[merge_idx + 1]
                    ]
            self._histories[piece] = steps
        return self._histories[piece]

    def _stay_apart(self, before: str, piece: str) -> bool:
        """Return whether both pieces survive without a merge across their boundary. The leftmost merge wins ties."""
        left_steps = iter(self._history(before))
        right_steps = iter(self._history(piece))
        (_, left_symbol, left_score), (right_symbol, _, right_score) = next(
            left_steps
        ), next(right_steps)
        while True:
            cross_score = self._scores.get(left_symbol + right_symbol, -math.inf)
            if cross_score > left_score and cross_score >= right_score:
                return False
            if right_score > left_score:
                right_symbol, _, right_score = next(right_steps)
            elif left_score > -math.inf:
                _, left_symbol, left_score = next(left_steps)
            else:
                return True


class StreamingViterbi:
    """Segments a character stream into the pieces with the highest total score.

    ``merge_order``, if given, restricts the transitions. An out-of-vocabulary character is emitted on its own.
    """

    def __init__(
        self, scores: Mapping[str, float], merge_order: MergeOrder | None = None
    ) -> None:
        self._scores = scores
        self._merge_order = merge_order
        self._prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self.max_piece_length = max(map(len, scores), default=1)

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield pieces as they become final, without waiting for the end of ``characters``.

        A lattice node is ``[position, score, piece, previous node]``. The window holds the nodes where an incomplete
        piece may start, so its size is at most ``max_piece_length``. Every ``max_piece_length`` characters, the
        paths to those nodes are compared and their common prefix is committed.
        """
        scores = self._scores
        prefixes = self._prefixes
        merge_order = self._merge_order
        latest, window = [0, 0.0, "", None], []
        for position, character in enumerate(characters, 1):
            window.append((latest, ""))
            window = [
                (start, extended)
                for start, text in window
                if (extended := text + character) in prefixes
            ]
            best = (
                None
                if character in scores
                else [position, latest[1] + self._unknown_score, character, latest]
            )
            for start, text in window:
                if text not in scores:
                    continue
                if merge_order is None:
                    if best is None or start[1] + scores[text] > best[1]:
                        best = [position, start[1] + scores[text], text, start]
                elif merge_order.allows(start[2], text):
                    best = [position, 0.0, text, start]
                    break
            latest = best
            if position % self.max_piece_length == 0:
                yield from _commit(
                    _find_common_ancestor([latest, *(start for start, _ in window)])
                )
        yield from _commit(latest)


def _find_common_ancestor(nodes: list[list]) -> list:
    """Return the last lattice node shared by the paths to all ``nodes``."""
    frontier = {node[0]: node for node in nodes}
    while len(frontier) > 1:
        parent = frontier.pop(max(frontier))[3]
        frontier[parent[0]] = parent
    return frontier.popitem()[1]


def _commit(node: list) -> list[str]:
    """Return the pieces between the last commit and ``node``, and clear its backpointer to free the path."""
    pieces, current = [], node
    while current[3] is not None:
        pieces.append(current[2])
        current = current[3]
    node[3] = None
    return pieces[::-1]


class _Codec:
    """Per-task encoder and decoder for a SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=model)
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        decoded_pieces = []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                decoded_pieces.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                decoded_pieces.append(model.decode([piece_id]).encode())
            else:
                decoded_pieces.append(piece.replace(WORD_START, " ").encode())
                if not model.is_unused(piece_id):
                    self._ids[piece] = piece_id
        self._spellings = pa.array(decoded_pieces, pa.large_binary())
        self._is_silent = np.array([not piece_bytes for piece_bytes in decoded_pieces])
        self._has_added_space = np.zeros(len(decoded_pieces), bool)
        if model.normalize("a").startswith(WORD_START):
            self._has_added_space[
                [
                    piece_id
                    for piece, piece_id in self._ids.items()
                    if piece[0] == WORD_START
                ]
            ] = True

        scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        # Unigram scores are log probabilities; BPE scores are integer ranks.
        is_bpe = all(score.is_integer() for score in scores.values())
        self._search = StreamingViterbi(scores, MergeOrder(scores) if is_bpe else None)
        self._is_joined = np.zeros(1 << 22, bool)
        bigrams = np.array(
            [(ord(a), ord(b)) for piece in scores for a, b in zip(piece, piece[1:])],
            np.uint32,
        )
        self._is_joined[self._pair_slots(*bigrams.reshape(-1, 2).T)] = True

    def encoder(self) -> SegmentEncoder:
        """Build an encoder that restarts the search at boundaries no piece spans, since all paths converge there."""
        return SegmentEncoder(
            lambda before, after: ~self._is_joined.take(
                self._pair_slots(before, after)
            ),
            lambda segments: list(map(self._encode_segment, segments)),
            np.dtype(np.intc),
            MAX_REMEMBERED_BYTES,
        )

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalisation rules to ``texts``."""
        return pa.array(
            [self._model.normalize(text) for text in to_python_strings(texts)],
            pa.large_string(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)),
            flat_ids,
            self._model.unk_id(),
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        data, byte_offsets = to_bytes_and_offsets(self._spellings.take(flat_ids))
        visible = np.append(np.flatnonzero(~self._is_silent[flat_ids]), len(flat_ids))
        strip_space = np.append(self._has_added_space[flat_ids], False)[
            visible[np.searchsorted(visible, offsets[:-1])]
        ]
        spans = zip(byte_offsets[offsets[:-1]] + strip_space, byte_offsets[offsets[1:]])
        texts = pa.array(
            [data[start:end].tobytes() for start, end in spans], pa.binary()
        )
        return pc.if_else(ids.is_valid(), texts, None)

    def _pair_slots(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        return (before * np.uint32(2_053) + after) & np.uint32(len(self._is_joined) - 1)

    def _encode_segment(self, segment: str) -> bytes:
        ids = array("i")
        for piece in self._search.segment(segment):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(
                    map(self._byte_ids.get, piece.encode())
                    if self._byte_ids
                    else [self._model.unk_id()]
                )
        return ids.tobytes()


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each row's full text and return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    A unigram model returns the most probable segmentation, breaking ties by the longer last piece. A BPE model
    returns the same ids as applying its merges. Out-of-vocabulary characters use byte fallback, or one unknown id
    each if the model has no byte pieces. ``round_trip`` is true if decoding the ids reproduces the text. It is false
    if normalisation changes the text or the text contains U+2581, which SentencePiece treats as a space.

    Null text is treated as empty and produces no ids. Document ids are passed through, including duplicates and
    nulls, and other columns are ignored. Empty input returns an empty result.
    """
    model = Path(model_path).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Codec(model)
        encoder = codec.encoder()
        for batch in batches:
            row_offset = 0
            for texts in slices(batch["text"], _SLICE_WEIGHT):
                flat_ids, offsets = encoder(codec.normalize(texts))
                ids = pa.ListArray.from_arrays(offsets.astype(np.int32), flat_ids)
                round_trip = pc.equal(codec.decode(ids), texts.cast(pa.binary()))
                columns = [
                    batch["doc_id"].slice(row_offset, len(texts)),
                    ids,
                    np.diff(offsets),
                    round_trip,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "ids", "n_tokens", "round_trip"]
                )
                row_offset += len(texts)

    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.mapInArrow(
        encode, "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    )


def decode_pieces(
    encoded: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Decode the ``ids`` column into ``text_column``, replacing any existing column of that name.

    Control ids are skipped. Null and out-of-vocabulary ids decode to the unknown piece, and invalid UTF-8 is
    replaced with U+FFFD. An empty list decodes to an empty string, and a null list to null.
    """
    model = Path(model_path).read_bytes()

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Codec(model).decode, batches)

    return encoded.withColumn(
        text_column, make_valid_utf8(decode("ids").cast("string"))
    )
