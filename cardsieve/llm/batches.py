"""Process Arrow text batches within a task, in slices small enough for a few per-character arrays to fit in memory."""

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SPACE = ord(" ")
_BYTES_PER_ENTRY = 140


def slices(texts: pa.Array, weight: int = 1) -> Iterator[pa.Array]:
    """Yield consecutive slices of about :data:`SLICE_BYTES` / ``weight`` bytes, without splitting any text."""
    slice_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
        * weight
        // SLICE_BYTES
    )
    bounds = [*np.unique(slice_ids, return_index=True)[1], len(texts)]
    return (texts[start:end] for start, end in zip(bounds, bounds[1:]))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow string array to a list of Python strings."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TextNormalizer:
    """Lowercases letters and marks, and collapses each run of other characters into a single space."""

    def __init__(self) -> None:
        def normalize_char(char: str) -> int:
            is_word_char = unicodedata.category(char).startswith(("L", "M", "Cs"))
            return ord(char.lower()[0]) if is_word_char else SPACE

        self._table = np.array(
            [normalize_char(chr(code_unit)) for code_unit in range(1 << 16)], np.uint16
        )

    def __call__(
        self, texts: pa.Array, padding: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated UTF-16 code units of the normalized texts and the offsets of each text.

        Each text starts with ``padding`` spaces, and each word is followed by one space.
        """
        encoded = [
            f"{' ' * padding}{text} ".encode("utf-16-le")
            for text in to_python_strings(texts)
        ]
        starts = lengths_to_offsets([len(text) // 2 for text in encoded])[:-1]
        code_units = self._table.take(np.frombuffer(b"".join(encoded), "<u2"))
        keep_mask = code_units != SPACE
        keep_mask[1:] |= code_units[:-1] != SPACE
        keep_mask[starts[:, None] + np.arange(padding)] = True
        return code_units[keep_mask], lengths_to_offsets(
            np.add.reduceat(keep_mask, starts, dtype=np.int64)
        )


class SegmentEncoder:
    """Encodes texts as token IDs, caching each segment (usually a word) to avoid re-encoding it.

    ``can_split`` takes the code points before and after each position and returns a mask of where the two sides
    can be tokenized independently. ``encode`` returns each segment's IDs as the bytes of ``id_type`` integers.
    When the cache exceeds ``max_bytes``, the newest entries are evicted, since frequent segments appear early.
    """

    def __init__(
        self,
        can_split: Callable[[np.ndarray, np.ndarray], np.ndarray],
        encode: Callable[[list[str]], list[bytes]],
        id_type: np.dtype,
        max_bytes: int,
    ) -> None:
        self._may_cut = can_split
        self._encode = encode
        self._id_type = id_type
        self._max_bytes = max_bytes
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets of each text's IDs."""
        data, text_offsets = to_bytes_and_offsets(texts)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        starts_segment = np.ones(len(code_points), bool)
        starts_segment[1:] = self._may_cut(code_points[:-1], code_points[1:])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-1][data & 0xC0 != 0x80] = starts_segment
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)

        segments = pa.LargeStringArray.from_buffers(
            len(segment_offsets) - 1, pa.py_buffer(segment_offsets), pa.py_buffer(data)
        )
        dict_array = segments.dictionary_encode()
        encoded = pa.array(
            self._look_up(to_python_strings(dict_array.dictionary)), pa.large_binary()
        )
        ids, id_offsets = to_bytes_and_offsets(encoded.take(dict_array.indices))
        return (
            ids.view(self._id_type),
            id_offsets[np.searchsorted(segment_offsets, text_offsets)]
            // self._id_type.itemsize,
        )

    def _look_up(self, segments: list[str]) -> list[bytes]:
        if self._known_bytes > self._max_bytes:
            while self._known_bytes > self._max_bytes * 3 // 4:
                self._known_bytes -= _BYTES_PER_ENTRY + sum(
                    map(len, self._known.popitem())
                )
        encoded = list(map(self._known.get, segments))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index, ids in zip(
            cache_misses, self._encode([segments[index] for index in cache_misses])
        ):
            encoded[index] = self._known[segments[index]] = ids
            self._known_bytes += _BYTES_PER_ENTRY + len(segments[index]) + len(ids)
        return encoded
