"""Vectorised word tokenisation and hashing for text batches, computed on raw Arrow buffers."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TextArray = pa.Array | pa.ChunkedArray

# Bytes of text a task processes at a time. Intermediate arrays use about 20x this much memory.
BATCH_BYTES = 2 * 2**20

# Lookup tables marking which bytes belong to a word: any non-whitespace, or letters only.
NON_SPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
LETTER_TABLE = bytes(byte >= 0x80 or chr(byte).isalpha() for byte in range(256))

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**64)
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans:
    """Byte spans of the words in a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words starting at index
    ``first[t]``, and begins at byte offset ``bounds[t]``. A null text has no words.
    """

    def __init__(self, texts: TextArray, alphabet: bytes = NON_SPACE_TABLE) -> None:
        self.data, self.bounds = flatten_to_bytes(
            add_boundary_markers(texts, b"", b"\n")
        )
        self._inside = translate_bytes(alphabet, self.data).view(bool)
        word_boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        return hash_byte_spans(self.data, self.starts, self.ends)

    def window_starts(self, ngram_size: int) -> np.ndarray:
        """Return the starting word index of every n-gram that fits within a single text."""
        return concat_ranges(
            self.first[:-1], np.maximum(self.counts - ngram_size + 1, 0)
        )


class SpanHasher:
    """Polynomial rolling hash that fingerprints any span of words in constant time."""

    def __init__(self, words: WordSpans) -> None:
        hashes = words.hashes()
        self._powers = np.cumprod(np.full(len(hashes), _HASH_MULTIPLIER, np.uint64))
        self._sums = lengths_to_offsets(
            hashes
            * np.cumprod(np.full(len(hashes), _HASH_MULTIPLIER_INVERSE, np.uint64))
        )

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._powers[starts]
        )


def hash_byte_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processing it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = (
            uint64_windows[offsets] & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix64(
            blocks + remaining_bytes.view(np.uint64) * np.uint64(_HASH_MULTIPLIER)
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_tail_blocks)
    tail_offsets = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
    tail_hashes = hash_blocks(
        starts[span_ids] + tail_offsets, lengths[span_ids] - tail_offsets
    )
    hashes[long_spans] = mix64(
        hashes[long_spans] + sums(tail_hashes, lengths_to_offsets(n_tail_blocks))
    )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    prefix_sums = np.cumsum(lengths)
    return np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` delimited by ``offsets``. Empty segments sum to zero."""
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    nonempty_sums = np.add.reduceat(values, offsets[nonempty_indices])
    totals = np.zeros(len(offsets) - 1, nonempty_sums.dtype)
    totals[nonempty_indices] = nonempty_sums
    return totals


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    return values[find_run_offsets(values)[:-1]]


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that appear in ``value_set``."""
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def translate_bytes(table: bytes, data: np.ndarray) -> np.ndarray:
    """Map bytes through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def add_boundary_markers(texts: TextArray, prefix: bytes, suffix: bytes) -> TextArray:
    """Cast each text to binary and add ``prefix`` and ``suffix``, treating null as empty."""
    start_marker, end_marker, empty = (
        pa.scalar(part, pa.large_binary()) for part in (prefix, suffix, b"")
    )
    binary_texts = pc.fill_null(texts.cast(pa.large_binary()), empty)
    return pc.binary_join_element_wise(start_marker, binary_texts, end_marker, empty)


def flatten_to_bytes(values: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten strings into a contiguous byte array and its offsets, treating null as empty."""
    array = pc.fill_null(values.cast(pa.large_binary()), b"")
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the segments of ``values`` delimited by ``offsets``."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        for start, end in pairwise(
            find_run_offsets(np.cumsum(lengths) // target_bytes)
        ):
            yield batch.slice(start, end - start)
