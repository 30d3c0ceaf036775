"""Vectorized array helpers for splitting and hashing a batch of texts within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"

# Intermediate arrays use tens of bytes per byte of text.
SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each covering at most ``max_bytes`` plus one text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // max_bytes, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], max_bytes)
    )


def to_utf8_buffer(texts: pa.Array, ending: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, each followed by ``ending``, and their offsets."""
    string_type = pa.large_string()
    terminated = pc.binary_join_element_wise(
        texts.cast(string_type).fill_null(""),
        pa.scalar(ending, string_type),
        pa.scalar("", string_type),
    )
    _, offsets_buffer, data_buffer = terminated.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(terminated) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_list_array(
    values: np.ndarray | pa.Array, counts: np.ndarray | list[int]
) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty.

    The hash is the sum of the span's eight-byte chunks, each mixed with its distance from the end.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunk_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    counts = (ends - starts + 7) >> 3
    offsets = counts_to_offsets(counts)
    remaining = np.repeat(ends - starts + 8 * offsets[:-1], counts) - np.arange(
        0, 8 * offsets[-1], 8
    )
    chunks = (
        chunk_view[np.repeat(ends, counts) - remaining]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix64(chunks + remaining.view(np.uint64) * _GOLDEN_RATIO_64), offsets[:-1]
    )


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``window_size`` hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= _GOLDEN_RATIO_64
        window_hashes += hashes[offset : offset + num_windows]
    return window_hashes
