"""Vectorised helpers for processing batches of text as flat NumPy arrays inside a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, slice_size: int = 2**21
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to batch slices of roughly `slice_size`.

    Size is measured in bytes for text and elements for lists, and values are never split. Working
    memory therefore scales with `slice_size` or the longest value, regardless of the session's
    Arrow batch size.
    """

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_nested(batch.type)
                else pc.binary_length
            )
            slice_ids = (
                np.cumsum(length_fn(batch).fill_null(0).to_numpy()) // slice_size
            )
            for start, end in pairwise([*find_run_starts(slice_ids), len(batch)]):
                yield func(batch[start:end])

    return arrow_udf(apply_to_slices, return_type)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count into one array."""
    offsets = counts_to_offsets(counts)
    values = np.repeat(starts - offsets[:-1], counts)
    values += np.arange(offsets[-1])
    return values


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hash_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and each text's offset into that array.

    Words are runs of bytes delimited by `separators`, which must include the space character.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b" ".join([*encoded, b" " * 8])
    is_word_byte = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunk = (
            uint64_windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix64(chunk + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        ),
    )
    text_starts = counts_to_offsets(np.fromiter(map(len, encoded), np.int64) + 1)
    return hashes, np.searchsorted(starts, text_starts)
