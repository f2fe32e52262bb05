"""Helpers for processing Arrow batches as flat NumPy arrays inside executor tasks."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 19


class Words(NamedTuple):
    """The words from a batch of texts, flattened into one sequence."""

    values: pa.DictionaryArray
    # Start and end byte offsets of each word in the concatenated texts.
    starts: np.ndarray
    ends: np.ndarray
    # Index of each text's first word, followed by the total word count.
    bounds: np.ndarray


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES`` for the session, unless a limit is already set.

    A running task holds several copies of a batch, off-heap and in Python. With whole documents,
    batches of Spark's default size use a large share of a small executor's memory.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_memory_after(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield a task's batches, then release unused Arrow memory to the OS.

    An executor keeps more Python workers than cores, and idle workers would otherwise retain it.
    """
    yield from batches
    pa.default_memory_pool().release_unused()


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return bounds of contiguous slices that exceed ``limit`` by less than their last item."""
    split_points = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit)) + 1
    return pairwise([0, *split_points.tolist(), len(sizes)])


def iter_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``limit`` bytes to bound memory usage, never splitting a text."""
    for start, stop in slice_bounds(pc.binary_length(texts).to_numpy(), limit):
        yield texts[start:stop]


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``to_flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Tokenize the output of ``to_flat_bytes`` on ASCII whitespace."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    padded = np.r_[False, is_word_byte, False]
    is_boundary = padded[1:] != padded[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & padded[1:])
    ends = np.flatnonzero(is_boundary & padded[:-1])
    values = from_flat_bytes(
        data[is_word_byte], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(values, starts, ends, np.searchsorted(starts, offsets))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the total size."""
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def polynomial_hash(arrays: list[np.ndarray]) -> np.ndarray:
    """Compute an element-wise 64-bit polynomial hash over a sequence of unsigned integer arrays."""
    hashes = np.ones(arrays[0].shape, np.uint64)
    for array in arrays:
        hashes *= np.uint64(0xD1342543DE82EF95)
        hashes += array
    return hashes
