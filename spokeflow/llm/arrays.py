"""NumPy and Arrow helpers for code that runs on executors.

A batch of texts is represented as ``data``, their concatenated bytes, and ``offsets``, the start
offset of each text followed by the total length.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate limit on the text that a task processes at once. A single text may exceed it.
SLICE_BYTES = 4 << 20

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15


def byte_view(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values`` between consecutive offsets."""
    buffers = [
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    large_array = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *buffers]
    )
    return large_array.cast(pa.binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


def gather_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Concatenate the given slices of ``data`` and return the new data and offsets."""
    return data[concat_ranges(starts, ends)], lengths_to_offsets(ends - starts)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the index of each value's parent list."""
    lengths = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).to_numpy(), np.repeat(np.arange(len(lists)), lengths)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``slice_bytes`` in ``column``."""
    for batch in batches:
        row_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        slice_starts = np.flatnonzero(
            run_start_mask(row_offsets // slice_bytes)
        ).tolist()
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def rolling_hashes(
    data: np.ndarray, width: int, overlap: int = 0, step: int = 1 << 15
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield polynomial hashes of every ``width``-byte window, in blocks that fit the CPU cache.

    Each block is yielded with its start offset and shares ``overlap`` hashes with the next block.
    Only the high bits of each hash are well mixed.
    """
    block_size = step + overlap + width - 1
    powers = np.cumprod(np.full(block_size, HASH_BASE, np.uint64))
    inverses = (
        np.cumprod(np.full(block_size, pow(HASH_BASE, -1, 1 << 64), np.uint64))
        * powers[0]
    )
    prefix_sums = np.zeros(block_size + 1, np.uint64)
    for start in range(0, len(data) - overlap - width + 1, step):
        block = data[start : start + block_size]
        np.cumsum(block * powers[: len(block)], out=prefix_sums[1 : len(block) + 1])
        count = len(block) - width + 1
        yield start, (
            prefix_sums[width : width + count] - prefix_sums[:count]
        ) * inverses[:count]
