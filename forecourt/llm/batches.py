"""Helpers for processing Arrow batches as NumPy arrays in bounded-size chunks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_size: int, *columns: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so ``columns`` hold at most ``max_size`` bytes or items, or a single row."""
    for batch in batches:
        end_offsets = np.cumsum(sum(lengths(batch[name]) + 1 for name in columns))
        start = 0
        while start < len(batch):
            max_offset = max_size + (end_offsets[start - 1] if start else 0)
            end = max(
                start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
            )
            yield batch.slice(start, end - start)
            start = end
        # Workers are reused across tasks and would otherwise retain memory that Arrow has freed.
        pa.default_memory_pool().release_unused()


def lengths(values: pa.Array) -> np.ndarray:
    """Return the length of each list or the byte length of each string, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts``, and each text's offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``as_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of ``keys``."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset of ``data``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, eight bytes at a time."""
    blocks = sliding_uint64(data)
    hashes = np.empty(len(starts), np.uint64)
    rows, state = np.arange(len(starts)), sizes.astype(np.uint64) * GOLDEN
    while len(rows):
        state = mix64(state ^ blocks[starts] & _LOW_BYTES[np.minimum(sizes, 8)])
        starts, sizes = starts + 8, sizes - 8
        if not (is_active := sizes > 0).all():
            hashes[rows] = state
            rows, state, starts, sizes = (
                array[is_active] for array in (rows, state, starts, sizes)
            )
    return hashes
