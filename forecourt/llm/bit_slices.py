"""Arithmetic and top-k selection on bit-sliced integers.

Slice b of an integer column is a bitmap of each value's bit b, so one machine word covers 64 rows
(Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic", SIGMOD 2001). The first array axis
indexes the slices, least significant first, and the last axis indexes the bitmap words.
"""

import numpy as np


def pack(mask: np.ndarray) -> np.ndarray:
    """Pack booleans along the last axis into a bitmap."""
    padding = [(0, 0)] * (mask.ndim - 1) + [(0, -mask.shape[-1] % 64)]
    packed = np.packbits(np.pad(mask, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def unpack(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def slice_columns(values: np.ndarray) -> np.ndarray:
    """Return the bit slices of each column of a non-negative matrix."""
    num_bits = max(1, int(values.max()).bit_length())
    return np.stack([pack(values.T >> bit & 1 == 1) for bit in range(num_bits)])


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced arrays using a ripple-carry adder on whole bitmaps."""
    if len(left) < len(right):
        left, right = right, left
    total = np.empty((len(left) + 1, *left.shape[1:]), np.uint64)
    carry = total[-1]
    carry[...] = 0
    for bit, left_slice in enumerate(left):
        half_sum = left_slice ^ right[bit] if bit < len(right) else left_slice
        np.bitwise_xor(half_sum, carry, out=total[bit])
        carry &= half_sum
        if bit < len(right):
            carry |= left_slice & right[bit]
    return total


def weighted_sums(
    columns: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit-sliced weighted sum of the columns, minus an offset, per row of ``weights``.

    Negative weights use the column's complement, which keeps every term non-negative.
    Also returns the offsets as arbitrary-precision integers.
    """
    num_columns = columns.shape[1]
    terms = np.concatenate([columns, ~columns, np.zeros_like(columns[:, :1])], axis=1)
    term_idx = np.arange(num_columns) + num_columns * (weights < 0)
    zero_idx = 2 * num_columns
    abs_weights = np.abs(weights).astype(np.uint64)
    total = np.zeros((0, len(weights), columns.shape[-1]), np.uint64)
    for bit in range(int(abs_weights.max()).bit_length()):
        selected_idx = np.sort(
            np.where(abs_weights >> bit & 1, term_idx, zero_idx), axis=1
        )
        num_terms = max(1, (selected_idx < zero_idx).sum(axis=1).max())
        partial_sum = _adder_tree_sum(terms.take(selected_idx[:, :num_terms].T, axis=1))
        total = np.concatenate([total[:bit], add(total[bit:], partial_sum)])
    return total, np.minimum(weights, 0).astype(object).sum(axis=1) * (
        (1 << len(columns)) - 1
    )


def top_k_mask(slices: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the top ``k`` eligible rows in each set, preferring earlier rows on ties."""
    selected = np.zeros_like(eligible)
    candidates = eligible
    for bit_slice in slices[::-1]:
        tentative = selected | candidates & bit_slice
        within_k = np.bitwise_count(tentative).sum(axis=-1, keepdims=True) <= k
        selected = np.where(within_k, tentative, selected)
        candidates = candidates & np.where(within_k, ~bit_slice, bit_slice)
    # The remaining candidates are equal in every slice, so they are exact ties.
    selected = unpack(selected)
    tied = unpack(candidates)
    return selected | tied & (
        np.cumsum(tied, axis=-1) <= k - selected.sum(axis=-1, keepdims=True)
    )


def read(slices: np.ndarray, set_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
    """Decode the values at a small number of (set, row) indices as arbitrary-precision integers."""
    bits = slices[:, set_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64) & 1
    return (1 << np.arange(len(bits), dtype=object)) @ bits.astype(object)


def _adder_tree_sum(terms: np.ndarray) -> np.ndarray:
    """Sum along the second axis using an adder tree."""
    unpaired_terms = []
    while half := terms.shape[1] // 2:
        if terms.shape[1] % 2:
            unpaired_terms.append(terms[:, -1])
        terms = add(terms[:, :half], terms[:, half : 2 * half])
    total = terms[:, 0]
    for term in unpaired_terms:
        total = add(total, term)
    return total
