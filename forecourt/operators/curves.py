"""Order rows along a Hilbert curve to cluster them on several columns at once.

Each column is first replaced by its approximate rank, so gaps and skew do not hurt clustering.
The curve follows Hamilton, "Compact Hilbert indices", 2006. Unlike a Z-order curve it is
continuous, so any contiguous range of rows covers a narrow range of each column.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit, percentile_approx, split, when


def with_hilbert_position(
    df: DataFrame, axes: Sequence[Column], bits: int = 10
) -> DataFrame:
    """Add the Hilbert index as ``position``, with ``2**bits`` ranks per bigint axis, nulls first."""
    quantiles = expr(
        f"array({', '.join(f'{rank / 2**bits}D' for rank in range(2**bits))})"
    )
    boundaries = df.agg(*(percentile_approx(axis, quantiles) for axis in axes)).first()
    lookups = [_lookup_array(axis_boundaries or [0]) for axis_boundaries in boundaries]
    digits, states = map(_lookup_array, zip(*hilbert_steps(len(axes))))
    ranks = [f"_rank_{i}" for i in range(len(axes))]
    num_corners = 2 ** len(axes)

    # Each level halves the cell on every axis: one binary search step per rank, one index digit.
    indexed = df.withColumns(
        dict.fromkeys([*ranks, "_state", "position"], lit(0).cast("long"))
    )
    for half in (2**level for level in reversed(range(bits))):
        is_upper = [
            when(axis >= get(lookup, (col(rank) + half).cast("int")), 1).otherwise(0)
            for axis, lookup, rank in zip(axes, lookups, ranks)
        ]
        corner = sum(bit * 2**i for i, bit in enumerate(is_upper))
        updates = {rank: col(rank) + bit * half for rank, bit in zip(ranks, is_upper)}
        indexed = indexed.withColumns(
            {**updates, "_step": col("_state") * num_corners + corner}
        )
        step = col("_step")
        indexed = indexed.withColumns(
            {
                "position": col("position") * num_corners + digits[step],
                "_state": states[step],
            }
        )
    return indexed.select(*df.columns, "position")


def hilbert_steps(ndim: int) -> list[tuple[int, int]]:
    """Build the transition table from (state, cell corner) to (index digit, next state).

    A state encodes the corner where the curve enters the cell and the axis along which it exits.
    """
    num_corners = 2**ndim
    gray_codes = [digit ^ digit >> 1 for digit in range(num_corners)]

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift % ndim | corner >> -shift % ndim) % num_corners

    transitions = []
    for entry, axis, corner in product(
        range(num_corners), range(ndim), range(num_corners)
    ):
        digit = gray_codes.index(rotate_left(corner ^ entry, -axis - 1))
        sub_entry = gray_codes[max(digit - 1, 0) & ~1]
        sub_axis = ((digit - 1 | 1) ^ (digit - 1 | 1) + 1).bit_length() - 1
        state = (entry ^ rotate_left(sub_entry, axis + 1)) * ndim + (
            axis + sub_axis + 1
        ) % ndim
        transitions.append((digit, state))
    return transitions


def _lookup_array(values: Sequence[int]) -> Column:
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")
