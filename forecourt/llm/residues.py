"""Exact integer matrix multiplication at float32 speed, using a residue number system.

The product is computed modulo several small primes. Residues are small enough that every sum of
their products is exactly representable in float32, regardless of the BLAS summation order. The
Chinese remainder theorem, in Garner's mixed-radix form, then reconstructs the signed products.
"""

from math import isqrt, prod

import numpy as np

from forecourt.llm.vectors import HIGHEST, LOWEST

# Residues are at most 254 in magnitude, so sums of this many products stay below 2^24.
_DEPTH = 256
_PRIMES = [n for n in range(509, 256, -2) if all(n % k for k in range(3, isqrt(n) + 1))]


class ResidueMatrix:
    """An int64 matrix whose residues are computed lazily and cached per prime."""

    def __init__(self, values: np.ndarray):
        self._values, self._residues = values, {}
        self.longest = np.linalg.norm(values.astype(np.float64), axis=1).max(initial=0)

    def modulo(self, prime: int) -> np.ndarray:
        if prime not in self._residues:
            self._residues[prime] = _reduce_mod(
                (self._values % prime).astype(np.float32), prime
            )
        return self._residues[prime]


def inner_products(
    left: ResidueMatrix, right: ResidueMatrix, rows: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Compute ``left @ right[rows].T``, treating columns missing from either side as 0."""
    # Inner products are bounded by the product of the norms. Cover both signs, with some margin.
    value_range = 2.1 * left.longest * right.longest
    primes = _PRIMES[:1]
    while prod(primes) <= value_range:
        primes = _PRIMES[: len(primes) + 1]

    digits = []
    for prime in primes:
        digit = _matmul_mod(left.modulo(prime), right.modulo(prime)[rows], prime)
        for prev_digit, radix in zip(digits, primes):
            digit -= prev_digit
            digit *= pow(radix, -1, prime)
            _reduce_mod(digit, prime)
        digits.append(digit)

    wrapped = _from_mixed_radix(digits, primes, np.int64)
    if value_range < HIGHEST:
        return wrapped
    approx = _from_mixed_radix(digits, primes, np.float64)
    fits_int64 = np.abs(approx - wrapped) < 2.0**62
    return np.where(
        fits_int64, np.maximum(wrapped, LOWEST), np.where(approx < 0, LOWEST, HIGHEST)
    )


def _matmul_mod(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    width = min(left.shape[1], right.shape[1])
    total = 0
    for start in range(0, max(width, 1), _DEPTH):
        columns = slice(start, min(start + _DEPTH, width))
        total = _reduce_mod(left[:, columns] @ right[:, columns].T + total, prime)
    return total


def _reduce_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Subtract the nearest multiple of ``prime`` from each value, in place."""
    multiples = np.rint(values / prime)
    multiples *= prime
    values -= multiples
    return values


def _from_mixed_radix(
    digits: list[np.ndarray], radices: list[int], dtype: type
) -> np.ndarray:
    total = digits[-1].astype(dtype)
    for digit, radix in zip(digits[-2::-1], radices[-2::-1]):
        total *= radix
        total += digit.astype(dtype)
    return total
