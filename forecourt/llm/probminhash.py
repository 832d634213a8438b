"""Weighted word shingles, ProbMinHash signatures and exact similarity for a batch of texts.

Two signatures match in a register with probability J_P, the probability Jaccard similarity
(Moulton and Jiang, 2018), which equals the standard Jaccard similarity if no shingle repeats.
Signatures are computed with algorithm 1a of Ertl, "ProbMinHash", IEEE TKDE 2020.
"""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.batches import (
    GOLDEN,
    as_bytes,
    hash_byte_ranges,
    offsets_from_sizes,
    run_starts,
    mix64,
)

# Bytes of text to shingle per batch.
BATCH_BYTES = 1 << 19

_ARRIVALS_PER_STEP = 1 << 17

# One text's sorted shingle hashes and their weights.
Bag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    ``threshold`` is the minimum probability Jaccard similarity over shingles of ``shingle_words``
    words. At the threshold, each of the two signature filters has a false negative rate below
    ``miss_rate``. Texts are compared in tiles of about ``tile_size`` per side, with long texts
    counting as several. Buckets with more than ``crowd`` classes first go through an exact prefix
    filter on rare shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_size: int = 4
    miss_rate: float = 2e-4
    tile_size: int = 1_000
    crowd: int = 32

    @property
    def registers(self) -> int:
        return self.bands * self.band_size

    @property
    def shared_bands(self) -> int:
        """Minimum number of bands that a near-duplicate pair shares with high probability."""
        return max(1, self._sure_successes(self.bands, self.threshold**self.band_size))

    @property
    def shared_registers(self) -> int:
        return self._sure_successes(self.registers, self.threshold)

    def _sure_successes(self, trials: int, p: float) -> int:
        pmf = (comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))


@dataclass(frozen=True)
class Shingles:
    """Sorted, distinct shingles per text. The shingles of text i start at ``offsets[i]``."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def by_text(self) -> list[Bag]:
        boundaries = self.offsets[1:-1]
        return list(
            zip(np.split(self.hashes, boundaries), np.split(self.weights, boundaries))
        )


def shingle(texts: pa.Array, width: int) -> Shingles:
    """Hash every n-gram of ``width`` lowercased words and weight it by its count in the text.

    A text with fewer words, including an empty one, produces a single shingle.
    """
    data, offsets = as_bytes(pc.utf8_lower(texts))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    word_hashes = hash_byte_ranges(
        data, starts, np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    )

    word_offsets = np.searchsorted(starts, offsets)
    padding = np.maximum(width - np.diff(word_offsets), 0)
    word_hashes = np.insert(word_hashes, np.repeat(word_offsets[1:], padding), 0)
    word_offsets += offsets_from_sizes(padding)
    ngram_hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for i in range(width):
        ngram_hashes = ngram_hashes * GOLDEN + word_hashes[i : i + len(ngram_hashes)]
    ngram_hashes = mix64(ngram_hashes)

    counts = np.diff(word_offsets) - width + 1
    sorted_hashes = np.concatenate(
        [np.sort(ngram_hashes[pos : pos + n]) for pos, n in zip(word_offsets, counts)]
    )
    ngram_offsets = offsets_from_sizes(counts)
    is_first = run_starts(sorted_hashes)
    is_first[ngram_offsets[:-1]] = True
    unique_idx = np.flatnonzero(is_first)
    weights = np.diff(unique_idx, append=len(sorted_hashes)).astype(np.float64)
    return Shingles(
        sorted_hashes[unique_idx], weights, np.searchsorted(unique_idx, ngram_offsets)
    )


def sign(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute one ProbMinHash signature per text, storing the earliest shingle in each register.

    Each shingle is a Poisson process seeded by its hash, with a rate equal to its weight. Its
    arrivals are assigned to random registers, and it stops once it can no longer lower the
    minimum arrival time of any register for its text.
    """
    num_texts = len(shingles.offsets) - 1
    min_times = np.full(num_texts * num_registers, np.inf)
    signatures = np.zeros(num_texts * num_registers, np.uint64)
    text_idx = np.repeat(np.arange(num_texts), np.diff(shingles.offsets))
    hashes = shingles.hashes
    weights = shingles.weights
    last_times = np.zeros(len(text_idx))
    num_draws = 0
    while len(text_idx):
        steps = max(1, min(num_draws, _ARRIVALS_PER_STEP // len(text_idx)))
        counters = np.arange(num_draws + 1, num_draws + steps + 1, dtype=np.uint64)[
            :, None
        ]
        random_bits = mix64(hashes + counters * GOLDEN)
        interarrivals = -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2.0**40)
        times = last_times + np.cumsum(interarrivals, axis=0) / weights
        slots = text_idx * num_registers + (
            (random_bits & 0xFFFFFF).view(np.int64) * num_registers >> 24
        )
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        step_idx, shingle_idx = np.nonzero(min_times[slots] == times)
        signatures[slots[step_idx, shingle_idx]] = hashes[shingle_idx]

        is_active = (
            times[-1]
            < min_times.reshape(num_texts, num_registers).max(axis=1)[text_idx]
        )
        text_idx = text_idx[is_active]
        hashes = hashes[is_active]
        weights = weights[is_active]
        last_times = times[-1, is_active]
        num_draws = num_draws + steps
    return signatures.reshape(num_texts, num_registers)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per text and band. Texts matching in all of a band's registers share it."""
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN
    for registers in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys ^ registers)
    return keys.view(np.int64)


def truncate_signatures(signatures: np.ndarray) -> np.ndarray:
    """Hash each register down to one byte. Equal registers remain equal."""
    salts = np.arange(signatures.shape[1], dtype=np.uint64)
    return mix64(signatures ^ salts).astype(np.uint8)


def probability_jaccard(query: Bag, candidates: list[Bag]) -> np.ndarray:
    """Compute the exact probability Jaccard similarity between ``query`` and each candidate.

    This is the sum over shared shingles i of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. Sorting
    the shared shingles by x / y reduces each inner sum to two cumulative sums.
    """
    (x_hashes, x_weights), (y_hashes, y_weights) = query, map(
        np.concatenate, zip(*candidates)
    )
    candidate_idx = np.repeat(
        np.arange(len(candidates)), [len(hashes) for hashes, _ in candidates]
    )
    positions = np.minimum(np.searchsorted(x_hashes, y_hashes), len(x_hashes) - 1)
    is_shared = x_hashes[positions] == y_hashes
    y_unshared = np.bincount(candidate_idx, y_weights * ~is_shared)

    x, y, candidate_idx = (
        x_weights[positions[is_shared]],
        y_weights[is_shared],
        candidate_idx[is_shared],
    )
    order = np.lexsort((x / y, candidate_idx))
    x, y = x[order], y[order]

    def cumsum_by_candidate(weights: np.ndarray) -> np.ndarray:
        totals = np.bincount(candidate_idx, weights)
        return np.cumsum(weights) - (np.cumsum(totals) - totals)[candidate_idx]

    x_above = x_weights.sum() - cumsum_by_candidate(x)
    y_below = y_unshared[candidate_idx] + cumsum_by_candidate(y)
    return np.bincount(candidate_idx, 1 / (x_above / x + y_below / y), len(candidates))
