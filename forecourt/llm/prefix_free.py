"""Prefix-free parsing and suffix sorting from the dictionary and parse, one batch at a time.

Based on Boucher et al., "Prefix-free parsing for building big BWTs", 2019. A phrase spans from
one trigger string through the next. No phrase suffix containing the closing trigger is a proper
prefix of another, so text suffixes can be sorted by their phrase suffix and then by the
remaining parse.

A string is a trigger if its minimum rolling hash is at either end (closed syncmers; Edgar,
2021). Unlike the usual "hash divisible by p" rule, this bounds the gap between triggers, so
every substring of the target length contains one, regardless of the input.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from forecourt.llm.batches import (
    GOLDEN,
    as_bytes,
    hash_byte_ranges,
    from_bytes,
    sliding_uint64,
    offsets_from_sizes,
    run_starts,
)

_HASHED_BYTES = 8


@dataclass(frozen=True)
class Phrases:
    """Phrase occurrences, each representing the suffixes that start in it, up to a fixed depth.

    ``start`` and ``end`` bound those truncated suffixes. ``name`` is the fingerprint of that byte
    range, and ``trigger`` is the fingerprint of the phrase's closing trigger.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    trigger: np.ndarray
    name: np.ndarray


class SuffixArray:
    """A suffix array (``order``) and its longest common prefix (LCP) array (``common``)."""

    def __init__(self, order: np.ndarray, lcp: np.ndarray):
        self.order = order
        self.common = lcp
        self._place = np.argsort(order)

    def ranks(self, length: int) -> np.ndarray:
        """Return each suffix's zero-based dense rank by its first ``length`` bytes."""
        return offsets_from_sizes(self.common < length)[self._place]


class Dictionary:
    """The sorted, distinct ``phrases`` of the given byte ranges, and the rank of each range."""

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        sizes = end - start
        self._width = int(sizes.max())
        phrase_bytes = _byte_windows(data, start, self._width)[
            np.arange(self._width) < sizes[:, None]
        ]
        encoded = from_bytes(
            phrase_bytes, offsets_from_sizes(sizes)
        ).dictionary_encode()
        order = pc.sort_indices(encoded.dictionary)
        self.phrases = encoded.dictionary.take(order)
        self.ranks = np.argsort(order.to_numpy())[encoded.indices.to_numpy()]
        self._data, self._offsets = as_bytes(self.phrases)

    def suffixes(self) -> SuffixArray:
        """Sort phrases by their reversed bytes so that equal suffixes of any length are adjacent."""
        reversed_bytes = _byte_windows(
            self._data[::-1], len(self._data) - self._offsets[1:], self._width
        )
        order = np.argsort(reversed_bytes.view(f"S{self._width}").ravel())
        return SuffixArray(
            order,
            _common_prefix_lengths(
                reversed_bytes[order[:-1]], reversed_bytes[order[1:]]
            ),
        )

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the common prefix length in bytes for each pair of phrases, given by rank."""
        sizes = np.diff(self._offsets)
        windows = (
            _byte_windows(self._data, self._offsets[ranks], self._width)
            for ranks in (left, right)
        )
        return np.minimum.reduce(
            [_common_prefix_lengths(*windows), sizes[left], sizes[right]]
        )


class PrefixFreeParser:
    """Parses texts and sorts their suffixes by the first ``depth`` bytes."""

    def __init__(self, depth: int):
        if depth <= _HASHED_BYTES:
            raise ValueError(f"Repeats must be longer than {_HASHED_BYTES} bytes.")
        self.depth = depth
        self.max_gap = (depth - _HASHED_BYTES + 1) // 2
        self.trigger_size = self.max_gap + _HASHED_BYTES

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start position of every trigger."""
        hashes = (sliding_uint64(data)[: 1 - _HASHED_BYTES] * GOLDEN >> 32).astype(
            np.uint32
        )
        rolling_min, width = hashes, 1
        while width <= self.max_gap:
            step = min(width, self.max_gap + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        return np.flatnonzero(
            rolling_min == np.minimum(hashes[: -self.max_gap], hashes[self.max_gap :])
        )

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> Phrases:
        """Parse the texts at ``offsets`` into phrases, with positions relative to each text."""
        trigger_pos = self.triggers(data)
        row = np.searchsorted(offsets, trigger_pos, side="right") - 1
        start = np.maximum(np.concatenate([[0], trigger_pos + 1])[:-1], offsets[row])
        end = np.minimum(trigger_pos + self.depth, offsets[row + 1])
        is_long_enough = end - start >= self.depth
        trigger_pos, row, start, end = (
            arr[is_long_enough] for arr in (trigger_pos, row, start, end)
        )
        return Phrases(
            row,
            start - offsets[row],
            end - offsets[row],
            hash_byte_ranges(
                data, trigger_pos, np.full(len(row), self.trigger_size)
            ).view(np.int64),
            hash_byte_ranges(data, start, end - start).view(np.int64),
        )

    def order(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[Dictionary, np.ndarray, SuffixArray]:
        """Parse passages and sort them by the phrases that follow their first phrase.

        Each passage must contain a trigger. Return the dictionary, the rank of each passage's
        first phrase, and the order of the suffixes starting at each passage's first trigger.
        Sorting uses only phrase ranks. A passage's last phrase is truncated, so it sorts before
        any phrase it is a prefix of.
        """
        trigger_pos = self.triggers(data)
        row = np.searchsorted(offsets, trigger_pos, side="right") - 1
        in_bounds = trigger_pos + self.trigger_size <= offsets[row + 1]
        trigger_pos = trigger_pos[in_bounds]
        row = row[in_bounds]
        is_first = run_starts(row)
        first_idx = np.flatnonzero(is_first)
        is_last = np.roll(is_first, -1)
        end = np.where(
            is_last, offsets[row + 1], np.roll(trigger_pos, -1) + self.trigger_size
        )
        dictionary = Dictionary(
            data,
            np.concatenate([offsets[:-1], trigger_pos]),
            np.concatenate([trigger_pos[first_idx] + self.trigger_size, end]),
        )
        head_ranks, tail_ranks = np.split(dictionary.ranks, [len(first_idx)])

        phrase_idx = np.arange(len(row)) - first_idx[row]
        parse = np.full((len(first_idx), phrase_idx.max() + 1), -1, np.int32)
        parse[row, phrase_idx] = tail_ranks
        order = np.lexsort(parse.T[::-1])
        # The LCP of adjacent suffixes spans their equal phrases plus the common prefix of the
        # first mismatched pair.
        left, right = order[:-1], order[1:]
        mismatch_idx = np.minimum(
            _common_prefix_lengths(parse[left], parse[right]), phrase_idx[is_last][left]
        )
        lcp = trigger_pos[first_idx[left] + mismatch_idx] - trigger_pos[first_idx[left]]
        lcp += dictionary.common_prefix(
            parse[left, mismatch_idx], parse[right, mismatch_idx]
        )
        return dictionary, head_ranks, SuffixArray(order, lcp)

    def repeats(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's byte range covered by suffixes that duplicate an earlier phrase's.

        ``data`` holds the phrase bytes in corpus order. Phrases with no repeat get an empty range.
        """
        dictionary, head_ranks, parse = self.order(data, offsets)
        suffixes = dictionary.suffixes()
        trigger_pos = (
            pc.binary_length(dictionary.phrases).to_numpy()[head_ranks]
            - self.trigger_size
        )
        tail_sizes = np.diff(offsets) - trigger_pos

        start = np.zeros_like(trigger_pos)
        end = np.zeros_like(trigger_pos)
        for lookback in range(self.max_gap):
            rows = np.flatnonzero(
                (lookback <= trigger_pos) & (lookback + tail_sizes >= self.depth)
            )
            ranks = suffixes.ranks(lookback + self.trigger_size)[
                head_ranks[rows]
            ] * len(trigger_pos)
            ranks += parse.ranks(self.depth - lookback)[rows]
            order = np.argsort(ranks, kind="stable")
            duplicates = rows[order[~run_starts(ranks[order])]]
            start[duplicates] = trigger_pos[duplicates] - lookback
            end[duplicates] = np.maximum(
                end[duplicates], start[duplicates] + self.depth
            )
        return start, end


def _byte_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix with ``width`` bytes per start position, zero-padded past the end."""
    return sliding_window_view(np.pad(data, (0, width)), width)[starts]


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise common prefix lengths of two matrices."""
    differs = left != right
    return np.where(differs.any(axis=1), differs.argmax(axis=1), left.shape[1])
