"""Batched byte-pair encoding (BPE) that avoids running the merge loop on each word.

A piece sequence is the encoding of its text if and only if every adjacent pair is the encoding
of its own text (van Antwerpen and Neubeck, 2024). Each word prefix therefore has exactly one final
piece compatible with the last piece of the preceding prefix. An Aho-Corasick automaton finds the
pieces ending at each position to fill this prefix table, and backtracking recovers the token IDs.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, lru_cache, partial
from math import inf

import numpy as np
import pyarrow as pa

from forecourt.llm.batches import GOLDEN, as_bytes, offsets_from_sizes

# Chunk size as a multiple of the longest piece. Words are split into chunks filled in lockstep.
_STRETCH_PIECES = 3
_MEMO_BITS = 20
_CACHED_CALLS = 1 << 15


class PieceAutomaton:
    """Aho-Corasick automaton with one state per piece prefix.

    State 0 is the empty prefix and also means that no piece matches.
    """

    def __init__(self, ids: Mapping[str, int]):
        self.texts = sorted(
            {piece[:size] for piece in ids for size in range(len(piece) + 1)}
        )
        self._states = {text: state for state, text in enumerate(self.texts)}

        def match_longest_suffix(text: str) -> int:
            return next(
                (self._states[text[i:]] for i in range(len(text)) if text[i:] in ids), 0
            )

        self.longest_match = np.array(
            [match_longest_suffix(text) for text in self.texts]
        )
        self.next_match = np.array(
            [match_longest_suffix(text[1:]) for text in self.texts]
        )
        self.sizes = np.array([max(1, len(text)) for text in self.texts])
        self.ids = np.array([ids.get(text, -1) for text in self.texts], np.int32)

    def step(self, state: int, codepoint: int) -> int:
        text = self.texts[state] + chr(codepoint)
        while text not in self._states:
            text = text[1:]
        return self._states[text]


class PrefixTableEncoder:
    """BPE encoder equivalent to merging the highest-scoring adjacent pair first, leftmost on ties.

    Out-of-vocabulary characters fall back to the ``byte_ids`` of their UTF-8 bytes.
    """

    def __init__(
        self,
        pieces: PieceAutomaton,
        scores: Mapping[str, float],
        byte_ids: Sequence[int],
    ):
        self._pieces = pieces
        self._scores = scores
        self._byte_ids = np.array(byte_ids, np.int32)
        self._history = cache(self._merge_history)
        self._step, self._compatible = _MemoizedFunction(
            pieces.step
        ), _MemoizedFunction(self._stay_apart)

    def encode(self, words: pa.Array) -> pa.ListArray:
        data, offsets = as_bytes(words)
        is_lead_byte = data & 0xC0 != 0x80
        char_offsets = offsets_from_sizes(is_lead_byte)
        starts = char_offsets[offsets[:-1]]
        sizes = np.diff(char_offsets[offsets])
        # The table has a sentinel entry before each word to represent its empty prefix.
        codepoints = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        sentinels = starts + np.arange(len(starts))
        table = self._last_pieces(
            np.insert(codepoints.astype(np.int64), starts, 0), sentinels, sizes
        )

        # Backtrack with pointer doubling so that even long words need few iterations.
        is_piece_end = np.zeros(len(table), bool)
        pos = sentinels + sizes
        backpointers = np.arange(len(table)) - self._pieces.sizes[table]
        backpointers[sentinels], is_piece_end[sentinels], is_piece_end[pos] = (
            sentinels,
            True,
            True,
        )
        while len(unvisited := backpointers[pos][~is_piece_end[backpointers[pos]]]):
            is_piece_end[unvisited] = True
            pos = np.concatenate([pos, unvisited])
            backpointers = backpointers[backpointers]

        byte_to_entry = np.delete(np.arange(len(table)), sentinels)[
            char_offsets[1:] - 1
        ]
        emits_token = is_piece_end[byte_to_entry] & (
            is_lead_byte | (table[byte_to_entry] == 0)
        )
        piece = table[byte_to_entry[emits_token]]
        ids = np.where(
            piece > 0, self._pieces.ids[piece], self._byte_ids[data[emits_token]]
        )
        return pa.ListArray.from_arrays(
            offsets_from_sizes(emits_token)[offsets].astype(np.int32), ids
        )

    def _last_pieces(
        self, codepoints: np.ndarray, sentinels: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Build the prefix table: the longest compatible piece ending at each position.

        A chunk depends only on the few entries before it, which rarely depend on where the word
        starts. Each chunk is therefore filled as if it started the word, then refilled from the
        preceding entries. Only chunks whose preceding entries have since changed are recomputed.
        """
        max_piece_len = self._pieces.sizes.max()
        chunk_counts = -(-sizes // (_STRETCH_PIECES * max_piece_len))
        word_idx = np.repeat(np.arange(len(sizes)), chunk_counts)
        chunk_offsets = (
            (np.arange(len(word_idx)) - offsets_from_sizes(chunk_counts)[word_idx])
            * _STRETCH_PIECES
            * max_piece_len
        )
        starts = sentinels[word_idx] + chunk_offsets + 1
        ends = np.minimum(
            starts + _STRETCH_PIECES * max_piece_len, (sentinels + sizes + 1)[word_idx]
        )
        states = np.zeros_like(codepoints)
        table = np.zeros_like(codepoints)
        fill = partial(self._fill, codepoints, states, table)
        fill(starts, ends)

        starts, ends = starts[chunk_offsets > 0], ends[chunk_offsets > 0]
        context_idx = starts[:, None] - 1 - np.arange(max_piece_len)
        saved_context = table[context_idx]
        fill(starts, ends)

        # Changes cascade across chunks only in periodic text. The same few inputs recur there,
        # so cache the results.
        chunk_cache = {}
        to_check = np.arange(len(starts))
        pending = np.arange(0)
        while True:
            is_stale = (table[context_idx[to_check]] != saved_context[to_check]).any(
                axis=1
            )
            if not len(pending := np.union1d(pending, to_check[is_stale])):
                return table
            is_run_start = np.diff(pending, prepend=-2) > 1
            ready, pending = pending[is_run_start], pending[~is_run_start]
            saved_context[ready], to_check = (
                table[context_idx[ready]],
                ready[ready + 1 < len(starts)] + 1,
            )
            texts = {i: codepoints[starts[i] - max_piece_len : ends[i]] for i in ready}
            cache_keys = {
                i: saved_context[i].tobytes() + text.tobytes()
                for i, text in texts.items()
            }
            if misses := [i for i, key in cache_keys.items() if key not in chunk_cache]:
                fill(starts[misses], ends[misses])
            for i, key in cache_keys.items():
                entries = table[starts[i] : ends[i]]
                entries[:] = chunk_cache.setdefault(key, entries.copy())

    def _fill(
        self,
        codepoints: np.ndarray,
        states: np.ndarray,
        table: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Fill the automaton ``states`` and prefix ``table`` for the given chunks in lockstep."""
        pieces = self._pieces
        while len(pos := starts):
            states[pos] = self._step.many(states[pos - 1], codepoints[pos])
            match = pieces.longest_match[states[pos]]
            while len(pos):
                table[pos] = match
                is_incompatible = (
                    self._compatible.many(table[pos - pieces.sizes[match]], match) == 0
                )
                pos = pos[is_incompatible]
                match = pieces.next_match[match[is_incompatible]]
            starts, ends = starts[starts + 1 < ends] + 1, ends[starts + 1 < ends]

    def _merge_history(self, piece: int) -> list[tuple[float, str, str]]:
        """Return (next merge score, first part, last part) for each BPE step on the piece's text.

        Return an empty list if merging never produces the piece.
        """
        parts = list(self._pieces.texts[piece])
        history = []
        while len(parts) > 1:
            scores = [self._scores.get(a + b, -inf) for a, b in zip(parts, parts[1:])]
            if (best_score := max(scores)) == -inf:
                return []
            history.append((best_score, parts[0], parts[-1]))
            i = scores.index(best_score)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*history, (-inf, parts[0], parts[0])]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that BPE produces both adjacent pieces without merging across their boundary."""
        if not right:
            return True
        right_history = self._history(right)
        if not left or not right_history:
            return bool(right_history)
        left_history, i, j = self._history(left), 0, 0
        while True:
            (left_score, _, tail), (right_score, head, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._scores.get(tail + head, -inf)
            if left_score < boundary_score >= right_score:
                return False
            if left_score < right_score:
                j += 1
            elif left_score > -inf:
                i += 1
            else:
                return True


class _MemoizedFunction:
    """Applies a function of two 31-bit integers to arrays, using a fixed-size cache."""

    def __init__(self, function: Callable[[int, int], int]):
        self._one = lru_cache(_CACHED_CALLS)(function)
        self._keys = np.full(1 << _MEMO_BITS, -1)
        self._values = np.zeros(1 << _MEMO_BITS, np.int32)

    def many(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first << 32 | second
        slots = (keys.view(np.uint64) * GOLDEN >> 64 - _MEMO_BITS).view(np.int64)
        values = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        values[misses] = list(
            map(self._one, first[misses].tolist(), second[misses].tolist())
        )
        self._keys[slots[misses]], self._values[slots[misses]] = (
            keys[misses],
            values[misses],
        )
        return values
