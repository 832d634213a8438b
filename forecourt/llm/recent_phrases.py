"""A task-local phrase dictionary for map-side deduplication before the shuffle."""

from collections import deque

import numpy as np

from forecourt.llm.batches import run_starts

_FILTER_MASK = (1 << 22) - 1


class RecentPhraseCache:
    """Cache of the distinct (trigger, fingerprint) pairs in a task's last ``batches`` batches.

    A phrase that keeps recurring is never evicted, so hot phrases are deduplicated best.
    """

    def __init__(self, batches: int):
        self._entries: deque[np.ndarray] = deque(maxlen=batches)

    def enter(self, trigger: np.ndarray, fingerprint: np.ndarray) -> np.ndarray:
        """Add the next batch of phrases in corpus order and return their ordinals per trigger.

        Known duplicates get 0. The other phrases are numbered from 1, offset by the number of
        distinct phrases already cached for the trigger.
        """
        cached = self._recall(trigger)
        entries = np.hstack([*cached, np.stack([trigger, fingerprint])])
        order = np.lexsort(entries[::-1])
        entries = entries[:, order]
        n_cached = len(order) - len(trigger)
        in_batch = order >= n_cached
        is_group_start = run_starts(entries[0])
        is_distinct = run_starts(*entries)
        group = np.cumsum(is_group_start) - 1
        is_new = is_distinct & in_batch

        running_count = np.cumsum(is_new)
        running_count -= (running_count - is_new)[is_group_start][group]
        running_count += np.bincount(
            group[is_distinct & ~in_batch], minlength=len(group)
        )[group]
        ordinals = np.empty_like(running_count)
        ordinals[order] = running_count * is_new
        # The sort is stable, so if any entry in a run of duplicates is from this batch, the last is.
        self._entries.append(entries[:, in_batch & np.roll(is_distinct, -1)])
        return ordinals[n_cached:]

    def _recall(self, trigger: np.ndarray) -> list[np.ndarray]:
        """Return the cached entries for these triggers, plus a few harmless false positives."""
        bitmap = np.zeros(_FILTER_MASK + 1, bool)
        bitmap[trigger & _FILTER_MASK] = True
        return [
            entries[:, bitmap[entries[0] & _FILTER_MASK]] for entries in self._entries
        ]
