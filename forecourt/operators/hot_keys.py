"""Detect hot keys and salt their rows to mitigate data skew."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

# Maximum number of counters in Spark's frequent-items sketch.
_MAX_PIECES = 10_000


@dataclass(frozen=True)
class HotKeys:
    """Hot ``ids`` and the number of salt buckets (``parts``) for each. Other ids use bucket 0."""

    ids: Sequence[int]
    parts: Sequence[int]

    @classmethod
    def of(cls, keys: DataFrame, pieces: int) -> "HotKeys":
        """Detect the hot ids in the single-column ``keys`` and choose their salt bucket counts.

        Buckets are sized to hold at most ``1 / pieces`` of the rows. A Misra-Gries sketch, merged
        across tasks, finds every hot id without shuffling the keys. Only its candidates, at most
        ``pieces`` of them, are then counted exactly.
        """
        (key,), pieces = keys.columns, min(pieces, _MAX_PIECES)
        candidates = keys.dropna().freqItems([key], 1 / pieces).first()[0]
        candidate_key = when(col(key).isin(candidates), col(key))
        counts = dict(keys.groupBy(candidate_key).count().collect())
        total = sum(counts.values())
        num_buckets = {
            value: math.ceil(count * pieces / total) for value, count in counts.items()
        }
        hot_ids = sorted(value for value in candidates if num_buckets[value] > 1)
        return cls(hot_ids, [num_buckets[value] for value in hot_ids])

    def own_part(self, key: str, *salt_columns: str) -> Column:
        """Return the row's salt bucket. Rows with the same id and ``salt_columns`` share one."""
        return pmod(F.hash(*salt_columns), self._parts_of(key))

    def every_part(self, key: str) -> Column:
        """Explode a row across all salt buckets of its id, for the replicated side of a join."""
        return explode(sequence(lit(0), self._parts_of(key) - 1))

    def count(self, key: int) -> int:
        return dict(zip(self.ids, self.parts)).get(key, 1)

    def _parts_of(self, key: str) -> Column:
        position = array_position(lit(list(self.ids)).cast("array<long>"), col(key))
        num_buckets = lit([1, *self.parts])[position]
        return when(col(key).isin(list(self.ids)), num_buckets).otherwise(1)
