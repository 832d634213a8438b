"""Track the latest row per key in Spark's keyed state and emit a changelog with retractions.

A streaming aggregation emits only a key's new value, so retracting the old value from a total
would require a lookup in the stored table. Emitting both from state makes a micro-batch's cost
proportional to the keys it touches, regardless of table size.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Each block of 2**_BLOCK_BITS consecutive IDs shares a state entry to amortize per-call overhead.
_BLOCK_BITS = 7


def build_changelog(events_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit the before (``sign`` -1) and after (``sign`` 1) rows for each ID in a micro-batch.

    All columns must be non-null integers. The first of ``key_cols`` is the ID. For each key, the
    event that sorts last by the remaining columns is kept, so duplicates and arrival order do not
    matter. Events are pre-aggregated before the shuffle to reduce skew from hot IDs.
    """
    columns = [*key_cols, *(name for name in events_df.columns if name not in key_cols)]
    schema = ", ".join(f"{name} long" for name in columns)

    # Nested functions are pickled by value, so executors don't need this package installed.
    def get_latest_rows(rows: np.ndarray) -> np.ndarray:
        rows = rows[np.lexsort(rows.T[::-1])]
        is_last = np.ones(len(rows), bool)
        is_last[:-1] = (rows[:-1] != rows[1:])[:, : len(key_cols)].any(axis=1)
        return rows[is_last]

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = get_latest_rows(
                np.column_stack([column.to_numpy() for column in batch])
            )
            yield pa.record_batch(list(rows.T), columns)

    def update_state(
        _block: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        before = np.frombuffer(state.get[0] if state.exists else b"", np.int64)
        before = after = before.reshape(-1, len(columns))
        affected_ids = np.empty(0, np.int64)
        for pdf in pdfs:
            new_rows = pdf.to_numpy(np.int64)[:, : len(columns)]
            after = get_latest_rows(np.vstack([after, new_rows]))
            affected_ids = np.union1d(affected_ids, new_rows[:, 0])
        state.update((after.tobytes(),))
        rows = np.vstack(
            [np.insert(before, 0, -1, axis=1), np.insert(after, 0, 1, axis=1)]
        )
        yield pd.DataFrame(
            rows[np.isin(rows[:, 1], affected_ids)], columns=["sign", *columns]
        )

    return (
        events_df.select(*(col(name).cast("long") for name in columns))
        .mapInArrow(pre_aggregate, schema)
        .withColumn("block", shiftright(key_cols[0], _BLOCK_BITS))
        .groupBy("block")
        .applyInPandasWithState(
            update_state,
            f"sign long, {schema}",
            "rows binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
