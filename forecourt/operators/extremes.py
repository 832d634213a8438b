"""Incrementally maintain a min and max per group, with support for deletes.

The values form a multiset, stored as a log of signed counts. A group's summary holds its min and
max and the count of each, which is enough to apply most changes. A group is recomputed from the
log only when the last occurrence of its min or max is deleted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    col,
    inline,
    lit,
    struct,
)

from forecourt.operators.frames import filter_by_keys, not_matching, union_all

# Up to this many groups are pushed down as an IN filter, which skips the log's other row groups.
_MAX_NAMED_GROUPS = 1_000


def update_min_max(summary: DataFrame, log: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the updated ``lowest`` and ``highest`` of each changed group that still has values.

    ``log`` and ``changes`` have the group column, ``value`` and a signed ``count``, in that order.
    ``summary`` has the group column and the log's min and max, each a struct of value and count.
    """
    group_key = changes.columns[0]
    changes = changes.filter("value IS NOT NULL")
    current_extremes = filter_by_keys(summary, changes.select(group_key)).select(
        group_key, inline(array_distinct(array_compact(array("lowest", "highest"))))
    )
    value_counts = (
        union_all([current_extremes.withColumn("is_extreme", lit(True)), changes])
        .groupBy(group_key, "value")
        .agg(F.sum("count").alias("count"), bool_or("is_extreme").alias("is_extreme"))
    )
    stale_groups = (
        value_counts.filter("is_extreme AND count = 0").select(group_key).distinct()
    )
    if stale_ids := [
        row[0] for row in stale_groups.limit(_MAX_NAMED_GROUPS + 1).collect()
    ]:
        if len(stale_ids) <= _MAX_NAMED_GROUPS:
            log = log.filter(col(group_key).isin(stale_ids))
        entries = filter_by_keys(log.union(changes), stale_groups).filter(
            "value IS NOT NULL"
        )
        recomputed = entries.groupBy(group_key, "value").agg(
            F.sum("count").alias("count")
        )
        value_counts = union_all([not_matching(value_counts, stale_groups), recomputed])
    value_with_count = struct("value", "count")
    return (
        value_counts.filter("count > 0")
        .groupBy(group_key)
        .agg(
            F.min(value_with_count).alias("lowest"),
            F.max(value_with_count).alias("highest"),
        )
    )
