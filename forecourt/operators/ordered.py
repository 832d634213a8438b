"""Skew-resistant window functions for groups of any size.

A standard window sorts an entire group in one task. Here rows are range-partitioned into slices on
the full sort key, so a skewed group spans many slices. Each window is evaluated within a slice,
then combined with a carryover computed from one summary row per slice of the group::

    with_window_measures(cars, ["model", "price", "car_id"], rank=row_position(within=["model"]))
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from forecourt.operators.frames import null_safe_join
from forecourt.sources.scratch import materialize

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function partitioned by ``within``, which must be a prefix of the sort columns.

    ``local`` evaluates the function within one slice. ``summary`` aggregates a group's rows in one
    slice, given their sort key. ``carried`` computes the carryover from other slices using those
    summaries, and ``combine`` merges the carryover with the local value.
    """

    within: tuple[str, ...]
    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column, within: Sequence[str] = ()) -> WindowMeasure:
    """Return a measure for the group's cumulative sum through the current row, ignoring nulls."""
    return WindowMeasure(
        tuple(within),
        local=lambda window: F.sum(value).over(_through_current(window)),
        summary=lambda _: F.sum(value),
        carried=lambda sums, window: F.sum(sums).over(_before_current(window)),
        combine=lambda local, carryover: coalesce(local + carryover, local),
    )


def row_position(within: Sequence[str] = ()) -> WindowMeasure:
    """Return a measure for the 1-based row number within the group, as a bigint."""
    return running_sum(lit(1), within)


def group_sum(value: Column, within: Sequence[str] = ()) -> WindowMeasure:
    """Return a measure for the sum of ``value`` over the entire group, ignoring nulls."""
    return WindowMeasure(
        tuple(within),
        local=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda _: F.sum(value),
        carried=lambda sums, window: F.sum(sums).over(_unbounded_frame(window)),
        combine=lambda local, group_total: coalesce(group_total, local),
    )


def previous_value(value: Column, within: Sequence[str] = ()) -> WindowMeasure:
    """Return a measure for the group's last non-null ``value`` before the current row."""
    return WindowMeasure(
        tuple(within),
        local=lambda window: last(value, ignorenulls=True).over(
            _before_current(window)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carried=lambda col, window: last(col, ignorenulls=True).over(
            _before_current(window)
        ),
        combine=coalesce,
    )


def next_value(value: Column, within: Sequence[str] = ()) -> WindowMeasure:
    """Return a measure for ``value`` in the group's next row. ``value`` must never be null."""
    return WindowMeasure(
        tuple(within),
        local=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        carried=lambda col, window: lead(col).over(window),
        combine=coalesce,
    )


def with_window_measures(
    df: DataFrame, order_by: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure. ``order_by`` sorts ascending, nulls first, and must be unique."""
    sliced_df = write_range_slices(df, order_by)
    # Use one task per slice; hash partitioning would send several slices to the same task.
    repartitioned_df = sliced_df.repartitionById(
        len(sliced_df.inputFiles()), SLICE_COLUMN
    )
    windowed_df = repartitioned_df.withColumns(
        {
            name: measure.local(
                _window(
                    [SLICE_COLUMN, *measure.within], order_by[len(measure.within) :]
                )
            )
            for name, measure in measures.items()
        }
    )
    for within in dict.fromkeys(measure.within for measure in measures.values()):
        group_measures = {name: m for name, m in measures.items() if m.within == within}
        windowed_df = _apply_carryover(
            windowed_df,
            _slice_carryover(sliced_df, order_by, within, group_measures),
            within,
            group_measures,
        )
    return windowed_df.select(*df.columns, *measures)


def write_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition on ``order_by`` into balanced, numbered slices and write one file per slice.

    Spark samples the range boundaries, so they are only stable across reads once materialized.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def _slice_carryover(
    sliced_df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Compute the per-slice carryover for each group that may span multiple slices.

    Any such group must be the first group of a later slice, so there are fewer of these groups
    than slices and the result has at most two rows per slice.
    """
    if within:
        later_df = sliced_df.filter(F.col(SLICE_COLUMN) > 0)
        first_groups = later_df.groupBy(SLICE_COLUMN).agg(
            F.min(struct(*within)).alias("first")
        )
        boundary_groups = broadcast(first_groups.select("first.*"))
        sliced_df = null_safe_join(sliced_df, boundary_groups, within, "left_semi")
    sort_key = struct(*order_by)
    summaries = sliced_df.groupBy(SLICE_COLUMN, *within).agg(
        *(measure.summary(sort_key).alias(name) for name, measure in measures.items())
    )
    slice_window = _window(within, [SLICE_COLUMN])
    carryover_cols = [
        measure.carried(F.col(name), slice_window).alias(f"_carried_{name}")
        for name, measure in measures.items()
    ]
    return summaries.select(SLICE_COLUMN, *within, *carryover_cols)


def _apply_carryover(
    df: DataFrame,
    carryover_df: DataFrame,
    within: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    return null_safe_join(
        df, broadcast(carryover_df), [SLICE_COLUMN, *within], "left"
    ).withColumns(
        {
            name: measure.combine(F.col(name), F.col(f"_carried_{name}"))
            for name, measure in measures.items()
        }
    )


def _window(partition_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*partition_by).orderBy(*order_by)


def _through_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
