"""Common DataFrame helpers for unions, joins and aggregations."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    inline_outer,
    lit,
    max_by,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unnest(rows: DataFrame, structs: Column, *cols: str) -> DataFrame:
    """Explode the non-empty array ``structs`` into one row per element, keeping ``cols``.

    The array is built in a separate projection, which Spark compiles regardless of its size. A
    plain ``inline`` would then add an empty-array filter that evaluates the array a second time.
    """
    return rows.select(*cols, structs.alias("_structs")).select(
        *cols, inline_outer("_structs")
    )


def prepare_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare a per-key aggregate for a join with a DataFrame that may have a hot key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    An aggregate is already partitioned by the key, so it would not be shuffled again and the hot
    key's rows would all land in one task. Rebalancing it first re-enables skew handling.
    """
    return aggregated.hint("rebalance")


def distinct_for_skew_join(keys: DataFrame) -> DataFrame:
    """Deduplicate ``keys`` and prepare them for a skewed join in a single shuffle.

    Partitioning on an extra derived column has the effect of ``prepare_skew_join(keys.distinct())``.
    """
    return (
        keys.withColumn("_scatter", xxhash64(*keys.columns)).distinct().drop("_scatter")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on columns of the same name using null-safe equality."""
    aliases = {name: f"_their_{name}" for name in on}
    condition = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_match_flag(rows: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Add a boolean ``flag`` column marking rows that match ``keys``, which may have duplicates."""
    flagged_keys = distinct_for_skew_join(keys).withColumn(flag, lit(True))
    joined = rows.join(flagged_keys, keys.columns, "left")
    return joined.select(*rows.columns, col(flag).isNotNull().alias(flag))


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys``, using a semi join that tolerates skew on either side."""
    return rows.join(distinct_for_skew_join(keys), keys.columns, "left_semi").select(
        *rows.columns
    )


def not_matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return rows.join(distinct_for_skew_join(keys), keys.columns, "left_anti").select(
        *rows.columns
    )


def with_lookup_flags(rows: DataFrame, **keys_by_flag: DataFrame) -> DataFrame:
    """Apply ``with_match_flag`` to a small DataFrame, pre-filtering large lookups to its keys."""
    flagged = rows
    for flag, keys in keys_by_flag.items():
        flagged = with_match_flag(
            flagged, filter_by_keys(keys, rows.select(*keys.columns)), flag
        )
    return flagged


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, according to ``order_by``.

    Unlike a window function, the aggregation reduces hot keys map-side.
    """
    value_columns = [name for name in rows.columns if name not in key]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("latest")
    return rows.groupBy(*key).agg(latest).select(*key, "latest.*").select(*rows.columns)


def add_to_totals(
    totals: DataFrame | None, deltas: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return updated totals for only the keys in ``deltas``. Non-key columns must be additive."""
    if totals is None:
        return deltas
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in deltas.schema
        if field.name not in key
    ]
    affected_totals = null_safe_join(totals, deltas.select(*key), key, "left_semi")
    return affected_totals.unionByName(deltas).groupBy(*key).agg(*sums)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns)


def labels_frame(spark: SparkSession, labels: Iterable[str], column: str) -> DataFrame:
    """Return one row per label. Union this with rows before counting to preserve empty groups."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias(column)
    )


def row_counts(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Return the name and ``row_count`` of each DataFrame, including empty ones."""
    spark = next(iter(dfs.values())).sparkSession
    labeled_dfs = [
        df.select(lit(name).alias(label_column), lit(1).alias("row"))
        for name, df in dfs.items()
    ]
    combined = union_all([*labeled_dfs, labels_frame(spark, dfs, label_column)])
    return combined.groupBy(label_column).agg(count("row").alias("row_count"))
