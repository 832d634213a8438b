"""Primary key, unique key and foreign key checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from forecourt.operators.frames import prepare_skew_join, union_all
from forecourt.operators.keys import missing_parents, row_key
from forecourt.operators.rules import as_stored
from forecourt.operators.sizing import bounded_tasks
from forecourt.schema.model import Table, UniqueKey
from forecourt.schema.tables import ALBUM_ENTRIES, DATA_TABLES
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import Source, open_tables, deduplicate_rows


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate primary keys in the tables whose extracts may contain them.

    ``distinct_rows`` is 1 for harmless exact duplicates and higher when the rows conflict.
    """
    tables = open_tables(spark, source)
    raw_tables = {
        name: tables[name] for name, table in DATA_TABLES.items() if table.repeats
    }
    duplicate_keys = union_all(
        _find_duplicate_keys(df, DATA_TABLES[name]) for name, df in raw_tables.items()
    )
    with bounded_tasks(*raw_tables.values()):
        return materialize(duplicate_keys)


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find rows with a duplicate VIN, title number or name, and cars sold more than once.

    Returns every row in each duplicate group, with the group's lowest id and size.
    """
    tables = open_tables(spark, source)
    return union_all(
        _find_unique_key_violations(tables[table.name], table, unique_key)
        for table in DATA_TABLES.values()
        for unique_key in table.unique_keys
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphaned ids in every single-column foreign key and count the references to each."""
    tables = open_tables(spark, source)
    child_tables = {
        name: tables[name]
        for name, table in DATA_TABLES.items()
        if table.foreign_keys and table is not ALBUM_ENTRIES
    }
    return missing_parents(child_tables, tables).drop("with_id")


def check_album_same_car(spark: SparkSession, source: Source) -> DataFrame:
    """Find entries whose album or media is ``missing`` or belongs to another car (``other_car``)."""
    tables = open_tables(spark, source)
    albums = tables["photo_albums"].select("id", "car_id")
    media = tables["media"].select("id", "car_id").distinct()
    entries = tables["album_media"].distinct()
    for prefix, parent_df in (("album", albums), ("media", media)):
        lookup_df = parent_df.toDF(f"{prefix}_id", "owner").withColumn(
            "found", lit(True)
        )
        state = (
            when(isnull("found"), "missing")
            .when(col("owner") == col("car_id"), "ok")
            .otherwise("other_car")
        )
        entries = entries.join(lookup_df, f"{prefix}_id", "left").select(
            *entries.columns, state.alias(f"{prefix}_state")
        )
    return entries.filter("album_state != 'ok' OR media_state != 'ok'")


def _find_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    return (
        df.groupBy(*table.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*table.key)
        .agg(F.sum("copies").alias("row_count"), count("*").alias("distinct_rows"))
        .filter("row_count > 1")
        .select(
            lit(table.name).alias("table_name"),
            row_key(table).alias("row_key"),
            "row_count",
            "distinct_rows",
        )
    )


def _find_unique_key_violations(
    df: DataFrame, table: Table, unique_key: UniqueKey
) -> DataFrame:
    key_values = as_stored(df, table).select(
        col(table.id_column).alias("id"), *unique_key.columns
    )
    deduplicated_df = deduplicate_rows(key_values, table)
    duplicate_groups = (
        deduplicated_df.groupBy(*unique_key.columns)
        .agg(F.min("id").alias("first_id"), count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return deduplicated_df.join(
        prepare_skew_join(duplicate_groups), unique_key.columns
    ).select(
        lit(table.name).alias("table_name"),
        lit(unique_key.column).alias("column_name"),
        col("id").alias("row_id"),
        "first_id",
        "group_size",
    )
