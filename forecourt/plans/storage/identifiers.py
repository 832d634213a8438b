"""Indexes for looking up cars and clients by VIN, title number, email and phone.

Each index is a copy of its table with the identifier's hash added to every row. The hash selects
one partition, within which Parquet statistics and Bloom filters skip non-matching row groups.
A final comparison on the value itself rules out hash collisions.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, rtrim, when, xxhash64

from forecourt.functions.payload import supplied_text, with_payload_entries
from forecourt.operators.frames import labels_frame, union_all
from forecourt.session import run_concurrently
from forecourt.sources.scratch import materialize, resolve_output_folder
from forecourt.sources.store import Staged, Store
from forecourt.sources.tables import Source, open_tables

IDENTIFIER_TABLES = {
    "vin": "cars",
    "pts": "cars",
    "email": "client_records",
    "phone": "client_records",
}

_FOLDERS_PROPERTY = "identifiers.folders"

# Keep row groups small, since a lookup reads at least one. Disable dictionary encoding for the
# hash, because Parquet omits the Bloom filter for dictionary-encoded columns.
_ROW_GROUP_ROWS = 100_000
_PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": _ROW_GROUP_ROWS,
    "parquet.bloom.filter.enabled#key_hash": True,
    "parquet.bloom.filter.expected.ndv#key_hash": _ROW_GROUP_ROWS,
    "parquet.enable.dictionary#key_hash": False,
}


def lookup_by_identifier(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    rows_per_folder: int = 20_000_000,
) -> DataFrame:
    """Index cars and clients by their identifiers, and look up the values in the write requests.

    Returns each distinct lookup value with the id of every matching row, or null if none matches.
    A rerun overwrites the indexes, and ``IdentifierIndex`` can query them from any session.
    """
    tables = open_tables(spark, source)
    store = Store(spark, resolve_output_folder(spark, output_dir, "identifiers"))
    table_names = set(IDENTIFIER_TABLES.values())
    partition_counts = {
        name: tables[name].count() // rows_per_folder + 1 for name in table_names
    }

    def stage_index(column: str) -> Staged:
        name = IDENTIFIER_TABLES[column]
        df = tables[name].dropna(subset=column)
        # Rebalance so that a partition skewed by a placeholder value is written by several tasks.
        partitioned_df = df.withColumns(
            _place(column, column, partition_counts[name])
        ).hint("rebalance", "folder")
        sorted_df = partitioned_df.sortWithinPartitions("folder", "key_hash")
        return store.stage(
            _get_index_name(column), sorted_df, partitionBy="folder", **_PARQUET_OPTIONS
        )

    staged_indexes = run_concurrently(spark, stage_index, IDENTIFIER_TABLES)
    store.commit(
        {_get_index_name(column): index for column, index in staged_indexes.items()},
        {_FOLDERS_PROPERTY: partition_counts},
    )

    requests = tables["write_requests"].filter(
        col("table_name").isin(*partition_counts)
    )
    identifier_columns = [
        when(col("table_name") == name, supplied_text(column)).alias(column)
        for column, name in IDENTIFIER_TABLES.items()
    ]
    lookup_values = materialize(
        with_payload_entries(requests).select(*identifier_columns)
    )
    identifier_index = IdentifierIndex(spark, store.root)
    matches = run_concurrently(
        spark,
        lambda key: identifier_index.match(key, lookup_values.select(key)),
        IDENTIFIER_TABLES,
    )
    return union_all(
        df.select(
            lit(column).alias("key_column"), "key_value", col("id").alias("row_id")
        )
        for column, df in matches.items()
    )


class IdentifierIndex:
    """Reader for the indexes that ``lookup_by_identifier`` wrote to ``output_dir``.

    Matching is exact, except that title numbers ignore trailing spaces. Nulls never match.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._store = Store(spark, output_dir)
        if _FOLDERS_PROPERTY not in self._store.properties:
            raise FileNotFoundError(f"{output_dir} holds no copies by identifier.")

    def find(self, column: str, values: Collection[str]) -> DataFrame:
        """Return the rows matching a small set of values, reading only candidate row groups."""
        values_df = labels_frame(self._store.spark, values, column).selectExpr(
            f"string({column})"
        )
        lookup_keys = self._placed(column, values_df).collect()
        index_df = self._store[_get_index_name(column)].withColumn(
            "key", _normalize_identifier(column, column)
        )
        for name in ("folder", "key_hash", "key"):
            index_df = index_df.filter(
                col(name).isin([row[name] for row in lookup_keys])
            )
        return index_df.drop("folder", "key_hash", "key")

    def match(self, column: str, values: DataFrame) -> DataFrame:
        """Look up values in bulk, returning each distinct ``key_value`` with its rows or nulls."""
        lookup_keys = materialize(self._placed(column, values))
        partitions = [
            partition
            for (partition,) in lookup_keys.select("folder").distinct().collect()
        ]
        index_df = (
            self._store[_get_index_name(column)]
            .filter(col("folder").isin(partitions))
            .drop("folder")
        )
        # An inner join is required to split partitions that are skewed by a placeholder value.
        matched_df = index_df.withColumn(
            "key", _normalize_identifier(column, column)
        ).join(lookup_keys, ["key_hash", "key"])
        unmatched_df = lookup_keys.join(
            matched_df.select("key").distinct(), "key", "left_anti"
        )
        return union_all([matched_df, unmatched_df]).drop("folder", "key_hash", "key")

    def _placed(self, column: str, values: DataFrame) -> DataFrame:
        num_partitions = self._store.properties[_FOLDERS_PROPERTY][
            IDENTIFIER_TABLES[column]
        ]
        key_columns = {
            **_place(column, "key_value", num_partitions),
            "key": _normalize_identifier(column, "key_value"),
        }
        return values.toDF("key_value").dropna().distinct().withColumns(key_columns)


def _get_index_name(column: str) -> str:
    return f"{IDENTIFIER_TABLES[column]}_by_{column}"


def _normalize_identifier(identifier: str, value_column: str) -> Column:
    """Trim trailing padding from fixed-length title numbers. Other identifiers are unchanged."""
    return rtrim(value_column) if identifier == "pts" else col(value_column)


def _place(
    identifier: str, value_column: str, num_partitions: int
) -> dict[str, Column]:
    key_hash = xxhash64(_normalize_identifier(identifier, value_column))
    return {"key_hash": key_hash, "folder": pmod(key_hash, num_partitions).cast("int")}
