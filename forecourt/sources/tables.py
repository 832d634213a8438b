"""Load a job's input tables."""

import re
from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.schema.model import Table
from forecourt.schema.tables import LANDED_TABLES
from forecourt.sources.files import SharedPath
from forecourt.sources.store import Store

Tables = Mapping[str, DataFrame]

# Input to every batch job: a landing folder, a store root, or DataFrames keyed by table name.
Source = str | Tables


class LandedTables(Mapping[str, DataFrame]):
    """Tables at ``<folder>/<table>.parquet`` (file or folder), read with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def __iter__(self) -> Iterator[str]:
        return iter(LANDED_TABLES)

    def __len__(self) -> int:
        return len(LANDED_TABLES)

    def __getitem__(self, name: str) -> DataFrame:
        reader = self._spark.read.schema(LANDED_TABLES[name].struct)
        return reader.parquet(get_landed_path(self._folder, name))


def get_landed_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return the source's tables by name, falling back to upstream sources for missing tables."""
    if isinstance(source, Mapping):
        return source
    store = Store(spark, source)
    upstream = store.properties.get("sources", [])
    landed = LandedTables(spark, upstream[-1] if upstream else source)
    return ChainMap(store, *(Store(spark, folder) for folder in upstream), landed)


def open_database(store: Store, source: Source) -> Tables:
    """Return the tables a job modifies, reading from ``source`` any not yet in the store."""
    return ChainMap(store, open_tables(store.spark, source))


def build_source_property(store: Store, source: Source) -> dict[str, list[str]]:
    """Build the ``sources`` property that records a store's upstream folders."""
    if isinstance(source, Mapping):
        return {}
    folder = str(SharedPath(store.spark, str(source)))
    lineage = [folder, *Store(store.spark, folder).properties.get("sources", [])]
    store_root = str(SharedPath(store.spark, store.root))
    return {"sources": [folder for folder in lineage if folder != store_root]}


def list_table_files(
    spark: SparkSession, source: Source, name: str
) -> DataFrame | None:
    """List each table file's ``path``, ``length`` and ``modificationTime`` without reading it.

    Return None if there are no files, or for a DataFrame, whose files may not reflect its rows.
    """
    paths = (
        []
        if isinstance(source, Mapping)
        else open_tables(spark, source)[name].inputFiles()
    )
    return (
        spark.read.format("binaryFile").load(uris_to_globs(paths)).drop("content")
        if paths
        else None
    )


def uris_to_globs(uris: Iterable[str]) -> list[str]:
    """Convert file URIs reported by Spark to the decoded, glob-escaped paths its readers expect."""
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in uris]


def deduplicate_rows(df: DataFrame, table: Table) -> DataFrame:
    """Drop duplicate rows, skipping the shuffle for tables whose extracts have unique keys."""
    return df.distinct() if table.repeats else df


def get_distinct_sales(tables: Tables, *columns: str) -> DataFrame:
    """Return deduplicated sales, selecting only ``id`` and ``columns`` to reduce shuffle size."""
    return tables["car_sales"].select("id", *columns).distinct()


def get_lookup(tables: Tables, kind: str, id_column: str) -> DataFrame:
    """Return the ``lookups`` entries of the given ``kind`` as ``id_column`` and ``name``."""
    lookup_df = tables["lookups"].filter(col("kind") == kind)
    return lookup_df.select(col("id").alias(id_column), "name")


def get_car_ids(tables: Tables) -> DataFrame:
    return tables["cars"].select(col("id").alias("car_id"))


def get_client_ids(tables: Tables) -> DataFrame:
    return tables["client_records"].select(col("id").alias("client_id"))


def get_sale_parent_ids(tables: Tables) -> dict[str, DataFrame]:
    """Return the valid IDs for each foreign key of a sale, keyed by its validity flag's name."""
    return {
        "car_known": get_car_ids(tables),
        "client_known": get_client_ids(tables),
        "dealer_known": tables["dealers"].select("dealer_id"),
    }


def get_dealer_names(tables: Tables) -> DataFrame:
    return tables["dealers"].select("dealer_id", "dealer_name")
