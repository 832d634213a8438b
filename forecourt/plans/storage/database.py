"""Publish the dealer database to the Spark catalog for SQL queries."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from forecourt.operators.frames import row_counts
from forecourt.schema.model import Table
from forecourt.schema.tables import CAR_LINKS, DATA_TABLES, LOOKUPS
from forecourt.session import run_concurrently
from forecourt.sources.files import SharedPath
from forecourt.sources.scratch import resolve_output_folder
from forecourt.sources.store import Store
from forecourt.sources.tables import Source, Tables, open_tables, deduplicate_rows

_FOLDER = "database_tables"
_COMPLETE_PROPERTY = "database_tables.complete"


@dataclass(frozen=True)
class PublishedTable:
    """A catalog table that selects ``columns`` from a landed table, filtered by ``condition``."""

    landed: Table
    columns: tuple[str, ...]
    description: str
    condition: str = "true"

    @property
    def struct(self) -> StructType:
        fields = map(self.landed.field, self.columns)
        return StructType(
            [
                StructField(f.name, f.type, metadata={"comment": f.description})
                for f in fields
            ]
        )

    def rows(self, tables: Tables) -> DataFrame:
        filtered_df = tables[self.landed.name].filter(self.condition)
        return deduplicate_rows(filtered_df, self.landed).select(*self.columns)


# Nine tables are published as landed. The two stacked tables are each split into three.
PUBLISHED_TABLES = {
    **{
        table.name: PublishedTable(table, tuple(table.columns), table.description)
        for table in DATA_TABLES.values()
        if table not in (LOOKUPS, CAR_LINKS)
    },
    "services": PublishedTable(
        LOOKUPS, ("id", "name"), "The jobs that workshops offer.", "kind = 'services'"
    ),
    "features": PublishedTable(
        LOOKUPS, ("id", "name"), "The equipment options of cars.", "kind = 'features'"
    ),
    "media_types": PublishedTable(
        LOOKUPS,
        ("id", "name", "created_at", "updated_at"),
        "The sorts of files kept for cars.",
        "kind = 'media_types'",
    ),
    "cars_services": PublishedTable(
        CAR_LINKS,
        ("car_id", "service_id", "created_at"),
        "Which cars had which workshop services.",
        "service_id IS NOT NULL",
    ),
    "cars_features": PublishedTable(
        CAR_LINKS,
        ("car_id", "feature_id"),
        "Which cars are fitted with which options.",
        "feature_id IS NOT NULL",
    ),
    "cars_clients": PublishedTable(
        CAR_LINKS,
        ("car_id", "client_id", "created_at", "updated_at"),
        "Which clients own or use which cars.",
        "client_id IS NOT NULL",
    ),
}


def rebuild_database(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    database: str = "dealership",
) -> DataFrame:
    """Drop and recreate ``database`` with its 15 typed, documented tables, and return row counts.

    Exact duplicates are removed and no other rule is applied. Files are written to the subfolder
    ``database_tables`` and overwritten on a rerun. The database is dropped before the write to
    prevent inconsistent reads. Use ``attach_database`` to register it in another session.
    """
    validate_database_name(database)
    tables = open_tables(spark, source)
    store = Store(spark, resolve_output_folder(spark, output_dir, database))

    def write_table(name: str) -> None:
        df = PUBLISHED_TABLES[name].rows(tables)
        df.write.parquet(f"{store.root}/{_FOLDER}/{name}", mode="overwrite")

    store.commit({}, {_COMPLETE_PROPERTY: False})
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    run_concurrently(spark, write_table, PUBLISHED_TABLES)
    store.commit({}, {_COMPLETE_PROPERTY: True})
    return row_counts(attach_database(spark, store.root, database), "table_name")


def attach_database(
    spark: SparkSession, output_dir: str, database: str = "dealership"
) -> Tables:
    """Register the tables written by ``rebuild_database`` in a catalog that does not have them."""
    validate_database_name(database)
    if not Store(spark, output_dir).properties.get(_COMPLETE_PROPERTY):
        raise FileNotFoundError(f"{output_dir} holds no complete database.")
    folder = resolve_subfolder(spark, output_dir, _FOLDER)

    def register_table(name: str) -> DataFrame:
        table = PUBLISHED_TABLES[name]
        return spark.catalog.createTable(
            f"{database}.{name}",
            f"{folder}/{name}",
            "parquet",
            table.struct,
            table.description,
        )

    create_database(spark, database, folder)
    return run_concurrently(spark, register_table, PUBLISHED_TABLES)


def validate_database_name(database: str) -> None:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
        raise ValueError(
            f"A database name has only letters, digits and underscores: {database!r}"
        )


def resolve_subfolder(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return a fully qualified path, as the catalog resolves relative ones in its warehouse."""
    return str(SharedPath(spark, f"{output_dir}/{name}"))


def create_database(spark: SparkSession, database: str, folder: str) -> None:
    """Create the database if it does not exist. Table files are stored outside its location."""
    statement = f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :folder"
    spark.sql(statement, args={"folder": f"{folder}/_database"})
