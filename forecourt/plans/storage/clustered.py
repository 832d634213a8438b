"""Table copies that are bucketed and sorted by a key, as a substitute for an index."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from forecourt.operators.sizing import bounded_tasks
from forecourt.plans.storage.database import (
    create_database,
    validate_database_name,
    resolve_subfolder,
)
from forecourt.schema.tables import DATA_TABLES
from forecourt.session import run_concurrently
from forecourt.sources.scratch import resolve_output_folder
from forecourt.sources.store import Store
from forecourt.sources.tables import Source, Tables, open_tables, deduplicate_rows

LINKS_PER_BUCKET = 8_000_000
MIN_BUCKETS = 4
MAX_BUCKETS = 65_536


@dataclass(frozen=True)
class BucketLayout:
    """Bucketed copies in the output subfolder ``name``, each with a source table and bucket key."""

    name: str
    copies: Mapping[str, tuple[str, str]]
    keeps_null_keys: bool = True

    def write(
        self,
        spark: SparkSession,
        source: Source,
        output_dir: str | None,
        database: str,
        num_buckets: int | None,
        properties: Mapping[str, Any] | None = None,
    ) -> dict[str, DataFrame]:
        """Overwrite the copies, register them in ``database`` and read them back as plain Parquet.

        A bucketed scan would assign a skewed bucket to one task, which full-table jobs must avoid.
        The ``properties`` are committed once all copies are written.
        """
        validate_database_name(database)
        tables = open_tables(spark, source)
        num_buckets = num_buckets or compute_bucket_count(tables)
        store = Store(spark, resolve_output_folder(spark, output_dir, self.name))
        folder = resolve_subfolder(spark, store.root, self.name)

        def write_copy(copy_name: str) -> DataFrame:
            name, key = self.copies[copy_name]
            df = (
                tables[name]
                if self.keeps_null_keys
                else tables[name].dropna(subset=key)
            )
            (
                deduplicate_rows(df, DATA_TABLES[name])
                .withColumn("bucket", pmod(F.hash(key), lit(num_buckets)))
                # Rebalance to limit files per bucket while splitting skewed buckets across tasks.
                .hint("rebalance", "bucket")
                .drop("bucket")
                .write.bucketBy(num_buckets, key)
                .sortBy(key)
                .saveAsTable(
                    f"{database}.{copy_name}",
                    "parquet",
                    "overwrite",
                    path=f"{folder}/{copy_name}",
                )
            )
            return spark.read.schema(self._schema(copy_name)).parquet(
                f"{folder}/{copy_name}"
            )

        store.commit({}, {self._buckets_property: None})
        create_database(spark, database, folder)
        with bounded_tasks(*(tables[name] for name in dict(self.copies.values()))):
            written_copies = run_concurrently(spark, write_copy, self.copies)
        store.commit({}, {self._buckets_property: num_buckets, **(properties or {})})
        return written_copies

    def attach(
        self, spark: SparkSession, output_dir: str, database: str, copy_name: str
    ) -> DataFrame:
        """Register a copy written by any session as a bucketed table in this session's catalog."""
        validate_database_name(database)
        num_buckets = self.buckets(Store(spark, output_dir))
        if not num_buckets:
            raise FileNotFoundError(f"{output_dir} holds no complete {self.name}.")
        (_, key), folder = self.copies[copy_name], resolve_subfolder(
            spark, output_dir, self.name
        )
        create_database(spark, database, folder)
        spark.sql(f"DROP TABLE IF EXISTS {database}.{copy_name}")
        spark.sql(
            f"""CREATE TABLE {database}.{copy_name} ({self._schema(copy_name).toDDL()}) USING parquet
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION :folder""",
            args={"folder": f"{folder}/{copy_name}"},
        )
        return spark.table(f"{database}.{copy_name}")

    def buckets(self, store: Store) -> int | None:
        """Return the bucket count, or None if the copies are missing or incomplete."""
        return store.properties.get(self._buckets_property)

    def _schema(self, copy_name: str) -> StructType:
        """Return the copy's schema. An undeclared key is a string column added by the source."""
        name, key = self.copies[copy_name]
        schema = DATA_TABLES[name].struct
        return schema if key in schema.names else schema.add(key, "string")

    @property
    def _buckets_property(self) -> str:
        return f"{self.name}.buckets"


def compute_bucket_count(tables: Tables) -> int:
    """Return a power-of-two bucket count sized for the largest table, ``car_links``."""
    target_buckets = min(
        max(tables["car_links"].count() / LINKS_PER_BUCKET, MIN_BUCKETS), MAX_BUCKETS
    )
    return 2 ** math.ceil(math.log2(target_buckets))
