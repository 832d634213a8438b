"""Bucketed table copies for lookups by foreign keys other than car ID, such as sales by dealer."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from forecourt.operators.frames import union_all
from forecourt.operators.sizing import bounded_tasks
from forecourt.plans.storage.clustered import BucketLayout
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import Source

DATABASE = "dealership_paths"

ACCESS_PATHS = (
    ("car_sales", "dealer_id"),
    ("car_sales", "client_id"),
    ("cars_dealers", "dealer_id"),
    ("car_links", "client_id"),
    ("car_links", "service_id"),
    ("car_links", "feature_id"),
    ("media", "media_type_id"),
    ("album_media", "media_id"),
)
_LAYOUT = BucketLayout(
    "access_paths",
    {"_by_".join(path): path for path in ACCESS_PATHS},
    keeps_null_keys=False,
)


def write_access_paths(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    database: str = DATABASE,
    buckets: int | None = None,
) -> DataFrame:
    """Write copies of the sales, stock, link and media tables bucketed by each lookup key.

    Each access path is a table ``<table>_by_<column>`` in ``database``, which ``fetch_rows`` can
    read from any session. A rerun overwrites the copies. Returns the row count and distinct car
    count per access path and key value, computed from the written copies.
    """
    bucketed_tables = _LAYOUT.write(spark, source, output_dir, database, buckets)
    keyed_rows = union_all(
        bucketed_tables[copy_name].select(
            lit(table_name).alias("table_name"),
            lit(key_column).alias("key_column"),
            col(key_column).alias("key_value"),
            "car_id",
        )
        for copy_name, (table_name, key_column) in _LAYOUT.copies.items()
    )
    counts = keyed_rows.groupBy("table_name", "key_column", "key_value").agg(
        count("*").alias("row_count"), count_distinct("car_id").alias("cars_count")
    )
    with bounded_tasks(*bucketed_tables.values()):
        return materialize(counts)


def fetch_rows(
    spark: SparkSession,
    output_dir: str,
    table_name: str,
    key_column: str,
    values: Collection[int],
    database: str = DATABASE,
) -> DataFrame:
    """Return the table's rows whose ``key_column`` is in ``values``, using bucket pruning."""
    bucketed_table = _LAYOUT.attach(
        spark, output_dir, database, f"{table_name}_by_{key_column}"
    )
    return bucketed_table.filter(col(key_column).isin(list(values)))
