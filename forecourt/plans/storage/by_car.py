"""The ``cars`` table and its child tables, bucketed and sorted by car, with hot keys salted.

Rows are bucketed by the salted key ``car_part``, such as ``17/0``. Most cars have a single salt.
A hot car that would skew its bucket, like the house car, has many, and its row in ``cars`` is
replicated for each salt. Joins with ``cars`` therefore avoid both a shuffle and skewed tasks.
"""

from collections.abc import Collection
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from forecourt.operators.frames import union_all
from forecourt.operators.hot_keys import HotKeys
from forecourt.plans.storage.clustered import BucketLayout, compute_bucket_count
from forecourt.schema.tables import DATA_TABLES
from forecourt.sources.scratch import resolve_output_folder
from forecourt.sources.store import Store
from forecourt.sources.tables import Source, Tables, open_tables

DATABASE = "dealership_by_car"

# Maps each bucketed table to the output column that holds its row count per car.
_COUNT_COLUMNS = {
    "cars": "car_rows",
    "cars_dealers": "dealer_rows",
    "car_links": "link_rows",
    "media": "media_rows",
    "photo_albums": "album_rows",
    "album_media": "album_entry_rows",
}
_LAYOUT = BucketLayout(
    "tables_by_car", {name: (name, "car_part") for name in _COUNT_COLUMNS}
)
_HOT_CARS_PROPERTY = "tables_by_car.hot_cars"

# A salted key holds at most 1 / _SALTS_PER_BUCKET of an average bucket's rows.
_SALTS_PER_BUCKET = 8


@dataclass(frozen=True)
class TablesByCar:
    """Reader for the bucketed tables in ``stored`` that hides the salting from callers."""

    stored: Tables
    hot_cars: HotKeys

    def rows(self, name: str, cars: Collection[int] | None = None) -> DataFrame:
        """Return a table's rows, optionally filtered to ``cars`` using bucket pruning."""
        df = self._of_cars(name, cars)
        return df.filter("endswith(car_part, '/0')" if name == "cars" else "true").drop(
            "car_part"
        )

    def with_cars(self, name: str, cars: Collection[int] | None = None) -> DataFrame:
        """Inner join a table to the cars table to add ``vin`` and ``pts``, without a shuffle."""
        car_identifiers = self._of_cars("cars", cars).drop("id")
        return (
            self._of_cars(name, cars).join(car_identifiers, "car_part").drop("car_part")
        )

    def _of_cars(self, name: str, cars: Collection[int] | None) -> DataFrame:
        if cars is None:
            return self.stored[name]
        salted_keys = [
            f"{car_id}/{salt}"
            for car_id in cars
            for salt in range(self.hot_cars.count(car_id))
        ]
        return self.stored[name].filter(col("car_part").isin(salted_keys))


def write_tables_by_car(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    database: str = DATABASE,
    buckets: int | None = None,
) -> DataFrame:
    """Write the six car tables to ``database`` bucketed by car, and return row counts per car.

    Hot cars are detected with a sketch and salted across several buckets.
    ``buckets`` defaults to a power of two sized for the largest table. A rerun overwrites the
    copies. Use ``attach_tables_by_car`` to register them in another session.
    """
    bucketed_tables = _write(spark, source, output_dir, database, buckets)
    row_indicators = [
        df.select(
            col(_get_car_id_column(name)).alias("car_id"),
            lit(1).alias(_COUNT_COLUMNS[name]),
        )
        for name, df in bucketed_tables.items()
    ]
    return (
        union_all(row_indicators)
        .groupBy("car_id")
        .agg(*(count(column).alias(column) for column in _COUNT_COLUMNS.values()))
        .filter("car_rows > 0")
        .drop("car_rows")
    )


def vehicle_service_records(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    database: str = "workshop",
) -> DataFrame:
    """List every workshop service with its car's VIN and title number (PTS).

    Joins the car-bucketed tables in ``output_dir``, writing them first if they do not exist.
    """
    folder = resolve_output_folder(spark, output_dir, _LAYOUT.name)
    if not _LAYOUT.buckets(Store(spark, folder)):
        _write(spark, source, folder, database, buckets=None)
    links = attach_tables_by_car(spark, folder, database).with_cars("car_links")
    return links.filter("service_id IS NOT NULL").selectExpr(
        "car_id", "vin", "pts", "service_id", "created_at AS serviced_at"
    )


def attach_tables_by_car(
    spark: SparkSession, output_dir: str, database: str = DATABASE
) -> TablesByCar:
    """Register the tables written by ``write_tables_by_car`` in ``database`` and return them."""
    bucketed_tables = {
        name: _LAYOUT.attach(spark, output_dir, database, name)
        for name in _LAYOUT.copies
    }
    return TablesByCar(
        bucketed_tables,
        HotKeys(**Store(spark, output_dir).properties[_HOT_CARS_PROPERTY]),
    )


def _write(
    spark: SparkSession,
    source: Source,
    output_dir: str | None,
    database: str,
    buckets: int | None,
) -> Tables:
    tables = open_tables(spark, source)
    buckets = buckets or compute_bucket_count(tables)
    child_keys = union_all(
        tables[name].select("car_id") for name in _COUNT_COLUMNS if name != "cars"
    )
    hot_cars = HotKeys.of(child_keys, buckets * _SALTS_PER_BUCKET)

    def with_salted_key(name: str) -> DataFrame:
        car_id_col = _get_car_id_column(name)
        key_cols = DATA_TABLES[name].key
        salt = (
            hot_cars.every_part(car_id_col)
            if name == "cars"
            else hot_cars.own_part(car_id_col, *key_cols)
        )
        # Rows with a null car ID never match in a join, so they can go in any bucket.
        salted_key = expr(
            f"nvl({car_id_col} || '/' || part, string(hash({', '.join(key_cols)})))"
        )
        return (
            tables[name]
            .withColumn("part", salt)
            .withColumn("car_part", salted_key)
            .drop("part")
        )

    salted_tables = {name: with_salted_key(name) for name in _COUNT_COLUMNS}
    return _LAYOUT.write(
        spark,
        salted_tables,
        output_dir,
        database,
        buckets,
        {_HOT_CARS_PROPERTY: asdict(hot_cars)},
    )


def _get_car_id_column(name: str) -> str:
    return "id" if name == "cars" else "car_id"
