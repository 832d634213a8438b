"""A self-contained extract of the database for every dealer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, inline, isnotnull, struct

from forecourt.operators.frames import filter_by_keys, union_all
from forecourt.operators.hot_keys import HotKeys
from forecourt.operators.sizing import bounded_tasks
from forecourt.schema.tables import DATA_TABLES
from forecourt.sources.scratch import materialize, resolve_output_folder, scratch_scope
from forecourt.sources.tables import Source, Tables, open_tables, deduplicate_rows

_FOLDER = "dealer_extracts"

# The dealer whose extract a row belongs to. Stored in the partition path, not in the data files.
_PARTITION_COLUMN = "dealer"

# Tables that may contain duplicates and any number of rows per car.
_ONE_TO_MANY_TABLES = ("car_links", "media", "album_media")

# A car with more than 1 / _NUM_SPLITS of the rows in those tables is salted as a hot key.
_NUM_SPLITS = 1_000


def export_dealer_databases(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export each dealer's stock, sales and referenced rows, excluding other dealers' sales.

    An extract has the dealer's own row, links and sales; their cars with profiles, links, media
    and albums; the clients that any of these reference; and all lookups. Exact duplicates are
    removed and no validation is run. Returns the row counts read back per dealer and table.

    Each extract is a standalone partition, ``dealer_extracts/dealer=<dealer_id>``, and a rerun
    overwrites them all. The files have one struct column per table, and each row populates only
    one of them, so that a small dealer gets one file instead of eleven.
    """
    folder = f"{resolve_output_folder(spark, output_dir, _FOLDER)}/{_FOLDER}"
    tables = open_tables(spark, source)
    with scratch_scope(), bounded_tasks(*(tables[name] for name in DATA_TABLES)):
        stacked_df = union_all(
            df.select(_PARTITION_COLUMN, struct(*DATA_TABLES[name].columns).alias(name))
            for name, df in _build_extracts(tables).items()
        )
        # Rebalance to coalesce small dealers and split large ones across tasks.
        writer = stacked_df.hint("rebalance", _PARTITION_COLUMN).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(
            folder, mode="overwrite", partitionBy=_PARTITION_COLUMN, compression="zstd"
        )
    return (
        spark.read.schema(stacked_df.schema)
        .parquet(folder)
        .groupBy(col(_PARTITION_COLUMN).alias("dealer_id"))
        .agg(*(count(name).alias(name) for name in DATA_TABLES))
        .unpivot("dealer_id", list(DATA_TABLES), "table_name", "row_count")
    )


def read_dealer_extract(spark: SparkSession, output_dir: str, dealer_id: int) -> Tables:
    """Read one dealer's tables from its partition only. They can be the source of any job."""
    stacked_df = spark.read.parquet(
        f"{output_dir}/{_FOLDER}/{_PARTITION_COLUMN}={dealer_id}"
    )
    return {
        name: stacked_df.filter(isnotnull(name)).select(f"{name}.*")
        for name in DATA_TABLES
    }


def _build_extracts(tables: Tables) -> dict[str, DataFrame]:
    """Return each table's distinct rows, once for every dealer whose extract includes them."""
    deduplicated = {
        name: deduplicate_rows(tables[name], table)
        for name, table in DATA_TABLES.items()
    }
    dealer_ids = deduplicated["dealers"].select("dealer_id")

    def assign_to_dealers(df: DataFrame) -> DataFrame:
        return filter_by_keys(df, dealer_ids).withColumn(
            _PARTITION_COLUMN, col("dealer_id")
        )

    def get_referenced_ids(column: str, *dfs: DataFrame) -> DataFrame:
        ids = union_all(df.select(_PARTITION_COLUMN, column) for df in dfs)
        return materialize(ids.filter(isnotnull(column)).distinct())

    extracts = {
        name: assign_to_dealers(deduplicated[name])
        for name in ("dealers", "cars_dealers", "car_sales")
    }
    sales = assign_to_dealers(tables["car_sales"])
    dealer_cars = get_referenced_ids(
        "car_id", assign_to_dealers(tables["cars_dealers"]), sales
    )
    extracts["cars"] = deduplicated["cars"].join(
        dealer_cars.toDF(_PARTITION_COLUMN, "id"), "id"
    )
    for name in ("car_profiles", "photo_albums"):
        extracts[name] = deduplicated[name].join(dealer_cars, "car_id")

    # Duplicates share a car id and salt, so one shuffle serves both deduplication and the join.
    hot_keys = HotKeys.of(
        union_all(tables[name].select("car_id") for name in _ONE_TO_MANY_TABLES),
        _NUM_SPLITS,
    )
    salted_cars = dealer_cars.withColumn("part", hot_keys.every_part("car_id"))
    join_keys = ["car_id", "part"]
    for name in _ONE_TO_MANY_TABLES:
        salted_df = tables[name].withColumn(
            "part", hot_keys.own_part("car_id", *DATA_TABLES[name].columns)
        )
        extracts[name] = (
            salted_df.repartition(*join_keys)
            .distinct()
            .join(salted_cars.hint("merge"), join_keys)
        )
    for name, column in (("photo_albums", "album_id"), ("media", "media_id")):
        ids = (
            tables[name]
            .join(dealer_cars, "car_id")
            .select(_PARTITION_COLUMN, col("id").alias(column))
        )
        extracts["album_media"] = filter_by_keys(extracts["album_media"], ids)

    dealer_clients = get_referenced_ids(
        "client_id", sales, tables["car_links"].join(dealer_cars, "car_id")
    )
    extracts["client_records"] = deduplicated["client_records"].join(
        dealer_clients.toDF(_PARTITION_COLUMN, "id"), "id"
    )
    # Lookups are a fixed set of about a hundred rows, so they fit in a single array.
    all_lookups = deduplicated["lookups"].agg(collect_list(struct("*"))).scalar()
    extracts["lookups"] = (
        dealer_ids.toDF(_PARTITION_COLUMN)
        .withColumn("all", all_lookups)
        .select(_PARTITION_COLUMN, inline("all"))
    )
    return extracts
