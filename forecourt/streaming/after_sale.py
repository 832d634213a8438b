"""Join the sales and service streams to find cars serviced soon after their sale."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from forecourt.functions.timestamps import SECONDS_PER_DAY, period_number, within_days
from forecourt.operators.hot_keys import HotKeys
from forecourt.sources.scratch import resolve_output_folder
from forecourt.sources.store import Append, Store
from forecourt.sources.tables import open_tables
from forecourt.streaming.runner import (
    read_stream,
    write_stream_to_store,
    deduplicate_for_join,
)

WINDOW_DAYS = 90
MATCHES_TABLE = "after_sale_services"

_HOT_CARS_PROPERTY = f"{MATCHES_TABLE}.hot_cars"

# Salted keys are hash-partitioned, so an even load requires many salts per task.
_SALTS_PER_TASK = 16


def stream_after_sale_services(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append each service done within 90 days of its car's sale to ``after_sale_services``.

    Either stream can be arbitrarily late, so both stay in join state, keyed by car and period.
    Hot keys, such as the house car, are detected when the stream first starts. Their services are
    salted and their sales are replicated across all salts.
    """
    store = Store(
        spark, resolve_output_folder(spark, output_dir, "stream_after_sale_services")
    )
    if _HOT_CARS_PROPERTY not in store.properties:
        num_salts = _SALTS_PER_TASK * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        serviced_cars_df = _select_service_events(
            open_tables(spark, source)["car_links"]
        ).select("car_id")
        store.commit(
            {}, {_HOT_CARS_PROPERTY: asdict(HotKeys.of(serviced_cars_df, num_salts))}
        )
    hot_cars = HotKeys(**store.properties[_HOT_CARS_PROPERTY])
    window_seconds = WINDOW_DAYS * SECONDS_PER_DAY

    services_df = deduplicate_for_join(
        _select_service_events(read_stream(spark, source, "car_links"))
    ).withColumns(
        {
            "period": period_number("serviced_at", window_seconds),
            "part": hot_cars.own_part("car_id", "service_id", "serviced_at"),
        }
    )
    valid_sales_df = read_stream(spark, source, "car_sales").dropna(
        subset=["car_id", "sold_at"]
    )
    sale_period = period_number("sold_at", window_seconds)
    sales_df = (
        deduplicate_for_join(
            valid_sales_df.selectExpr("id AS sale_id", "car_id", "dealer_id", "sold_at")
        )
        .withColumn("period", explode(array(sale_period, sale_period + 1)))
        .withColumn("part", hot_cars.every_part("car_id"))
    )
    matches_df = (
        sales_df.join(services_df, ["car_id", "period", "part"])
        .filter(within_days("sold_at", "serviced_at", WINDOW_DAYS))
        .select(
            "sale_id", "service_id", "serviced_at", "car_id", "dealer_id", "sold_at"
        )
    )
    write_stream_to_store(
        matches_df,
        store,
        MATCHES_TABLE,
        lambda df: {MATCHES_TABLE: Append(df)},
        interval,
        "append",
    )
    return store[MATCHES_TABLE]


def _select_service_events(links_df: DataFrame) -> DataFrame:
    return links_df.selectExpr(
        "car_id", "service_id", "created_at AS serviced_at"
    ).dropna()
