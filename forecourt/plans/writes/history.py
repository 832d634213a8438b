"""List price history (SCD Type 2), preserving prices that in-place updates would overwrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from forecourt.operators.frames import union_all
from forecourt.operators.ordered import (
    next_value,
    row_position,
    previous_value,
    with_window_measures,
)
from forecourt.plans.writes.requests import REQUEST_ORDER, parse_price_updates
from forecourt.sources.scratch import resolve_output_folder, scratch_scope
from forecourt.sources.store import Store
from forecourt.sources.tables import Source, Tables, open_tables


def profile_price_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Build and store each car's list price history as versioned validity periods.

    Version 1 is the stored price, with an unknown (null) ``valid_from``. Each requested price that
    differs from the previous one starts a new version. The latest version has a null ``valid_to``.
    """
    store = Store(
        spark, resolve_output_folder(spark, output_dir, "profile_price_history")
    )
    with scratch_scope():
        store.commit(
            {"profile_price_history": _build_price_periods(open_tables(spark, source))}
        )
    return store["profile_price_history"]


def _build_price_periods(tables: Tables) -> DataFrame:
    order_by = ["car_id", *REQUEST_ORDER]
    partition_by = ["car_id"]
    price = col("price")
    profiles = tables["car_profiles"].select("car_id", "price")
    price_updates = (
        parse_price_updates(tables["write_requests"])
        .filter("fault IS NULL AND price IS NOT NULL")
        .select(*order_by, "price")
        .distinct()
        .join(profiles.withColumnRenamed("price", "stored_price"), "car_id")
    )
    price_changes = with_window_measures(
        price_updates, order_by, before=previous_value(price, partition_by)
    ).filter(~price.eqNullSafe(coalesce("before", "stored_price")))
    periods = with_window_measures(
        price_changes,
        order_by,
        place=row_position(partition_by),
        until=next_value(col("requested_at"), partition_by),
    )
    later_versions = periods.selectExpr(
        "car_id",
        "place + 1 AS version",
        "price",
        "requested_at AS valid_from",
        "until AS valid_to",
    )
    first_changes = periods.groupBy("car_id").agg(
        F.min("requested_at").alias("valid_to")
    )
    first_versions = profiles.withColumn("version", lit(1)).join(
        first_changes, "car_id", "left"
    )
    return union_all([later_versions, first_versions])
