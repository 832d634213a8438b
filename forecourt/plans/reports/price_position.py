"""Reports that rank each car's list price within its model.

Model is a low-cardinality, skewed key (one model may hold a third of all cars), so no window is
partitioned by model alone. Exact reports scan range partitions of the price order; approximate
reports use quantile sketches.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, percentile_approx

from forecourt.functions.money import rounded_ratio
from forecourt.operators.frames import prepare_skew_join
from forecourt.operators.ordered import (
    group_sum,
    row_position,
    previous_value,
    running_sum,
    with_window_measures,
)
from forecourt.sources.tables import Source, Tables, open_tables

TOP_DECILE = Decimal("0.90")

# The relative rank error of the approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def model_price_analytics(spark: SparkSession, source: Source) -> DataFrame:
    """Report each car's price rank and its difference from the model mean and the previous price.

    ``previous_price`` is that of the preceding car by price, not an earlier price of this car.
    ``price_row_number`` starts at the most expensive car, and ``price_percentile`` is the share of
    the model's other cars that are cheaper. Cars with a null model or price are excluded.
    """
    return build_analytics_report(compute_price_positions(open_tables(spark, source)))


def top_decile_cars(
    spark: SparkSession, source: Source, min_percentile: Decimal = TOP_DECILE
) -> DataFrame:
    """List the cars priced above their model's mean and ranked at or above ``min_percentile``.

    Tied cars share the lowest percentile, so a large tie at the top may leave a model without rows.
    Only the distinct prices are ranked, and the few that qualify are joined back to their cars.
    """
    tables = open_tables(spark, source)
    order_cols = ["model", "price"]
    model_key = ["model"]
    tied_cars = col("tied_cars")
    price_counts = (
        _get_priced_cars(tables).groupBy(*order_cols).agg(count("*").alias("tied_cars"))
    )
    ranked = with_window_measures(
        price_counts,
        order_cols,
        cars_so_far=running_sum(tied_cars, model_key),
        model_cars=group_sum(tied_cars, model_key),
        model_total=group_sum(tied_cars * col("price"), model_key),
    ).withColumn("cheaper_cars", col("cars_so_far") - tied_cars)
    # The report's filter is pushed down to the ranked prices, so only top cars reach the VIN join.
    ranked_cars = _with_vin(tables["car_profiles"].join(ranked, order_cols), tables)
    return build_top_decile_report(ranked_cars, min_percentile)


def approx_top_decile_cars(spark: SparkSession, source: Source) -> DataFrame:
    """List the cars above their model's mean and approximate 90th percentile, without sorting."""
    cars = _get_priced_cars(open_tables(spark, source))
    model_stats = cars.groupBy("model").agg(
        count("*").alias("model_cars"),
        F.sum("price").alias("model_total"),
        percentile_approx("price", float(TOP_DECILE), QUANTILE_ACCURACY).alias(
            "cutoff"
        ),
    )
    return (
        cars.join(prepare_skew_join(model_stats), "model")
        .filter((col("price") > col("cutoff")) & (_scaled_price_deviation() > 0))
        .select("car_id", "vin", "model", "price")
    )


def approx_model_price_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each model's p10, p50 and p90 list price using a bounded-size quantile sketch."""
    return (
        open_tables(spark, source)["car_profiles"]
        .filter("model IS NOT NULL AND price IS NOT NULL")
        .groupBy("model")
        .agg(
            count("*").alias("cars_count"),
            percentile_approx("price", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias(
                "band"
            ),
        )
        .selectExpr(
            "model", "cars_count", "band[0] AS p10", "band[1] AS p50", "band[2] AS p90"
        )
    )


def compute_price_positions(tables: Tables) -> DataFrame:
    """Return each priced car with the unrounded counts and sums used by both exact reports."""
    order_cols = ["model", "price", "car_id"]
    model_key = ["model"]
    tie_key = ["model", "price"]
    price, one = col("price"), lit(1)
    return with_window_measures(
        _get_priced_cars(tables),
        order_cols,
        place=row_position(model_key),
        running_total=running_sum(price, model_key),
        previous_price=previous_value(price, model_key),
        model_cars=group_sum(one, model_key),
        model_total=group_sum(price, model_key),
        place_in_tie=row_position(tie_key),
        tied_cars=group_sum(one, tie_key),
    ).withColumn("cheaper_cars", col("place") - col("place_in_tie"))


def build_analytics_report(positions: DataFrame) -> DataFrame:
    model_cars = col("model_cars")
    higher_priced_cars = model_cars - col("cheaper_cars") - col("tied_cars")
    return _sort_for_report(positions).select(
        "car_id",
        "vin",
        "model",
        "date_of_production",
        "price",
        _model_avg_price().alias("model_avg_price"),
        rounded_ratio(_scaled_price_deviation(), model_cars, precision=13).alias(
            "price_deviation"
        ),
        "previous_price",
        (col("price") - col("previous_price")).alias("price_diff"),
        rounded_ratio(col("running_total"), col("place")).alias("running_avg_price"),
        (higher_priced_cars + col("place_in_tie")).alias("price_row_number"),
        _percent_rank().alias("price_percentile"),
    )


def build_top_decile_report(
    positions: DataFrame, min_percentile: Decimal = TOP_DECILE
) -> DataFrame:
    meets_percentile = col("cheaper_cars") >= (col("model_cars") - 1) * min_percentile
    percent_above = rounded_ratio(
        _scaled_price_deviation() * 100, col("model_total"), precision=20
    )
    return _sort_for_report(
        positions.filter(meets_percentile & (_scaled_price_deviation() > 0))
    ).select(
        "car_id",
        "vin",
        "model",
        "price",
        _model_avg_price().alias("model_avg_price"),
        _percent_rank().alias("price_percentile"),
        percent_above.alias("above_average_percent"),
    )


def _get_priced_cars(tables: Tables) -> DataFrame:
    priced_profiles = tables["car_profiles"].filter(
        "model IS NOT NULL AND price IS NOT NULL"
    )
    return _with_vin(priced_profiles, tables).select(
        "car_id", "vin", "model", "date_of_production", "price"
    )


def _with_vin(profiles: DataFrame, tables: Tables) -> DataFrame:
    return profiles.join(tables["cars"].withColumnRenamed("id", "car_id"), "car_id")


def _sort_for_report(cars: DataFrame) -> DataFrame:
    return cars.orderBy("model", desc("price"), "car_id")


def _scaled_price_deviation() -> Column:
    """Return (price - model mean) times the model's car count, avoiding division to stay exact."""
    return col("price") * col("model_cars") - col("model_total")


def _model_avg_price() -> Column:
    return rounded_ratio(col("model_total"), col("model_cars"))


def _percent_rank() -> Column:
    other_cars = greatest(col("model_cars") - 1, lit(1))
    return rounded_ratio(col("cheaper_cars"), other_cars, precision=5, scale=4)
