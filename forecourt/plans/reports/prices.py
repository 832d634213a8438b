"""List price reports: by body type, against the overall mean, and against comparable sales."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    lit,
    nullif,
    pmod,
    unix_date,
)

from forecourt.functions.money import exact_mean, rounded_ratio
from forecourt.operators.frames import prepare_skew_join, union_all
from forecourt.plans.reports.stock import get_unsold_profiles
from forecourt.sources.tables import Source, get_distinct_sales, open_tables


def price_by_bodywork(spark: SparkSession, source: Source) -> DataFrame:
    """Count the cars and average their list price per body type, highest average first."""
    return (
        open_tables(spark, source)["car_profiles"]
        .groupBy("bodywork")
        .agg(count("*").alias("cars_count"), exact_mean("price").alias("average_price"))
        .orderBy(desc("average_price"), "bodywork")
    )


def cars_above_average(spark: SparkSession, source: Source) -> DataFrame:
    """List the cars priced above the exact mean of all list prices, highest price first."""
    above_average = _filter_above_overall_mean(
        open_tables(spark, source)["car_profiles"]
    )
    return above_average.select("car_id", "model", "price")


def model_prices_above_average(spark: SparkSession, source: Source) -> DataFrame:
    """List the model and price of each car above the overall mean, omitting the car ID."""
    above_average = _filter_above_overall_mean(
        open_tables(spark, source)["car_profiles"]
    )
    return above_average.select("model", "price")


def comparable_sales(
    spark: SparkSession, source: Source, max_days_apart: int = 180
) -> DataFrame:
    """Value each unsold car at the mean sale price of cars of its model, category and age.

    To avoid a range join between cars and sales, both are aggregated by production date. A window
    over those dates, with at most one row per day, sums the sales within +/- ``max_days_apart``.
    """
    tables = open_tables(spark, source)
    cohort_cols = ["model", "category", "date_of_production"]
    unsold = get_unsold_profiles(tables)
    sold = (
        get_distinct_sales(tables, "car_id", "sale_price")
        .filter("sale_price > 0")
        .join(tables["car_profiles"], "car_id")
    )
    cohort_totals = (
        union_all(
            [
                sold.select(*cohort_cols, "sale_price"),
                tables["car_profiles"].select(*cohort_cols),
            ]
        )
        .dropna(subset=cohort_cols)
        .groupBy(*cohort_cols)
        .agg(count("sale_price").alias("sales"), F.sum("sale_price").alias("revenue"))
    )
    comparables = cohort_totals.select(
        *cohort_cols,
        _centered_rolling_sum("sales", max_days_apart).alias("sales"),
        _centered_rolling_sum("revenue", max_days_apart).alias("revenue"),
    ).withColumn("comparable_price", rounded_ratio(col("revenue"), col("sales")))
    return unsold.join(prepare_skew_join(comparables), cohort_cols, "left").select(
        "car_id",
        "model",
        "price",
        coalesce("sales", lit(0)).alias("comparable_count"),
        "comparable_price",
        (col("price") - col("comparable_price")).alias("price_gap"),
    )


def _filter_above_overall_mean(profiles: DataFrame) -> DataFrame:
    """Keep the cars priced above the mean. Prices are whole cents, so flooring the mean is safe."""
    total_cents = F.sum("price") * 100
    car_count = nullif(count("price"), lit(0))
    mean_cents = call_function(
        "div", total_cents - pmod(total_cents, car_count), car_count
    )
    threshold = profiles.select((mean_cents * Decimal("0.01")).cast("decimal(12,2)"))
    # Adding car_id to the sort key lets range partitioning split a price that many cars share.
    return profiles.filter(col("price") > threshold.scalar()).orderBy(
        desc("price"), "car_id"
    )


def _centered_rolling_sum(column: str, days: int) -> Column:
    """Sum ``column`` over the production dates within +/- ``days`` of each row.

    Uses the difference of two running sums because Spark recomputes a sliding frame for every row.
    """
    date_window = Window.partitionBy("model", "category").orderBy(
        unix_date("date_of_production")
    )

    def running_sum(offset: int) -> Column:
        frame = date_window.rangeBetween(Window.unboundedPreceding, offset)
        return coalesce(F.sum(column).over(frame), lit(0))

    return running_sum(days) - running_sum(-days - 1)
