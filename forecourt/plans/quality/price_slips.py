"""Detect price outliers that pass validation but are almost certainly data entry errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from forecourt.operators.frames import prepare_skew_join
from forecourt.operators.ordered import group_sum, running_sum, with_window_measures
from forecourt.sources.tables import Source, get_distinct_sales, open_tables

_COHORT_COLUMNS = ["model", "build_year"]


def find_price_slips(
    spark: SparkSession, source: Source, factor: int = 5, min_cars: int = 5
) -> DataFrame:
    """Find list and sale prices off by at least ``factor`` times, e.g. an extra or missing zero.

    The baseline is the exact median list price per model and build year, for cohorts with at least
    ``min_cars`` cars. For an even count, the lower of the two middle prices is used.
    """
    tables = open_tables(spark, source)
    cars = tables["car_profiles"].withColumn("build_year", year("date_of_production"))
    list_prices = cars.selectExpr(
        "'car_profiles' AS table_name", "car_id AS row_id", *_COHORT_COLUMNS, "price"
    )
    sale_prices = (
        get_distinct_sales(tables, "car_id", "sale_price")
        .join(cars, "car_id")
        .selectExpr("'car_sales'", "id", *_COHORT_COLUMNS, "sale_price")
    )
    price = col("price")
    median_price = col("typical_price")
    return (
        list_prices.union(sale_prices)
        .filter(price > 0)
        .join(
            prepare_skew_join(_compute_median_prices(cars, min_cars)), _COHORT_COLUMNS
        )
        .filter((price >= median_price * factor) | (price * factor <= median_price))
        .select("table_name", "row_id", *_COHORT_COLUMNS, "price", "typical_price")
    )


def _compute_median_prices(cars: DataFrame, min_cars: int) -> DataFrame:
    price_counts = (
        cars.filter("price > 0")
        .dropna(subset=_COHORT_COLUMNS)
        .groupBy(*_COHORT_COLUMNS, "price")
        .count()
    )
    cumulative_counts = with_window_measures(
        price_counts,
        [*_COHORT_COLUMNS, "price"],
        so_far=running_sum(col("count"), _COHORT_COLUMNS),
        in_all=group_sum(col("count"), _COHORT_COLUMNS),
    )
    upper_half = cumulative_counts.filter("2 * so_far >= in_all").filter(
        col("in_all") >= min_cars
    )
    return upper_half.groupBy(*_COHORT_COLUMNS).agg(
        F.min("price").alias("typical_price")
    )
