"""Monthly sales forecasts per car model.

A single model's monthly sales are too noisy to estimate seasonality or trend, so both are pooled
across all models. Each forecast is the product of the dealer network's expected annual sales, the
month's share of annual sales, and the model's share of network sales.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    make_date,
    try_divide,
    when,
)

from forecourt.functions.timestamps import utc_midnight, utc_month
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import Source, get_distinct_sales, open_tables

# Exponential decay per year, applied to past sales when computing the month and model shares.
_YEARLY_DECAY = 0.7


def forecast_model_sales(
    spark: SparkSession,
    source: Source,
    year: int = 2025,
    min_growth: float = 0.8,
    max_growth: float = 1.15,
) -> DataFrame:
    """Forecast each model's sales for every UTC month of ``year``, using only earlier sales.

    The previous year's growth factor is clamped to [``min_growth``, ``max_growth``] and
    extrapolated. ``actual_sales`` holds the sales recorded so far for each forecast month.
    """
    tables = open_tables(spark, source)
    monthly_sales = materialize(
        get_distinct_sales(tables, "car_id", "sold_at")
        .join(tables["car_profiles"], "car_id")
        .filter("sold_at IS NOT NULL AND model IS NOT NULL")
        .groupBy("model", utc_month("sold_at").alias("month"))
        .agg(count("*").alias("sales"))
    )
    history = (
        monthly_sales.withColumn("years_ago", year - F.year("month"))
        .filter("years_ago > 0")
        .withColumn("weight", col("sales") * F.pow(_YEARLY_DECAY, "years_ago"))
    )
    share = try_divide(col("weight"), history.select(F.sum("weight")).scalar())
    model_weights = history.groupBy("model").agg(F.sum("weight").alias("weight"))
    forecast_month = make_date(lit(year), F.month("month"), lit(1)).alias("month")
    month_weights = history.groupBy(forecast_month).agg(F.sum("weight").alias("weight"))

    months = explode(lit([date(year, month, 1) for month in range(1, 13)])).alias(
        "month"
    )
    annual_total = _forecast_annual_total(history, lit(min_growth), lit(max_growth))
    forecast = annual_total * col("month_share") * col("model_share")
    return (
        model_weights.select("model", share.alias("model_share"), months)
        .join(
            month_weights.select("month", share.alias("month_share")), "month", "left"
        )
        .join(monthly_sales, ["model", "month"], "left")
        .select(
            "model",
            utc_midnight("month").alias("month"),
            coalesce("sales", lit(0)).alias("actual_sales"),
            coalesce(forecast, lit(0.0)).alias("forecast_sales"),
        )
    )


def _forecast_annual_total(
    history: DataFrame, min_growth: Column, max_growth: Column
) -> Column:
    latest_total, prior_total = (
        F.sum(when(col("years_ago") == lag, col("sales"))) for lag in (1, 2)
    )
    growth = greatest(
        min_growth, least(coalesce(latest_total / prior_total, lit(1.0)), max_growth)
    )
    return history.select(latest_total * growth).scalar()
