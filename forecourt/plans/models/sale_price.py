"""Sale price prediction from a car's attributes and options."""

import math
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, exp, expr, greatest, least, lit, log

from forecourt.operators.frames import prepare_skew_join
from forecourt.plans.models.pipelines import (
    FeatureLimits,
    add_car_features,
    build_feature_stages,
    fit,
    load_credible,
    load_model,
    save_model,
)
from forecourt.plans.reports.equipment import collect_car_equipment
from forecourt.sources.tables import Source, Tables, get_distinct_sales, open_tables

MODEL_NAME = "sale_price_model"
CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)

_NUMERIC_FEATURES = ("age", "year", "litres")
_LOG_PRICE_RANGE = (math.log(0.01), math.log(1e10))


def predict_sale_price(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
    max_age: int = FeatureLimits.max_age,
    max_volume: int = FeatureLimits.max_volume,
) -> DataFrame:
    """Train on sales before ``cutoff``, save the model, and predict prices for later sales.

    Age and options affect price multiplicatively, so the model is a ridge regression on log price.
    This also dampens occasional 10x data entry errors. The list price is deliberately excluded.
    Ages above ``max_age`` years and engine volumes above ``max_volume`` cc are treated as missing.
    """
    limits = FeatureLimits(max_age, max_volume)
    sales = _build_sale_features(open_tables(spark, source), limits)
    train_df = sales.filter(col("sold_at") < cutoff).select(
        "traits", *_NUMERIC_FEATURES, log("sale_price").alias("label")
    )
    regressor = LinearRegression(solver="l-bfgs", regParam=0.001, maxIter=50)
    model = fit([*build_feature_stages(_NUMERIC_FEATURES), regressor], train_df)
    save_model(spark, model, output_dir, MODEL_NAME, limits)
    return _score(model, sales, cutoff)


def score_sale_price(
    spark: SparkSession, source: Source, model_dir: str, since: datetime = CUTOFF
) -> DataFrame:
    """Score sales from ``since`` onwards with the model saved by ``predict_sale_price``."""
    sales = _build_sale_features(
        open_tables(spark, source), load_credible(spark, model_dir, MODEL_NAME)
    )
    return _score(load_model(spark, model_dir, MODEL_NAME), sales, since)


def _build_sale_features(tables: Tables, limits: FeatureLimits) -> DataFrame:
    cars = prepare_skew_join(
        tables["car_profiles"].join(collect_car_equipment(tables), "car_id", "left")
    )
    sales = (
        get_distinct_sales(tables, "car_id", "sale_price", "sold_at")
        .filter("sale_price > 0 AND sold_at IS NOT NULL")
        .join(cars, "car_id")
    )
    option_tokens = expr(
        "transform(coalesce(feature_ids, array()), option -> 'option=' || option)"
    )
    features_df = add_car_features(sales, "sold_at", limits)
    return features_df.withColumn("traits", concat("traits", option_tokens))


def _score(model: PipelineModel, sales: DataFrame, since: datetime) -> DataFrame:
    min_log_price, max_log_price = map(lit, _LOG_PRICE_RANGE)
    prediction = col("prediction") if model.stages else min_log_price
    log_price = greatest(min_log_price, least(prediction, max_log_price))
    return model.transform(sales.filter(col("sold_at") >= since)).select(
        col("id").alias("sale_id"),
        "car_id",
        "sale_price",
        exp(log_price).alias("predicted_price"),
    )
