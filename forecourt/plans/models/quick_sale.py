"""Binary classification of whether a listed car will sell quickly."""

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, log

from forecourt.functions.timestamps import within_days
from forecourt.plans.models.pipelines import (
    FeatureLimits,
    add_car_features,
    build_feature_stages,
    fit,
    load_credible,
    load_model,
    save_model,
)
from forecourt.sources.tables import Source, Tables, open_tables

MODEL_NAME = "quick_sale_model"
QUICK_SALE_DAYS = 90
SCORE_FROM = datetime(2025, 1, 1, tzinfo=UTC)

_NUMERIC_FEATURES = ("age", "year", "litres", "log_price")

# Reference price used to normalize prices and impute missing ones.
_TYPICAL_PRICE = 2_000_000


def predict_quick_sale(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    train_until: datetime = datetime(2024, 10, 1, tzinfo=UTC),
    score_from: datetime = SCORE_FROM,
    max_age: int = FeatureLimits.max_age,
    max_volume: int = FeatureLimits.max_volume,
) -> DataFrame:
    """Train and save a classifier for sales within 90 days of listing, then score newer listings.

    The training period ends more than 90 days before scoring starts to avoid label leakage.
    The model is a logistic regression on profile features, including the list price.
    Ages above ``max_age`` years and engine volumes above ``max_volume`` cc are treated as missing.
    """
    limits = FeatureLimits(max_age, max_volume)
    listings = _build_listing_features(open_tables(spark, source), limits)
    train_df = listings.filter(col("created_at") < train_until).select(
        "traits", *_NUMERIC_FEATURES, col("sold_quickly").cast("double").alias("label")
    )
    classifier = LogisticRegression(
        family="binomial", regParam=0.003, maxIter=25, tol=1e-4
    )
    model = fit([*build_feature_stages(_NUMERIC_FEATURES), classifier], train_df)
    save_model(spark, model, output_dir, MODEL_NAME, limits)
    return _score(model, listings, score_from)


def score_quick_sale(
    spark: SparkSession, source: Source, model_dir: str, since: datetime = SCORE_FROM
) -> DataFrame:
    """Score listings from ``since`` onwards with the model saved by ``predict_quick_sale``."""
    limits = load_credible(spark, model_dir, MODEL_NAME)
    listings = _build_listing_features(open_tables(spark, source), limits)
    return _score(load_model(spark, model_dir, MODEL_NAME), listings, since)


def _build_listing_features(tables: Tables, limits: FeatureLimits) -> DataFrame:
    profiles = tables["car_profiles"]
    quick_sales = (
        tables["car_sales"]
        .join(profiles, "car_id")
        .filter(within_days("created_at", "sold_at", QUICK_SALE_DAYS))
        .select("car_id", lit(True).alias("sold_quickly"))
        .distinct()
    )
    listings = profiles.join(quick_sales, "car_id", "left").fillna(
        {"sold_quickly": False}
    )
    log_price = coalesce(log(col("price").cast("double") / _TYPICAL_PRICE), lit(0.0))
    return add_car_features(listings, "created_at", limits).withColumn(
        "log_price", log_price
    )


def _score(model: PipelineModel, listings: DataFrame, since: datetime) -> DataFrame:
    probability = vector_to_array("probability")[1] if model.stages else lit(0.5)
    return model.transform(listings.filter(col("created_at") >= since)).select(
        "car_id", "sold_quickly", probability.alias("probability")
    )
