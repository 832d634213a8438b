"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log

from forecourt.functions.money import total
from forecourt.functions.timestamps import days_before
from forecourt.plans.models.pipelines import load_model, save_model
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import (
    Source,
    Tables,
    get_client_ids,
    get_distinct_sales,
    open_tables,
)

MODEL_NAME = "segment_model"
AS_OF = date(2026, 1, 1)

_RFM_FEATURES = ["recency_days", "log_purchases", "log_spent"]


def client_segments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    segments: int = 5,
) -> DataFrame:
    """Cluster buyers with k-means and save the fitted scaler and centroids.

    Purchase count and spend are log-transformed so that fleet buyers do not dominate the scale.
    All three features are standardized to give them equal weight.
    """
    buyers = materialize(_build_buyer_features(open_tables(spark, source), as_of))
    model = _fit_model(buyers.select(*_RFM_FEATURES), segments)
    save_model(spark, model, output_dir, MODEL_NAME)
    return _assign_segments(model, buyers)


def score_segments(
    spark: SparkSession, source: Source, model_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Assign buyers to segments with the model saved by ``client_segments``."""
    return _assign_segments(
        load_model(spark, model_dir, MODEL_NAME),
        _build_buyer_features(open_tables(spark, source), as_of),
    )


def _build_buyer_features(tables: Tables, as_of: date) -> DataFrame:
    return (
        get_distinct_sales(tables, "client_id", "sale_price", "sold_at")
        .filter("sale_price > 0 AND sold_at IS NOT NULL")
        .groupBy("client_id")
        .agg(
            days_before(as_of, F.max("sold_at")).alias("recency_days"),
            count("*").alias("purchases"),
            total("sale_price").alias("total_spent"),
        )
        .join(get_client_ids(tables), "client_id", "left_semi")
        .withColumns(
            {"log_purchases": log("purchases"), "log_spent": log("total_spent")}
        )
    )


def _fit_model(features_df: DataFrame, segments: int) -> PipelineModel:
    """Fit k-means with k capped at the number of distinct points. The model is empty if k < 2."""
    num_clusters = features_df.distinct().limit(segments).count()
    if num_clusters < 2:
        return PipelineModel([])
    stages = [
        VectorAssembler(inputCols=_RFM_FEATURES, outputCol="measures"),
        StandardScaler(inputCol="measures", outputCol="features", withMean=True),
        KMeans(k=num_clusters, seed=7, maxIter=20, tol=0.01),
    ]
    return Pipeline(stages=stages).fit(features_df)


def _assign_segments(model: PipelineModel, buyers: DataFrame) -> DataFrame:
    segment = col("prediction") if model.stages else lit(0)
    return model.transform(buyers).select(
        "client_id",
        "recency_days",
        "purchases",
        "total_spent",
        segment.alias("segment"),
    )
