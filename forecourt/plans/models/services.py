"""Workshop service recommendations for each car."""

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
)

from forecourt.plans.models.pipelines import (
    build_feature_stages,
    fit,
    load_model,
    save_model,
    build_categorical_features,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import Source, Tables, get_lookup, open_tables

MODEL_NAME = "service_model"
CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)


def recommend_services(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
    suggestions: int = 3,
) -> DataFrame:
    """Train on services before ``cutoff``, save the model, and recommend new services per car.

    Each past service is held out in turn, and naive Bayes learns to predict it from the car's other
    services, engine, transmission and category. The most likely services a car has not yet had are
    recommended, with their probability in ``score``. Scoring is row-wise and needs no shuffle.
    """
    cars = materialize(_build_service_histories(open_tables(spark, source), cutoff))
    train_df = (
        cars.groupBy("services", "traits")
        .agg(count("*").alias("cars"))
        .select(explode("services").alias("service"), "traits", "cars")
        .withColumn("traits", array_remove("traits", col("service")))
    )
    indexer = StringIndexer(
        inputCol="service", outputCol="label", stringOrderType="alphabetAsc"
    )
    # Most hash buckets are empty, so keep the per-bucket smoothing small.
    classifier = NaiveBayes(weightCol="cars", smoothing=0.01)
    model = fit(
        [indexer, *build_feature_stages(numbers=[], hash_bits=13), classifier], train_df
    )
    save_model(spark, model, output_dir, MODEL_NAME)
    return _recommend_services(model, cars, suggestions)


def score_services(
    spark: SparkSession,
    source: Source,
    model_dir: str,
    cutoff: datetime = CUTOFF,
    suggestions: int = 3,
) -> DataFrame:
    """Recommend services with the model saved by ``recommend_services``."""
    cars = _build_service_histories(open_tables(spark, source), cutoff)
    return _recommend_services(
        load_model(spark, model_dir, MODEL_NAME), cars, suggestions
    )


def _build_service_histories(tables: Tables, cutoff: datetime) -> DataFrame:
    """Return each serviced car's ``services`` (bounded by the lookup table) and ``traits``."""
    return (
        tables["car_links"]
        .filter(col("created_at") < cutoff)
        .join(get_lookup(tables, "services", "service_id"), "service_id", "left_semi")
        .groupBy("car_id")
        .agg(
            sort_array(collect_set("service_id"))
            .cast("array<string>")
            .alias("services")
        )
        .join(tables["car_profiles"], "car_id", "left")
        .withColumn(
            "traits",
            concat(
                "services",
                build_categorical_features("engine", "transmission", "category"),
            ),
        )
        .select("car_id", "services", "traits")
    )


def _recommend_services(
    model: PipelineModel, cars: DataFrame, suggestions: int
) -> DataFrame:
    service_ids = []
    scores = array().cast("array<double>")
    if model.stages:
        indexer, *scoring_stages = model.stages
        service_ids = indexer.labels
        scores = vector_to_array("probability")
        cars = PipelineModel(scoring_stages).transform(cars)
    ranked_services = expr(
        """sort_array(array_compact(zip_with(known, scores, (service, score) ->
            CASE WHEN NOT array_contains(services, service)
                THEN struct(-score AS loss, bigint(service) AS id) END
        )))"""
    )
    return (
        cars.withColumns(
            {"known": lit(service_ids).cast("array<string>"), "scores": scores}
        )
        .select(
            "car_id",
            posexplode(F.slice(ranked_services, 1, suggestions)).alias(
                "place", "offer"
            ),
        )
        .selectExpr(
            "car_id",
            "place + 1 AS suggestion_rank",
            "offer.id AS service_id",
            "-offer.loss AS score",
        )
    )
