"""Body type imputation from car model and engine size.

The classifier consists of three lookup tables of the most likely label: overall, per car model, and
per car model and engine size. The last is smoothed towards the car model's label distribution,
which dominates when data is sparse. Fitting takes one pass over the profiles and scoring takes two
joins, regardless of the number of car models.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, struct, when

from forecourt.schema.tables import BODY_TYPES
from forecourt.sources.scratch import materialize, resolve_output_folder, scratch_scope
from forecourt.sources.store import Store
from forecourt.sources.tables import Source, open_tables

CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)

# Weight of the car model's label prior, as a pseudo-count of cars per engine size.
_SMOOTHING = 2.0

# Fallback prediction when there is no training data.
_DEFAULT_LABEL = "sedan"


def impute_bodywork(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Train on valid labels before ``cutoff``, save the model, and score all other profiles.

    This imputes missing and invalid labels and provides a cross-check for new listings.
    """
    store = Store(spark, resolve_output_folder(spark, output_dir, "bodywork_model"))
    with scratch_scope():
        store.commit(
            _fit_model(_load_profiles(spark, source).filter(_is_labelled(cutoff)))
        )
    return score_bodywork(spark, source, store.root, cutoff)


def score_bodywork(
    spark: SparkSession, source: Source, model_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Score new and unlabelled profiles with the model saved by ``impute_bodywork``."""
    store = Store(spark, model_dir)
    overall_label = store["bodywork_overall"].scalar()
    prediction = coalesce("by_engine", "by_model", overall_label, lit(_DEFAULT_LABEL))
    return (
        _load_profiles(spark, source)
        .filter(~_is_labelled(cutoff))
        .join(store["bodywork_by_engine"], ["model", "engine_size"], "left")
        .join(store["bodywork_by_model"], "model", "left")
        .select("car_id", "bodywork", prediction.alias("predicted_bodywork"))
    )


def _load_profiles(spark: SparkSession, source: Source) -> DataFrame:
    engine_size = coalesce(F.round(col("engine_volume") / 100).cast("int"), lit(0))
    return open_tables(spark, source)["car_profiles"].withColumn(
        "engine_size", engine_size
    )


def _is_labelled(cutoff: datetime) -> Column:
    is_labelled = col("bodywork").isin(*BODY_TYPES) & (col("created_at") < cutoff)
    return coalesce(is_labelled, lit(False))


def _fit_model(train_df: DataFrame) -> dict[str, DataFrame]:
    """Build the lookup tables from DataFrames with one count or weight column per label."""
    count_exprs = [
        count_if(col("bodywork") == label).alias(label) for label in BODY_TYPES
    ]
    sum_exprs = [F.sum(label).alias(label) for label in BODY_TYPES]
    engine_counts = materialize(
        train_df.groupBy("model", "engine_size").agg(*count_exprs)
    )
    model_counts = engine_counts.groupBy("model").agg(*sum_exprs)

    model_total = sum(map(col, BODY_TYPES))
    priors = model_counts.select(
        "model",
        *((col(label) / model_total).alias(f"{label}_share") for label in BODY_TYPES),
    )
    smoothed_df = engine_counts.join(priors, "model").withColumns(
        {label: col(label) + col(f"{label}_share") * _SMOOTHING for label in BODY_TYPES}
    )
    weighted_labels = [
        struct(col(name).alias("weight"), lit(name).alias("label"))
        for name in BODY_TYPES
    ]
    best = greatest(*weighted_labels)
    top_label = when(best["weight"] > 0, best["label"])
    return {
        "bodywork_overall": engine_counts.agg(*sum_exprs).select(
            top_label.alias("overall")
        ),
        "bodywork_by_model": model_counts.select("model", top_label.alias("by_model")),
        "bodywork_by_engine": smoothed_df.select(
            "model", "engine_size", top_label.alias("by_engine")
        ),
    }
