"""Car feature engineering and helpers to fit, save and load MLlib pipelines."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    datediff,
    lit,
    when,
)

from forecourt.functions.timestamps import utc_date
from forecourt.sources.scratch import materialize, resolve_output_folder, scratch_scope
from forecourt.sources.store import Store

DAYS_PER_YEAR = 365.25


@dataclass(frozen=True)
class FeatureLimits:
    """Upper bounds for age (years) and engine volume (cc).

    Larger values are assumed to be data entry errors and treated as missing.
    """

    max_age: int = 40
    max_volume: int = 10_000


def build_categorical_features(*columns: str) -> Column:
    """Return an array of ``column=value`` tokens. Null is treated as its own category."""
    return array(
        *(concat_ws("=", lit(name), col(name).cast("string")) for name in columns)
    )


def add_car_features(
    cars: DataFrame, as_of_col: str, limits: FeatureLimits
) -> DataFrame:
    """Add ``traits`` and non-null ``age``, ``year`` and ``litres`` features as of ``as_of_col``."""
    raw_age = datediff(utc_date(as_of_col), "date_of_production") / DAYS_PER_YEAR
    age = when(raw_age.between(-1, limits.max_age), raw_age)
    volume = col("engine_volume")
    litres = when(volume.between(1, limits.max_volume), volume / 1000)
    # Missing ages are imputed as 0; a per-category indicator lets the model learn a typical offset.
    missing_indicators = array(
        when(age.isNull(), concat_ws("=", lit("unknown_age"), "category")),
        when(litres.isNull(), "unknown_litres"),
    )
    categorical_features = build_categorical_features(
        "model", "category", "bodywork", "transmission", "engine"
    )
    return cars.withColumns(
        {
            "traits": concat(categorical_features, array_compact(missing_indicators)),
            "age": coalesce(age, lit(0.0)),
            "year": datediff(utc_date(as_of_col), lit("2020-01-01")) / DAYS_PER_YEAR,
            "litres": coalesce(litres, lit(0.0)),
        }
    )


def build_feature_stages(numbers: Sequence[str], hash_bits: int = 16) -> list:
    """Return stages that assemble ``traits`` and the numeric columns ``numbers`` into ``features``.

    Feature hashing retains every categorical value, regardless of frequency or cardinality.
    """
    return [
        HashingTF(
            inputCol="traits", outputCol="flags", numFeatures=2**hash_bits, binary=True
        ),
        VectorAssembler(inputCols=["flags", *numbers], outputCol="features"),
    ]


def fit(stages: list, train_df: DataFrame) -> PipelineModel:
    """Materialize the training data and fit a pipeline. Empty input gives a model with no stages."""
    with scratch_scope():
        df = materialize(train_df)
        return PipelineModel([]) if df.isEmpty() else Pipeline(stages=stages).fit(df)


def save_model(
    spark: SparkSession,
    model: PipelineModel,
    output_dir: str | None,
    name: str,
    limits: FeatureLimits | None = None,
) -> None:
    """Save the model to a new directory, then commit it, so scoring never reads a partial write."""
    store = Store(spark, resolve_output_folder(spark, output_dir, name))
    relative_path = f"{name}/{uuid4().hex}"
    model.save(f"{store.root}/{relative_path}")
    store.commit(
        {}, {name: relative_path, f"{name}.credible": limits and asdict(limits)}
    )


def load_model(spark: SparkSession, model_dir: str, name: str) -> PipelineModel:
    store = Store(spark, model_dir)
    return PipelineModel.load(f"{store.root}/{store.properties[name]}")


def load_credible(spark: SparkSession, model_dir: str, name: str) -> FeatureLimits:
    """Load the feature limits that the saved model was trained with."""
    return FeatureLimits(
        **Store(spark, model_dir).properties.get(f"{name}.credible") or {}
    )
