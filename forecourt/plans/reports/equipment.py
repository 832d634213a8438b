"""Car equipment reports: feature price premiums and frequent feature bundles."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    product,
    sort_array,
)

from forecourt.functions.money import rounded_ratio
from forecourt.operators.itemsets import frequent_itemsets
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import Source, Tables, get_lookup, open_tables


def feature_price_premium(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the mean list price of cars with and without each feature, per model.

    Totals for cars without a feature are derived by subtracting from the model totals, so those
    cars are never enumerated.
    """
    tables = open_tables(spark, source)
    cars = tables["car_profiles"].filter("model IS NOT NULL AND price IS NOT NULL")
    model_totals = cars.groupBy("model").agg(
        count("*").alias("model_cars"), F.sum("price").alias("model_total")
    )
    feature_totals = (
        cars.join(collect_car_equipment(tables), "car_id")
        .select("model", "price", explode("feature_ids").alias("feature_id"))
        .groupBy("model", "feature_id")
        .agg(count("*").alias("cars_with"), F.sum("price").alias("total_with"))
    )
    # Subtract the two means over a common denominator so the result is rounded only once.
    premium = rounded_ratio(
        expr("total_with * model_cars - model_total * cars_with"),
        expr("CAST(cars_with AS decimal(19,0)) * cars_without"),
        precision=13,
    )
    return (
        feature_totals.join(model_totals, "model")
        .withColumn("cars_without", col("model_cars") - col("cars_with"))
        .filter("cars_without > 0")
        .join(get_lookup(tables, "features", "feature_id"), "feature_id")
        .select(
            "model",
            "feature_id",
            col("name").alias("feature_name"),
            "cars_with",
            "cars_without",
            premium.alias("price_premium"),
        )
    )


def frequent_feature_bundles(
    spark: SparkSession,
    source: Source,
    min_share: Decimal = Decimal("0.01"),
    max_size: int = 4,
) -> DataFrame:
    """Find candidate bundles: feature sets present in at least ``min_share`` of equipped cars.

    ``lift`` is the ratio of a set's observed support to that expected for independent features.
    """
    equipment = collect_car_equipment(open_tables(spark, source))
    baskets = materialize(
        equipment.groupBy(col("feature_ids").alias("items")).agg(
            count("*").alias("weight")
        )
    )
    equipped_car_count = baskets.agg(F.sum("weight")).first()[0] or 0
    # Each basket fans out into many itemsets, so repartition across all cores even for small inputs.
    repartitioned_baskets = baskets.repartition(
        max(spark.sparkContext.defaultParallelism, len(baskets.inputFiles()))
    )
    itemsets = frequent_itemsets(
        repartitioned_baskets, math.ceil(equipped_car_count * min_share), max_size
    )
    itemsets = itemsets.withColumn("share", col("support") / equipped_car_count)
    feature_shares = itemsets.filter("size(itemset) = 1").selectExpr(
        "itemset[0] AS feature_id", "share AS own_share"
    )
    return (
        itemsets.filter("size(itemset) > 1")
        .withColumn("feature_id", explode("itemset"))
        .join(feature_shares, "feature_id")
        .groupBy(
            col("itemset").alias("feature_ids"), col("support").alias("cars_count")
        )
        .agg((F.max("share") / product("own_share")).alias("lift"))
    )


def collect_car_equipment(tables: Tables) -> DataFrame:
    """Collect sorted ``feature_ids`` per equipped car. The feature lookup bounds the array size."""
    return (
        tables["car_links"]
        .join(get_lookup(tables, "features", "feature_id"), "feature_id", "left_semi")
        .groupBy("car_id")
        .agg(sort_array(collect_set("feature_id")).alias("feature_ids"))
    )
