"""Inventory reports by model and by dealer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    posexplode,
    size,
    sort_array,
    when,
)

from forecourt.functions.money import exact_mean, rounded_ratio, total
from forecourt.functions.timestamps import days_before, utc_month
from forecourt.sources.tables import Source, Tables, get_dealer_names, open_tables


def cars_by_model(spark: SparkSession, source: Source) -> DataFrame:
    """Count the cars per model, highest count first. Cars with a null model form one group."""
    profiles = open_tables(spark, source)["car_profiles"]
    counts = profiles.groupBy("model").agg(count("*").alias("cars_count"))
    return counts.orderBy(desc("cars_count"), "model")


def cars_by_dealer(spark: SparkSession, source: Source) -> DataFrame:
    """Count the cars per dealer, highest count first. A shared car counts once for each dealer."""
    tables = open_tables(spark, source)
    counts = (
        get_distinct_stock_links(tables)
        .groupBy("dealer_id")
        .agg(count("*").alias("cars_count"))
    )
    return (
        get_dealer_names(tables)
        .join(counts, "dealer_id")
        .orderBy(desc("cars_count"), "dealer_id")
    )


def dealer_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Report each dealer's car count and mean, minimum and maximum list price.

    Includes every linked car with a profile, sold or not; ``unsold_stock_aging`` omits sold cars.
    """
    tables = open_tables(spark, source)
    price_stats = (
        get_distinct_stock_links(tables)
        .join(tables["car_profiles"], "car_id")
        .groupBy("dealer_id")
        .agg(
            count("*").alias("cars_count"),
            exact_mean("price").alias("average_price"),
            F.min("price").alias("minimum_price"),
            F.max("price").alias("maximum_price"),
        )
    )
    return (
        get_dealer_names(tables)
        .join(price_stats, "dealer_id")
        .orderBy(desc("cars_count"), "dealer_id")
    )


def unsold_stock_aging(
    spark: SparkSession, source: Source, as_of: date = date(2026, 1, 1)
) -> DataFrame:
    """Report the count and value of each dealer's unsold cars by listing age on ``as_of``."""
    tables = open_tables(spark, source)
    age_days = days_before(as_of, "created_at")
    age_band = (
        when(age_days <= 30, "0-30")
        .when(age_days <= 90, "31-90")
        .when(age_days <= 365, "91-365")
        .when(age_days > 365, "366+")
        .otherwise("unknown")
    )
    unsold = get_unsold_profiles(tables).select(
        "car_id", "price", age_band.alias("age_band")
    )
    band_totals = (
        get_distinct_stock_links(tables)
        .join(unsold, "car_id")
        .groupBy("dealer_id", "age_band")
        .agg(count("*").alias("cars_count"), total("price").alias("stock_value"))
    )
    return get_dealer_names(tables).join(band_totals, "dealer_id")


def dealer_stock_turnover(spark: SparkSession, source: Source) -> DataFrame:
    """Report each dealer's stock turnover for the UTC months in which cars were listed or sold.

    A car enters the stock of all its dealers when listed and leaves on its first dated sale by any
    dealer, clamped to no earlier than the listing time. ``sell_through`` is the month's cars sold
    divided by the cars available during that month.
    """
    tables = open_tables(spark, source)
    first_sales = (
        tables["car_sales"].groupBy("car_id").agg(F.min("sold_at").alias("sold_at"))
    )
    exited_at = when(isnotnull("sold_at"), greatest("sold_at", "created_at"))
    stock_intervals = (
        tables["car_profiles"]
        .filter("created_at IS NOT NULL")
        .join(first_sales, "car_id", "left")
        .select(
            "car_id",
            utc_month("created_at").alias("listed"),
            utc_month(exited_at).alias("sold"),
        )
    )
    cars_sold = col("cars_sold")
    dealer_window = Window.partitionBy("dealer_id").orderBy("month")
    return (
        get_distinct_stock_links(tables)
        .join(tables["dealers"], "dealer_id", "left_semi")
        .join(stock_intervals, "car_id")
        .unpivot("dealer_id", ["listed", "sold"], "event", "month")
        .filter("month IS NOT NULL")
        .groupBy("dealer_id", "month")
        .agg(
            count_if(col("event") == "listed").alias("cars_listed"),
            count_if(col("event") == "sold").alias("cars_sold"),
        )
        .withColumn(
            "closing_stock", F.sum(col("cars_listed") - cars_sold).over(dealer_window)
        )
        .withColumn(
            "sell_through",
            rounded_ratio(cars_sold, cars_sold + col("closing_stock"), 5, 4),
        )
    )


def dealer_shared_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Report the stock overlap between dealer pairs, as a car count and as Jaccard similarity.

    Cars are first grouped by their set of dealers, so each distinct set is exploded only once.
    Set size is bounded by the number of dealers, and every generated pair appears in the output.
    """
    tables = open_tables(spark, source)
    dealer_sets = (
        tables["cars_dealers"]
        .join(tables["dealers"], "dealer_id", "left_semi")
        .groupBy("car_id")
        .agg(sort_array(collect_set("dealer_id")).alias("dealers"))
        .groupBy("dealers")
        .agg(count("*").alias("cars"))
    )
    exploded_sets = dealer_sets.select(
        "*", posexplode("dealers").alias("place", "dealer_a")
    )
    stock_counts = exploded_sets.groupBy("dealer_a").agg(F.sum("cars"))
    higher_dealer_ids = F.slice("dealers", col("place") + 2, size("dealers"))
    shared_counts = (
        exploded_sets.select(
            "dealer_a", explode(higher_dealer_ids).alias("dealer_b"), "cars"
        )
        .groupBy("dealer_a", "dealer_b")
        .agg(F.sum("cars").alias("shared_cars"))
    )
    return (
        shared_counts.join(stock_counts.toDF("dealer_a", "stock_a"), "dealer_a")
        .join(stock_counts.toDF("dealer_b", "stock_b"), "dealer_b")
        .withColumn("overlap", expr("shared_cars / (stock_a + stock_b - shared_cars)"))
        .select("dealer_a", "dealer_b", "shared_cars", "overlap")
    )


def get_distinct_stock_links(tables: Tables) -> DataFrame:
    return tables["cars_dealers"].distinct()


def get_unsold_profiles(tables: Tables) -> DataFrame:
    sold_car_ids = tables["car_sales"].select("car_id").distinct()
    return tables["car_profiles"].join(sold_car_ids, "car_id", "left_anti")
