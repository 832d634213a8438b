"""Reports on workshop services and visits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, desc, expr, lag, when

from forecourt.functions.timestamps import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    micros_between,
    period_number,
)
from forecourt.sources.tables import Source, get_lookup, open_tables


def popular_services(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the workshop services by the number of distinct cars serviced, not by visits."""
    tables = open_tables(spark, source)
    counts = (
        tables["car_links"]
        .groupBy("service_id")
        .agg(count_distinct("car_id").alias("service_count"))
    )
    return (
        counts.join(get_lookup(tables, "services", "service_id"), "service_id")
        .orderBy(desc("service_count"), "service_id")
        .select(col("name").alias("service_name"), "service_count")
    )


def workshop_visits(
    spark: SparkSession, source: Source, max_gap_hours: int = 8
) -> DataFrame:
    """Sessionize each car's services into visits, and count the whole days between visits.

    A gap of more than ``max_gap_hours`` starts a new visit. Such a gap cannot occur within a period
    of that length, so services are pre-aggregated by period. This limits the session window to a
    few rows per day, even for the house car, the hot key that receives all walk-in jobs.
    """
    services = (
        open_tables(spark, source)["car_links"]
        .filter("service_id IS NOT NULL AND created_at IS NOT NULL")
        .withColumn("period", period_number("created_at", max_gap_hours * 3600))
        .groupBy("car_id", "period", "service_id")
        .agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    )
    car_window = Window.partitionBy("car_id").orderBy("period")
    gap_micros = col("pause")
    is_new_visit = gap_micros.isNull() | (gap_micros > max_gap_hours * MICROS_PER_HOUR)
    periods = (
        services.groupBy("car_id", "period")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("pause", micros_between(lag("last").over(car_window), "first"))
        .select(
            "car_id",
            "period",
            count_if(is_new_visit).over(car_window).alias("visit_number"),
            when(is_new_visit, expr(f"pause DIV {MICROS_PER_DAY}")).alias("days_away"),
        )
    )
    return (
        services.join(periods, ["car_id", "period"])
        .groupBy("car_id", "visit_number")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            count_distinct("service_id").alias("service_count"),
            F.max("days_away").alias("days_since_previous"),
        )
    )
