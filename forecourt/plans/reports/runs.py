"""Batch jobs that write a set of reports.

Each report overwrites the Parquet folder of the same name; reading its files in name order
preserves the sort order. The jobs are idempotent, so an interrupted job can simply be rerun.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from forecourt.operators.frames import row_counts, union_all
from forecourt.plans.reports import price_position, prices, sales, stock, workshop
from forecourt.session import run_concurrently
from forecourt.sources.scratch import materialize, resolve_output_folder, scratch_scope
from forecourt.sources.tables import Source, open_tables

STANDARD_REPORTS = (
    stock.cars_by_model,
    stock.cars_by_dealer,
    prices.price_by_bodywork,
    prices.cars_above_average,
    workshop.popular_services,
    sales.dealer_sales,
    sales.dealer_revenue_rank,
    prices.model_prices_above_average,
    stock.dealer_inventory,
    sales.monthly_sales,
)


def run_standard_reports(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the ten stock, service and sales reports, and count the rows written for each."""
    tables = open_tables(spark, source)
    reports = {report.__name__: report(spark, tables) for report in STANDARD_REPORTS}
    written = _write_reports(
        spark, reports, resolve_output_folder(spark, output_dir, "standard_reports")
    )
    return row_counts(written, "report")


def run_price_reports(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write both price position reports from a single sort and return row counts per model."""
    with scratch_scope():
        positions = materialize(
            price_position.compute_price_positions(open_tables(spark, source))
        )
        reports = {
            "model_price_analytics": price_position.build_analytics_report(positions),
            "top_decile_cars": price_position.build_top_decile_report(positions),
        }
        written = _write_reports(
            spark, reports, resolve_output_folder(spark, output_dir, "price_reports")
        )
    analytics_rows = written["model_price_analytics"].selectExpr(
        "model", "1 AS analysed"
    )
    top_decile_rows = written["top_decile_cars"].selectExpr("model", "1 AS top")
    return (
        union_all([analytics_rows, top_decile_rows])
        .groupBy("model")
        .agg(
            count("analysed").alias("analysed_cars"),
            count("top").alias("top_decile_cars"),
        )
    )


def _write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    def write_report(name: str) -> DataFrame:
        reports[name].write.parquet(f"{folder}/{name}", mode="overwrite")
        return spark.read.schema(reports[name].schema).parquet(f"{folder}/{name}")

    return run_concurrently(spark, write_report, reports)
