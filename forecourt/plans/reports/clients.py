"""Client purchase reports and reconciliation of sales against the link tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
)

from forecourt.functions.money import total
from forecourt.functions.timestamps import utc_year
from forecourt.operators.frames import with_match_flag
from forecourt.operators.ordered import row_position, with_window_measures
from forecourt.sources.scratch import resolve_output_folder
from forecourt.sources.store import Store
from forecourt.sources.tables import (
    Source,
    get_client_ids,
    get_distinct_sales,
    open_tables,
)

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 kB per sketch.
SKETCH_BITS = 14


def client_purchase_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each buyer's purchases and rank all buyers by total spend.

    The main dealer has the most sales to the client, with ties broken by lowest id. The buyer count
    scales with sales, so ranking uses range partitions instead of a single global window.
    """
    tables = open_tables(spark, source)
    client_dealer_totals = (
        get_distinct_sales(tables, "client_id", "dealer_id", "sale_price", "sold_at")
        .groupBy("client_id", "dealer_id")
        .agg(
            count("*").alias("sales"),
            F.sum("sale_price").alias("spent"),
            F.min("sold_at").alias("first"),
            F.max("sold_at").alias("last"),
        )
    )
    dealer_sort_key = when(
        col("dealer_id").isNotNull(), struct(-col("sales"), "dealer_id")
    )
    buyers = (
        client_dealer_totals.groupBy("client_id")
        .agg(
            F.sum("sales").alias("purchases"),
            coalesce(total("spent"), lit(0)).alias("total_spent"),
            F.min("first").alias("first_sold_at"),
            F.max("last").alias("last_sold_at"),
            F.min(dealer_sort_key)["dealer_id"].alias("main_dealer_id"),
        )
        .join(get_client_ids(tables), "client_id", "left_semi")
    )
    ranked_buyers = with_window_measures(
        buyers.withColumn("negated_total", -col("total_spent")),
        ["negated_total", "client_id"],
        place=row_position(),
        place_in_tie=row_position(["negated_total"]),
    )
    return ranked_buyers.selectExpr(
        *buyers.columns, "place - place_in_tie + 1 AS spend_rank"
    )


def sales_link_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """List the sales whose dealer or buyer is not linked to the car.

    These sales violate no constraint, but are not reflected in the stock and ownership records.
    """
    tables = open_tables(spark, source)
    owners = (
        tables["car_links"]
        .filter("client_id IS NOT NULL")
        .select("car_id", "client_id")
    )
    sales = get_distinct_sales(tables, "car_id", "dealer_id", "client_id")
    sales = with_match_flag(sales, tables["cars_dealers"], "dealer_linked")
    sales = with_match_flag(sales, owners, "client_linked")
    return sales.filter("NOT (dealer_linked AND client_linked)").withColumnRenamed(
        "id", "sale_id"
    )


def approx_dealer_buyers(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyer counts per dealer and year, per dealer, per year and overall.

    Stores one HyperLogLog sketch per dealer and year in ``buyer_sketches``. Rollups merge these
    sketches, so ``estimate_buyers_from_sketches`` can recompute them without rereading the sales.
    """
    sketches = (
        open_tables(spark, source)["car_sales"]
        .filter(
            "dealer_id IS NOT NULL AND client_id IS NOT NULL AND sold_at IS NOT NULL"
        )
        .groupBy("dealer_id", utc_year("sold_at").alias("sale_year"))
        .agg(hll_sketch_agg("client_id", SKETCH_BITS).alias("sketch"))
    )
    store = Store(
        spark, resolve_output_folder(spark, output_dir, "approx_dealer_buyers")
    )
    store.commit({"buyer_sketches": sketches})
    return estimate_buyers_from_sketches(store["buyer_sketches"])


def estimate_buyers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate buyers at all four cube levels. Rolled-up columns are null."""
    buyer_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube("dealer_id", "sale_year").agg(buyer_count.alias("buyers"))
