"""Sales and revenue by dealer, month and model."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    grouping_id,
    lag,
    lead,
    lit,
    months_between,
    sequence,
    when,
)

from forecourt.functions.money import TOTAL_TYPE, exact_mean, rounded_ratio, total
from forecourt.functions.timestamps import (
    month_start,
    utc_date,
    utc_midnight,
    utc_month,
    utc_year,
)
from forecourt.sources.tables import (
    Source,
    get_dealer_names,
    get_distinct_sales,
    open_tables,
)


def dealer_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Report each dealer's number of sales, revenue and mean sale price, highest revenue first."""
    tables = open_tables(spark, source)
    totals = (
        get_distinct_sales(tables, "dealer_id", "sale_price")
        .groupBy("dealer_id")
        .agg(
            count("*").alias("sold_cars"),
            total("sale_price").alias("total_revenue"),
            exact_mean("sale_price").alias("average_sale_price"),
        )
    )
    totals_with_names = get_dealer_names(tables).join(totals, "dealer_id")
    return totals_with_names.orderBy(desc("total_revenue"), "dealer_id")


def dealer_revenue_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the dealers with positive revenue. Ties share a rank and leave a gap."""
    tables = open_tables(spark, source)
    revenues = (
        get_distinct_sales(tables, "dealer_id", "sale_price")
        .groupBy("dealer_id")
        .agg(total("sale_price").alias("total_revenue"))
    )
    return rank_by_revenue(get_dealer_names(tables).join(revenues, "dealer_id"))


def rank_by_revenue(dealer_totals: DataFrame) -> DataFrame:
    """Keep the dealers with positive revenue and add ``revenue_rank``.

    The unpartitioned window is safe because the input has only one row per dealer.
    """
    rank = F.rank().over(Window.orderBy(desc("total_revenue")))
    positive_totals = dealer_totals.filter("total_revenue > 0")
    return positive_totals.withColumn("revenue_rank", rank.cast("long")).orderBy(
        "revenue_rank", "dealer_id"
    )


def monthly_sales(
    spark: SparkSession, source: Source, time_zone: str = "UTC"
) -> DataFrame:
    """Report the number of sales and the revenue per calendar month in ``time_zone``.

    Months without a sale are omitted, and sales without a date come last under a null month.
    """
    sales = get_distinct_sales(open_tables(spark, source), "sold_at", "sale_price")
    return aggregate_by_month(sales, time_zone).orderBy(asc_nulls_last("month"))


def aggregate_by_month(sales: DataFrame, time_zone: str = "UTC") -> DataFrame:
    return sales.groupBy(month_start("sold_at", time_zone).alias("month")).agg(
        count("*").alias("sales_count"), total("sale_price").alias("revenue")
    )


def sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by year, model and category, with subtotals and a grand total.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal from a null key.
    """
    tables = open_tables(spark, source)
    rollup_cols = ["sale_year", "model", "category"]
    # A rollup replicates its input once per level, so pre-aggregate to the finest grain first.
    base_totals = (
        get_distinct_sales(tables, "car_id", "sale_price", "sold_at")
        .join(tables["car_profiles"], "car_id", "left")
        .withColumn("sale_year", utc_year("sold_at"))
        .groupBy(*rollup_cols)
        .agg(count("*").alias("sales"), F.sum("sale_price").alias("amount"))
    )
    depth = lit(len(rollup_cols)) - bit_count(grouping_id())
    return (
        base_totals.rollup(*rollup_cols)
        .agg(
            depth.alias("depth"),
            F.sum("sales").alias("sales_count"),
            total("amount").alias("revenue"),
        )
        .select("depth", *rollup_cols, "sales_count", "revenue")
    )


def dealer_monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Report dealer revenue by UTC month, with monthly change, trailing 12-month total and rank.

    Months without a sale between a dealer's first and last are zero-filled. The windows run over
    monthly totals, so partition sizes are bounded by the number of months or dealers.
    """
    tables = open_tables(spark, source)
    dealer_window = Window.partitionBy("dealer_id").orderBy("month")
    active_months = (
        get_distinct_sales(tables, "dealer_id", "sale_price", "sold_at")
        .filter("sold_at IS NOT NULL")
        .groupBy("dealer_id", utc_month("sold_at").alias("month"))
        .agg(count("*").alias("sales"), total("sale_price").alias("amount"))
        .join(tables["dealers"], "dealer_id", "left_semi")
        .withColumn("quiet_until", add_months(lead("month").over(dealer_window), -1))
    )
    gap_months = coalesce(months_between("quiet_until", "month").cast("int"), lit(0))
    all_months = active_months.withColumn(
        "offset", explode(sequence(lit(0), gap_months))
    ).selectExpr(
        "dealer_id",
        "add_months(month, offset) AS month",
        "IF(offset = 0, sales, 0) AS sales_count",
        "IF(offset = 0, coalesce(amount, 0), 0) AS revenue",
    )
    revenue = col("revenue")
    rank = F.rank().over(Window.partitionBy("month").orderBy(revenue.desc()))
    return all_months.withColumns(
        {
            "revenue_change": (revenue - lag(revenue).over(dealer_window)).cast(
                TOTAL_TYPE
            ),
            "trailing_revenue": F.sum(revenue)
            .over(dealer_window.rowsBetween(-11, 0))
            .cast(TOTAL_TYPE),
            "revenue_rank": rank.cast("long"),
        }
    ).withColumn("month", utc_midnight("month"))


def dealer_discounts(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each dealer's sale prices with the cars' list prices.

    Sales at a negative price and cars without a positive list price have no meaningful discount
    and are excluded. The percentage is weighted by list price.
    """
    tables = open_tables(spark, source)
    discount = col("price") - col("sale_price")
    discount_percent = rounded_ratio(
        F.sum(discount) * 100, F.sum("price"), precision=20
    )
    discounts = (
        get_distinct_sales(tables, "car_id", "dealer_id", "sale_price")
        .join(tables["car_profiles"], "car_id")
        .filter("sale_price >= 0 AND price > 0")
        .groupBy("dealer_id")
        .agg(
            count_if(discount > 0).alias("below_list"),
            count_if(discount == 0).alias("at_list"),
            count_if(discount < 0).alias("above_list"),
            total(discount).alias("total_discount"),
            discount_percent.alias("discount_percent"),
        )
    )
    return get_dealer_names(tables).join(discounts, "dealer_id")


def model_days_to_sell(spark: SparkSession, source: Source) -> DataFrame:
    """Report the cars sold per model and the exact median and 90th percentile of days to sell.

    Percentiles come from a histogram of days, so the window size is bounded by the date range.
    Cars sold before listing or at an unknown time count as sold but are excluded from percentiles.
    """
    tables = open_tables(spark, source)
    first_sales = (
        tables["car_sales"]
        .groupBy("car_id")
        .agg(F.min("sold_at").alias("sold_at"), lit(True).alias("sold"))
    )
    days_to_sell = datediff(utc_date("sold_at"), utc_date("created_at"))
    model_window = Window.partitionBy("model")
    histogram = (
        tables["car_profiles"]
        .join(first_sales, "car_id", "left")
        .withColumn("days", when(days_to_sell >= 0, days_to_sell))
        .groupBy("model", "days")
        .agg(
            count("*").alias("listed"),
            count("sold").alias("sold"),
            count("days").alias("timed"),
        )
        .withColumn("timed_so_far", F.sum("timed").over(model_window.orderBy("days")))
        .withColumn("timed_in_all", F.sum("timed").over(model_window))
    )
    return histogram.groupBy("model").agg(
        F.sum("listed").alias("listed_cars"),
        F.sum("sold").alias("sold_cars"),
        F.sum("timed").alias("timed_cars"),
        _days_percentile(50).alias("median_days"),
        _days_percentile(90).alias("p90_days"),
    )


def _days_percentile(percentile: int) -> Column:
    meets_percentile = col("timed_so_far") * 100 >= col("timed_in_all") * percentile
    return F.min(when(meets_percentile, col("days")))
