"""A Hilbert-clustered copy of the sales table for data skipping by dealer, client and time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds

from forecourt.functions.timestamps import utc_date
from forecourt.operators.curves import with_hilbert_position
from forecourt.sources.scratch import resolve_output_folder
from forecourt.sources.store import Store
from forecourt.sources.tables import Source, open_tables

CLUSTERED_SALES = "clustered_sales"


def write_clustered_sales(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    rows_per_group: int = 250_000,
) -> DataFrame:
    """Write deduplicated sales, clustered along a Hilbert curve over dealer, client and time.

    Each Parquet row group has at most ``rows_per_group`` rows and a narrow range in all three
    dimensions. Of n row groups, ``search_sales`` reads about n^(2/3) for a point lookup on one
    dimension and n^(1/3) on two. A rerun overwrites the copy. Returns the sales as read back.
    """
    store = Store(spark, resolve_output_folder(spark, output_dir, CLUSTERED_SALES))
    cluster_cols = [col("dealer_id"), col("client_id"), unix_seconds("sold_at")]
    indexed_sales = with_hilbert_position(
        open_tables(spark, source)["car_sales"], cluster_cols
    ).distinct()
    # A date column has Parquet min/max statistics regardless of the session's timestamp encoding.
    sorted_sales = indexed_sales.withColumn("sold_on", utc_date("sold_at")).orderBy(
        "position", "id"
    )
    options = {"parquet.block.row.count.limit": rows_per_group}
    staged = store.stage(CLUSTERED_SALES, sorted_sales.drop("position"), **options)
    store.commit({CLUSTERED_SALES: staged})
    return search_sales(spark, store.root)


def search_sales(
    spark: SparkSession,
    output_dir: str,
    dealer_id: int | None = None,
    client_id: int | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the clustered sales that match all given filters; ``end`` is exclusive."""
    sales = Store(spark, output_dir)[CLUSTERED_SALES]
    for column, value in (("dealer_id", dealer_id), ("client_id", client_id)):
        if value is not None:
            sales = sales.filter(col(column) == value)
    if start:
        sales = sales.filter(
            (sales.sold_at >= start) & (sales.sold_on >= utc_date(lit(start)))
        )
    if end:
        sales = sales.filter(
            (sales.sold_at < end) & (sales.sold_on <= utc_date(lit(end)))
        )
    return sales.drop("sold_on")
