"""Sales partitioned by month for time-range queries, and the incremental monthly report."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, collect_set, unix_date, when, xxhash64
from pyspark.sql.types import DateType

from forecourt.functions.timestamps import utc_month
from forecourt.operators.frames import (
    add_to_totals,
    filter_by_keys,
    not_matching,
    null_safe_join,
)
from forecourt.plans.reports.sales import aggregate_by_month
from forecourt.schema.tables import SALES
from forecourt.sources.scratch import materialize, resolve_output_folder, scratch_scope
from forecourt.sources.store import Append, Change, Staged, Store, Upsert
from forecourt.sources.tables import (
    Source,
    uris_to_globs,
    open_tables,
    list_table_files,
)

MONTHLY_REPORT = "monthly_sales"
LAST_LOAD = "last_monthly_load"

# Incremental load state: the sale ids already merged and the files that are fully processed.
MERGED_SALES = "monthly_sales_ids"
MERGED_FILES = "monthly_sales_files"

# Digest of the names, sizes and timestamps of the source files behind the monthly partitions.
_SOURCE_DIGEST_PROPERTY = "sales_by_month.written_from"

# The months covered by the latest write. Other partitions are left over from earlier sources.
_WRITTEN_MONTHS_PROPERTY = "sales_by_month.written_months"


def write_sales_by_month(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the sales partitioned by the UTC month of ``sold_at``, and read them back.

    Uses dynamic partition overwrite, so the source must contain all sales for each month it
    covers. Other months are left unchanged. Sales without a date go to the null partition.
    """
    store = Store(spark, resolve_output_folder(spark, output_dir, "sales"))
    folder = f"{store.root}/sales_by_month"
    digest = _compute_sales_digest(spark, source)
    sales = open_tables(spark, source)["car_sales"].withColumn(
        "sale_month", utc_month("sold_at")
    )
    months = sales.agg(collect_set(unix_date("sale_month"))).first()[0]
    store.commit({}, {_SOURCE_DIGEST_PROPERTY: None})
    (
        sales.distinct()
        # Rebalance to coalesce small months and split skewed ones across tasks.
        .hint("rebalance", "sale_month")
        .sortWithinPartitions("sale_month", "sold_at")
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(folder, mode="overwrite", partitionBy="sale_month")
    )
    store.commit(
        {}, {_SOURCE_DIGEST_PROPERTY: digest, _WRITTEN_MONTHS_PROPERTY: months}
    )
    return read_sales_by_month(spark, folder)


def read_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SALES.struct.add("sale_month", DateType())).parquet(folder)


def sales_between(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    start: datetime = datetime(2024, 3, 15, tzinfo=UTC),
    end: datetime = datetime(2024, 9, 10, 12, tzinfo=UTC),
) -> DataFrame:
    """Return the sales with ``sold_at`` in ``[start, end)`` from the monthly partitions.

    The partitions are written first, unless ``output_dir`` was built from the same source files.
    Stale partitions, for months no longer in the source, stay on disk but are not read.
    """
    folder = resolve_output_folder(spark, output_dir, "sales")
    properties = Store(spark, folder).properties
    stored_digest = (
        _WRITTEN_MONTHS_PROPERTY in properties and properties[_SOURCE_DIGEST_PROPERTY]
    )
    if not stored_digest or stored_digest != _compute_sales_digest(spark, source):
        write_sales_by_month(spark, source, folder)
    is_current = unix_date("sale_month").isin(
        Store(spark, folder).properties[_WRITTEN_MONTHS_PROPERTY]
    )
    sales_by_month = read_sales_by_month(spark, f"{folder}/sales_by_month")
    return filter_sold_between(sales_by_month.filter(is_current), start, end)


def filter_sold_between(
    sales_by_month: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Filter sales to ``[start, end)``, pruning the partitions outside that range."""
    month_range = _truncate_to_month(start), _truncate_to_month(
        end - timedelta(microseconds=1)
    )
    in_range = (col("sold_at") >= start) & (col("sold_at") < end)
    return sales_by_month.filter(
        col("sale_month").between(*month_range) & in_range
    ).drop("recorded_at", "sale_month")


def refresh_monthly_sales(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    first_load_until: datetime = datetime(2025, 12, 1, tzinfo=UTC),
) -> DataFrame:
    """Merge new sales, including late-arriving ones, into the stored monthly report.

    An empty store is initialized with the sales recorded before ``first_load_until``. After that
    only new or changed files are read, and their sales may be out of order or duplicated.
    Returns the report with the number of sales the latest load added to each month and an
    outcome of ``inserted``, ``updated`` or ``kept``.
    """
    sales = open_tables(spark, source)["car_sales"]
    store = Store(spark, resolve_output_folder(spark, output_dir, "monthly_sales"))
    if MERGED_SALES not in store:
        merge_new_sales(store, sales.filter(col("recorded_at") < first_load_until))
    files = list_table_files(spark, source, "car_sales")
    if files is None:
        merge_new_sales(store, sales)
    else:
        pending_files = (
            files.exceptAll(store[MERGED_FILES]) if MERGED_FILES in store else files
        )
        if paths := uris_to_globs(file.path for file in pending_files.collect()):
            merge_new_sales(
                store, spark.read.schema(SALES.struct).parquet(*paths), pending_files
            )

    added_counts = store[LAST_LOAD].select(
        "month", col("sales_count").alias("added_sales")
    )
    outcome = (
        when(col("added_sales") == 0, "kept")
        .when(col("added_sales") == col("sales_count"), "inserted")
        .otherwise("updated")
    )
    report = null_safe_join(store[MONTHLY_REPORT], added_counts, ["month"], "left")
    return report.fillna({"added_sales": 0}).withColumn("outcome", outcome)


def merge_new_sales(
    store: Store, sales: DataFrame, files: DataFrame | None = None
) -> None:
    """Add sales with unseen ids to the report, upserting only the affected months.

    The totals, the ids and the processed ``files`` are committed atomically, so each sale is
    counted exactly once.
    """
    new_sales = sales.select("id", "sold_at", "sale_price").distinct()
    if MERGED_SALES in store:
        new_sales = not_matching(
            new_sales, filter_by_keys(store[MERGED_SALES], sales.select("id"))
        )
    changes: dict[str, Change] = {} if files is None else {MERGED_FILES: Append(files)}
    with scratch_scope():
        new_sales = materialize(new_sales)
        totals = aggregate_by_month(new_sales)
        ids = Append(new_sales.select("id"))
        if MERGED_SALES not in store:
            empty_increment = Staged(totals.schema, parts=())
            changes |= {
                MONTHLY_REPORT: totals,
                LAST_LOAD: empty_increment,
                MERGED_SALES: ids,
            }
        elif not new_sales.isEmpty():
            increment = store.stage(LAST_LOAD, totals)
            updated_totals = add_to_totals(
                store[MONTHLY_REPORT], store.read(increment), ["month"]
            )
            report_upsert = Upsert(updated_totals, ["month"], fold_into_base=False)
            changes |= {
                MONTHLY_REPORT: report_upsert,
                LAST_LOAD: increment,
                MERGED_SALES: ids,
            }
        if changes:
            store.commit(changes)


def _compute_sales_digest(spark: SparkSession, source: Source) -> str | None:
    files = list_table_files(spark, source, "car_sales")
    return files and files.agg(F.hex(bit_xor(xxhash64(*files.columns)))).first()[0]


def _truncate_to_month(timestamp: datetime) -> date:
    return timestamp.astimezone(UTC).date().replace(day=1)
