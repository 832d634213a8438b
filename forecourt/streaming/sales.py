"""Streaming sales jobs: running totals, and ingestion with a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from forecourt.functions.money import total
from forecourt.operators.frames import add_to_totals, with_lookup_flags, union_all
from forecourt.operators.rules import any_violated, value_rules
from forecourt.plans.reports.sales import rank_by_revenue, aggregate_by_month
from forecourt.schema.tables import SALES
from forecourt.sources.scratch import resolve_output_folder
from forecourt.sources.store import Change, Store, Upsert
from forecourt.sources.tables import get_dealer_names, open_tables, get_sale_parent_ids
from forecourt.streaming.keyed import build_changelog
from forecourt.streaming.runner import (
    deduplicate_stream,
    read_stream,
    stage_stream,
    write_stream_to_store,
)

# (encode, decode) SQL expressions per column. Keyed state stores integers and keeps the maximum,
# so the id is bitwise inverted to select the lowest one.
_INTEGER_CODECS = {
    "id": ("~id", "~id"),
    "sale_price": ("sale_price * 100", "CAST(sale_price * 0.01 AS decimal(12,2))"),
    "sold_at": ("unix_micros(sold_at)", "timestamp_micros(sold_at)"),
    "recorded_at": ("unix_micros(recorded_at)", "timestamp_micros(recorded_at)"),
}


def stream_monthly_sales(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update ``live_monthly_sales`` from deduplicated sales, including late data."""
    store = Store(
        spark, resolve_output_folder(spark, output_dir, "stream_monthly_sales")
    )
    sales = read_stream(spark, source, "car_sales").select(
        "id", "sold_at", "sale_price"
    )

    def process_batch(batch_df: DataFrame) -> dict[str, Change]:
        monthly_totals = add_to_totals(
            store.get("live_monthly_sales"), aggregate_by_month(batch_df), ["month"]
        )
        return {"live_monthly_sales": Upsert(monthly_totals, ["month"])}

    write_stream_to_store(
        deduplicate_stream(sales), store, "monthly_sales", process_batch, interval
    )
    return store["live_monthly_sales"]


def stream_dealer_ranking(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Rank dealers by revenue and overwrite ``dealer_ranking`` after each micro-batch.

    A dealer whose total falls to zero or below is excluded from the ranking, but stays in
    ``dealer_totals``.
    """
    store = Store(
        spark, resolve_output_folder(spark, output_dir, "stream_dealer_ranking")
    )
    dealers = get_dealer_names(open_tables(spark, source))
    sales = read_stream(spark, source, "car_sales").select(
        "id", "dealer_id", "sale_price"
    )

    def process_batch(batch_df: DataFrame) -> dict[str, Change]:
        partial_totals = [
            batch_df.selectExpr(
                "dealer_id", "1 AS sold_cars", "sale_price AS total_revenue"
            )
        ]
        if "dealer_totals" in store:
            partial_totals.append(store["dealer_totals"])
        totals = (
            union_all(partial_totals)
            .groupBy("dealer_id")
            .agg(
                F.sum("sold_cars").alias("sold_cars"),
                total("total_revenue").alias("total_revenue"),
            )
        )
        ranking = rank_by_revenue(dealers.join(totals, "dealer_id"))
        return {"dealer_totals": totals, "dealer_ranking": ranking}

    write_stream_to_store(
        deduplicate_stream(sales), store, "dealer_ranking", process_batch, interval
    )
    return store["dealer_ranking"]


def stream_sales_intake(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Route incoming sales to ``accepted_sales`` (one per car) or ``quarantined_sales``.

    The quarantine reason is ``invalid``, ``unknown_reference`` or ``already_sold``. For each car,
    the valid sale with the lowest id is accepted, so a late arrival can move a previously accepted
    sale to quarantine. Keyed state tracks each car's accepted sale, so a micro-batch reads neither
    table. Returns the status of every sale.
    """
    store = Store(
        spark, resolve_output_folder(spark, output_dir, "stream_sales_intake")
    )
    parent_ids = get_sale_parent_ids(open_tables(spark, source))
    reason = when(any_violated(value_rules(SALES.fields)), "invalid").when(
        expr("NOT (car_known AND client_known AND dealer_known)"), "unknown_reference"
    )

    def validate_sales(sales: DataFrame) -> DataFrame:
        return with_lookup_flags(sales.distinct(), **parent_ids).select(
            *SALES.columns, reason.alias("reason")
        )

    feed, staged_sales = stage_stream(
        read_stream(spark, source, "car_sales"), store, "sales_intake", validate_sales
    )
    encode_exprs, decode_exprs = (
        {name: expr(codec[i]) for name, codec in _INTEGER_CODECS.items()}
        for i in (0, 1)
    )
    valid_sales = staged_sales.filter("reason IS NULL").drop("reason")
    changelog = build_changelog(
        valid_sales.withColumns(encode_exprs), ["car_id"]
    ).withColumns(decode_exprs)

    def process_batch(batch_df: DataFrame) -> dict[str, Change]:
        newly_accepted = batch_df.filter("sign = 1").select(*SALES.columns)
        rejected = (
            batch_df.drop("sign")
            .distinct()
            .join(newly_accepted.select("id"), "id", "left_anti")
        )
        return {
            "accepted_sales": Upsert(newly_accepted, ["car_id"]),
            "quarantined_sales": Upsert(
                rejected.fillna({"reason": "already_sold"}), ["id"]
            ),
        }

    combined_stream = union_all([staged_sales, changelog])
    write_stream_to_store(
        combined_stream, store, "sales_intake", process_batch, interval, feed=feed
    )
    accepted = store["accepted_sales"].selectExpr(
        "id", "car_id", "'accepted' AS status"
    )
    return accepted.union(store["quarantined_sales"].select("id", "car_id", "reason"))
