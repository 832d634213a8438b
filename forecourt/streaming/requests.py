"""Apply streaming price updates, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, isnull, struct

from forecourt.operators.frames import union_all
from forecourt.plans.writes.requests import REQUEST_ORDER, parse_price_updates
from forecourt.schema.tables import WRITE_REQUESTS
from forecourt.sources.scratch import resolve_output_folder
from forecourt.sources.store import Change, Store, Upsert
from forecourt.streaming.runner import read_stream, write_stream_to_store


def stream_profile_prices(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert incoming price updates into ``price_list``, which is seeded from the car profiles.

    Streaming state holds each car's latest update, so a batch can write its prices without reading
    the table. Updates with a malformed payload or an invalid price go to
    ``quarantined_price_updates``.
    """
    store = Store(
        spark, resolve_output_folder(spark, output_dir, "stream_profile_prices")
    )
    updates_df = parse_price_updates(read_stream(spark, source, "write_requests"))
    valid_df = updates_df.filter("fault IS NULL AND price IS NOT NULL").selectExpr(
        "car_id", "price", "requested_at AS updated_at", *REQUEST_ORDER
    )
    profiles_df = read_stream(spark, source, "car_profiles").select(
        "car_id", "price", "updated_at"
    )
    # Profile rows have null request columns, so they sort before all updates.
    latest = F.max(struct(*REQUEST_ORDER, "price", "updated_at")).alias("latest")
    prices_df = (
        union_all([profiles_df, valid_df])
        .groupBy("car_id")
        .agg(latest, bool_or(isnull("request_id")).alias("has_profile"))
    )
    rejected_struct = struct(*WRITE_REQUESTS.columns, "fault").alias("refused")
    rejected_df = updates_df.filter("fault IS NOT NULL").select(rejected_struct)

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        current_df = batch_df.filter("has_profile").select(
            "car_id", "latest.price", "latest.updated_at"
        )
        quarantined_df = (
            batch_df.filter("refused IS NOT NULL").select("refused.*").distinct()
        )
        return {
            "price_list": Upsert(current_df, ["car_id"]),
            "quarantined_price_updates": Upsert(quarantined_df, ["request_id"]),
        }

    write_stream_to_store(
        union_all([prices_df, rejected_df]),
        store,
        "profile_prices",
        build_changes,
        interval,
    )
    return store["price_list"]
