"""Track dealer stock and list prices as cars are transferred, repriced and withdrawn.

Snapshot tables are also read as streams, with their rows ordered before any request. Keyed state
holds one row per car and *aspect* and, for links, per dealer. Each micro-batch receives the before
and after images of the affected cars and applies the delta to the dealer totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from forecourt.functions.money import rounded_ratio, total
from forecourt.operators.extremes import update_min_max
from forecourt.operators.frames import add_to_totals, not_matching, union_all
from forecourt.plans.writes.merges import is_transfer
from forecourt.plans.writes.requests import is_request, parse_price_updates
from forecourt.sources.scratch import resolve_output_folder
from forecourt.sources.store import Append, Change, Store, Upsert
from forecourt.sources.tables import get_dealer_names, open_tables
from forecourt.streaming.keyed import build_changelog
from forecourt.streaming.runner import read_stream, write_stream_to_store

INVENTORY = "dealer_inventory"
OFFERS = "dealer_offers"
_TOTALS = "dealer_price_totals"
_EXTREMES = "dealer_price_extremes"

_STATE_KEY = ["car_id", "aspect", "dealer_id"]

# Codes for the aspect column. A link's value is 1 while it exists; a price's value is in cents.
_LINK, _UNPROVEN_LINK, _CAR, _PROFILE, _PRICE = range(5)

_REQUEST_ORDER_EXPRS = ("unix_micros(requested_at) AS made_at", "request_id")
_SNAPSHOT_ORDER_EXPRS = (f"{-(2**63)}L AS made_at", "0 AS request_id")


def stream_dealer_stock(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each dealer's car count in ``dealer_stock`` as cars are transferred.

    Counts are updated incrementally from the links each batch actually adds or removes, and are
    never recomputed. An insert counts only if its car exists.
    """
    store = Store(
        spark, resolve_output_folder(spark, output_dir, "stream_dealer_stock")
    )
    transfers_df = read_stream(spark, source, "write_requests").filter(is_transfer())
    aspect_expr = f"IF(verb = 'insert', {_UNPROVEN_LINK}, {_LINK})"
    event_dfs = [
        _to_events(
            read_stream(spark, source, "cars").selectExpr("id AS car_id"), _CAR, "1"
        ),
        _to_events(read_stream(spark, source, "cars_dealers"), _LINK, "1", "dealer_id"),
        _to_events(transfers_df, aspect_expr, "verb = 'insert'", "dealer_id"),
    ]

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        known_cars_df = batch_df.filter(col("aspect") == _CAR).selectExpr(
            "sign", "car_id", "true AS is_known"
        )
        links_df = (
            batch_df.join(known_cars_df, ["sign", "car_id"], "left")
            .filter(f"aspect = {_LINK} OR aspect = {_UNPROVEN_LINK} AND is_known")
            .groupBy("sign", "car_id", "dealer_id")
            .agg(expr("max_by(value, (made_at, request_id)) AS present"))
        )
        deltas_df = links_df.groupBy("dealer_id").agg(
            expr("sum(sign * present) AS cars_count")
        )
        counts_df = add_to_totals(store.get("dealer_stock"), deltas_df, ["dealer_id"])
        return {"dealer_stock": Upsert(counts_df, ["dealer_id"])}

    changelog_df = build_changelog(union_all(event_dfs), _STATE_KEY)
    write_stream_to_store(changelog_df, store, "dealer_stock", build_changes, interval)
    dealers_df = get_dealer_names(open_tables(spark, source))
    return dealers_df.join(store["dealer_stock"].filter("cars_count > 0"), "dealer_id")


def stream_dealer_inventory(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each dealer's car count and average, min and max list price in ``dealer_inventory``.

    The latest insert or delete applies for each link, and the latest valid price for each profile.
    Profile deletes are permanent. ``dealer_offers`` logs car count deltas by dealer and price, and
    is read only when a dealer loses its last car at the minimum or maximum price.
    """
    store = Store(
        spark, resolve_output_folder(spark, output_dir, "stream_dealer_inventory")
    )
    requests_df = read_stream(spark, source, "write_requests")
    profiles_df = read_stream(spark, source, "car_profiles")
    event_dfs = [
        _to_events(read_stream(spark, source, "cars_dealers"), _LINK, "1", "dealer_id"),
        _to_events(profiles_df, _PROFILE, "1"),
        _to_events(profiles_df, _PRICE, "price * 100"),
        _to_events(
            requests_df.filter(is_transfer()), _LINK, "verb = 'insert'", "dealer_id"
        ),
        _to_events(
            requests_df.filter(is_request("delete", "car_profiles")), _PROFILE, "0"
        ),
        _to_events(
            parse_price_updates(requests_df).filter("fault IS NULL"),
            _PRICE,
            "price * 100",
        ),
    ]

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        staged_offers = store.stage(OFFERS, _compute_offer_deltas(batch_df))
        offer_deltas_df = store.read(staged_offers)
        staged_totals = store.stage(
            _TOTALS, _update_totals(store.get(_TOTALS), offer_deltas_df)
        )
        staged_extremes = store.stage(
            _EXTREMES, _update_extremes(store, offer_deltas_df)
        )
        report_df = (
            get_dealer_names(open_tables(spark, source))
            .join(store.read(staged_totals), "dealer_id")
            .join(store.read(staged_extremes), "dealer_id", "left")
            .select(
                "dealer_id",
                "dealer_name",
                "cars_count",
                rounded_ratio(col("amount"), col("priced")).alias("average_price"),
                col("lowest.value").alias("minimum_price"),
                col("highest.value").alias("maximum_price"),
            )
        )
        return {
            OFFERS: Append(staged_offers),
            _TOTALS: staged_totals,
            _EXTREMES: staged_extremes,
            INVENTORY: report_df,
        }

    write_stream_to_store(
        build_changelog(union_all(event_dfs), _STATE_KEY),
        store,
        INVENTORY,
        build_changes,
        interval,
    )
    return store[INVENTORY]


def _to_events(
    df: DataFrame, aspect: int | str, value_expr: str, dealer_expr: str = "0L"
) -> DataFrame:
    order_exprs = (
        _REQUEST_ORDER_EXPRS if "request_id" in df.columns else _SNAPSHOT_ORDER_EXPRS
    )
    return df.selectExpr(
        "car_id",
        f"{aspect} AS aspect",
        f"{dealer_expr} AS dealer_id",
        *order_exprs,
        f"bigint({value_expr}) AS value",
    ).dropna()


def _compute_offer_deltas(changelog_df: DataFrame) -> DataFrame:
    """Compute the net change in car ``count`` for each dealer and price (``value``)."""
    profiles_df = changelog_df.groupBy("sign", "car_id").agg(
        expr(f"any(aspect = {_PROFILE} AND value = 1) AS is_listed"),
        expr(
            f"CAST(max(IF(aspect = {_PRICE}, value, NULL)) * 0.01 AS decimal(12,2)) AS price"
        ),
    )
    return (
        changelog_df.filter(f"aspect = {_LINK} AND value = 1")
        .join(profiles_df.filter("is_listed"), ["sign", "car_id"])
        .groupBy("dealer_id", "price")
        .agg(F.sum("sign"))
        .toDF("dealer_id", "value", "count")
        .filter("count != 0")
        .orderBy("dealer_id", "value")
    )


def _update_totals(
    totals_df: DataFrame | None, offer_deltas_df: DataFrame
) -> DataFrame:
    deltas_df = offer_deltas_df.selectExpr(
        "dealer_id",
        "count AS cars_count",
        "nvl2(value, count, 0) AS priced",
        "value * count AS amount",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("cars_count", "priced")]
    combined_df = deltas_df if totals_df is None else deltas_df.union(totals_df)
    updated_df = combined_df.groupBy("dealer_id").agg(
        *sum_exprs, total("amount").alias("amount")
    )
    return updated_df.filter("cars_count > 0")


def _update_extremes(store: Store, offer_deltas_df: DataFrame) -> DataFrame:
    empty_offers_df = offer_deltas_df.limit(0)
    price_count = struct("value", "count")
    empty_extremes_df = empty_offers_df.select(
        "dealer_id", price_count.alias("lowest"), price_count.alias("highest")
    )
    extremes_df = store.get(_EXTREMES, empty_extremes_df)
    unchanged_df = not_matching(
        extremes_df, offer_deltas_df.dropna().select("dealer_id")
    )
    return unchanged_df.union(
        update_min_max(extremes_df, store.get(OFFERS, empty_offers_df), offer_deltas_df)
    )
