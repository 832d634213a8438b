"""Listing reports: the denormalized car catalog, and media and album coverage per dealer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from forecourt.operators.frames import distinct_for_skew_join, union_all
from forecourt.sources.scratch import materialize, resolve_output_folder
from forecourt.sources.store import Store
from forecourt.sources.tables import Source, Tables, get_lookup, open_tables


def car_catalog(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Build and store one denormalized row per car: profile, dealers, features, media, sale status.

    Each child table is aggregated to one row per car before joining to avoid fan-out. The two
    array columns are bounded in size by the number of dealers and features.
    """
    tables = open_tables(spark, source)
    listings = tables["cars"].select(col("id").alias("car_id"), "vin")
    for child_df in (
        tables["car_profiles"].select("car_id", "model", "price"),
        tables["car_sales"].select("car_id", lit(True).alias("sold")).distinct(),
        _collect_dealer_ids(tables),
        _collect_feature_names(tables),
        _summarize_media(tables),
    ):
        listings = listings.join(child_df, "car_id", "left")
    catalog = listings.selectExpr(
        "car_id",
        "vin",
        "model",
        "price",
        "sold IS NOT NULL AS is_sold",
        "coalesce(dealer_ids, array()) AS dealer_ids",
        "coalesce(feature_names, array()) AS feature_names",
        "coalesce(media_count, 0) AS media_count",
        "cover_key",
    )
    store = Store(spark, resolve_output_folder(spark, output_dir, "car_catalog"))
    store.commit({"car_catalog": catalog})
    return store["car_catalog"]


def dealer_media_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count cars without media, media files not in any album, and empty albums per dealer.

    An album entry counts only if its album and media file exist and belong to the entry's car.
    """
    tables = open_tables(spark, source)
    media = tables["media"].selectExpr("id AS media_id", "car_id")
    albums = tables["photo_albums"].selectExpr("id AS album_id", "car_id")
    valid_entries = materialize(
        tables["album_media"]
        .join(albums, albums.columns, "left_semi")
        .join(distinct_for_skew_join(media), media.columns, "left_semi")
    )
    # Valid entries only reference existing media and albums of the same car, so unused = total - used.
    counts_per_car = (
        union_all(
            [
                distinct_for_skew_join(media),
                albums,
                valid_entries.selectExpr("media_id AS used_file", "car_id").distinct(),
                valid_entries.selectExpr("album_id AS used_album", "car_id").distinct(),
            ]
        )
        .groupBy("car_id")
        .agg(
            count("media_id").alias("media_count"),
            (count("media_id") - count("used_file")).alias("loose_files"),
            (count("album_id") - count("used_album")).alias("empty_albums"),
        )
    )
    count_columns = ["media_count", "loose_files", "empty_albums"]
    return (
        tables["cars_dealers"]
        .distinct()
        .join(tables["dealers"], "dealer_id", "left_semi")
        .join(counts_per_car, "car_id", "left")
        .fillna(0, count_columns)
        .groupBy("dealer_id")
        .agg(
            count("*").alias("cars_count"),
            count_if(col("media_count") == 0).alias("cars_without_media"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
    )


def _collect_dealer_ids(tables: Tables) -> DataFrame:
    return (
        tables["cars_dealers"]
        .join(tables["dealers"], "dealer_id", "left_semi")
        .groupBy("car_id")
        .agg(sort_array(collect_set("dealer_id")).alias("dealer_ids"))
    )


def _collect_feature_names(tables: Tables) -> DataFrame:
    named_features = get_lookup(tables, "features", "feature_id").filter(
        "name IS NOT NULL"
    )
    sorted_features = sort_array(collect_set(struct("feature_id", "name")))
    return (
        tables["car_links"]
        .join(named_features, "feature_id")
        .groupBy("car_id")
        .agg(sorted_features["name"].alias("feature_names"))
    )


def _summarize_media(tables: Tables) -> DataFrame:
    """Return each car's media count and cover image (earliest photo, null timestamps last)."""
    photo_types = get_lookup(tables, "media_types", "media_type_id").filter(
        "name = 'photo'"
    )
    sort_key = struct(isnull("created_at"), "created_at", "id", "storage_key")
    cover = F.min(when(col("name").isNotNull(), sort_key))
    return (
        tables["media"]
        .select("id", "car_id", "media_type_id", "created_at", "storage_key")
        .distinct()
        .join(photo_types, "media_type_id", "left")
        .groupBy("car_id")
        .agg(count("*").alias("media_count"), cover["storage_key"].alias("cover_key"))
    )
