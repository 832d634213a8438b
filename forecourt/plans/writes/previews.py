"""Dry-run previews of what pending requests would do or what blocks them. No table is modified."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from forecourt.functions.payload import is_supplied, with_payload_entries
from forecourt.functions.text import is_blank
from forecourt.operators.cascade import blocking_rows, restricting_keys
from forecourt.operators.frames import (
    with_lookup_flags,
    filter_by_keys,
    not_matching,
    prepare_skew_join,
    union_all,
)
from forecourt.plans.writes.deletes import get_delete_ids
from forecourt.plans.writes.requests import (
    PAYLOAD_COLUMNS,
    TARGET_ID_COLUMNS,
    is_request,
    get_payload_fields,
    parse_payload_value,
    target_id,
    build_parse_rules,
    with_typed_values,
)
from forecourt.schema.model import Field
from forecourt.schema.tables import (
    CLIENTS,
    DATA_TABLES,
    PROFILES,
    SALES,
    WRITE_REQUESTS,
)
from forecourt.sources.scratch import resolve_output_folder
from forecourt.sources.store import Store
from forecourt.sources.tables import Source, Tables, get_car_ids, open_tables


def conform_profile_inserts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Cast submitted profiles to the schema types and report unparseable values.

    An unparseable value becomes null and its column is listed in ``bad_columns``. Strings are left
    unchanged and no other rules are checked. Requests whose payload is not a JSON object are
    quarantined in the output store's ``broken_profile_inserts`` table.
    """
    requests = open_tables(spark, source)["write_requests"]
    fields = [replace(field, max_length=None) for field in get_payload_fields(PROFILES)]
    typed = with_typed_values(
        requests.filter(is_request("insert", "car_profiles")).distinct(), fields
    )

    store = Store(
        spark, resolve_output_folder(spark, output_dir, "conform_profile_inserts")
    )
    malformed = typed.filter("entries IS NULL").select(*WRITE_REQUESTS.columns)
    store.commit({"broken_profile_inserts": malformed})

    bad_columns = array(
        *(when(rule.broken, rule.column) for rule in build_parse_rules(fields))
    )
    return typed.filter("entries IS NOT NULL").select(
        "request_id",
        "car_id",
        *PAYLOAD_COLUMNS["car_profiles"],
        sort_array(array_compact(bad_columns)).alias("bad_columns"),
    )


def apply_timestamp_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the values each pending insert would store in timestamp columns with a default.

    ``origin`` is ``default`` if the column is omitted and falls back to the request time,
    ``supplied`` for a valid timestamp, and ``rejected`` otherwise, including for an explicit null.
    """
    tables_with_defaults = (PROFILES, CLIENTS, SALES)
    inserts = open_tables(spark, source)["write_requests"].filter(
        is_request("insert", *(table.name for table in tables_with_defaults))
    )
    timestamps = [
        when(
            col("table_name") == table.name,
            array(
                *(
                    _build_timestamp_preview(field)
                    for field in table.fields
                    if field.defaults_to_now
                )
            ),
        )
        for table in tables_with_defaults
    ]
    origin = (
        when(isnull("stored_value"), "rejected")
        .when(col("supplied"), "supplied")
        .otherwise("default")
    )
    return (
        with_payload_entries(inserts.distinct())
        .select("request_id", "table_name", inline(coalesce(*timestamps)))
        .select(
            "request_id",
            "table_name",
            "column_name",
            origin.alias("origin"),
            "stored_value",
        )
    )


def delete_blockers(spark: SparkSession, source: Source) -> DataFrame:
    """List the profiles, sales and media files that block the requested deletes."""
    tables = open_tables(spark, source)
    return union_all(
        blocking_rows(
            tables, parent, get_delete_ids(tables["write_requests"], parent.name)
        )
        for parent in DATA_TABLES.values()
        if restricting_keys(parent)
    ).distinct()


def released_storage_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List the storage keys that the requested media deletes would leave unreferenced.

    Media files may share an object, so only these keys are safe to delete from object storage.
    """
    tables = open_tables(spark, source)
    files = (
        tables["media"]
        .filter(~is_blank(col("storage_key")))
        .select("id", "storage_key")
    )
    delete_ids = get_delete_ids(tables["write_requests"], "media")
    deleted = filter_by_keys(files, delete_ids).distinct()
    still_referenced = filter_by_keys(
        not_matching(files, delete_ids), deleted.select("storage_key")
    )
    counts = deleted.groupBy("storage_key").agg(count("*").alias("deleted_files"))
    return counts.join(
        still_referenced.select("storage_key").distinct(), "storage_key", "left_anti"
    )


def car_move_blockers(spark: SparkSession, source: Source) -> DataFrame:
    """Independently validate each request to move a media file or album to another car.

    Album entries reference a file or album by id and car, so a move is ``blocked`` while any such
    entry exists. Other statuses are ``not_found``, ``unchanged``, ``unknown_car`` and ``allowed``.
    """
    tables = open_tables(spark, source)
    table_names = ("media", "photo_albums")
    moves = (
        tables["write_requests"]
        .filter(is_request("update", *table_names) & isnotnull("car_id"))
        .select(
            "request_id",
            "table_name",
            target_id(*table_names).alias("row_id"),
            "car_id",
        )
        .distinct()
    )
    stored = prepare_skew_join(
        union_all(_get_rows_to_move(tables, moves, name) for name in table_names)
    )
    status = (
        when(isnull("entry_count"), "not_found")
        .when(col("stored_car_id") == col("car_id"), "unchanged")
        .when(~col("car_known"), "unknown_car")
        .when(col("entry_count") > 0, "blocked")
        .otherwise("allowed")
    )
    return (
        with_lookup_flags(moves, car_known=get_car_ids(tables))
        .join(stored, ["table_name", "row_id"], "left")
        .select(
            "request_id",
            "table_name",
            "row_id",
            col("car_id").alias("new_car_id"),
            coalesce("entry_count", lit(0)).alias("entry_count"),
            status.alias("status"),
        )
    )


def _build_timestamp_preview(field: Field) -> Column:
    return struct(
        lit(field.name).alias("column_name"),
        is_supplied(field.name).alias("supplied"),
        parse_payload_value(field).alias("stored_value"),
    )


def _get_rows_to_move(tables: Tables, moves: DataFrame, table_name: str) -> DataFrame:
    """Return the table's rows targeted by a move, with their current car and album entry count."""
    target_ids = moves.filter(col("table_name") == table_name).select("row_id")
    rows = tables[table_name].select(col("id").alias("row_id"), "car_id")
    entries = tables["album_media"].withColumn(
        "row_id", col(TARGET_ID_COLUMNS[table_name])
    )
    counts = (
        filter_by_keys(entries, target_ids)
        .distinct()
        .groupBy("row_id", "car_id")
        .count()
    )
    return (
        filter_by_keys(rows, target_ids)
        .distinct()
        .join(counts, ["row_id", "car_id"], "left")
        .select(
            lit(table_name).alias("table_name"),
            "row_id",
            col("car_id").alias("stored_car_id"),
            coalesce("count", lit(0)).alias("entry_count"),
        )
    )
