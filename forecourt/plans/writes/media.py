"""Rename, move and delete media files and albums in stored tables.

Renames and deletes reduce to aggregations: the last rename and the first delete win. Moves are
order-dependent, because an album entry locks its file and album to their car until either is
deleted at that car. Moves are therefore resolved by fixed-point iteration: each pass validates all
moves against the previous estimate of which ones apply. A move depends only on earlier moves, so
the result matches sequential execution. Convergence takes two or three passes.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from forecourt.functions.payload import is_supplied
from forecourt.operators.frames import (
    with_lookup_flags,
    filter_by_keys,
    not_matching,
    null_safe_join,
    prepare_skew_join,
    union_all,
)
from forecourt.operators.ordered import previous_value, with_window_measures
from forecourt.plans.writes.identity import LAST_IDS, used_ids
from forecourt.plans.writes.job import WritePlan, WriteJob, filter_accepted
from forecourt.plans.writes.requests import (
    TARGET_ID_COLUMNS,
    is_request,
    first_payload_error,
    get_payload_fields,
    target_id,
    with_typed_values,
)
from forecourt.plans.writes.updates import last_settings, patched
from forecourt.schema.model import Table
from forecourt.schema.tables import ALBUM_ENTRIES, ALBUMS, MEDIA
from forecourt.session import run_concurrently
from forecourt.sources.patches import Patch
from forecourt.sources.scratch import materialize, resolve_output_folder
from forecourt.sources.store import Staged, Store, Upsert
from forecourt.sources.tables import (
    Source,
    Tables,
    get_car_ids,
    open_tables,
    build_source_property,
    deduplicate_rows,
)

NET_CHANGES = "patch_media_tables"

_TABLES = {table.name: table for table in (MEDIA, ALBUMS, ALBUM_ENTRIES)}
_ITEM_TABLES = (MEDIA.name, ALBUMS.name)

# Media files and albums are processed together as "items" with this shared schema.
_ITEM_KEY = ["table_name", "id"]
_VALUE_COLUMNS = ["car_id", "name", "storage_key", "updated_at"]

_CHANGE_KEY = ["table_name", "media_id", "album_id", "old_car_id"]

# Sort key for requests, and sentinels that sort before and after every request.
_REQUEST_ORDER_EXPR = "array(unix_micros(requested_at), request_id)"
_EVER = "CAST(array() AS array<long>)"
_NEVER = f"array({2**63 - 1}L)"


def patch_media_tables(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    rows_per_file: int = 1_000_000,
) -> DataFrame:
    """Rename, move and delete media files and albums, rewriting only the affected data files.

    Any of the three tables missing from the store is initialized first, sorted by id, with at most
    ``rows_per_file`` rows per file. Pending requests then apply individually, in order. An update
    is rejected as ``invalid``, ``unknown_reference``, or ``restricted`` if it would orphan an album
    entry. Returns every row that was deleted or differs from its originally stored version.
    """
    store = Store(spark, resolve_output_folder(spark, output_dir, NET_CHANGES))
    _initialize_missing_tables(store, source, rows_per_file)
    request_filter = is_request("update", *_ITEM_TABLES) | is_request(
        "delete", *_ITEM_TABLES
    )
    job = WriteJob(NET_CHANGES, request_filter, _plan_media_changes)
    changes = job.report(spark, source, store.root).filter(
        "before IS DISTINCT FROM after"
    )
    outcome = when(isnull("after"), "deleted").otherwise("updated").alias("outcome")
    return changes.select(*_CHANGE_KEY, outcome, "after.*")


def _initialize_missing_tables(
    store: Store, source: Source, rows_per_file: int
) -> None:
    """Load missing tables into the store, sorted by key.

    Ids increase over time, so the recent rows that most requests target cluster in a few files.
    """

    def stage_table(name: str) -> Staged:
        rows = deduplicate_rows(open_tables(store.spark, source)[name], _TABLES[name])
        return store.stage(
            name, rows.orderBy(*_TABLES[name].key), maxRecordsPerFile=rows_per_file
        )

    if missing := [name for name in _TABLES if name not in store]:
        store.commit(
            run_concurrently(store.spark, stage_table, missing),
            build_source_property(store, source),
        )


def _plan_media_changes(tables: Tables, requests: DataFrame) -> WritePlan:
    requests = materialize(
        requests.withColumns(
            {"id": target_id(*_ITEM_TABLES), "step": expr(_REQUEST_ORDER_EXPR)}
        )
    )
    items = materialize(_get_target_items(tables, requests))
    updates = materialize(_prevalidate_updates(tables, requests, items))
    entries = [
        filter_by_keys(tables[ALBUM_ENTRIES.name], _select_parent_items(items, name))
        for name in _ITEM_TABLES
    ]
    entries = materialize(union_all(entries).distinct())

    car_assignments = _resolve_moves(
        items, filter_accepted(updates).filter("car_id IS NOT NULL"), entries
    )
    blocked_moves = car_assignments.filter("is_refused").selectExpr(
        "step", "'album_media' AS held_by"
    )
    validated = updates.join(blocked_moves, "step", "left").withColumns(
        {
            "reason": coalesce("reason", when(isnotnull("held_by"), "restricted")),
            "fault": coalesce("fault", "held_by"),
        }
    )
    changed_items = materialize(_get_changed_items(items, filter_accepted(validated)))
    deleted_entries = materialize(
        _with_removed_at(entries, car_assignments).filter(f"removed_at < {_NEVER}")
    )
    deleted_entries = deleted_entries.select(*ALBUM_ENTRIES.columns)
    changes = {
        **{
            name: _build_item_patch(tables[name], _TABLES[name], changed_items)
            for name in _ITEM_TABLES
        },
        "album_media": Patch(
            tables["album_media"],
            [deleted_entries],
            partial(not_matching, keys=deleted_entries),
        ),
        LAST_IDS: used_ids(changed_items, "id"),
    }
    return WritePlan(
        changes,
        validated,
        _merge_net_changes(changed_items, deleted_entries, tables.get(NET_CHANGES)),
    )


def _get_target_items(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return the targeted files and albums, with their first delete step as ``deleted_at``."""
    stored = union_all(
        tables[name]
        .withColumnRenamed("filename", "name")
        .withColumn("table_name", lit(name))
        for name in _ITEM_TABLES
    )
    deleted_at = F.min(when(col("verb") == "delete", col("step"))).alias("deleted_at")
    targets = prepare_skew_join(requests.groupBy(*_ITEM_KEY).agg(deleted_at))
    return (
        stored.select(*_ITEM_KEY, *_VALUE_COLUMNS).join(targets, _ITEM_KEY).distinct()
    )


def _prevalidate_updates(
    tables: Tables, requests: DataFrame, items: DataFrame
) -> DataFrame:
    """Validate the payload and car reference of each update whose target row still exists.

    Album entry constraints are checked separately.
    """
    updates = (
        requests.filter("verb = 'update'")
        .join(items.select(*_ITEM_KEY, "deleted_at"), _ITEM_KEY)
        .filter(f"step < nvl(deleted_at, {_NEVER})")
    )
    fields = {name: get_payload_fields(_TABLES[name]) for name in _ITEM_TABLES}
    errors = [
        when(_is_table(name), first_payload_error(fields[name], partial=True))
        for name in _ITEM_TABLES
    ]
    typed = with_typed_values(
        with_lookup_flags(updates, car_known=get_car_ids(tables)),
        sum(fields.values(), []),
    )
    is_unknown_car = isnotnull("car_id") & ~col("car_known")
    return typed.withColumn("fault", coalesce(*errors)).withColumns(
        {
            "reason": when(isnotnull("fault"), "invalid").when(
                is_unknown_car, "unknown_reference"
            ),
            "fault": coalesce("fault", when(is_unknown_car, "reference:car_id")),
        }
    )


def _resolve_moves(items: DataFrame, moves: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each item's initial car assignment and its moves, iterated to a fixed point.

    ``arrives`` flags assignments that take effect and ``is_refused`` flags rejected moves.
    """
    columns = [*_ITEM_KEY, "step", "car_id", "deleted_at"]
    car_assignments = union_all([items.withColumn("step", expr(_EVER)), moves]).select(
        *columns
    )
    car_assignments = car_assignments.withColumn("arrives", lit(True))
    is_locked = coalesce(col("hold.until") > col("step"), lit(False))
    while True:
        parent_refs = _with_removed_at(entries, car_assignments).selectExpr(
            "stack(2, 'media', media_id, 'photo_albums', album_id) AS (table_name, id)",
            "car_id",
            "removed_at",
        )
        locks = parent_refs.groupBy(*_ITEM_KEY, "car_id").agg(
            F.max("removed_at").alias("until")
        )
        windowed = with_window_measures(
            car_assignments.join(
                prepare_skew_join(locks), [*_ITEM_KEY, "car_id"], "left"
            ),
            [*_ITEM_KEY, "step"],
            hold=previous_value(
                expr("IF(arrives AND until > step, (car_id, until), NULL)"), _ITEM_KEY
            ),
        )
        car_assignments = materialize(
            windowed.select(
                *columns,
                (col("arrives") == is_locked).alias("guessed_wrong"),
                (~is_locked).alias("arrives"),
                (is_locked & (col("hold.car_id") != col("car_id"))).alias("is_refused"),
            )
        )
        if car_assignments.filter("guessed_wrong").isEmpty():
            return car_assignments


def _with_removed_at(entries: DataFrame, car_assignments: DataFrame) -> DataFrame:
    """Add ``removed_at``: the first step that deletes a parent assigned to the entry's car."""
    deleted_items = (
        car_assignments.filter("arrives AND deleted_at IS NOT NULL")
        .groupBy(*_ITEM_KEY, "deleted_at")
        .agg(max_by("car_id", "step").alias("car_id"))
    )
    entries = entries.withColumn("removed_at", expr(_NEVER))
    for name in _ITEM_TABLES:
        parents = _select_parent_items(deleted_items, name, "car_id", "deleted_at")
        entries = (
            entries.join(parents, [TARGET_ID_COLUMNS[name], "car_id"], "left")
            .withColumn("removed_at", least("removed_at", "deleted_at"))
            .drop("deleted_at")
        )
    return entries


def _get_changed_items(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Return changed items with ``before`` and ``after`` values; ``after`` is null if deleted."""
    is_file = _is_table(MEDIA.name)
    update_conditions = {
        "car_id": isnotnull("car_id"),
        "name": when(is_file, is_supplied("filename")).otherwise(is_supplied("name")),
        "storage_key": is_file & is_supplied("storage_key"),
        "updated_at": is_file,
    }
    name = when(is_file, col("filename")).otherwise(col("name"))
    normalized = updates.withColumns({"name": name, "updated_at": col("requested_at")})
    latest_values = last_settings(normalized, _ITEM_KEY, update_conditions, ["step"])
    values = struct(*_VALUE_COLUMNS)
    return (
        patched(
            items.withColumn("before", values),
            latest_values,
            _ITEM_KEY,
            update_conditions,
        )
        .select(*_ITEM_KEY, "before", when(isnull("deleted_at"), values).alias("after"))
        .filter("before IS DISTINCT FROM after")
    )


def _build_item_patch(
    stored: DataFrame, table: Table, changed_items: DataFrame
) -> Patch:
    table_changes = changed_items.filter(_is_table(table.name)).selectExpr(
        "id", "after", "true AS is_changed"
    )
    column_mapping = {
        "filename" if (table, name) == (MEDIA, "name") else name: name
        for name in _VALUE_COLUMNS
    }
    values = {
        column: expr(f"IF(is_changed, after.{name}, {column})")
        for column, name in column_mapping.items()
        if column in table.columns
    }

    def apply_changes(df: DataFrame) -> DataFrame:
        remaining = df.join(table_changes, "id", "left").filter(
            "is_changed IS NULL OR after IS NOT NULL"
        )
        return remaining.withColumns(values).select(*table.columns).orderBy("id")

    return Patch(stored, [table_changes.select("id")], apply_changes)


def _merge_net_changes(
    changed_items: DataFrame,
    deleted_entries: DataFrame,
    previous_report: DataFrame | None,
) -> Upsert:
    """Build the change report upsert, preserving the ``before`` values from previous runs."""
    id_columns = {
        TARGET_ID_COLUMNS[name]: when(_is_table(name), col("id"))
        for name in _ITEM_TABLES
    }
    items = changed_items.withColumns(id_columns)
    if previous_report is not None:
        original_values = previous_report.select(
            "table_name", *id_columns, col("before").alias("first")
        )
        items = null_safe_join(
            items, original_values, ["table_name", *id_columns], "left"
        )
        items = items.withColumn("before", coalesce("first", "before"))
    entries = deleted_entries.withColumns(
        {"table_name": lit("album_media"), "before": struct("car_id")}
    )
    rows = union_all([items, entries]).withColumn("old_car_id", col("before.car_id"))
    return Upsert(rows.select(*_CHANGE_KEY, "before", "after"), _CHANGE_KEY)


def _select_parent_items(
    items: DataFrame, table_name: str, *extra_columns: str
) -> DataFrame:
    """Select one table's items, aliasing ``id`` to the matching album entry foreign key."""
    return items.filter(_is_table(table_name)).select(
        col("id").alias(TARGET_ID_COLUMNS[table_name]), *extra_columns
    )


def _is_table(name: str) -> Column:
    return col("table_name") == name
