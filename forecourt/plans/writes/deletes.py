"""Cascading deletes driven by the declared foreign keys.

A whole batch is rejected if a RESTRICT foreign key references any of its rows. A row is deleted
if at least one batch that targets it is accepted, and CASCADE foreign keys delete its child rows.
All tables affected by a job are committed as one version.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count_distinct,
    isnotnull,
    isnull,
    when,
)

from forecourt.operators.cascade import (
    CascadeDeleteResult,
    cascade_delete,
    restricting_keys,
)
from forecourt.operators.frames import (
    with_lookup_flags,
    filter_by_keys,
    not_matching,
    row_counts,
)
from forecourt.operators.keys import parent_keys
from forecourt.plans.writes.identity import LAST_IDS, last_ids, used_ids
from forecourt.plans.writes.job import (
    WritePlan,
    WriteJob,
    filter_accepted,
    reject_failed_batches,
)
from forecourt.plans.writes.requests import TARGET_ID_COLUMNS, is_request
from forecourt.schema.model import Table
from forecourt.schema.tables import CARS, CLIENTS, DEALERS, LOOKUPS
from forecourt.sources.scratch import materialize
from forecourt.sources.store import Append
from forecourt.sources.tables import Source, Tables

ReportBuilder = Callable[[Tables, DataFrame, CascadeDeleteResult], DataFrame]


def delete_cars_cascade(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete cars with their links, media and albums, unless a profile or sale references them.

    Returns the deleted and remaining row counts for each of the six tables. The rejection log
    marks the cars that blocked a batch as ``restricted``.
    """
    return _build_delete_job("delete_cars_cascade", CARS, _build_cars_report).report(
        spark, source, output_dir
    )


def delete_clients_cascade(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete clients and their car links, unless they bought a car. Returns a status per client."""
    job = _build_delete_job("delete_clients_cascade", CLIENTS, _build_clients_report)
    return job.report(spark, source, output_dir)


def delete_dealers_cascade(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete dealers and their stock links, unless they have sales.

    Returns each dealer's status, its removed link count, and how many of its cars are now unlisted.
    """
    job = _build_delete_job("delete_dealers_cascade", DEALERS, _build_dealers_report)
    return job.report(spark, source, output_dir)


def delete_lookups_cascade(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete services and features with their car links, and media types that no file uses."""
    job = _build_delete_job("delete_lookups_cascade", LOOKUPS, _build_lookups_report)
    return job.report(spark, source, output_dir)


def delete_media_and_albums(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete media and albums with their album entries, and return the remaining entries.

    No foreign key restricts these deletes. A deleted album's media is kept, as are empty albums.
    """
    table_names = ("media", "photo_albums")

    def build_plan(tables: Tables, requests: DataFrame) -> WritePlan:
        ids = {name: get_delete_ids(requests, name) for name in table_names}
        patches = cascade_delete(tables, ids).patches
        return WritePlan({**patches, LAST_IDS: Append(last_ids(tables, table_names))})

    job = WriteJob(
        "delete_media_and_albums", is_request("delete", *table_names), build_plan
    )
    return job.run(spark, source, output_dir)["album_media"].distinct()


def get_delete_ids(requests: DataFrame, table_name: str) -> DataFrame:
    """Return the target ``id`` of every delete request for the table."""
    deletes = requests.filter(is_request("delete", table_name))
    return deletes.select(col(TARGET_ID_COLUMNS[table_name]).alias("id"))


def _build_delete_job(name: str, table: Table, build_report: ReportBuilder) -> WriteJob:
    id_column = TARGET_ID_COLUMNS[table.name]

    def build_plan(tables: Tables, requests: DataFrame) -> WritePlan:
        verdicts = _validate_deletes(tables, requests, table)
        accepted_df = filter_accepted(verdicts).filter("found")
        deletion = cascade_delete(tables, {table.name: accepted_df.select(id_column)})
        changes = {**deletion.patches, LAST_IDS: used_ids(accepted_df, id_column)}
        return WritePlan(changes, verdicts, build_report(tables, verdicts, deletion))

    return WriteJob(name, is_request("delete", table.name), build_plan)


def _validate_deletes(tables: Tables, requests: DataFrame, table: Table) -> DataFrame:
    """Add ``found``, a rejection ``reason`` and ``fault`` (the blocking tables) to each request."""
    id_column = TARGET_ID_COLUMNS[table.name]
    target_df = tables[table.name]
    references_by_table = {}
    for child, foreign_key in restricting_keys(table):
        references = tables[child.name].select(*foreign_key.columns)
        if foreign_key.kind:
            references = filter_by_keys(references, parent_keys(target_df, foreign_key))
        references_by_table[child.name] = references.toDF(id_column)
    blocking_tables = concat_ws(
        ",", *(when(col(name), name) for name in references_by_table)
    )
    flagged_df = with_lookup_flags(
        requests,
        found=target_df.select(table.id_column).toDF(id_column),
        **references_by_table
    )
    is_restricted = col("found") & (blocking_tables != "")
    request_verdicts = flagged_df.withColumns(
        {
            "reason": when(is_restricted, "restricted"),
            "fault": when(is_restricted, blocking_tables),
        }
    )
    return materialize(reject_failed_batches(materialize(request_verdicts)))


def _get_delete_statuses(verdicts: DataFrame, id_column: str) -> DataFrame:
    status = (
        when(~bool_or("found"), "not_found")
        .when(bool_or(isnull("reason")), "deleted")
        .otherwise("refused")
    )
    return (
        verdicts.filter(isnotnull(id_column))
        .groupBy(id_column)
        .agg(status.alias("status"))
    )


def _with_car_count(
    statuses: DataFrame, links: DataFrame, count_column: str
) -> DataFrame:
    """Add the count of distinct cars in ``links``, keyed by the first column of ``statuses``."""
    id_column = statuses.columns[0]
    counts = links.groupBy(id_column).agg(count_distinct("car_id").alias(count_column))
    return statuses.join(counts, id_column, "left").fillna({count_column: 0})


def _build_cars_report(
    tables: Tables, verdicts: DataFrame, deletion: CascadeDeleteResult
) -> DataFrame:
    initial_counts = row_counts(
        {name: tables[name] for name in deletion.removed}, "table_name"
    )
    deleted_counts = row_counts(deletion.removed, "table_name").toDF(
        "table_name", "rows_deleted"
    )
    return deleted_counts.join(initial_counts, "table_name").selectExpr(
        "table_name", "rows_deleted", "row_count - rows_deleted AS rows_left"
    )


def _build_clients_report(
    tables: Tables, verdicts: DataFrame, deletion: CascadeDeleteResult
) -> DataFrame:
    statuses = _get_delete_statuses(verdicts, "client_id")
    return _with_car_count(statuses, deletion.removed["car_links"], "links_removed")


def _build_dealers_report(
    tables: Tables, verdicts: DataFrame, deletion: CascadeDeleteResult
) -> DataFrame:
    removed_links = materialize(deletion.removed["cars_dealers"])
    remaining_links = filter_by_keys(
        tables["cars_dealers"], removed_links.select("car_id")
    ).join(deletion.kept["dealers"], "dealer_id", "left_semi")
    unlisted_cars = not_matching(removed_links, remaining_links.select("car_id"))
    statuses = _with_car_count(
        _get_delete_statuses(verdicts, "dealer_id"), removed_links, "links_removed"
    )
    return _with_car_count(statuses, unlisted_cars, "cars_unlisted")


def _build_lookups_report(
    tables: Tables, verdicts: DataFrame, deletion: CascadeDeleteResult
) -> DataFrame:
    def select_lookup_keys(lookups: DataFrame) -> DataFrame:
        return lookups.select(col("id").alias("lookup_id"), "kind")

    lookup_links = deletion.removed["car_links"].selectExpr(
        "car_id",
        "stack(2, 'services', service_id, 'features', feature_id) AS (kind, lookup_id)",
    )
    removed_links = filter_by_keys(
        lookup_links, select_lookup_keys(deletion.removed["lookups"])
    )
    statuses = _get_delete_statuses(verdicts, "lookup_id").join(
        select_lookup_keys(tables["lookups"]), "lookup_id", "left"
    )
    statuses = statuses.select("lookup_id", "kind", "status")
    return _with_car_count(statuses, removed_links, "links_removed")
