"""The replay job: validate requests, resolve conflicts between them and apply the accepted ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from forecourt.operators.frames import not_matching, union_all
from forecourt.operators.rules import first_violation, value_rules
from forecourt.plans.replay.apply import fates
from forecourt.plans.replay.settle import settle
from forecourt.plans.replay.steps import addressed, typed
from forecourt.plans.writes.identity import (
    LAST_IDS,
    NUMBERED_TABLES,
    brings_own_id,
    issue_ids,
    used_ids,
)
from forecourt.plans.writes.job import (
    WritePlan,
    WriteJob,
    filter_accepted,
    reject_failed_batches,
)
from forecourt.plans.writes.requests import (
    TARGET_ID_COLUMNS,
    get_insert_fields,
    is_request,
    first_payload_error,
    get_payload_fields,
    target_id,
)
from forecourt.schema.tables import (
    ALBUMS,
    CAR_LINKS,
    CARS,
    CARS_DEALERS,
    CLIENTS,
    LOOKUPS,
    MEDIA,
    PROFILES,
    SALES,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.store import Append
from forecourt.sources.tables import Source, Tables

INSERTABLE_TABLES = (CARS, PROFILES, CLIENTS, SALES, CARS_DEALERS)
UPDATABLE_TABLES = (PROFILES, CLIENTS, MEDIA, ALBUMS, CAR_LINKS, LOOKUPS)
DELETABLE_TABLE_NAMES = (*TARGET_ID_COLUMNS, CARS_DEALERS.name)


def replay_write_requests(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply all pending batches in order, each as an atomic transaction.

    Batches are ordered by ``batch_id`` and their requests by ``request_id``. Each request sees all
    earlier changes, including cascades. Inserts get generated ids and default timestamps, updates
    are timestamped, and updating or deleting a nonexistent row is a no-op.

    Returns one row per batch, ``applied`` or ``refused``, with the failed request and its
    reason: ``unsupported``, ``id_supplied``, ``invalid``, ``unknown_reference``, ``duplicate`` or
    ``restricted``. The first three do not depend on stored data and are checked first.
    """
    return WriteJob("replay_write_requests", lit(True), _plan_replay).report(
        spark, source, output_dir
    )


def _plan_replay(tables: Tables, requests: DataFrame) -> WritePlan:
    steps = materialize(addressed(tables, _prevalidate_requests(tables, requests)))
    valid_steps = not_matching(
        steps, steps.filter("reason IS NOT NULL").select("batch_id")
    )
    outcomes = settle(tables, valid_steps, tests_unchanged=False).withColumnRenamed(
        "reason", "conflict"
    )
    resolved_steps = steps.join(
        outcomes.drop("batch_id"), "request_id", "left"
    ).withColumn("reason", coalesce("reason", "conflict"))
    results = materialize(reject_failed_batches(resolved_steps))

    deleted_id = when(
        (col("verb") == "delete") & col("found"), target_id(*TARGET_ID_COLUMNS)
    )
    results_with_ids = results.withColumn("used_id", coalesce("new_id", deleted_id))
    changes = {
        name: change.patch()
        for name, change in fates(tables, filter_accepted(results)).items()
    }
    changes[LAST_IDS] = used_ids(results_with_ids, "used_id")
    request_results = results.select("request.*", "reason", "fault")
    return WritePlan(changes, request_results, Append(_build_batch_report(results)))


def _prevalidate_requests(tables: Tables, requests: DataFrame) -> DataFrame:
    """Parse payloads, run the checks that need no stored data, and assign ids to inserts.

    As with a database sequence, an insert consumes its id even if it is rejected later. Ids are
    therefore known up front, and later requests can reference them.
    """
    errors = []
    for table in INSERTABLE_TABLES:
        foreign_key_fields = [table.field(key.columns[0]) for key in table.foreign_keys]
        error = first_violation(value_rules(foreign_key_fields))
        if insert_fields := get_insert_fields(table):
            error = coalesce(error, first_payload_error(insert_fields))
        errors.append(when(is_request("insert", table.name), error))
    for table in UPDATABLE_TABLES:
        error = first_payload_error(get_payload_fields(table), partial=True)
        errors.append(when(is_request("update", table.name), error))

    reason = (
        when(~_is_supported(), "unsupported")
        .when((col("verb") == "insert") & brings_own_id(), "id_supplied")
        .when(isnotnull("fault"), "invalid")
    )
    validated_df = materialize(
        typed(requests)
        .withColumn("fault", coalesce(*errors))
        .withColumn("reason", reason)
    )
    needs_id = is_request("insert", *NUMBERED_TABLES) & isnull("reason")
    inserts_with_ids = issue_ids(
        tables, validated_df.filter(needs_id), lit(True), NUMBERED_TABLES
    )
    return union_all([inserts_with_ids, validated_df.filter(~needs_id)])


def _is_supported() -> Column:
    return (
        is_request("insert", *(table.name for table in INSERTABLE_TABLES))
        | is_request("update", *(table.name for table in UPDATABLE_TABLES))
        | is_request("delete", *DELETABLE_TABLE_NAMES)
    )


def _build_batch_report(results: DataFrame) -> DataFrame:
    failure = when(
        col("reason") != "batch_refused", struct("request_id", "reason", "fault")
    )
    return (
        results.groupBy("batch_id")
        .agg(count("*").alias("request_count"), F.min(failure).alias("failure"))
        .selectExpr(
            "batch_id",
            "request_count",
            "IF(failure IS NULL, 'applied', 'refused') AS status",
            "failure.request_id AS failed_request_id",
            "failure.reason",
            "failure.fault",
        )
    )
