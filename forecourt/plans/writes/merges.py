"""Last-write-wins merges: only the latest valid request for each key applies.

Each job's report tracks the latest request per key, including deleted keys. The result is therefore
the same whether requests arrive in a single run or across several runs in any order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, struct, when

from forecourt.operators.frames import latest_per_key, with_lookup_flags
from forecourt.plans.writes.job import WritePlan, WriteJob, filter_accepted
from forecourt.plans.writes.requests import (
    REQUEST_ORDER,
    is_request,
    get_payload_fields,
    read_payload,
)
from forecourt.schema.tables import PROFILES
from forecourt.sources.patches import Patch
from forecourt.sources.scratch import materialize
from forecourt.sources.store import Upsert
from forecourt.sources.tables import Source, Tables, get_car_ids

LINK_KEY = ["car_id", "dealer_id"]


def upsert_profiles(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert full profiles, using the latest valid request for each car.

    Returns every profile with its ``outcome``: ``inserted``, ``updated`` (all attributes replaced,
    ``created_at`` preserved) or ``kept``.
    """
    job = WriteJob(
        "upsert_profiles", is_request("insert", "car_profiles"), _plan_profiles
    )
    store = job.run(spark, source, output_dir)
    outcomes = store[job.name].selectExpr(
        "car_id", "IF(existed, 'updated', 'inserted') AS outcome"
    )
    return (
        store["car_profiles"]
        .join(outcomes, "car_id", "left")
        .fillna({"outcome": "kept"})
    )


def merge_dealer_links(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge stock transfers, expressed as inserts and deletes, into the car-dealer links.

    Inserting an existing link or deleting a missing one is a no-op. Inserts for an unknown car or
    dealer are rejected. Returns all links after the merge, with ``is_new`` flagging those added.
    """
    job = WriteJob("merge_dealer_links", is_transfer(), _plan_links)
    store = job.run(spark, source, output_dir)
    requested = store[job.name].selectExpr(*LINK_KEY, "NOT existed AS is_new")
    return (
        store["cars_dealers"]
        .join(requested, LINK_KEY, "left")
        .fillna({"is_new": False})
    )


def is_transfer() -> Column:
    return is_request("insert", "cars_dealers") | is_request("delete", "cars_dealers")


def _plan_profiles(tables: Tables, requests: DataFrame) -> WritePlan:
    stored = tables["car_profiles"]
    reason = when(isnotnull("fault"), "invalid").when(
        ~col("car_known"), "unknown_reference"
    )
    typed = read_payload(
        with_lookup_flags(requests, car_known=get_car_ids(tables)),
        get_payload_fields(PROFILES),
    )
    validated = materialize(typed.drop("entries").withColumn("reason", reason))
    latest = (
        latest_per_key(
            filter_accepted(validated).drop("payload"), ["car_id"], REQUEST_ORDER
        )
        .join(
            stored.selectExpr("car_id", "created_at", "true AS present"),
            "car_id",
            "left",
        )
        .withColumn("existed", isnotnull("present"))
    )
    timestamps = {
        "created_at": expr("IF(existed AND present, created_at, requested_at)"),
        "updated_at": col("requested_at"),
    }
    to_apply, report = _resolve_latest_requests(
        latest, tables.get("upsert_profiles"), ["car_id"]
    )
    profiles = to_apply.withColumns(timestamps).select(*PROFILES.columns)
    patch = _build_replace_patch(stored, to_apply.select("car_id"), profiles)
    return WritePlan({"car_profiles": patch}, validated, report)


def _plan_links(tables: Tables, requests: DataFrame) -> WritePlan:
    stored = tables["cars_dealers"]
    flagged = with_lookup_flags(
        requests,
        car_known=get_car_ids(tables),
        dealer_known=tables["dealers"].select("dealer_id"),
        existed=stored,
    )
    reference_error = when(~col("car_known"), "reference:car_id").when(
        ~col("dealer_known"), "reference:dealer_id"
    )
    validated = materialize(
        flagged.withColumn(
            "fault", when(col("verb") == "insert", reference_error)
        ).withColumn("reason", when(isnotnull("fault"), "unknown_reference"))
    )
    transfers = (
        filter_accepted(validated)
        .select(*LINK_KEY, *REQUEST_ORDER, "verb", "existed")
        .dropna()
    )
    latest = latest_per_key(transfers, LINK_KEY, REQUEST_ORDER)
    to_apply, report = _resolve_latest_requests(
        latest, tables.get("merge_dealer_links"), LINK_KEY
    )
    inserts = to_apply.filter("verb = 'insert'").select(*LINK_KEY)
    patch = _build_replace_patch(stored, to_apply.select(*LINK_KEY), inserts)
    # The first run deduplicates the entire table.
    links = patch if "merge_dealer_links" in tables else patch.apply(stored.distinct())
    return WritePlan({"cars_dealers": links}, validated, report)


def _build_replace_patch(
    stored: DataFrame, keys: DataFrame, new_rows: DataFrame
) -> Patch:
    return Patch(
        stored,
        [keys],
        lambda df: df.join(keys, keys.columns, "left_anti").union(new_rows),
    )


def _resolve_latest_requests(
    latest: DataFrame, report: DataFrame | None, key: Sequence[str]
) -> tuple[DataFrame, Upsert]:
    """Return the ``latest`` requests newer than those in ``report``, and the report upsert.

    ``existed`` retains its value from the first run that processed the key.
    """
    state_columns = [*REQUEST_ORDER, "existed"]
    if report is not None:
        is_newer = (
            "(requested_at, request_id) > (earlier.requested_at, earlier.request_id)"
        )
        previous_state = report.select(*key, struct(*state_columns).alias("earlier"))
        latest = (
            latest.join(previous_state, list(key), "left")
            .filter(f"earlier IS NULL OR {is_newer}")
            .withColumn("existed", coalesce("earlier.existed", "existed"))
        )
    to_apply = materialize(latest)
    return to_apply, Upsert(to_apply.select(*key, *state_columns), key)
