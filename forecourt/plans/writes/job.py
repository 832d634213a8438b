"""Shared write job logic: select pending requests, plan the changes and commit them atomically.

A job's output folder is a store that acts as the database. Tables missing from the store are read
from the source, so several jobs can run on one store in sequence. Tables, rejections and processed
request ids are committed in one version. An interrupted job therefore changes nothing, and reruns
are idempotent.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from forecourt.operators.frames import with_match_flag
from forecourt.schema.model import Table
from forecourt.schema.tables import DATA_TABLES, WRITE_REQUESTS
from forecourt.session import run_concurrently
from forecourt.sources.patches import Patch, stage_patch
from forecourt.sources.scratch import resolve_output_folder, scratch_scope
from forecourt.sources.store import Append, Change, Store
from forecourt.sources.tables import (
    Source,
    Tables,
    open_database,
    build_source_property,
)

PROCESSED_REQUESTS = "handled_requests"
REJECTED_REQUESTS = "refused_requests"

# Store property that maps each job to the logs and reports of its changes to the data tables.
WRITE_RECORDS_PROPERTY = "write_records"


@dataclass(frozen=True)
class WritePlan:
    """The table changes, validation results and report that a job derives from its requests.

    ``verdicts`` are the requests with a rejection ``reason`` (null if accepted) and the ``fault``
    that caused it. ``report`` is stored under the job's name.
    """

    tables: dict[str, Change | Patch]
    verdicts: DataFrame | None = None
    report: Change | None = None


@dataclass(frozen=True)
class WriteJob:
    """A job that runs ``plan`` on the current tables and pending requests, and commits the result.

    Jobs that share a ``log`` of processed requests never apply the same request twice.
    """

    name: str
    takes: Column
    plan: Callable[[Tables, DataFrame], WritePlan]
    log: str = PROCESSED_REQUESTS
    requests: Table = WRITE_REQUESTS
    refusals: str = REJECTED_REQUESTS

    def run(self, spark: SparkSession, source: Source, output_dir: str | None) -> Store:
        store = Store(spark, resolve_output_folder(spark, output_dir, self.name))
        tables = open_database(store, source)
        pending_df = tables[self.requests.name].filter(self.takes).distinct()
        if self.log in store:
            pending_df = pending_df.join(store[self.log], "request_id", "left_anti")
        if has_run(store, self.name) and pending_df.isEmpty():
            return store
        with scratch_scope():
            changes = self._changes(self.plan(tables, pending_df), pending_df)
            properties = build_records_property(store, self.name, changes)
            properties |= build_source_property(store, source)
            store.commit(_stage_changes(changes, store, tables), properties)
        return store

    def report(
        self, spark: SparkSession, source: Source, output_dir: str | None
    ) -> DataFrame:
        """Run the job and read back its report."""
        return self.run(spark, source, output_dir)[self.name]

    def _changes(
        self, write_plan: WritePlan, pending_df: DataFrame
    ) -> dict[str, Change | Patch]:
        job_column = lit(self.name).alias("job")
        changes = {
            **write_plan.tables,
            self.log: Append(pending_df.select("request_id", job_column)),
        }
        if write_plan.verdicts is not None:
            rejected_df = write_plan.verdicts.filter("reason IS NOT NULL")
            changes[self.refusals] = Append(
                rejected_df.select(
                    *self.requests.columns, job_column, "reason", "fault"
                )
            )
        if write_plan.report is not None:
            changes[self.name] = write_plan.report
        return changes


def has_run(store: Store, job_name: str) -> bool:
    """Return whether the job has run on the store's data tables since they were loaded."""
    return job_name in store.properties.get(WRITE_RECORDS_PROPERTY, {})


def build_records_property(
    store: Store, job_name: str, written_tables: Iterable[str]
) -> dict:
    audit_tables = [name for name in written_tables if name not in DATA_TABLES]
    return {
        WRITE_RECORDS_PROPERTY: {
            **store.properties.get(WRITE_RECORDS_PROPERTY, {}),
            job_name: audit_tables,
        }
    }


def _stage_changes(
    changes: dict[str, Change | Patch], store: Store, tables: Tables
) -> dict[str, Change]:
    """Stage the patches, and include the source rows in the first append to a data table."""

    def resolve_change(name: str) -> Change:
        change = changes[name]
        if isinstance(change, Patch):
            return stage_patch(store, name, change)
        if isinstance(change, Append) and name in DATA_TABLES and name not in store:
            return tables[name].unionByName(change.rows)
        return change

    return run_concurrently(store.spark, resolve_change, changes)


def filter_accepted(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter("reason IS NULL")


def reject_failed_batches(verdicts: DataFrame) -> DataFrame:
    """Mark otherwise valid requests as ``batch_refused`` if any request in their batch failed."""
    failed_batches = verdicts.filter("reason IS NOT NULL").select("batch_id")
    reason = coalesce("reason", when(col("batch_failed"), "batch_refused"))
    flagged_df = with_match_flag(verdicts, failed_batches, "batch_failed")
    return flagged_df.withColumn("reason", reason).drop("batch_failed")
