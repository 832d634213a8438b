"""Load raw files into tables that satisfy all declared constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from forecourt.operators.frames import labels_frame, union_all
from forecourt.operators.keys import flag_orphans, missing_parents, with_first_holder
from forecourt.operators.rules import Rule, as_stored, first_violation, value_rules
from forecourt.operators.sizing import bounded_tasks
from forecourt.plans.writes.identity import LAST_IDS
from forecourt.plans.writes.job import WRITE_RECORDS_PROPERTY
from forecourt.schema.model import Table
from forecourt.schema.tables import CAR_LINKS, DATA_TABLES, DEPENDENCY_TIERS
from forecourt.session import run_concurrently
from forecourt.sources.scratch import materialize, resolve_output_folder, scratch_scope
from forecourt.sources.store import Staged, Store
from forecourt.sources.tables import (
    Source,
    open_tables,
    build_source_property,
    deduplicate_rows,
)

REJECTION_REASONS = ("bad_value", "bad_reference", "duplicate")


def load_validated_database(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load all tables in dependency order, quarantine invalid rows and return counts by outcome.

    Foreign keys are checked against the loaded parent tables, so quarantining cascades to child
    rows. Each table and its ``quarantine/<table>``, with a ``reason`` and ``rule`` per row, are
    committed to the output store as one version. Any other job can use that store as its source.

    Reloading is a full refresh. It drops the write jobs' logs and reports along with their changes,
    so all requests become pending again. Only the issued ids are retained, so they are not reused.
    """
    tables = open_tables(spark, source)
    store = Store(spark, resolve_output_folder(spark, output_dir, "database"))
    staged: dict[str, Staged] = {}
    loaded_tables: dict[str, DataFrame] = {}

    def stage_table(name: str) -> tuple[Staged, Staged]:
        validated_df = validate_rows(tables[name], DATA_TABLES[name], missing)
        return store.stage_split(name, validated_df, keep=isnull("reason"))

    for tier in DEPENDENCY_TIERS:
        raw_tables = {table.name: tables[table.name] for table in tier}
        with scratch_scope(), bounded_tasks(
            *raw_tables.values(), *loaded_tables.values()
        ):
            missing = materialize(missing_parents(raw_tables, loaded_tables))
            splits = run_concurrently(spark, stage_table, raw_tables)
        for name, (accepted, rejected) in splits.items():
            staged[name] = Staged(DATA_TABLES[name].struct, accepted.parts)
            staged[get_quarantine_name(name)] = rejected
            loaded_tables[name] = store.read(staged[name])
    write_job_tables = {
        name
        for names in store.properties.get(WRITE_RECORDS_PROPERTY, {}).values()
        for name in names
    }
    store.commit(
        staged,
        {WRITE_RECORDS_PROPERTY: {}, **build_source_property(store, source)},
        write_job_tables - {LAST_IDS},
    )
    return _build_load_summary(store)


def get_quarantine_name(table_name: str) -> str:
    return f"quarantine/{table_name}"


def validate_rows(raw_df: DataFrame, table: Table, missing: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's first rejection ``reason`` and violated ``rule``."""
    df = as_stored(deduplicate_rows(raw_df, table), table)
    df = df.withColumn("bad_value", first_violation(value_rules(table.fields)))
    df, foreign_key_rules = flag_orphans(df, table, missing)
    df = df.withColumn("bad_reference", first_violation(foreign_key_rules))
    if _get_uniqueness_rules(table):
        df = materialize(df.select(*table.columns, "bad_value", "bad_reference"))

    candidates = df.filter("bad_value IS NULL AND bad_reference IS NULL")
    duplicate_rules = []
    for kind, columns, rank in _get_uniqueness_rules(table):
        min_rank_column = f"_first_{columns[-1]}"
        df = with_first_holder(df, candidates, columns, rank, min_rank_column)
        duplicate_rules.append(
            Rule(kind, ",".join(columns), rank > col(min_rank_column))
        )
    df = df.withColumn("duplicate", first_violation(duplicate_rules))

    reason = coalesce(*(when(isnotnull(name), name) for name in REJECTION_REASONS))
    return df.select(
        *table.columns,
        reason.alias("reason"),
        coalesce(*REJECTION_REASONS).alias("rule"),
    )


def _get_uniqueness_rules(table: Table) -> list[tuple[str, list[str], Column]]:
    """Return (rule kind, columns, rank) per uniqueness constraint. The lowest-ranked row is kept.

    Only ``car_links`` can still have primary key conflicts at this point. In other tables, rows
    sharing a key are exact duplicates, or album entries where all but one reference the wrong car.
    """
    if table is CAR_LINKS:
        sort_key = struct(
            isnull("created_at"), "created_at", isnull("updated_at"), "updated_at"
        )
        return [("key", list(table.key), sort_key)]
    return [("unique", key.columns, col(table.id_column)) for key in table.unique_keys]


def _build_load_summary(store: Store) -> DataFrame:
    outcomes = [labels_frame(store.spark, DATA_TABLES, "table_name")]
    for name in DATA_TABLES:
        table_name = lit(name).alias("table_name")
        outcomes.append(store[name].select(table_name, lit("loaded").alias("reason")))
        outcomes.append(store[get_quarantine_name(name)].select(table_name, "reason"))
    counts = [
        count_if(col("reason") == name).alias(name)
        for name in ("loaded", *REJECTION_REASONS)
    ]
    return union_all(outcomes).groupBy("table_name").agg(*counts)
