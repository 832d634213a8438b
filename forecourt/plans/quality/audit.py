"""Audit the full dataset against all declared constraints in a single job."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    create_map,
    explode,
    lit,
    when,
)

from forecourt.operators.frames import union_all
from forecourt.operators.keys import (
    flag_orphans,
    missing_parents,
    row_key,
    with_first_holder,
)
from forecourt.operators.rules import Rule, any_violated, as_stored, value_rules
from forecourt.schema.model import Table
from forecourt.schema.tables import DATA_TABLES
from forecourt.session import run_concurrently
from forecourt.sources.scratch import materialize, resolve_output_folder, scratch_scope
from forecourt.sources.store import Staged, Store
from forecourt.sources.tables import Source, Tables, open_tables


def audit_database(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count violating rows per table and rule type. The result is empty if the data is valid.

    Writes ``violations`` (table, rule, row key and columns per violation), ``summary`` and the
    ``passed`` property to the output store. The CLI exits with status 1 if there are violations.
    """
    source_tables = open_tables(spark, source)
    tables = {name: source_tables[name] for name in DATA_TABLES}
    child_tables = [name for name, table in DATA_TABLES.items() if table.foreign_keys]
    store = Store(spark, resolve_output_folder(spark, output_dir, "audit"))

    def stage_row_violations(name: str, missing: DataFrame | None = None) -> Staged:
        return store.stage(
            "violations", _find_row_violations(tables[name], DATA_TABLES[name], missing)
        )

    # Only child table row checks need the missing-parent lookup. The rest run concurrently with it.
    steps = {
        "missing": lambda: materialize(missing_parents(tables, tables)),
        "keys": lambda: store.stage("violations", _find_key_violations(tables)),
        **{
            name: partial(stage_row_violations, name)
            for name in tables
            if name not in child_tables
        },
    }
    with scratch_scope():
        results = run_concurrently(spark, lambda step: steps[step](), steps)
        results |= run_concurrently(
            spark,
            partial(stage_row_violations, missing=results.pop("missing")),
            child_tables,
        )
    violations = Staged.together(results.values())
    summary = (
        store.read(violations)
        .groupBy("table_name", "rule")
        .agg(F.sum("row_count").alias("violations"))
    )
    passed = store.read(violations).isEmpty()
    store.commit({"violations": violations, "summary": summary}, {"passed": passed})
    return store["summary"]


def audit_passes(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> bool:
    """Run the audit and return True if there are no violations."""
    return audit_database(spark, source, output_dir).isEmpty()


def _find_row_violations(
    df: DataFrame, table: Table, missing: DataFrame | None
) -> DataFrame:
    """Find row-level violations. Only tables with foreign keys need the ``missing`` parent keys."""
    stored_df = as_stored(df, table)
    df, rules = (
        flag_orphans(stored_df, table, missing)
        if table.foreign_keys
        else (stored_df, [])
    )
    rules += value_rules(table.fields)
    for unique_key in table.unique_keys:
        first_id_column = f"_first_{unique_key.column}"
        non_null_df = stored_df.dropna(subset=unique_key.columns)
        df = with_first_holder(
            df, non_null_df, unique_key.columns, col(table.id_column), first_id_column
        )
        rules.append(
            Rule("unique", unique_key.column, col(first_id_column).isNotNull())
        )

    map_entries = []
    for kind in dict.fromkeys(rule.kind for rule in rules):
        failed_columns = [
            when(rule.broken, rule.column) for rule in rules if rule.kind == kind
        ]
        map_entries += [lit(kind), concat_ws(",", *failed_columns)]
    return (
        df.filter(any_violated(rules))
        .select(
            row_key(table).alias("row_key"),
            explode(create_map(*map_entries)).alias("rule", "columns"),
            lit(1).cast("long").alias("row_count"),
        )
        .filter("columns != ''")
        .select(
            lit(table.name).alias("table_name"),
            "rule",
            "row_key",
            "columns",
            "row_count",
        )
    )


def _find_key_violations(tables: Tables) -> DataFrame:
    """Find duplicate primary keys in all ``tables``. Keys are narrow, so one aggregation suffices."""
    keys = [DATA_TABLES[name].key for name in tables]
    key_columns = [f"key_{i}" for i in range(max(map(len, keys)))]
    all_keys_df = union_all(
        df.select(lit(table_index), *key).toDF("table", *key_columns[: len(key)])
        for table_index, (df, key) in enumerate(zip(tables.values(), keys))
    )

    def lookup_by_table(values: Iterable[object]) -> Column:
        return lit(list(values))[col("table")]

    key_parts = F.slice(
        array(*key_columns).cast("array<string>"), 1, lookup_by_table(map(len, keys))
    )
    duplicate_keys = (
        all_keys_df.groupBy("table", *key_columns).count().filter("count > 1")
    )
    return duplicate_keys.select(
        lookup_by_table(tables).alias("table_name"),
        lit("key").alias("rule"),
        array_join(key_parts, ":", null_replacement="").alias("row_key"),
        lookup_by_table(map(",".join, keys)).alias("columns"),
        col("count").alias("row_count"),
    )
