"""Column value checks, each reporting the violations of one rule type.

Each table is scanned once, reading only the checked columns, and only violations are shuffled.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    length,
    lit,
    rtrim,
    struct,
    when,
)

from forecourt.operators.frames import union_all
from forecourt.operators.rules import any_violated, value_rules
from forecourt.schema.model import Field, Table
from forecourt.schema.tables import CARS, CLIENTS, DATA_TABLES, DEALERS, MONEY
from forecourt.sources.tables import Source, Tables, open_tables

DetailsBuilder = Callable[[Field], list[Column]]


def check_required_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls in required columns, per column and row id (the table's first column)."""
    violations = _find_violations(open_tables(spark, source), "required")
    return violations.groupBy(*violations.columns).agg(count("*").alias("null_rows"))


def check_text_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Find strings that exceed their column's maximum length, ignoring trailing spaces."""

    def build_length_details(field: Field) -> list[Column]:
        return [
            length(rtrim(field.name)).alias("text_length"),
            lit(field.max_length).alias("max_length"),
        ]

    return _find_violations(open_tables(spark, source), "max", build_length_details)


def check_enum_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Find profile values that do not exactly match one of their column's enum labels."""
    return _select_car_violations(
        _find_violations(open_tables(spark, source), "label", _bad_value_details)
    )


def check_car_identifiers(spark: SparkSession, source: Source) -> DataFrame:
    """Find malformed VINs and title document numbers."""
    return _select_car_violations(
        _find_violations(
            open_tables(spark, source), "format", _bad_value_details, [CARS]
        )
    )


def check_contact_formats(spark: SparkSession, source: Source) -> DataFrame:
    """Find malformed dealer and client phone numbers, and malformed dealer emails."""
    return _find_violations(
        open_tables(spark, source), "format", _bad_value_details, [DEALERS, CLIENTS]
    )


def check_blank_text(spark: SparkSession, source: Source) -> DataFrame:
    """Find names, addresses and storage keys that are empty or contain only spaces."""
    return _find_violations(open_tables(spark, source), "non_blank").distinct()


def check_number_signs(spark: SparkSession, source: Source) -> DataFrame:
    """Find negative prices and non-positive engine volumes."""

    def build_numeric_details(field: Field) -> list[Column]:
        return [col(field.name).cast(MONEY).alias("bad_value")]

    return _find_violations(
        open_tables(spark, source), "sign", build_numeric_details
    ).distinct()


def _find_violations(
    tables: Tables,
    rule_kind: str,
    build_details: DetailsBuilder = lambda _: [],
    table_defs: Iterable[Table] = DATA_TABLES.values(),
) -> DataFrame:
    """Return one row per ``rule_kind`` violation, with its table, column, row id and details."""
    violation_dfs = []
    for table in table_defs:
        rules = value_rules(table.fields, only=rule_kind)
        if not rules:
            continue
        violation_structs = [
            when(
                rule.broken,
                _build_violation_struct(table, table.field(rule.column), build_details),
            )
            for rule in rules
        ]
        invalid_df = tables[table.name].filter(any_violated(rules))
        violation_dfs.append(
            invalid_df.select(inline(array_compact(array(*violation_structs))))
        )
    return union_all(violation_dfs)


def _build_violation_struct(
    table: Table, field: Field, build_details: DetailsBuilder
) -> Column:
    return struct(
        lit(table.name).alias("table_name"),
        lit(field.name).alias("column_name"),
        col(table.id_column).alias("row_id"),
        *build_details(field),
    )


def _bad_value_details(field: Field) -> list[Column]:
    return [col(field.name).alias("bad_value")]


def _select_car_violations(violations: DataFrame) -> DataFrame:
    return violations.selectExpr("row_id AS car_id", "column_name", "bad_value")
