"""Load Parquet deliveries while handling schema drift.

Reading with the declared schema would silently return nulls for a renamed column. Instead, files are
grouped by their actual schema, and each group is conformed to the declared schema or quarantined.
"""

from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType, StructType

from forecourt.operators.frames import empty_frame, union_all
from forecourt.schema.model import Table
from forecourt.schema.tables import LANDED_TABLES
from forecourt.session import run_concurrently
from forecourt.sources.footers import group_by_schema, list_files
from forecourt.sources.scratch import resolve_output_folder
from forecourt.sources.store import Append, Store
from forecourt.sources.tables import uris_to_globs

_LOG_SCHEMA = pa.schema(dict.fromkeys(["file", "status", "bad_column"], pa.string()))

# The quarantine reason and the declared column that failed validation, if any.
FileError = tuple[str, str | None]


@dataclass(frozen=True)
class _SchemaGroup:
    """Files that share a ``schema``. ``faults`` maps each invalid file to its error."""

    files: list[str]
    schema: StructType | None
    faults: dict[str, FileError]


def load_deliveries(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    table: str = "car_profiles",
) -> DataFrame:
    """Append new Parquet files under ``source`` to ``table``, validating each file's schema.

    Columns are matched by name, ignoring case and order. Missing optional columns become null, extra
    columns are ignored and wider numeric types are downcast. Values are not otherwise validated.
    A file is quarantined as ``missing_column`` (a required column is absent), ``bad_type``,
    ``out_of_range`` (a downcast overflows) or ``unreadable``. Returns the status of every file
    processed so far. Use ``read_quarantined_rows`` to read the contents of quarantined files.
    """
    store = Store(spark, resolve_output_folder(spark, output_dir, "loaded"))
    table_def = LANDED_TABLES[table]
    log_table = f"deliveries/{table}"
    files = list_files(spark, source)
    if log_table in store:
        files = files.join(store[log_table], "file", "left_anti")
    files_by_schema = group_by_schema(files)
    if log_table in store and not files_by_schema:
        return store[log_table]

    def validate_group(digest: str | None) -> _SchemaGroup:
        schema = digest and _infer_schema(spark, files_by_schema[digest][0])
        errors = _validate_files(spark, files_by_schema[digest], schema, table_def)
        return _SchemaGroup(files_by_schema[digest], schema, errors)

    loaded_dfs, changes, statuses = [empty_frame(spark, table_def.struct)], {}, []
    for digest, group in run_concurrently(
        spark, validate_group, files_by_schema
    ).items():
        statuses += [
            (file, *group.faults.get(file, ("loaded", None))) for file in group.files
        ]
        if valid_files := [file for file in group.files if file not in group.faults]:
            columns = _conform_columns(group.schema, table_def)
            df = _read_parquet_files(spark, valid_files, group.schema)
            loaded_dfs.append(df.select(*columns.values()).toDF(*columns))
        if group.faults and group.schema:
            df = _read_parquet_files(spark, group.faults, group.schema)
            quarantined_df = df.select(_file(), struct("*").alias("row"))
            changes[f"{_get_quarantine_prefix(table)}{digest}"] = Append(quarantined_df)
    log_entries = pa.Table.from_pylist(
        [dict(zip(_LOG_SCHEMA.names, row)) for row in statuses], _LOG_SCHEMA
    )
    changes |= {
        table: Append(union_all(loaded_dfs)),
        log_table: Append(spark.createDataFrame(log_entries)),
    }
    store.commit(changes)
    return store[log_table]


def read_quarantined_rows(store: Store, table: str) -> list[DataFrame]:
    """Return one DataFrame per quarantined schema, with each raw ``row`` and its source ``file``."""
    return [
        store[name] for name in store if name.startswith(_get_quarantine_prefix(table))
    ]


def _get_quarantine_prefix(table: str) -> str:
    return f"quarantined_deliveries/{table}/"


def _infer_schema(spark: SparkSession, file: str) -> StructType | None:
    """Return the file's schema, or None if it has unsupported types or duplicate column names."""
    try:
        return spark.read.parquet(*uris_to_globs([file])).schema
    except AnalysisException as error:
        if error.getCondition().startswith(("PARQUET_TYPE", "COLUMN_ALREADY_EXISTS")):
            return None
        raise


def _validate_files(
    spark: SparkSession, files: list[str], schema: StructType | None, table: Table
) -> dict[str, FileError]:
    if not schema:
        return dict.fromkeys(files, ("unreadable", None))
    types = _get_column_types(schema)
    for field in table.fields:
        if field.required and not field.required_where and field.name not in types:
            return dict.fromkeys(files, ("missing_column", field.name))
    drifted_fields = [
        field
        for field in table.fields
        if types.get(field.name, field.type) != field.type
    ]
    for field in drifted_fields:
        if not _is_wider(types[field.name], field.type):
            return dict.fromkeys(files, ("bad_type", field.name))
    if not drifted_fields:
        return {}

    cast_columns = _conform_columns(schema, table)
    drifted_names = [field.name for field in drifted_fields]
    overflow_checks = [
        when(isnotnull(name) & cast_columns[name].isNull(), name)
        for name in drifted_names
    ]
    overflow_df = (
        _read_parquet_files(spark, files, schema)
        .select(_file(), coalesce(*overflow_checks).alias("column"))
        .dropna()
    )
    invalid_files = overflow_df.groupBy("file").agg(F.min("column")).collect()
    return {file: ("out_of_range", column) for file, column in invalid_files}


def _is_wider(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        return (
            0 <= actual.scale - expected.scale <= actual.precision - expected.precision
        )
    return (actual, expected) == (LongType(), IntegerType())


def _conform_columns(schema: StructType, table: Table) -> dict[str, Column]:
    """Return the declared columns present in ``schema``, cast to their declared types."""
    present_fields = [
        field for field in table.fields if field.name in _get_column_types(schema)
    ]
    return {
        field.name: col(field.name).try_cast(field.type) for field in present_fields
    }


def _get_column_types(schema: StructType) -> dict[str, DataType]:
    return {column.name.lower(): column.dataType for column in schema}


def _read_parquet_files(
    spark: SparkSession, files: Collection[str], schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(*uris_to_globs(files))


def _file() -> Column:
    return col("_metadata.file_path").alias("file")
