r"""Lossless CSV and JSON Lines readers and writers.

CSV encodes null as ``\N`` and escapes backslashes and line breaks in strings. No string can be
mistaken for null, and every record stays on one line, which keeps large files splittable.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, replace
from pyspark.sql.types import StringType, StructType

_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_CSV_OPTIONS = {
    **_TIME_OPTIONS,
    "header": "true",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Backslashes are escaped first and unescaped last. Their escape sequence contains no second
# backslash, so plain string replacement is unambiguous in both directions.
_CSV_ESCAPES = (("\\", r"\134"), ("\n", r"\n"), ("\r", r"\r"), ("\0", r"\000"))


def write_csv(rows: DataFrame, folder: str, mode: str = "error") -> None:
    escaped_df = _replace_in_string_columns(rows, _CSV_ESCAPES)
    escaped_df.write.options(**_CSV_OPTIONS).csv(folder, mode)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read CSV with the given schema, failing on a mismatched header or malformed record."""
    reader = spark.read.options(**_CSV_OPTIONS)
    escaped_df = reader.csv(folder, schema, mode="FAILFAST", enforceSchema=False)
    return _replace_in_string_columns(
        escaped_df, [(escape, raw) for raw, escape in reversed(_CSV_ESCAPES)]
    )


def write_json(rows: DataFrame, folder: str, mode: str = "error") -> None:
    rows.write.options(**_TIME_OPTIONS).json(folder, mode)


def read_json(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return spark.read.options(**_TIME_OPTIONS).json(folder, schema, mode="FAILFAST")


def _replace_in_string_columns(
    rows: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    string_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    for old, new in replacements:
        rows = rows.withColumns(
            {name: replace(name, lit(old), lit(new)) for name in string_cols}
        )
    return rows
