"""Strict parsing of JSON payloads and their string values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    left,
    lit,
    map_contains_key,
    regexp_replace,
    transform_values,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType

from forecourt.functions.text import matches

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted formats for each type. Spark's casts alone would also accept "1e3" or "2020".
_TYPE_PATTERNS = {
    "decimal": r"-?[0-9]+(\.[0-9]+)?",
    "integer": r"-?[0-9]+",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN
    + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})",
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches any strings, integers and punctuation, followed by a number with a fraction or exponent.
_FRACTIONAL_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE])|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)


def with_payload_entries(requests_df: DataFrame) -> DataFrame:
    """Parse ``payload`` into the string map ``entries``, or null if it is not a single JSON object.

    Fractional numbers are quoted first because Spark would reformat them as doubles. Nested arrays
    and objects are read from the original payload. Spark also ignores trailing content after the
    first JSON value, so the payload is wrapped in an array that must end with a sentinel holding
    the payload's hash. The result goes through a generator (``explode``) to stop the optimizer from
    inlining the parse into every filter that uses it.
    """

    def restore_nested_value(key: Column, value: Column) -> Column:
        original_value = from_json("payload", "map<string,string>", _STRICT_JSON)[key]
        return when(left(value, lit(1)).isin("[", "{"), original_value).otherwise(value)

    quoted = regexp_replace("payload", _FRACTIONAL_NUMBER, '$1"$2"')
    sentinel = xxhash64("payload").cast("string")
    wrapped = concat(lit("["), quoted, lit(',{"seal":'), sentinel, lit("}]"))
    parsed = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON)
    has_sentinel = get("entries", 1)["seal"] == sentinel
    return requests_df.withColumn("entries", explode(array(parsed))).withColumn(
        "entries",
        when(has_sentinel, transform_values(get("entries", 0), restore_nested_value)),
    )


def is_supplied(name: str) -> Column:
    """Check whether the payload contains the field, even if its value is an explicit null."""
    return map_contains_key("entries", name)


def supplied_text(name: str) -> Column:
    return col("entries")[name]


def read_as(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, returning null if malformed, out of range or an invalid date."""
    if isinstance(data_type, StringType):
        return text
    trimmed = trim(text)
    return when(
        matches(trimmed, _TYPE_PATTERNS[data_type.typeName()]),
        trimmed.try_cast(data_type),
    )
