"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD)).cast("long")


def count_characters(text: Column, char_class: str) -> Column:
    """Count the code points in ``text`` that match the regex class ``[char_class]``."""
    return length(regexp_replace(text, f"[^{char_class}]+", "")).cast("long")


def deterministic_uniform(*values: Column) -> Column:
    """Hash ``values`` to a pseudorandom number in (0, 1) that is stable across task retries."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / 2.0**52


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if used in a loop over an array."""
    return transform(array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive scan with ``combine``, in log n passes of doubling stride."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2.0, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def get_levels(items: Column) -> Column:
        return sequence(lit(0), log2(size(items) + 0.5).cast("int"))

    return bind(values, lambda items: aggregate(get_levels(items), items, scan_step))


def pack_row(rows: DataFrame, **input_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct alongside ``input_columns`` to avoid name collisions."""
    aliased_columns = [column.alias(name) for name, column in input_columns.items()]
    return rows.select(struct("*").alias("row"), *aliased_columns)


def unpack_row(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Reverse ``pack_row`` and append ``result_columns``, replacing columns with the same names."""
    passthrough = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in passthrough), *result_columns
    )
