"""String helpers for the declared validation rules. "Space" always means U+0020."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import greatest, left, length, lit, rtrim, translate, trim


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Avoids ``$``, which allows a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def trim_excess_padding(text: Column, max_length: int | None) -> Column:
    """Trim trailing spaces beyond ``max_length``, as SQL does when storing a varchar."""
    if max_length is None:
        return text
    return left(text, greatest(length(rtrim(text)), lit(max_length)))


def is_blank(text: Column) -> Column:
    return trim(text) == ""


def ascii_upper(text: Column) -> Column:
    """Uppercase only ASCII letters, so Unicode look-alikes are never converted to ASCII."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
