"""Finding, listing and masking spans of text with built-in functions, in near-linear time.

A span is a struct with ``start`` and ``end``, in code points with the end excluded, and ``kind``.
"""

import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from forecourt.llm.columns import bind, prefix_scan

_CONTEXT_CHARACTERS = 40
_UTF32_MARK = "\N{BYTE ORDER MARK}".encode("utf-32-be")


def find_matches(text: Column, pattern: str, hint: Column | None = None) -> Column:
    """The leftmost non-overlapping matches: ``start``, ``end``, ``value``, ``before``, ``after``.

    The last two are the nearest characters, back through the previous match and up to the next.
    ``hint`` is a cheap condition that every text with a match meets.
    """

    def tail(passage: Column) -> Column:
        return substring(passage, -_CONTEXT_CHARACTERS, _CONTEXT_CHARACTERS)

    def locate(parts: Column) -> Column:
        values, gaps = parts[0], parts[1]
        strides = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(strides, operator.add),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                tail(concat_ws("", get(values, i - 1), tail(gaps[i]))).alias("before"),
                substring(gaps[i + 1], 1, _CONTEXT_CHARACTERS).alias("after"),
            ),
        )

    found = regexp_extract_all(text, lit(pattern), 0)
    return bind(
        found if hint is None else when(hint, found),
        lambda values: when(
            size(values) > 0, bind(array(values, split(text, pattern)), locate)
        ).otherwise(array()),
    )


def span(match: Column, kind: str, rank: int, certain: Column, score: Column) -> Column:
    """A span that sorts by start and then by the ``rank`` of its kind.

    ``certain`` says that a fixed rule demands it, whatever a model's ``score``.
    """
    return struct(
        match.start.alias("start"),
        lit(rank).alias("rank"),
        match.end.alias("end"),
        lit(kind).alias("kind"),
        certain.alias("certain"),
        score.cast("double").alias("score"),
    )


def in_text_order(lists: Iterable[Column]) -> Column:
    return transform(sort_array(concat(*lists)), lambda each: each.dropFields("rank"))


def format_spans(spans: Column) -> Column:
    """``kind:start:end`` for every span, joined by commas."""
    return array_join(
        transform(spans, lambda each: concat_ws(":", each.kind, each.start, each.end)),
        ",",
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with ``[KIND]`` for each of the ordered spans; overlapping ones become the first.

    In a text with a span, bytes that are not UTF-8 become U+FFFD just as the patterns read them.
    ``length`` and ``make_valid_utf8`` count such bytes differently, and would shift the spans.
    """

    def rewrite(parts: Column) -> Column:
        # Four bytes per code point, so that a piece is cut without walking the text up to it.
        def piece(start: Column, end: Column) -> Column:
            cut = parts.wide.substr(4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_UTF32_MARK), cut), "UTF-32")

        def up_to(each: Column, i: Column) -> Column:
            done = coalesce(get(parts.reach, i - 1), lit(0))
            label = concat(lit("["), upper(each.kind), lit("]"))
            return when(each.start >= done, concat(piece(done, each.start), label))

        rest = piece(element_at(parts.reach, -1), (length(parts.wide) / 4).cast("int"))
        return concat(array_join(transform(parts.spans, up_to), ""), rest)

    def prepare(found: Column) -> Column:
        parts = struct(
            found.alias("spans"),
            prefix_scan(found.end, greatest).alias("reach"),
            encode(text, "UTF-32").alias("wide"),
        )
        return when(size(found) > 0, bind(parts, rewrite)).otherwise(text)

    return bind(spans, prepare)
