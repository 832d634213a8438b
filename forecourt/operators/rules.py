"""Column expressions for the field-level validation rules declared in the schema."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, length, lit, rtrim, when

from forecourt.functions.text import trim_excess_padding, is_blank, matches
from forecourt.schema.model import Field, Table


@dataclass(frozen=True)
class Rule:
    """A single-column validation rule. ``broken`` is true on a violation, else false or null."""

    kind: str
    column: str
    broken: Column

    @property
    def label(self) -> str:
        return f"{self.kind}:{self.column}"


def _is_missing(field: Field, value: Column) -> Column:
    return (
        value.isNull() & expr(field.required_where)
        if field.required_where
        else value.isNull()
    )


def _is_too_long(field: Field, value: Column) -> Column:
    return length(rtrim(value)) > field.max_length


def _is_malformed(field: Field, value: Column) -> Column:
    return ~matches(trim_excess_padding(value, field.max_length), field.pattern)


# Maps each rule kind to the Field attribute that declares it and its violation predicate.
_VALUE_RULES = {
    "required": ("required", _is_missing),
    "max": ("max_length", _is_too_long),
    "format": ("pattern", _is_malformed),
    "label": ("labels", lambda field, value: ~value.isin(*field.labels)),
    "non_blank": ("non_blank", lambda _, value: is_blank(value)),
    "sign": ("sign", lambda field, _: ~expr(f"{field.name} {field.sign}")),
}


def value_rules(fields: Iterable[Field], only: str | None = None) -> list[Rule]:
    """Return the rules declared on ``fields``. Pass ``only`` to select a single rule kind."""
    return [
        Rule(kind, field.name, is_violated(field, col(field.name)))
        for field in fields
        for kind, (attribute, is_violated) in _VALUE_RULES.items()
        if getattr(field, attribute) and only in (None, kind)
    ]


def any_violated(rules: Iterable[Rule]) -> Column:
    return reduce(or_, (rule.broken for rule in rules), lit(False))


def first_violation(rules: Iterable[Rule]) -> Column:
    """Return the label of the first violated rule (e.g. ``sign:price``), or null if all pass."""
    labels = [when(rule.broken, rule.label) for rule in rules]
    return coalesce(*labels, lit(None).cast("string"))


def as_stored(df: DataFrame, table: Table) -> DataFrame:
    """Trim trailing spaces beyond each field's maximum length, as the table would on write."""
    bounded_fields = [field for field in table.fields if field.max_length]
    return df.withColumns(
        {
            field.name: trim_excess_padding(col(field.name), field.max_length)
            for field in bounded_fields
        }
    )
