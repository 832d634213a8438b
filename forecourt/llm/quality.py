"""Quality rules as a short-circuit cascade, with built-in functions only.

Each rule's cost and rejection rate are measured on a sample. The rules then run in one CASE
expression, most rejections per second first, so that a document stops at the first rule it breaks
and the dear rules see only what the cheap ones let through. Nothing is shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    isnull,
    java_method,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from forecourt.llm.columns import (
    WORD,
    bind,
    count_characters,
    pack_row,
    text_or_empty,
    deterministic_uniform,
    unpack_row,
    word_count,
    words,
)
from forecourt.operators.frames import union_all
from forecourt.sources.scratch import materialize

_WINDOW_WORDS = 5


def _lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD))


def _count_duplicates(items: Column) -> Column:
    """How many items equal an earlier one."""
    return bind(items, lambda each: size(each) - size(array_distinct(each))).cast(
        "long"
    )


def _count_repeated_words(text: Column) -> Column:
    """How many words lie in a run of five that occurs twice or more."""

    def windows(items: Column) -> Column:
        starts = sequence(lit(1), greatest(size(items) - _WINDOW_WORDS + 1, lit(1)))
        return transform(
            starts, lambda at: concat_ws(" ", F.slice(items, at, _WINDOW_WORDS))
        )

    def with_twin(ordered: Column) -> Column:
        twins = F.filter(
            ordered,
            lambda each, i: (each.run == get(ordered, i - 1).run)
            | (each.run == get(ordered, i + 1).run),
        )
        return sort_array(twins.start)

    def covered(starts: Column) -> Column:
        added = transform(
            starts, lambda at, i: least(at - get(starts, i - 1), lit(_WINDOW_WORDS))
        )
        return aggregate(added, lit(0), lambda total, count: total + count)

    def count(runs: Column) -> Column:
        placed = transform(
            runs, lambda run, at: struct(run.alias("run"), at.alias("start"))
        )
        repeated = bind(bind(sort_array(placed), with_twin), covered)
        return when(_count_duplicates(runs) > 0, repeated).otherwise(0)

    return bind(bind(words(text), windows), count).cast("long")


# What rules can know about a text. Lines count only if they have a word.
METRICS: Mapping[str, Callable[[Column], Column]] = {
    "n_words": word_count,
    "word_chars": lambda text: length(text) - count_characters(text, r"\x20\x09-\x0D"),
    "n_symbols": lambda text: count_characters(text, "#*$%&|<>"),
    "n_capitals": lambda text: count_characters(text, r"\p{Lu}"),
    "n_digits": lambda text: count_characters(text, "0-9"),
    "n_lines": lambda text: size(_lines(text)).cast("long"),
    "n_dup_lines": lambda text: _count_duplicates(_lines(text)),
    "n_repeat_words": _count_repeated_words,
}


@dataclass(frozen=True)
class Rule:
    """Rejects a text if ``rejects`` holds for the values of its ``measures``."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]


@dataclass(frozen=True)
class RuleEstimate:
    """The share of sampled documents that a rule rejects, and its nanoseconds per document."""

    rule: Rule
    rejection: float
    cost: float


def max_percent_rule(name: str, part: str, percent: int, whole: str) -> Rule:
    return Rule(name, (part, whole), lambda some, all_: 100 * some > percent * all_)


TOO_SHORT = Rule("too_short", ("n_words",), lambda count: count < 10)
REPETITIVE = max_percent_rule("repetitive", "n_repeat_words", 20, "n_words")
STANDARD_RULES = (
    TOO_SHORT,
    REPETITIVE,
    max_percent_rule("symbols", "n_symbols", 25, "n_words"),
    max_percent_rule("repeated_lines", "n_dup_lines", 50, "n_lines"),
    max_percent_rule("shouting", "n_capitals", 50, "word_chars"),
    max_percent_rule("numbers", "n_digits", 50, "word_chars"),
)


def estimate_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int = 1_000
) -> list[RuleEstimate]:
    """Run every rule over at most ``sample_size`` documents, timed by the executors' own clocks."""
    if not rules:
        return []
    texts = docs.select(
        text_or_empty().alias("text"),
        deterministic_uniform(col("doc_id")).alias("draw"),
    )
    chosen = texts.filter(col("draw") * docs.count() <= sample_size)
    sample = materialize(chosen.select("text").limit(sample_size))

    def trial(rule: Rule) -> DataFrame:
        def clock() -> Column:
            return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

        timed = bind(
            col("text"),
            lambda text: array(
                clock(), _violates_rule(rule, text).cast("long"), clock()
            ),
        )
        return sample.select(lit(rule.name).alias("rule"), timed.alias("timed"))

    before, broken, after = (col("timed")[place] for place in range(3))
    # Half a rejection is added, so that rules which reject nothing here still sort by cost.
    rejection = (count_if(broken == 1) + 0.5) / (F.count("*") + 1)
    measured = (
        union_all(map(trial, rules)).groupBy("rule").agg(rejection, avg(after - before))
    )
    figures = {
        name: (share, max(cost, 1.0)) for name, share, cost in measured.collect()
    }
    return [RuleEstimate(rule, *figures.get(rule.name, (0.0, 1.0))) for rule in rules]


def order_rules_by_cost(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """The order of least expected cost for independent rules."""
    return [
        each.rule
        for each in sorted(estimates, key=lambda each: -each.rejection / each.cost)
    ]


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    report: Sequence[str] = (),
    sample_size: int = 1_000,
) -> DataFrame:
    """Add ``kept``, the ``failed_rule`` that stopped the row, and the measures in ``report``.

    Reported measures are computed for every row, so the rules that need nothing else are free
    and run first. ``kept`` never depends on the order; which of several broken rules is named
    does. Each row is judged by its own whole text, however long, and null or empty ones measure 0
    throughout. An empty table stays empty.
    """
    free = [rule for rule in rules if set(rule.measures) <= set(report)]
    costly = [rule for rule in rules if rule not in free]
    ordered = free + order_rules_by_cost(estimate_rules(docs, costly, sample_size))

    text = col("text")
    rows = pack_row(docs, text=text_or_empty()).select(
        "*", *(METRICS[name](text).alias(name) for name in report)
    )
    first_broken = reduce(
        lambda case, rule: case.when(_violates_rule(rule, text, report), rule.name),
        ordered,
        when(lit(False), ""),
    )
    stopped = rows.withColumn("failed_rule", first_broken)
    judged = stopped.withColumn("kept", isnull("failed_rule"))
    return unpack_row(judged, *report, "kept", "failed_rule")


def _violates_rule(rule: Rule, text: Column, known: Sequence[str] = ()) -> Column:
    return rule.rejects(
        *(col(name) if name in known else METRICS[name](text) for name in rule.measures)
    )
