import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from forecourt.llm.quality import (
    REPETITIVE,
    STANDARD_RULES,
    TOO_SHORT,
    RuleEstimate,
    Rule,
    order_rules_by_cost,
    estimate_rules,
    apply_quality_rules,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_numbered_documents,
    generate_text,
    uses_python_udf,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measured_by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    covered = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    ]


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(2)
    parts = ["a ", "a ", "b ", "a\n", "b\r\n", "\n", " ", "#é\t", "😀\xa0", "<>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        generate_text(1, 100_000) * 2,
        "line\n" * 50_000,
    ]
    rows = collect_sorted_by_id(
        apply_quality_rules(
            make_numbered_documents(spark, texts), report=METRIC_COLUMNS
        )
    )
    assert [[row[name] for name in METRIC_COLUMNS] for row in rows] == list(
        map(measured_by_hand, texts)
    )


def test_low_quality_texts_fail_the_expected_rule(spark):
    repeated_phrase = generate_text(1, 5)
    expected = {
        generate_text(2, 10): None,
        generate_text(2, 9): "too_short",
        f"{repeated_phrase} {generate_text(3, 40)} {repeated_phrase}": None,
        f"{repeated_phrase} {generate_text(3, 39)} {repeated_phrase}": "repetitive",
        generate_text(4, 50).replace(" ", " | "): "symbols",
        generate_text(5, 500) + "\nmenu" * 4: "repeated_lines",
        generate_text(6, 50).upper(): "shouting",
        " ".join(map(str, range(50))): "numbers",
        None: "too_short",
    }
    result_df = apply_quality_rules(make_numbered_documents(spark, expected))
    assert [(row.failed_rule, row.kept) for row in collect_sorted_by_id(result_df)] == [
        (rule, rule is None) for rule in expected.values()
    ]
    assert not uses_python_udf(result_df)


def test_rules_are_ordered_by_rejection_per_cost():
    cheap, strict, unselective = STANDARD_RULES[:3]
    estimates = [
        RuleEstimate(unselective, 0.01, 5),
        RuleEstimate(strict, 0.9, 100),
        RuleEstimate(cheap, 0.1, 1),
    ]
    assert order_rules_by_cost(estimates) == [cheap, strict, unselective]


def test_estimates_selectivity_and_cost_from_sample(spark):
    docs = make_numbered_documents(
        spark, [generate_text(seed, 400 * (seed % 2)) for seed in range(600)]
    )
    repetitive, too_short = estimate_rules(
        docs, [REPETITIVE, TOO_SHORT], sample_size=300
    )
    assert 0.4 < too_short.rejection < 0.6 and repetitive.rejection < 0.01
    assert order_rules_by_cost([repetitive, too_short]) == [TOO_SHORT, REPETITIVE]


def test_rules_short_circuit_after_first_rejection(spark):
    division_rule = Rule(
        "divides", ("word_chars",), lambda word_chars: lit(1) / word_chars > 1
    )
    result_df = apply_quality_rules(
        make_numbered_documents(spark, ["", generate_text(1, 20)]),
        [division_rule, TOO_SHORT],
        ["n_words"],
        sample_size=0,
    )
    assert [row.failed_rule for row in collect_sorted_by_id(result_df)] == [
        "too_short",
        None,
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = make_documents(spark, [(None, generate_text(1, 20))] * 2).withColumn(
        "kept", lit("old")
    )
    rows = apply_quality_rules(docs).collect()
    assert [row.kept for row in rows] == [True, True]
    assert all(rows[0][name] == name for name in CONFLICTING_COLUMNS)
    assert apply_quality_rules(make_documents(spark, [])).isEmpty()
