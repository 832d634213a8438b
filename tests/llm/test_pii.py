"""Tests for PII detection and redaction. All names, addresses and numbers are fictitious."""

import math
import random
import re

import numpy as np
import pytest

from forecourt.llm.gazetteers import Gazetteers
from forecourt.llm.pii import find_pii, fit_pii_model, redact_pii
from forecourt.llm.weak_labels import estimate_reliabilities, fit_logistic
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_numbered_documents,
    generate_text,
    uses_python_udf,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def luhn(value):
    terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 12 <= len(terms) <= 19 and sum(terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def certain_by_hand(text):
    matches = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [(kind, start, end) for start, _, end, kind in matches]


@pytest.fixture(scope="module")
def model(spark):
    templates = [
        "write to ann{n}@example.com",
        "card 4111 1111 1111 1111",
        "client 198.51.100.{n}",
        "call +1 (202) 555-01{n}",
        "phone (202) 555-01{n}",
        "order 123-156-78{n}",
        "version 10.{n}.300.1",
        "in 19{n}",
        "dear Mary Example",
        "the Green Valley",
    ]
    texts = [template.format(n=n) for template in templates for n in range(10, 30)]
    return fit_pii_model(make_numbered_documents(spark, texts))


def test_certain_spans_match_reference_rules(spark, model):
    rng = random.Random(3)
    parts = [
        "a",
        "@",
        "b.c",
        ".",
        ".",
        "1.2.",
        "256",
        "0255",
        "7",
        " ",
        "-",
        "+",
        "(",
        "😀",
        "\n",
    ]
    parts += ["4111111111111111", "+49 30 1234", "x@y.z", "_"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(1_500)]
    texts += [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "300.1.1.1.1"]
    detections = find_pii(make_numbered_documents(spark, texts), model)
    assert [
        [(span.kind, span.start, span.end) for span in row.spans if span.certain]
        for row in collect_sorted_by_id(detections)
    ] == list(map(certain_by_hand, texts))
    assert not uses_python_udf(detections)


def test_redacts_weakly_supervised_detections_and_merges_overlaps(spark, model):
    expected = {
        "ring 415-555-0199 now": "ring [LOCAL_PHONE] now",
        "invoice 115-155-0199": "invoice 115-155-0199",
        "SSN: 219-09-9999.": "SSN: [NATIONAL_ID].",
        "to DE89 3704 0044 0532 0130 00, not DE88 3704 0044": "to [IBAN], not DE88 3704 0044",
        "Ask Dr. Sample or Peter Sample of Blue Lake": "Ask [NAME] or [NAME] of Blue Lake",
        "\ufeff😀 4111111111111111@example.org\ufeff é": "\ufeff😀 [EMAIL]\ufeff é",
        "Dear Mary Smith": "Dear [NAME]",
        "My name is Priya Sharma": "My name is [NAME]",
        "patient: Wei Zhang": "patient: [NAME]",
        "the Paul Street station": "the Paul Street station",
        "a@b.c 192.0.2.1": "[EMAIL] [IP]",
        "Apache License, Version 2.0 of 2004": "Apache License, Version 2.0 of 2004",
        **{text: text for text in [*EDGE_CASE_TEXTS, generate_text(1, 300)]},
    }
    redacted = redact_pii(make_numbered_documents(spark, expected), model)
    assert [row.text for row in collect_sorted_by_id(redacted)] == list(
        expected.values()
    )


def test_detects_names_outside_gazetteers_with_high_precision_and_recall(spark):
    rng = random.Random(8)
    person_templates = [
        "Dear {}, hello",
        "Hello. My name is {}.",
        "patient: {} is",
        "signed by {} on",
    ]
    person_templates += [
        "Kind regards,\n{}",
        "Our Customer {} called",
        "a man named {} came",
    ]
    person_templates = person_templates * 2 + ["then {} left"]
    non_person_templates = [
        "at the {} today",
        "We saw {} Street",
        "dear {} Team",
        "the Maria {} was",
        "in {} we",
    ]
    non_person_templates += ["along a {} Road", "a {} Museum", "die {} Bank"]

    def generate_examples(count, *known_names):
        for seed in rng.sample(range(10**6), count):
            template = rng.choice(person_templates + non_person_templates * 2)
            use_two_words = (
                template in person_templates
                or "the {}" in template
                or "in {}" in template
            )
            entity = " ".join(
                f"{word}a"
                for word in generate_text(seed, 1 + use_two_words).title().split()
            )
            if template in person_templates:
                entity = rng.choice([entity, *known_names])
            start = template.index("{}")
            spans = (
                {(start, start + len(entity))}
                if template in person_templates
                else set()
            )
            yield template.format(entity), spans

    training_examples = generate_examples(4_000, "Dr. Sample", "Anna Sample")
    model = fit_pii_model(
        make_numbered_documents(spark, [text for text, _ in training_examples])
    )
    texts, expected_spans = zip(*generate_examples(600))
    rows = collect_sorted_by_id(find_pii(make_numbered_documents(spark, texts), model))
    predicted_spans = [{(span.start, span.end) for span in row.spans} for row in rows]
    true_positives = sum(
        len(predicted & expected)
        for predicted, expected in zip(predicted_spans, expected_spans)
    )
    assert true_positives >= 0.9 * sum(
        map(len, predicted_spans)
    ) and true_positives >= 0.9 * sum(map(len, expected_spans))


def test_extends_gazetteers_from_table_and_scores_match_model_weights(spark):
    names = [("given_names", f"Name{n}") for n in range(5_000)] + [
        ("given_names", "ÞÓRA")
    ]
    entries_df = spark.createDataFrame(
        [*names, (None, "x")], "list string, entry string"
    )
    model = fit_pii_model(make_documents(spark, []), Gazetteers().extended(entries_df))
    (row,) = find_pii(
        make_numbered_documents(spark, ["dear Þóra Ek, so says Þóra Ek to Una Ek"]),
        model,
    ).collect()

    _, gazetteer_weight, cue_weight, *_ = model.weights
    logits = [
        model.biases[-1] + gazetteer_weight + cue_weight,
        model.biases[-1] + gazetteer_weight,
    ]
    assert [span.start for span in row.spans] == [5, 22]
    assert [
        math.log(span.score / (1 - span.score)) for span in row.spans
    ] == pytest.approx(logits)
    with pytest.raises(ValueError, match="more than 10 entries"):
        Gazetteers().extended(entries_df, max_entries=10)


def test_handles_very_long_texts_and_repeated_patterns(spark, model):
    texts = [
        "é a@b.cd " * 20_000,
        "1 " * 200_000,
        "a" * 500_000 + " @",
        "a@b" + ".c" * 100_000,
    ]
    redacted = [
        row.text
        for row in collect_sorted_by_id(
            redact_pii(make_numbered_documents(spark, texts), model)
        )
    ]
    assert redacted == ["é [EMAIL] " * 20_000, texts[1], texts[2], "[EMAIL]"]


def test_handles_duplicate_rows_conflicting_columns_and_empty_training_set(spark):
    untrained = fit_pii_model(make_documents(spark, []))
    docs = make_documents(spark, [(None, "a@b.cd")] * 2)
    redacted = redact_pii(docs, untrained)
    assert redacted.columns == docs.columns
    assert [row.text for row in redacted.collect()] == ["[EMAIL]"] * 2


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.8, 0.6, 0.7])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = true_labels * np.where(rng.random((50_000, 4)) < reliabilities, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated, soft_labels = estimate_reliabilities(patterns, counts)
    assert estimated == pytest.approx(reliabilities, abs=0.02)
    weights = fit_logistic(patterns, soft_labels, counts, np.zeros(4))
    assert weights == pytest.approx(np.log(estimated / (1 - estimated)), abs=0.02)
