"""Tests for secret scanning. All passwords, tokens and keys are synthetic."""

import random
import re
from itertools import pairwise
from string import ascii_letters, digits

import pytest

from forecourt.llm.secret_scan import (
    find_secrets,
    label_samples,
    redact_secrets,
    train_secret_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_numbered_documents,
    generate_text,
    uses_python_udf,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}


def certain_by_hand(text):
    matches = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )
    return [(kind, start, end) for start, _, end, kind in matches]


@pytest.fixture(scope="module")
def model(spark):
    docs = make_numbered_documents(
        spark, [*EDGE_CASE_TEXTS, *(generate_text(seed, 60) for seed in range(300))]
    )
    return train_secret_model(label_samples(docs))


def test_score_is_sum_of_bigram_log_ratios(spark, model):
    alphabet = f"{ascii_letters}{digits}+/_-"
    token = "x9Qz+7Lk/0Vb_3Tm-8Wq"
    bigrams = pairwise(map(alphabet.index, token))
    (span,) = (
        find_secrets(make_numbered_documents(spark, [f"é {token}"]), model)
        .first()
        .spans
    )
    assert span.score == pytest.approx(
        sum(model.log_ratios[bigram] for bigram in bigrams), abs=0.01
    )


def test_high_confidence_spans_match_reference_regexes(spark, model):
    rng = random.Random(4)
    parts = [
        "Token",
        "token=",
        "API_key",
        "passwd: ",
        "\u017fecret",
        "=",
        ":",
        " ",
        '"',
        "'",
    ]
    parts += ["AKIA", "ABC123", "0123456789abcdef", "f", "xyz", "😀", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1_500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token=a",
        "AKIA" + "A" * 11,
        "AKIA" + "A" * 12,
        "f" * 31,
    ]
    secrets_df = find_secrets(make_numbered_documents(spark, texts), model)
    assert [
        [(span.kind, span.start, span.end) for span in row.spans if span.certain]
        for row in collect_sorted_by_id(secrets_df)
    ] == list(map(certain_by_hand, texts))
    assert not uses_python_udf(secrets_df)


def test_distinguishes_held_out_keys_from_identifiers(spark, model):
    rng = random.Random(5)
    keys = ["".join(rng.choices(ascii_letters + digits, k=24)) for _ in range(300)]
    identifiers = [
        generate_text(1_000 + n, 6).title().replace(" ", "_" * (n % 2))
        for n in range(300)
    ]
    rows = collect_sorted_by_id(
        find_secrets(make_numbered_documents(spark, keys + identifiers), model)
    )
    flagged = [any(span.kind == "random" for span in row.spans) for row in rows]
    assert sum(flagged[:300]) >= 297 and sum(flagged[300:]) <= 3


def test_training_sample_size_is_bounded(spark):
    docs = make_numbered_documents(
        spark, [generate_text(seed, 200) for seed in range(200)]
    )
    assert 0 < label_samples(docs, max_documents=5).count() <= 5 * 8 * 11


def test_redaction_handles_long_texts_duplicate_rows_and_conflicting_columns(
    spark, model
):
    rows = [(None, "é token=abcdefgh " * 20_000)] * 2 + [
        (1, "then" * 50_000),
        (2, None),
    ]
    docs = make_documents(spark, rows)
    redacted_df = redact_secrets(docs, model)
    assert redacted_df.columns == docs.columns
    texts = [row.text for row in redacted_df.orderBy("doc_id").collect()]
    assert texts == ["é [ASSIGN] " * 20_000] * 2 + ["then" * 50_000, None]


def test_untrained_model_reports_only_regex_matches(spark):
    untrained = train_secret_model(label_samples(make_documents(spark, [])))
    (row,) = find_secrets(
        make_numbered_documents(spark, ["q8Zk2LxP0vTn7RwB " + "a1" * 16]), untrained
    ).collect()
    assert [span.kind for span in row.spans] == ["hex"]
