"""Parquet does not validate strings, so crawled text may contain invalid UTF-8."""

import pyarrow as pa
import pytest

from forecourt.llm.language import identify_language, train_language_model
from forecourt.llm.mixing import MixConfig, mix, round_robin_weights
from forecourt.llm.near_duplicates import drop_near_duplicates
from forecourt.llm.pii import fit_pii_model, redact_pii
from forecourt.llm.quality import apply_quality_rules
from forecourt.llm.queries import PIECE_MODEL
from forecourt.llm.repeats import remove_repeats
from forecourt.llm.sentence_pieces import load_piece_model, round_trip
from tests.llm.corpus import collect_sorted_by_id, generate_text

# Deliberately malformed: an invalid start byte, two truncated sequences, and a surrogate.
INVALID_UTF8 = [b"\xff", b"\xe2", b"\xf0\x9f", b"\xed\xa0\x80"]
TEXTS = [
    invalid + f" {generate_text(seed, 200)} ".encode() + invalid
    for seed, invalid in enumerate(INVALID_UTF8)
]
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


@pytest.fixture
def corpus_of(spark):
    def build(texts):
        table = pa.table({"doc_id": range(len(texts)), "raw": texts})
        return spark.createDataFrame(table).selectExpr(
            "doc_id", "string(raw) AS text", "'en' AS lang", "'web' AS source"
        )

    return build


def collect_raw_texts(docs) -> list[bytes]:
    return [
        row.raw
        for row in collect_sorted_by_id(
            docs.selectExpr("doc_id", "binary(text) AS raw")
        )
    ]


def test_drops_near_duplicates_and_preserves_raw_bytes(corpus_of):
    docs = corpus_of(TEXTS + [b"x " + text for text in TEXTS])
    assert collect_raw_texts(drop_near_duplicates(docs)) == TEXTS


def test_redacts_full_span_and_preserves_surrounding_text(corpus_of):
    # The email address is fictitious.
    docs = corpus_of(
        [invalid + b" write to ann@example.com before noon" for invalid in INVALID_UTF8]
    )
    redacted = [
        row.text for row in collect_sorted_by_id(redact_pii(docs, fit_pii_model(docs)))
    ]
    stripped = [text.lstrip(REPLACEMENT_CHAR) for text in redacted]
    assert stripped == [" write to [EMAIL] before noon"] * len(INVALID_UTF8)


def test_language_and_quality_checks_tolerate_invalid_bytes(corpus_of):
    docs = corpus_of(TEXTS)
    predictions = identify_language(docs, train_language_model(docs, steps=5))
    rows = collect_sorted_by_id(apply_quality_rules(predictions, report=["n_words"]))
    assert [(row.lang_pred, row.n_words, row.kept) for row in rows] == [
        ("en", 202, True)
    ] * 4


def test_mix_preserves_raw_bytes(corpus_of):
    assert (
        collect_raw_texts(mix(corpus_of(TEXTS), MixConfig(round_robin_weights([1]))))
        == TEXTS
    )


def test_removes_repeats_at_byte_level(corpus_of):
    rows = collect_sorted_by_id(remove_repeats(corpus_of([*TEXTS, b"\xfe" + TEXTS[0]])))
    assert [row.kept for row in rows] == [*TEXTS, b"\xfe"]


def test_tokenizer_replaces_only_invalid_bytes(corpus_of):
    rows = collect_sorted_by_id(
        round_trip(corpus_of(TEXTS), load_piece_model(PIECE_MODEL))
    )
    expected = [text.decode(errors="ignore") for text in TEXTS]
    assert [row.text.strip(REPLACEMENT_CHAR) for row in rows] == expected
