"""Tests for the full-table reports and the pipeline on the sample corpus."""

import os
from collections import Counter
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from forecourt.jobs import sql_definition
from forecourt.llm import queries
from forecourt.sources.scratch import materialize, get_shared_folder
from forecourt.sources.store import Store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)
from tests.support.tables import to_multiset, landed


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.nearest_vectors])
def test_report_matches_sql_definition(spark, sample, query):
    with duckdb.connect() as connection:
        for name in ("pages", "embeddings"):
            connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        expected = connection.sql(sql_definition(query)).to_arrow_table()
    actual = query(spark, sample).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)


def test_language_id_is_accurate_on_held_out_documents(spark, sample):
    true_langs = {row["doc_id"]: row["lang"] for row in landed(sample, "documents")}
    rows = queries.document_languages(spark, sample).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    correct = [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) >= 0.99 * len(correct)


def test_quality_verdicts_match_labels(spark, sample):
    rows = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample).collect()
    }
    assert not any(row.kept and row.base_failed for row in rows.values())
    correct = [
        rows[label["doc_id"]].kept == label["quality"]
        for label in landed(sample, "labels")
        if not rows[label["doc_id"]].base_failed
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_sample_is_balanced_across_all_shards(spark, sample):
    texts = {row["doc_id"]: row["text"].encode() for row in landed(sample, "documents")}
    rows = queries.document_shards(spark, sample).collect()
    assert {row[:4] for row in rows} == {
        (doc_id, len(text) + 8, crc32(text), "bytes") for doc_id, text in texts.items()
    }
    loads, group_sizes = Counter(), Counter()
    for row in rows:
        loads[row.shard] += row.size
        group_sizes[texts[row.doc_id]] += row.size
    assert sorted(loads) == list(range(24))
    assert max(loads.values()) - min(loads.values()) <= max(group_sizes.values())


def test_reports_serialize_spans_token_ids_and_bytes(spark, tmp_path):
    # The email address and token are synthetic.
    text = "é a@b.cd token=aaaaaaaa " + "z" * 101
    make_documents(spark, [(7, text)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def run_report(query):
        (row,) = query(spark, str(tmp_path)).collect()
        return tuple(row)

    assert run_report(queries.personal_data) == (
        7,
        1,
        0,
        0,
        0,
        digest("email:2:8"),
        "email:2:8",
    )
    assert run_report(queries.leaked_secrets)[:5] == (7, 1, 0, 0, digest("assign:9:23"))
    assert run_report(queries.repeated_passages) == (
        7,
        126,
        100,
        1,
        digest(text[:-100]),
    )
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    ids = SentencePieceProcessor(model_file=model_file).encode(text)
    serialized_ids = ",".join(map(str, ids))
    assert run_report(queries.piece_round_trip) == (
        7,
        len(ids),
        digest(serialized_ids),
        digest(text),
    )


def test_every_stage_takes_effect(spark):
    # The email address is synthetic.
    original = generate_text(1, 300) + " ann@example.com"
    clean = [
        (n, generate_text(n, 100, lang), lang, "a")
        for n, lang in enumerate(["en", "de"] * 10, 10)
    ]
    duplicates = [(1, original, "en", "a")] * 2 + [(2, f"x {original}", None, None)]
    non_alphabetic = [(None, text, "en", "a") for text in EDGE_CASE_TEXTS[:4]]
    docs = make_documents(spark, clean + duplicates + non_alphabetic).selectExpr(
        "*", "0L AS n_chars"
    )

    outputs, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        outputs[name] = collect_sorted_by_id(docs)

    assert [row.doc_id for row in outputs["language_id"]] == [1, 1, 2, *range(10, 30)]
    assert [row.doc_id for row in outputs["near_dedup"]] == [1, *range(10, 30)]
    redacted = generate_text(1, 300) + " [EMAIL]"
    assert (outputs["pii"][0].text, outputs["pii"][0].n_chars) == (
        redacted,
        len(redacted),
    )
    assert [row.text for row in outputs["pii"][1:]] == [row[1] for row in clean]
    sampled_counts = Counter(row.doc_id for row in outputs["mix_sources"])
    assert len(sampled_counts) == 21 and set(sampled_counts.values()) == {1, 2}
    assert (
        Counter(row.doc_id for row in outputs["sentencepiece"] if row.ids)
        == sampled_counts
    )


def test_all_stages_handle_unlabelled_edge_case_rows(spark):
    texts = {None: generate_text(1, 60_000), 2: generate_text(2, 50)}
    conflicting_columns = (
        "score",
        "lang_pred",
        "class_id",
        "spans",
        "size",
        "copies",
        "target",
        "ids",
    )
    docs = make_documents(
        spark, [*texts.items(), *texts.items(), (3, None), (4, "")]
    ).selectExpr(
        "*",
        "bigint(NULL) AS n_chars",
        *(f"'mine' AS {name}" for name in conflicting_columns),
    )
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, ""))
        rows = docs.collect()
        assert {row.doc_id: row.text for row in rows} == texts
        assert {row[name] for row in rows for name in conflicting_columns} == {"mine"}
    decoded_hashes = {
        row.doc_id: row.decoded_sha256 for row in tokenize(spark, docs, "").collect()
    }
    assert decoded_hashes == {doc_id: digest(text) for doc_id, text in texts.items()}


def test_pipeline_handles_empty_corpus_and_checkpoints_stages(spark, tmp_path, out):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    for output_dir in (None, out, out):
        assert corpus_pipeline.run(spark, str(tmp_path), output_dir).isEmpty()
    assert Store(spark, out).version == len(corpus_pipeline.STAGES)


def test_pipeline_cleans_up_intermediate_scratch_data(spark, tmp_path):
    texts = {1: generate_text(1, 60), 2: generate_text(2, 60)}
    docs = make_documents(spark, [*texts.items(), (3, texts[1])])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    existing_paths = set(Path(get_shared_folder(spark)).glob("*/scratch-*"))
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        len(set(Path(get_shared_folder(spark)).glob("*/scratch-*")) - existing_paths)
        == 1
    )
    decoded_hashes = {row.doc_id: row.decoded_sha256 for row in tokens_df.collect()}
    assert decoded_hashes == {doc_id: digest(text) for doc_id, text in texts.items()}
