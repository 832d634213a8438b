"""Run each corpus operator with its production settings on a full table from a landing folder.

The results are reports: texts, ids and spans are summarized as hashes and counts that are easy to
compare between runs. Call the operators directly for the full outputs.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, length, sha2, size

from forecourt.llm import (
    language,
    mixing,
    pii,
    quality,
    secret_scan,
    sharding,
    top_k,
    url_filter,
)
from forecourt.llm.columns import text_or_empty
from forecourt.llm.near_duplicates import near_duplicate_classes
from forecourt.llm.pii_kinds import KINDS
from forecourt.llm.repeats import remove_repeats
from forecourt.llm.sentence_pieces import load_piece_model, round_trip
from forecourt.llm.spans import format_spans
from forecourt.llm.vectors import quantize
from forecourt.sources.tables import get_landed_path

URL_RULES = (
    (url_filter.BLOCK, "net", "/"),
    (url_filter.ALLOW, "example.net", "/en/"),
    (url_filter.BLOCK, "example.com", "/de/"),
    (url_filter.ALLOW, "org", "/fr/"),
)
MIX_CONFIG = mixing.MixConfig(
    mixing.round_robin_weights([3, 1, 2]), budget=1.5, max_epochs=2
)
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 24


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(get_landed_path(folder, table))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether ``URL_RULES`` allow each page. Pages that match no rule are allowed."""
    pages = read_corpus(spark, folder, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(pages, url_filter.rule_table(spark, URL_RULES))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words ``MIX_CONFIG`` samples from each document."""
    mix_plan = mixing.plan_mix(read_corpus(spark, folder), MIX_CONFIG)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII in each document, using a model fitted on the full corpus."""
    docs = read_corpus(spark, folder)
    detections = pii.find_pii(docs, pii.fit_pii_model(docs))
    return _span_report(detections, [kind.name for kind in KINDS if kind.form_decides])


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's metrics and verdict. ``base_failed`` means too short or repetitive."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality.apply_quality_rules(read_corpus(spark, folder), report=metrics)
    too_short, repetitive = (
        rule.rejects(*map(col, rule.measures))
        for rule in (quality.TOO_SHORT, quality.REPETITIVE)
    )
    return evaluated.select(
        "doc_id", *metrics, (too_short | repetitive).alias("base_failed"), "kept"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the top 5 matches of each one whose id is divisible by 50."""
    embeddings = read_corpus(spark, folder, "embeddings")
    queries = quantize(embeddings.filter(col("vec_id") % 50 == 0))
    return top_k.search(top_k.build_index(quantize(embeddings)), queries, k=5)


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secrets in each document, using the corpus's own words as negative samples."""
    docs = read_corpus(spark, folder)
    model = secret_scan.train_secret_model(secret_scan.label_samples(docs))
    return _span_report(secret_scan.find_secrets(docs, model), secret_scan.PATTERNS)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate cluster. ``kept`` marks the canonical document id."""
    clusters = near_duplicate_classes(read_corpus(spark, folder))
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's token count, and hashes of its token ids and decoded text."""
    decoded = round_trip(read_corpus(spark, folder), load_piece_model(PIECE_MODEL))
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report what deduplicating substrings of 100 bytes or more removes from each document."""
    deduplicated = remove_repeats(read_corpus(spark, folder), min_bytes=100)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A third are ``held_out`` of training for evaluation."""
    docs = read_corpus(spark, folder)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = language.identify_language(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to ``SHARDS`` shards balanced by bytes, co-locating identical texts.

    Changing the shard count requires a new plan, so ``grown_shard`` is always null.
    """
    docs = read_corpus(spark, folder)
    checksum = crc32(text_or_empty()).alias("text_crc32")
    assignments = sharding.assign_shards(
        docs, sharding.plan_shards(docs, SHARDS), "doc_id", checksum
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def _span_report(detections: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Return per-kind counts and a hash of the ``certain`` spans, plus a listing of all spans."""
    certain_spans = F.filter("spans", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
