"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the session, the previous stage's output and the landing directory. All but the
last return the document columns. ``run`` writes each result to the shared checkpoint directory
before the next stage reads it, so losing an executor never recomputes an earlier stage.

Every stage processes texts in full, regardless of length, and returns empty output for empty input.
All but the last pass extra columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from forecourt.llm.language import filter_by_language, train_language_model
from forecourt.llm.mixing import mix
from forecourt.llm.near_duplicates import drop_near_duplicates
from forecourt.llm.pii import fit_pii_model, redact_pii
from forecourt.llm.queries import MIX_CONFIG, PIECE_MODEL, read_corpus
from forecourt.llm.sentence_pieces import load_piece_model, round_trip
from forecourt.sources.scratch import materialize_and_clean_up
from forecourt.sources.store import Store


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not mostly in one of the corpus's labeled languages.

    Texts that are null, empty or have no letters are dropped. Rows are classified by text alone, so
    duplicates get the same result and nulls in other columns have no effect. If no row has a
    ``lang``, all remaining documents are kept.
    """
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Null ids sort last, and exactly one row is kept when ids tie. Null, empty and blank texts form
    a single cluster.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``.

    All rows are kept, including duplicates. A null text stays null and has a null ``n_chars``.
    """
    masked_df = redact_pii(docs, fit_pii_model(docs))
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source, emitting each zero, one or two times.

    A null ``source`` is treated as a separate source. Texts with no words are dropped, and
    duplicate rows are sampled together.
    """
    return mix(docs, MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count and the SHA-256 digest of the decoded text.

    Null and empty texts produce no tokens. ``doc_id`` passes through, even if null or duplicated.
    """
    return round_trip(docs, load_piece_model(PIECE_MODEL)).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("pii", mask_personal_data),
    ("mix_sources", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in the landing directory ``sf_dir``.

    By default, each stage's table is deleted once the next is written, and the result is deleted
    when the application ends. If ``output_dir`` is set, each stage is persisted as a table in that
    store, and an interrupted run resumes after the last committed stage.
    """
    if not output_dir:
        return materialize_and_clean_up(_run_first_stages, spark, sf_dir, len(STAGES))
    docs = read_corpus(spark, sf_dir)
    store = Store(spark, output_dir)
    for name, stage in STAGES:
        if name not in store:
            store.commit({name: stage(spark, docs, sf_dir)})
        docs = store[name]
    return docs


def _run_first_stages(spark: SparkSession, sf_dir: str, count: int) -> DataFrame:
    """Run the first ``count`` stages, materializing the intermediate results."""
    _, stage = STAGES[count - 1]
    if count == 1:
        return stage(spark, read_corpus(spark, sf_dir), sf_dir)
    return stage(
        spark,
        materialize_and_clean_up(_run_first_stages, spark, sf_dir, count - 1),
        sf_dir,
    )
