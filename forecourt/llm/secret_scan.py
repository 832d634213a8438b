"""Secret detection with regexes and character Markov models, using only built-in Spark functions.

One first-order model describes random strings and another ordinary identifiers. A long token is a
secret if it is much more likely under the first. Spark counts the transitions in labelled samples,
and the log-likelihood ratio lookup table is applied as a column expression, without a shuffle.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat_ws,
    explode,
    get,
    initcap,
    inline,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
)

from forecourt.llm.columns import bind, text_or_empty, deterministic_uniform
from forecourt.llm.spans import find_matches, in_text_order, mask_spans, span

_CHARACTER_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "+/_-")
_ALPHABET = "".join(_CHARACTER_CLASSES)
_TOKEN = r"[A-Za-z0-9+/_-]{16,}"

# Fixed patterns: a value assigned to a credential name, a cloud access key id, a long hex string.
_ASSIGNMENT = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
    r"([A-Za-z0-9+/_.=-]++)"
)
PATTERNS = {
    "assign": _ASSIGNMENT,
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
}
_MIN_ASSIGNED_LENGTH = 8

# Interpolation weight of the character-class model in each transition probability. This smoothing
# keeps words that are missing from the samples from being scored as random.
_CLASS_WEIGHT = 0.3

_THREE_WORDS = r"\b[A-Za-z]{2,20}(?:\W{1,3}[A-Za-z]{2,20}){2}"


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (secret vs. ordinary) for each character bigram."""

    log_ratios: np.ndarray

    def score(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a whole token."""
        ratios_csv = ",".join(f"{ratio:.4f}" for ratio in self.log_ratios.ravel())
        lookup = split(lit(ratios_csv), ",").cast("array<double>")
        return aggregate(
            _bigram_indices(token), lit(0.0), lambda acc, i: acc + lookup[i]
        )


def label_samples(
    docs: DataFrame, max_documents: int = 2_000, phrases_per_document: int = 8
) -> DataFrame:
    """Generate synthetic training samples (``token``, ``is_secret``) from an unlabelled corpus.

    Samples up to ``phrases_per_document`` three-word phrases from each of up to ``max_documents``
    documents. The phrases, formatted as identifiers, are the negative samples. Their hashes,
    formatted as keys, are the positive samples.
    """
    candidates = docs.select(
        deterministic_uniform(col("doc_id")).alias("draw"),
        text_or_empty().alias("text"),
    )
    phrases = regexp_extract_all("text", lit(_THREE_WORDS), 0)
    shuffled = sort_array(
        transform(
            phrases, lambda phrase: struct(F.hash(phrase), phrase.alias("phrase"))
        )
    )
    sample = (
        candidates.filter(col("draw") * docs.count() <= max_documents)
        .select(
            "draw", F.slice(shuffled.phrase, 1, phrases_per_document).alias("phrases")
        )
        .orderBy("draw", "phrases")
        .limit(max_documents)
        .select(explode("phrases").alias("phrase"))
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )

    def join_words(separator: str) -> Column:
        return lower(regexp_replace("phrase", r"\W+", separator))

    pascal_case = replace(initcap(join_words(" ")), lit(" "))
    numbered = concat_ws("-", join_words("-"), pmod(F.hash("phrase"), 10_000))
    identifiers = [
        join_words(""),
        join_words("_"),
        join_words("/"),
        upper(join_words("_")),
        pascal_case,
        numbered,
    ]
    digest = sha1("phrase")
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/=", "")
    keys = [digest, base64, translate(base64, "+/", "-_")]
    keys += [upper(alphanumeric), lower(alphanumeric)]
    labelled = [
        struct(token.alias("token"), lit(is_secret).alias("is_secret"))
        for is_secret, tokens in ((False, identifiers), (True, keys))
        for token in tokens
    ]
    return sample.select(inline(array(*labelled)))


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Train on each ``token`` and its ``is_secret`` label, ignoring rows where either is null.

    Both labels must be present; otherwise all ratios are zero and the model detects nothing.
    """
    transitions = samples.filter("is_secret IS NOT NULL").select(
        col("is_secret").cast("int"), explode(_bigram_indices(col("token")))
    )
    counts = np.zeros((2, len(_ALPHABET) ** 2))
    for label, transition, count in (
        transitions.groupBy(*transitions.columns).count().collect()
    ):
        counts[label, transition] = count
    ordinary_logp, secret_logp = map(
        _log_probabilities, counts.reshape(2, len(_ALPHABET), -1)
    )
    return SecretModel((secret_logp - ordinary_logp) * counts.any(axis=1).all())


def find_secrets(
    docs: DataFrame, model: SecretModel, min_log_ratio: float = 10.0
) -> DataFrame:
    """Add ``spans`` to every row: ``start``, ``end``, ``kind``, ``certain`` and ``score``.

    Matches of ``PATTERNS`` are ``certain`` and have no score. Tokens of 16 or more characters
    whose log-likelihood ratio reaches ``min_log_ratio`` are reported as ``random``, even if a
    pattern also matches. Spans are ordered by start, then kind. Each text is scanned independently
    and in full; null or empty texts have no spans. Empty input returns no rows.
    """
    return docs.withColumn("spans", _detect_spans(model, min_log_ratio))


def redact_secrets(
    docs: DataFrame, model: SecretModel, min_log_ratio: float = 10.0
) -> DataFrame:
    """Replace each span that ``find_secrets`` detects with its kind. Null texts stay null."""
    return docs.withColumn(
        "text", mask_spans(col("text"), _detect_spans(model, min_log_ratio))
    )


def _detect_spans(model: SecretModel, min_log_ratio: float) -> Column:
    text = text_or_empty()
    prefilters = {
        "assign": text.contains("=") | text.contains(":"),
        "access": text.contains("AKIA"),
    }

    def has_min_value_length(match: Column) -> Column:
        return (
            length(regexp_extract(match.value, _ASSIGNMENT, 1)) >= _MIN_ASSIGNED_LENGTH
        )

    def match_pattern(rank: int, kind: str) -> Column:
        matches = find_matches(text, PATTERNS[kind], prefilters.get(kind))
        if kind == "assign":
            matches = F.filter(matches, has_min_value_length)
        return transform(
            matches, lambda match: span(match, kind, rank, lit(True), lit(None))
        )

    scored_spans = transform(
        find_matches(text, _TOKEN),
        lambda match: span(
            match, "random", len(PATTERNS), lit(False), model.score(match.value)
        ),
    )
    random_spans = F.filter(
        scored_spans, lambda candidate: candidate.score >= min_log_ratio
    )
    return in_text_order(
        [
            *(match_pattern(rank, kind) for rank, kind in enumerate(PATTERNS)),
            random_spans,
        ]
    )


def _bigram_indices(token: Column) -> Column:
    """Return the lookup table index of each bigram whose characters are both in the alphabet."""

    def encode_bigrams(codes: Column) -> Column:
        return transform(
            codes, lambda code, i: get(codes, i - 1) * len(_ALPHABET) + code
        )

    positions = transform(
        split(token, ""), lambda char: F.position(char, lit(_ALPHABET))
    )
    codes = transform(positions, lambda position: when(position > 0, position - 1))
    return F.filter(bind(codes, encode_bigrams), lambda bigram: bigram.isNotNull())


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    sizes = np.array([len(characters) for characters in _CHARACTER_CLASSES])
    one_hot = np.repeat(np.eye(len(sizes)), sizes, axis=0)
    class_counts = one_hot.T @ counts @ one_hot + 1
    class_prior = (
        one_hot
        @ (class_counts / class_counts.sum(axis=1, keepdims=True) / sizes)
        @ one_hot.T
    )
    bigram_probs = (counts + class_prior) / (counts.sum(axis=1, keepdims=True) + 1)
    return np.log((1 - _CLASS_WEIGHT) * bigram_probs + _CLASS_WEIGHT * class_prior)
