"""Language identification with a byte-level CNN trained on labelled documents.

Training uses a bounded sample that is balanced across languages. Prediction needs no shuffle:
each text is split into fixed-length byte windows, and their class probabilities are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from forecourt.llm.batches import as_bytes, offsets_from_sizes
from forecourt.llm.byte_cnn import PADDING, ByteCnn
from forecourt.llm.columns import pack_row, deterministic_uniform, unpack_row
from forecourt.sources.scratch import materialize

UNDETERMINED = "und"

_WINDOW_BYTES = 64
_BATCH_WINDOWS = 64


@dataclass(frozen=True)
class LanguageModel:
    """A network and its language labels. A model with no languages always predicts ``und``."""

    languages: tuple[str, ...]
    network: ByteCnn

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language and its byte-weighted mean probability."""
        data, offsets = as_bytes(texts)
        sizes = np.diff(offsets)
        window_offsets = offsets_from_sizes(-(-sizes // _WINDOW_BYTES))
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        for batch_start in range(
            0, window_offsets[-1] if self.languages else 0, _BATCH_WINDOWS
        ):
            indices = np.arange(
                batch_start, min(batch_start + _BATCH_WINDOWS, window_offsets[-1])
            )
            row = np.searchsorted(window_offsets, indices, side="right") - 1
            start = offsets[row] + (indices - window_offsets[row]) * _WINDOW_BYTES
            end = np.minimum(start + _WINDOW_BYTES, offsets[row + 1])
            # A text's last window extends backwards to full length; the overlap adds no weight.
            windows = _byte_windows(
                data, np.maximum(end - _WINDOW_BYTES, offsets[row]), end
            )
            weights = (end - start) / sizes[row]
            np.add.at(
                probs[:, 1:],
                row,
                self.network.probabilities(windows) * weights[:, None],
            )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        scores = np.minimum(probs.max(axis=1), 1.0)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def train_language_model(
    docs: DataFrame,
    max_documents: int = 8_000,
    excerpt_bytes: int = 1_024,
    steps: int = 1_200,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``max_documents`` documents.

    Each contributes a random excerpt of at most ``excerpt_bytes``. Rows with no label or no letters
    are skipped. The sample depends only on the distinct texts and their labels, so ids, duplicates
    and partitioning do not affect the model. Empty input yields a model with no languages.
    """
    sample_df = _balanced_sample(docs, max_documents, excerpt_bytes, seed)
    sample = sorted(materialize(sample_df).collect())
    languages = sorted({row.lang for row in sample})
    rng = np.random.default_rng(seed)
    network = ByteCnn(len(languages), rng)
    if sample:
        labels = np.array([languages.index(row.lang) for row in sample])
        excerpts = pa.array([bytes(row.excerpt) for row in sample])
        network.fit(
            _training_batches(excerpts, labels, rng), np.linspace(0.02, 0.001, steps)
        )
    return LanguageModel(tuple(languages), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) to every row, based only on ``text``.

    A text that is null or has no letters gets ``und`` with score 0. Other texts are scored without
    truncation, and ties go to the language that sorts first. Duplicate rows get the same
    prediction, and empty input yields empty output.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    predicted = pack_row(
        docs, guess=predict(when(_has_letter(), col("text")).otherwise(""))
    )
    return unpack_row(predicted.select("row", "guess.*"), "lang_pred", "score")


def filter_by_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` for a supported language.

    If the model has no languages, only texts without letters are filtered out.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    scored = identify_language(pack_row(docs, text=col("text")), model)
    return unpack_row(
        scored.filter((scored.lang_pred != UNDETERMINED) & (scored.score >= min_score))
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _balanced_sample(
    docs: DataFrame, size: int, excerpt_bytes: int, seed: int
) -> DataFrame:
    """Sample random excerpts, balanced across languages where there are enough texts.

    Duplicates count once. Otherwise a large group of duplicates would dominate the sample if
    selected, and leave its language underrepresented if not.
    """
    eligible = docs.select("lang", "text").filter(
        col("lang").isNotNull() & _has_letter()
    )
    counts = materialize(
        eligible.groupBy("lang").agg(approx_count_distinct("text").alias("count"))
    )
    data = col("text").cast("binary")
    num_offsets = greatest(length(data) - excerpt_bytes + 1, lit(1))
    start = 1 + pmod(xxhash64("text"), num_offsets).cast("int")
    # Approximate the text's rank in a random ordering of its language's texts.
    approx_rank = deterministic_uniform(lit(seed), col("text")) * col("count")
    excerpts = eligible.join(counts, "lang").select(
        approx_rank.alias("place"),
        "lang",
        substring(data, start, excerpt_bytes).alias("excerpt"),
    )
    return (
        excerpts.filter(col("place") < size)
        .distinct()
        .orderBy(*excerpts.columns)
        .limit(size)
    )


def _training_batches(
    excerpts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield language-balanced batches of random windows, some truncated to mimic short texts."""
    data, offsets = as_bytes(excerpts)
    by_language = np.argsort(labels, kind="stable")
    counts = np.bincount(labels)
    while True:
        language = rng.integers(len(counts), size=_BATCH_WINDOWS)
        row = by_language[
            offsets_from_sizes(counts)[language] + rng.integers(counts[language])
        ]
        target_size = rng.integers(
            _WINDOW_BYTES // 4, 3 * _WINDOW_BYTES, _BATCH_WINDOWS
        )
        size = np.minimum(
            np.minimum(target_size, _WINDOW_BYTES), offsets[row + 1] - offsets[row]
        )
        start = rng.integers(offsets[row], offsets[row + 1] - size, endpoint=True)
        yield _byte_windows(data, start, start + size), language


def _byte_windows(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    indices = start[:, None] + np.arange(_WINDOW_BYTES)
    return np.where(
        indices < end[:, None], data.take(indices, mode="clip"), np.intp(PADDING)
    )
