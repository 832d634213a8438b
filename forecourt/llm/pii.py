"""Finding and masking personal data by weak supervision, with built-in functions only.

Patterns propose candidates, and regex, gazetteer and context labelers vote on each. One pass counts
the patterns of votes over the whole corpus. From the counts, expectation-maximisation estimates how
reliable each labeler is, and the resulting soft labels train a logistic span classifier. That is
applied as a column expression, so texts are never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    exp,
    explode,
    lit,
    transform,
    when,
    zip_with,
)

from forecourt.llm.columns import bind, text_or_empty
from forecourt.llm.gazetteers import Gazetteers
from forecourt.llm.pii_kinds import KINDS, Kind, cue_pattern
from forecourt.llm.spans import find_matches, in_text_order, mask_spans, span
from forecourt.llm.weak_labels import estimate_reliabilities, fit_logistic


def _context_cue_vote(kind: Kind, match: Column) -> Column:
    """A cue vouches only for a value that could be of its kind, so not for "dear Sales Team"."""
    return match.before.rlike(cue_pattern(kind.cues)) & ~kind.form(
        match.value
    ).eqNullSafe(False)


def _adjoins_word_char(match: Column) -> Column:
    return match.before.rlike(r"[\p{L}\p{N}_]\z") | match.after.rlike(r"^[\p{L}\p{N}_]")


# Each votes true for personal data, false against, or null.
LABELERS: dict[str, Callable[[Kind, Gazetteers, Column], Column]] = {
    "form": lambda kind, _, match: kind.form(match.value),
    "gazetteer": lambda kind, lists, match: kind.gazetteer(lists, match.value),
    "cue": lambda kind, _, match: when(_context_cue_vote(kind, match), True),
    "other_cue": lambda kind, _, match: when(match.before.rlike(kind.against), False),
    "glued": lambda _kind, _, match: when(_adjoins_word_char(match), False),
}

# What the classifier sees besides the votes and the kind.
FEATURES: dict[str, Callable[[Column], Column]] = {
    "grouped": lambda match: match.value.rlike("[ ()-]"),
    "long": lambda match: match.end - match.start >= 12,
    "labelled": lambda match: match.before.rlike(r"[:=] ?\z"),
}


@dataclass(frozen=True)
class PiiModel:
    """The labelers' lists and reliabilities, the weights of the evidence, and a bias per kind."""

    gazetteers: Gazetteers
    reliabilities: dict[str, float]
    weights: list[float]
    biases: list[float]


def fit_pii_model(docs: DataFrame, gazetteers: Gazetteers = Gazetteers()) -> PiiModel:
    """Learn from every candidate in every ``text``. Without any, all labelers weigh the same."""

    def pattern(rank: int, _match: Column, evidence: Column) -> Column:
        return array_append(evidence, rank)

    candidates = _map_candidates_by_kind(
        gazetteers, pattern, lambda lists: concat(*lists)
    )
    counted = (
        docs.select(explode(candidates).alias("pattern")).groupBy("pattern").count()
    )
    # At most 3^labelers * 2^traits * kinds rows, whatever the corpus.
    rows = sorted([*pattern, count] for pattern, count in counted.collect())
    table = np.array(rows, np.int64).reshape(-1, len(LABELERS) + len(FEATURES) + 2)
    evidence = table[:, :-2]
    ranks = table[:, -2]
    counts = table[:, -1]

    reliabilities, truth = estimate_reliabilities(evidence[:, : len(LABELERS)], counts)
    features = np.hstack([evidence, np.eye(len(KINDS))[ranks]])
    prior = np.pad(
        np.log(reliabilities / (1 - reliabilities)), (0, len(FEATURES) + len(KINDS))
    )
    weights = fit_logistic(features, truth, counts, prior).tolist()
    by_labeler = dict(zip(LABELERS, reliabilities.tolist()))
    return PiiModel(
        gazetteers, by_labeler, weights[: -len(KINDS)], weights[-len(KINDS) :]
    )


def find_pii(docs: DataFrame, model: PiiModel, min_score: float = 0.7) -> DataFrame:
    """Add ``spans`` to every row: ``start``, ``end``, ``kind``, ``certain`` and ``score``.

    Well-formed emails, IP addresses, cards and international phone numbers are ``certain`` and
    always listed; any other candidate needs the classifier's probability to reach ``min_score``.
    Spans are ordered by start and then as in ``KINDS``, and may overlap. Each row is judged by its
    own whole text, however long; a null or empty one has no spans. An empty table stays empty.
    """
    return docs.withColumn("spans", _detect_spans(model, min_score))


def redact_pii(docs: DataFrame, model: PiiModel, min_score: float = 0.7) -> DataFrame:
    """Every row, with each span of ``find_pii`` replaced by its kind. Null texts stay null."""
    return docs.withColumn(
        "text", mask_spans(col("text"), _detect_spans(model, min_score))
    )


def _detect_spans(model: PiiModel, min_score: float) -> Column:
    def scored(rank: int, match: Column, evidence: Column) -> Column:
        terms = zip_with(
            evidence, lit(model.weights), lambda value, weight: value * weight
        )
        logit = aggregate(
            terms, lit(model.biases[rank]), lambda total, term: total + term
        )
        well_formed = evidence[list(LABELERS).index("form")] == 1
        certain = well_formed & KINDS[rank].form_decides
        return span(match, KINDS[rank].name, rank, certain, 1 / (1 + exp(-logit)))

    candidates = _map_candidates_by_kind(model.gazetteers, scored, in_text_order)
    return F.filter(candidates, lambda each: each.certain | (each.score >= min_score))


def _map_candidates_by_kind(
    lists: Gazetteers,
    describe: Callable[[int, Column, Column], Column],
    combine: Callable[[list[Column]], Column],
) -> Column:
    """Combine one list per kind, of ``describe(rank, match, evidence)`` for each candidate."""
    text = text_or_empty()
    hints = list(dict.fromkeys(kind.hint for kind in KINDS if kind.hint))

    def candidates(rank: int, kind: Kind, hinted: Column) -> Column:
        hint = hinted[hints.index(kind.hint)] if kind.hint else None
        matches = [
            find_matches(text, each, hint) for each in (kind.pattern, *kind.overlapping)
        ]

        def described(match: Column) -> Column:
            return bind(
                _feature_vector(kind, lists, match),
                lambda seen: describe(rank, match, seen),
            )

        return transform(concat(*matches), described)

    return bind(
        array(*(text.rlike(hint) for hint in hints)),
        lambda hinted: combine(
            [candidates(rank, kind, hinted) for rank, kind in enumerate(KINDS)]
        ),
    )


def _feature_vector(kind: Kind, lists: Gazetteers, match: Column) -> Column:
    """The votes as 1, -1 or 0, followed by the traits as 1 or 0."""
    opinions = [labeler(kind, lists, match) for labeler in LABELERS.values()]
    votes = [coalesce(2 * opinion.cast("int") - 1, lit(0)) for opinion in opinions]
    return array(*votes, *(trait(match).cast("int") for trait in FEATURES.values()))
