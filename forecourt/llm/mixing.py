"""Mixing sources to target weights, with built-in functions only.

A source is taken whole as often as its target allows. The rest of the target is filled by weighted
sampling without replacement (Efraimidis and Spirakis, 2006): each document draws an exponential
key divided by its quality, and the lowest keys are taken until their words add up.

Only keys and sizes are sorted, in slices, so one source may hold most of the corpus. The outcome
is a cut-off key per source, and texts are shuffled only if there are too many sources to broadcast.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    map_from_arrays,
    nanvl,
    octet_length,
    try_divide,
    try_element_at,
    when,
)

from forecourt.llm.columns import (
    count_characters,
    pack_row,
    text_or_empty,
    deterministic_uniform,
    unpack_row,
    word_count,
)
from forecourt.operators.frames import null_safe_join
from forecourt.operators.ordered import (
    group_sum,
    row_position,
    running_sum,
    with_window_measures,
)
from forecourt.sources.scratch import materialize

# A source's weight, from its name and its place from 1 among all sources by code point, null last.
WeightFunction = Callable[[Column, Column], Column]

_MIN_QUALITY = 1e-9


def weights_by_name(
    weights: Mapping[str, float], others: float = 0.0
) -> WeightFunction:
    def weigh(source: Column, _place: Column) -> Column:
        table = map_from_arrays(
            lit(list(weights)), lit([*map(float, weights.values())])
        )
        return coalesce(try_element_at(table, source), lit(others))

    return weigh


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    return lambda _source, place: lit([*map(float, weights)])[
        (place - 1) % len(weights)
    ]


def plain_text_quality() -> Column:
    """A weight from 1 for plain prose down towards 0 for text full of markup and shouting."""
    noise = count_characters(text_or_empty(), "#*$%&|<>!")
    return 1 / (1 + 50 * noise / (octet_length(text_or_empty()) + 1))


@dataclass(frozen=True)
class MixConfig:
    """The sources share ``budget`` times the corpus's words by weight.

    No source gives more than ``max_epochs`` times its own words; the excess goes to the others
    by weight. A source whose weight is null or not positive gives nothing. ``quality`` makes the
    documents' sampling weights from their columns; those without a positive one are drawn last.
    """

    weigh: WeightFunction
    budget: float = 1.0
    max_epochs: float = 2.0
    quality: Callable[[], Column] = plain_text_quality
    seed: int = 0


def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add each row's words (``size``), its ``source_size`` and ``target``, and its ``copies``.

    Repeated rows each count, and are drawn together. A source's taken words miss its target by at
    most half of such a draw, so by half a document however long if no row repeats. A null
    ``source`` is a source like any other. Rows without words get no copy, and an empty table stays
    empty. The draw depends only on the seed, ``doc_id`` (null or not) and ``text``.
    """
    quality = greatest(
        nanvl(recipe.quality().cast("double"), lit(0.0)), lit(_MIN_QUALITY)
    )
    draw = deterministic_uniform(lit(recipe.seed), col("doc_id"), text_or_empty())
    rows = pack_row(
        docs,
        source=col("source"),
        size=word_count(text_or_empty()),
        key=-log(draw) / quality,
    )
    draws = materialize(rows.groupBy("source", "key").agg(F.sum("size").alias("size")))
    targets = materialize(_source_targets(draws, recipe))
    sources = materialize(
        null_safe_join(
            targets, _partial_epoch_cutoffs(draws, targets), ["source"], "left"
        )
    )

    drawn = coalesce(col("key") <= col("cutoff"), lit(False)).cast("long")
    copies = when(col("size") > 0, col("epochs") + drawn).otherwise(0)
    planned = null_safe_join(rows, sources, ["source"], "left").withColumn(
        "copies", copies
    )
    return unpack_row(planned, "size", "source_size", "target", "copies")


def mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The rows of ``docs``, unchanged, each as often as ``plan_mix`` takes it."""
    inputs = {name: col(name) for name in ("doc_id", "source", "text")}
    rows = pack_row(docs, **inputs, quality=recipe.quality())
    planned = plan_mix(rows, replace(recipe, quality=lambda: col("quality")))
    each_copy = explode(array_repeat(lit(0), col("copies").cast("int")))
    return unpack_row(planned.select("row", each_copy))


def _source_targets(draws: DataFrame, recipe: MixConfig) -> DataFrame:
    """Per source its ``source_size``, its ``target`` and the whole ``epochs`` in that.

    Sources reach their limit in the order of limit per weight. Supposing that all before some
    source have, the rest share what is left; the highest such level per weight is the true one.
    """
    sizes = draws.groupBy("source").agg(F.sum("size").alias("source_size"))
    null_last = sizes.withColumn("unnamed", isnull("source"))
    placed = with_window_measures(
        null_last, ["unnamed", "source"], place=row_position()
    )
    weight = greatest(
        recipe.weigh(col("source"), col("place")).cast("double"), lit(0.0)
    )
    limit = when(weight > 0, col("source_size") * float(recipe.max_epochs)).otherwise(
        0.0
    )
    full_at = try_divide(limit, weight)
    filled = with_window_measures(
        placed.withColumns({"weight": weight, "limit": limit, "full_at": full_at}),
        ["full_at", "place"],
        limits=running_sum(col("limit")),
        weights=running_sum(col("weight")),
        all_weights=group_sum(col("weight")),
        all_words=group_sum(col("source_size")),
    )
    words_left = col("all_words") * recipe.budget - (col("limits") - col("limit"))
    weight_left = col("all_weights") - (col("weights") - col("weight"))
    level = filled.agg(F.max(try_divide(words_left, weight_left))).first()[0] or 0.0
    target = least(col("limit"), col("weight") * level)
    epochs = coalesce(floor(try_divide(target, col("source_size"))), lit(0))
    return filled.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _partial_epoch_cutoffs(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the last key whose middle word still falls within the unfinished epoch."""
    summed = with_window_measures(
        draws, ["source", "key"], words=running_sum(col("size"), within=["source"])
    )
    rest = col("target") - col("epochs") * col("source_size")
    within = null_safe_join(summed, targets, ["source"], "inner").filter(
        col("words") - col("size") / 2 <= rest
    )
    return within.groupBy("source").agg(F.max("key").alias("cutoff"))
