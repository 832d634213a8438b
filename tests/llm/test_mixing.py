import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from forecourt.llm.columns import deterministic_uniform
from forecourt.llm.mixing import (
    MixConfig,
    mix,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from forecourt.llm.queries import MIX_CONFIG
from tests.llm.corpus import collect_sorted_by_id, make_documents, uses_python_udf


def make_sized_documents(spark, sizes, partitions=3):
    rows = [("w " * size, None, source) for source in sizes for size in sizes[source]]
    return make_documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], partitions
    )


def compute_expected_targets(sizes, weights, budget):
    """Compute per-source targets by iteratively redistributing budget above the two-epoch cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 2 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_partial_epoch_selects_lowest_sampling_keys(spark, as_on_a_cluster):
    docs = make_sized_documents(spark, {"web": range(1, 80)}).withColumn(
        "weight", 1 + col("doc_id") % 4
    )
    draws = docs.select(
        "doc_id", "weight", deterministic_uniform(lit(0), col("doc_id"), col("text"))
    )
    remaining = 0.4 * sum(range(1, 80))
    expected_copies = {}
    for doc_id, _, _ in sorted(
        draws.collect(), key=lambda row: -math.log(row[2]) / row.weight
    ):
        expected_copies[doc_id], remaining = 1 + (
            (doc_id + 1) / 2 <= remaining
        ), remaining - (doc_id + 1)
    config = MixConfig(
        round_robin_weights([1]), budget=1.4, quality=lambda: col("weight")
    )
    assert (
        dict(plan_mix(docs, config).select("doc_id", "copies").collect())
        == expected_copies
    )


def test_redistributes_excess_budget_and_meets_targets(spark, as_on_a_cluster):
    sizes = {
        "Z": [5] * 4,
        "a": list(range(60)),
        "b": [9] * 130,
        "é": [7] * 900,
        "😀": [0, 0],
        None: [11] * 200,
    }
    totals = {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    targets = compute_expected_targets(
        totals, dict(zip(sizes, [3, 1, 2] * 2)), 1.5 * sum(totals.values())
    )
    rows = collect_sorted_by_id(
        plan_mix(make_sized_documents(spark, sizes), MIX_CONFIG)
    )

    assert {row.source: row.source_size for row in rows} == totals
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source and row.size]
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(sizes[source]) / 2
        )
        epochs = int(target // max(totals[source], 1))
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 2)}
    assert rows == collect_sorted_by_id(
        plan_mix(make_sized_documents(spark, sizes, partitions=1), MIX_CONFIG)
    )


def test_quality_scales_sampling_probability(spark):
    def quality():
        return lit([1.0, 4.0, None, float("nan")])[col("doc_id") % 4]

    config = MixConfig(round_robin_weights([1]), budget=0.05, quality=quality)
    mixed = mix(make_sized_documents(spark, {"a": [1] * 20_000}), config)
    sample_counts = Counter(row.doc_id % 4 for row in mixed.collect())
    assert sample_counts.total() == 1_000 and sample_counts.keys() == {0, 1}
    assert 3.1 < sample_counts[1] / sample_counts[0] < 4.5


def test_mix_upsamples_whole_rows_and_skips_unweighted_sources(spark):
    long_text = "word " * 200_000
    rows = [(1, "a b", None, "x")] * 2 + [
        (None, long_text, None, "x"),
        (2, None, None, "x"),
    ]
    docs = make_documents(spark, [*rows, (3, "c", None, "y"), (4, "d", None, None)])
    docs = docs.withColumns({"copies": lit("mine"), "quality": lit("mine")})
    mixed = mix(docs, MixConfig(weights_by_name({"x": 1}), budget=5))
    assert mixed.columns == docs.columns and not uses_python_udf(mixed)
    assert Counter((row.doc_id, row.copies) for row in mixed.collect()) == {
        (1, "mine"): 4,
        (None, "mine"): 2,
    }


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(make_documents(spark, []), MIX_CONFIG).isEmpty()
