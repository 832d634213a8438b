import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from forecourt.llm.hard_negatives import MiningConfig, mine_hard_negatives
from forecourt.llm.residues import HIGHEST, LOWEST, ResidueMatrix, inner_products
from forecourt.llm.vectors import quantize


def run_mining(spark, rows, every, config=MiningConfig()):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    conflicting_columns = dict.fromkeys(
        ["vector", "score", "tile", "row", "low", "a.b"], lit("mine")
    )
    vectors = quantize(df.withColumns(conflicting_columns), "label")
    anchors = vectors.filter(col("vec_id") % every == 0)
    return sorted(map(tuple, mine_hard_negatives(vectors, anchors, config).collect()))


def mine_brute_force(rows, every):
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding]
        for vec_id, embedding, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    triplets = []
    for anchor in (vec_id for vec_id in vectors if vec_id % every == 0):
        scores = {
            n: sum(x * y for x, y in zip(vectors[anchor], vectors[n])) for n in vectors
        }
        ranked = sorted(scores.keys() - {anchor}, key=lambda n: (-scores[n], n))
        for positive in [n for n in ranked if labels[n] == labels[anchor]][:5]:
            low, high = 50 * scores[positive], 95 * scores[positive]
            candidates = [n for n in ranked if labels[n] != labels[anchor]]
            negatives = [n for n in candidates if low <= 100 * scores[n] <= high][:3]
            for rank, n in enumerate(negatives, start=1):
                triplets.append(
                    (anchor, positive, rank, n, scores[positive], scores[n])
                )
    return sorted(triplets)


@pytest.mark.parametrize("width", [1, 64, 256, 700])
@pytest.mark.parametrize("limit", [1, 254, 2**20, 2**31, 2**63 - 1])
def test_inner_products_are_exact_or_saturate_on_overflow(width, limit):
    rng = np.random.default_rng(width)
    left, right = (
        rng.integers(-limit, limit, (num_rows, width), endpoint=True)
        for num_rows in (9, 40)
    )
    left[0], left[1], right[0], right[1], right[2] = limit, 1, limit, -limit, 0
    exact = left.astype(object) @ right.astype(object).T
    actual = inner_products(ResidueMatrix(left), ResidueMatrix(right))
    assert (actual == exact.clip(LOWEST, HIGHEST)).all()


def test_tiled_mining_with_ties_and_label_skew_matches_brute_force(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.2, (900, 12))
    labels = rng.integers(0, 40, 900)
    vectors[::4], labels[::3] = vectors[0], 7
    rows = list(zip(range(-50, 850), vectors.tolist(), labels.tolist()))
    expected = mine_brute_force(rows, every=5)
    assert len(expected) > 2_000
    assert run_mining(spark, rows, 5, MiningConfig(block_components=1_000)) == expected


def test_score_bounds_are_inclusive(spark):
    candidates = [
        (n, [score / 256], 1) for n, score in enumerate([96, 95, 49, 50], start=2)
    ]
    rows = [(0, [1 / 256], 0), (1, [100 / 256], 0), *candidates]
    assert run_mining(spark, rows, 50) == [(0, 1, 1, 3, 100, 95), (0, 1, 2, 5, 100, 50)]


def test_handles_edge_case_invalid_and_duplicate_vectors(spark):
    valid_rows = [
        (0, [1.0, -1.0], 0),
        (1, [], 0),
        (2, [3.0], 0),
        (3, [-1.0], 0),
        (4, [0.0, 0.0], 1),
    ]
    valid_rows += [
        (5, [2e7, 0.0], 0),
        (6, [1.5e7], 2),
        (7, [2.0] + [0.5] * 200_000, 1),
        (8, [-0.7], 3),
    ]
    invalid_rows = [
        (10, None, 0),
        (11, [None, 1.0], 0),
        (12, [math.nan], 1),
        (13, [2.5], None),
    ]
    duplicate_or_invalid_rows = [
        valid_rows[0],
        (2, [2.0], 1),
        (None, [1.0], 0),
        (14, [math.inf], 0),
    ]
    assert (
        run_mining(spark, valid_rows + invalid_rows + duplicate_or_invalid_rows, 1)
        == mine_brute_force(valid_rows, 1)
        != []
    )


def test_raises_when_positive_score_overflows_bigint(spark):
    with pytest.raises(Exception, match="anchor 0 does not fit"):
        run_mining(spark, [(0, [2e7], 0), (1, [2e7], 0)], 50)


def test_returns_empty_without_rows_anchors_or_negatives(spark):
    assert run_mining(spark, [], 1) == []
    assert run_mining(spark, [(1, [1.0], 0), (2, [1.0], 0), (3, [0.6], 1)], 50) == []
    assert run_mining(spark, [(0, [1.0], 0), (1, [1.0], 0)], 1) == []
