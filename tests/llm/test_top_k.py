import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from forecourt.llm.bit_slices import (
    top_k_mask,
    pack,
    read,
    slice_columns,
    weighted_sums,
)
from forecourt.llm.top_k import build_index, search
from forecourt.llm.vectors import quantize


def run_search(spark, rows, every, **options):
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors_df = quantize(
        embeddings_df.withColumns({"vector": lit(1), "score": lit(2)})
    )
    queries_df = vectors_df.filter(col("vec_id") % every == 0)
    return sorted(
        map(tuple, search(build_index(vectors_df), queries_df, **options).collect())
    )


def search_brute_force(rows, every, k=5):
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding] for vec_id, embedding in rows
    }
    results = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % every == 0):
        scores = [
            (-sum(x * y for x, y in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return results


@pytest.mark.parametrize(
    "rows, columns, limit", [(1, 1, 1), (64, 3, 2), (200, 37, 300)]
)
def test_bitmap_arithmetic_is_exact(rows, columns, limit):
    rng = np.random.default_rng(rows)
    values = rng.integers(0, limit, (rows, columns))
    weights = rng.integers(-limit, limit, (6, columns))
    sums, constants = weighted_sums(slice_columns(values), weights)
    query_idx, row_idx = np.indices((6, rows)).reshape(2, -1)
    exact_scores = weights @ values.T
    assert (
        read(sums, query_idx, row_idx) + constants[query_idx] == exact_scores.ravel()
    ).all()
    mask = top_k_mask(sums, pack(np.ones((6, rows), bool)), 7)
    expected = np.sort(np.argsort(-exact_scores, kind="stable")[:, :7])
    assert np.nonzero(mask)[1].tolist() == expected.ravel().tolist()


def test_many_blocks_with_ties_match_brute_force(spark, as_on_a_cluster):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.2, (950, 16))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), start=-50))
    assert run_search(spark, rows, every=10, block_size=20) == search_brute_force(
        rows, every=10
    )


def test_handles_edge_case_invalid_and_duplicate_vectors(spark):
    valid = [
        (0, [1.0, -1.0]),
        (1, []),
        (2, [3.0]),
        (3, [-4e6, 4e6, 0.5]),
        (4, [0.0, 0.0]),
    ]
    invalid = [(5, None), (6, [None, 1.0]), (7, [math.nan]), (8, [-math.inf])]
    duplicate_or_null_ids = [valid[0], (2, [2.0]), (None, [1.0])]
    assert run_search(
        spark, valid + invalid + duplicate_or_null_ids, every=1
    ) == search_brute_force(valid, every=1)


def test_includes_large_magnitude_and_high_dimensional_vectors(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [2e7, 0.0]),
        (2, [0.5, 0.0]),
        (3, [0.1, 3e16]),
        (4, [0.2, -3e16]),
    ]
    rows += [
        (5, [-3e16]),
        (6, [0.3] * 300_000),
        *((n, [-1.0]) for n in range(7, 5_000)),
    ]
    actual = run_search(spark, rows, every=5_000)
    assert actual == search_brute_force(rows, every=5_000) and actual[0] == (
        0,
        1,
        1,
        1_310_720_000_000,
    )


@pytest.mark.parametrize(
    "large, message", [(1e30, "Vector 1"), (3e16, "score of query 0")]
)
def test_raises_on_bigint_overflow(spark, large, message):
    with pytest.raises(Exception, match=f"{message} does not fit"):
        run_search(spark, [(0, [1.0]), (1, [large])], every=2)


def test_handles_empty_input_and_no_candidates(spark):
    assert run_search(spark, [], every=1) == []
    assert run_search(spark, [(0, [1.0])], every=1) == []
