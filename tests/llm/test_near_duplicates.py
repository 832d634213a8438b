import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import prefixes, tiles
from forecourt.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from forecourt.llm.probminhash import (
    SimilarityConfig,
    probability_jaccard,
    shingle,
    sign,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    make_numbered_documents,
    generate_text,
)


def counted(text):
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def similarity(x, y):
    """Compute probability Jaccard similarity directly from its definition."""
    weights = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weights.items())
        for (xi, yi), count in weights.items()
        if xi and yi
    )


def cluster_brute_force(texts):
    shingles, classes = list(map(counted, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        low, high = sorted((classes[i], classes[j]))
        if low != high and similarity(shingles[i], shingles[j]) >= 0.8 - 1e-9:
            classes = [low if class_id == high else class_id for class_id in classes]
    return classes


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "one, other",
    [
        (generate_text(1, 200), apply_random_edits(generate_text(1, 200), 6, seed=1)),
        (
            "a b c d e " * 30 + generate_text(2, 40),
            "a b c d e " * 3 + generate_text(2, 60),
        ),
        ("one two", "One\ttwo\n"),
        (generate_text(3, 50), generate_text(4, 50)),
    ],
    ids=["edited", "weighted", "short", "unrelated"],
)
def test_signatures_estimate_the_exact_similarity(one, other):
    shingles = shingle(pa.array([one, other]), 5)
    exact = similarity(counted(one), counted(other))
    x, y = shingles.by_text()
    assert probability_jaccard(x, [y, x, y]) == pytest.approx([exact, 1, exact])
    assert probability_jaccard(y, [x]) == pytest.approx([exact])
    assert np.equal(*sign(shingles, 4_096)).mean() == pytest.approx(exact, abs=0.03)


def test_signatures_are_independent_of_batching():
    texts = [generate_text(1, 3_000), "", generate_text(2, 7), "a " * 40]
    unbatched = [sign(shingle(pa.array([text]), 5), 160)[0] for text in texts]
    assert (sign(shingle(pa.array(texts), 5), 160) == unbatched).all()


def test_unshared_weight_bounds_the_similarity():
    rng = random.Random(2)
    for _ in range(300):
        x, y = (
            Counter(rng.choices(range(12), k=rng.randint(5, 60)) + [0])
            for _ in range(2)
        )
        unshared_ratios = [
            counts.total() / sum(counts[key] for key in x & y) - 1 for counts in (x, y)
        ]
        assert similarity(x, y) <= 1 / (1 + sum(unshared_ratios)) + 1e-12


@pytest.mark.parametrize("crowd", [4, 1_000])
def test_classes_match_brute_force_with_skewed_buckets(spark, as_on_a_cluster, crowd):
    texts = [
        apply_random_edits(generate_text(1, 150), 1 + seed % 5, seed)
        for seed in range(90)
    ]
    texts += [
        f"{generate_text(2, 100)} {generate_text(100 + seed, 8 + seed)}"
        for seed in range(60)
    ]
    words = generate_text(3, 600).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 400, 8)]
    texts += [
        generate_text(4, 44),
        generate_text(4, 54),
        generate_text(5, 43),
        generate_text(5, 54),
        *[generate_text(6, 30)] * 40,
    ]
    random.Random(0).shuffle(texts)

    expected = cluster_brute_force(texts)
    config = SimilarityConfig(tile_size=8, crowd=crowd)
    rows = collect_sorted_by_id(
        near_duplicate_classes(make_numbered_documents(spark, texts), config)
    )
    assert [row.class_id for row in rows] == expected
    assert [row.class_size for row in rows] == [
        expected.count(class_id) for class_id in expected
    ]


def test_detects_near_duplicates_only_at_or_above_threshold(spark):
    # Each text has 100 shingles, and its truncated copy retains exactly `percent` of them.
    percents = [
        percent for percent in (70, 75, 79, 80, 81, 85, 90, 99) for _ in range(200)
    ]
    texts = []
    for pair, percent in enumerate(percents):
        words = [f"word{pair}x{n}" for n in range(104)]
        texts += [" ".join(words), " ".join(words[: percent + 4])]
    truncated_rows = collect_sorted_by_id(
        near_duplicate_classes(make_numbered_documents(spark, texts))
    )[1::2]
    match_counts = Counter(
        percent for percent, row in zip(percents, truncated_rows) if row.class_size == 2
    )
    assert match_counts == dict.fromkeys((80, 81, 85, 90, 99), 200)


def test_comparisons_scale_linearly_for_templated_pages(spark, monkeypatch):
    comparisons = spark.sparkContext.accumulator(0)

    def jaccard_spy(query, candidates):
        comparisons.add(len(candidates))
        return probability_jaccard(query, candidates)

    monkeypatch.setattr(tiles, "probability_jaccard", jaccard_spy)
    counts = []
    for num_pages in (250, 1_000):
        unique_words = (
            " ".join(f"own{page}x{n}" for n in range(22)) for page in range(num_pages)
        )
        texts = [f"{generate_text(0, 100)} {words}" for words in unique_words]
        texts += [f"{text} more" for text in texts[::10]] + [generate_text(0, 70)]
        rows = collect_sorted_by_id(
            near_duplicate_classes(make_numbered_documents(spark, texts))
        )
        expected = [*range(num_pages), *range(0, num_pages, 10), len(texts) - 1]
        assert [row.class_id for row in rows] == expected
        counts.append(comparisons.value - sum(counts))
    assert 0 < counts[1] < 5 * counts[0] < 25 * 250


def test_prefix_filter_materializes_few_shingles_with_full_recall(spark, monkeypatch):
    row_counts = []
    original_materialize = prefixes.materialize

    def materialize_spy(df):
        materialized = original_materialize(df)
        row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(prefixes, "materialize", materialize_spy)
    texts = [
        apply_random_edits(generate_text(1, 150), 1 + seed % 3, seed)
        for seed in range(120)
    ]
    nodes_df = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    buckets = [{} for _ in texts]
    for bucket, node, is_central in prefixes.prefix_buckets(
        nodes_df, SimilarityConfig()
    ).collect():
        buckets[node][bucket] = is_central

    shingles = list(map(counted, texts))
    assert max(row_counts) < sum(map(len, shingles)) / 4
    for (x, x_buckets), (y, y_buckets) in combinations(zip(shingles, buckets), 2):
        if similarity(x, y) >= 0.8 - 1e-9:
            assert any(
                x_buckets[key] or y_buckets[key]
                for key in x_buckets.keys() & y_buckets.keys()
            )


def make_pages_with_boilerplate(num_pages):
    """Generate pages where most shingles are unique but boilerplate carries most of the weight."""
    unique_words = (
        " ".join(f"own{page}x{n}" for n in range(60)) for page in range(num_pages)
    )
    return [f"{words} {'buy now ' * 300}" for words in unique_words]


def make_nodes_df(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "node long, text string"
    ).repartition(3)


@pytest.mark.parametrize("pages", [100, 400])
def test_shingles_unique_to_one_document_are_not_exploded_into_rows(
    spark, monkeypatch, pages
):
    nodes_df = make_nodes_df(spark, make_pages_with_boilerplate(pages))
    outputs = []

    def record_outputs(method):
        def wrapper(*args):
            outputs.append(method(*args))
            return outputs[-1]

        return wrapper

    for cls, name in (type(nodes_df), "mapInArrow"), (
        type(nodes_df.groupBy()),
        "applyInArrow",
    ):
        monkeypatch.setattr(cls, name, record_outputs(getattr(cls, name)))
    rows = prefixes.prefix_buckets(nodes_df, SimilarityConfig()).collect()

    assert sorted(rows) == [(rows[0].bucket, page, True) for page in range(pages)]
    assert max(df.count() for df in outputs) <= 2 * pages


@pytest.mark.parametrize("listed", [0, 20, 1_000])
def test_prefix_buckets_are_partition_invariant_with_full_recall(
    spark, monkeypatch, listed
):
    texts = [
        apply_random_edits(generate_text(1, 150), 1 + seed % 4, seed)
        for seed in range(60)
    ]
    texts += [
        generate_text(100 + pair, num_words)
        for pair in range(10)
        for num_words in (44, 54)
    ] + ["", "a b"]
    nodes_df = make_nodes_df(spark, texts)
    monkeypatch.setattr(prefixes, "_LISTED_SHINGLES", listed)
    rows = sorted(prefixes.prefix_buckets(nodes_df, SimilarityConfig()).collect())
    monkeypatch.setattr(prefixes, "_SHINGLES_PER_PART", 100)
    assert (
        sorted(prefixes.prefix_buckets(nodes_df, SimilarityConfig()).collect()) == rows
    )

    buckets = [{} for _ in texts]
    for bucket, node, is_central in rows:
        buckets[node][bucket] = is_central
    for (x, x_buckets), (y, y_buckets) in combinations(
        zip(map(counted, texts), buckets), 2
    ):
        if similarity(x, y) >= 0.8 - 1e-9:
            assert any(
                x_buckets[key] or y_buckets[key]
                for key in x_buckets.keys() & y_buckets.keys()
            )


def test_shingle_partition_size_stays_bounded_for_large_input(spark, monkeypatch):
    shuffled_shingles = spark.sparkContext.accumulator(0)
    original_shared = prefixes._shared
    shingle_dtype = prefixes._SHINGLE_DTYPE

    def shared_spy(partition):
        size = (
            sum(map(len, partition["shingles"].to_pylist())) // shingle_dtype.itemsize
        )
        assert size <= 500
        shuffled_shingles.add(size)
        return original_shared(partition)

    monkeypatch.setattr(prefixes, "_shared", shared_spy)
    monkeypatch.setattr(prefixes, "_SHINGLES_PER_PART", 500)
    texts = [f"a b c d e f g h i j k l own{page}" for page in range(2_000)]
    assert prefixes.prefix_buckets(
        make_nodes_df(spark, texts), SimilarityConfig()
    ).count() == len(texts)
    # Each text's nine shingles are shuffled as three entries: its unique shingle, the first common
    # shingle, and one entry representing the other seven.
    assert shuffled_shingles.value == 3 * len(texts)


def test_keeps_one_row_per_class_for_edge_case_input(spark):
    long_text = generate_text(1, 150_000)
    rows = [
        (5, long_text),
        (4, apply_random_edits(long_text, 100, seed=1)),
        (None, long_text.upper()),
    ]
    rows += [
        (7, None),
        (8, ""),
        (6, " \n"),
        (1, "same"),
        (1, "same"),
        (1, "other"),
        (None, "lone"),
    ]
    docs = make_documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in deduplicated.collect()) == Counter(
        [rows[1], (6, " \n"), (1, "same"), (1, "other"), (None, "lone")]
    )


def test_empty_input_returns_no_classes(spark):
    assert near_duplicate_classes(make_documents(spark, [])).isEmpty()
