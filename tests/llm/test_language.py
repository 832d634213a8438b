import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from forecourt.llm.byte_cnn import ByteCnn
from forecourt.llm.language import (
    LanguageModel,
    identify_language,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import (
    SYLLABLES,
    collect_sorted_by_id,
    make_documents,
    make_numbered_documents,
    generate_text,
)


def make_labelled_documents(spark, partitions):
    languages = ["en"] * 500 + ["de"] * 40 + ["ru"] * 5
    rows = [
        (seed, generate_text(seed, 300, lang), lang)
        for seed, lang in enumerate(languages)
    ]
    invalid_rows = [
        (None, None, "xx"),
        (None, "123", "xx"),
        (None, generate_text(1, 9), None),
    ]
    return make_documents(spark, rows + invalid_rows, partitions)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_labelled_documents(spark, 3), max_documents=60, steps=200
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn(3, rng)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    windows = rng.integers(0, 257, (5, 20))
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        loss_before = compute_loss()
        network.weights[name] += 1e-7 * gradient
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            (gradient**2).sum(), rel=1e-3
        )


def test_forward_pass_matches_naive_implementation():
    rng = np.random.default_rng(1)
    network = ByteCnn(3, rng, widths=(1, 3), filters_per_width=2)
    weights = network.weights
    window = rng.integers(0, 257, 12)
    weights["filter_bias"] += 0.1
    features = []
    for filter_index, width in enumerate([1, 1, 3, 3]):
        kernel = weights["filters"][:, filter_index].reshape(3, -1)
        responses = [
            sum(
                weights["embedding"][window[start + n]] @ kernel[n]
                for n in range(width)
            )
            for start in range(len(window) - 2)
        ]
        features.append(max(0, max(responses) + weights["filter_bias"][filter_index]))
    exp_logits = np.exp(features @ weights["output"] + weights["output_bias"])
    assert network.probabilities(window[None])[0] == pytest.approx(
        exp_logits / exp_logits.sum(), rel=1e-4
    )


def test_tie_resolves_to_first_language():
    network = ByteCnn(2, np.random.default_rng(0))
    network.weights["output"][:] = 0
    (prediction,) = (
        LanguageModel(("de", "en"), network).predict(pa.array(["words"])).to_pylist()
    )
    assert prediction == {"lang_pred": "de", "score": 0.5}


def test_identifies_held_out_texts_including_rare_language(spark, model):
    languages = list(SYLLABLES) * 50
    texts = [
        generate_text(10_000 + seed, 6 + seed, lang)
        for seed, lang in enumerate(languages)
    ]
    rows = collect_sorted_by_id(
        identify_language(make_numbered_documents(spark, texts), model)
    )
    assert model.languages == ("de", "en", "ru")
    assert [row.lang_pred for row in rows] == languages
    assert all(0.5 < row.score <= 1 for row in rows)


def test_score_is_aggregated_over_entire_text(spark, model):
    text = f"{generate_text(1, 40_000, 'en')} {generate_text(2, 100_000, 'de')}"
    (row,) = identify_language(make_numbered_documents(spark, [text]), model).collect()
    german_fraction = len(generate_text(2, 100_000, "de").encode()) / len(text.encode())
    assert (row.lang_pred, row.score) == (
        "de",
        pytest.approx(german_fraction, abs=0.02),
    )


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    rows = [(1, None), (2, ""), (3, "12 + 3 😀"), *[(None, generate_text(1, 20))] * 2]
    docs = make_documents(spark, rows).withColumn("score", lit("mine"))
    predictions = identify_language(docs, model).filter("doc_id IS NOT NULL")
    assert {(row.lang_pred, row.score) for row in predictions.collect()} == {
        ("und", 0.0)
    }
    assert (
        filter_by_language(docs, model).collect()
        == docs.filter("doc_id IS NULL").collect()
    )


def test_partitioning_does_not_change_the_model(spark, model):
    retrained = train_language_model(
        make_labelled_documents(spark, 1), max_documents=60, steps=200
    )
    assert (
        retrained.network.weights["filters"] == model.network.weights["filters"]
    ).all()


def test_many_duplicates_do_not_change_the_model(spark, model):
    duplicates = make_documents(
        spark, [(None, generate_text(544, 300, "ru"), "ru")] * 2_000
    )
    retrained = train_language_model(
        make_labelled_documents(spark, 3).union(duplicates), max_documents=60, steps=200
    )
    assert retrained.languages == model.languages
    assert (
        retrained.network.weights["filters"] == model.network.weights["filters"]
    ).all()


def test_without_labels_only_texts_without_letters_are_rejected(spark):
    docs = make_numbered_documents(spark, [generate_text(1, 20), None, "123"])
    assert [
        row.doc_id
        for row in collect_sorted_by_id(
            filter_by_language(docs, train_language_model(docs))
        )
    ] == [0]


def test_untrained_model_predicts_undetermined(spark):
    untrained = train_language_model(make_documents(spark, []))
    assert (
        identify_language(make_numbered_documents(spark, ["words"]), untrained)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_language(make_documents(spark, []), untrained).isEmpty()
