"""Tests that compare models with baselines on held-out data and check for data leakage."""

import math
from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import expr

from forecourt.plans import models
from forecourt.schema.tables import BODY_TYPES
from forecourt.sources.tables import open_tables
from tests.support.tables import (
    parse_utc,
    to_multiset,
    query_duckdb,
    write_landing_tables,
    collect_records,
    sale,
    to_tuples,
)

CUTOFF = "TIMESTAMP '2025-01-01 00:00:00+00:00'"


def load_with_replaced_column(spark, folder, table, column, expression):
    tables = open_tables(spark, folder)
    return {**tables, table: tables[table].withColumn(column, expr(expression))}


def index_by_key(rows, key, value):
    return {row[key]: row[value] for row in rows}


def test_sale_price_predictions_beat_median_baseline(spark, sample, out):
    sql = """WITH sales AS (
            SELECT DISTINCT id, model, sold_at < '2025-01-01' AS early, sale_price::DOUBLE AS paid
            FROM car_sales JOIN car_profiles USING (car_id) WHERE sale_price > 0
        )
        SELECT median(abs(coalesce(
            (SELECT median(paid) FROM sales WHERE early AND model = s.model),
            (SELECT median(paid) FROM sales WHERE early)) / paid - 1)) AS error, count(*)
        FROM sales s WHERE NOT early"""
    ((baseline_error, holdout_count),) = to_tuples(query_duckdb(sample, sql))
    rows = collect_records(models.predict_sale_price(spark, sample, out))
    errors = [
        abs(row["predicted_price"] / float(row["sale_price"]) - 1) for row in rows
    ]
    assert len(rows) == holdout_count and median(errors) <= 0.7 * baseline_error
    assert to_multiset(models.score_sale_price(spark, sample, out)) == to_multiset(rows)

    doubled_price_expr = f"IF(sold_at >= {CUTOFF}, sale_price * 2, sale_price)"
    perturbed_rows = collect_records(
        models.predict_sale_price(
            spark,
            load_with_replaced_column(
                spark, sample, "car_sales", "sale_price", doubled_price_expr
            ),
        )
    )
    assert index_by_key(perturbed_rows, "sale_id", "predicted_price") == pytest.approx(
        index_by_key(rows, "sale_id", "predicted_price")
    )


def test_rare_car_model_affects_predicted_price_at_high_cardinality(spark, tmp_path):
    model_names = [f"Model {n // 2}" for n in range(5_000)] + ["Rare", "Rare", "Unseen"]
    sales = [sale(n, str(100 + n % 7), "2024-01-01") for n in range(5_000)]
    sales += [sale(5_000, "10000", "2024-01-01"), sale(5_001), sale(5_002)]
    profiles = [
        {"car_id": car_id, "model": name} for car_id, name in enumerate(model_names)
    ]
    predictions_df = models.predict_sale_price(
        spark, write_landing_tables(tmp_path, car_profiles=profiles, car_sales=sales)
    )
    predicted_prices = index_by_key(
        collect_records(predictions_df), "sale_id", "predicted_price"
    )
    assert predicted_prices[5_001] > 20 * predicted_prices[5_002]


def test_quick_sales_are_ranked_above_slow_ones(spark, sample, out):
    rows = collect_records(models.predict_quick_sale(spark, sample, out))
    sql = """SELECT car_id, created_at < '2025-10-01' AS settled, EXISTS (
            FROM car_sales s WHERE s.car_id = p.car_id
            AND sold_at >= created_at AND sold_at < created_at + INTERVAL 90 DAYS) AS sold_quickly
        FROM car_profiles p WHERE created_at >= '2025-01-01'"""
    ground_truth = query_duckdb(sample, sql).to_pylist()
    assert index_by_key(rows, "car_id", "sold_quickly") == index_by_key(
        ground_truth, "car_id", "sold_quickly"
    )
    is_label_final = index_by_key(ground_truth, "car_id", "settled")
    scores = defaultdict(list)
    for row in rows:
        if is_label_final[row["car_id"]]:
            scores[row["sold_quickly"]].append(row["probability"])
    assert np.greater.outer(scores[True], scores[False]).mean() >= 0.62
    assert to_multiset(models.score_quick_sale(spark, sample, out)) == to_multiset(rows)

    masked_tables = load_with_replaced_column(
        spark, sample, "car_sales", "sold_at", f"IF(sold_at < {CUTOFF}, sold_at, NULL)"
    )
    perturbed_rows = collect_records(models.predict_quick_sale(spark, masked_tables))
    assert index_by_key(perturbed_rows, "car_id", "probability") == pytest.approx(
        index_by_key(rows, "car_id", "probability")
    )


def test_bodywork_imputation_matches_or_beats_mode_baseline(spark, sample, out):
    sql = f"""WITH labelled AS (SELECT * FROM car_profiles WHERE bodywork IN {BODY_TYPES}),
        early AS (SELECT * FROM labelled WHERE created_at < '2025-01-01')
        SELECT avg((bodywork = coalesce(
            (SELECT mode(bodywork) FROM early WHERE model = l.model),
            (SELECT mode(bodywork) FROM early)
        ))::INTEGER) FROM labelled l ANTI JOIN early USING (car_id)"""
    ((baseline_accuracy,),) = to_tuples(query_duckdb(sample, sql))
    rows = to_tuples(models.impute_bodywork(spark, sample, out))
    accuracy = mean(
        label == prediction for _, label, prediction in rows if label in BODY_TYPES
    )
    assert accuracy >= baseline_accuracy

    relabel_expr = f"IF(created_at < {CUTOFF}, bodywork, 'wagon')"
    perturbed_df = models.impute_bodywork(
        spark,
        load_with_replaced_column(
            spark, sample, "car_profiles", "bodywork", relabel_expr
        ),
    )
    assert to_multiset(perturbed_df.drop("bodywork")) == Counter(
        (car_id, prediction) for car_id, _, prediction in rows
    )


def test_recommendations_exclude_past_services_and_approach_popularity_baseline(
    spark, large_sample, out
):
    sql = """SELECT car_id, service_id, l.created_at < '2025-01-01' FROM car_links l
        JOIN lookups ON id = service_id AND kind = 'services' WHERE l.created_at IS NOT NULL"""
    history = defaultdict(set)
    holdout = defaultdict(set)
    for car_id, service_id, is_training in to_tuples(query_duckdb(large_sample, sql)):
        (history if is_training else holdout)[car_id].add(service_id)
    popular_services = [
        service_id
        for service_id, _ in Counter(
            s for past_services in history.values() for s in past_services
        ).most_common()
    ]

    rows = collect_records(models.recommend_services(spark, large_sample, out))
    recommendations = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["suggestion_rank"]):
        recommendations[row["car_id"]].append((-row["score"], row["service_id"]))
    hits = baseline_hits = 0
    for car_id, past_services in history.items():
        candidates = [
            service_id
            for service_id in popular_services
            if service_id not in past_services
        ]
        recommended_ids = {service_id for _, service_id in recommendations[car_id]}
        assert recommendations[car_id] == sorted(recommendations[car_id])
        assert recommended_ids <= set(candidates) and len(recommended_ids) == len(
            candidates[:3]
        )
        hits += bool(recommended_ids & holdout[car_id])
        baseline_hits += bool(holdout[car_id].intersection(candidates[:3]))
    assert hits >= 0.9 * baseline_hits
    assert to_multiset(models.score_services(spark, large_sample, out)) == to_multiset(
        rows
    )


def test_forecasts_beat_seasonal_naive_baseline(spark, large_sample):
    sql = """SELECT model, date_trunc('month', sold_at), count(DISTINCT id)
        FROM car_sales JOIN car_profiles USING (car_id) GROUP BY ALL"""
    monthly_sales = Counter(
        {row[:2]: row[2] for row in to_tuples(query_duckdb(large_sample, sql))}
    )
    rows = to_tuples(models.forecast_model_sales(spark, large_sample))
    known_models = {
        model
        for model, month in monthly_sales
        if model is not None and month and month.year < 2025
    }
    assert Counter(row[0] for row in rows) == dict.fromkeys(known_models, 12)
    assert all(
        actual == monthly_sales[model, month] for model, month, actual, _ in rows
    )
    error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    assert error <= 0.95 * sum(
        abs(actual - monthly_sales[model, month.replace(year=2024)])
        for model, month, actual, _ in rows
    )

    masked_tables = load_with_replaced_column(
        spark,
        large_sample,
        "car_sales",
        "sold_at",
        f"IF(sold_at < {CUTOFF}, sold_at, NULL)",
    )
    perturbed_forecasts = {
        row[:2]: row[3]
        for row in to_tuples(models.forecast_model_sales(spark, masked_tables))
    }
    assert perturbed_forecasts == pytest.approx({row[:2]: row[3] for row in rows})


def test_segments_explain_most_of_the_variance(spark, sample, out):
    sql = """SELECT client_id, DATE '2026-01-01' - max(sold_at)::DATE, count(*), sum(sale_price)
        FROM (SELECT DISTINCT * FROM car_sales) WHERE sale_price > 0 AND sold_at IS NOT NULL
        AND client_id IN (SELECT id FROM client_records) GROUP BY client_id"""
    rows = to_tuples(models.client_segments(spark, sample, out))
    assert Counter(row[:4] for row in rows) == to_multiset(query_duckdb(sample, sql))

    features = np.array(
        [
            (recency, math.log(frequency), math.log(monetary))
            for _, recency, frequency, monetary, _ in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in rows])
    assert set(segments) == set(range(5))
    within_cluster_sse = sum(
        ((features[segments == n] - features[segments == n].mean(axis=0)) ** 2).sum()
        for n in range(5)
    )
    assert within_cluster_sse <= 0.4 * (features**2).sum()
    assert to_multiset(models.score_segments(spark, sample, out)) == Counter(rows)


SANITY_CHECKS = {
    models.predict_sale_price: lambda row: 0 < row["predicted_price"] < math.inf,
    models.predict_quick_sale: lambda row: 0 <= row["probability"] <= 1,
    models.impute_bodywork: lambda row: row["predicted_bodywork"] in BODY_TYPES,
    models.recommend_services: lambda row: math.isfinite(row["score"]),
    models.forecast_model_sales: lambda row: 0 <= row["forecast_sales"] < math.inf,
    models.client_segments: lambda row: row["segment"] in range(5),
}


@pytest.mark.parametrize("job", SANITY_CHECKS)
def test_edge_case_rows_produce_valid_predictions(spark, awkward, job):
    rows = collect_records(job(spark, awkward))
    assert rows and all(map(SANITY_CHECKS[job], rows))


@pytest.mark.parametrize("job", SANITY_CHECKS)
def test_handles_single_training_row(spark, tmp_path, job):
    folder = write_landing_tables(
        tmp_path,
        car_profiles=[
            {"car_id": n, "model": "Alpha", "created_at": parse_utc(f"202{n}-02-01")}
            for n in (4, 5)
        ],
        car_sales=[sale(n, sold_at=f"202{n}-03-01") for n in (4, 5)],
        client_records=[{"id": 1}],
        lookups=[{"id": 1, "kind": "services"}],
        car_links=[
            {"car_id": 4, "service_id": 1, "created_at": parse_utc("2024-05-01")}
        ],
    )
    assert all(map(SANITY_CHECKS[job], collect_records(job(spark, folder))))


@pytest.mark.parametrize("job", SANITY_CHECKS)
def test_empty_tables_produce_no_rows(spark, empty, job):
    assert collect_records(job(spark, empty)) == []
