"""Tests for reports: hand-calculated cases, approximation error bounds and end-to-end runs."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forecourt.jobs import sql_definition
from forecourt.plans import reports
from forecourt.plans.reports.clients import estimate_buyers_from_sketches
from forecourt.sources.store import Store
from tests.support.tables import (
    to_multiset,
    query_duckdb,
    write_landing_tables,
    get_physical_plan,
    make_priced_tables,
    collect_records,
    sale,
    to_tuples,
)


def column(rows, name):
    return [None if row[name] is None else str(row[name]) for row in rows]


def test_mean_is_not_rounded_twice(spark, tmp_path):
    folder = write_landing_tables(
        tmp_path, **make_priced_tables(*["0.01"] * 10_000, *["0"] * 10_001)
    )
    assert column(
        collect_records(reports.price_by_bodywork(spark, folder)), "average_price"
    ) == ["0.00"]


@pytest.mark.parametrize(
    ("prices", "above"),
    [
        ([10, 20, 30], ["30.00"]),
        ([5, 5], []),
        (["-0.01", "0"], ["0.00"]),
        ([1, 3, 3], ["3.00"] * 2),
    ],
)
def test_only_prices_strictly_above_the_exact_mean_are_listed(
    spark, tmp_path, prices, above
):
    rows = collect_records(
        reports.model_prices_above_average(
            spark, write_landing_tables(tmp_path, **make_priced_tables(*prices))
        )
    )
    assert column(rows, "price") == above


def test_tied_dealers_share_rank_and_zero_revenue_dealers_are_unranked(spark, tmp_path):
    revenues = dict(enumerate([100, 100, 50, 0], 1))
    folder = write_landing_tables(
        tmp_path,
        dealers=[{"dealer_id": dealer_id} for dealer_id in revenues],
        car_sales=[
            sale(dealer_id, price, dealer_id=dealer_id)
            for dealer_id, price in revenues.items()
        ],
    )
    ranking = collect_records(reports.dealer_revenue_rank(spark, folder))
    assert column(ranking, "revenue_rank") == ["1", "1", "3"]
    assert reports.dealer_sales(spark, folder).count() == 4


def test_price_analytics_with_tied_prices(spark, tmp_path):
    rows = collect_records(
        reports.model_price_analytics(
            spark, write_landing_tables(tmp_path, **make_priced_tables(10, 20, 20, 50))
        )
    )
    assert column(rows, "car_id") == ["4", "2", "3", "1"]
    assert column(rows, "price_row_number") == ["1", "2", "3", "4"]
    assert column(rows, "price_deviation") == ["25.00", "-5.00", "-5.00", "-15.00"]
    assert column(rows, "price_diff") == ["30.00", "10.00", "0.00", None]
    assert column(rows, "running_avg_price") == ["25.00", "15.00", "16.67", "10.00"]
    assert column(rows, "price_percentile") == ["1.0000", "0.3333", "0.3333", "0.0000"]


@pytest.mark.parametrize(
    ("prices", "percents"),
    [
        (range(10, 111, 10), ["83.33", "66.67"]),
        ([10, 50, 50], []),
        ([-1, 1], [None]),
        (["-9999999999.98", *[0] * 998, "9999999999.99"], ["99999999999899900.00"]),
    ],
)
def test_top_decile(spark, tmp_path, prices, percents):
    rows = collect_records(
        reports.top_decile_cars(
            spark, write_landing_tables(tmp_path, **make_priced_tables(*prices))
        )
    )
    assert column(rows, "above_average_percent") == percents


def test_price_quantile_rank_error_is_within_one_percent(spark, folder):
    sql = """SELECT model, list(price ORDER BY price) FROM car_profiles
        WHERE model IS NOT NULL AND price IS NOT NULL GROUP BY model"""
    prices_by_model = dict(to_tuples(query_duckdb(folder, sql)))
    rows = to_tuples(reports.approx_model_price_quantiles(spark, folder))
    assert sorted(row[0] for row in rows) == sorted(prices_by_model)
    for model, count, *estimates in rows:
        prices = prices_by_model[model]
        assert count == len(prices)
        for percentile, estimate in zip((10, 50, 90), estimates):
            assert estimate in prices
            assert 100 * bisect_right(prices, estimate) >= (percentile - 1) * count
            assert 100 * bisect_left(prices, estimate) <= (percentile + 1) * count


def test_approx_top_decile_differs_from_exact_only_near_threshold(spark, folder):
    sql = """SELECT car_id, rank() OVER (w ORDER BY price) - 1 AS cheaper, count(*) OVER w AS n,
            price * n > sum(price) OVER w
        FROM car_profiles JOIN cars ON id = car_id WHERE model IS NOT NULL AND price IS NOT NULL
        WINDOW w AS (PARTITION BY model)"""
    required_ids, allowed_ids = set(), set()
    for car_id, cheaper_count, count, is_above_mean in to_tuples(
        query_duckdb(folder, sql)
    ):
        if is_above_mean and cheaper_count >= Decimal("0.91") * count + 1:
            required_ids.add(car_id)
        if is_above_mean and cheaper_count >= Decimal("0.89") * count - 1:
            allowed_ids.add(car_id)
    actual_ids = {
        row["car_id"]
        for row in collect_records(reports.approx_top_decile_cars(spark, folder))
    }
    assert required_ids <= actual_ids <= allowed_ids


def test_buyer_estimates_are_within_tolerance_and_match_stored_sketches(
    spark, folder, out
):
    sql = """SELECT dealer_id, year(sold_at) AS sale_year, count(DISTINCT client_id) FROM car_sales
        WHERE dealer_id IS NOT NULL AND client_id IS NOT NULL AND sold_at IS NOT NULL
        GROUP BY CUBE (dealer_id, sale_year) HAVING count(*) > 0"""
    exact_counts = {row[:2]: row[2] for row in to_tuples(query_duckdb(folder, sql))}
    rows = to_tuples(reports.approx_dealer_buyers(spark, folder, out))
    assert {row[:2]: row[2] for row in rows} == pytest.approx(exact_counts, rel=0.03)
    assert to_multiset(
        estimate_buyers_from_sketches(Store(spark, out)["buyer_sketches"])
    ) == Counter(rows)


def read_output_rows(out, name):
    files = sorted(Path(out, name).glob("*.parquet"))
    return [row for file in files for row in pq.read_table(file).to_pylist()]


def test_run_price_reports_writes_both_reports_sorted(
    spark, folder, out, as_on_a_cluster
):
    summary = to_multiset(reports.run_price_reports(spark, folder, out))
    model_counts = []
    for report in (reports.model_price_analytics, reports.top_decile_cars):
        expected = query_duckdb(folder, sql_definition(report))
        assert to_tuples(read_output_rows(out, report.__name__)) == to_tuples(expected)
        model_counts.append(Counter(expected["model"].to_pylist()))
    analytics_counts, top_decile_counts = model_counts
    assert summary == Counter(
        (model, analytics_counts[model], top_decile_counts[model])
        for model in analytics_counts
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample):
    plan = get_physical_plan(reports.popular_services(spark, sample))
    assert "ReadSchema: struct<car_id:bigint,service_id:bigint>" in plan
    assert "IsNotNull(service_id)" in plan and "EqualTo(kind,services)" in plan


def test_global_mean_plan_has_no_join_or_window(spark, sample):
    plan = get_physical_plan(reports.cars_above_average(spark, sample))
    assert "Join" not in plan and "Cartesian" not in plan and "Window" not in plan
