"""Test each job against its accompanying SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from forecourt.jobs import JOBS, sql_definition
from tests.support.tables import (
    CLUSTER_LIKE_CONFIG,
    to_multiset,
    query_duckdb,
    settings,
)

JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_definition(job)]

# Sort columns for the reports that guarantee row order.
SORT_COLUMNS = {
    "cars_by_model": ["cars_count"],
    "cars_by_dealer": ["cars_count"],
    "price_by_bodywork": ["average_price"],
    "cars_above_average": ["price"],
    "popular_services": ["service_count"],
    "dealer_sales": ["total_revenue"],
    "dealer_revenue_rank": ["revenue_rank"],
    "model_prices_above_average": ["price"],
    "dealer_inventory": ["cars_count"],
    "monthly_sales": ["month"],
    "model_price_analytics": ["car_id"],
    "top_decile_cars": ["car_id"],
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark):
    """Run the selected jobs concurrently for speed; return the dataset folder and job futures."""
    folder = request.getfixturevalue(request.param)
    tests = [item for item in request.session.items if item.module is request.module]
    selected_jobs = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_job(name):
        return JOBS[name](spark, folder).toArrow()

    spark_config = CLUSTER_LIKE_CONFIG if request.param == "awkward" else {}
    with settings(spark, spark_config), ThreadPoolExecutor(6) as pool:
        return folder, {name: pool.submit(run_job, name) for name in selected_jobs}


def get_column_types(table):
    return [
        getattr(data_type, "value_type", data_type) for data_type in table.schema.types
    ]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(runs, name):
    folder, futures = runs
    actual = futures[name].result()
    expected = query_duckdb(folder, sql_definition(JOBS[name]))
    assert actual.column_names == expected.column_names
    assert get_column_types(actual) == get_column_types(expected)
    assert to_multiset(actual) == to_multiset(expected)
    sort_columns = SORT_COLUMNS.get(name, [])
    assert (
        actual.select(sort_columns).to_pylist()
        == expected.select(sort_columns).to_pylist()
    )
