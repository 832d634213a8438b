"""Tests for the dealer extract DataFrames before they are written."""

from pyspark.sql.functions import spark_partition_id

from forecourt.plans.storage.extracts import _build_extracts
from forecourt.sources.tables import open_tables
from tests.support.tables import write_landing_tables, get_physical_plan, to_tuples


def test_single_shuffle_deduplicates_joins_dealers_and_splits_skewed_car(
    spark, tmp_path, as_on_a_cluster
):
    folder = write_landing_tables(
        tmp_path,
        dealers=[{"dealer_id": dealer_id} for dealer_id in (1, 2)],
        cars_dealers=[{"car_id": 7, "dealer_id": dealer_id} for dealer_id in (1, 2)],
        media=[{"id": n % 300, "car_id": 7} for n in range(400)] + [{"id": 400}],
    )
    media_df = _build_extracts(open_tables(spark, folder))["media"].select(
        "dealer", "id"
    )
    assert sorted(to_tuples(media_df)) == [
        (dealer_id, n) for dealer_id in (1, 2) for n in range(300)
    ]
    # One shuffle for the media rows and one for the car-to-dealer mapping.
    assert get_physical_plan(media_df).count("Exchange hashpartitioning") == 2
    assert (
        max(
            row_count
            for _, row_count in to_tuples(
                media_df.groupBy(spark_partition_id()).count()
            )
        )
        < 300
    )
