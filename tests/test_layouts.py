"""Tests for storage layouts that split hot keys or enable row group pruning."""

from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id

from forecourt.operators.curves import with_hilbert_position
from forecourt.operators.hot_keys import HotKeys
from forecourt.plans import storage
from forecourt.plans.storage.by_car import attach_tables_by_car
from forecourt.plans.storage.by_curve import search_sales
from forecourt.plans.storage.identifiers import IdentifierIndex
from tests.support.tables import (
    parse_utc,
    to_multiset,
    make_cars,
    write_landing_tables,
    get_physical_plan,
    make_pts,
    sale,
    to_tuples,
    vin,
)


def count_scanned_rows(df) -> int:
    """Execute the DataFrame and return the file scan's output row count, before the filter."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_hot_keys_are_split_in_proportion_to_row_count(spark):
    keys = spark.range(6_000).selectExpr("array(NULL, id, -5, 0, 0, 0)[id % 6] AS key")
    assert HotKeys.of(keys, pieces=20) == HotKeys([-5, 0], [4, 10])
    assert HotKeys.of(keys.limit(0), pieces=20) == HotKeys([], [])


def test_bucketed_join_distributes_hot_key_without_shuffle(
    spark, tmp_path, out, as_on_a_cluster
):
    links = [{"car_id": max(1, n - 3_000), "service_id": n} for n in range(4_000)]
    folder = write_landing_tables(
        tmp_path, cars=make_cars(*range(1, 1_000)), car_links=links
    )
    storage.write_tables_by_car(spark, folder, out, "spread", buckets=8)

    tables = attach_tables_by_car(spark, out, "spread")
    joined_df = tables.with_cars("car_links")
    assert "Exchange" not in get_physical_plan(joined_df)
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 4_000
        and len(partition_sizes) == 8
        and max(partition_sizes) < 1_000
    )
    assert tables.rows("car_links", cars=[1, 2]).count() == 3_003
    assert to_tuples(tables.rows("cars", cars=[1])) == [(1, vin(1), make_pts(1))]


def test_identifier_lookup_scans_only_matching_row_groups(spark, tmp_path, empty, out):
    # The contact details are synthetic.
    clients = [
        {"id": n, "email": f"p{n}@mail.test" if n % 3 else ""} for n in range(3_000)
    ]
    padded_car = {"id": -1, "vin": f"{vin(7)} ", "pts": f"{make_pts(7)}  "}
    folder = write_landing_tables(
        tmp_path, cars=[*make_cars(*range(3_000)), padded_car], client_records=clients
    )
    with pytest.raises(FileNotFoundError):
        IdentifierIndex(spark, out)
    storage.lookup_by_identifier(spark, folder, out, rows_per_folder=400)
    index = IdentifierIndex(spark.newSession(), out)

    hit_df = index.find("vin", [vin(7), None])
    miss_df = index.find("vin", [vin(7).lower()])
    assert (
        to_tuples(hit_df) == [(7, vin(7), make_pts(7))]
        and count_scanned_rows(hit_df) < 500
    )
    assert to_tuples(miss_df) == [] and count_scanned_rows(miss_df) == 0
    assert to_multiset(index.find("pts", [f"{make_pts(7)} "])) == to_multiset(
        [*make_cars(7), padded_car]
    )
    assert index.find("email", ["", "p1@mail.test"]).count() == 1_001
    assert (
        index.find("phone", ["+19990000001"]).isEmpty()
        and index.find("vin", []).isEmpty()
    )

    storage.lookup_by_identifier(spark, empty, out)
    assert IdentifierIndex(spark, out).find("vin", [vin(7)]).isEmpty()


@pytest.mark.parametrize("axes", [2, 3])
def test_hilbert_curve_covers_every_cell_in_unit_steps(spark, axes):
    axis_names = ["x", "y", "z"][:axes]
    cells_df = spark.range(8**axes, numPartitions=1).selectExpr(
        *(f"id div {8**i} % 8 AS {name}" for i, name in enumerate(axis_names))
    )
    # Weight the data so that each rank boundary falls well inside the next value.
    padding_df = cells_df.filter(" AND ".join(f"{name} = 7" for name in axis_names))
    padding_df = padding_df.withColumn(
        "copy", explode(sequence(lit(1), lit(8**axes // 8)))
    )
    weighted_df = cells_df.union(padding_df.drop("copy"))
    curve_df = with_hilbert_position(
        weighted_df, list(map(col, axis_names)), bits=3
    ).distinct()
    ordered_cells = to_tuples(curve_df.orderBy("position"))
    assert [cell[-1] for cell in ordered_cells] == list(range(8**axes))
    distances = {
        sum(abs(a - b) for a, b in zip(cell[:-1], next_cell))
        for cell, next_cell in pairwise(ordered_cells)
    }
    assert distances == {1}


def test_clustered_sales_prune_row_groups_on_three_columns(spark, tmp_path, out):
    random = Random(1)
    base_time = parse_utc("2020-01-01")
    sales = [
        sale(n, dealer_id=random.randrange(300) ** 3, client_id=random.randrange(5_000))
        | {"sold_at": base_time + timedelta(hours=random.randrange(40_000))}
        for n in range(50_000)
    ]
    sales.append(sale(-1, sold_at=None, dealer_id=None, client_id=None))
    folder = write_landing_tables(tmp_path / "landed", car_sales=sales + sales[:9])
    storage.write_clustered_sales(spark, folder, out, rows_per_group=100)
    assert (
        sum(pq.read_metadata(file).num_rows for file in Path(out).rglob("*.parquet"))
        == 50_001
    )

    start = parse_utc("2022-03-01T12:00")
    end = parse_utc("2022-03-20T12:00")
    searches = [
        ({"dealer_id": 100**3}, lambda row: row["dealer_id"] == 100**3),
        ({"client_id": 17}, lambda row: row["client_id"] == 17),
        (
            {"start": start, "end": end},
            lambda row: start <= (row["sold_at"] or end) < end,
        ),
    ]
    for filters, predicate in searches:
        result_df = search_sales(spark, out, **filters)
        assert (
            to_multiset(result_df)
            == to_multiset(list(filter(predicate, sales)))
            != to_multiset([])
        )
        assert count_scanned_rows(result_df) < len(sales) / 4
