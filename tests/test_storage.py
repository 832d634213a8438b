from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from forecourt.plans import reports, storage
from forecourt.plans.storage.access_paths import fetch_rows
from forecourt.plans.storage.by_car import attach_tables_by_car
from forecourt.plans.storage.by_month import MONTHLY_REPORT, filter_sold_between
from forecourt.plans.storage.database import attach_database
from forecourt.plans.storage.extracts import read_dealer_extract
from forecourt.sources.store import Store
from tests.support.tables import (
    parse_utc,
    to_multiset,
    distinct,
    write_landing_tables,
    landed,
    get_physical_plan,
    sale,
    to_tuples,
)


def count_rows_on_disk(folder) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


def test_rebuild_replaces_database_and_sets_descriptions(spark, awkward, empty, out):
    storage.rebuild_database(spark, awkward, out, "rebuilt")
    spark.range(1).write.saveAsTable("rebuilt.stray")
    row_counts = dict(to_tuples(storage.rebuild_database(spark, empty, out, "rebuilt")))

    tables = [
        table for table in spark.catalog.listTables("rebuilt") if not table.isTemporary
    ]
    assert row_counts == {table.name: 0 for table in tables} and len(tables) == 15
    assert all(table.description for table in tables)
    columns = spark.catalog.listColumns("rebuilt.cars_services")
    assert [column.name for column in columns] == ["car_id", "service_id", "created_at"]
    assert all(column.description for column in columns)
    assert count_rows_on_disk(out) == 0

    assert attach_database(spark, out, "attached").keys() == row_counts.keys()
    assert spark.catalog.getTable("attached.cars").description


def test_rebuild_rejects_sql_injection_in_database_name(spark, empty):
    with pytest.raises(ValueError):
        storage.rebuild_database(spark, empty, database="x CASCADE --")


def test_tables_by_car_prune_buckets_and_join_without_shuffle(
    spark, awkward, out, as_on_a_cluster
):
    for _ in range(2):
        storage.write_tables_by_car(spark, awkward, out, "by_car")
    assert spark.table("by_car.cars").select("id").distinct().count() == 90
    spark.sql("DROP DATABASE by_car CASCADE")
    attached = attach_tables_by_car(spark, out, "by_car")
    assert count_rows_on_disk(out) == sum(
        table.count() for table in attached.stored.values()
    )
    assert attached.rows("cars").count() == 90
    assert "Exchange" not in get_physical_plan(attached.with_cars("media"))
    assert "SelectedBucketsCount: 1 out of 4" in get_physical_plan(
        attached.with_cars("media", [2])
    )


def test_overwriting_month_preserves_other_partitions(spark, tmp_path, out):
    initial_sales = [
        sale(1, sold_at="2025-01-31T23:59"),
        sale(2, sold_at="2025-02-01"),
        sale(3, sold_at=None),
    ]
    storage.write_sales_by_month(
        spark, write_landing_tables(tmp_path / "all", car_sales=initial_sales), out
    )
    january_files = set(Path(out, "sales_by_month", "sale_month=2025-01-01").iterdir())

    february_folder = write_landing_tables(
        tmp_path / "february", car_sales=[sale(4, sold_at="2025-02-02")] * 2
    )
    stored_df = storage.write_sales_by_month(spark, february_folder, out)
    assert sorted(to_tuples(stored_df.select("id"))) == [(1,), (3,), (4,)]
    assert (
        set(Path(out, "sales_by_month", "sale_month=2025-01-01").iterdir())
        == january_files
    )


def test_date_range_query_prunes_month_partitions(spark, tmp_path, out):
    sales = [sale(month, sold_at=f"2025-0{month}-01") for month in (1, 2, 3)]
    stored_df = storage.write_sales_by_month(
        spark, write_landing_tables(tmp_path, car_sales=sales), out
    )
    for file in Path(out, "sales_by_month").glob("sale_month=2025-0[13]-01/*.parquet"):
        # Corrupt the other partitions so the query fails unless they are pruned.
        file.write_bytes(bytes(file.stat().st_size))
    assert to_tuples(
        filter_sold_between(
            stored_df, parse_utc("2025-02-01"), parse_utc("2025-03-01")
        ).select("id")
    ) == [(2,)]


def test_refresh_writes_only_changed_months_and_is_idempotent(spark, tmp_path, out):
    folder = write_landing_tables(
        tmp_path,
        car_sales=[sale(month, sold_at=f"2025-0{month}-09") for month in (1, 2, 3)],
    )
    first_report = to_tuples(storage.refresh_monthly_sales(spark, folder, out))
    assert {row[-1] for row in first_report} == {"kept"}

    late_sales = [sale(4, sold_at="2025-02-01"), sale(5, sold_at=None)]
    write_landing_tables(
        folder,
        car_sales=[
            {**row, "recorded_at": parse_utc("2026-01-05")} for row in late_sales * 2
        ],
    )
    report_df = storage.refresh_monthly_sales(spark, folder, out)
    store = Store(spark, out)
    assert to_multiset(report_df.drop("added_sales", "outcome")) == to_multiset(
        reports.monthly_sales(spark, folder)
    )
    assert spark.read.parquet(store.folders(MONTHLY_REPORT)[-1]).count() == 2

    assert to_multiset(
        storage.refresh_monthly_sales(spark, folder, out)
    ) == to_multiset(report_df)
    assert Store(spark, out).version == store.version


def test_refresh_includes_all_sales_regardless_of_recorded_at(spark, tmp_path, out):
    rng = Random(1)
    days = ["2025-06-01", "2026-01-04", "2026-01-05"]
    sales = [
        sale(
            n,
            str(n),
            f"2025-0{rng.randint(1, 4)}-09",
            recorded_at=parse_utc(rng.choice(days)),
        )
        for n in range(40)
    ] * 2
    rng.shuffle(sales)
    for batch_index in range(3):
        folder = write_landing_tables(
            tmp_path / "landed 100%", car_sales=sales[batch_index::3]
        )
        report_df = storage.refresh_monthly_sales(spark, folder, out).drop(
            "added_sales", "outcome"
        )
        assert to_multiset(report_df) == to_multiset(
            reports.monthly_sales(spark, folder)
        )


def test_date_range_query_reuses_partitions_until_new_sale_arrives(
    spark, tmp_path, out
):
    folder = write_landing_tables(tmp_path, car_sales=[sale(1, sold_at="2024-04-01")])
    storage.sales_between(spark, folder, out)
    files = set(Path(out).rglob("*.parquet"))
    assert storage.sales_between(spark, folder, out).count() == 1
    assert set(Path(out).rglob("*.parquet")) == files

    write_landing_tables(folder, car_sales=[sale(2, sold_at="2024-04-02")])
    assert storage.sales_between(spark, folder, out).count() == 2


def test_sale_with_corrected_date_is_not_duplicated(spark, tmp_path, out):
    for day in ("2024-04-01", "2024-05-01"):
        folder = write_landing_tables(tmp_path / day, car_sales=[sale(1, sold_at=day)])
        result_df = storage.sales_between(spark, folder, out)
        assert to_tuples(result_df.select("id", "sold_at")) == [(1, parse_utc(day))]


def test_access_path_lookup_reads_only_matching_bucket(spark, sample, awkward, out):
    storage.write_access_paths(spark, sample, out, "paths", buckets=8)
    report_df = storage.write_access_paths(spark, awkward, out, "paths")
    assert count_rows_on_disk(out) == sum(row.row_count for row in report_df.collect())

    files = Path(out, "access_paths", "car_sales_by_dealer_id").glob("*.parquet")
    other_bucket_files = [
        file for file in files if 1 not in pq.read_table(file)["dealer_id"].to_pylist()
    ]
    assert other_bucket_files
    for file in other_bucket_files:
        # Corrupt the other buckets so the lookup fails unless they are pruned.
        file.write_bytes(bytes(file.stat().st_size))
    spark.sql("DROP DATABASE paths CASCADE")
    result_df = fetch_rows(
        spark.newSession(), out, "car_sales", "dealer_id", [1], "paths"
    )
    expected = [
        row for row in distinct(landed(awkward, "car_sales")) if row["dealer_id"] == 1
    ]
    assert expected and to_multiset(result_df) == to_multiset(expected)


def test_incomplete_copies_cannot_be_attached(spark, out):
    for attach in (attach_database, attach_tables_by_car):
        with pytest.raises(FileNotFoundError):
            attach(spark, out)


def test_dealer_extract_is_self_contained_and_overwritten_on_rerun(
    spark, awkward, empty, out
):
    report_df = storage.export_dealer_databases(spark, awkward, out).filter(
        "dealer_id = 1"
    )
    extract = read_dealer_extract(spark, out, 1)
    row_counts = {name: df.count() for name, df in extract.items()}
    assert row_counts == dict(to_tuples(report_df.drop("dealer_id")))
    dealer_sales = [
        row for row in distinct(landed(awkward, "car_sales")) if row["dealer_id"] == 1
    ]
    assert to_multiset(extract["car_sales"]) == to_multiset(dealer_sales)
    assert to_multiset(extract["lookups"]) == to_multiset(landed(awkward, "lookups"))
    expected_inventory_df = reports.dealer_inventory(spark, awkward).filter(
        "dealer_id = 1"
    )
    assert to_multiset(reports.dealer_inventory(spark, extract)) == to_multiset(
        expected_inventory_df
    )

    storage.export_dealer_databases(spark, empty, out)
    assert count_rows_on_disk(out) == 0
