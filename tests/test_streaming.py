"""Test that streaming results are independent of arrival order, batching and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt import streaming
from forecourt.sources.files import SharedPath
from forecourt.sources.store import Store
from tests.support.tables import (
    parse_utc,
    make_cars,
    write_landing_tables,
    make_priced_tables,
    request,
    sale,
    to_tuples,
)

STREAMED_TABLES = ("car_sales", "car_links", "write_requests")


def remove_last_commit(out):
    """Delete the last checkpoint commit to simulate a crash just after a batch was published."""
    (commits_folder,) = Path(out, "_checkpoints").glob("*/commits")
    last_batch_id = max(int(path.name) for path in commits_folder.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_folder / name).unlink(missing_ok=True)


def make_service_record(car_id, offset_minutes):
    serviced_at = parse_utc("2025-03-02") + timedelta(minutes=offset_minutes)
    return {"car_id": car_id, "service_id": 1, "created_at": serviced_at}


def corrupt_files(files) -> dict:
    """Overwrite the files with zeros so reads fail, and return their original contents."""
    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    return original_contents


def test_min_and_max_prices_update_when_no_car_remains_at_that_price(
    spark, tmp_path, out
):
    links = [{"car_id": car_id, "dealer_id": 1} for car_id in range(1, 6)]
    inventory_tables = make_priced_tables("10", "10", "20", "30", "90") | {
        "dealers": [{"dealer_id": 1}]
    }
    folder = write_landing_tables(tmp_path, **inventory_tables, cars_dealers=links)
    steps = [
        (
            [request(1, "delete", "cars_dealers", **links[0])],
            (4, Decimal("37.5"), 10, 90),
        ),
        (
            [request(2, "delete", "car_profiles", car_id=2)],
            (3, Decimal("46.67"), 20, 90),
        ),
        (
            [request(3, "update", "car_profiles", {"price": "1"}, car_id=5)],
            (3, 17, 1, 30),
        ),
    ]
    for requests, expected in steps:
        write_landing_tables(folder, write_requests=requests)
        report_df = streaming.stream_dealer_inventory(spark, folder, out)
        assert to_tuples(report_df) == [(1, None, *expected)]


def test_skewed_join_key_is_split_across_tasks(spark, tmp_path, out, as_on_a_cluster):
    links = [make_service_record(1, minutes) for minutes in range(5_000)]
    folder = write_landing_tables(tmp_path, car_sales=[sale(1)], car_links=links)
    streaming.stream_after_sale_services(spark, folder, out)
    files = Path(out, "after_sale_services").rglob("*.parquet")
    rows_per_task = [pq.read_metadata(file).num_rows for file in files]
    assert sum(rows_per_task) == 5_000 and max(rows_per_task) < 2_500


def test_crash_before_publish_loses_no_sales(spark, tmp_path, out, monkeypatch):
    def simulate_crash(*_):
        raise InterruptedError

    folder = write_landing_tables(tmp_path, car_sales=[sale(1), sale(2)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SharedPath, "rename_to", simulate_crash)
        streaming.stream_monthly_sales(spark, folder, out)

    write_landing_tables(folder, car_sales=[sale(2), sale(3)])
    report_df = streaming.stream_monthly_sales(spark, folder, out)
    assert to_tuples(report_df.drop("month")) == [(3, 300)]


def test_late_sale_with_lower_id_quarantines_previously_accepted_sale(
    spark, tmp_path, out
):
    folder = write_landing_tables(
        tmp_path,
        cars=make_cars(1),
        client_records=[{"id": 1}],
        dealers=[{"dealer_id": 1}],
    )
    for sale_id in (8, 3):
        streaming.stream_sales_intake(
            spark,
            write_landing_tables(folder, car_sales=[sale(sale_id, car_id=1)]),
            out,
        )
    store = Store(spark, out)
    assert to_tuples(store["accepted_sales"].select("id")) == [(3,)]
    assert to_tuples(store["quarantined_sales"].select("id", "reason")) == [
        (8, "already_sold")
    ]


def test_invalid_price_updates_are_quarantined(spark, tmp_path, out):
    payloads = [
        "{",
        {"price": "-1"},
        {"price": "n/a"},
        {"price": None},
        {"color": "red"},
    ]
    updates = [
        request(n, "update", "car_profiles", payload, car_id=1)
        for n, payload in enumerate(payloads)
    ]
    streaming.stream_profile_prices(
        spark, write_landing_tables(tmp_path, write_requests=updates * 2), out
    )
    quarantined_df = Store(spark, out)["quarantined_price_updates"].select(
        "request_id", "fault"
    )
    expected_errors = [
        "broken_payload",
        "sign:price",
        "unreadable:price",
        "required:price",
    ]
    assert sorted(to_tuples(quarantined_df)) == list(enumerate(expected_errors))


def test_stream_keeps_running_with_trigger_interval(spark, tmp_path, out):
    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while Store(spark, out).version < version:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    folder = write_landing_tables(tmp_path, car_sales=[sale(1)])
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            streaming.stream_monthly_sales, spark, folder, out, "1 second"
        )
        try:
            wait_for_version(1)
            write_landing_tables(folder, car_sales=[sale(2)])
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert [row[1] for row in to_tuples(stream_future.result())] == [2]
