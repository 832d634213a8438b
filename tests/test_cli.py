import pytest

from forecourt import cli
from forecourt.jobs import JOBS
from tests.support.tables import (
    parse_utc,
    make_cars,
    write_landing_tables,
    sale,
    to_tuples,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_passes_options_to_job_and_saves_result(spark, tmp_path, out):
    folder = write_landing_tables(
        tmp_path, car_sales=[sale(1, sold_at="2024-01-31T22:00")]
    )
    options = ["--time-zone", "Europe/Moscow", "--save-result", out]
    assert cli.main(["monthly_sales", folder, *options]) == 0
    assert to_tuples(spark.read.parquet(out)) == [
        (parse_utc("2024-01-31T21:00"), 1, 100)
    ]


def test_timestamps_without_offset_default_to_utc():
    time_args = ["--start", "2025-01-01", "--end", "2025-02-01T03:00+03:00"]
    options = cli.build_parser().parse_args(
        ["sales_between", "in", "--output-dir", "out", *time_args]
    )
    assert (options.start, options.end) == (
        parse_utc("2025-01-01"),
        parse_utc("2025-02-01"),
    )


def test_exit_code_reflects_audit_result(tmp_path, out):
    audit_args = [
        "audit_database",
        write_landing_tables(tmp_path, cars=make_cars(1)),
        "--output-dir",
        out,
    ]
    assert cli.main(audit_args) == 0
    write_landing_tables(tmp_path, cars=[{"id": 2}])
    assert cli.main(audit_args) == 1
