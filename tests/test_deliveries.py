from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.plans.quality.deliveries import load_deliveries, read_quarantined_rows
from forecourt.schema.tables import PROFILES
from forecourt.sources.footers import group_by_schema, list_files
from forecourt.sources.store import Store
from tests.support.tables import NEW_YEAR, to_tuples


def write_profile_file(folder, name, car_id, **overrides):
    """Write a Parquet file containing one profile, omitting columns set to None."""
    columns = {
        "car_id": [car_id],
        "price": pa.array([Decimal(1)], pa.decimal128(12, 2)),
        **dict.fromkeys(["created_at", "updated_at"], [NEW_YEAR]),
        **overrides,
    }
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    included_columns = {
        column: values for column, values in columns.items() if values is not None
    }
    pq.write_table(pa.table(included_columns), folder / name)


def wide(price):
    return pa.array([Decimal(price)], pa.decimal128(18, 4))


def get_statuses_by_file(files_df):
    return {
        path.rpartition("/")[2]: tuple(status_fields)
        for path, *status_fields in to_tuples(files_df)
    }


def test_validates_schema_per_file_and_processes_each_file_once(spark, tmp_path, out):
    folder = tmp_path / "deliveries 100%"
    write_profile_file(folder, "plain", 1)
    write_profile_file(
        folder, "car_id=9/wider", 2, price=wide("2.005"), engine_volume=[1598]
    )
    write_profile_file(folder, "too_large", 3, price=wide("3"), engine_volume=[2**31])
    write_profile_file(
        folder, "renamed", 4, price=None, list_price=[4.0], date_of_production=[2020]
    )
    write_profile_file(folder, "float", 5, price=[5.0])
    write_profile_file(folder, "narrower", 6, engine_volume=pa.array([6], pa.int16()))
    write_profile_file(
        folder, "nanoseconds", 7, created_at=pa.array([7], pa.timestamp("ns", "UTC"))
    )
    # Simulate an unreadable delivery with dummy text instead of Parquet.
    (folder / "notes").write_text("no delivery today")
    expected = {
        "plain": ("loaded", None),
        "wider": ("loaded", None),
        "too_large": ("out_of_range", "engine_volume"),
        "renamed": ("missing_column", "price"),
        "float": ("bad_type", "price"),
        "narrower": ("bad_type", "engine_volume"),
        "nanoseconds": ("unreadable", None),
        "notes": ("unreadable", None),
    }
    assert get_statuses_by_file(load_deliveries(spark, str(folder), out)) == expected

    write_profile_file(folder, "later", 8, Color=["red"], channel=["web"])
    for _ in range(2):
        files_df = load_deliveries(spark, str(folder), out)
    assert get_statuses_by_file(files_df) == expected | {"later": ("loaded", None)}

    store = Store(spark, out)
    assert store.version == 2 and store["car_profiles"].schema == PROFILES.struct
    loaded_df = store["car_profiles"].select(
        "car_id", "price", "engine_volume", "color"
    )
    assert sorted(to_tuples(loaded_df)) == [
        (1, 1, None, None),
        (2, Decimal("2.01"), 1598, None),
        (8, 1, None, "red"),
    ]
    quarantined_dfs = read_quarantined_rows(store, "car_profiles")
    quarantined_by_car = {
        row.car_id: row for df in quarantined_dfs for _, row in df.collect()
    }
    assert (
        quarantined_by_car.keys() == {3, 4, 5, 6}
        and quarantined_by_car[4].list_price == 4.0
    )


def test_reads_footers_from_filesystem_only_spark_can_access(spark, tmp_path):
    write_profile_file(tmp_path, "one", 1)
    write_profile_file(tmp_path, "two", 2)
    write_profile_file(tmp_path, "other", 3, price=None)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./in", tmp_path.as_uri()
    )
    files_by_schema = group_by_schema(list_files(spark, "viewfs://remote/in"))
    assert None not in files_by_schema and sorted(
        map(len, files_by_schema.values())
    ) == [1, 2]
