import pytest
from forecourt.plans import quality, reports
from forecourt.plans.quality.audit import audit_passes
from forecourt.plans.quality.load import get_quarantine_name
from forecourt.schema.tables import DATA_TABLES
from forecourt.sources.store import Store
from tests.support.tables import (
    to_multiset,
    make_cars,
    write_landing_tables,
    make_pts,
    to_tuples,
    vin,
)


@pytest.fixture
def flawed(tmp_path):
    return write_landing_tables(
        tmp_path,
        cars=[
            *make_cars(1),
            {"id": 2, "vin": "bad", "pts": "bad"},
            {"id": 3, "vin": f"{vin(1)}  ", "pts": make_pts(3)},
            {"id": 4, "vin": f"{vin(4)}  ", "pts": make_pts(4)},
        ],
        photo_albums=[
            {"id": car_id, "name": "Front", "car_id": car_id} for car_id in (1, 2, 9)
        ],
    )


def test_audit_stores_each_violation(spark, flawed, out):
    assert not audit_passes(spark, flawed, out)
    store = Store(spark, out)
    assert store.properties["passed"] is False
    assert sorted(to_tuples(store["violations"])) == [
        ("cars", "format", "2", "vin,pts", 1),
        ("cars", "unique", "1", "vin", 1),
        ("cars", "unique", "3", "vin", 1),
        ("photo_albums", "reference", "9", "car_id", 1),
    ]


def test_duplicate_composite_keys_are_counted_per_table(spark, tmp_path, out):
    folder = write_landing_tables(
        tmp_path,
        cars=make_cars(1),
        photo_albums=[{"id": 1, "name": "Front", "car_id": 1}],
        cars_dealers=[{"car_id": 1, "dealer_id": 2}] * 3,
        car_links=[
            {"car_id": 1, "service_id": 2},
            *[{"car_id": 1, "feature_id": 2}] * 2,
        ],
    )
    quality.audit_database(spark, folder, out)
    assert sorted(
        to_tuples(Store(spark, out)["violations"].filter("rule = 'key'"))
    ) == [
        ("car_links", "key", "1::2:", "car_id,service_id,feature_id,client_id", 2),
        ("cars_dealers", "key", "1:2", "car_id,dealer_id", 3),
    ]


def test_quarantine_cascades_to_child_rows(spark, flawed, out):
    quality.load_validated_database(spark, flawed, out)
    store = Store(spark, out)

    def get_quarantined_rows(table_name):
        return sorted(
            to_tuples(
                store[get_quarantine_name(table_name)].select("id", "reason", "rule")
            )
        )

    assert to_multiset(store["cars"]) == to_multiset(make_cars(1, 4))
    assert get_quarantined_rows("cars") == [
        (2, "bad_value", "format:vin"),
        (3, "duplicate", "unique:vin"),
    ]
    assert get_quarantined_rows("photo_albums") == [
        (n, "bad_reference", "reference:car_id") for n in (2, 9)
    ]


def test_interrupted_load_commits_nothing_and_retry_passes_audit(
    spark, awkward, out, monkeypatch
):
    original_stage_split = Store.stage_split

    def interrupt_on_media(store, name, *args, **kwargs):
        if name == "media":
            raise InterruptedError
        return original_stage_split(store, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "stage_split", interrupt_on_media)
        quality.load_validated_database(spark, awkward, out)
    assert not Store(spark, out)

    loaded_counts = {
        row[0]: row[1]
        for row in to_tuples(quality.load_validated_database(spark, awkward, out))
    }
    assert loaded_counts.keys() == DATA_TABLES.keys() and all(loaded_counts.values())
    assert audit_passes(spark, out)
    assert (
        sum(row[1] for row in to_tuples(reports.cars_by_model(spark, out)))
        == loaded_counts["car_profiles"]
    )
