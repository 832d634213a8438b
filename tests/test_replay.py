from forecourt.plans.quality import load_validated_database
from forecourt.plans.quality.audit import audit_passes
from forecourt.plans.replay import replay_write_requests
from forecourt.schema.tables import DATA_TABLES
from forecourt.sources.store import Store
from forecourt.sources.tables import open_tables
from tests.support.awkward import make_edge_case_tables
from tests.support.crowded import make_high_conflict_tables
from tests.support.one_by_one import ReferenceDatabase, read_requests
from tests.support.tables import (
    to_multiset,
    make_cars,
    write_landing_tables,
    make_pts,
    collect_records,
    request,
    sale,
    vin,
)


def replay_and_compare(spark, folder, out) -> list:
    """Assert that outcomes and tables match sequential execution; return per-batch rejection reasons."""
    reference_db = ReferenceDatabase(folder)
    expected = reference_db.replay(read_requests(folder))
    report = collect_records(replay_write_requests(spark, folder, out))
    outcomes = {
        row["batch_id"]: (row["failed_request_id"], row["reason"]) for row in report
    }
    assert outcomes == expected
    tables = open_tables(spark, out)
    for name in DATA_TABLES:
        assert to_multiset(tables[name]) == to_multiset(reference_db.tables[name]), name
    return [reason for _, reason in expected.values()]


def make_batches(*batches):
    """Build requests with sequential request and batch IDs from lists of (verb, table, payload, ids)."""
    operations = [
        (batch_id, *operation)
        for batch_id, batch in enumerate(batches, 1)
        for operation in batch
    ]
    return [
        request(request_id, verb, table_name, payload, batch_id=batch_id, **ids)
        for request_id, (batch_id, verb, table_name, payload, ids) in enumerate(
            operations, 1
        )
    ]


def make_insert(table_name, payload=None, **ids):
    return "insert", table_name, payload, ids


def update(table_name, payload=None, **ids):
    return "update", table_name, payload or {}, ids


def delete(table_name, **ids):
    return "delete", table_name, None, ids


def test_replay_on_sample_tables(spark, sample, out):
    assert None in replay_and_compare(spark, sample, out)


def test_replay_on_edge_case_tables(spark, awkward, out, as_on_a_cluster):
    reasons = {
        "unsupported",
        "id_supplied",
        "invalid",
        "unknown_reference",
        "duplicate",
        "restricted",
    }
    assert set(replay_and_compare(spark, awkward, out)) == {None, *reasons}


def test_replay_of_mixed_batches_with_write_conflicts(spark, tmp_path, out):
    reasons = replay_and_compare(
        spark, write_landing_tables(tmp_path, **make_high_conflict_tables(seed=1)), out
    )
    assert set(reasons) == {None, "unknown_reference", "duplicate", "restricted"}


def test_replay_on_empty_tables(spark, empty, out):
    assert replay_and_compare(spark, empty, out) == []


def test_earlier_writes_are_visible_to_later_requests(spark, tmp_path, out):
    def make_car_insert(number):
        return make_insert("cars", {"vin": vin(number), "pts": make_pts(number)})

    link = {"car_id": 5, "dealer_id": 1}
    scenario = [
        ([delete("cars", car_id=1)], "restricted"),
        (
            [
                delete("car_profiles", car_id=1),
                delete("cars", car_id=1),
                make_car_insert(1),
            ],
            None,
        ),
        ([make_insert("car_profiles", {"price": "5"}, car_id=6)], None),
        ([make_car_insert(7), make_car_insert(7)], "duplicate"),
        ([make_car_insert(7)], None),
        ([update("media", media_id=1, car_id=3)], "restricted"),
        (
            [delete("photo_albums", album_id=1), update("media", media_id=1, car_id=3)],
            None,
        ),
        ([delete("cars", car_id=2), delete("lookups", lookup_id=1)], "restricted"),
        ([delete("cars", car_id=3), delete("lookups", lookup_id=1)], None),
        ([update("media", media_id=1, car_id=4)], None),
        ([update("lookups", {"name": "photo"}, lookup_id=2)], None),
        ([update("lookups", {"name": "photo"}, lookup_id=3)], "duplicate"),
        ([update("lookups", {"name": "video"}, lookup_id=3)], None),
        ([make_insert("cars_dealers", **link)] * 2, "duplicate"),
        ([make_insert("cars_dealers", **link)], None),
    ]
    folder = write_landing_tables(
        tmp_path,
        cars=make_cars(1, 2, 3, 4, 5),
        car_profiles=[{"car_id": 1}],
        dealers=[{"dealer_id": 1}],
        lookups=[
            {"id": lookup_id, "kind": "media_types", "name": name}
            for lookup_id, name in enumerate(["photo", "video", "audio"], 1)
        ],
        media=[{"id": 1, "car_id": 2, "media_type_id": 1}],
        photo_albums=[{"id": 1, "car_id": 2}],
        album_media=[{"album_id": 1, "car_id": 2, "media_id": 1}],
        write_requests=make_batches(*(batch for batch, _ in scenario)),
    )
    assert replay_and_compare(spark, folder, out) == [reason for _, reason in scenario]


def test_replay_preserves_constraints_and_is_idempotent(spark, tmp_path, out):
    load_validated_database(
        spark,
        write_landing_tables(tmp_path, **make_edge_case_tables(seed=2, batches=120)),
        out,
    )
    first_report = to_multiset(replay_write_requests(spark, out, out))
    version = Store(spark, out).version

    assert audit_passes(spark, out)
    assert to_multiset(replay_write_requests(spark, out, out)) == first_report
    assert Store(spark, out).version == version
