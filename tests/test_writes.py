"""Test write jobs against a sequential reference implementation and verify the stored tables."""

import pytest

from forecourt.jobs import sql_definition
from forecourt.plans import quality, writes
from forecourt.plans.writes.job import REJECTED_REQUESTS
from forecourt.schema.tables import DATA_TABLES
from forecourt.sources.files import SharedPath
from forecourt.sources.store import Store
from forecourt.sources.tables import open_tables
from tests.support.awkward import make_edge_case_tables
from tests.support.one_by_one import (
    ReferenceDatabase,
    RequestRejected,
    read_requests,
    prevalidate_request,
)
from tests.support.tables import (
    to_multiset,
    make_cars,
    query_duckdb,
    write_landing_tables,
    landed,
    make_pts,
    request,
    sale,
    to_tuples,
    vin,
)


def get_values_or_rejection_reason(insert_request):
    try:
        return prevalidate_request(insert_request)
    except RequestRejected as exc:
        return str(exc)


def make_car_insert_request(request_id, vin_number, pts_number):
    return request(
        request_id,
        "insert",
        "cars",
        {"vin": vin(vin_number), "pts": make_pts(pts_number)},
    )


@pytest.mark.parametrize(
    ("job", "table_names"),
    [
        (writes.delete_cars_cascade, ["cars"]),
        (writes.delete_clients_cascade, ["client_records"]),
        (writes.delete_dealers_cascade, ["dealers"]),
        (writes.delete_lookups_cascade, ["lookups"]),
        (writes.delete_media_and_albums, ["media", "photo_albums"]),
    ],
)
def test_deletes_match_sequential_replay(spark, awkward, out, job, table_names):
    reference_db = ReferenceDatabase(awkward)
    reference_db.replay(
        [row for name in table_names for row in read_requests(awkward, name, "delete")]
    )
    first_result = to_multiset(job(spark, awkward, out))

    assert to_multiset(job(spark, awkward, out)) == first_result
    assert Store(spark, out).version == 1
    tables = open_tables(spark, out)
    assert tables[table_names[0]].count() < len(landed(awkward, table_names[0]))
    for name in DATA_TABLES:
        assert to_multiset(tables[name]) == to_multiset(reference_db.tables[name]), name


def test_conform_preserves_strings_and_quarantines_malformed_payloads(
    spark, tmp_path, out
):
    padded_model = "Alpha" + " " * 120
    payloads = [{"model": padded_model, "price": "NaN"}, "[]"]
    inserts = [
        request(n, "insert", "car_profiles", payload)
        for n, payload in enumerate(payloads)
    ]
    folder = write_landing_tables(tmp_path, write_requests=inserts)
    conformed_df = writes.conform_profile_inserts(spark, folder, out)
    assert to_tuples(conformed_df.select("model", "bad_columns")) == [
        (padded_model, ("price",))
    ]
    assert to_tuples(Store(spark, out)["broken_profile_inserts"].select("payload")) == [
        ("[]",)
    ]


def test_rejection_log_identifies_cars_blocking_batch(spark, tmp_path, out):
    deletes = [
        request(car_id, "delete", "cars", car_id=car_id, batch_id=1)
        for car_id in (1, 2)
    ]
    referencing_tables = {"car_profiles": [{"car_id": 2}], "car_sales": [sale(2)]}
    writes.delete_cars_cascade(
        spark,
        write_landing_tables(
            tmp_path, cars=make_cars(1, 2), write_requests=deletes, **referencing_tables
        ),
        out,
    )
    rejected_df = Store(spark, out)[REJECTED_REQUESTS].select(
        "car_id", "reason", "fault"
    )
    assert sorted(to_tuples(rejected_df)) == [
        (1, "batch_refused", None),
        (2, "restricted", "car_profiles,car_sales"),
    ]


@pytest.mark.parametrize(
    "job",
    [
        writes.upsert_profiles,
        writes.merge_dealer_links,
    ],
)
def test_writes_are_atomic_and_idempotent(spark, awkward, out, job, monkeypatch):
    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "rename_to", simulate_crash)
        job(spark, awkward, out)
    assert not Store(spark, out)

    assert to_multiset(job(spark, awkward, out)) == to_multiset(
        job(spark, awkward, out)
    )
    store = Store(spark, out)
    assert store.version == 1
    assert set(to_multiset(store[REJECTED_REQUESTS].select("request_id")).values()) == {
        1
    }


@pytest.mark.parametrize(
    "job",
    [
        writes.upsert_profiles,
        writes.merge_dealer_links,
    ],
)
def test_out_of_order_incremental_loads_match_full_load(spark, tmp_path, out, job):
    tables = make_edge_case_tables(seed=4)
    requests = tables.pop("write_requests")
    folder = write_landing_tables(tmp_path, **tables)
    for batch_index in range(3):
        result_df = job(
            spark,
            write_landing_tables(folder, write_requests=requests[batch_index::3]),
            out,
        )
    assert to_multiset(result_df) == to_multiset(
        query_duckdb(folder, sql_definition(job))
    )

    job(spark, folder, f"{out}-at-once")
    full_load_store = Store(spark, f"{out}-at-once")
    incremental_store = Store(spark, out)
    for name in DATA_TABLES.keys() & full_load_store.keys():
        assert to_multiset(incremental_store[name]) == to_multiset(
            full_load_store[name]
        ), name
