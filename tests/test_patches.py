"""Tests that table patches match sequential execution and rewrite only the affected files."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from forecourt.jobs import sql_definition
from forecourt.plans import writes
from forecourt.plans.writes.job import REJECTED_REQUESTS
from forecourt.sources.files import SharedPath
from forecourt.sources.store import Store
from forecourt.sources.tables import open_tables
from tests.support.crowded import make_high_conflict_tables
from tests.support.linked import LinkedDatabase
from tests.support.one_by_one import read_requests
from tests.support.tables import (
    to_multiset,
    make_cars,
    query_duckdb,
    write_landing_tables,
    request,
    to_tuples,
)

TABLES = ("media", "photo_albums", "album_media")


def compute_net_changes(before, after):
    for name in TABLES:
        after_by_key = {row.get("id", str(row)): row for row in after[name]}
        for old_row in before[name]:
            new_row = after_by_key.get(old_row.get("id", str(old_row)), {})
            if new_row != old_row:
                ids = {
                    **old_row,
                    "media_id" if name == "media" else "album_id": old_row.get("id"),
                } | old_row
                yield {
                    "table_name": name,
                    "media_id": ids.get("media_id"),
                    "album_id": ids.get("album_id"),
                    "old_car_id": old_row["car_id"],
                    "outcome": "updated" if new_row else "deleted",
                    "car_id": new_row.get("car_id"),
                    "name": new_row.get("name", new_row.get("filename")),
                    "storage_key": new_row.get("storage_key"),
                    "updated_at": new_row.get("updated_at"),
                }


def patch_and_compare(spark, folder, out, **options) -> dict:
    reference_db = LinkedDatabase(folder)
    rejections = {}
    before = dict(reference_db.tables)
    for write_request in read_requests(folder):
        if write_request["table_name"] in TABLES[:2] and write_request["verb"] in (
            "update",
            "delete",
        ):
            if (status := reference_db.run([write_request])[0]) != "applied":
                rejections[write_request["request_id"]] = status

    changes_df = writes.patch_media_tables(spark, folder, out, **options)
    assert to_multiset(changes_df) == to_multiset(
        list(compute_net_changes(before, reference_db.tables))
    )
    store = Store(spark, out)
    for name in TABLES:
        assert to_multiset(store[name]) == to_multiset(reference_db.tables[name]), name
    assert (
        dict(to_tuples(store[REJECTED_REQUESTS].select("request_id", "reason")))
        == rejections
    )
    return rejections


def get_files_by_ids(spark, out, name) -> dict:
    """Return the table's data file paths, keyed by the sorted IDs in each file's first column."""
    paths = [
        Path(uri.removeprefix("file://"))
        for uri in Store(spark, out)[name].inputFiles()
    ]
    return {tuple(sorted(pq.read_table(path)[0].to_pylist())): path for path in paths}


def test_media_and_album_patches_match_sequential_execution(spark, folder, out):
    patch_and_compare(spark, folder, out)


def test_reassigning_media_and_albums_enforces_foreign_keys(spark, tmp_path, out):
    random, requests = Random(1), []
    for request_id in range(3_000):
        base_id = 10 * random.randrange(200)
        ids = {name: base_id + random.randrange(2) for name in ("media_id", "album_id")}
        verb = "delete" if random.random() < 0.12 else "update"
        car_id = random.choice(
            [base_id, base_id, base_id + 1, base_id + 1, base_id + 2, base_id + 3, None]
        )
        requests.append(
            request(
                request_id, verb, random.choice(TABLES[:2]), {}, car_id=car_id, **ids
            )
        )
    tables = make_high_conflict_tables(seed=1, dealerships=200) | {
        "write_requests": requests
    }
    rejections = patch_and_compare(spark, write_landing_tables(tmp_path, **tables), out)
    assert set(rejections.values()) == {"restricted", "unknown_reference"}


def test_patch_is_atomic_and_preserves_unaffected_files(
    spark, tmp_path, out, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    folder = write_landing_tables(
        tmp_path,
        cars=make_cars(1, 2),
        media=[{"id": n, "car_id": 1} for n in range(12)] * 2,
        photo_albums=[{"id": n, "car_id": 1, "name": "Front"} for n in range(12)],
        album_media=[{"album_id": n, "car_id": 1, "media_id": n} for n in range(12)],
        write_requests=[
            request(1, "update", "photo_albums", {"name": "Back"}, album_id=0)
        ],
    )
    assert writes.patch_media_tables(spark, folder, out, rows_per_file=4).count() == 1
    files_before = {name: get_files_by_ids(spark, out, name) for name in TABLES}

    new_requests = [
        request(2, "update", "photo_albums", {"name": "Front"}, album_id=0),
        request(3, "update", "photo_albums", {"name": "Front"}, album_id=5),
        request(4, "update", "media", {"filename": "held"}, media_id=9, car_id=2),
        request(5, "delete", "photo_albums", album_id=1),
        request(6, "update", "media", {"filename": "freed"}, media_id=1, car_id=2),
    ]
    write_landing_tables(folder, write_requests=new_requests)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "rename_to", raise_interrupted)
        writes.patch_media_tables(spark, folder, out)
    assert {name: get_files_by_ids(spark, out, name) for name in TABLES} == files_before

    assert patch_and_compare(spark, folder, out) == {4: "restricted"}
    for name in TABLES:
        unchanged_files = (
            files_before[name].items() & get_files_by_ids(spark, out, name).items()
        )
        assert {ids for ids, _ in unchanged_files if ids} == {
            (4, 5, 6, 7),
            (8, 9, 10, 11),
        }


@pytest.mark.parametrize(
    ("job", "name"),
    [(writes.delete_clients_cascade, "car_links")],
)
def test_updates_and_cascades_rewrite_only_affected_files(
    spark, tmp_path, out, job, name
):
    folder = write_landing_tables(
        tmp_path,
        client_records=[{"id": n} for n in range(12)],
        car_links=[{"car_id": n, "client_id": n} for n in range(12)],
        write_requests=[
            request(1, "update", "client_records", {"firstname": "Ann"}, client_id=5),
            request(2, "delete", "client_records", client_id=6),
        ],
    )
    store = Store(spark, out)
    df = open_tables(spark, folder)[name]
    store.commit({name: store.stage(name, df, maxRecordsPerFile=4)})
    files_before = get_files_by_ids(spark, out, name)

    assert to_multiset(job(spark, folder, out)) == to_multiset(
        query_duckdb(folder, sql_definition(job))
    )
    files_after = get_files_by_ids(spark, out, name)
    assert {ids for ids, _ in files_before.items() & files_after.items()} == {
        (0, 1, 2, 3),
        (8, 9, 10, 11),
    }
    assert sum(map(len, files_after)) == (11 if name == "car_links" else 12)
