"""Test jobs against hand-calculated results for a small synthetic dealership dataset."""

from collections import Counter
from decimal import Decimal

import pytest

from forecourt.jobs import JOBS
from forecourt.schema.tables import PROFILES
from tests.support.tables import (
    NEW_YEAR,
    parse_utc,
    to_multiset,
    make_cars,
    write_landing_tables,
    request,
    sale,
)

FIRST = parse_utc("2025-03-01")
FIFTH = parse_utc("2025-03-05")
HOME, WORK = "+19990000001", "+19990000002"


def rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


TABLES = {
    "cars": make_cars(1, 2, 3, 4),
    "car_profiles": rows(
        "car_id model category price created_at color",
        (1, "Alpha", "new", Decimal(100), parse_utc("2025-02-19T23:59"), ""),
        (2, "Alpha", "new", Decimal(200), parse_utc("2025-12-02"), ' "a",\n'),
        (3, "Alpha", "used", Decimal("50.01"), parse_utc("2025-12-01T23:59")),
        (4, None, None, Decimal(80)),
    ),
    "dealers": rows("dealer_id dealer_name", (1, "One"), (2, "Two"), (3, "Three")),
    "cars_dealers": rows(
        "car_id dealer_id",
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (2, 2),
        (4, 2),
        (9, 2),
        (1, 7),
    ),
    "client_records": rows(
        "id email phone", (1, "a@b.test", HOME), (2, "A@b.test", WORK), (3,)
    ),
    "car_sales": [
        *[sale(1, "90")] * 2,
        sale(2, "100", "2025-03-05", car_id=1, client_id=2, dealer_id=2),
        sale(3, "10", None, car_id=8, dealer_id=2),
    ],
    "lookups": rows(
        "id kind name",
        (1, "features", "Roof"),
        (2, "features", "Hook"),
        (3, "media_types"),
    ),
    "car_links": rows(
        "car_id feature_id client_id",
        (1, 1),
        (1, 1),
        (1, 2),
        (2, 1),
        (3, 3),
        (1, None, 1),
    ),
    "media": rows(
        "id car_id storage_key media_type_id", (1, 1, "a", 3), (2, 1, "a"), (3, 2, "b")
    ),
    "photo_albums": rows("id car_id", (1, 1), (2, 1)),
    "album_media": rows("album_id car_id media_id", (1, 1, 1), (2, 1, 3)),
    "write_requests": [
        request(1, "delete", "media", media_id=1),
        request(2, "delete", "media", media_id=3),
        request(3, "delete", "cars", car_id=1),
        request(4, "delete", "lookups", lookup_id=3),
        request(5, "delete", "dealers", dealer_id=3),
        request(6, "update", "media", media_id=1, car_id=2),
        request(7, "update", "media", media_id=2, car_id=2),
        request(8, "update", "photo_albums", album_id=2, car_id=1),
        request(9, "update", "media", media_id=3, car_id=9),
        request(10, "update", "media", media_id=9, car_id=1),
        request(
            11,
            "insert",
            "client_records",
            {
                "email": "a@b.test",
                "phone": WORK,
                "created_at": "2026-01-01T03:00:00+03:00",
            },
        ),
        request(12, "insert", "car_sales", {"sold_at": None}),
    ],
}

EXPECTED_RESULTS = {
    "cars_by_dealer": [(1, "One", 3), (2, "Two", 3)],
    "unsold_stock_aging": [
        (1, "One", "0-30", 1, 200),
        (1, "One", "31-90", 1, Decimal("50.01")),
        (2, "Two", "0-30", 1, 200),
        (2, "Two", "unknown", 1, 80),
    ],
    "dealer_shared_stock": [(1, 2, 1, 0.2)],
    "dealer_media_coverage": [(1, 3, 1, 3, 2, 1), (2, 3, 2, 1, 1, 0)],
    "feature_price_premium": [
        ("Alpha", 1, "Roof", 2, 1, Decimal("99.99")),
        ("Alpha", 2, "Hook", 1, 2, Decimal("-25.01")),
    ],
    "sales_rollup": [
        (3, 2025, "Alpha", "new", 2, 190),
        (2, 2025, "Alpha", None, 2, 190),
        (1, 2025, None, None, 2, 190),
        *((depth, None, None, None, 1, 10) for depth in (3, 2, 1)),
        (0, None, None, None, 3, 200),
    ],
    "dealer_discounts": [(1, "One", 1, 0, 0, 10, 10), (2, "Two", 0, 1, 0, 0, 0)],
    "model_days_to_sell": [("Alpha", 3, 1, 1, 10, 10), (None, 1, 0, 0, None, None)],
    "sales_link_reconciliation": [
        (2, 1, 2, 2, False, False),
        (3, 8, 2, 1, False, False),
    ],
    "client_purchase_summary": [
        (1, 2, 100, FIRST, FIRST, 1, 1),
        (2, 1, 100, FIFTH, FIFTH, 2, 1),
    ],
    "frequent_feature_bundles": [((1, 2), 1, 1.0)],
    "apply_timestamp_defaults": [
        (11, "client_records", "created_at", "supplied", NEW_YEAR),
        (11, "client_records", "updated_at", "default", parse_utc("2026-01-01T00:11")),
        (12, "car_sales", "sold_at", "rejected", None),
    ],
    "released_storage_keys": [("b", 1)],
    "delete_blockers": [
        ("cars", 1, "car_profiles", 1),
        ("cars", 1, "car_sales", 1),
        ("cars", 1, "car_sales", 2),
        ("lookups", 3, "media", 1),
    ],
    "car_move_blockers": [
        (6, "media", 1, 2, 1, "blocked"),
        (7, "media", 2, 2, 0, "allowed"),
        (8, "photo_albums", 2, 1, 1, "unchanged"),
        (9, "media", 3, 9, 0, "unknown_car"),
        (10, "media", 9, 1, 0, "not_found"),
    ],
    "export_import_profiles": [
        (file_format, *map(profile.get, PROFILES.columns))
        for file_format in ("csv", "json")
        for profile in TABLES["car_profiles"]
    ],
    "find_clients_by_contact": [
        (1, None, None, "a@b.test", HOME, True, False),
        (2, None, None, "A@b.test", WORK, False, True),
    ],
    "stream_dealer_ranking": [(2, "Two", 2, 110, 1), (1, "One", 1, 90, 2)],
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_results(spark, tmp_path, name):
    assert to_multiset(
        JOBS[name](spark, write_landing_tables(tmp_path, **TABLES))
    ) == Counter(EXPECTED_RESULTS[name])
