"""Boundary tests for checks and reports, using small synthetic tables and hand-computed results."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from forecourt.plans import quality, reports, writes
from tests.support.tables import (
    parse_utc,
    to_multiset,
    make_cars,
    write_landing_tables,
    make_pts,
    request,
    sale,
    to_tuples,
    vin,
)

NOON = parse_utc("2025-03-01T12:00")
TIMESTAMPS = {"created_at": NOON, "updated_at": NOON}
PERSON = {"firstname": "Ann", "lastname": "Lee", "phone": "+12345678", **TIMESTAMPS}
DEALER = {
    "dealer_name": "One",
    "dealer_showroom_address": "1 Road",
    "dealer_phone": "+123456789012345 ",
    "dealer_email": "a@b.test",
}

TABLES_WITH_VIOLATIONS = {
    "cars": [
        *make_cars(1),
        {"id": 2, "vin": vin(1) + "  ", "pts": make_pts(2) + "\n"},
        {"id": 3, "vin": "O" + vin(3)[1:], "pts": None},
    ],
    "car_profiles": [
        {
            "car_id": 1,
            "model": "🚗" * 100,
            "price": Decimal(0),
            "engine_volume": 1,
            **TIMESTAMPS,
        },
        {
            "car_id": 2,
            "model": " ",
            "price": Decimal("-0.01"),
            "engine_volume": 0,
            **TIMESTAMPS,
        },
        {
            "car_id": 3,
            "price": Decimal(1),
            "category": "new ",
            "transmission": "dsg",
            **TIMESTAMPS,
        },
    ],
    "dealers": [
        {"dealer_id": 1, **DEALER},
        {"dealer_id": 2, **DEALER, "dealer_email": "a@b.c"},
    ],
    "client_records": [
        {"id": 1, **PERSON, "firstname": "\t", "email": "not an address"},
        {"id": 2, **PERSON, "lastname": " " + "x" * 50, "phone": "+12345678\n"},
    ],
    "car_sales": [sale(1), sale(1)],
    "lookups": [
        {"id": 1, "kind": "services", "name": "photo"},
        {"id": 2, "kind": "media_types", "name": "photo", **TIMESTAMPS},
    ],
    "car_links": [
        {"car_id": 1, "service_id": 1, "created_at": NOON},
        {"car_id": 1, "service_id": 1},
        {"car_id": 1, "feature_id": 1},
    ],
    "media": [
        {"id": 1, "car_id": 1, "media_type_id": 2, "storage_key": "", **TIMESTAMPS}
    ],
    "photo_albums": [{"id": 1, "car_id": 2, "name": "Front"}],
    "album_media": [
        {"album_id": 1, "car_id": 1, "media_id": 1},
        {"album_id": 1, "car_id": 2, "media_id": 9},
    ],
}

EXPECTED_VIOLATIONS = {
    quality.check_text_lengths: [
        ("cars", "pts", 2, 16, 15),
        ("client_records", "lastname", 2, 51, 50),
    ],
    quality.check_required_columns: [
        ("cars", "pts", 3, 1),
        ("car_links", "created_at", 1, 1),
    ],
    quality.check_enum_labels: [(3, "category", "new "), (3, "transmission", "dsg")],
    quality.check_car_identifiers: [
        (2, "pts", make_pts(2) + "\n"),
        (3, "vin", "O" + vin(3)[1:]),
    ],
    quality.check_contact_formats: [
        ("dealers", "dealer_email", 2, "a@b.c"),
        ("client_records", "phone", 2, "+12345678\n"),
    ],
    quality.check_blank_text: [
        ("car_profiles", "model", 2),
        ("media", "storage_key", 1),
    ],
    quality.check_number_signs: [
        ("car_profiles", "price", 2, Decimal("-0.01")),
        ("car_profiles", "engine_volume", 2, 0),
    ],
    quality.check_primary_keys: [
        ("car_sales", "1", 2, 1),
        ("car_links", "1:1::", 2, 2),
    ],
    quality.check_unique_keys: [
        *(("cars", "vin", car_id, 1, 2) for car_id in (1, 2)),
        *(("dealers", "dealer_name", dealer_id, 1, 2) for dealer_id in (1, 2)),
    ],
    quality.check_foreign_keys: [("car_links", "feature_id", 1, 1)],
    quality.check_album_same_car: [
        (1, 1, 1, "other_car", "ok"),
        (1, 2, 9, "ok", "missing"),
    ],
}


@pytest.fixture(scope="module")
def nearly_sound(tmp_path_factory):
    return write_landing_tables(
        tmp_path_factory.mktemp("nearly_sound"), **TABLES_WITH_VIOLATIONS
    )


@pytest.mark.parametrize("check", EXPECTED_VIOLATIONS)
def test_check_reports_exactly_the_expected_violations(spark, nearly_sound, check):
    assert to_multiset(check(spark, nearly_sound)) == Counter(
        EXPECTED_VIOLATIONS[check]
    )


def profile(car_id, price="100", days=0):
    production_date = date(2020, 7, 1) + timedelta(days)
    attributes = {
        "model": "Alpha",
        "category": "used",
        "date_of_production": production_date,
    }
    return {"car_id": car_id, "price": Decimal(price), **attributes}


def test_comparable_sales_require_production_dates_within_180_days(spark, tmp_path):
    profiles = [
        profile(car_id, days=days)
        for car_id, days in enumerate([0, -181, -180, 180, 181], 1)
    ]
    sales = [
        sale(2, "999"),
        sale(3, "10"),
        sale(3, "10"),
        sale(4, "10.01"),
        sale(5, "999"),
    ]
    folder = write_landing_tables(
        tmp_path, car_profiles=profiles, car_sales=[*sales, sale(6, "0", car_id=4)]
    )
    assert to_tuples(reports.comparable_sales(spark, folder)) == [
        (1, "Alpha", 100, 2, Decimal("10.01"), Decimal("89.99"))
    ]


def test_workshop_visits_split_on_gaps_over_eight_hours(spark, tmp_path):
    evening = NOON + timedelta(hours=8)
    microsecond = timedelta(microseconds=1)
    night = evening + timedelta(hours=8) + microsecond
    last_visit_at = night + timedelta(days=2) - microsecond
    service_events = [
        (1, NOON),
        (2, NOON),
        (1, evening),
        (1, night),
        (3, last_visit_at),
    ]
    links = [
        {"car_id": 1, "service_id": service_id, "created_at": created_at}
        for service_id, created_at in service_events
    ]
    assert sorted(
        to_tuples(
            reports.workshop_visits(
                spark, write_landing_tables(tmp_path, car_links=links)
            )
        )
    ) == [
        (1, 1, NOON, evening, 2, None),
        (1, 2, night, night, 1, 0),
        (1, 3, last_visit_at, last_visit_at, 1, 1),
    ]


def test_monthly_trend_fills_gaps_and_uses_trailing_12_month_window(spark, tmp_path):
    sales = [sale(1, "100", "2024-01-31T23:59:59"), sale(2, "7", "2025-01-01")]
    folder = write_landing_tables(tmp_path, dealers=[{"dealer_id": 1}], car_sales=sales)
    months = sorted(to_tuples(reports.dealer_monthly_trend(spark, folder)))
    assert len(months) == 13
    assert months[:2] + months[-2:] == [
        (1, parse_utc("2024-01-01"), 1, 100, None, 100, 1),
        (1, parse_utc("2024-02-01"), 0, 0, -100, 100, 1),
        (1, parse_utc("2024-12-01"), 0, 0, 0, 100, 1),
        (1, parse_utc("2025-01-01"), 1, 7, 7, 7, 1),
    ]


def test_catalog_cover_is_earliest_timestamped_photo(spark, tmp_path):
    lookup_entries = [("media_types", "photo"), ("media_types", "Photo")]
    lookup_entries += [("features", "Roof"), ("features", "Alarm")]
    media_entries = [(1, None), (2, parse_utc("2020-01-01")), (1, NOON), (1, NOON)]
    folder = write_landing_tables(
        tmp_path,
        cars=make_cars(1, 2),
        dealers=[{"dealer_id": 1}],
        cars_dealers=[{"car_id": 1, "dealer_id": dealer_id} for dealer_id in (1, 1, 9)],
        lookups=[
            {"id": n, "kind": kind, "name": name}
            for n, (kind, name) in enumerate(lookup_entries, 1)
        ],
        car_links=[
            {"car_id": 1, "feature_id": feature_id} for feature_id in (4, 3, 3, 1)
        ],
        media=[
            {
                "id": n,
                "car_id": 1,
                "media_type_id": type_id,
                "storage_key": f"k{n}",
                "created_at": created_at,
            }
            for n, (type_id, created_at) in enumerate(media_entries, 1)
        ],
        car_sales=[sale(2)],
    )
    assert sorted(to_tuples(reports.car_catalog(spark, folder))) == [
        (1, vin(1), None, None, False, (1,), ("Roof", "Alarm"), 4, "k3"),
        (2, vin(2), None, None, True, (), (), 0, None),
    ]


def test_price_history_adds_version_only_when_rounded_price_changes(spark, tmp_path):
    updates = [
        request(request_id, "update", "car_profiles", {"price": price}, car_id=1)
        for request_id, price in enumerate(
            ["100.004", "100.005", "-0.005", "-0.004"], 1
        )
    ]
    second_update_at = updates[1]["requested_at"]
    fourth_update_at = updates[3]["requested_at"]
    folder = write_landing_tables(
        tmp_path, car_profiles=[profile(1)], write_requests=updates * 2
    )
    assert sorted(to_tuples(writes.profile_price_history(spark, folder))) == [
        (1, 1, 100, None, second_update_at),
        (1, 2, Decimal("100.01"), second_update_at, fourth_update_at),
        (1, 3, 0, fourth_update_at, None),
    ]


def test_price_outliers_are_measured_against_exact_median(spark, tmp_path):
    prices = ["210000", "219801", "1099000", "5000000", "5495000"]
    folder = write_landing_tables(
        tmp_path, car_profiles=[profile(*row) for row in enumerate(prices, 1)]
    )
    outliers_df = quality.find_price_slips(spark, folder).select(
        "price", "typical_price"
    )
    assert sorted(to_tuples(outliers_df)) == [
        (210_000, 1_099_000),
        (5_495_000, 1_099_000),
    ]


def test_stock_turnover_carries_closing_stock_forward(spark, tmp_path):
    folder = write_landing_tables(
        tmp_path,
        dealers=[{"dealer_id": 1}],
        car_profiles=[
            {"car_id": car_id, "created_at": parse_utc("2025-01-31")}
            for car_id in (1, 2, 3)
        ],
        cars_dealers=[{"car_id": car_id, "dealer_id": 1} for car_id in (1, 1, 2, 3)],
        car_sales=[sale(1, sold_at="2025-03-01")],
    )
    assert sorted(to_tuples(reports.dealer_stock_turnover(spark, folder))) == [
        (1, date(2025, 1, 1), 3, 0, 3, 0),
        (1, date(2025, 3, 1), 0, 1, 2, Decimal("0.3333")),
    ]
