from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, IntegerType

from forecourt.functions.money import rounded_ratio
from forecourt.functions.names import normalize_name
from forecourt.functions.payload import read_as, with_payload_entries
from forecourt.functions.text import trim_excess_padding
from forecourt.functions.timestamps import month_start, utc_date
from forecourt.schema.tables import TIMESTAMP, MONEY
from tests.support.tables import parse_utc, collect_records


def evaluate(spark, expression, inputs) -> dict:
    """Evaluate the expression with the inputs as column ``x`` and map each input to its result."""
    df = spark.createDataFrame(pa.table({"x": list(inputs)}))
    return {
        row["x"]: row["y"] for row in collect_records(df.withColumn("y", expression))
    }


@pytest.mark.parametrize(("precision", "scale"), [(13, 2), (15, 4), (20, 2)])
def test_ratios_are_rounded_once_half_away_from_zero(spark, precision, scale):
    rng = Random(precision)
    pairs = [
        (rng.randint(-(10**9), 10**9), rng.choice([-8, 2, 3, 400])) for _ in range(2000)
    ]
    pairs += [(10_000, 20_001), (-10_000, 20_001), (10**21 + 1, 10**12)]

    def compute_expected_ratio(cents, divisor):
        scaled_ratio = Fraction(cents, 100 * divisor) * 10**scale
        return Decimal(
            int(abs(scaled_ratio) + Fraction(1, 2)) * (1 if scaled_ratio > 0 else -1)
        ).scaleb(-scale)

    table = pa.table(
        {"a": [Decimal(a).scaleb(-2) for a, _ in pairs], "b": [b for _, b in pairs]}
    )
    ratio = rounded_ratio(col("a"), col("b"), precision, scale).alias("ratio")
    actual = [
        row["ratio"]
        for row in collect_records(spark.createDataFrame(table).select(ratio))
    ]
    assert actual == [compute_expected_ratio(*pair) for pair in pairs]


def test_ratio_with_zero_denominator_is_null(spark):
    assert evaluate(spark, rounded_ratio(lit(1), col("x")), [0]) == {0: None}


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            MONEY,
            {
                "1.005": Decimal("1.01"),
                " -1.005 ": Decimal("-1.01"),
                "-0.004": 0,
                "0" * 50 + "7": 7,
                "0.004" + "9" * 50: 0,
                "9999999999.994": Decimal("9999999999.99"),
            },
            ["9999999999.995", "1e3", "1.", ".5", "+1", "NaN", "", "1\n", "\t1", "١"],
        ),
        (
            IntegerType(),
            {"-2147483648": -(2**31), " 007": 7},
            ["2147483648", "1.0", "+1"],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min},
            ["2023-02-29", "2020", "2020-1-1", "0000-01-01", "2020-01-01T00"],
        ),
        (
            TIMESTAMP,
            {
                "2026-01-01T05:30:00+05:30": parse_utc("2026-01-01"),
                "2026-01-01T00:00:00Z": parse_utc("2026-01-01"),
            },
            ["2026-01-01T00:00:00", "2026-01-01T24:00:00Z", "2026-01-01T00:00:00.5Z"],
        ),
    ],
)
def test_parses_only_supported_formats(spark, data_type, readable, unreadable):
    expected = {**readable, **dict.fromkeys(unreadable)}
    assert evaluate(spark, read_as(col("x"), data_type), expected) == expected


def test_payload_must_be_a_single_json_object(spark):
    # The malformed payloads are synthetic test data.
    malformed = [
        None,
        "",
        "null",
        "[{}]",
        "{}{}",
        "{} x",
        "{},{}]",
        "{'a': 1}",
        "{1: 2}",
        '{"a": 01}',
    ]
    expected = {
        " {} ": [],
        '{"a": -12, "b": [1], "c": 0.10}': [("a", "-12"), ("b", "[1]"), ("c", "0.10")],
        "{1.5: 2}": None,
        '{"a": [1.5], "b": {"c": 2.5}}': [("a", "[1.5]"), ("b", '{"c":2.5}')],
        '{"price":"5"},null]': None,
        '{"price":"5"},{"seal":1}]': None,
        '{"a": null, "A": "1 \\" 2"}': [("a", None), ("A", '1 " 2')],
        '{"a": 12345678.50, "b": -1e3, "c": true}': [
            ("a", "12345678.50"),
            ("b", "-1e3"),
            ("c", "true"),
        ],
        '{"note": "' + "\\n9" * 100_000 + '"}': [("note", "\n9" * 100_000)],
        **dict.fromkeys(malformed),
    }
    parsed_df = with_payload_entries(
        spark.createDataFrame(pa.table({"payload": list(expected)}))
    )
    assert {
        row["payload"]: row["entries"] for row in collect_records(parsed_df)
    } == expected


def test_trims_only_trailing_spaces_beyond_max_length(spark):
    expected = {
        "a    ": "a  ",
        "abcd  ": "abcd",
        "abc\t ": "abc\t",
        " a": " a",
        "🚗🚗🚗 ": "🚗🚗🚗",
    }
    assert evaluate(spark, trim_excess_padding(col("x"), 3), expected) == expected


def test_dates_and_months_ignore_session_time_zone(spark):
    expected_dates = {
        parse_utc("1969-12-31T23:59:59.5"): date(1969, 12, 31),
        parse_utc("2024-03-10"): date(2024, 3, 10),
    }
    assert evaluate(spark, utc_date("x"), expected_dates) == expected_dates

    month_end = parse_utc("2024-01-31T22:00")
    assert evaluate(spark, month_start("x"), [month_end]) == {
        month_end: parse_utc("2024-01-01")
    }
    assert evaluate(spark, month_start("x", "Europe/Moscow"), [month_end]) == {
        month_end: parse_utc("2024-01-31T21:00")
    }


def test_name_variants_normalize_to_same_value(spark):
    name_variants = [
        ("Михаил", "Mikhail", " MIHAÍL"),
        ("Юрий", "Yuriy", "Jurij"),
        ("Максим", "Maxim"),
    ]
    normalized = evaluate(
        spark,
        normalize_name("x"),
        [name for group in name_variants for name in group] + ["- 1"],
    )
    assert [{normalized[name] for name in group} for group in name_variants] == [
        {"mihail"},
        {"iurii"},
        {"maksim"},
    ]
    assert normalized["- 1"] == ""
