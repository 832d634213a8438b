"""Helpers for writing small landing folders and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.schema.tables import LANDED_TABLES

NEW_YEAR = datetime(2026, 1, 1, tzinfo=UTC)

# Make Spark plan small tables like large ones: multiple partitions and no automatic broadcast.
CLUSTER_LIKE_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def vin(number: int) -> str:
    return f"TST{number:014}"


def make_pts(number: int) -> str:
    return f"{number:015}"


def make_cars(*ids):
    return [
        {"id": car_id, "vin": vin(car_id), "pts": make_pts(car_id)} for car_id in ids
    ]


def make_priced_tables(*prices, model="Alpha"):
    """Build the car and profile tables for one model, with one car per price and IDs from 1."""
    profiles = [
        {"car_id": car_id, "model": model, "price": Decimal(price)}
        for car_id, price in enumerate(prices, 1)
    ]
    return {"cars": make_cars(*range(1, len(prices) + 1)), "car_profiles": profiles}


def sale(sale_id, price="100", sold_at="2025-03-01", **columns):
    return {
        "id": sale_id,
        "car_id": sale_id,
        "client_id": 1,
        "dealer_id": 1,
        "sale_price": Decimal(price),
        "sold_at": sold_at and parse_utc(sold_at),
        "recorded_at": parse_utc("2025-06-01"),
        **columns,
    }


def request(number, verb, table_name, payload=None, **columns):
    """Build a request in its own batch, timestamped ``number`` minutes after ``NEW_YEAR``."""
    return {
        "request_id": number,
        "batch_id": number,
        "requested_at": NEW_YEAR + timedelta(minutes=number),
        "table_name": table_name,
        "verb": verb,
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        **columns,
    }


def write_landing_tables(folder, **tables) -> str:
    """Append a Parquet file to each given table and initialize any other missing tables as empty.

    Rows are dicts; missing keys are written as null.
    """
    for name, table in LANDED_TABLES.items():
        path = Path(folder) / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            data = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(table.struct)
            )
            pq.write_table(data, path / "_incoming")
            (path / "_incoming").rename(path / f"{uuid4().hex}.parquet")
    return str(folder)


def landed(folder, table_name) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def query_duckdb(folder, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in LANDED_TABLES:
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


def collect_records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def to_tuples(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list of dicts to comparable tuples, preserving order."""
    if not isinstance(result, list):
        result = (
            result.to_pylist()
            if isinstance(result, pa.Table)
            else collect_records(result)
        )
    return [tuple(map(_to_comparable, row.values())) for row in result]


def to_multiset(result) -> Counter:
    return Counter(to_tuples(result))


def distinct(rows: list[dict]) -> list[dict]:
    return list({tuple(row.values()): row for row in rows}.values())


def get_physical_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value
