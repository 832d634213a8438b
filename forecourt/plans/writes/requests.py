"""Filter write requests and parse their payloads against the target table's schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when

from forecourt.functions.payload import (
    is_supplied,
    read_as,
    supplied_text,
    with_payload_entries,
)
from forecourt.functions.text import trim_excess_padding
from forecourt.operators.rules import Rule, first_violation, value_rules
from forecourt.schema.model import Field, Table
from forecourt.schema.tables import CAR_LINKS, DATA_TABLES, PROFILES, TEXT

# Standalone requests are applied in this order.
REQUEST_ORDER = ("requested_at", "request_id")

# Request column that identifies the target row, for each table with a single id.
TARGET_ID_COLUMNS = {
    "cars": "car_id",
    "car_profiles": "car_id",
    "dealers": "dealer_id",
    "client_records": "client_id",
    "lookups": "lookup_id",
    "media": "media_id",
    "photo_albums": "album_id",
}

# Request column for each type of generated id that a request can reference.
GENERATED_ID_COLUMNS = {
    name: TARGET_ID_COLUMNS[name]
    for name in TARGET_ID_COLUMNS
    if name != "car_profiles"
}

# Alternative join keys matching an update or delete to its rows: {table column: request column}.
TARGET_KEY_MAPPINGS = {
    **{
        name: [{DATA_TABLES[name].id_column: column}]
        for name, column in TARGET_ID_COLUMNS.items()
    },
    "car_sales": [{"car_id": "car_id"}],
    "cars_dealers": [{"car_id": "car_id", "dealer_id": "dealer_id"}],
    "album_media": [{"album_id": "album_id", "media_id": "media_id"}],
    "car_links": [{"car_id": "car_id", column: column} for column in CAR_LINKS.key[1:]],
}

# The columns that a payload may set. Ids and foreign keys come from the request's own columns.
PAYLOAD_COLUMNS = {
    "cars": ("vin", "pts"),
    "car_profiles": (
        "model",
        "date_of_production",
        "category",
        "color",
        "bodywork",
        "price",
        "transmission",
        "engine",
        "engine_volume",
    ),
    "client_records": ("firstname", "lastname", "email", "phone"),
    "car_sales": ("sale_price",),
    "cars_dealers": (),
    "car_links": (),
    "lookups": ("name",),
    "media": ("storage_key", "filename"),
    "photo_albums": ("name",),
}


def is_request(verb: str, *table_names: str) -> Column:
    return (col("verb") == verb) & col("table_name").isin(*table_names)


def target_id(*table_names: str) -> Column:
    """Return the target row id for requests to these tables, or null for other tables."""
    table_name = col("table_name")
    return coalesce(
        *(
            when(table_name == name, col(TARGET_ID_COLUMNS[name]))
            for name in table_names
        )
    )


def with_link_targets(requests: DataFrame, lookup_kinds: DataFrame) -> DataFrame:
    """Look up ``kind`` by ``lookup_id`` and derive the link's target foreign key.

    Unless the request has a ``client_id``, ``lookup_id`` populates ``service_id`` or
    ``feature_id``, depending on its kind.
    """
    target_columns = {
        column: when(isnull("client_id") & (col("kind") == kind), col("lookup_id"))
        for column, kind in (("service_id", "services"), ("feature_id", "features"))
    }
    return requests.join(lookup_kinds, "lookup_id", "left").withColumns(target_columns)


def get_payload_fields(table: Table) -> list[Field]:
    return [table.field(name) for name in PAYLOAD_COLUMNS[table.name]]


def get_insert_fields(table: Table) -> list[Field]:
    """Return the fields an insert may set, including timestamps that default to request time."""
    return get_payload_fields(table) + [
        field for field in table.fields if field.defaults_to_now
    ]


def parse_payload_value(field: Field) -> Column:
    """Parse the field's value from the payload ``entries``, returning null if unparseable."""
    value = trim_excess_padding(
        read_as(supplied_text(field.name), field.type), field.max_length
    )
    if field.defaults_to_now:
        return when(~is_supplied(field.name), col("requested_at")).otherwise(value)
    return value


def with_typed_values(requests: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add a typed column per field, parsing the payload unless ``entries`` already exists."""
    parsed = (
        requests if "entries" in requests.columns else with_payload_entries(requests)
    )
    return parsed.withColumns(
        {field.name: parse_payload_value(field) for field in fields}
    )


def build_parse_rules(fields: Sequence[Field]) -> list[Rule]:
    names = [field.name for field in fields if field.type != TEXT]
    return [
        Rule("unreadable", name, supplied_text(name).isNotNull() & isnull(name))
        for name in names
    ]


def first_payload_error(fields: Sequence[Field], partial: bool = False) -> Column:
    """Return the first validation error in the typed values (e.g. ``sign:price``), or null.

    With ``partial``, used for updates, only the columns supplied in the payload are validated.
    """
    rules = build_parse_rules(fields) + value_rules(fields)
    if partial:
        rules = [
            Rule(rule.kind, rule.column, is_supplied(rule.column) & rule.broken)
            for rule in rules
        ]
    return when(isnull("entries"), "broken_payload").otherwise(first_violation(rules))


def read_payload(
    requests: DataFrame, fields: Sequence[Field], partial: bool = False
) -> DataFrame:
    """Add the typed payload columns and a ``fault`` column with the first validation error."""
    return with_typed_values(requests, fields).withColumn(
        "fault", first_payload_error(fields, partial)
    )


def parse_price_updates(requests: DataFrame) -> DataFrame:
    """Parse profile updates, validating only ``price``, which is null if not supplied."""
    updates = requests.filter(is_request("update", "car_profiles"))
    return read_payload(updates, [PROFILES.field("price")], partial=True)
