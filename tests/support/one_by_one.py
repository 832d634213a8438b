"""A naive in-memory reference database that applies write requests sequentially."""

import json
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby
from operator import itemgetter

from forecourt.schema.tables import DATA_TABLES
from tests.support.tables import distinct, landed

PROFILE_COLUMNS = "model date_of_production category color bodywork price transmission engine engine_volume"
CLIENT_COLUMNS = "firstname lastname email phone"
INSERT_COLUMNS = {
    "cars": "vin pts",
    "car_profiles": f"{PROFILE_COLUMNS} created_at updated_at",
    "client_records": f"{CLIENT_COLUMNS} created_at updated_at",
    "car_sales": "sale_price sold_at",
    "cars_dealers": "",
}
UPDATE_COLUMNS = {
    "car_profiles": PROFILE_COLUMNS,
    "client_records": CLIENT_COLUMNS,
    "media": "storage_key filename",
    "photo_albums": "name",
    "lookups": "name",
    "car_links": "",
}
TARGET_KEY_MAPPINGS = {
    "cars": {"id": "car_id"},
    "car_profiles": {"car_id": "car_id"},
    "dealers": {"dealer_id": "dealer_id"},
    "cars_dealers": {"car_id": "car_id", "dealer_id": "dealer_id"},
    "client_records": {"id": "client_id"},
    "lookups": {"id": "lookup_id"},
    "media": {"id": "media_id"},
    "photo_albums": {"id": "album_id"},
    "car_links": {"car_id": "car_id", "client_id": "client_id"},
}
TABLES_BY_VERB = {
    "insert": INSERT_COLUMNS,
    "update": UPDATE_COLUMNS,
    "delete": TARGET_KEY_MAPPINGS.keys() - {"car_links"},
}


class RequestRejected(Exception):
    pass


def read_requests(folder, table_name=None, verb=None):
    matching_requests = [
        row
        for row in distinct(landed(folder, "write_requests"))
        if table_name in (None, row["table_name"]) and verb in (None, row["verb"])
    ]
    return sorted(matching_requests, key=itemgetter("requested_at", "request_id"))


def trim_excess_padding(value, max_length):
    return (
        value[:max_length] + value[max_length:].rstrip(" ")
        if max_length and value
        else value
    )


def parse_payload_entries(request):
    try:
        entries = json.loads(request["payload"] or "", parse_float=str, parse_int=str)
    except ValueError:
        return None
    if not isinstance(entries, dict):
        return None
    return {
        key: value if isinstance(value, str | None) else json.dumps(value)
        for key, value in entries.items()
    }


def prevalidate_request(request) -> dict:
    """Run the checks that need no stored data and return the column values the request sets."""
    table_name = request["table_name"]
    verb = request["verb"]
    if table_name not in TABLES_BY_VERB.get(verb, ()):
        raise RequestRejected("unsupported")
    if verb == "delete":
        return {}
    table, values = DATA_TABLES[table_name], {}
    if verb == "insert":
        if (
            table_name in ("cars", "client_records")
            and request[TARGET_KEY_MAPPINGS[table_name]["id"]] is not None
        ):
            raise RequestRejected("id_supplied")
        values = {key.columns[0]: request[key.columns[0]] for key in table.foreign_keys}
    entries = {} if table_name == "cars_dealers" else parse_payload_entries(request)
    if entries is None or None in values.values():
        raise RequestRejected("invalid")
    for column in TABLES_BY_VERB[verb][table_name].split():
        if column in entries or (verb == "insert" and not column.endswith("_at")):
            values[column] = validate_value(table.field(column), entries.get(column))
        elif verb == "insert":
            values[column] = request["requested_at"]
    return values


def validate_value(field, text):
    try:
        value = (
            None
            if text is None
            else trim_excess_padding(
                _parse_value(field.type.typeName(), text), field.max_length
            )
        )
    except ValueError:
        raise RequestRejected("invalid") from None
    if value is None:
        is_invalid = field.required
    else:
        is_invalid = (
            (field.max_length and len(value) > field.max_length)
            or (field.pattern and not re.fullmatch(field.pattern, value))
            or (field.labels and value not in field.labels)
            or (field.non_blank and not value.strip(" "))
            or (field.sign and (value < 0 or (value == 0 and field.sign == "> 0")))
        )
    if is_invalid:
        raise RequestRejected("invalid")
    return value


def _parse_value(type_name, text):
    trimmed = text.strip(" ")

    def matches(pattern):
        return re.fullmatch(pattern, trimmed, re.ASCII)

    if type_name == "string":
        return text
    if type_name == "decimal" and matches(r"-?\d+(\.\d+)?"):
        amount = Decimal(trimmed).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if abs(amount) < 10**10:
            return amount
    if (
        type_name == "integer"
        and matches(r"-?\d+")
        and -(2**31) <= int(trimmed) < 2**31
    ):
        return int(trimmed)
    if type_name == "date" and matches(r"\d{4}-\d\d-\d\d"):
        return date.fromisoformat(trimmed)
    if type_name == "timestamp" and matches(
        r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)"
    ):
        return datetime.fromisoformat(trimmed)
    raise ValueError(text)


class ReferenceDatabase:
    def __init__(self, folder):
        self.tables = {name: landed(folder, name) for name in DATA_TABLES}

    def replay(self, requests) -> dict:
        """Apply each batch and map its ID to (failed request ID, reason), or (None, None)."""
        prevalidated = self._screen_and_number(requests)
        outcomes = {}
        sorted_requests = sorted(requests, key=itemgetter("batch_id", "request_id"))
        for batch_id, batch in groupby(sorted_requests, itemgetter("batch_id")):
            snapshot, outcomes[batch_id] = dict(self.tables), (None, None)
            for request in sorted(
                batch, key=lambda r: isinstance(prevalidated[r["request_id"]], dict)
            ):
                values = prevalidated[request["request_id"]]
                try:
                    if isinstance(values, RequestRejected):
                        raise values
                    getattr(self, request["verb"])(
                        DATA_TABLES[request["table_name"]], request, values
                    )
                except RequestRejected as rejection:
                    self.tables, outcomes[batch_id] = snapshot, (
                        request["request_id"],
                        str(rejection),
                    )
                    break
        return outcomes

    def insert(self, table, request, values):
        row = {
            name: values.get(name, request["requested_at"]) for name in table.columns
        }
        self._check(table, row, set(table.columns))
        if self._find(table.name, {name: row[name] for name in table.key}):
            raise RequestRejected("duplicate")
        self.tables[table.name] = [*self.tables[table.name], row]

    def update(self, table, request, values):
        if table.name in ("media", "photo_albums") and request["car_id"] is not None:
            values = {**values, "car_id": request["car_id"]}
        for old_row in distinct(self._meant(table, request)):
            new_row = {**old_row, **values}
            if (
                "updated_at" in old_row
                and old_row.get("kind", "media_types") == "media_types"
            ):
                new_row["updated_at"] = request["requested_at"]
            changed_columns = {
                name
                for name in values
                if trim_excess_padding(old_row[name], table.field(name).max_length)
                != new_row[name]
            }
            self._check(table, new_row, changed_columns)
            if "car_id" in changed_columns and any(
                rows for _, _, rows in self._children(table, old_row)
            ):
                raise RequestRejected("restricted")
            self.tables[table.name] = [
                new_row if row == old_row else row for row in self.tables[table.name]
            ]

    def delete(self, table, request, values):
        self._remove(table, self._meant(table, request))

    def _remove(self, table, rows_to_delete):
        for row in rows_to_delete:
            for child, key, child_rows in self._children(table, row):
                if child_rows and key.on_delete == "restrict":
                    raise RequestRejected("restricted")
                self._remove(child, child_rows)
        deleted_object_ids = set(map(id, rows_to_delete))
        self.tables[table.name] = [
            row for row in self.tables[table.name] if id(row) not in deleted_object_ids
        ]

    def _check(self, table, row, changed_columns):
        for key in table.foreign_keys:
            parent_key = {
                parent_col: row[child_col]
                for child_col, parent_col in zip(key.columns, key.parent_columns)
            }
            if changed_columns & set(key.columns) and not self._find(
                key.parent, parent_key
            ):
                raise RequestRejected("unknown_reference")
        for key in table.unique_keys:
            max_length = table.field(key.column).max_length
            rows_in_scope = self._find(
                table.name, {name: row[name] for name in key.within}
            )
            existing_values = (
                trim_excess_padding(other[key.column], max_length)
                for other in rows_in_scope
            )
            if key.column in changed_columns and row[key.column] in existing_values:
                raise RequestRejected("duplicate")

    def _children(self, table, row):
        for child in DATA_TABLES.values():
            for key in child.foreign_keys:
                if key.parent == table.name and key.kind == row.get("kind"):
                    filters = {
                        child_col: row[parent_col]
                        for child_col, parent_col in zip(
                            key.columns, key.parent_columns
                        )
                    }
                    yield child, key, self._find(child.name, filters)

    def _meant(self, table, request):
        filters = {
            column: request[source]
            for column, source in TARGET_KEY_MAPPINGS[table.name].items()
        }
        return self._find(table.name, filters)

    def _find(self, table_name, filters):
        rows = self.tables[table_name]
        for column, value in filters.items():
            rows = (
                [row for row in rows if row[column] == value]
                if value is not None
                else []
            )
        return rows

    def _screen_and_number(self, requests):
        auto_increment_tables = ("cars", "client_records", "car_sales")
        last_ids = {
            name: max((row["id"] for row in self.tables[name]), default=0)
            for name in auto_increment_tables
        }
        prevalidated = {}
        for request in requests:
            try:
                values = prevalidate_request(request)
            except RequestRejected as rejection:
                values = rejection
            else:
                if request["verb"] == "insert" and request["table_name"] in last_ids:
                    last_ids[request["table_name"]] += 1
                    values["id"] = last_ids[request["table_name"]]
            prevalidated[request["request_id"]] = values
        return prevalidated
