"""A naive reference database for linked requests, and a generator of conflicting requests.

All names and numbers are synthetic test data.
"""

from collections import defaultdict
from itertools import count, groupby
from operator import itemgetter
from random import Random

from forecourt.schema.tables import DATA_TABLES, ID, LOOKUP_KINDS
from tests.support.crowded import make_high_conflict_tables
from tests.support.one_by_one import (
    RequestRejected,
    trim_excess_padding,
    parse_payload_entries,
    validate_value,
)
from tests.support.tables import (
    parse_utc,
    distinct,
    landed,
    make_pts,
    request,
    sale,
    vin,
)

ENTITY_TABLES = {
    "car": "cars",
    "client": "client_records",
    "dealer": "dealers",
    "media": "media",
    "album": "photo_albums",
    "lookup": "lookups",
}
NO_SUCH_ROW = object()


class LinkedDatabase:
    """Applies linked requests sequentially. ``new_ids`` maps insert request IDs to new row IDs."""

    def __init__(self, folder, new_ids=None):
        self.tables = {name: distinct(landed(folder, name)) for name in DATA_TABLES}
        self.new_ids = new_ids or {}
        self.generated = {}
        self.deleted = 0

    def replay(self, requests) -> list[tuple]:
        """Apply each batch and return its (ID, status, failed request ID, deleted row count)."""
        sorted_requests = sorted(
            distinct(requests), key=itemgetter("batch_id", "request_id")
        )
        return [
            (batch_id, *self.run(batch))
            for batch_id, batch in groupby(sorted_requests, itemgetter("batch_id"))
        ]

    def run(self, batch) -> tuple:
        snapshot, self.deleted = (dict(self.tables), dict(self.generated)), 0
        for req in batch:
            try:
                if req["table_name"] not in DATA_TABLES or req["verb"] not in VERBS:
                    raise RequestRejected("invalid")
                getattr(self, req["verb"])(
                    DATA_TABLES[req["table_name"]], self.resolved(req)
                )
            except RequestRejected as rejection:
                self.tables, self.generated = snapshot
                return str(rejection), req["request_id"], 0
        return "applied", None, self.deleted

    def insert(self, table, req):
        supplied_ids = [
            req[f"{entity}_id"]
            for entity, name in ENTITY_TABLES.items()
            if name == table.name
        ]
        link_target_ids = [req["client_id"], req["lookup_id"]]
        if supplied_ids not in ([], [None]) or (
            table.name == "car_links" and link_target_ids == [None, None]
        ):
            raise RequestRejected("invalid")
        row = {name: req.get(name) for name in table.columns}
        entries = self._entries(table, req)
        if table.generated_id:
            row[table.id_column] = self.new_ids[req["request_id"]]
        for field in table.fields:
            if field.type == ID:
                if field.required and row[field.name] is None:
                    raise RequestRejected("invalid")
            elif self._has(row, field.name):
                if field.name == "recorded_at" or field.defaults_to_now > (
                    field.name in entries
                ):
                    row[field.name] = req["requested_at"]
                else:
                    row[field.name] = validate_value(field, entries.get(field.name))
        if row.get("kind", LOOKUP_KINDS[0]) not in LOOKUP_KINDS:
            raise RequestRejected("invalid")
        if table.name == "car_links" and all(
            row[name] is None for name in table.key[1:]
        ):
            raise RequestRejected("unknown_reference")
        self._check(table, None, row, row)
        if any(
            all(existing[name] == row[name] for name in table.key)
            for existing in self._near(table, row)
        ):
            raise RequestRejected("duplicate")
        self.tables[table.name] = [*self.tables[table.name], row]
        self.generated[table.name, req["request_id"]] = row[table.id_column]

    def update(self, table, req):
        for old_row in self.meant(table, req):
            entries, immutable_columns = self._entries(table, req), (
                "kind",
                "created_at",
                "recorded_at",
            )
            updates = {
                field.name: validate_value(field, entries[field.name])
                for field in table.fields
                if field.name in entries.keys() - {*immutable_columns, "updated_at"}
                and field.type != ID
            }
            if table.name in ("media", "photo_albums") and req["car_id"] is not None:
                updates["car_id"] = req["car_id"]
            if "updated_at" in old_row and self._has(old_row, "updated_at"):
                updates["updated_at"] = req["requested_at"]
            new_row = {**old_row, **updates}
            self._check(table, old_row, new_row, updates)
            if new_row.get("car_id") != old_row.get("car_id"):
                if any(rows for _, _, rows in self._children(table, old_row)):
                    raise RequestRejected("restricted")
            rows = self.tables[table.name]
            self.tables[table.name] = [
                new_row if row is old_row else row for row in rows
            ]

    def delete(self, table, req):
        self._remove(table, self.meant(table, req))

    def meant(self, table, req):
        id_columns = [
            f"{entity}_id"
            for entity, name in ENTITY_TABLES.items()
            if name == table.name
        ]
        if id_columns:
            return self._find(table.name, {table.id_column: req[id_columns[0]]})
        key_columns = ["car_id"] if table.name == "car_sales" else table.key
        if table.name == "car_links":
            link_columns = [name for name in table.key[1:] if req[name] is not None]
            key_columns = ["car_id", *(link_columns or ["client_id"])]
        return self._find(table.name, {name: req[name] for name in key_columns})

    def resolved(self, req):
        req = dict(req)
        for entity, name in ENTITY_TABLES.items():
            if (ref := req.get(f"{entity}_ref")) is not None:
                req[f"{entity}_id"] = self.generated.get((name, ref), NO_SUCH_ROW)
        for link_column, kind in (
            ("service_id", "services"),
            ("feature_id", "features"),
        ):
            matching_lookups = self._find(
                "lookups", {"id": req["lookup_id"], "kind": kind}
            )
            req[link_column] = (
                req["lookup_id"]
                if matching_lookups and req["client_id"] is None
                else None
            )
        return {**req, "media_type_id": req["lookup_id"]}

    def _entries(self, table, req):
        entries = (
            {}
            if table.name in ("cars_dealers", "album_media")
            else parse_payload_entries(req)
        )
        if entries is None:
            raise RequestRejected("invalid")
        return entries

    def _has(self, row, column):
        """Return whether the column applies to this row's subtype in a polymorphic table."""
        if column not in ("created_at", "updated_at"):
            return True
        if "service_id" in row:
            is_service_timestamp = (
                column == "created_at" and row["service_id"] is not None
            )
            return is_service_timestamp or row["client_id"] is not None
        return row.get("kind", "media_types") == "media_types"

    def _check(self, table, old_row, row, written_values):
        for key in table.foreign_keys:
            if key.columns[0] in written_values and row[key.columns[0]] is not None:
                parent_key = dict(
                    zip(key.parent_columns, (row[name] for name in key.columns))
                )
                if not self._find(
                    key.parent,
                    {**parent_key, "kind": key.kind} if key.kind else parent_key,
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
                if other is not old_row
            )
            if key.column in written_values and row[key.column] in existing_values:
                raise RequestRejected("duplicate")

    def _remove(self, table, rows_to_delete):
        for row in rows_to_delete:
            for child, key, child_rows in self._children(table, row):
                if child_rows and key.on_delete == "restrict":
                    raise RequestRejected("restricted")
                self._remove(child, child_rows)
        if deleted_object_ids := set(map(id, rows_to_delete)):
            child_rows = self.tables[table.name]
            self.tables[table.name] = [
                row for row in child_rows if id(row) not in deleted_object_ids
            ]
            self.deleted += len(deleted_object_ids)

    def _children(self, table, row):
        for child in DATA_TABLES.values():
            for key in child.foreign_keys:
                if key.parent == table.name and key.kind == row.get("kind"):
                    filters = dict(
                        zip(key.columns, (row[name] for name in key.parent_columns))
                    )
                    yield child, key, self._find(child.name, filters)

    def _near(self, table, row):
        return self._find(table.name, {table.key[0]: row[table.key[0]]})

    def _find(self, table_name, filters):
        rows = self.tables[table_name]
        for column, value in filters.items():
            rows = (
                [row for row in rows if row[column] == value]
                if value is not None
                else []
            )
        return rows


VERBS = ("insert", "update", "delete")


def make_high_conflict_linked_tables(
    seed: int, dealerships: int = 150
) -> dict[str, list[dict]]:
    """Generate small dealerships with requests covering every table and verb, by ID and by ref."""
    rng = Random(seed)
    request_ids = count(1)
    batch_ids = count(1)
    tables = make_high_conflict_tables(seed, dealerships)
    for first_id in range(0, 10 * dealerships, 10):
        ids, inserts_by_table = range(first_id, first_id + 3), defaultdict(list)
        for record_id in ids[: rng.choice([0, 0, 2])]:
            parent_ids = {
                f"{entity}_id": rng.choice(ids[:2])
                for entity in ("car", "client", "dealer")
            }
            tables["car_sales"] += [sale(record_id, **parent_ids)] * 2
        for day in ("2025-01-01", "2025-01-02"):
            link_columns = rng.sample(
                ["service_id", "feature_id", "client_id"], rng.choice([1, 2])
            )
            link = {name: rng.choice(ids[:2]) for name in ("car_id", *link_columns)}
            tables["car_links"].append({**link, "updated_at": parse_utc(day)})
        weighted_tables = rng.sample(list(DATA_TABLES), 3) * 3 + list(DATA_TABLES)
        for _, batch_id in zip(range(16), batch_ids):
            for _, record_id in zip(range(rng.choice([1, 1, 2, 3])), request_ids):
                name, verb = rng.choice(weighted_tables), rng.choice(["insert", *VERBS])
                if verb == "insert":
                    inserts_by_table[name].append(record_id)
                columns = _make_references(
                    rng, ids, inserts_by_table, name if verb == "insert" else None
                )
                payload = _make_payload(rng, ids, record_id)
                req = request(
                    record_id, verb, name, payload, batch_id=batch_id, **columns
                )
                tables["linked_requests"] += [req] * rng.choice([1, 1, 1, 2])
    return tables


def _make_references(rng, ids, inserts_by_table, insert_table):
    columns = {}
    for entity, name in ENTITY_TABLES.items():
        if rng.random() < {insert_table: 0.03}.get(
            name, 0.7 if entity == "client" else 0.96
        ):
            if inserts_by_table[name] and rng.random() < 0.4:
                columns[f"{entity}_ref"] = rng.choice(inserts_by_table[name]) + (
                    rng.random() < 0.1
                )
            else:
                columns[f"{entity}_id"] = rng.choice([*ids[:2], *ids[:2], ids[2]])
    return columns


def _make_payload(rng, ids, request_id):
    payload = {
        "vin": vin(rng.choice(ids) + 2),
        "pts": make_pts(rng.choice(ids) + 2),
        "kind": rng.choice(LOOKUP_KINDS),
        "dealer_email": "desk@mail.test",
        **dict.fromkeys(["name", "dealer_name"], f"n{rng.choice(ids)}"),
        **dict.fromkeys(["phone", "dealer_phone"], "+19990000001"),
        **dict.fromkeys(
            ["price", "sale_price", "firstname", "lastname"], str(request_id)
        ),
        **dict.fromkeys(["storage_key", "dealer_showroom_address"], str(request_id)),
        rng.choice(["created_at", "sold_at"]): "2026-01-01T00:00:00Z"
        * (rng.random() < 0.9),
    }
    sampled_payload = {
        key: value for key, value in payload.items() if rng.random() < 0.93
    }
    return sampled_payload if rng.random() < 0.88 else "{"
