"""Generate many small dealerships, each with mixed request batches that conflict on a few rows.

All names and numbers are synthetic. Payloads are valid so that every outcome depends on the state
left by earlier requests.
"""

from collections import defaultdict
from itertools import count
from random import Random

from tests.support.awkward import REQUEST_KINDS
from tests.support.tables import make_pts, request, vin

KINDS = [kind for kind, (weight, *_) in REQUEST_KINDS.items() if weight >= 1]


def make_high_conflict_tables(
    seed: int, dealerships: int = 60
) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = defaultdict(list)
    request_ids = count(1)
    batch_ids = count(1)
    for first_id in range(0, 10 * dealerships, 10):
        ids = range(first_id, first_id + 3)
        for name, rows in _make_initial_rows(rng, ids).items():
            tables[name] += rows
        for _, batch_id in zip(range(14), batch_ids):
            for _ in range(rng.choice([1, 1, 2, 3, 4])):
                tables["write_requests"].append(
                    _make_request(rng, ids, next(request_ids), batch_id)
                )
    return tables


def _make_initial_rows(rng, ids):
    def sample_id():
        return rng.choice(ids[:2])

    kinds = ["media_types", "media_types", "services"]
    return {
        "cars": [
            {"id": n, "vin": vin(rng.choice(ids)), "pts": make_pts(n)} for n in ids
        ],
        "dealers": [{"dealer_id": n} for n in ids[:2]],
        "client_records": [{"id": n} for n in ids],
        "lookups": [
            {"id": n, "kind": rng.choice(kinds), "name": f"n{sample_id()}"} for n in ids
        ],
        "car_profiles": [{"car_id": sample_id()}],
        "cars_dealers": [
            {"car_id": sample_id(), "dealer_id": sample_id()} for _ in ids
        ],
        "car_links": [
            {"car_id": sample_id(), column: sample_id()}
            for column in ("service_id", "client_id")
        ],
        "media": [
            {"id": n, "car_id": sample_id(), "media_type_id": rng.choice(ids)}
            for n in ids
        ],
        "photo_albums": [{"id": n, "car_id": sample_id()} for n in ids[:2]],
        "album_media": [
            {"album_id": sample_id(), "car_id": sample_id(), "media_id": n} for n in ids
        ],
    }


def _make_request(rng, ids, request_id, batch_id):
    table_name, verb = rng.choice(KINDS)
    payload = {
        "vin": vin(rng.choice(ids)),
        "pts": make_pts(rng.choice(ids) + 2),
        "name": f"n{rng.choice(ids)}",
        "phone": "+19990000001",
        **dict.fromkeys(
            ["price", "sale_price", "firstname", "lastname"], str(request_id)
        ),
    }
    foreign_keys = {
        column: rng.choice(ids) for column in REQUEST_KINDS[table_name, verb][1]
    }
    return request(
        request_id, verb, table_name, payload, batch_id=batch_id, **foreign_keys
    )
