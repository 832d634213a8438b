"""Small random tables in which everything that may go wrong does so often.

All names, contacts and damaged texts here are made up for the tests. Ids come from tiny ranges, so
rows collide, and one key of each range holds about a third of the rows.
"""

import json
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from tests.support.tables import NEW_YEAR, parse_utc, make_pts, vin

CARS = 90
CLIENTS = 40
DEALERS = 14
FILES = 70
ALBUMS = 25
LOOKUPS = 18

TEXTS = [
    "",
    "  ",
    "\t",
    " Ann ",
    "Анна",
    "x" * 51,
    "y" * 50 + "  ",
    "🚗" * 100,
    'a,"b"\r\n\\N',
]
NAMES = ["Ann", "Anne", "Boris", "Boris" + " " * 300, "z" * 300]
PHONES = [
    "+999000000000",
    "+12345678\n",
    "+012345678",
    "+123456789012345  ",
    "+12345678 ",
]
EMAILS = ["none@unknown.example", "a@b.c", "", " P1@MAIL.TEST ", "p1@mail.test"]
PRICES = ["0", "-0.01", "-500", "0.01", "100", "100", "100", "250.55", "9999999999.99"]
BOUNDARY_DATES = [
    "2024-03-15",
    "2024-09-10T12:00",
    "2024-10-01",
    "2025-01-01",
    "2025-12-01",
    "2025-12-02",
]

# Per payload key: values that pass, and values that are wrong or only just right.
PAYLOAD_VALUES = {
    "model": (["Alpha", "Beta", None], [" ", "m" * 101, "m" * 100 + "  ", 7]),
    "color": (["red", "", None], ["c" * 101, True]),
    "category": (["new", "used"], ["new ", "NEW"]),
    "bodywork": (["suv", None], ["van"]),
    "transmission": (["DSG"], ["dsg"]),
    "engine": (["diesel"], [""]),
    "date_of_production": (
        ["2024-02-29", " 2020-01-01 "],
        ["2023-02-29", "2020-1-1", "2020"],
    ),
    "engine_volume": (["1598", None], ["0", "2147483648", "1.6", "+5", "٣", 1400]),
    "price": (
        ["100", "100.00", "7.005", " 3 "],
        ["-0.004", "-0.005", "1e3", ".5", None, 12.5],
    ),
    "sale_price": (["100", "0.015"], ["9999999999.995", "-1", "NaN", None]),
    "firstname": (["Ann", "Bo"], [" ", None, "f" * 51, "f" * 50 + " "]),
    "lastname": (["Lee", "\t"], ["", None]),
    "email": (["p1@mail.test", None, ""], ["e" * 121]),
    "phone": (["+19990000001", "+19990000002"], [*PHONES, None]),
    "name": (["entry 1", "entry 2", "entry 3", "photo"], [" ", None]),
    "filename": (["a.jpg", None], [""]),
    "storage_key": (["key 1"], [" ", None]),
    **dict.fromkeys(
        ["created_at", "updated_at", "sold_at"],
        (
            ["2025-12-31T23:30:00-05:00", " 2026-01-01T00:00:00Z"],
            [
                None,
                "2026-02-30T10:00:00Z",
                "2026-01-01 10:00:00Z",
                "2026-01-01T24:00:00Z",
            ],
        ),
    ),
}
MALFORMED_PAYLOADS = [
    None,
    "",
    "{",
    "[]",
    "null",
    '"text"',
    '{"price": "1"} x',
    "{'price': '1'}",
]
PROFILE_KEYS = list(PAYLOAD_VALUES)[:8]
TIMESTAMP_COLUMNS = ["created_at", "updated_at"]

# Per kind of request: its weight, its id columns, and its usual and its occasional payload keys.
REQUEST_KINDS = {
    ("cars", "insert"): (6, [], ["vin", "pts"], []),
    ("car_profiles", "insert"): (
        5,
        ["car_id"],
        ["price"],
        PROFILE_KEYS + TIMESTAMP_COLUMNS,
    ),
    ("client_records", "insert"): (
        3,
        [],
        ["firstname", "lastname", "phone"],
        ["email", *TIMESTAMP_COLUMNS],
    ),
    ("car_sales", "insert"): (
        7,
        ["car_id", "client_id", "dealer_id"],
        ["sale_price"],
        ["sold_at"],
    ),
    ("cars_dealers", "insert"): (5, ["car_id", "dealer_id"], [], []),
    ("car_profiles", "update"): (
        9,
        ["car_id"],
        [],
        [*PROFILE_KEYS, *["price"] * 4, "updated_at"],
    ),
    ("client_records", "update"): (
        4,
        ["client_id"],
        [],
        ["firstname", "email", "phone"],
    ),
    ("media", "update"): (6, ["media_id", "car_id"], [], ["filename", "storage_key"]),
    ("photo_albums", "update"): (4, ["album_id", "car_id"], [], ["name"]),
    ("car_links", "update"): (3, ["car_id", "client_id"], [], ["updated_at"]),
    ("lookups", "update"): (3, ["lookup_id"], ["name"], []),
    ("cars", "delete"): (6, ["car_id"], [], []),
    ("car_profiles", "delete"): (4, ["car_id"], [], []),
    ("dealers", "delete"): (1, ["dealer_id"], [], []),
    ("cars_dealers", "delete"): (4, ["car_id", "dealer_id"], [], []),
    ("client_records", "delete"): (2, ["client_id"], [], []),
    ("lookups", "delete"): (2, ["lookup_id"], [], []),
    ("media", "delete"): (3, ["media_id"], [], []),
    ("photo_albums", "delete"): (2, ["album_id"], [], []),
    ("car_sales", "delete"): (0.5, ["car_id"], [], []),
    ("cars_dealers", "DELETE"): (0.5, ["car_id", "dealer_id"], [], []),
}
ID_RANGES = {
    "car_id": CARS,
    "client_id": CLIENTS,
    "dealer_id": DEALERS,
    "media_id": FILES,
    "album_id": ALBUMS,
    "lookup_id": LOOKUPS,
}


def make_edge_case_tables(seed: int, batches: int = 330) -> dict[str, list[dict]]:
    make = _RowFactory(seed)
    files = [make.file(number) for number in range(1, FILES + 1)]
    albums = [make.album(number, files) for number in range(1, ALBUMS + 1)]
    return {
        "cars": [{"id": number, **make.numbers()} for number in range(1, CARS + 1)],
        "car_profiles": [
            make.profile(car) for car in range(1, CARS + 3) if car % 5 < 3
        ],
        "dealers": [make.dealer(number) for number in range(1, DEALERS + 1)],
        "cars_dealers": make.repeating(
            make.ids("car_id", "dealer_id") for _ in range(170)
        ),
        "client_records": [make.client(number) for number in range(1, CLIENTS + 1)],
        "car_sales": make.repeating(make.sale(2**33 + number) for number in range(60)),
        "lookups": [make.lookup(number) for number in range(1, LOOKUPS + 1)],
        "car_links": make.repeating(make.link() for _ in range(1100)),
        "media": make.repeating(files),
        "photo_albums": albums,
        "album_media": make.repeating(make.entry(albums, files) for _ in range(45)),
        "write_requests": make.repeating(make.requests(batches)),
    }


class _RowFactory(Random):
    def mostly(self, usual, odd=(), chance=0.12):
        return self.choice([*odd, None]) if self.random() < chance else usual

    def id(self, highest):
        return 1 if self.random() < 0.3 else self.randint(1, highest + 2)

    def ids(self, *columns):
        return {column: self.id(ID_RANGES[column]) for column in columns}

    def instant(self):
        step = self.choice([timedelta(hours=8), timedelta(days=30), timedelta(0)])
        jitter = timedelta(microseconds=self.choice([-1, 0, 0, 1]))
        return self.mostly(
            parse_utc(self.choice(BOUNDARY_DATES))
            + self.randint(-3, 3) * step
            + jitter,
            (),
            0.05,
        )

    def stamps(self):
        return {name: self.instant() for name in TIMESTAMP_COLUMNS}

    def price(self):
        return self.mostly(
            Decimal(self.choice([*PRICES, *self.sample(range(900), 9)])), (), 0.06
        )

    def repeating(self, rows):
        rows = list(rows)
        rows += self.choices(rows, k=len(rows) // 6)
        self.shuffle(rows)
        return rows

    def numbers(self):
        number = vin(self.randint(1, 4 * CARS))
        title = make_pts(self.randint(1, 4 * CARS))
        return {
            "vin": self.mostly(
                number, [number.lower(), f"{number}  ", f"{number}\n", "UNKNOWN"]
            ),
            "pts": self.mostly(
                title, [f" {title}", f"{title} ", f"{title}0  ", title[1:]]
            ),
        }

    def phone(self):
        return self.mostly(f"+1999000{self.randint(1, 50):04}", PHONES)

    def email(self):
        return self.mostly(f"p{self.randint(1, 60)}@mail.test", EMAILS, 0.2)

    def profile(self, car):
        built = date(2020, 1, 1) + timedelta(self.choice([0, 1, 180, 181, 360]))
        return {
            "car_id": car,
            "model": self.mostly(
                self.choice(["Alpha", "Alpha", "Beta", "alpha"]), TEXTS, 0.2
            ),
            "date_of_production": self.mostly(
                built, [date(1, 1, 1), date(9999, 12, 31)]
            ),
            "category": self.mostly(self.choice(["new", "used"]), ["New"]),
            "color": self.mostly("red", TEXTS, 0.6),
            "bodywork": self.mostly(self.choice(["suv", "coupe"]), ["suv "]),
            "price": self.price(),
            "transmission": self.mostly("DSG", ["dsg"]),
            "engine": self.mostly("petrol", ["coal"]),
            "engine_volume": self.mostly(1598, [0, -1, 2**31 - 1]),
            **self.stamps(),
        }

    def dealer(self, number):
        return {
            "dealer_id": number,
            "dealer_name": self.mostly(f"Dealer {self.randint(1, 30)}", TEXTS),
            "dealer_showroom_address": self.mostly("1 High Street", TEXTS),
            "dealer_phone": self.phone(),
            "dealer_email": self.email(),
        }

    def client(self, number):
        return {
            "id": number,
            "firstname": self.mostly("Ann", NAMES + TEXTS, 0.3),
            "lastname": self.mostly("Lee", NAMES + TEXTS, 0.3),
            "email": self.email(),
            "phone": self.phone(),
            **self.stamps(),
        }

    def sale(self, number):
        return {
            "id": number,
            "car_id": self.mostly(self.id(CARS), (), 0.05),
            "client_id": self.mostly(self.id(CLIENTS), (), 0.05),
            "dealer_id": self.mostly(self.id(DEALERS // 3), [DEALERS + 1]),
            "sale_price": self.price(),
            "sold_at": self.instant(),
            "recorded_at": self.instant() or NEW_YEAR,
        }

    def lookup(self, number):
        kind = (
            ["features", "services", "media_types"][number % 3]
            if number < LOOKUPS
            else "colors"
        )
        name = (
            "photo"
            if number < 4
            else self.mostly(f"entry {self.randint(1, 9)}", TEXTS, 0.2)
        )
        return {"id": number, "kind": kind, "name": name, **self.stamps()}

    def link(self):
        ranges = {
            "service_id": LOOKUPS,
            "feature_id": LOOKUPS,
            "client_id": 8 * CLIENTS,
        }
        columns = self.sample(list(ranges), self.choice([1] * 12 + [0, 2]))
        others = {column: self.randint(1, ranges[column] + 1) for column in columns}
        return {**self.ids("car_id"), **others, **self.stamps()}

    def file(self, number):
        return {
            "id": number,
            "media_type_id": self.mostly(2, [1, 5, 8, 11, 99], 0.2),
            "car_id": self.mostly(self.id(CARS), (), 0.05),
            "storage_key": self.mostly(f"key {self.randint(1, FILES)}", TEXTS),
            "filename": self.mostly("a.jpg", TEXTS),
            **self.stamps(),
        }

    def album(self, number, files):
        name = self.mostly("Front", NAMES + TEXTS, 0.3)
        return {"id": number, "name": name, "car_id": self.choice(files)["car_id"]}

    def entry(self, albums, files):
        album = self.choice(albums)
        file = self.choice(
            [file for file in files if file["car_id"] == album["car_id"]]
        )
        sound = {
            "album_id": album["id"],
            "car_id": album["car_id"] or 1,
            "media_id": file["id"],
        }
        return {**sound, **self.ids(*self.sample(list(sound), self.random() < 0.3))}

    def requests(self, batches):
        kinds = list(REQUEST_KINDS)
        weights = [spec[0] for spec in REQUEST_KINDS.values()]
        number = 0
        for batch in range(1, batches + 1):
            (usual_kind,) = self.choices(kinds, weights)
            for _ in range(self.choice([1, 1, 1, 2, 3])):
                number += 1
                kind = usual_kind if self.random() < 0.8 else self.choice(kinds)
                yield {"request_id": number, "batch_id": batch, **self.request(*kind)}

    def request(self, table_name, verb):
        _, columns, usual, occasional = REQUEST_KINDS[table_name, verb]
        ids = {
            name: self.mostly(value, (), 0.04)
            for name, value in self.ids(*columns).items()
        }
        stray_ids = self.ids("car_id", "client_id") if self.random() < 0.08 else {}
        keys = usual + [key for key in occasional if self.random() < 0.3]
        payload = json.dumps({key: self.payload_value(key) for key in keys})
        return {
            "requested_at": NEW_YEAR + timedelta(hours=self.randint(0, 40)),
            "table_name": table_name,
            "verb": verb,
            **stray_ids,
            **ids,
            "payload": self.mostly(payload, MALFORMED_PAYLOADS, 0.06),
        }

    def payload_value(self, key):
        if key in ("vin", "pts"):
            return self.numbers()[key]
        usual, odd = PAYLOAD_VALUES[key]
        return self.choice(odd if self.random() < 0.15 else usual)
