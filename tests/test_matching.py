import re
from collections import Counter
from functools import partial
from math import comb
from random import Random

from forecourt.plans import matching
from tests.support.tables import (
    parse_utc,
    write_landing_tables,
    landed,
    make_pts,
    sale,
    to_tuples,
    vin,
)


def get_valid_identifiers(car):
    for column, pattern in (("vin", b"[A-HJ-NPR-Z0-9]{17}"), ("pts", b"[0-9]{15}")):
        identifier = (car[column] or "").strip(" \t\r\n").encode().upper()
        if re.fullmatch(pattern, identifier):
            yield column, identifier.decode()


def test_matches_duplicates_but_not_relatives_or_namesakes(spark, tmp_path):
    # Synthetic records. The first field of each row is the expected person ID.
    home_phone = "+19990000001"
    placeholder_phone = "+999000000000"
    people = [
        (1, "Mikhail", "Petrov", home_phone, None),
        (1, "Михаил", "Петров", "1 (999) 000-0001", "m@mail.test"),
        (1, "Mihaíl", "Pertov", "+19990000003", " M@MAIL.TEST"),
        (1, "PETROV", "MIKHAIL", "+19990000003", None),
        (1, "Mikail", "Petrov", "+19990000005", None),
        (6, "Daniel", "Petrov", home_phone, None),
        (7, "Daniela", "Petrov", home_phone, None),
        (8, "Tim", "Petrov", home_phone, None),
        (9, "Tom", "Petrov", home_phone, None),
        (10, "Mikhail", "Petrov", placeholder_phone, "none@unknown.example"),
        (11, "Mikhail", "Petrov", placeholder_phone, "none@unknown.example"),
        (12, None, "Petrov", home_phone, None),
        (13, " ", "Petrov", home_phone, None),
    ]
    columns = ("firstname", "lastname", "phone", "email")
    folder = write_landing_tables(
        tmp_path,
        client_records=[
            {"id": n, **dict(zip(columns, row[1:]))} for n, row in enumerate(people, 1)
        ],
        car_links=[{"car_id": 7, "client_id": client_id} for client_id in (4, 5, 6)],
    )
    rows = sorted(to_tuples(matching.match_duplicate_clients(spark, folder)))
    assert [row[1] for row in rows] == [person[0] for person in people]
    assert [row[2] for row in rows] == [5] * 5 + [1] * 8


def make_client_record(number, given, family, phone, **extra_fields):
    names = {"firstname": given, "lastname": family}
    return {"id": number, **names, "phone": f"+1999{phone:07}", **extra_fields}


def test_relatives_with_names_one_edit_apart_are_not_merged(spark, tmp_path):
    # Synthetic records. Only the spellings of Boris share a second identifier.
    names = [
        (given, "Petrova") for given in "Maria Marina Marta Alina Arina Sasha".split()
    ]
    rows = [
        make_client_record(n, *name, phone=1)
        for n, name in enumerate([*names, ("Sasha", "Petrov")], 1)
    ]
    shared_fields = {"family": "Petrov", "phone": 1, "email": "b@mail.test"}
    rows += [
        make_client_record(8, "Boris", **shared_fields),
        make_client_record(9, "Borys", **shared_fields),
        make_client_record(10, "Bris", **shared_fields),
    ]
    matches_df = matching.match_duplicate_clients(
        spark, write_landing_tables(tmp_path, client_records=rows)
    )
    assert [row[1] for row in sorted(to_tuples(matches_df))] == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        8,
        8,
    ]


GIVEN_NAMES = "Maria Marina Marta Alina Arina Irina Daniel Daniela Anton Anatol".split()


def with_a_slip(random, name):
    position = random.randrange(1, len(name) - 1)
    typos = [
        name[position + 1],
        "q" + name[position + 1],
        name[position + 1] + name[position],
    ]
    return name[:position] + random.choice(typos) + name[position + 2 :]


def test_precision_and_recall_on_generated_households(spark, tmp_path):
    # Synthetic records. Every household shares a phone and a family name; some also share an email.
    random, rows, true_labels = Random(2), [], []
    add_typo = partial(with_a_slip, random)
    for household_id in range(300):
        family = "".join(random.choices("bcdfglmnprstaeou", k=8))
        email = f"{household_id}@mail.test" if household_id % 3 == 0 else None
        for given in random.sample(GIVEN_NAMES, 3):
            spellings = [
                (given, family),
                (add_typo(given), family),
                (given, add_typo(family)),
            ]
            for name in spellings[:1] + random.sample(spellings, random.random() < 0.2):
                rows.append(
                    make_client_record(
                        len(rows), *name, phone=household_id, email=email
                    )
                )
                true_labels.append((household_id, given))

    matches_df = matching.match_duplicate_clients(
        spark, write_landing_tables(tmp_path, client_records=rows)
    )
    predicted_labels = [person_id for _, person_id, _ in sorted(to_tuples(matches_df))]

    def count_pairs(labels):
        return sum(comb(size, 2) for size in Counter(labels).values())

    assert count_pairs(zip(predicted_labels, true_labels)) >= 0.98 * count_pairs(
        predicted_labels
    )
    assert count_pairs(zip(predicted_labels, true_labels)) >= 0.85 * count_pairs(
        true_labels
    )


def test_desk_records_match_existing_clients_or_each_other(spark, tmp_path):
    # Synthetic records.
    folder = write_landing_tables(
        tmp_path,
        client_records=[make_client_record(2, "Anna", "Orlova", phone=1)],
        car_links=[{"car_id": 7, "client_id": 2}],
        desk_clients=[
            make_client_record(1, "Анна", "Орлова", phone=2, car_id=7),
            make_client_record(2, "Anna", "Orlova", phone=3),
            make_client_record(3, "Oleg", "Orlov", phone=1),
            make_client_record(4, "OLEG ", "Olrov", phone=1),
        ],
    )
    matches = sorted(to_tuples(matching.match_desk_clients(spark, folder)))
    assert matches == [(1, 2, 1), (2, None, 2), (3, None, 3), (4, None, 3)]


def test_precision_and_recall_on_desk_records(spark, tmp_path):
    # Synthetic desk records: one returning client, one relative and one namesake per household.
    random, clients, desk_records, expected_ids = Random(3), [], [], []
    for household_id in range(400):
        family = "".join(random.choices("bcdfglmnprstaeou", k=8))
        given, non_returning_given, relative_given = random.sample(GIVEN_NAMES, 3)
        clients += [
            make_client_record(
                2 * household_id,
                given,
                family,
                household_id,
                email=f"{household_id}@mail.test",
            )
        ]
        clients += [
            make_client_record(
                2 * household_id + 1, non_returning_given, family, household_id
            )
        ]
        returning_variants = [
            (given, family, household_id, {}),
            (f" {given.upper()}", family, household_id, {"car_id": household_id}),
            (given, with_a_slip(random, family), household_id, {}),
            (
                with_a_slip(random, given),
                family,
                household_id,
                {"email": f"{household_id}@mail.test"},
            ),
            (given, family, 1_000 + household_id, {"car_id": household_id}),
            (
                given,
                family,
                1_000 + household_id,
                {"email": f"{household_id}@mail.test"},
            ),
        ]
        non_matches = [
            (relative_given, family, household_id, {}),
            (given, family, 2_000 + household_id, {}),
        ]
        for *fields, extra_fields in [random.choice(returning_variants), *non_matches]:
            desk_records.append(
                make_client_record(len(desk_records), *fields, **extra_fields)
            )
        expected_ids += [2 * household_id, None, None]

    links = [
        {"car_id": household_id, "client_id": 2 * household_id}
        for household_id in range(400)
    ]
    folder = write_landing_tables(
        tmp_path, client_records=clients, desk_clients=desk_records, car_links=links
    )
    matched_ids = [
        client_id
        for _, client_id, _ in sorted(
            to_tuples(matching.match_desk_clients(spark, folder))
        )
    ]
    is_correct = [
        actual == expected
        for actual, expected in zip(matched_ids, expected_ids)
        if actual is not None
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) and sum(is_correct) >= 0.95 * 400


def test_matching_keeps_every_client(spark, folder):
    rows = to_tuples(matching.match_duplicate_clients(spark, folder))
    assert sorted(row[0] for row in rows) == sorted(
        row["id"] for row in landed(folder, "client_records")
    )
    cluster_sizes = Counter(person_id for _, person_id, _ in rows)
    assert all(
        person_id <= client_id and count == cluster_sizes[person_id]
        for client_id, person_id, count in rows
    )
