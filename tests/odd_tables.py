"""Generate small test tables in which nearly every row covers an edge case.

All people, contact details and malformed text are synthetic test data.
"""

import json
from datetime import date, datetime, timedelta
from itertools import pairwise
from random import Random

TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    " a ",
    "b",
    "NULL",
    "x,y",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "\\",
    "#1",
    "é",
    "😀",
]
AGES = [
    None,
    "53",
    "053",
    " 53",
    "53.0",
    "",
    "+7",
    "-0",
    "unknown",
    "2147483648",
    "\t5",
    "٥",
]
YEARS = [
    None,
    "1950",
    "1950",
    "2001",
    " +1892 ",
    "02006",
    "1987.0",
    "",
    "3000000000",
    "1e3",
]
DATES = [
    None,
    "1892-10-28",
    "7/15/1902",
    " 1950-3-9 ",
    "0001-01-01",
    "1582-10-10",
    "02/29/2000",
    "2024-01-31",
]
BAD_DATES = [
    "2/30/1961",
    "1900-02-29",
    "1974",
    "",
    "25/11/1988",
    "0000-01-01",
    "2020-01-01T00",
    "2020-01-01\n",
]
EXISTING_ITEM_NAMES = [
    "",
    " ",
    "Caper",
    "caper",
    "Caper ",
    "\tFable",
    "Fable",
    "Road  Story",
    "Road\xa0Story",
    "É",
    "é",
]
STAGED_ITEM_NAMES = [*EXISTING_ITEM_NAMES, "New", "😀", "～", 'The "Kid"', "g" * 50]
STATUSES = [
    None,
    "rented",
    "rented",
    "returned",
    "returned",
    "late",
    "late",
    "lost",
    "Late",
    "",
    "late" + " " * 20,
]
BIGINT_VALUE = 5_000_000_000


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = Random(seed)
    return {
        **_make_catalog_tables(rng),
        **_make_rental_tables(rng),
        **_make_customer_tables(rng),
        "csv_records": _make_csv_records(rng),
    }


def _make_catalog_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def make_delimited_list() -> str | None:
        items = rng.choices(
            [*STAGED_ITEM_NAMES, "g" * 51, "d" * 101],
            [4] * len(STAGED_ITEM_NAMES) + [1, 1],
            k=rng.randint(0, 4),
        )
        return choice([None, *[choice([",", ", "]).join(items)] * 8])

    def make_staging_row(movie_id: int | None) -> tuple:
        title = choice([*TEXTS, "t" * 255 + "  ", "t" * 256, "😀" * 255])
        leading_fields = (
            movie_id,
            title,
            choice(YEARS[:6] * 3 + YEARS),
            choice(TEXTS),
            choice(TEXTS),
            make_delimited_list(),
        )
        trailing_fields = (
            make_delimited_list(),
            *rng.choices(TEXTS, k=4),
            make_delimited_list(),
            make_delimited_list(),
            *rng.choices(TEXTS, k=3),
        )
        return (*leading_fields, choice(DATES * 5 + BAD_DATES), *trailing_fields)

    movie_ids = [-1, 0, *range(1, 40), BIGINT_VALUE]
    staging_rows = [
        make_staging_row(movie_id)
        for movie_id in [
            *range(15, 90),
            -1,
            BIGINT_VALUE,
            BIGINT_VALUE + 1,
            None,
            None,
            20,
            70,
            *[95] * 12,
        ]
    ]

    def make_bridge_rows(item_count: int) -> list[tuple]:
        return sorted(
            {
                (choice([*movie_ids, 50, 999]), rng.randint(1, item_count + 1))
                for _ in range(90)
            }
        )

    return {
        "staging_movie": staging_rows + staging_rows[-16:-10],
        "movie": [
            (
                movie_id,
                choice([*TEXTS[1:], "t" * 255 + " "]),
                choice([None, 1900, 1930]),
                choice(TEXTS),
                choice(TEXTS),
            )
            + (choice([None, date(1, 1, 1), date(1582, 10, 10), date(1892, 10, 28)]),)
            for movie_id in movie_ids
        ],
        "genre": list(enumerate(EXISTING_ITEM_NAMES, start=1)),
        "director": list(
            enumerate(
                EXISTING_ITEM_NAMES + EXISTING_ITEM_NAMES[:4] + ["Caper"], start=1
            )
        ),
        "movie_genre": make_bridge_rows(len(EXISTING_ITEM_NAMES)),
        "movie_director": make_bridge_rows(len(EXISTING_ITEM_NAMES) + 5),
    }


def _make_rental_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    emails = [
        None,
        "",
        " ",
        "a@x.example",
        " A@x.example",
        "e" * 100,
        "e" * 100 + " ",
        "e" * 101,
        "1",
    ]
    phones = [
        None,
        "",
        "+999 000 000 0000",
        " +999 000 000 0000",
        "1",
        " 1",
        "2",
        "9" * 21,
        "3" + " " * 25,
    ]
    customers = [
        (
            customer_id,
            choice([*TEXTS, "n" * 100 + " ", "n" * 101]),
            choice(["F", "F", None, "Male" + " " * 9, "Rather not say"]),
        )
        + (
            choice([None, 53, 20, -1]),
            choice(phones + [None] * 25),
            choice(emails + [f"{customer_id}@x.example"] * 20),
        )
        for customer_id in [*range(40), BIGINT_VALUE]
    ]
    # Transitive duplicates of one customer, with shuffled IDs. Consecutive rows alternately share a phone or an email.
    duplicate_ids = rng.sample(range(100, 160), 60)
    customers += [
        (customer_id, "Again", "F", 30, f"p{i // 2}", f"{(i + 1) // 2}@y.example")
        for i, customer_id in enumerate(duplicate_ids)
    ]

    def make_date() -> date | None:
        return choice(
            [
                None,
                date(2026, 1, 1),
                *[date(2025, 7, 1) + timedelta(rng.randrange(200))] * 14,
            ]
        )

    rentals = [
        (
            rental_id,
            choice([None, 999, BIGINT_VALUE, *[1] * 15, *range(40)]),
            choice([None, 999, BIGINT_VALUE, *[16] * 25, *range(90)]),
        )
        + (make_date(), make_date(), choice([None, make_date()]), choice(STATUSES))
        for rental_id in [*range(1, 600), BIGINT_VALUE]
    ]
    return {
        "rental_customer": customers,
        "movie_rental": rentals + rentals[::17] + [rentals[3]] * 200,
    }


def _make_customer_details(rng: Random) -> tuple:
    name = rng.choice([*TEXTS, "n" * 100 + " ", "n" * 101])
    return (name, *rng.choices([None, "", "a", "b"], k=5), rng.choice(AGES))


def _make_customer_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    profiles = [_make_customer_details(rng) for _ in range(5)] + [(None,) * 7]
    existing_rows = [
        (n, *choice([choice(profiles), _make_customer_details(rng)]))
        for n in [*range(-2, 40), BIGINT_VALUE, *[None] * 15]
    ]
    existing_rows += [(None, *profiles[0])] * 12

    feed = []
    for batch_id in (7, -1, 2, 3, 4, 9, 100, 5):
        ids = [
            *rng.sample(range(50), 20),
            None,
            None,
            None,
            *([8, 8] if batch_id == 3 else []),
        ]
        feed += [
            (batch_id, choice(["upsert", "upsert", "delete"]), n, *choice(profiles))
            for n in ids
        ]
    feed += [(4, None, 60, *profiles[0]), (9, "UPSERT", None, *profiles[0])]
    change_ids = rng.sample(range(10 * len(feed)), len(feed))

    def make_row_image(customer_id: int | None) -> str:
        keys = (
            "customer_id",
            "customer_name",
            "gender",
            "segment",
            "country",
            "city",
            "state",
            "age",
        )
        row = zip(keys, (customer_id, *choice(profiles)), strict=True)
        pairs = [
            (key, value) for key, value in row if value is not None or choice([0, 1])
        ]
        shuffled = dict(rng.sample(pairs, len(pairs)))
        return json.dumps(
            shuffled, ensure_ascii=choice([True, False]), indent=choice([None, 1])
        )

    def make_before_after_images() -> tuple[str | None, str | None]:
        malformed = [
            '{"customer_id": 1, "age": "5',
            "",
            "null",
            "7",
            '[{"customer_id": 1}]',
            '{"customer_id": 1} x',
        ]
        old_id = choice([None, None, *[1] * 12, *range(45)])
        new_id = choice([old_id] * 6 + [None, rng.randrange(45)])
        return tuple(
            choice([None, None, choice(malformed), *[make_row_image(n)] * 12])
            for n in (old_id, new_id)
        )

    changes = [make_before_after_images() for _ in range(400)] + [
        (None, make_row_image(None))
    ] * 9
    changes += [
        (make_row_image(old), make_row_image(new))
        for old, new in pairwise([*range(200, 240), 200, 1])
    ]
    timestamps = [
        datetime(2025, 7, 1),
        datetime(2025, 10, 1),
        datetime(2025, 3, 30, 2, 30),
        datetime(2025, 3, 9, 2, 30),
    ]
    timestamps += [
        datetime(2025, month, 1) - timedelta(microseconds=1) for month in range(5, 13)
    ]
    audit_log = [
        (
            BIGINT_VALUE + 3 * i,
            choice(["INSERT", "UPDATE", "UPDATE", "DELETE", "update"]),
            old,
            new,
            choice(timestamps),
        )
        for i, (old, new) in enumerate(changes)
    ]
    return {
        "customers": existing_rows,
        "customer_feed": [
            (change_id, *row) for change_id, row in zip(change_ids, feed, strict=True)
        ],
        "customer_audit_log": rng.sample(audit_log, len(audit_log)),
    }


def csv_record(*values) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if value == "" or set(text) & set(',"\r\n')
            else text
        )

    return ",".join(map(format_field, values))


def _make_csv_records(rng: Random) -> list[tuple]:
    def make_csv(
        header: str, ids, num_columns: int, *extra_records: str, suffix: str = ""
    ) -> list[str]:
        records = [
            csv_record(row_id, *rng.choices(TEXTS, k=num_columns - 1)) for row_id in ids
        ]
        middle = len(records) // 2
        return [
            record + suffix
            for record in (header, *records[:middle], *extra_records, *records[middle:])
        ]

    def sample_ids() -> list:
        return [*rng.sample(range(45), 15), None, None, " +046 ", -BIGINT_VALUE]

    customer_header = "customer_id,customer_name,gender,segment,country,city,state,age"
    rental_header = "customer_id,movie_id,rental_date,due_date"
    rental_record = "1,2,2025-01-02,2025-01-06"
    files = {
        ("drop", "customers.csv"): make_csv(
            customer_header.title().replace("_", " "), sample_ids(), 8
        ),
        ("drop", "a [1] {b} 50%+*?.csv"): make_csv(
            '"Store ID", Town ,"Two\nLines",\tGröße', sample_ids(), 4, suffix="\r"
        ),
        ("drop", "header.only.csv"): ["Ticket ID,Wish"],
        ("drop", "one column.csv"): [
            "note",
            "",
            '""',
            "a",
            "a",
            csv_record('"\n' * 3000),
            "",
        ],
        ("drop", "SKIPPED.CSV"): make_csv("a,b", [1], 3),
        ("drop", "no suffix"): make_csv("width,b", [1, 2], 2),
        ("drop/k=1", "customers.csv"): make_csv(
            "id,paid", [], 2, "1,2", "2,1", ",", ","
        ),
        ("refresh", "customers.csv"): make_csv(
            "customer_id,age,tier,Gender", sample_ids(), 4
        ),
        ("refresh", "Header.Only.csv"): make_csv(
            "x", ["1950-3-9", "2/30/2020", " 12 ", "1.5"], 1
        ),
        ("fees", "fee-list.csv"): make_csv("fee_id,kind", [1], 2),
        ("fees", "fee_list.csv"): make_csv("fee_id,kind", [1, 2], 2),
        ("franchise", "rentals.csv"): [
            "header",
            "900,1,1,2025-01-01,2025-01-08,,",
            "900,1,,2025-01-01,2025-01-08,,x",
        ],
        ("franchise", "repeats.csv"): [
            "id,movie_id,width",
            "1,7,wide",
            "2,+07,",
            ",7,",
            ",,",
        ],
        ("franchise", "text key.csv"): ["code,n_id", "a,1", "A,1", '"a",2'],
        ("franchise", "same key.csv"): [
            "a_id,b_id",
            "1,1",
            "x,2",
            "01,2",
            "3,2",
            "3,4,5",
            "3,5",
            *["9,9"] * 30,
        ],
        ("franchise", "empty id.csv"): [
            "a_id,b",
            '"",x',
            "9223372036854775808,y",
            "9223372036854775807,z",
        ],
        ("franchise", "stray quote.csv"): make_csv(
            "a_id,b", sample_ids(), 2, '100,5" disk', '101,"a"b', '102, "a"'
        ),
        ("franchise", "open quote.csv"): ["a_id,b", "1,x", '2,"never closed', "3,y"],
        ("franchise", "broken header.csv"): ['a_id,b"', "1,x"],
        ("franchise", "blank header.csv"): ["", "1"],
        ("franchise", "colliding.csv"): ['a b,"A-B",,""', "1,2,3,4"],
        ("upserts", "B first.csv"): make_csv(
            customer_header, sample_ids(), 8, suffix="\r"
        ),
        ("upserts", "a short.csv"): make_csv("customer_id,age,gender", sample_ids(), 3),
        ("upserts", "b key last.txt"): [
            "state,customer_id",
            "1,2",
            "2,1",
            "3,",
            '"4",70',
        ],
        ("upserts", "c wide.csv"): make_csv(customer_header + ",tier", sample_ids(), 9),
        ("upserts", "d repeats.csv"): make_csv(customer_header, [1, "01"], 8),
        ("upserts", "e unnamed.csv"): make_csv(",,", sample_ids(), 3),
        ("upserts", "f ragged.csv"): make_csv(customer_header, sample_ids(), 8, "77,x"),
        ("upserts", "g key only.csv"): ["Customer-ID", "5", "", "71"],
        ("upserts", "h header only.csv"): [customer_header],
        ("catalog", "any header.csv"): make_csv('broken "header', sample_ids(), 17),
        ("catalog", "narrow.csv"): make_csv("a,b", [1], 2),
        ("catalog", "repeats.csv"): make_csv("a", [1, " 1"], 17),
        ("tills", "B.csv"): [
            rental_header,
            rental_record,
            rental_record,
            f" +3 ,{BIGINT_VALUE},0001-01-01,2024-02-29",
        ],
        ("tills", "a.csv"): [
            f"status,{rental_header},return_date",
            f",{rental_record},",
            f'"lost",{rental_record},2025-02-01',
        ],
        ("tills", "c.csv"): [f"{rental_header},status", f'{rental_record},""'],
        ("tills", "d.csv"): [
            rental_header,
            rental_record,
            "999,2,2025-01-02,2025-01-06",
        ],
        ("tills", "e.csv"): [rental_header, "1,2,2025-1-2,2025-01-06"],
        ("tills", "f.csv"): [f"rental_id,{rental_header}", f"9,{rental_record}"],
        ("tills", "g.csv"): [rental_header.upper(), rental_record],
        ("tills", "h.csv"): ["customer_id,movie_id,rental_date", "1,2,2025-01-02"],
        ("tills", "i.csv"): [
            f"{rental_header},return_date",
            f"{rental_record},2025-02-30",
        ],
    }
    # Interleave record IDs across files, then shuffle the rows.
    rows = [
        (record_index * len(files) + file_index - 50, folder, name, record)
        for file_index, ((folder, name), records) in enumerate(files.items())
        for record_index, record in enumerate(records)
    ]
    return rng.sample(rows, len(rows))
