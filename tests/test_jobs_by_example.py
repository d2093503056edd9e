"""Test jobs on small inline datasets against hand-computed results. Personal data and malformed strings are synthetic."""

import json
from datetime import date, datetime

import pytest

from tablewright.plans import (
    audit_log,
    cleanup,
    customers,
    deliveries,
    discovery,
    insights,
    quality,
    rentals,
    report,
)
from tablewright.plans.tables import STAGING_MOVIE
from tests.helpers import to_multiset, write_tables

JAN, FEB, MAR, JULY = (datetime(2025, month, 1) for month in (1, 2, 3, 7))
FIRST = date(2025, 1, 1)
NINTH = date(2025, 1, 9)
LATER = date(2025, 2, 2)


def customer(customer_id, name=None, city=None, state=None):
    return customer_id, name, None, None, None, city, state, None


def make_row_image(customer_id, name):
    return json.dumps({"customer_id": customer_id, "customer_name": name})


def make_staging_row(movie_id, **values):
    return movie_id, *(values.get(column) for column in STAGING_MOVIE.columns[1:])


TABLES = {
    "customer_audit_log": [
        (1, "INSERT", None, make_row_image(1, "Ann"), JAN),
        (
            2,
            "UPDATE",
            make_row_image(1, "Ann"),
            '{ "age": null, "customer_name": "Ann", "customer_id": 1 }',
            JAN,
        ),
        (3, "UPDATE", make_row_image(1, "Anne"), make_row_image(2, "ann "), MAR),
        (4, "INSERT", None, make_row_image(1, "Bo"), FEB),
        (5, "INSERT", None, make_row_image(None, "Cy"), FEB),
        (6, "INSERT", None, make_row_image(None, "Cy"), FEB),
        (7, "delete", make_row_image(None, "Cy"), None, FEB),
        (8, "UPDATE", '{"customer_id": 1', make_row_image(1, "Di"), JULY),
        (9, "DELETE", make_row_image(3, "Ed"), None, JULY),
        (10, "DELETE", make_row_image(3, "Ed"), None, JULY),
    ],
    "customers": [
        customer(1, "di", "Rome", "A"),
        customer(3, None, "Rome"),
        customer(4),
        customer(None, "Cy"),
    ],
    "customer_feed": [
        (1, 1, "upsert", *customer(4)),
        (2, 1, "upsert", *customer(1, "Di")),
        (3, 1, "upsert", *customer(None)),
        (4, 1, "delete", *customer(None)),
        (5, 1, "delete", *customer(3)),
        (6, 2, "delete", *customer(3)),
        (7, 2, "UPSERT", *customer(3)),
    ],
    "csv_records": [
        (1, "in", "a.txt", '" Width ",a b,A-B,\r'),
        (2, "in", "a.txt", ' +7 ,"",2/3/2020,\r'),
        (3, "in", "a.txt", "7,é,2020-2-30,"),
        (4, "in", "a.txt", "ragged"),
        (5, "in", "broken.csv", 'a"'),
        (6, "in", "bare.csv", "x"),
    ],
    "staging_movie": [
        make_staging_row(30, title="New", released="1/1/2000", year="2000"),
        make_staging_row(
            31,
            title="",
            released="1/1/2000",
            year="2000 ",
            genre=f" {'g' * 50} ,{'h' * 51}",
        ),
        *[make_staging_row(None)] * 2,
    ],
    "movie": [
        (10, "Both", 1999, "R", None, FIRST),
        (11, "Blank", None, None, None, None),
        (12, "Bare", *[None] * 4),
    ],
    "genre": [(1, "Drama"), (2, "Drama"), (3, "action"), (4, "")],
    "director": [(1, "Lee  Ko"), (2, "lee\tko"), (3, "Leé Ko")],
    "movie_genre": [(10, 1), (10, 2), (10, 3), (11, 4), (12, 99)],
    "movie_director": [(10, 1), (10, 2), (77, 2)],
    "rental_customer": [
        (1, "Ann", "f" + " " * 10, 30, "1", "a@example.org"),
        (2, None, "😀" * 10, None, "9" * 21, None),
    ],
    "movie_rental": [
        *[(100, 1, 10, NINTH, date(2025, 12, 31), None, "late")] * 2,
        (101, None, 10, FIRST, date(2026, 1, 1), None, "rented"),
        (102, 1, 11, LATER, FIRST, None, "lost"),
        (103, 9, None, None, FIRST, None, "rented"),
        (104, 1, 30, FIRST, NINTH, NINTH, "returned"),
    ],
}

EXPECTED = {
    audit_log.replay_audit_log_as_of: [
        customer(1, "Bo"),
        customer(2, "ann "),
        customer(None, "Cy"),
    ],
    audit_log.customer_version_history: [
        (1, 1, "Ann", *[None] * 6, JAN, MAR),
        (1, 2, "Bo", *[None] * 6, FEB, JULY),
        (1, 3, "Di", *[None] * 6, JULY, None),
        (2, 1, "ann ", *[None] * 6, MAR, None),
    ],
    audit_log.audit_field_changes: [
        (3, "customer_id", 2, "1", "2", MAR),
        (3, "customer_name", 2, "Anne", "ann ", MAR),
    ],
    audit_log.find_audit_chain_breaks: [
        (1, 3, 2, "unlogged_update"),
        (1, 8, 4, "unlogged_delete"),
        (3, 10, 9, "unlogged_insert"),
    ],
    audit_log.reconcile_log_with_table: [
        (1, "different", 8, ["customer_name", "city", "state"]),
        (2, "missing_in_table", 3, []),
        (3, "deleted_in_log", 10, []),
        (4, "never_logged", None, []),
    ],
    audit_log.summarize_audit_transactions: [
        (JAN, 2, 1, 1, 0, 1, 1, 1, 2),
        (MAR, 1, 0, 1, 0, 0, 2, 3, 3),
        (FEB, 4, 3, 0, 0, 0, 1, 4, 7),
        (JULY, 3, 0, 1, 2, 0, 2, 8, 10),
    ],
    customers.preview_upsert_batches: [
        (1, 1, 1, 1, 1, 1, 0, 0, True),
        (2, 0, 0, 0, 1, 0, 1, 1, False),
    ],
    deliveries.derive_csv_schemas: [
        ("in", "a.txt", 1, "width", "bigint", True),
        ("in", "a.txt", 2, "a_b", "string", False),
        ("in", "a.txt", 3, "a_b", "string", False),
        ("in", "a.txt", 4, "", "string", False),
        ("in", "bare.csv", 1, "x", "string", True),
    ],
    deliveries.profile_csv_columns: [
        ("in", "a.txt", 1, 2, 0, 0, 2, 4, 2, 0),
        ("in", "a.txt", 2, 2, 0, 1, 2, 1, 0, 0),
        ("in", "a.txt", 3, 2, 0, 0, 2, 9, 0, 1),
        ("in", "a.txt", 4, 2, 2, 0, 0, None, 0, 0),
        ("in", "bare.csv", 1, 0, 0, 0, 0, None, 0, 0),
    ],
    quality.check_required_values: [
        ("rental_customer", 2, "customer_name"),
        *[("staging_movie", None, "title")] * 2,
        ("movie_rental", 101, "customer_id"),
        ("movie_rental", 103, "movie_id"),
        ("movie_rental", 103, "rental_date"),
    ],
    quality.check_text_lengths: [
        ("rental_customer", 1, "gender", 11, "cut"),
        ("rental_customer", 2, "phone", 21, "reject"),
        ("staging_movie", 31, "genre", 51, "reject"),
    ],
    quality.check_rental_dates: [
        (102, "not_due_before_rented", LATER, FIRST, None, "lost")
    ],
    discovery.check_functional_dependencies: [
        ("staging_movie", "released", "year", "1/1/2000", 2, 2),
        ("customers", "city", "state", "Rome", 2, 2),
    ],
    report.explain_dropped_rentals: [
        (101, True, False, False, False),
        (102, False, False, False, True),
        (103, True, True, True, True),
        (104, False, True, True, True),
    ],
    report.denormalize_movie_catalog: [
        (
            10,
            "Both",
            1999,
            "R",
            None,
            FIRST,
            "Drama, Drama, action",
            "Lee  Ko, lee\tko",
        ),
        (11, "Blank", None, None, None, None, "", None),
        (12, "Bare", *[None] * 6),
    ],
    report.query_saved_view: [
        ("Both", FIRST, "Lee  Ko, lee\tko", "Drama, Drama, action", 2, NINTH)
    ],
    cleanup.find_name_variants: [
        ("genre", 1, "Drama", 1, 1),
        ("genre", 2, "Drama", 1, 1),
        ("director", 1, "Lee  Ko", 1, 2),
        ("director", 2, "lee\tko", 2, 2),
    ],
    cleanup.merge_name_variants: [
        ("genre", 10, "Drama", 1),
        ("genre", 10, "action", 3),
        ("genre", 11, "", 4),
        ("director", 10, "lee\tko", 2),
        ("director", 77, "lee\tko", 2),
    ],
    rentals.retry_quarantined_rentals: [
        (101, "missing_value", "missing_value"),
        (103, "missing_value", "missing_value"),
        (104, "unknown_movie", "loaded"),
    ],
    insights.overdue_rentals: [
        (100, 1, "Ann", "1", "a@example.org", "Both", date(2025, 12, 31), 1),
        (103, 9, None, None, None, None, FIRST, 365),
    ],
    insights.monthly_rentals_by_genre: [
        (FIRST, "Drama", 2, 1, 0, 1),
        (FIRST, "action", 2, 1, 0, 1),
        (date(2025, 2, 1), "", 1, 0, 1, 1),
    ],
    insights.top_directors_per_genre: [
        (genre, rank, director, 2, 1)
        for genre in ("Drama", "action")
        for rank, director in [
            (1, "Lee  Ko"),
            (2, "lee\tko"),
        ]
    ],
    insights.customer_rental_summary: [
        (1, 3, 1, 3, FIRST, LATER, ", Drama, action"),
        (2, 0, 0, 0, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, data_dir, job):
    assert to_multiset(job(spark, data_dir)) == to_multiset(EXPECTED[job])


def test_redaction_tracks_id_changes_and_skips_customers_reusing_an_id(spark, tmp_path):
    make_redacted_image = '{{"customer_id":{}}}'.format
    cases = [
        (None, make_row_image(None, "Ann"), JAN, (None, make_redacted_image("null"))),
        (None, make_row_image(None, "Bo"), JAN, None),
        (
            make_row_image(None, "Ann"),
            make_row_image(1, "Ann"),
            JAN,
            (make_redacted_image("null"), make_redacted_image(1)),
        ),
        ("{torn", make_row_image(1, "Anne"), JULY, (None, make_redacted_image(1))),
        (
            make_row_image(1, "Anne"),
            make_row_image(2, "Anne"),
            FEB,
            (make_redacted_image(1), make_redacted_image(2)),
        ),
        (None, make_row_image(1, "Cy"), FEB, None),
        (
            make_row_image(2, "Anne"),
            make_row_image(2, "Annie"),
            FEB,
            (make_redacted_image(2), make_redacted_image(2)),
        ),
        (make_row_image(2, "Annie"), None, MAR, (make_redacted_image(2), None)),
        (make_row_image(1, "Cy"), None, JULY, None),
    ]
    log_rows = [
        (log_id, "ANY", old, new, timestamp)
        for log_id, (old, new, timestamp, _) in enumerate(cases)
    ]
    expected = [
        (
            log_id,
            "ANY",
            *(redacted_images or (old, new)),
            timestamp,
            bool(redacted_images),
        )
        for log_id, (old, new, timestamp, redacted_images) in enumerate(cases)
    ]
    data_dir = write_tables(tmp_path, customer_audit_log=log_rows)
    assert to_multiset(
        audit_log.redact_deleted_customers(spark, data_dir)
    ) == to_multiset(expected)
