"""Test that constraints and audit logging apply to every write from any job. All personal data is synthetic."""

import gzip
from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr, lit

from tablewright.cli import main
from tablewright.errors import ConstraintViolation
from tablewright.operators import versioned
from tablewright.operators.audit import (
    read_audit_log,
    apply_audited_batches,
    enable_audit,
)
from tablewright.operators.constraints import count_violations
from tablewright.operators.csv_import import import_csv, reimport_csv
from tablewright.operators.csv_load import insert_csv, upsert_csv
from tablewright.operators.history import AuditTrail
from tablewright.operators.writes import update_rows
from tablewright.plans import cleanup, customers, deliveries, rentals, report
from tablewright.plans.tables import (
    CUSTOMERS,
    MOVIE_RENTAL,
    RENTAL_CUSTOMER,
    RENTAL_SCHEMA,
    open_output,
    open_tables,
)
from tablewright.sources.namespace import Namespace, CommitSpec
from tests.helpers import (
    to_multiset,
    read_plain_csv_records,
    write_files,
    write_parquet,
    write_tables,
)
from tests.odd_tables import make_edge_case_tables

DAY, DUE = date(2025, 1, 1), date(2025, 1, 8)
RENTAL_HEADER = ",".join(MOVIE_RENTAL.columns)
SHOP_TABLES = {
    "rental_customer": [
        (1, "Ann", None, 30, None, "a@example.org"),
        (2, "Bo", None, None, None, "b@example.org"),
    ],
    "movie": [
        (10, "Rented", 1920, None, None, None),
        (11, "Unseen", 1925, None, None, None),
    ],
    "genre": [(1, "Drama")],
    "director": [(1, "Cy")],
    "movie_genre": [(10, 1), (11, 1)],
    "movie_director": [(10, 1), (11, 1)],
    "movie_rental": [(100, 1, 10, DAY, DUE, None, "rented")],
}


@pytest.fixture
def shop(spark, tmp_path):
    """Return a function that reopens the seven-table namespace, so constraints come only from persisted metadata."""
    source = open_tables(spark, write_tables(tmp_path / "data", **SHOP_TABLES))
    root = str(tmp_path / "shop")
    stored_tables = {spec.name: source.stored(spec.name) for spec in RENTAL_SCHEMA}
    views = report.build_view_definitions(source["movie_rental"], source)
    open_output(spark, root).commit(
        CommitSpec(replace=stored_tables, declare=RENTAL_SCHEMA, views=views)
    )
    return lambda: open_output(spark, root)


def get_outcome_values(outcomes):
    return [result.outcome for result in outcomes]


def test_upsert_violating_constraint_is_rejected_atomically(shop, tmp_path):
    records_by_outcome = {
        "missing_value": "101,,-5,,,,bogus",
        "bad_status": "100,1,10,2025-01-01,2025-01-08,,bogus",
        "unknown_movie": "102,1,10,2025-01-01,2025-01-08,,\n103,1,-5,2025-01-01,2025-01-08,,",
        "loaded": "104,2,11,2025-01-01,2025-01-08,,",
    }
    files = {
        f"{i}.csv": f"{RENTAL_HEADER}\n{text}\n"
        for i, text in enumerate(records_by_outcome.values())
    }
    outcomes = upsert_csv(
        shop(), "movie_rental", write_files(tmp_path / "in", files), "rental_id"
    )
    assert get_outcome_values(outcomes) == list(records_by_outcome)
    assert to_multiset(shop()["movie_rental"]) == to_multiset(
        [*SHOP_TABLES["movie_rental"], (104, 2, 11, DAY, DUE, None, None)]
    )


def test_upsert_by_name_validates_merged_row(shop, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {
            "1.csv": "rental_id,status\n100,late\n",
            "2.csv": "rental_id,status\n7,late\n",
        },
    )
    outcomes = upsert_csv(shop(), "movie_rental", input_dir, "rental_id", by_name=True)
    assert get_outcome_values(outcomes) == ["loaded", "missing_value"]
    assert shop()["movie_rental"].collect() == [(100, 1, 10, DAY, DUE, None, "late")]


def test_upsert_by_alternate_key_cannot_orphan_child_rows(shop, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"1.csv": "email,customer_id\na@example.org,7\n"}
    )
    with pytest.raises(ConstraintViolation, match="movie_rental uses"):
        upsert_csv(shop(), "rental_customer", input_dir, "email", by_name=True)


def test_imported_table_enforces_unique_constraints_across_files(
    spark, namespace, tmp_path
):
    import_csv(
        namespace,
        write_files(tmp_path / "first", {"staff.csv": "id,badge_id\n1,10\n2,20\n"}),
    )
    expected_outcomes = {
        "3,30\n4,30": "repeated_badge_id",
        "3,10": "repeated_badge_id",
        "1,20\n2,21": "loaded",
        "5,10": "loaded",
        ",21": "repeated_badge_id",
        "6,30": "loaded",
    }
    input_dir = write_files(
        tmp_path / "in",
        {
            f"{n}.csv": f"id,badge_id\n{text}\n"
            for n, text in enumerate(expected_outcomes)
        },
    )
    reopened = Namespace(spark, namespace.root)
    assert get_outcome_values(upsert_csv(reopened, "staff", input_dir, "id")) == list(
        expected_outcomes.values()
    )
    assert to_multiset(reopened["staff"]) == to_multiset(
        [(1, 20), (2, 21), (5, 10), (6, 30)]
    )


def test_insert_enforces_uniqueness_across_existing_rows_and_files(shop, tmp_path):
    emails = ["a@example.org", "c@example.org", "c@example.org"]
    input_dir = write_files(
        tmp_path / "in",
        {
            f"{n}.csv": f"customer_name,email\nCy,{email}\n"
            for n, email in enumerate(emails)
        },
    )
    inserted_df, outcomes = insert_csv(shop(), RENTAL_CUSTOMER, input_dir)
    assert get_outcome_values(outcomes) == [
        "repeated_email",
        "loaded",
        "repeated_email",
    ]
    assert inserted_df.collect() == [(3, "Cy", None, None, None, "c@example.org")]


@pytest.mark.parametrize(
    "assignment", ["customer_name=NULL", "email='b@example.org'", "customer_id=3"]
)
def test_update_violating_constraint_is_rejected(shop, assignment):
    column, _, value = assignment.partition("=")
    with pytest.raises(ConstraintViolation, match=column):
        update_rows(
            shop(), "rental_customer", expr("customer_id = 1"), {column: expr(value)}
        )


def test_cli_restricts_and_cascades_deletes_audits_updates_and_exports_view(
    spark, shop, tmp_path
):
    root = shop().root
    assert main(["delete", root, "movie", "true"]) == 1
    assert main(["delete", root, "movie", "title = 'Unseen'"]) == 0
    assert [
        shop()[table].count() for table in ("movie", "movie_genre", "movie_director")
    ] == [1, 1, 1]
    assert (
        main(["update", root, "rental_customer", "age = 30", "age=age + 1", "--audit"])
        == 0
    )
    assert read_audit_log(shop(), "rental_customer").select("operation").collect() == [
        ("UPDATE",)
    ]
    assert (
        main(
            [
                "export",
                root,
                "SELECT *, '{}' AS braces FROM rental_detail;",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert read_plain_csv_records(spark, tmp_path / "out") == [
        ("Ann", "31", "Rented", None, "Cy", "Drama", "2025-01-01", "{}")
    ]


def test_each_statement_is_atomic(spark, tmp_path):
    rental_rows = [(100, 1, 10, DAY, DUE, None, "late")] * 2 + [
        (101, 1, 10, DAY, DUE, None, None)
    ]
    rental_rows += [
        (102, 2, 11, DAY, DUE, None, "lost"),
        (103, 2, 99, DAY, DUE, None, "Lost"),
        (104, None, 11, None, DUE, None, None),
    ]
    data_dir = write_tables(
        tmp_path / "data", **SHOP_TABLES | {"movie_rental": rental_rows}
    )
    path = (
        write_files(tmp_path, {"r.csv": "header\n100,2,11,2025-01-01,2025-01-08,,\n"})
        + "/r.csv"
    )
    assert to_multiset(
        rentals.write_under_rules(spark, data_dir, path, f"{tmp_path}/out")
    ) == to_multiset(
        [
            ("insert", None, None, None, "applied", 1, 0, 0),
            ("upsert", 1, DAY, None, "applied", 1, 1, 0),
            ("upsert", 2, DAY, None, "check", 0, 0, 0),
            ("upsert", None, None, None, "not_null", 0, 0, 0),
            ("delete", None, None, 10, "foreign_key", 0, 0, 0),
            ("delete", None, None, 11, "applied", 0, 0, 3),
        ]
    )
    tables = open_output(spark, f"{tmp_path}/out")
    assert to_multiset(tables["movie_rental"]) == to_multiset(
        rental_rows[1:3]
    ) and tables["movie_genre"].collect() == [(10, 1)]


def test_view_reflects_new_source_files_and_commits_from_other_jobs(spark, tmp_path):
    data_dir = tmp_path / "data"
    out = str(tmp_path / "out")
    for spec in RENTAL_SCHEMA:
        write_parquet(
            data_dir / f"{spec.name}.parquet" / "first.parquet",
            spec,
            SHOP_TABLES[spec.name],
        )
    assert report.rental_detail(spark, str(data_dir), out).count() == 1
    write_parquet(
        data_dir / "movie_rental.parquet" / "second.parquet",
        MOVIE_RENTAL,
        SHOP_TABLES["movie_rental"],
    )
    assert spark.table("rental_detail").count() == 2
    other_writer = open_tables(spark, str(data_dir), out)
    other_writer.commit(
        CommitSpec(append={"movie_rental": other_writer["movie_rental"]})
    )
    assert spark.table("rental_detail").count() == 4


def test_audit_log_rollback_restores_table_after_multiple_jobs(
    spark, odd_dir, tmp_path
):
    out = str(tmp_path)
    enable_audit(open_tables(spark, odd_dir, out), "customers")
    for job in (
        customers.backfill_customer_ids,
        customers.merge_latest_changes,
        customers.audit_every_write,
    ):
        job(spark, odd_dir, out)
    tables = open_tables(spark, odd_dir, out)
    tables.commit(
        CommitSpec(
            append={
                "customers": tables["customers"].withColumn(
                    "customer_id", lit(None).cast("long")
                )
            }
        )
    )
    tables.commit(
        CommitSpec(
            replace={
                "customers": tables["customers"]
                .filter("age is not null")
                .withColumn("city", lit("X"))
            }
        )
    )
    trail = AuditTrail(read_audit_log(tables, "customers"), CUSTOMERS, "customer_id")
    assert to_multiset(
        trail.roll_back(tables["customers"], datetime(2000, 1, 1))
    ) == to_multiset(make_edge_case_tables()["customers"])


def test_reimport_logs_only_changed_rows(namespace, tmp_path):
    files = {
        "people.csv": "id,name,age\n1,Ann,\n2,Bo,5\n3,Cy,\n,Di,\n,Di,\n",
        "new.csv": 'Name,ID,tier\nAnn,+1,\nBo,2,\nDi,,\n"",,é\n',
        "keyless.csv": "name\nAnn\n",
    }
    write_files(tmp_path, files)
    import_csv(namespace, f"{tmp_path}/people.csv")
    entries_df, _ = reimport_csv(namespace, "people", f"{tmp_path}/new.csv", "id")
    assert to_multiset(
        entries_df.select("operation", "old_data", "new_data")
    ) == to_multiset(
        [
            (
                "UPDATE",
                '{"id":2,"name":"Bo","age":"5"}',
                '{"name":"Bo","id":2,"tier":null}',
            ),
            ("DELETE", '{"id":3,"name":"Cy","age":null}', None),
            ("DELETE", '{"id":null,"name":"Di","age":null}', None),
            ("INSERT", None, '{"name":"","id":null,"tier":"é"}'),
        ]
    )
    for name, expected in {"new.csv": "loaded", "keyless.csv": "missing_key"}.items():
        entries_df, outcome = reimport_csv(
            namespace, "people", f"{tmp_path}/{name}", "id"
        )
        assert (entries_df.count(), outcome.outcome, namespace["people"].columns) == (
            0,
            expected,
            ["name", "id", "tier"],
        )


def test_small_batch_rewrites_only_files_with_matching_keys(
    spark, namespace, frame, monkeypatch
):
    monkeypatch.setattr(versioned, "SMALL_FILE_BYTES", 0)
    namespace.commit(
        CommitSpec(replace={"t": spark.range(0, 8, 1, 4).withColumn("v", lit("old"))})
    )
    original_files = set(namespace["t"].inputFiles())
    feed_df = frame(
        "change_id long, batch_no int, op string, id long, v string",
        (1, 1, "upsert", 0, "new"),
        (2, 1, "delete", 1, None),
    )
    namespace.commit(apply_audited_batches(namespace, "t", feed_df, "id"))
    assert to_multiset(namespace["t"]) == to_multiset(
        [(0, "new"), *((n, "old") for n in range(2, 8))]
    )
    assert len(original_files & set(namespace["t"].inputFiles())) == 3


def test_import_isolates_files_and_shares_one_write_per_schema(
    spark, tmp_path, monkeypatch
):
    names = ["fee-list.csv", "fee_list.csv", "plain.csv.gz", "at 10:30.csv"]
    input_dir = write_files(
        tmp_path / "in", {name: f"id\n{i}\n" for i, name in enumerate(names)}
    )
    compressed = gzip.compress(b"id\n" + b"".join(b"%d\n" % i for i in range(9_000)))
    (tmp_path / "in" / "packed.gz").write_bytes(compressed)
    # Simulate a corrupt file by truncating the gzip stream.
    (tmp_path / "in" / "torn.gz").write_bytes(compressed[:-900])
    original_write, write_calls = Namespace.write, []
    monkeypatch.setattr(
        Namespace,
        "write",
        lambda *args: write_calls.append(args) or original_write(*args),
    )

    outcomes_df = deliveries.import_files(spark, input_dir, f"{tmp_path}/out").select(
        "file_name", "outcome", "row_count"
    )
    expected = [
        *((name, "loaded", 1) for name in names),
        ("packed.gz", "loaded", 9_000),
        ("torn.gz", "unreadable", None),
    ]
    assert to_multiset(outcomes_df) == to_multiset(expected) and len(write_calls) == 1
    assert [
        Namespace(spark, f"{tmp_path}/out/file-{name}")["fee_list"].first().id
        for name in names[:2]
    ] == [0, 1]


def test_emails_are_unique_after_merging_duplicate_customers(spark, tmp_path):
    emails = ["", "", " ", " ", "a@example.org", " A@example.org", None]
    data_dir = write_tables(
        tmp_path,
        rental_customer=[
            (n, "Ann", None, None, None, email) for n, email in enumerate(emails)
        ],
    )
    assert cleanup.merge_duplicate_customers(
        spark, data_dir, f"{tmp_path}/out"
    ).collect() == [(5, 4, 0)]
    merged_df = open_output(spark, f"{tmp_path}/out")["rental_customer"]
    assert (
        count_violations(merged_df, RENTAL_CUSTOMER, {})
        .filter("violations > 0")
        .isEmpty()
    )
