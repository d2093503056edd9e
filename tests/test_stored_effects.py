"""Test persisted job output after a single run, a rerun and an interruption. All personal data is synthetic."""

from datetime import date, datetime

import pytest

from tablewright.errors import ConstraintViolation
from tablewright.operators.audit import read_audit_log
from tablewright.operators.constraints import count_violations
from tablewright.operators.history import AuditTrail
from tablewright.plans import audit_log as audit_jobs
from tablewright.plans import (
    catalog,
    cleanup,
    customers,
    customers_sql,
    rentals,
    report,
)
from tablewright.plans.tables import (
    CUSTOMERS,
    RENTAL_SCHEMA,
    STAGING_MOVIE,
    open_tables,
)
from tablewright.plans.warehouse import EXPORT_FOLDER, build_warehouse
from tablewright.session import union_all
from tablewright.sources.csv_export import CsvExport
from tablewright.sources.namespace import Namespace, CommitSpec
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    read_plain_csv_records,
    get_physical_plan,
    write_files,
    write_tables,
)
from tests.odd_tables import csv_record, make_edge_case_tables


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def read_written_tables(spark, output_dir):
    """Return the rows of each output table as a multiset, keyed by table name."""
    return {name: to_multiset(df) for name, df in Namespace(spark, output_dir).items()}


def make_catalog_row(
    movie_id, title="Title", year=None, genre=None, release_date=None, director=None
):
    return (
        movie_id,
        title,
        year,
        None,
        None,
        genre,
        release_date,
        director,
        *[None] * 9,
    )


def write_catalog_csv(directory, rows, *raw_records):
    records = [
        csv_record(*STAGING_MOVIE.columns),
        *(csv_record(*row) for row in rows),
        *raw_records,
    ]
    return write_files(directory, {"movies.csv": "\n".join(records)}) + "/movies.csv"


@pytest.mark.parametrize(
    ("job", "written"),
    [
        (catalog.insert_new_movies_only, "movie staging_movie_quarantine"),
        (catalog.upsert_movie_corrections, "movie staging_movie_quarantine"),
        (catalog.extend_dimensions, "director genre"),
        (
            catalog.load_catalog_increment,
            "director genre movie movie_director movie_genre staging_movie_quarantine",
        ),
        (catalog.sync_catalog_links, "director genre movie_director movie_genre"),
        (cleanup.merge_duplicate_directors, "director movie_director"),
        (
            cleanup.merge_duplicate_customers,
            "merged_customers movie_rental rental_customer",
        ),
        (cleanup.delete_unrented_movies_cascade, "movie movie_director movie_genre"),
        (
            cleanup.delete_blank_names_cascade,
            "director genre movie_director movie_genre",
        ),
        (
            customers.audit_customer_batches,
            "customers customers_audit_log customers_batches",
        ),
        (
            customers.merge_latest_changes,
            "customer_feed_quarantine customers merged_changes_without_id",
        ),
        (customers.backfill_customer_ids, "backfilled_customers customers"),
        (
            rentals.load_customers_and_rentals,
            "movie_rental movie_rental_quarantine rental_customer rental_customer_quarantine",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "writes"),
)
def test_job_is_idempotent(spark, odd_dir, out, job, written):
    job(spark, odd_dir, out)
    first_output = read_written_tables(spark, out)
    assert list(first_output) == written.split() and all(first_output.values())
    job(spark, odd_dir, out)
    assert read_written_tables(spark, out) == first_output


@pytest.mark.parametrize(
    "job", [cleanup.delete_unrented_movies_cascade, cleanup.delete_blank_names_cascade]
)
def test_cascading_deletes_are_persisted(spark, sample_dir, out, job):
    deleted_counts = dict(
        job(spark, sample_dir("0.01"), out).groupBy("table_name").count().collect()
    )
    before = open_tables(spark, sample_dir("0.01"))
    after = Namespace(spark, out)
    assert (
        deleted_counts
        and {
            name: before[name].count() - after[name].count() for name in deleted_counts
        }
        == deleted_counts
    )


def test_only_unblocked_deletes_are_applied(spark, odd_dir, out):
    delete_predicates = {"movie": "true", "rental_customer": "customer_name = 'Again'"}
    blockers_df = cleanup.find_delete_blockers(spark, odd_dir, out, delete_predicates)
    assert {row.parent_table for row in blockers_df.collect()} == {"movie"}
    assert {
        name: rows.total() for name, rows in read_written_tables(spark, out).items()
    } == {"rental_customer": 41}


def test_only_tables_without_violations_are_written(spark, odd_dir, out):
    accepted_by_table = dict(
        rentals.enforce_rental_schema(spark, odd_dir, out)
        .select("table_name", "table_accepted")
        .collect()
    )
    assert (
        list(Namespace(spark, out))
        == sorted(filter(accepted_by_table.get, accepted_by_table))
        == ["director", "genre", "movie"]
    )


def test_every_customer_is_cast_or_quarantined(spark, odd_dir, out):
    customers.cast_customers_to_typed(spark, odd_dir, out)
    assert sum(
        rows.total() for rows in read_written_tables(spark, out).values()
    ) == len(make_edge_case_tables()["customers"])


def test_strict_loads_write_nothing_on_violation(spark, odd_dir, tmp_path, out):
    with pytest.raises(ConstraintViolation):
        rentals.load_customers_and_rentals(spark, odd_dir, out, strict=True)
    with pytest.raises(ConstraintViolation, match="bad_year"):
        catalog.normalize_catalog_csv(
            spark,
            write_catalog_csv(
                tmp_path, [make_catalog_row(1), make_catalog_row(2, year="x")]
            ),
            out,
            True,
        )
    assert not (tmp_path / "out").exists()


def test_incremental_load_rejects_duplicates_of_existing_emails(spark, tmp_path, out):
    for batch_no, customer_ids in enumerate([[5], [1, 5]]):
        customer_rows = [
            (customer_id, "Ann", None, None, None, "a@x.example")
            for customer_id in customer_ids
        ]
        data_dir = write_tables(tmp_path / str(batch_no), rental_customer=customer_rows)
        outcomes_df = rentals.load_customers_and_rentals(spark, data_dir, out)
    assert dict(outcomes_df.select("row_id", "outcome").collect()) == {
        5: "loaded",
        1: "repeated_email",
    }


def test_incremental_load_extends_existing_tables(spark, tmp_path, out):
    for batch_no, rows in enumerate(
        [
            [make_catalog_row(1, genre="A")],
            [make_catalog_row(1, genre="A, B"), make_catalog_row(2, genre="A")],
        ]
    ):
        added_df = catalog.load_catalog_increment(
            spark, write_tables(tmp_path / str(batch_no), staging_movie=rows), out
        )
    assert to_multiset(added_df) == to_multiset([("genre", 1, "B"), ("genre", 2, "A")])
    assert read_written_tables(spark, out)["genre"] == to_multiset([(1, "A"), (2, "B")])


def test_new_dimension_id_skips_dangling_foreign_keys(spark, tmp_path, out):
    existing_tables = {"genre": [(1, "Old")], "movie_genre": [(7, 2)]}
    data_dir = write_tables(
        tmp_path, staging_movie=[make_catalog_row(1, genre="New")], **existing_tables
    )
    catalog.load_catalog_increment(spark, data_dir, out)
    assert read_written_tables(spark, out)["genre"] == to_multiset(
        [(1, "Old"), (3, "New")]
    )


def test_dimension_ids_follow_first_occurrence_and_are_stable(spark, tmp_path, out):
    rows = [
        make_catalog_row(13, "Beans", "1902", "Short, Fable", "7/15/1902", "Gus, Ed"),
        make_catalog_row(
            1, "Mime", "1892", "Toon, Farce, Short,Toon", "1892-10-28", "Ray"
        ),
        make_catalog_row(2, "Anvil"),
        make_catalog_row(3, None, genre="Never loaded"),
    ]
    path = write_catalog_csv(tmp_path, rows, "4,ragged")
    movies_df = catalog.normalize_catalog_csv(spark, path, out)
    assert sorted(movies_df.drop("rating", "runtime").collect()) == [
        (1, "Mime", 1892, date(1892, 10, 28), ["Farce", "Short", "Toon"], ["Ray"]),
        (2, "Anvil", None, None, [], []),
        (13, "Beans", 1902, date(1902, 7, 15), ["Fable", "Short"], ["Ed", "Gus"]),
    ]
    first_output = read_written_tables(spark, out)
    assert first_output["genre"] == to_multiset(
        [(1, "Toon"), (2, "Farce"), (3, "Short"), (4, "Fable")]
    )
    assert first_output["director"] == to_multiset([(1, "Ray"), (2, "Gus"), (3, "Ed")])
    assert first_output["staging_movie_quarantine"] == to_multiset(
        [(*rows[3], "missing_title")]
    )
    assert first_output["catalog_records_quarantine"] == to_multiset(
        [("4,ragged", "bad_record")]
    )
    catalog.normalize_catalog_csv(spark, path, out)
    assert read_written_tables(spark, out) == first_output


def test_interrupted_build_resumes_and_satisfies_constraints(
    spark, odd_dir, tmp_path, out, stopping_at
):
    source = open_tables(spark, odd_dir)
    path = write_catalog_csv(tmp_path, make_edge_case_tables()["staging_movie"])

    def build():
        return build_warehouse(
            Namespace(spark, out),
            path,
            source["rental_customer"],
            source["movie_rental"],
        )

    with stopping_at(2):
        build()
    stored_movies = Namespace(spark, out).stored("movie")
    result_df, tables = build(), Namespace(spark, out)
    assert tables.stored("movie") == stored_movies
    violations_df = union_all(
        count_violations(tables[spec.name], spec, tables) for spec in RENTAL_SCHEMA
    )
    assert violations_df.filter("violations > 0").collect() == []
    assert (
        to_multiset(CsvExport(spark, f"{out}/{EXPORT_FOLDER}").read())
        == to_multiset(result_df.drop("rental_id"))
        != {}
    )


def test_view_reflects_commits_and_supports_predicate_pushdown(
    spark, odd_dir, as_if_large
):
    tables = open_tables(spark, odd_dir)
    initial_count = report.create_report_views(tables).count()
    tables.commit(CommitSpec(append={"movie_rental": tables["movie_rental"]}))
    assert spark.table("rental_detail").count() == 2 * initial_count > 0

    tables.commit(
        CommitSpec(replace={"movie_rental": tables["movie_rental"].distinct()})
    )
    plan = get_physical_plan(
        report.create_report_views(tables).filter("rental_date = DATE '2025-08-01'")
    )
    assert "EqualTo(rental_date,2025-08-01)" in plan
    assert "due_date" not in plan and "email" not in plan


def test_incremental_report_refresh_matches_full_rebuild(
    spark, odd_dir, out, stopping_at
):
    with stopping_at(2):
        report.refresh_rental_detail(spark, odd_dir, out)
    stored_count = Namespace(spark, out)[report.STORED_REPORT.name].count()
    changed_count = report.refresh_rental_detail(spark, odd_dir, out).count()
    tables = open_tables(spark, odd_dir, out)
    report.create_report_views(tables)
    rebuilt_df = spark.table("rental_detail_keyed").distinct()
    assert to_multiset(
        report.STORED_REPORT.current(tables).drop("revision")
    ) == to_multiset(rebuilt_df)
    assert tables[report.STORED_REPORT.name].count() == stored_count + changed_count
    assert report.refresh_rental_detail(spark, odd_dir, out).isEmpty()


def test_reexporting_month_overwrites_only_its_partition(spark, odd_dir, out):
    rows = to_multiset(report.export_rental_detail_by_month(spark, odd_dir, out))
    original_files = set(CsvExport(spark, out).files())
    assert (
        to_multiset(
            report.export_rental_detail_by_month(
                spark, odd_dir, out, months=["2025-08"]
            )
        )
        == rows
    )
    changed_files = original_files ^ set(CsvExport(spark, out).files())
    assert {file.folder for file in changed_files} == {
        f"file:{out}/rental_month=2025-08"
    }
    assert len(read_plain_csv_records(spark, out)) == rows.total()


def test_audit_log_rollback_restores_original_table(spark, odd_dir, out, stopping_at):
    with stopping_at():
        customers.audit_customer_batches(spark, odd_dir, out)
    log_df = customers.audit_customer_batches(spark, odd_dir, out)
    assert_matches_sql(
        log_df.drop("log_id", "date_time"), odd_dir, customers_sql.BATCH_ENTRIES
    )
    tables = Namespace(spark, out)
    assert sorted(
        row.batch_no
        for row in tables["customers_batches"].filter("not accepted").collect()
    ) == [3, 4, 9]
    trail = AuditTrail(read_audit_log(tables, "customers"), CUSTOMERS, "customer_id")
    assert to_multiset(
        trail.roll_back(tables["customers"], datetime(2000, 1, 1))
    ) == to_multiset(make_edge_case_tables()["customers"])


def test_net_changes_are_partitioned_by_month(spark, odd_dir):
    net_changes_df = audit_jobs.compact_audit_log(spark, odd_dir)
    month_paths = net_changes_df.selectExpr(
        "string(month_start)", "_metadata.file_path"
    ).collect()
    assert month_paths and all(
        f"/month={month}/" in path for month, path in month_paths
    )
