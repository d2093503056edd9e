"""Tests for loading CSV files into existing tables. The people and malformed CSV are synthetic test data."""

from datetime import date

import pytest

from tablewright.errors import ConstraintViolation
from tablewright.operators.audit import read_audit_log
from tablewright.operators.csv_load import insert_csv, stage_csv_like, upsert_csv
from tablewright.plans import customers, deliveries, rentals
from tablewright.schema import Field, ForeignKey, TableSpec
from tablewright.sources.namespace import Namespace, CommitSpec
from tests.helpers import assert_log_in_statement_order, to_multiset, write_files

EXISTING_ROWS = [(1, "Ann", "Ur"), (2, "Bo", "Ur"), (None, "Cy", "Ur")]


@pytest.fixture
def people(namespace, frame):
    namespace.commit(
        CommitSpec(
            replace={
                "people": frame("id bigint, name string, town string", *EXISTING_ROWS)
            }
        )
    )
    return namespace


def test_upsert_maps_columns_by_position_and_applies_files_in_binary_order(
    people, tmp_path
):
    files = {
        "B.csv": "x,town,name\n1,Al,Oz\n3,Di,Oz\n,Cy,Ur\n",
        "a.csv": "id,name\n3,Dee\n",
        "repeats.csv": "id\n2\n+2\n",
        "wide.csv": "id,name,town,tier\n2,x,x,x\n",
    }
    results = upsert_csv(people, "people", write_files(tmp_path / "in", files), "id")
    assert [result.outcome for result in results] == [
        "loaded",
        "loaded",
        "repeated_id",
        "bad_header",
    ]
    assert to_multiset(people["people"]) == to_multiset(
        [(1, "Al", "Oz"), (3, "Dee", None), *EXISTING_ROWS[1:], EXISTING_ROWS[2]]
    )


def test_upsert_by_name_preserves_columns_missing_from_file(people, tmp_path):
    files = {
        "1.csv": "Town,ID,Tier\n,1,gold\nOz,3,gold\n",
        "2.csv": "id,name\n3,Di\n",
        "3.csv": "name\nEd\n",
    }
    results = upsert_csv(
        people, "people", write_files(tmp_path / "in", files), "id", by_name=True
    )
    assert [(result.outcome, list(result.ignored_columns)) for result in results] == [
        ("loaded", ["tier"]),
        ("loaded", []),
        ("bad_header", []),
    ]
    assert to_multiset(people["people"]) == to_multiset(
        [(1, "Ann", None), (3, "Di", "Oz"), *EXISTING_ROWS[1:]]
    )


def test_applied_file_is_reprocessed_only_on_request(people, tmp_path):
    folder = write_files(tmp_path / "in", {"a.csv": "id,name\n,Di\n"})
    processed_counts = [
        len(upsert_csv(people, "people", folder, "id", again=reprocess))
        for reprocess in (False, False, True)
    ]
    assert (processed_counts, people["people"].filter("name = 'Di'").count()) == (
        [1, 0, 1],
        2,
    )


def test_upsert_enforces_additional_unique_constraints(people, tmp_path):
    folder = write_files(tmp_path / "in", {"a.csv": "id,name\n7,Ann\n"})
    with pytest.raises(ConstraintViolation, match="people.name"):
        upsert_csv(people, "people", folder, "id", also_unique=["name"])
    assert to_multiset(people["people"]) == to_multiset(EXISTING_ROWS)


def test_upsert_into_missing_table_creates_nothing(namespace, tmp_path):
    (result,) = upsert_csv(
        namespace, "people", write_files(tmp_path / "in", {"a.csv": "id\n1\n"}), "id"
    )
    assert result.outcome == "missing_table"
    assert not (tmp_path / "tables").exists()


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_upsert_resumes_without_data_loss_or_duplicates(
    spark, people, tmp_path, stopping_at, after
):
    folder = write_files(tmp_path / "in", {"1.csv": "id,name\n,Di\n1,Ann\n"})
    with stopping_at(after=after):
        upsert_csv(people, "people", folder, "id", audit=True)
    reopened = Namespace(spark, people.root)
    assert (reopened["people"].count(), read_audit_log(reopened, "people").count()) == (
        (4, 2) if after else (3, 0)
    )

    upsert_csv(
        reopened,
        "people",
        write_files(folder, {"2.csv": "id,name\n,Ed\n"}),
        "id",
        audit=not after,
    )
    assert to_multiset(reopened["people"]) == to_multiset(
        [(1, "Ann", None), *EXISTING_ROWS[1:], (None, "Di", None), (None, "Ed", None)]
    )
    audit_df = read_audit_log(reopened, "people")
    expected_entries = [("1.csv", "INSERT"), ("1.csv", "UPDATE"), ("2.csv", "INSERT")]
    assert to_multiset(audit_df.select("file_name", "operation")) == to_multiset(
        expected_entries
    )
    assert_log_in_statement_order(audit_df, "file_name")


def test_initial_import_is_not_audited_or_repeated(spark, tmp_path, stopping_at):
    write_files(
        tmp_path,
        {"first.csv": "id,name\n1,Ann\n,Bo\n", "later/a.csv": "id,name\n1,Al\n"},
    )
    paths = (f"{tmp_path}/first.csv", f"{tmp_path}/later", f"{tmp_path}/out")
    with stopping_at(2):
        customers.import_then_upsert(spark, *paths)
    null_fields_json = '"gender":null,"segment":null,"country":null,"city":null,"state":null,"age":null}'
    row_images = [
        f'{{"customer_id":1,"customer_name":"{name}",{null_fields_json}'
        for name in ("Ann", "Al")
    ]
    assert customers.import_then_upsert(spark, *paths).collect() == [
        ("a.csv", "UPDATE", *row_images)
    ]
    assert Namespace(spark, paths[2])["customers"].count() == 2


def test_staging_ignores_header(spark, tmp_path):
    spec = TableSpec("t", (Field("id", "bigint", unique=True), Field("year", "int")))
    files = {
        "a.csv": 'just "one\n1,2000\n,\n,\n',
        "b.csv": "id,year\n1,\n1,\n",
        "c.csv": "id,year\n1,soon\n",
    }
    staged_df, results = stage_csv_like(spark, write_files(tmp_path, files), spec)
    assert [result.outcome for result in results] == [
        "loaded",
        "repeated_id",
        "bad_value",
    ]
    assert to_multiset(staged_df) == {("a.csv", 1, 2000): 1, ("a.csv", None, None): 2}


def test_staged_catalog_files_use_existing_table_schema(spark, odd_dir, tmp_path):
    staged_df = deliveries.stage_catalog_files(
        spark, odd_dir, write_files(tmp_path, {"a.csv": "h\n7,Title" + "," * 15})
    )
    assert staged_df.columns == [
        "file_name",
        *spark.read.parquet(f"{odd_dir}/staging_movie.parquet").columns,
    ]
    assert staged_df.collect() == [("a.csv", 7, "Title", *[None] * 15)]


def test_insert_assigns_serial_ids_and_defaults(people, frame, tmp_path):
    fields = (
        Field("id", "bigint", serial=True),
        Field("person_id", "bigint", required=True, parent=ForeignKey("people", "id")),
        Field("state", allowed=("new", "done"), default="new"),
    )
    spec = TableSpec("orders", fields, primary_key=("id",))
    people.commit(CommitSpec(replace={"orders": frame(spec.ddl, (40, 1, "done"))}))
    files = {
        "a.csv": "person_id\n2\n1\n",
        "b.csv": "person_id\n1\n9\n",
        "c.csv": "state,person_id\n,1\ndone,2\n",
        "d.csv": "person_id,state\n1,lost\n",
        "e.csv": "id,person_id\n5,1\n",
    }
    inserted_df, results = insert_csv(people, spec, write_files(tmp_path / "in", files))
    assert [result.outcome for result in results] == [
        "loaded",
        "unknown_person",
        "loaded",
        "bad_state",
        "bad_header",
    ]
    assert sorted(inserted_df.collect()) == [
        (41, 2, "new"),
        (42, 1, "new"),
        (43, 1, None),
        (44, 2, "done"),
    ]
    assert insert_csv(people, spec, f"{tmp_path}/in")[0].isEmpty()
    assert people["orders"].count() == 5


def test_insert_rental_files_appends_to_existing_rentals(spark, odd_dir, tmp_path):
    files = {
        "a.csv": "movie_id,customer_id,rental_date,due_date\n2,1,2025-01-02,2025-01-06\n"
    }
    inserted_df = rentals.insert_rental_files(
        spark, odd_dir, write_files(tmp_path, files)
    )
    assert inserted_df.collect() == [
        (5_000_000_001, 1, 2, date(2025, 1, 2), date(2025, 1, 6), None, "rented")
    ]
