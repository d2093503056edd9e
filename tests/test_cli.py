from pathlib import Path

from tablewright.cli import main
from tests.helpers import write_files


def test_import_upsert_delete_and_export(spark, tmp_path, capsys):
    # The names are synthetic test data.
    files = {
        "in/People.csv": "ID,Name\n1,Ann\n2,Bo\n",
        "more.csv": "id,name\n2,\n3,Cy\n",
        "bad.csv": "id\nx",
    }
    write_files(tmp_path, files)
    tables_dir = str(tmp_path / "tables")
    assert main(["import", tables_dir, f"{tmp_path}/in"]) == 0
    assert (
        main(["upsert", tables_dir, "people", f"{tmp_path}/more.csv", "id", "--audit"])
        == 0
    )
    assert main(["upsert", tables_dir, "people", f"{tmp_path}/bad.csv", "id"]) == 1
    assert main(["delete", tables_dir, "people", "name = 'Ann'"]) == 0
    assert capsys.readouterr().out.splitlines() == [
        "People.csv: loaded, 2 rows, people",
        "more.csv: loaded, 2 rows, people",
        "bad.csv: bad_id",
    ]

    query = "SELECT operation, old_data FROM people_audit_log"
    assert main(["export", tables_dir, query, f"{tmp_path}/out", "--single-file"]) == 0
    header, *records = (
        Path(capsys.readouterr().out.strip().removeprefix("file:"))
        .read_text()
        .splitlines()
    )
    assert (header, sorted(records)) == (
        "operation,old_data",
        [
            'DELETE,"{""id"":1,""name"":""Ann""}"',
            "INSERT,",
            'UPDATE,"{""id"":2,""name"":""Bo""}"',
        ],
    )


def test_run_command_saves_job_result(spark, odd_dir, tmp_path):
    assert (
        main(["run", "check_rental_status", odd_dir, "--save", f"{tmp_path}/result"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() > 0


def test_missing_table_or_path_prints_error_without_traceback(spark, tmp_path, capsys):
    assert main(["delete", str(tmp_path), "nothing", "true"]) == 1
    assert main(["import", str(tmp_path), "nowhere"]) == 1
    assert (
        capsys.readouterr().err
        == "tablewright: there is no table 'nothing'\ntablewright: nowhere does not exist\n"
    )
