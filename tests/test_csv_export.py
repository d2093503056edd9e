from datetime import date, datetime
from itertools import product
from pathlib import Path

import pytest

from tablewright.operators.csv_import import import_csv
from tablewright.sources import csv_export
from tablewright.sources.csv_export import CsvExport, export_csv
from tablewright.sources.files import FileSystem
from tests.helpers import (
    SimulatedCrash,
    to_multiset,
    read_plain_csv_records,
    get_physical_plan,
)
from tests.odd_tables import csv_record

EDGE_CASE_TEXTS = [
    None,
    "NULL",
    *(
        "".join(c)
        for n in range(4)
        for c in product('",\n\r \\#a\t\0\ufeff😀', repeat=n)
    ),
]


def read_export_files(export):
    return [
        Path(file.path.removeprefix("file:")).read_bytes().decode()
        for file in export.files()
    ]


def test_edge_case_strings_are_written_exactly_and_round_trip(
    spark, frame, namespace, tmp_path
):
    rows = [(text, row_id, text) for row_id, text in enumerate(EDGE_CASE_TEXTS)]
    export = export_csv(
        spark,
        frame("a string, id bigint, b string", *rows),
        f"{tmp_path}/out",
        single_file=True,
    )
    assert to_multiset(export.records()) == to_multiset(
        [(csv_record(*row),) for row in rows]
    )
    assert to_multiset(export.read()) == to_multiset(rows)
    (result,) = import_csv(namespace, export.files()[0].path)
    assert to_multiset(namespace[result.table]) == to_multiset(rows)


def test_null_and_blank_rows_round_trip(spark, frame, tmp_path):
    for ddl, rows in {
        "a string": [(None,), ("",), (" ",), (None,)],
        "a string, b int": [(None, None)],
    }.items():
        export = export_csv(spark, frame(ddl, *rows), str(tmp_path))
        assert to_multiset(export.records()) == to_multiset(
            [(csv_record(*row),) for row in rows]
        )
        assert to_multiset(export.read()) == to_multiset(rows)


def test_dates_and_timestamps_round_trip(spark, frame, tmp_path):
    rows = [
        (date(1, 1, 1), datetime(2025, 3, 9, 2, 30, 0, 1)),
        (date(1582, 10, 10), None),
    ]
    export = export_csv(
        spark, frame("day date, moment timestamp_ntz", *rows), str(tmp_path)
    )
    assert to_multiset(export.records()) == to_multiset(
        [("0001-01-01,2025-03-09T02:30:00.000001",), ("1582-10-10,",)]
    )
    assert to_multiset(export.read()) == to_multiset(rows)


def test_every_file_has_a_header(spark, tmp_path):
    assert read_export_files(
        export_csv(spark, spark.range(0, 3, 1, 3), str(tmp_path))
    ) == ["id\n0\n", "id\n1\n", "id\n2\n"]
    assert read_export_files(
        export_csv(spark, "SELECT 1 AS a WHERE false", str(tmp_path))
    ) == ["a\n"]


def test_rerun_overwrites_export_unless_interrupted(spark, tmp_path, stopping_at):
    (tmp_path / "unrelated.txt").write_text("kept")
    export_csv(spark, "SELECT 'old' AS a", str(tmp_path))
    with stopping_at():
        export_csv(spark, "SELECT 'half' AS a", str(tmp_path))
    assert read_export_files(CsvExport(spark, str(tmp_path))) == ["a\nold\n"]
    export_csv(spark, "SELECT 'new' AS b", str(tmp_path))
    assert read_export_files(CsvExport(spark, str(tmp_path))) == ["b\nnew\n"]
    assert (tmp_path / "unrelated.txt").read_text() == "kept"


def test_partition_overwrite_preserves_other_partitions(spark, frame, tmp_path):
    export = CsvExport(spark, str(tmp_path))
    special_char_value = "a/b=c+d %é"
    export.replace_by(
        "part", frame("part string, n int", (special_char_value, 1), ("b", 2), ("c", 3))
    )
    original_folders = export.folders
    export.replace_by(
        "part",
        frame("part string, n int", (special_char_value, 10), ("b", 20)),
        only=["b", "c"],
    )
    assert to_multiset(export.read()) == to_multiset(
        [(special_char_value, 1), ("b", 20)]
    )
    assert export.folders.keys() == {special_char_value, "b"}
    assert export.folders[special_char_value] == original_folders[special_char_value]


def test_plain_csv_reader_sees_only_latest_committed_export(
    spark, tmp_path, stopping_at
):
    export_csv(spark, spark.range(0, 6, 1, 3), str(tmp_path))
    export_csv(spark, spark.range(10, 12, 1, 2), str(tmp_path))
    with stopping_at():
        export_csv(spark, spark.range(20, 29), str(tmp_path))
    assert sorted(read_plain_csv_records(spark, tmp_path)) == [("10",), ("11",)]
    export_csv(spark, spark.range(30, 31, 1, 4), str(tmp_path), single_file=True)
    assert {path.name: path.read_text() for path in tmp_path.glob("*.csv")} == {
        "export.csv": "id\n30\n"
    }


@pytest.mark.parametrize("moves", range(4))
def test_recovers_from_crash_between_renames_without_duplicates(
    spark, tmp_path, monkeypatch, moves
):
    export_csv(spark, spark.range(0, 4, 1, 2), str(tmp_path))
    original_move = FileSystem.move
    remaining_moves = iter(range(moves))

    def move_or_crash(*args):
        if next(remaining_moves, None) is None:
            raise SimulatedCrash
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileSystem, "move", move_or_crash)
        export_csv(spark, spark.range(3, -1, -1, 2), str(tmp_path))
    assert (
        max(to_multiset(read_plain_csv_records(spark, tmp_path)).values()) == 1
        if list(tmp_path.glob("*.csv"))
        else moves == 2
    )
    assert read_export_files(CsvExport(spark, str(tmp_path))) == [
        "id\n3\n2\n",
        "id\n1\n0\n",
    ]


def test_export_does_not_overwrite_unmanaged_file(spark, tmp_path):
    (tmp_path / "export.csv").write_text("kept")
    with pytest.raises(FileExistsError):
        export_csv(spark, "SELECT 1", str(tmp_path), single_file=True)
    assert (tmp_path / "export.csv").read_text() == "kept"


def test_records_are_read_lazily_unless_file_exceeds_size_limit(
    spark, frame, tmp_path, monkeypatch
):
    export = export_csv(
        spark, frame("a string, b int", ('x\n"' * 50_000, 1), (None, 2)), str(tmp_path)
    )
    lazy_df = export.records()
    assert "FileScan text" in get_physical_plan(lazy_df)
    monkeypatch.setattr(csv_export, "WHOLE_FILE_BYTES", 0)
    assert to_multiset(export.records()) == to_multiset(lazy_df)
