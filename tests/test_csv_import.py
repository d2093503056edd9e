"""Tests for importing CSV files with unknown schemas. The malformed CSV is synthetic test data."""

import pytest

from tablewright.operators.csv_import import import_csv
from tablewright.plans import deliveries
from tablewright.plans.tables import open_tables
from tablewright.sources.namespace import Namespace
from tests.helpers import to_multiset, write_files


def outcomes(namespace, path):
    return {
        result.file.name: result.outcome for result in import_csv(namespace, str(path))
    }


def test_folder_import_creates_one_typed_table_per_csv_file(namespace, tmp_path):
    files = {
        "A.csv": '"Order ID", Unit-Price ($) ,Width\r\n +07 ," x\r\n",\r\n,"",2\r\n,,\r\n',
        "b - c.csv": "only,header\n",
        **dict.fromkeys(
            ["d.CSV", "e.txt", "sub/f.csv", "k=1/g.csv", "folder.csv/h.csv"], "a\n1\n"
        ),
    }
    import_csv(namespace, write_files(tmp_path / "in", files))
    assert list(namespace) == ["a", "b___c"]
    assert namespace["a"].dtypes == [
        ("order_id", "bigint"),
        ("unit_price____", "string"),
        ("width", "bigint"),
    ]
    assert to_multiset(namespace["a"]) == to_multiset(
        [(7, " x\r\n", None), (None, "", 2), (None, None, None)]
    )
    assert (namespace["b___c"].columns, namespace["b___c"].count()) == (
        ["only", "header"],
        0,
    )


def test_invalid_file_aborts_entire_folder_import(namespace, tmp_path, caplog):
    cases = {
        "empty.csv": ("", "bad_header"),
        "colliding.csv": ("a,A\n", "bad_header"),
        "short.csv": ("id,a\nx,1\n1\n", "bad_record"),
        "long.csv": ("a\n1,2\n", "bad_record"),
        "quote.csv": ('a\n5" disk\n', "bad_record"),
        "blank id.csv": ('id\n1\n1\n""\n', "bad_id"),
        "repeat.csv": ("id,paid\n1,7\n2,+07\n", "repeated_id"),
        "x-y.csv": ("a\n", "bad_table_name"),
        "x_y.csv": ("a\n", "bad_table_name"),
        ".csv": ("a\n", "bad_table_name"),
        "sound.csv": ("id\n1\n", "other_file_failed"),
    }
    folder = write_files(
        tmp_path / "in", {name: text for name, (text, _) in cases.items()}
    )
    assert outcomes(namespace, folder) == {
        name: reason for name, (_, reason) in cases.items()
    }
    assert not (tmp_path / "tables").exists()
    assert "repeat.csv was not loaded into repeat: repeated_id" in caplog.text


def test_reimport_overwrites_rows_and_schema_only_on_success(
    spark, namespace, tmp_path, stopping_at
):
    write_files(
        tmp_path,
        {
            "1/t.csv": "id,a\n1,x\n",
            "1/u.csv": "c\n3\n",
            "2/T.txt": "id\nx\n",
            "3/T.txt": "b\ny\n",
        },
    )
    import_csv(namespace, f"{tmp_path}/1")
    assert outcomes(namespace, tmp_path / "2/T.txt") == {"T.txt": "bad_id"}
    with stopping_at():
        import_csv(namespace, f"{tmp_path}/3/T.txt")
    assert Namespace(spark, namespace.root)["t"].collect() == [(1, "x")]

    import_csv(namespace, f"{tmp_path}/3/T.txt")
    assert [
        row.asDict() for name in namespace for row in namespace[name].collect()
    ] == [{"b": "y"}, {"c": "3"}]


def test_missing_path_raises_file_not_found(namespace, tmp_path):
    with pytest.raises(FileNotFoundError):
        import_csv(namespace, f"{tmp_path}/nowhere")


def test_input_columns_do_not_collide_with_internal_columns(namespace, tmp_path):
    import_csv(
        namespace,
        write_files(
            tmp_path / "in", {"t.csv": "text,tokens,file no,$position,1st\na,b,c,d,e\n"}
        ),
    )
    assert namespace["t"].first().asDict() == {
        "text": "a",
        "tokens": "b",
        "file_no": "c",
        "_position": "d",
        "1st": "e",
    }


@pytest.fixture
def delivered(tmp_path):
    files = {
        "old/people.csv": "Person ID,Name,Town\n1,Ann,Ur\n2,Bo,Ur\n3,,Ur\n",
        "old/notes.txt": "note\nhi\n",
        "old/sub/people.csv": "name\nCy\n",
        "new/people.csv": 'person_id,tier,name\n2,a,Bo\n3,a,""\n4,a,Di\n',
        "facts/sales.csv": "id,person_id,width\n1,2,wide\n2,2,\n",
    }
    return write_files(tmp_path / "in", files)


def test_folders_are_imported_independently(spark, delivered):
    imported_df = deliveries.import_folders(spark, delivered)
    expected_counts = {
        ("old", "people"): 3,
        ("new", "people"): 3,
        ("old/sub", "people"): 1,
    }
    assert to_multiset(imported_df.select("folder", "table_name")) == expected_counts
    assert (
        "new",
        "people",
        ("person_id", "tier", "name"),
        ("3", "a", ""),
    ) in to_multiset(imported_df)


def test_files_are_imported_independently_regardless_of_extension(spark, delivered):
    load_report = to_multiset(deliveries.import_files(spark, delivered))
    assert len(load_report) == 5
    assert {
        ("old", "notes.txt", "notes", "loaded", 1),
        ("facts", "sales.csv", "sales", "bad_id", None),
    } < set(load_report)


def test_fact_files_allow_duplicate_foreign_keys(spark, delivered):
    cells_df = deliveries.import_fact_files(spark, f"{delivered}/facts").select("cells")
    assert to_multiset(cells_df) == to_multiset(
        [(["1", "2", "wide"],), (["2", "2", None],)]
    )


def test_refresh_loads_each_table_from_latest_valid_folder(spark, delivered):
    tables_df = deliveries.refresh_tables(
        spark, [f"{delivered}/{name}" for name in ("old", "new", "facts")]
    )
    assert tables_df.collect() == [("people", "new", ["person_id", "tier", "name"], 3)]


def test_diff_files_compares_only_shared_columns(spark, tmp_path):
    old_csv = 'id,b,a,a,gone\n1,x,x,x,x\n2,,x,x,x\n3,"open,x,x,x\n4,x,x,x,x\nx,x,x,x,x\n5,x\n6,x,x,x,x\n'
    new_csv = 'key,a,b,,\n2,y,"",,\n3,x,x,,\n4,y,y,,\n04,x,x,,\n,x,x,,\n6,x,x,y,y\n'
    write_files(tmp_path, {"old.csv": old_csv, "new.csv": new_csv})
    changes_df = deliveries.diff_files(
        spark, f"{tmp_path}/old.csv", f"{tmp_path}/new.csv", "id"
    )
    assert to_multiset(changes_df) == to_multiset(
        [(1, "DELETE", []), (2, "UPDATE", ["a", "b"]), (3, "INSERT", [])]
    )


def test_every_checked_record_is_either_valid_or_quarantined(spark, odd_dir, tmp_path):
    quarantined_df = deliveries.quarantine_bad_csv_records(
        spark, odd_dir, str(tmp_path)
    )
    tables = open_tables(spark, odd_dir, str(tmp_path))
    valid_df = tables["sound_csv_records"]
    checked_df = tables["csv_records"].filter(
        "file_name NOT IN ('broken header.csv', 'any header.csv')"
    )
    header_ids_df = (
        checked_df.groupBy("folder", "file_name")
        .min("record_id")
        .select("min(record_id)")
    )
    output_ids_df = valid_df.select("record_id").union(
        quarantined_df.select("record_id")
    )
    assert to_multiset(output_ids_df.union(header_ids_df)) == to_multiset(
        checked_df.select("record_id")
    )
    partition_dirs = {path.rpartition("/")[0] for path in valid_df.inputFiles()}
    assert (
        len(partition_dirs) == valid_df.select("folder", "file_name").distinct().count()
    )
