"""Test the parallel CSV reader against a character-by-character reference parser. The malformed CSV data is synthetic."""

import gzip
from itertools import product
from random import Random

import pytest

from tablewright.functions.csv import COMMA_DIALECT, Dialect, unquote_field_sql
from tablewright.schema import Field, TableSpec
from tablewright.sources import csv_records
from tablewright.sources.csv_records import read_records
from tablewright.sources.csv_staging import StagedCsvFiles
from tablewright.sources.files import FileSystem
from tablewright.sources.scratch import store
from tests.helpers import to_multiset, write_files
from tests.odd_tables import TEXTS, csv_record

OPEN, BROKEN = "open", "broken"


def parse_record(record: str):
    """Return the record's fields, OPEN if it ends inside a quoted field, or BROKEN if it is malformed."""
    fields, state = [None], "start"
    for char in record.removesuffix("\r"):
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == ",":
            fields.append(None)
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1], state = "" if state == "start" else fields[-1] + char, "quoted"
        elif char == '"' or state == "closed":
            return BROKEN
        else:
            fields[-1], state = (fields[-1] or "") + char, "plain"
    return OPEN if state == "quoted" else fields


def split_records(text: str) -> list[str]:
    lines = text.removesuffix("\n").split("\n") if text else []
    records = []
    while lines:
        line_count = next(
            (
                n
                for n in range(1, len(lines) + 1)
                if parse_record("\n".join(lines[:n])) != OPEN
            ),
            1,
        )
        if parse_record("\n".join(lines[:line_count])) == BROKEN:
            line_count = 1
        records.append("\n".join(lines[:line_count]))
        del lines[:line_count]
    return records


def read(spark, input_dir) -> dict[str, list[str]]:
    files = FileSystem(spark, str(input_dir)).files(str(input_dir))
    rows = sorted(read_records(spark, files).collect())
    assert len({row[:2] for row in rows}) == len(rows)
    assert {row.file_no for row in rows} == {
        row.file_no for row in rows if row.position == 0
    }
    return {
        file.name: [row.text for row in rows if row.file_no == file_no]
        for file_no, file in enumerate(files)
    }


@pytest.fixture
def split_files_every(configure, monkeypatch):
    """Set a small input split size for CSV files without affecting the Parquet files that store their records."""

    def store_and_reset_split_size(*args):
        stored = store(*args)
        configure("spark.sql.files.maxPartitionBytes", "128m")
        return stored

    monkeypatch.setattr(csv_records, "store", store_and_reset_split_size)
    return lambda split_bytes: configure(
        "spark.sql.files.maxPartitionBytes", split_bytes
    )


def test_tokenizer_matches_reference_parser_on_all_short_records(frame):
    records = [
        "".join(chars)
        for length in range(6)
        for chars in product('",a\r\n', repeat=length)
    ]
    tokenized_df = COMMA_DIALECT.with_tokens(
        frame("text string", *((record,) for record in records)), "text"
    )
    valid_df = tokenized_df.filter("field_count = size(tokens)")
    actual = dict(
        valid_df.selectExpr(
            "text", f"transform(tokens, token -> {unquote_field_sql('token')})"
        ).collect()
    )
    assert actual == {
        record: parse_record(record)
        for record in records
        if parse_record(record) not in (OPEN, BROKEN)
    }


@pytest.mark.parametrize("split_bytes", [3, 17, 64, 1 << 20])
def test_records_are_independent_of_split_boundaries(
    spark, tmp_path, split_files_every, split_bytes
):
    rng = Random(split_bytes)
    file_count = min(split_bytes, 30)
    fragments = ['"', '"', '""', ",", '",', ',"', "\n", "\n", "\n", "\r\n", "é", "abc"]
    files = {
        f"noise {n}.csv": "".join(rng.choices(fragments, k=40))
        for n in range(file_count)
    }
    files["sound.csv"] = "".join(
        csv_record(*rng.choices([*TEXTS, "\n", ",\n\n,"], k=2)) + "\n"
        for _ in range(30)
    )
    split_files_every(split_bytes)
    assert read(spark, write_files(tmp_path, files)) == {
        name: split_records(text) for name, text in files.items()
    }


def test_field_can_span_multiple_splits(spark, tmp_path, split_files_every):
    long_record = csv_record(1, 'line, "quoted"\n' * 200 + "plain\n" * 300)
    split_files_every(256)
    input_dir = write_files(tmp_path, {"a.csv": f"id,text\n{long_record}\n2,end"})
    assert read(spark, input_dir) == {"a.csv": ["id,text", long_record, "2,end"]}


def test_ambiguous_quotes_are_paired_across_splits(spark, tmp_path, split_files_every):
    records = [csv_record(i, "\n" + "text\n" * (i % 5)) for i in range(40)]
    split_files_every(19)
    assert read(spark, write_files(tmp_path, {"a.csv": "\n".join(records)})) == {
        "a.csv": records
    }


def test_detects_invalid_encoding_in_record_spanning_splits(
    spark, tmp_path, split_files_every
):
    (tmp_path / "a.csv").write_bytes(b'text\n"one\n\xff\ntwo\nthree"\n')
    split_files_every(8)
    errors, row_counts = StagedCsvFiles.at(spark, str(tmp_path)).check(
        {0: TableSpec("t", (Field("text"),))}
    )
    assert (errors, row_counts) == ({0: "bad_record"}, {0: 1})


def test_unclosed_quote_affects_only_its_own_line(spark, tmp_path):
    lines = ["a,b", '1,"open', "2,plain", '3,"sound"', '4,"two\nlines"']
    assert read(spark, write_files(tmp_path, {"a.csv": "\n".join(lines)})) == {
        "a.csv": lines
    }


def test_handles_special_filenames_bom_gzip_and_empty_files(spark, tmp_path):
    names = ["_under.csv", ".dot.csv", "x[1]{2}*?.csv", "50% a+b #1.csv", "é.csv"]
    write_files(
        tmp_path, {name: f"\ufeffa\n{name}\n" for name in names} | {"empty.csv": ""}
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b'a\n"x\ny"\n'))
    expected = {name: ["a", name] for name in names} | {
        "empty.csv": [],
        "packed.csv.gz": ["a", '"x\ny"'],
    }
    assert read(spark, tmp_path) == expected


def test_rejects_records_that_violate_declared_schema(spark, tmp_path):
    spec = TableSpec("t", (Field("id", "bigint"), Field("text")))
    (tmp_path / "a.csv").write_bytes(b'h\n1;"a;b"\n2;a,b\n;""\nx;y\n3\n4;a"b\n5;\xff\n')
    valid_df, rejected_df = StagedCsvFiles.at(
        spark, str(tmp_path), Dialect(";")
    ).sort_out(spec)
    assert to_multiset(valid_df) == to_multiset([(1, "a;b"), (2, "a,b"), (None, "")])
    assert to_multiset(rejected_df) == to_multiset(
        [
            ("x;y", "bad_value"),
            *((text, "bad_record") for text in ("3", '4;a"b', "5;\ufffd")),
        ]
    )
