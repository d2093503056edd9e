from datetime import date

import pytest
from pyspark.sql.functions import col, expr

from tablewright.functions.casts import parse_as, parse_date, parse_integer
from tablewright.functions.images import (
    extract_image_row,
    parse_row_image,
    to_row_image,
)
from tablewright.functions.names import (
    TypingRule,
    column_name,
    column_name_of,
    table_name,
)
from tablewright.functions.text import folded_name, concat_sorted, list_items


@pytest.fixture
def assert_maps(frame):
    def check(column_fn, cases):
        input_df = frame("text string", *((text,) for text in cases))
        assert dict(input_df.select("text", column_fn(col("text"))).collect()) == cases

    return check


def test_parse_integer_accepts_only_optional_sign_and_ascii_digits(assert_maps):
    invalid = [
        None,
        "",
        " ",
        "+",
        "1.5",
        "1e3",
        "1 2",
        "\t5",
        "5\n",
        "٥",
        "2147483648",
        "0x1F",
    ]
    valid = {" 12 ": 12, "+007": 7, "-2147483648": -2147483648, "0" * 40 + "1": 1}
    assert_maps(lambda text: parse_integer(text, "int"), dict.fromkeys(invalid) | valid)


def test_parse_date_accepts_two_formats_and_rejects_invalid_dates(assert_maps):
    invalid = [
        None,
        "",
        "1950",
        "1950-03",
        "2/30/1950",
        "25/11/1988",
        "1900-02-29",
        "0000-01-01",
        "3/9/50",
    ]
    valid = dict.fromkeys(
        ["1950-03-09", " 1950-3-9 ", "3/9/1950", "03/09/1950"], date(1950, 3, 9)
    )
    assert_maps(
        parse_date, dict.fromkeys(invalid) | valid | {"1/1/0001": date(1, 1, 1)}
    )


def test_parse_as_date_requires_iso_format(assert_maps):
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "2024-2-29": None,
        "2/29/2024": None,
        "2025-02-29": None,
    }
    assert_maps(lambda text: parse_as(text, "date"), cases)


def test_list_items_preserves_empty_items_and_trims_only_spaces(assert_maps):
    cases = {
        None: None,
        "": None,
        " ": [""],
        "a,,b": ["a", "", "b"],
        "a, a,": ["a", "a", ""],
        " \tx ": ["\tx"],
    }
    assert_maps(list_items, cases)
    assert_maps(lambda text: list_items(text, "|"), {"a,b | c": ["a,b", "c"]})


def test_folded_name_normalizes_case_and_whitespace_but_preserves_accents(assert_maps):
    assert_maps(
        folded_name,
        {"\tRoad \N{NO-BREAK SPACE}STORY\r\n": "road story", "É": "é", " ": ""},
    )


def test_concat_sorted_orders_by_code_point(frame):
    df = frame(
        "k int, v string",
        *((1, v) for v in ["a", "😀", None, "B", "", "a", "～"]),
        (2, None),
        (3, "")
    )
    assert dict(df.groupBy("k").agg(concat_sorted("v")).collect()) == {
        1: ", B, a, a, ～, 😀",
        2: None,
        3: "",
    }


def test_column_name_normalization_matches_in_python_and_spark(assert_maps):
    cases = {
        '"Order ID"': "order_id",
        "Unit-Price ($)": "unit_price____",
        "\tGröße\r": "gr__e",
        "😀": "_",
        None: "",
    }
    assert {field: column_name(field) for field in cases} == cases
    assert_maps(column_name_of, cases)


def test_table_name_strips_only_last_extension():
    assert [table_name(name) for name in ("b - C.csv", "a.b.csv", "plain", ".csv")] == [
        "b___c",
        "a_b",
        "plain",
        "",
    ]


def test_typing_rule_can_exclude_foreign_keys_from_unique_constraint():
    spec = TypingRule("_id$", unique=(0, "code")).spec(
        "t", ["a_id", "b_id", "width", "code"]
    )
    assert [(f.data_type, f.unique) for f in spec.fields] == [
        ("bigint", True),
        ("bigint", False),
        ("string", False),
        ("string", True),
    ]


def test_row_images_preserve_nulls_and_microseconds(spark):
    row = expr(
        "named_struct('id', bigint(NULL), 'name', 'é\"😀', 'at', TIMESTAMP_NTZ '2025-01-02 03:04:05.000006')"
    )
    expected = '{"id":null,"name":"é\\"😀","at":"2025-01-02T03:04:05.000006"}'
    assert spark.range(1).select(to_row_image(row)).first()[0] == expected


def test_malformed_row_images_are_treated_as_null(assert_maps):
    # The malformed JSON strings are synthetic test data.
    malformed = [
        None,
        "",
        "null",
        "1",
        '[{"id":1}]',
        '{"id":1',
        '{"id":1}}',
        '{"id":1} x',
        "{'id':1}",
        '{"id":"x"}',
    ]
    valid = {"{}": (None, None), ' { "name" : "a", "other": [1], "id": 1 } ': (1, "a")}
    assert_maps(
        lambda text: extract_image_row(parse_row_image(text, "id bigint, name string")),
        dict.fromkeys(malformed) | valid,
    )
