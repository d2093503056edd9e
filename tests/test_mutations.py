import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tablewright.errors import ConstraintViolation
from tablewright.operators import mutations
from tablewright.operators.audit import read_audit_log, apply_mutation, chain_mutations
from tablewright.schema import Field, TableSpec
from tests.helpers import assert_log_in_statement_order, to_multiset

ROW_SCHEMA = "id int, v string"


def test_upsert_overwrites_with_null_logs_noop_updates_and_inserts_null_keys(frame):
    target_df = frame(ROW_SCHEMA, (1, "a"), (2, "b"), (None, "c"))
    result = mutations.upsert(
        target_df, frame(ROW_SCHEMA, (1, "a"), (2, None), (3, "d"), (None, "c")), "id"
    )
    assert to_multiset(result.table) == to_multiset(
        [(1, "a"), (2, None), (3, "d"), (None, "c"), (None, "c")]
    )
    assert to_multiset(result.changes) == to_multiset(
        [
            ("UPDATE", (1, "a"), (1, "a")),
            ("UPDATE", (2, "b"), (2, None)),
            ("INSERT", None, (3, "d")),
            ("INSERT", None, (None, "c")),
        ]
    )


def test_upsert_rejects_duplicate_source_keys(frame):
    with pytest.raises(ConstraintViolation):
        mutations.upsert(frame(ROW_SCHEMA), frame(ROW_SCHEMA, (1, "a"), (1, "a")), "id")


def test_insert_ignore_inserts_first_row_per_new_key(frame):
    source_df = frame(
        ROW_SCHEMA, (1, "new"), (2, "b"), (2, None), (None, "n"), (None, "n")
    )
    result = mutations.insert_ignore(frame(ROW_SCHEMA, (1, "a")), source_df, ["id"])
    assert to_multiset(result.table) == to_multiset(
        [(1, "a"), (2, None), (None, "n"), (None, "n")]
    )
    assert mutations.insert_ignore(
        result.table, source_df.dropna(subset="id"), ["id"]
    ).inserted.isEmpty()


def test_insert_select_maps_columns_by_position_and_casts(frame):
    result = mutations.insert_select(
        frame(ROW_SCHEMA), frame("v string, id int", ("1", 2))
    )
    assert (result.table.dtypes, result.table.collect()) == (
        [("id", "int"), ("v", "string")],
        [(1, "2")],
    )


def test_delete_keeps_rows_where_predicate_is_null(frame):
    result = mutations.delete_where(
        frame(ROW_SCHEMA, (1, "53"), (2, "053"), (3, None)), col("v") == "53"
    )
    assert (to_multiset(result.table), result.deleted.collect()) == (
        to_multiset([(2, "053"), (3, None)]),
        [(1, "53")],
    )


def test_audit_log_records_full_rows_with_null_ids_and_appends_across_commits(
    namespace, frame
):
    spec = TableSpec("t", (Field("id", "int", unique=True), Field("v")))
    insert_result = mutations.insert_rows(
        frame(ROW_SCHEMA), frame("v string", ("53",), ("34",), ("34",)), spec
    )
    delete_result = mutations.delete_where(insert_result.table, col("v") == "53")
    namespace.commit(
        apply_mutation(
            namespace, "t", chain_mutations(insert_result, delete_result), audit=True
        )
    )
    namespace.commit(
        apply_mutation(
            namespace,
            "t",
            mutations.upsert(namespace["t"], frame(ROW_SCHEMA, (1, None)), "id"),
        )
    )

    log_df = read_audit_log(namespace, "t")
    entries = [
        (
            entry.operation,
            json.loads(entry.old_data or "null"),
            json.loads(entry.new_data or "null"),
        )
        for entry in sorted(log_df.collect())
    ]
    assert sorted(new_row["v"] for _, _, new_row in entries[:3]) == ["34", "34", "53"]
    assert entries[3:] == [
        ("DELETE", {"id": None, "v": "53"}, None),
        ("INSERT", None, {"id": 1, "v": None}),
    ]
    assert_log_in_statement_order(log_df, "greatest(log_id, 3)")
    assert namespace["t"].count() == 3


keys = st.sampled_from([None, 1, 2, 3])
values = st.sampled_from([None, "", "x", "y"])
rows = st.tuples(keys, values, values)
mutation_kinds = st.sampled_from(["upsert", "upsert", "partial", "delete"])


def with_unique_keys(elements, key_fn):
    return st.lists(
        elements,
        min_size=3,
        max_size=5,
        unique_by=lambda element: key_fn(element) or object(),
    )


@given(
    stored=with_unique_keys(rows, lambda row: row[0]),
    statements=st.lists(
        with_unique_keys(st.tuples(rows, mutation_kinds), lambda change: change[0][0]),
        min_size=4,
        max_size=8,
    ),
)
def test_batched_statements_match_sequential_execution(frame, stored, statements):
    expected_rows, expected_changes, feed_rows = list(stored), [], []
    for statement_no, statement in enumerate(statements):
        for (key, a, b), kind in statement:
            source_row = (key, None if kind == "partial" else a, b)
            feed_rows.append(
                (
                    statement_no,
                    source_row,
                    kind == "delete",
                    ["a"] if kind == "partial" else [],
                )
            )
            old_row = next(
                (row for row in expected_rows if key is not None and row[0] == key),
                None,
            )
            new_row = (
                None
                if kind == "delete"
                else (
                    (key, old_row[1], b)
                    if old_row and kind == "partial"
                    else source_row
                )
            )
            expected_rows = [row for row in expected_rows if row is not old_row] + (
                [new_row] if new_row else []
            )
            if old_row or new_row:
                expected_changes.append(
                    (
                        statement_no,
                        (
                            "UPDATE"
                            if old_row and new_row
                            else "INSERT" if new_row else "DELETE"
                        ),
                        old_row,
                        new_row,
                    )
                )

    schema = "id int, a string, b string"
    feed_df = frame(
        f"statement int, row struct<{schema}>, is_delete boolean, omitted array<string>",
        *feed_rows,
    )
    result = mutations.apply_statements(frame(schema, *stored), feed_df, "id")
    assert (to_multiset(result.table), to_multiset(result.changes)) == (
        to_multiset(expected_rows),
        to_multiset(expected_changes),
    )
