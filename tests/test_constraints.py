import pytest
from pyspark.sql.functions import col, lit

from tablewright.errors import ConstraintViolation, DeleteBlocked
from tablewright.operators import constraints
from tablewright.operators.mutations import delete_where
from tablewright.operators.referential import cascade_deletes
from tablewright.schema import Field, ForeignKey, TableSpec
from tests.helpers import to_multiset

ORDERS = TableSpec(
    "orders",
    (
        Field("id", "int"),
        Field("code", required=True, unique=True, max_length=3),
        Field("shop_id", "int", parent=ForeignKey("shops", "id")),
        Field("state", allowed=("new", "done"), default="new"),
    ),
    primary_key=("id",),
)


@pytest.fixture
def shops(frame):
    return {"shops": frame("id int", (1,))}


def test_nulls_satisfy_unique_constraint_but_violate_primary_key(frame):
    df = frame("a int, b int", (None, 1), (None, 1), (1, 1), (1, 2), (1, 2))
    assert constraints.find_duplicate_keys(df, ["a", "b"]).collect() == [(1, 2, 2)]
    violations_df = constraints.find_primary_key_violations(df, ["a", "b"])
    assert to_multiset(violations_df) == to_multiset(
        [(None, 1, 2, "null_key"), (1, 2, 2, "repeated")]
    )


def test_defaults_fill_omitted_columns_but_not_nulls(frame):
    assert constraints.apply_defaults(frame("id int", (1,)), ORDERS).collect() == [
        (1, None, None, "new")
    ]
    assert (
        constraints.apply_defaults(frame("state string", (None,)), ORDERS).first().state
        is None
    )


def test_enforce_schema_casts_fills_defaults_and_truncates(frame, shops):
    df = frame("code string, id string", ("abc   ", "1"), ("", "2"))
    assert to_multiset(constraints.enforce_schema(df, ORDERS, shops)) == to_multiset(
        [(1, "abc", None, "new"), (2, "", None, "new")]
    )


def test_enforce_schema_rejects_duplicates_after_truncation(frame, shops):
    with pytest.raises(ConstraintViolation, match="2 rows break unique on code"):
        constraints.enforce_schema(
            frame("id int, code string", (1, "abc"), (2, "abc ")), ORDERS, shops
        )


def test_counts_violations_per_constraint(frame, shops):
    df = frame(
        ORDERS.ddl,
        (1, "abcd", 9, ""),
        (1, None, 9, None),
        (None, "😀😀😀 ", None, "done"),
    )
    counts = {
        row[:2]: row.violations
        for row in constraints.count_violations(df, ORDERS, shops).collect()
    }
    assert counts == {
        ("id", "not_null"): 1,
        ("id", "unique"): 2,
        ("code", "not_null"): 1,
        ("code", "unique"): 0,
        ("code", "max_length"): 1,
        ("shop_id", "foreign_key"): 2,
        ("state", "check"): 1,
    }


def test_flags_each_invalid_row_with_its_first_violation(frame, shops):
    cases = {
        (1, None, 9, "odd"): "missing_value",
        (2, "abcd", 9, "odd"): "bad_state",
        (3, "abcd", 9, None): "too_long",
        (4, "a", 9, None): "unknown_shop",
        (5, "a", None, None): None,
        (6, "", 1, "new"): None,
    }
    flagged_df = constraints.flag_invalid_rows(frame(ORDERS.ddl, *cases), ORDERS, shops)
    assert {row[:-1]: row.reason for row in flagged_df.collect()} == cases


def make_child_spec(name, parent, cascade):
    return TableSpec(
        name,
        (
            Field("id", "int"),
            Field("up", "int", parent=ForeignKey(parent, "id", cascade)),
        ),
    )


CHILD_SPECS = [
    make_child_spec("loans", "boxes", False),
    make_child_spec("boxes", "shelves", True),
    make_child_spec("shelves", "shops", True),
]


@pytest.fixture
def family(frame):
    return {
        "shops": frame("id int", (1,), (2,)),
        "shelves": frame("id int, up int", (10, 1), (20, 2), (30, 99), (40, None)),
        "boxes": frame("id int, up int", (100, 10), (200, 20)),
        "loans": frame("id int, up int", (1000, 200)),
    }


def test_deletes_cascade_recursively_and_preserve_orphans(family):
    result = cascade_deletes(
        family, CHILD_SPECS, {"shops": delete_where(family["shops"], col("id") == 1)}
    )
    remaining_ids = {
        name: sorted(row.id for row in mutation.table.collect())
        for name, mutation in result.items()
    }
    assert remaining_ids == {"shops": [2], "shelves": [20, 30, 40], "boxes": [200]}


def test_non_cascading_foreign_key_on_descendant_blocks_delete(family):
    with pytest.raises(DeleteBlocked) as exc_info:
        cascade_deletes(
            family, CHILD_SPECS, {"shops": delete_where(family["shops"], lit(True))}
        )
    assert exc_info.value.blockers["loans"].collect() == [(1000, 200, 200)]
