"""Test helpers for comparing results, writing small input datasets and temporarily overriding settings."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.operators import graph, skew
from tablewright.plans.tables import SOURCE_TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "TIMESTAMP": "timestamp_ntz",
}


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or list of rows to a multiset, ignoring order but preserving duplicates."""
    return Counter(
        map(_to_hashable, rows if isinstance(rows, list) else rows.collect())
    )


def run_sql(data_dir: str, sql: str):
    """Run SQL against the tables in ``data_dir`` using in-process DuckDB."""
    connection = duckdb.connect()
    for spec in SOURCE_TABLES:
        path = Path(data_dir, f"{spec.name}.parquet")
        connection.execute(
            f"CREATE VIEW {spec.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.execute(sql)


def assert_matches_sql(result_df, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    cursor = run_sql(data_dir, sql)
    expected_dtypes = [
        (name, SPARK_TYPES[str(data_type)])
        for name, data_type, *_ in cursor.description
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} are not {expected_dtypes}"
    actual = to_multiset(result_df)
    expected = to_multiset(cursor.fetchall())
    assert (
        actual == expected
    ), f"unexpected {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"


def assert_log_in_statement_order(log_df, statement_expr: str) -> None:
    """Assert that log IDs are unique and follow statement order, and that each statement has one unique timestamp."""
    entries = sorted(log_df.selectExpr("log_id", statement_expr, "date_time").collect())
    statements = [entry[1] for entry in entries]
    assert len({entry.log_id for entry in entries}) == len(entries)
    assert statements == sorted(statements)
    assert (
        len(set(statements))
        == len({entry[1:] for entry in entries})
        == len({entry[2] for entry in entries})
    )


def assert_ids_map_one_to_one_to_names(links_df) -> None:
    """Assert that IDs are positive and map one-to-one to names within each dimension."""
    items = set(links_df.select("dimension", "item_name", "item_id").collect())
    assert (
        len(items)
        == len({item[:2] for item in items})
        == len({item[::2] for item in items})
    )
    assert all(item.item_id > 0 for item in items)


def write_parquet(path, spec, rows) -> None:
    schema = pa.schema(
        [(field.name, ARROW_TYPES[field.data_type]) for field in spec.fields]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(spec.columns, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder, **tables) -> str:
    """Write all source tables to ``folder`` and return its path. Tables not provided are written empty."""
    for spec in SOURCE_TABLES:
        write_parquet(
            Path(folder, f"{spec.name}.parquet"), spec, tables.get(spec.name, [])
        )
    return str(folder)


def write_files(folder, files: dict[str, str]) -> str:
    """Write text files verbatim, keyed by path relative to ``folder``, and return the folder path."""
    for name, text in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder)


@contextmanager
def configured(spark, setting: str, value):
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)


@contextmanager
def pretending_large(spark):
    """Force large-table code paths on small data: lower the hot key threshold to 5 rows and disable auto-broadcast."""
    skew_patch = patch.multiple(
        skew,
        HOT_KEY_ROWS=5,
        HOT_KEY_PARTITIONS=0,
        SAMPLE_FRACTION=1.0,
        MAX_BROADCAST_KEYS=1,
        MAX_BROADCAST_BYTES=1,
        COPIES_PER_TASK=3,
    )
    graph_patch = patch.object(graph, "EDGES_PER_TASK", 1)
    with skew_patch, graph_patch, configured(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        yield


def read_plain_csv_records(spark, path) -> list:
    """Read records with Spark's built-in CSV reader, as an external consumer would."""
    return spark.read.csv(
        str(path), header=True, multiLine=True, escape='"', recursiveFileLookup=True
    ).collect()


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class SimulatedCrash(Exception):
    """Raised by tests to simulate a job crash."""
