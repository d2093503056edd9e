"""Helpers for brute-force reference implementations."""

import re
import string

import duckdb

from tests.helpers import to_multiset

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def prose(prefix, count, start=0):
    """Return a text of `count` distinct synthetic words."""
    return " ".join(f"{prefix}{index}" for index in range(start, start + count))


def get_component_min_ids(nodes, edges):
    min_ids = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if min_ids[a] != min_ids[b]]:
        for a, b in unconverged_edges:
            min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b])
    return min_ids


def assert_matches_corpus_sql(result_df, data_dir, sql):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = connection.execute(sql)
    assert result_df.columns == [column[0] for column in expected.description]
    assert to_multiset(result_df) == to_multiset(expected.fetchall())
