"""Parse CSV files into records in parallel, even when quoted fields contain line breaks.

Spark's ``multiLine`` CSV mode assigns each file to a single task. Here Spark reads the files once, as lines in
byte-range splits, and each task assembles its lines into records without a shuffle. A task cannot know whether a
quoted field crosses a split boundary, so it tags the *edges* (the leading and trailing lines that would then parse
differently) and emits a one-row summary per split. The summaries identify the boundaries that are actually crossed,
and only those edges are shuffled and reparsed.

An unterminated quote corrupts only its own line. It does not consume the rest of the file.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    expr,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright.functions.csv import COMMA_DIALECT, Dialect, has_odd_quotes
from tablewright.session import create_local_df
from tablewright.sources.csv_splits import (
    CLOSES,
    PARSED_SPLIT_SCHEMA,
    MARK,
    OPENS,
    RECORD_SCHEMA,
    cut_splits,
    recut_edge,
)
from tablewright.sources.files import File, FileSystem, literal
from tablewright.sources.scratch import new_scratch_path, store

_EDGE = ["file_no", "edge"]
_CROSSED_EDGE = "file_no int, edge bigint, open_record bigint, closed_later boolean"


def read_records(
    spark: SparkSession,
    files: Sequence[File],
    dialect: Dialect = COMMA_DIALECT,
    unreadable: set[int] | None = None,
) -> DataFrame:
    """Read UTF-8 CSV records, materialized in scratch space so that validation and loading see the same bytes.

    ``file_no`` is an index into ``files``. ``position`` orders a file's records and is 0 for its header.
    ``text`` is the raw record without its trailing LF. An unreadable file fails the job unless ``unreadable``
    is given, in which case the file is skipped and its index is added to that set.
    """
    records_df = _parse_splits(
        spark,
        dict(enumerate(_ensure_readable(spark, f) for f in files)),
        dialect,
        unreadable,
    )

    # Safe to collect: one small row per split is no more than Spark itself holds to plan the scan.
    summaries = (
        records_df.where("summary is not null")
        .select("file_no", "position", "summary.*")
        .collect()
    )
    by_file = groupby(sorted(summaries), key=lambda split: split.file_no)
    crossed_edges = [
        (file_no, *edge)
        for file_no, splits in by_file
        for edge in _find_crossed_boundaries(splits)
    ]
    if crossed_edges:
        edges_df = broadcast(create_local_df(spark, crossed_edges, _CROSSED_EDGE))
        reparsed_df = store(
            _reassemble_boundary_records(records_df.join(edges_df, _EDGE), dialect)
        )
        records_df = records_df.join(edges_df, _EDGE, "left_anti").unionByName(
            reparsed_df, allowMissingColumns=True
        )
    return records_df.select("file_no", "position", "text")


def _parse_splits(
    spark: SparkSession,
    files: dict[int, File],
    dialect: Dialect,
    unreadable: set[int] | None,
) -> DataFrame:
    while files:
        lines_df = _read_lines(spark, files).withColumn("role", _classify_line(dialect))
        try:
            return store(
                lines_df.mapInArrow(cut_splits, from_arrow_schema(PARSED_SPLIT_SCHEMA)),
                "file_no",
            )
        except (Py4JJavaError, PySparkException) as error:
            failed_uris = {
                urlsplit(uri)
                for uri in re.findall(
                    r"FAILED_READ_FILE.* reading file (\S+)\. ", str(error)
                )
            }
            failed_file_nos = {
                file_no
                for file_no, file in files.items()
                if urlsplit(file.uri) in failed_uris
            }
            if unreadable is None or not failed_file_nos:
                raise
            unreadable |= failed_file_nos
            files = {
                file_no: file
                for file_no, file in files.items()
                if file_no not in failed_file_nos
            }
    return create_local_df(spark, [], from_arrow_schema(PARSED_SPLIT_SCHEMA))


def _read_lines(spark: SparkSession, files: Mapping[int, File]) -> DataFrame:
    """Read each ``line`` with its ``file_no`` and the ``start`` offset of its split."""
    uris = {file_no: file.uri for file_no, file in files.items()}
    if len(set(uris.values())) < len(files):
        raise ValueError("the same file was given twice")
    # The lookup has one row per file. Broadcasting it keeps the lines of each split together and in order.
    file_lookup_df = broadcast(
        create_local_df(spark, uris.items(), "file_no int, uri string")
    )
    return (
        spark.read.text([literal(file.path) for file in files.values()], lineSep="\n")
        .selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS start",
            "value AS line",
        )
        .join(file_lookup_df, "uri", "left")
        .selectExpr(
            "coalesce(file_no, raise_error('unlisted file ' || uri)) AS file_no",
            "start",
            "line",
        )
    )


def _classify_line(dialect: Dialect) -> Column:
    line = col("line")
    quote_flags = (
        dialect.opens_field(line).cast("int") * OPENS
        + dialect.closes_field(line).cast("int") * CLOSES
    )
    role = (
        when(dialect.continues_field(line), 0)
        .when(has_odd_quotes(line), MARK + quote_flags)
        .otherwise(MARK)
    )
    return role.cast("tinyint")


def _find_crossed_boundaries(
    splits: Iterable[Row],
) -> Iterator[tuple[int, int | None, bool]]:
    """Track the quote state across a file's ordered splits and yield each edge that a record crosses.

    Each tuple holds the edge, the position of the record that continues into it (if any), and whether a record
    continues past it.
    """
    open_record_by_edge, continuing_edges = {}, set()
    open_record, spanned_edges = None, []
    for split in splits:
        spanned_edges.append(split.position)
        if split.last_mark is None:
            continue
        if open_record is not None and split.first_closes:
            open_record_by_edge |= dict.fromkeys(spanned_edges[1:], open_record)
            continuing_edges.update(spanned_edges[:-1])
        open_record = (
            split.last_mark if split.leaves_open[open_record is not None] else None
        )
        spanned_edges = [split.last_edge]
    return (
        (edge, open_record_by_edge.get(edge), edge in continuing_edges)
        for edge in open_record_by_edge.keys() | continuing_edges
    )


def _reassemble_boundary_records(
    edge_records_df: DataFrame, dialect: Dialect
) -> DataFrame:
    # Splitting as Latin-1 preserves every byte, even in a record that is not valid UTF-8.
    exploded_df = edge_records_df.select(
        "*", posexplode(F.split(expr("decode(binary(text), 'ISO-8859-1')"), "\n"))
    )
    lines_df = exploded_df.selectExpr(
        *_EDGE,
        "open_record",
        "closed_later",
        "position + pos AS position",
        "string(encode(col, 'ISO-8859-1')) AS line",
    ).withColumn("role", _classify_line(dialect))
    fragments_df = lines_df.groupBy(*_EDGE).applyInArrow(
        recut_edge, from_arrow_schema(RECORD_SCHEMA)
    )
    sorted_fragments = sort_array(collect_list(struct("edge", "text")))["text"]
    return fragments_df.groupBy("file_no", "position").agg(
        array_join(sorted_fragments, "\n").alias("text")
    )


def _ensure_readable(spark: SparkSession, file: File) -> File:
    """Return the file, or a copy if Spark would mishandle its name (``_a.csv``, ``a:b.csv``, plain-text ``a.gz``)."""
    has_safe_name = not file.hidden and ":" not in file.name
    if has_safe_name and (
        file.name.endswith(".csv")
        or not FileSystem(spark, file.path).has_false_suffix(file.path)
    ):
        return file
    copy_path = f"{new_scratch_path(spark, 'renamed')}/file.csv"
    return FileSystem(spark, copy_path).copy_in(file.path, copy_path)
