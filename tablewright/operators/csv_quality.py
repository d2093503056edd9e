"""Pre-load data quality checks for raw CSV records stored in a table.

``records`` has the columns ``folder`` and ``file_name`` (identifying the source file), ``record_id`` (a unique id
that orders the records within a file, header first) and ``record_text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    exists,
    expr,
    length,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from tablewright.functions.casts import is_parse_failure, parse_date, parse_integer
from tablewright.functions.csv import COMMA_DIALECT, unquote_field_sql
from tablewright.functions.logic import (
    any_of,
    prevent_filter_pushdown,
    first_matching_label,
)
from tablewright.functions.names import (
    UNIQUE_ID_TYPING_RULE,
    TypingRule,
    column_name_of,
)
from tablewright.operators.constraints import REASON
from tablewright.sources.csv_staging import BAD_ID, BAD_RECORD, DUPLICATE_ID
from tablewright.sources.scratch import checkpoint, store

FILE = ["folder", "file_name"]
FEW_FILES = 1000


def extract_file_headers(records: DataFrame) -> DataFrame:
    """Return the ``header_id`` and normalized column ``names`` for each file whose header has valid quoting.

    The result is ready to be joined to the records. It is broadcast if there are few files, and otherwise
    materialized so that Spark can split the skewed partition of a large file.
    """
    header_ids_df = (
        records.groupBy(*FILE)
        .agg(F.min("record_id").alias("record_id"))
        .select("record_id")
    )
    ids = [row.record_id for row in header_ids_df.take(FEW_FILES + 1)]
    if len(ids) > FEW_FILES:
        return store(
            _parse_header_names(records.join(header_ids_df, "record_id", "left_semi"))
        )
    # IN lists of up to ten ids are pushed down as individual values, which lets the scan skip nearly all of the text.
    is_header = any_of(
        col("record_id").isin(ids[start : start + 10])
        for start in range(0, len(ids), 10)
    )
    return broadcast(checkpoint(_parse_header_names(records.filter(is_header))))


def derive_schemas(
    records: DataFrame, rule: TypingRule = UNIQUE_ID_TYPING_RULE
) -> DataFrame:
    """Derive a column name and data type for each header field. ``name_ok`` is false for empty or duplicate names."""
    name = col("column_name")
    occurrences = size(F.filter("names", lambda other: other == name))
    name_ok = (name != "") & (occurrences == 1)
    return _explode_header_fields(extract_file_headers(records)).select(
        *FILE,
        "column_no",
        name,
        rule.data_type_of(name).alias("data_type"),
        name_ok.alias("name_ok"),
    )


def validate_records(
    records: DataFrame, id_pattern: str = UNIQUE_ID_TYPING_RULE.bigint_pattern
) -> DataFrame:
    """Return each data record with the ``reason`` it would fail to load, or null if it is valid.

    Columns whose name matches ``id_pattern`` must hold bigints that do not duplicate those of an earlier valid record
    in the same file.
    """
    id_positions = transform(
        "names", lambda name, pos: when(name.rlike(id_pattern), pos)
    )
    headers = extract_file_headers(records).withColumn(
        "id_places", array_compact(id_positions)
    )
    raw_ids = expr(
        f"transform(id_places, place -> {unquote_field_sql('get(tokens, place)')})"
    )
    ids = transform(
        raw_ids,
        lambda text: struct(text.alias("text"), parse_integer(text).alias("number")),
    )
    has_bad_id = exists(
        "ids",
        lambda parsed_id: is_parse_failure(parsed_id["text"], parsed_id["number"]),
    )
    validated_df = (
        _get_data_records(records, headers)
        .withColumn("ids", prevent_filter_pushdown(ids))
        .withColumn(
            "fault",
            first_matching_label({BAD_RECORD: ~col("well_formed"), BAD_ID: has_bad_id}),
        )
    )

    valid_ids_df = validated_df.filter("fault is null").select(
        "header_id", "record_id", posexplode("ids.number")
    )
    non_null_ids_df = checkpoint(valid_ids_df.filter("col is not null"))
    # Find first occurrences by aggregation and join them back by record, so a heavily duplicated id causes no skew.
    first_seen_df = non_null_ids_df.groupBy("header_id", "pos", "col").agg(
        F.min("record_id").alias("record_id")
    )
    duplicates_df = store(
        non_null_ids_df.join(first_seen_df, ["record_id", "pos"], "left_anti")
        .select("record_id")
        .distinct()
    )
    flagged_df = validated_df.join(
        duplicates_df.withColumn("repeat", lit(DUPLICATE_ID)), "record_id", "left"
    )
    return flagged_df.select(
        "record_id", *FILE, coalesce("fault", "repeat").alias(REASON), "record_text"
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Compute per-column statistics over each file's well-formed data records to help choose types, limits and keys."""
    headers = extract_file_headers(records)
    value = col("value")
    value_counts = (
        _get_data_records(records, headers)
        .filter("well_formed")
        .select("header_id", posexplode("tokens"))
        .groupBy(
            "header_id",
            expr("pos + 1 AS column_no"),
            expr(f"{unquote_field_sql('col')} AS value"),
        )
        .count()
    )
    count_conditions = {
        "row_count": lit(True),
        "null_count": value.isNull(),
        "empty_count": value == "",
        "integer_count": parse_integer(value).isNotNull(),
        "date_count": parse_date(value).isNotNull(),
    }
    profiles = value_counts.groupBy("header_id", "column_no").agg(
        *(
            F.sum(when(condition, col("count"))).alias(name)
            for name, condition in count_conditions.items()
        ),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
    )
    base_metrics = [
        "row_count",
        "null_count",
        "empty_count",
        "distinct_count",
        "max_length",
    ]
    return (
        _explode_header_fields(headers)
        .join(profiles, ["header_id", "column_no"], "left")
        .fillna(0, [*count_conditions, "distinct_count"])
        .select(*FILE, "column_no", *base_metrics, "integer_count", "date_count")
    )


def _parse_header_names(headers: DataFrame) -> DataFrame:
    names = transform(
        expr(f"transform(tokens, token -> {unquote_field_sql('token')})"),
        column_name_of,
    )
    valid_df = COMMA_DIALECT.with_tokens(headers, "record_text").filter(
        "field_count is not null"
    )
    return valid_df.select(
        *FILE, col("record_id").alias("header_id"), names.alias("names")
    )


def _explode_header_fields(headers: DataFrame) -> DataFrame:
    fields = headers.select("*", posexplode("names").alias("place", "column_name"))
    return fields.withColumn("column_no", col("place") + 1)


def _get_data_records(records: DataFrame, headers: DataFrame) -> DataFrame:
    tokenized_df = COMMA_DIALECT.with_tokens(
        records.join(headers, FILE).filter("record_id != header_id"), "record_text"
    )
    return tokenized_df.withColumn(
        "well_formed", expr("field_count <=> array_size(names)")
    )
