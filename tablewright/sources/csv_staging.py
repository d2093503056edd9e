"""Stage CSV files before loading: read their headers, validate their records and parse them into typed rows."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, when

from tablewright.functions.casts import is_parse_failure, parse_as
from tablewright.functions.csv import COMMA_DIALECT, Dialect, unquote_field_sql
from tablewright.functions.logic import any_of, first_matching_label
from tablewright.schema import Field, TableSpec
from tablewright.session import create_local_df
from tablewright.sources.csv_records import read_records
from tablewright.sources.files import File, FileSystem
from tablewright.sources.scratch import store

# Row lineage columns. Names derived from headers never contain "#", so these cannot collide with data columns.
FILE_NO, FILE_NAME, POSITION, OMITTED = (
    "#file_no",
    "#file_name",
    "#position",
    "#omitted",
)

UNREADABLE = "unreadable"
BAD_HEADER = "bad_header"
BAD_RECORD = "bad_record"
BAD_ID = "bad_id"
BAD_VALUE = "bad_value"
DUPLICATE_ID = "repeated_id"
MALFORMED_REASONS = (UNREADABLE, BAD_HEADER, BAD_RECORD, BAD_ID, BAD_VALUE)
_REASONS_BY_SEVERITY = (BAD_RECORD, BAD_ID, BAD_VALUE, DUPLICATE_ID)

_CHECKS_SCHEMA = "file_no int, width int, checked array<struct<place int, data_type string, is_unique boolean>>"
_FILE_MAPPING_SCHEMA = (
    f"file_no int, places array<int>, `{FILE_NAME}` string, `{OMITTED}` array<string>"
)


class StagedCsvFiles:
    """A batch of CSV files, read in one job and validated in another.

    Files are identified by their index in ``files``. A *layout* is a ``TableSpec`` that lists a file's fields in
    file order. ``unreadable`` holds the files that could not be read at all.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: Sequence[File],
        dialect: Dialect = COMMA_DIALECT,
    ):
        self.spark = spark
        self.files = list(files)
        failed_reads: set[int] = set()
        self._records = dialect.with_tokens(
            read_records(spark, files, dialect, failed_reads), "text"
        )
        self.unreadable = dict.fromkeys(failed_reads, UNREADABLE)

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, dialect: Dialect = COMMA_DIALECT
    ) -> StagedCsvFiles:
        """Stage a single file, or the part files of a directory that holds one table."""
        return cls(
            spark,
            FileSystem(spark, path).files_at(path, lambda file: not file.hidden),
            dialect,
        )

    @cached_property
    def headers(self) -> list[list[str | None] | None]:
        """The header fields of each file; None if the file is empty or the header has malformed quoting."""
        headers_df = self._records.filter("position = 0 and field_count is not null")
        headers_by_file = dict(
            headers_df.selectExpr(
                "file_no", f"transform(tokens, token -> {unquote_field_sql('token')})"
            ).collect()
        )
        return [headers_by_file.get(file_no) for file_no in range(len(self.files))]

    def check(
        self, layouts: Mapping[int, TableSpec]
    ) -> tuple[dict[int, str], dict[int, int]]:
        """Validate the files. Return the most severe error per invalid file and the data record count per file."""
        if not layouts:
            return {}, {}
        checks = [
            (file_no, len(layout.fields), _get_fields_to_validate(layout))
            for file_no, layout in layouts.items()
        ]
        cells_df = (
            self._data_with(checks, _CHECKS_SCHEMA)
            .selectExpr(
                "file_no",
                "tokens",
                "field_count <=> width AS well_formed",
                "posexplode_outer(checked)",
            )
            .selectExpr(
                "file_no",
                "well_formed",
                "pos",
                "col.*",
                f"{unquote_field_sql('get(tokens, col.place)')} AS text",
            )
            .withColumn(
                "value",
                _normalize_cell_value(
                    {f.data_type for layout in layouts.values() for f in layout.fields}
                ),
            )
        )
        error_sql = f"""
            CASE WHEN NOT well_formed THEN '{BAD_RECORD}'
                 WHEN text IS NOT NULL AND value IS NULL THEN IF(data_type = 'bigint', '{BAD_ID}', '{BAD_VALUE}')
            END AS fault"""
        file_stats = (
            cells_df.groupBy(
                "file_no",
                "pos",
                expr(error_sql),
                expr("IF(is_unique, value, NULL) AS key"),
            )
            .count()
            .groupBy("file_no")
            .agg(
                expr(
                    f"collect_set(IF(key IS NOT NULL AND count > 1, coalesce(fault, '{DUPLICATE_ID}'), fault))"
                ),
                # A record has one cell per validated field, so count only first cells to get the record count.
                expr("sum(count) FILTER (WHERE coalesce(pos, 0) = 0)"),
            )
            .collect()
        )
        error_by_file = {
            file_no: min(errors, key=_REASONS_BY_SEVERITY.index)
            for file_no, errors, _ in file_stats
            if errors
        }
        return error_by_file, dict.fromkeys(layouts, 0) | {
            file_no: count for file_no, _, count in file_stats
        }

    def rows(self, file_no: int, layout: TableSpec) -> DataFrame:
        """Return the typed rows of one file, with a trailing ``POSITION`` column.

        If the file has not passed ``check``, malformed records are skipped and invalid values become null.
        """
        self._require_readable()
        records_df = self._data([file_no]).filter(f"field_count = {len(layout.fields)}")
        return records_df.select(
            *_parse_fields_by_position(layout), F.col("position").alias(POSITION)
        )

    def rows_of(self, file_nos: Collection[int], layout: TableSpec) -> DataFrame:
        """Return the typed rows of files that share a layout and passed ``check``, with a trailing ``FILE_NO``."""
        return self._data(file_nos).select(
            *_parse_fields_by_position(layout), F.col("file_no").alias(FILE_NO)
        )

    def rows_as(self, target: TableSpec, layouts: Mapping[int, TableSpec]) -> DataFrame:
        """Align files that passed ``check`` to the ``target`` schema in one scan, even if their layouts differ.

        Columns missing from a file are filled with their default or null. ``FILE_NO``, ``POSITION``, ``FILE_NAME``
        and ``OMITTED`` (the names of the missing columns) are appended.
        """

        def build_file_mapping(file_no: int, file_columns: list[str]) -> tuple:
            indices = [
                file_columns.index(col) if col in file_columns else None
                for col in target.columns
            ]
            return (
                file_no,
                indices,
                self.files[file_no].name,
                [col for col in target.columns if col not in file_columns],
            )

        def build_column(field: Field, index_sql: str) -> Column:
            value = parse_as(_field_at(index_sql), field.data_type)
            if field.default is not None:
                value = when(expr(f"{index_sql} IS NULL"), field.default).otherwise(
                    value
                )
            return value.alias(field.name)

        records_df = self._data_with(
            [
                build_file_mapping(file_no, layout.columns)
                for file_no, layout in layouts.items()
            ],
            _FILE_MAPPING_SCHEMA,
        )
        columns = [
            build_column(field, f"places[{index}]")
            for index, field in enumerate(target.fields)
        ]
        lineage_columns = [
            F.col("file_no").alias(FILE_NO),
            F.col("position").alias(POSITION),
            FILE_NAME,
            OMITTED,
        ]
        return records_df.select(*columns, *lineage_columns)

    def sort_out(self, layout: TableSpec) -> tuple[DataFrame, DataFrame]:
        """Split the records of all files into valid typed rows and rejected ``record_text, reason`` rows."""
        self._require_readable()
        has_invalid_value = any_of(
            is_parse_failure(_field_at(index), parse_as(_field_at(index), data_type))
            for index, data_type, _ in _get_fields_to_validate(layout)
        )
        is_malformed = expr(f"NOT field_count <=> {len(layout.fields)}")
        flagged_df = self._data(range(len(self.files))).withColumn(
            "_reason",
            first_matching_label(
                {BAD_RECORD: is_malformed, BAD_VALUE: has_invalid_value}
            ),
        )
        parsed_df = store(
            flagged_df.select(
                *_parse_fields_by_position(layout),
                "_reason",
                expr("nvl2(_reason, text, NULL) AS _text"),
            )
        )
        rejected_df = parsed_df.filter("_reason is not null").selectExpr(
            "_text AS record_text", "_reason AS reason"
        )
        return parsed_df.filter("_reason is null").select(*layout.columns), rejected_df

    def _require_readable(self) -> None:
        if self.unreadable:
            raise OSError(
                f"cannot read {[self.files[file_no].path for file_no in self.unreadable]}"
            )

    def _data(self, file_nos: Collection[int]) -> DataFrame:
        data_df = self._records.filter("position > 0")
        return (
            data_df
            if len(file_nos) == len(self.files)
            else data_df.filter(F.col("file_no").isin(list(file_nos)))
        )

    def _data_with(self, file_metadata: list[tuple], ddl: str) -> DataFrame:
        """Join the data records of the listed files to ``file_metadata``, which has one row per file."""
        metadata_df = broadcast(create_local_df(self.spark, file_metadata, ddl))
        return self._data([file_no for file_no, *_ in file_metadata]).join(
            metadata_df, "file_no"
        )


def _field_at(index: int | str) -> Column:
    return expr(unquote_field_sql(f"get(tokens, {index})"))


def _parse_fields_by_position(layout: TableSpec) -> list[Column]:
    return [
        parse_as(_field_at(index), field.data_type).alias(field.name)
        for index, field in enumerate(layout.fields)
    ]


def _get_fields_to_validate(layout: TableSpec) -> list[tuple[int, str, bool]]:
    return [
        (index, field.data_type, field.unique)
        for index, field in enumerate(layout.fields)
        if field.unique or field.data_type != "string"
    ]


def _normalize_cell_value(data_types: Collection[str]) -> Column:
    """Return a cell's canonical string, so that ``+07`` is a duplicate of ``7``, or null if it fails to parse."""
    normalized_values = [
        when(
            F.col("data_type") == data_type,
            parse_as(F.col("text"), data_type).cast("string"),
        )
        for data_type in sorted(data_types)
    ]
    return coalesce(*normalized_values)
