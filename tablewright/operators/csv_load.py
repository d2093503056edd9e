"""Stage, upsert or insert CSV files into existing tables. Each file is loaded in full or rejected in full.

``path`` is always a single file or a directory. Files in a directory are processed in binary order of their names.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tablewright.errors import ConstraintViolation
from tablewright.functions.csv import COMMA_DIALECT, Dialect
from tablewright.functions.names import column_name, are_valid_names
from tablewright.operators.audit import apply_mutation, apply_append_mutation
from tablewright.operators.constraints import (
    REASON,
    trim_excess_padding,
    enforce_schema,
    find_duplicate_keys,
)
from tablewright.operators.file_register import (
    LOADED,
    FileOutcome,
    filter_unloaded_files,
    register_file_outcomes,
    report,
)
from tablewright.operators.mutations import apply_statements, insert_rows
from tablewright.operators.writes import find_rejected_statements, raise_if_orphaned
from tablewright.schema import Field, TableSpec
from tablewright.sources.csv_staging import (
    BAD_HEADER,
    FILE_NAME,
    FILE_NO,
    OMITTED,
    POSITION,
    StagedCsvFiles,
)
from tablewright.sources.files import File, FileSystem
from tablewright.sources.namespace import Namespace, CommitSpec
from tablewright.sources.scratch import short_lived_scratch, store

MISSING_TABLE = "missing_table"

Header = Sequence[str | None] | None
# Resolves a file's header to its fields, or returns None if the header is invalid.
ColumnMatcher = Callable[[TableSpec, Header], Sequence[Field] | None]


def all_columns(target: TableSpec, header: Header) -> Sequence[Field]:
    """Match all table columns by position. The header is skipped without validation."""
    return target.fields


def leading_columns(target: TableSpec, header: Header) -> Sequence[Field] | None:
    """Match the table's leading columns by position, one per header field. Header names are ignored."""
    return (
        target.fields[: len(header)]
        if header and len(header) <= len(target.fields)
        else None
    )


def cleaned_names(target: TableSpec, header: Header) -> Sequence[Field] | None:
    """Match by normalized header name, in any order. Unique columns are required; unknown columns are allowed."""
    names = [column_name(field) for field in header or [None]]
    if not are_valid_names(names) or any(
        field.unique and field.name not in names for field in target.fields
    ):
        return None
    return [
        target.field(name) if name in target.columns else Field(name) for name in names
    ]


def exact_names(target: TableSpec, header: Header) -> Sequence[Field] | None:
    """Match by exact header name. The header must be a subset of the table's columns, with no duplicates."""
    if (
        not header
        or not are_valid_names(header)
        or not set(header) <= set(target.columns)
    ):
        return None
    return [target.field(name) for name in header]


class ValidatedFiles:
    """CSV files mapped to a table's columns and validated against its data types and unique constraints."""

    def __init__(
        self,
        spark: SparkSession,
        files: Sequence[File],
        target: TableSpec,
        match: ColumnMatcher,
        dialect: Dialect = COMMA_DIALECT,
    ):
        self._target = target
        self._staged = StagedCsvFiles(spark, files, dialect)
        matched_fields = [match(target, header) for header in self._staged.headers]
        self._layouts = {
            i: TableSpec(target.name, tuple(fields))
            for i, fields in enumerate(matched_fields)
            if fields
        }
        self._faults, self._row_counts = self._staged.check(self._layouts)
        self._faults |= {
            i: BAD_HEADER for i, fields in enumerate(matched_fields) if not fields
        } | self._staged.unreadable

    def reject(self, rejected_df: DataFrame) -> None:
        """Reject the files reported by ``find_rejected_statements``, where each file is one statement."""
        self._faults |= dict(rejected_df.select("statement", REASON).collect())

    def unless_rejected(self, statements: DataFrame) -> DataFrame:
        return statements.filter(~col("statement").isin(list(self._faults)))

    def rows(self) -> DataFrame:
        """Return the rows of the accepted files, in the format of ``StagedCsvFiles.rows_as``."""
        accepted = {
            file_no: layout
            for file_no, layout in self._layouts.items()
            if file_no not in self._faults
        }
        return self._staged.rows_as(self._target, accepted)

    def outcomes(self) -> list[FileOutcome]:
        return report(
            self._outcome(file_no, file)
            for file_no, file in enumerate(self._staged.files)
        )

    def _outcome(self, file_no: int, file: File) -> FileOutcome:
        if file_no in self._faults:
            return FileOutcome(file, self._target.name, self._faults[file_no])
        columns = self._layouts[file_no].columns
        ignored = [column for column in columns if column not in self._target.columns]
        return FileOutcome(
            file, self._target.name, LOADED, columns, self._row_counts[file_no], ignored
        )


def stage_csv_like(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    match: ColumnMatcher = all_columns,
    dialect: Dialect = COMMA_DIALECT,
) -> tuple[DataFrame, list[FileOutcome]]:
    """Stage CSV files using another table's schema and unique constraints, matching columns by position by default.

    Returns the accepted rows (``file_name`` followed by the table's columns) and the outcome of each file.
    """
    validated = ValidatedFiles(
        spark, FileSystem(spark, path).files_at(path), spec, match, dialect
    )
    return (
        validated.rows().select(col(FILE_NAME).alias("file_name"), *spec.columns),
        validated.outcomes(),
    )


def upsert_csv(
    namespace: Namespace,
    table: str,
    path: str,
    key: str,
    by_name: bool = False,
    audit: bool = False,
    again: bool = False,
    also_unique: Sequence[str] = (),
) -> list[FileOutcome]:
    """Upsert CSV files into a stored table: insert rows with new or null keys and overwrite rows with existing keys.

    Fields map to columns by position, and missing trailing columns are overwritten with null. The table is rewritten
    once regardless of the number of files, and is not created if it does not exist. A file is rejected if any of its
    rows would violate a declared constraint.

    * ``by_name`` maps fields by header name instead; columns missing from a file keep their existing values.
    * ``audit`` logs every affected row. Tables that already have an audit log are always audited.
    * ``again`` reprocesses previously loaded files. By default they are skipped, so reruns are idempotent.
    * ``also_unique`` lists additional columns that must be unique after the upsert. If one would contain duplicates,
      ``ConstraintViolation`` is raised and nothing is committed.
    """
    files = FileSystem(namespace.spark, path).files_at(path)
    if table not in namespace:
        return report(FileOutcome(file, table, MISSING_TABLE) for file in files)
    target = namespace[table]
    if key not in target.columns:
        raise ValueError(f"{table} has no column {key}")
    pending_files = files if again else filter_unloaded_files(namespace, table, files)
    if not pending_files:
        return []
    spec = namespace.spec(table)
    keyed_spec = TableSpec.like(table, target.schema, unique=[key])
    with short_lived_scratch(namespace.spark):
        validated = ValidatedFiles(
            namespace.spark,
            pending_files,
            keyed_spec,
            cleaned_names if by_name else leading_columns,
        )
        statements = store(_to_upsert_statements(validated.rows(), spec, by_name))
        # Data types and key uniqueness were already validated when the files were read.
        has_extra_constraints = spec not in (
            keyed_spec,
            TableSpec.like(table, target.schema),
        )
        if has_extra_constraints:
            validated.reject(find_rejected_statements(namespace, spec, statements, key))
        outcomes = validated.outcomes()

        commit_spec = register_file_outcomes(namespace.spark, outcomes)
        if any(outcome.loaded for outcome in outcomes):
            mutation = apply_statements(
                target, validated.unless_rejected(statements), key
            )
            if by_name and has_extra_constraints:
                # Recheck NOT NULL: a file may have passed by relying on values from a file that was later rejected.
                enforce_schema(
                    mutation.changes.select("new.*"),
                    _with_not_null_constraints_only(spec),
                    namespace,
                )
            for column in also_unique:
                if not find_duplicate_keys(mutation.table, [column]).isEmpty():
                    raise ConstraintViolation(
                        f"the upsert would repeat a value of {table}.{column}"
                    )
            raise_if_orphaned(namespace, table, mutation, set(spec.columns) - {key})
            commit_spec |= apply_mutation(namespace, table, mutation, audit)
        namespace.commit(commit_spec)
    return outcomes


def insert_csv(
    namespace: Namespace, spec: TableSpec, path: str, by_position: bool = False
) -> tuple[DataFrame, list[FileOutcome]]:
    """Append CSV files to a table and return the inserted rows and the outcome of each file.

    ``spec`` is used to declare the table unless a declaration already exists.

    Each header lists a subset of the columns. Omitted columns get their default or null, and serial ids are assigned
    in file and record order. With ``by_position``, files must contain all columns in order, including serial columns.
    A file is rejected if any of its rows would violate a constraint, which includes duplicating a unique value from
    the table or from an earlier file.
    """
    spec = next(
        (declared for declared in namespace.declarations if declared.name == spec.name),
        spec,
    )
    input_spec = spec if by_position else _drop_serial_fields(spec)
    files = filter_unloaded_files(
        namespace, spec.name, FileSystem(namespace.spark, path).files_at(path)
    )
    with short_lived_scratch(namespace.spark):
        validated = ValidatedFiles(
            namespace.spark,
            files,
            input_spec,
            all_columns if by_position else exact_names,
        )
        validated.reject(
            find_rejected_statements(
                namespace,
                input_spec,
                store(
                    _to_upsert_statements(
                        validated.rows(), input_spec, keep_omitted=False
                    )
                ),
            )
        )
        outcomes = validated.outcomes()
        valid_df = trim_excess_padding(
            validated.rows().drop(FILE_NAME, OMITTED), input_spec
        )
        mutation = insert_rows(
            namespace.read_or_empty(spec), valid_df, spec, order_by=[FILE_NO, POSITION]
        )
        commit_spec = apply_append_mutation(
            namespace, spec.name, mutation
        ) | register_file_outcomes(namespace.spark, outcomes)
        written = namespace.commit(commit_spec | CommitSpec(declare=(spec,)))
    return written[spec.name].read(namespace.spark), outcomes


def _drop_serial_fields(spec: TableSpec) -> TableSpec:
    input_spec = spec.only(*(field.name for field in spec.fields if not field.serial))
    return (
        replace(input_spec, primary_key=spec.primary_key)
        if set(spec.primary_key) <= set(input_spec.columns)
        else input_spec
    )


def _with_not_null_constraints_only(spec: TableSpec) -> TableSpec:
    required = {*spec.primary_key, *spec.required}
    return TableSpec(
        spec.name,
        tuple(
            Field(f.name, f.data_type, required=f.name in required) for f in spec.fields
        ),
    )


def _to_upsert_statements(
    df: DataFrame, spec: TableSpec, keep_omitted: bool
) -> DataFrame:
    """Convert staged rows to the input format of ``apply_statements``, with one upsert statement per file."""
    return trim_excess_padding(df, spec).select(
        col(FILE_NO).alias("statement"),
        col(FILE_NAME).alias("file_name"),
        struct(*spec.columns).alias("row"),
        lit(False).alias("is_delete"),
        *([col(OMITTED).alias("omitted")] if keep_omitted else []),
    )
