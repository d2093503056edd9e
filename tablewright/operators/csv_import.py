"""Import CSV files of unknown schema, one table per file."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions.names import (
    UNIQUE_ID_TYPING_RULE,
    TypingRule,
    column_name,
    table_name,
    are_valid_names,
)
from tablewright.operators.audit import append_entries, build_log_spec
from tablewright.operators.file_register import (
    LOADED,
    FileOutcome,
    register_file_outcomes,
    report,
)
from tablewright.operators.mutations import replace_all
from tablewright.schema import TableSpec
from tablewright.session import run_concurrently
from tablewright.sources.csv_staging import BAD_HEADER, FILE_NO, StagedCsvFiles
from tablewright.sources.files import File, FileSystem
from tablewright.sources.namespace import Namespace, StoredTable, CommitSpec
from tablewright.sources.scratch import short_lived_scratch

BAD_TABLE_NAME = "bad_table_name"
MISSING_KEY = "missing_key"
OTHER_FILE_FAILED = "other_file_failed"


@dataclass(frozen=True)
class ImportBatch:
    """A group of files imported into a namespace atomically."""

    namespace: Namespace
    files: Sequence[File]

    @classmethod
    def at(cls, namespace: Namespace, path: str) -> ImportBatch:
        """Create a batch from a single file with any extension, or from a directory's ``.csv`` files (non-recursive)."""
        files = FileSystem(namespace.spark, path).files_at(
            path, lambda file: file.name.endswith(".csv")
        )
        return cls(namespace, files)


def import_csv(
    namespace: Namespace, path: str, rule: TypingRule = UNIQUE_ID_TYPING_RULE
) -> list[FileOutcome]:
    """Import a file, or each ``.csv`` file in a directory, into a table named after the file.

    Column names come from the header and types from ``rule``. An existing table of the same name is overwritten,
    including its schema. All files are validated first: if any fails, no table changes and the outcomes give the reason.
    """
    return import_batches(namespace.spark, [ImportBatch.at(namespace, path)], rule)[0]


def import_batches(
    spark: SparkSession,
    batches: Sequence[ImportBatch],
    rule: TypingRule = UNIQUE_ID_TYPING_RULE,
) -> list[list[FileOutcome]]:
    """Import independent batches in order, sharing the Spark jobs that read and validate their files."""
    with short_lived_scratch(spark):
        prepared = prepare_imports(spark, batches, rule)
    for batch, (update, _) in zip(batches, prepared, strict=True):
        if update.replace:
            batch.namespace.commit(update)
    return [outcomes for _, outcomes in prepared]


def reimport_csv(
    namespace: Namespace,
    table: str,
    path: str,
    key: str,
    log_spec: TableSpec | None = None,
) -> tuple[DataFrame, FileOutcome]:
    """Overwrite a table's data and schema from a file, and log the changes in the same commit.

    Rows are matched on ``key``, which must be a unique column of the file. Only changed rows are logged, so reimporting
    the same file logs nothing. ``log_spec`` defaults to the table's audit log. Returns the new log entries and the file
    outcome; a rejected file produces no entries and updates only the file register.
    """
    spark = namespace.spark
    log_spec = log_spec or build_log_spec(table)
    batch = ImportBatch(namespace, [FileSystem(spark, path).file(path)])
    with short_lived_scratch(spark):
        ((update, (outcome,)),) = prepare_imports(
            spark, [batch], table_for=lambda _: table, key=key
        )
    if outcome.loaded:
        mutation = replace_all(
            namespace[table], update.replace[table].read(spark), [key]
        )
        update |= append_entries(namespace, log_spec, mutation.changes)
    written = namespace.commit(update | register_file_outcomes(spark, [outcome]))
    return (
        written.get(log_spec.name, StoredTable(log_spec.ddl, [])).read(spark),
        outcome,
    )


def prepare_imports(
    spark: SparkSession,
    batches: Sequence[ImportBatch],
    rule: TypingRule = UNIQUE_ID_TYPING_RULE,
    table_for: Callable[[File], str] = lambda file: table_name(file.name),
    key: str | None = None,
) -> list[tuple[CommitSpec, list[FileOutcome]]]:
    """Validate batches and write the tables for the valid ones. The caller is responsible for committing them.

    If ``key`` is given, a file is valid only if ``key`` is one of its unique columns.
    """
    staged = StagedCsvFiles(spark, [file for batch in batches for file in batch.files])
    file_counter = count()
    index_groups = [[next(file_counter) for _ in batch.files] for batch in batches]
    tables = [table_for(file) for file in staged.files]
    column_names = [
        [column_name(field) for field in header or [None]] for header in staged.headers
    ]

    specs = {
        idx: rule.spec(tables[idx], columns)
        for idx, columns in enumerate(column_names)
        if are_valid_names(columns)
    }
    errors, row_counts = staged.check(specs)
    errors |= {
        idx: BAD_HEADER for idx in range(len(column_names)) if idx not in specs
    } | staged.unreadable
    errors |= {
        idx: MISSING_KEY
        for idx, spec in specs.items()
        if key and (key,) not in spec.unique_keys
    }
    for group in index_groups:
        name_counts = Counter(tables[idx] for idx in group)
        errors |= {
            idx: BAD_TABLE_NAME
            for idx in group
            if not tables[idx] or name_counts[tables[idx]] > 1
        }

    destinations = {
        idx: batch.namespace
        for batch, group in zip(batches, index_groups, strict=True)
        if errors.keys().isdisjoint(group)
        for idx in group
    }
    written = {idx: StoredTable(specs[idx].ddl, []) for idx in destinations}
    written |= _write_tables(
        staged,
        specs,
        {idx: namespace for idx, namespace in destinations.items() if row_counts[idx]},
    )

    def build_commit_spec(indices: list[int]) -> CommitSpec:
        return CommitSpec(
            replace={tables[idx]: written[idx] for idx in indices},
            declare=tuple(specs[idx] for idx in indices),
        )

    def build_outcome(idx: int) -> FileOutcome:
        if idx in written:
            return FileOutcome(
                staged.files[idx],
                tables[idx],
                LOADED,
                column_names[idx],
                row_counts[idx],
            )
        return FileOutcome(
            staged.files[idx], tables[idx], errors.get(idx, OTHER_FILE_FAILED)
        )

    return [
        (
            build_commit_spec([idx for idx in group if idx in written]),
            report(map(build_outcome, group)),
        )
        for group in index_groups
    ]


def _write_tables(
    staged: StagedCsvFiles,
    specs: Mapping[int, TableSpec],
    destinations: Mapping[int, Namespace],
) -> dict[int, StoredTable]:
    """Write each file to its own table, using one Spark job per combination of schema and destination file system."""
    write_groups = defaultdict(list)
    for idx, namespace in destinations.items():
        write_groups[specs[idx].ddl, urlsplit(namespace.root)[:2]].append(idx)

    def write_group(indices: list[int]) -> dict[int, StoredTable]:
        spec = specs[indices[0]]
        df = staged.rows_of(indices, specs[indices[0]]).withColumnRenamed(
            FILE_NO, "file-no"
        )
        if len(indices) == 1:
            return {
                indices[0]: destinations[indices[0]].write(
                    spec.name, df.drop("file-no")
                )
            }
        (output_dir,) = (
            destinations[indices[0]]
            .write("imports", df, {"file-no": col("file-no")})
            .paths
        )
        return {
            idx: destinations[idx].adopt(
                specs[idx].name, StoredTable(spec.ddl, [f"{output_dir}/file-no={idx}"])
            )
            for idx in indices
        }

    return {
        idx: table
        for written in run_concurrently(
            staged.spark, write_group, write_groups.values()
        )
        for idx, table in written.items()
    }
