"""Jobs that import, validate and profile delivered CSV files, and refresh tables from them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    concat_ws,
    expr,
    isnotnull,
    lit,
    substring_index,
)

from tablewright.functions.names import TypingRule, column_name
from tablewright.operators import csv_quality
from tablewright.operators.constraints import REASON
from tablewright.operators.csv_import import ImportBatch, import_batches
from tablewright.operators.csv_load import stage_csv_like
from tablewright.operators.file_register import FileOutcome, build_outcomes_df
from tablewright.operators.history import diff_snapshots
from tablewright.operators.loading import quarantine_table_name
from tablewright.operators.versioned import get_latest_per_key
from tablewright.plans.tables import open_output, open_tables, resolve_output_folder
from tablewright.schema import Field, TableSpec
from tablewright.session import create_local_df, union_all
from tablewright.sources.csv_staging import POSITION, StagedCsvFiles
from tablewright.sources.files import File, FileSystem
from tablewright.sources.namespace import StoredTable, CommitSpec

# Foreign keys repeat in fact files, so enforce uniqueness only on the first column.
FACT_FILE_RULE = TypingRule(bigint_pattern="(^|_)id$", unique=(0,))

_ORIGIN_SCHEMA = "table_folder string, folder string, file_name string, table_name string, column_names array<string>"


def import_folders(
    spark: SparkSession, root: str, output_dir: str | None = None
) -> DataFrame:
    """Import each folder under ``root`` into its own namespace, atomically per folder.

    Returns the imported rows, read back from their tables: ``folder, table_name, column_names, cells``.
    """
    output_paths = _map_output_folders(spark, root, output_dir)
    batches = [
        ImportBatch.at(open_output(spark, output_path), folder)
        for folder, output_path in output_paths.items()
    ]
    return _read_imported_rows(
        spark, batches, import_batches(spark, batches), root
    ).drop("file_name")


def import_files(
    spark: SparkSession, root: str, output_dir: str | None = None
) -> DataFrame:
    """Import each file under ``root`` independently, regardless of extension, and return the per-file outcomes.

    Each file gets the namespace ``<folder>/file-<name>``, since files in one folder can map to the same table name.
    """
    file_system = FileSystem(spark, root)
    batches = [
        _build_single_file_delivery(spark, file, output_path)
        for folder, output_path in _map_output_folders(spark, root, output_dir).items()
        for file in file_system.files(folder)
    ]
    outcomes = [outcome for (outcome,) in import_batches(spark, batches)]
    outcomes_df = build_outcomes_df(spark, outcomes, file_system.qualified(root))
    return outcomes_df.select(
        "folder", "file_name", "table_name", "outcome", "row_count"
    )


def import_fact_files(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    rule: TypingRule = FACT_FILE_RULE,
) -> DataFrame:
    """Import a folder's files using a typing rule, with one namespace per file to avoid table name collisions.

    Returns the imported rows as ``file_name, column_names, cells``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    batches = [
        _build_single_file_delivery(spark, file, output_path)
        for file in FileSystem(spark, folder).files_at(folder)
    ]
    imported_df = _read_imported_rows(
        spark, batches, import_batches(spark, batches, rule), folder
    )
    return imported_df.select("file_name", "column_names", "cells")


def refresh_tables(
    spark: SparkSession, folders: Sequence[str], output_dir: str | None = None
) -> DataFrame:
    """Import folders in order into one namespace, with later files overwriting earlier tables of the same name.

    Returns the resulting tables: ``table_name, source_folder, column_names, row_count``.
    """
    namespace = open_output(spark, output_dir)
    batch_outcomes = import_batches(
        spark, [ImportBatch.at(namespace, folder) for folder in folders]
    )
    latest_by_table = {
        outcome.table: outcome
        for outcomes in batch_outcomes
        for outcome in outcomes
        if outcome.loaded
    }
    return build_outcomes_df(spark, latest_by_table.values()).select(
        "table_name",
        substring_index("folder", "/", -1).alias("source_folder"),
        "column_names",
        "row_count",
    )


def stage_catalog_files(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Stage flat catalog files using the existing ``staging_movie`` schema, requiring unique ids within each file."""
    existing_df = open_tables(spark, data_dir)["staging_movie"]
    staged_df, _ = stage_csv_like(
        spark,
        path,
        TableSpec.like("staging_movie", existing_df.schema, unique=["movie_id"]),
    )
    return staged_df


def diff_files(
    spark: SparkSession, old_path: str, new_path: str, key: str
) -> DataFrame:
    """Diff two snapshots of a file whose first field is the bigint ``key``.

    A re-import overwrites a table without logging changes; this derives the corresponding inserts, updates and
    deletes. Invalid records are skipped, and the rest are deduplicated by key, keeping the last occurrence.
    """
    staged_files = StagedCsvFiles(
        spark, [FileSystem(spark, path).file(path) for path in (old_path, new_path)]
    )

    def read_snapshot(file_no: int) -> DataFrame:
        names = [key, *map(column_name, (staged_files.headers[file_no] or [])[1:])]
        # Replace empty and duplicate column names with per-file placeholders to exclude them from the diff.
        fields = [
            Field(
                name
                if name and names.index(name) == index
                else f"unnamed-{file_no}-{index}"
            )
            for index, name in enumerate(names)
        ]
        spec = TableSpec("snapshot", (Field(key, "bigint"), *fields[1:]))
        df = staged_files.rows(file_no, spec).filter(
            isnotnull(key) & lit(staged_files.headers[file_no] is not None)
        )
        return get_latest_per_key(df, key, [POSITION]).drop(POSITION)

    return diff_snapshots(read_snapshot(0), read_snapshot(1), key)


def derive_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names and types that an import would use for each file in ``csv_records``."""
    return csv_quality.derive_schemas(open_tables(spark, data_dir)["csv_records"])


def quarantine_bad_csv_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the records that would fail an import, so the rest of each file can be loaded.

    Valid records are written to ``sound_csv_records``, partitioned by source file.
    """
    tables = open_tables(spark, data_dir, output_dir)
    flagged_df = csv_quality.validate_records(tables["csv_records"])
    valid, invalid = tables.write_split(
        "csv_records", flagged_df, REASON, {"file": concat_ws("/", *csv_quality.FILE)}
    )
    tables.commit(
        CommitSpec(
            replace={
                "sound_csv_records": valid,
                quarantine_table_name("csv_records"): invalid,
            }
        )
    )
    return tables[quarantine_table_name("csv_records")]


def profile_csv_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the files in ``csv_records`` to help choose types, limits and keys for typed tables."""
    return csv_quality.profile_columns(open_tables(spark, data_dir)["csv_records"])


def _map_output_folders(
    spark: SparkSession, root: str, output_dir: str | None
) -> dict[str, str]:
    """Map each folder under ``root`` to the corresponding path under the output folder."""
    folders = FileSystem(spark, root).folders(root)
    output_path = resolve_output_folder(spark, output_dir)
    return {folder: output_path + folder.removeprefix(folders[0]) for folder in folders}


def _build_single_file_delivery(
    spark: SparkSession, file: File, output_path: str
) -> ImportBatch:
    return ImportBatch(
        open_output(spark, f"{output_path}/file-{quote(file.name)}"), [file]
    )


def _read_imported_rows(
    spark: SparkSession,
    batches: Sequence[ImportBatch],
    batch_outcomes: Sequence[Sequence[FileOutcome]],
    root: str,
) -> DataFrame:
    """Read the imported tables into one DataFrame with each row as a string array, using one scan per schema."""
    root = FileSystem(spark, root).qualified(root)
    origins_by_schema = defaultdict(dict)
    for batch, outcomes in zip(batches, batch_outcomes, strict=True):
        for outcome in (outcome for outcome in outcomes if outcome.loaded):
            table = batch.namespace.stored(outcome.table)
            origin = (
                outcome.file.folder_below(root),
                outcome.file.name,
                outcome.table,
                outcome.columns,
            )
            origins_by_schema[table.ddl] |= dict.fromkeys(table.paths, origin)

    def to_string_arrays(df: DataFrame) -> DataFrame:
        cells = array(*(expr(f"string(`{column}`)") for column in df.columns))
        return df.select(
            expr("split_part(_metadata.file_path, '/', -2) AS table_folder"),
            cells.alias("cells"),
        )

    scans = [
        to_string_arrays(StoredTable(ddl, list(origins)).read(spark))
        for ddl, origins in origins_by_schema.items()
        if origins
    ]
    origins = [
        (path.rpartition("/")[2], *origin)
        for origins in origins_by_schema.values()
        for path, origin in origins.items()
    ]
    cells_df = union_all(
        scans
        or [create_local_df(spark, [], "table_folder string, cells array<string>")]
    )
    # Broadcast the source metadata, which has only one row per file.
    return (
        broadcast(create_local_df(spark, origins, _ORIGIN_SCHEMA))
        .join(cells_df, "table_folder")
        .drop("table_folder")
    )
