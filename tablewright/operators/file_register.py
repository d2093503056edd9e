"""Track the load outcome of each input file. The register is stored with the tables and prevents duplicate loads."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.schema import Field, TableSpec
from tablewright.session import create_local_df
from tablewright.sources.files import File
from tablewright.sources.namespace import Namespace, CommitSpec

logger = logging.getLogger(__name__)

LOADED = "loaded"

# The dash avoids collisions with table names derived from file names.
FILE_REGISTER = TableSpec(
    "file-register",
    (
        Field("folder"),
        Field("file_name"),
        Field("size", "bigint"),
        Field("modified", "bigint"),
        Field("table_name"),
        Field("outcome"),
        Field("column_names", "array<string>"),
        Field("row_count", "bigint"),
        Field("ignored_columns", "array<string>"),
    ),
)


@dataclass(frozen=True)
class FileOutcome:
    """``outcome`` is ``loaded`` or the reason for rejection. Only loaded files have columns and a row count."""

    file: File
    table: str
    outcome: str
    columns: Sequence[str] | None = None
    row_count: int | None = None
    ignored_columns: Sequence[str] = ()

    @property
    def loaded(self) -> bool:
        return self.outcome == LOADED


def report(outcomes: Iterable[FileOutcome]) -> list[FileOutcome]:
    """Log warnings for rejected files and ignored columns, and return the outcomes as a list."""
    outcomes = list(outcomes)
    for result in outcomes:
        if not result.loaded:
            logger.warning(
                "%s was not loaded into %s: %s",
                result.file.path,
                result.table,
                result.outcome,
            )
        elif result.ignored_columns:
            logger.warning(
                "%s has columns that %s lacks: %s",
                result.file.path,
                result.table,
                result.ignored_columns,
            )
    return outcomes


def build_outcomes_df(
    spark: SparkSession, outcomes: Iterable[FileOutcome], root: str = ""
) -> DataFrame:
    """Convert outcomes to ``FILE_REGISTER`` rows, with folders relative to the fully qualified ``root``."""
    rows = [
        (
            result.file.folder_below(root),
            result.file.name,
            result.file.size,
            result.file.modified,
        )
        + (
            result.table,
            result.outcome,
            result.columns,
            result.row_count,
            result.ignored_columns,
        )
        for result in outcomes
    ]
    return create_local_df(spark, rows, FILE_REGISTER.ddl).coalesce(1)


def register_file_outcomes(
    spark: SparkSession, outcomes: Iterable[FileOutcome], root: str = ""
) -> CommitSpec:
    return CommitSpec(
        append={FILE_REGISTER.name: build_outcomes_df(spark, outcomes, root)}
    )


def filter_unloaded_files(
    namespace: Namespace, table_name: str, files: Sequence[File]
) -> list[File]:
    """Return the files not yet loaded into the table. A rewritten file counts as new."""
    if FILE_REGISTER.name not in namespace:
        return list(files)
    join_keys = FILE_REGISTER.columns[:4]
    files_df = create_local_df(
        namespace.spark,
        [
            (index, file.folder, file.name, file.size, file.modified)
            for index, file in enumerate(files)
        ],
        "number int, folder string, file_name string, size bigint, modified bigint",
    )
    loaded_df = namespace[FILE_REGISTER.name].filter(
        (col("table_name") == table_name) & (col("outcome") == LOADED)
    )
    pending = (
        files_df.join(loaded_df, join_keys, "left_anti").select("number").collect()
    )
    if len(pending) < len(files):
        logger.warning(
            "skipping %d files that were applied to %s before",
            len(files) - len(pending),
            table_name,
        )
    return [files[row.number] for row in sorted(pending)]
