"""Streaming ingestion of incoming CSV files."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tablewright.functions.names import UNIQUE_ID_TYPING_RULE, TypingRule
from tablewright.operators.csv_import import ImportBatch, prepare_imports
from tablewright.operators.file_register import (
    FILE_REGISTER,
    LOADED,
    register_file_outcomes,
)
from tablewright.sources.files import File, FileSystem
from tablewright.sources.namespace import Namespace, CommitSpec
from tablewright.streaming.arrivals import CATCH_UP, TriggerConfig, start_file_job


def start_csv_import(
    tables: Namespace,
    root: str,
    pace: TriggerConfig = CATCH_UP,
    rule: TypingRule = UNIQUE_ID_TYPING_RULE,
) -> StreamingQuery:
    """Import each ``.csv`` file arriving anywhere under ``root`` independently and exactly once.

    Tables are named after the file's path relative to ``root`` (e.g. ``drop/Movies``) to avoid name collisions.
    A failed file is still recorded in the file register, but creates no table and does not stop the stream.
    """
    root = FileSystem(tables.spark, root).qualified(root)
    return start_file_job(
        "csv_import",
        root,
        tables,
        lambda files: _build_import_commit(tables, files, root, rule),
        pace,
    )


def get_import_registry(tables: Namespace) -> DataFrame:
    """Return ``folder, file_name, loaded`` for each processed file, plus its table's ``column_names, row_count``."""
    is_loaded = (col("outcome") == LOADED).alias("loaded")
    return tables.read_or_empty(FILE_REGISTER).select(
        "folder", "file_name", is_loaded, "column_names", "row_count"
    )


def _build_import_commit(
    tables: Namespace, files: Sequence[File], root: str, rule: TypingRule
) -> CommitSpec:
    batches = [ImportBatch(tables, [file]) for file in files]
    imports = prepare_imports(
        tables.spark, batches, rule, lambda file: _get_table_name(file, root)
    )
    register_update = register_file_outcomes(
        tables.spark, [outcome for _, (outcome,) in imports], root
    )
    return CommitSpec.combining(update for update, _ in imports) | register_update


def _get_table_name(file: File, root: str) -> str:
    return posixpath.join(file.folder_below(root), file.name.removesuffix(".csv"))
