"""Shared streaming utilities: file sources and exactly-once micro-batch commits.

Jobs keep their state in their own tables rather than in a state store. They accept arbitrarily late data, so a
watermark could not bound that state, and the tables have to be persisted anyway.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tablewright.operators.file_register import FILE_REGISTER
from tablewright.schema import TableSpec
from tablewright.sources.files import File, FileSystem, literal
from tablewright.sources.namespace import Namespace, CommitSpec
from tablewright.sources.scratch import short_lived_scratch

APPENDS_PER_MERGE = 32

_FILE_LISTING = "path string, modificationTime timestamp, length bigint, content binary"
# By default, Spark ignores files more than a week older than the newest file it has seen.
_ANY_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming job.

    If ``poll_every`` is set (e.g. ``"1 minute"``), the job runs indefinitely; otherwise it stops once caught up.
    ``max_files`` caps the files per micro-batch, deferring the rest to later batches.
    """

    poll_every: str | None = None
    max_files: int | None = 10_000


CATCH_UP = TriggerConfig()


def read_parquet_stream(
    spark: SparkSession, path: str, spec: TableSpec, pace: TriggerConfig = CATCH_UP
) -> DataFrame:
    """Stream Parquet files from ``path`` using the schema in ``spec``."""
    # A single-alternative glob lets the path refer to either a file or a directory.
    parent, _, name = literal(path.rstrip("/")).rpartition("/")
    return (
        _create_stream_reader(spark, pace)
        .schema(spec.ddl)
        .parquet(parent + "/{" + name.replace(",", "\\,") + "}")
    )


def start_file_job(
    name: str,
    folder: str,
    tables: Namespace,
    build_commit: Callable[[list[File]], CommitSpec],
    pace: TriggerConfig,
) -> StreamingQuery:
    """Run ``start_job`` over the ``.csv`` files arriving anywhere under a fully qualified directory.

    Files must appear atomically: upload them with another suffix, then rename. Spark's file source skips hidden files
    such as ``_a.csv``, so a rate source forces a batch on every trigger to list them and check them against the file
    register. ``build_commit`` must record each file in the register, with its directory relative to ``folder``.
    """
    spark = tables.spark
    file_system = FileSystem(tables.spark, folder)
    reader = (
        _create_stream_reader(spark, pace).format("binaryFile").schema(_FILE_LISTING)
    )
    paths_df = (
        reader.options(pathGlobFilter="*.csv", recursiveFileLookup=True)
        .load(literal(folder))
        .select("path")
    )
    heartbeat_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )

    def build_batch_commit(batch_df: DataFrame, _: int) -> CommitSpec | None:
        files = [
            file_system.file(path)
            for path in sorted(row.path for row in batch_df.collect() if row.path)
        ]
        files += _find_unprocessed_hidden_files(tables, folder)
        return build_commit(files) if files else None

    return start_job(
        name,
        paths_df.union(heartbeat_df.select(lit(""))),
        tables,
        build_batch_commit,
        pace,
    )


def _find_unprocessed_hidden_files(tables: Namespace, root: str) -> list[File]:
    file_system = FileSystem(tables.spark, root)
    all_files = (
        file
        for folder in file_system.folders(root)
        for file in file_system.files(folder)
    )
    hidden_files = [
        file
        for file in all_files
        if file.name.endswith(".csv") and file.hidden_below(root)
    ]
    if not hidden_files:
        return []
    register_df = tables.read_or_empty(FILE_REGISTER).filter(
        col("file_name").isin([file.name for file in hidden_files])
    )
    processed = set(register_df.select("folder", "file_name").distinct().collect())
    return [
        file
        for file in hidden_files
        if (file.folder_below(root), file.name) not in processed
    ]


def start_job(
    name: str,
    stream_df: DataFrame,
    tables: Namespace,
    build_commit: Callable[[DataFrame, int], CommitSpec | None],
    pace: TriggerConfig,
) -> StreamingQuery:
    """Commit ``build_commit(batch_df, batch_id)`` to ``tables`` for each micro-batch, unless it returns None.

    The batch ID is recorded in the commit, making replays idempotent: after a restart, a committed batch is skipped
    and an uncommitted one is reprocessed against the same table state. The checkpoint is stored alongside the
    tables because the two must stay in sync.
    """
    batch_id_key = f"stream {name}"
    commit_count_key = f"commits of stream {name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= tables.marks.get(batch_id_key, -1):
            return
        with short_lived_scratch(tables.spark):
            if (update := build_commit(batch_df, batch_id)) is None:
                return
            tables.commit(
                update
                | CommitSpec(
                    marks={
                        batch_id_key: batch_id,
                        commit_count_key: tables.marks.get(commit_count_key, 0) + 1,
                    }
                )
            )
        _compact_appends(tables, update.append, tables.marks[commit_count_key])

    trigger = (
        {"processingTime": pace.poll_every}
        if pace.poll_every
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{tables.root}/_checkpoints/{name}"
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def _compact_appends(
    tables: Namespace, names: Collection[str], commit_count: int
) -> None:
    """Run tiered compaction, merging every ``APPENDS_PER_MERGE`` directories in one tier into one in the next.

    This keeps the directory count low for long-running jobs while rewriting each row only a few times.
    """
    while commit_count % APPENDS_PER_MERGE == 0:
        for name in names:
            tables.compact(name, APPENDS_PER_MERGE)
        commit_count //= APPENDS_PER_MERGE


def _create_stream_reader(spark: SparkSession, pace: TriggerConfig) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _ANY_AGE)
    return (
        reader
        if pace.max_files is None
        else reader.option("maxFilesPerTrigger", pace.max_files)
    )
