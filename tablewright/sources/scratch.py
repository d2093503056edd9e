"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.files import FileSystem, literal

_scoped_scratch_dir: ContextVar[str | None] = ContextVar(
    "short-lived scratch folder", default=None
)


def _get_app_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="tablewright-")
        )
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path."""
    return f"{_scoped_scratch_dir.get() or _get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a scratch directory that is deleted on exit, so streaming jobs do not accumulate temporary files."""
    app_dir = _get_app_scratch_dir(spark)
    with FileSystem(spark, app_dir).temporary_folder(app_dir) as folder:
        token = _scoped_scratch_dir.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, truncating its lineage. This is the cheapest way to reuse narrow rows."""
    _get_app_scratch_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame as Parquet, enabling downstream pruning and accurate size estimates for joins."""
    return _materialize_to_parquet(
        new_scratch_path(df.sparkSession, "stored"), df, *partition_by
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch data."""
    folder = new_scratch_path(spark, "result")
    with short_lived_scratch(spark):
        return _materialize_to_parquet(folder, compute())


def _materialize_to_parquet(
    folder: str, df: DataFrame, *partition_by: str
) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(literal(folder))
