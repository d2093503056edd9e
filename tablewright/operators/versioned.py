"""Tables that support frequent upserts and deletes without a full rewrite for each change."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, max_by, struct

from tablewright.functions.logic import is_true
from tablewright.operators.skew import Lookup, broadcast_or_salt
from tablewright.sources.files import FileSystem
from tablewright.sources.namespace import Namespace, StoredTable, CommitSpec

DELETED = "is_deleted"
# Files below this size are rewritten with every change, so that small files do not accumulate.
SMALL_FILE_BYTES = 4 << 20


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order_by``. Map-side aggregation reduces hot keys before the shuffle."""
    return (
        df.groupBy(key)
        .agg(max_by(struct(*df.columns), struct(*order_by)).alias("_row"))
        .select("_row.*")
    )


def split_files_by_keys(
    namespace: Namespace, table: str, keys: DataFrame
) -> tuple[StoredTable, list[str]]:
    """Return the part of a table to rewrite for a change to the single-column ``keys``, and the file paths to keep."""
    stored = namespace.stored(table)
    spark = namespace.spark
    files = [
        file
        for path in stored.paths
        for file in FileSystem(spark, path).data_files(path)
    ]
    if all(file.size < SMALL_FILE_BYTES for file in files):
        return stored, []
    key_locations = stored.read(spark).select(*keys.columns, "_metadata.file_path")
    matching_files = broadcast_or_salt(
        key_locations, Lookup(keys.distinct(), keys.columns[0], "left_semi")
    ).select("file_path")
    affected_uris = {row.file_path for row in matching_files.distinct().collect()}
    retained_paths = {
        file.path
        for file in files
        if file.size >= SMALL_FILE_BYTES and file.uri not in affected_uris
    }
    return StoredTable(
        stored.ddl, [file.path for file in files if file.path not in retained_paths]
    ), sorted(retained_paths)


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table in which each key's current row is its latest version by ``order_by``.

    A merge appends only the new versions, so its cost scales with the change and versions may arrive out of order.
    Every ``compact_every`` merges, compaction drops superseded versions. A version with ``DELETED`` set is a tombstone,
    retained so that a late-arriving older version cannot restore the deleted key. Null keys are not deduplicated.
    """

    name: str
    key: str
    order_by: tuple[str, ...]
    compact_every: int = 16

    def start_from(
        self, namespace: Namespace, table: str, order_ddl: str
    ) -> CommitSpec:
        """Initialize from an unversioned table without copying data, treating its rows as the oldest versions.

        ``order_ddl`` declares the ``order_by`` columns, which are missing from the table's files and read as null.
        """
        source = namespace.stored(table)
        return CommitSpec(
            replace={
                self.name: StoredTable(
                    f"{source.ddl}, {order_ddl}, `{DELETED}` boolean", source.paths
                )
            }
        )

    def merge(self, namespace: Namespace, versions: DataFrame) -> CommitSpec:
        if (
            self.name not in namespace
            or len(namespace.stored(self.name).paths) < self.compact_every
        ):
            return CommitSpec(append={self.name: versions})
        return CommitSpec(
            replace={
                self.name: self._resolve(namespace[self.name].unionByName(versions))
            }
        )

    def current(self, namespace: Namespace) -> DataFrame:
        return (
            self._resolve(namespace[self.name])
            .filter(~is_true(col(DELETED)))
            .drop(DELETED)
        )

    def _resolve(self, versions: DataFrame) -> DataFrame:
        latest = get_latest_per_key(
            versions.filter(isnotnull(self.key)), self.key, self.order_by
        )
        return latest.unionByName(versions.filter(isnull(self.key)))
