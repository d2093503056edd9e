"""A directory of named Parquet tables with atomic multi-table commits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import StructType

from tablewright.errors import NoSuchTable
from tablewright.schema import TableSpec
from tablewright.session import run_concurrently, create_local_df
from tablewright.sources.files import literal
from tablewright.sources.manifest import Manifest

# Maps each session's temp views to (root, table name), so that a commit from any job can refresh them.
_registered_views: WeakKeyDictionary[SparkSession, dict[str, tuple[str, str]]] = (
    WeakKeyDictionary()
)


@dataclass(frozen=True)
class StoredTable:
    """A reference to data on disk: a DDL schema and a list of immutable Parquet paths."""

    ddl: str
    paths: list[str]

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.paths:
            return create_local_df(spark, [], self.ddl)
        return spark.read.schema(self.ddl).parquet(
            *map(literal, self.paths), recursiveFileLookup=True
        )

    def as_sql(self) -> str:
        """Return a SQL query for the table. Unlike a DataFrame, it re-lists the files on every run."""
        fields = StructType.fromDDL(self.ddl)
        columns = ", ".join(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in fields
        )
        sources = (literal(path).replace("`", "``") for path in self.paths)
        return " UNION ALL ".join(
            f"SELECT {columns} FROM parquet.`{source}`" for source in sources
        )


@dataclass(frozen=True)
class CommitSpec:
    """The changes to apply in a single commit.

    ``marks`` holds progress markers that let a rerun skip completed work. ``declare`` persists table constraints for
    later writes, and ``views`` persists named SQL queries for later reads.
    """

    replace: dict[str, DataFrame | StoredTable] = field(default_factory=dict)
    append: dict[str, DataFrame | StoredTable] = field(default_factory=dict)
    marks: dict[str, int | bool] = field(default_factory=dict)
    declare: tuple[TableSpec, ...] = ()
    views: dict[str, str] = field(default_factory=dict)

    @staticmethod
    def combining(updates: Iterable[CommitSpec]) -> CommitSpec:
        return reduce(CommitSpec.__or__, updates, CommitSpec())

    def __or__(self, other: CommitSpec) -> CommitSpec:
        conflicts = (self.replace | self.append).keys() & (
            other.replace | other.append
        ).keys()
        if conflicts:
            raise ValueError(
                f"one commit cannot change a table twice: {sorted(conflicts)}"
            )
        return CommitSpec(
            self.replace | other.replace,
            self.append | other.append,
            self.marks | other.marks,
            self.declare + other.declare,
            self.views | other.views,
        )


class Namespace(Mapping[str, DataFrame]):
    """A mapping from table name to DataFrame for the tables under ``root``.

    ``initial`` seeds tables from existing Parquet data, which is read in place and never modified: an append adds
    a directory under ``root``, and a replace drops the reference. Seed tables are not recorded in the manifest until
    a commit changes them, so a later run can supply newer data. ``declared`` provides their constraints.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: Mapping[str, StoredTable] | None = None,
        declared: Iterable[TableSpec] = (),
    ):
        self.spark = spark
        self._manifest = Manifest(spark, root)
        self.root = self._manifest.root
        published = self._manifest.state.get("tables", {})
        self._tables = {
            **(initial or {}),
            **{name: StoredTable(**entry) for name, entry in published.items()},
        }
        saved_specs = map(
            TableSpec.from_json, self._manifest.state.get("declarations", [])
        )
        self._declarations = {spec.name: spec for spec in (*declared, *saved_specs)}

    @property
    def views(self) -> dict[str, str]:
        """Saved view definitions by name. Each view may reference earlier ones."""
        return self._manifest.state.get("views", {})

    @property
    def declarations(self) -> list[TableSpec]:
        return [spec for name, spec in self._declarations.items() if name in self]

    @property
    def marks(self) -> dict[str, int | bool]:
        return self._manifest.state.get("marks", {})

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def __len__(self) -> int:
        return len(self._tables)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        """Return a snapshot of the table. Later commits do not affect the returned DataFrame."""
        return self.stored(name).read(self.spark)

    def read_or_empty(self, spec: TableSpec) -> DataFrame:
        return self._tables.get(spec.name, StoredTable(spec.ddl, [])).read(self.spark)

    def spec(self, name: str) -> TableSpec:
        """Return the table's declared spec, falling back to its schema with no constraints."""
        ddl = self.stored(name).ddl
        return self._declarations.get(name) or TableSpec.like(
            name, StructType.fromDDL(ddl)
        )

    def stored(self, name: str) -> StoredTable:
        """Return the table's schema and data paths."""
        if name not in self:
            raise NoSuchTable(name)
        return self._tables[name]

    def create_missing(self, *specs: TableSpec) -> None:
        """Create an empty table for each spec, unless the table already exists."""
        missing = tuple(spec for spec in specs if spec.name not in self)
        if missing:
            self.commit(
                CommitSpec(
                    replace={spec.name: StoredTable(spec.ddl, []) for spec in missing},
                    declare=missing,
                )
            )

    def expose(self, name: str, view: str) -> None:
        """Register a table as an automatically refreshed temporary view in this session.

        The view reflects every commit to this namespace from any job in this process. While the table still points
        at its ``initial`` data, which external writers may add files to, each query re-lists those files.
        """
        _registered_views.setdefault(self.spark, {})[view] = (self.root, name)
        table = self.stored(name)
        is_initial = name not in self._manifest.state.get("tables", {})
        if is_initial and table.paths:
            # Spark raises if there are no files yet to infer the schema from.
            with suppress(AnalysisException):
                self.spark.sql(
                    f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {table.as_sql()}"
                )
                return
        table.read(self.spark).createOrReplaceTempView(view)

    def write(
        self, name: str, df: DataFrame, subfolders: Mapping[str, Column] | None = None
    ) -> StoredTable:
        """Stage a DataFrame for a later commit. The data is not part of any table until committed.

        Each entry in ``subfolders`` adds a level of partition directories named ``<key>=<expression value>``.
        """
        folder = self._manifest.new_folder(name)
        output_df = df.withColumns(dict(subfolders)) if subfolders else df
        output_df.write.partitionBy(*(subfolders or ())).parquet(folder)
        return StoredTable(_get_schema_ddl(df), [folder])

    def adopt(self, name: str, staged: StoredTable) -> StoredTable:
        """Move a single newly written directory to where ``write`` stages data. It must be on the same file system."""
        (source,), folder = staged.paths, self._manifest.new_folder(name)
        self._manifest.files.move(source, folder)
        return StoredTable(staged.ddl, [folder])

    def write_all(
        self, tables: Mapping[str, DataFrame | StoredTable]
    ) -> dict[str, StoredTable]:
        """Stage DataFrames concurrently for a later commit, passing ``StoredTable`` values through unchanged."""
        pending = [name for name, data in tables.items() if isinstance(data, DataFrame)]
        written = run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), pending
        )
        return {**tables, **dict(zip(pending, written, strict=True))}

    def write_split(
        self,
        name: str,
        df: DataFrame,
        reason_col: str,
        subfolders: Mapping[str, Column] | None = None,
    ) -> tuple[StoredTable, StoredTable]:
        """Stage ``(valid, rejected)`` rows in one pass. Valid rows have a null ``reason_col`` and omit that column."""
        (folder,) = self.write(
            name, df, {"set_aside": isnotnull(reason_col), **(subfolders or {})}
        ).paths

        def get_partition(schema_df: DataFrame, path: str) -> StoredTable:
            return StoredTable(
                _get_schema_ddl(schema_df),
                [path] if self._manifest.files.exists(path) else [],
            )

        return get_partition(
            df.drop(reason_col), f"{folder}/set_aside=false"
        ), get_partition(df, f"{folder}/set_aside=true")

    def commit(self, update: CommitSpec) -> dict[str, StoredTable]:
        """Write the update's DataFrames, publish them atomically, and return the data written to each table."""
        if update.replace.keys() & update.append.keys():
            raise ValueError("one commit cannot both replace a table and append to it")
        written = self.write_all(update.replace | update.append)
        tables = self._tables | written
        for name in update.append.keys() & self._tables.keys():
            existing = self._tables[name]
            appended = written[name]
            if appended.ddl != existing.ddl:
                raise ValueError(
                    f"cannot append ({appended.ddl}) to {name} ({existing.ddl})"
                )
            tables[name] = StoredTable(existing.ddl, existing.paths + appended.paths)
        entries = self._manifest.state.get("tables", {}) | {
            name: asdict(tables[name]) for name in written
        }
        # Replacing a table with a different schema drops its previous constraints.
        retained_specs = (
            spec
            for name, spec in self._declarations.items()
            if name not in written or tables[name].ddl == spec.ddl
        )
        declarations = {spec.name: spec for spec in (*retained_specs, *update.declare)}
        self._manifest.publish(
            {
                "tables": entries,
                "marks": self.marks | update.marks,
                "declarations": [
                    asdict(spec)
                    for name, spec in declarations.items()
                    if name in entries
                ],
                "views": self.views | update.views,
            }
        )
        self._tables, self._declarations = tables, declarations
        for session, views in list(_registered_views.items()):
            for view, (root, name) in list(views.items()):
                if root == self.root and name in written:
                    tables[name].read(session).createOrReplaceTempView(view)
        return written

    def compact(self, name: str, num_appends: int) -> None:
        """Compact the last ``num_appends`` appends into one without changing any rows. No-op if there are fewer."""
        table = self.stored(name)
        if len(table.paths) >= num_appends:
            compacted = self.write(
                name,
                StoredTable(table.ddl, table.paths[-num_appends:]).read(self.spark),
            )
            self.commit(
                CommitSpec(
                    replace={
                        name: StoredTable(
                            table.ddl, table.paths[:-num_appends] + compacted.paths
                        )
                    }
                )
            )


def _get_schema_ddl(df: DataFrame) -> str:
    return TableSpec.like("rows", df.schema).ddl
