"""Export query results as UTF-8 CSV that round-trips losslessly.

Null is written as an empty field. A field is quoted if and only if it is ``''`` or contains a comma, a quote or a
line break, and embedded quotes are doubled. Spaces, backslashes and Unicode are preserved. Every file has a header.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    when,
)
from pyspark.sql.types import StructType

from tablewright.functions.csv import encode_csv_field
from tablewright.schema import TableSpec
from tablewright.session import create_local_df
from tablewright.sources.csv_records import read_records
from tablewright.sources.csv_staging import StagedCsvFiles
from tablewright.sources.files import File, literal
from tablewright.sources.manifest import Manifest
from tablewright.sources.scratch import checkpoint

_FORMAT = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
_WRITE_OPTIONS = _FORMAT | {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # The writer quotes a record that starts with its comment character. Unlike "#", a quote needs quoting anyway.
    "comment": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_READ_OPTIONS = _FORMAT | {
    "multiLine": True,
    "charToEscapeQuoteEscaping": '"',
    "mode": "FAILFAST",
}

SINGLE_FILE = "export.csv"
RECORDS_PER_FILE = 500_000
# Files up to this size are read whole and then parsed into records; larger ones are read in byte-range splits.
WHOLE_FILE_BYTES = 128 << 20

_RECORD = r'((?:[^"\n]++|"[^"]*+")*+)\n'


class CsvExport:
    """A CSV export at ``path``, readable by any CSV reader.

    It consists of ``export-<number>.csv`` files, a single ``export.csv``, or one ``<column>=<value>`` directory per
    partition. A new export is fully staged under ``_drafts`` before being renamed into place, and the files it
    replaces are archived under ``_superseded``. A failure while writing leaves the previous export intact. A failure
    while renaming never exposes duplicate records, and the remaining renames are completed the next time the export
    is opened. Unrelated files at the path are not modified.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._manifest = Manifest(spark, path)
        self._system, self.path = self._manifest.files, self._manifest.root
        self._put_in_place()

    @property
    def exists(self) -> bool:
        return bool(self._manifest.state)

    @property
    def folders(self) -> dict[str, str]:
        """The partition directories, keyed by partition value."""
        partition_column = self._manifest.state.get("partitioned_by")
        names = (
            self._system.names(self.path, f"{literal(partition_column)}=*")
            if partition_column
            else []
        )
        return {_parse_partition_value(name): f"{self.path}/{name}" for name in names}

    def files(self) -> list[File]:
        partition_files = (
            f
            for folder in self.folders.values()
            for f in self._system.files(folder)
            if not f.hidden
        )
        return [
            *(self._system.file(f"{self.path}/{name}") for name in self._file_names()),
            *partition_files,
        ]

    def replace(self, rows: DataFrame, single_file: bool = False) -> None:
        """Overwrite the export with ``rows``. ``single_file`` writes from one task, so use it only when needed."""
        draft = (
            self._write(rows.repartition(1), 0)
            if single_file
            else self._write(rows, RECORDS_PER_FILE)
        )
        staged_names = self._system.names(f"{self.path}/{draft}", "part-*")
        names = (
            [SINGLE_FILE]
            if single_file
            else [f"export-{index:05}.csv" for index in range(len(staged_names))]
        )
        self._publish(
            rows.schema,
            draft,
            dict(zip(names, staged_names, strict=True)),
            self._entries(),
        )

    def replace_by(
        self, column: str, rows: DataFrame, only: Collection[str] | None = None
    ) -> None:
        """Overwrite the export, partitioned by a column of non-empty strings that appears only in directory names.

        If ``only`` is given, write or overwrite just the partitions for those values and leave the rest unchanged.
        """
        if only is not None:
            rows = rows.filter(col(column).isin(list(only)))
        # Each task writes its own rows of every partition, which avoids a shuffle and stragglers caused by skew.
        draft = self._write(rows, RECORDS_PER_FILE, column)
        staged_names = self._system.names(
            f"{self.path}/{draft}", f"{literal(column)}=*"
        )
        if only is None or self._manifest.state.get("partitioned_by") != column:
            superseded_names = self._entries()
        elif len(staged_names) == len(set(only)):
            superseded_names = staged_names
        else:
            superseded_names = [
                name for name in self._entries() if _parse_partition_value(name) in only
            ]
        self._publish(
            rows.drop(column).schema,
            draft,
            {name: name for name in staged_names},
            superseded_names,
            column,
        )

    def read(self) -> DataFrame:
        """Read the exported files into a DataFrame. The partition column, if any, comes first."""
        ddl = self._manifest.state["ddl"]
        partition_column = self._manifest.state["partitioned_by"]
        schema = StructType.fromDDL(
            f"`{partition_column}` string, {ddl}" if partition_column else ddl
        )
        if not (entries := self._entries()):
            return create_local_df(self._spark, [], schema)
        if len(schema) == 1:
            # Spark's reader would skip the empty lines that represent nulls.
            return StagedCsvFiles(self._spark, self.files()).sort_out(
                TableSpec.like("export", schema)
            )[0]
        # The reader parses "" as null unless nullValue is set to a sentinel that never occurs in the data.
        options = _READ_OPTIONS | {"nullValue": uuid.uuid4().hex, "basePath": self.path}
        paths = [literal(f"{self.path}/{name}") for name in entries]
        return (
            self._spark.read.schema(schema)
            .options(**options)
            .csv(paths)
            .select(*map("`{}`".format, schema.names))
        )

    def records(self) -> DataFrame:
        """Return the raw text of every exported data record in a ``csv_record`` column."""
        files = self.files()
        if not files or max(file.size for file in files) > WHOLE_FILE_BYTES:
            records_df = read_records(self._spark, files)
        else:
            text_df = self._spark.read.text(
                [literal(file.path) for file in files], wholetext=True
            )
            records_df = text_df.select(
                posexplode(regexp_extract_all("value", lit(_RECORD))).alias(
                    "position", "text"
                )
            )
        return records_df.filter("position > 0").select(col("text").alias("csv_record"))

    def _file_names(self) -> list[str]:
        state = self._manifest.state
        return [] if state.get("partitioned_by") else list(state.get("arriving", ()))

    def _entries(self) -> list[str]:
        """Return the names of the files and directories that belong to the export."""
        return [
            *self._file_names(),
            *(folder.rpartition("/")[2] for folder in self.folders.values()),
        ]

    def _write(self, rows: DataFrame, records_per_file: int, *partition_by: str) -> str:
        draft = f"_drafts/{uuid.uuid4().hex}"
        data_columns = [column for column in rows.columns if column not in partition_by]
        if (
            len(data_columns) > 1
            or rows.filter(isnull(f"`{data_columns[0]}`")).isEmpty()
        ):
            writer = rows.write.options(
                **_WRITE_OPTIONS, maxRecordsPerFile=records_per_file
            )
            writer.partitionBy(*partition_by).csv(f"{self.path}/{draft}")
        elif partition_by:
            raise ValueError(
                "an export in parts needs a second column if its only one has nulls"
            )
        else:
            _format_single_column_lines(rows).write.text(
                f"{self.path}/{draft}", lineSep="\n"
            )
        return draft

    def _publish(
        self,
        schema: StructType,
        draft: str,
        arriving: Mapping[str, str],
        leaving: list[str],
        column: str | None = None,
    ) -> None:
        """Record the renames in the manifest before applying any of them.

        ``arriving`` maps each final name to its staged name in ``draft``. ``leaving`` lists the entries to archive.
        """
        if conflicts := [
            name
            for name in arriving.keys() - leaving
            if self._system.exists(f"{self.path}/{name}")
        ]:
            raise FileExistsError(
                f"{self.path} has {sorted(conflicts)}, which no export put there"
            )
        metadata = {
            "ddl": TableSpec.like("export", schema).ddl,
            "partitioned_by": column,
        }
        self._manifest.publish(
            metadata | {"draft": draft, "arriving": arriving, "leaving": leaving}
        )
        self._put_in_place()

    def _put_in_place(self) -> None:
        """Apply any pending renames recorded in the manifest."""
        state = self._manifest.state
        draft = f"{self.path}/{state.get('draft')}"
        archive = f"{self.path}/_superseded/by-v{self._manifest.version}"
        if not state or self._system.exists(f"{draft}/_PLACED"):
            return
        pending = set(self._system.names(draft, "*"))
        published = {
            name
            for name, staged_name in state["arriving"].items()
            if staged_name not in pending
        }
        for name in state["leaving"]:
            if name not in published and self._system.exists(f"{self.path}/{name}"):
                self._system.move(f"{self.path}/{name}", f"{archive}/{name}")
        for name in sorted(state["arriving"].keys() - published):
            self._system.move(
                f"{draft}/{state['arriving'][name]}", f"{self.path}/{name}"
            )
        self._system.create_once(f"{draft}/_PLACED", "")


def export_csv(
    spark: SparkSession, query: DataFrame | str, path: str, single_file: bool = False
) -> CsvExport:
    """Export a DataFrame or the result of an SQL query to ``path``, replacing any existing export."""
    export = CsvExport(spark, path)
    export.replace(spark.sql(query) if isinstance(query, str) else query, single_file)
    return export


def _parse_partition_value(folder_name: str) -> str:
    return unquote(folder_name.rpartition("=")[2])


def _format_single_column_lines(rows: DataFrame) -> DataFrame:
    """Format a single column as CSV lines, with a header per task. Spark's writer would drop nulls (empty lines)."""
    line = encode_csv_field(col("value").cast("string"))
    # The lower 33 bits of this ID are the row index within a partition; the checkpoint pins the partitioning.
    is_first_in_partition = monotonically_increasing_id() % (1 << 33) == 0
    header = when(is_first_in_partition, encode_csv_field(lit(rows.columns[0])))
    return checkpoint(rows.toDF("value")).select(concat_ws("\n", header, line))
