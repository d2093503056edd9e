"""Table specs for the rental data model, and helpers for opening the tables.

A *data folder* holds each source table as ``<name>.parquet``, either a file or a folder. Jobs treat it as read-only
and write to ``output_dir``, or to a new scratch folder if none is given. Rerunning a job with the same
``output_dir`` resumes from the existing output.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tablewright.operators.audit import ENTRY_FIELDS, AuditedNamespace
from tablewright.operators.normalize import ListColumn
from tablewright.schema import Field, ForeignKey, TableSpec
from tablewright.sources.files import FileSystem
from tablewright.sources.namespace import Namespace, StoredTable
from tablewright.sources.scratch import new_scratch_path

RENTAL_STATUSES = ("rented", "returned", "late", "lost")


def _serial_field(name: str) -> Field:
    return Field(name, "bigint", serial=True)


def _texts(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name) for name in names)


# The seven normalized tables.

RENTAL_CUSTOMER = TableSpec(
    "rental_customer",
    (
        _serial_field("customer_id"),
        Field("customer_name", required=True, max_length=100),
        Field("gender", max_length=10),
        Field("age", "int"),
        Field("phone", max_length=20),
        Field("email", unique=True, max_length=100),
    ),
    primary_key=("customer_id",),
)
MOVIE = TableSpec(
    "movie",
    (
        _serial_field("movie_id"),
        Field("title", required=True, max_length=255),
        Field("year", "int"),
        Field("rating"),
        Field("runtime"),
        Field("release_date", "date"),
    ),
    primary_key=("movie_id",),
)
GENRE = TableSpec(
    "genre",
    (
        _serial_field("genre_id"),
        Field("genre_name", required=True, unique=True, max_length=50),
    ),
    primary_key=("genre_id",),
)
DIRECTOR = TableSpec(
    "director",
    (
        _serial_field("director_id"),
        Field("director_name", required=True, max_length=100),
    ),
    primary_key=("director_id",),
)
GENRES = ListColumn.into(GENRE, entity="movie", key="movie_id")
DIRECTORS = ListColumn.into(DIRECTOR, entity="movie", key="movie_id")
MOVIE_GENRE = GENRES.bridge
MOVIE_DIRECTOR = DIRECTORS.bridge
MOVIE_RENTAL = TableSpec(
    "movie_rental",
    (
        _serial_field("rental_id"),
        Field(
            "customer_id",
            "bigint",
            required=True,
            parent=ForeignKey("rental_customer", "customer_id"),
        ),
        Field(
            "movie_id", "bigint", required=True, parent=ForeignKey("movie", "movie_id")
        ),
        Field("rental_date", "date", required=True),
        Field("due_date", "date", required=True),
        Field("return_date", "date"),
        Field("status", max_length=20, allowed=RENTAL_STATUSES, default="rented"),
    ),
    primary_key=("rental_id",),
)

MOVIE_LISTS = (GENRES, DIRECTORS)
CATALOG_SCHEMA = (MOVIE, GENRE, DIRECTOR, MOVIE_GENRE, MOVIE_DIRECTOR)
RENTAL_SCHEMA = (*CATALOG_SCHEMA, RENTAL_CUSTOMER, MOVIE_RENTAL)

# Raw input tables, and the imported customer table with its audit log.

CSV_RECORDS = TableSpec(
    "csv_records",
    (Field("record_id", "bigint"), *_texts("folder", "file_name", "record_text")),
)
STAGING_MOVIE = TableSpec(
    "staging_movie",
    (
        Field("movie_id", "bigint", unique=True),
        *_texts(
            "title",
            "year",
            "rating",
            "runtime",
            "genre",
            "released",
            "director",
            "imdbrating",
            "imdbvotes",
        ),
        *_texts(
            "plot", "fullplot", "language", "country", "awards", "lastupdated", "type"
        ),
    ),
)
CUSTOMER_DETAILS = _texts(
    "customer_name", "gender", "segment", "country", "city", "state", "age"
)
CUSTOMERS = TableSpec(
    "customers", (Field("customer_id", "bigint", unique=True), *CUSTOMER_DETAILS)
)
CUSTOMER_FEED = TableSpec(
    "customer_feed",
    (
        Field("change_id", "bigint"),
        Field("batch_no", "int"),
        Field("op"),
        Field("customer_id", "bigint"),
    )
    + CUSTOMER_DETAILS,
)
CUSTOMER_AUDIT_LOG = TableSpec(
    "customer_audit_log", ENTRY_FIELDS, primary_key=("log_id",)
)

SOURCE_TABLES = (
    *RENTAL_SCHEMA,
    CSV_RECORDS,
    STAGING_MOVIE,
    CUSTOMERS,
    CUSTOMER_FEED,
    CUSTOMER_AUDIT_LOG,
)


def source_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/{spec.name}.parquet"


def open_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Namespace:
    """Open a namespace initialized with the data folder's source tables, without copying them."""
    data_dir = FileSystem(spark, data_dir).qualified(data_dir)
    initial_tables = {
        spec.name: StoredTable(spec.ddl, [source_path(data_dir, spec)])
        for spec in SOURCE_TABLES
    }
    return AuditedNamespace(
        spark,
        resolve_output_folder(spark, output_dir),
        initial_tables,
        (*RENTAL_SCHEMA, CUSTOMERS),
    )


def open_output(spark: SparkSession, output_dir: str | None = None) -> Namespace:
    """Open an output namespace with no initial source tables."""
    return AuditedNamespace(spark, resolve_output_folder(spark, output_dir))


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "output")
