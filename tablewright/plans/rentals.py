"""Jobs that load customers and rentals while enforcing the declared constraints."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from tablewright.operators.constraints import (
    REASON,
    count_violations,
    trim_excess_padding,
)
from tablewright.operators.csv_load import insert_csv
from tablewright.operators.file_register import LOADED, FileOutcome
from tablewright.operators.loading import (
    append_or_quarantine,
    quarantine_table_name,
    raise_if_rejected,
    retry_quarantine,
    validate_incoming_rows,
)
from tablewright.operators.mutations import insert_ignore
from tablewright.operators.skew import distinct_rows, estimate_task_count
from tablewright.operators.writes import (
    APPLIED,
    RULE_BY_REASON_PREFIX,
    delete_each,
    upsert_each,
)
from tablewright.plans.catalog import validate_movies, typed_movies
from tablewright.plans.tables import (
    MOVIE_RENTAL,
    RENTAL_CUSTOMER,
    RENTAL_SCHEMA,
    open_output,
    open_tables,
)
from tablewright.schema import TableSpec
from tablewright.session import run_concurrently, labelled_union, create_local_df
from tablewright.sources.csv_staging import MALFORMED_REASONS
from tablewright.sources.namespace import Namespace, StoredTable, CommitSpec
from tablewright.sources.scratch import short_lived_scratch, store

logger = logging.getLogger(__name__)

_STATEMENT_OUTCOME_SCHEMA = (
    "customer_id bigint, rental_date date, movie_id bigint, outcome string, "
    "inserted bigint, updated bigint, deleted bigint"
)


def load_rental_data(
    tables: Namespace,
    customers: DataFrame,
    rentals: DataFrame,
    movies: DataFrame,
    strict: bool = False,
) -> CommitSpec:
    """Build a commit that appends new, valid customers and rentals and quarantines the rejected rows.

    A rental must reference an existing customer or one accepted in this load. With ``strict``, any rejection raises.
    """
    new_customers = store(
        validate_incoming_rows(tables, RENTAL_CUSTOMER, customers, {})
    )
    valid_customers = tables.read_or_empty(RENTAL_CUSTOMER).unionByName(
        new_customers.filter(isnull(REASON)).drop(REASON)
    )
    new_rentals = validate_incoming_rows(
        tables,
        MOVIE_RENTAL,
        rentals,
        {"rental_customer": valid_customers, "movie": movies},
    )
    if strict:
        raise_if_rejected(new_customers, RENTAL_CUSTOMER.name)
        raise_if_rejected(new_rentals, MOVIE_RENTAL.name)
    loads = [(RENTAL_CUSTOMER, new_customers), (MOVIE_RENTAL, new_rentals)]
    return CommitSpec.combining(
        run_concurrently(
            tables.spark, lambda load: append_or_quarantine(tables, *load), loads
        )
    )


def load_customers_and_rentals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate and load the source customers and then their rentals, and return each row's ``outcome``."""
    source = open_tables(spark, data_dir)
    tables = open_output(spark, output_dir)
    with short_lived_scratch(spark):
        tables.commit(
            load_rental_data(
                tables,
                source["rental_customer"],
                source["movie_rental"],
                source["movie"],
                strict,
            )
        )

    def get_outcomes(spec: TableSpec) -> DataFrame:
        loaded = tables[spec.name].select(*spec.primary_key, lit(LOADED))
        rejected = tables[quarantine_table_name(spec.name)].select(
            *spec.primary_key, REASON
        )
        return loaded.union(rejected).toDF("row_id", "outcome")

    return labelled_union(
        "table_name",
        {spec.name: get_outcomes(spec) for spec in (RENTAL_CUSTOMER, MOVIE_RENTAL)},
    )


def retry_quarantined_rentals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the staged movies, then load the rentals that were quarantined only because those movies were missing.

    Resumes from the output of ``load_customers_and_rentals``, running that load first if needed.
    Returns each retried rental's ``earlier_outcome`` and current ``outcome``.
    """
    source = open_tables(spark, data_dir)
    tables = open_output(spark, output_dir)
    quarantine_name = quarantine_table_name(MOVIE_RENTAL.name)
    if quarantine_name not in tables:
        tables.commit(
            load_rental_data(
                tables,
                source["rental_customer"],
                source["movie_rental"],
                source["movie"],
            )
        )
    previous_outcomes = tables[quarantine_name].select(
        "rental_id", col(REASON).alias("earlier_outcome")
    )

    staged = typed_movies(validate_movies(source["staging_movie"], ids_may_repeat=True))
    movies = tables.write(
        "movie",
        insert_ignore(tables.get("movie", source["movie"]), staged, ["movie_id"]).table,
    )
    parents = {
        "rental_customer": tables["rental_customer"],
        "movie": movies.read(spark),
    }
    tables.commit(
        CommitSpec(replace={"movie": movies})
        | retry_quarantine(tables, MOVIE_RENTAL, parents)
    )
    still_quarantined = tables[quarantine_name].select(
        "rental_id", col(REASON).alias("outcome")
    )
    return previous_outcomes.join(still_quarantined, "rental_id", "left").fillna(
        LOADED, ["outcome"]
    )


def insert_rental_files(
    spark: SparkSession, data_dir: str, path: str, output_dir: str | None = None
) -> DataFrame:
    """Append point-of-sale CSV rows to ``movie_rental``, with serial ids and default status, and return them."""
    inserted, _ = insert_csv(
        open_tables(spark, data_dir, output_dir), MOVIE_RENTAL, path
    )
    return inserted


def write_under_rules(
    spark: SparkSession,
    data_dir: str,
    rentals_csv: str,
    output_dir: str | None = None,
    delete_if: str = "year < 1930",
) -> DataFrame:
    """Populate an empty rental table and delete old movies, rejecting any statement that would violate a constraint.

    The ``insert`` stage loads a CSV file as one statement. The ``upsert`` stage merges the data folder's rentals,
    one statement per customer and day. The ``delete`` stage runs one statement per movie matching the SQL predicate
    ``delete_if`` and cascades to the bridge tables. Returns each statement's ``outcome`` and affected row counts.
    """
    tables = open_tables(spark, data_dir, output_dir)
    incoming = open_tables(spark, data_dir)["movie_rental"]
    if "rules enforced" not in tables.marks:
        tables.commit(
            CommitSpec(
                replace={"movie_rental": StoredTable(MOVIE_RENTAL.ddl, [])},
                marks={"rules enforced": True},
            )
        )

    _, file_outcomes = insert_csv(tables, MOVIE_RENTAL, rentals_csv, by_position=True)
    inserts = create_local_df(
        spark,
        [(_classify_rejection(file), file.row_count) for file in file_outcomes],
        "outcome string, inserted bigint",
    )
    deduplicated = store(
        distinct_rows(incoming, estimate_task_count(spark, incoming.count()))
    )
    commit_spec, upserts = upsert_each(
        tables, "movie_rental", deduplicated, by=["customer_id", "rental_date"]
    )
    tables.commit(commit_spec)
    commit_spec, deletes = delete_each(tables, "movie", expr(delete_if))
    tables.commit(commit_spec)

    stages = {"insert": inserts, "upsert": upserts, "delete": deletes}
    empty_outcomes = create_local_df(spark, [], _STATEMENT_OUTCOME_SCHEMA)
    outcomes = labelled_union(
        "stage",
        {stage: empty_outcomes.unionByName(df, True) for stage, df in stages.items()},
    )
    return outcomes.fillna(0, ["inserted", "updated", "deleted"])


def enforce_rental_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the seven tables, write those that satisfy every constraint, and return violation counts per rule.

    Constraints that the source tables should already guarantee are omitted from the result. They are still checked,
    and a violation prevents the table from being written.
    """
    source = open_tables(spark, data_dir)
    tables = open_output(spark, output_dir)

    def collect_violation_counts(spec: TableSpec) -> list[Row]:
        return count_violations(source[spec.name], spec, source).collect()

    valid_tables, report_rows = {}, []
    for spec, counts in zip(
        RENTAL_SCHEMA,
        run_concurrently(spark, collect_violation_counts, RENTAL_SCHEMA),
        strict=True,
    ):
        violated_rules = [
            f"{row.rule} on {row.column_name}" for row in counts if row.violations
        ]
        if violated_rules:
            logger.warning(
                "%s is not written, as it breaks %s",
                spec.name,
                ", ".join(violated_rules),
            )
        else:
            valid_tables[spec.name] = trim_excess_padding(source[spec.name], spec)
        report_rows += [
            (spec.name, *row, not violated_rules)
            for row in counts
            if not _guaranteed_by_source(spec, *row[:2])
        ]
    tables.commit(CommitSpec(replace=valid_tables))
    schema = "table_name string, column_name string, rule string, violations bigint, table_accepted boolean"
    return create_local_df(spark, report_rows, schema)


def _classify_rejection(file: FileOutcome) -> str:
    if file.loaded:
        return APPLIED
    return (
        "malformed"
        if file.outcome in MALFORMED_REASONS
        else RULE_BY_REASON_PREFIX[file.outcome.partition("_")[0]]
    )


def _guaranteed_by_source(spec: TableSpec, column: str, rule: str) -> bool:
    """Return whether the source table should already satisfy this constraint.

    Earlier loads enforce the catalog's not-null and unique constraints, and customers arrive with a valid key.
    Rental ids are non-null but not necessarily unique, because rentals can be redelivered.
    """
    if spec is MOVIE_RENTAL:
        return (column, rule) == ("rental_id", "not_null")
    if spec is RENTAL_CUSTOMER:
        return column == "customer_id"
    return rule in ("not_null", "unique")
