"""Import, change and export the tables of a namespace, or run one of the rental business's jobs."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablewright import models, plans, streaming
from tablewright.errors import ConcurrentCommit, ConstraintViolation, NoSuchTable
from tablewright.functions.names import UNIQUE_ID_TYPING_RULE, TypingRule
from tablewright.operators.csv_import import import_csv, reimport_csv
from tablewright.operators.csv_load import insert_csv, upsert_csv
from tablewright.operators.file_register import FileOutcome
from tablewright.operators.writes import delete_rows, update_rows
from tablewright.plans.report import export_query
from tablewright.plans.tables import open_output, open_tables
from tablewright.plans.warehouse import build_warehouse
from tablewright.session import get_session


def get_data_folder_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs whose only required arguments are ``spark`` and ``data_dir``, keyed by name."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]

    def is_job(member: object) -> bool:
        if not inspect.isfunction(member) or member.__name__.startswith("_"):
            return False
        signature = inspect.signature(member)
        required = [
            name
            for name, parameter in signature.parameters.items()
            if parameter.default is parameter.empty
        ]
        return (
            required == ["spark", "data_dir"]
            and signature.return_annotation == "DataFrame"
        )

    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, is_job)
    }


def _import(spark: SparkSession, args: argparse.Namespace) -> int:
    """Import a CSV file, or each .csv file of a folder, into a table named after it."""
    rule = TypingRule(
        args.bigint_pattern, None if args.unique is None else tuple(args.unique)
    )
    return _print_outcomes(
        import_csv(open_output(spark, args.namespace), args.path, rule)
    )


def _upsert(spark: SparkSession, args: argparse.Namespace) -> int:
    """Upsert a CSV file, or each file of a folder, into a table."""
    options = {
        name: getattr(args, name)
        for name in ("by_name", "audit", "again", "also_unique")
    }
    return _print_outcomes(
        upsert_csv(
            open_output(spark, args.namespace),
            args.table,
            args.path,
            args.key,
            **options,
        )
    )


def _reimport(spark: SparkSession, args: argparse.Namespace) -> int:
    """Replace a table by a CSV file, and log the rows that this changes."""
    _, outcome = reimport_csv(
        open_output(spark, args.namespace), args.table, args.path, args.key
    )
    return _print_outcomes([outcome])


def _insert(spark: SparkSession, args: argparse.Namespace) -> int:
    """Append a CSV file, or each file of a folder, to a table."""
    tables = open_output(spark, args.namespace)
    _, outcomes = insert_csv(
        tables, tables.spec(args.table), args.path, args.by_position
    )
    return _print_outcomes(outcomes)


def _update(spark: SparkSession, args: argparse.Namespace) -> int:
    """Assign SQL expressions to the rows of a table that meet an SQL condition."""
    tables = open_output(spark, args.namespace)
    assignments = {
        column.strip(): expr(value)
        for column, _, value in (arg.partition("=") for arg in args.assignments)
    }
    tables.commit(
        update_rows(tables, args.table, expr(args.condition), assignments, args.audit)
    )
    return 0


def _delete(spark: SparkSession, args: argparse.Namespace) -> int:
    """Delete the rows of a table that meet an SQL condition, with what cascades from them."""
    tables = open_output(spark, args.namespace)
    tables.commit(delete_rows(tables, {args.table: expr(args.condition)}, args.audit))
    return 0


def _export(spark: SparkSession, args: argparse.Namespace) -> int:
    """Export the result of an SQL query over a namespace's tables and saved views as CSV, and print the files."""
    for file in export_query(
        spark, args.namespace, args.query, args.path, args.single_file
    ).files():
        print(file.path)
    return 0


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build the rental tables and their report from a flat catalog CSV and a data folder's customers and rentals."""
    source = open_tables(spark, args.data_dir)
    tables = open_output(spark, args.namespace)
    build_warehouse(
        tables,
        args.catalog_csv,
        source["rental_customer"],
        source["movie_rental"],
        args.delivery,
    ).show()
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a job over a data folder, and show or save its result."""
    options = (
        {"output_dir": args.output_dir} if getattr(args, "output_dir", None) else {}
    )
    result = args.job(spark, args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()
    return 0


def _print_outcomes(results: Sequence[FileOutcome]) -> int:
    for result in results:
        print(
            f"{result.file.name}: {result.outcome}"
            + (f", {result.row_count} rows, {result.table}" if result.loaded else "")
        )
    return 0 if all(result.loaded for result in results) else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_subparser(
        subparsers, name: str, function: Callable, *positional: str
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    def add_command(
        name: str, action: Callable, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = add_subparser(commands, name, action, *positional)
        subparser.set_defaults(action=action)
        return subparser

    import_parser = add_command("import", _import, "namespace", "path")
    import_parser.add_argument(
        "--bigint-pattern",
        default=UNIQUE_ID_TYPING_RULE.bigint_pattern,
        help="matches bigint column names",
    )
    import_parser.add_argument(
        "--unique",
        nargs="*",
        help="columns that may not repeat (default: all bigint columns)",
    )

    upsert_parser = add_command("upsert", _upsert, "namespace", "table", "path", "key")
    upsert_parser.add_argument(
        "--by-name",
        action="store_true",
        help="match columns by header instead of by position",
    )
    upsert_parser.add_argument(
        "--again",
        action="store_true",
        help="do not skip files that were applied before",
    )
    upsert_parser.add_argument(
        "--also-unique",
        nargs="*",
        default=[],
        help="further columns that may not repeat",
    )
    add_command("reimport", _reimport, "namespace", "table", "path", "key")
    insert_parser = add_command("insert", _insert, "namespace", "table", "path")
    insert_parser.add_argument(
        "--by-position",
        action="store_true",
        help="the files have all columns, in order",
    )
    update_parser = add_command("update", _update, "namespace", "table", "condition")
    update_parser.add_argument("assignments", nargs="+", metavar="column=expression")
    for dml_parser in (
        upsert_parser,
        update_parser,
        add_command("delete", _delete, "namespace", "table", "condition"),
    ):
        dml_parser.add_argument(
            "--audit", action="store_true", help="log the table's changes, from now on"
        )

    export_parser = add_command("export", _export, "namespace", "query", "path")
    export_parser.add_argument(
        "--single-file", action="store_true", help="write one file, with one task"
    )

    build_parser = add_command("build", _build, "namespace", "catalog_csv", "data_dir")
    build_parser.add_argument(
        "--delivery",
        default="first",
        help="the same name resumes a build; a new one loads on top",
    )

    job_subparsers = add_command("run", _run).add_subparsers(
        required=True, metavar="job"
    )
    for name, job in sorted(get_data_folder_jobs().items()):
        job_parser = add_subparser(job_subparsers, name, job, "data_dir")
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--save", help="a new folder for the result, as Parquet"
        )
        if "output_dir" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--output-dir",
                help="where the job keeps what it writes (default: scratch space)",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return 1 if anything was rejected. The master and other settings come from the Spark config."""
    args = _build_parser().parse_args(argv)
    try:
        return args.action(get_session(), args)
    except (
        FileNotFoundError,
        NoSuchTable,
        ConstraintViolation,
        ConcurrentCommit,
    ) as error:
        print(f"tablewright: {error}", file=sys.stderr)
        return 1
