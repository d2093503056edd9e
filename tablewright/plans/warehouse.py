"""End-to-end warehouse build, from a flat catalog file and raw rentals to the exported report."""

from __future__ import annotations

from collections.abc import Callable
from operator import call

from pyspark.sql import DataFrame

from tablewright.plans.catalog import load_catalog_csv
from tablewright.plans.rentals import load_rental_data
from tablewright.plans.report import build_view_definitions
from tablewright.session import run_concurrently
from tablewright.sources.csv_export import export_csv
from tablewright.sources.namespace import Namespace, CommitSpec
from tablewright.sources.saved_views import query
from tablewright.sources.scratch import short_lived_scratch, store

EXPORT_FOLDER = "rental_detail_csv"


def build_warehouse(
    namespace: Namespace,
    catalog_csv: str,
    customers: DataFrame,
    rentals: DataFrame,
    delivery_id: str = "first",
) -> DataFrame:
    """Load the seven tables, save and export the ``rental_detail`` view, and return the keyed report.

    Each stage is committed with a completion marker that includes ``delivery_id``. Rerunning the same delivery
    resumes after the last completed stage, while a new ID loads additional inputs incrementally.
    """

    def run_stage(name: str, build_commit: Callable[[], CommitSpec]) -> None:
        marker = f"{delivery_id} delivery: {name}"
        if marker not in namespace.marks:
            with short_lived_scratch(namespace.spark):
                namespace.commit(build_commit() | CommitSpec(marks={marker: True}))

    def load_rentals_and_views() -> CommitSpec:
        tasks = [
            lambda: load_rental_data(namespace, customers, rentals, namespace["movie"]),
            lambda: CommitSpec(views=build_view_definitions(rentals, namespace)),
        ]
        return CommitSpec.combining(run_concurrently(namespace.spark, call, tasks))

    def export_report() -> CommitSpec:
        export_csv(
            namespace.spark,
            report_df.drop("rental_id"),
            f"{namespace.root}/{EXPORT_FOLDER}",
        )
        return CommitSpec()

    run_stage("catalog", lambda: load_catalog_csv(namespace, catalog_csv))
    run_stage("customers and rentals", load_rentals_and_views)
    report_df = store(query(namespace, "SELECT * FROM rental_detail_keyed"))
    run_stage("export", export_report)
    return report_df
