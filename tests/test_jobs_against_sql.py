"""Check that every deterministic job matches its reference SQL on both sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tablewright.cli import get_data_folder_jobs
from tablewright.operators import csv_quality
from tablewright.plans import (
    catalog,
    catalog_sql,
    customers,
    customers_sql,
    deliveries,
    deliveries_sql,
)
from tablewright.streaming.catalog import stream_catalog_links
from tablewright.streaming.catalog_sql import STREAMED_LINKS
from tests.helpers import (
    assert_ids_map_one_to_one_to_names,
    assert_log_in_statement_order,
    assert_matches_sql,
    configured,
    pretending_large,
)

JOBS = get_data_folder_jobs()


def sql_of(name):
    module_name = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, spark, sample_dir, odd_dir):
    if request.param == "sample":
        yield sample_dir("0.001")
    else:
        with pretending_large(spark), configured(
            spark, "spark.sql.session.timeZone", "America/New_York"
        ):
            yield odd_dir


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected jobs' SQL comparisons concurrently, since a single job leaves most cores idle."""
    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_job_matches_its_sql"
    ]
    job_names = sorted({item.callspec.params["name"] for item in selected_tests})

    def compare(name):
        assert_matches_sql(JOBS[name](spark, data_dir), data_dir, sql_of(name))

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, name) for name in job_names}


@pytest.mark.parametrize("name", list(filter(sql_of, JOBS)))
def test_job_matches_its_sql(comparisons, name):
    comparisons[name].result()


def test_csv_profile_matches_sql_above_file_count_threshold(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(csv_quality, "FEW_FILES", 3)
    assert_matches_sql(
        deliveries.profile_csv_columns(spark, odd_dir),
        odd_dir,
        deliveries_sql.PROFILE_CSV_COLUMNS,
    )


def test_inserts_are_logged_before_deletes(spark, data_dir):
    log_df = customers.audit_insert_and_delete(spark, data_dir)
    assert_matches_sql(
        log_df.drop("log_id", "date_time"),
        data_dir,
        customers_sql.INSERT_AND_DELETE_ENTRIES,
    )
    assert_log_in_statement_order(log_df, "operation = 'DELETE'")


def test_batches_are_logged_in_order(spark, data_dir):
    log_df = customers.audit_customer_batches(spark, data_dir)
    assert_matches_sql(
        log_df.drop("log_id", "date_time"), data_dir, customers_sql.BATCH_ENTRIES
    )
    assert_log_in_statement_order(log_df, "batch_no")


def test_every_write_is_logged_in_order(spark, data_dir):
    log_df = customers.audit_every_write(spark, data_dir)
    assert_matches_sql(
        log_df.drop("log_id", "date_time"), data_dir, customers_sql.EVERY_WRITE_ENTRIES
    )
    assert_log_in_statement_order(
        log_df, "array_position(array('merge', 'update', 'backfill'), statement)"
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            catalog.normalize_language_country,
            catalog_sql.LANGUAGE_AND_COUNTRY_LINKS,
            id="batch",
        ),
        pytest.param(stream_catalog_links, STREAMED_LINKS, id="stream"),
    ],
)
def test_link_item_ids_map_one_to_one_to_names(spark, data_dir, job, sql):
    links_df = job(spark, data_dir)
    assert_matches_sql(links_df.drop("item_id"), data_dir, sql)
    assert_ids_map_one_to_one_to_names(links_df)
