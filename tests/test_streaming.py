"""Test that streaming jobs match the reference SQL despite out-of-order micro-batches and interruptions."""

import os
import time
from itertools import groupby
from random import Random
from urllib.parse import urlparse

import pytest

from tablewright.operators.audit import read_audit_log
from tablewright.operators.normalize import union_links
from tablewright.plans import customers as customer_jobs
from tablewright.plans.customers_sql import BATCH_ENTRIES
from tablewright.plans.tables import (
    CUSTOMER_AUDIT_LOG,
    CUSTOMER_FEED,
    MOVIE_LISTS,
    MOVIE_RENTAL,
    STAGING_MOVIE,
    open_output,
    open_tables,
)
from tablewright.sources.namespace import CommitSpec
from tablewright.sources.scratch import store
from tablewright.streaming import (
    arrivals,
    audit_log_sql,
    catalog,
    catalog_sql,
    customers,
    customers_sql,
    deliveries,
    rentals,
)
from tablewright.streaming import audit_log as log_streams
from tablewright.streaming.arrivals import TriggerConfig
from tablewright.streaming.rentals_sql import (
    STREAM_RENTAL_DETAIL,
    STREAM_RENTAL_VALIDATION,
)
from tests.helpers import (
    assert_ids_map_one_to_one_to_names,
    assert_log_in_statement_order,
    assert_matches_sql,
    to_multiset,
    write_files,
    write_parquet,
    write_tables,
)
from tests.odd_tables import csv_record, make_edge_case_tables

ONE_FILE_AT_A_TIME = TriggerConfig(max_files=1)


@pytest.fixture
def run_with_stops(spark, odd_dir, tmp_path, stopping_at):
    """Return a function that streams a table's rows in random order as three files.

    The job is interrupted once before a commit and once after. The function returns the namespace as of the first
    file and the final namespace.
    """

    def run(spec, start_query, use_source_tables=False, stop_at_commit=1):
        rows = make_edge_case_tables()[spec.name]
        input_dir = tmp_path / "inbox"
        out = str(tmp_path / "out")
        Random(5).shuffle(rows)

        def reopen_tables():
            return (
                open_tables(spark, odd_dir, out)
                if use_source_tables
                else open_output(spark, out)
            )

        def process_available():
            start_query(
                reopen_tables(), str(input_dir), pace=ONE_FILE_AT_A_TIME
            ).awaitTermination()

        write_parquet(input_dir / "0.parquet", spec, rows[0::3])
        process_available()
        initial_tables = reopen_tables()
        for i in (1, 2):
            write_parquet(input_dir / f"{i}.parquet", spec, rows[i::3])
        os.utime(input_dir / "2.parquet", (1e9, 1e9))
        with stopping_at(stop_at_commit):
            process_available()
        with stopping_at(stop_at_commit, after=True):
            process_available()
        process_available()
        return initial_tables, reopen_tables()

    return run


def test_customer_upserts(odd_dir, run_with_stops):
    _, tables = run_with_stops(
        CUSTOMER_FEED, customers.start_customer_upserts, use_source_tables=True
    )
    current_df = customers.LIVE_CUSTOMERS.current(tables).drop("batch_no")
    assert_matches_sql(current_df, odd_dir, customers_sql.STREAM_CUSTOMER_UPSERTS)
    assert to_multiset(tables["customer_feed_quarantine"].select("op")) == to_multiset(
        [(None,), ("UPSERT",)]
    )


def test_catalog_link_ids_are_stable(odd_dir, run_with_stops):
    initial_tables, tables = run_with_stops(STAGING_MOVIE, catalog.start_catalog_links)
    links_df = union_links(tables, MOVIE_LISTS)
    assert_matches_sql(links_df.drop("item_id"), odd_dir, catalog_sql.STREAMED_LINKS)
    assert_ids_map_one_to_one_to_names(links_df)
    assert (
        set()
        < set(union_links(initial_tables, MOVIE_LISTS).collect())
        < set(links_df.collect())
    )


def test_rental_validation_writes_each_rental_exactly_once(
    spark, odd_dir, run_with_stops
):
    def start_query(tables, input_dir, pace):
        return rentals.start_rental_validation(
            tables, input_dir, open_tables(spark, odd_dir), pace
        )

    _, tables = run_with_stops(MOVIE_RENTAL, start_query)
    assert_matches_sql(tables["daily_outcomes"], odd_dir, STREAM_RENTAL_VALIDATION)
    stored_df = tables["movie_rental"].union(
        tables["movie_rental_quarantine"].drop("reason")
    )
    assert to_multiset(stored_df.drop("status")) == to_multiset(
        list({row[:-1] for row in make_edge_case_tables()["movie_rental"]})
    )


def test_rental_detail_recovers_from_failure_between_export_and_commit(
    spark, odd_dir, run_with_stops
):
    def start_query(tables, input_dir, pace):
        return rentals.start_rental_detail(
            tables, input_dir, open_tables(spark, odd_dir), pace
        )

    _, tables = run_with_stops(MOVIE_RENTAL, start_query, stop_at_commit=2)
    assert_matches_sql(
        rentals.get_report_export(tables).read().drop("batch"),
        odd_dir,
        STREAM_RENTAL_DETAIL,
    )


def test_audit_replica(odd_dir, run_with_stops):
    _, tables = run_with_stops(CUSTOMER_AUDIT_LOG, log_streams.start_audit_replica)
    assert_matches_sql(
        log_streams.REPLICA.current(tables), odd_dir, audit_log_sql.STREAM_AUDIT_REPLICA
    )


def test_audit_activity(odd_dir, run_with_stops):
    _, tables = run_with_stops(CUSTOMER_AUDIT_LOG, log_streams.start_audit_activity)
    assert_matches_sql(
        tables["daily_activity"], odd_dir, audit_log_sql.STREAM_AUDIT_ACTIVITY
    )


def test_streaming_audit_matches_batch_job(spark, odd_dir, tmp_path, stopping_at):
    input_dir = tmp_path / "inbox"
    out = str(tmp_path / "out")
    feed = sorted(make_edge_case_tables()["customer_feed"], key=lambda row: row[1])

    def write_batch_files(changes):
        for batch_no, rows in groupby(changes, key=lambda row: row[1]):
            records = [csv_record(*row) for row in (CUSTOMER_FEED.columns, *rows)]
            write_files(input_dir, {f"{batch_no}.csv": "\n".join(records)})

    # Simulate a corrupt file with a truncated record.
    write_files(input_dir, {"torn.csv": "header\n1,200,upsert"})

    def process_available():
        reopened = open_tables(spark, odd_dir, out)
        customers.start_customer_audit(
            reopened, str(input_dir), TriggerConfig(max_files=3)
        ).awaitTermination()

    write_batch_files(row for row in feed if row[1] < 3)
    with stopping_at(after=True):
        process_available()
    write_batch_files(row for row in feed if row[1] >= 3)
    with stopping_at():
        process_available()
    process_available()

    tables = open_output(spark, out)
    log_df = read_audit_log(tables, "customers")
    assert_matches_sql(
        log_df.select("change_id", "batch_no", "operation", "old_data", "new_data"),
        odd_dir,
        BATCH_ENTRIES,
    )
    assert_log_in_statement_order(log_df, "batch_no")
    assert tables["file-register"].filter("outcome != 'loaded'").select(
        "file_name"
    ).collect() == [("torn.csv",)]
    customer_jobs.audit_customer_batches(spark, odd_dir, f"{tmp_path}/batch")
    assert to_multiset(tables["customers"]) == to_multiset(
        open_output(spark, f"{tmp_path}/batch")["customers"]
    )


@pytest.mark.parametrize("max_files", [1, 10])
def test_multi_file_batch_is_fully_applied_and_late_rows_are_quarantined(
    spark, tmp_path, max_files
):
    data_dir = write_tables(tmp_path / "data")
    input_dir = tmp_path / "inbox"
    out = str(tmp_path / "out")

    def write_and_process(**change_ids):
        for name, change_id in change_ids.items():
            record = csv_record(change_id, 1, "upsert", change_id, *[None] * 7)
            write_files(input_dir, {f"{name}.csv": f"header\n{record}\n"})
        reopened = open_tables(spark, data_dir, out)
        customers.start_customer_audit(
            reopened, str(input_dir), TriggerConfig(max_files=max_files)
        ).awaitTermination()

    write_and_process(a=1, b=2, _c=3)
    write_and_process(_d=4)
    tables = open_output(spark, out)
    assert to_multiset(
        read_audit_log(tables, "customers").select("change_id")
    ) == to_multiset([(1,), (2,), (3,)])
    assert tables["customers_batches_quarantine"].select(
        "change_id", "reason"
    ).collect() == [(4, "batch_closed")]
    outcomes = dict(tables["file-register"].select("file_name", "outcome").collect())
    assert outcomes == {
        "a.csv": "loaded",
        "b.csv": "loaded",
        "_c.csv": "loaded",
        "_d.csv": "batch_closed",
    }


def test_csv_files_are_imported_exactly_once_on_arrival(spark, tmp_path, stopping_at):
    files = {
        "a-b.csv": "id\n1\n",
        "x y/bad.csv": "id\n1\n1\n",
        "_x.csv": "x\n",
        ".y/z.csv": "z\n",
        "_k=1.csv": "k\n",
    }
    input_dir = write_files(tmp_path / "in", files)
    out = str(tmp_path / "out")
    with stopping_at(after=True):
        deliveries.start_csv_import(
            open_output(spark, out), input_dir
        ).awaitTermination()

    tables = open_output(spark, out)
    query = deliveries.start_csv_import(
        tables, input_dir, TriggerConfig(poll_every="100 milliseconds")
    )

    def wait_for_table(table_name):
        deadline = time.monotonic() + 60
        while (
            table_name not in tables and query.isActive and time.monotonic() < deadline
        ):
            time.sleep(0.1)

    try:
        write_files(input_dir, {"upload.tmp": "Name\nAnn\nBo\n", "other.CSV": "a\n"})
        os.rename(f"{input_dir}/upload.tmp", f"{input_dir}/a_b.csv")
        wait_for_table("a_b")
        write_files(input_dir, {"upload.tmp": "late\n"})
        os.rename(f"{input_dir}/upload.tmp", f"{input_dir}/_late.csv")
        wait_for_table("_late")
    finally:
        query.stop()
    assert list(tables) == [
        ".y/z",
        "_k=1",
        "_late",
        "_x",
        "a-b",
        "a_b",
        "file-register",
    ]
    assert to_multiset(deliveries.get_import_registry(tables)) == to_multiset(
        [
            ("", "a-b.csv", True, ["id"], 1),
            ("", "a_b.csv", True, ["name"], 2),
            ("x y", "bad.csv", False, None, None),
        ]
        + [
            ("", "_x.csv", True, ["x"], 0),
            (".y", "z.csv", True, ["z"], 0),
            ("", "_k=1.csv", True, ["k"], 0),
        ]
        + [("", "_late.csv", True, ["late"], 0)]
    )


def test_long_running_job_compacts_appends_and_deletes_scratch_files(
    spark, namespace, tmp_path, monkeypatch
):
    monkeypatch.setattr(arrivals, "APPENDS_PER_MERGE", 2)
    spec = MOVIE_RENTAL.only("rental_id")
    scratch_files = []
    for i in range(5):
        write_parquet(tmp_path / "inbox" / f"{i}.parquet", spec, [(i,)])

    def build_commit(batch_df, _):
        stored_df = store(batch_df)
        scratch_files.extend(urlparse(uri).path for uri in stored_df.inputFiles())
        return CommitSpec(append={"ids": stored_df})

    stream_df = arrivals.read_parquet_stream(
        spark, f"{tmp_path}/inbox", spec, ONE_FILE_AT_A_TIME
    )
    arrivals.start_job(
        "ids", stream_df, namespace, build_commit, ONE_FILE_AT_A_TIME
    ).awaitTermination()
    assert to_multiset(namespace["ids"]) == to_multiset([(i,) for i in range(5)])
    assert len(namespace.stored("ids").paths) == 2
    assert len(scratch_files) == 5 and not any(map(os.path.exists, scratch_files))
