"""Tests for streaming jobs with late data, duplicate deliveries and interrupted batches."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quaymart.schemas import ORDERS, PRICE
from quaymart.streaming.extracts import MonthlySales, OrderUpsert, PriceHistory
from quaymart.streaming.logs import (
    AddressSessions,
    CountryTraffic,
    HourlyDevices,
    WebLogIngest,
)
from tests.building import (
    create_arrow_table,
    timestamp_at,
    day,
    create_dataframe,
    log_line,
    order,
    write_files,
)
from tests.comparing import assert_rows_equal


class StreamingHarness:
    """Write input files and run a job, injecting a failure before the commit so each delivery is replayed."""

    def __init__(self, spark, folder, job_class, **job_kwargs):
        self.inbox = folder / "inbox"
        self.inbox.mkdir()
        self.new_job = lambda: job_class(
            spark, self.inbox, folder / "state", **job_kwargs
        )

    def logs(self, **files):
        write_files(self.inbox, {f"{name}.log": lines for name, lines in files.items()})
        return self._run()

    def extract(self, table, *rows):
        file_name = f"{len(list(self.inbox.iterdir()))}.parquet"
        pq.write_table(
            create_arrow_table(list(rows), table.dated_schema), self.inbox / file_name
        )
        return self._run()

    def _run(self):
        failing_job = self.new_job()
        original_apply = failing_job.apply
        failing_job.apply = (
            lambda batch_df, batch_id: original_apply(batch_df, batch_id) or 1 / 0
        )
        with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
            failing_job.catch_up()
        job = self.new_job()
        job.catch_up()
        return job


def test_each_log_file_is_ingested_exactly_once(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, WebLogIngest)
    line = log_line()
    harness.logs(weblog_2=[line, line, "cut off"], other=[line])
    job = harness.logs(weblog_1=[line])
    job.catch_up()
    assert_rows_equal(
        job.result().select("file_name"),
        [("weblog_1.log",), ("weblog_2.log",), ("weblog_2.log",)],
    )
    assert_rows_equal(job.weblog.rejects(), [("weblog_2.log", "malformed", "cut off")])


def test_job_fails_when_tables_exist_without_checkpoint(spark, tmp_path):
    job = HourlyDevices(spark, write_files(tmp_path / "inbox", {}), tmp_path / "state")
    job.apply(create_dataframe(spark, [(log_line(),)], "line string"), batch_id=7)
    with pytest.raises(RuntimeError, match="no checkpoint"):
        job.catch_up()


def test_late_line_is_counted_in_its_event_time_hour(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, HourlyDevices)
    next_year = 365 * 86_400
    harness.logs(weblog_1=[log_line(10), log_line(next_year)])
    job = harness.logs(weblog_2=[log_line(3599), log_line(3600, agent="")])
    assert_rows_equal(
        job.result(),
        [
            (timestamp_at(0), "Desk", 2),
            (timestamp_at(3600), "Unknown", 1),
            (timestamp_at(next_year), "Desk", 1),
        ],
    )


def test_duplicate_line_counts_once_per_party_with_matching_login(spark, tmp_path):
    parties_df = create_dataframe(
        spark,
        [("ada", "Aland"), ("ada", "Aland"), ("ada", None)],
        "login_name string, country string",
    )
    harness = StreamingHarness(spark, tmp_path, CountryTraffic, parties=parties_df)
    harness.logs(weblog_1=[log_line(1), log_line(1), log_line(1, user="stranger")])
    job = harness.logs(weblog_2=[log_line(1), log_line(2)])
    assert_rows_equal(job.result(), [(day(1), "Aland", 4), (day(1), None, 2)])


def test_deduplication_reads_only_digest_partitions_for_dates_in_batch(spark, tmp_path):
    parties_df = create_dataframe(
        spark, [("ada", "Aland")], "login_name string, country string"
    )
    job = CountryTraffic(spark, tmp_path / "inbox", tmp_path / "state", parties_df)
    first_row, middle_row, last_row = (
        (log_line(days * 86_400),) for days in (0, 50, 100)
    )
    job.apply(
        create_dataframe(spark, [first_row, middle_row, last_row], "line string"), 1
    )
    # Deliberately corrupt the middle day's digest file so that any read of that partition fails.
    (digest_file,) = tmp_path.glob(
        f"state/seen_lines/*/day={(day(51) - date(1970, 1, 1)).days}/*.parquet"
    )
    digest_file.write_text("damaged")
    job.apply(
        create_dataframe(spark, [first_row, last_row, (log_line(1),)], "line string"), 2
    )
    assert_rows_equal(
        job.result().drop("country"), [(day(1), 2), (day(51), 1), (day(101), 1)]
    )


def test_late_line_merges_sessions_across_partitions(spark, tmp_path):
    # Sessions are partitioned by the 90-day period in which they end; this offset is a partition boundary.
    boundary = 209 * 90 * 86_400 - 1_614_556_800
    harness = StreamingHarness(spark, tmp_path, AddressSessions)
    harness.logs(
        weblog_1=[log_line(0), log_line(boundary - 1000), log_line(boundary + 2600)]
    )
    harness.logs(weblog_2=["cut off"])
    job = harness.logs(weblog_3=[log_line(boundary + 800)])
    assert_rows_equal(
        job.result().drop("ip"),
        [
            (timestamp_at(0), timestamp_at(0), 1),
            (timestamp_at(boundary - 1000), timestamp_at(boundary + 2600), 3),
        ],
    )


def test_stale_or_duplicate_extract_does_not_overwrite_newer_data(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, OrderUpsert)
    stale_orders = [order(1, day(1), qty=1.0), order(2, day(1)), order(None, day(1))]
    harness.extract(
        ORDERS,
        order(1, day(2), qty=3.0),
        order(2, day(2), qty=7.0),
        order(2, day(2), qty=8.0),
    )
    harness.extract(ORDERS, *stale_orders)
    job = harness.extract(ORDERS, *stale_orders)
    assert_rows_equal(
        job.result().select("order_num", "total_amount", "extract_date", "first_seen"),
        [(1, 15.0, day(2), day(1)), (2, 10.0, day(1), day(1))],
    )
    assert_rows_equal(
        job.quarantine.read().select("reject_reason"),
        [("duplicate_key",), ("duplicate_key",), ("null_key",)],
    )

    unused_dirs = job.unused_folders()
    assert [path.partition("/state/")[2] for path in unused_dirs] == [
        "orders/batch_id=1/order_month=202103"
    ]
    assert job.orders.read(3).inputFiles() == job.orders.read(2).inputFiles()
    referenced_files = (
        job.orders.read(2).inputFiles()
        + job.orders.read().inputFiles()
        + job.quarantine.read().inputFiles()
    )
    assert not [
        path for path in unused_dirs for file in referenced_files if path in file
    ]


def test_price_history_keeps_all_versions_when_extracts_arrive_in_one_batch(
    spark, tmp_path
):
    harness = StreamingHarness(spark, tmp_path, PriceHistory)
    harness.extract(PRICE, (1, 1, 1, 5.0, "Y", day(1)))
    job = harness.extract(
        PRICE,
        *(
            (1, 1, 1, price, "Y", day(day_num))
            for day_num, price in [(2, 6.0), (3, 6.0), (4, 5.0)]
        ),
    )
    assert_rows_equal(
        job.result().select("from_date", "to_date", "unit_price", "previous_price"),
        [
            (day(1), "2021-03-02", 5.0, None),
            (day(2), "2021-03-04", 6.0, 5.0),
            (day(4), "9999-12-30", 5.0, 6.0),
        ],
    )


def test_returns_and_amendments_retract_earlier_sales(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, MonthlySales)
    large_order_num = 10**9
    harness.extract(
        ORDERS,
        order(1, day(1)),
        order(2, day(1)),
        order(large_order_num, day(1), order_date=day(40)),
    )
    job = harness.extract(
        ORDERS,
        order(1, day(2), delivery_status="Returned"),
        order(2, day(2), order_date=day(40), qty=1.0),
    )
    assert_rows_equal(job.result(), [("202104", 2, Decimal(15))])
