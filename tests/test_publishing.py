"""Test the published catalog views from a new Spark session with no prior setup."""

import re
from datetime import date

import pytest

from quaymart.plans.catalog_views import publish_to_catalog
from quaymart.plans.loading import REJECTS_WRITTEN, load
from quaymart.plans.mart import Mart
from quaymart.plans.publishing import REPORT_VIEWS, get_view_builders
from quaymart.plans.refresh import run_load
from quaymart.plans.run_log import JobStoppedError
from quaymart.schemas import FILE_LINES, PRODUCT, TABLES
from quaymart.sources.archive import Archive
from tests.building import day, create_dataframe, log_line, numbered
from tests.comparing import assert_rows_equal


def test_catalog_views_reflect_completed_batches_and_match_session_views(
    spark, shop_dir, tmp_path
):
    archive = Archive(spark, shop_dir)
    mart = Mart(spark, tmp_path / "Ada's mart")
    reader_session = spark.newSession()
    lines_df = create_dataframe(
        spark, numbered({"weblog_1.log": [log_line(), "cut off"]}), FILE_LINES
    )
    next_year = date(2022, 1, 1)

    def load_day(day_number: int, **stop_at: str) -> None:
        extracts = {
            table: lambda table=table: archive.rows_on(table, day(day_number))
            for table in TABLES
        }
        run_load(mart, extracts, day(day_number), lambda: lines_df, stop_at=stop_at)

    publish_to_catalog(mart, "shop", next_year)
    assert (
        reader_session.table("shop.fact_orders").count()
        == reader_session.table("shop_reports.v_top_devices").count()
        == 0
    )
    load_day(1)
    with pytest.raises(JobStoppedError):
        load_day(5, load_orders=REJECTS_WRITTEN)
    assert reader_session.table("shop.dim_product").count() == 1
    assert_rows_equal(
        reader_session.sql(
            "SELECT order_num, reject_reason FROM shop_audit.rejects_orders"
        ),
        [(2, "unknown_product")],
    )
    failed_jobs_df = reader_session.sql(
        "SELECT batch_id, job_name, bookmark FROM shop_audit.run_log WHERE status = 'ERROR'"
    )
    assert_rows_equal(failed_jobs_df, [(2, "load_orders", REJECTS_WRITTEN)])

    load_day(5)
    for name, build_view in get_view_builders(mart.snapshot(), next_year).items():
        suffix = (
            "_reports"
            if name in REPORT_VIEWS
            else "_audit" if name.startswith(("rejects", "run")) else ""
        )
        published_df = reader_session.table(f"shop{suffix}.{name}").drop(
            "order_month", "closing_month"
        )
        assert published_df.dtypes == build_view().dtypes
        assert_rows_equal(published_df, build_view())

    publish_to_catalog(mart, "shop", next_year)
    report_df = reader_session.table("shop_reports.v_monthly_sales")
    assert re.search(
        r"PartitionFilters: .*order_month",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert report_df.count() == 1
    load(
        mart,
        PRODUCT,
        create_dataframe(
            spark, [{"prod_id": 3, "extract_date": day(6)}], PRODUCT.dated_schema
        ),
    )
    assert reader_session.table("shop.dim_product").count() == 3


def test_publish_rejects_invalid_schema_name(spark, tmp_path):
    with pytest.raises(ValueError, match="plain name"):
        publish_to_catalog(Mart(spark, tmp_path), "../shop")
