from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import ParseException

from quaymart.functions.dates import REPORTING_DAY
from quaymart.operators.calendar import build_calendar
from quaymart.plans import reports
from quaymart.plans.drilldowns import order_journal
from quaymart.plans.exports import login_pool_shuffled, order_star_export
from quaymart.plans.publishing import mart_from_archive, run_sql
from quaymart.schemas import ORDERS
from tests.building import day, create_dataframe, order, write_archive
from tests.comparing import assert_rows_equal, rows, to_tuples

PARTY_SCHEMA = "is_company boolean, party_id bigint, name string, login_name string, country string"


def test_top_devices_sorts_by_count_descending_then_name(spark):
    hits_df = create_dataframe(
        spark, [(f"M ({name})",) for name in "fedcbazz"], "agent string"
    )
    assert to_tuples(reports.top_devices(hits_df)) == [
        ("z", 2),
        ("a", 1),
        ("b", 1),
        ("c", 1),
        ("d", 1),
    ]


def test_monthly_sales_covers_previous_calendar_year_in_order(spark):
    sales = [
        order(1, day(1), order_date=date(2021, 12, 31), total_amount=1_005_000.0),
        order(2, day(1), order_date=date(2021, 1, 1), total_amount=None),
        order(3, day(1), order_date=date(2020, 12, 31), total_amount=1.0),
        order(4, day(1), order_date=date(2022, 1, 1), total_amount=1.0),
        order(
            5,
            day(1),
            order_date=date(2021, 6, 1),
            total_amount=1.0,
            delivery_status="delivered",
        ),
    ]
    calendar_df = build_calendar(spark, datetime(2022, 7, 4))
    assert to_tuples(
        reports.monthly_sales(
            create_dataframe(spark, sales, ORDERS.schema), calendar_df, date(2022, 7, 4)
        )
    ) == [
        (date(2021, 1, 31), "202101", "2021 January", None),
        (date(2021, 12, 31), "202112", "2021 December", Decimal("1.01")),
    ]


@pytest.mark.parametrize(
    ("logins", "expected"),
    [
        (["shared"], [(2, "rake", 3)]),
        (["shared", "bo"], [(1, "hoe", 2)]),
        (["nowhere"] * 2 + ["bo"], []),
        ([], []),
    ],
)
def test_popular_products_filters_to_most_active_country(spark, logins, expected):
    parties = [
        (True, 1, "seller", "shared", "Aland"),
        (False, 1, "buyer", "shared", "Borea"),
        (False, 2, "buyer without country", "nowhere", None),
        (False, 3, "visitor", "bo", "Borea"),
    ]
    sales = [
        order(1, day(1), total_amount=2e6),
        order(2, day(1), buyer=2, prod_id=2, total_amount=3e6),
    ]
    report_df = reports.popular_products(
        create_dataframe(spark, sales, ORDERS.schema),
        create_dataframe(
            spark, [(1, "hoe"), (2, "rake")], "prod_id bigint, description string"
        ),
        create_dataframe(spark, parties, PARTY_SCHEMA),
        create_dataframe(spark, [(login,) for login in logins], "username string"),
    )
    assert_rows_equal(report_df, expected)


def test_run_sql_allows_queries_and_rejects_ddl(spark, shop_dir):
    mart = mart_from_archive(spark, shop_dir, REPORTING_DAY)
    statement = "SELECT order_num FROM fact_orders WHERE order_num > :after ORDER BY 1 DESC -- newest first\n;"
    assert to_tuples(run_sql(mart, statement, REPORTING_DAY, {"after": 1})) == [
        (3,),
        (2,),
    ]
    with pytest.raises(ParseException):
        run_sql(mart, "DROP VIEW fact_orders", REPORTING_DAY)


def test_second_export_overwrites_all_month_partitions(spark, tmp_path, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for run_index, order_date in enumerate([day(1), day(40)]):
        source_dir = write_archive(
            tmp_path / str(run_index),
            src_orders=[order(1, day(1), order_date=order_date)],
        )
        exported_df = order_star_export(spark, source_dir, str(tmp_path / "out"))
    assert_rows_equal(exported_df.select("order_num", "month_ky"), [(1, "202104")])
    assert [path.name for path in (tmp_path / "out" / "order_star").glob("month*")] == [
        "month_ky=202104"
    ]


def test_order_journal_is_sorted_by_date_and_order_number(spark, awkward_dir):
    sort_keys = [
        (order_date or date.max, order_num)
        for order_date, order_num, *_ in to_tuples(order_journal(spark, awkward_dir))
    ]
    assert sort_keys == sorted(sort_keys)


def test_login_shuffle_is_gapless_deterministic_and_independent_of_name_order(
    spark, sample_dir, configure
):
    def get_positions(**options):
        return [
            position
            for *_, position in rows(login_pool_shuffled(spark, sample_dir, **options))
        ]

    positions = get_positions()
    assert sorted(positions) == list(range(1, len(positions) + 1))
    assert (
        0.45
        < sum(pos < next_pos for pos, next_pos in zip(positions, positions[1:]))
        / len(positions)
        < 0.55
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert get_positions() == positions != get_positions(seed=43)
