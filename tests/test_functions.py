import math
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from quaymart.functions.dates import is_recently_updated, utc_date, utc_hour_start
from quaymart.functions.money import MONEY_TYPE, in_millions, to_money
from quaymart.functions.orders import buyer_is_company
from quaymart.functions.rows import fingerprint
from quaymart.functions.web import device
from quaymart.operators.calendar import build_calendar
from tests.building import day, create_dataframe
from tests.comparing import to_tuples


def evaluate_expression(spark, schema: str, cases: dict, expression) -> dict:
    results = to_tuples(
        create_dataframe(spark, [(value,) for value in cases], schema).select(
            expression
        )
    )
    return {value: result for value, (result,) in zip(cases, results, strict=True)}


def test_device_extracts_first_parenthesized_text_from_user_agent(spark):
    cases = {
        "M (X11; x64) G (b)": "X11; x64",
        "curl/7": "",
        None: "Unknown",
        "M (a (b) c)": "a ",
        "M (open": "open",
    }
    assert evaluate_expression(spark, "agent string", cases, device()) == cases


def test_to_money_rounds_half_up_and_returns_null_for_non_finite_values(spark):
    cases = {
        1.00005: Decimal("1.0001"),
        -1.00005: Decimal("-1.0001"),
        math.inf: None,
        math.nan: None,
        None: None,
    }
    assert (
        evaluate_expression(spark, "value double", cases, to_money(F.col("value")))
        == cases
    )


def test_in_millions_avoids_double_rounding(spark):
    cases = {
        "1005000": Decimal("1.01"),
        "-1005000": Decimal("-1.01"),
        "1004999.9999": Decimal("1.00"),
    }
    assert (
        evaluate_expression(
            spark,
            "value string",
            cases,
            in_millions(F.col("value").cast(MONEY_TYPE), 10),
        )
        == cases
    )


def test_misspelled_order_type_is_accepted_only_for_sales_unless_lenient(spark):
    cases = {
        "COMPANY_PO": True,
        "COMPANY-PO": None,
        "COMPANY-SALES": False,
        "company_sales": None,
        None: None,
    }
    assert (
        evaluate_expression(spark, "order_type string", cases, buyer_is_company())
        == cases
    )
    assert evaluate_expression(
        spark, "order_type string", cases, buyer_is_company(lenient=True)
    ) == {**cases, "COMPANY-PO": True}


def test_lookback_includes_previous_day_and_later(spark):
    cases = {day(8): False, day(9): True, day(10): True, day(11): True, None: None}
    assert (
        evaluate_expression(
            spark, "last_update_dt date", cases, is_recently_updated(day(10))
        )
        == cases
    )


def test_utc_truncation_ignores_session_timezone_and_handles_pre_epoch_timestamps(
    spark,
):
    timestamps_df = create_dataframe(
        spark,
        [(datetime(2021, 3, 1, 0, 10),), (datetime(1969, 12, 31, 23, 59),)],
        "time timestamp",
    )
    assert to_tuples(
        timestamps_df.select(utc_date("time"), utc_hour_start("time"))
    ) == [
        (date(2021, 3, 1), datetime(2021, 3, 1)),
        (date(1969, 12, 31), datetime(1969, 12, 31, 23)),
    ]


def test_fingerprint_distinguishes_values_shifted_between_columns(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("", ""),
    ]
    assert create_dataframe(spark, rows, "x string, y string").select(
        fingerprint("xy")
    ).distinct().count() == len(rows)


def test_calendar_covers_ten_years_with_period_attributes(spark):
    run_time = datetime(2022, 7, 4, 1, 2)
    rows_by_date = {
        row[0]: row[1:] for row in to_tuples(build_calendar(spark, run_time))
    }
    assert (len(rows_by_date), min(rows_by_date), max(rows_by_date)) == (
        3650,
        date(2019, 1, 1),
        date(2028, 12, 28),
    )
    assert rows_by_date[date(2019, 9, 15)] == (
        *(
            "20190915",
            "201909",
            "September",
            date(2019, 9, 1),
            date(2019, 9, 30),
            "201903",
            2019,
            "201902",
        ),
        *("2019-09-15 07:00:00", "2019-09-15 21:00:00", 1, run_time, run_time),
    )
