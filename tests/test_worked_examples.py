"""Small test cases with expected results calculated by hand, independently of both the jobs and their SQL."""

import math
from datetime import datetime
from decimal import Decimal

from quaymart.analytics.pricing import reseller_margin
from quaymart.analytics.sales import product_abc_classes
from quaymart.analytics.traffic import checkout_funnel, weblog_daily_traffic
from quaymart.audits.reconciliation import late_dimension_orders, order_reconciliation
from quaymart.plans.repair import repair_mart_keys
from tests.building import day, log_line, numbered, order, write_archive
from tests.comparing import assert_rows_equal

# Product 2 arrives late, on day 4. Product 9 never appears in the dimension.
DIMENSION_ROWS = {
    "src_product": [
        {"prod_id": 1, "extract_date": day(1)},
        {"prod_id": 2, "extract_date": day(4)},
    ],
    "src_company": [{"cu_id": 1, "extract_date": day(1)}],
    "src_customer": [{"do_id": 1, "extract_date": day(1)}],
}


def test_reconciliation_distinguishes_missing_from_stale_orders(spark, tmp_path):
    orders = [
        order(1, day(1), total_amount=11.0),
        order(2, day(1), qty=1.0, order_date=day(40)),
        order(2, day(2), prod_id=9, total_amount=20.0),
        order(3, day(1), prod_id=9, total_amount=0.00005),
        order(4, day(1), order_date=None, qty=None, total_amount=math.nan),
        *(order(5, day(1), qty=conflicting_qty) for conflicting_qty in (1.0, 2.0)),
    ]
    assert_rows_equal(
        order_reconciliation(
            spark, write_archive(tmp_path, **DIMENSION_ROWS, src_orders=orders)
        ),
        [("202103", 3, 1, 1, Decimal("31.0001"), 15), (None, 1, 0, 0, 0, 0)],
    )


def test_order_recovers_only_if_redelivered_after_product_arrives(spark, tmp_path):
    extracts_by_order = {
        1: [(1, 2), (2, 2), (6, 2), (7, 9)],
        2: [(1, 2)],
        3: [(1, 9), (6, 9)],
        4: [(1, 1), (2, 9)],
        5: [(4, 2)],
    }
    orders = [
        order(order_num, day(day_num), prod_id=prod_id)
        for order_num, rows in extracts_by_order.items()
        for day_num, prod_id in rows
    ]
    assert_rows_equal(
        late_dimension_orders(
            spark, write_archive(tmp_path, **DIMENSION_ROWS, src_orders=orders)
        ),
        [
            (1, day(1), day(6), 2, 5),
            (2, day(1), None, 1, None),
            (3, day(1), None, 2, None),
        ],
    )


def test_reseller_margin_uses_weighted_average_cost_as_of_sale_date(spark, tmp_path):
    purchase_data = [(2, 1.0, 2.0), (4, 3.0, 6.0), (9, 1.0, 100.0), (2, -1.0, 50.0)]
    purchases = [
        order(
            order_num,
            day(9),
            order_type="COMPANY_PO",
            seller=7,
            order_date=day(day_num),
            qty=qty,
            unit_price=price,
        )
        for order_num, (day_num, qty, price) in enumerate(purchase_data)
    ]
    sales = [
        order(10 + day_num, day(9), order_date=day(day_num)) for day_num in (1, 3, 4)
    ] + [order(20, day(9), seller=2)]
    # Each sale is for two units. The unit cost is unknown on day 1, 2 on day 3, and (2 + 18) / 4 on day 4.
    assert_rows_equal(
        reseller_margin(spark, write_archive(tmp_path, src_orders=purchases + sales)),
        [(1, 3, 2, 20.0, 14.0), (2, 1, 0, 0.0, 0.0)],
    )


def test_spike_requires_more_than_three_times_prior_week_error_rate(spark, tmp_path):
    def make_log_lines(
        day_num: int, success_count: int, error_count: int, user: str = "ada"
    ) -> list[str]:
        return [
            log_line((day_num - 1) * 86_400, user, status=status)
            for status in [200] * success_count + [503] * error_count
        ]

    lines = [
        *make_log_lines(1, 9, 1),
        *make_log_lines(2, 14, 6, "-"),
        *make_log_lines(9, 0, 5),
        *make_log_lines(17, 0, 5),
    ]
    lines.append(log_line(16 * 86_400, "Ada", status=404))
    assert_rows_equal(
        weblog_daily_traffic(
            spark,
            write_archive(tmp_path, weblog_lines=numbered({"weblog_1.log": lines})),
        ),
        [
            (day(1), 10, 1, 0, 1, 5120, False),
            (day(2), 20, 0, 0, 6, 10240, False),
            (day(9), 5, 1, 0, 5, 2560, True),
            (day(17), 6, 2, 1, 5, 3072, False),
        ],
    )


def test_abc_class_uses_cumulative_share_of_higher_ranked_products(spark, tmp_path):
    sales = [
        (1, 60.0),
        (2, 25.0),
        (2, -5.0),
        (4, 7.5),
        (3, 7.5),
        (5, 5.0),
        (6, -1.0),
        (None, 99.0),
    ]
    orders = [
        order(order_num, day(1), prod_id=prod_id, qty=1.0, unit_price=price)
        for order_num, (prod_id, price) in enumerate(sales)
    ]
    assert_rows_equal(
        product_abc_classes(spark, write_archive(tmp_path, src_orders=orders)).drop(
            "sales"
        ),
        [
            (1, 1, 60, "A"),
            (2, 2, 80, "A"),
            (3, 3, Decimal("87.5"), "B"),
            (4, 4, 95, "B"),
            (5, 5, 100, "C"),
        ],
    )


def test_funnel_steps_count_only_in_order_and_within_one_session(spark, tmp_path):
    view = "GET /product/1"
    cart = "GET /cart"
    checkout = "POST /checkout"
    other = "GET /"
    events_by_user = {
        "whole": [
            (0, cart),
            (1, view),
            (1700, other),
            (3400, cart),
            (3401, view),
            (5200, checkout),
        ],
        "same_second": [(0, view), (0, cart), (5, checkout)],
        "paid_early": [(0, view), (1, checkout), (2, cart), (2, checkout)],
        "came_back": [(0, view), (1801, cart), (1802, checkout)],
        "-": [(0, view), (1, cart), (2, checkout)],
        "last_month": [(-1, view), (1, cart)],
    }
    lines = [
        log_line(seconds, user).replace("GET /", request)
        for user, events in events_by_user.items()
        for seconds, request in events
    ]
    assert_rows_equal(
        checkout_funnel(
            spark,
            write_archive(tmp_path, weblog_lines=numbered({"weblog_1.log": lines * 2})),
        ),
        [("202102", 1, 1, 1, 0), ("202103", 5, 4, 2, 1)],
    )


def test_repair_deduplicates_ids_reassigns_colliding_keys_and_quarantines_rejects(
    spark, tmp_path
):
    def make_product(prod_key, prod_id, year=2020, description="x"):
        attributes = {
            "rcd_update_dt": year and datetime(year, 1, 1),
            "description": description,
        }
        return {"prod_key": prod_key, "prod_id": prod_id, **attributes}

    def make_order(order_key, order_num, prod_id, prod_key):
        party_fields = {
            "order_type": "COMPANY_PO",
            "buyer": 1,
            "buyer_key": 3,
            "seller": 1,
            "seller_key": 3,
        }
        return {
            "order_key": order_key,
            "order_num": order_num,
            "prod_id": prod_id,
            "prod_key": prod_key,
            **party_fields,
        }

    source_dir = write_archive(
        tmp_path / "in",
        legacy_product=[
            *[
                make_product(5, 1),
                make_product(5, 1),
                make_product(6, 1),
                make_product(2, 1, None),
            ],
            *[
                make_product(5, 2),
                make_product(7, 3),
                make_product(7, 3, description="y"),
                make_product(40, None),
            ],
        ],
        legacy_company=[{"cu_key": 3, "cu_id": 1}],
        legacy_price=[
            {"row_key": 1, "cu_id": 1, "prod_id": 2, "prod_key": 5},
            {"row_key": 2, "cu_id": 8},
        ],
        legacy_orders=[
            make_order(1, 10, 1, 5),
            make_order(1, 11, 1, 5),
            make_order(2, 12, 2, 5),
            make_order(9, 13, 3, 7),
        ],
    )
    assert_rows_equal(
        repair_mart_keys(spark, source_dir, f"{tmp_path}/out"),
        [(10, 1, 3, 3, 5, False), (11, 10, 3, 3, 5, True), (12, 2, 3, 3, 41, True)],
    )

    def read_output(name: str, *columns: str):
        return spark.read.parquet(f"{tmp_path}/out/{name}").select(*columns)

    expected_rejects = [
        (6, "superseded"),
        (2, "superseded"),
        (7, "tied"),
        (7, "tied"),
        (40, "null_key"),
    ]
    assert_rows_equal(
        read_output("quarantine/product", "prod_key", "reject_reason"), expected_rejects
    )
    assert_rows_equal(
        read_output("price", "row_key", "cu_key", "prod_key"), [(1, 3, 41)]
    )
    assert_rows_equal(
        read_output("quarantine/price", "reject_reason"), [("unknown_company",)]
    )
    assert_rows_equal(
        read_output("quarantine/orders", "order_num", "reject_reason"),
        [(13, "unknown_product")],
    )
