"""Compare sketch estimates with exact results, using enough rows to force approximation."""

import math
from collections import Counter

import pytest

from quaymart.analytics.estimates import (
    approx_heavy_hitters,
    approx_order_value_quantiles,
    approx_visitors,
    build_daily_visitor_sketches,
    find_heavy_hitters,
    estimate_order_value_quantiles,
    estimate_visitors_by_period,
)
from tests.comparing import run_query, rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_visitor_estimates_are_within_five_percent(spark, folder):
    exact_counts = run_query(
        folder,
        """SELECT period, count(DISTINCT ip), count(DISTINCT nullif(username, '-'))
           FROM hits, unnest([strftime(time, '%Y%m'), strftime(time, '%Y'), 'ALL']) periods(period) GROUP BY period""",
    )
    estimates = {
        period: counts for _, period, _, *counts in rows(approx_visitors(spark, folder))
    }
    assert estimates == {
        period: pytest.approx(counts, rel=0.05, abs=2)
        for period, *counts in exact_counts
    }


def test_visitors_are_deduplicated_across_days(spark):
    hits_df = spark.range(600_000).selectExpr(
        "timestamp_seconds(id * 4) AS time",
        "string(id % 200000) AS ip",
        "'-' AS username",
    )
    for _, _, *counts in rows(
        estimate_visitors_by_period(build_daily_visitor_sketches(hits_df))
    ):
        assert counts == [600_000, pytest.approx(200_000, rel=0.03), 0]


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    groups = run_query(
        folder,
        """SELECT order_type, strftime(order_date, '%Y%m'), list(amount ORDER BY amount)
           FROM current_orders WHERE amount IS NOT NULL GROUP BY ALL""",
    )
    amounts = {(order_type, month): values for order_type, month, values in groups}
    for order_type, month, count, *estimates in rows(
        approx_order_value_quantiles(spark, folder)
    ):
        values = amounts[order_type, month]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_quantile_estimates_for_single_large_group(spark):
    orders_df = spark.range(500_000).selectExpr(
        "'A' AS order_type",
        "DATE '2021-03-01' AS order_date",
        "double(id * 7919 % 500000) AS qty",
        "1d AS unit_price",
    )
    ((*_, p50, p90, p99),) = rows(estimate_order_value_quantiles(orders_df))
    assert [p50, p90, p99] == pytest.approx([250_000, 450_000, 495_000], abs=2500)


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_values(
    spark, folder
):
    hits = run_query(folder, "SELECT ip, username, request FROM hits")
    exact_counts = Counter(
        pair
        for hit in hits
        for pair in zip(("ip", "username", "request"), hit)
        if pair[1] is not None
    )
    heavy_hitters = rows(approx_heavy_hitters(spark, folder))
    assert {row[:2] for row in heavy_hitters} >= {
        pair for pair, count in exact_counts.items() if count >= 0.01 * len(hits)
    }
    for field, value, estimate, total in heavy_hitters:
        assert total == len(hits)
        assert (
            exact_counts[field, value]
            >= 0.005 * total
            >= abs(estimate - exact_counts[field, value])
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ip_expr = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 250 = 1 THEN 'light' WHEN id % 3 > 0 THEN string(id) END"
    ((_, value, estimate, total),) = rows(
        find_heavy_hitters(spark.range(500_000).selectExpr(f"{ip_expr} AS ip"), ("ip",))
    )
    assert (value, estimate, total) == ("heavy", pytest.approx(5000, abs=500), 500_000)
