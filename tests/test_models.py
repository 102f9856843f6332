"""Evaluate the models on held-out data against naive baselines."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from quaymart.models.delivery_time import delivery_time_model
from quaymart.models.demand import demand_forecast, forecast_orders
from quaymart.models.departments import DepartmentModel, product_department_model
from quaymart.models.recommendations import product_recommendations, recommend
from quaymart.models.segments import SegmentModel, customer_segments
from quaymart.models.unusual_visits import (
    reviewed_portal_visits,
    unusual_login_activity,
)
from tests.building import (
    timestamp_at,
    day,
    create_dataframe,
    log_line,
    numbered,
    order,
    write_archive,
)
from tests.comparing import assert_rows_equal, run_query, rows


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_dir):
    return str(data_dir / request.param)


def test_delivery_time_model_beats_median_baseline(spark, folder):
    ((median,),) = run_query(
        folder,
        """SELECT median(delivered_date - order_date) FROM current_orders
           WHERE delivery_status = 'Delivered' AND delivered_date >= order_date AND order_date < '2022-01-01'""",
    )
    _, actual, predicted = np.array(rows(delivery_time_model(spark, folder))).T
    assert predicted.min() >= 0
    assert np.abs(actual - predicted).mean() <= 0.6 * np.abs(actual - median).mean()


def test_delivery_time_model_trains_only_on_orders_before_cutoff(spark, tmp_path):
    null_features = dict.fromkeys(["prod_id", "order_type"])
    test_order = order(
        9,
        day(1),
        order_date=date(2022, 1, 1),
        delivered_date=date(2022, 3, 1),
        **null_features,
    )
    train_order = order(1, day(1), order_date=day(1), delivered_date=day(5))
    for orders, expected_days in (
        ([test_order], 0.0),
        ([test_order, train_order], 4.0),
    ):
        archive_dir = write_archive(tmp_path / str(len(orders)), src_orders=orders)
        assert rows(delivery_time_model(spark, archive_dir)) == [(9, 59, expected_days)]


def test_demand_forecast_beats_seasonal_naive_baseline(spark, folder):
    last_week = Counter(
        run_query(
            folder,
            """SELECT department, isodow(order_date) FROM described_orders
               WHERE order_date BETWEEN '2022-05-23' AND '2022-05-29'""",
        )
    )
    forecasts = rows(demand_forecast(spark, folder))
    baseline_error = sum(
        abs(actual - last_week[department, order_date.isoweekday()])
        for department, order_date, actual, _ in forecasts
    )
    assert (
        sum(abs(actual - predicted) for *_, actual, predicted in forecasts)
        <= 0.9 * baseline_error
    )


def test_forecast_reproduces_weekly_seasonality_and_ignores_future_data(spark):
    train_rows = [("Garden", day(n), 10 * (n % 7)) for n in range(1, 29) if n % 7]
    history_df = create_dataframe(
        spark,
        [*train_rows, ("Garden", day(29), 999)],
        "department string, order_date date, orders bigint",
    )
    expected = [("Garden", day(n), 10.0 * (n % 7)) for n in range(29, 36)]
    assert_rows_equal(forecast_orders(history_df, day(29), 7), expected)


def test_recommendations_beat_popularity_baseline(spark, folder):
    past_purchases = defaultdict(set)
    future_purchases = defaultdict(set)
    recommended = defaultdict(set)
    for buyer, product, is_past in run_query(
        folder,
        """SELECT buyer, prod_id, order_date < '2022-01-01' FROM current_orders
           WHERE order_type = 'COMPANY_SALES' AND delivery_status = 'Delivered'
             AND buyer IS NOT NULL AND prod_id IS NOT NULL AND order_date IS NOT NULL""",
    ):
        (past_purchases if is_past else future_purchases)[buyer].add(product)
    for buyer, _, product in rows(product_recommendations(spark, folder)):
        recommended[buyer].add(product)
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    hits = baseline_hits = 0
    for buyer, products in past_purchases.items():
        assert len(recommended[buyer] & buyer_counts.keys() - products) == 5
        hits += bool(recommended[buyer] & future_purchases[buyer])
        baseline = [
            product
            for product in best_sellers[: len(products) + 5]
            if product not in products
        ][:5]
        baseline_hits += bool(set(baseline) & future_purchases[buyer])
    assert hits >= 1.25 * baseline_hits


def test_recommends_remaining_products_when_buyer_has_purchased_almost_all(spark):
    purchases = [
        (buyer, product)
        for buyer, count in [(1, 200), (2, 198)]
        for product in range(count)
    ]
    recommendations_df = recommend(
        create_dataframe(spark, purchases, "buyer bigint, prod_id bigint")
    )
    assert_rows_equal(recommendations_df, [(2, 1, 198), (2, 2, 199)])


def test_segments_are_compact_and_saved_model_reproduces_them(spark, folder, tmp_path):
    segments_df = customer_segments(spark, folder, model_dir=str(tmp_path))
    data = np.array(rows(segments_df), dtype=float)
    features, labels = np.log1p(np.maximum(data[:, 1:4], 0)), data[:, 4].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    distances = np.stack(
        [
            ((features - features[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(5)
        ]
    )

    assert set(labels) == set(range(5))
    assert (distances.argmin(axis=0) == labels).mean() >= 0.97
    assert np.choose(labels, distances).sum() <= 0.4 * (features**2).sum()
    assert_rows_equal(
        SegmentModel(spark, tmp_path).predict(segments_df.drop("segment")), segments_df
    )


def test_identical_customers_share_a_segment(spark, tmp_path):
    archive_dir = write_archive(
        tmp_path, src_orders=[order(n, day(1), buyer=n) for n in range(3)]
    )
    assert_rows_equal(
        customer_segments(spark, archive_dir).select("segment"), [(0,)] * 3
    )


def test_department_model_meets_holdout_accuracy_threshold(spark, folder):
    is_correct = [
        actual == predicted
        for _, actual, predicted in rows(product_department_model(spark, folder))
        if actual
    ]
    assert np.mean(is_correct) >= 0.8


def test_department_model_handles_null_empty_and_out_of_vocabulary_descriptions(
    spark, tmp_path
):
    schema = "prod_id bigint, description string, department string"
    train_rows = [
        (1, "red rake", "Garden"),
        (2, "old rake", "Garden"),
        (3, "red kettle", "Catering"),
    ]
    DepartmentModel.train(create_dataframe(spark, train_rows, schema), str(tmp_path))
    test_rows = [
        (4, None, "Garden"),
        (5, "", "Garden"),
        (6, "unheard of " * 5000 + "KETTLE", "Catering"),
    ]
    predictions_df = DepartmentModel(spark, str(tmp_path)).predict(
        create_dataframe(spark, test_rows, schema)
    )
    assert_rows_equal(
        predictions_df, [(*product, product[-1]) for product in test_rows]
    )


def test_flags_only_deviations_from_established_login_patterns(spark, tmp_path):
    usual_times = [
        timestamp_at(0) + timedelta(days=n, minutes=50 * (-1) ** n) for n in range(20)
    ]
    noon = timestamp_at(0) + timedelta(days=30, hours=12)
    lines = [
        *(log_line(timestamp, "steady") for timestamp in usual_times),
        log_line(timestamp_at(0) + timedelta(days=25), "steady", ip="192.0.2.2"),
        log_line(noon, "steady", ip="203.0.113.9", agent="M (Other)"),
        *(
            log_line(
                timestamp_at(n * 90_000),
                "roaming",
                ip=f"198.51.100.{n}",
                agent=f"M ({n})",
            )
            for n in range(24)
        ),
        log_line(noon, "newcomer"),
    ]
    scored_df = unusual_login_activity(
        spark, write_archive(tmp_path, weblog_lines=numbered({"weblog_1.log": lines}))
    )
    assert scored_df.count() == len(lines)
    flagged_df = scored_df.filter("unusual").select(
        "username", "visit_start", "departs_in"
    )
    assert_rows_equal(flagged_df, [("steady", noon, "hour,device,address")])


def test_visits_include_every_authenticated_hit(spark, awkward_dir):
    visits_df = unusual_login_activity(spark, awkward_dir)
    expected = run_query(awkward_dir, "SELECT count(*) FROM hits WHERE username != '-'")
    assert rows(visits_df.selectExpr("sum(hit_count)")) == expected


def test_visit_verdict_is_majority_vote_of_reviews_in_its_time_range(spark, tmp_path):
    lines = [
        log_line(start + offset) for start in (0, 10_000, 20_000) for offset in (0, 60)
    ]
    verdicts = [
        (-1, "owner"),
        (0, "takeover"),
        (60, "takeover"),
        (30, "owner"),
        (61, "owner"),
        (30, "unclear"),
    ]
    verdicts += [
        (10_000, "owner"),
        (10_001, "takeover"),
        (20_000, "owner"),
        (20_000, None),
    ]
    reviews = [("ada", timestamp_at(seconds), verdict) for seconds, verdict in verdicts]
    reviews += [("bo", timestamp_at(0), "owner"), ("ada", None, "owner")]
    archive_dir = write_archive(
        tmp_path,
        portal_log_lines=numbered({"weblog_1.log": lines}),
        visit_reviews=reviews,
    )
    assert_rows_equal(
        reviewed_portal_visits(spark, archive_dir).select("visit_start", "verdict"),
        [
            (timestamp_at(0), "takeover"),
            (timestamp_at(10_000), None),
            (timestamp_at(20_000), "owner"),
        ],
    )


def test_takeover_detection_meets_precision_and_recall_thresholds(spark, data_dir):
    confusion_matrix = Counter(
        rows(
            reviewed_portal_visits(spark, str(data_dir / "sf0.1")).select(
                "verdict", "unusual"
            )
        )
    )
    true_positives = confusion_matrix["takeover", True]
    assert true_positives > 3 * confusion_matrix[
        "owner", True
    ] and true_positives > 0.4 * (true_positives + confusion_matrix["takeover", False])
