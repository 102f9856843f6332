"""Test the physical plan properties that let the jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from quaymart.analytics.pricing import with_list_price
from quaymart.audits.rejects import classify_row_outcomes
from quaymart.functions.dates import REPORTING_DAY
from quaymart.models.recommendations import recommend
from quaymart.operators.graphs import find_roots, page_rank
from quaymart.operators.lookups import lookup, resolve_order_keys, salted_lookup
from quaymart.operators.merges import with_load_time
from quaymart.operators.ranking import top_n_per_group
from quaymart.operators.screening import validate_keys
from quaymart.operators.sessions import with_session_no
from quaymart.plans import reports
from quaymart.plans.loading import merge_table
from quaymart.plans.previews import customers_without_id
from quaymart.plans.publishing import mart_from_archive, report_monthly_sales
from quaymart.schemas import ORDERS, PRICE, PRODUCT
from quaymart.sources.access_log import parse_hits
from quaymart.sources.archive import Archive
from quaymart.streaming.logs import CountryTraffic
from tests.comparing import assert_rows_equal


def get_final_plan(df) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def create_members_df(spark):
    return spark.range(1000).selectExpr(
        "id AS member_id", "id AS member_key", "TIMESTAMP_NTZ '2021' AS known_since"
    )


@pytest.fixture
def archive(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return Archive(spark, sample_dir)


@pytest.fixture
def skewed(spark, configure):
    """A DataFrame with `key` 0 in a third of its rows, with AQE skew thresholds lowered and auto-broadcast disabled."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        }
    )
    return spark.range(150_000, numPartitions=8).selectExpr(
        "id",
        "IF(id % 3 = 0, 0, id) AS key",
        "md5(string(id)) AS text",
        "DATE '2021-03-01' AS extract_date",
    )


def test_current_orders_prunes_text_columns_and_avoids_sort_aggregate(archive):
    plan = get_final_plan(
        archive.current_orders().filter("is_delivered").select("prod_id", "qty")
    )
    assert count_shuffles(plan) == 2
    assert "SortAggregate" not in plan and "first(shipping_address" not in plan


def test_key_validation_scans_extract_once(archive):
    assert (
        get_final_plan(validate_keys(archive.extracts(ORDERS), ORDERS)).count(
            "FileScan"
        )
        == 1
    )


def test_log_lines_are_parsed_once_regardless_of_filters(archive):
    hits_df = parse_hits(archive.server_lines())
    plan = get_final_plan(
        hits_df.filter("username != '-' AND ip IS NOT NULL AND year(time) > 2000")
    )
    assert (
        plan.count("from_csv"),
        plan.count("gettimestamp"),
        count_shuffles(plan),
    ) == (1, 1, 0)


def test_merges_shuffle_once_and_monthly_report_pushes_down_filters(
    spark, archive, shop_dir
):
    mart = mart_from_archive(spark, shop_dir, REPORTING_DAY, weblog=False)
    for table in (PRODUCT, PRICE, ORDERS):
        assert (
            count_shuffles(
                get_final_plan(
                    merge_table(
                        mart.table(table),
                        with_load_time(archive.extracts(table)),
                        table,
                    )
                )
            )
            == 1
        )

    plan = get_final_plan(
        reports.monthly_sales(mart.table(ORDERS), mart.calendar(), REPORTING_DAY)
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(delivery_status,Delivered\).*GreaterThanOrEqual\(order_date",
        plan,
    )
    assert "struct<total_amount:double,order_date:date,delivery_status:string>" in plan


def test_lookup_against_aggregate_uses_skew_join(skewed):
    assert "skew=true" in get_final_plan(
        lookup(skewed, skewed.groupBy("key").count(), "key")
    )


@pytest.mark.parametrize("hot_id", ["key", "nullif(key, 0)"])
def test_key_validation_uses_skew_join_for_duplicate_or_null_ids(skewed, hot_id):
    products_df = skewed.selectExpr(
        f"{hot_id} AS prod_id",
        "text AS description",
        "'' AS department",
        "'' AS class",
        "extract_date",
    )
    assert "skew=true" in get_final_plan(validate_keys(products_df, PRODUCT))


def test_buyer_product_and_seller_lookups_each_use_skew_join(spark, skewed):
    hot_ids = ("key AS buyer", "key + 1 AS prod_id", "key + 2 AS seller")
    orders_df = skewed.selectExpr(
        "*", *hot_ids, "'COMPANY_PO' AS order_type", "string(NULL) AS reject_reason"
    )
    resolved_df = resolve_order_keys(
        with_load_time(orders_df), lambda table: create_members_df(spark)
    )
    assert get_final_plan(resolved_df).count("skew=true") == 3


def test_row_outcome_window_does_not_prevent_skew_join_on_product(spark, skewed):
    prices_df = skewed.selectExpr(
        "id AS cu_id",
        "key AS prod_id",
        "1d AS unit_price",
        "text AS supplier_flag",
        "*",
    )
    assert "skew=true" in get_final_plan(
        classify_row_outcomes(prices_df, PRICE, lambda table: create_members_df(spark))
    )


def test_list_price_lookup_uses_skew_join(skewed):
    orders_df = skewed.selectExpr(
        "text", "key AS seller", "key AS prod_id", "extract_date AS order_date"
    )
    prices_df = skewed.selectExpr(
        "id AS cu_id", "id AS prod_id", "extract_date", "1d AS unit_price"
    )
    assert "skew=true" in get_final_plan(with_list_price(orders_df, prices_df))


def test_sessionization_uses_skew_join_for_user_with_many_ips_in_one_time_bucket(
    skewed,
):
    timestamp_expr = "timestamp_seconds(id % 1800)"
    partial_sessions_df = skewed.selectExpr(
        "key AS username",
        "key AS slot",
        "text AS ip",
        f"{timestamp_expr} AS first_time",
        f"{timestamp_expr} AS last_time",
    )
    assert "skew=true" in get_final_plan(
        with_session_no(partial_sessions_df, "username")
    )


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    plan = get_final_plan(top_n_per_group(skewed, ["key"], [F.desc("id")], 5, "place"))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_monthly_report_reads_only_order_partitions_of_reporting_year(
    spark, sample_dir
):
    input_files = " ".join(report_monthly_sales(spark, sample_dir).inputFiles())
    assert set(re.findall(r"order_month=(\d+)", input_files)) == {
        f"2021{month:02d}" for month in range(1, 13)
    }


def test_null_id_filter_is_pushed_down_and_needs_no_join(spark, archive):
    plan = get_final_plan(customers_without_id(spark, archive.folder))
    assert "PushedFilters: [IsNull(do_id)]" in plan and "Join" not in plan


@pytest.mark.parametrize(
    "parent",
    ["nullif(key, id)", "IF(key = 0, NULL, id - 1)"],
    ids=["hot root", "null parent"],
)
def test_parent_lookup_uses_skew_join_for_hot_or_null_parent(skewed, plans_run, parent):
    find_roots(skewed.selectExpr("id AS node", f"{parent} AS parent"))
    assert "skew=true" in plans_run()[0]


def test_find_roots_uses_skew_join_when_many_nodes_share_a_root(skewed, plans_run):
    find_roots(
        skewed.selectExpr("id AS node", "IF(key = 0, nullif(0, id), id - 1) AS parent")
    )
    assert "skew=true" in plans_run()[1]


def test_page_rank_shuffles_edges_once_and_balances_hub_edges_across_partitions(
    skewed, plans_run, monkeypatch
):
    partition_sizes = []
    original_persist = type(skewed).persist

    def persist_spy(edges_df):
        partition_sizes.extend(
            count
            for _, count in edges_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_persist(edges_df)

    monkeypatch.setattr(type(skewed), "persist", persist_spy)
    page_rank(
        skewed.selectExpr("key AS src", "id AS dst", "1 AS weight"),
        0.85,
        2,
        bundle_size=500,
    )
    assert max(partition_sizes) < 2 * sum(partition_sizes) / len(partition_sizes)
    plan_tree = plans_run()[-1].partition("\n\n")[0]
    assert (
        "InMemoryTableScan" in plan_tree
        and "Exchange"
        not in plan_tree.partition("Join")[2].partition("InMemoryTableScan")[0]
    )


def test_salted_lookup_distributes_hot_key_and_preserves_all_rows(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    facts_df = spark.range(9_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "1 AS salt"
    )
    names_df = spark.range(5_000).selectExpr("id AS key", "string(id) AS name")
    joined_df = salted_lookup(facts_df, names_df, ["key"], "id")
    assert_rows_equal(joined_df, facts_df.join(names_df, "key", "left"))
    assert (
        joined_df.filter("key = 0").select(F.spark_partition_id()).distinct().count()
        > 4
    )


def test_recommendations_salt_join_keys_shared_by_all_buyers(skewed):
    purchases_df = skewed.limit(500).selectExpr("id AS buyer", "id % 50 AS prod_id")
    assert re.search(
        r"Join \[taste#\w+, place#\w+, salt#", get_final_plan(recommend(purchases_df))
    )


def test_country_traffic_uses_skew_join_for_user_with_many_countries(
    spark, skewed, tmp_path
):
    job = CountryTraffic(
        spark,
        tmp_path,
        tmp_path,
        skewed.selectExpr("string(key) AS login_name", "text AS country"),
    )
    lines_df = skewed.selectExpr("extract_date AS log_date", "string(key) AS username")
    assert "skew=true" in get_final_plan(job.matches(lines_df))
