"""Tests for shuffle and write volume during loads. All orders, addresses and log lines are synthetic."""

import re
from functools import partial

import pytest

from quaymart.operators.id_sets import IdSet
from quaymart.operators.screening import find_null_or_duplicate_ids, validate_keys
from quaymart.plans import previews, replays
from quaymart.plans.loading import TableLoad, backfill
from quaymart.plans.mart import Mart
from quaymart.plans.refresh import catch_up, get_landing_area
from quaymart.schemas import DIMENSIONS, ORDERS
from quaymart.sources.archive import Archive
from quaymart.sources.delimited import read_extract, write_extract
from quaymart.streaming.extracts import OrderUpsert
from tests.building import (
    day,
    create_dataframe,
    log_line,
    numbered,
    order,
    write_archive,
)
from tests.comparing import assert_rows_equal
from tests.test_plans import get_final_plan


def count_order_text_shuffles(plans: list[str]) -> int:
    """Count executed shuffles that include order text columns, identified by shipping_address."""
    exchange_ids_per_plan = (
        re.findall(r"- Exchange \((\d+)\)", plan.split("== Initial Plan ==")[0])
        for plan in plans
    )
    return sum(
        bool(re.search(rf"\({exchange_id}\) Exchange\nInput .*shipping_address", plan))
        for plan, exchange_ids in zip(plans, exchange_ids_per_plan, strict=True)
        for exchange_id in exchange_ids
    )


@pytest.fixture
def mart(spark, shop_dir, tmp_path):
    """Return a mart with orders 1 to 3 loaded in its first batch."""
    mart = Mart(spark, tmp_path / "mart")
    backfill(mart, Archive(spark, shop_dir), (*DIMENSIONS, ORDERS))
    return mart


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_id_set_distinguishes_adjacent_negative_boundary_and_null_ids(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    members = [(id_,) for id_ in (None, 1, 1, 63, 64, -1, -65, 2**63 - 1, -(2**63))]
    non_members = [(id_,) for id_ in (0, 2, 31, 33, 65, 127, -64, 2**62, 2**63 - 2)]
    all_ids_df = create_dataframe(spark, members + non_members, "id bigint")
    with IdSet(create_dataframe(spark, members, "id bigint"), "id") as ids:
        assert_rows_equal(ids.keep(all_ids_df), members)
        assert_rows_equal(ids.drop(all_ids_df), non_members)


def test_upsert_shuffles_full_order_rows_once(spark, mart, plans_run):
    job = TableLoad(mart, ORDERS, 2, day(6))
    job.stage(
        create_dataframe(
            spark, [order(1, day(6), qty=7.0), order(4, day(6))], ORDERS.dated_schema
        )
    )
    plan_count_before = len(plans_run())
    assert job.merge() == {"inserted": 1, "updated": 1}
    assert count_order_text_shuffles(plans_run()[plan_count_before:]) == 1
    assert_rows_equal(
        mart.table(ORDERS).read().select("order_num", "qty"),
        [(1, 7.0), (2, 2.0), (3, 2.0), (4, 2.0)],
    )


def test_catch_up_compresses_landed_extracts_and_logs_without_data_loss(
    spark, tmp_path
):
    lines = [log_line(second) for second in range(500)]
    address = "1 Long Lane\n" * 500
    archive_dir = write_archive(
        tmp_path / "source",
        src_orders=[order(1, day(1), shipping_address=address)],
        weblog_lines=numbered({"weblog_20210301.log": lines}),
    )
    mart = Mart(spark, tmp_path / "mart")
    catch_up(Archive(spark, archive_dir), mart)
    assert_rows_equal(
        get_landing_area(mart).log_lines().select("line"), [(line,) for line in lines]
    )
    assert_rows_equal(
        mart.rejects(ORDERS).read().select("shipping_address"), [(address,)]
    )
    for dataset, text in {"WEBLOG": "".join(lines), "DATA_ORDERS": address}.items():
        part_files = (tmp_path / "mart" / "landing" / dataset).rglob("part-*")
        assert 0 < sum(path.stat().st_size for path in part_files) < len(text) / 2


def test_key_validation_only_needs_to_compare_null_or_duplicate_ids(spark):
    unique_rows = [
        order(0, day(1), qty=-0.0),
        order(1, day(1)),
        order(1, day(2), qty=3.0),
    ]
    flagged_rows = [
        *2 * [order(2, day(1))],
        order(3, day(1)),
        order(3, day(1), qty=None),
        order(None, day(2)),
    ]
    extracts_df = create_dataframe(
        spark, unique_rows + flagged_rows, ORDERS.dated_schema
    )
    with find_null_or_duplicate_ids(extracts_df, ORDERS) as flagged_ids:
        assert_rows_equal(
            flagged_ids.keep(extracts_df).select("order_num"),
            [(2,), (2,), (3,), (3,), (None,)],
        )
        validated_rows = validate_keys(extracts_df, ORDERS, flagged_ids).collect()
    assert sorted(map(repr, validated_rows)) == sorted(
        map(repr, validate_keys(extracts_df, ORDERS).collect())
    )


def test_compressed_extract_from_single_partition_is_read_in_parallel(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1MB"})
    write_extract(
        spark.range(300_000, numPartitions=1),
        f"{tmp_path}/ids",
        {"id": "bigint"},
        "gzip",
    )
    staged_df = read_extract(spark, f"{tmp_path}/ids", {"id": "bigint"})
    assert (staged_df.count(), staged_df.rdd.getNumPartitions()) == (300_000, 3)


def test_audit_replay_compresses_all_extracts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        replays,
        "landing_area",
        partial(replays.landing_area, path=f"{tmp_path}/landing"),
    )
    archive_dir = write_archive(tmp_path / "source", src_orders=[order(None, day(1))])
    audit_df = replays.publish_load_audit(spark, archive_dir).filter(
        "rejected_count > 0"
    )
    assert_rows_equal(audit_df, [("orders", "null_key", 1, 1, "COMPLETE")])
    assert {path.suffix for path in (tmp_path / "landing").glob("DATA_*/part-*")} == {
        ".snappy"
    }


def test_every_load_step_writes_zstd_compressed_output(mart):
    tables = (mart.stage(ORDERS), mart.rejects(ORDERS), mart.table(ORDERS))
    assert [
        {path.split(".")[-2] for path in table.read().inputFiles()} for table in tables
    ] == 3 * [{"zstd"}]


def test_recovered_address_is_detected_without_joining_full_order_rows(spark, tmp_path):
    archive_dir = write_archive(
        tmp_path,
        src_product=[{"prod_id": 1, "extract_date": day(1)}],
        src_company=[{"cu_id": 1, "extract_date": day(1)}],
        src_customer=[{"do_id": 1, "extract_date": day(1)}],
        src_orders=[
            order(1, day(1)),
            order(2, day(1)),
            order(1, day(9), shipping_address="", last_update_dt=day(1)),
        ],
    )
    recovered_df = replays.mart_refresh_delta(spark, archive_dir).select(
        "order_num", "recovery"
    )
    assert_rows_equal(recovered_df, [(1, "updated"), (2, "unchanged")])
    assert "struct(order_key" not in get_final_plan(recovered_df)


def test_streaming_upsert_detects_changes_without_extra_shuffle(
    spark, tmp_path, configure, plans_run
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    job = OrderUpsert(spark, tmp_path / "inbox", tmp_path / "state")
    job.apply(
        create_dataframe(spark, [order(1, day(2), qty=7.0)], ORDERS.dated_schema), 1
    )
    job.apply(
        create_dataframe(
            spark, [order(1, day(1)), order(2, day(1))], ORDERS.dated_schema
        ),
        2,
    )
    assert not re.search(r"hashpartitioning\([^)]*first_seen", " ".join(plans_run()))
    assert_rows_equal(
        job.result().select("order_num", "qty", "first_seen"),
        [(1, 7.0, day(1)), (2, 2.0, day(1))],
    )


@pytest.fixture
def two_months_dir(tmp_path):
    """Write an archive whose latest extract updates order 2, adds order 3 and omits order 1 (February's only order)."""
    initial_orders = [order(1, day(1), order_date=day(-5)), order(2, day(1))]
    return write_archive(
        tmp_path,
        src_product=[{"prod_id": 1, "extract_date": day(1)}],
        src_company=[{"cu_id": 1, "extract_date": day(1)}],
        src_customer=[{"do_id": 1, "extract_date": day(1)}],
        src_orders=[*initial_orders, order(2, day(2), qty=7.0), order(3, day(2))],
    )


def test_insert_preview_prunes_unaffected_month_partitions(spark, two_months_dir):
    inserted_df = previews.inserted_orders(spark, two_months_dir)
    assert_rows_equal(inserted_df.select("order_num"), [(3,)])
    assert set(
        re.findall(r"order_month=(\d+)", " ".join(inserted_df.inputFiles()))
    ) == {"202103"}


def test_update_preview_shuffles_orders_with_unique_ids_only_for_merge(
    spark, two_months_dir
):
    updated_df = previews.updated_orders(spark, two_months_dir)
    assert_rows_equal(updated_df.select("order_num", "qty"), [(2, 7.0)])
    assert re.findall(
        r"- Exchange hashpartitioning\((\w+)", get_final_plan(updated_df)
    ) == ["key_slot"]
