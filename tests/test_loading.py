import re
import shutil
from collections import Counter
from datetime import datetime
from functools import partial

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quaymart.audits.integrity import violations
from quaymart.functions.dates import OPEN_END_DATE, start_of_day, is_recently_updated
from quaymart.operators.calendar import build_calendar
from quaymart.operators.keys import (
    NUM_KEY_BUCKETS,
    KeySequence,
    assign_surrogate_keys,
    partition_by_key_bucket,
)
from quaymart.operators.screening import filter_accepted, validate_keys, get_valid_rows
from quaymart.plans import loading, previews
from quaymart.plans.loading import backfill, load
from quaymart.plans.mart import Mart
from quaymart.plans.order_archive import add_order_files
from quaymart.plans.run_log import RunRefused
from quaymart.schemas import (
    COMPANY,
    CUSTOMER,
    DIMENSIONS,
    ORDERS,
    PRICE,
    PRODUCT,
    TABLES,
)
from quaymart.session import run_concurrently
from quaymart.sources.archive import Archive
from tests.awkward_data import EXTRACT_DATES
from tests.building import day, create_dataframe, order, write_archive, write_files
from tests.comparing import assert_rows_equal, rows


@pytest.fixture
def mart(spark, tmp_path):
    return Mart(spark, tmp_path / "mart")


def load_extract(mart, table, *records, run_time=None):
    return load(
        mart,
        table,
        create_dataframe(mart.spark, list(records), table.dated_schema),
        run_time,
    )


def keys(mart, table) -> dict:
    return dict(rows(mart.table(table).read().select(table.id[0], table.surrogate_key)))


@pytest.fixture(scope="module")
def stocked_folder(spark, tmp_path_factory):
    mart = Mart(spark, tmp_path_factory.mktemp("stocked"))
    load_extract(
        mart,
        PRODUCT,
        *({"prod_id": prod_id, "extract_date": day(1)} for prod_id in (1, 2)),
    )
    load_extract(mart, COMPANY, {"cu_id": 1, "extract_date": day(1)})
    load_extract(mart, CUSTOMER, {"do_id": 9, "extract_date": day(1)})
    load_extract(mart, CUSTOMER, {"do_id": 1, "extract_date": day(1)})
    return mart.path


@pytest.fixture
def stocked(spark, stocked_folder, tmp_path):
    """A mart seeded with products 1 and 2, company 1 and customer 1 (whose surrogate key differs from the company's)."""
    return Mart(spark, shutil.copytree(stocked_folder, tmp_path / "mart"))


def product(prod_id, class_, day_number):
    return (prod_id, "thing", "Garden", class_, day(day_number))


def test_dimension_load_upserts_rows_and_preserves_unchanged_rows(mart):
    load_extract(
        mart,
        PRODUCT,
        product(10, "A", 1),
        product(20, None, 1),
        product(30, "C", 1),
        product(None, "X", 1),
    )
    initial_keys = keys(mart, PRODUCT)
    second_extract = [
        (10, "A"),
        (10, "A"),
        (20, "?"),
        (50, "E"),
        (None, "F"),
        (60, "G"),
        (60, "H"),
    ]
    load_extract(
        mart,
        PRODUCT,
        *(product(prod_id, class_, 2) for prod_id, class_ in second_extract),
    )

    day1 = start_of_day(day(1))
    day2 = start_of_day(day(2))
    assert_rows_equal(
        mart.table(PRODUCT)
        .read()
        .select("prod_id", "class", "current_flg", "rcd_insert_dt", "rcd_update_dt"),
        [
            (10, "A", "Y", day1, day1),
            (20, "?", "Y", day1, day2),
            (30, "C", "Y", day1, day1),
            (50, "E", "Y", day2, day2),
        ],
    )
    assert_rows_equal(
        mart.rejects(PRODUCT).read().select("class", "reject_reason"),
        [("F", "null_key"), ("G", "duplicate_key"), ("H", "duplicate_key")],
    )
    assert initial_keys.items() < keys(mart, PRODUCT).items()
    assert keys(mart, PRODUCT)[50] > max(initial_keys.values())


def test_price_history_ignores_change_on_version_start_date(stocked):
    def read_versions():
        return rows(
            stocked.table(PRICE).read().select("from_date", "to_date", "unit_price")
        )

    load_extract(
        stocked,
        PRICE,
        (1, 1, 1, None, "Y", day(2)),
        (2, 1, 7, 1.0, "Y", day(2)),
        (3, 7, 7, 1.0, "Y", day(2)),
    )
    assert_rows_equal(
        stocked.rejects(PRICE).read().select("reject_reason"),
        [("unknown_product",), ("unknown_company",)],
    )
    load_extract(stocked, PRICE, (1, 1, 1, 0.0, "Y", day(2)))
    assert read_versions() == [(day(2), OPEN_END_DATE, None)]
    load_extract(
        stocked, PRICE, (1, 1, 1, 0.0, "Y", day(3)), (8, 1, 1, 0.0, "Y", day(3))
    )
    load_extract(stocked, PRICE, (1, 1, 1, 4.0, "Y", day(4)))
    load_extract(stocked, PRICE)
    assert set(read_versions()) == {
        (day(2), day(3), None),
        (day(3), day(4), 0.0),
        (day(4), OPEN_END_DATE, 4.0),
    }


def test_price_load_does_not_rewrite_historical_partitions(stocked):
    load_extract(
        stocked, PRICE, (1, 1, 1, 1.0, "Y", day(2)), (1, 1, 1, 2.0, "Y", day(3))
    )
    load_extract(stocked, PRICE, (1, 1, 1, 3.0, "Y", day(90)))
    rewritten_df = (
        stocked.table(PRICE).read().filter("_metadata.file_path LIKE '%batch_id=2%'")
    )
    assert_rows_equal(rewritten_df.select("unit_price"), [(2.0,), (3.0,)])
    assert stocked.table(PRICE).read().count() == 3


def test_order_type_determines_buyer_dimension(stocked):
    order_types = [
        "COMPANY_PO",
        "COMPANY_SALES",
        "COMPANY-SALES",
        "COMPANY-PO",
        "RETURN",
        None,
    ]
    load_extract(
        stocked,
        ORDERS,
        *(
            order(n, day(2), order_type=kind, total_amount=999.0)
            for n, kind in enumerate(order_types)
        ),
    )
    company_key = keys(stocked, COMPANY)[1]
    customer_key = keys(stocked, CUSTOMER)[1]
    assert company_key != customer_key
    assert_rows_equal(
        stocked.table(ORDERS)
        .read()
        .select("order_num", "buyer_key", "seller_key", "total_amount"),
        [
            (0, company_key, company_key, 10.0),
            (1, customer_key, company_key, 10.0),
            (2, customer_key, company_key, 10.0),
        ],
    )
    assert_rows_equal(
        stocked.rejects(ORDERS).read().select("reject_reason"), [("unknown_buyer",)] * 3
    )


def test_order_update_refreshes_foreign_keys_unless_rejected(stocked):
    load_extract(stocked, ORDERS, order(1, day(2)), order(2, day(2)), order(3, day(2)))
    initial_keys = keys(stocked, ORDERS)
    product_keys = keys(stocked, PRODUCT)
    run_time = datetime(2021, 3, 4, 0, 30)
    updates = [
        order(1, day(3), prod_id=2),
        order(2, day(3), prod_id=7),
        order(3, day(3), total_amount=1.0),
    ]
    load_extract(stocked, ORDERS, *updates, run_time=run_time)
    assert keys(stocked, ORDERS) == initial_keys
    assert_rows_equal(
        stocked.table(ORDERS).read().select("order_num", "prod_key", "rcd_update_dt"),
        [
            (1, product_keys[2], run_time),
            (2, product_keys[1], start_of_day(day(2))),
            (3, product_keys[1], start_of_day(day(2))),
        ],
    )


def list_files_by_month(fact_df) -> dict[int, set[str]]:
    files_by_month = {}
    for path in fact_df.inputFiles():
        files_by_month.setdefault(
            int(re.search(r"order_month=(\d+)", path)[1]), set()
        ).add(path)
    return files_by_month


def test_incremental_load_merges_only_delta_and_rewrites_only_changed_partitions(
    spark, mart, sample_dir, monkeypatch
):
    archive = Archive(spark, sample_dir)
    fact_table = mart.table(ORDERS)
    as_of = archive.latest_date(ORDERS)
    backfill(mart, archive, DIMENSIONS)
    load(mart, ORDERS, archive.extracts_before(ORDERS, as_of))
    before_df = fact_table.read()
    delta_df = archive.extract_on(ORDERS, as_of).filter(is_recently_updated(as_of))

    merge_inputs = []
    original_merge = loading.merge_overwriting
    monkeypatch.setattr(
        loading,
        "merge_overwriting",
        lambda *args: merge_inputs.append(args[0]) or original_merge(*args),
    )
    load(mart, ORDERS, delta_df)
    assert (
        set()
        < set(rows(merge_inputs[0].select("order_num")))
        <= set(rows(delta_df.select("order_num")))
    )

    after_df = fact_table.read()
    changed_months = fact_table.parts_of(
        after_df.exceptAll(before_df).union(before_df.exceptAll(after_df))
    )
    old_files = list_files_by_month(before_df)
    new_files = list_files_by_month(after_df)
    assert {
        month for month in new_files if new_files[month] != old_files.get(month)
    } == changed_months
    assert set() < changed_months < set(new_files)

    load(mart, ORDERS, delta_df)
    assert list_files_by_month(fact_table.read()) == new_files


def test_order_keeps_surrogate_key_when_month_changes_or_date_becomes_null(stocked):
    dates = {1: day(1), 2: None, 3: day(40), 4: day(70)}
    load_extract(
        stocked,
        ORDERS,
        *(
            order(order_num, day(2), order_date=order_date)
            for order_num, order_date in dates.items()
        ),
    )
    initial_keys = keys(stocked, ORDERS)
    new_dates = {1: day(40), 2: day(-100), 4: None}
    load_extract(
        stocked,
        ORDERS,
        *(
            order(order_num, day(3), order_date=order_date)
            for order_num, order_date in new_dates.items()
        ),
    )
    assert_rows_equal(
        stocked.table(ORDERS).read().select("order_num", "order_date"),
        (dates | new_dates).items(),
    )
    assert keys(stocked, ORDERS) == initial_keys
    assert list_files_by_month(stocked.table(ORDERS).read()).keys() == {
        0,
        202011,
        202104,
    }
    assert list_files_by_month(stocked.snapshot().orders_of_year(2021)).keys() == {
        202104
    }


def test_stale_extract_is_rejected_even_when_batched_with_newer_extract(mart):
    load_extract(mart, PRODUCT, product(1, "new", 9))
    for extract in (
        [product(1, "old", 1)],
        [product(1, "old", 1), product(2, "newer", 10)],
    ):
        with pytest.raises(RunRefused, match="newer rows"):
            load_extract(mart, PRODUCT, *extract)
    assert_rows_equal(mart.table(PRODUCT).read().select("class"), [("new",)])


def test_single_table_loads_accumulate_in_persistent_mart_and_are_idempotent(
    spark, shop_dir, mart
):
    products = rows(loading.load_product(spark, shop_dir, mart.path))
    orders = rows(loading.load_orders(spark, shop_dir, mart.path))
    assert (
        len(orders) == 3
        and rows(loading.load_orders(spark, shop_dir, mart.path)) == orders
    )
    assert rows(mart.snapshot().table(PRODUCT)) == products


def test_historical_order_load_inserts_only_missing_orders_and_is_idempotent(
    stocked, tmp_path
):
    def make_line(order_num, prod_id=1):
        return f"{order_num}||COMPANY_PO|1|1|{prod_id}||3|1.5||2019-05-01|||Delivered||"

    load_extract(stocked, ORDERS, order(1, day(2)))
    existing_rows = rows(stocked.table(ORDERS).read())
    folder = write_files(
        tmp_path / "old",
        {
            "a.csv": [make_line(1), make_line(2), make_line(3, 7)],
            "b.csv": [make_line(4), "cut off"],
        },
    )
    assert_rows_equal(
        add_order_files(stocked, folder, start_of_day(day(8))).select("file_name"),
        [("b.csv",)],
    )
    first_run_rows = rows(stocked.table(ORDERS).read())
    add_order_files(stocked, folder, start_of_day(day(9)))
    assert (
        rows(stocked.table(ORDERS).read()) == first_run_rows
        and len(first_run_rows) == 2
        and existing_rows[0] in first_run_rows
    )
    assert_rows_equal(
        stocked.rejects(ORDERS).read().select("order_num", "reject_reason"),
        [(3, "unknown_product")],
    )
    assert stocked.loaded_through(ORDERS) == day(2)


def test_live_run_resolves_dimension_members_with_later_load_timestamps(stocked):
    load_extract(stocked, PRODUCT, product(3, "A", 2), run_time=datetime(2030, 1, 1))
    load_extract(
        stocked, ORDERS, order(1, day(3), prod_id=3), run_time=start_of_day(day(3))
    )
    assert stocked.table(ORDERS).read().count() == 1


def test_integrity_check_detects_violations(spark, stocked):
    stocked.calendar.replace(build_calendar(spark, start_of_day(day(1))), 1)
    load_extract(stocked, ORDERS, order(1, day(2)), order(2, day(2), order_date=None))
    load_extract(
        stocked, PRICE, (1, 1, 1, 1.0, "Y", day(2)), (1, 1, 1, 2.0, "Y", day(3))
    )
    orders = stocked.table(ORDERS)
    prices = stocked.table(PRICE)
    orders.replace(
        orders.read().withColumns(
            {"order_key": F.lit(1), "buyer_key": F.col("seller_key")}
        ),
        2,
    )
    prices.replace(prices.read().filter("unit_price = 1"), 2)
    assert_rows_equal(
        violations(stocked.snapshot()).filter("violations > 0"),
        [
            ("orders", "unique_surrogate_key", 2),
            ("orders", "known_buying_customer", 2),
            ("orders", "date_in_calendar", 1),
            ("price", "seamless_history", 1),
        ],
    )


def test_backfill_matches_daily_loads_and_reload_is_idempotent(
    spark, awkward_dir, tmp_path
):
    archive = Archive(spark, awkward_dir)
    backfill_mart = Mart(spark, tmp_path / "a")
    daily_mart = Mart(spark, tmp_path / "b")

    def load_day(extract_date):
        for tier in (DIMENSIONS, (PRICE, ORDERS)):
            loads = [
                partial(
                    load, daily_mart, table, archive.extract_on(table, extract_date)
                )
                for table in tier
            ]
            run_concurrently(spark, loads)
        return daily_mart.snapshot()

    backfill(backfill_mart, archive, TABLES)
    *_, final_snapshot, rerun_snapshot = map(
        load_day, [*EXTRACT_DATES, EXTRACT_DATES[-1]]
    )

    for table in TABLES:
        loaded_df = final_snapshot.table(table)
        key_columns = [name for name in loaded_df.columns if name.endswith("_key")]
        assert_rows_equal(
            loaded_df.drop(*key_columns),
            backfill_mart.table(table).read().drop(*key_columns),
        )
        surrogate_keys = [key for (key,) in rows(loaded_df.select(table.surrogate_key))]
        assert (
            len(set(surrogate_keys)) == len(surrogate_keys) and min(surrogate_keys) > 0
        )
        assert_rows_equal(rerun_snapshot.table(table), loaded_df)

    for dimension in (COMPANY, PRODUCT):
        referenced_keys = rows(
            daily_mart.table(PRICE)
            .read()
            .select(dimension.id[0], dimension.surrogate_key)
        )
        assert set(referenced_keys) <= keys(daily_mart, dimension).items()


def test_surrogate_keys_are_unique_despite_bucket_collisions_and_independent_of_partitioning(
    spark,
):
    def assign_keys(num_partitions):
        source_df = spark.range(
            NUM_KEY_BUCKETS // 2, numPartitions=num_partitions
        ).selectExpr("id", "IF(id = 0, 7L, NULL) AS key")
        return assign_surrogate_keys(
            partition_by_key_bucket(source_df, ["id"]), KeySequence("key", 7), ["id"]
        ).select("id", "key")

    assert tuple(
        assign_keys(3).selectExpr("count(DISTINCT key)", "min(key)").first()
    ) == (NUM_KEY_BUCKETS // 2, 7)
    assert assign_keys(3).exceptAll(assign_keys(11)).isEmpty()


def test_dry_run_resolves_keys_only_for_existing_dimension_members(spark, tmp_path):
    base_record = {"extract_date": day(1), "prod_id": 1, "cu_id": 1, "do_id": 2}
    folder = write_archive(
        tmp_path,
        **dict.fromkeys(["src_product", "src_company", "src_customer"], [base_record]),
        src_price=[base_record, {**base_record, "cu_id": 2}],
        src_orders=[
            order(1, day(1), buyer=2, seller=2),
            order(2, day(1), buyer=1, prod_id=2),
        ],
    )

    def get_match_flags(job, id_column):
        result_df = job(spark, folder)
        return rows(
            result_df.selectExpr(
                id_column,
                *(f"{c} IS NOT NULL" for c in result_df.columns if c.endswith("_key")),
            )
        )

    assert get_match_flags(previews.price_keys, "cu_id") == [
        (1, True, True),
        (2, False, True),
    ]
    assert get_match_flags(previews.buyer_keys, "order_num") == [(1, True), (2, False)]
    assert get_match_flags(previews.product_and_seller_keys, "order_num") == [
        (1, True, False),
        (2, False, True),
    ]


small_texts = st.sampled_from([None, "", "a", "A"])
product_rows = st.tuples(
    st.sampled_from([None, 1, 2, 3]),
    small_texts,
    small_texts,
    st.none(),
    st.sampled_from(EXTRACT_DATES[:2]),
)


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(product_rows, min_size=4, max_size=14))
def test_key_validation_accounts_for_every_row_and_matches_fingerprint_fast_path(
    spark, extract
):
    row_counts = Counter(extract)
    variant_counts = Counter((row[0], row[-1]) for row in row_counts)

    def get_reject_reason(row):
        return (
            "null_key"
            if row[0] is None
            else "duplicate_key" if variant_counts[row[0], row[-1]] > 1 else None
        )

    source_df = create_dataframe(spark, extract, PRODUCT.dated_schema)
    assert_rows_equal(
        validate_keys(source_df, PRODUCT),
        [(*row, count, get_reject_reason(row)) for row, count in row_counts.items()],
    )
    assert_rows_equal(
        get_valid_rows(source_df, PRODUCT).select(*source_df.columns),
        filter_accepted(validate_keys(source_df, PRODUCT)),
    )
