"""Repair a legacy star schema that was loaded without enforcing key constraints.

Rows are combined only in aggregations and in joins that adaptive query execution can split, and new keys are
assigned per range partition. The repair therefore tolerates heavy skew on any ID, key or seller.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.orders import is_purchase
from quaymart.functions.rows import all_not_null, as_struct
from quaymart.operators.lookups import lookup
from quaymart.operators.ranking import with_running_totals
from quaymart.operators.screening import filter_accepted, reject_where, rejected
from quaymart.schemas import (
    COMPANY,
    CUSTOMER,
    DIMENSIONS,
    LEGACY_SCHEMAS,
    ORDERS,
    PRICE,
    PRODUCT,
    Table,
)
from quaymart.session import run_concurrently
from quaymart.sources.archive import Archive
from quaymart.sources.outputs import overwrite_parquet
from quaymart.sources.scratch import (
    discard,
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)

_ORDER_KEYS = ("order_key", "buyer_key", "seller_key", "prod_key")


class RepairResult(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def pick_survivors(df: DataFrame, table: Table) -> DataFrame:
    """Return the distinct rows, setting `reject_reason` on all but the surviving record for each ID.

    The latest update survives, with ties broken by lowest surrogate key. If distinct rows still tie, all are rejected.
    """
    key_column = table.surrogate_key
    df = df.distinct()
    has_keys = all_not_null([*table.id, key_column])
    # Bitwise NOT reverses the sort order of all keys, whereas negation would overflow on the minimum value.
    ranked_df = df.withColumn(
        "standing",
        F.struct("rcd_update_dt", F.bitwise_not(key_column).alias("reversed_key")),
    )
    rank_counts_df = (
        ranked_df.filter(has_keys)
        .groupBy(*table.id, "standing")
        .agg(F.count("*").alias("rows"))
    )
    top_rank_df = rank_counts_df.groupBy(*table.id).agg(
        F.max(F.struct("standing", "rows")).alias("best")
    )
    reject_reason = (
        F.when(~has_keys, "null_key")
        .when(F.col("standing") != F.col("best.standing"), "superseded")
        .when(F.col("best.rows") > 1, "tied")
    )
    return lookup(ranked_df, top_rank_df, table.id).select(
        *df.columns, reject_reason.alias("reject_reason")
    )


def with_unique_keys(df: DataFrame, table: Table) -> DataFrame:
    """Apply `pick_survivors` and make each survivor's surrogate key unique, keeping the original as `stored_key`.

    On a key collision, the lowest ID keeps the key. The others get new keys following the table's maximum.
    """
    key_column, (id_column,) = table.surrogate_key, table.id
    validated_df, metrics = materialize_with_metrics(
        pick_survivors(df, table), highest=F.max(key_column)
    )
    survivors_df = filter_accepted(validated_df).select(id_column, key_column)
    retained_keys_df = survivors_df.groupBy(key_column).agg(
        F.min(id_column).alias(id_column)
    )
    key_offsets_df = with_running_totals(
        survivors_df.join(retained_keys_df, id_column, "left_anti"),
        [id_column],
        turn=F.lit(1),
    )
    new_key = F.when(
        F.isnull("reject_reason"), F.col("turn") + (metrics["highest"] or 0)
    )
    return (
        lookup(validated_df, key_offsets_df.select(id_column, "turn"), id_column)
        .withColumns(
            {
                "stored_key": F.col(key_column),
                key_column: F.coalesce(new_key, key_column),
            }
        )
        .drop("turn")
    )


def repair(
    legacy_tables: dict[Table, DataFrame], output_dir: str
) -> tuple[dict[Table, RepairResult], DataFrame]:
    """Write all five tables with repaired keys to `output_dir`, and rejected rows to its `quarantine` subdirectory.

    Return the per-table results, plus each repaired order's four keys and a `rekeyed` flag set if any changed.
    """
    spark = legacy_tables[ORDERS].sparkSession

    def write_table(table: Table, validated_df: DataFrame) -> RepairResult:
        columns = legacy_tables[table].columns
        accepted_df = overwrite_parquet(
            filter_accepted(validated_df).select(*columns), f"{output_dir}/{table.name}"
        )
        rejected_df = overwrite_parquet(
            rejected(validated_df).select(*columns, "reject_reason"),
            f"{output_dir}/quarantine/{table.name}",
        )
        return RepairResult(accepted_df, rejected_df)

    def repair_dimension(table: Table) -> RepairResult:
        return write_table(table, with_unique_keys(legacy_tables[table], table))

    results = dict(
        zip(
            DIMENSIONS,
            run_concurrently(
                spark, [partial(repair_dimension, table) for table in DIMENSIONS]
            ),
        )
    )

    def get_key_mapping(dimension: Table, join_key: str, foreign_key: str) -> DataFrame:
        return (
            results[dimension]
            .rows.select(*dimension.id, dimension.surrogate_key)
            .toDF(join_key, foreign_key)
        )

    def resolve_key(
        df: DataFrame, dimension: Table, join_key: str, foreign_key: str
    ) -> DataFrame:
        return lookup(
            df.drop(foreign_key),
            get_key_mapping(dimension, join_key, foreign_key),
            join_key,
        )

    prices = (
        legacy_tables[PRICE]
        .distinct()
        .withColumn("reject_reason", F.lit(None).cast("string"))
    )
    prices = resolve_key(
        resolve_key(prices, COMPANY, "cu_id", "cu_key"), PRODUCT, "prod_id", "prod_key"
    )
    prices = materialize(
        reject_where(
            prices,
            unknown_company=F.isnull("cu_key"),
            unknown_product=F.isnull("prod_key"),
        )
    )
    results[PRICE] = write_table(PRICE, prices)
    discard(prices)

    orders = with_unique_keys(legacy_tables[ORDERS], ORDERS).withColumns(
        {
            "stored_keys": as_struct(["stored_key", *_ORDER_KEYS[1:]]),
            "is_company": is_purchase().eqNullSafe(True),
        }
    )
    companies, customers = (
        get_key_mapping(dimension, "buyer", "buyer_key").withColumn(
            "is_company", F.lit(dimension is COMPANY)
        )
        for dimension in (COMPANY, CUSTOMER)
    )
    orders = lookup(
        orders.drop("buyer_key"), companies.union(customers), ["is_company", "buyer"]
    )
    orders = resolve_key(
        resolve_key(orders, COMPANY, "seller", "seller_key"),
        PRODUCT,
        "prod_id",
        "prod_key",
    )
    orders = materialize(
        reject_where(
            orders,
            unknown_buyer=F.isnull("buyer_key"),
            unknown_product=F.isnull("prod_key"),
            unknown_seller=F.isnull("seller_key"),
        )
    )
    results[ORDERS] = write_table(ORDERS, orders)
    is_rekeyed = (F.col("stored_keys") != as_struct(_ORDER_KEYS)).alias("rekeyed")
    return results, filter_accepted(orders).select(
        "order_num", *_ORDER_KEYS, is_rekeyed
    )


def repair_mart_keys(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a repaired copy of the legacy mart; return each order's final keys and whether they changed."""
    archive = Archive(spark, source_dir)
    legacy_tables = {
        table: archive.read(f"legacy_{table.name}", schema)
        for table, schema in LEGACY_SCHEMAS.items()
    }
    _, order_keys = repair(
        legacy_tables, output_dir or create_scratch_folder(spark, "repaired")
    )
    return order_keys
