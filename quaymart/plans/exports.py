"""Exports for downstream systems: a denormalized order table, the price list and the login pool."""

from pyspark.sql import DataFrame, SparkSession

from quaymart.functions.dates import month_key
from quaymart.functions.money import order_amount
from quaymart.functions.orders import buyer_is_company
from quaymart.operators.calendar import in_calendar
from quaymart.operators.lookups import lookup, with_parties
from quaymart.operators.ranking import with_random_position
from quaymart.operators.sets import union_all
from quaymart.schemas import COMPANY, CUSTOMER, ORDERS, PRICE, PRODUCT
from quaymart.sources.archive import Archive
from quaymart.sources.outputs import save_as_table, overwrite_parquet
from quaymart.sources.scratch import create_scratch_folder

SHUFFLE_SEED = 42


def order_star(orders: DataFrame, products: DataFrame, parties: DataFrame) -> DataFrame:
    """Join orders in the calendar's date range to their product, buyer and seller. Unmatched ids yield nulls."""
    in_range_orders = orders.filter(in_calendar("order_date")).withColumn(
        "buyer_is_company", buyer_is_company(lenient=True)
    )
    enriched_orders = lookup(
        in_range_orders,
        products.select("prod_id", "description", "department"),
        "prod_id",
    )
    return with_parties(enriched_orders, parties).select(
        "order_num",
        "order_date",
        month_key("order_date").alias("month_ky"),
        "order_type",
        "delivery_status",
        "description",
        "department",
        "seller_name",
        "buyer_name",
        "country",
        order_amount().alias("amount"),
    )


def order_star_export(
    spark: SparkSession, source_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Overwrite the `order_star` export with the denormalized current orders, partitioned by month."""
    archive = Archive(spark, source_dir)
    denormalized_orders = order_star(
        archive.current(ORDERS), archive.current(PRODUCT), archive.current_parties()
    )
    # Rebalance so that a small month is written as one file and a large one is split across tasks.
    rebalanced_orders = denormalized_orders.hint("rebalance", "month_ky")
    return overwrite_parquet(
        rebalanced_orders,
        f"{export_dir or create_scratch_folder(spark, 'export')}/order_star",
        "month_ky",
    )


def price_list_table(
    spark: SparkSession, source_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Save the current list prices as the catalog table `current_price_list`."""
    prices = Archive(spark, source_dir).current(PRICE).select(*PRICE.columns)
    return save_as_table(
        prices,
        "current_price_list",
        export_dir or create_scratch_folder(spark, "export"),
    )


def login_pool(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct logins per party type from the latest company and customer extracts."""
    archive = Archive(spark, source_dir)
    return union_all(
        archive.latest_extract(table).selectExpr(
            f"'{table.name}' AS party_type", "login_name"
        )
        for table in (COMPANY, CUSTOMER)
    ).distinct()


def login_pool_shuffled(
    spark: SparkSession, source_dir: str, seed: int = SHUFFLE_SEED
) -> DataFrame:
    """Return the login pool with a reproducible random ordering, to sample accounts for load tests and audits."""
    return with_random_position(login_pool(spark, source_dir), seed, "shuffle_position")
