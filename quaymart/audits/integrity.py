"""Post-load integrity checks for the star schema, since Parquet does not enforce constraints."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaymart.functions.dates import OPEN_END_DATE, REPORTING_DAY, date_literal
from quaymart.functions.orders import buyer_is_company
from quaymart.functions.rows import all_not_null
from quaymart.operators.sets import union_all
from quaymart.plans.mart import Snapshot
from quaymart.plans.publishing import mart_from_archive
from quaymart.schemas import COMPANY, CUSTOMER, ORDERS, PRICE, PRODUCT, TABLES, Table


def _find_key_violations(df: DataFrame, *columns: str) -> DataFrame:
    return (
        df.groupBy(*columns)
        .count()
        .filter((F.col("count") > 1) | ~all_not_null(columns))
    )


def _find_orphan_facts(
    facts: DataFrame,
    id_column: str,
    key_column: str,
    members: DataFrame,
    dimension: Table,
) -> DataFrame:
    """Count fact rows per (business id, surrogate key) pair that has no match in the dimension."""
    join_keys = [dimension.id[0], dimension.surrogate_key]
    return (
        facts.groupBy(id_column, key_column)
        .count()
        .toDF(*join_keys, "count")
        .join(members, join_keys, "left_anti")
    )


def _find_invalid_periods(prices: DataFrame) -> DataFrame:
    """Find price versions with an empty validity period, a gap or overlap, or a closed final period."""
    next_start = F.lead("from_date").over(
        Window.partitionBy(*PRICE.id).orderBy("from_date")
    )
    return (
        prices.withColumn(
            "proper_end", F.coalesce(next_start, date_literal(OPEN_END_DATE))
        )
        .filter("(from_date < to_date AND to_date = proper_end) IS NOT TRUE")
        .selectExpr("1L AS count")
    )


def violations(mart: Snapshot) -> DataFrame:
    """Count the rows that violate each integrity rule.

    Loads enforce every rule except `date_in_calendar`: an order dated outside the calendar is
    stored, but does not appear in any period report.
    """
    table_dfs = {table: mart.table(table) for table in TABLES}
    prices = table_dfs[PRICE]
    orders = table_dfs[ORDERS]
    violations_by_rule = {}
    for table, df in table_dfs.items():
        business_key = (*table.id, "from_date") if table is PRICE else table.id
        violations_by_rule[table, "unique_business_key"] = _find_key_violations(
            df, *business_key
        )
        violations_by_rule[table, "unique_surrogate_key"] = _find_key_violations(
            df, table.surrogate_key
        )
    for table, rule, facts, id_column, key_column, dimension in (
        (PRICE, "known_company", prices, "cu_id", "cu_key", COMPANY),
        (PRICE, "known_product", prices, "prod_id", "prod_key", PRODUCT),
        (ORDERS, "known_product", orders, "prod_id", "prod_key", PRODUCT),
        (ORDERS, "known_seller", orders, "seller", "seller_key", COMPANY),
        (
            ORDERS,
            "known_buying_company",
            orders.filter(buyer_is_company()),
            "buyer",
            "buyer_key",
            COMPANY,
        ),
        (
            ORDERS,
            "known_buying_customer",
            orders.filter(~buyer_is_company()),
            "buyer",
            "buyer_key",
            CUSTOMER,
        ),
    ):
        violations_by_rule[table, rule] = _find_orphan_facts(
            facts, id_column, key_column, table_dfs[dimension], dimension
        )
    violations_by_rule[PRICE, "seamless_history"] = _find_invalid_periods(prices)
    days = mart.calendar().selectExpr("id AS order_date")
    violations_by_rule[ORDERS, "date_in_calendar"] = (
        orders.groupBy("order_date").count().join(days, "order_date", "left_anti")
    )

    return union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            f"'{rule}' AS rule",
            "coalesce(sum(count), 0) AS violations",
        )
        for (table, rule), df in violations_by_rule.items()
    )


def mart_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the mart and count violations of its key, referential integrity and history rules."""
    return violations(mart_from_archive(spark, source_dir, REPORTING_DAY, weblog=False))
