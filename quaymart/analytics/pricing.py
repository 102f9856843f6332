"""Analytics for list prices, transaction prices and reseller margins."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quaymart.functions.money import is_positive
from quaymart.functions.rows import differs_from_previous
from quaymart.operators.lookups import lookup, prepare_for_skew_join
from quaymart.operators.ranking import top_n_per_group
from quaymart.schemas import PRICE, PRODUCT
from quaymart.sources.archive import Archive

INDEX_BASE = 100


def _price_history_window() -> WindowSpec:
    return Window.partitionBy(*PRICE.id).orderBy("extract_date")


def with_list_price(orders: DataFrame, valid_prices: DataFrame) -> DataFrame:
    """Add the seller's `list_price` as of the order date, and whether the product was `listed`.

    Each offer has one validity period per price change, so this is an equi-join with a range filter over few rows.
    """
    price_periods = (
        valid_prices.withColumn(
            "changed", differs_from_previous(["unit_price"], _price_history_window())
        )
        .filter("changed")
        .withColumn("until", F.lead("extract_date").over(_price_history_window()))
        .selectExpr(
            "cu_id",
            "prod_id AS offered",
            "extract_date AS since",
            "until",
            "unit_price AS list_price",
        )
    )
    join_condition = F.expr(
        "seller = cu_id AND prod_id = offered AND since <= order_date AND (until IS NULL OR order_date < until)"
    )
    return orders.join(
        prepare_for_skew_join(price_periods), join_condition, "left"
    ).selectExpr(*orders.columns, "since IS NOT NULL AS listed", "list_price")


def order_list_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ratio of each order's unit price to the seller's list price on the order date."""
    archive = Archive(spark, source_dir)
    return with_list_price(archive.current_orders(), archive.sound(PRICE)).selectExpr(
        "order_num",
        "unit_price",
        "listed",
        "list_price",
        "try_divide(unit_price, list_price) AS price_ratio",
    )


def price_index(valid_prices: DataFrame, products: DataFrame) -> DataFrame:
    """Compute a chained Jevons index from the geometric mean of the offers' new-to-previous price ratios."""
    price_changes = (
        valid_prices.withColumn(
            "old_price", F.lag("unit_price").over(_price_history_window())
        )
        .filter(is_positive("unit_price") & is_positive("old_price"))
        .groupBy("prod_id", "extract_date")
        .agg(
            F.count("*").alias("pair_count"),
            F.expr("count_if(unit_price > old_price) AS raised"),
            F.expr("count_if(unit_price < old_price) AS lowered"),
            F.expr("sum(ln(unit_price) - ln(old_price)) AS log_change"),
        )
    )
    mean_log_change = F.col("log_change") / F.col("pair_count")
    cumulative_window = Window.partitionBy("department").orderBy("extract_date")
    return (
        lookup(price_changes, products.select("prod_id", "department"), "prod_id")
        .groupBy("department", "extract_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("pair_count", "raised", "lowered", "log_change")
            )
        )
        .withColumn("period_ratio", F.exp(mean_log_change))
        .withColumn(
            "price_index",
            INDEX_BASE * F.exp(F.sum(mean_log_change).over(cumulative_window)),
        )
        .drop("log_change")
    )


def department_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a chained index of list price changes between consecutive extracts for each department."""
    archive = Archive(spark, source_dir)
    return price_index(archive.sound(PRICE), archive.current(PRODUCT))


def find_best_offers(prices: DataFrame) -> DataFrame:
    offers = prices.filter((F.col("supplier_flag") == "Y") & is_positive("unit_price"))
    top_two_offers = top_n_per_group(
        offers, ["prod_id"], ["unit_price", "cu_id"], 2, "place"
    )
    return (
        top_two_offers.groupBy("prod_id")
        .agg(
            F.expr("min_by(cu_id, place) AS cu_id"),
            F.expr("min(unit_price) AS best_price"),
            F.expr("min(IF(place = 2, unit_price, NULL)) AS runner_up_price"),
        )
        .join(
            offers.groupBy("prod_id").agg(F.count("*").alias("offer_count")), "prod_id"
        )
    )


def cheapest_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the supplier with the lowest current price for each product, along with the runner-up price."""
    return find_best_offers(Archive(spark, source_dir).current(PRICE))


def compute_margins(orders: DataFrame) -> DataFrame:
    """Compute revenue and cost per company, costing each sale at its weighted average purchase price to date.

    Trades are pre-aggregated by company, product and day, so each window partition has at most one row per day.
    """
    daily_trades = (
        orders.filter(
            "is_delivered AND (is_purchase OR is_sale) AND prod_id IS NOT NULL AND order_date IS NOT NULL"
        )
        .filter(is_positive("qty") & is_positive("unit_price"))
        .withColumn("cu_id", F.expr("IF(is_purchase, buyer, seller)"))
        .filter("cu_id IS NOT NULL")
        .groupBy("cu_id", "prod_id", "order_date")
        .agg(
            F.expr("sum(IF(is_purchase, qty, NULL)) AS bought"),
            F.expr("sum(IF(is_purchase, qty * unit_price, NULL)) AS paid"),
            F.expr("count_if(is_sale) AS sales"),
            F.expr("sum(IF(is_sale, qty, NULL)) AS sold"),
            F.expr("sum(IF(is_sale, qty * unit_price, NULL)) AS revenue"),
        )
    )
    cumulative_window = Window.partitionBy("cu_id", "prod_id").orderBy("order_date")
    return (
        daily_trades.withColumn(
            "unit_cost",
            F.sum("paid").over(cumulative_window)
            / F.sum("bought").over(cumulative_window),
        )
        .filter("sales > 0")
        .groupBy("cu_id")
        .agg(
            F.expr("sum(sales) AS sale_count"),
            F.expr("sum(nvl2(unit_cost, sales, 0)) AS costed_count"),
            F.expr("sum(nvl2(unit_cost, revenue, 0)) AS costed_revenue"),
            F.expr("sum(nvl2(unit_cost, sold * unit_cost, 0)) AS cost"),
        )
    )


def reseller_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each company's customer revenue and cost of goods sold."""
    return compute_margins(Archive(spark, source_dir).current_orders())
