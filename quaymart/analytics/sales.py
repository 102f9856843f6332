"""Sales analytics by product, country and period. All jobs count each order once, using its current record."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaymart.functions.dates import (
    REPORTING_DAY,
    between_dates,
    half_year_key,
    month_key,
    quarter_key,
)
from quaymart.functions.money import zero_if_null, order_amount
from quaymart.functions.orders import PURCHASE, SALE
from quaymart.operators.calendar import FIRST_DAY, in_calendar
from quaymart.operators.lookups import lookup, with_parties
from quaymart.operators.pairs import frequent_pairs
from quaymart.operators.ranking import with_running_totals, top_n_per_group
from quaymart.schemas import PRODUCT
from quaymart.sources.archive import Archive
from quaymart.sources.scratch import materialize

# A product qualifies for a class if higher-ranked products account for less than this percentage of total sales.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def _sales() -> Column:
    return zero_if_null(F.sum(order_amount())).alias("sales")


def _order_month() -> Column:
    return F.trunc("order_date", "month").alias("month")


def aggregate_sales_by_period(orders: DataFrame) -> DataFrame:
    """Aggregate delivered orders, distinct sellers and sales by month, quarter, half-year, year and overall."""
    period_keys = {
        "month": month_key("month"),
        "quarter": quarter_key("month"),
        "half": half_year_key("month"),
        "year": F.year("month").cast("string"),
        "all": F.lit("ALL"),
    }
    periods = [
        F.struct(F.lit(period_type).alias("period_type"), key.alias("period_ky"))
        for period_type, key in period_keys.items()
    ]
    # Pre-aggregate so that monthly seller totals, rather than individual orders, are exploded to the five levels.
    return (
        orders.filter(F.col("is_delivered") & in_calendar("order_date"))
        .groupBy(_order_month(), "seller")
        .agg(F.count("*").alias("order_count"), _sales())
        .select(F.inline(F.array(*periods)), "seller", "order_count", "sales")
        .groupBy("period_type", "period_ky")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.count_distinct("seller").alias("seller_count"),
            F.sum("sales").alias("sales"),
        )
    )


def sales_calendar_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up delivered sales to every calendar level in a single DataFrame."""
    return aggregate_sales_by_period(Archive(spark, source_dir).current_orders())


def aggregate_monthly_department_sales(
    orders: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Compute monthly, year-to-date and prior-year sales per department, zero-filling months with no sales."""
    product_sales = (
        orders.filter(
            F.col("is_delivered") & between_dates("order_date", FIRST_DAY, as_of)
        )
        .groupBy("prod_id", _order_month())
        .agg(_sales())
    )
    department_sales = materialize(
        lookup(product_sales, products.select("prod_id", "department"), "prod_id")
        .groupBy("department", "month")
        .agg(F.sum("sales").alias("sales"))
    )
    all_months = department_sales.selectExpr(
        "sequence(min(month), max(month), INTERVAL 1 MONTH)"
    ).scalar()
    month_spine = (
        department_sales.select("department")
        .distinct()
        .withColumn("months", all_months)
    )
    department_window = Window.partitionBy("department").orderBy("month")
    ytd_window = Window.partitionBy("department", F.year("month")).orderBy("month")
    return (
        department_sales.unionByName(
            month_spine.selectExpr(
                "department", "explode(months) AS month", "0 AS sales"
            )
        )
        .groupBy("department", "month")
        .agg(F.sum("sales").alias("sales"))
        .select(
            "department",
            month_key("month").alias("month_ky"),
            "sales",
            F.sum("sales").over(ytd_window).alias("ytd_sales"),
            F.lag("sales", 12).over(department_window).alias("prior_year_sales"),
        )
    )


def department_sales_growth(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return gap-filled monthly sales per department. Unknown products are grouped under a null department."""
    archive = Archive(spark, source_dir)
    return aggregate_monthly_department_sales(
        archive.current_orders(), archive.current(PRODUCT), as_of
    )


def rank_products_by_country(
    orders: DataFrame, products: DataFrame, parties: DataFrame, top_n: int
) -> DataFrame:
    sales = (
        with_parties(orders.filter("is_delivered AND prod_id IS NOT NULL"), parties)
        .filter("country IS NOT NULL")
        .groupBy("country", "prod_id")
        .agg(_sales())
    )
    top_products = top_n_per_group(
        sales, ["country"], [F.desc("sales"), "prod_id"], top_n, "sales_rank"
    )
    enriched_products = lookup(
        top_products, products.select("prod_id", "description"), "prod_id"
    )
    return enriched_products.select(
        "country", "sales_rank", "prod_id", "description", "sales"
    )


def top_products_per_country(
    spark: SparkSession, source_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the top products by delivered sales per buyer country, falling back to the seller's country."""
    archive = Archive(spark, source_dir)
    return rank_products_by_country(
        archive.current_orders(),
        archive.current(PRODUCT),
        archive.current_parties(),
        top_n,
    )


def assign_abc_classes(orders: DataFrame) -> DataFrame:
    sales = (
        orders.filter("is_delivered AND prod_id IS NOT NULL")
        .groupBy("prod_id")
        .agg(_sales())
        .filter("sales > 0")
    )
    ranked = with_running_totals(
        sales,
        [F.desc("sales"), "prod_id"],
        sales_rank=F.lit(1),
        cumulative_sales=F.col("sales"),
    )

    def is_prior_share_below(percent: int) -> Column:
        return F.expr(
            f"(cumulative_sales - sales) * 100 < cumulative_sales_overall * {percent}"
        )

    abc_class = (
        F.when(is_prior_share_below(CLASS_A_PERCENT), "A")
        .when(is_prior_share_below(CLASS_B_PERCENT), "B")
        .otherwise("C")
    )
    return ranked.select(
        "prod_id",
        "sales",
        "sales_rank",
        "cumulative_sales",
        abc_class.alias("abc_class"),
    )


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank and classify products by delivered sales: class A covers the first 80% of sales, B the next 15%."""
    return assign_abc_classes(Archive(spark, source_dir).current_orders())


def compute_cohort_retention(orders: DataFrame, as_of: date) -> DataFrame:
    """Group buyers into cohorts by first order month and compute the share who order in each later month."""
    active_months = (
        orders.filter("(is_purchase OR is_sale) AND buyer IS NOT NULL")
        .filter(between_dates("order_date", FIRST_DAY, as_of))
        .select("is_purchase", "buyer", _order_month())
        .distinct()
    )
    cohort_month = F.min("month").over(Window.partitionBy("is_purchase", "buyer"))
    cohort_window = Window.partitionBy("order_type", "cohort_month").orderBy(
        "months_since"
    )
    return (
        active_months.withColumn("cohort_month", cohort_month)
        .groupBy(
            F.when(F.col("is_purchase"), PURCHASE).otherwise(SALE).alias("order_type"),
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_buyers"))
        .withColumn("cohort_size", F.first("active_buyers").over(cohort_window))
        .withColumn("retention", F.expr("active_buyers / cohort_size"))
    )


def buyer_cohort_retention(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return monthly retention by first order month, separately for company buyers and customers."""
    return compute_cohort_retention(Archive(spark, source_dir).current_orders(), as_of)


def find_basket_pairs(orders: DataFrame, min_baskets: int) -> DataFrame:
    """Find product pairs that co-occur in at least `min_baskets` baskets (an order plus its direct children)."""
    basket_items = materialize(
        orders.filter("prod_id IS NOT NULL")
        .selectExpr(
            "coalesce(parent_order_num, order_num) AS basket", "prod_id AS item"
        )
        .distinct()
    )
    total_baskets = basket_items.selectExpr("double(count(DISTINCT basket))").scalar()
    item_counts = basket_items.groupBy("item").count()
    pairs = frequent_pairs(basket_items, min_baskets)
    for side in "ab":
        pairs = lookup(
            pairs, item_counts.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}"
        )
    return pairs.selectExpr(
        "item_a AS prod_id_a",
        "item_b AS prod_id_b",
        "pair_baskets",
        "baskets_a",
        "baskets_b",
    ).withColumn(
        "lift",
        F.col("pair_baskets") * total_baskets / F.expr("double(baskets_a) * baskets_b"),
    )


def products_bought_together(
    spark: SparkSession, source_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs frequently ordered together, with their lift (observed over expected co-occurrence)."""
    return find_basket_pairs(Archive(spark, source_dir).current_orders(), min_baskets)
