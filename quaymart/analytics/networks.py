"""Graph analytics for order hierarchies, company trade networks and linked logins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.web import login
from quaymart.operators.graphs import (
    connected_components,
    find_roots,
    find_nearest_source,
    page_rank,
)
from quaymart.operators.lookups import lookup, prepare_for_skew_join
from quaymart.schemas import COMPANY
from quaymart.sources.archive import Archive
from quaymart.sources.scratch import materialize

DAMPING = 0.85
PAGE_RANK_ITERATIONS = 20

# An IP address shared by more logins than this is treated as a proxy, so it does not imply they are related.
PROXY_LOGIN_THRESHOLD = 20


def resolve_order_chains(orders: DataFrame) -> DataFrame:
    """Return each order's root, depth, family size and chain state (rooted, dangling or cycle)."""
    parent_edges = materialize(
        orders.selectExpr("order_num AS node", "parent_order_num AS parent")
    )
    node_roots = find_roots(parent_edges)
    family_sizes = node_roots.groupBy("root").agg(F.count("*").alias("family_size"))
    return lookup(node_roots, family_sizes, "root").selectExpr(
        "node AS order_num",
        "CASE WHEN root IS NULL THEN 'cycle' WHEN dangling THEN 'dangling' ELSE 'rooted' END AS chain_state",
        "root AS root_order_num",
        "int(depth) AS depth",
        "family_size",
    )


def order_chain_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve the root order of each purchase or subscription and flag broken parent chains."""
    return resolve_order_chains(Archive(spark, source_dir).current_orders())


def compute_supply_tiers(companies: DataFrame, orders: DataFrame) -> DataFrame:
    companies = materialize(
        companies.selectExpr("cu_id AS node", "supplier_flag = 'Y' AS is_supplier")
    )
    # Edges from unknown sellers need no filtering because the traversal never reaches those sellers.
    supply_edges = materialize(
        orders.filter("is_purchase AND seller != buyer")
        .selectExpr("seller AS src", "buyer AS dst")
        .distinct()
        .join(companies.selectExpr("node AS dst"), "dst", "left_semi")
    )
    nearest_suppliers = find_nearest_source(
        companies.filter("is_supplier"), supply_edges
    )
    return companies.join(nearest_suppliers, "node", "left").selectExpr(
        "node AS cu_id", "distance AS tier", "source AS source_cu_id"
    )


def supplier_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each company's nearest supplier in the purchase graph and the distance to it in hops."""
    archive = Archive(spark, source_dir)
    return compute_supply_tiers(archive.current(COMPANY), archive.current_orders())


def compute_trade_ranks(
    orders: DataFrame, damping: float = DAMPING, iterations: int = PAGE_RANK_ITERATIONS
) -> DataFrame:
    purchase_edges = materialize(
        orders.filter("is_purchase AND buyer != seller")
        .groupBy(F.col("buyer").alias("src"), F.col("seller").alias("dst"))
        .agg(F.count("*").alias("weight"))
    )
    buyer_counts = purchase_edges.groupBy(F.col("dst").alias("node")).count()
    return (
        page_rank(purchase_edges, damping, iterations)
        .join(buyer_counts, "node", "left")
        .selectExpr(
            "node AS cu_id", "coalesce(count, 0) AS buyer_count", "score AS trade_rank"
        )
    )


def company_trade_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each company's importance to the marketplace using PageRank on the buyer-to-seller graph."""
    return compute_trade_ranks(Archive(spark, source_dir).current_orders())


def group_linked_logins(
    hits: DataFrame, max_logins_per_ip: int = PROXY_LOGIN_THRESHOLD
) -> DataFrame:
    login_ips = materialize(
        hits.filter(login().isNotNull()).select("username", "ip").distinct()
    )
    # Linking each IP's logins to its minimum username gives the same connected components as linking all pairs.
    representative_logins = (
        login_ips.groupBy("ip")
        .agg(F.count("*").alias("logins"), F.min("username").alias("dst"))
        .filter(F.col("logins").between(2, max_logins_per_ip))
    )
    components = connected_components(
        login_ips.join(prepare_for_skew_join(representative_logins), "ip").selectExpr(
            "username AS src", "dst"
        )
    )
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    login_groups = lookup(components, component_stats, "component").withColumnRenamed(
        "node", "username"
    )
    return (
        login_ips.select("username")
        .distinct()
        .join(login_groups, "username", "left")
        .selectExpr(
            "username",
            "coalesce(first, username) AS group_login",
            "coalesce(size, 1) AS group_size",
        )
    )


def linked_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group logins that are connected, directly or transitively, by shared client IP addresses."""
    return group_linked_logins(Archive(spark, source_dir).hits())
