"""Dimension lookups for fact tables.

Dimensions grow with the business, so they never get a broadcast hint. Spark broadcasts a dimension
if its measured size is small; otherwise it uses a shuffle join and splits skewed partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymart.functions.orders import buyer_is_company
from quaymart.functions.rows import unique_column_name
from quaymart.operators.screening import reject_where
from quaymart.schemas import COMPANY, CUSTOMER, PRODUCT, Table

# Returns a dimension's members with the columns `member_id`, `member_key` and `known_since`.
MembersProvider = Callable[[Table], DataFrame]


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare a `groupBy` result for a join with a DataFrame that may be skewed on the join key.

    Adaptive query execution can split a skewed partition only if both sides come directly from a
    shuffle. An aggregate is already partitioned by its key and would otherwise not be shuffled again.
    """
    return aggregated.hint("rebalance")


def lookup(df: DataFrame, dimension: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left-join a dimension that has one row per join key `on`. Unmatched rows get nulls."""
    return df.join(
        prepare_for_skew_join(dimension),
        on if isinstance(on, str) else list(on),
        "left",
    )


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], salt_by: str
) -> DataFrame:
    """Left-join `df` to a table with one row per key, salting by `salt_by` to spread skewed keys over tasks.

    A lookup row is replicated only for the salts its key occurs with, so rare keys add no overhead.
    `df` is scanned twice and should be materialized.
    """
    salt_column = unique_column_name(df, "salt")
    num_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn(salt_column, F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    replicated = (
        salted.select(*join_keys, salt_column).distinct().join(lookup_df, join_keys)
    )
    return salted.join(replicated, [*join_keys, salt_column], "left").drop(salt_column)


def build_party_lookup(companies: DataFrame, customers: DataFrame) -> DataFrame:
    """Union companies and customers. Their ids overlap, so `is_company` is part of the key."""
    common_columns = ("login_name", "country")
    return companies.selectExpr(
        "true AS is_company", "cu_id AS party_id", "name", *common_columns
    ).unionByName(
        customers.selectExpr(
            "false AS is_company",
            "do_id AS party_id",
            "full_name AS name",
            *common_columns,
        )
    )


def with_buyer(orders: DataFrame, parties: DataFrame) -> DataFrame:
    """Add `buyer_name`, `buyer_country` and `buyer_login` to orders that have `buyer_is_company`."""
    buyers = parties.selectExpr(
        "is_company AS buyer_is_company",
        "party_id AS buyer",
        "name AS buyer_name",
        "country AS buyer_country",
        "login_name AS buyer_login",
    )
    return lookup(orders, buyers, ["buyer_is_company", "buyer"])


def with_parties(orders: DataFrame, parties: DataFrame) -> DataFrame:
    """Add buyer and seller attributes, and the order's `country`: the buyer's, falling back to the seller's."""
    sellers = parties.filter("is_company").selectExpr(
        "party_id AS seller", "name AS seller_name", "country AS seller_country"
    )
    return lookup(with_buyer(orders, parties), sellers, "seller").withColumn(
        "country", F.coalesce("buyer_country", "seller_country")
    )


def dimension_members(dimension: DataFrame, table: Table) -> DataFrame:
    """Project a loaded dimension to the schema that surrogate key lookups expect."""
    return dimension.selectExpr(
        f"{table.id[0]} AS member_id",
        f"{table.surrogate_key} AS member_key",
        "rcd_insert_dt AS known_since",
    )


def lookup_surrogate_key(
    df: DataFrame, members: DataFrame, join_condition: str, key_column: str
) -> DataFrame:
    """Add the surrogate key of the member that matches the SQL expression `join_condition`.

    The key is null unless the member existed as of the row's `loaded_at`. This lets several
    extracts be loaded in one pass with the same result as loading them sequentially.
    """
    return df.join(members, F.expr(join_condition), "left").selectExpr(
        *df.columns, f"IF(known_since <= loaded_at, member_key, NULL) AS {key_column}"
    )


def with_price_keys(prices: DataFrame, members: MembersProvider) -> DataFrame:
    prices = lookup_surrogate_key(
        prices, members(COMPANY), "member_id = cu_id", "cu_key"
    )
    return lookup_surrogate_key(
        prices, members(PRODUCT), "member_id = prod_id", "prod_key"
    )


def with_product_and_seller_keys(
    orders: DataFrame, members: MembersProvider
) -> DataFrame:
    orders = lookup_surrogate_key(
        orders, members(PRODUCT), "member_id = prod_id", "prod_key"
    )
    return lookup_surrogate_key(
        orders, members(COMPANY), "member_id = seller", "seller_key"
    )


def with_buyer_key(orders: DataFrame, members: MembersProvider) -> DataFrame:
    """Look up the buyer's key in companies or customers, depending on the order type, in a single join."""
    companies = members(COMPANY).withColumn("is_company", F.lit(True))
    customers = members(CUSTOMER).withColumn("is_company", F.lit(False))
    return lookup_surrogate_key(
        orders.withColumn("wants_company", buyer_is_company()),
        companies.unionByName(customers),
        "member_id = buyer AND is_company = wants_company",
        "buyer_key",
    ).drop("wants_company")


def resolve_price_keys(validated: DataFrame, members: MembersProvider) -> DataFrame:
    """Add company and product keys to validated prices, and reject rows with a missing key."""
    return reject_where(
        with_price_keys(validated, members),
        unknown_company=F.isnull("cu_key"),
        unknown_product=F.isnull("prod_key"),
    )


def resolve_order_keys(validated: DataFrame, members: MembersProvider) -> DataFrame:
    """Add buyer, product and seller keys to validated orders, and reject rows with a missing key."""
    return reject_where(
        with_product_and_seller_keys(with_buyer_key(validated, members), members),
        unknown_buyer=F.isnull("buyer_key"),
        unknown_product=F.isnull("prod_key"),
        unknown_seller=F.isnull("seller_key"),
    )
