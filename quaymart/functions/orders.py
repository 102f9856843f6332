"""Column expressions for order type and delivery status."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order type and delivery status values, as they appear in the source.
PURCHASE = "COMPANY_PO"
SALE = "COMPANY_SALES"
DELIVERED = "Delivered"
IN_PROGRESS_STATUSES = ("Open", "Shipped")


def is_delivered() -> Column:
    return F.expr(f"delivery_status = '{DELIVERED}'")


def is_purchase() -> Column:
    """Return true for orders in which a company buys from another company."""
    return F.expr(f"order_type = '{PURCHASE}'")


def is_sale() -> Column:
    """Return true for orders in which a company sells to a customer."""
    return F.expr(f"order_type = '{SALE}'")


def buyer_is_company(lenient: bool = False) -> Column:
    """Return true if `buyer` is a company id, false if it is a customer id, or null for unknown order types.

    The sale type is matched with LIKE, so its underscore matches any single character. The purchase
    type must match exactly for an order to be loaded; `lenient` matches it with LIKE as well.
    """
    operator = "LIKE" if lenient else "="
    return F.expr(
        f"CASE WHEN order_type {operator} '{PURCHASE}' THEN true WHEN order_type LIKE '{SALE}' THEN false END"
    )


def lead_time_days() -> Column:
    """Return the days from order to delivery; null unless `is_delivered` and `delivered_date >= order_date`."""
    return F.expr(
        "IF(is_delivered AND delivered_date >= order_date, datediff(delivered_date, order_date), NULL)"
    )
