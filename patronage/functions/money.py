"""Monetary arithmetic in integer cents, so sums are exact and ties don't depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions import ColumnOrName, to_column


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a decimal or double amount with two decimal places to integer cents."""
    return F.rint(to_column(amount).cast("double") * 100).cast("bigint")


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum two-decimal amounts to a double, exact to the cent, or null if there are no values."""
    return F.sum(to_cents(amount)) / 100


def total_spent(
    n_orders: ColumnOrName = "n_orders",
    avg_order_value: ColumnOrName = "avg_order_value",
) -> Column:
    """Compute lifetime spend, imputing the customer's average value for orders without prices."""
    return to_column(n_orders) * to_column(avg_order_value)
