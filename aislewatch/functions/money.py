"""Column expressions for calculating customer spend."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(28,6)"


def is_paid(price: Column) -> Column:
    """Return whether the price is positive. Spark orders NaN above every number, so it is excluded explicitly."""
    return (price > 0) & ~F.isnan(price)


def paid_amount(price: Column) -> Column:
    """Return the amount paid for a purchase: null if unpaid, 0 if the price overflows ``AMOUNT_TYPE``.

    Amounts are decimals so that sums, and rankings based on them, are deterministic regardless of row order.
    """
    return F.when(
        is_paid(price),
        F.coalesce(price.try_cast(AMOUNT_TYPE), F.lit(0).cast(AMOUNT_TYPE)),
    )
