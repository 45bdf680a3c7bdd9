"""Monetary calculations that are deterministic regardless of partitioning.

Amounts are stored as doubles, and floating-point sums depend on the order of addition. Sums therefore use
whole cents in 64-bit integers, which support totals up to 9 * 10**16 and are cheaper than decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

# Below this many cents, the floating-point error of a product is well under half a cent.
_MAX_EXACT_CENTS = 1e14


def revenue(quantity: Column, price: Column) -> Column:
    """Multiply quantity by price as doubles and round the decimal representation to cents, half away from zero.

    For example, 1 * 1.005 gives 1.01, but 7 * 1.005 gives 7.03 because the product is just under 7.035. Spark's
    ``round`` converts through a decimal string, so that slower path is reserved for prices with fractional cents.
    """
    price_cents = rint(price * 100)
    is_exact = (price_cents / 100 == price) & (
        F.abs(quantity * price_cents) < _MAX_EXACT_CENTS
    )
    # Adding zero normalizes -0.0 (from refunding a free drink) to 0.0.
    return when(is_exact, quantity * price_cents / 100 + 0.0).otherwise(
        F.round(quantity * price, 2)
    )


def to_cents(amount: Column) -> Column:
    """Convert an amount with at most two decimal places to integer cents."""
    return rint(amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert cents to a currency amount."""
    return cents / 100


def money_sum(amount: Column) -> Column:
    """Sum whole-cent amounts exactly. Return null if all values are null."""
    return from_cents(F.sum(to_cents(amount)))


def price_sum(price: Column) -> Column:
    """Sum prices without rounding. Whole cents are summed exactly and only the remainders are summed as doubles."""
    return money_sum(price) + F.sum(price - from_cents(to_cents(price)))


def sum_or_zero(value: Column) -> Column:
    """Sum the non-null values. Return 0 if there are none."""
    return coalesce(F.sum(value), lit(0))
