"""Exact monetary arithmetic. Amounts are decimals, so totals are independent of row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

GROSS_TYPE = "decimal(18,2)"
NET_TYPE = "decimal(28,6)"
GROSS_SUM_TYPE = "decimal(38,2)"
NET_SUM_TYPE = "decimal(38,6)"


def percent_of(amount: Column, pct: Column) -> Column:
    """Return `pct` percent of `amount`. The result is exact at scale 6 when both inputs have scale 2."""
    return (amount * pct * lit(Decimal("0.01"))).cast(NET_TYPE)


def apply_discount(amount: Column, pct: Column) -> Column:
    """Discount `amount` by `pct` percent, without rounding."""
    return percent_of(amount, 100 - pct)


def gross_sum(amount: Column | str) -> Column:
    """Sum gross amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(GROSS_SUM_TYPE)


def net_sum(amount: Column | str) -> Column:
    """Sum net (post-discount) amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(NET_SUM_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null for a zero denominator. Decimal division would keep only six decimal places."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
