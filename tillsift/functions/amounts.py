"""Monetary and numeric column expressions. Amounts are unrounded doubles in Brazilian reais."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, log1p, when

HALF_CENT = 0.005

# Floating-point sums depend on summation order, but are stable to six decimal places.
_STABLE_DECIMALS = 6


def line_amount() -> Column:
    """Return an order line's unit price times its quantity, or null if either is null."""
    return col("valor_unitario").cast("double") * col("quantidade").cast("bigint")


def is_finite(value: Column) -> Column:
    """Check that the value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def is_positive(value: Column) -> Column:
    """Check that the value is finite and greater than zero."""
    return (value > 0) & is_finite(value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def finite_sum(value: Column) -> Column:
    """Sum the finite values in a group, returning 0 if there are none."""
    return coalesce(F.sum(finite_or_null(value)), lit(0.0))


def round_to_cents(amount: Column) -> Column:
    """Round half up to cents, first removing floating-point error that could affect ties."""
    return F.round(F.round(amount, _STABLE_DECIMALS), 2)


def amounts_match(left: Column, right: Column) -> Column:
    """Check that two amounts differ by at most half a cent. Null matches null and NaN matches NaN."""
    within_tolerance = F.abs(left - right) < HALF_CENT + 10**-_STABLE_DECIMALS / 2
    return left.eqNullSafe(right) | within_tolerance.eqNullSafe(True)


def safe_log1p(value: Column) -> Column:
    """Return `ln(1 + value)`, treating negative, null and non-finite values as 0."""
    return log1p(greatest(finite_or_null(value), lit(0.0)))
