"""Column expressions for the gateway status and fraud check result in the payment feed.

The predicates use three-valued logic: a payment with a null status is neither approved nor declined, and one
with a null fraud result is neither fraudulent nor legitimate.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bool_or, coalesce, col, lit


def is_approved() -> Column:
    """Return whether the gateway approved the payment."""
    return col("status").cast("boolean")


def is_declined() -> Column:
    """Return whether the gateway declined the payment."""
    return ~is_approved()


def is_fraud() -> Column:
    """Return the nested fraud flag, or null if no fraud check ran."""
    return col("avaliacao_fraude.fraude").cast("boolean")


def is_legitimate() -> Column:
    """Return whether the fraud check ran and found no fraud."""
    return ~is_fraud()


def is_legitimate_decline() -> Column:
    """Return whether a legitimate payment was declined. These false declines are the focus of this library."""
    return is_declined() & is_legitimate()


def fraud_score() -> Column:
    """Return the fraud risk score, which is expected to be between 0 and 1."""
    return col("avaliacao_fraude.score")


def any_true(condition: Column) -> Column:
    """Return an aggregate that is true if the condition holds for any row. Never null."""
    return coalesce(bool_or(condition), lit(False))
