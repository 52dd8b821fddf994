"""Helpers that make Spark evaluate an expression once per row, before downstream filters."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, struct, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row regardless of how often `body` references it."""
    return transform(array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so downstream filters do not re-evaluate it.

    Spark inlines a regular column's expression into every filter on it, but reuses a generator's output.
    """
    return explode(array(value))


def evaluate_together(*column_names: str) -> Column:
    """Force evaluation of all the named columns before a downstream filter on one can drop the row."""
    return inline(array(struct(*column_names)))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]
