"""Helpers for array expressions and higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row no matter how often it is referenced."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column with its key, for ``select``, ``agg`` and ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of a non-empty numeric array."""
    return array_sum(values) / F.size(values)


def sum_squared_deviations(values: Column) -> Column:
    """Return the sum of squared deviations from the mean of a numeric array."""
    return bind_once(
        array_mean(values),
        lambda mean: F.aggregate(
            values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
        ),
    )
