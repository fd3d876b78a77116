"""Numeric and price expressions. SQL null is the only missing value: NaN and infinities are converted to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < float("inf"), value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with an optional exponent. Return null for text such as ``free``, ``9,99`` or ``inf``."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def zero_if_null(value: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. The value must not be null."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def percent_off(price: Column, regular_price: Column) -> Column:
    """Return the unrounded discount percentage, or null if the regular price is 0."""
    return F.try_divide(regular_price - price, regular_price) * 100


def range_position(price: Column, low: Column, high: Column) -> Column:
    """Min-max scale a price to ``[0, 1)``. The added cent avoids division by zero when the bounds are equal."""
    return (price - low) / (high - low + 0.01)
