"""Post-processing of raw regressor output into forecast values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from saletide.functions.numbers import clamp

# A price change within this many days counts as inside the sale window.
WINDOW_DAYS = 7


def whole_days(days: Column) -> Column:
    """Round half-even to an integer number of days, with a minimum of 1."""
    return F.greatest(F.rint(days), F.lit(1.0)).cast("int")


def clamp_discount(discount: Column, decimals: int) -> Column:
    """Clamp a discount to ``[0, 100]`` and round it half-even."""
    scale = 10.0**decimals
    return F.rint(clamp(discount, 0.0, 100.0) * scale) / scale


def sale_probability(wait_days: Column) -> Column:
    """Return an uncalibrated ranking score that decays linearly from 1 to 0 as the wait approaches one year."""
    return F.rint(F.greatest(1 - wait_days / 365, F.lit(0.0)) * 10_000) / 10_000


def window_score(gap_days: Column) -> Column:
    """Return a score that decays linearly from 1 to 0 as the predicted gap approaches ``WINDOW_DAYS``."""
    return F.greatest(1 - gap_days / WINDOW_DAYS, F.lit(0.0))
