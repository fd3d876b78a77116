"""Calendar feature definitions shared by training tables and forecasts."""

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from saletide.functions.numbers import as_flag

# Start date (month, day) of each annual store-wide sale.
SALE_EVENTS = {
    "winter_sale": (12, 22),
    "spring_sale": (3, 14),
    "summer_sale": (6, 27),
    "autumn_sale": (11, 26),
    "lunar_new_year": (1, 23),
}

SEASONS = ("season_winter", "season_spring", "season_summer", "season_fall")
SALE_SEASONS = ("is_summer_sale", "is_autumn_sale", "is_winter_sale")
MONTH_AND_WEEK_CYCLES = ("month_sin", "month_cos", "dow_sin", "dow_cos")
YEAR_CYCLES = ("sin_doy", "cos_doy", "sin_doy2", "cos_doy2")
DAYS_TO_EVENT_FEATURES = (
    *(f"days_to_{event}" for event in SALE_EVENTS),
    "days_to_nearest_event",
)

DayFeature = Callable[[Column], Column]


def _month_flag_feature(*months: int) -> DayFeature:
    return lambda day: as_flag(F.month(day).isin(*months))


def _cyclical_feature(
    trig_fn: DayFeature, date_part: DayFeature, period: int, harmonic: int = 1
) -> DayFeature:
    return lambda day: trig_fn(date_part(day) * (2 * math.pi * harmonic) / period)


def _days_until_feature(month: int, day_of_month: int) -> DayFeature:
    """Build a feature counting the days until an annual date next occurs. The current day is excluded, so it is never 0."""

    def days_until(day: Column) -> Column:
        has_passed = (
            F.month(day) * 100 + F.dayofmonth(day) >= month * 100 + day_of_month
        )
        year = F.year(day) + has_passed.cast("int")
        return F.datediff(F.make_date(year, F.lit(month), F.lit(day_of_month)), day)

    return days_until


_FEATURE_BUILDERS: dict[str, DayFeature] = {
    "month": F.month,
    "year": F.year,
    "quarter": F.quarter,
    "is_weekend": lambda day: as_flag(F.weekday(day) >= 5),
    "is_year_end": _month_flag_feature(11, 12),
    "is_holiday_season": _month_flag_feature(11, 12),
    "season_winter": _month_flag_feature(12, 1, 2),
    "season_spring": _month_flag_feature(3, 4, 5),
    "season_summer": _month_flag_feature(6, 7, 8),
    "season_fall": _month_flag_feature(9, 10, 11),
    "is_summer_sale": _month_flag_feature(6, 7),
    "is_autumn_sale": _month_flag_feature(11),
    "is_winter_sale": _month_flag_feature(12),
    "month_sin": _cyclical_feature(F.sin, F.month, 12),
    "month_cos": _cyclical_feature(F.cos, F.month, 12),
    "dow_sin": _cyclical_feature(F.sin, F.weekday, 7),
    "dow_cos": _cyclical_feature(F.cos, F.weekday, 7),
    "dayofyear_sin": _cyclical_feature(F.sin, F.dayofyear, 365),
    "dayofyear_cos": _cyclical_feature(F.cos, F.dayofyear, 365),
    "sin_doy": _cyclical_feature(F.sin, F.dayofyear, 365),
    "cos_doy": _cyclical_feature(F.cos, F.dayofyear, 365),
    "sin_doy2": _cyclical_feature(F.sin, F.dayofyear, 365, harmonic=2),
    "cos_doy2": _cyclical_feature(F.cos, F.dayofyear, 365, harmonic=2),
    **{
        f"days_to_{event}": _days_until_feature(*start)
        for event, start in SALE_EVENTS.items()
    },
    "days_to_nearest_event": lambda day: F.least(
        *(_days_until_feature(*start)(day) for start in SALE_EVENTS.values())
    ),
}


def calendar_features(day: Column, names: Iterable[str]) -> dict[str, Column]:
    """Return the requested features of a date column as a mapping for ``withColumns``. Monday is weekday 0."""
    return {name: _FEATURE_BUILDERS[name](day) for name in names}
