"""Date parsing, formatting and bucketing, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_DATE_FORMAT = "dd/MM/yyyy"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN})(?:[T ](\d\d:\d\d)(?::[0-5]\d(?:[.,]\d+)?)?(?:Z|([+-]\d\d(?::?\d\d)?))?)?\z"
_SECONDS_PER_DAY = 86_400
# The Unix epoch is a Thursday, three days after Monday and three days before Sunday.
_EPOCH_WEEKDAY = 3


def parse_day(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string. Return null for other formats and invalid dates."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_day(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp to a UTC date, or null if invalid. A missing offset means UTC."""
    day, hour_minute, offset = (
        F.regexp_extract(text, _TIMESTAMP_PATTERN, group) for group in (1, 2, 3)
    )
    timestamp = F.concat(
        day, F.lit("T"), hour_minute, F.lit(":00UTC"), offset
    ).try_cast("timestamp")
    return F.coalesce(parse_day(text), to_utc_date(timestamp))


def format_report_date(day: Column) -> Column:
    """Format a date as DD/MM/YYYY for reports."""
    return F.date_format(day, REPORT_DATE_FORMAT)


def week_index(day: Column) -> Column:
    """Return the index of the Monday-to-Sunday week containing the date, counted from the Unix epoch."""
    return F.floor((F.unix_date(day) + _EPOCH_WEEKDAY) / 7).cast("int")


def week_end(index: Column) -> Column:
    """Return the Sunday that ends the week with the given ``week_index``."""
    return F.date_from_unix_date(index * 7 + _EPOCH_WEEKDAY)
