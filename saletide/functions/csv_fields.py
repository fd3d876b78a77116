"""Parse individual CSV lines whose schema is unknown when the query is defined."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is quoted only if it starts with a quote. Embedded quotes are escaped by doubling.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"([^,]*+)'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|(?!")[^,]*+)'


def has_closed_quotes(line: Column) -> Column:
    """Check that the line has no unterminated quoted field."""
    return line.rlike(rf"\A(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\z")


def split_raw_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes. Return null if a quoted field is unterminated."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_closed_quotes(line), fields
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a raw field. Return null if it is empty, whether quoted or not."""
    quoted_text, trailing_text = (
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def field_text_or_empty(field: Column) -> Column:
    """Like ``field_text``, but return an empty string for a quoted empty field."""
    return F.when(field == '""', "").otherwise(field_text(field))


def column_names(header: Column) -> Column:
    """Parse the column names from a header line. Return an empty array if a quoted name is unterminated."""
    names = F.transform(
        split_raw_fields(header), lambda field: F.coalesce(field_text(field), F.lit(""))
    )
    return F.coalesce(names, F.array())
