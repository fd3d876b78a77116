"""String expressions for IDs, names, flags and tags."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from saletide.functions.numbers import as_flag

# String values that are parsed as true.
TRUTHY_STRINGS = ("true", "1", "yes")


def normalize_id(app_id: Column) -> Column:
    """Strip float formatting from an ID, so that ``570.0`` and ``570`` both become ``570``."""
    return F.when(
        app_id.contains(".0"), F.regexp_replace(app_id, r"\.0+\z", "")
    ).otherwise(app_id.cast("string"))


def equals_ignoring_case(text: Column, *candidates: str) -> Column:
    """Check whether the text equals any of the candidates, ignoring case. Whitespace is not trimmed."""
    return text.rlike(rf"(?iu)\A(?:{'|'.join(map(re.escape, candidates))})\z")


def fold_case(text: Column) -> Column:
    """Return a comparison key that follows Unicode case folding, so that ``ß`` and ``SS`` match, for example."""
    # Uppercasing would map the dotless i to I, so replace it with a Unicode noncharacter first.
    return F.upper(F.replace(F.lower(text), F.lit("\u0131"), F.lit("\uffff")))


def trim_white_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs, no-break spaces and ideographic spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def parse_flag(text: Column) -> Column:
    """Return 1 for ``true``, ``1`` or ``yes`` (case-insensitive), and 0 for anything else, including null."""
    return as_flag(equals_ignoring_case(text, *TRUTHY_STRINGS))


def tag_count(tags: Column) -> Column:
    """Count the non-blank tags in a comma-separated string."""
    return F.regexp_count(F.coalesce(tags, F.lit("")), F.lit(r"(?U)[^,\s][^,]*"))


def contains_any(text: Column, terms: Sequence[str]) -> Column:
    """Check whether the text contains any of the terms as a case-sensitive substring. Return false for null."""
    has_match = F.lit(False)
    for term in terms:
        has_match = has_match | text.contains(term)
    return text.isNotNull() & has_match


def join_matching_names(conditions: dict[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
