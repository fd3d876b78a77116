"""Regex-based PII detectors and helpers for locating their matches in a text."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from saletide.functions.arrays import bind_once

# Every PII match contains at least one of these characters.
PII_PREFILTER_PATTERN = "[0-9@]"
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class PiiDetector:
    """A detector for one kind of PII: a regex that finds candidates and a predicate that validates them."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add_digit(acc: Column, position_from_right: Column) -> Column:
        weighted = F.substr(digits, -position_from_right, F.lit(1)).cast("int") * (
            2 - position_from_right % 2
        )
        return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit)
    return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


# The possessive quantifiers and lookbehinds don't change what matches. They keep matching linear-time and prevent
# stack overflows on very long runs of letters or digits.
PII_DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
    ),
    PiiDetector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda match: match.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
    ),
    PiiDetector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda match: bind_once(_extract_digits(match), _passes_luhn),
    ),
    PiiDetector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).isin(*range(9, 16)),
    ),
)


def entity_key(kind: str, match: Column) -> Column:
    """Hash a normalised match so that formatting variants of the same address or number share a key."""
    return F.xxhash64(
        F.lit(kind),
        _extract_digits(match) if kind in ("card", "phone") else F.lower(match),
    )


def locate_selected_match(
    position: Column, selected_indices: Column, matches: Column, gaps: Column
) -> list[Column]:
    """Return the index (``number``), ``length`` and ``stride`` of the match at ``selected_indices[position]``.

    ``matches`` holds a pattern's matches, ``gaps`` the text around them, and ``selected_indices`` ascending indices
    into ``matches``. The stride is the distance from the end of the previous selected match to the end of this one.
    A cumulative sum of the strides gives code point offsets, in time linear in the text length.
    """
    match_index = selected_indices[position]
    index_range = F.sequence(
        F.coalesce(F.get(selected_indices, position - 1) + 1, F.lit(0)), match_index
    )
    stride = F.aggregate(
        index_range,
        F.lit(0),
        lambda acc, i: acc + F.length(gaps[i]) + F.length(matches[i]),
    )
    return [
        match_index.alias("number"),
        F.length(matches[match_index]).alias("length"),
        stride.alias("stride"),
    ]
