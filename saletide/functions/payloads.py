"""Lenient parsing of JSON responses whose schema varies between calls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from saletide.functions.arrays import bind_once
from saletide.functions.numbers import parse_number

_END_SENTINEL = "end of body"


def parse_json_body(body: Column) -> Column:
    """Parse a response body as a variant. Return null unless the entire text is a single JSON value."""
    # The parser stops after the first value, so append a sentinel to detect trailing content.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(f',"{_END_SENTINEL}"]'))
    )
    return bind_once(
        wrapped,
        lambda pair: F.when(
            extract_text(pair, "$[1]") == _END_SENTINEL, extract_value(pair, "$[0]")
        ),
    )


def extract_value(value: Column, path: str) -> Column:
    """Return the variant at a JSON path, or null if the path is missing."""
    return F.try_variant_get(value, path, "variant")


def extract_text(value: Column, *paths: str) -> Column:
    """Return the first non-null value at the given paths, as a string."""
    return F.coalesce(*[F.try_variant_get(value, path, "string") for path in paths])


def extract_number(value: Column, *paths: str) -> Column:
    """Return the first finite number at the given paths, whether quoted or unquoted."""
    return F.coalesce(*[parse_number(extract_text(value, path)) for path in paths])


def extract_typed_value(value: Column, path: str, json_type: str) -> Column:
    """Return the value at a path if its type is exactly ``json_type`` (``boolean`` or ``string``), else null."""
    has_type = F.schema_of_variant(extract_value(value, path)) == json_type.upper()
    return F.when(has_type, F.try_variant_get(value, path, json_type))


def _extract_object(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, "map<string,variant>")


def extract_items(body: Column) -> Column:
    """Return a parsed response's items, from its root array or its ``data``, ``results`` or ``history`` field."""

    def extract_array(path: str) -> Column:
        return F.try_variant_get(body, path, "array<variant>")

    return F.coalesce(
        extract_array("$"),
        extract_array("$.data"),
        F.when(
            _extract_object(body, "$.data").isNotNull(),
            F.array(extract_value(body, "$.data")),
        ),
        extract_array("$.results"),
        extract_array("$.history"),
        F.array().cast("array<variant>"),
    )


def extract_first_object(items: Column) -> Column:
    """Return the first item if it is a non-empty object, else null."""
    first_item = F.get(items, 0)
    return F.when(F.size(_extract_object(first_item, "$")) > 0, first_item)
