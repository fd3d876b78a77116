"""Predicates on price history records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from saletide.functions.text import equals_ignoring_case


def is_discounted() -> Column:
    """Check whether the record has a discount. Return null if ``sales_percentage`` is null."""
    return F.col("sales_percentage") > 0


def is_from_shop(name: str) -> Column:
    """Check whether ``shop_name`` matches the given name, ignoring case. Return false if ``shop_name`` is null."""
    return F.col("shop_name").isNotNull() & equals_ignoring_case(
        F.col("shop_name"), name
    )
