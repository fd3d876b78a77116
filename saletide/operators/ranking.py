"""Deduplication by key and top-N selection. Every operator reduces its input before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_fn: Callable
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    deduplicated = rows.groupBy(*keys).agg(
        agg_fn(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*rows.columns)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. Null keys are treated as equal."""
    return _deduplicate_by_key(rows, keys, order, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``. Null keys are treated as equal."""
    return _deduplicate_by_key(rows, keys, order, F.max_by)


def top_rows(
    rows: DataFrame, order: Sequence[str | Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with a 1-based rank in a leading ``rank_col`` column."""
    # Each task keeps only its local top N, and the unpartitioned window below sees at most ``n`` rows.
    top_n = rows.orderBy(*order).limit(n)
    return top_n.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*"
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with a 1-based rank in ``rank_col``."""
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= n)
