"""Exact quantiles and moments, computed without collecting all of a group's values in one task.

Values are first aggregated into frequency counts. The distinct values are then ranked, with
high-cardinality groups split across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from saletide.operators.skew import HotKeys
from saletide.operators.timelines import Timelines
from saletide.workspace import materialize


def value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Count each distinct value per group, including null. Return the keys, ``value``, ``count`` and ``extra_aggs``."""
    return df.groupBy(*keys, F.col(value_col).alias("value")).agg(
        F.count("*").alias("count"), *extra_aggs
    )


def column_value_counts(df: DataFrame) -> DataFrame:
    """Return the ``value_counts`` of each column of a numeric table, keyed by ``column_name``."""
    values = F.array(*[F.col(name).cast("double") for name in df.columns])
    # Every cell is hashed and compared, so grouping by column index is faster than grouping by column name.
    counts = value_counts(
        df.select(F.posexplode(values).alias("place", "value")), ["place"], "value"
    )
    return counts.select(
        F.lit(df.columns)[F.col("place")].alias("column_name"), "value", "count"
    )


def group_distributions(counts: DataFrame, hot_keys: HotKeys) -> GroupedData:
    """Rank ``value_counts`` output and group it by ``hot_keys.keys`` for the aggregates below, which ignore nulls."""
    weight = F.when(F.col("value").isNotNull(), F.col("count"))
    window_aggs = {
        "_through": ("sum", weight),
        "_size": ("total", weight),
        "_sum": ("total", weight * F.col("value")),
    }
    return (
        Timelines.of(counts, hot_keys, ["value"])
        .running(window_aggs)
        .groupBy(*hot_keys.keys)
    )


def group_column_distributions(counts: DataFrame) -> GroupedData:
    """Apply ``group_distributions`` to ``column_value_counts`` output, which should be cheap to read twice."""
    return group_distributions(counts, HotKeys.find(counts, ["column_name"]))


def quantile(share: float) -> Column:
    """Return the linearly interpolated value at position ``share * (n - 1)`` of the n sorted values."""
    position = (F.col("_size") - 1) * share
    lower, upper = (
        F.min(F.when(F.col("_through") > fn(position), F.col("value")))
        for fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))


def mean() -> Column:
    """Return the mean. If all values are equal, return that value exactly."""
    return F.when(F.count("value") == 1, F.max("value")).otherwise(
        F.max(F.col("_sum") / F.col("_size"))
    )


def sample_stddev() -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    deviation = F.col("value") - F.col("_sum") / F.col("_size")
    sum_squares = F.when(F.count("value") == 1, 0.0).otherwise(
        F.sum(F.col("count") * deviation * deviation)
    )
    return F.sqrt(F.try_divide(sum_squares, F.max("_size") - 1))


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column, or 0 for a column with no non-null values."""
    counts = materialize(column_value_counts(df.select(*columns)))
    medians = dict(group_column_distributions(counts).agg(quantile(0.5)).collect())
    return {name: medians.get(name) or 0.0 for name in columns}
