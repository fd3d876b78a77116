"""Union tables and reshape forecasts between long (one row per sale) and wide (one row per game) formats."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saletide.functions.arrays import alias_columns


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables by column name, with each row's source table name in a leading ``label_col`` column."""
    labelled = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )


def aggregate_to_rows(
    df: DataFrame, agg_sets: Sequence[dict[str, Column]]
) -> DataFrame:
    """Compute one row per set of named aggregates in a single pass, even if the input is empty."""
    return df.agg(
        F.array(*[F.struct(*alias_columns(aggs)) for aggs in agg_sets]).alias("rows")
    ).select(F.inline("rows"))


def sales_to_wide(
    sales: DataFrame, keys: Sequence[str], value_cols: Mapping[str, str], n_sales: int
) -> DataFrame:
    """Pivot each key's first ``n_sales`` sales into ``sale_K_SUFFIX`` columns. ``value_cols`` maps suffix to column."""
    return sales.groupBy(*keys).agg(
        *[
            F.max(F.when(F.col("sale_number") == sale_number, F.col(column))).alias(
                f"sale_{sale_number}_{suffix}"
            )
            for sale_number in range(1, n_sales + 1)
            for suffix, column in value_cols.items()
        ]
    )


def sales_to_long(
    wide_df: DataFrame, keys: Sequence[str], value_cols: Mapping[str, str]
) -> DataFrame:
    """Unpivot ``sales_to_wide`` output, inferring the number of sales from the column names."""
    n_sales = sum(
        bool(re.fullmatch(r"sale_\d+_.+", name)) for name in wide_df.columns
    ) // len(value_cols)
    sale_structs = [
        F.struct(
            F.lit(sale_number).alias("sale_number"),
            *[
                F.col(f"sale_{sale_number}_{suffix}").alias(column)
                for suffix, column in value_cols.items()
            ],
        )
        for sale_number in range(1, n_sales + 1)
    ]
    return wide_df.select(*keys, F.inline(F.array(*sale_structs))).dropna(
        how="all", subset=list(value_cols.values())
    )
