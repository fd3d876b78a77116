"""Data profiling and data quality checks. Non-finite numbers must already have been replaced with null."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saletide.columns import PRICE_COLUMNS
from saletide.functions.numbers import clamp, zero_if_null
from saletide.functions.records import is_discounted
from saletide.functions.text import join_matching_names
from saletide.operators.cleaning import MAX_PRICE, implied_discount_pct
from saletide.operators.quantiles import (
    column_value_counts,
    group_column_distributions,
    mean,
    quantile,
    sample_stddev,
)
from saletide.operators.ranking import top_per_key
from saletide.operators.reshape import aggregate_to_rows
from saletide.operators.skew import repartition_if_large, skew_join_lookup
from saletide.workspace import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# 2**14 HyperLogLog registers give distinct counts a relative standard error of 0.8 percent.
_SKETCH_BITS = 14


def _is_incomplete() -> Column:
    return F.greatest(*[F.col(name).isNull() for name in PRICE_COLUMNS])


def history_overview(history: DataFrame) -> DataFrame:
    """Return a one-row summary of the history's size, coverage, incomplete rows and redundant duplicates."""
    # Nearly all rows are distinct, so map-side aggregation would hold a whole input split in memory for no gain.
    row_counts = (
        repartition_if_large(history, history.count(), *PRICE_COLUMNS)
        .groupBy(*PRICE_COLUMNS)
        .count()
    )
    listing_stats = row_counts.groupBy("app_id", "game_title", "shop_name").agg(
        F.sum("count").alias("n_rows"),
        F.min("record_date").alias("first_date"),
        F.max("record_date").alias("last_date"),
        F.sum(F.when(_is_incomplete(), F.col("count"))).alias("incomplete_rows"),
        F.sum(F.col("count") - 1).alias("surplus_rows"),
    )
    return listing_stats.agg(
        zero_if_null(F.sum("n_rows")).alias("n_rows"),
        F.count_distinct("app_id").alias("n_games"),
        F.count_distinct("game_title").alias("n_titles"),
        F.count_distinct("shop_name").alias("n_shops"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        zero_if_null(F.sum("incomplete_rows")).alias("incomplete_rows"),
        zero_if_null(F.sum("surplus_rows")).alias("surplus_rows"),
    )


def find_duplicate_rows(history: DataFrame) -> DataFrame:
    """Return all rows of each duplicate group, with the group's ``first_seq`` and ``group_size``."""
    dedup_key = F.struct(*PRICE_COLUMNS).alias("_content")
    groups = history.groupBy(*PRICE_COLUMNS).agg(
        F.min("seq").alias("first_seq"), F.count("*").alias("group_size")
    )
    duplicate_groups = groups.filter(F.col("group_size") > 1).select(
        dedup_key, "first_seq", "group_size"
    )
    duplicates = skew_join_lookup(
        history.select("seq", dedup_key), duplicate_groups, ["_content"], "inner"
    )
    return duplicates.select(
        "seq",
        "_content.*",
        "first_seq",
        "group_size",
        (F.col("seq") != F.col("first_seq")).alias("is_surplus"),
    )


def find_incomplete_rows(history: DataFrame) -> DataFrame:
    """Return the rows with missing values, adding the count and names of their null columns."""
    null_checks = {name: F.col(name).isNull() for name in PRICE_COLUMNS}
    return history.filter(_is_incomplete()).withColumns(
        {
            "missing_count": sum(
                is_null.cast("int") for is_null in null_checks.values()
            ),
            "missing_columns": join_matching_names(null_checks),
        }
    )


def quality_checks(history: DataFrame, max_price: int = MAX_PRICE) -> DataFrame:
    """Return one row with the price ranges and the number of rows that fail each check."""
    price = F.col("price")
    regular_price = F.col("regular_price")
    return history.agg(
        F.count("*").alias("n_rows"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.min(regular_price).alias("min_regular_price"),
        F.max(regular_price).alias("max_regular_price"),
        F.count_if(price > max_price).alias(f"price_above_{max_price}"),
        F.count_if(regular_price > max_price).alias(f"regular_above_{max_price}"),
        F.count_if(regular_price < price).alias("regular_below_price"),
        F.count_if(F.col("sales_percentage") != implied_discount_pct()).alias(
            "discount_mismatches"
        ),
        F.count_if(~F.col("app_id").rlike(r"\A-?\d+(\.\d+)?\z")).alias(
            "non_numeric_ids"
        ),
        F.count_if(F.col("game_title").isNull()).alias("null_titles"),
    )


def coverage_by_shop(labelled: DataFrame, primary_shop_id: str) -> DataFrame:
    """Summarize next-sale label coverage and label means for the primary shop and for all other shops combined."""
    days_until_sale = F.col("days_until_next_sale")
    is_on_sale = is_discounted().eqNullSafe(True)
    is_primary = F.col("shop_id") == primary_shop_id
    return aggregate_to_rows(
        labelled,
        [
            {
                "shop_group": F.lit(name),
                "n_rows": F.count_if(in_group),
                "labelled_rows": F.count_if(in_group & days_until_sale.isNotNull()),
                "on_sale_rows": F.count_if(in_group & is_on_sale),
                "off_sale_rows": F.count_if(in_group & ~is_on_sale),
                "zero_day_rows": F.count_if(in_group & (days_until_sale == 0)),
                "row_share": F.try_divide(F.count_if(in_group), F.count("*")),
                "mean_days": F.avg(F.when(in_group, days_until_sale)),
                "mean_pct": F.avg(F.when(in_group, F.col("next_sale_pct"))),
            }
            for name, in_group in (("primary", is_primary), ("other", ~is_primary))
        ],
    )


def _normalize_negative_zero(name: str, data_type: str) -> Column:
    """Normalize -0.0 to 0.0 by adding 0, so that equal numbers have the same representation."""
    return F.col(name) + 0.0 if data_type in ("double", "float") else F.col(name)


def column_profile(rows: DataFrame, max_values: int = 20) -> DataFrame:
    """Return exact null and distinct counts per column, and the values of low-cardinality string columns."""
    str_df = rows.select(
        [
            _normalize_negative_zero(col, dtype).cast("string").alias(col)
            for col, dtype in rows.dtypes
        ]
    )
    counts = (
        str_df.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    totals = counts.groupBy("column_name").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.count("*").alias("distinct_with_null"),
    )
    first_values = top_per_key(
        counts, ["column_name"], ["value", "count"], max_values, "_rank"
    )
    samples = first_values.groupBy("column_name").agg(
        F.sort_array(F.collect_list("value")).alias("few_values")
    )
    profile = (
        _column_names(rows)
        .join(totals, "column_name", "left")
        .join(samples, "column_name", "left")
        .fillna(0)
    )
    is_string = F.col("column_name").isin(
        [col for col, dtype in rows.dtypes if dtype == "string"]
    )
    is_categorical = is_string & (F.col("distinct_with_null") <= max_values)
    # The profile has only one row per column, so an unpartitioned window is safe.
    return profile.select(
        "column_name",
        "null_count",
        F.try_divide(100 * F.col("null_count"), F.col("n_rows")).alias("null_pct"),
        "distinct_count",
        "distinct_with_null",
        F.row_number()
        .over(Window.orderBy(F.desc("null_count"), "column_name"))
        .alias("missing_rank"),
        F.when(is_categorical, F.coalesce(F.col("few_values"), F.array())).alias(
            "few_values"
        ),
    )


def _column_names(rows: DataFrame) -> DataFrame:
    return rows.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(rows.columns)).alias("column_name")
    )


def approx_distinct(value: Column) -> Column:
    """Return an aggregate that estimates the distinct non-null count with a mergeable, fixed-size HLL sketch."""
    value_hash = F.when(value.isNotNull(), F.xxhash64(value))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, _SKETCH_BITS))


def approx_column_profile(rows: DataFrame) -> DataFrame:
    """Return exact null counts and approximate distinct counts per column, in one pass that shuffles only sketches."""
    return aggregate_to_rows(
        rows,
        [
            {
                "column_name": F.lit(name),
                "null_count": F.count_if(F.col(name).isNull()),
                "approx_distinct": approx_distinct(
                    _normalize_negative_zero(name, dtype)
                ),
            }
            for name, dtype in rows.dtypes
        ],
    )


def approx_shop_profile(records: DataFrame) -> DataFrame:
    """Return each shop's exact record and price counts, and its approximate game count and price quantiles."""
    probabilities = {**QUARTILES, "q99": 0.99}
    price_quantiles = F.percentile_approx("price", list(probabilities.values()), 1000)
    return records.groupBy("shop_id").agg(
        F.count("*").alias("n_records"),
        F.count("price").alias("n_prices"),
        approx_distinct(F.col("app_id")).alias("approx_games"),
        *[
            price_quantiles[index].alias(f"price_{name}")
            for index, name in enumerate(probabilities)
        ],
    )


def describe(rows: DataFrame) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles per column of a numeric table."""
    stats = group_column_distributions(materialize(column_value_counts(rows))).agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("count"))).alias("n_values"),
        mean().alias("mean_value"),
        sample_stddev().alias("std_value"),
        F.min("value").alias("min_value"),
        *[quantile(probability).alias(name) for name, probability in QUARTILES.items()],
        F.max("value").alias("max_value"),
    )
    return (
        _column_names(rows).join(stats, "column_name", "left").fillna({"n_values": 0})
    )


def histograms(
    counts: DataFrame, bins: int, up_to_share: float | None = None
) -> DataFrame:
    """Build an equal-width histogram per column from ``column_value_counts`` output, including empty bins.

    If ``up_to_share`` is set, values above that exact quantile are excluded, so that outliers don't force
    all other values into the first bin. Every broadcast table has only one row per column.
    """
    counts = materialize(counts.filter(F.col("value").isNotNull()))
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    if up_to_share is not None:
        cutoffs = group_column_distributions(counts).agg(
            quantile(up_to_share).alias("cutoff")
        )
        counts = counts.join(F.broadcast(cutoffs), "column_name").filter(
            value <= F.col("cutoff")
        )
    ranges = counts.groupBy("column_name").agg(
        F.min(value).alias("low"), F.max(value).alias("high")
    )
    bin_no = F.least(
        zero_if_null(F.floor(F.try_divide(bins * (value - low), high - low))),
        F.lit(bins - 1),
    )
    bin_counts = (
        counts.join(F.broadcast(ranges), "column_name")
        .groupBy("column_name", bin_no.cast("int").alias("bin_no"))
        .agg(F.sum("count").alias("n_values"))
    )
    all_bins = ranges.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return all_bins.join(bin_counts, ["column_name", "bin_no"], "left").select(
        "column_name",
        "bin_no",
        (low + (high - low) * F.col("bin_no") / bins).alias("bin_low"),
        (low + (high - low) * (F.col("bin_no") + 1) / bins).alias("bin_high"),
        zero_if_null(F.col("n_values")).alias("n_values"),
    )


def correlations(rows: DataFrame) -> DataFrame:
    """Return the Pearson correlation of each ordered column pair of a numeric table, using pairwise-complete rows."""

    def build_pair_aggregates(column_a: str, column_b: str) -> dict[str, Column]:
        x, y = sorted((column_a, column_b))
        denominator = F.sqrt(F.regr_sxx(y, x)) * F.sqrt(F.regr_syy(y, x))
        coefficient = (
            F.lit(1.0)
            if x == y
            else clamp(F.try_divide(F.regr_sxy(y, x), denominator), -1.0, 1.0)
        )
        return {
            "column_a": F.lit(column_a),
            "column_b": F.lit(column_b),
            "n_pairs": F.regr_count(y, x),
            "correlation": F.when(denominator > 0, coefficient),
        }

    return aggregate_to_rows(
        rows, [build_pair_aggregates(*pair) for pair in product(rows.columns, repeat=2)]
    )
