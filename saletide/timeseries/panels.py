"""Weekly discount panels that align a game's shops, or all games, to a common calendar.

A panel has one row per series, with an array of weekly values starting at ``first_week``. Records are
averaged by week first, so array length is bounded by the number of calendar weeks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saletide.columns import SERIES_KEYS
from saletide.functions.arrays import array_mean, sum_squared_deviations
from saletide.functions.dates import week_end, week_index
from saletide.functions.numbers import zero_if_null
from saletide.functions.records import is_from_shop
from saletide.operators.ranking import top_per_key
from saletide.operators.skew import repartition_for_compute
from saletide.settings import PRIMARY_SHOP
from saletide.workspace import materialize

# Weekly means of equal discounts can differ by rounding error, so treat a standard deviation below this as zero.
_MIN_STDDEV = 1e-9


def _aggregate_observed_weeks(records: DataFrame, *key_cols: str) -> DataFrame:
    """Aggregate records into one row per key, with a sorted ``observed`` array of weekly counts and mean discounts."""
    weekly_stats = records.groupBy(
        *key_cols, week_index(F.col("record_date")).alias("week")
    ).agg(F.count("*").alias("n_records"), F.avg("sales_percentage").alias("discount"))
    return (
        repartition_for_compute(weekly_stats, "app_id")
        .groupBy(*key_cols)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("week", "n_records", "discount"))
            ).alias("observed"),
            F.min("week").alias("own_first_week"),
            F.max("week").alias("own_last_week"),
            F.sum("n_records").alias("own_records"),
        )
    )


def _fill_missing_weeks(field: str, carry_forward: bool) -> Column:
    """Expand an ``observed`` field to span ``first_week`` to ``last_week``; gaps are 0 unless forward-filled."""
    observed = F.col("observed")

    def fill_gap(observation: Column, index: Column) -> Column:
        gap_weeks = (
            F.coalesce(F.get(observed, index + 1)["week"], F.col("last_week") + 1)
            - observation["week"]
            - 1
        )
        return F.concat(
            F.array(observation[field]),
            F.array_repeat(
                observation[field] if carry_forward else F.lit(0), gap_weeks
            ),
        )

    leading_zeros = F.array_repeat(
        F.lit(0), F.col("own_first_week") - F.col("first_week")
    )
    return F.concat(leading_zeros, F.flatten(F.transform(observed, fill_gap)))


def _filter_valid_discounts(records: DataFrame) -> DataFrame:
    return records.filter(F.col("sales_percentage").between(-100, 100))


def _filter_valid_shop_records(records: DataFrame) -> DataFrame:
    return _filter_valid_discounts(records).filter(F.col("shop_id").isNotNull())


def explode_weeks(
    panel: DataFrame, passthrough_cols: list[str], array_cols: list[str]
) -> DataFrame:
    """Explode a panel to one row per series and week, with ``passthrough_cols``, ``week_end`` and the array values."""
    weekly_rows = panel.select(
        *passthrough_cols,
        "first_week",
        F.posexplode(F.arrays_zip(*array_cols)).alias("_index", "_week"),
    )
    return weekly_rows.select(
        *passthrough_cols,
        week_end(F.col("first_week") + F.col("_index")).alias("week_end"),
        "_week.*",
    )


def build_shop_panel(records: DataFrame) -> DataFrame:
    """Build ``n_records`` and forward-filled mean ``discount`` arrays per game and shop, spanning the game's weeks."""
    game_window = Window.partitionBy("app_id")
    shops = _aggregate_observed_weeks(
        _filter_valid_shop_records(records), *SERIES_KEYS
    ).withColumns(
        {
            "first_week": F.min("own_first_week").over(game_window),
            "last_week": F.max("own_last_week").over(game_window),
            "n_shops": F.count("*").over(game_window),
            "game_records": F.sum("own_records").over(game_window),
        }
    )
    return shops.select(
        *SERIES_KEYS,
        "first_week",
        "n_shops",
        "game_records",
        _fill_missing_weeks("n_records", carry_forward=False).alias("n_records"),
        _fill_missing_weeks("discount", carry_forward=True).alias("discount"),
    )


def cross_shop_members(
    records: DataFrame,
    min_shops: int = 3,
    min_records: int = 200,
    shops_per_game: int = 3,
) -> DataFrame:
    """Return the ``build_shop_panel`` rows with the highest discount variance per game with enough shops and records.

    If no game qualifies, fall back to the game with the most records, provided it has at least two shops.
    """
    has_enough_data = (F.col("n_shops") >= min_shops) & (
        F.col("game_records") >= min_records
    )
    app_with_most_records = F.min(F.struct(-F.col("game_records"), "app_id"))["app_id"]
    shop_counts = _filter_valid_shop_records(records).groupBy(*SERIES_KEYS).count()
    game_counts = shop_counts.groupBy("app_id").agg(
        F.count("*").alias("n_shops"), F.sum("count").alias("game_records")
    )
    any_eligible, fallback_app_id = game_counts.agg(
        F.bool_or(has_enough_data), app_with_most_records
    ).first()
    panel = build_shop_panel(records)
    eligible_shops = panel.filter(
        has_enough_data
        if any_eligible
        else (F.col("app_id") == F.lit(fallback_app_id)) & (F.col("n_shops") >= 2)
    )
    n_weeks = F.size("discount").cast("long")
    variance = zero_if_null(
        F.try_divide(sum_squared_deviations(F.col("discount")), n_weeks - 1)
    )
    shop_variances = eligible_shops.withColumns(
        {"n_weeks": n_weeks, "discount_variance": variance}
    )
    order_by = [F.round("discount_variance", 6).desc(), "shop_id"]
    return top_per_key(
        shop_variances, ["app_id"], order_by, shops_per_game, "variance_rank"
    )


def build_game_panel(records: DataFrame, primary_shop: str = PRIMARY_SHOP) -> DataFrame:
    """Build primary-shop ``discount`` and ``z_score`` arrays per eligible game, spanning all weeks in the table.

    A game needs two years of history and five discounted weeks. If fewer than three games qualify, skip the forward
    fill and require only three discounted weeks. If the primary shop has no valid records, use all shops.
    """
    valid_records = _filter_valid_discounts(records)
    primary_records = valid_records.filter(is_from_shop(primary_shop))
    games = materialize(
        _aggregate_observed_weeks(
            valid_records if primary_records.isEmpty() else primary_records, "app_id"
        )
    )
    first_week, last_week = games.agg(
        F.min("own_first_week"), F.max("own_last_week")
    ).first()
    games_with_bounds = games.withColumns(
        {"first_week": F.lit(first_week or 0), "last_week": F.lit(last_week or 0)}
    )

    def build_filtered_panel(
        min_weeks: int, min_sale_weeks: int, carry_forward: bool
    ) -> DataFrame:
        eligible_games = games_with_bounds.filter(
            F.col("last_week") - F.col("own_first_week") + 1 >= min_weeks
        )
        filled_panel = eligible_games.select(
            "app_id",
            "first_week",
            _fill_missing_weeks("discount", carry_forward).alias("discount"),
        )
        return filled_panel.filter(
            F.size(F.filter("discount", lambda discount: discount > 0))
            >= min_sale_weeks
        )

    panel = build_filtered_panel(104, 5, carry_forward=True)
    if len(panel.select("app_id").take(3)) < 3:
        panel = build_filtered_panel(0, 3, carry_forward=False)
    return standardize(panel, "discount", "z_score")


def standardize(panel: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add a z-score array using each series' mean and population standard deviation; constant series get zeros."""
    weekly_values = F.col(input_col)
    mean = F.col("_mean")
    stddev = F.col("_deviation")
    panel_with_stats = panel.withColumns(
        {
            "_mean": array_mean(weekly_values),
            "_deviation": F.sqrt(
                sum_squared_deviations(weekly_values) / F.size(weekly_values)
            ),
        }
    )
    has_variance = stddev > _MIN_STDDEV
    z_scores = F.transform(
        weekly_values,
        lambda value: F.when(has_variance, (value - mean) / stddev).otherwise(0.0),
    )
    return panel_with_stats.select(*panel.columns, z_scores.alias(output_col))
