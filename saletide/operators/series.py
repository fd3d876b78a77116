"""Per-series statistics and per-record window features. A series is the price history of one game in one shop.

The feature functions take a ``Timelines`` window and return column expressions, so any combination of them
can be computed with a single shuffle.
"""

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from saletide.columns import SERIES_KEYS, TIME_ORDER_COLUMNS
from saletide.functions.arrays import array_sum
from saletide.functions.numbers import (
    as_flag,
    finite_or_null,
    zero_if_null,
    range_position,
)
from saletide.functions.records import is_discounted
from saletide.operators.quantiles import (
    group_distributions,
    mean,
    quantile,
    sample_stddev,
    value_counts,
)
from saletide.operators.ranking import top_per_key
from saletide.operators.skew import HotKeys
from saletide.operators.timelines import POSITION, Timelines

PRICE_STATS = (
    "price_min",
    "price_max",
    "price_mean",
    "price_median",
    "price_std",
    "price_q25",
    "price_q75",
)
ROLLING_WINDOW_SIZES = (7, 30)
SALE_LAGS = (1, 2, 3)
LAST_SALE_COLUMNS = (
    "last_sale_date",
    "last_sale_pct",
    "days_since_sale_record",
    "inter_sale_days",
    *(f"sale_pct_lag{lag}" for lag in SALE_LAGS),
)


def filter_series_rows(rows: DataFrame) -> DataFrame:
    """Keep the rows that belong to a series: those with a non-null shop id and record date."""
    return rows.filter(F.col("shop_id").isNotNull() & F.col("record_date").isNotNull())


def _get_boundary_sales(rows: DataFrame, piece: WindowSpec) -> DataFrame:
    """Return the boundary records that other pieces of a hot series may depend on.

    Each record needs the first sale on a later date and the last four sales up to its own date. In
    another piece, those can only fall on that piece's first two or last four sale dates.
    """
    lookback = max(SALE_LAGS) + 1
    sales = rows.filter(is_discounted())
    day_keys = [*SERIES_KEYS, "record_date"]
    candidates = top_per_key(sales, day_keys, ["seq"], 1, "_rank").union(
        top_per_key(sales, day_keys, [F.desc("seq")], lookback, "_rank")
    )
    rank_asc, rank_desc = (
        F.dense_rank().over(piece.orderBy(order("record_date")))
        for order in (F.asc, F.desc)
    )
    boundary_sales = candidates.withColumn(
        "_at_edge", (rank_asc <= 2) | (rank_desc <= lookback)
    ).filter("_at_edge")
    return (
        boundary_sales.select(*rows.columns)
        .union(rows.filter(F.col(POSITION) == 1))
        .distinct()
    )


def series_timelines(
    records: DataFrame, hot_keys: HotKeys, with_sales: bool = True
) -> Timelines:
    """Build timelines for the features below. Features that look up a sale require ``with_sales``."""
    boundary_fn = _get_boundary_sales if with_sales else None
    return Timelines.of(
        records,
        hot_keys,
        TIME_ORDER_COLUMNS,
        before=max(ROLLING_WINDOW_SIZES) - 1,
        after=1,
        landmarks=boundary_fn,
    )


def series_stats(records: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return each series' date range, price distribution, first date at its lowest price and last sale date."""
    price_counts = value_counts(
        records,
        SERIES_KEYS,
        "price",
        F.min("record_date").alias("first_date"),
        F.max("record_date").alias("last_date"),
        F.max(F.when(is_discounted(), F.col("record_date"))).alias("final_sale_date"),
    )
    stats = group_distributions(price_counts, hot_keys).agg(
        F.sum("count").alias("n_records"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.datediff(F.max("last_date"), F.min("first_date")).alias("span_days"),
        F.min("value").alias("price_min"),
        F.max("value").alias("price_max"),
        mean().alias("price_mean"),
        zero_if_null(sample_stddev()).alias("price_std"),
        quantile(0.25).alias("price_q25"),
        quantile(0.5).alias("price_median"),
        quantile(0.75).alias("price_q75"),
        F.min_by("first_date", "value").alias("historical_low_date"),
        F.max("final_sale_date").alias("final_sale_date"),
    )
    return stats.withColumn(
        "game_first_date", F.min("first_date").over(Window.partitionBy("app_id"))
    )


def sale_days(records: DataFrame) -> DataFrame:
    """Return ``n_sale_records`` and the sorted distinct ``days`` since the first sale, for each series with sales."""
    days = F.sort_array(F.collect_set(F.unix_date("record_date")))
    sales = records.filter(is_discounted())
    series = sales.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("n_sale_records"), days.alias("days")
    )
    return series.withColumn(
        "days", F.transform("days", lambda day: day - F.col("days")[0])
    )


def inter_sale_stats(records: DataFrame) -> DataFrame:
    """Return the mean and sample stddev of the days between consecutive sale records, for each series with sales."""
    days = F.col("days")
    n_gaps = F.col("n_sale_records") - 1
    # Same-day gaps are 0 and contribute to neither sum. Both sums are integer-valued, so the variance is exact.
    gap_sum = F.array_max(days).cast("double")
    sum_squares = array_sum(
        F.transform(
            days,
            lambda day, index: F.pow(zero_if_null(day - F.get(days, index - 1)), 2),
        )
    )
    variance = F.when(
        n_gaps > 1,
        F.try_divide(n_gaps * sum_squares - gap_sum * gap_sum, n_gaps * (n_gaps - 1.0)),
    )
    return sale_days(records).select(
        *SERIES_KEYS,
        "n_sale_records",
        F.try_divide(gap_sum, n_gaps).alias("avg_inter_sale_days"),
        F.sqrt(variance).alias("std_inter_sale_days"),
    )


def rolling_sale_counts(records: DataFrame, days: int = 180) -> DataFrame:
    """Count sale records per series and sale date, both on that date and over a trailing window of ``days`` days."""
    per_day = (
        records.filter(is_discounted())
        .groupBy(*SERIES_KEYS, "record_date")
        .agg(F.count("*").alias("day_count"))
    )
    trailing_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(F.unix_date("record_date"))
        .rangeBetween(1 - days, 0)
    )
    return per_day.withColumn(
        f"sale_count_{days}d", F.sum("day_count").over(trailing_window)
    )


def position_features() -> dict[str, Column]:
    """Return features comparing a record's price and date to its full series. Requires the ``series_stats`` columns."""
    return {
        "price_position": range_position(
            F.col("price"), F.col("price_min"), F.col("price_max")
        ),
        "days_since_historical_low": zero_if_null(
            F.datediff("record_date", "historical_low_date")
        ),
        "days_since_first_record": F.datediff("record_date", "game_first_date"),
    }


def price_features(window: WindowSpec) -> dict[str, Column]:
    """Return price lags, rolling statistics and changes. Rolling frames are measured in records, not days."""
    price = F.col("price")
    features = {
        f"lagged_price_{lag}": F.coalesce(F.lag(price, lag).over(window), price)
        for lag in (1, 7)
    }
    for window_size in ROLLING_WINDOW_SIZES:
        frame = window.rowsBetween(1 - window_size, 0)
        features[f"price_rolling_mean_{window_size}d"] = zero_if_null(
            F.avg(price).over(frame)
        )
        features[f"price_rolling_std_{window_size}d"] = zero_if_null(
            F.stddev_samp(price).over(frame)
        )
    prev_price = F.lag(price).over(window)
    return features | {
        "price_change": zero_if_null(price - prev_price),
        "price_pct_change": zero_if_null(
            finite_or_null(F.try_divide(price - prev_price, prev_price))
        ),
        "discount_amount": F.col("regular_price") - price,
        "is_on_sale": as_flag(is_discounted()),
    }


def gap_features(window: WindowSpec) -> dict[str, Column]:
    """Return date-gap and discount features from preceding records, and the next record's values as labels."""
    date = F.col("record_date")
    discount = F.col("sales_percentage")
    prev_date = F.lag(date).over(window)
    # The three previous gaps sum to the date range of the four previous records.
    prev_four_frame = window.rowsBetween(-4, -1)
    last_sale_date = F.max(F.when(is_discounted(), date)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_date = F.min(date).over(window.rowsBetween(Window.unboundedPreceding, 0))
    return {
        "gap_days": F.datediff(date, prev_date),
        "prev_gap_days": F.datediff(prev_date, F.lag(date, 2).over(window)),
        "prev_discount": F.lag(discount).over(window),
        "prev_price": F.lag("price").over(window),
        "next_gap_days": F.datediff(F.lead(date).over(window), date),
        "next_discount": F.lead(discount).over(window),
        "avg_discount_3": F.avg(discount).over(window.rowsBetween(-3, -1)),
        "avg_gap_3": F.try_divide(
            F.datediff(prev_date, F.min(date).over(prev_four_frame)),
            F.count(date).over(prev_four_frame) - 1,
        ),
        "max_discount_5": F.max(discount).over(window.rowsBetween(-5, -1)),
        "days_since_last_sale": F.datediff(
            date, F.coalesce(last_sale_date, first_date)
        ),
    }


def _value_at_sale_offset(
    window_fn: str, column: str, offset: int, window: WindowSpec
) -> Column:
    return F.expr(
        f"{window_fn}(if(_is_sale, {column}, null), {offset}) IGNORE NULLS"
    ).over(window)


def _window_through_day(timelines: Timelines) -> WindowSpec:
    return timelines.partition.orderBy("record_date").rangeBetween(
        Window.unboundedPreceding, 0
    )


def _last_sale_steps(
    timelines: Timelines, point_in_time: bool = False
) -> list[dict[str, Column]]:
    window = timelines.window
    lag_cols = {
        "inter_sale_days": F.datediff(
            "record_date", _value_at_sale_offset("lag", "record_date", 1, window)
        ),
        **{
            f"sale_pct_lag{lag}": _value_at_sale_offset(
                "lag", "sales_percentage", lag, window
            )
            for lag in SALE_LAGS
        },
    }
    frame = (
        window.rowsBetween(Window.unboundedPreceding, 0)
        if point_in_time
        else _window_through_day(timelines)
    )
    latest = F.max(
        F.when(
            F.col("_is_sale"),
            F.struct(*TIME_ORDER_COLUMNS, "sales_percentage", *lag_cols),
        )
    ).over(frame)
    output_cols = {
        "last_sale_date": F.col("_sale.record_date"),
        "last_sale_pct": F.col("_sale.sales_percentage"),
        "days_since_sale_record": F.datediff("record_date", "_sale.record_date"),
        **{name: F.col("_sale")[name] for name in lag_cols},
    }
    return [lag_cols, {"_sale": latest}, output_cols]


def _next_sale_steps(timelines: Timelines) -> list[dict[str, Column]]:
    lead_cols = {
        "_place": F.row_number().over(timelines.window),
        "_next_day": _value_at_sale_offset("lead", "record_date", 1, timelines.window),
        "_next_pct": _value_at_sale_offset(
            "lead", "sales_percentage", 1, timelines.window
        ),
    }
    # The first sale on a later date is the one that follows the current date's last record.
    date, discount = (
        F.max_by(name, "_place").over(_window_through_day(timelines))
        for name in ("_next_day", "_next_pct")
    )
    return [
        lead_cols,
        {
            "days_until_next_sale": F.datediff(date, "record_date"),
            "next_sale_pct": discount,
        },
    ]


def _apply_steps_together(
    timelines: Timelines, *calculations: list[dict[str, Column]]
) -> Timelines:
    """Apply multi-step calculations in lockstep, so that steps at the same index share one pass."""
    timelines = timelines.with_columns({"_is_sale": is_discounted()})
    for steps in zip_longest(*calculations, fillvalue={}):
        timelines = timelines.with_columns(
            {name: column for step in steps for name, column in step.items()}
        )
    return timelines


def with_last_sale(timelines: Timelines, point_in_time: bool = False) -> Timelines:
    """As-of join each record to its series' latest sale on or before the record date, with that sale's lag features.

    With ``point_in_time``, same-day sales that arrived after the record are excluded.
    """
    return _apply_steps_together(timelines, _last_sale_steps(timelines, point_in_time))


def with_next_sale(timelines: Timelines) -> Timelines:
    """Label each record with the days until the first sale record on a later date, and that sale's discount."""
    return _apply_steps_together(timelines, _next_sale_steps(timelines))


def with_prices_and_sales(timelines: Timelines) -> Timelines:
    """Apply ``price_features``, ``with_last_sale`` and ``with_next_sale`` using one sort and two passes."""
    price_steps = [price_features(timelines.window)]
    return _apply_steps_together(
        timelines, price_steps, _last_sale_steps(timelines), _next_sale_steps(timelines)
    )


def next_sale_record_labels(records: DataFrame) -> DataFrame:
    """Add the ``with_next_sale`` label columns to the records."""
    labelled = with_next_sale(
        series_timelines(records, HotKeys.find(records, SERIES_KEYS))
    ).finish()
    return labelled.select(*records.columns, "days_until_next_sale", "next_sale_pct")


def point_in_time_stats(
    records: DataFrame, hot_keys: HotKeys, **extra_sums: Column
) -> DataFrame:
    """Add the series' price statistics and the running totals of ``extra_sums`` as of each record."""
    price = F.col("price")
    timelines = Timelines.of(records, hot_keys, TIME_ORDER_COLUMNS)
    if hot_keys:
        first_price = F.min(
            F.when(price.isNotNull(), F.struct(*TIME_ORDER_COLUMNS, "price"))
        )["price"]
        timelines = timelines.attach(
            records.groupBy(*SERIES_KEYS).agg(first_price.alias("_first_price"))
        )
    else:
        frame = timelines.window.rowsBetween(Window.unboundedPreceding, 0)
        timelines = timelines.with_columns(
            {"_first_price": F.first(price, ignorenulls=True).over(frame)}
        )
    # Sums of deltas from the first price can be merged across pieces, and are exactly 0 while the price is constant.
    delta = price - F.col("_first_price")
    sale_date = F.when(is_discounted(), F.col("record_date"))
    running_stats = timelines.running(
        {
            "_low": (
                "min",
                F.when(price.isNotNull(), F.struct("price", "record_date")),
            ),
            "_high": ("max", price),
            "_prices": ("sum", price.isNotNull().cast("int")),
            "_moves": ("sum", delta),
            "_squares": ("sum", delta * delta),
            "_sales": ("sum", as_flag(is_discounted())),
            "_first_sale": ("min", sale_date),
            "_last_sale": ("max", sale_date),
            **{name: ("sum", value) for name, value in extra_sums.items()},
        }
    )
    mean_delta = F.try_divide("_moves", "_prices")
    variance = F.try_divide(
        F.col("_squares") - F.col("_moves") * mean_delta, F.col("_prices") - 1
    )
    return running_stats.select(
        *records.columns,
        *extra_sums,
        F.col("_low.price").alias("price_min"),
        F.col("_high").alias("price_max"),
        (F.col("_first_price") + mean_delta).alias("price_mean"),
        F.sqrt(F.greatest(variance, F.lit(0.0))).alias("price_std"),
        range_position(price, F.col("_low.price"), F.col("_high")).alias(
            "price_position"
        ),
        zero_if_null(F.datediff("record_date", "_low.record_date")).alias(
            "days_since_historical_low"
        ),
        F.try_divide(
            F.datediff("_last_sale", "_first_sale"), F.col("_sales") - 1
        ).alias("avg_inter_sale_days"),
    )


def with_durations_and_lows(rows: DataFrame, arrival_cols: Sequence[str]) -> DataFrame:
    """Add each discount's duration and a flag for whether the price is the game's lowest across all shops.

    Works on uncleaned rows, partitioned by ``game_key`` and ``shop_key``. Null dates sort last, and
    ``arrival_cols`` break ties within a date.
    """
    keys = ["game_key", "shop_key"]
    shop_lows = rows.groupBy(*keys).agg(F.min("price").alias("_low"))
    game_lows = shop_lows.withColumn(
        "_low", F.min("_low").over(Window.partitionBy("game_key"))
    )
    order = [F.asc_nulls_last("record_date"), *arrival_cols]
    timelines = Timelines.of(rows, HotKeys.find(rows, keys), order, after=1).attach(
        game_lows
    )
    days_until_next = F.datediff(
        F.lead("record_date").over(timelines.window), "record_date"
    )
    new_cols = {
        "sales_duration_days": F.when(
            F.col("sales_percentage") != 0, days_until_next
        ).otherwise(0),
        "is_historical_low": (F.col("price") == F.col("_low")).eqNullSafe(True),
    }
    return timelines.with_columns(new_cols).finish().select(*rows.columns, *new_cols)
