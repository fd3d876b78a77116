"""Build daily prices and sale episodes per game, and the daily feature table used to train the sale models.

Records are first aggregated by game and day. After that a game has at most one row per calendar day,
regardless of its record count, so per-game window partitions are always small. As much as possible is computed
per price change, before the changes are exploded into daily rows.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from saletide.functions.arrays import alias_columns
from saletide.functions.calendar import (
    MONTH_AND_WEEK_CYCLES,
    SALE_SEASONS,
    calendar_features,
)
from saletide.functions.numbers import as_flag, zero_if_null
from saletide.functions.records import is_from_shop
from saletide.operators.skew import repartition_for_compute, compute_task_count
from saletide.session import choose_partition_count
from saletide.settings import PRIMARY_SHOP
from saletide.workspace import materialize

GRID_COLUMNS = (
    "app_id",
    "grid_date",
    "game_title",
    "price",
    "regular_price",
    "discount_percentage",
    "is_on_sale",
)
DAILY_CALENDAR = (*MONTH_AND_WEEK_CYCLES, *SALE_SEASONS)
DAILY_FEATURES = (
    *DAILY_CALENDAR,
    "price_lag_1",
    "price_lag_7",
    "price_lag_14",
    "price_momentum_7",
    "rolling_price_mean_7",
    "rolling_price_std_7",
    "rolling_price_mean_30",
    "rolling_price_std_30",
    "days_since_last_sale",
    "avg_sale_duration",
)
DAILY_LABELS = ("days_to_next_sale", "target_duration_days", "target_discount_pct")

_DAILY_COLUMNS = (*GRID_COLUMNS, *DAILY_FEATURES, *DAILY_LABELS, "span_start")
_PRICE_LAGS = (1, 7, 14)
_ROLLING_DAYS = (7, 30)
_LOOKBACK_DAYS = max(_ROLLING_DAYS) - 1
# Daily rows are narrow and sorted at most once, so a task can handle this many times the rows of a window task.
_DAYS_PER_ROW = 4


def best_offer_aggregates(discount_column: str = "sales_percentage") -> list[Column]:
    """Return independent aggregates for a day's minimum price, maximum regular price and maximum discount."""
    return [
        F.min("price").alias("price"),
        F.max("regular_price").alias("regular_price"),
        F.max(discount_column).alias("discount_percentage"),
    ]


def group_by_game_day(
    records: DataFrame, primary_shop: str = PRIMARY_SHOP
) -> GroupedData:
    """Group records by game and day, separating the primary shop from all other shops."""
    return records.groupBy(
        "app_id", is_from_shop(primary_shop).alias("is_primary"), "record_date"
    )


def _game_window() -> WindowSpec:
    return Window.partitionBy("app_id").orderBy("day_no")


def _full_game_window() -> WindowSpec:
    return _game_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _forward_fill(column_name: str) -> Column:
    return F.last(column_name, ignorenulls=True).over(
        _game_window().rowsBetween(Window.unboundedPreceding, 0)
    )


def discount_spans(daily_offers: DataFrame) -> DataFrame:
    """Convert offers aggregated with ``group_by_game_day`` into constant-discount spans, ``start_date`` to ``end_date``.

    Each game uses the primary shop's offers if there are any, otherwise those of all shops. ``episode_no`` is the
    running count of sales started.
    """
    offers = repartition_for_compute(daily_offers, "app_id").withColumnRenamed(
        "record_date", "start_date"
    )
    offers = offers.withColumn("day_no", F.unix_date("start_date"))
    flagged_offers = offers.withColumn(
        "_has_primary", F.max("is_primary").over(_full_game_window())
    )
    discount = zero_if_null(_forward_fill("discount_percentage"))
    next_start = F.lead("start_date").over(_game_window())
    spans = flagged_offers.filter(
        F.col("is_primary") == F.col("_has_primary")
    ).withColumns(
        {
            "end_date": F.coalesce(F.date_sub(next_start, 1), F.col("start_date")),
            "is_last": next_start.isNull(),
            "discount_percentage": discount,
            "is_on_sale": as_flag(discount > 0),
        }
    )
    is_sale_start = F.col("is_on_sale") > F.lag("is_on_sale", 1, 0).over(_game_window())
    running_sale_count = F.count_if("begins_sale").over(
        _game_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    flagged_spans = spans.drop("_has_primary").withColumn("begins_sale", is_sale_start)
    return flagged_spans.withColumn("episode_no", running_sale_count.cast("int"))


def price_spans(
    records: DataFrame, primary_shop: str = PRIMARY_SHOP, point_in_time: bool = False
) -> DataFrame:
    """Build ``discount_spans`` with each game's first title and forward-filled prices.

    A game's first regular price is also backfilled to earlier days, unless ``point_in_time`` is set.
    """
    regular_price = _forward_fill("regular_price")
    if not point_in_time:
        regular_price = F.coalesce(
            regular_price,
            F.first("regular_price", ignorenulls=True).over(_full_game_window()),
        )
    daily_offers = group_by_game_day(records, primary_shop).agg(
        *best_offer_aggregates(), F.min_by("game_title", "seq").alias("game_title")
    )
    return discount_spans(daily_offers).withColumns(
        {
            "game_title": F.first("game_title").over(_full_game_window()),
            "price": F.coalesce(_forward_fill("price"), regular_price),
            "regular_price": regular_price,
        }
    )


def _explode_to_days(spans: DataFrame) -> DataFrame:
    offsets = F.sequence(F.lit(0), F.datediff("end_date", "start_date"))
    return spans.withColumn("_offset", F.explode(offsets)).withColumn(
        "grid_date", F.date_add("start_date", "_offset")
    )


def _span_days() -> Column:
    return F.datediff("end_date", "start_date") + 1


def materialize_spans(spans: DataFrame) -> DataFrame:
    """Materialize spans for reuse, repartitioned by game so each task generates a bounded number of daily rows."""
    materialized = materialize(spans)
    n_days = materialized.agg(zero_if_null(F.sum(_span_days()))).first()[0]
    return materialized.repartition(
        max(
            choose_partition_count(materialized),
            compute_task_count(spans.sparkSession, n_days // _DAYS_PER_ROW),
        ),
        "app_id",
    )


def join_game_attributes(daily_rows: DataFrame, games: DataFrame) -> DataFrame:
    """Join daily rows to a table with a few narrow rows per game, using a shuffle hash join to avoid a sort."""
    return daily_rows.join(games.hint("shuffle_hash"), "app_id")


def daily_grid(spans: DataFrame) -> DataFrame:
    """Return one row per game and day, from the game's first record to its last."""
    return _explode_to_days(spans).select(*GRID_COLUMNS)


def sale_episodes(spans: DataFrame) -> DataFrame:
    """Return one row per run of consecutive discounted days. ``is_open`` marks a run ongoing when the history ends."""
    return (
        spans.filter(F.col("is_on_sale") == 1)
        .groupBy("app_id", "episode_no")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum(_span_days()).cast("int").alias("duration_days"),
            F.max("discount_percentage").alias("max_discount"),
            F.bool_or("is_last").alias("is_open"),
        )
    )


def _with_episodes(spans: DataFrame) -> DataFrame:
    """Add the most recent episode's duration and discount and, as ``_next``, the first episode starting after the span."""
    episode_window = Window.partitionBy("app_id", "episode_no")
    following_window = (
        Window.partitionBy("app_id")
        .orderBy(F.desc("day_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_episode_stats = spans.withColumns(
        {
            "episode_days": F.sum(F.col("is_on_sale") * _span_days())
            .over(episode_window)
            .cast("int"),
            "episode_discount": F.max("discount_percentage").over(episode_window),
        }
    )
    episode_start = F.when(
        F.col("begins_sale"), F.struct("start_date", "episode_days", "episode_discount")
    )
    return with_episode_stats.withColumn(
        "_next", F.last(episode_start, ignorenulls=True).over(following_window)
    )


def _labels() -> dict[str, Column]:
    return {
        "days_to_next_sale": F.datediff("_next.start_date", "grid_date"),
        "target_duration_days": zero_if_null(F.col("_next.episode_days")),
        "target_discount_pct": zero_if_null(F.col("_next.episode_discount")),
    }


def is_labelled() -> Column:
    """Check whether a daily row has a known next sale."""
    return F.col("days_to_next_sale").isNotNull()


def next_sale_labels(spans: DataFrame) -> DataFrame:
    """Label each game and day with the days until the next episode, and that episode's duration and maximum discount."""
    daily_rows = _explode_to_days(_with_episodes(spans)).withColumns(_labels())
    return daily_rows.select("app_id", "grid_date", "is_on_sale", *DAILY_LABELS)


def _lookback_deviation_sums(entry: Column, days_back: Column) -> tuple[Column, Column]:
    """Sum the deviations and squared deviations from the span's price over the ``days_back`` days before the span."""
    deviation = entry["price"] - F.col("price")
    n_days = days_back - entry["days_back"]
    return (
        entry["moves"] + n_days * deviation,
        entry["squares"] + n_days * deviation * deviation,
    )


def _with_lookback(spans: DataFrame) -> DataFrame:
    """Add ``_lookback``: an array with entries for the span's first day and the 29 preceding days, newest first.

    Each entry describes the span containing that day: its price, how many ``days_back`` it ended, and the
    ``_lookback_deviation_sums`` over the days since. Daily rows derive their lags and rolling statistics by indexing
    this array, which avoids summing 30 prices per row in a sliding window.
    """

    def build_entry(
        price: Column,
        days_back: Column,
        deviation_sum: Column,
        squared_deviation_sum: Column,
    ) -> Column:
        return F.struct(
            *alias_columns(
                {
                    "price": price,
                    "days_back": days_back,
                    "moves": deviation_sum,
                    "squares": squared_deviation_sum,
                }
            )
        )

    def extend_lookback(entries: Column, span: Column) -> Column:
        days_covered = F.size(entries) - 1
        entry = build_entry(
            span["price"],
            days_covered,
            *_lookback_deviation_sums(entries[days_covered], days_covered),
        )
        return F.concat(
            entries,
            F.array_repeat(entry, F.least(span["days"], _LOOKBACK_DAYS - days_covered)),
        )

    priced_span = F.when(
        F.col("price").isNotNull(), F.struct("price", _span_days().alias("days"))
    )
    # Find the spans that ended in the last 29 days by collecting the predecessor of each span that started since.
    recent_spans = F.collect_list("_previous").over(
        _game_window().rangeBetween(1 - _LOOKBACK_DAYS, 0)
    )
    with_recent_spans = spans.withColumn(
        "_previous", F.lag(priced_span).over(_game_window())
    ).withColumn("_ended", recent_spans)
    initial_entries = F.array(
        build_entry(F.col("price"), F.lit(0), F.lit(0.0), F.lit(0.0))
    )
    # The coalesce makes the column non-nullable; otherwise Spark would evaluate it again for an inferred null filter.
    return with_recent_spans.withColumn(
        "_lookback",
        F.coalesce(
            F.aggregate(F.reverse("_ended"), initial_entries, extend_lookback),
            initial_entries,
        ),
    )


def _lagged_price(lag: int, offset: Column) -> Column:
    return F.get("_lookback", F.greatest(lag - offset, F.lit(0)))["price"]


def _with_recent_prices(daily_rows: DataFrame) -> DataFrame:
    """Add price lags and rolling means and standard deviations to daily rows that have their span's ``_lookback``."""
    lookback = F.col("_lookback")
    offset = F.col("_offset")
    n_days = F.col("_n_days")
    days_back = F.col("_days_back")
    deviation_sum = F.col("_moves")
    variance = F.try_divide(
        F.col("_squares") - deviation_sum * deviation_sum / n_days, n_days - 1
    )
    for window_size in _ROLLING_DAYS:
        daily_rows = (
            daily_rows.withColumn(
                "_n_days", F.least(offset + F.size(lookback), F.lit(window_size))
            )
            .withColumn("_days_back", F.greatest(n_days - offset - 1, F.lit(0)))
            .withColumns(
                dict(
                    zip(
                        ("_moves", "_squares"),
                        _lookback_deviation_sums(lookback[days_back], days_back),
                    )
                )
            )
            .withColumn(
                f"rolling_price_mean_{window_size}",
                F.col("price") + deviation_sum / n_days,
            )
            .withColumn(f"rolling_price_std_{window_size}", F.sqrt(variance))
        )
    return daily_rows.withColumns(
        {f"price_lag_{lag}": _lagged_price(lag, offset) for lag in _PRICE_LAGS}
    )


def _with_sale_history(spans: DataFrame, point_in_time: bool) -> DataFrame:
    """Add the last sale date before each span, the count of prior sale days and the sum of their episode durations."""
    preceding_window = _game_window().rowsBetween(Window.unboundedPreceding, -1)
    on_sale = F.col("is_on_sale")
    episode_days = F.col("episode_days").cast("long")
    if point_in_time:
        # Count all of an episode's days at the first span after it, when it is known to have ended.
        episode_ended = F.lag("is_on_sale", 1, 0).over(_game_window()) > on_sale
        counted_days = episode_ended.cast("int") * episode_days
        sum_window = _game_window().rowsBetween(Window.unboundedPreceding, 0)
    else:
        counted_days = on_sale * _span_days()
        sum_window = preceding_window
    last_sale_date = F.max(F.when(on_sale == 1, F.col("end_date"))).over(
        preceding_window
    )
    return spans.withColumn("_counted_days", counted_days).withColumns(
        {
            "_sale_days": zero_if_null(F.sum("_counted_days").over(sum_window)),
            "_sale_lengths": zero_if_null(
                F.sum(F.col("_counted_days") * episode_days).over(sum_window)
            ),
            "_own_days_count": F.lit(0) if point_in_time else on_sale,
            "_last_sale": F.coalesce(
                last_sale_date, F.min("start_date").over(_full_game_window())
            ),
        }
    )


def _has_complete_features(offset: Column) -> Column:
    """Check whether all features are defined ``offset`` days after the span's start. Requires ``_lookback``."""
    # Prices are forward-filled, so all other features are defined wherever the longest lag and the momentum are.
    return _lagged_price(max(_PRICE_LAGS), offset).isNotNull() & (
        _lagged_price(7, offset) != 0
    )


def _with_span_features(spans: DataFrame, point_in_time: bool) -> DataFrame:
    return _with_lookback(_with_sale_history(_with_episodes(spans), point_in_time))


def _with_daily_features(daily_rows: DataFrame) -> DataFrame:
    """Add daily features and labels to rows from ``_with_span_features`` that also have ``grid_date`` and ``_offset``."""
    offset = F.col("_offset")
    price_lag_7 = F.col("price_lag_7")
    follows_sale_day = (F.col("is_on_sale") == 1) & (offset > 0)
    elapsed_sale_days = (F.col("_own_days_count") * offset).cast("long")
    duration_sum = F.col("_sale_lengths") + elapsed_sale_days * F.col("episode_days")
    return _with_recent_prices(daily_rows).withColumns(
        {
            **calendar_features(F.col("grid_date"), DAILY_CALENDAR),
            "days_since_last_sale": F.when(follows_sale_day, 1).otherwise(
                F.datediff("grid_date", "_last_sale")
            ),
            "avg_sale_duration": zero_if_null(
                F.try_divide(duration_sum, F.col("_sale_days") + elapsed_sale_days)
            ),
            "price_momentum_7": F.try_divide(F.col("price") - price_lag_7, price_lag_7),
            **_labels(),
            "span_start": F.col("start_date"),
        }
    )


def daily_features(spans: DataFrame, point_in_time: bool = False) -> DataFrame:
    """Build the daily grid with 17 features and 3 labels, dropping days with an undefined feature.

    Each day is computed from its span's row alone, so daily rows need no window, sort or shuffle. They retain
    ``span_start`` so that summaries can work at span level instead of sorting daily rows.

    ``avg_sale_duration`` uses the full episode duration for each prior sale day, even if that episode is still
    ongoing. With ``point_in_time``, only completed episodes count, so no feature leaks future data.
    """
    daily_rows = _explode_to_days(_with_span_features(spans, point_in_time)).filter(
        _has_complete_features(F.col("_offset"))
    )
    return _with_daily_features(daily_rows).select(*_DAILY_COLUMNS)


def span_end_features(spans: DataFrame) -> DataFrame:
    """Return each span's last ``daily_features`` row and its row count, ``n_days``, without generating the other rows."""
    last_offset = _span_days() - 1
    max_lag = max(_PRICE_LAGS)
    offset = F.col("_offset")
    # From offset max_lag onwards every lag falls within the span, so the completeness check gives the same result.
    complete_offsets = F.filter(
        F.sequence(F.lit(0), F.least(last_offset, F.lit(max_lag))),
        _has_complete_features,
    )
    n_remaining_days = F.when(offset == max_lag, last_offset - max_lag).otherwise(0)
    span_ends = (
        _with_span_features(spans, point_in_time=False)
        .withColumn("_early", complete_offsets)
        .withColumn("_offset", F.explode(F.slice("_early", -1, 1)))
        .withColumns(
            {
                "_offset": offset + n_remaining_days,
                "n_days": (F.size("_early") + n_remaining_days).cast("long"),
            }
        )
        .withColumn("grid_date", F.date_add("start_date", "_offset"))
    )
    return _with_daily_features(span_ends).select(*_DAILY_COLUMNS, "n_days")
