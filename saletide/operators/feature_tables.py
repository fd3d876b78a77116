"""Record-level feature tables: one for the per-game baseline models and two for the pooled models."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saletide.columns import HISTORY_COLUMNS, SERIES_KEYS, TIME_ORDER_COLUMNS
from saletide.functions.calendar import (
    DAYS_TO_EVENT_FEATURES,
    MONTH_AND_WEEK_CYCLES,
    SEASONS,
    YEAR_CYCLES,
    calendar_features,
)
from saletide.functions.numbers import zero_if_null
from saletide.functions.records import is_from_shop, is_discounted
from saletide.functions.text import normalize_id
from saletide.operators import series
from saletide.operators.quantiles import column_medians
from saletide.operators.running_quantiles import running_quantiles
from saletide.operators.skew import HotKeys
from saletide.operators.timelines import Timelines
from saletide.settings import AS_OF, PRIMARY_SHOP
from saletide.workspace import materialize

RECORD_CALENDAR_FEATURES = (
    "month",
    "year",
    "quarter",
    "is_weekend",
    "is_year_end",
    "is_holiday_season",
    *SEASONS,
    *MONTH_AND_WEEK_CYCLES,
    "dayofyear_sin",
    "dayofyear_cos",
    *YEAR_CYCLES,
    *DAYS_TO_EVENT_FEATURES,
)
_RECENT_PRICE_FEATURES = (
    "lagged_price_1",
    "lagged_price_7",
    *(
        f"price_rolling_{stat}_{window_size}d"
        for window_size in series.ROLLING_WINDOW_SIZES
        for stat in ("mean", "std")
    ),
)
_PRICE_FEATURES = (
    *series.PRICE_STATS,
    "price_position",
    *_RECENT_PRICE_FEATURES,
    "price_change",
    "price_pct_change",
    "discount_amount",
    "is_on_sale",
    "days_since_historical_low",
)
_SALE_HISTORY_FEATURES = (
    "last_sale_pct",
    "inter_sale_days",
    "avg_inter_sale_days",
    "std_inter_sale_days",
    *(f"sale_pct_lag{lag}" for lag in series.SALE_LAGS),
)
_RECENT_RECORD_FEATURES = (
    "prev_discount",
    "prev_price",
    "prev_gap_days",
    "avg_discount_3",
    "avg_gap_3",
    "max_discount_5",
)
_RECORD_GAME_FEATURES = (
    "days_since_release",
    "historical_low",
    "mature_flag",
    "early_access_flag",
    "tag_count",
)

RECORD_FEATURES = (
    "regular_price",
    *RECORD_CALENDAR_FEATURES,
    *_PRICE_FEATURES,
    *_RECENT_RECORD_FEATURES,
    *_SALE_HISTORY_FEATURES,
    *_RECORD_GAME_FEATURES,
    "days_since_last_sale",
    "days_since_first_record",
)
RECORD_LABELS = ("next_gap_days", "next_discount")
# The ledger holds each game's current state, so its attributes are not point-in-time correct.
POINT_IN_TIME_FEATURES = tuple(
    name for name in RECORD_FEATURES if name not in _RECORD_GAME_FEATURES
)

_SERIES_CALENDAR_FEATURES = ("month", "quarter", "is_holiday_season", *SEASONS)
SERIES_FEATURES = (
    *_PRICE_FEATURES,
    "sales_duration_days",
    "days_since_last_sale",
    "days_since_release",
    *_SERIES_CALENDAR_FEATURES,
)

_POOLED_GAME_FEATURES = (
    "game_age_days",
    "days_tracked",
    "historical_low",
    "mature",
    "early_access",
)
POOLED_FEATURES = (
    *series.PRICE_STATS,
    "price_position",
    "regular_price",
    *_RECENT_PRICE_FEATURES,
    "days_since_historical_low",
    "days_since_release",
    "days_since_last_sale",
    *_SERIES_CALENDAR_FEATURES,
    "sales_duration_days",
    "discount_amount",
    "is_on_sale",
    "price_change",
    "price_pct_change",
    *_SALE_HISTORY_FEATURES,
    *DAYS_TO_EVENT_FEATURES,
    *YEAR_CYCLES,
    *_POOLED_GAME_FEATURES,
    "days_since_first_record",
)
POOLED_LABELS = ("days_until_next_sale", "next_sale_pct")
# Pooled features that are recomputed for the forecast date.
POOLED_CALENDAR_FEATURES = ("month", "quarter", *YEAR_CYCLES, *DAYS_TO_EVENT_FEATURES)
# Pooled features that are null before a series' first sales, or for a game missing from the ledger.
_POOLED_OPTIONAL_FEATURES = (
    "days_since_last_sale",
    *_SALE_HISTORY_FEATURES,
    *_POOLED_GAME_FEATURES,
)
# Many values repeat within a series. Zstandard compresses them at a fraction of the cost of dictionary encoding.
_POOLED_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}
# Columns that must be non-null for a record's features and labels to be complete.
_RECORD_REQUIRED_COLUMNS = [
    *HISTORY_COLUMNS,
    "prev_discount",
    "prev_price",
    "prev_gap_days",
    *RECORD_LABELS,
]


def _build_series_attributes(
    records: DataFrame, hot_keys: HotKeys, games: DataFrame
) -> DataFrame:
    """Join per-series statistics with game attributes up front, so the records need only one join."""
    game_attributes = games.drop("game_title").withColumnRenamed("app_id", "_listed_id")
    stats = series.series_stats(records, hot_keys).withColumn(
        "_listed_id", normalize_id(F.col("app_id"))
    )
    stats = stats.join(game_attributes, "_listed_id", "left").drop("_listed_id")
    return stats.join(series.inter_sale_stats(records), list(SERIES_KEYS), "left")


def _build_price_timelines(records: DataFrame, with_sales: bool = True) -> Timelines:
    timelines = series.series_timelines(
        records, HotKeys.find(records, SERIES_KEYS), with_sales
    )
    return timelines.with_columns(series.price_features(timelines.window))


def _fill_with_zero(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return df.withColumns({name: zero_if_null(F.col(name)) for name in columns})


def record_features(
    records: DataFrame, games: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Build 66 features per record, labelled with the days until the series' next record and that record's discount.

    ``games`` holds game details with price summaries, joined on the normalized ID (``570.0`` matches ``570``).
    Missing sale history and game attributes are filled with 0. Records with any other missing value are dropped,
    including the first two and the last of every series.
    """
    records = series.filter_series_rows(records)
    timelines = _build_price_timelines(records)
    timelines = series.with_last_sale(
        timelines.with_columns(series.gap_features(timelines.window))
    )
    enriched = timelines.attach(
        _build_series_attributes(records, timelines.hot, games)
    ).finish()
    features = enriched.withColumns(
        {
            **series.position_features(),
            **calendar_features(F.col("record_date"), RECORD_CALENDAR_FEATURES),
            "days_since_release": F.datediff(F.lit(as_of), "release_date"),
        }
    )
    complete_rows = features.dropna(subset=_RECORD_REQUIRED_COLUMNS)
    derived_columns = [name for name in RECORD_FEATURES if name not in HISTORY_COLUMNS]
    return _fill_with_zero(
        complete_rows, _SALE_HISTORY_FEATURES + _RECORD_GAME_FEATURES
    ).select(*HISTORY_COLUMNS, *derived_columns, *RECORD_LABELS)


def record_labels(records: DataFrame) -> DataFrame:
    """Return the same rows and labels as ``record_features`` without computing the full feature set."""
    records = series.filter_series_rows(records)
    timelines = series.series_timelines(
        records, HotKeys.find(records, SERIES_KEYS), with_sales=False
    )
    labelled = timelines.with_columns(series.gap_features(timelines.window)).finish()
    return labelled.dropna(subset=_RECORD_REQUIRED_COLUMNS).select(
        *HISTORY_COLUMNS, *RECORD_LABELS
    )


def _with_point_in_time_history(
    records: DataFrame, hot_keys: HotKeys, start_dates: DataFrame
) -> DataFrame:
    """Add each record's point-in-time series history. Wide rows are shuffled only if there are hot keys."""
    quantiles = {"price_q25": 0.25, "price_median": 0.5, "price_q75": 0.75}
    with_quantiles = running_quantiles(
        records, hot_keys, TIME_ORDER_COLUMNS, "price", quantiles, records.columns
    )
    timelines = series.series_timelines(
        materialize(with_quantiles) if hot_keys else with_quantiles, hot_keys
    )
    timelines = timelines.with_columns(
        series.price_features(timelines.window) | series.gap_features(timelines.window)
    )
    enriched = (
        series.with_last_sale(timelines, point_in_time=True)
        .attach(start_dates)
        .finish()
        .drop("_sale")
    )
    gap = F.when(is_discounted(), F.col("inter_sale_days").cast("double"))
    sum_inputs = {
        "_n_gaps": gap.isNotNull().cast("double"),
        "_gaps": gap,
        "_squared_gaps": gap * gap,
    }
    if hot_keys:
        return series.point_in_time_stats(materialize(enriched), hot_keys, **sum_inputs)
    # Each series is already in a single partition of bounded size, so no repartitioning is needed.
    return series.point_in_time_stats(enriched, HotKeys(SERIES_KEYS), **sum_inputs)


def point_in_time_features(records: DataFrame) -> DataFrame:
    """Build 61 features per record using only its series up to that record, plus the labels of ``record_features``.

    Missing sale history is filled with 0. Records missing any other feature are dropped; unlabelled records are kept.
    """
    records = series.filter_series_rows(records)
    hot_keys = HotKeys.find(records, SERIES_KEYS)
    record_date = F.col("record_date")
    start_dates = records.groupBy(*SERIES_KEYS).agg(
        F.min(F.min(record_date))
        .over(Window.partitionBy("app_id"))
        .alias("_game_start")
    )
    enriched = _with_point_in_time_history(
        hot_keys.ordinary_rows(records), hot_keys.among_ordinary, start_dates
    )
    if hot_keys:
        enriched = enriched.unionByName(
            _with_point_in_time_history(
                hot_keys.hot_rows(records), hot_keys, start_dates
            )
        )
    n_gaps = F.col("_n_gaps")
    gap_sum = F.col("_gaps")
    squared_gap_sum = F.col("_squared_gaps")
    features = enriched.withColumns(
        {
            **calendar_features(record_date, RECORD_CALENDAR_FEATURES),
            "days_since_first_record": F.datediff(record_date, "_game_start"),
            # Gaps are whole days, so this variance is exact.
            "std_inter_sale_days": F.sqrt(
                F.try_divide(
                    n_gaps * squared_gap_sum - gap_sum * gap_sum, n_gaps * (n_gaps - 1)
                )
            ),
        }
    )
    required_columns = list(dict.fromkeys(HISTORY_COLUMNS + POINT_IN_TIME_FEATURES))
    return (
        _fill_with_zero(features, _SALE_HISTORY_FEATURES)
        .select(*required_columns, *RECORD_LABELS)
        .dropna(subset=required_columns)
    )


def _with_series_features(timelines: Timelines, attributes: DataFrame) -> DataFrame:
    enriched = timelines.attach(attributes).finish()
    features = enriched.withColumns(
        {
            **series.position_features(),
            **calendar_features(F.col("record_date"), _SERIES_CALENDAR_FEATURES),
            "sales_duration_days": F.col("span_days"),
            "days_since_last_sale": F.datediff("record_date", "final_sale_date"),
            "days_since_release": F.datediff("record_date", "release_date"),
        }
    )
    return _fill_with_zero(features, SERIES_FEATURES)


def series_features(cleaned: DataFrame, details: DataFrame) -> DataFrame:
    """Build 29 price, season and lag features for every row of a strictly cleaned history, filling nulls with 0.

    This table is retrospective, not point-in-time: ``days_since_last_sale`` is measured from the series' final sale.
    """
    records = series.filter_series_rows(cleaned)
    timelines = _build_price_timelines(records, with_sales=False)
    features = _with_series_features(
        timelines, _build_series_attributes(records, timelines.hot, details)
    )
    return features.select(*HISTORY_COLUMNS, *SERIES_FEATURES)


def pooled_rows(cleaned: DataFrame, games: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Build the 53 pooled features and both labels, as doubles, for every row of a strictly cleaned history.

    Missing features and labels are left null; ``impute_and_filter_pooled`` turns the result into training rows.
    """
    records = series.filter_series_rows(cleaned)
    timelines = series.with_prices_and_sales(
        series.series_timelines(records, HotKeys.find(records, SERIES_KEYS))
    )
    features = _with_series_features(
        timelines, _build_series_attributes(records, timelines.hot, games)
    ).withColumns(
        {
            **calendar_features(
                F.col("record_date"), (*YEAR_CYCLES, *DAYS_TO_EVENT_FEATURES)
            ),
            "days_since_last_sale": F.col("days_since_sale_record"),
            "game_age_days": F.datediff(F.lit(as_of), "release_date"),
            "mature": F.col("mature_flag"),
            "early_access": F.col("early_access_flag"),
        }
    )
    numeric_columns = [
        F.col(name).cast("double") for name in POOLED_FEATURES + POOLED_LABELS
    ]
    return features.select(
        "seq",
        "app_id",
        "game_title",
        "record_date",
        "shop_id",
        "shop_name",
        *numeric_columns,
    )


def materialize_pooled(df: DataFrame) -> DataFrame:
    """Materialize ``pooled_rows`` for reuse. Calendar features are recomputed on read instead of being stored."""
    calendar_columns = calendar_features(
        F.col("record_date"),
        (*_SERIES_CALENDAR_FEATURES, *YEAR_CYCLES, *DAYS_TO_EVENT_FEATURES),
    )
    materialized = materialize(df.drop(*calendar_columns), **_POOLED_WRITE_OPTIONS)
    return materialized.withColumns(
        {name: value.cast("double") for name, value in calendar_columns.items()}
    ).select(*df.columns)


def has_next_sale() -> Column:
    """Check whether a record has a next-sale label."""
    return F.col("days_until_next_sale").isNotNull()


def impute_and_filter_pooled(
    df: DataFrame, full_df: DataFrame | None = None
) -> DataFrame:
    """Impute missing features of ``pooled_rows`` with their medians, then keep only the labelled rows.

    If ``df`` is a subset of the table, pass ``full_df`` to compute the medians over the full table.
    """
    return df.fillna(
        column_medians(df if full_df is None else full_df, _POOLED_OPTIONAL_FEATURES)
    ).filter(has_next_sale())


def serving_snapshot(
    df: DataFrame,
    training_df: DataFrame,
    as_of: date = AS_OF,
    primary_shop: str = PRIMARY_SHOP,
) -> DataFrame:
    """Return each primary-shop game's latest non-null ``pooled_rows`` features, with calendar features for ``as_of``.

    Features that are null throughout a game's history are imputed with their medians in ``training_df``.
    """

    def get_latest_non_null(name: str) -> Column:
        return F.max_by(
            name, F.when(F.col(name).isNotNull(), F.struct(*TIME_ORDER_COLUMNS))
        ).alias(name)

    optional_columns = ("game_title", *_POOLED_OPTIONAL_FEATURES)
    required_columns = [
        name
        for name in POOLED_FEATURES
        if name not in optional_columns + POOLED_CALENDAR_FEATURES
    ]
    required_values = F.struct("record_date", *required_columns)
    latest_features = (
        df.filter(is_from_shop(primary_shop))
        .groupBy("app_id")
        .agg(
            F.max_by(required_values, F.struct(*TIME_ORDER_COLUMNS)).alias("_last"),
            *map(get_latest_non_null, optional_columns),
        )
        .select("app_id", "_last.*", *optional_columns)
    )
    snapshot = latest_features.withColumns(
        {
            **calendar_features(F.lit(as_of), POOLED_CALENDAR_FEATURES),
            "days_since_first_record": F.col("days_since_first_record")
            + F.datediff(F.lit(as_of), "record_date"),
        }
    )
    imputed = snapshot.fillna(column_medians(training_df, _POOLED_OPTIONAL_FEATURES))
    return imputed.select(
        "app_id",
        "game_title",
        *[F.col(name).cast("double") for name in POOLED_FEATURES],
    )
