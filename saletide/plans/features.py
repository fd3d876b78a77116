"""Jobs that compute series-level statistics and record-level features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.columns import SERIES_KEYS
from saletide.functions.arrays import alias_columns
from saletide.functions.calendar import calendar_features
from saletide.operators import feature_tables, series
from saletide.operators.skew import HotKeys
from saletide.plans.job import Job


def _load_records_and_hot_keys(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, HotKeys]:
    records = Job(spark, data_dir).series_records.drop(
        "game_title", "shop_name", "currency"
    )
    return records, HotKeys.find(records, SERIES_KEYS)


def series_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date range and price distribution for each game and shop."""
    return series.series_stats(*_load_records_and_hot_keys(spark, data_dir)).drop(
        "final_sale_date", "game_first_date"
    )


def record_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's price features within its series: range position, lags, rolling statistics and change."""
    records, hot_keys = _load_records_and_hot_keys(spark, data_dir)
    timelines = series.series_timelines(records, hot_keys, with_sales=False)
    position_features = series.position_features()
    price_features = series.price_features(timelines.window)
    enriched_timelines = timelines.with_columns(price_features).attach(
        series.series_stats(records, hot_keys)
    )
    return (
        enriched_timelines.with_columns(position_features)
        .finish()
        .select("seq", *position_features, *price_features)
    )


def record_gap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged time gap and discount features for each record, with the next record's values as labels."""
    timelines = series.series_timelines(*_load_records_and_hot_keys(spark, data_dir))
    features = series.gap_features(timelines.window)
    return timelines.with_columns(features).finish().select("seq", *features)


def last_sale_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features of the series' latest sale, and the sales preceding it, as of each record's date."""
    timelines = series.series_timelines(*_load_records_and_hot_keys(spark, data_dir))
    return (
        series.with_last_sale(timelines)
        .finish()
        .select("seq", *series.LAST_SALE_COLUMNS)
    )


def next_sale_record_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record with the days until the next discounted record in its series, and that record's discount."""
    labelled_df = series.next_sale_record_labels(Job(spark, data_dir).series_records)
    return labelled_df.select(
        "seq", *SERIES_KEYS, "record_date", *feature_tables.POOLED_LABELS
    )


def inter_sale_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics on the intervals between sales for each game and shop."""
    return series.inter_sale_stats(Job(spark, data_dir).series_records)


def rolling_sale_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 180-day sale count at each sale date in a series."""
    return series.rolling_sale_counts(Job(spark, data_dir).series_records)


def point_in_time_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' point-in-time price statistics as of each record."""
    records, hot_keys = _load_records_and_hot_keys(spark, data_dir)
    return series.point_in_time_stats(records, hot_keys).drop(
        *records.drop("seq").columns
    )


def record_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date parts, seasons, cyclical encodings and proximity to store-wide sales from each record's date."""
    features = calendar_features(
        F.col("record_date"), feature_tables.RECORD_CALENDAR_FEATURES
    )
    return Job(spark, data_dir).records.select(
        "seq", "record_date", *alias_columns(features)
    )


def record_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table for the per-game baseline models, with 66 features and 2 labels per record."""
    job = Job(spark, data_dir)
    return job.record_features(job.records)


def point_in_time_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 61 features free of look-ahead leakage, and 2 labels, per record to ``point_in_time_features``.

    Returns the written rows without their calendar features.
    """
    job = Job(spark, data_dir, output_dir)
    features_df = job.store(
        feature_tables.point_in_time_features(job.records), "point_in_time_features"
    )
    return features_df.drop(*feature_tables.RECORD_CALENDAR_FEATURES)


def series_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the strictly cleaned history with 29 features per row to ``engineered_history``, and return it."""
    job = Job(spark, data_dir, output_dir)
    features_df = feature_tables.series_features(job.strict_history, job.game_details)
    return job.store_history(features_df, "engineered_history", file_format)


def pooled_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table for the pooled models, with 53 features and 2 labels per labelled record."""
    return Job(spark, data_dir).pooled_table


def serving_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's current input row for the pooled models, with calendar features as of the forecast date."""
    return Job(spark, data_dir).serving_snapshot
