"""Jobs that build and analyse each game's daily price time series."""

from pyspark.sql import DataFrame, SparkSession

from saletide.forecasting.daily_sales import build_game_states
from saletide.operators import buckets, daily
from saletide.operators.seasonality import monthly_sales
from saletide.plans.job import Job
from saletide.workspace import materialize


def daily_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each game's price and discount for every calendar day from its change log."""
    job = Job(spark, data_dir)
    return daily.daily_grid(job.price_spans(job.records))


def sale_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start date, duration and discount of every sale for each game."""
    job = Job(spark, data_dir)
    return daily.sale_episodes(job.price_spans(job.records))


def next_sale_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each game and day with the start, duration and discount of the next sale."""
    job = Job(spark, data_dir)
    return daily.next_sale_labels(job.price_spans(job.records))


def daily_feature_table(
    spark: SparkSession, data_dir: str, point_in_time: bool = False
) -> DataFrame:
    """Build the daily features and labels used to train the two-stage and bucket models.

    With ``point_in_time``, features use only the data available on each day, avoiding look-ahead leakage.
    """
    job = Job(spark, data_dir)
    spans = daily.price_spans(job.records, job.settings.primary_shop, point_in_time)
    return daily.daily_features(spans, point_in_time).drop("span_start")


def sale_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sale frequency, discount and duration by month of the year."""
    job = Job(spark, data_dir)
    return monthly_sales(
        materialize(
            job.price_spans(job.records).drop("game_title", "price", "regular_price")
        )
    )


def history_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each primary-shop game to a bucket by history length and sale frequency."""
    return buckets.history_buckets(Job(spark, data_dir).primary_records)


def discount_one_step_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each game's discount one day past the end of its history, using its lagged discount and price."""
    job = Job(spark, data_dir)
    states = build_game_states(daily.span_end_features(job.price_spans(job.records)))
    return states.select("app_id", "n_days", "next_discount")
