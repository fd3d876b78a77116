"""Data profiling and data quality jobs for the collected tables."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.columns import PRICE_NUMERIC_COLUMNS
from saletide.operators import cleaning, games, profiling
from saletide.operators.quantiles import column_value_counts
from saletide.operators.reshape import union_with_label
from saletide.operators.timelines import with_positions
from saletide.plans.job import Job
from saletide.workspace import materialize

log = logging.getLogger(__name__)


def _profile_numeric_columns(
    job: Job, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tables = {
        "price_history": job.history.select(*PRICE_NUMERIC_COLUMNS),
        "game_info": job.ledger.select("history_rows", "latest_prices_rows"),
    }
    return union_with_label(
        "table_name", {name: profile_fn(df) for name, df in tables.items()}
    )


def history_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw history's size, coverage and basic quality issues in one row."""
    return profiling.history_overview(Job(spark, data_dir).history)


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all duplicate rows, flagging all but the first in each group with ``is_surplus``."""
    return profiling.find_duplicate_rows(Job(spark, data_dir).history).select(
        "seq",
        "app_id",
        "shop_name",
        "record_date",
        "first_seq",
        "group_size",
        "is_surplus",
    )


def incomplete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with missing values and the affected columns. Log their count and percentage."""
    history = Job(spark, data_dir).history
    incomplete = materialize(
        profiling.find_incomplete_rows(history).select(
            "seq", "app_id", "missing_count", "missing_columns"
        )
    )
    # Counting Parquet rows doesn't scan any columns.
    count = incomplete.count()
    log.info(
        "%d rows are incomplete, %.2f%% of the table",
        count,
        100 * count / max(1, history.count()),
    )
    return incomplete


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the history before and after strict cleaning."""
    job = Job(spark, data_dir)
    stages = {
        "raw": job.history,
        "clean": cleaning.get_strictly_cleaned_rows(job.screened_days),
    }
    return union_with_label(
        "stage", {stage: profiling.quality_checks(df) for stage, df in stages.items()}
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values in each column of the history and the ledger."""
    job = Job(spark, data_dir)
    tables = {
        "price_history": job.history.drop("seq"),
        "game_info": job.ledger.drop("row_no"),
    }
    return union_with_label(
        "table_name",
        {name: profiling.column_profile(df) for name, df in tables.items()},
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return _profile_numeric_columns(Job(spark, data_dir), profiling.describe)


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlation matrices for the numeric columns of the history and of the ledger."""
    return _profile_numeric_columns(Job(spark, data_dir), profiling.correlations)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of prices (up to the 99th percentile), discounts and history sizes."""
    job = Job(spark, data_dir)
    price_counts = column_value_counts(job.history.select("price", "regular_price"))
    discount_counts = column_value_counts(job.history.select("sales_percentage"))
    size_counts = column_value_counts(job.ledger.select("history_rows"))
    return profiling.histograms(price_counts, 40, up_to_share=0.99).union(
        profiling.histograms(discount_counts.union(size_counts), 50)
    )


def game_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's record count, date range and mean discount, ranked by record count. Log the top five."""
    summary = games.game_summary(Job(spark, data_dir).records)
    ranked = with_positions(
        summary, [F.desc("sale_count"), "app_id", "game_title"], "size_rank"
    )
    top_games = ranked.orderBy("size_rank").select(
        "game_title", "app_id", "sale_count", F.bround("avg_discount", 1)
    )
    for game in top_games.take(5):
        log.info("%s (%s): %d records, mean discount %s%%", *game)
    return ranked


def game_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history date range and lowest price for each listed game."""
    return Job(spark, data_dir).priced_games.select(
        "app_id",
        "game_title",
        "first_price_record",
        "latest_price_record",
        "days_tracked",
        "historical_low",
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each history column, for when an exact count is too expensive."""
    return profiling.approx_column_profile(Job(spark, data_dir).history.drop("seq"))


def approx_shop_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate game count and price quantiles for each shop."""
    return profiling.approx_shop_profile(Job(spark, data_dir).series_records)
