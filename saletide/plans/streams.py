"""Streaming jobs that watch a landing directory, incrementally update a table in ``output_dir`` and return it.

A run resumes where the previous run with the same ``output_dir`` stopped. It exits once all available files are
processed, or polls indefinitely if ``every`` is set to a trigger interval such as ``"5 minutes"``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from saletide.operators.upserts import stored_history
from saletide.plans.job import Job
from saletide.streaming import collector, prices
from saletide.streaming.episodes import EpisodeStore
from saletide.streaming.landing import (
    await_all,
    read_lookups_stream,
    read_updates_stream,
)

TABLES = {
    "latest_prices": prices.latest_price_table,
    "daily_rollup": prices.daily_rollup_table,
    "clean_prices": prices.clean_price_table,
    "sale_episodes": EpisodeStore,
    "stored_history": stored_history,
}


@dataclass(frozen=True)
class Landing:
    """The landing directory, maximum files per micro-batch and trigger interval of a stream."""

    folder: str
    files_per_batch: int | None = None
    every: str | None = None


def _read_update_stream(spark: SparkSession, landing: Landing) -> DataFrame:
    return read_updates_stream(spark, landing.folder, landing.files_per_batch)


def follow_lookups(
    spark: SparkSession, data_dir: str, output_dir: str, landing: Landing
) -> DataFrame:
    """Append incoming API responses to the ``ledger`` and ``history`` tables, skipping names already looked up."""
    job = Job(spark, data_dir)
    lookups = read_lookups_stream(spark, landing.folder, landing.files_per_batch)
    await_all(
        collector.start_collector(
            lookups, job.ledger, output_dir, job.settings.blocked_tags, landing.every
        )
    )
    return collector.read_collection_summary(spark, output_dir)


def follow_latest_prices(
    spark: SparkSession, data_dir: str, output_dir: str, landing: Landing
) -> DataFrame:
    """Maintain the latest price for each game and shop."""
    currency = Job(spark, data_dir).settings.currency
    prices.start_latest_prices(
        _read_update_stream(spark, landing), output_dir, currency, landing.every
    ).awaitTermination()
    return prices.read_latest_prices(spark, output_dir)


def follow_daily_rollup(
    spark: SparkSession, data_dir: str, output_dir: str, landing: Landing
) -> DataFrame:
    """Maintain each game's lowest price and largest discount per day, counting each message once."""
    currency = Job(spark, data_dir).settings.currency
    prices.start_daily_rollup(
        _read_update_stream(spark, landing), output_dir, currency, landing.every
    ).awaitTermination()
    return prices.read_daily_rollup(spark, output_dir)


def follow_clean_prices(
    spark: SparkSession, data_dir: str, output_dir: str, landing: Landing
) -> DataFrame:
    """Maintain a strictly cleaned price table in which later messages update or delete a day's price."""
    currency = Job(spark, data_dir).settings.currency
    prices.start_clean_prices(
        _read_update_stream(spark, landing), output_dir, currency, landing.every
    ).awaitTermination()
    return prices.read_clean_prices(spark, output_dir)


def follow_sale_episodes(
    spark: SparkSession, data_dir: str, output_dir: str, landing: Landing
) -> DataFrame:
    """Maintain sale episodes across the combined history and update feed."""
    job = Job(spark, data_dir)
    store = EpisodeStore(spark, output_dir, job.settings)
    store.start(
        job.history, _read_update_stream(spark, landing), landing.every
    ).awaitTermination()
    return store.read()


def snapshot_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Snapshot the incrementally updated table in ``data_dir``, so that reads can skip its existing batches."""
    store = TABLES[table](spark, data_dir)
    store.write_snapshot()
    return store.read()
