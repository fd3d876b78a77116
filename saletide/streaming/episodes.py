"""Incrementally maintain sale episodes from the price feed.

A late-arriving price change can open, close, split or merge episodes from years ago. The maximum discount for each
recorded day is therefore stored alongside the episodes and used to recompute the games affected by a batch. Daily
discounts are partitioned by a hash of ``app_id``, so a batch reads only the partitions that contain its games.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saletide.columns import GAME_KEYS
from saletide.operators.cleaning import clean_basic
from saletide.operators.daily import (
    best_offer_aggregates,
    group_by_game_day,
    discount_spans,
    sale_episodes,
)
from saletide.operators.ranking import last_per_key
from saletide.operators.skew import repartition_if_large, compute_task_count
from saletide.session import configured, shuffle_partitions
from saletide.settings import Settings
from saletide.sources.changes import BATCH_ID, INITIAL_BATCH, ChangeTable
from saletide.streaming.landing import start_foreach_batch
from saletide.workspace import temporary_table

# Part of the storage layout: changing it requires reseeding existing stores.
NUM_SHARDS = 64

_DAILY_KEY = ("shard", "app_id", "is_primary", "record_date")
_DAILY_DISCOUNTS_SCHEMA = "app_id string, is_primary boolean, record_date date, discount_percentage double, shard int"
_EPISODES_SCHEMA = (
    "app_id string, episodes array<struct<episode_no: int, start_date: date, end_date: date, duration_days: int, "
    "max_discount: double, is_open: boolean>>"
)


def _aggregate_max_daily_discount(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_DAILY_KEY).agg(
        F.max("discount_percentage").alias("discount_percentage")
    )


def _collect_episodes_per_game(daily_discounts: DataFrame) -> DataFrame:
    """Return one row per game in ``daily_discounts`` with a possibly empty array of its episodes."""
    episodes = sale_episodes(discount_spans(daily_discounts))
    episode_structs = episodes.select(
        "app_id", F.struct(*episodes.drop("app_id").columns).alias("episode")
    )
    grouped_by_game = episode_structs.unionByName(
        daily_discounts.select("app_id").distinct(), allowMissingColumns=True
    ).groupBy("app_id")
    return grouped_by_game.agg(F.collect_list("episode").alias("episodes"))


class EpisodeStore:
    """Directory-backed store for sale episodes and the daily discounts they are derived from."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = Settings()
    ):
        self.folder, self.settings = folder, settings
        self.days = ChangeTable(
            spark,
            f"{folder}/days",
            _DAILY_DISCOUNTS_SCHEMA,
            _aggregate_max_daily_discount,
            ("shard",),
        )
        get_latest_per_game = partial(last_per_key, keys=GAME_KEYS, order=[BATCH_ID])
        self.episodes = ChangeTable(
            spark, f"{folder}/episodes", _EPISODES_SCHEMA, get_latest_per_game
        )

    def _discount_days(self, rows: DataFrame) -> DataFrame:
        daily_offers = group_by_game_day(
            clean_basic(rows, self.settings.currency), self.settings.primary_shop
        ).agg(*best_offer_aggregates())
        return daily_offers.withColumn(
            "shard", F.pmod(F.hash("app_id"), F.lit(NUM_SHARDS))
        ).select(*_DAILY_KEY, "discount_percentage")

    def _store_days(self, daily_discounts: DataFrame, batch_id: int) -> None:
        self.days.write(daily_discounts.hint("rebalance", "shard"), batch_id)

    def seed(self, history: DataFrame) -> None:
        """Backfill the store from the price history, unless episodes have already been written."""
        if self.episodes.last_batch() is not None:
            return
        spark = history.sparkSession
        n_rows = history.count()
        partitioned_history = repartition_if_large(
            history, n_rows, "app_id", "record_date"
        )
        n_partitions = max(shuffle_partitions(spark), compute_task_count(spark, n_rows))
        with configured(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
            self._store_days(self._discount_days(partitioned_history), INITIAL_BATCH)
            daily_discounts = self.days.read(
                lambda df: repartition_if_large(df, n_rows, "app_id")
            )
            self.episodes.write(
                _collect_episodes_per_game(daily_discounts), INITIAL_BATCH
            )

    def days_of(self, games: DataFrame) -> DataFrame:
        """Read daily discounts for the games identified by ``shard`` and ``app_id``, pruning all other shards."""
        shards = [row.shard for row in games.select("shard").distinct().collect()]
        app_ids = games.select("app_id").distinct()
        return self.days.read(
            lambda df: df.filter(F.col("shard").isin(shards)).join(
                app_ids, "app_id", "left_semi"
            )
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch of price changes and recompute the episodes of the affected games."""
        with temporary_table(self._discount_days(batch_df)) as batch_discounts:
            self._store_days(batch_discounts, batch_id)
            self.episodes.write(
                _collect_episodes_per_game(self.days_of(batch_discounts)), batch_id
            )

    def start(
        self,
        history: DataFrame,
        updates: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Seed the store from the history on the first run, then start processing the update stream."""
        self.seed(history)
        return start_foreach_batch(updates, self.add, self.folder, trigger_interval)

    def write_snapshot(self) -> None:
        """Snapshot the daily discounts and episodes so later reads can skip all batches written so far."""
        self.days.write_snapshot()
        self.episodes.write_snapshot()

    def read(self) -> DataFrame:
        """Read the current episodes, one row per episode."""
        return self.episodes.read().select("app_id", F.inline("episodes"))
