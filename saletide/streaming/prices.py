"""Maintain price tables from the feed using streaming aggregations backed by the RocksDB state store.

Corrections can arrive years late, so there is no watermark and every aggregation is independent of arrival order.
Each batch emits the current rows for the keys it updated, which are written as that batch's partition of the table.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saletide.columns import PRICE_COLUMNS, PRICE_NUMERIC_COLUMNS, SERIES_KEYS
from saletide.functions.numbers import as_flag
from saletide.functions.records import is_discounted
from saletide.functions.text import normalize_id
from saletide.operators.cleaning import (
    DAY_KEY,
    clean_basic,
    first_failed_rule,
    build_validation_rules,
    with_recomputed_discount,
)
from saletide.operators.daily import best_offer_aggregates
from saletide.operators.ranking import last_per_key
from saletide.operators.series import filter_series_rows
from saletide.operators.upserts import MESSAGE_ORDER
from saletide.settings import CURRENCY
from saletide.sources.changes import BATCH_ID, ChangeTable
from saletide.sources.tables import UPDATES_SCHEMA
from saletide.streaming.landing import start_foreach_batch

_RECENCY_ORDER = ("record_date", *MESSAGE_ORDER)
_GAME_DAY_KEY = ("app_id", "record_date")
_LATEST_SCHEMA = (
    "app_id string, shop_id string, update_id bigint, record_date date, price double, regular_price double, "
    "sales_percentage double, lowest_price double"
)
_ROLLUP_SCHEMA = "app_id string, record_date date, n_updates bigint, price double, regular_price double, discount_percentage double"


def _create_upsert_table(
    spark: SparkSession, table_dir: str, schema: str, keys: Sequence[str]
) -> ChangeTable:
    return ChangeTable(
        spark, table_dir, schema, partial(last_per_key, keys=keys, order=[BATCH_ID])
    )


def latest_price_table(spark: SparkSession, table_dir: str) -> ChangeTable:
    """Return the latest price table, keyed by game and shop."""
    return _create_upsert_table(spark, table_dir, _LATEST_SCHEMA, SERIES_KEYS)


def start_latest_prices(
    updates: DataFrame,
    table_dir: str,
    currency: str = CURRENCY,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the latest and lowest price per game and shop.

    A correction for an earlier date does not overwrite the latest price.
    """
    latest_record = F.max_by(
        F.struct("update_id", "record_date", *PRICE_NUMERIC_COLUMNS),
        F.struct(*_RECENCY_ORDER),
    )
    grouped_by_series = filter_series_rows(clean_basic(updates, currency)).groupBy(
        *SERIES_KEYS
    )
    latest_prices = grouped_by_series.agg(
        latest_record.alias("_row"), F.min("price").alias("lowest_price")
    )
    table = latest_price_table(updates.sparkSession, table_dir)
    return start_foreach_batch(
        latest_prices.select(*SERIES_KEYS, "_row.*", "lowest_price"),
        table.write,
        table_dir,
        trigger_interval,
    )


def read_latest_prices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the latest price per game and shop, adding an ``is_on_sale`` flag."""
    is_on_sale = as_flag(is_discounted()).alias("is_on_sale")
    latest_prices = latest_price_table(spark, table_dir).read()
    return latest_prices.select(
        *SERIES_KEYS,
        "update_id",
        "record_date",
        *PRICE_NUMERIC_COLUMNS,
        is_on_sale,
        "lowest_price",
    )


def daily_rollup_table(spark: SparkSession, table_dir: str) -> ChangeTable:
    """Return the daily rollup table, keyed by game and date."""
    return _create_upsert_table(spark, table_dir, _ROLLUP_SCHEMA, _GAME_DAY_KEY)


def start_daily_rollup(
    updates: DataFrame,
    table_dir: str,
    currency: str = CURRENCY,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains each game's best offer per day.

    All update IDs are retained in state, so duplicates are dropped no matter how late they arrive.
    """
    deduplicated_updates = clean_basic(updates, currency).dropDuplicates(["update_id"])
    daily_rollup = deduplicated_updates.groupBy(*_GAME_DAY_KEY).agg(
        F.count("*").alias("n_updates"), *best_offer_aggregates()
    )
    return start_foreach_batch(
        daily_rollup,
        daily_rollup_table(updates.sparkSession, table_dir).write,
        table_dir,
        trigger_interval,
    )


def read_daily_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the current daily aggregates for each game."""
    return daily_rollup_table(spark, table_dir).read()


def clean_price_table(spark: SparkSession, table_dir: str) -> ChangeTable:
    """Return the table holding the latest update per ``DAY_KEY``, where ``stands`` flags valid prices."""
    return _create_upsert_table(
        spark, table_dir, f"{UPDATES_SCHEMA}, stands boolean", DAY_KEY
    )


def start_clean_prices(
    updates: DataFrame,
    table_dir: str,
    currency: str = CURRENCY,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains a strictly validated price history.

    Each day's latest update upserts its price, or deletes it if the update is invalid. A delete leaves a tombstone
    with null values, so an older valid update cannot restore the price.
    """
    normalized_updates = updates.filter(F.col("app_id").isNotNull()).withColumn(
        "app_id", normalize_id(F.col("app_id"))
    )
    flagged_updates = normalized_updates.withColumn(
        "stands", first_failed_rule(build_validation_rules(currency)).isNull()
    )
    masked_columns = {
        name: F.when(F.col("stands"), F.col(name))
        for name in PRICE_COLUMNS
        if name not in DAY_KEY
    }
    latest_updates = last_per_key(
        with_recomputed_discount(flagged_updates).withColumns(masked_columns),
        DAY_KEY,
        MESSAGE_ORDER,
    )
    return start_foreach_batch(
        latest_updates,
        clean_price_table(updates.sparkSession, table_dir).write,
        table_dir,
        trigger_interval,
    )


def read_clean_prices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the valid prices, excluding tombstones."""
    return (
        clean_price_table(spark, table_dir)
        .read()
        .filter("stands")
        .select("update_id", *PRICE_COLUMNS)
    )
