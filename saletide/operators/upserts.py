"""Upsert new, late-arriving and corrected prices into a history table keyed by game, shop and date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.columns import PRICE_COLUMNS
from saletide.operators.cleaning import DAY_KEY
from saletide.operators.ranking import last_per_key
from saletide.operators.timelines import with_positions
from saletide.sources.changes import ChangeTable
from saletide.sources.tables import UPDATES_SCHEMA

# Last-write-wins ordering for updates to the same key.
MESSAGE_ORDER = ("fetched_at", "update_id")


def has_day_key() -> Column:
    """Return a predicate for rows whose merge key columns (game, shop and date) are all non-null."""
    return F.least(*[F.col(name).isNotNull() for name in DAY_KEY])


def initial_prices(history: DataFrame) -> DataFrame:
    """Return the most recently collected row for each key, in the schema used by ``resolve_prices``."""
    return last_per_key(history.filter(has_day_key()), DAY_KEY, ["seq"]).select(
        *PRICE_COLUMNS,
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("bigint").alias("update_id"),
        F.lit("kept").alias("change_type"),
    )


def to_change_records(updates: DataFrame) -> DataFrame:
    """Return the updates that have a complete merge key, in the schema of ``initial_prices``."""
    return updates.filter(has_day_key()).select(
        *PRICE_COLUMNS, *MESSAGE_ORDER, F.lit("inserted").alias("change_type")
    )


def resolve_prices(rows: DataFrame) -> DataFrame:
    """Upsert the latest update for each key.

    Each row tracks its source update and whether its key existed in the initial history, so the merge is
    idempotent: replaying the same or an older update has no effect.
    """
    value_columns = [
        name for name in (*PRICE_COLUMNS, *MESSAGE_ORDER) if name not in DAY_KEY
    ]
    latest_df = rows.groupBy(*DAY_KEY).agg(
        F.max_by(F.struct(*value_columns), F.struct(*MESSAGE_ORDER)).alias("_row"),
        F.bool_and(F.col("change_type") == "inserted").alias("_is_new"),
    )
    is_unchanged = F.col("_row.update_id").isNull()
    change_type = (
        F.when(F.col("_is_new"), "inserted")
        .when(is_unchanged, "kept")
        .otherwise("updated")
    )
    return latest_df.select(*DAY_KEY, "_row.*", change_type.alias("change_type"))


def stored_history(spark: SparkSession, path: str) -> ChangeTable:
    """Return the history table, which is seeded from ``initial_prices`` and updated from ``to_change_records``."""
    return ChangeTable(
        spark, path, f"{UPDATES_SCHEMA}, change_type string", resolve_prices
    )


def append_feed(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Append deduplicated updates to the history, continuing ``seq`` in ``update_id`` order."""
    max_seq = history.agg(F.max("seq")).first()[0] or 0
    numbered_updates = with_positions(updates.distinct(), ["update_id"], "seq")
    return history.unionByName(
        numbered_updates.select((F.col("seq") + max_seq).alias("seq"), *PRICE_COLUMNS)
    )
