"""Game-level details, price summaries and selection filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saletide.columns import GAME_KEYS, TIME_ORDER_COLUMNS
from saletide.functions.dates import parse_day
from saletide.functions.text import normalize_id, parse_flag, tag_count
from saletide.operators.ranking import first_per_key
from saletide.operators.skew import HotKeys
from saletide.operators.timelines import with_group_row_number
from saletide.workspace import materialize


def game_details(ledger: DataFrame) -> DataFrame:
    """Return one typed row per game, taken from its first row in the collector's ledger."""
    typed = ledger.filter(F.col("app_id").isNotNull()).select(
        "row_no",
        normalize_id(F.col("app_id")).alias("app_id"),
        "game_title",
        parse_day(F.col("release_date")).alias("release_date"),
        parse_flag(F.col("mature")).alias("mature_flag"),
        parse_flag(F.col("early_access")).alias("early_access_flag"),
        tag_count(F.col("tags")).alias("tag_count"),
    )
    return first_per_key(typed, GAME_KEYS, ["row_no"]).drop("row_no")


def price_summary(
    df: DataFrame, game_key: str | Column, *extra_aggregates: Column
) -> DataFrame:
    """Compute each game's first and latest record dates, days tracked, lowest price and any ``extra_aggregates``."""
    first_date = F.min("record_date")
    latest_date = F.max("record_date")
    return df.groupBy(game_key).agg(
        first_date.alias("first_price_record"),
        latest_date.alias("latest_price_record"),
        F.datediff(latest_date, first_date).alias("days_tracked"),
        F.min("price").alias("historical_low"),
        *extra_aggregates,
    )


def with_price_summary(details: DataFrame, history: DataFrame) -> DataFrame:
    """Join ``game_details`` to each game's ``price_summary``, leaving nulls for games with no price rows."""
    summary = price_summary(history, normalize_id(F.col("app_id")).alias("app_id"))
    return details.join(summary, "app_id", "left")


def game_summary(records: DataFrame) -> DataFrame:
    """Compute the record count, date range and mean discount per app ID and title."""
    return records.groupBy("app_id", "game_title").agg(
        F.count("*").alias("sale_count"),
        F.min("record_date").alias("first_sale"),
        F.max("record_date").alias("last_sale"),
        F.avg("sales_percentage").alias("avg_discount"),
    )


def first_title() -> Column:
    """Return an aggregate expression for the title of a group's earliest record."""
    return F.min_by("game_title", F.struct(*TIME_ORDER_COLUMNS)).alias("game_title")


def distinct_game_ids(df: DataFrame) -> DataFrame:
    """Return the distinct ``app_id`` values."""
    return df.select("app_id").distinct()


def find_missing_games(
    source_df: DataFrame, target_df: DataFrame, reason: str
) -> DataFrame:
    """Return the distinct games in ``source_df`` that are missing from ``target_df``, tagged with ``reason``."""
    # An anti join would be pushed below the aggregate and shuffle every row of a hot key to one task.
    flagged_ids = source_df.select("app_id", F.lit(False).alias("found")).union(
        target_df.select("app_id", F.lit(True))
    )
    games = flagged_ids.groupBy("app_id").agg(F.bool_or("found").alias("found"))
    return games.filter(~F.col("found")).select("app_id", F.lit(reason).alias("reason"))


def established_titles(
    df: DataFrame,
    ledger: DataFrame,
    max_release_year: int = 2023,
    min_records: int = 90,
) -> DataFrame:
    """Return titles with at least ``min_records`` rows whose ledger release year is null or at most ``max_release_year``."""
    release_year = F.year(parse_day(F.col("release_date")))
    eligible_titles = (
        ledger.filter(release_year.isNull() | (release_year <= max_release_year))
        .select("game_title")
        .distinct()
    )
    title_stats = df.groupBy("game_title").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("app_id").alias("n_app_ids"),
        F.min("record_date").alias("first_date"),
        F.max("record_date").alias("last_date"),
    )
    return title_stats.filter(F.col("n_records") >= min_records).join(
        eligible_titles, "game_title"
    )


def game_histories(records: DataFrame, games: DataFrame) -> DataFrame:
    """Return the records of the given games, numbered chronologically within each game as ``record_no``."""
    # Materializing the game IDs lets Spark broadcast them if they are few, or otherwise split skewed partitions itself.
    selected_records = materialize(
        records.join(
            materialize(distinct_game_ids(games)), "app_id", "left_semi"
        ).select(*records.columns)
    )
    return with_group_row_number(
        selected_records,
        HotKeys.find(selected_records, GAME_KEYS),
        TIME_ORDER_COLUMNS,
        "record_no",
    )
