"""Jobs that clean, backfill, filter and update the price history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.columns import PRICE_COLUMNS
from saletide.operators import cleaning, games, upserts
from saletide.operators.reshape import union_with_label
from saletide.operators.series import with_durations_and_lows
from saletide.operators.skew import skew_join_lookup
from saletide.plans.job import Job
from saletide.sources.changes import INITIAL_BATCH
from saletide.workspace import materialize

_CLEANED_ORDER = (*cleaning.DAY_KEY, "seq")


def clean_basic_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the rows valid for modelling to ``cleaned_history`` as ``parquet`` or ``csv``, and return them."""
    job = Job(spark, data_dir, output_dir)
    return job.store_history(
        job.records, "cleaned_history", file_format, _CLEANED_ORDER
    )


def clean_strict_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Backfill IDs, deduplicate, drop invalid prices and recompute discounts, then write ``cleaned_history``.

    Also writes the ``cleaning_funnel`` and ``discount_mismatches`` reports.
    """
    job = Job(spark, data_dir, output_dir)
    validated_df = materialize(job.screened_days)
    job.write(
        cleaning.cleaning_funnel(
            validated_df, cleaning.build_validation_rules(job.settings.currency)
        ),
        "cleaning_funnel",
        "csv",
    )
    job.write(cleaning.discount_mismatches(validated_df), "discount_mismatches")
    return job.store_history(
        cleaning.get_strictly_cleaned_rows(validated_df),
        "cleaned_history",
        file_format,
        _CLEANED_ORDER,
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each strict cleaning rule."""
    job = Job(spark, data_dir)
    return cleaning.cleaning_funnel(
        job.screened_days, cleaning.build_validation_rules(job.settings.currency)
    )


def backfill_app_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows collected without an ``app_id``, with the ID looked up by title in the catalogue."""
    job = Job(spark, data_dir)
    return cleaning.recover_ids(job.history, job.catalog).select(
        "seq", "game_title", "app_id"
    )


def merge_price_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently upsert the update feed into ``stored_history``, seeding it from the history on the first run.

    Rows with a null game, shop name or date are written to ``quarantine``.
    """
    job = Job(spark, data_dir, output_dir)
    history_table = upserts.stored_history(spark, job.output("stored_history"))
    if (last_batch := history_table.last_batch()) is None:
        history_table.write(
            upserts.initial_prices(job.history), last_batch := INITIAL_BATCH
        )
    history_table.write(
        upserts.resolve_prices(upserts.to_change_records(job.updates)), last_batch + 1
    )
    input_df = union_with_label(
        "source", {"price_history": job.history, "price_updates": job.updates}
    )
    job.write(input_df.filter(~upserts.has_day_key()), "quarantine")
    return history_table.read().select(*PRICE_COLUMNS, "change_type")


def exclude_tagged_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history, excluding games with a blocked tag."""
    job = Job(spark, data_dir)
    return cleaning.exclude_tagged(job.history, job.ledger, job.settings.blocked_tags)


def established_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the titles that meet the age and record count thresholds for modelling.

    Also writes their ``history`` and ``game_list``.
    """
    job = Job(spark, data_dir, output_dir)
    established_df = job.store(
        games.established_titles(job.strict_history, job.ledger), "established_games"
    )
    titles = established_df.select("game_title")
    for table_name, df, row_id in (
        ("history", job.strict_history, "seq"),
        ("game_list", job.ledger, "row_no"),
    ):
        job.write(
            skew_join_lookup(df, titles, ["game_title"], "left_semi", row_id).select(
                *df.columns
            ),
            table_name,
        )
    return established_df


def game_info_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game dimension, with one typed row per game in the collector's ledger. Empty if no ledger exists."""
    return Job(spark, data_dir).game_details


def record_durations_and_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each collected row's discount duration and flag whether its price is the game's all-time low."""
    key_columns = {
        "game_key": F.coalesce("app_id", "game_title", F.lit("unknown_game")),
        "shop_key": F.coalesce("shop_id", "shop_name", F.lit("unknown_shop")),
    }
    enriched_df = with_durations_and_lows(
        Job(spark, data_dir).history.withColumns(key_columns), ["seq"]
    )
    return enriched_df.select(
        "seq", *key_columns, "sales_duration_days", "is_historical_low"
    )


def requested_game_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the requested games' records, numbered by date. Writes IDs with no records to ``unknown_games``."""
    job = Job(spark, data_dir, output_dir)
    valid_requests = job.requests.filter(F.col("app_id").isNotNull())
    job.write(
        games.find_missing_games(valid_requests, job.records, "no_history"),
        "unknown_games",
    )
    return games.game_histories(job.records, valid_requests)
