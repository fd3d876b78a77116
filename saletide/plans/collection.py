"""Ingestion jobs that parse raw responses and exports into typed tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.columns import PRICE_COLUMNS
from saletide.functions.dates import parse_day
from saletide.operators import collection
from saletide.operators.games import price_summary
from saletide.operators.series import with_durations_and_lows
from saletide.operators.skew import skew_join_lookup, repartition_for_compute
from saletide.operators.timelines import with_positions
from saletide.plans.job import Job
from saletide.session import LENIENT_JSON_CONF, configured
from saletide.sources.csv_table import read_csv_table
from saletide.sources.price_csv import CSV_COLUMN_NAMES, PriceCsv
from saletide.sources.sinks import append_new_rows
from saletide.sources.tables import LEDGER_SCHEMA, ensure_min_partitions
from saletide.workspace import materialize


def _build_from_lookups(
    spark: SparkSession, data_dir: str, table: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply the ``table`` transform to the parsed lookups.

    If the session uses strict JSON parsing, the result is materialized while the lenient config is in effect.
    """
    job = Job(spark, data_dir)
    is_lenient = all(
        spark.conf.get(key) == value for key, value in LENIENT_JSON_CONF.items()
    )
    with configured(spark, LENIENT_JSON_CONF):
        result_df = table(
            collection.parse_lookups(
                ensure_min_partitions(job.lookups), job.settings.blocked_tags
            )
        )
        return result_df if is_lenient else materialize(result_df)


def pending_catalog_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue names the collector has not looked up yet, numbered in processing order."""
    job = Job(spark, data_dir)
    return with_positions(
        collection.get_pending_names(job.catalog, job.ledger),
        ["query_name"],
        "queue_no",
    )


def collect_status_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each raw lookup: ``ok`` or the first step that failed."""
    return _build_from_lookups(spark, data_dir, collection.status_ledger)


def collect_game_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, title, flags, release date and tags of each matched game that has no blocked tag."""
    return _build_from_lookups(spark, data_dir, collection.listed_games)


def collect_price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per price change in the raw history responses."""
    return _build_from_lookups(spark, data_dir, collection.price_records)


def collect_history_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the collector end to end on the earliest response for each pending name and return the price history.

    Appends every attempt to ``ledger``, and exports ``price_history.csv`` and ``game_list.csv``.
    """
    job = Job(spark, data_dir, output_dir)
    lookups = collection.get_earliest_lookups(
        job.lookups, collection.get_pending_names(job.catalog, job.ledger)
    )
    with configured(spark, LENIENT_JSON_CONF):
        parsed_df = materialize(
            collection.parse_lookups(
                repartition_for_compute(lookups, "lookup_id"), job.settings.blocked_tags
            )
        )
    ledger = collection.build_full_ledger(parsed_df)
    append_new_rows(ledger, job.output("ledger"), "lookup_id")

    entry_keys = ["lookup_id", "entry_no"]
    derived_columns = ["sales_duration_days", "is_historical_low"]
    records = materialize(collection.price_records(parsed_df)).withColumn(
        "shop_key", F.coalesce("shop_id", "shop_name")
    )
    history = with_durations_and_lows(records, entry_keys).select(
        *entry_keys, *PRICE_COLUMNS, *derived_columns
    )
    export_df = history.orderBy(
        "game_title", F.asc_nulls_last("record_date"), *entry_keys
    ).drop(*entry_keys)
    job.write(
        export_df.withColumnsRenamed(CSV_COLUMN_NAMES), "price_history.csv", "csv"
    )

    summary = price_summary(records, "game_key").drop("days_tracked")
    games = skew_join_lookup(
        ledger.filter(F.col("game_key").isNotNull()),
        summary,
        ["game_key"],
        row_id="lookup_id",
    )
    job.write(
        games.drop("game_key"),
        "game_list.csv",
        "csv",
        sort_by=["game_title", "lookup_id"],
    )
    return history


def load_price_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw price exports into typed rows. Writes ``rejected_files``, and invalid lines to ``quarantine``."""
    job = Job(spark, data_dir, output_dir)
    parsed_csv = PriceCsv.parse(job.csv_lines)
    job.write(parsed_csv.rejected_files, "rejected_files")
    job.write(parsed_csv.quarantine, "quarantine")
    return parsed_csv.rows


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status and line-level outcomes of each price export."""
    return PriceCsv.parse(Job(spark, data_dir).csv_lines).report


def reload_ledger_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the ledger as ``game_info.csv`` and load it again, typed. Writes any ``malformed_records`` aside."""
    job = Job(spark, data_dir, output_dir)
    write_result = job.write(job.ledger, "game_info.csv", "csv")
    read_result = read_csv_table(spark, write_result.path, LEDGER_SCHEMA, "row_no")
    job.write(read_result.malformed, "malformed_records")
    return read_result.rows.withColumn("release_date", parse_day(F.col("release_date")))
