"""Shared job context: input tables, derived tables and the output directory."""

import posixpath
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.functions.dates import to_utc_date
from saletide.functions.records import is_from_shop
from saletide.operators import cleaning, daily, feature_tables, games, upserts
from saletide.operators.series import filter_series_rows
from saletide.settings import Settings
from saletide.sources import tables
from saletide.sources.files import exists
from saletide.sources.price_csv import CSV_COLUMN_NAMES
from saletide.sources.sinks import WrittenTable, write_table
from saletide.sources.text_lines import read_lines
from saletide.workspace import materialize, new_scratch_path


class Job:
    """A single run over a data directory. Tables are loaded or derived lazily on first access.

    ``data_dir`` may also point to a price history file with any name, with the other tables in the same directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        as_of: date | None = None,
    ):
        settings = Settings.of(spark)
        self.spark = spark
        self.settings = replace(settings, as_of=as_of or settings.as_of)
        self._history_path = (
            data_dir if data_dir.endswith((".csv", ".parquet")) else None
        )
        self._data_dir = (
            (posixpath.dirname(data_dir) or ".") if self._history_path else data_dir
        )
        self._output_dir = output_dir

    @cached_property
    def output_dir(self) -> str:
        """The output directory. Defaults to a new path in the shared scratch directory."""
        return self._output_dir or new_scratch_path(self.spark, "output")

    def output(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.output_dir}/{name}"

    def continued_by_feed(self, before: date | None = None) -> "Job":
        """Return a copy of this job with the update feed appended to its history.

        If ``before`` is given, only messages fetched before that UTC date are appended.
        """
        messages = (
            self.updates.filter(to_utc_date(F.col("fetched_at")) < before)
            if before
            else self.updates
        )
        updated_job = Job(
            self.spark,
            self._history_path or self._data_dir,
            self.output_dir,
            self.settings.as_of,
        )
        updated_job.history = upserts.append_feed(self.history, messages)
        return updated_job

    def write(
        self,
        df: DataFrame,
        name: str,
        file_format: str = "parquet",
        sort_by: Sequence[str] = (),
    ) -> WrittenTable:
        """Overwrite the named output table."""
        return write_table(df, self.output(name), file_format, sort_by)

    def store(
        self,
        df: DataFrame,
        name: str,
        file_format: str = "parquet",
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the named output table and read it back."""
        return self.write(df, name, file_format, sort_by).read(self.spark)

    def store_history(
        self, df: DataFrame, name: str, file_format: str, sort_by: Sequence[str] = ()
    ) -> DataFrame:
        """Store price rows in a layout that another job can read as input. CSV output goes to ``NAME.csv``."""
        if file_format != "csv":
            return self.store(df, name, file_format, sort_by)
        csv_df = df.withColumnsRenamed(CSV_COLUMN_NAMES)
        sort_cols = [CSV_COLUMN_NAMES.get(column, column) for column in sort_by]
        return self.store(csv_df, f"{name}.csv", file_format, sort_cols).toDF(
            *df.columns
        )

    def _input(self, name: str) -> str:
        if name == "price_history" and self._history_path:
            return self._history_path
        return tables.resolve_table_path(self.spark, self._data_dir, name)

    @cached_property
    def history(self) -> DataFrame:
        """The raw price change history. Only non-finite numbers have been cleaned."""
        return tables.read_price_history(self.spark, self._input("price_history"))

    @cached_property
    def updates(self) -> DataFrame:
        """The feed of price update messages that follows the history."""
        return tables.conform_prices(
            self.spark.read.parquet(self._input("price_updates"))
        )

    @cached_property
    def ledger(self) -> DataFrame:
        """The ledger of the collector's previous lookups."""
        return tables.read_ledger(self.spark, self._input("game_info"))

    @cached_property
    def catalog(self) -> DataFrame:
        """The store's game catalog."""
        return tables.read_catalog(self.spark, self._input("app_catalog"))

    @cached_property
    def lookups(self) -> DataFrame:
        """The raw responses from the price API."""
        return self.spark.read.parquet(self._input("api_lookups"))

    @cached_property
    def csv_lines(self) -> DataFrame:
        """Raw price export lines, from the ``price_exports`` directory if it exists, else from ``price_csv_lines``."""
        exports_dir = f"{self._data_dir}/price_exports"
        if exists(self.spark, exports_dir):
            return read_lines(self.spark, exports_dir)
        return self.spark.read.parquet(self._input("price_csv_lines"))

    @cached_property
    def requests(self) -> DataFrame:
        """User requests for a game's price history or forecast."""
        return self.spark.read.parquet(self._input("forecast_requests"))

    @cached_property
    def records(self) -> DataFrame:
        """The history after basic cleaning."""
        return cleaning.clean_basic(self.history, self.settings.currency)

    @cached_property
    def primary_records(self) -> DataFrame:
        """The primary shop's records."""
        return self.records.filter(is_from_shop(self.settings.primary_shop))

    @cached_property
    def series_records(self) -> DataFrame:
        """The records with an identified shop."""
        return filter_series_rows(self.records)

    @cached_property
    def screened_days(self) -> DataFrame:
        """The strict validation result for each game, shop and day."""
        return cleaning.validate_daily_rows(
            self.history,
            self.catalog,
            cleaning.build_validation_rules(self.settings.currency),
        )

    @cached_property
    def strict_history(self) -> DataFrame:
        """The materialized history after strict cleaning."""
        return materialize(cleaning.get_strictly_cleaned_rows(self.screened_days))

    @cached_property
    def game_details(self) -> DataFrame:
        """One typed row per game in the ledger."""
        return games.game_details(self.ledger)

    @cached_property
    def priced_games(self) -> DataFrame:
        """The game details with their price summaries."""
        return games.with_price_summary(self.game_details, self.history)

    @cached_property
    def _unstored_pooled_rows(self) -> DataFrame:
        return feature_tables.pooled_rows(
            self.strict_history, self.priced_games, self.settings.as_of
        )

    @cached_property
    def pooled_rows(self) -> DataFrame:
        """The materialized pooled features, before imputing missing values and dropping unlabelled rows."""
        return feature_tables.materialize_pooled(self._unstored_pooled_rows)

    @cached_property
    def pooled_table(self) -> DataFrame:
        """The feature table for the pooled models."""
        return feature_tables.impute_and_filter_pooled(self.pooled_rows)

    @cached_property
    def anonymous_pooled_table(self) -> DataFrame:
        """``pooled_table`` with only date and shop ID as identifiers, to avoid sorting and storing titles and names."""
        features = self._unstored_pooled_rows.drop(
            "seq", "app_id", "game_title", "shop_name"
        )
        return feature_tables.impute_and_filter_pooled(
            feature_tables.materialize_pooled(features)
        )

    @cached_property
    def primary_pooled_table(self) -> DataFrame:
        """``pooled_table`` filtered to the primary shop. Other shops are computed only as needed for the medians."""
        all_features = self._unstored_pooled_rows
        primary_features = feature_tables.materialize_pooled(
            all_features.filter(F.col("shop_id") == self.settings.primary_shop_id)
        )
        return feature_tables.impute_and_filter_pooled(primary_features, all_features)

    @cached_property
    def serving_snapshot(self) -> DataFrame:
        """Each game's current feature row for the pooled models."""
        return feature_tables.serving_snapshot(
            self.pooled_rows,
            self.pooled_table,
            self.settings.as_of,
            self.settings.primary_shop,
        )

    def price_spans(self, records: DataFrame) -> DataFrame:
        """Compute the constant-price spans in the given records."""
        return daily.price_spans(records, self.settings.primary_shop)

    def stored_spans(self, records: DataFrame) -> DataFrame:
        """Materialize ``price_spans`` for reuse. Spans are far smaller than the daily rows each use expands them to."""
        return daily.materialize_spans(self.price_spans(records))

    def daily_features(self, records: DataFrame) -> DataFrame:
        """Build the daily feature table for the given records, backed by materialized spans for reuse."""
        return daily.daily_features(self.stored_spans(records))

    def record_features(self, records: DataFrame) -> DataFrame:
        """Build the record-level feature table for the given records."""
        return feature_tables.record_features(
            records, self.priced_games, self.settings.as_of
        )
