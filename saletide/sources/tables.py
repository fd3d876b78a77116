"""Readers for the input tables. All support Parquet; the history, ledger and catalog also support CSV."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saletide.columns import HISTORY_COLUMNS, PRICE_COLUMNS, PRICE_NUMERIC_COLUMNS
from saletide.functions.csv_fields import field_text, split_raw_fields
from saletide.functions.numbers import finite_or_null
from saletide.operators.timelines import with_positions
from saletide.sources.csv_table import all_files_have_columns, read_csv_table
from saletide.sources.files import exists
from saletide.sources.price_csv import CSV_COLUMN_NAMES, read_price_csv
from saletide.sources.text_lines import read_lines

log = logging.getLogger(__name__)

UPDATES_SCHEMA = (
    "update_id bigint, fetched_at timestamp, app_id string, game_title string, record_date date, price double, "
    "regular_price double, sales_percentage double, shop_id string, shop_name string, currency string"
)
LOOKUPS_SCHEMA = (
    "lookup_id bigint, fetched_at timestamp, query_name string, search_status int, search_body string, "
    "info_status int, info_body string, history_status int, history_body string, prices_status int, "
    "prices_body string"
)
_SAVED_HISTORY_SCHEMA = (
    "seq bigint, app_id string, game_title string, date date, price double, regular_price double, "
    "sales_percentage double, shop_id string, shop_name string, currency string"
)
LEDGER_SCHEMA = (
    "row_no bigint, query_name string, app_id string, game_title string, mature string, early_access string, "
    "release_date string, tags string, history_rows int, latest_prices_rows int, fetch_status string, "
    "error_text string"
)


def resolve_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return a table's path in ``data_dir``: ``NAME.parquet``, or ``NAME.csv`` if only the CSV exists."""
    parquet_path, csv_path = (
        f"{data_dir}/{table_name}.{suffix}" for suffix in ("parquet", "csv")
    )
    return (
        csv_path
        if not exists(spark, parquet_path) and exists(spark, csv_path)
        else parquet_path
    )


def _is_csv(path: str) -> bool:
    return path.rstrip("/").endswith(".csv")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty at planning time."""
    return (
        spark.range(1)
        .limit(0)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
    )


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Raise a ``ValueError`` listing any missing required columns."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")


def conform_prices(df: DataFrame) -> DataFrame:
    """Require the nine price columns and cast them to their expected types. Invalid dates and numbers become null."""
    require_columns(df, PRICE_COLUMNS)
    return df.withColumns(
        {
            **{name: F.col(name).cast("string") for name in PRICE_COLUMNS},
            **{
                name: finite_or_null(F.col(name).try_cast("double"))
                for name in PRICE_NUMERIC_COLUMNS
            },
            "record_date": F.col("record_date").try_cast("date"),
        }
    )


def read_price_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the price change log, returning only ``seq`` and the nine price columns.

    CSV with a ``seq`` column, as written by the cleaning jobs, is read back unchanged. For other exports, ``seq``
    follows line order, and a file missing a required column raises ``ValueError``. For Parquet without ``seq``,
    rows are numbered after sorting by the price columns.
    """
    if _is_csv(path):
        if all_files_have_columns(spark, path, ["seq", *CSV_COLUMN_NAMES.values()]):
            saved_history = read_csv_table(
                spark, path, _SAVED_HISTORY_SCHEMA, keep_empty_text=True
            )
            return saved_history.rows.withColumnRenamed("date", "record_date").select(
                *HISTORY_COLUMNS
            )
        parsed = read_price_csv(spark, path)
        if rejected_file := parsed.rejected_files.first():
            raise ValueError(
                f"Missing required columns in {rejected_file.file_name}: {rejected_file.missing_columns}"
            )
        if n_quarantined := parsed.quarantine.count():
            log.warning(
                "Left out %d malformed or badly dated lines of %s", n_quarantined, path
            )
        return parsed.rows.select(F.col("line_id").alias("seq"), *PRICE_COLUMNS)
    df = conform_prices(spark.read.parquet(path))
    if "seq" not in df.columns:
        df = with_positions(df.select(*PRICE_COLUMNS), PRICE_COLUMNS, "seq")
    return df.select(*HISTORY_COLUMNS)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the collector's lookup ledger. Return an empty DataFrame if it does not exist, as on the first run."""
    if not exists(spark, path):
        return empty_table(spark, StructType.fromDDL(LEDGER_SCHEMA))
    return (
        read_csv_table(spark, path, LEDGER_SCHEMA, "row_no").rows
        if _is_csv(path)
        else spark.read.parquet(path)
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the store catalog (``entry_no``, ``appid``, ``app_name``). CSV has two columns and an optional header."""
    if not _is_csv(path):
        return spark.read.parquet(path)
    valid_lines = (
        read_lines(spark, path)
        .withColumn("fields", split_raw_fields(F.col("line_text")))
        .filter(F.size("fields") == 2)
    )
    raw_appid, app_name = (field_text(F.get("fields", index)) for index in (0, 1))
    appid = raw_appid.try_cast("bigint")
    is_header = raw_appid.isNotNull() & appid.isNull()
    return valid_lines.filter(~is_header).select(
        F.col("line_id").alias("entry_no"),
        appid.alias("appid"),
        app_name.alias("app_name"),
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that has fewer partitions than cores, so expensive parsing uses the whole cluster."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
