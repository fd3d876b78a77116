"""Writers for tables and reports."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saletide.functions.dates import REPORT_DATE_FORMAT, format_report_date
from saletide.sources.csv_table import all_files_have_columns, read_csv_table
from saletide.sources.files import exists, list_names
from saletide.sources.tables import require_columns

log = logging.getLogger(__name__)

# Standard CSV in which commas, quotes, line breaks and surrounding whitespace survive a round trip.
_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
# With a nullValue that never occurs in the data, quoted empty fields read as empty strings and unquoted ones as null.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, "multiLine": True, "nullValue": uuid.uuid4().hex},
}
_REPORT_SCHEMA = (
    "app_id string, sale_number int, bucket string, offset_days int, start_date string, duration_days int, "
    "predicted_discount double"
)


@dataclass(frozen=True)
class WrittenTable:
    """The path, row count, format and schema of a written table."""

    path: str
    rows: int
    file_format: str
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table back from storage."""
        options = _READ_OPTIONS[self.file_format]
        return spark.read.load(
            self.path, format=self.file_format, schema=self.schema, **options
        )


def write_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    sort_by: Sequence[str] = (),
    **options,
) -> WrittenTable:
    """Write a table as ``parquet`` or ``csv`` with headers, sorted by ``sort_by`` across files in file name order.

    Overwrites an existing table, but raises ``FileExistsError`` if the path contains anything else.
    """
    if file_format not in _WRITE_OPTIONS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {', '.join(_WRITE_OPTIONS)}"
        )
    if not all(
        name.startswith(("part-", "_")) for name in list_names(rows.sparkSession, path)
    ):
        raise FileExistsError(
            f"{path} holds something other than a table that Spark wrote"
        )
    observation = Observation()
    observed_df = (rows.orderBy(*sort_by) if sort_by else rows).observe(
        observation, F.count("*").alias("rows")
    )
    observed_df.write.save(
        path,
        format=file_format,
        mode="overwrite",
        **_WRITE_OPTIONS[file_format],
        **options,
    )
    table = WrittenTable(path, observation.get["rows"], file_format, rows.schema)
    log.info("Wrote %d rows to %s", table.rows, path)
    return table


def append_new_rows(rows: DataFrame, path: str, key: str) -> None:
    """Append rows whose unique ``key`` is not yet in the Parquet table, so reruns are idempotent."""
    spark = rows.sparkSession
    if exists(spark, path):
        rows = rows.join(spark.read.schema(rows.schema).parquet(path), key, "left_anti")
    rows.write.parquet(path, mode="append")


def write_forecast_report(forecasts: DataFrame, path: str) -> WrittenTable | None:
    """Write forecasts as CSV sorted by title, shop and start date, with DD/MM/YYYY dates. Skip the write if empty."""
    require_columns(forecasts, ["game_title", "shop_name", "start_date", "window_end"])
    if forecasts.isEmpty():
        log.warning("No forecasts, so no report at %s", path)
        return None
    sorted_forecasts = forecasts.orderBy(
        "game_title", "shop_name", "start_date", *forecasts.columns
    )
    return write_table(format_report_dates(sorted_forecasts), path, "csv")


def format_report_dates(forecasts: DataFrame) -> DataFrame:
    """Format ``start_date`` and ``window_end`` using the report date format."""
    return forecasts.withColumns(
        {name: format_report_date(F.col(name)) for name in ("start_date", "window_end")}
    )


def read_forecast_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the forecast sales written by ``write_forecast_report``, parsing ``start_date`` back to a date."""
    columns = StructType.fromDDL(_REPORT_SCHEMA).names
    if not all_files_have_columns(spark, path, columns):
        raise ValueError(
            f"{path} is no forecast report with the columns {', '.join(columns)}"
        )
    sales = read_csv_table(spark, path, _REPORT_SCHEMA, keep_empty_text=True).rows
    return sales.withColumn("start_date", F.to_date("start_date", REPORT_DATE_FORMAT))
