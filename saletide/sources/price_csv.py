"""Read price history from CSV exports with per-file headers, rejecting invalid files and quarantining invalid lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.columns import PRICE_COLUMNS, PRICE_NUMERIC_COLUMNS
from saletide.functions.dates import parse_day
from saletide.functions.numbers import parse_number
from saletide.functions.text import join_matching_names
from saletide.sources.text_lines import (
    extract_file_headers,
    read_lines,
    split_data_lines,
    with_field_columns,
)
from saletide.workspace import materialize

# Maps each price column to its CSV header name.
CSV_COLUMN_NAMES = {
    name: "date" if name == "record_date" else name for name in PRICE_COLUMNS
}
# Computed from a game's full history, so it would leak future information into a model.
LEAKAGE_COLUMN = "is_historical_low"

_LINE_COUNT_COLUMNS = {
    "skipped": "skipped_lines",
    "malformed": "malformed_lines",
    "bad_date": "bad_date_lines",
    "loaded": "loaded_rows",
}


@dataclass(frozen=True)
class PriceCsv:
    """Parsed price files: ``files`` holds header validation results and ``lines`` each data line's ``outcome``."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def parse(cls, lines: DataFrame) -> "PriceCsv":
        """Parse the output of ``read_lines`` and materialize the result for reuse by all properties."""
        missing_columns = join_matching_names(
            {
                name: ~F.array_contains("header", name)
                for name in sorted(CSV_COLUMN_NAMES.values())
            }
        )
        files = materialize(
            extract_file_headers(lines).withColumns(
                {
                    "missing_columns": missing_columns,
                    "is_accepted": missing_columns == "",
                    "has_leakage_column": F.array_contains("header", LEAKAGE_COLUMN),
                }
            )
        )
        raw_df = with_field_columns(split_data_lines(lines, files), CSV_COLUMN_NAMES)
        parsed_date = parse_day(F.col("record_date"))
        outcome = F.coalesce(
            F.when(~F.col("is_accepted"), "rejected"),
            F.col("line_fault"),
            F.when(F.col("record_date").isNotNull() & parsed_date.isNull(), "bad_date"),
            F.lit("loaded"),
        )
        typed_df = raw_df.withColumns(
            {
                "outcome": outcome,
                "record_date": parsed_date,
                **{name: parse_number(F.col(name)) for name in PRICE_NUMERIC_COLUMNS},
            }
        )
        quarantined_text = F.when(
            F.col("outcome").isin("malformed", "bad_date"), F.col("line_text")
        ).alias("line_text")
        return cls(
            files,
            materialize(
                typed_df.select(
                    "line_id", "file_name", "outcome", quarantined_text, *PRICE_COLUMNS
                )
            ),
        )

    @property
    def rows(self) -> DataFrame:
        """The typed rows loaded from accepted files."""
        return self.lines.filter(F.col("outcome") == "loaded").select(
            "line_id", "file_name", *PRICE_COLUMNS
        )

    @property
    def quarantine(self) -> DataFrame:
        """Lines that are malformed or have an invalid date, with the rejection ``reason``."""
        invalid_lines = self.lines.filter(F.col("line_text").isNotNull())
        return invalid_lines.select(
            "file_name", "line_id", F.col("outcome").alias("reason"), "line_text"
        )

    @property
    def rejected_files(self) -> DataFrame:
        """Rejected files and the required columns they are missing."""
        return self.files.filter(~F.col("is_accepted")).select(
            "file_name", "missing_columns"
        )

    @property
    def report(self) -> DataFrame:
        """Per-file validation status and line counts by outcome."""
        line_counts = self.lines.groupBy("file_name").agg(
            F.count("*").alias("data_lines"),
            *[
                F.count_if(F.col("outcome") == outcome).alias(name)
                for outcome, name in _LINE_COUNT_COLUMNS.items()
            ],
        )
        file_statuses = self.files.select(
            "file_name", "missing_columns", "is_accepted", "has_leakage_column"
        )
        return file_statuses.join(line_counts, "file_name", "left").fillna(0)


def read_price_csv(spark: SparkSession, path: str) -> PriceCsv:
    """Parse price CSVs from a file, directory or glob. Raise an error if the path does not exist."""
    return PriceCsv.parse(read_lines(spark, path))
