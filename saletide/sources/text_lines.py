"""Read text files as numbered lines and parse single-line CSV records using each file's header."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.functions.csv_fields import column_names, field_text, split_raw_fields
from saletide.operators.skew import HotKeys, skew_join_lookup
from saletide.operators.timelines import Timelines
from saletide.workspace import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob into ``line_id``, ``file_name`` and ``line_text``. Raise if the path is missing.

    Line IDs are consecutive from 1 across files in name order, regardless of how Spark splits the input.
    Only the per-split line counts are sorted, which avoids a global sort of the lines.
    """
    raw_lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line_text"),
    )
    # Input splits depend on the number of live executors, so materialize to read the files only once.
    lines = materialize(raw_lines)
    split_keys = ["file_name", "_split"]
    split_sizes = materialize(
        lines.groupBy(*split_keys).agg(
            F.max("_id").alias("_last_id"), F.count("*").alias("_lines")
        )
    )
    end_offsets = Timelines.of(
        split_sizes, HotKeys.find(split_sizes, []), split_keys
    ).running({"_end": ("sum", F.col("_lines"))})
    line_id = F.col("_end") - (F.col("_last_id") - F.col("_id"))
    return lines.join(end_offsets, split_keys).select(
        line_id.alias("line_id"), "file_name", "line_text"
    )


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header_id``, ``header_text`` and the parsed column names in ``header``."""
    first_lines = lines.groupBy("file_name").agg(
        F.min(F.struct("line_id", "line_text")).alias("_first")
    )
    header_text = F.col("_first.line_text")
    return first_lines.select(
        "file_name",
        F.col("_first.line_id").alias("header_id"),
        header_text.alias("header_text"),
        column_names(header_text).alias("header"),
    )


def split_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join data lines to their file's header, split them into raw ``fields`` and flag problems in ``line_fault``.

    ``line_fault`` is ``skipped`` for empty lines and repeated headers, ``malformed`` for an unclosed quote or
    the wrong number of fields, and null otherwise.
    """
    line_text = F.col("line_text")
    data_lines = skew_join_lookup(
        lines, headers, ["file_name"], "inner", "line_id"
    ).filter(F.col("line_id") > F.col("header_id"))
    is_malformed = F.col("fields").isNull() | (F.size("fields") != F.size("header"))
    line_fault = F.when(
        (line_text == "") | (line_text == F.col("header_text")), "skipped"
    ).when(is_malformed, "malformed")
    return data_lines.withColumn("fields", split_raw_fields(line_text)).withColumn(
        "line_fault", line_fault
    )


def with_field_columns(
    lines: DataFrame, column_to_header: Mapping[str, str]
) -> DataFrame:
    """Extract each mapped column as a string from the first field with a matching header, or null if none matches."""
    field_indices = {
        name: (F.array_position("header", header) - 1).cast("int")
        for name, header in column_to_header.items()
    }
    raw_df = lines.withColumns(
        {name: F.get("fields", index) for name, index in field_indices.items()}
    )
    return raw_df.withColumns(
        {name: field_text(F.col(name)) for name in column_to_header}
    )
