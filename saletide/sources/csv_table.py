"""Read standard CSV files with headers and multiline quoted fields into a typed table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType

from saletide.functions.csv_fields import (
    column_names,
    field_text,
    field_text_or_empty,
    split_raw_fields,
)
from saletide.functions.dates import parse_day
from saletide.functions.numbers import parse_number
from saletide.functions.text import normalize_id
from saletide.operators.skew import skew_join_lookup
from saletide.operators.timelines import with_positions
from saletide.sources.csv_records import read_records
from saletide.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvTable:
    """The result of a CSV read: typed ``rows``, and ``malformed`` records as ``file_name`` and ``record_text``."""

    rows: DataFrame
    malformed: DataFrame


def all_files_have_columns(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> bool:
    """Return whether every file's header line contains all ``columns``. ``path`` is a file, directory or glob."""
    lines = spark.read.text(path).filter(F.col("_metadata.file_block_start") == 0)
    numbered = lines.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("number")
    )
    headers = numbered.groupBy("file_path").agg(
        column_names(F.min_by("value", "number")).alias("header")
    )
    return headers.filter(
        F.size(F.array_except(F.lit(list(columns)), "header")) > 0
    ).isEmpty()


def _try_cast(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DateType):
        return parse_day(text)
    if isinstance(data_type, DoubleType):
        return parse_number(text)
    if isinstance(data_type, IntegralType):
        return normalize_id(text).try_cast(data_type)
    return text.try_cast(data_type)


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: str,
    row_number_col: str | None = None,
    keep_empty_text: bool = False,
    line_sep: str = "\n",
) -> CsvTable:
    """Read CSV files into ``schema``, matching columns by name rather than position. Large files are split.

    Missing columns and values that can't be cast become null. So do empty fields, unless they are quoted and
    ``keep_empty_text`` is set. Empty lines are skipped. Records with an unclosed quote or the wrong field count are
    returned as malformed, and their count is logged. ``row_number_col`` is generated from the record order unless
    every file already has that column. The default ``line_sep`` handles both LF and CRLF line endings.
    """
    column_types = {field.name: field.dataType for field in DataType.fromDDL(schema)}
    text = F.col("record_text")
    header = F.col("header")
    fields = F.col("fields")
    records = read_records(spark, path, line_sep).filter(text != "")
    header_aggs = F.min("record_no").alias("header_no"), column_names(
        F.min_by(text, "record_no")
    ).alias("header")
    column_indices = F.array(
        *[(F.array_position(header, name) - 1).cast("int") for name in column_types]
    )
    headers = materialize(
        records.groupBy("file_name")
        .agg(*header_aggs)
        .withColumn("places", column_indices)
    )

    with_headers = skew_join_lookup(
        records, headers, ["file_name"], "inner", "record_no"
    )
    tokenized = with_headers.filter(F.col("record_no") > F.col("header_no")).withColumn(
        "fields", split_raw_fields(text)
    )
    is_well_formed = F.col("is_whole") & F.array_size(fields).eqNullSafe(F.size(header))
    raw = tokenized.select(
        F.col("file_name").alias("_file"),
        F.col("record_no").alias("_place"),
        F.when(~is_well_formed, text).alias("_text"),
        *[
            F.get(fields, F.col("places")[index]).alias(name)
            for index, name in enumerate(column_types)
        ],
    )
    unquote = field_text_or_empty if keep_empty_text else field_text
    unquoted = raw.withColumns({name: unquote(F.col(name)) for name in column_types})
    parsed = materialize(
        unquoted.withColumns(
            {
                name: _try_cast(F.col(name), data_type)
                for name, data_type in column_types.items()
            }
        )
    )
    valid = parsed.filter(F.col("_text").isNull())
    malformed = parsed.filter(F.col("_text").isNotNull())
    if n_malformed := malformed.count():
        log.warning("Set aside %d malformed records of %s", n_malformed, path)
    if (
        row_number_col
        and not headers.filter(~F.array_contains(header, row_number_col)).isEmpty()
    ):
        valid = with_positions(
            valid.drop(row_number_col), ["_file", "_place"], row_number_col
        )
    return CsvTable(
        valid.select(*column_types),
        malformed.select("_file", "_text").toDF("file_name", "record_text"),
    )
