"""Splittable reader for CSV files with multiline quoted fields, using one task per input split.

Spark's ``multiLine`` option reads each file in a single task, because a task can't tell whether its split starts inside
quotes. This module reads files as lines instead. A line's effect on the quote state depends only on that line: it
preserves, toggles or sets the state. The state can therefore be derived from a running count of toggles since the last
line that set it. The count is computed within each split first, then across splits using one row per split.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from saletide.functions.csv_fields import has_closed_quotes
from saletide.workspace import materialize, temporary_tables

MAX_RECORD_BYTES = 64 << 20

_SPLIT_KEY = ["file_name", "split"]
_RECORD_KEY = ["file_name", "record_no"]
_QUOTE_STATES = (0, 1)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0)


def _compose_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace ``after``, each row's end state indexed by start state, with the cumulative transition up to that row."""
    from_outside, from_inside = (F.col("after")[state] for state in _QUOTE_STATES)
    with_flip_counts = transitions.withColumn(
        "flips", F.count_if(from_outside > from_inside).over(_cumulative_window(window))
    )
    implied_start = F.when(from_outside == from_inside, from_outside + F.col("flips"))
    last_implied_start = F.last(implied_start, ignorenulls=True).over(
        _cumulative_window(window)
    )
    end_states = [
        ((F.coalesce(last_implied_start, F.lit(state)) + F.col("flips")) % 2).cast(
            "int"
        )
        for state in _QUOTE_STATES
    ]
    return with_flip_counts.withColumn("after", F.array(*end_states)).drop("flips")


def _read_lines_with_states(spark: SparkSession, path: str, line_sep: str) -> DataFrame:
    """Read lines with their quote states and running record count (``begun``) for both possible split start states."""
    line = F.col("value")
    ends_in_quotes = [
        (~has_closed_quotes(text)).cast("int")
        for text in (line, F.concat(F.lit('"'), line))
    ]
    lines = spark.read.text(path, lineSep=line_sep).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        line.alias("text"),
        F.when(line.contains('"'), F.array(*ends_in_quotes))
        .otherwise(F.lit(list(_QUOTE_STATES)))
        .alias("after"),
    )
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("place")
    start_states = F.coalesce(
        F.lag("after").over(split_window), F.lit(list(_QUOTE_STATES))
    )
    records_started = [
        F.count_if(F.col("before")[state] == 0).over(_cumulative_window(split_window))
        for state in _QUOTE_STATES
    ]
    return (
        _compose_transitions(lines, split_window)
        .withColumn("before", start_states)
        .withColumn("begun", F.array(*records_started))
    )


def _compute_split_starts(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote ``state`` and its record offset within the file (``earlier``)."""
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        *[F.max_by(name, "place").alias(name) for name in ("after", "begun")]
    )
    file_window = Window.partitionBy("file_name").orderBy("split")
    records_started = F.col("begun")[F.col("state")]
    split_states = _compose_transitions(splits, file_window).withColumn(
        "state", F.lag(F.col("after")[0], 1, 0).over(file_window)
    )
    return split_states.select(
        *_SPLIT_KEY,
        "state",
        (
            F.sum(records_started).over(_cumulative_window(file_window))
            - records_started
        ).alias("earlier")
    )


def read_records(
    spark: SparkSession,
    path: str,
    line_sep: str = "\n",
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read a file, directory or glob as ``file_name``, 1-based ``record_no``, ``record_text`` and ``is_whole``.

    A record's trailing carriage return is stripped, and line endings inside quotes are preserved. An unclosed quote
    could consume the rest of the file, so a record larger than ``max_record_bytes`` is returned as separate lines
    with ``is_whole`` set to false. Raises an error if the path does not exist.
    """
    with temporary_tables() as materialize_temp:
        lines = materialize_temp(_read_lines_with_states(spark, path, line_sep))
        start_state, end_state, records_started = (
            F.col(name)[F.col("state")] for name in ("before", "after", "begun")
        )
        numbered = lines.join(
            materialize_temp(_compute_split_starts(lines)), _SPLIT_KEY
        ).withColumn("record_no", F.col("earlier") + records_started)
        single_line_records = numbered.filter(start_state + end_state == 0)
        fragments = numbered.filter(start_state + end_state > 0)

        record_sizes = fragments.groupBy(*_RECORD_KEY).agg(
            F.sum(F.octet_length("text") + 1).alias("bytes")
        )
        oversized_records = materialize_temp(
            record_sizes.filter(F.col("bytes") > max_record_bytes)
        )
        sorted_fragments = F.sort_array(
            F.collect_list(F.struct("split", "place", "text"))
        )
        grouped_fragments = fragments.join(
            oversized_records, _RECORD_KEY, "left_anti"
        ).groupBy(*_RECORD_KEY)
        multiline_records = grouped_fragments.agg(
            F.array_join(sorted_fragments["text"], line_sep).alias("text")
        )

        def format_records(df: DataFrame, is_whole: bool) -> DataFrame:
            text = F.col("text")
            stripped_text = F.when(
                text.endswith("\r"), F.left(text, F.length(text) - 1)
            ).otherwise(text)
            return df.select(
                *_RECORD_KEY,
                stripped_text.alias("record_text"),
                F.lit(is_whole).alias("is_whole")
            )

        oversized_fragments = fragments.join(
            oversized_records, _RECORD_KEY, "left_semi"
        )
        return materialize(
            format_records(single_line_records, True)
            .union(format_records(multiline_records, True))
            .union(format_records(oversized_fragments, False))
        )
