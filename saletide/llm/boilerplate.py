"""Line deduplication by per-site frequency: lines that appear on many pages of a host are removed as boilerplate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saletide.functions.arrays import bind_once
from saletide.llm.documents import (
    ROW_KEY_COLUMN,
    WHITE_SPACE,
    row_key,
    text_or_empty,
    join_document_results,
)
from saletide.workspace import materialize, temporary_tables

MAX_RATIO = 0.01
MIN_PAGES = 3


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _line_hash(line: Column) -> Column:
    """Hash the trimmed line for use as a comparison key. Return null for blank lines."""
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _find_frequent_lines(
    pages_df: DataFrame, site: Column, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each site's boilerplate line hashes. A site has fewer than its mean lines per page / ``max_ratio``."""
    line_hashes = F.array_distinct(
        F.array_compact(F.transform(_split_lines(), _line_hash))
    )
    counts_df = (
        pages_df.select(site, F.explode(line_hashes).alias("line"))
        .groupBy("site", "line")
        .count()
    )
    with temporary_tables() as write_temp_table:
        # Materialize both sides so AQE can split skewed sites in the join, which it won't do right after an aggregate.
        repeated_df = write_temp_table(counts_df.filter(F.col("count") >= min_pages))
        totals_df = write_temp_table(
            pages_df.groupBy(site).agg(F.count("*").alias("total"))
        )
        frequent_df = repeated_df.join(totals_df, "site").filter(
            F.col("count") / F.col("total") > max_ratio
        )
        return materialize(frequent_df.select("site", "line"))


def _remove_lines(drop_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), drop_indices
        )
        return F.array_join(F.transform(keep_indices, lambda i: lines[i]), "\n")

    return bind_once(_split_lines(), join_remaining_lines)


def drop_boilerplate(
    pages_df: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    max_loss: float = 1.0,
) -> DataFrame:
    """Remove from ``text`` every line that appears on more than ``max_ratio`` of its host's pages.

    Adds ``n_lines`` and ``n_dropped``. ``host`` is a column name or an expression, such as the host part of a URL.
    A line must also appear on at least ``min_pages`` pages, so that small sites don't lose all their text. A page
    that would lose more than the fraction ``max_loss`` of its bytes is left unchanged, since it is treated as a
    duplicate of other pages rather than as a page that shares their template.

    Text is split on line feeds, and lines are trimmed before comparison. Blank lines and lines exactly at the
    threshold are kept. A line counts once per page however often it repeats there, and duplicate rows count as
    separate pages. Null hosts are grouped as one site. Null and empty texts have no lines and are unchanged; a page
    with only boilerplate is kept with empty text. Empty input produces an empty DataFrame.

    Counting shuffles only hashes and line numbers, and no stage collects all of a host's pages into one task.
    """
    host = F.col(host) if isinstance(host, str) else host
    site = F.xxhash64(host).alias("site")
    join_key = row_key(host)
    lines_df = pages_df.select(
        site, join_key.alias(ROW_KEY_COLUMN), _split_lines().alias("lines")
    ).select(
        "site", ROW_KEY_COLUMN, F.posexplode_outer("lines").alias("number", "line")
    )
    boilerplate_df = (
        lines_df.withColumn("line", _line_hash(F.col("line")))
        .join(
            _find_frequent_lines(pages_df, site, max_ratio, min_pages),
            ["site", "line"],
            "left_semi",
        )
        .groupBy(ROW_KEY_COLUMN)
        .agg(F.collect_set("number").alias("numbers"))
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        def enforce_max_loss(remaining_text: Column) -> Column:
            return F.when(
                F.octet_length(remaining_text)
                >= (1 - max_loss) * F.octet_length("text"),
                remaining_text,
            )

        cleaned_text = F.when(
            result.isNotNull(),
            bind_once(_remove_lines(result["numbers"]), enforce_max_loss),
        )
        is_cleaned = result.isNotNull() if max_loss >= 1 else cleaned_text.isNotNull()
        return {
            "text": F.coalesce(cleaned_text, F.col("text")),
            "n_lines": F.when(text_or_empty() == "", 0)
            .otherwise(F.size(_split_lines()))
            .cast("long"),
            "n_dropped": F.when(is_cleaned, F.size(result["numbers"]))
            .otherwise(0)
            .cast("long"),
        }

    return join_document_results(
        pages_df, materialize(boilerplate_df), build_output_columns, join_key
    )
