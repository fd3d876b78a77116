"""Shared helpers for document operators: word matching, row keys, and joining results back to documents."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY_COLUMN = "key"
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key(*extra_cols: Column) -> Column:
    """Build a compact join key that distinguishes different texts with a null or duplicate ``doc_id``."""
    return F.struct(
        F.col("doc_id"), F.xxhash64(text_or_empty(), *extra_cols).alias("version")
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping matches of a regex, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
    key: Column | None = None,
) -> DataFrame:
    """Left-join ``results`` to the documents and add the columns returned by ``derive_columns``.

    ``results`` must have at most one row per ``row_key``, stored in its ``key`` column. ``derive_columns`` receives
    that row as a struct, which is null for unmatched documents. Results grow with the corpus, so they are never
    broadcast; a shuffle hash join avoids sorting the document texts.
    """
    key_col = temp_column_name()
    result_col = temp_column_name()
    packed_df = results.select(
        F.col(ROW_KEY_COLUMN).alias(key_col),
        F.struct(*results.drop(ROW_KEY_COLUMN).columns).alias(result_col),
    )
    keyed_df = docs.withColumn(key_col, row_key() if key is None else key)
    joined_df = keyed_df.join(packed_df.hint("shuffle_hash"), key_col, "left")
    return joined_df.withColumns(derive_columns(F.col(result_col))).drop(
        key_col, result_col
    )
