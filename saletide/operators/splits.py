"""Chronological train/test splits. Training rows always precede test rows in time order."""

import math
from bisect import bisect_left
from collections.abc import Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saletide.columns import TIME_ORDER_COLUMNS
from saletide.functions.records import is_from_shop
from saletide.operators.skew import HotKeys
from saletide.operators.timelines import Timelines, with_positions
from saletide.settings import PRIMARY_SHOP

TRAIN_SHARE = 0.8
MAX_FOLDS = 3


def validate_train_share(share: float) -> float:
    """Return ``share``, raising ``ValueError`` unless it is strictly between 0 and 1."""
    if not 0 < share < 1:
        raise ValueError(f"The training share must lie between 0 and 1, not {share}")
    return share


def game_cutoffs(
    records: DataFrame,
    share: float = TRAIN_SHARE,
    primary_shop: str = PRIMARY_SHOP,
    min_records: int = 10,
) -> DataFrame:
    """Return the training cutoff date for each game with at least ``min_records`` primary-shop records.

    The cutoff is the last date in the first ``share`` of the game's distinct primary-shop dates.
    """
    daily_counts = records.groupBy("app_id", "record_date").agg(
        F.count_if(is_from_shop(primary_shop)).alias("primary"),
        F.count("*").alias("all_shops"),
    )
    date_window = Window.partitionBy("app_id").orderBy("record_date")
    cumulative_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_primary_day = F.col("primary") > 0
    candidates = daily_counts.withColumns(
        {
            "date_no": F.count_if(is_primary_day).over(cumulative_window),
            "n_dates": F.count_if(is_primary_day).over(full_window),
            "n_records": F.sum("primary").over(full_window),
            "train_records": F.sum("primary").over(cumulative_window),
            "train_records_all_shops": F.sum("all_shops").over(cumulative_window),
        }
    )
    cutoff_rank = F.greatest(
        F.floor(validate_train_share(share) * F.col("n_dates")), F.lit(1)
    )
    is_cutoff = is_primary_day & (F.col("date_no") == cutoff_rank)
    return candidates.filter(is_cutoff & (F.col("n_records") >= min_records)).select(
        "app_id",
        "n_dates",
        F.col("record_date").alias("cutoff_date"),
        "train_records",
        (F.col("n_records") - F.col("train_records")).alias("test_records"),
        "train_records_all_shops",
    )


def split_by_position(rows: DataFrame, share: float = TRAIN_SHARE) -> DataFrame:
    """Add a chronological ``row_position`` and label exactly the first ``share`` of rows ``train``, the rest ``test``."""
    numbered_df = with_positions(rows, TIME_ORDER_COLUMNS, "row_position")
    n_train = math.floor(validate_train_share(share) * numbered_df.count())
    return numbered_df.withColumn(
        "split_name",
        F.when(F.col("row_position") <= n_train, "train").otherwise("test"),
    )


def _collect_cumulative_day_counts(rows: DataFrame) -> tuple[list[date], list[int]]:
    """Return the sorted dates and their cumulative row counts. Collects only one row per date to the driver."""
    daily_counts = sorted(rows.groupBy("record_date").count().collect())
    return [day for day, _ in daily_counts], list(
        accumulate(count for _, count in daily_counts)
    )


def is_in_train_split(rows: DataFrame, share: float = TRAIN_SHARE) -> Column:
    """Return a predicate matching the ``train`` rows of ``split_by_position``.

    Requires non-null dates. Only the rows on the cutoff date are sorted.
    """
    dates, cumulative_counts = _collect_cumulative_day_counts(rows)
    n_train = math.floor(
        validate_train_share(share) * max(cumulative_counts, default=0)
    )
    if not n_train:
        return F.lit(False)
    cutoff_index = bisect_left(cumulative_counts, n_train)
    record_date = F.col("record_date")
    cutoff_date = dates[cutoff_index]
    n_before = cumulative_counts[cutoff_index - 1] if cutoff_index else 0
    ranked_df = with_positions(
        rows.filter(record_date == cutoff_date).select("seq"),
        ["seq"],
        "rank",
        n_rows=cumulative_counts[cutoff_index] - n_before,
    )
    last_train_row = ranked_df.filter(F.col("rank") == n_train - n_before).first()
    return (record_date < cutoff_date) | (
        (record_date == cutoff_date) & (F.col("seq") <= last_train_row.seq)
    )


def cutoff_dates(rows: DataFrame, shares: Sequence[float]) -> list[date | None]:
    """Return the date of the last training row for each share, or None for each if the input is empty."""
    dates, cumulative_counts = _collect_cumulative_day_counts(rows)
    if not dates:
        return [None] * len(shares)
    return [
        dates[
            bisect_left(
                cumulative_counts,
                math.floor(validate_train_share(share) * cumulative_counts[-1]),
            )
        ]
        for share in shares
    ]


def expanding_folds(
    rows: DataFrame,
    hot_keys: HotKeys,
    order: Sequence[str],
    min_rows: int,
    max_folds: int = MAX_FOLDS,
) -> DataFrame:
    """Explode rows into expanding-window cross-validation folds, adding ``fold_no`` and ``is_training``.

    Rows are grouped by ``hot_keys.keys``, and groups with fewer than ``min_rows`` rows are dropped. Each fold
    validates on one of the last ``n_folds`` equal blocks of a group's ``n_samples`` rows and trains on all earlier rows.
    """
    n_samples = F.col("n_samples")
    row_no = F.col("row_no")
    numbered_df = Timelines.of(rows, hot_keys, order).running(
        {"row_no": ("sum", F.lit(1)), "n_samples": ("total", F.lit(1))}
    )
    eligible_df = numbered_df.filter(n_samples >= min_rows)
    with_fold_count_df = eligible_df.withColumn(
        "n_folds", F.least(F.floor(n_samples / 2), F.lit(max_folds)).cast("int")
    )
    n_folds = F.col("n_folds")
    block_size = F.floor(n_samples / (n_folds + 1))
    # The fold that uses this row for validation; negative for training-only rows.
    validation_fold = (
        n_folds - 1 - F.floor(F.try_divide(n_samples - row_no, block_size))
    ).cast("int")
    folds = F.when(
        n_folds > 0, F.sequence(F.greatest(validation_fold, F.lit(0)), n_folds - 1)
    )
    return with_fold_count_df.withColumn("fold_no", F.explode(folds)).withColumn(
        "is_training", F.col("fold_no") > validation_fold
    )
