"""Regression metrics for forecasts and classification metrics for sale windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saletide.functions.numbers import zero_if_null
from saletide.operators.ranking import top_rows
from saletide.operators.reshape import aggregate_to_rows
from saletide.operators.skew import HotKeys
from saletide.operators.timelines import Timelines
from saletide.workspace import materialize


def regression_errors(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return aggregate expressions for ``mae``, ``rmse`` and ``r2`` (1 - SSE/SST, null for a constant label)."""
    error = predicted - actual
    mse = F.avg(error * error)
    return {
        "mae": F.avg(F.abs(error)),
        "rmse": F.sqrt(mse),
        "r2": 1 - F.try_divide(mse, F.var_pop(actual)),
    }


def leaderboard(df: DataFrame, label_col: str, models: Sequence[str]) -> DataFrame:
    """Return error metrics for the prediction columns ``models``, ranked by ``mae``. Empty input yields no rows."""
    model_metrics = [
        {
            "model_name": F.lit(model),
            "n_test": F.count("*"),
            **regression_errors(F.col(label_col), F.col(model)),
        }
        for model in models
    ]
    scores = aggregate_to_rows(df, model_metrics).filter(F.col("n_test") > 0)
    return top_rows(scores, ["mae", "model_name"], len(models), "mae_rank").select(
        *scores.columns, "mae_rank"
    )


def window_metrics(
    df: DataFrame,
    keys: Sequence[str],
    is_positive: Column,
    score: Column,
    mean_cols: dict[str, Column],
    threshold: float = 0.5,
    unbounded: bool = False,
) -> DataFrame:
    """Compute ``n_rows``, the means of ``mean_cols`` and classification metrics per group in a single pass.

    ``window_f1`` treats scores at or above ``threshold`` as positive. ``window_pr_auc`` is the non-interpolated
    average precision, with tied scores sharing one threshold. Both are 0 where undefined.

    Rows are pre-aggregated by distinct score before ranking. Scores derived from whole days have low
    cardinality. Set ``unbounded`` for high-cardinality scores, so that oversized groups are split for ranking.
    """
    score_counts = df.groupBy(*keys, score.alias("_score")).agg(
        F.count("*").alias("_rows"),
        F.count_if(is_positive).alias("_positives"),
        *[
            F.struct(F.sum(col).alias("sum"), F.count(col).alias("n")).alias(name)
            for name, col in mean_cols.items()
        ],
    )
    hot_keys = HotKeys(tuple(keys))
    if unbounded:
        score_counts = materialize(score_counts)
        hot_keys = HotKeys.find(score_counts, keys)
    cumulative_counts = Timelines.of(
        score_counts, hot_keys, [F.desc("_score")]
    ).running(
        {
            "_rows_so_far": ("sum", F.col("_rows")),
            "_positives_so_far": ("sum", F.col("_positives")),
        }
    )

    def sum_flagged(count_col: str) -> Column:
        return zero_if_null(
            F.sum(F.when(F.col("_score") >= threshold, F.col(count_col)))
        )

    positives = F.sum("_positives")
    precision = F.col("_positives_so_far") / F.col("_rows_so_far")
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("_rows").alias("n_rows"),
        *[
            F.try_divide(F.sum(F.col(name)["sum"]), F.sum(F.col(name)["n"])).alias(name)
            for name in mean_cols
        ],
        zero_if_null(
            F.try_divide(
                2 * sum_flagged("_positives"), sum_flagged("_rows") + positives
            )
        ).alias("window_f1"),
        zero_if_null(
            F.try_divide(F.sum(F.col("_positives") * precision), positives)
        ).alias("window_pr_auc"),
    )
