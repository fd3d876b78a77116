"""Sale seasonality by calendar month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saletide.operators.daily import sale_episodes


def monthly_sales(spans: DataFrame) -> DataFrame:
    """Return, for all twelve months, the days on sale and the discount and duration of sales starting that month.

    Spans are split at month boundaries rather than exploded into daily rows.
    """
    month_start = F.col("month_start")
    months = F.sequence(
        F.trunc("start_date", "month"),
        F.trunc("end_date", "month"),
        F.expr("INTERVAL 1 MONTH"),
    )
    n_days = (
        F.datediff(
            F.least("end_date", F.last_day(month_start)),
            F.greatest("start_date", month_start),
        )
        + 1
    )
    day_counts = (
        spans.withColumn("month_start", F.explode(months))
        .groupBy(F.month(month_start).alias("month"))
        .agg(
            F.sum(n_days).alias("game_days"),
            F.sum(n_days * F.col("is_on_sale")).alias("on_sale_days"),
        )
    )
    sale_stats = (
        sale_episodes(spans)
        .groupBy(F.month("start_date").alias("month"))
        .agg(
            F.count("*").alias("n_sales"),
            F.count_distinct("app_id").alias("n_games"),
            F.avg("max_discount").alias("mean_discount"),
            F.stddev_samp("max_discount").alias("std_discount"),
            F.avg("duration_days").alias("mean_duration_days"),
        )
    )
    all_months = spans.sparkSession.range(1, 13, numPartitions=1).select(
        F.col("id").cast("int").alias("month")
    )
    return (
        all_months.join(
            day_counts.withColumn(
                "on_sale_share", F.col("on_sale_days") / F.col("game_days")
            ),
            "month",
            "left",
        )
        .join(sale_stats, "month", "left")
        .fillna(0, ["game_days", "on_sale_days", "n_sales", "n_games"])
    )
