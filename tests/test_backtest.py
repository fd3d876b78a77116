import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from saletide.forecasting.backtest import backtest
from saletide.learning.spec import LABEL_MEAN
from saletide.operators.metrics import window_metrics
from saletide.operators.skew import MIN_HOT_ROWS_SETTING
from saletide.plans.job import Job
from tests import by_hand
from tests.market import make_price_change, make_regular_sales, write_market_data


def test_backtest_does_not_leak_data_after_cutoff(spark, tmp_path):
    """Discounts are 40% before the cutoff and 90% after it, so every model must have an MAE of 50."""
    regular_sales = make_regular_sales("1", range(2020, 2026), 1)
    cutoff = len(regular_sales) // 2
    changes = [
        make_price_change(
            row["record_date"],
            row["sales_percentage"] and (40 if index < cutoff else 90),
        )
        for index, row in enumerate(regular_sales)
    ]
    job = Job(spark, write_market_data(tmp_path, changes))
    results = backtest(
        job.records,
        job.game_details,
        0.5,
        LABEL_MEAN,
        within_days=7,
        labelled_only=True,
    ).toPandas()
    daily_results = results[results.model_name != "baseline"]
    assert list(daily_results.discount_mae) == [50.0] * 4
    assert daily_results.window_pr_auc.between(0.1, 0.13).all()


def test_window_metrics_match_reference_for_skewed_group(spark, configure):
    configure(MIN_HOT_ROWS_SETTING, 1)
    rng = np.random.default_rng(4)
    score = rng.integers(0, 300, 900) / 300
    is_positive = rng.random(900) < score
    df = spark.createDataFrame(
        pd.DataFrame({"game": "1", "score": score, "is_positive": is_positive})
    )
    metrics = window_metrics(
        df, ["game"], F.col("is_positive"), F.col("score"), {}, unbounded=True
    ).first()
    assert metrics[2:] == pytest.approx(
        by_hand.compute_window_metrics(is_positive, score, 0.5)
    )
