"""Test that jobs on the daily table avoid generating, sorting or shuffling unnecessary rows."""

import re
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from saletide.learning.per_group import fit_per_group
from saletide.operators import daily
from saletide.operators.skew import ROWS_PER_TASK_SETTING
from saletide.workspace import materialize
from tests.compare import assert_tables_equal


@pytest.fixture(scope="module")
def spans(spark):
    """Return synthetic price spans both shorter and longer than the lags, including zero and null prices."""
    rng, rows = np.random.default_rng(7), []
    for game in range(30):
        for day in (
            rng.choice([1, 2, 6, 7, 8, 13, 14, 15, 16, 40], 1 + game).cumsum().tolist()
        ):
            price = [None, 0.0, 5.0, 10.0][rng.integers(4)]
            price_fields = (
                (None, None, None) if price is None else (price, 10.0, 100 - 10 * price)
            )
            rows.append(
                (
                    len(rows),
                    str(game),
                    "Title",
                    "Arcadune",
                    date(2024, 1, 1) + timedelta(day),
                    *price_fields,
                )
            )
    schema = (
        "seq long, app_id string, game_title string, shop_name string, record_date date, "
        "price double, regular_price double, sales_percentage double"
    )
    return materialize(daily.price_spans(spark.createDataFrame(rows, schema)))


def test_span_end_features_match_last_daily_row_with_day_count(spans):
    span_window = Window.partitionBy("app_id", "span_start")
    span_aggs = {
        "n_days": F.count("*").over(span_window),
        "last_date": F.max("grid_date").over(span_window),
    }
    expected = (
        daily.daily_features(spans)
        .withColumns(span_aggs)
        .filter("grid_date = last_date")
        .drop("last_date")
    )
    span_ends = daily.span_end_features(spans).toArrow()
    assert 100 < span_ends.num_rows < spans.count()
    assert_tables_equal(span_ends, expected.toArrow())


def test_span_partition_count_scales_with_daily_row_count(spans, configure):
    configure(ROWS_PER_TASK_SETTING, 20)
    assert (
        daily.materialize_spans(spans).rdd.getNumPartitions()
        >= daily.daily_grid(spans).count() // 80
        > 50
    )
    assert daily.materialize_spans(spans.limit(0)).isEmpty()


def get_plan_after_day_expansion(df) -> str:
    """Return the part of the physical plan downstream of the explode into daily rows."""
    return (
        df._jdf.queryExecution().executedPlan().toString().split("Generate explode")[0]
    )
