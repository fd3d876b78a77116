"""Test that pooled jobs avoid unnecessary computation, sorting and materialization of wide rows."""

from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from saletide.functions.text import normalize_id
from saletide.operators import feature_tables, quantiles, series, splits
from saletide.plans.job import Job


@pytest.mark.parametrize(
    ("share", "n_train"), [(0.005, 0), (0.05, 5), (0.8, 80), (0.815, 81)]
)
def test_train_split_sorts_only_boundary_day(spark, monkeypatch, share, n_train):
    monkeypatch.setattr(
        splits, "with_positions", positions_spy := Mock(wraps=splits.with_positions)
    )
    df = spark.range(100).selectExpr(
        "id AS seq", "date_sub(DATE '2025-01-10', int(id % 10)) AS record_date"
    )
    sorted_df = df.orderBy("record_date", "seq")
    assert (
        sorted_df.filter(splits.is_in_train_split(df, share)).collect()
        == sorted_df.collect()[:n_train]
    )
    assert sum(call.args[0].count() for call in positions_spy.call_args_list) <= 10


@pytest.fixture(scope="module")
def job(spark, sample_dir):
    return Job(spark, sample_dir)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_records_are_sorted_before_adding_features_and_stored_without_calendar_columns(
    spark, job
):
    plan = get_executed_plan(
        feature_tables.pooled_rows(job.strict_history, job.priced_games)
    )
    assert "Sort [" not in plan[: plan.index("Window [lag(price")]
    stored_columns = spark.read.parquet(*job.pooled_rows.inputFiles()).columns
    assert set(feature_tables.POOLED_CALENDAR_FEATURES) <= set(
        job.pooled_table.columns
    ) - set(stored_columns)


def test_normalize_id_applies_regex_only_to_float_like_ids(spark):
    cases = {
        "570": "570",
        "570.00": "570",
        "570.05": "570.05",
        "5.0.0": "5.0",
        ".0": "",
        "": "",
        None: None,
    }
    df = spark.createDataFrame([(raw_id,) for raw_id in cases], "id string").select(
        "id", normalize_id(F.col("id"))
    )
    assert "THEN regexp_replace" in get_executed_plan(df)
    assert dict(df.collect()) == cases


def test_serving_snapshot_skips_calendar_features_replaced_at_forecast_time(
    job, configure
):
    configure("spark.sql.debug.maxToStringFields", 1000)
    assert "make_date" in get_executed_plan(
        job.pooled_table
    ) and "make_date" not in get_executed_plan(job.serving_snapshot)


def test_primary_pooled_table_materializes_only_primary_shop_rows(spark, job):
    primary_df = job.primary_pooled_table
    expected = job.pooled_table.filter(F.col("shop_id") == "61")
    assert 0 < primary_df.count() < job.pooled_table.count()
    assert primary_df.orderBy("seq").toArrow().equals(expected.orderBy("seq").toArrow())
    assert spark.read.parquet(*primary_df.inputFiles()).select(
        "shop_id"
    ).distinct().collect() == [("61",)]


def test_features_and_labels_use_one_sort_and_two_window_operators(job):
    plan = get_executed_plan(
        feature_tables.pooled_rows(job.strict_history, job.priced_games)
    )
    plan_after_scan = plan[: plan.index("FileScan")]
    assert (plan_after_scan.count("Sort ["), plan_after_scan.count("Window [")) == (
        1,
        2,
    )


def test_next_sale_label_uses_first_sale_on_later_date(spark):
    day_discounts = [
        (1, 0.0),
        (1, 10.0),
        (1, 20.0),
        (2, None),
        (4, 0.0),
        (4, 40.0),
        (4, 30.0),
        (9, 0.0),
        (9, 50.0),
    ]
    df = spark.createDataFrame(
        [(seq, *pair) for seq, pair in enumerate(day_discounts)],
        "seq long, day int, pct double",
    )
    records_df = df.selectExpr(
        "seq",
        "'1' AS app_id",
        "'61' AS shop_id",
        "date_from_unix_date(day) AS record_date",
        "pct AS sales_percentage",
    )
    labels_df = (
        series.next_sale_record_labels(records_df)
        .orderBy("seq")
        .drop(*records_df.columns)
    )
    assert (
        labels_df.collect()
        == [(3, 40)] * 3 + [(2, 40)] + [(5, 50)] * 3 + [(None, None)] * 2
    )


def test_column_value_counts_groups_by_column_index(spark):
    counts_df = quantiles.column_value_counts(
        spark.createDataFrame([(1, 0.0), (1, -0.0), (None, 1.0)], "a int, b double")
    )
    assert "keys=[column_name" not in get_executed_plan(counts_df)
    assert set(counts_df.collect()) == {
        ("a", 1, 2),
        ("a", None, 1),
        ("b", 0, 2),
        ("b", 1, 1),
    }
