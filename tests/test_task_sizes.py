"""Test that task count grows with table size while task size stays bounded and results are unchanged."""

import re

import pytest
from pyspark.sql import functions as F

from saletide.cli import get_jobs
from saletide.operators.feature_tables import (
    RECORD_CALENDAR_FEATURES,
    point_in_time_features,
)
from saletide.operators.skew import MIN_HOT_ROWS_SETTING, ROWS_PER_TASK_SETTING, HotKeys
from saletide.operators.timelines import Timelines
from saletide.plans.job import Job
from saletide.session import shuffle_partitions
from saletide.streaming.episodes import EpisodeStore
from tests.compare import assert_tables_equal, run_reference_query

ROWS_PER_TASK = 200


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure(ROWS_PER_TASK_SETTING, ROWS_PER_TASK)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_reference(result_df, data_dir: str, job_name: str) -> None:
    assert_tables_equal(result_df.toArrow(), run_reference_query(data_dir, job_name))


def test_window_tasks_have_bounded_row_counts(spark, configure):
    configure(MIN_HOT_ROWS_SETTING, 1)
    df = spark.range(12_000).withColumn(
        "key", F.when(F.col("id") >= 700, F.col("id") % 1000)
    )
    timelines = Timelines.of(df, HotKeys.find(df, ["key"]), ["id"], after=1)
    windowed_df = timelines.with_columns(
        {"next": F.lead("id").over(timelines.window)}
    ).finish()
    result_pdf = windowed_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(result_pdf) == 12_000 and result_pdf["next"].isna().sum() == 1001
    assert result_pdf.groupby("task").size().max() <= 3 * ROWS_PER_TASK


def test_running_price_stats_use_one_shuffle_with_bounded_tasks(spark, rough_dir):
    result_df = get_jobs()["point_in_time_price_stats"](spark, rough_dir)
    assert get_executed_plan(result_df).count(
        "Exchange"
    ) == 1 and "Join" not in get_executed_plan(result_df)
    assert_matches_reference(result_df, rough_dir, "point_in_time_price_stats")


def test_history_overview_counts_duplicates_only_after_repartitioning(
    spark, rough_dir, configure
):
    configure(ROWS_PER_TASK_SETTING, 1000 // spark.sparkContext.defaultParallelism + 1)
    result_df = get_jobs()["history_overview"](spark, rough_dir)
    assert "Aggregate" not in get_executed_plan(result_df).split("Exchange")[-1]
    assert_matches_reference(result_df, rough_dir, "history_overview")


def test_strict_cleaning_writes_each_non_skewed_game_to_one_file(
    spark, rough_dir, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    game_files_pdf = (
        Job(spark, rough_dir)
        .strict_history.select("app_id", F.input_file_name().alias("file"))
        .toPandas()
    )
    assert (
        game_files_pdf.file.nunique() > 1
        and game_files_pdf.groupby("app_id").file.nunique().max() == 1
    )


def test_point_in_time_features_avoid_materialization_and_shuffle_by_date(
    spark, rough_dir, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    features_df = point_in_time_features(Job(spark, rough_dir).records)
    assert all("price_history" in path for path in features_df.inputFiles())
    assert not re.search(
        r"hashpartitioning\(record_date", get_executed_plan(features_df)
    )
    assert_matches_reference(
        features_df.drop(*RECORD_CALENDAR_FEATURES),
        rough_dir,
        "point_in_time_feature_table",
    )


def test_episodes_are_seeded_in_bounded_tasks(spark, rough_dir, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    store = EpisodeStore(spark, str(tmp_path))
    initial_partitions = shuffle_partitions(spark)
    store.seed(Job(spark, rough_dir).history)
    assert (
        len(store.read().inputFiles()) > initial_partitions == shuffle_partitions(spark)
    )
    assert_matches_reference(store.read(), rough_dir, "sale_episodes")
