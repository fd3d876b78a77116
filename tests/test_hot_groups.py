"""Test that skew-aware operators match plain windows and joins while spreading hot keys across tasks."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from saletide.operators.quantiles import (
    column_medians,
    group_distributions,
    quantile,
    sample_stddev,
    value_counts,
)
from saletide.operators.skew import MIN_HOT_ROWS_SETTING, HotKeys, skew_join_lookup
from saletide.operators.timelines import (
    Timelines,
    with_group_row_number,
    with_positions,
)
from tests.compare import assert_tables_equal

N_ROWS = 3200
ROWS_PER_CHUNK = N_ROWS // 16


@pytest.fixture
def rows(spark, configure):
    """Return skewed data: a hot key and the null key each hold a third of the rows, all on the same day."""
    configure(MIN_HOT_ROWS_SETTING, 1)
    bucket = F.col("id") % 3
    return spark.range(N_ROWS).select(
        (F.col("id") * F.col("id")).alias("seq"),
        F.when(bucket == 0, "hot")
        .when(bucket == 1, (F.col("id") % 100).cast("string"))
        .alias("key"),
        F.when(bucket == 1, F.col("id") % 7).otherwise(0).alias("day"),
        F.when(F.col("id") % 11 > 0, F.pmod(F.hash("id"), F.lit(5000)) / 8).alias(
            "value"
        ),
    )


def make_reference_window():
    return Window.partitionBy("key").orderBy("day", "seq")


def test_only_oversized_groups_are_hot(rows):
    hot_keys = HotKeys.find(rows, ["key"])
    assert {row.key for row in hot_keys.hot_rows(rows).collect()} == {"hot", None}
    assert not HotKeys.find(rows, ["seq"])
    assert not HotKeys.find(rows.limit(0), ["key"])


def test_detects_all_groups_above_max_rows_regardless_of_group_count(spark):
    pairs_df = spark.range(300_001).withColumn("key", F.floor(F.col("id") / 2))
    assert HotKeys.find(pairs_df, ["key"], max_rows=1).ordinary_rows(
        pairs_df
    ).collect() == [(300_000, 150_000)]


@pytest.mark.parametrize("before", [3, 2 * ROWS_PER_CHUNK + 1])
def test_window_chunks_include_overlap_and_have_bounded_size(rows, before):
    def build_features(window):
        return {
            "recent": F.sum("value").over(window.rowsBetween(-before, 0)),
            "next": F.lead("seq", 2).over(window),
        }

    timelines = Timelines.of(
        rows, HotKeys.find(rows, ["key"]), ["day", "seq"], before=before, after=2
    )
    result = timelines.with_columns(build_features(timelines.window)).finish()
    assert_tables_equal(
        result.toArrow(),
        rows.withColumns(build_features(make_reference_window())).toArrow(),
    )
    max_chunk_rows = (
        timelines.rows.groupBy(*timelines.hot.partition)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_chunk_rows <= ROWS_PER_CHUNK + before + 2


def test_running_aggregates_accumulate_across_chunks(rows):
    agg_names = ("min", "max", "sum")
    timelines = Timelines.of(rows, HotKeys.find(rows, ["key"]), ["day", "seq"])
    result = timelines.running({name: (name, F.col("value")) for name in agg_names})
    expected = rows.withColumns(
        {
            name: getattr(F, name)("value").over(make_reference_window())
            for name in agg_names
        }
    )
    assert_tables_equal(result.toArrow(), expected.toArrow())


def test_row_numbers_are_consecutive(rows):
    group_numbered_df = with_group_row_number(
        rows, HotKeys.find(rows, ["key"]), ["day", "seq"], "place"
    )
    expected = rows.withColumn(
        "place", F.row_number().over(make_reference_window()).cast("long")
    )
    assert_tables_equal(group_numbered_df.toArrow(), expected.toArrow())
    globally_numbered_df = with_positions(rows, [F.desc("seq")], "place").orderBy("seq")
    assert [row.place for row in globally_numbered_df.collect()] == list(
        range(N_ROWS, 0, -1)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, rows, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("4", 2), ("absent", 3), (None, 4)], "key string, extra int"
    )
    assert_tables_equal(
        skew_join_lookup(rows, lookup_df, ["key"], how).toArrow(),
        rows.join(lookup_df, "key", how).toArrow(),
    )


def test_shuffle_join_spreads_hot_key_across_partitions(rows, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    joined_df = skew_join_lookup(rows, rows.groupBy("key").count(), ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert len({row.task for row in joined_df.collect() if row.key == "hot"}) >= 3


def test_quantiles_are_exact(rows):
    counts_df = value_counts(rows, ["key"], "value")
    probs = (0.0, 1 / 3, 0.99)
    grouped_values = (
        rows.dropna(subset="value")
        .groupBy("key")
        .agg(F.collect_list("value"))
        .collect()
    )
    result = group_distributions(counts_df, HotKeys.find(counts_df, ["key"])).agg(
        *map(quantile, probs), sample_stddev()
    )
    assert {row.key: row[1:] for row in result.collect()} == {
        key: pytest.approx((*np.quantile(values, probs), np.std(values, ddof=1)))
        for key, values in grouped_values
    }
    medians = column_medians(rows.withColumn("blank", F.lit(None)), ["value", "blank"])
    assert medians == {
        "value": np.median([value for _, values in grouped_values for value in values]),
        "blank": 0.0,
    }
