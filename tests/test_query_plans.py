"""Tests for the physical plan properties that determine whether a job scales."""

import re
from types import SimpleNamespace

import pytest

from saletide.plans import collection, daily, features
from saletide.workspace import materialize, get_checkpoint_dir


@pytest.fixture
def plan_of(spark, sample_dir, capsys, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(job) -> str:
        job(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        daily.daily_feature_table,
        features.record_feature_table,
        collection.collect_price_records,
    ],
)
def test_feature_plans_avoid_python_udfs_and_unscalable_operators(plan_of, job):
    assert not re.search(
        "Python|InArrow|CartesianProduct|NestedLoop|SinglePartition|Broadcast",
        plan_of(job),
    )


def test_days_are_exploded_after_all_shuffles_and_windows(plan_of):
    after_explode, before_explode = plan_of(daily.daily_feature_table).split(
        "Generate explode"
    )
    assert not re.search("Exchange|Sort|Window", after_explode)
    assert before_explode.count("Exchange") == 2 and "partial_min" in before_explode


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(daily.sale_episodes)
    assert "EqualTo(currency,USD)" in plan
    assert "price" not in plan.split("ReadSchema:")[1]


def test_asof_join_uses_one_shuffle(plan_of):
    assert plan_of(features.last_sale_asof).count("Exchange") == 1


def test_each_required_json_body_is_parsed_once(plan_of):
    assert plan_of(collection.collect_price_records).count("parseJson") == 3
    assert plan_of(collection.collect_game_info).count("parseJson") == 2


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (output_file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in output_file


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
