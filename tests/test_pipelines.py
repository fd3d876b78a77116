"""Test shared Spark ML models, batched rollouts and cost-based task assignment for per-game fits."""

import threading
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from saletide.forecasting.rollout import Rollout, last_forecast_sale
from saletide.learning import few_groups, oversized, per_group, pipelines
from saletide.learning.binning import Summary
from saletide.learning.dealing import TASK_COLUMN, assign_tasks, grouped_by_cost
from saletide.learning.few_groups import fit_few_groups
from saletide.learning.shared import BroadcastModels, score_shared
from saletide.learning.spec import LABEL_MEAN, ModelSpec, TreeSize
from saletide.learning.store import save_models
from saletide.operators.skew import DEFAULT_MIN_HOT_ROWS

FEATURES = ("a", "b", "c", "flat")
SIZES = {
    "y": TreeSize(trees=12, depth=3, rate=0.4, bins=8),
    "z": TreeSize(trees=2, depth=1, rate=1.0),
}
SPEC = ModelSpec("toy", FEATURES, SIZES, min_rows=5)


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    """Return two groups with opposite effects (one with a null key) and a third too small to fit."""
    rng = np.random.default_rng(1)
    keys = ["large"] * 600 + [None] * 200 + ["tiny"] * 4
    pdf = pd.DataFrame(
        {name: rng.normal(size=len(keys)).astype(np.float32) for name in FEATURES[:3]}
    )
    sign = np.where(pd.isna(keys), -1, 1)
    return pdf.assign(
        flat=7.0,
        key=keys,
        seq=range(len(keys)),
        y=sign * 9 * pdf.a + pdf.b**2,
        z=5.0 * (pdf.c > 0),
    )


@pytest.fixture(scope="module")
def rows(spark, frame):
    return spark.createDataFrame(frame).repartition(5, "seq")


@pytest.fixture(scope="module")
def models(rows):
    return fit_few_groups(rows, ["key"], SPEC)


def collect_predictions(rows, models, keys=("key",), spec=SPEC) -> pd.DataFrame:
    return (
        score_shared(rows, models, keys, spec, ["seq"])
        .toPandas()
        .set_index("seq")
        .sort_index()
    )


def test_model_table_predictions_match_spark_ml_pipeline(rows, frame, models):
    group = frame[frame.key == "large"]
    size = SIZES["y"]
    edges = Summary.of(
        group[list(FEATURES)].to_numpy().T, group[["y"]].to_numpy().T
    ).bin_edges(size.bins)
    train_df = rows.where("key = 'large'").withColumn("weight", F.lit(1))
    pipeline_model = Pipeline(
        stages=[
            *pipelines.build_preprocessing_stages(FEATURES, edges),
            pipelines.regressor("y", size, 600),
        ]
    ).fit(train_df)
    expected = (
        pipeline_model.transform(train_df)
        .orderBy("seq")
        .select("prediction")
        .toPandas()
        .prediction
    )
    np.testing.assert_allclose(
        collect_predictions(train_df, models).raw_y, expected, atol=1e-9
    )


def test_per_key_models_have_consistent_errors_and_gains(rows, frame, models):
    scored_pdf = frame.join(collect_predictions(rows, models), how="inner")
    assert {row.key: row.n_rows for row in models.collect()} == {
        "large": 600,
        None: 200,
    } and len(scored_pdf) == 800
    for key, n_rows, fitted in models.collect():
        group = scored_pdf[
            scored_pdf.key.isna() if key is None else scored_pdf.key == key
        ]
        assert (fitted.y.base, fitted.y.label_std) == pytest.approx(
            (group.y.mean(), group.y.std(ddof=0))
        )
        assert fitted.y.train_rmse == pytest.approx(
            np.sqrt(((group.y - group.raw_y) ** 2).mean())
        )
        assert fitted.y.train_rmse < 0.35 * fitted.y.label_std
        assert sum(fitted.y.gain) == pytest.approx(
            n_rows * (fitted.y.label_std**2 - fitted.y.train_rmse**2)
        )
        assert (
            np.argmax(fitted.z.gain) == FEATURES.index("c")
            and fitted.y.gain[FEATURES.index("flat")] == 0
        )


def test_unregularised_models_use_spark_ml_at_any_task_size_and_reload_unchanged(
    rows, models, configure, monkeypatch, tmp_path
):
    for unused_trainer in ("fit_oversized", "fit_per_group"):
        monkeypatch.delattr(few_groups, unused_trainer)
    monkeypatch.setattr(pipelines, "ROWS_PER_TASK", 150)
    configure(per_group.MAX_TASK_ROWS_SETTING, 10)
    reloaded = save_models(
        fit_few_groups(rows, ["key"], SPEC), SPEC, str(tmp_path / "models")
    )
    np.testing.assert_allclose(
        collect_predictions(rows, reloaded),
        collect_predictions(rows, models),
        atol=1e-9,
    )


def test_large_table_fit_from_binned_blocks_matches_spark_ml(rows, models, monkeypatch):
    monkeypatch.setattr(few_groups, "MAX_PIPELINE_VALUES", 100)
    monkeypatch.delattr(few_groups, "fit_pipelines")
    block_models = fit_few_groups(rows, ["key"], SPEC)
    np.testing.assert_allclose(
        collect_predictions(rows, block_models),
        collect_predictions(rows, models),
        atol=1e-5,
    )
    expected = {row.key: row for row in models.collect()}
    for key, n_rows, fitted in block_models.collect():
        assert n_rows == expected[key].n_rows
        assert fitted.y.train_rmse == pytest.approx(
            expected[key].models.y.train_rmse, abs=1e-5
        )
        assert fitted.y.gain == pytest.approx(expected[key].models.y.gain, rel=1e-4)


def test_fit_task_reads_precomputed_vectors_and_has_full_group_summary(
    rows, frame, configure, monkeypatch
):
    fit_tasks = []
    original_call = pipelines.FitTask.__call__
    monkeypatch.setattr(
        pipelines.FitTask,
        "__call__",
        lambda task: fit_tasks.append(task) or original_call(task),
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    fit_few_groups(rows, ["key"], replace(SPEC, sizes={"z": SIZES["z"]}))
    small_task, large_task = sorted(fit_tasks, key=lambda task: task.cost)
    group = frame[frame.key == "large"]
    expected = Summary.of(group[list(FEATURES)].to_numpy().T, group[["z"]].to_numpy().T)
    assert (small_task.summary.rows, large_task.summary.rows) == (200, 600)
    assert large_task.summary.squared_error == pytest.approx(expected.squared_error)
    np.testing.assert_array_equal(
        large_task.summary.bin_edges(64), expected.bin_edges(64)
    )
    assert "UDF" not in large_task.rows._jdf.queryExecution().analyzed().toString()
    assert not large_task.rows.schema["bins"].metadata


def test_splits_on_rare_value_but_not_for_constant_label(spark):
    df = spark.range(300_000).select(
        (F.col("id") == 7).cast("double").alias("a"), F.lit(33.3).alias("z")
    )
    spec = ModelSpec(
        "rare", ("a",), dict.fromkeys(("y", "z"), TreeSize(trees=2, depth=2, rate=1.0))
    )
    fitted = (
        fit_few_groups(df.withColumn("y", 50 * F.col("a")), [], spec).first().models
    )
    assert fitted.y.train_rmse < 1e-6 * fitted.y.label_std
    assert (fitted.z.base, fitted.z.train_rmse, fitted.z.value) == (33.3, 0, [0, 0])


def test_empty_input_returns_no_models_and_too_many_keys_raises(rows):
    empty_models = fit_few_groups(rows.limit(0), ["key"], SPEC)
    assert empty_models.isEmpty() and collect_predictions(rows, empty_models).empty
    with pytest.raises(ValueError, match="More than 64 keys"):
        fit_few_groups(rows, ["seq"], SPEC)


def test_regularised_single_task_and_distributed_fits_match(rows, configure):
    spec = SPEC.resized(TreeSize(trees=2, depth=2, rate=0.5).regularised())
    single_task_predictions = collect_predictions(
        rows, fit_few_groups(rows, ["key"], spec), spec=spec
    )
    np.testing.assert_allclose(
        collect_predictions(
            rows, oversized.fit_oversized(rows, ["key"], spec), spec=spec
        ),
        single_task_predictions,
    )
    with pytest.raises(ValueError, match="leaf penalties"):
        pipelines.fit_pipelines(rows, ["key"], spec)


def test_fits_run_concurrently_in_separate_scheduler_pools(spark):
    start_barrier = threading.Barrier(36, timeout=60)

    def get_scheduler_pool() -> str:
        start_barrier.wait()
        return spark.sparkContext.getLocalProperty("spark.scheduler.pool")

    names = [f"fit {index}" for index in range(36)]
    assert pipelines.run_concurrently(
        spark, dict.fromkeys(names, get_scheduler_pool)
    ) == dict(zip(names, names))
    assert spark.sparkContext.getLocalProperty("spark.scheduler.pool") is None


def test_failed_fit_cancels_other_fits(spark):
    def run_forever() -> None:
        while True:
            spark.range(10).count()

    with pytest.raises(ZeroDivisionError):
        pipelines.run_concurrently(
            spark,
            {"endless": run_forever, "failing": lambda: spark.range(5).count() / 0},
        )


@pytest.mark.parametrize("size", [None, LABEL_MEAN])
def test_batched_rollout_matches_rollout_with_joined_models(rows, models, size):
    spec = SPEC.resized(size)
    models = fit_few_groups(rows, ["key"], spec) if size else models
    rollout = Rollout(
        spec,
        (F.col("seq") % 5).cast("int"),
        "y: double, z: double",
        lambda sales: {
            "a": last_forecast_sale(sales)["y"] / 10,
            "c": last_forecast_sale(sales)["z"] - 3,
        },
        lambda sales, predictions: {label: predictions[label] for label in spec.labels},
        lambda sales: last_forecast_sale(sales)["y"] < 8,
    )
    batched_df = rollout.with_sales(rows, BroadcastModels(models, ["key"], spec))
    joined_df = rows.join(
        models.withColumnRenamed("key", "own"), F.col("key").eqNullSafe(F.col("own"))
    )
    expected = dict(rollout.with_sales(joined_df).select("seq", "sales").collect())
    assert dict(batched_df.select("seq", "sales").collect()) == expected
    assert batched_df.columns == [*rows.columns, "sales"] and set(
        map(len, expected.values())
    ) == set(range(5))


def test_assign_tasks_balances_cost_with_largest_groups_first(spark):
    group_sizes = np.random.default_rng(2).integers(1, 200, 400)
    df = spark.createDataFrame(
        pd.DataFrame({"key": np.arange(400).repeat(group_sizes)})
    )
    assignments = assign_tasks(df, ["key"], 10, 8)
    groups = (
        df.groupBy(F.xxhash64(F.lit(0), "key").alias("_hash"))
        .count()
        .join(assignments, "_hash")
        .toPandas()
    )
    costs_by_task = groups.assign(cost=groups["count"] + 10).groupby(TASK_COLUMN).cost
    assert len(groups) == 400 and list(costs_by_task.sum()) == pytest.approx(
        [(group_sizes + 10).sum() / 8] * 8, abs=210
    )
    assert (
        costs_by_task.min().to_numpy()[:-1] >= costs_by_task.max().to_numpy()[1:]
    ).all()


def test_assign_tasks_covers_all_groups_above_single_task_sort_limit(spark):
    n_groups = DEFAULT_MIN_HOT_ROWS + 2_000
    assignments = assign_tasks(spark.range(n_groups), ["id"], 10, 8).toPandas()
    assert assignments["_hash"].nunique() == len(assignments) == n_groups
    assert assignments.groupby(TASK_COLUMN).size().to_dict() == dict.fromkeys(
        range(8), n_groups // 8
    )


def test_cost_balanced_fits_shuffle_once_and_match_plain_group_by(rows, monkeypatch):
    spec = replace(SPEC, sizes={"y": TreeSize(trees=100, depth=2, rate=0.1)})
    passthrough_df = grouped_by_cost(rows.select("key"), ["key"], spec).applyInArrow(
        lambda table: table, f"key string, {TASK_COLUMN} int"
    )
    plan = passthrough_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "shufflepartitionidpassthrough" in plan.lower()
        and f"hashpartitioning({TASK_COLUMN}" not in plan
    )
    balanced_predictions = collect_predictions(
        rows, per_group.fit_per_group(rows, ["key"], spec), spec=spec
    )
    monkeypatch.setattr(
        per_group, "grouped_by_cost", lambda df, keys, _: df.groupBy(*keys)
    )
    np.testing.assert_allclose(
        collect_predictions(
            rows, per_group.fit_per_group(rows, ["key"], spec), spec=spec
        ),
        balanced_predictions,
    )
