import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from saletide.learning import blocks, oversized, per_group, shared
from saletide.learning.binning import Summary
from saletide.learning.spec import (
    LABEL_MEAN,
    LARGE,
    MEDIUM,
    SMALL,
    ModelSpec,
    TreeSize,
    predict,
    with_default_regularisation,
)
from saletide.learning.store import StaleModelError, load_models, save_models
from saletide.learning.trees import (
    BinnedColumns,
    BinnedRows,
    Predictor,
    boost,
    build_model_record,
)

FEATURES = ("a", "b", "c", "flat")
SIZES = {
    "y": TreeSize(trees=5, depth=3, rate=0.5, min_leaf_rows=4),
    "z": TreeSize(trees=2, depth=1, rate=1.0),
}
SPEC = ModelSpec("toy", FEATURES, SIZES, min_rows=5)


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    """Return three groups, the last too small to fit. Features have low cardinality, so binning is lossless."""
    rng = np.random.default_rng(1)
    keys = ["large"] * 600 + ["small"] * 80 + ["tiny"] * 4
    pdf = pd.DataFrame(
        {name: rng.integers(0, 8, len(keys)) / 4 for name in FEATURES[:3]}
    )
    noise = rng.normal(size=(2, len(keys)))
    return pdf.assign(
        flat=7.0,
        key=keys,
        seq=range(len(keys)),
        y=9 * pdf.a * pdf.b + noise[0],
        z=5.0 * (pdf.c > 1) + noise[1],
    )


@pytest.fixture(scope="module")
def rows(spark, frame):
    return spark.createDataFrame(frame).repartition(5, "seq")


def predict_with_exhaustive_tree(
    features: np.ndarray, residuals: np.ndarray, depth: int, min_leaf_rows: int
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return each row's leaf mean."""
    split_masks = [
        column > value for column in features.T for value in np.unique(column)
    ]
    split_masks = [
        mask for mask in split_masks if min(mask.sum(), (~mask).sum()) >= min_leaf_rows
    ]
    predictions = np.full(len(residuals), residuals.mean())
    if depth and split_masks:
        best_split = min(
            split_masks,
            key=lambda mask: sum(
                child.sum() * residuals[child].var() for child in (mask, ~mask)
            ),
        )
        for child in (best_split, ~best_split):
            predictions[child] = predict_with_exhaustive_tree(
                features[child], residuals[child], depth - 1, min_leaf_rows
            )
    return predictions


@pytest.fixture(scope="module")
def expected(frame) -> pd.DataFrame:
    scored_groups = []
    for _, group in frame[frame.key != "tiny"].groupby("key"):
        predictions = {
            label: np.full(len(group), group[label].mean()) for label in SIZES
        }
        for label, size in SIZES.items():
            for _ in range(size.trees):
                residuals = group[label].to_numpy() - predictions[label]
                leaf_values = predict_with_exhaustive_tree(
                    group[list(FEATURES)].to_numpy(),
                    residuals,
                    size.depth,
                    size.min_leaf_rows,
                )
                predictions[label] += size.rate * leaf_values
        scored_groups.append(
            group.assign(raw_y=predictions["y"], raw_z=predictions["z"])
        )
    return pd.concat(scored_groups)


def assert_predictions(scored_df, expected: pd.DataFrame) -> None:
    columns = ["seq", "raw_y", "raw_z"]
    np.testing.assert_allclose(
        scored_df.select(columns).toPandas().sort_values("seq"),
        expected[columns],
        atol=1e-4,
    )


def test_per_group_fit_matches_exhaustive_search(rows, expected):
    models = per_group.fit_per_group(rows, ["key"], SPEC)
    assert_predictions(
        per_group.score_per_group(rows, models, ["key"], SPEC, ["seq"]), expected
    )
    native_predictions = {
        f"raw_{label}": predict(label, SPEC.feature_vector()) for label in SIZES
    }
    assert_predictions(
        rows.join(models, "key").withColumns(native_predictions), expected
    )


def test_distributed_fit_matches_exhaustive_search(rows, expected, monkeypatch):
    monkeypatch.setattr(oversized, "TREES_PER_CHECKPOINT", 2)
    models = oversized.fit_oversized(rows, ["key"], SPEC)
    assert_predictions(
        shared.score_shared(rows, models, ["key"], SPEC, ["seq"]), expected
    )
    for key, n_rows, fitted in models.collect():
        group = expected[expected.key == key]
        assert n_rows == len(group)
        assert fitted.y.label_std == pytest.approx(group.y.std(ddof=0))
        assert fitted.y.train_rmse == pytest.approx(
            np.sqrt(((group.y - group.raw_y) ** 2).mean()), rel=1e-5
        )
        assert (
            np.argmax(fitted.z.gain) == FEATURES.index("c")
            and fitted.y.gain[FEATURES.index("flat")] == 0
        )


def test_oversized_group_trains_on_all_rows_with_same_predictions(
    rows, expected, configure
):
    configure(per_group.MAX_TASK_ROWS_SETTING, 100)
    oversized_groups = per_group.find_oversized_groups(rows, ["key"])
    assert oversized_groups.groups.count() == 1
    models = per_group.fit_per_group(rows, ["key"], SPEC, oversized_groups)
    assert_predictions(
        per_group.score_per_group(
            rows, models, ["key"], SPEC, ["seq"], oversized_groups
        ),
        expected,
    )
    train_and_score_df = rows.withColumn("is_training", F.explode(F.lit([True, False])))
    assert_predictions(
        per_group.fit_and_score_per_group(
            train_and_score_df, ["key"], SPEC, ["seq"], oversized_groups
        ),
        expected,
    )


def test_models_without_trees_predict_the_mean(rows, frame):
    spec = SPEC.resized(LABEL_MEAN)
    scored_pdf = shared.score_shared(
        rows, oversized.fit_oversized(rows, [], spec), [], spec, ["seq"]
    ).toPandas()
    np.testing.assert_allclose(scored_pdf.raw_y, np.full(len(frame), frame.y.mean()))


def test_constant_label_is_predicted_exactly(rows):
    constant_label_df = rows.withColumn("y", F.lit(33.3))
    for (model,) in (
        per_group.fit_per_group(constant_label_df, ["key"], SPEC)
        .select("models.y")
        .collect()
    ):
        assert (model.base, model.label_std, model.train_rmse, max(model.gain)) == (
            33.3,
            0,
            0,
            0,
        )
        assert model.value == [0] * SIZES["y"].trees


def test_many_keys_can_be_fitted_but_not_broadcast(rows):
    keyed_df = rows.withColumn("key", F.col("seq") % 70)
    models = oversized.fit_oversized(
        keyed_df, ["key"], SPEC.resized(TreeSize(trees=1, depth=1, rate=1.0))
    )
    assert models.count() == 70
    with pytest.raises(ValueError, match="More than 64 keys"):
        shared.score_shared(keyed_df, models, ["key"], SPEC, ["seq"])


def test_to_blocks_preserves_rows_and_keys(spark):
    df = spark.range(1000, numPartitions=3).select(
        (F.col("id") % 2).alias("odd"), F.array("id")
    )
    sums = (
        blocks.to_blocks(df, ["odd"])
        .mapValues(lambda block: block[0].sum())
        .reduceByKey(np.add)
    )
    assert sums.collectAsMap() == {(0,): 249_500, (1,): 250_000}


def fit_arrays(features: np.ndarray, labels: np.ndarray, size: TreeSize) -> dict:
    features = features.astype(np.float32)
    labels = labels[None]
    summary = Summary.of(features, labels)
    edges = summary.bin_edges(size.bins)
    (boost_result,) = boost(
        BinnedRows(features, labels, edges, summary.mean, size), 1, len(features), size
    )
    return build_model_record(summary, 0, edges, *boost_result)


@pytest.mark.parametrize("seed", range(5))
def test_splits_on_rare_feature_value(seed):
    rng = np.random.default_rng(seed)
    flag = rng.permutation(200_000) >= 100
    model = fit_arrays(
        np.stack([rng.normal(size=len(flag)), flag]),
        50.0 * flag,
        TreeSize(1, 7, 1.0, bins=16),
    )
    assert model["train_rmse"] < 1e-3 * model["label_std"]
    assert list(model["left"]) == [1, -1, -1]


def test_regularisation_shrinks_leaf_values():
    features = np.array([[0, 0, 0, 1]])
    labels = np.array([1.0, 2.0, 3.0, 10.0])
    model = fit_arrays(
        features, labels, TreeSize(trees=1, depth=1, rate=0.5, l1=0.1, l2=1.0)
    )
    assert Predictor(model)(features) == pytest.approx(
        [4 - 0.5 * 5.9 / 4] * 3 + [4 + 0.5 * 5.9 / 2], abs=1e-6
    )


def test_default_regularisation_depends_on_size_preset():
    regularised_sizes = [
        with_default_regularisation(size) for size in (SMALL, MEDIUM, LARGE)
    ]
    assert [(size.row_share, size.l1, size.l2) for size in regularised_sizes] == [
        (1, 0, 0),
        (0.9, 0, 1),
        (0.8, 0.1, 1),
    ]


def test_subsampling_depends_on_seed_but_not_on_row_order():
    features = np.random.default_rng(3).normal(size=(5, 400)).astype(np.float32)
    labels = np.rint(10 * features[0] * features[1]).astype(float)
    size = TreeSize(trees=30, depth=4, rate=0.2)
    model = fit_arrays(features, labels, size.regularised(1))
    predictions = Predictor(model)(features)
    assert model["train_rmse"] == pytest.approx(
        np.sqrt(np.mean((predictions - labels) ** 2)), rel=1e-5
    )
    assert (
        fit_arrays(features, labels, size)["train_rmse"]
        < model["train_rmse"]
        < model["label_std"]
    )
    assert (
        Predictor(fit_arrays(features[:, ::-1], labels[::-1], size.regularised(1)))(
            features
        )
        == predictions
    ).all()
    assert (
        Predictor(fit_arrays(features, labels, size.regularised(2)))(features)
        != predictions
    ).any()


def test_merged_summaries_match_full_dataset_summary():
    rng = np.random.default_rng(2)
    parts = [
        rng.normal(shift, 1, (1, count))
        for shift, count in ((0, 5000), (3, 200), (-2, 3000))
    ]
    merged = sum(
        (Summary.of(part, part) for part in parts[1:]), Summary.of(parts[0], parts[0])
    )
    all_values = np.sort(np.hstack(parts))
    assert (merged.mean[0], merged.squared_error[0]) == pytest.approx(
        (all_values.mean(), all_values.var() * all_values.size)
    )
    np.testing.assert_array_equal(
        merged.bin_edges(16), Summary.of(all_values, all_values).bin_edges(16)
    )
    fractions_below = (
        all_values[0].searchsorted(merged.bin_edges(16)[0]) / all_values.size
    )
    np.testing.assert_allclose(fractions_below, [*np.arange(17) / 16, 1], atol=0.005)
    assert 0 < fractions_below[0] and fractions_below[-2] < 1


@pytest.mark.parametrize(
    "spec", [SPEC, SPEC.resized(TreeSize(trees=2, depth=5, rate=0.5).regularised())]
)
def test_trees_are_independent_of_partitioning(spark, spec):
    features = {
        name: F.sin(F.col("id") * (index + 1.5)) for index, name in enumerate(FEATURES)
    }
    df = (
        spark.range(9000)
        .withColumns(features)
        .withColumns({"y": F.col("a") * F.col("b"), "z": F.abs("c")})
    )
    single_task = per_group.fit_per_group(df, [], spec).first().models
    distributed = (
        oversized.fit_oversized(df.repartition(7, "a"), [], spec).first().models
    )
    for field in ("roots", "left", "feature", "value"):
        assert (distributed.y[field], distributed.z[field]) == (
            single_task.y[field],
            single_task.z[field],
        )


def test_saved_models_reload_unchanged_unless_stale(spark, rows, expected, tmp_path):
    reloaded = save_models(
        per_group.fit_per_group(rows, ["key"], SPEC), SPEC, str(tmp_path / "current")
    )
    assert_predictions(
        per_group.score_per_group(rows, reloaded, ["key"], SPEC, ["seq"]), expected
    )
    with pytest.raises(StaleModelError):
        load_models(
            spark, ModelSpec("toy", FEATURES[::-1], SIZES), str(tmp_path / "current")
        )
    saved_df = spark.read.parquet(str(tmp_path / "current"))
    for name, stale_df in {
        "old": saved_df.withColumn("format", F.lit("toy/trees-v0")),
        "bare": saved_df.drop("format"),
    }.items():
        stale_df.write.parquet(str(tmp_path / name))
        with pytest.raises(StaleModelError):
            load_models(spark, SPEC, str(tmp_path / name))


@pytest.mark.parametrize(
    "size", [TreeSize(3, 3, 0.3, bins=4), TreeSize(2, 8, 0.3, bins=254).regularised()]
)
def test_columnar_and_row_layouts_produce_identical_trees(size):
    rng = np.random.default_rng(5)
    features = np.stack(
        [rng.integers(n, size=3000) for n in (2, 1, 7, 900, 3, 40)]
    ).astype(np.float32)
    labels = features[[2, 3]] * features[[0, 5]] + rng.normal(size=(2, 3000))
    summary = Summary.of(features, labels)
    row_results, columnar_results = (
        boost(
            layout(features, labels, summary.bin_edges(size.bins), summary.mean, size),
            2,
            len(features),
            size,
        )
        for layout in (BinnedRows, BinnedColumns)
    )
    for (expected_trees, *expected_metrics), (trees, *metrics) in zip(
        row_results, columnar_results, strict=True
    ):
        np.testing.assert_equal(
            (vars(trees), metrics), (vars(expected_trees), expected_metrics)
        )


def test_to_blocks_limits_block_bytes_for_wide_rows(spark):
    wide_df = spark.range(5000, numPartitions=1).select(
        F.array_repeat(F.col("id").cast("double"), 700).alias("weeks")
    )
    sizes_and_values = (
        blocks.to_blocks(wide_df)
        .map(lambda block: (block[1][0].nbytes, block[1][0][-1].tolist()))
        .collect()
    )
    assert max(n_bytes for n_bytes, _ in sizes_and_values) < 9 << 20
    assert [value for _, values in sizes_and_values for value in values] == list(
        range(5000)
    )


def test_to_blocks_limits_row_count_when_row_bytes_is_given(spark):
    wide_df = spark.range(5000, numPartitions=1).select(
        F.array_repeat(F.col("id").cast("double"), 700).alias("weeks")
    )
    block_values = (
        blocks.to_blocks(wide_df, row_bytes=5600)
        .map(lambda block: block[1][0][-1].tolist())
        .collect()
    )
    assert max(map(len, block_values)) * 5600 < 9 << 20
    assert [value for values in block_values for value in values] == list(range(5000))
