"""Train and score one model per group for high-cardinality keys, such as games.

Each regular group is shuffled to a single task and fitted there. Groups that are too large for one task
use distributed training on all their rows instead. Both paths produce rows of the same model table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from saletide.learning.binning import Summary
from saletide.learning.blocks import to_matrix
from saletide.learning.dealing import grouped_by_cost
from saletide.learning.means import fit_means, mean_predictions
from saletide.learning.oversized import fit_oversized
from saletide.learning.small_groups import build_local_training_rows
from saletide.learning.spec import ModelSpec, extract_stored_model
from saletide.learning.trees import Predictor, boost, build_model_record
from saletide.operators.skew import PIECE, HotKeys
from saletide.operators.splits import MAX_FOLDS, expanding_folds
from saletide.workspace import materialize, ship_package

MAX_TASK_ROWS_SETTING = "spark.saletide.maxTaskRows"
MAX_TASK_ROWS = 100_000
# For groups whose size is bounded by construction, such as a game's calendar days.
NO_OVERSIZED_GROUPS = HotKeys(())


def find_oversized_groups(
    rows: DataFrame, keys: Sequence[str], default_max_rows: int = MAX_TASK_ROWS
) -> HotKeys:
    """Find the groups that are too large for one task's memory. Models may be keyed by a superset of ``keys``."""
    return HotKeys.find(
        rows,
        keys,
        int(rows.sparkSession.conf.get(MAX_TASK_ROWS_SETTING, str(default_max_rows))),
    )


def _fit_group(group: pa.Table, spec: ModelSpec) -> dict[str, dict]:
    features = to_matrix(group["features"])
    labels = to_matrix(group["labels"])
    summary = Summary.of(features, labels)
    models = {}
    for size, label_indices in spec.labels_by_size.items():
        edges = summary.bin_edges(size.bins)
        rows = build_local_training_rows(
            features, labels[label_indices], edges, summary.mean[label_indices], size
        )
        for label_index, ensemble in zip(
            label_indices, boost(rows, len(label_indices), len(features), size)
        ):
            models[spec.labels[label_index]] = build_model_record(
                summary, label_index, edges, *ensemble
            )
    return models


def _score_group(
    group: pa.Table, models: dict[str, dict], spec: ModelSpec, schema: pa.Schema
) -> pa.Table:
    features = to_matrix(group["features"])
    passthrough = group.select(schema.names[: -len(spec.labels)]).columns
    return pa.table(
        [*passthrough, *[Predictor(models[label])(features) for label in spec.labels]],
        schema=schema,
    )


def fit_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    spec: ModelSpec,
    oversized: HotKeys = NO_OVERSIZED_GROUPS,
) -> DataFrame:
    """Fit each group that has at least ``spec.min_rows`` rows and return the model table, one row per group."""
    if not spec.has_trees:
        return fit_means(rows, keys, spec)
    ship_package(rows.sparkSession)
    schema = spec.table_schema(rows, keys)
    arrow_schema = to_arrow_schema(schema)

    def fit(group: pa.Table) -> pa.Table:
        if group.num_rows < spec.min_rows:
            return arrow_schema.empty_table()
        key = {name: group[name][0].as_py() for name in keys}
        row = {**key, "n_rows": group.num_rows, "models": _fit_group(group, spec)}
        return pa.Table.from_pylist([row], arrow_schema)

    regular_df = oversized.ordinary_rows(rows).select(*keys, *spec.training_vectors())
    models = grouped_by_cost(regular_df, keys, spec).applyInArrow(fit, schema)
    return (
        models.unionByName(fit_oversized(oversized.hot_rows(rows), keys, spec))
        if oversized
        else models
    )


def score_per_group(
    rows: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    spec: ModelSpec,
    passthrough_cols: Sequence[str],
    oversized: HotKeys = NO_OVERSIZED_GROUPS,
) -> DataFrame:
    """Score the rows that have a model, returning ``passthrough_cols`` and a ``raw_prediction`` per label.

    Oversized groups are salted on ``seq``, and their models are replicated for each salt value.
    """
    join_keys = [*keys, PIECE] if oversized else list(keys)
    rows = oversized.salt(rows, "seq")
    models = oversized.replicate(models.select(*keys, "models"))
    if not spec.has_trees:
        return rows.join(models, join_keys).select(
            *passthrough_cols, *mean_predictions(spec)
        )
    ship_package(rows.sparkSession)
    schema = spec.scored_schema(rows, passthrough_cols)
    arrow_schema = to_arrow_schema(schema)

    def score(group: pa.Table, group_models: pa.Table) -> pa.Table:
        if not (group.num_rows and group_models.num_rows):
            return arrow_schema.empty_table()
        stored = group_models["models"][0]
        return _score_group(
            group,
            {label: extract_stored_model(stored[label]) for label in spec.labels},
            spec,
            arrow_schema,
        )

    input_df = rows.select(
        *dict.fromkeys([*join_keys, *passthrough_cols]),
        spec.feature_vector().alias("features"),
    )
    return (
        input_df.groupBy(*join_keys)
        .cogroup(models.groupBy(*join_keys))
        .applyInArrow(score, schema)
    )


def _fit_and_score_distributed(
    rows: DataFrame,
    keys: Sequence[str],
    spec: ModelSpec,
    passthrough_cols: Sequence[str],
    oversized: HotKeys,
) -> DataFrame:
    """Fit and score like ``fit_and_score_per_group``, using distributed training instead of one task per group."""
    is_training = F.col("is_training")
    models = fit_oversized(rows.where(is_training), keys, spec)
    return score_per_group(
        rows.where(~is_training), models, keys, spec, passthrough_cols, oversized
    )


def fit_and_score_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    spec: ModelSpec,
    passthrough_cols: Sequence[str],
    oversized: HotKeys = NO_OVERSIZED_GROUPS,
) -> DataFrame:
    """Fit each group on its ``is_training`` rows and score the remaining rows, discarding the models."""
    if not spec.has_trees:
        return _fit_and_score_distributed(rows, keys, spec, passthrough_cols, oversized)
    ship_package(rows.sparkSession)
    schema = spec.scored_schema(rows, passthrough_cols)
    arrow_schema = to_arrow_schema(schema)

    def fit_and_score(group: pa.Table) -> pa.Table:
        training_rows = group.filter(group["is_training"])
        scoring_rows = group.filter(pc.invert(group["is_training"]))
        if training_rows.num_rows < spec.min_rows or not scoring_rows.num_rows:
            return arrow_schema.empty_table()
        return _score_group(
            scoring_rows, _fit_group(training_rows, spec), spec, arrow_schema
        )

    required_cols = dict.fromkeys([*keys, *passthrough_cols, "is_training"])
    regular_df = oversized.ordinary_rows(rows).select(
        *required_cols, *spec.training_vectors()
    )
    scored_df = grouped_by_cost(regular_df, keys, spec).applyInArrow(
        fit_and_score, schema
    )
    if not oversized:
        return scored_df
    return scored_df.unionByName(
        _fit_and_score_distributed(
            oversized.hot_rows(rows), keys, spec, passthrough_cols, oversized
        )
    )


def cross_validate_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    spec: ModelSpec,
    oversized: HotKeys = NO_OVERSIZED_GROUPS,
    max_folds: int = MAX_FOLDS,
) -> DataFrame:
    """Return the labels and ``raw_prediction`` columns for the validation rows of each group's ``expanding_folds``.

    The output also includes the keys, ``n_samples``, ``n_folds`` and ``fold_no``. A regular group is shuffled
    once and split into folds within its task. ``spec.min_rows`` applies to the whole group, not to each fold.
    """
    passthrough_cols = [*keys, "n_samples", "n_folds", "fold_no", *spec.labels]
    fold_keys = [*keys, "fold_no"]
    fold_spec = replace(spec, min_rows=1)

    def build_folds(df: DataFrame) -> DataFrame:
        return expanding_folds(
            df, oversized or HotKeys(tuple(keys)), order, spec.min_rows, max_folds
        )

    if not spec.has_trees:
        return fit_and_score_per_group(
            build_folds(rows), fold_keys, fold_spec, passthrough_cols, oversized
        )
    ship_package(rows.sparkSession)
    placeholder_cols = {
        "n_samples": F.lit(0).cast("long"),
        "n_folds": F.lit(0),
        "fold_no": F.lit(0),
    }
    schema = spec.scored_schema(rows.withColumns(placeholder_cols), passthrough_cols)
    arrow_schema = to_arrow_schema(schema)

    def cross_validate(group: pa.Table) -> pa.Table:
        group, n_rows = (
            group.sort_by([(name, "ascending") for name in order]),
            group.num_rows,
        )
        n_folds = min(max_folds, n_rows // 2) if n_rows >= spec.min_rows else 0
        fold_size = n_rows // (n_folds + 1)
        scored_folds = [arrow_schema.empty_table()]
        for fold_no in range(n_folds):
            start = n_rows - (n_folds - fold_no) * fold_size
            held_out = group.slice(start, fold_size)
            for name, value in zip(
                ("n_samples", "n_folds", "fold_no"), (n_rows, n_folds, fold_no)
            ):
                held_out = held_out.append_column(name, pa.repeat(value, fold_size))
            scored_folds.append(
                _score_group(
                    held_out,
                    _fit_group(group.slice(0, start), spec),
                    spec,
                    arrow_schema,
                )
            )
        return pa.concat_tables(scored_folds)

    regular_df = oversized.ordinary_rows(rows).select(
        *keys, *order, *spec.labels, *spec.training_vectors()
    )
    scored_df = grouped_by_cost(regular_df, keys, spec).applyInArrow(
        cross_validate, schema
    )
    if not oversized:
        return scored_df
    oversized_df = materialize(build_folds(oversized.hot_rows(rows)))
    return scored_df.unionByName(
        _fit_and_score_distributed(
            oversized_df, fold_keys, fold_spec, passthrough_cols, oversized
        )
    )


def _means(values: np.ndarray) -> np.ndarray:
    """Return each row's mean, summing left to right to match the floating-point rounding of Spark's ``avg``."""
    return values.cumsum(axis=1)[:, -1] / values.shape[1]


def compute_last_fold_errors(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    spec: ModelSpec,
    variants: Mapping[str, ModelSpec],
) -> DataFrame:
    """Compute training and validation MAE on the last of the ``expanding_folds``, per group and ``target``.

    Errors are reported for the training ``mean`` baseline and for ``variants``, which are ``spec`` with other tree
    sizes. Each group must fit in a single task, which returns only the error metrics.
    """
    ship_package(rows.sparkSession)
    schema = StructType(
        [
            *rows.select(*keys).schema,
            *StructType.fromDDL("target string, n_train long, n_valid long"),
        ]
    )
    for variant in ("mean", *variants):
        schema.add(f"{variant}_train_mae", "double").add(
            f"{variant}_valid_mae", "double"
        )
    arrow_schema = to_arrow_schema(schema)

    def evaluate(group: pa.Table) -> pa.Table:
        group, n_folds = group.sort_by([(name, "ascending") for name in order]), min(
            MAX_FOLDS, group.num_rows // 2
        )
        if group.num_rows < spec.min_rows or not n_folds:
            return arrow_schema.empty_table()
        n_valid = group.num_rows // (n_folds + 1)
        n_train = group.num_rows - n_valid
        labels = to_matrix(group["labels"])
        predictions = dict.fromkeys(
            ("mean", *variants), _means(labels[:, :n_train])[:, None]
        )
        if spec.has_trees:
            features = to_matrix(group["features"])
            for variant, variant_spec in variants.items():
                models = _fit_group(group.slice(0, n_train), variant_spec)
                predictions[variant] = np.stack(
                    [Predictor(models[label])(features) for label in spec.labels]
                )
        abs_errors = (
            errors
            for pred in predictions.values()
            for errors in np.hsplit(np.abs(pred - labels), [n_train])
        )
        key_arrays = [pa.repeat(group[name][0], len(labels)) for name in keys]
        count_arrays = [pa.repeat(count, len(labels)) for count in (n_train, n_valid)]
        return pa.table(
            [*key_arrays, spec.labels, *count_arrays, *map(_means, abs_errors)],
            schema=arrow_schema,
        )

    input_df = rows.select(*keys, *order, *spec.training_vectors())
    return grouped_by_cost(input_df, keys, spec).applyInArrow(evaluate, schema)
