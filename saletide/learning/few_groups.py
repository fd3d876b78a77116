"""Fit models for a few groups of any size, such as buckets, selecting the learner from the model spec."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saletide.learning.means import fit_means
from saletide.learning.oversized import fit_oversized
from saletide.learning.per_group import find_oversized_groups, fit_per_group
from saletide.learning.pipelines import fit_pipelines
from saletide.learning.shared import check_broadcast_limit
from saletide.learning.spec import ModelSpec, model_column
from saletide.workspace import materialize

# Training needs about 40 bytes of working memory per feature per row.
MAX_TASK_VALUES = 1 << 23
# Spark ML caches one object per row and label, so it is too slow and memory-intensive above this many values.
MAX_PIPELINE_VALUES = 1 << 23


def _fit_per_label(rows: DataFrame, keys: Sequence[str], spec: ModelSpec) -> DataFrame:
    """Run ``fit_per_group`` separately for each label, since there are too few groups to saturate the cluster."""

    def fit_label(label: str) -> DataFrame:
        models_df = fit_per_group(
            rows, keys, replace(spec, sizes={label: spec.sizes[label]})
        )
        return models_df.select(*keys, "n_rows", model_column(label).alias(label))

    labels_by_cost = sorted(
        spec.labels,
        key=lambda label: -spec.sizes[label].trees * spec.sizes[label].depth,
    )
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(fit_label, labels_by_cost),
    )
    models = F.struct(*[F.any_value(label, True).alias(label) for label in spec.labels])
    return union_df.groupBy(*keys, "n_rows").agg(models.alias("models"))


def _fit_unregularised(
    rows: DataFrame, keys: Sequence[str], spec: ModelSpec
) -> DataFrame:
    """Fit Spark ML-style trees. Large tables are trained from binned blocks, with all keys and labels in one pass."""
    max_rows = MAX_PIPELINE_VALUES // len(spec.features)
    if rows.limit(max_rows + 1).count() <= max_rows:
        return fit_pipelines(rows, keys, spec)
    models_df = fit_oversized(rows, keys, spec, as_spark_ml=True)
    check_broadcast_limit(models_df.count())
    return models_df


def fit_few_groups(rows: DataFrame, keys: Sequence[str], spec: ModelSpec) -> DataFrame:
    """Return the model table for a few groups of any size, or for all rows if ``keys`` is empty.

    Unregularized trees follow Spark ML. Since it has no leaf penalties, other trees use the same histogram learner as
    the per-game models, which produces identical trees whether it runs in a single task or across the cluster.
    """
    if not spec.has_trees:
        fit = fit_means
    elif spec.is_plain:
        fit = _fit_unregularised
    else:
        fit = (
            fit_oversized
            if find_oversized_groups(rows, keys, MAX_TASK_VALUES // len(spec.features))
            else _fit_per_label
        )
    return materialize(fit(rows, keys, spec))
