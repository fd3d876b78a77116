"""Baseline models that have no trees and always predict the training mean."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saletide.learning.spec import ModelSpec, model_column, raw_prediction_name


def fit_means(rows: DataFrame, keys: Sequence[str], spec: ModelSpec) -> DataFrame:
    """Build a model table of label means in a single aggregation."""

    def build_model(label: str) -> Column:
        stddev = F.stddev_pop(label)
        empty_trees = [F.array()] * 4
        zero_gains = F.array_repeat(F.lit(0.0), len(spec.features))
        return F.struct(
            F.avg(label), F.lit(1), *empty_trees, zero_gains, stddev, stddev
        )

    models = F.struct(*map(build_model, spec.labels)).cast(
        spec.table_schema(rows, keys)["models"].dataType
    )
    models_df = rows.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), models.alias("models")
    )
    return models_df.filter(F.col("n_rows") >= spec.min_rows)


def mean_predictions(spec: ModelSpec) -> list[Column]:
    """Return the ``raw_prediction`` columns for rows already joined to their mean models."""
    return [
        model_column(label)["base"].alias(raw_prediction_name(label))
        for label in spec.labels
    ]
