"""Score with models shared by many rows. The models are broadcast once, which avoids a join or shuffle."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from saletide.learning.blocks import to_matrix
from saletide.learning.spec import ModelSpec, raw_prediction_name, extract_stored_model
from saletide.learning.trees import Predictor
from saletide.workspace import ship_package

# Shared models are broadcast to every executor, so the number of keys is capped.
MAX_SHARED_KEYS = 64


def check_broadcast_limit(n_keys: int) -> None:
    """Raise ``ValueError`` if there are too many keys to broadcast their models."""
    if n_keys > MAX_SHARED_KEYS:
        raise ValueError(
            f"More than {MAX_SHARED_KEYS} keys; use the per-group functions instead"
        )


class BroadcastModels:
    """A small model table broadcast as ``predictors``, a nested list indexed by key and then by label."""

    def __init__(self, models: DataFrame, keys: Sequence[str], spec: ModelSpec):
        table = models.select(*keys, "models").limit(MAX_SHARED_KEYS + 1).toArrow()
        check_broadcast_limit(table.num_rows)
        self.spec = spec
        self._keys = [
            {name: table[name][index].as_py() for name in keys}
            for index in range(table.num_rows)
        ]
        ship_package(models.sparkSession)
        predictors = [
            [
                Predictor(extract_stored_model(key_models[label]))
                for label in spec.labels
            ]
            for key_models in table["models"]
        ]
        self._means = [
            [predictor.base for predictor in key_predictors]
            for key_predictors in predictors
        ]
        self.predictors = models.sparkSession.sparkContext.broadcast(predictors)

    @property
    def number(self) -> Column:
        """The index of each row's key in ``predictors``, or null if it has no models. Requires the key columns."""
        if not any(self._keys):
            return F.lit(0 if self._keys else None).cast("int")
        # Use an array lookup: one condition per key would make whole-stage codegen too large for the JVM to compile.
        known_keys = F.array(
            *[
                F.struct(*[F.lit(value).alias(name) for name, value in key.items()])
                for key in self._keys
            ]
        )
        return F.nullif(
            F.array_position(known_keys, F.struct(*self._keys[0])).cast("int") - 1,
            F.lit(-1),
        )

    def _tree_function(self) -> Callable[[Column, Column], Column]:
        predictors = self.predictors
        labels = self.spec.labels

        @F.arrow_udf(StructType([StructField(label, DoubleType()) for label in labels]))
        def predict(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for key_indices, features in batches:
                key_indices = np.where(
                    features.is_valid(), key_indices.fill_null(-1), -1
                )
                predictions = np.zeros((len(labels), len(key_indices)))
                for key_index in np.unique(key_indices[key_indices >= 0]):
                    row_indices = np.flatnonzero(key_indices == key_index)
                    key_features = to_matrix(features.take(row_indices))
                    predictions[:, row_indices] = [
                        predictor(key_features)
                        for predictor in predictors.value[key_index]
                    ]
                yield pa.StructArray.from_arrays(
                    list(predictions), labels, mask=pa.array(key_indices < 0)
                )

        # Prevent the optimizer from re-evaluating the UDF for every label that is read from its result.
        return predict.asNondeterministic()

    def predict(self, features: Column) -> Column:
        """Return a struct of unrounded predictions by label, or null if the row has no models or ``features``.

        Requires the key columns.
        """
        if self.spec.has_trees:
            return self._tree_function()(self.number, features)
        means = F.lit(self._means).cast("array<array<double>>")[self.number]
        means_by_label = F.struct(
            *[means[index].alias(label) for index, label in enumerate(self.spec.labels)]
        )
        return F.when(means.isNotNull() & features.isNotNull(), means_by_label)


def score_shared(
    rows: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    spec: ModelSpec,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Return ``passthrough_cols`` and a ``raw_prediction`` per label for rows that have a model, without a shuffle."""
    broadcast_models = BroadcastModels(models, keys, spec)
    scored_df = rows.filter(broadcast_models.number.isNotNull()).select(
        *passthrough_cols, broadcast_models.predict(spec.feature_vector()).alias("_raw")
    )
    return scored_df.select(
        *passthrough_cols,
        *[
            F.col("_raw")[label].alias(raw_prediction_name(label))
            for label in spec.labels
        ],
    )
