"""What to fit, and how fitted models are laid out in a table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

# A model's nodes are numbered tree by tree. A split sends a row to the node ``left``, or to the one after
# that if the row's ``feature`` exceeds ``value``. A leaf has -1 as ``left`` and adds its ``value`` to the prediction.
_MODEL_SCHEMA = (
    "struct<base: double, depth: int, "
    "roots: array<int>, left: array<int>, feature: array<int>, value: array<double>, "
    "gain: array<double>, label_std: double, train_rmse: double>"
)


@dataclass(frozen=True)
class TreeSize:
    """How many trees to boost, how deep, at what learning rate, and over how many bins per feature.

    A leaf with n rows and the residual sum S predicts ``rate * sign(S) * max(|S| - l1, 0) / (n + l2)``. Each tree
    sees a random ``row_share`` of the rows and ``feature_share`` of the features, drawn from ``seed``.
    """

    trees: int
    depth: int
    rate: float
    bins: int = 64
    min_leaf_rows: int = 1
    l1: float = 0.0
    l2: float = 0.0
    row_share: float = 1.0
    feature_share: float = 1.0
    seed: int = 42

    def __post_init__(self):
        if (
            self.trees < 0
            or not 1 <= self.depth <= 8
            or not 0 < self.rate <= 1
            or not 2 <= self.bins <= 254
        ):
            raise ValueError(
                f"Need trees >= 0, depth in 1..8, rate in (0, 1] and bins in 2..254: {self}"
            )
        if min(self.l1, self.l2, self.min_leaf_rows - 1) < 0 or not (
            0 < self.row_share <= 1 >= self.feature_share > 0
        ):
            raise ValueError(
                f"Need penalties >= 0, at least a row per leaf and shares in (0, 1]: {self}"
            )

    def regularised(self, seed: int = 42) -> "TreeSize":
        """Trees of the same size with the usual guards against overfitting."""
        return replace(
            self,
            min_leaf_rows=5,
            l1=0.1,
            l2=1.0,
            row_share=0.8,
            feature_share=0.8,
            seed=seed,
        )

    def lightly_regularised(self, seed: int = 42) -> "TreeSize":
        """Trees of the same size with the milder guards that suit shallow ones."""
        return replace(
            self,
            min_leaf_rows=1,
            l1=0.0,
            l2=1.0,
            row_share=0.9,
            feature_share=0.9,
            seed=seed,
        )

    def plain(self) -> "TreeSize":
        """Trees of the same size without penalties or sampling."""
        return replace(self, l1=0.0, l2=0.0, row_share=1.0, feature_share=1.0)


# One size for all of a family's labels, a change to each label's own such as ``TreeSize.regularised``, or None.
TreeSizeOverride = TreeSize | Callable[[TreeSize], TreeSize] | None

# The full sizes of the model families.
SMALL = TreeSize(trees=100, depth=3, rate=0.1)
MEDIUM = TreeSize(trees=200, depth=4, rate=0.05)
LARGE = TreeSize(trees=400, depth=7, rate=0.08, min_leaf_rows=5)
# A few fast-learning trees, for runs where time matters more than the last points of accuracy.
QUICK = TreeSize(trees=8, depth=3, rate=0.35, bins=16)
# No trees at all, which leaves the mean of the training labels.
LABEL_MEAN = TreeSize(trees=0, depth=1, rate=1.0)


def with_default_regularisation(size: TreeSize, seed: int = 42) -> TreeSize:
    """A full size with the guards against overfitting that suit it: none if ``SMALL``, and mild ones if ``MEDIUM``."""
    return {SMALL: SMALL, MEDIUM: MEDIUM.lightly_regularised(seed)}.get(
        size
    ) or size.regularised(seed)


@dataclass(frozen=True)
class ModelSpec:
    """A family of models: its features, the tree size for each label, and the least training rows it takes."""

    name: str
    features: tuple[str, ...]
    sizes: Mapping[str, TreeSize]
    min_rows: int = 1

    @property
    def labels(self) -> tuple[str, ...]:
        """The columns to predict, one model each."""
        return tuple(self.sizes)

    @property
    def labels_by_size(self) -> dict[TreeSize, list[int]]:
        """The positions of the labels that share each size, and so can be boosted side by side."""
        sizes = list(self.sizes.values())
        return {
            size: [index for index, own in enumerate(sizes) if own == size]
            for size in sizes
        }

    @property
    def has_trees(self) -> bool:
        """False if every model is a plain mean, which needs neither features nor Python."""
        return any(size.trees for size in self.sizes.values())

    @property
    def is_plain(self) -> bool:
        """Whether every model has trees, and none has penalties or sampling."""
        return all(size.trees and size == size.plain() for size in self.sizes.values())

    def resized(self, size: TreeSizeOverride) -> "ModelSpec":
        """The same family with other sizes; unchanged for None."""
        sizes = {
            label: size(own) if callable(size) else size or own
            for label, own in self.sizes.items()
        }
        return replace(self, sizes=sizes)

    def feature_vector(self, replaced: Mapping[str, Column] | None = None) -> Column:
        """A row's features as the trees see them, some ``replaced``.

        Single precision halves the data moved and hides differences that are only rounding noise.
        """
        names = self.features if self.has_trees else ()
        return F.array(
            *[(replaced or {}).get(name, F.col(name)).cast("float") for name in names]
        ).cast("array<float>")

    def training_vectors(self) -> list[Column]:
        """A row's ``features`` and ``labels``."""
        labels = F.array(*[F.col(label).cast("double") for label in self.labels])
        return [self.feature_vector().alias("features"), labels.alias("labels")]

    def table_schema(self, rows: DataFrame, keys: Sequence[str]) -> StructType:
        """A model table has a row per key of ``rows``: its ``n_rows`` and, under ``models``, a model per label."""
        model_type = DataType.fromDDL(_MODEL_SCHEMA)
        models = StructType()
        for label in self.labels:
            models.add(label, model_type)
        return (
            StructType([rows.schema[key] for key in keys])
            .add("n_rows", "long")
            .add("models", models)
        )

    def model_table(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        n_rows: Mapping[tuple, int],
        fitted: Mapping[tuple, dict],
    ) -> DataFrame:
        """The table of the keys with enough rows, from the models ``fitted`` under each key followed by a label."""
        table = [
            {
                **dict(zip(keys, key)),
                "n_rows": count,
                "models": {label: fitted[*key, label] for label in self.labels},
            }
            for key, count in n_rows.items()
            if count >= self.min_rows
        ]
        schema = self.table_schema(rows, keys)
        return rows.sparkSession.createDataFrame(
            pa.Table.from_pylist(table, to_arrow_schema(schema)), schema
        )

    def scored_schema(self, rows: DataFrame, carry: Sequence[str]) -> StructType:
        """Scored rows have the ``carry`` columns of ``rows`` and a ``raw`` prediction per label."""
        schema = StructType([rows.schema[name] for name in carry])
        for label in self.labels:
            schema.add(raw_prediction_name(label), "double")
        return schema


def raw_prediction_name(label: str) -> str:
    """The column of scored rows that holds a label's unrounded prediction."""
    return f"raw_{label}"


def raw_prediction(label: str) -> Column:
    """On scored rows: a label's unrounded prediction."""
    return F.col(raw_prediction_name(label))


def model_column(label: str) -> Column:
    """On a model table: a label's model."""
    return F.col("models")[label]


def extract_stored_model(model: pa.StructScalar) -> dict:
    """What it takes to predict with a model of a model table. Its arrays are Arrow's own, not lists of objects."""
    parts = {
        name: model[name].values.to_numpy()
        for name in ("roots", "left", "feature", "value")
    }
    return parts | {name: model[name].as_py() for name in ("base", "depth")}


def predict(label: str, features: Column) -> Column:
    """A label's prediction for a ``feature_vector``, on rows that have been joined to their models.

    This is an ordinary expression, so a forecast can feed it its own output. For many rows per model, the
    ``score`` functions are faster.
    """
    model = model_column(label)

    def descend(node: Column, _: Column) -> Column:
        left = model["left"][node]
        goes_right = features[model["feature"][node]] > model["value"][node]
        return F.when(left < 0, node).otherwise(left + goes_right.cast("int"))

    def add_tree(total: Column, root: Column) -> Column:
        return (
            total
            + model["value"][
                F.aggregate(F.array_repeat(F.lit(0), model["depth"]), root, descend)
            ]
        )

    return F.aggregate(model["roots"], model["base"], add_tree)
