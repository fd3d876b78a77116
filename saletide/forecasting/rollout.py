"""Recursive multi-step forecasting, where each predicted sale is fed back into the models.

A rollout recomputes calendar features with the same expressions used for training, and needs no shuffle. With
per-game models, the whole rollout is one array expression per row. With shared models, all games advance one
step at a time and are scored in batches against a single broadcast copy of the models.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saletide.functions.arrays import bind_once, alias_columns
from saletide.learning.shared import BroadcastModels
from saletide.learning.spec import ModelSpec, predict
from saletide.workspace import materialize


def last_forecast_sale(sales: Column) -> Column:
    """Return the last sale forecast so far, or null if there is none."""
    return F.try_element_at(sales, F.lit(-1))


@dataclass(frozen=True)
class Rollout:
    """A recursive forecast from a feature row to an array of up to ``n_sales`` structs with the ``sale_type`` fields.

    The first step uses the row's original features. Given the sales so far, ``features_after`` returns the feature
    overrides for the next step, and ``may_continue`` decides whether to run it. ``next_sale`` builds a sale from
    the previous sales and a struct of raw predictions keyed by label. Sales are numbered in ``sale_number``.
    """

    spec: ModelSpec
    n_sales: Column
    sale_type: str
    features_after: Callable[[Column], dict[str, Column]]
    next_sale: Callable[[Column, Column], dict[str, Column]]
    may_continue: Callable[[Column], Column] = lambda _: F.lit(True)

    @property
    def _no_sales(self) -> Column:
        return F.array().cast(f"array<struct<sale_number: int, {self.sale_type}>>")

    def _goes_on(self, sales: Column) -> Column:
        return (F.size(sales) < self.n_sales) & (
            (F.size(sales) == 0) | self.may_continue(sales)
        )

    def _features(self, sales: Column) -> Column:
        updated_features = self.spec.feature_vector(self.features_after(sales))
        return F.when(F.size(sales) == 0, self.spec.feature_vector()).otherwise(
            updated_features
        )

    def _extended(self, sales: Column, predictions: Column) -> Column:
        sale = F.struct(
            (F.size(sales) + 1).alias("sale_number"),
            *alias_columns(self.next_sale(sales, predictions)),
        )
        return F.concat(sales, F.array(sale))

    def _as_expression(self, predict_fn: Callable[[Column], Column]) -> Column:
        def step(sales: Column, _: Column) -> Column:
            predictions = bind_once(self._features(sales), predict_fn)
            updated_sales = bind_once(
                predictions, lambda bound: self._extended(sales, bound)
            )
            return F.when(self._goes_on(sales), updated_sales).otherwise(sales)

        return F.aggregate(F.array_repeat(F.lit(0), self.n_sales), self._no_sales, step)

    def by_own_models(self) -> Column:
        """Return the array of forecast sales, using each row's ``models`` column."""
        labels = self.spec.labels
        return self._as_expression(
            lambda features: F.struct(
                *alias_columns({label: predict(label, features) for label in labels})
            )
        )

    def with_sales(
        self, df: DataFrame, shared: BroadcastModels | None = None
    ) -> DataFrame:
        """Add the ``sales`` array using per-row or ``shared`` models, returning only rows that have models.

        With shared tree models, each step is materialized, so losing an executor recomputes only one step and each
        task needs only one Python worker.
        """
        if shared is None:
            return df.withColumn("sales", self.by_own_models())
        df = df.filter(shared.number.isNotNull())
        sales = F.col("sales")
        predicted_col = F.col("_predicted")
        if not self.spec.has_trees:
            return df.withColumn("sales", self._as_expression(shared.predict))
        df = df.withColumn("sales", self._no_sales)
        should_continue = self._goes_on(sales)
        predictions = shared.predict(F.when(should_continue, self._features(sales)))
        updated_sales = F.when(
            predicted_col.isNotNull(), self._extended(sales, predicted_col)
        ).otherwise(sales)
        while True:
            step_df = df.withColumn("_predicted", predictions).withColumn(
                "sales", updated_sales
            )
            df = materialize(step_df.drop("_predicted"))
            if df.filter(should_continue).isEmpty():
                return df
