"""The four model families. Their training data, models and forecasts are each computed at most once per run."""

from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saletide.columns import GAME_KEYS
from saletide.forecasting import baseline, bucketed, pooled, requests, two_stage
from saletide.forecasting.daily_sales import (
    RolloutRules,
    build_game_states,
    forecast_upcoming_sales,
)
from saletide.learning.few_groups import fit_few_groups
from saletide.learning.per_group import find_oversized_groups
from saletide.learning.shared import BroadcastModels
from saletide.learning.spec import ModelSpec, TreeSizeOverride
from saletide.learning.store import load_models, save_models
from saletide.operators.buckets import history_buckets
from saletide.operators.daily import daily_features, span_end_features
from saletide.operators.games import distinct_game_ids
from saletide.operators.skew import HotKeys
from saletide.operators.splits import is_in_train_split
from saletide.plans.job import Job
from saletide.workspace import materialize


@dataclass(frozen=True)
class ModelFamily:
    """Base class that loads models from ``model_dir``, or trains and saves them to ``folder`` in the job's output.

    Subclasses implement ``train``, ``states`` (the forecast inputs) and ``sales``, which returns one row per game and
    ``sale_number`` with at least the ``SALE_COLUMNS``. If ``games`` is set, only those games are forecast.
    """

    SALE_COLUMNS: ClassVar = (
        "anchor_date",
        "offset_days",
        "start_date",
        "window_end",
        "predicted_discount",
    )
    full_spec: ClassVar[ModelSpec]
    folder: ClassVar[str]
    usual_sales: ClassVar[int]
    # Reason codes for games skipped during training and when forecasting from saved models, respectively.
    too_small: ClassVar[str] = "no_model"
    no_forecast: ClassVar[str] = "no_model"

    job: Job
    size: TreeSizeOverride = None
    model_dir: str | None = None
    games: DataFrame | None = None
    rules: RolloutRules = RolloutRules()

    @property
    def spec(self) -> ModelSpec:
        """The model spec with this run's tree size override applied."""
        return self.full_spec.resized(self.size)

    @cached_property
    def models(self) -> DataFrame:
        """The models loaded from ``model_dir``, or trained and saved if it is not set."""
        return (
            load_models(self.job.spark, self.spec, self.model_dir)
            if self.model_dir
            else self.train_and_save()
        )

    def train_and_save(self) -> DataFrame:
        """Train the family's models and save them to the job's output directory, overwriting existing ones."""
        return save_models(self.train(), self.spec, self.job.output(self.folder))

    @property
    def modelled_games(self) -> DataFrame:
        """The ``app_id`` of every game that has both a model and a forecast input row."""
        return distinct_game_ids(self.states)

    def _chosen(self, rows: DataFrame) -> DataFrame:
        return (
            rows if self.games is None else rows.join(self.games, "app_id", "left_semi")
        )


class BaselineFamily(ModelFamily):
    """Per-game models that predict the days until the next price change and its discount."""

    full_spec, folder, usual_sales, too_small = (
        baseline.BASELINE,
        "baseline_models",
        3,
        baseline.TOO_FEW_RECORDS,
    )

    @cached_property
    def _unstored_features(self) -> DataFrame:
        return self.job.record_features(self._chosen(self.job.records))

    @cached_property
    def features(self) -> DataFrame:
        return materialize(self._unstored_features)

    @cached_property
    def oversized(self) -> HotKeys:
        return find_oversized_groups(self.features, GAME_KEYS)

    @cached_property
    def states(self) -> DataFrame:
        # Saved models need only each game's latest row, so skip materializing the full feature table.
        return baseline.states(
            self._unstored_features if self.model_dir else self.features, self.models
        )

    def train(self) -> DataFrame:
        return baseline.train(self.features, self.oversized, self.spec)

    def cross_validate(self) -> DataFrame:
        return baseline.cross_validate(self.features, self.oversized, self.spec)

    def sales(self, n_sales: int) -> DataFrame:
        predicted_changes = F.inline(
            baseline.upcoming_changes(self.spec, F.lit(n_sales))
        )
        forecast_df = self.states.select(
            "app_id", F.col("record_date").alias("base_date"), predicted_changes
        )
        return forecast_df.withColumns(
            _anchor_columns_from_start("predicted_date", "gap_days")
        )

    def answer(self, requests_df: DataFrame) -> DataFrame:
        return requests.baseline_answers(requests_df, self.states, self.spec)


class TwoStageFamily(ModelFamily):
    """Per-game daily models that predict the days until the next sale, and its duration and discount."""

    full_spec, folder, usual_sales, too_small = (
        two_stage.TWO_STAGE,
        "two_stage_models",
        5,
        two_stage.TOO_FEW_DAYS,
    )

    @cached_property
    def spans(self) -> DataFrame:
        return self.job.stored_spans(self._chosen(self.job.records))

    @cached_property
    def daily(self) -> DataFrame:
        return daily_features(self.spans)

    @cached_property
    def states(self) -> DataFrame:
        return two_stage.states(self.spans, self.models)

    def train(self) -> DataFrame:
        return two_stage.train(self.spans, self.spec)

    def cross_validate(self) -> DataFrame:
        return two_stage.cross_validate(self.daily, self.spec)

    def sales(self, n_sales: int) -> DataFrame:
        predicted_sales = forecast_upcoming_sales(
            self.spec, F.lit(self.job.settings.as_of), F.lit(n_sales), self.rules
        )
        return self.states.select("app_id", "game_title", F.inline(predicted_sales))

    def answer(self, requests_df: DataFrame) -> DataFrame:
        return requests.daily_answers(requests_df, self.states, self.spec, self.rules)


class BucketFamily(ModelFamily):
    """Daily models shared by all games in a bucket. Training always uses all games, regardless of ``games``."""

    full_spec, folder, usual_sales = bucketed.BUCKETED, "bucket_models", 5
    too_small = no_forecast = "no_bucket_model_or_features"

    @property
    def _records(self) -> DataFrame:
        return (
            self._chosen(self.job.primary_records)
            if self.model_dir
            else self.job.primary_records
        )

    @cached_property
    def buckets(self) -> DataFrame:
        return materialize(history_buckets(self._records))

    @cached_property
    def spans(self) -> DataFrame:
        return self.job.stored_spans(self._records)

    @cached_property
    def daily(self) -> DataFrame:
        return daily_features(self.spans)

    @cached_property
    def last_days(self) -> DataFrame:
        unused_columns = () if self.spec.has_trees else self.spec.features
        return materialize(
            self._chosen(build_game_states(span_end_features(self.spans))).drop(
                *unused_columns
            )
        )

    @property
    def states(self) -> DataFrame:
        return bucketed.in_buckets(self.last_days, self.buckets).join(
            self.models, "bucket", "left_semi"
        )

    @property
    def outcomes(self) -> DataFrame:
        return bucketed.game_outcomes(
            self.job.records, self.buckets, self.models, self.last_days
        )

    def train(self) -> DataFrame:
        return bucketed.train(self.daily, self.buckets, self.spec)

    def sales(self, n_sales: int) -> DataFrame:
        as_of = self.job.settings.as_of
        return bucketed.forecast(
            self.last_days,
            self.buckets,
            self.models,
            self.spec,
            as_of,
            n_sales,
            self.rules,
        )

    def answer(self, requests_df: DataFrame) -> DataFrame:
        broadcast_models = BroadcastModels(self.models, ["bucket"], self.spec)
        return requests.daily_answers(
            requests_df, self.states, self.spec, self.rules, broadcast_models
        )


class PooledFamily(ModelFamily):
    """One time-to-next-sale model and one discount model for all games and shops, trained on the earliest rows."""

    full_spec, folder, usual_sales, no_forecast = (
        pooled.POOLED,
        "pooled_models",
        3,
        "no_clean_primary_shop_record",
    )

    @cached_property
    def is_training(self) -> Column:
        return is_in_train_split(self.job.pooled_table)

    @cached_property
    def states(self) -> DataFrame:
        return self._chosen(self.job.serving_snapshot)

    def train(self) -> DataFrame:
        return fit_few_groups(
            self.job.pooled_table.filter(self.is_training), [], self.spec
        )

    def sales(self, n_sales: int) -> DataFrame:
        forecast_df = pooled.forecast(
            self.states, self.models, self.spec, self.job.settings.as_of, n_sales
        )
        extra_columns = {
            "window_end": F.lit(None).cast("date"),
            "predicted_discount": F.col("predicted_pct"),
        }
        return forecast_df.withColumns(
            _anchor_columns_from_start("estimated_date", "gap_days") | extra_columns
        )


def _anchor_columns_from_start(start: str, wait: str) -> dict[str, Column]:
    return {
        "anchor_date": F.date_sub(start, wait),
        "offset_days": F.col(wait),
        "start_date": F.col(start),
    }


MODEL_FAMILIES = {
    "baseline": BaselineFamily,
    "two_stage": TwoStageFamily,
    "bucketed": BucketFamily,
    "pooled": PooledFamily,
}
