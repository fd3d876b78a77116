"""Forecast sales from daily features, using either per-game or per-bucket models."""

from collections.abc import Callable
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saletide.forecasting.rollout import Rollout, last_forecast_sale
from saletide.functions.arrays import array_sum, alias_columns
from saletide.functions.calendar import calendar_features
from saletide.functions.numbers import finite_or_null
from saletide.functions.predictions import sale_probability, clamp_discount, whole_days
from saletide.learning.spec import ModelSpec, raw_prediction
from saletide.operators.daily import DAILY_CALENDAR, DAILY_FEATURES

# Above this squared correlation, price is collinear with discount and is dropped from the blend regression.
_COLLINEARITY_THRESHOLD = 0.999999


@dataclass(frozen=True)
class RolloutRules:
    """Rollout settings: the cooldown after each sale, the search horizon, and whether to blend the discount."""

    cooldown_days: int = 30
    search_days: int = 1095
    blend: bool = True

    def __post_init__(self):
        if self.cooldown_days < 1:
            raise ValueError("The cooldown must last at least a day")


def _sum_over_day_pairs(term_fn: Callable[[dict[str, Column]], Column]) -> Column:
    """Return a span's contribution to the sum of ``term_fn`` over all pairs of consecutive daily rows.

    A pair holds the earlier row's ``discount`` and ``price`` and the later row's discount as ``target``. Every
    span but a game's first has one pair crossing from the previous span. All pairs within a span are identical.
    """
    discount = F.col("discount_percentage")
    boundary_term = term_fn(
        {
            "discount": F.col("_discount_before"),
            "price": F.col("_price_before"),
            "target": discount,
        }
    )
    interior_term = term_fn(
        {"discount": discount, "price": F.col("price"), "target": discount}
    )
    return (
        F.when(F.col("_discount_before").isNotNull(), boundary_term).otherwise(0)
        + (F.col("n_days") - 1) * interior_term
    )


def _add_span_context(span_ends: DataFrame) -> DataFrame:
    """Add the lagged values and per-game means needed by the blend regression to ``span_end_features`` rows."""
    spans = span_ends.withColumnRenamed("grid_date", "last_date")
    game_window = Window.partitionBy("app_id")
    ordered_window = game_window.orderBy("span_start")
    lag_sources = {"_discount_before": "discount_percentage", "_price_before": "price"}
    lagged = spans.withColumns(
        {
            name: F.lag(source).over(ordered_window)
            for name, source in lag_sources.items()
        }
    )
    n_pairs = F.sum("n_days").over(game_window) - 1
    sums = {
        name: F.sum(_sum_over_day_pairs(itemgetter(name))).over(game_window)
        for name in ("discount", "price", "target")
    }
    return lagged.withColumns(
        {f"_mean_{name}": F.try_divide(total, n_pairs) for name, total in sums.items()}
    )


def _fit_blend_coefficients() -> Column:
    """Aggregate a game's ``_add_span_context`` rows into least-squares coefficients, using centred co-moments."""

    def comoment(x: str, y: str) -> Column:
        x_mean = F.col(f"_mean_{x}")
        y_mean = F.col(f"_mean_{y}")
        return F.sum(
            _sum_over_day_pairs(lambda pair: (pair[x] - x_mean) * (pair[y] - y_mean))
        )

    def has_variance(lag_col: str, value_col: str) -> Column:
        interior_value = F.when(F.col("n_days") > 1, F.col(value_col))
        return F.min(F.least(lag_col, interior_value)) < F.max(
            F.greatest(lag_col, interior_value)
        )

    ss_discount = comoment("discount", "discount")
    ss_price = comoment("price", "price")
    cross_product = comoment("discount", "price")
    discount_target = comoment("discount", "target")
    price_target = comoment("price", "target")
    price_weight = F.when(
        cross_product * cross_product
        > _COLLINEARITY_THRESHOLD * ss_discount * ss_price,
        0.0,
    ).otherwise(
        F.try_divide(
            price_target * ss_discount - discount_target * cross_product,
            ss_discount * ss_price - cross_product * cross_product,
        )
    )
    discount_weight = F.try_divide(
        discount_target - price_weight * cross_product, ss_discount
    )
    intercept = (
        F.max("_mean_target")
        - discount_weight * F.max("_mean_discount")
        - price_weight * F.max("_mean_price")
    )
    coefficients = {
        "intercept": intercept,
        "discount_weight": discount_weight,
        "price_weight": price_weight,
    }
    both_vary = has_variance("_discount_before", "discount_percentage") & has_variance(
        "_price_before", "price"
    )
    return F.when(both_vary, F.struct(*alias_columns(coefficients))).alias("blend")


def fit_blend_equations(span_ends: DataFrame) -> DataFrame:
    """Fit a per-game linear regression of each day's discount on the previous day's discount and price.

    Takes ``span_end_features`` rows. The coefficients are in ``blend``, which is null if either predictor is constant.
    """
    return _add_span_context(span_ends).groupBy("app_id").agg(_fit_blend_coefficients())


def build_game_states(
    span_ends: DataFrame, blends: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``span_end_features`` rows into one initial forecast state per game.

    The state holds the game's latest row, its past sale durations, and the ``next_discount`` predicted for that
    row by its regression in ``blends``. By default the regressions are fitted on all rows.
    """
    states = (
        _add_span_context(span_ends)
        .groupBy("app_id", "game_title")
        .agg(
            F.sum("n_days").alias("n_days"),
            F.max("last_date").alias("last_date"),
            *[
                F.max_by(name, "last_date").alias(name)
                for name in ("price", "discount_percentage", *DAILY_FEATURES)
            ],
            F.sum(F.col("n_days") * F.col("target_duration_days")).alias(
                "duration_total"
            ),
            F.sum(
                F.when(F.col("target_duration_days") > 0, F.col("n_days")).otherwise(0)
            ).alias("duration_count"),
            _fit_blend_coefficients(),
        )
    )
    if blends is not None:
        states = states.drop("blend").join(blends, "app_id", "left")
    blend = F.col("blend")
    weighted_sum = blend["discount_weight"] * F.col("discount_percentage") + blend[
        "price_weight"
    ] * F.col("price")
    return states.withColumn(
        "next_discount", finite_or_null(blend["intercept"] + weighted_sum)
    )


def initial_anchor_date(as_of: Column) -> Column:
    """Return the date from which the first wait is measured, for ``build_game_states`` rows."""
    return F.greatest(F.col("last_date"), as_of)


def build_sales_rollout(
    spec: ModelSpec,
    as_of: Column,
    n_sales: Column,
    rules: RolloutRules = RolloutRules(),
) -> Rollout:
    """Build the rollout that forecasts each game's next sales from ``build_game_states`` rows.

    Each step predicts the wait from an anchor date, the duration and the discount, which it averages with
    the game's ``next_discount``. The next anchor is the sale's end plus the cooldown. Prices are held at their
    latest values. The search horizon is checked before each step, so the last sale may start beyond it.
    """

    def next_anchor_date(sales: Column) -> Column:
        return F.date_add(last_forecast_sale(sales)["window_end"], rules.cooldown_days)

    def build_next_features(sales: Column) -> dict[str, Column]:
        total_duration = F.col("duration_total") + array_sum(sales["duration_days"])
        return {
            **calendar_features(next_anchor_date(sales), DAILY_CALENDAR),
            "days_since_last_sale": F.lit(rules.cooldown_days),
            "avg_sale_duration": total_duration
            / (F.col("duration_count") + F.size(sales)),
        }

    def build_next_sale(sales: Column, predictions: Column) -> dict[str, Column]:
        anchor = F.coalesce(next_anchor_date(sales), initial_anchor_date(as_of))
        wait_days = whole_days(predictions["days_to_next_sale"])
        duration = whole_days(predictions["target_duration_days"])
        start = F.date_add(anchor, wait_days)
        discount = predictions["target_discount_pct"]
        if rules.blend:
            discount = F.coalesce((discount + F.col("next_discount")) / 2, discount)
        return {
            "anchor_date": anchor,
            "offset_days": wait_days,
            "start_date": start,
            "window_end": F.date_add(start, duration - 1),
            "duration_days": duration,
            "predicted_discount": clamp_discount(discount, 2),
            "probability": sale_probability(wait_days),
            "days_from_now": F.datediff(start, as_of),
        }

    sale_schema = (
        "anchor_date: date, offset_days: int, start_date: date, window_end: date, duration_days: int, "
        "predicted_discount: double, probability: double, days_from_now: int"
    )
    # Each step advances the anchor by more than the cooldown, which bounds the number of steps.
    max_steps = rules.search_days // rules.cooldown_days + 1
    return Rollout(
        spec,
        F.least(n_sales, F.lit(max_steps)),
        sale_schema,
        build_next_features,
        build_next_sale,
        lambda sales: F.datediff(next_anchor_date(sales), initial_anchor_date(as_of))
        < rules.search_days,
    )


def forecast_upcoming_sales(
    spec: ModelSpec,
    as_of: Column,
    n_sales: Column,
    rules: RolloutRules = RolloutRules(),
) -> Column:
    """Return the array of each game's next sales, for ``build_game_states`` rows with a per-game ``models`` column."""
    return build_sales_rollout(spec, as_of, n_sales, rules).by_own_models()


def finished_predictions() -> dict[str, Column]:
    """Post-process scored daily rows into the forecast wait, duration, discount and probability, without blending."""
    wait_days = whole_days(raw_prediction("days_to_next_sale"))
    return {
        "offset_days": wait_days,
        "duration_days": whole_days(raw_prediction("target_duration_days")),
        "predicted_discount": clamp_discount(raw_prediction("target_discount_pct"), 2),
        "probability": sale_probability(wait_days),
    }
