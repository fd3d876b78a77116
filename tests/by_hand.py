"""Row-by-row reference implementations of predictions, forecasts and metrics."""

import math
from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from saletide.functions.calendar import SALE_EVENTS
from saletide.operators.daily import DAILY_CALENDAR


def load_saved_models(path, key: str | None = None) -> dict:
    """Load the rows of a saved model table, indexed by the key column."""
    return {row.get(key): row for row in pq.read_table(path).to_pylist()}


def predict(saved_model: dict, label: str, row: dict) -> float:
    """Predict a label for one row by traversing each tree of a saved model."""
    model = saved_model["models"][label]
    total = model["base"]
    for node in model["roots"]:
        while model["left"][node] >= 0:
            value = np.float32(
                row[saved_model["feature_names"][model["feature"][node]]]
            )
            node = model["left"][node] + (1 if value > model["value"][node] else 0)
        total += model["value"][node]
    return total


def days(prediction: float) -> int:
    return max(1, round(prediction))


def percent(prediction: float, decimals: int) -> float:
    return float(np.round(np.clip(prediction, 0, 100), decimals))


def compute_calendar_features(day: date, *names: str) -> dict:
    """Compute the named calendar features for a date."""
    month = day.month / 12
    weekday = day.weekday() / 7
    year = day.timetuple().tm_yday / 365
    features = {
        "month": day.month,
        "quarter": (day.month + 2) // 3,
        "is_year_end": day.month >= 11,
        "is_summer_sale": day.month in (6, 7),
        "is_autumn_sale": day.month == 11,
        "is_winter_sale": day.month == 12,
    }
    for pattern, phase in {
        "month_{}": month,
        "dow_{}": weekday,
        "{}_doy": year,
        "{}_doy2": 2 * year,
    }.items():
        features |= {
            pattern.format(func.__name__): func(2 * math.pi * phase)
            for func in (math.sin, math.cos)
        }
    upcoming_days = [
        (day + timedelta(offset)).timetuple()[1:3] for offset in range(1, 367)
    ]
    days_to_events = {
        f"days_to_{event}": upcoming_days.index(start) + 1
        for event, start in SALE_EVENTS.items()
    }
    features |= days_to_events | {"days_to_nearest_event": min(days_to_events.values())}
    return {name: features[name] for name in names}


def next_discount(train_df: pd.DataFrame, last_row: pd.Series) -> float | None:
    """Compute the one-step discount forecast for the blend with a generic least-squares solver."""
    lagged_df = train_df[["discount_percentage", "price"]].iloc[:-1]
    if (lagged_df.nunique() < 2).any():
        return None
    if lagged_df.corr().iloc[0, 1] ** 2 > 0.999999:
        lagged_df = lagged_df.drop(columns="price")
    weights = np.linalg.lstsq(
        lagged_df.assign(one=1.0), train_df.discount_percentage.iloc[1:]
    )[0]
    return weights @ [*last_row[lagged_df.columns], 1.0]


def forecast_daily_sales(
    saved_model: dict,
    game_df: pd.DataFrame,
    blend_df: pd.DataFrame,
    as_of: date,
    n_sales: int,
) -> list[tuple]:
    """Forecast the start date, end date, discount and probability of a game's next sales."""
    row = game_df.iloc[-1].to_dict()
    linear_forecast = next_discount(blend_df, game_df.iloc[-1])
    durations = list(game_df.target_duration_days[game_df.target_duration_days > 0])
    anchor = origin = max(row["grid_date"], as_of)
    sales = []
    for _ in range(n_sales):
        days_to_sale = days(predict(saved_model, "days_to_next_sale", row))
        durations.append(days(predict(saved_model, "target_duration_days", row)))
        discount = predict(saved_model, "target_discount_pct", row)
        start = anchor + timedelta(days_to_sale)
        end = anchor + timedelta(days_to_sale + durations[-1] - 1)
        blended = (
            discount if linear_forecast is None else (discount + linear_forecast) / 2
        )
        sales.append(
            (start, end, percent(blended, 2), round(max(0, 1 - days_to_sale / 365), 4))
        )
        anchor = end + timedelta(30)
        if (anchor - origin).days >= 1095:
            break
        row |= compute_calendar_features(anchor, *DAILY_CALENDAR)
        row |= {"days_since_last_sale": 30, "avg_sale_duration": np.mean(durations)}
    return sales


def forecast_price_changes(
    saved_model: dict, game_df: pd.DataFrame, n_sales: int
) -> list[tuple]:
    """Forecast the date, window end and discount of a game's next price changes."""
    row = game_df.iloc[-1].to_dict()
    day, changes = row["record_date"], []
    for _ in range(n_sales):
        gap = days(predict(saved_model, "next_gap_days", row))
        discount = percent(predict(saved_model, "next_discount", row), 1)
        day += timedelta(gap)
        changes.append((day, day + timedelta(6), discount))
        row |= compute_calendar_features(day, "month_sin", "month_cos", "is_year_end")
        row |= {"prev_gap_days": gap, "prev_discount": discount}
    return changes


def iter_folds(game_df: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, pd.DataFrame]]:
    """Yield the training and validation rows of each expanding-window fold."""
    n_folds = min(3, len(game_df) // 2)
    fold_size = len(game_df) // (n_folds + 1)
    for start in range(len(game_df) - n_folds * fold_size, len(game_df), fold_size):
        yield game_df.iloc[:start], game_df.iloc[start : start + fold_size]


def compute_window_metrics(
    is_positive: np.ndarray, score: np.ndarray, threshold: float
) -> tuple[float, float]:
    """Return the F1 score and average precision."""
    if not is_positive.any():
        return 0.0, 0.0
    predicted = score >= threshold
    avg_precision = np.mean(
        [is_positive[score >= cutoff].mean() for cutoff in score[is_positive]]
    )
    return (
        2 * (predicted & is_positive).sum() / (predicted.sum() + is_positive.sum()),
        avg_precision,
    )
