"""Test record features and data profiles for a short price series against hand-calculated values."""

from datetime import date
from statistics import stdev

import pytest

from saletide.plans import features, profiling
from tests.market import make_price_change, write_market_data

# Prices are 20, 10, 20, 15, 5 and 20, with gaps of 10, 4, 2, 0 and 14 days. The ledger also uses app ID "1.0".
SERIES = [
    make_price_change(f"2024-01-{day:02}", discount, "1.0")
    for day, discount in ((1, 0), (11, 50), (15, 0), (17, 25), (17, 75), (31, 0))
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_market_data(tmp_path_factory.mktemp("series"), SERIES)


def collect_by_seq(df) -> dict[int, dict]:
    return {row.seq: row.asDict() for row in df.collect()}


def assert_row_contains(row: dict, **expected) -> None:
    assert {column: row[column] for column in expected} == pytest.approx(expected)


def test_record_gap_features(spark, data_dir):
    rows = collect_by_seq(features.record_gap_features(spark, data_dir))
    assert_row_contains(
        rows[1],
        gap_days=None,
        prev_discount=None,
        avg_gap_3=None,
        next_gap_days=10,
        days_since_last_sale=0,
    )
    assert_row_contains(
        rows[4],
        gap_days=2,
        prev_gap_days=4,
        next_gap_days=0,
        next_discount=75,
        days_since_last_sale=6,
    )
    assert_row_contains(
        rows[6],
        avg_gap_3=2,
        avg_discount_3=100 / 3,
        max_discount_5=75,
        prev_price=5,
        next_gap_days=None,
    )


def test_asof_join_matches_same_day_records_to_last_sale_of_day(spark, data_dir):
    rows = {
        row.seq: row[1:] for row in features.last_sale_asof(spark, data_dir).collect()
    }
    assert rows[1] == (None,) * 7
    assert rows[3] == (date(2024, 1, 11), 50, 4, None, None, None, None)
    assert rows[4] == rows[5] == (date(2024, 1, 17), 75, 0, 0, 25, 50, None)


def test_record_features_join_game_metadata_for_float_formatted_app_id(spark, data_dir):
    rows = collect_by_seq(features.record_feature_table(spark, data_dir))
    assert set(rows) == {3, 4, 5}
    assert_row_contains(
        rows[3],
        app_id="1.0",
        tag_count=2,
        mature_flag=1,
        historical_low=5,
        days_since_release=2861,
    )
    assert_row_contains(
        rows[3],
        price_mean=15,
        price_q25=11.25,
        price_median=17.5,
        days_since_historical_low=-2,
    )
    assert_row_contains(
        rows[4],
        price_position=10 / 15.01,
        price_pct_change=-0.25,
        avg_inter_sale_days=3,
        last_sale_pct=75,
    )


def test_point_in_time_features_do_not_leak_future_data(spark, data_dir, tmp_path):
    rows = collect_by_seq(features.point_in_time_feature_table(spark, data_dir))
    assert set(rows) == {3, 4, 5, 6}
    assert_row_contains(
        rows[3],
        price_min=10,
        price_q25=15,
        price_median=20,
        days_since_historical_low=4,
        inter_sale_days=0,
    )
    assert_row_contains(
        rows[4],
        price_q25=13.75,
        last_sale_pct=25,
        sale_pct_lag1=50,
        avg_inter_sale_days=6,
    )
    assert_row_contains(
        rows[4], std_inter_sale_days=0, price_min=10, price_position=5 / 10.01
    )
    assert_row_contains(
        rows[6],
        price_std=stdev([20, 10, 20, 15, 5, 20]),
        std_inter_sale_days=18**0.5,
        next_gap_days=None,
    )
    future_changes = [
        make_price_change("2024-02-01", 95, "1.0"),
        make_price_change("2024-03-01", 0, "1.0", regular_price=60.0),
    ]
    extended_rows = collect_by_seq(
        features.point_in_time_feature_table(
            spark, write_market_data(tmp_path, SERIES + future_changes)
        )
    )
    rows[6] |= {"next_gap_days": 1, "next_discount": 95}
    assert {seq: extended_rows[seq] for seq in rows} == rows


def test_strict_cleaning_keeps_last_record_per_day(spark, data_dir):
    rows = collect_by_seq(features.series_feature_table(spark, data_dir))
    assert set(rows) == {1, 2, 3, 5, 6}
    assert_row_contains(
        rows[3],
        app_id="1",
        price_median=20,
        sales_duration_days=30,
        days_since_last_sale=-2,
        lagged_price_1=10,
    )
    pooled_rows = collect_by_seq(features.pooled_feature_table(spark, data_dir))
    assert set(pooled_rows) == {1, 2, 3}
    assert_row_contains(
        pooled_rows[1],
        days_until_next_sale=10,
        next_sale_pct=50,
        last_sale_pct=62.5,
        days_since_last_sale=2,
    )
    assert_row_contains(
        pooled_rows[2],
        days_until_next_sale=6,
        next_sale_pct=75,
        last_sale_pct=50,
        days_tracked=30,
    )


def test_serving_snapshot_advances_only_date_features(spark, data_dir):
    (row,) = features.serving_snapshot(spark, data_dir).collect()
    assert_row_contains(
        row, month=4, quarter=2, days_to_summer_sale=87, days_since_first_record=821
    )
    assert_row_contains(
        row,
        season_winter=1,
        days_since_last_sale=14,
        last_sale_pct=75,
        lagged_price_1=5,
    )


def test_profiling_reports_duplicates_missing_values_and_summary_stats(spark, tmp_path):
    input_dir = write_market_data(
        tmp_path,
        [*SERIES, SERIES[1], make_price_change(None, app_id=None, price=float("nan"))],
    )
    assert profiling.history_overview(spark, input_dir).first() == (
        8,
        1,
        2,
        1,
        date(2024, 1, 1),
        date(2024, 1, 31),
        1,
        1,
    )
    duplicates = {
        row.seq: row[4:]
        for row in profiling.duplicate_records(spark, input_dir).collect()
    }
    assert duplicates == {2: (2, 2, False), 7: (2, 2, True)}
    assert profiling.incomplete_records(spark, input_dir).collect() == [
        (8, None, 3, "app_id,record_date,price")
    ]
    price_stats = (
        profiling.numeric_summary(spark, input_dir)
        .filter("column_name = 'price'")
        .first()
    )
    assert price_stats[2:] == pytest.approx(
        (7, 100 / 7, stdev([20, 10, 20, 15, 5, 20, 10]), 5, 10, 15, 20, 20)
    )
