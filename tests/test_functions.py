import sys
import unicodedata
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from saletide.functions import dates, numbers, predictions, text
from saletide.functions.calendar import calendar_features


@pytest.fixture
def check(spark):
    def check_cases(column_fn, cases: dict):
        df = spark.createDataFrame(pa.table({"value": list(cases)}))
        assert dict(df.select("value", column_fn(F.col("value"))).collect()) == cases

    return check_cases


def test_normalize_id_strips_only_zero_fraction(check):
    check(
        text.normalize_id,
        {
            "570.0": "570",
            "570": "570",
            "570.00": "570",
            "57.05": "57.05",
            "1.0\n": "1.0\n",
        },
    )


def test_parse_flag_ignores_case_but_not_whitespace(check):
    check(
        text.parse_flag,
        {"True": 1, "YES": 1, "1": 1, " true": 0, "10": 0, "unknown": 0, None: 0},
    )


def test_tag_count_ignores_blank_tags(check):
    check(
        text.tag_count, {"a, b c, a": 3, ", ,\N{NO-BREAK SPACE},x": 1, "": 0, None: 0}
    )


def test_trim_handles_unicode_whitespace(check):
    check(
        text.trim_white_space,
        {"\t\N{NO-BREAK SPACE}a  b \N{IDEOGRAPHIC SPACE}": "a  b", " ": ""},
    )


def test_fold_case_matches_unicode_case_folding(spark):
    letters = [
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) in ("Lu", "Ll", "Lt")
    ]
    words = sorted(
        {*letters, *map(str.casefold, letters), "Straße", "STRASSE", "ΟΔΟΣ", "οδοσ"}
    )
    folded_rows = (
        spark.createDataFrame(pa.table({"word": words}))
        .select("word", text.fold_case(F.col("word")))
        .collect()
    )
    pairs = {(word.casefold(), key) for word, key in folded_rows}
    assert (
        len(pairs)
        == len({folded for folded, _ in pairs})
        == len({key for _, key in pairs})
    )


def test_parse_number_accepts_only_finite_decimals(check):
    invalid_cases = dict.fromkeys(
        ["free", "9,99", "inf", "NaN", "1e999", "1d", "0x10", "", "."]
    )
    check(
        numbers.parse_number,
        {
            " 9.99 ": 9.99,
            "-1": -1.0,
            "+.5": 0.5,
            "2.": 2.0,
            "1E2": 100.0,
            **invalid_cases,
        },
    )


def test_parse_day_accepts_only_valid_iso_dates(check):
    invalid_cases = dict.fromkeys(
        ["2023-02-30", "31/12/2022", "2024-1-1", "2024-01-01 ", "2024", "0000-01-01"]
    )
    check(dates.parse_day, {"2024-02-29": date(2024, 2, 29), **invalid_cases})


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_utc_day_is_independent_of_session_time_zone(check, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    cases = {
        "2024-03-01T00:30:00+02:00": date(2024, 2, 29),
        "2024-03-01T23:30:00.250-0100": date(2024, 3, 2),
        "2024-03-01T23:59:59": date(2024, 3, 1),
        "2024-03-01 00:00Z": date(2024, 3, 1),
        "1969-12-31T23:00:00Z": date(1969, 12, 31),
        "2024-03-01": date(2024, 3, 1),
        **dict.fromkeys(
            ["2024-02-30T10:00:00Z", "2024-03-01T25:00:00Z", "yesterday", ""]
        ),
    }
    check(dates.utc_day, cases)


def test_weeks_end_on_sunday(check):
    sundays = {date(2024, 1, 7): date(2024, 1, 7), date(2024, 1, 8): date(2024, 1, 14)}
    check(
        lambda day: dates.week_end(dates.week_index(day)),
        sundays | {date(1969, 12, 24): date(1969, 12, 28)},
    )


def test_days_to_event_rolls_over_to_next_year_on_event_date(check):
    cases = {date(2023, 12, 21): 1, date(2023, 12, 22): 366, date(2024, 12, 22): 365}
    check(
        lambda day: calendar_features(day, ["days_to_winter_sale"])[
            "days_to_winter_sale"
        ],
        cases,
    )


def test_predictions_are_rounded_half_even_and_clamped(check):
    check(predictions.whole_days, {-3.0: 1, 2.5: 2, 3.5: 4})
    check(
        lambda value: predictions.clamp_discount(value, 1),
        {-1.0: 0.0, 120.0: 100.0, 12.25: 12.2, 12.26: 12.3},
    )
    check(predictions.sale_probability, {10: 0.9726, 365: 0.0, 900: 0.0})
