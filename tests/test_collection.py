"""Tests for data collection. All API responses, including the malformed ones, are synthetic."""

import json
from datetime import date, datetime

import pandas as pd

from saletide.operators import collection
from saletide.plans.collection import collect_history_export, collect_price_records
from saletide.session import LENIENT_JSON_CONF
from saletide.sources.tables import LOOKUPS_SCHEMA

VALID_LOOKUP = {
    "fetched_at": datetime(2026, 1, 1),
    "query_name": "asked",
    "search_status": 200,
    "search_body": [{"id": "x", "title": "Found"}],
    "info_status": 200,
    "info_body": {"appid": 570, "title": "Told"},
    "history_status": 200,
    "history_body": [
        {"time": "2024-01-01", "shop_id": "7", "amount": 5, "regular": 10}
    ],
    "prices_status": 200,
    "prices_body": [],
}


def parse_test_lookups(spark, *lookups: dict):
    def serialize(value):
        return json.dumps(value) if isinstance(value, list | dict) else value

    rows = [
        (lookup_id, *map(serialize, (VALID_LOOKUP | overrides).values()))
        for lookup_id, overrides in enumerate(lookups)
    ]
    return collection.parse_lookups(spark.createDataFrame(rows, LOOKUPS_SCHEMA))


def test_first_failure_determines_status(spark):
    lookups_df = parse_test_lookups(
        spark,
        {"search_status": 429, "search_body": "slow down", "info_status": 500},
        {"search_body": [{}, {"id": "x"}]},
        {"search_body": [{"id": ""}]},
        {"info_status": None, "info_body": None},
        {"history_status": 503, "history_body": "[1]", "prices_body": [1, 2]},
        {"prices_status": 500, "prices_body": [1]},
    )
    assert [row[2:] for row in collection.status_ledger(lookups_df).collect()] == [
        ("search_error_429", "slow down", None, None),
        ("no_search_result", None, None, None),
        ("missing_game_id", None, None, None),
        ("info_error_none", None, None, None),
        ("history_error_503", "[1]", 0, 2),
        ("ok", None, 1, 0),
    ]


def test_extracts_lists_from_response_envelopes(spark):
    expected_lengths = {
        '[1, null, "x"]': 3,
        '{"data": [], "results": [1]}': 0,
        '{"data": {}, "results": [1, 2]}': 1,
        '{"data": "[1]", "results": [1, 2]}': 2,
        '{"data": null, "results": 5, "history": [1, 2, 3, 4]}': 4,
        '[{"cut": 5': 0,
        "[1] trailing": 0,
        "[1],[2]": 0,
        "": 0,
        None: 0,
    }
    ledger_df = collection.status_ledger(
        parse_test_lookups(
            spark, *[{"history_body": body} for body in expected_lengths]
        )
    )
    assert [row.history_rows for row in ledger_df.collect()] == list(
        expected_lengths.values()
    )


def test_applies_game_detail_fallbacks_and_excludes_games_with_blocked_tags(spark):
    lookups_df = parse_test_lookups(
        spark,
        {
            "info_body": {
                "data": [
                    {
                        "appid": 9,
                        "title": "",
                        "tags": ["a", "Restricted"],
                        "mature": True,
                    }
                ]
            }
        },
        {"info_body": "not json", "search_body": [{"id": 1}]},
        {
            "info_body": {
                "title": "T",
                "tags": "x,y",
                "mature": "true",
                "earlyAccess": 0,
                "releaseDate": "2021-02-03",
            }
        },
        {"info_body": {"tags": ["Unrestricted Building"]}},
    )
    assert [row[2:] for row in collection.listed_games(lookups_df).collect()] == [
        ("9", "9", "Found", True, None, None, "a, Restricted"),
        ("asked", None, "asked", None, None, None, ""),
        ("T", None, "T", None, None, date(2021, 2, 3), "x,y"),
    ]
    assert collection.price_records(lookups_df).count() == 3


def test_price_fields_coalesce_to_first_valid_value(spark):
    entries = [
        {
            "timestamp": "soon",
            "time": "2024-01-02T01:00:00+03:00",
            "deal": {"price": {"amount": "n/a"}},
            "amount": "3",
        },
        {
            "shop": {"id": 61, "name": "S"},
            "deal": {"price": {"amount": 2, "currency": "USD"}, "regular": 3},
        },
        {
            "deal": {"cut": True, "regular": {"amount": None}},
            "regular": {"amount": "0"},
            "amount": 0,
        },
        None,
    ]
    assert [
        row[5:]
        for row in collection.price_records(
            parse_test_lookups(spark, {"history_body": entries})
        ).collect()
    ] == [
        (date(2024, 1, 1), 3.0, None, None, None, "", None),
        (None, 2.0, 3.0, 33.33, "61", "S", "USD"),
        (None, 0.0, 0.0, None, None, "", None),
        (None, None, None, None, None, "", None),
    ]


def test_export_is_sorted_and_idempotent(spark, sample_dir, tmp_path):
    def read_export(name: str) -> pd.DataFrame:
        return pd.concat(
            pd.read_csv(part, dtype=str)
            for part in sorted((tmp_path / name).glob("part-*"))
        )

    for _ in range(2):
        history_df = collect_history_export(spark, sample_dir, str(tmp_path))
    prices = read_export("price_history.csv")
    games = read_export("game_list.csv")
    sort_keys = list(zip(prices.game_title, prices.date.fillna("last")))
    assert len(sort_keys) == history_df.count() and sort_keys == sorted(sort_keys)
    assert (
        games.game_title.is_monotonic_increasing and games.historical_low.notna().any()
    )
    ledger = pd.read_parquet(tmp_path / "ledger")
    assert (
        ledger.lookup_id.is_unique
        and ledger.query_name.is_unique
        and ledger.fetch_status.nunique() > 1
    )


def test_duplicate_json_key_uses_last_value(spark):
    body = (
        '[{"time":"2024-01-01","amount":1},{"time":"2024-01-02","amount":2,"amount":3}]'
    )
    lookups_df = parse_test_lookups(spark, {"history_body": body})
    assert [row.price for row in collection.price_records(lookups_df).collect()] == [
        1,
        3,
    ]


def test_job_parses_duplicate_json_keys_and_preserves_strict_session_config(
    spark, configure, tmp_path
):
    (conf_key,) = LENIENT_JSON_CONF
    configure(conf_key, "false")
    lookup = {
        name: json.dumps(value) if isinstance(value, list | dict) else value
        for name, value in VALID_LOOKUP.items()
    }
    lookup["history_body"] = '[{"time":"2024-01-02","amount":2,"amount":3}]'
    spark.createDataFrame([(1, *lookup.values())], LOOKUPS_SCHEMA).write.parquet(
        f"{tmp_path}/api_lookups.parquet"
    )
    assert [
        row.price for row in collect_price_records(spark, str(tmp_path)).collect()
    ] == [3]
    assert spark.conf.get(conf_key) == "false"
