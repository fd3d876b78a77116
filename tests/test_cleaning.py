import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from saletide.plans import cleaning
from tests.compare import assert_tables_equal
from tests.market import (
    UPDATES_ARROW_SCHEMA,
    make_price_change,
    history,
    message,
    write_market_data,
)


def test_missing_columns_raise_error(spark, tmp_path):
    pq.write_table(
        history([make_price_change("2024-01-01")]).drop(["shop_id", "price"]),
        tmp_path / "price_history.parquet",
    )
    with pytest.raises(ValueError, match="price, shop_id"):
        cleaning.clean_basic_history(spark, str(tmp_path))


def test_generates_sequence_numbers_when_missing(spark, tmp_path):
    table = history(
        [
            make_price_change("2024-01-02"),
            make_price_change("2024-01-01"),
            make_price_change("2024-01-01"),
        ]
    ).drop(["seq"])
    pq.write_table(
        table.append_column("is_historical_low", pa.array([True] * 3)),
        tmp_path / "price_history.parquet",
    )
    cleaned_df = cleaning.clean_basic_history(spark, str(tmp_path))
    assert "is_historical_low" not in cleaned_df.columns
    assert sorted((row.seq, row.record_date.day) for row in cleaned_df.collect()) == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    titles = [
        "a,b",
        '"q"',
        " pad ",
        "two\nlines",
        "two\r\nlines",
        "",
        "back\\",
        "#",
        "null",
        "Straße 🎲",
    ]
    changes = [
        make_price_change(
            "2024-01-01", game_title=title, shop_name=None, price=0.1 + 0.2
        )
        for title in titles
    ]
    cleaned_df = cleaning.clean_basic_history(
        spark, write_market_data(tmp_path, changes), file_format="csv"
    )
    assert (
        cleaned_df.toArrow().sort_by("seq").to_pylist() == history(changes).to_pylist()
    )


def test_strict_cleaning_deduplicates_before_validating(spark, tmp_path):
    changes = [
        make_price_change("2024-01-01"),
        make_price_change("2024-01-01", price=-1.0),
        make_price_change("2024-01-02", 10),
        make_price_change("2024-01-02", 20),
        make_price_change("2024-01-02", 10, "1.0", game_title="Game 1"),
        make_price_change(
            "2024-01-03", 5, None, game_title="GAME 1", regular_price=0.0
        ),
        make_price_change("2024-01-04", 13, price=17.5),
    ]
    cleaned_df = cleaning.clean_strict_history(
        spark, write_market_data(tmp_path, changes), str(tmp_path / "out")
    )
    valid_rows = (
        cleaned_df.select("seq", "app_id", "sales_percentage").orderBy("seq").collect()
    )
    assert valid_rows == [(4, "1", 20.0), (6, "1", 0.0), (7, "1", 12.0)]
    assert sorted(pd.read_parquet(tmp_path / "out/discount_mismatches").seq) == [6, 7]
    funnel = spark.read.csv(
        str(tmp_path / "out/cleaning_funnel"), header=True
    ).collect()
    assert [int(row.rows_removed) for row in funnel] == [0, 1, 2, 1, 0, 0, 0, 0]


def test_merge_ignores_replayed_and_stale_updates(spark, tmp_path):
    def merge_updates(*messages: dict) -> pa.Table:
        pq.write_table(
            pa.Table.from_pylist(list(messages), UPDATES_ARROW_SCHEMA),
            tmp_path / "price_updates.parquet",
        )
        return cleaning.merge_price_updates(
            spark, str(tmp_path), str(tmp_path / "out")
        ).toArrow()

    write_market_data(
        tmp_path,
        [
            make_price_change("2023-01-01", 5),
            make_price_change("2024-01-01", 10),
            make_price_change(None),
        ],
    )
    updates = [
        message(2, 9, make_price_change("2024-01-01", 30, price=None)),
        message(3, 9, make_price_change("2026-04-01", 40)),
    ]
    first_result = merge_updates(*updates)
    assert first_result.sort_by("record_date").select(
        ["price", "change_type"]
    ).to_pydict() == {
        "price": [19.0, None, 12.0],
        "change_type": ["kept", "updated", "inserted"],
    }
    assert_tables_equal(
        merge_updates(updates[1], message(9, 8, make_price_change("2024-01-01", 90))),
        first_result,
    )
    assert list(pd.read_parquet(tmp_path / "out/quarantine").seq) == [3]


def test_unknown_requested_games_are_reported(spark, market_dir, tmp_path):
    cleaning.requested_game_history(spark, market_dir, str(tmp_path))
    assert list(pd.read_parquet(tmp_path / "unknown_games").app_id) == [" 1"]


def test_filters_tables_to_established_games(spark, sample_dir, tmp_path):
    established = cleaning.established_games(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    counts_by_title = (
        pd.read_parquet(tmp_path / "history").game_title.value_counts().to_dict()
    )
    assert counts_by_title == dict(zip(established.game_title, established.n_records))
    assert set(pd.read_parquet(tmp_path / "game_list").game_title) == set(
        counts_by_title
    )


def test_overwrites_previous_output_but_not_unrelated_files(
    spark, market_dir, tmp_path
):
    counts = [
        cleaning.clean_basic_history(spark, market_dir, str(tmp_path)).count()
        for _ in range(2)
    ]
    assert counts[0] == counts[1]
    (tmp_path / "cleaned_history" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        cleaning.clean_basic_history(spark, market_dir, str(tmp_path))
    assert (tmp_path / "cleaned_history" / "notes.txt").exists()
