"""Test data builders. All games, shops and prices are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

PRICE_FIELDS = {
    "app_id": pa.string(),
    "game_title": pa.string(),
    "record_date": pa.date32(),
    "price": pa.float64(),
    "regular_price": pa.float64(),
    "sales_percentage": pa.float64(),
    "shop_id": pa.string(),
    "shop_name": pa.string(),
    "currency": pa.string(),
}
HISTORY_SCHEMA = pa.schema({"seq": pa.int64(), **PRICE_FIELDS})
UPDATES_ARROW_SCHEMA = pa.schema(
    {"update_id": pa.int64(), "fetched_at": pa.timestamp("us", "UTC"), **PRICE_FIELDS}
)
REQUESTS_ARROW_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "app_id": pa.string(),
        "n_sales": pa.int32(),
        "as_of": pa.date32(),
    }
)
OTHER_SHOP = {"shop_id": "7", "shop_name": "Keyring"}
SPECIAL_CHARS_TITLE = ' A "quoted", padded\r\ntitle '

_LEDGER_ROW = {
    "row_no": 1,
    "query_name": "Game 1",
    "app_id": "1.0",
    "game_title": "Game 1",
    "mature": "True",
    "early_access": "no",
    "release_date": "2018-06-01",
    "tags": "Puzzle, Indie",
    "history_rows": 12,
    "latest_prices_rows": 2,
    "fetch_status": "ok",
    "error_text": "",
}
# Non-nullable columns for each table; the first is the table's ID column.
_NON_NULL_COLUMNS = {
    "price_history": ("seq",),
    "price_updates": ("update_id", "fetched_at"),
    "game_info": ("row_no", "query_name", "fetch_status"),
    "app_catalog": ("entry_no",),
    "api_lookups": ("lookup_id", "fetched_at", "query_name", "search_status"),
    "price_csv_lines": ("line_id", "file_name", "line_text"),
    "forecast_requests": ("request_id",),
}


def make_price_change(
    record_date: date | str | None,
    discount: float = 0,
    app_id: str | None = "1",
    **overrides,
) -> dict:
    """Build a price change record, defaulting to a $20 game in the primary shop."""
    regular_price = overrides.get("regular_price", 20.0)
    return {
        "app_id": app_id,
        "game_title": f"Game {app_id}",
        "record_date": (
            date.fromisoformat(record_date)
            if isinstance(record_date, str)
            else record_date
        ),
        "price": round((regular_price or 0) * (100 - discount) / 100, 2),
        "regular_price": regular_price,
        "sales_percentage": float(discount),
        "shop_id": "61",
        "shop_name": "Arcadune",
        "currency": "USD",
        **overrides,
    }


def history(changes: list[dict]) -> pa.Table:
    """Build a price history table, assigning ``seq`` in arrival order."""
    return pa.Table.from_pylist(
        [{**row, "seq": seq} for seq, row in enumerate(changes, start=1)],
        HISTORY_SCHEMA,
    )


def message(update_id: int, hour: int, row: dict) -> dict:
    """Build an update feed message from a price change."""
    return {
        "update_id": update_id,
        "fetched_at": datetime(2026, 4, 1, hour, tzinfo=UTC),
        **row,
    }


def make_regular_sales(
    app_id: str, years: range, first_day: int, **overrides
) -> list[dict]:
    """Build price changes for a sale every two months, with longer sales and larger discounts in June and December."""
    changes = [make_price_change(date(years[0], 1, 1), 0, app_id, **overrides)]
    for year in years:
        for month in range(2, 13, 2):
            start_date = date(year, month, first_day + (year + month) % 3)
            duration_days, discount = (
                (14, 70) if month in (6, 12) else (5, 25 + 5 * (year % 2))
            )
            changes += [
                make_price_change(start_date, discount, app_id, **overrides),
                make_price_change(
                    start_date + timedelta(duration_days), 0, app_id, **overrides
                ),
            ]
    return changes


def make_market_changes() -> list[dict]:
    """Build price changes for six regular games, one with edge cases, and one per reason a game can't be forecast."""
    changes = []
    for game_number in range(1, 7):
        years = range(2019 if game_number <= 3 else 2022, 2026)
        changes += make_regular_sales(
            str(game_number),
            years,
            3 * game_number,
            regular_price=9.99 + 10 * game_number,
        )
        changes += make_regular_sales(
            str(game_number), years[1:], 3 * game_number + 2, **OTHER_SHOP
        )
    changes += [make_price_change("2026-04-10", 0, "1", regular_price=24.99)]
    changes += make_regular_sales(
        "odd", range(2022, 2026), 9, game_title=SPECIAL_CHARS_TITLE
    )
    changes += [
        make_price_change("2024-03-03", 10, "odd", price=None),
        make_price_change("2024-03-04", 0, "odd", price=float("nan")),
    ]
    changes += [
        make_price_change("2021-12-10", 15, "odd", game_title=SPECIAL_CHARS_TITLE)
    ]
    changes += make_regular_sales("elsewhere", range(2023, 2026), 4, **OTHER_SHOP)
    changes += make_regular_sales("young", range(2025, 2026), 1)[:4]
    changes += make_regular_sales("young", range(2025, 2026), 1, **OTHER_SHOP)[:7]
    changes += [
        make_price_change(record_date, 0, "steady")
        for record_date in ("2024-01-01", "2025-06-01")
    ]
    changes += make_regular_sales("free", range(2022, 2026), 5, regular_price=0.0)
    return changes + [
        make_price_change(None, 50),
        make_price_change("2024-05-05", 50, None),
        make_price_change("2024-05-05", 50, currency="EUR"),
    ]


def write_market_data(output_dir: Path, changes: list[dict] | None = None) -> str:
    """Write the price history, app catalogue, game info and forecast request tables and return their directory."""
    request_params = [
        ("1", None, None),
        ("1", 2, None),
        ("1", 40, date(2026, 6, 1)),
        ("2", 0, None),
        ("4", 3, date(2024, 1, 1)),
        *[
            (app_id, 1, None)
            for app_id in ("elsewhere", "young", "steady", "free", " 1", None)
        ],
    ]
    requests = [
        dict(zip(REQUESTS_ARROW_SCHEMA.names, (request_id, *params)))
        for request_id, params in enumerate(request_params, start=1)
    ]
    pq.write_table(
        history(make_market_changes() if changes is None else changes),
        output_dir / "price_history.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(requests, REQUESTS_ARROW_SCHEMA),
        output_dir / "forecast_requests.parquet",
    )
    pq.write_table(
        pa.table({"entry_no": [1], "appid": [1], "app_name": ["Game 1"]}),
        output_dir / "app_catalog.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist([_LEDGER_ROW]), output_dir / "game_info.parquet"
    )
    return str(output_dir)


def _make_skewed_series(n_rows: int, rng: random.Random) -> list[dict]:
    """Build a price series in which a third of the rows share a date and another third are duplicates of one row."""

    def make_random_change(record_date: date) -> dict:
        discount = rng.choice([0] * 12 + [10, 33.3, 50, 90])
        return make_price_change(
            record_date,
            discount,
            "424242",
            regular_price=rng.randrange(100, 7900) / 100,
        )

    random_date_rows = [
        make_random_change(date(2022, 1, 1) + timedelta(rng.randrange(1400)))
        for _ in range(n_rows // 3)
    ]
    same_date_rows = [make_random_change(date(2024, 2, 29)) for _ in range(n_rows // 3)]
    rows = (
        random_date_rows
        + same_date_rows
        + [make_price_change("2023-05-05", 0, "424242")] * (n_rows // 3)
    )
    return rng.sample(rows, len(rows))


def write_dirty_copy(source_dir: str, output_dir: Path) -> str:
    """Copy a data directory, injecting nulls and duplicates into every table and a hot key into the price history."""
    rng = random.Random(7)
    for table_name, non_null_columns in _NON_NULL_COLUMNS.items():
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        rows = table.sort_by(non_null_columns[0]).to_pylist()
        if table_name == "price_history":
            rows += _make_skewed_series(len(rows) // 2, rng)
        rows = [
            {
                key: value
                for key, value in row.items()
                if key in non_null_columns or rng.random() > 0.02
            }
            for row in rows
        ]
        if table_name != "price_updates":
            rows += rng.sample(rows, len(rows) // 20)
        rows = [
            {**row, non_null_columns[0]: 3 * index} for index, row in enumerate(rows)
        ]
        if table_name == "price_updates":
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)
