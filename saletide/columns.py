"""Column names shared across the library."""

PRICE_NUMERIC_COLUMNS = ("price", "regular_price", "sales_percentage")

# Columns of an ingested price change. History tables add ``seq``, a unique sequence number in arrival order.
PRICE_COLUMNS = (
    "app_id",
    "game_title",
    "record_date",
    *PRICE_NUMERIC_COLUMNS,
    "shop_id",
    "shop_name",
    "currency",
)
HISTORY_COLUMNS = ("seq", *PRICE_COLUMNS)

# A series is the time-ordered records of one game in one shop.
GAME_KEYS = ("app_id",)
SERIES_KEYS = ("app_id", "shop_id")
TIME_ORDER_COLUMNS = ("record_date", "seq")
