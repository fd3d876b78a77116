"""Build ledger rows and price records from the store catalogue and the price service's raw responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saletide.functions.dates import parse_day, utc_day
from saletide.functions.numbers import finite_or_null, percent_off
from saletide.functions.payloads import (
    extract_first_object,
    extract_items,
    extract_number,
    parse_json_body,
    extract_text,
    extract_typed_value,
)
from saletide.functions.text import contains_any, trim_white_space
from saletide.settings import BLOCKED_TAGS

HTTP_OK = 200
STATUS_COLUMNS = (
    "lookup_id",
    "query_name",
    "fetch_status",
    "error_text",
    "history_rows",
    "latest_prices_rows",
)
GAME_COLUMNS = (
    "game_key",
    "app_id",
    "game_title",
    "mature",
    "early_access",
    "release_date",
    "tags",
)


def get_pending_names(catalog: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return distinct trimmed catalogue names not yet in the ledger. Names with ``!`` are unsearchable and skipped."""
    searchable = catalog.filter(~F.col("app_name").contains("!"))
    catalog_names = searchable.select(
        trim_white_space(F.col("app_name")).alias("query_name"),
        F.lit(False).alias("tried"),
    )
    attempted_names = ledger.select("query_name", F.lit(True).alias("tried"))
    distinct_names = (
        catalog_names.unionByName(attempted_names)
        .groupBy("query_name")
        .agg(F.bool_or("tried").alias("tried"))
    )
    return distinct_names.filter(~F.col("tried") & (F.col("query_name") != "")).select(
        "query_name"
    )


def get_earliest_lookups(lookups: DataFrame, names: DataFrame) -> DataFrame:
    """Return the earliest lookup for each of the given names."""
    earliest_ids = lookups.groupBy("query_name").agg(
        F.min("lookup_id").alias("lookup_id")
    )
    return lookups.join(
        earliest_ids.join(names, "query_name").select("lookup_id"),
        "lookup_id",
        "left_semi",
    )


def _succeeded(endpoint: str) -> Column:
    return F.col(f"{endpoint}_status").eqNullSafe(HTTP_OK)


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def _lookup_outcome() -> Column:
    """Return a struct of the lookup's status (its first failure, or ``ok``) and the failed request's response body."""

    def build_outcome(status: Column, error: Column | None = None) -> Column:
        error = F.lit(None).cast("string") if error is None else error
        return F.struct(status.alias("fetch_status"), error.alias("error_text"))

    def build_failure(endpoint: str) -> Column:
        status_code = F.coalesce(
            F.col(f"{endpoint}_status").cast("string"), F.lit("none")
        )
        return build_outcome(
            F.concat(F.lit(f"{endpoint}_error_"), status_code),
            F.col(f"{endpoint}_body"),
        )

    search_hit = F.col("_hit")
    return (
        F.when(~_succeeded("search"), build_failure("search"))
        .when(search_hit.isNull(), build_outcome(F.lit("no_search_result")))
        .when(
            _null_if_empty(extract_text(search_hit, "$.id")).isNull(),
            build_outcome(F.lit("missing_game_id")),
        )
        .when(~_succeeded("info"), build_failure("info"))
        .when(~_succeeded("history"), build_failure("history"))
        .otherwise(build_outcome(F.lit("ok")))
    )


def parse_lookups(
    lookups: DataFrame, blocked_tags: Sequence[str] = BLOCKED_TAGS
) -> DataFrame:
    """Parse the four API responses of each lookup. Stateless, so it also supports streaming DataFrames.

    The result has the status and game columns, the history ``entries``, and ``is_listed``, which is true if a game
    was found and has no blocked tag. Spark parses only the response bodies needed by the selected columns.

    For duplicate keys in a JSON object, the last value is used if the query runs with
    ``session.LENIENT_JSON_CONF``, as it does in all jobs.
    """

    def parse_response(endpoint: str) -> Column:
        return parse_json_body(F.when(_succeeded(endpoint), F.col(f"{endpoint}_body")))

    responses = lookups.withColumns(
        {
            f"_{endpoint}": parse_response(endpoint)
            for endpoint in ("search", "info", "history", "prices")
        }
    )
    extracted = responses.withColumns(
        {
            "_hit": extract_first_object(extract_items(F.col("_search"))),
            "_game": F.coalesce(
                extract_first_object(extract_items(F.col("_info"))), F.col("_info")
            ),
            "entries": extract_items(F.col("_history")),
        }
    ).withColumn("_outcome", _lookup_outcome())

    game = F.col("_game")
    status = F.col("_outcome.fetch_status")
    is_found = (status == "ok") | status.startswith("history_error_")
    app_id = extract_text(game, "$.appid")
    title = F.coalesce(
        _null_if_empty(extract_text(game, "$.title")),
        _null_if_empty(extract_text(F.col("_hit"), "$.title")),
        F.col("query_name"),
    )
    tag_list = F.try_variant_get(game, "$.tags", "array<string>")
    tags = F.coalesce(
        F.array_join(tag_list, ", "), extract_text(game, "$.tags"), F.lit("")
    )
    return extracted.select(
        "lookup_id",
        "query_name",
        "_outcome.*",
        F.when(is_found, F.size("entries")).alias("history_rows"),
        F.when(is_found, F.size(extract_items(F.col("_prices")))).alias(
            "latest_prices_rows"
        ),
        F.coalesce(app_id, title).alias("game_key"),
        app_id.alias("app_id"),
        title.alias("game_title"),
        extract_typed_value(game, "$.mature", "boolean").alias("mature"),
        extract_typed_value(game, "$.earlyAccess", "boolean").alias("early_access"),
        parse_day(extract_text(game, "$.releaseDate")).alias("release_date"),
        tags.alias("tags"),
        (is_found & ~contains_any(tags, blocked_tags)).alias("is_listed"),
        "entries",
    )


def status_ledger(parsed: DataFrame) -> DataFrame:
    """Select each lookup's fetch status and response row counts."""
    return parsed.select(*STATUS_COLUMNS)


def build_full_ledger(parsed: DataFrame) -> DataFrame:
    """Return one row per lookup with its status and game details. The details are null unless the game is listed."""
    details = [
        F.when(F.col("is_listed"), F.col(name)).alias(name) for name in GAME_COLUMNS
    ]
    return parsed.select(*STATUS_COLUMNS, *details)


def listed_games(parsed: DataFrame) -> DataFrame:
    """Return the game details for each lookup that found a game with no blocked tag."""
    # A filter would be pushed down and duplicate the JSON parsing; a generator emitting zero or one row avoids that.
    details = F.when(F.col("is_listed"), F.array(F.struct(*GAME_COLUMNS)))
    return parsed.select("lookup_id", "query_name", F.inline(details))


def price_records(parsed: DataFrame) -> DataFrame:
    """Explode the history of listed games into one typed row per entry, supporting nested and flat entry schemas."""
    game_columns = ["game_key", "app_id", "game_title"]
    listed_entries = F.when(F.col("is_listed"), F.col("entries"))
    entries = parsed.select(
        "lookup_id",
        *game_columns,
        F.posexplode(listed_entries).alias("entry_no", "entry"),
    )
    entry = F.col("entry")
    with_prices = entries.withColumns(
        {
            "_timestamp": extract_text(entry, "$.timestamp"),
            "_time": extract_text(entry, "$.time"),
            "price": extract_number(entry, "$.deal.price.amount", "$.amount"),
            "regular_price": extract_number(
                entry,
                "$.deal.regular.amount",
                "$.deal.regular",
                "$.regular.amount",
                "$.regular",
            ),
        }
    )
    price = F.col("price")
    regular_price = F.col("regular_price")
    implied_discount = F.when(
        regular_price > 0,
        F.bround(finite_or_null(percent_off(price, regular_price)), 2),
    )
    return with_prices.select(
        "lookup_id",
        "entry_no",
        *game_columns,
        F.coalesce(utc_day(F.col("_timestamp")), utc_day(F.col("_time"))).alias(
            "record_date"
        ),
        "price",
        "regular_price",
        F.coalesce(
            extract_number(entry, "$.deal.cut", "$.cut"), implied_discount
        ).alias("sales_percentage"),
        extract_text(entry, "$.shop.id", "$.shop_id").alias("shop_id"),
        F.coalesce(extract_text(entry, "$.shop.name", "$.shop_name"), F.lit("")).alias(
            "shop_name"
        ),
        extract_text(entry, "$.deal.price.currency", "$.currency").alias("currency"),
    )
