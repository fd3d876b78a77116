"""Two levels of cleaning: basic filtering for modelling, and strict validation that accounts for every dropped row."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saletide.columns import GAME_KEYS, HISTORY_COLUMNS, PRICE_COLUMNS
from saletide.functions.numbers import zero_if_null, percent_off
from saletide.functions.text import contains_any, fold_case, normalize_id
from saletide.operators.reshape import aggregate_to_rows
from saletide.operators.skew import HotKeys, skew_join_lookup, compute_task_count
from saletide.settings import BLOCKED_TAGS, CURRENCY

# Higher prices indicate a bundle or a data error rather than a single game.
MAX_PRICE = 80
# Unique key of the strictly cleaned history.
DAY_KEY = ("app_id", "shop_name", "record_date")


def clean_basic(history: DataFrame, currency: str = CURRENCY) -> DataFrame:
    """Return the *records*: rows in the given currency with a non-null app ID, title and date."""
    has_required_fields = (
        F.col("app_id").isNotNull()
        & F.col("game_title").isNotNull()
        & F.col("record_date").isNotNull()
    )
    return history.filter((F.col("currency") == currency) & has_required_fields)


def recover_ids(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows missing ``app_id``, filling it from the latest case-insensitive title match in the catalogue."""
    entries = catalog.filter(F.col("appid").isNotNull() & F.col("app_name").isNotNull())
    id_lookup = entries.groupBy(fold_case(F.col("app_name")).alias("_title")).agg(
        F.max_by("appid", "entry_no").cast("string").alias("app_id")
    )
    missing_id_rows = history.filter(F.col("app_id").isNull()).drop("app_id")
    keyed_rows = missing_id_rows.withColumn("_title", fold_case(F.col("game_title")))
    return skew_join_lookup(keyed_rows, id_lookup, ["_title"]).select(*history.columns)


def build_validation_rules(
    currency: str = CURRENCY, max_price: int = MAX_PRICE
) -> dict[str, Column]:
    """Map each failure name to the condition a valid row must meet, in check order. A null result counts as a failure."""
    price = F.col("price")
    regular_price = F.col("regular_price")
    return {
        "negative_price": (price >= 0) & (regular_price >= 0),
        "above_regular": regular_price >= price,
        f"above_{max_price}": regular_price <= max_price,
        "discount_range": F.col("sales_percentage").between(-100, 100),
        f"not_{currency.lower()}": F.col("currency") == currency,
    }


def first_failed_rule(rules: dict[str, Column]) -> Column:
    """Return the name of the first rule a row fails, or null if it passes them all."""
    return F.coalesce(
        *[
            F.when(~condition.eqNullSafe(True), name)
            for name, condition in rules.items()
        ]
    )


def implied_discount_pct() -> Column:
    """Compute the discount percentage from a row's prices, rounded half-even; null if the regular price is 0."""
    return F.rint(percent_off(F.col("price"), F.col("regular_price")))


def with_recomputed_discount(df: DataFrame) -> DataFrame:
    """Replace the reported discount with the one computed from the prices."""
    return df.withColumn("sales_percentage", zero_if_null(implied_discount_pct()))


def _get_latest_versions(df: DataFrame) -> DataFrame:
    versions = df.groupBy(*PRICE_COLUMNS).agg(
        F.min("seq").alias("seq"), F.count("*").alias("n_rows")
    )
    values = F.struct(*[name for name in HISTORY_COLUMNS if name not in DAY_KEY])
    return versions.groupBy(*DAY_KEY).agg(
        F.max_by(values, "seq").alias("_row"),
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_versions"),
    )


def validate_daily_rows(
    history: DataFrame, catalog: DataFrame, rules: dict[str, Column]
) -> DataFrame:
    """Deduplicate to one row per game, shop and day, and record its first failed rule, if any, in ``broken_rule``.

    Exact duplicates take their earliest ``seq``, then the latest distinct version is kept. ``n_rows`` and
    ``n_versions`` count the total and distinct input rows per key. Non-skewed games are shuffled once and
    stay co-located, which keeps downstream copies of the data small. Hot keys are pre-aggregated before each
    shuffle, so large numbers of duplicate or same-day rows never end up in a single task.
    """
    with_ids = history.filter(F.col("app_id").isNotNull()).unionByName(
        recover_ids(history, catalog)
    )
    df = with_ids.withColumn("app_id", normalize_id(F.col("app_id")))
    hot_keys = HotKeys.find(df, GAME_KEYS)
    deduplicated = _get_latest_versions(
        hot_keys.ordinary_rows(df).repartition(
            compute_task_count(df.sparkSession, hot_keys.n_rows), *GAME_KEYS
        )
    )
    if hot_keys:
        deduplicated = deduplicated.unionByName(
            _get_latest_versions(hot_keys.hot_rows(df))
        )
    return deduplicated.select(*DAY_KEY, "_row.*", "n_rows", "n_versions").withColumn(
        "broken_rule", first_failed_rule(rules)
    )


def _filter_valid_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(
        F.col("app_id").isNotNull() & F.col("broken_rule").isNull()
    ).select(*HISTORY_COLUMNS)


def get_strictly_cleaned_rows(validated: DataFrame) -> DataFrame:
    """Return the strictly cleaned history: valid rows with their discounts recomputed."""
    return with_recomputed_discount(_filter_valid_rows(validated))


def discount_mismatches(validated: DataFrame) -> DataFrame:
    """Return the valid rows whose reported discount differs from ``recomputed_percentage``."""
    valid_rows = _filter_valid_rows(validated).withColumn(
        "recomputed_percentage", zero_if_null(implied_discount_pct())
    )
    return valid_rows.filter(
        F.col("sales_percentage") != F.col("recomputed_percentage")
    )


def cleaning_funnel(validated: DataFrame, rule_names: Iterable[str]) -> DataFrame:
    """Count the rows removed by each strict cleaning rule and the rows remaining after it."""
    has_id = F.col("app_id").isNotNull()
    removed_by_rule = {
        "missing_id": F.when(~has_id, F.col("n_rows")),
        "exact_duplicate": F.when(has_id, F.col("n_rows") - F.col("n_versions")),
        "same_day": F.when(has_id, F.col("n_versions") - 1),
        **{
            name: F.when(has_id & (F.col("broken_rule") == name), 1)
            for name in rule_names
        },
    }
    n_remaining = zero_if_null(F.sum("n_rows"))
    steps = []
    for rule_no, (name, row_count) in enumerate(removed_by_rule.items(), start=1):
        n_removed = zero_if_null(F.sum(row_count))
        n_remaining = n_remaining - n_removed
        steps.append(
            {
                "rule_no": F.lit(rule_no),
                "rule_name": F.lit(name),
                "rows_removed": n_removed,
                "rows_left": n_remaining,
            }
        )
    return aggregate_to_rows(validated, steps)


def exclude_tagged(
    history: DataFrame, ledger: DataFrame, blocked_tags: Sequence[str] = BLOCKED_TAGS
) -> DataFrame:
    """Filter out games that have a blocked tag in any ledger row."""
    join_key = normalize_id(F.col("app_id")).alias("_game")
    blocked_games = (
        ledger.filter(contains_any(F.col("tags"), blocked_tags))
        .select(join_key)
        .distinct()
    )
    return skew_join_lookup(
        history.select("*", join_key), blocked_games, ["_game"], "left_anti"
    ).drop("_game")
