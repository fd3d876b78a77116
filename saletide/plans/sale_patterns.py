"""Jobs that analyze how sales cluster in time and co-occur across games."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.columns import SERIES_KEYS
from saletide.functions.records import is_discounted
from saletide.operators.games import first_title
from saletide.operators.ranking import top_per_key, top_rows
from saletide.plans.job import Job
from saletide.timeseries import factors, hawkes, panels
from saletide.workspace import materialize


def _build_game_panel(job: Job) -> DataFrame:
    return panels.build_game_panel(job.records, job.settings.primary_shop)


def busiest_sale_series(
    spark: SparkSession, data_dir: str, n_series: int = 20, min_sales: int = 10
) -> DataFrame:
    """Return the (game, shop) pairs with the most discounted records."""
    sales = Job(spark, data_dir).series_records.filter(is_discounted())
    sale_counts = sales.groupBy(*SERIES_KEYS).agg(
        first_title(),
        F.count("*").alias("n_sales"),
        F.min("record_date").alias("first_sale"),
        F.max("record_date").alias("last_sale"),
    )
    return top_rows(
        sale_counts.filter(F.col("n_sales") >= min_sales),
        [F.desc("n_sales"), *SERIES_KEYS],
        n_series,
        "busy_rank",
    )


def hawkes_sale_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Hawkes process to the sale dates of each (game, shop) pair and estimate the wait until the next sale."""
    return hawkes.fit_hawkes_processes(Job(spark, data_dir).series_records).drop("days")


def hawkes_intensity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each fitted series' sale intensity at 500 points across its history."""
    return hawkes.compute_intensity_curves(
        hawkes.fit_hawkes_processes(Job(spark, data_dir).series_records)
    )


def weekly_game_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly primary-shop discounts and their z-scores for games with enough history."""
    return panels.explode_weeks(
        _build_game_panel(Job(spark, data_dir)), ["app_id"], ["discount", "z_score"]
    )


def sale_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's loadings on up to three common sale factors."""
    panel = _build_game_panel(Job(spark, data_dir))
    return factors.compute_factor_loadings(panel, factors.fit_factors(panel))


def sale_factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly scores for the common sale factors and the share of variance they explain."""
    panel = _build_game_panel(Job(spark, data_dir))
    model = factors.fit_factors(panel)
    explained_share = F.lit(model.explained_share if model else None).cast("double")
    return factors.compute_factor_scores(panel, model).withColumn(
        "explained_share", explained_share
    )


def top_factor_games(spark: SparkSession, data_dir: str, n_games: int = 3) -> DataFrame:
    """Return the games with the largest absolute loadings on each common sale factor."""
    order_by = [F.abs("loading").desc(), "app_id"]
    top_games = top_per_key(
        sale_factor_loadings(spark, data_dir),
        ["factor_no"],
        order_by,
        n_games,
        "loading_rank",
    )
    top_games = materialize(top_games)
    # Safe to broadcast: at most n_games rows for each of three factors.
    records = Job(spark, data_dir).records.join(
        F.broadcast(top_games), "app_id", "left_semi"
    )
    with_titles = top_games.join(records.groupBy("app_id").agg(first_title()), "app_id")
    return with_titles.select(
        "factor_no", "loading_rank", "app_id", "game_title", "loading"
    )


def dynamic_sale_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a dynamic factor model to all games, with up to two sale factors following a weekly VAR(1) process.

    Returns one row per week and factor, with the smoothed ``score`` and the lag-1 coefficients on the factor
    itself and on the other factor. The model's ``log_likelihood`` and size are repeated on every row.
    """
    panel = _build_game_panel(Job(spark, data_dir))
    return factors.compute_dynamic_factor_scores(
        panel, factors.fit_factors(panel, max_factors=2, dynamic=True)
    )
