"""Streaming ingestion of lookup responses into the ledger and history tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saletide.operators.collection import parse_lookups, price_records, status_ledger
from saletide.operators.games import price_summary
from saletide.session import LENIENT_JSON_CONF, configured
from saletide.settings import BLOCKED_TAGS
from saletide.streaming.landing import start
from saletide.workspace import materialize


def start_collector(
    lookups: DataFrame,
    previous_ledger: DataFrame,
    output_dir: str,
    blocked_tags: Sequence[str] = BLOCKED_TAGS,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Append each lookup's status to ``ledger`` and its prices to ``history``, skipping names in ``previous_ledger``.

    Both are Spark file sinks, which commit each batch exactly once, even if it is replayed after a restart.
    """
    # Materialize the names so Spark can broadcast them if they are few, or otherwise handle join skew itself.
    attempted_names = materialize(previous_ledger.select("query_name").distinct())
    parsed_lookups = parse_lookups(
        lookups.join(attempted_names, "query_name", "left_anti"), blocked_tags
    )
    tables = {
        "ledger": status_ledger(parsed_lookups),
        "history": price_records(parsed_lookups),
    }
    queries = []
    for name, df in tables.items():
        writer = df.writeStream.format("parquet").option("path", f"{output_dir}/{name}")
        with configured(lookups.sparkSession, LENIENT_JSON_CONF):
            queries.append(
                start(writer, f"{output_dir}/progress/{name}", trigger_interval)
            )
    return queries


def read_collection_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each stored lookup with its price record count, date range and lowest price."""
    history = spark.read.parquet(f"{output_dir}/history")
    price_stats = price_summary(
        history, "lookup_id", F.count("*").alias("stored_records")
    )
    return (
        spark.read.parquet(f"{output_dir}/ledger")
        .join(price_stats, "lookup_id", "left")
        .select(
            "lookup_id",
            "query_name",
            "fetch_status",
            F.zeroifnull("stored_records").alias("stored_records"),
            "first_price_record",
            "latest_price_record",
            "historical_low",
        )
    )
