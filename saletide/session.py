"""Spark session setup tuned for the jobs. Job results are the same on any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Keep the last value of a duplicate JSON key. Without this, a payload with duplicate keys would fail to parse.
LENIENT_JSON_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}
DEFAULT_SPARK_CONF = {
    **LENIENT_JSON_CONF,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let concurrent model fits share the cluster instead of queueing.
    "spark.scheduler.mode": "FAIR",
    # Boosting creates three tiny broadcasts per tree level, and each allocates a full block.
    "spark.broadcast.blockSize": "512k",
    # Capturing a Python call site for every column dominates the time to build a wide feature table's plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The record feature tables exceed the default whole-stage codegen limit of 100 fields.
    "spark.sql.codegen.maxFields": "200",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Target compressed input bytes per task for steps that greatly expand their input.
_BYTES_PER_WIDE_TASK = 1 << 20


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("saletide").config(
        map={**DEFAULT_SPARK_CONF, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings for work started inside the block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without executing it."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is estimated to lie within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def choose_partition_count(df: DataFrame) -> int:
    """Return ``shuffle_partitions``, reduced to as few as one partition per core if the estimated size is small."""
    max_partitions = shuffle_partitions(df.sparkSession)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if max_partitions <= n_cores:
        return max_partitions
    tasks_per_core = 1 + estimate_size_bytes(df) // (n_cores * _BYTES_PER_WIDE_TASK)
    return min(max_partitions, tasks_per_core * n_cores)
