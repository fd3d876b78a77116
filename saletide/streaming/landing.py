"""Stream files from a landing directory and run queries that resume from checkpoints."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from saletide.session import configured
from saletide.sources.tables import LOOKUPS_SCHEMA, UPDATES_SCHEMA, conform_prices

# Keep state on executor disks rather than on the heap, and checkpoint only each batch's changes.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _read_parquet_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: str,
    max_files_per_trigger: int | None,
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    ).parquet(landing_dir)


def read_updates_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream price feed updates from Parquet files in ``landing_dir``."""
    return conform_prices(
        _read_parquet_stream(spark, landing_dir, UPDATES_SCHEMA, max_files_per_trigger)
    )


def read_lookups_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream price service responses from Parquet files in ``landing_dir``."""
    return _read_parquet_stream(
        spark, landing_dir, LOOKUPS_SCHEMA, max_files_per_trigger
    )


def start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query from its checkpoint. Without a trigger interval such as ``"5 minutes"``, stop once caught up."""
    configured_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option("checkpointLocation", checkpoint_dir).start()


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    table_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each batch's updated rows and ID to ``write_batch``, checkpointing in ``table_dir``."""
    with configured(stream.sparkSession, ROCKSDB_STATE_STORE_CONF):
        return start(
            stream.writeStream.outputMode("update").foreachBatch(write_batch),
            f"{table_dir}/progress",
            trigger_interval,
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    with ThreadPoolExecutor(len(queries)) as pool:
        try:
            for future in as_completed(
                [pool.submit(query.awaitTermination) for query in queries]
            ):
                future.result()
        finally:
            for query in queries:
                query.stop()
