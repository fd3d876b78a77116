"""Merge-on-read upserts for plain Parquet tables partitioned by ``batch_id``. Write cost scales with batch size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.sources.files import exists

BATCH_ID = "batch_id"
# Batch ID of a table's initial load. Streaming batch IDs start at 0.
INITIAL_BATCH = -1


@dataclass(frozen=True)
class ChangeTable:
    """A table stored under ``path`` as per-batch ``changes`` and optional ``snapshots`` of the merged result.

    Batches are committed with dynamic partition overwrite, so a failed write is not visible and a replay overwrites
    its own partition. ``resolve`` aggregates rows with the ``schema`` columns plus ``batch_id`` to one row per key.
    This class does no cleanup: files older than the latest snapshot are left to the storage retention policy.
    """

    spark: SparkSession
    path: str
    schema: str
    resolve: Callable[[DataFrame], DataFrame]
    also_partition_by: tuple[str, ...] = ()

    def write(self, df: DataFrame, batch_id: int, subdir: str = "changes") -> None:
        """Write a batch to its ``batch_id`` partition."""
        writer = df.withColumn(BATCH_ID, F.lit(batch_id)).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            f"{self.path}/{subdir}", "overwrite", [BATCH_ID, *self.also_partition_by]
        )

    def last_batch(self) -> int | None:
        """Return the ID of the latest non-empty batch."""
        return _get_max_batch_id(self._current())

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows. ``key_filter`` can filter them by key before they are resolved."""
        return self.resolve(key_filter(self._current())).drop(BATCH_ID)

    def write_snapshot(self) -> None:
        """Snapshot the current rows so that later reads can skip existing batches. Run this between updates."""
        if (batch_id := self.last_batch()) != _get_max_batch_id(
            self._stored("snapshots")
        ):
            self.write(self.read(), batch_id, "snapshots")

    def _stored(self, subdir: str) -> DataFrame:
        existing_paths = [
            path for path in [f"{self.path}/{subdir}"] if exists(self.spark, path)
        ]
        return self.spark.read.schema(f"{self.schema}, {BATCH_ID} long").parquet(
            *existing_paths
        )

    def _current(self) -> DataFrame:
        changes = self._stored("changes")
        snapshots = self._stored("snapshots")
        batch_id = F.col(BATCH_ID)
        if (snapshot_batch_id := _get_max_batch_id(snapshots)) is None:
            return changes
        return snapshots.filter(batch_id == snapshot_batch_id).unionByName(
            changes.filter(batch_id > snapshot_batch_id)
        )


def _get_max_batch_id(df: DataFrame) -> int | None:
    return df.agg(F.max(BATCH_ID)).first()[0]
