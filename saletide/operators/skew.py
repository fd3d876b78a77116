"""Data skew handling: detect hot keys and distribute their rows across multiple tasks."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.session import fits_broadcast, choose_partition_count, shuffle_partitions
from saletide.workspace import materialize

PIECE = "_piece"
PIECES = "_pieces"
PIECE_ROWS = "_piece_rows"
_HOT_HASH = "_hot_key_hash"

# Groups below this row count are never worth splitting.
MIN_HOT_ROWS_SETTING = "spark.saletide.minHotRows"
DEFAULT_MIN_HOT_ROWS = 10_000
# Pieces are hash-partitioned, so they are sized well below the limit in case a few land in the same task.
_PIECES_PER_LIMIT = 4
# Sorts and aggregations hold a task's rows in memory, however well they were compressed when the task was sized.
ROWS_PER_TASK_SETTING = "spark.saletide.rowsPerTask"
ROWS_PER_TASK = 500_000


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, which may contain nulls."""
    return F.xxhash64(F.lit(0), *keys)


def _rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of bounded-size tasks needed for ``n_rows``, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(n_rows / (cores * _rows_per_task(spark))))


def repartition_if_large(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` if ``n_rows``, an upper bound on the row count, needs more than one task per core."""
    spark = df.sparkSession
    if not keys or compute_task_count(spark, n_rows) == compute_task_count(spark, 0):
        return df
    # A join reshuffles the side with fewer partitions, so use at least the shuffle partition count.
    return df.repartition(
        max(compute_task_count(spark, n_rows), shuffle_partitions(spark)), *keys
    )


@dataclass(frozen=True)
class HotKeys:
    """The oversized groups in a table of ``n_rows`` rows, and the number of pieces each is split into.

    Groups are identified by key hash. A non-hot group whose hash collides with a hot group's is also
    split, which adds a little overhead but does not affect results.
    """

    keys: tuple[str, ...]
    groups: DataFrame | None = None
    are_few: bool = False
    n_rows: int = 0

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], max_rows: int | None = None
    ) -> "HotKeys":
        """Count the rows per key and identify the groups that exceed ``max_rows``.

        The default limit is half the average shuffle partition size, capped at two tasks' worth of rows, so it
        scales with both the table and the cluster. Fewer than two groups per task can exceed it, so they are
        broadcast. Any number of groups can exceed an explicit limit, so those are materialized instead, and
        ``n_rows`` is not recorded. Only the key columns are read.
        """
        spark = df.sparkSession
        key_counts = df.groupBy(key_hash(keys).alias(_HOT_HASH)).count()
        if max_rows is None:
            total = key_counts.agg(F.sum("count")).scalar()
            adaptive_limit = F.least(
                total / (2 * shuffle_partitions(spark)),
                F.lit(2 * _rows_per_task(spark)),
            )
            min_hot_rows = int(
                spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
            )
            limit = F.greatest(F.ceil(adaptive_limit), F.lit(min_hot_rows))
        else:
            limit = F.lit(max_rows)
        hot = key_counts.filter(F.col("count") > limit).withColumn(
            PIECE_ROWS, F.ceil(limit / _PIECES_PER_LIMIT)
        )
        hot = hot.select(
            _HOT_HASH,
            PIECE_ROWS,
            F.ceil(F.col("count") / F.col(PIECE_ROWS)).cast("int").alias(PIECES),
        )
        if max_rows is None:
            collected = (
                hot.agg(F.collect_list(F.struct("*")).alias("few"))
                .withColumn("total", total)
                .toArrow()
            )
            arrow_groups = pa.Table.from_struct_array(
                collected["few"].combine_chunks().flatten()
            )
            groups = (
                spark.createDataFrame(arrow_groups) if arrow_groups.num_rows else None
            )
            return cls(
                tuple(keys),
                groups,
                are_few=True,
                n_rows=collected["total"][0].as_py() or 0,
            )
        materialized = materialize(hot)
        return cls(tuple(keys), None if materialized.isEmpty() else materialized)

    def __bool__(self) -> bool:
        return self.groups is not None

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        hashed = df.withColumn(_HOT_HASH, key_hash(self.keys))
        return hashed.join(self.hint_small(self.groups), _HOT_HASH, how).drop(_HOT_HASH)

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to a hot group. Requires at least one hot group."""
        return self._joined(df, "left_semi")

    def ordinary_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to a hot group."""
        return self._joined(df, "left_anti") if self else df

    @property
    def among_ordinary(self) -> "HotKeys":
        """A copy with no hot groups, for use with ``ordinary_rows``."""
        return replace(self, groups=None)

    @property
    def partition(self) -> list[str]:
        """The grouping or join keys, including the piece column if there are hot groups."""
        return [*self.keys, PIECE] if self else list(self.keys)

    def with_piece_sizes(self, df: DataFrame) -> DataFrame:
        """Add the piece count and rows per piece of each row's group. Both are null for non-hot groups."""
        return self._joined(df, "left")

    def hint_small(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a table with one row per hot group or piece, if their number is bounded."""
        return F.broadcast(df) if self.are_few else df

    def salt(self, df: DataFrame, row_id: str) -> DataFrame:
        """Salt hot keys by hashing ``row_id`` to a piece. The assignment is deterministic across task retries."""
        if not self:
            return df
        salt_value = F.pmod(F.hash(row_id), F.coalesce(F.col(PIECES), F.lit(1)))
        return (
            self.with_piece_sizes(df)
            .withColumn(PIECE, salt_value)
            .drop(PIECES, PIECE_ROWS)
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup rows once per piece."""
        if not self:
            return lookup_df
        piece_ids = F.sequence(F.lit(0), F.coalesce(F.col(PIECES), F.lit(1)) - 1)
        return (
            self.with_piece_sizes(lookup_df)
            .withColumn(PIECE, F.explode(piece_ids))
            .drop(PIECES, PIECE_ROWS)
        )


def skew_join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    row_id: str = "seq",
) -> DataFrame:
    """Join a fact table to a lookup table with one row per key, salting the fact table's hot keys.

    A lookup table known to be small is broadcast instead. For a large one, adaptive query execution (AQE) is
    not enough: it does not split a skewed join when one side comes directly from an aggregation on the join key,
    as lookup tables do. ``how`` must be inner, left, left_semi or left_anti.
    """
    if fits_broadcast(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), list(on), how)
    hot_keys = HotKeys.find(fact_df, on)
    return (
        hot_keys.salt(fact_df, row_id)
        .join(hot_keys.replicate(lookup_df), hot_keys.partition, how)
        .drop(PIECE)
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to full parallelism ahead of work that is expensive relative to its input size.

    Partitions by ``keys``, or round-robin if none are given. Adaptive query execution sizes tasks by shuffle
    bytes and would otherwise coalesce these partitions.
    """
    return df.repartition(choose_partition_count(df), *keys)
