"""Skew-aware window functions over ordered groups of any size.

A standard window sorts each group in a single task. Here, hot-key groups are split into consecutive chunks
(``PIECE``) that run in separate tasks, each with the minimal context it needs from the other chunks. Other
groups are not split. Without hot keys, the standard window plan is used, with a task count that scales with table size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from saletide.functions.arrays import alias_columns
from saletide.operators.skew import (
    PIECE,
    PIECE_ROWS,
    PIECES,
    HotKeys,
    repartition_if_large,
    repartition_for_compute,
    compute_task_count,
)
from saletide.session import choose_partition_count
from saletide.workspace import materialize

POSITION = "_position"
_HOME = "_home_piece"


def _null_safe_add(first: Column, second: Column) -> Column:
    return F.coalesce(first + second, first, second)


# For each running aggregate type: the aggregate function, and the function that merges two partial results.
_AGGREGATE_FUNCTIONS = {"min": F.min, "max": F.max, "sum": F.sum, "total": F.sum}
_MERGE_FUNCTIONS = {
    "min": F.least,
    "max": F.greatest,
    "sum": _null_safe_add,
    "total": F.coalesce,
}


def with_positions(
    rows: DataFrame,
    order: Sequence[str | Column],
    name: str,
    keys: Sequence[str] = (),
    n_rows: int = 0,
) -> DataFrame:
    """Add 1-based row numbers, globally or within a few very large groups. ``order`` must be a total ordering.

    Runs a distributed sort, then offsets each partition by the number of preceding rows, broadcasting one
    offset per partition and group. Pass ``n_rows``, if known, to bound the number of rows sorted per task.
    """
    partitioned_df = rows.repartitionByRange(
        max(
            choose_partition_count(rows), compute_task_count(rows.sparkSession, n_rows)
        ),
        *keys,
        *order
    )
    sorted_df = materialize(
        partitioned_df.sortWithinPartitions(*keys, *order).withColumns(
            {
                "_group": F.struct(F.lit(0), *keys),
                "_range": F.spark_partition_id(),
                "_id": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy("_group", "_range").agg(
        F.max("_id").alias("_last_id"), F.count("*").alias("_rows")
    )
    last_position = F.sum("_rows").over(Window.partitionBy("_group").orderBy("_range"))
    offsets = partition_stats.select(
        "_group", "_range", (last_position - F.col("_last_id")).alias("_shift")
    )
    joined_df = sorted_df.join(F.broadcast(offsets), ["_group", "_range"])
    return joined_df.select(*rows.columns, (F.col("_id") + F.col("_shift")).alias(name))


@dataclass(frozen=True)
class Timelines:
    """Ordered groups partitioned for skew-aware window functions.

    Use ``with_columns`` to add columns over ``window``, then call ``finish`` to get the result.
    """

    rows: DataFrame
    order: tuple[str | Column, ...]
    hot: HotKeys

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        hot_keys: HotKeys,
        order: Sequence[str | Column],
        before: int = 0,
        after: int = 0,
        landmarks: Callable[[DataFrame, WindowSpec], DataFrame] | None = None,
    ) -> "Timelines":
        """Build timelines from ``rows`` grouped by ``hot_keys.keys``. ``order`` must be a total ordering.

        Chunks overlap so that every row can access ``before`` preceding rows and ``after`` following rows. For
        wider frames, ``landmarks`` takes the hot-key rows and a per-chunk window, and selects the rows to
        replicate to every chunk of their group. It must select a bounded number of rows per group.
        """
        if not hot_keys:
            return cls(
                repartition_if_large(rows, hot_keys.n_rows, *hot_keys.keys),
                tuple(order),
                hot_keys,
            )

        def get_chunk_index(offset: int) -> Column:
            chunk_index = F.floor(
                (F.col(POSITION) + offset - 1) / F.col(PIECE_ROWS)
            ).cast("int")
            return F.greatest(F.lit(0), F.least(chunk_index, F.col(PIECES) - 1))

        hot_df = hot_keys.with_piece_sizes(
            with_positions(
                hot_keys.hot_rows(rows), order, POSITION, hot_keys.keys, hot_keys.n_rows
            )
        )
        hot_df = hot_df.withColumn(_HOME, get_chunk_index(0))
        overlapping_chunks = F.sequence(
            get_chunk_index(-after), get_chunk_index(before)
        )
        chunked_df = hot_df.withColumn(PIECE, F.explode(overlapping_chunks))
        if landmarks:
            remaining_chunks = F.array_except(
                F.sequence(F.lit(0), F.col(PIECES) - 1), overlapping_chunks
            )
            context_df = repartition_for_compute(
                landmarks(hot_df, Window.partitionBy(*hot_keys.keys, _HOME))
            )
            chunked_df = chunked_df.unionByName(
                context_df.withColumn(PIECE, F.explode(remaining_chunks))
            )
        non_hot_df = hot_keys.ordinary_rows(rows).withColumns(
            {_HOME: F.lit(0), PIECE: F.lit(0)}
        )
        combined_df = non_hot_df.unionByName(
            chunked_df.drop(PIECES, PIECE_ROWS), allowMissingColumns=True
        )
        return cls(
            repartition_if_large(combined_df, hot_keys.n_rows, *hot_keys.partition),
            tuple(order),
            hot_keys,
        )

    @property
    def partition(self) -> WindowSpec:
        """The unordered window over an entire non-hot group, or one chunk of a hot-key group."""
        return Window.partitionBy(*self.hot.partition)

    @property
    def window(self) -> WindowSpec:
        """The ``partition`` window, ordered by ``order``."""
        return self.partition.orderBy(*self.order)

    def with_columns(self, columns: dict[str, Column]) -> "Timelines":
        """Add or replace columns, which may use ``window`` and ``partition``."""
        return replace(self, rows=self.rows.withColumns(columns))

    def attach(self, lookup_df: DataFrame) -> "Timelines":
        """Left join a lookup table with one row per non-null key. The join and the windows share one shuffle."""
        return replace(
            self,
            rows=self.rows.join(
                self.hot.replicate(lookup_df), self.hot.partition, "left"
            ),
        )

    def finish(self) -> DataFrame:
        """Return the result, dropping helper columns and rows replicated from other chunks."""
        if not self.hot:
            return self.rows
        return self.rows.filter(F.col(PIECE) == F.col(_HOME)).drop(
            PIECE, _HOME, POSITION
        )

    def running(self, aggregates: dict[str, tuple[str, Column]]) -> DataFrame:
        """Add cumulative ``min``, ``max`` or ``sum`` columns within each group, or a group-wide ``total``.

        Intended for timelines without replicated rows, since each chunk merges in the other chunks' partial aggregates.
        """
        agg_types = {name: agg_type for name, (agg_type, _) in aggregates.items()}
        agg_exprs = {
            name: _AGGREGATE_FUNCTIONS[agg_type](value)
            for name, (agg_type, value) in aggregates.items()
        }

        def with_frame(window: WindowSpec, name: str, end_offset: int) -> WindowSpec:
            end = (
                Window.unboundedFollowing if agg_types[name] == "total" else end_offset
            )
            return window.rowsBetween(Window.unboundedPreceding, end)

        within_chunk_aggs = {
            name: agg_exprs[name].over(with_frame(self.window, name, 0))
            for name in agg_types
        }
        if not self.hot:
            return self.rows.withColumns(within_chunk_aggs)

        # Null struct fields compare as equal, so a struct join key also matches null hot keys.
        join_key = F.struct(*self.hot.partition).alias("_key")
        chunk_window = Window.partitionBy(*self.hot.keys).orderBy(PIECE)
        cross_chunk_aggs = {
            name: _AGGREGATE_FUNCTIONS[agg_type](name).over(
                with_frame(chunk_window, name, -1)
            )
            for name, agg_type in agg_types.items()
        }
        partial_aggs_df = (
            self.rows.filter(F.col(POSITION).isNotNull())
            .groupBy(*self.hot.partition)
            .agg(*alias_columns(agg_exprs))
        )
        cross_chunk_df = partial_aggs_df.select(
            join_key, F.struct(*alias_columns(cross_chunk_aggs)).alias("_others")
        )
        merged_aggs = {
            name: _MERGE_FUNCTIONS[agg_type](
                F.col("_others")[name], within_chunk_aggs[name]
            )
            for name, agg_type in agg_types.items()
        }
        joined_timelines = replace(
            self,
            rows=self.rows.select("*", join_key).join(
                self.hot.hint_small(cross_chunk_df), "_key", "left"
            ),
        )
        return (
            joined_timelines.with_columns(merged_aggs).finish().drop("_key", "_others")
        )


def with_group_row_number(
    rows: DataFrame, hot_keys: HotKeys, order: Sequence[str | Column], name: str
) -> DataFrame:
    """Add 1-based row numbers within each ``hot_keys.keys`` group. ``order`` must be a total ordering."""
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*hot_keys.keys).orderBy(*order))
        .cast("long")
    )
    if not hot_keys:
        return rows.withColumn(name, row_number)
    non_hot_df = hot_keys.ordinary_rows(rows).withColumn(name, row_number)
    return non_hot_df.unionByName(
        with_positions(hot_keys.hot_rows(rows), order, name, hot_keys.keys)
    )
