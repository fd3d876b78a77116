"""Partition groups by estimated training cost instead of by key hash.

Fitting one game takes anywhere from milliseconds to minutes, so hash partitioning leaves most of the cluster waiting
on a straggler. Instead, groups are sorted by descending cost and split into tasks of equal total cost. Spark launches
tasks in partition ID order, so expensive fits start first and cheap ones fill the idle cores at the end.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from saletide.learning.spec import ModelSpec
from saletide.operators.skew import HotKeys, key_hash
from saletide.operators.timelines import Timelines
from saletide.session import shuffle_partitions
from saletide.workspace import materialize

TASK_COLUMN = "_task"

_TASKS_PER_CORE = 8
# With fewer tree levels per group, fitting costs less than counting and shuffling the rows.
_MIN_LEVELS_TO_BALANCE = 200


def _estimate_split_cost(spec: ModelSpec) -> int:
    """Estimate the fixed per-group cost of split finding, expressed as an equivalent number of rows."""
    return max(size.bins * 2**size.depth // size.depth for size in spec.sizes.values())


def assign_tasks(
    df: DataFrame, keys: Sequence[str], fixed_cost: int, n_tasks: int
) -> DataFrame:
    """Return each group's ``_hash`` and ``TASK_COLUMN``. A group's cost is its row count plus ``fixed_cost``."""
    cost = F.col("_cost")
    costs_df = materialize(
        df.groupBy(key_hash(keys).alias("_hash")).agg(
            (F.count("*") + fixed_cost).alias("_cost")
        )
    )
    ordered = Timelines.of(
        costs_df.withColumn("_place", -cost),
        HotKeys.find(costs_df, []),
        ["_place", "_hash"],
    )
    cumulative_df = ordered.running(
        {"_so_far": ("sum", cost), "_total": ("total", cost)}
    )
    task_id = F.floor((F.col("_so_far") - cost) / F.col("_total") * n_tasks).cast("int")
    return materialize(cumulative_df.select("_hash", task_id.alias(TASK_COLUMN)))


def grouped_by_cost(df: DataFrame, keys: Sequence[str], spec: ModelSpec) -> GroupedData:
    """Group by ``keys`` to fit ``spec`` per group, balancing partitions by cost when it is worth the overhead."""
    if (
        sum(size.trees * size.depth for size in spec.sizes.values())
        < _MIN_LEVELS_TO_BALANCE
    ):
        return df.groupBy(*keys)
    spark = df.sparkSession
    n_tasks = max(
        shuffle_partitions(spark),
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    tasks_df = assign_tasks(df, keys, _estimate_split_cost(spec), n_tasks)
    assigned_df = (
        df.withColumn("_hash", key_hash(keys)).join(tasks_df, "_hash").drop("_hash")
    )
    return assigned_df.repartitionById(n_tasks, TASK_COLUMN).groupBy(TASK_COLUMN, *keys)
