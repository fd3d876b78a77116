"""Test that long-running fits repartition binned rows evenly without changing the trees."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from saletide.learning import oversized, packing, per_group
from saletide.learning.spec import ModelSpec, TreeSize
from saletide.learning.trees import BinnedColumns
from saletide.workspace import ship_package

SIZE = TreeSize(trees=2, depth=3, rate=0.5, bins=16)


def test_packed_partitions_are_balanced_bounded_and_preserve_keyed_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "_ROWS_PER_TASK", 500)
    ids_by_key = {
        ("large",): np.arange(5000),
        ("single",): np.arange(1),
        ("small",): np.arange(1400),
    }

    def make_block(ids: np.ndarray) -> BinnedColumns:
        edges = np.array([[9.5, np.inf]], np.float32)
        return BinnedColumns(
            ids[None].astype(np.float32),
            ids[None] + 0.0,
            edges,
            np.zeros(1),
            SIZE.regularised(),
        )

    blocks = [
        (key, make_block(ids[start : start + 90]))
        for key, ids in ids_by_key.items()
        for start in range(0, len(ids), 90)
    ]
    ship_package(spark)
    packed_rdd = packing.packed(
        spark.sparkContext.parallelize(blocks, 3),
        {key: len(ids) for key, ids in ids_by_key.items()},
    )
    partitions = packed_rdd.glom().collect()
    row_counts = [
        sum(block.bins.shape[1] for _, block in partition) for partition in partitions
    ]
    assert (
        max(row_counts) - min(row_counts) <= len(blocks) and np.mean(row_counts) <= 500
    )
    assert sum(map(len, partitions)) < len(partitions) + len(ids_by_key)
    for key, ids in ids_by_key.items():
        packed_ids = np.hstack(
            [
                block.residuals[0]
                for partition in partitions
                for block_key, block in partition
                if block_key == key
            ]
        )
        assert sorted(packed_ids) == ids.tolist()


@pytest.mark.parametrize("size", [SIZE, SIZE.regularised()])
def test_packed_fit_matches_single_task_fit(spark, monkeypatch, size):
    monkeypatch.setattr(oversized, "MIN_PACKED_LEVELS", 0)
    monkeypatch.setattr(oversized, "packed", packed_spy := Mock(wraps=packing.packed))
    spec = ModelSpec("toy", ("a", "b"), {"y": size})
    columns = {"a": F.sin("id"), "b": F.col("id") % 7}
    df = (
        spark.range(4000)
        .withColumns(columns)
        .selectExpr("int(id % 5 = 0) AS key", "a", "b", "a * b AS y")
    )
    tree_columns = [
        "key",
        *[f"models.y.{field}" for field in ("roots", "left", "feature", "value")],
    ]
    distributed, single_task = (
        fit(df, ["key"], spec)
        for fit in (oversized.fit_oversized, per_group.fit_per_group)
    )
    assert packed_spy.called and sorted(
        distributed.select(tree_columns).collect()
    ) == sorted(single_task.select(tree_columns).collect())
