"""Test that large models are saved in small Parquet row groups, so readers decode only a few at a time."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from saletide.learning.spec import LARGE, ModelSpec
from saletide.learning.store import save_models


def test_large_models_are_saved_in_small_row_groups(spark, tmp_path):
    # Synthetic node values; only their size (about 1 MB per model) is realistic.
    node_values = F.transform(
        F.sequence(F.lit(1), F.lit(1 << 17)),
        lambda node: F.xxhash64("id", node).cast("double"),
    )
    models = spark.range(40, numPartitions=1).withColumn(
        "models", F.struct(F.struct(node_values.alias("value")).alias("y"))
    )
    saved_df = save_models(
        models, ModelSpec("toy", ("a",), {"y": LARGE}), str(tmp_path)
    )
    assert sorted(saved_df.select("id", F.size("models.y.value")).collect()) == [
        (model_id, 1 << 17) for model_id in range(40)
    ]
    (metadata,) = map(pq.read_metadata, tmp_path.glob("*.parquet"))
    assert (
        max(
            metadata.row_group(index).num_rows
            for index in range(metadata.num_row_groups)
        )
        <= 12
    )
