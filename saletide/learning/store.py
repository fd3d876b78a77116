"""Save and load model tables. They are stored as plain Parquet, so loading one never executes code."""

import json
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.learning.spec import ModelSpec
from saletide.sources.files import exists
from saletide.sources.sinks import write_table

FORMAT_VERSION = 2
# A row of deep models takes a megabyte, and Spark decodes up to 4,096 rows of a Parquet row group per batch. To limit
# memory use, keep row groups small and check their size from the first row instead of every 100 rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


class StaleModelError(ValueError):
    """Raised when saved models have a different family, format or feature list and must be retrained."""


def _metadata_columns(spec: ModelSpec) -> dict[str, Column]:
    model_type = "trees" if spec.has_trees else "means"
    return {
        "format": F.lit(f"{spec.name}/{model_type}-v{FORMAT_VERSION}"),
        "feature_names": F.lit(list(spec.features)),
    }


def save_models(models: DataFrame, spec: ModelSpec, path: str) -> DataFrame:
    """Overwrite the models at ``path``, adding format, feature and settings metadata, and return the reloaded table."""
    settings = json.dumps({label: asdict(size) for label, size in spec.sizes.items()})
    write_table(
        models.withColumns(_metadata_columns(spec) | {"settings": F.lit(settings)}),
        path,
        **_SMALL_ROW_GROUP_OPTIONS,
    )
    return load_models(models.sparkSession, spec, path)


def load_models(spark: SparkSession, spec: ModelSpec, path: str) -> DataFrame:
    """Load the model table at ``path`` and validate its metadata against ``spec``."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {spec.name} models have been saved at {path}")
    saved_df = spark.read.parquet(path)
    metadata = _metadata_columns(spec)
    is_current = F.struct(*metadata).eqNullSafe(
        F.struct(*[value.alias(name) for name, value in metadata.items()])
    )
    if (
        not set(metadata) <= set(saved_df.columns)
        or saved_df.filter(~is_current).count()
    ):
        raise StaleModelError(
            f"The models at {path} are not current {spec.name} models; train them again"
        )
    return saved_df.drop(*metadata, "settings")
