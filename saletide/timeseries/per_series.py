"""Apply a lightweight NumPy estimator to each series in a DataFrame using an Arrow UDF."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from saletide.workspace import ship_package


def apply_per_series(
    estimator: Callable, result_type: str, *columns: str | Column
) -> Column:
    """Apply ``estimator`` to each row's ``columns`` in Arrow batches. Array columns are passed as NumPy arrays.

    Each row holds an entire series with at most one value per calendar day, so row size is bounded.
    """
    ship_package(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def estimate_batch(*arrays: pa.Array) -> pa.Array:
        rows = zip(*[array.to_numpy(zero_copy_only=False) for array in arrays])
        return pa.array([estimator(*row) for row in rows], arrow_type)

    return F.arrow_udf(estimate_batch, spark_type)(*columns)
