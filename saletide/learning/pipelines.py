"""Fit a small number of shared models, such as the pooled and bucket models, concurrently as Spark ML pipelines.

The input is written once, partitioned by key, and a single pass computes each key's bin edges from all of its rows.
Rows with identical bins are aggregated into one weighted row, which does not affect the trees. Each key and label then
gets its own ``GBTRegressor``. Boosting runs as a long sequence of small Spark jobs that can't saturate a cluster, so
the fits are submitted concurrently, longest first, each in its own scheduler pool. The fitted trees use the same model
table layout as every other model family.
"""

import logging
import math
import pickle
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import add, itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.learning.binning import Summary
from saletide.learning.blocks import row_indices_by_key
from saletide.learning.shared import MAX_SHARED_KEYS, check_broadcast_limit
from saletide.learning.spec import ModelSpec, TreeSize
from saletide.operators.skew import key_hash
from saletide.workspace import enable_checkpoints, ship_package, temporary_folder

PARALLEL_FITS_SETTING = "spark.saletide.parallelFits"
PARALLEL_FITS = 36
# The per-row cost of a tree level is so low that scheduling overhead would dominate smaller tasks.
ROWS_PER_TASK = 200_000

# The regressor samples maxBins squared rows, here over two billion, to find split candidates. The features are
# already bin indices, so it recovers the exact bin edges, even for rare bins.
_MAX_BINS_WITHOUT_SAMPLING = 46_340
_KEY_HASH_COLUMN = "key_hash"


def build_preprocessing_stages(
    features: Sequence[str], edges: np.ndarray
) -> list[Transformer]:
    """Build the stages that convert single-precision features to bin indices and assemble the ``bins`` vector."""
    # Bins include their upper edge but Bucketizer buckets include their lower edge, so split just above each edge.
    splits = [
        np.nextafter(bounds[bounds < np.inf].astype(float), np.inf).tolist()
        for bounds in edges
    ]
    # Bucketizer requires at least two buckets, so a constant feature gets an unreachable second bucket.
    splits = [
        [-math.inf, *(bounds or [np.finfo(float).max.item()]), math.inf]
        for bounds in splits
    ]
    bucket_cols, bin_cols = (
        [f"{name}_{suffix}" for name in features] for suffix in ("bucket", "bin")
    )
    # Bucketizer marks its output as categorical, which trees treat as unordered. Casting drops that metadata.
    cast_exprs = ", ".join(
        f"smallint(`{bucket_col}`) AS `{bin_col}`"
        for bucket_col, bin_col in zip(bucket_cols, bin_cols)
    )
    return [
        Bucketizer(
            splitsArray=splits, inputCols=list(features), outputCols=bucket_cols
        ),
        SQLTransformer(statement=f"SELECT *, {cast_exprs} FROM __THIS__"),
        VectorAssembler(inputCols=bin_cols, outputCol="bins"),
    ]


def regressor(label: str, size: TreeSize, n_rows: int) -> GBTRegressor:
    """Build a ``GBTRegressor`` on ``bins`` for rows whose ``weight`` sums to ``n_rows``.

    ``size`` must have no penalties or sampling. Spark ML never applies the learning rate to the first tree.
    """
    return GBTRegressor(
        featuresCol="bins",
        labelCol=label,
        weightCol="weight",
        maxIter=size.trees,
        maxDepth=size.depth if n_rows >= 2 * size.min_leaf_rows else 0,
        # The trees are fitted to the gradient of the squared error, which is twice the residual.
        stepSize=size.rate / 2,
        minWeightFractionPerNode=(size.min_leaf_rows - 0.5)
        / max(n_rows, 2 * size.min_leaf_rows),
        minInfoGain=1e-9,
        maxBins=_MAX_BINS_WITHOUT_SAMPLING,
        seed=size.seed,
    )


def _read_saved_nodes(
    spark: SparkSession, model: GBTRegressionModel
) -> list[np.ndarray]:
    """Save the model and read back its node columns, sorted by tree and node ID so that each root comes first."""
    with temporary_folder(spark) as folder:
        model.write().session(spark).save(folder)
        saved_df = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")
        last_bin = F.floor(
            F.coalesce(F.get("split.leftCategoriesOrThreshold", 0), F.lit(0))
        )
        weight = F.col("impurityStats")[0]
        split_cols = (
            "leftChild",
            "rightChild",
            "split.featureIndex",
            last_bin,
            F.col("gain") * weight,
        )
        nodes = saved_df.select("treeID", "id", "prediction", *split_cols).toArrow()
    return [
        column.to_numpy()
        for column in nodes.sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        ).columns
    ]


def _extract_trees(
    spark: SparkSession, model: GBTRegressionModel, edges: np.ndarray
) -> dict:
    """Convert a model's trees to the model table layout, mapping bin thresholds back to feature values."""
    tree_id, node_id, prediction, left, right, feature, last_bin, gain = (
        _read_saved_nodes(spark, model)
    )
    roots = np.flatnonzero(node_id == 0)
    splits = np.flatnonzero(left >= 0)
    # Reorder nodes within each tree's index range: the root first, then each split's children as an adjacent pair.
    first_child = np.full(len(tree_id), -1, np.int32)
    first_child[splits] = tree_id[splits] + 1 + 2 * np.arange(len(splits))
    source_index = np.arange(len(tree_id))
    for side, children in enumerate((left, right)):
        source_index[first_child[splits] + side] = (
            roots[tree_id[splits]] + children[splits]
        )

    weights = np.array(model.treeWeights)[tree_id]
    value = prediction * weights
    value[splits] = edges[feature[splits], last_bin[splits]]
    # Trees after the first report gain on doubled residuals and are shrunk by their weight, so rescale their gain.
    error_reduction = gain * np.where(tree_id == 0, 1, weights * (1 - weights))
    return {
        "roots": roots.astype(np.int32),
        "left": first_child[source_index],
        "feature": feature.clip(0)[source_index],
        "value": value[source_index],
        "gain": np.bincount(
            feature[splits], error_reduction[splits], len(edges)
        ).astype(float),
    }


@dataclass(frozen=True)
class FitTask:
    """A training job for one key and label. ``rows`` must contain ``bins``, ``weight`` and the mean-centred label."""

    rows: DataFrame
    summary: Summary
    spec: ModelSpec
    label: str

    @property
    def cost(self) -> int:
        """Estimated training cost: one histogram update per row, tree and level."""
        size = self.spec.sizes[self.label]
        return self.summary.rows * size.trees * size.depth

    def __call__(self) -> dict:
        size = self.spec.sizes[self.label]
        summary = self.summary
        label_index = self.spec.labels.index(self.label)
        model = regressor(self.label, size, summary.rows).fit(self.rows)
        trees = _extract_trees(
            self.rows.sparkSession, model, summary.bin_edges(size.bins)
        )
        squared_error = summary.squared_error[label_index]
        return {
            "base": summary.mean[label_index],
            "depth": size.depth,
            **trees,
            "label_std": math.sqrt(squared_error / summary.rows),
            "train_rmse": math.sqrt(
                max(squared_error - trees["gain"].sum(), 0) / summary.rows
            ),
        }


def run_concurrently[Name, Result](
    spark: SparkSession, jobs: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Submit jobs in the given order, each in a scheduler pool named after it. If one fails, cancel the others.

    With ``spark.scheduler.mode`` set to ``FAIR``, the pools get equal shares of the cluster.
    """
    sc = spark.sparkContext
    job_group = f"fits-{uuid4().hex}"

    def run_job(name: Name) -> Result:
        sc.setJobGroup(job_group, str(name))
        sc.setLocalProperty("spark.scheduler.pool", str(name))
        start_time = time.perf_counter()
        result = jobs[name]()
        logging.getLogger(__name__).info(
            "Finished %s in %.1f s", name, time.perf_counter() - start_time
        )
        return result

    with ThreadPoolExecutor(
        int(spark.conf.get(PARALLEL_FITS_SETTING, str(PARALLEL_FITS)))
    ) as executor:
        # Each wrapper copies the caller's Spark local properties, so pool settings don't leak between threads.
        futures = {
            name: executor.submit(
                inheritable_thread_target(spark)(partial(run_job, name))
            )
            for name in jobs
        }
        try:
            for future in as_completed(futures.values()):
                future.result()
        except BaseException:
            executor.shutdown(wait=False, cancel_futures=True)
            sc._jsc.sc().cancelJobGroupAndFutureJobs(job_group)
            raise
    return {name: future.result() for name, future in futures.items()}


def _summarize_by_key(
    rows: DataFrame, keys: Sequence[str], spec: ModelSpec
) -> dict[tuple, Summary]:
    """Summarise each key that has at least ``spec.min_rows`` rows, with partial aggregation before the shuffle."""
    schema = "name string, pair binary"

    def summarize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, Summary]]:
        for batch in batches:
            for key, row_indices in row_indices_by_key(batch, keys).items():
                group = batch.take(row_indices)
                yield key, Summary.of(
                    *[
                        np.array(group.select(names).columns)
                        for names in (spec.features, spec.labels)
                    ]
                )

    def load_summaries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, Summary]]:
        return (
            pickle.loads(pair.as_py()) for batch in batches for pair in batch["pair"]
        )

    def merge_summaries(
        pairs: Iterable[tuple[tuple, Summary]],
    ) -> Iterator[pa.RecordBatch]:
        for key, key_pairs in groupby(pairs, itemgetter(0)):
            total = reduce(add, (summary for _, summary in key_pairs))
            yield pa.record_batch(
                {"name": [repr(key)], "pair": [pickle.dumps((key, total))]}
            )

    ship_package(rows.sparkSession)
    partials_df = rows.mapInArrow(
        lambda batches: merge_summaries(summarize_batches(batches)), schema
    )
    sorted_df = partials_df.repartition("name").sortWithinPartitions("name")
    totals = sorted_df.mapInArrow(
        lambda batches: merge_summaries(load_summaries(batches)), schema
    ).take(MAX_SHARED_KEYS + 1)
    check_broadcast_limit(len(totals))
    summaries = (pickle.loads(total.pair) for total in totals)
    return {key: summary for key, summary in summaries if summary.rows >= spec.min_rows}


def _prepare_binned_rows(
    rows: DataFrame, summary: Summary, spec: ModelSpec, bins: int, folder: str
) -> DataFrame:
    """Bin one key's rows for the regressor, then repartition, aggregate and sort them by their bin indices."""
    *binning_stages, assembler = build_preprocessing_stages(
        spec.features, summary.bin_edges(bins)
    )
    bin_cols = assembler.getInputCols()
    n_partitions = math.ceil(summary.rows / ROWS_PER_TASK)
    centred_labels = [
        F.avg(F.col(label) - float(mean)).alias(label)
        for label, mean in zip(spec.labels, summary.mean)
    ]
    binned_df = (
        PipelineModel(binning_stages)
        .transform(rows)
        .repartition(n_partitions, *bin_cols)
    )
    weighted_df = (
        binned_df.groupBy(*bin_cols)
        .agg(F.count("*").alias("weight"), *centred_labels)
        .sortWithinPartitions(*bin_cols)
    )
    # Each label scans these rows three times, and thousands of jobs serialise their plan. To keep both cheap, write
    # the assembled vectors to Parquet without the per-feature metadata that the assembler attaches.
    vectors_df = assembler.transform(weighted_df).select(
        F.col("bins").alias("bins", metadata={}), "weight", *spec.labels
    )
    vectors_df.write.parquet(folder)
    return (
        rows.sparkSession.read.schema(vectors_df.schema)
        .parquet(folder)
        .coalesce(n_partitions)
    )


def fit_pipelines(rows: DataFrame, keys: Sequence[str], spec: ModelSpec) -> DataFrame:
    """Fit models for a few string or integer keys, or for all rows if ``keys`` is empty, and return the model table.

    Every size in ``spec.sizes`` must have trees and no penalties or sampling.
    """
    if not spec.is_plain:
        raise ValueError(
            "Spark ML has neither leaf penalties nor a sample of features per tree"
        )
    spark = rows.sparkSession
    enable_checkpoints(spark)
    features = [F.col(name).cast("float") for name in spec.features]
    labels = [F.col(label).cast("double") for label in spec.labels]
    input_df = rows.select(
        *keys, *features, *labels, key_hash(keys).alias(_KEY_HASH_COLUMN)
    )
    with temporary_folder(spark) as folder:
        input_df.write.partitionBy(_KEY_HASH_COLUMN).parquet(f"{folder}/rows")
        staged_df = spark.read.schema(input_df.schema).parquet(f"{folder}/rows")
        summaries = _summarize_by_key(
            staged_df, [_KEY_HASH_COLUMN, *keys], spec
        ).items()
        groups = {
            tuple(key): (
                staged_df.filter(F.col(_KEY_HASH_COLUMN) == hash_value),
                summary,
            )
            for (hash_value, *key), summary in summaries
        }
        binning_jobs = {
            (key, size.bins): partial(
                _prepare_binned_rows, *group, spec, size.bins, f"{folder}/{uuid4().hex}"
            )
            for key, group in groups.items()
            for size in spec.sizes.values()
        }
        binned_dfs = run_concurrently(spark, binning_jobs)
        fit_tasks = {
            (*key, label): FitTask(binned_dfs[key, size.bins], summary, spec, label)
            for key, (_, summary) in groups.items()
            for label, size in spec.sizes.items()
        }
        fitted_models = run_concurrently(
            spark, dict(sorted(fit_tasks.items(), key=lambda item: -item[1].cost))
        )
    return spec.model_table(
        rows,
        keys,
        {key: summary.rows for key, (_, summary) in groups.items()},
        fitted_models,
    )
