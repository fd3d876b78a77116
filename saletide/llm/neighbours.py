"""Approximate nearest neighbour search: multiprobe cross-polytope LSH generates candidates for exact reranking."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saletide.llm.batches import (
    get_column_type,
    to_list_array,
    map_groups,
    concat_ranges,
    find_run_starts,
)
from saletide.llm.cross_polytope import CrossPolytopeHash
from saletide.llm.index_tuning import IndexPlan, Workload
from saletide.workspace import materialize, ship_package, temporary_tables

_log = logging.getLogger(__name__)

# Conservative bound on the rounding error of squared distances from dot products, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-12
_BUCKET_BATCH_SIZE = 1 << 20
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexOptions:
    """Initial LSH index parameters, and settings for tuning the final index and probe count.

    Each of the ``tables`` hash tables starts with about one bucket per ``bucket_rows`` vectors. Up to
    ``tuning_queries`` queries are answered by brute force to determine how many probes are needed to reach ``recall``,
    and all queries then use that probe count. Bucket size is halved, and the table count doubled up to ``max_tables``,
    for as long as this lowers the search cost. A bucket with more than ``tile_rows`` vectors or queries is searched
    in tiles of that size. The index is centred on the median of up to ``centring_rows`` vectors.
    """

    tables: int = 8
    bucket_rows: int = 64
    tile_rows: int = 512
    recall: float = 0.96
    tuning_queries: int = 256
    centring_rows: int = 2048
    seed: int = 42
    max_tables: int = 64


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null id and a finite, non-zero vector, as ``id`` and ``vector``."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    vector_type = (
        "array<float>"
        if get_column_type(df, "embedding") == "array<float>"
        else "array<double>"
    )
    return valid_df.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast(vector_type).alias("vector"),
    )


def _to_padded_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors to a double-precision matrix, zero-padding the shorter ones."""
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _with_buckets(df: DataFrame, hasher: CrossPolytopeHash, probes: int) -> DataFrame:
    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(
            batches, max(1, _BUCKET_BATCH_SIZE // (hasher.tables * probes))
        ):
            buckets = hasher.probes(
                _to_padded_matrix(chunk["vector"], hasher.dimension), probes
            )
            yield chunk.append_column(
                "buckets",
                to_list_array(buckets.ravel(), np.full(len(chunk), buckets[0].size)),
            )

    ship_package(df.sparkSession)
    return df.mapInArrow(
        assign_buckets,
        f"id long, vector {get_column_type(df, 'vector')}, buckets array<long>",
    )


def _rank_tiles(batch: pa.RecordBatch, dimension: int, k: int) -> pa.RecordBatch:
    """Return each query's ``k`` nearest neighbours among the vectors in its tiles. Queries must come last in a tile.

    One matrix product per tile shortlists the candidate pairs, whose distances are then computed exactly.
    """
    ids = batch["id"].to_numpy()
    vectors = _to_padded_matrix(batch["vector"], dimension)
    sq_norms = (vectors**2).sum(axis=1)
    starts = find_run_starts(batch["tile"].to_numpy())
    ends = np.append(starts[1:], len(batch))
    splits = ends - np.add.reduceat(
        batch["is_query"].to_numpy(zero_copy_only=False), starts
    )
    candidates = [(ids[:0], ids[:0], sq_norms[:0])]
    for start, split, end in zip(starts, splits, ends):
        if start < split < end:
            approx_sq_dists = (
                sq_norms[split:end, None]
                + sq_norms[start:split]
                - 2 * vectors[split:end] @ vectors[start:split].T
            )
            is_not_self = ids[split:end, None] != ids[start:split]
            kth_sq_dist = np.sort(
                np.where(is_not_self, approx_sq_dists, np.inf), axis=1
            )[:, :k][:, -1]
            threshold = kth_sq_dist + _ROUNDING_TOLERANCE * (
                sq_norms[split:end] + sq_norms[start:split].max()
            )
            query_indices, vector_indices = np.nonzero(
                is_not_self & ~(approx_sq_dists > threshold[:, None])
            )
            distances = np.linalg.norm(
                vectors[split + query_indices] - vectors[start + vector_indices], axis=1
            )
            candidates.append(
                (ids[split + query_indices], ids[start + vector_indices], distances)
            )

    pairs = pa.table(
        [np.concatenate(column) for column in zip(*candidates)],
        ["query_id", "vec_id", "score"],
    )
    deduplicated = pairs.group_by(["query_id", "vec_id"], use_threads=False).aggregate(
        [("score", "min")]
    )
    query_ids, vec_ids, scores = (
        deduplicated[name].to_numpy() for name in ("query_id", "vec_id", "score_min")
    )
    order = np.lexsort((vec_ids, scores, query_ids))
    query_starts = find_run_starts(query_ids[order])
    top_k = order[
        concat_ranges(
            query_starts, np.minimum(np.diff(query_starts, append=len(order)), k)
        )
    ]
    return pa.record_batch(
        {"query_id": query_ids[top_k], "vec_id": vec_ids[top_k], "score": scores[top_k]}
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` nearest candidates. Duplicates from different hash tables share a dense rank."""
    by_distance = Window.partitionBy("query_id").orderBy("score", "vec_id")
    top_k = candidates.withColumn("rank", F.dense_rank().over(by_distance)).filter(
        F.col("rank") <= k
    )
    deduplicated = top_k.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    return deduplicated.select(
        "query_id", F.row_number().over(by_distance).alias("rank"), "vec_id", "score"
    )


def _search_index(
    indexed: DataFrame,
    queries: DataFrame,
    hasher: CrossPolytopeHash,
    probes: int,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Search the buckets that each query probes. Oversized buckets are split into a grid of vector and query blocks."""
    is_query = F.col("is_query")
    with temporary_tables() as store:
        sides = [
            store(_with_buckets(df, hasher, n_probes)).withColumn(
                "is_query", F.lit(is_query_side)
            )
            for df, n_probes, is_query_side in (
                (indexed, 1, False),
                (queries, probes, True),
            )
        ]
        entries = (
            sides[0]
            .unionByName(sides[1])
            .select("id", "vector", is_query, F.explode("buckets").alias("bucket"))
        )
        grids = entries.groupBy("bucket").agg(
            F.ceil(F.count_if(~is_query) / tile_rows).alias("across"),
            F.ceil(F.count_if(is_query) / tile_rows).alias("down"),
        )
        oversized_buckets = store(grids.filter(F.greatest("across", "down") > 1))
        entries_with_grid = entries.join(oversized_buckets, "bucket", "left").fillna(
            1, ["across", "down"]
        )

        def assign_blocks(block_count_col: str, is_single_block: Column) -> Column:
            own_block = F.array(
                F.pmod(
                    F.xxhash64("id", "vector"), F.greatest(block_count_col, F.lit(1))
                )
            )
            return F.explode(
                F.when(is_single_block, own_block).otherwise(
                    F.sequence(F.lit(0), F.col(block_count_col) - 1)
                )
            )

        tiled = (
            entries_with_grid.filter(F.least("across", "down") > 0)
            .withColumn("column", assign_blocks("across", ~is_query))
            .withColumn("row", assign_blocks("down", is_query))
            .select(
                F.xxhash64("bucket", "column", "row").alias("tile"),
                "id",
                "vector",
                is_query,
            )
        )
        rank_tiles = partial(_rank_tiles, dimension=hasher.dimension, k=k)
        return materialize(
            _select_top_k(
                map_groups(
                    tiled, "tile", rank_tiles, _CANDIDATE_SCHEMA, order=["is_query"]
                ),
                k,
            )
        )


def _brute_force_search(
    indexed: DataFrame, query_sample: DataFrame, dimension: int, k: int, tile_rows: int
) -> DataFrame:
    """Return the exact neighbours of a bounded query sample, which is collected and sent to every vector block."""

    def as_tile(df: DataFrame, is_query: bool) -> DataFrame:
        double_vector = F.col("vector").cast("array<double>")
        return df.select(
            F.lit(0).alias("tile"),
            "id",
            double_vector,
            F.lit(is_query).alias("is_query"),
        )

    query_table = as_tile(query_sample, True).toArrow()

    def rank_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _split_batches(batches, tile_rows):
            tile = pa.concat_batches(
                [block, *query_table.cast(block.schema).to_batches()]
            )
            yield _rank_tiles(tile, dimension, k)

    ship_package(indexed.sparkSession)
    return _select_top_k(
        as_tile(indexed, False).mapInArrow(rank_blocks, _CANDIDATE_SCHEMA), k
    )


def _sample_rows(df: DataFrame, count: int, seed: int) -> DataFrame:
    return df.orderBy(F.xxhash64(F.lit(seed), "id"), "vector").limit(count)


def _tune_index_plan(
    indexed: DataFrame, queries: DataFrame, k: int, options: IndexOptions
) -> IndexPlan:
    """Choose the index and probe count that reach the target recall on a query sample's exact top-``k`` neighbours."""
    n_rows = indexed.count()
    dimension = (
        indexed.unionByName(queries).agg(F.max(F.size("vector"))).first()[0] or 1
    )
    vector_sample = _sample_rows(indexed, options.centring_rows, options.seed).toArrow()
    sample_matrix = _to_padded_matrix(
        vector_sample["vector"].combine_chunks(), dimension
    )
    centre = tuple(np.median(sample_matrix, axis=0)) if len(sample_matrix) else 0.0
    bits = max(1, (n_rows // options.bucket_rows).bit_length() - 1)
    initial_hasher = CrossPolytopeHash(
        dimension, bits, options.tables, options.seed, centre
    )

    query_sample = materialize(
        _sample_rows(queries, options.tuning_queries, options.seed)
    )
    ground_truth = materialize(
        _brute_force_search(indexed, query_sample, dimension, k, options.tile_rows)
    )
    labelled_queries = F.broadcast(
        ground_truth.join(query_sample.toDF("query_id", "query"), "query_id")
    )
    pairs = (
        indexed.toDF("vec_id", "neighbour")
        .join(labelled_queries, "vec_id")
        .dropDuplicates(["query_id", "vec_id"])
    )
    pairs = pairs.select("query", "neighbour").toArrow()
    query_matrix, neighbour_matrix = (
        _to_padded_matrix(column.combine_chunks(), dimension)
        for column in pairs.columns
    )
    workload = Workload(
        n_rows, queries.count(), sample_matrix, query_matrix, neighbour_matrix
    )
    plan = workload.cheapest_plan(initial_hasher, options.recall, options.max_tables)
    plan_stats = plan.probes, 2**plan.hashing.bits, plan.share_met, plan.recall
    _log.info("Indexing %d vectors in %d tables", n_rows, plan.hashing.tables)
    _log.info(
        "Probing %d of %d buckets per table meets %.3f of the rows and gives a recall of %.3f",
        *plan_stats,
    )
    return plan


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    options: IndexOptions = IndexOptions(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the distance). Both inputs must
    have ``vec_id`` and ``embedding``; other columns are ignored. Distances are Euclidean, in double precision, with
    ties broken by the smaller id. A query never matches its own id. Queries with fewer than ``k`` results are retried
    with increasing probe counts, so a query returns fewer only if no more vectors exist.

    Rows are skipped if their id is null, or if their vector is null, empty, all zeros or has a null or non-finite
    component. Shorter vectors are zero-padded. Duplicate rows count once, and if several vectors share an id, the
    nearest is used. The result is empty if either input is empty.
    """
    with temporary_tables() as store:
        # Among identical vectors, only the k + 1 smallest ids can be returned as neighbours, so drop the rest.
        duplicate_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
        ranked = _filter_valid_vectors(vectors).withColumn("copy", duplicate_rank)
        indexed = store(
            ranked.filter(F.col("copy") <= k + 1).select("id", "vector").distinct()
        )
        pending_queries = store(_filter_valid_vectors(queries).distinct())
        plan = _tune_index_plan(indexed, pending_queries, k, options)
        hasher, probes, results = plan.hashing, plan.probes, []
        while True:
            neighbours = _search_index(
                indexed, pending_queries, hasher, probes, k, options.tile_rows
            )
            completed_ids = neighbours.filter(F.col("rank") == k).select(
                F.col("query_id").alias("id")
            )
            pending_queries = store(
                pending_queries.join(completed_ids, "id", "left_anti")
            )
            if probes >= 2 ** hasher.bits or pending_queries.isEmpty():
                return reduce(DataFrame.unionByName, results, neighbours)
            results.append(
                neighbours.join(completed_ids.toDF("query_id"), "query_id", "left_semi")
            )
            probes *= 8
