import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from saletide.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from saletide.llm.neighbours import IndexOptions, nearest_neighbours
from tests.llm.corpora import make_df

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def collect_neighbours(result_df):
    neighbours = {}
    for row in result_df.orderBy("query_id", "rank").collect():
        neighbours.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def test_fast_transform_matches_hadamard_matrix():
    signs = (-1.0) ** np.bitwise_count(np.arange(16)[:, None] & np.arange(16))
    np.testing.assert_allclose(hadamard_transform(np.eye(16)), signs / 4)


def test_probes_start_at_primary_bucket_and_cover_all_buckets():
    hasher = CrossPolytopeHash(dimension=6, bits=6, tables=2)
    vectors = np.random.default_rng(0).normal(size=(20, 6))
    probes = hasher.probes(vectors, 64)
    assert (probes[:, :, :1] == hasher.probes(3 * vectors, 1)).all()
    assert (np.sort(probes.reshape(20, -1)) == np.arange(128)).all()


def test_recall_against_brute_force_generalises_beyond_tuning_queries(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(6000, 24)) * rng.uniform(0.7, 1.5, (6000, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    options = IndexOptions(bucket_rows=16, tile_rows=24, tuning_queries=100)
    neighbours = collect_neighbours(
        nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 20 = 0"), options=options
        )
    )
    hits = 0
    for query_id in range(0, 6000, 20):
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        ids, scores = zip(*neighbours[query_id])
        assert len(set(ids)) == 10 and list(scores) == sorted(scores) == pytest.approx(
            distances[list(ids)], rel=1e-12
        )
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    assert hits / 3000 >= 0.9
    assert neighbours[60] == [(vec_id, 0.0) for vec_id in range(0, 30, 3)]
    assert neighbours[0] == [(vec_id, 0.0) for vec_id in range(3, 33, 3)]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (1, [0.0, -1.0]),
        (1, [0.0, -1.0]),
        (3, [-2.0]),
        (3, [-5.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA).withColumns(
        {name: F.lit("extra") for name in ("id", "vector", "score")}
    )
    neighbours = collect_neighbours(
        nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id is null or vec_id not in (1, 2, 3)")
        )
    )
    assert neighbours == {0: [(1, 2**0.5), (2, 2**0.5), (3, 3.0)]}


def test_empty_input_returns_no_neighbours(spark):
    assert (
        nearest_neighbours(
            make_df(spark, [], VECTORS_SCHEMA), make_df(spark, [], VECTORS_SCHEMA)
        ).collect()
        == []
    )


def test_outlier_query_probes_until_k_neighbours_are_found(spark):
    cluster = np.array([1.0, 0, 0, 0]) + np.random.default_rng(2).normal(
        0, 0.01, (200, 4)
    )
    vectors_df = make_df(
        spark, enumerate([*cluster.tolist(), [-1.0, 0, 0, 0]]), VECTORS_SCHEMA
    )
    neighbours = collect_neighbours(
        nearest_neighbours(vectors_df, vectors_df, options=IndexOptions(bucket_rows=16))
    )
    assert [len(neighbours[query_id]) for query_id in range(201)] == [10] * 201


def test_search_over_uncentred_vectors_scans_few_rows_and_maintains_recall_on_new_queries(
    spark, caplog
):
    rng = np.random.default_rng(3)
    vectors = (
        1000
        + rng.normal(size=(400, 32)).repeat(50, axis=0)
        + rng.normal(0, 0.3, (20_000, 32))
    ).astype("f4")
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    options = IndexOptions(tuning_queries=50)
    with caplog.at_level("INFO", "saletide.llm.neighbours"):
        neighbours = collect_neighbours(
            nearest_neighbours(vectors_df, queries_df, options=options)
        )
    _, _, scanned_fraction, _ = caplog.records[-1].args
    ground_truth = {
        query_id: np.linalg.norm(vectors - vectors[query_id], axis=1).argsort()[1:11]
        for query_id in neighbours
    }
    assert scanned_fraction < 0.1 and len(neighbours) == 1000
    assert (
        np.mean(
            [
                len(set(ground_truth[query_id]) & set(dict(matches)))
                for query_id, matches in neighbours.items()
            ]
        )
        >= 9
    )
