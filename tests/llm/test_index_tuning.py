from dataclasses import replace

import numpy as np
import pytest

from saletide.llm.cross_polytope import CrossPolytopeHash
from saletide.llm.index_tuning import DISTANCES_PER_COPY, Workload

VECTORS = np.random.default_rng(0).normal(size=(20_000, 12))
COARSE_HASH = CrossPolytopeHash(dimension=12, bits=4, tables=2)


def find_exact_neighbour_pairs(query_indices: range) -> tuple[np.ndarray, np.ndarray]:
    nearest = [
        np.linalg.norm(VECTORS - VECTORS[index], axis=1).argsort()[1:11]
        for index in query_indices
    ]
    return VECTORS[query_indices].repeat(10, axis=0), VECTORS[np.concatenate(nearest)]


@pytest.fixture(scope="module")
def workload() -> Workload:
    return Workload(
        len(VECTORS),
        len(VECTORS),
        VECTORS[-500:],
        *find_exact_neighbour_pairs(range(100)),
    )


def test_plan_cost_matches_brute_force_copy_and_collision_counts(workload):
    plan = workload.plan(COARSE_HASH, 0.96)
    row_buckets = [
        set(buckets.ravel()) for buckets in COARSE_HASH.probes(workload.rows, 1)
    ]
    query_buckets = [
        set(buckets.ravel())
        for buckets in COARSE_HASH.probes(VECTORS[:100], plan.probes)
    ]
    collisions = np.array(
        [len(probed & indexed) for probed in query_buckets for indexed in row_buckets]
    )
    assert plan.share_met == pytest.approx(np.mean(collisions > 0))
    n_copies = 2 * 20_000 * (1 + plan.probes)
    n_distances = 20_000**2 * collisions.mean()
    assert plan.cost == pytest.approx(
        n_copies + n_distances / DISTANCES_PER_COPY, rel=0.02
    )


def test_many_queries_select_finer_index_that_maintains_held_out_recall(workload):
    coarse = workload.plan(COARSE_HASH, 0.96)
    tuned = workload.cheapest_plan(COARSE_HASH, 0.96, max_tables=64)
    assert tuned.cost < coarse.cost and tuned.share_met < coarse.share_met
    queries, neighbours = find_exact_neighbour_pairs(range(100, 400))
    collisions = tuned.hashing.probes(queries, tuned.probes) == tuned.hashing.probes(
        neighbours, 1
    )
    assert collisions.any(axis=(1, 2)).mean() >= 0.9


def test_table_count_scales_with_workload_up_to_max_tables(workload):
    assert (
        replace(workload, n_queries=1)
        .cheapest_plan(COARSE_HASH, 0.96, max_tables=64)
        .hashing.tables
        == 2
    )
    large_plan = replace(workload, n_rows=10**7, n_queries=10**7).cheapest_plan(
        COARSE_HASH, 0.96, max_tables=8
    )
    assert (
        2 < large_plan.hashing.tables <= 8
        and large_plan.hashing.bits > 4
        and large_plan.recall >= 0.96
    )


def test_skips_tuning_without_neighbours():
    empty = VECTORS[:0]
    plan = Workload(0, 0, empty, empty, empty).cheapest_plan(
        COARSE_HASH, 0.96, max_tables=64
    )
    assert (plan.hashing, plan.probes) == (COARSE_HASH, 1)
