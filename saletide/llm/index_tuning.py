"""Jointly tune the tables, bits and probes of a cross-polytope index to minimise cost at a target recall.

More tables replicate every vector more often, and more bits or probes replicate every query more often. In return,
each query is compared with fewer candidates. Replication grows linearly with the row count and comparisons grow
quadratically, so larger inputs justify a finer-grained index.
"""

from dataclasses import dataclass, replace
from operator import attrgetter

import numpy as np

from saletide.llm.cross_polytope import CrossPolytopeHash

# Cost of hashing a vector and shuffling it to a bucket, measured in distance computations in a matrix product.
DISTANCES_PER_COPY = 500


@dataclass(frozen=True)
class IndexPlan:
    """An index configuration with its ``probes`` per table, sample metrics, and search ``cost`` in vector copies."""

    hashing: CrossPolytopeHash
    probes: int
    recall: float
    share_met: float
    cost: float


@dataclass(frozen=True)
class Workload:
    """A search's size, a sample of its ``rows``, and sample ``queries`` paired by position with true ``neighbours``."""

    n_rows: int
    n_queries: int
    rows: np.ndarray
    queries: np.ndarray
    neighbours: np.ndarray

    def plan(self, hashing: CrossPolytopeHash, recall: float) -> IndexPlan:
        """Build a plan for the given index, using the fewest probes that reach the target recall."""
        probes, achieved_recall = hashing.probes_for_recall(
            self.queries, self.neighbours, recall
        )
        collisions = hashing.meetings(
            np.unique(self.queries, axis=0), self.rows, probes
        )
        # A sample misses most buckets of a fine-grained index, so use uniform bucket sizes as a lower bound.
        n_distances = (
            self.n_queries
            * self.n_rows
            * max(collisions.mean(), hashing.tables * probes / 2**hashing.bits)
        )
        n_copies = hashing.tables * (self.n_rows + probes * self.n_queries)
        return IndexPlan(
            hashing,
            probes,
            achieved_recall,
            np.mean(collisions > 0),
            n_copies + n_distances / DISTANCES_PER_COPY,
        )

    def cheapest_plan(
        self, initial_hashing: CrossPolytopeHash, recall: float, max_tables: int
    ) -> IndexPlan:
        """Greedily double the tables or add a bit, whichever is cheaper, until neither reduces the cost."""
        if not len(self.queries):
            return IndexPlan(initial_hashing, 1, 1.0, 0.0, 0.0)
        best = self.plan(initial_hashing, recall)
        while True:
            current, candidates = best.hashing, []
            if 2 * current.tables <= min(
                max_tables, best.cost / (self.n_rows + self.n_queries)
            ):
                candidates.append(replace(current, tables=2 * current.tables))
            if 2**current.bits < self.n_rows:
                candidates.append(replace(current, bits=current.bits + 1))
            cheapest = min(
                [best, *(self.plan(hashing, recall) for hashing in candidates)],
                key=attrgetter("cost"),
            )
            if cheapest is best:
                return best
            best = cheapest
