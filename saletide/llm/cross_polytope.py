"""Cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015) with multiprobe sequences."""

from dataclasses import dataclass

import numpy as np

_HADAMARD_PASSES = 3
_CANDIDATE_BATCH_SIZE = 1 << 20


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column. The row count must be a power of two."""
    dimension, n_vectors = columns.shape
    for level in range(dimension.bit_length() - 1):
        halves = columns.reshape(dimension >> level + 1, 2, n_vectors << level)
        columns = np.stack(
            (halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]), axis=1
        )
    return columns.reshape(dimension, n_vectors) * dimension**-0.5


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH with ``tables`` independent hash tables, each partitioning the unit sphere into ``2 ** bits`` buckets.

    Each hash function rotates a vector with random sign flips and Hadamard transforms, then returns the nearest
    signed axis. A table concatenates enough hashes to fill its bits; the last may use only a subset of the axes.
    Vectors are centred on ``centre`` first, since data far from the origin would otherwise fall into one bucket.
    """

    dimension: int
    bits: int
    tables: int
    seed: int = 42
    centre: tuple[float, ...] | float = 0.0

    @property
    def _width(self) -> int:
        return 1 << (self.dimension - 1).bit_length()

    def _table_probes(
        self, unit_vectors: np.ndarray, table: int, n_probes: int
    ) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table])
        n = unit_vectors.shape[1]
        buckets = np.full((n, 1), table)
        costs = np.zeros((n, 1), np.float32)
        for remaining_bits in range(self.bits, 0, -self._width.bit_length()):
            rotated = unit_vectors
            for signs in rng.choice(
                np.float32([-1, 1]), (_HADAMARD_PASSES, self._width, 1)
            ):
                rotated = hadamard_transform(rotated * signs)
            projections = rotated[: 1 << remaining_bits - 1].T
            similarities = np.concatenate((projections, -projections), axis=1)
            vertex_costs = (similarities.max(axis=1, keepdims=True) - similarities) ** 2
            costs = (costs[:, :, None] + vertex_costs[:, None, :]).reshape(n, -1)
            best = (
                costs.argmin(axis=1)[:, None]
                if n_probes == 1
                else costs.argsort(axis=1, kind="stable")[:, :n_probes]
            )
            prefix_index, vertex = np.divmod(best, similarities.shape[1])
            buckets = (
                np.take_along_axis(buckets, prefix_index, axis=1)
                * similarities.shape[1]
                + vertex
            )
            costs = np.take_along_axis(costs, best, axis=1)
        return buckets

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` buckets per table most likely to contain each vector's neighbours.

        The vector's own bucket comes first. Bucket IDs are unique across tables.
        """
        centred = vectors / 2 - np.divide(self.centre, 2)
        # A vector equal to the centre has no direction, so assign an arbitrary one.
        centred[~centred.any(axis=1), 0] = 1
        scaled = centred / np.abs(centred).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self._width, len(vectors)), np.float32)
        unit_vectors[: self.dimension] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        batch_size = max(1, _CANDIDATE_BATCH_SIZE // (2 * self._width * n_probes))
        batches = (
            unit_vectors[:, start : start + batch_size]
            for start in range(0, len(vectors), batch_size)
        )
        return np.concatenate(
            [
                np.stack(
                    [
                        self._table_probes(batch, table, n_probes)
                        for table in range(self.tables)
                    ],
                    1,
                )
                for batch in batches
            ]
        )

    def probes_for_recall(
        self, queries: np.ndarray, neighbours: np.ndarray, recall: float
    ) -> tuple[int, float]:
        """Return the fewest probes per table that reach ``recall`` on (query, neighbour) pairs, and the actual recall."""
        unique_queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
        neighbour_buckets = self.probes(neighbours, 1)
        n_probes = 1
        while True:
            probed_buckets = self.probes(unique_queries, n_probes)
            collisions = np.array(
                [
                    (probed_buckets[i] == buckets).any(axis=0)
                    for i, buckets in zip(query_indices, neighbour_buckets)
                ]
            )
            recalls = np.logical_or.accumulate(collisions, axis=1).mean(axis=0)
            if recalls[-1] >= recall:
                probe_index = int(np.argmax(recalls >= recall))
                return probe_index + 1, float(recalls[probe_index])
            n_probes *= 2

    def meetings(
        self, queries: np.ndarray, rows: np.ndarray, n_probes: int
    ) -> np.ndarray:
        """Count the tables in which each (query, row) pair collides, using ``n_probes`` probes per table."""
        row_buckets = self.probes(rows, 1)[:, :, 0]
        return np.array(
            [
                np.isin(row_buckets, probed_buckets).sum(axis=1)
                for probed_buckets in self.probes(queries, n_probes)
            ]
        )
