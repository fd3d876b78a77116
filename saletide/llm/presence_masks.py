"""Exact top-k search within a block of documents, grouping documents by the set of query terms they contain.

That set, the presence mask, gives an upper bound on the score of every document in the group. Masks are evaluated in
descending order of bound, and the search terminates at the first mask whose bound is below the top-k threshold.
"""

import numpy as np

from saletide.llm.batches import find_run_starts


class TopKDocuments:
    """Running top-k documents for a query, ordered by descending score, then ascending id, with null ids last."""

    def __init__(self, count: int):
        self.count, self.threshold = count, 1
        self.scores = np.empty(0, np.int64)
        self.ids = np.empty((0, 2), np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge scored documents into the top k. Each id is an ``(is_null, value)`` pair."""
        meets_threshold = scores >= self.threshold
        if not meets_threshold.any():
            return
        scores = np.concatenate((self.scores, scores[meets_threshold]))
        ids = np.concatenate((self.ids, ids[meets_threshold]))
        top_indices = np.lexsort((ids[:, 1], ids[:, 0], -scores))[: self.count]
        self.scores, self.ids = scores[top_indices], ids[top_indices]
        if len(top_indices) == self.count:
            # The threshold is inclusive because a document with an equal score can win the tie-break on id.
            self.threshold = self.scores[-1]


class InvertedIndexBlock:
    """Inverted index over a block of documents, storing a document bitmap and impact scores for each term."""

    def __init__(
        self,
        ids: np.ndarray,
        doc_indices: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
    ):
        """Build the index from one or more postings, each a document's index in ``ids``, a term and its impact."""
        keys = terms.astype(np.int64) * len(ids) + doc_indices
        sort_order = np.argsort(keys)
        self.ids = ids
        self.keys = keys[sort_order]
        self.impacts = impacts[sort_order]
        terms = terms[sort_order]
        doc_indices = doc_indices[sort_order]
        starts = find_run_starts(terms)
        self.terms, self.max_impacts = terms[starts].astype(
            np.int64
        ), np.maximum.reduceat(self.impacts, starts)
        self.bitmaps = np.zeros((len(starts), (len(ids) + 7) // 8), np.uint8)
        rows = np.arange(len(starts)).repeat(np.diff(starts, append=len(terms)))
        np.bitwise_or.at(
            self.bitmaps,
            (rows, doc_indices >> 3),
            (128 >> (doc_indices & 7)).astype(np.uint8),
        )

    def _candidates(
        self, rows: np.ndarray, term_bounds: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return the documents that contain an essential term, as in MaxScore.

        The non-essential terms are those with the lowest upper bounds, which together stay below the threshold.
        """
        sort_order = np.argsort(term_bounds)
        essential_rows = rows[
            sort_order[np.cumsum(term_bounds[sort_order]) >= threshold]
        ]
        return np.flatnonzero(
            np.unpackbits(np.bitwise_or.reduce(self.bitmaps[essential_rows]))
        )

    def _scores(
        self,
        rows: np.ndarray,
        weights: np.ndarray,
        doc_indices: np.ndarray,
        presence: np.ndarray,
    ) -> np.ndarray:
        doc_pos, term_pos = np.nonzero(presence)
        postings = self.keys.searchsorted(
            self.terms[rows[term_pos]] * len(self.ids) + doc_indices[doc_pos]
        )
        return np.add.reduceat(
            weights[term_pos] * self.impacts[postings], find_run_starts(doc_pos)
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, top_k: TopKDocuments
    ) -> int:
        """Update ``top_k`` with all qualifying documents and return the number of documents scored.

        A document's score is the sum of weight times impact over the distinct ``terms`` it contains.
        """
        rows = self.terms.searchsorted(terms).clip(max=len(self.terms) - 1)
        is_active = (self.terms[rows] == terms) & (weights > 0)
        rows = rows[is_active]
        weights = weights[is_active]
        term_bounds = weights * self.max_impacts[rows]
        candidates = self._candidates(rows, term_bounds, top_k.threshold)
        if not len(candidates):
            return 0

        # Transpose the term bitmaps to get each document's presence mask.
        presence = np.ascontiguousarray(
            np.unpackbits(self.bitmaps[rows], axis=1).take(candidates, axis=1).T
        )
        masks = np.packbits(presence, axis=1)
        _, first_indices, mask_ids = np.unique(
            masks.view(f"S{masks.shape[1]}")[:, 0], True, True
        )
        mask_bounds = np.einsum("mt,t->m", presence[first_indices], term_bounds)
        mask_order = np.argsort(-mask_bounds)
        mask_ranks = np.argsort(mask_order)[mask_ids]
        doc_bounds = mask_bounds[mask_ids]

        batch_start, n_scored = 0, 0
        while (
            batch_start < len(mask_bounds)
            and mask_bounds[mask_order[batch_start]] >= top_k.threshold
        ):
            # Grow the batch of masks geometrically: this needs few iterations and scores at most twice as many masks.
            batch_end = 2 * batch_start + top_k.count
            selected = np.flatnonzero(
                (mask_ranks >= batch_start)
                & (mask_ranks < batch_end)
                & (doc_bounds >= top_k.threshold)
            )
            doc_indices = candidates[selected]
            top_k.offer(
                self._scores(rows, weights, doc_indices, presence[selected]),
                self.ids[doc_indices],
            )
            batch_start = batch_end
            n_scored = n_scored + len(selected)
        return n_scored
