"""MinHash operations on Arrow batches: shingling, signatures, collision counting and exact Jaccard verification."""

from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from saletide.llm.batches import (
    to_list_array,
    concat_ranges,
    get_bytes_and_offsets,
    find_run_starts,
    splitmix64,
    split_words,
)

# A posting key stores the signature value in this many low bits, and the coordinate index in the high bits.
_VALUE_BITS = 55
_MAX_COORDINATES = 256
_STRIDE = 8
_SHINGLE_BATCH_SIZE = 4096
# Above this many pairs per document, one matrix product over the tile is cheaper than pairwise comparisons.
_MAX_PAIRWISE_COMPARISONS = 8
# A document's role in a tile: in the first or second of two blocks, or in a block that is compared with itself.
FIRST, BOTH, SECOND = 0, 1, 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. ``percent`` is the Jaccard similarity threshold on word shingles.

    Signatures have ``coordinates`` values. ``miss_rate`` is the probability that a pair exactly at the threshold has
    too few collisions to become a candidate; it falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 128
    miss_rate: float = 1e-6
    seed: int = 42

    def __post_init__(self):
        if self.coordinates > _MAX_COORDINATES or self.min_matches < 1:
            raise ValueError(
                f"Coordinates have to be enough for the miss rate, and at most {_MAX_COORDINATES}"
            )

    @property
    def min_matches(self) -> int:
        """The minimum collision count for a candidate pair, from the binomial distribution at the threshold."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_rate for probability in cdf)


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    vocabulary, codes, text_indices = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero-pad each text so that one with too few words still produces a single shingle.
    padded = np.zeros(len(codes) + width * len(texts), np.uint64)
    padded[np.arange(len(codes)) + width * text_indices] = word_hashes[codes]
    n_words = np.bincount(text_indices, minlength=len(texts))
    counts = np.maximum(n_words - width + 1, n_words > 0)
    starts = concat_ranges(np.cumsum(n_words + width) - n_words - width, counts)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        shingles = splitmix64(shingles + padded[starts + offset])
    sorted_shingles = map(np.sort, np.split(shingles, np.cumsum(counts)[:-1]))
    return [values[find_run_starts(values)] for values in sorted_shingles]


def sketch(batch: pa.RecordBatch, rule: SimilarityConfig) -> pa.RecordBatch:
    """Replace ``text`` with its shingle set's size, digest and MinHash signature (one posting key per coordinate)."""
    shingle_sets = _shingle_sets(batch["text"], rule.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    values = np.concatenate(shingle_sets)
    set_starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    multipliers = (
        np.random.default_rng(rule.seed).integers(
            2**64, size=rule.coordinates, dtype=np.uint64
        )
        | 1
    )
    min_hashes = np.stack(
        [
            np.minimum.reduceat(values * multiplier, set_starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    keys = (
        min_hashes.view(np.int64) & ((1 << _VALUE_BITS) - 1)
        | np.arange(rule.coordinates) << _VALUE_BITS
    )
    return (
        batch.drop_columns("text")
        .append_column("n_shingles", pa.array(sizes))
        .append_column(
            "digest",
            pa.array([xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]),
        )
        .append_column(
            "signature", to_list_array(keys.ravel(), (sizes > 0) * rule.coordinates)
        )
    )


def with_shingles(batch: pa.RecordBatch, rule: SimilarityConfig) -> pa.RecordBatch:
    """Replace ``text`` with its full set of ``shingles``, packed as bytes."""
    packed = [
        shingles.tobytes()
        for shingles in _shingle_sets(batch["text"], rule.shingle_words)
    ]
    return batch.drop_columns("text").append_column("shingles", pa.array(packed))


def list_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Explode ``text``, which holds a packed shingle set, into one row per ``shingle``."""
    data, offsets = get_bytes_and_offsets(batch["text"])
    row_indices = np.arange(len(batch)).repeat(np.diff(offsets) // 8)
    return (
        batch.drop_columns("text")
        .take(row_indices)
        .append_column("shingle", pa.array(data.view(np.int64)))
    )


def _tile_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each tile's pairs, excluding pairs that share a component or are both ``aloof``."""
    role = batch["role"].to_numpy()
    component = batch["component"].to_numpy()
    rows = np.arange(len(batch))
    starts = find_run_starts(batch["tile"].to_numpy())
    sizes = np.diff(starts, append=len(batch))
    first_block_end = np.repeat(starts + np.add.reduceat(role == FIRST, starts), sizes)
    first_partner = np.maximum(rows + 1, first_block_end)
    n_partners = np.where(
        role == SECOND, 0, np.repeat(starts + sizes, sizes) - first_partner
    )
    left = np.repeat(rows, n_partners)
    right = concat_ranges(first_partner, n_partners)
    is_prunable = batch["aloof"].to_numpy(zero_copy_only=False)
    needs_comparison = (component[left] != component[right]) & ~(
        is_prunable[left] & is_prunable[right]
    )
    return left[needs_comparison], right[needs_comparison]


def count_collisions(batch: pa.RecordBatch, rule: SimilarityConfig) -> pa.RecordBatch:
    """Return the documents in each posting-list tile that have enough collisions with another, and their ``partners``.

    Signatures are compared one stride of coordinates at a time. A pair is pruned as soon as it has too many
    mismatches, or is found to share a posting list at a lower coordinate, where it is handled instead.
    """
    keys = batch["keys"].flatten().to_numpy()
    n_keys = pc.list_value_length(batch["keys"]).to_numpy()
    rows = np.arange(len(batch))
    cells = np.repeat(rows, n_keys), keys >> _VALUE_BITS
    # Keys unique to one document are omitted from the batch; fill them with a per-row sentinel that cannot collide.
    signature = np.repeat(~rows[:, None], rule.coordinates, axis=1)
    signature[cells] = keys
    indexed = np.zeros(signature.shape, bool)
    indexed[cells] = concat_ranges(rule.min_matches - n_keys, n_keys) <= 0
    indexed_earlier = indexed & (
        np.arange(rule.coordinates)
        < batch["posting"].to_numpy()[:, None] >> _VALUE_BITS
    )

    left, right = _tile_pairs(batch)
    mismatches = np.zeros(len(left), np.int64)
    for start in range(0, rule.coordinates, _STRIDE):
        stride = slice(start, start + _STRIDE)
        collisions = signature[left, stride] == signature[right, stride]
        is_duplicate_pair = (
            collisions & indexed_earlier[left, stride] & indexed[right, stride]
        ).any(axis=1)
        mismatches += (~collisions).sum(axis=1)
        is_candidate = ~is_duplicate_pair & (
            mismatches <= rule.coordinates - rule.min_matches
        )
        left = left[is_candidate]
        right = right[is_candidate]
        mismatches = mismatches[is_candidate]

    partners = to_list_array(
        batch["node"].to_numpy()[right], np.bincount(left, minlength=len(batch))
    )
    return (
        batch.select(["tile", "node", "component"])
        .append_column("partners", partners)
        .take(np.union1d(left, right))
    )


def _meets_jaccard_threshold(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    if 100 * min(len(left), len(right)) < percent * max(len(left), len(right)):
        return False
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * overlap >= percent * (len(left) + len(right) - overlap)


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return pairwise intersection sizes from an incidence matrix product. Only off-diagonal entries are valid."""
    values = np.concatenate(sets)
    order = values.argsort()
    doc_freqs = np.diff(find_run_starts(values[order]), append=len(values))
    set_indices = np.arange(len(sets)).repeat(list(map(len, sets)))[order][
        (doc_freqs > 1).repeat(doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = np.append(0, doc_freqs.cumsum())
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(doc_freqs), _SHINGLE_BATCH_SIZE):
        counts = doc_freqs[start : start + _SHINGLE_BATCH_SIZE]
        incidence = np.zeros((len(counts), len(sets)), np.float32)
        incidence[
            np.arange(len(counts)).repeat(counts),
            set_indices[offsets[start] : offsets[start + len(counts)]],
        ] = 1
        overlaps += (incidence.T @ incidence).astype(np.int64)
    return overlaps


def _prune_candidate_partners(
    tile: pa.RecordBatch, shingles: dict[int, np.ndarray], percent: int
) -> pa.ListArray:
    """Return a tile's ``partners``. If there are many, first filter out dissimilar ones with one matrix product."""
    nodes = tile["node"].to_pylist()
    partners = tile["partners"].flatten()
    if len(partners) <= _MAX_PAIRWISE_COMPARISONS * len(nodes):
        return tile["partners"]
    tile_shingles = [shingles[node] for node in nodes]
    left = np.arange(len(nodes)).repeat(tile["partners"].value_lengths())
    right = pc.index_in(partners, tile["node"]).to_numpy()
    sizes = np.array(list(map(len, tile_shingles)))
    overlaps = _intersection_sizes(tile_shingles)[left, right]
    is_similar = 100 * overlaps >= percent * (sizes[left] + sizes[right] - overlaps)
    return to_list_array(
        partners.to_numpy()[is_similar],
        np.bincount(left[is_similar], minlength=len(nodes)),
    )


def confirm_links(batch: pa.RecordBatch, rule: SimilarityConfig) -> pa.RecordBatch:
    """Verify candidate pairs by exact Jaccard similarity and return edges that merge the matching pairs' components.

    Union-find skips pairs that are already connected, so there are fewer edges than documents.
    """
    nodes = batch["node"].to_pylist()
    shingles = {
        node: np.frombuffer(packed.as_buffer(), np.uint64)
        for node, packed in zip(nodes, batch["shingles"])
    }
    component = dict(zip(nodes, batch["component"].to_pylist()))
    parent = {}

    def find_root(label: int) -> int:
        while label in parent:
            parent[label] = parent.get(parent[label], parent[label])
            label = parent[label]
        return label

    tiles = (
        batch[start:end]
        for start, end in pairwise(
            [*find_run_starts(batch["tile"].to_numpy()), len(batch)]
        )
    )
    candidates = (
        ids
        for tile in tiles
        for ids in _prune_candidate_partners(tile, shingles, rule.percent).to_pylist()
    )
    for node, partners in zip(nodes, candidates):
        for partner in partners:
            low, high = sorted(
                (find_root(component[node]), find_root(component[partner]))
            )
            if low != high and _meets_jaccard_threshold(
                shingles[node], shingles[partner], rule.percent
            ):
                parent[high] = low
    edges = {"node": list(parent), "parent": [find_root(label) for label in parent]}
    return pa.record_batch(edges, schema=pa.schema(dict.fromkeys(edges, pa.int64())))
