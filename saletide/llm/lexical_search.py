"""BM25 lexical search: the top-k documents per query, scored in integer arithmetic for deterministic results.

Queries are processed in size-bounded batches. For each batch, one pass over the texts builds postings for the query
terms, an aggregation computes the corpus statistics, and each task then searches its own documents using
``presence_masks``. Only each task's top-k results per query are shuffled, never texts or postings, so a term that
occurs in every document costs no more than its postings.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saletide.llm.batches import (
    balanced_slices,
    get_column_type,
    to_list_array,
    map_texts,
    get_bytes_and_offsets,
    split_words,
)
from saletide.llm.documents import text_or_empty
from saletide.llm.presence_masks import InvertedIndexBlock, TopKDocuments
from saletide.operators.ranking import top_per_key
from saletide.workspace import materialize, temporary_table

QUERY_BATCH_BYTES = 2 << 20
BLOCK_DOCUMENTS = 4096

_BLOCK_POSTINGS = 1 << 21
# Memory budget for computing a query's masks, which takes one byte per query term per document in a block.
_MASK_BYTES = 1 << 25
# Fixed overhead added to each query's text size, so that the number of queries per batch is also bounded.
_BYTES_PER_QUERY = 64
# Byte translation table: lowercases A-Z and maps non-alphanumeric ASCII to a space.
_TERM_BYTE_TABLE = np.array(
    [
        byte if byte > 127 or chr(byte).isalnum() else 32
        for byte in bytes(range(256)).lower()
    ],
    "u1",
)
_POSTINGS_SCHEMA = "doc_id long, length long, terms array<int>, frequencies array<int>"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring. ``saturation`` is k1 in tenths, and ``length_percent`` is b in hundredths."""

    saturation: int = 8
    length_percent: int = 75

    def __post_init__(self):
        if self.saturation < 0 or not 0 <= self.length_percent <= 100:
            raise ValueError(
                f"Need a saturation >= 0 and a length_percent in 0..100: {self}"
            )

    @staticmethod
    def weights(doc_frequencies: np.ndarray, n_documents: int) -> np.ndarray:
        """Return the inverse document frequency (IDF) of each term, in thousandths."""
        return np.floor(
            1000 * np.log((2 * n_documents + 2) / (2 * doc_frequencies + 1))
        ).astype(np.int64)

    def damping(self, lengths: list[int], n_documents: int, n_terms: int) -> np.ndarray:
        """Return each document's length normalization, ``k1 * (1 - b + b * length / avg_length)``, in thousandths."""
        # Use Python integers because the product overflows 64 bits for a long document in a very large corpus.
        relative_lengths = np.array(
            [
                self.length_percent * length * n_documents // n_terms
                for length in lengths
            ],
            np.int64,
        )
        return self.saturation * (100 - self.length_percent + relative_lengths)

    @staticmethod
    def impacts(frequencies: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        return 1_000_000_000 * frequencies // (1000 * frequencies + damping)


def _split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts, returning the distinct terms and each token's term index and text index."""
    data, offsets = get_bytes_and_offsets(texts)
    normalized = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(_TERM_BYTE_TABLE[data])
    )
    return split_words(normalized)


def _count_term_frequencies(
    text_indices: np.ndarray, terms: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms and their frequencies, grouped by text, and the distinct term count per text."""
    pairs, counts = np.unique(
        text_indices.astype(np.int64) << 32 | terms, return_counts=True
    )
    return (
        pairs.astype(np.int32),
        counts.astype(np.int32),
        np.bincount(pairs >> 32, minlength=n_texts),
    )


class _QueryBatch:
    """A tokenized query batch: its ``vocabulary``, and each query's distinct ``terms`` and counts (``repeats``)."""

    def __init__(self, batch: pa.Table):
        self.ids = batch["query_id"].combine_chunks()
        self.vocabulary, terms, query_indices = _split_terms(
            batch["text"].combine_chunks()
        )
        self.terms, self.repeats, sizes = _count_term_frequencies(
            query_indices, terms, len(batch)
        )
        self.spans = [
            slice(end - size, end)
            for size, end in zip(sizes.tolist(), np.cumsum(sizes).tolist())
        ]


def _iter_query_batches(
    queries: DataFrame, id_column: str, max_bytes: int
) -> Iterator[_QueryBatch]:
    """Collect the queries to the driver in batches that exceed ``max_bytes`` by at most one query."""
    texts = queries.select(
        F.col(id_column).alias("query_id"), text_or_empty().alias("text")
    )
    merged = texts.groupBy("query_id").agg(
        F.array_join(F.collect_set("text"), " ").alias("text")
    )
    query_bytes = F.octet_length("text") + _BYTES_PER_QUERY
    n_buckets = F.ceil(merged.agg(F.sum(query_bytes)).scalar() / max_bytes)
    bucketed = merged.withColumn("lane", F.pmod(F.xxhash64("query_id"), n_buckets))
    byte_offset = (
        F.sum(query_bytes).over(Window.partitionBy("lane").orderBy("query_id"))
        - query_bytes
    )
    with temporary_table(
        bucketed.withColumn("part", F.floor(byte_offset / max_bytes))
    ) as batched:
        for bucket, part in batched.select("lane", "part").distinct().collect():
            yield _QueryBatch(
                batched.filter(
                    (F.col("lane") == bucket) & (F.col("part") == part)
                ).toArrow()
            )


def _build_postings(batch: pa.RecordBatch, vocabulary: pa.Array) -> pa.RecordBatch:
    """Return the token count (``length``), in-vocabulary terms and term frequencies of each document with tokens."""
    distinct_terms, term_indices, doc_indices = _split_terms(batch["text"])
    vocab_ids = (
        pc.index_in(distinct_terms, vocabulary).fill_null(-1).to_numpy()[term_indices]
    )
    terms, frequencies, sizes = _count_term_frequencies(
        doc_indices[vocab_ids >= 0], vocab_ids[vocab_ids >= 0], len(batch)
    )
    lengths = np.bincount(doc_indices, minlength=len(batch))
    columns = {
        "length": lengths,
        "terms": to_list_array(terms, sizes),
        "frequencies": to_list_array(frequencies, sizes),
    }
    return pa.record_batch({"doc_id": batch["doc_id"], **columns}).filter(lengths > 0)


@dataclass(frozen=True)
class _SearchContext:
    """Broadcast state that a task needs to rank its documents for a batch of queries."""

    queries: _QueryBatch
    term_weights: np.ndarray
    n_documents: int
    n_terms: int
    scoring: Bm25
    count: int

    def _block(self, rows: pa.RecordBatch) -> InvertedIndexBlock:
        ids = np.column_stack((rows["doc_id"].is_null(), rows["doc_id"].fill_null(0)))
        doc_indices = np.arange(len(rows)).repeat(rows["terms"].value_lengths())
        damping = self.scoring.damping(
            rows["length"].to_pylist(), self.n_documents, self.n_terms
        )
        impacts = self.scoring.impacts(
            rows["frequencies"].flatten().to_numpy().astype(np.int64),
            damping[doc_indices],
        )
        return InvertedIndexBlock(
            ids, doc_indices, rows["terms"].flatten().to_numpy(), impacts
        )

    def best_of(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the top-k documents per query. Results from earlier blocks raise the score threshold for later ones.

        The block size is reduced for very long queries so that their masks fit in memory.
        """
        queries = self.queries
        weights = self.term_weights[queries.terms] * queries.repeats
        top_k_per_query = [TopKDocuments(self.count) for _ in queries.spans]
        max_query_terms = max(span.stop - span.start for span in queries.spans)
        block_documents = min(BLOCK_DOCUMENTS, max(1, _MASK_BYTES // max_query_terms))
        for batch in batches:
            sizes = np.maximum(
                batch["terms"].value_lengths(), _BLOCK_POSTINGS // block_documents
            )
            for block_slice in balanced_slices(sizes, _BLOCK_POSTINGS):
                block = self._block(batch[block_slice])
                for span, top_k in zip(queries.spans, top_k_per_query):
                    block.search(queries.terms[span], weights[span], top_k)
        is_null, ids = np.concatenate([top_k.ids for top_k in top_k_per_query]).T
        query_indices = np.arange(len(top_k_per_query)).repeat(
            [len(top_k.scores) for top_k in top_k_per_query]
        )
        yield pa.record_batch(
            {
                "query_id": queries.ids.take(query_indices),
                "doc_id": pa.array(ids, mask=is_null > 0),
                "score": np.concatenate([top_k.scores for top_k in top_k_per_query]),
            }
        )


def _rank_batch(
    texts: DataFrame, queries: _QueryBatch, scoring: Bm25, count: int, schema: str
) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    vocabulary_bc = sc.broadcast(queries.vocabulary)
    with temporary_table(
        map_texts(
            texts,
            lambda batch: _build_postings(batch, vocabulary_bc.value),
            _POSTINGS_SCHEMA,
        )
    ) as index:
        n_documents, n_terms = index.agg(F.count("*"), F.sum("length")).first()
        term_counts = (
            index.select(F.explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
        )
        doc_frequencies = np.zeros(len(queries.vocabulary), np.int64)
        doc_frequencies[term_counts["term"].to_numpy()] = term_counts[
            "count"
        ].to_numpy()
        weights = scoring.weights(doc_frequencies, n_documents)
        search_bc = sc.broadcast(
            _SearchContext(queries, weights, n_documents, n_terms, scoring, count)
        )
        candidates = index.filter(F.size("terms") > 0).mapInArrow(
            lambda batches: search_bc.value.best_of(batches), schema
        )
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        ranked = materialize(
            top_per_key(candidates, ["query_id"], order, count, "rank")
        )
    vocabulary_bc.destroy()
    search_bc.destroy()
    return ranked


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    id_column: str = "query_id",
    count: int = 10,
    scoring: Bm25 = Bm25(),
    batch_bytes: int = QUERY_BATCH_BYTES,
) -> DataFrame:
    """Return the top ``count`` documents with a positive BM25 score for each query.

    The output columns are ``id_column``, ``rank``, ``doc_id`` and ``score``. Terms are runs of ASCII letters, digits
    and non-ASCII characters in ``text``, with A-Z lowercased. A term repeated in a query counts once per occurrence.
    Results are exact regardless of ``batch_bytes``, the amount of query text broadcast to the executors at a time.
    Ties are broken by ascending integer ``doc_id``, nulls last.

    Null and empty texts have no terms: such queries return no results, and such documents are excluded from the
    corpus statistics. ``docs`` is not deduplicated, so a duplicate row can be returned twice. Query rows with the same
    id (including null) are merged into one query, with duplicate texts counted once. Other columns are ignored. The
    result is empty if either input is empty.
    """
    if count < 1:
        raise ValueError("At least one document has to be asked for")
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = f"query_id {get_column_type(queries, id_column)}, doc_id long, score long"
    batches = _iter_query_batches(queries, id_column, batch_bytes)
    ranked = [
        _rank_batch(texts, batch, scoring, count, schema)
        for batch in batches
        if len(batch.vocabulary)
    ]
    empty_df = docs.sparkSession.createDataFrame([], f"{schema}, rank int")
    results = reduce(DataFrame.unionByName, ranked or [empty_df])
    return results.select(F.col("query_id").alias(id_column), "rank", "doc_id", "score")
