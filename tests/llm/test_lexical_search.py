import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from saletide.llm import lexical_search
from saletide.llm.jobs import BEST_DOCUMENTS_PER_ITEM_SQL, best_documents_per_item
from saletide.llm.lexical_search import BLOCK_DOCUMENTS, Bm25, rank_documents
from saletide.llm.presence_masks import InvertedIndexBlock, TopKDocuments
from tests.compare import assert_tables_equal, run_query
from tests.llm.corpora import make_documents, make_df, generate_words

QUERIES_SCHEMA = pa.schema({"query_id": pa.string(), "text": pa.string()})


def count_terms(text: str | None) -> Counter:
    return Counter(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    )


def brute_force_rankings(docs, queries, top_k=10) -> Counter:
    doc_stats = [
        (doc_id, doc_terms, doc_terms.total())
        for doc_id, text in docs
        if (doc_terms := count_terms(text))
    ]
    n_docs = len(doc_stats)
    total_length = sum(length for *_, length in doc_stats)
    doc_freq = Counter(term for _, doc_terms, _ in doc_stats for term in doc_terms)

    def score(query_terms: Counter, doc_terms: Counter, length: int) -> int:
        length_norm = 8 * (25 + 75 * length * n_docs // total_length)
        return sum(
            query_terms[term]
            * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * doc_terms[term] // (1000 * doc_terms[term] + length_norm))
            for term in query_terms.keys() & doc_terms.keys()
        )

    results = Counter()
    for query_id, text in queries:
        query_terms = count_terms(text)
        scored = [
            (doc_id, value)
            for doc_id, *stats in doc_stats
            if (value := score(query_terms, *stats))
        ]
        scored.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0] or 0))
        results.update(
            (query_id, rank, *pair) for rank, pair in enumerate(scored[:top_k], 1)
        )
    return results


def collect_rankings(docs_df, queries, **options) -> Counter:
    return Counter(
        map(
            tuple,
            rank_documents(
                docs_df,
                make_df(docs_df.sparkSession, queries, QUERIES_SCHEMA),
                **options,
            ).collect(),
        )
    )


@pytest.mark.parametrize("batch_bytes", [1 << 20, 1500])
def test_rankings_match_brute_force_across_blocks_duplicates_and_query_batches(
    spark, batch_bytes
):
    rng = random.Random(0)
    vocabulary = generate_words(rng, 400)

    def sample_text(length: int) -> str:
        return " ".join(
            rng.choices(vocabulary, [1 / rank for rank in range(1, 401)], k=length)
        )

    ids = rng.sample(range(-(10**15), 10**15), 3 * BLOCK_DOCUMENTS)
    duplicate_text = sample_text(12)
    docs = [
        (doc_id, duplicate_text if doc_id % 3 == 0 else sample_text(rng.randint(1, 30)))
        for doc_id in ids
    ] + [(7, sample_text(100_000))]
    queries = [(f"q{n}", sample_text(rng.randint(1, 20))) for n in range(8)] + [
        ("copied", duplicate_text),
        ("long", sample_text(300)),
    ]
    assert collect_rankings(
        make_documents(spark, docs).coalesce(2), queries, batch_bytes=batch_bytes
    ) == brute_force_rankings(docs, queries)


def test_handles_edge_case_rows(spark):
    docs = [
        (1, "Éclair_ÉCLAIR\x00a1"),
        (2, "éclair — A1"),
        (2, "éclair — A1"),
        (None, "éclair — a1"),
        (3, None),
    ]
    docs += [(4, ""), (5, "?!"), (6, "other\xa0words"), (7, "words")]
    queries = [
        ("a", "Éclair"),
        ("b", "a1 A1 éclair"),
        (None, "words"),
        ("c", None),
        ("d", "…"),
        ("e", "unknown"),
    ]
    conflicting_df = make_documents(spark, docs).withColumns(
        dict.fromkeys(("score", "rank", "query_id", "terms"), F.lit("x"))
    )
    duplicate_id_queries = [("b", "a1 A1 éclair"), (None, "—")]
    merged_queries = [
        (query_id, "words —" if query_id is None else text)
        for query_id, text in queries
    ]
    assert collect_rankings(
        conflicting_df, queries + duplicate_id_queries, count=3
    ) == brute_force_rankings(docs, merged_queries, 3)


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    assert (
        collect_rankings(
            make_documents(spark, [(n, "same") for n in range(600)]), [("q", "same")]
        )
        == {}
    )


@pytest.mark.parametrize(
    ("docs", "queries"),
    [([], [("q", "a")]), ([(1, "a")], []), ([(1, None)], [("q", "a")])],
)
def test_empty_input_returns_no_rows(spark, docs, queries):
    assert collect_rankings(make_documents(spark, docs), queries) == {}


def test_prunes_masks_that_cannot_reach_top_k():
    has_term = np.random.default_rng(0).random((4000, 12)) < 0.3
    doc_indices, terms = np.nonzero(has_term)
    impacts = np.random.default_rng(1).integers(90, 101, len(terms))
    weights = np.arange(1, 13)
    top_docs = TopKDocuments(10)
    ids = np.column_stack((np.zeros(4000, int), np.arange(4000)))
    n_scored = InvertedIndexBlock(ids, doc_indices, terms, impacts).search(
        np.arange(12), weights, top_docs
    )
    assert (
        top_docs.scores.tolist()
        == sorted(np.bincount(doc_indices, weights[terms] * impacts), reverse=True)[:10]
    )
    assert n_scored < 100


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 10), st.integers(0, 3), min_size=1),
        min_size=1,
        max_size=40,
    ),
    st.lists(st.integers(0, 2), min_size=11, max_size=11),
    st.integers(1, 5),
    st.integers(1, 20),
)
def test_early_termination_preserves_tie_breaking_for_any_block_size(
    impacts, weights, top_k, block_size
):
    top_docs = TopKDocuments(top_k)
    ids = np.array([(0, -index) for index in range(len(impacts))])
    for start in range(0, len(impacts), block_size):
        block = slice(start, start + block_size)
        postings = np.array(
            [
                (doc_index, *posting)
                for doc_index, doc_impacts in enumerate(impacts[block])
                for posting in doc_impacts.items()
            ]
        )
        InvertedIndexBlock(ids[block], *postings.T).search(
            np.arange(11), np.array(weights), top_docs
        )
    scores = [
        sum(weights[term] * impact for term, impact in doc_impacts.items())
        for doc_impacts in impacts
    ]
    expected = sorted((-score, -index) for index, score in enumerate(scores) if score)[
        :top_k
    ]
    assert list(zip(-top_docs.scores, top_docs.ids[:, 1])) == expected


def test_very_long_query_returns_exact_results_in_bounded_memory():
    docs = [
        (n, " ".join(f"w{n}x{position}" for position in range(10 + n % 41)))
        for n in range(BLOCK_DOCUMENTS)
    ]
    ids, texts = zip(*docs)
    long_query = " ".join(texts)
    queries = lexical_search._QueryBatch(
        pa.table({"query_id": ["book"], "text": [long_query]})
    )
    postings = lexical_search._build_postings(
        pa.record_batch({"doc_id": ids, "text": texts}), queries.vocabulary
    )
    n_terms = len(queries.vocabulary)
    context = lexical_search._SearchContext(
        queries,
        Bm25.weights(np.ones(n_terms), len(docs)),
        len(docs),
        n_terms,
        Bm25(),
        10,
    )
    tracemalloc.start()
    try:
        (top_docs,) = context.best_of([postings])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    actual = [
        ("book", rank, row["doc_id"], row["score"])
        for rank, row in enumerate(top_docs.to_pylist(), 1)
    ]
    assert Counter(actual) == brute_force_rankings(docs, [("book", long_query)])
    assert peak_bytes < 200 << 20


def test_length_normalisation_does_not_overflow_on_large_inputs():
    assert Bm25().damping([10**8], 10**11, 10**14).tolist() == [8 * (25 + 75 * 10**5)]


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_query(corpus_dir, BEST_DOCUMENTS_PER_ITEM_SQL)
    assert_tables_equal(best_documents_per_item(spark, corpus_dir).toArrow(), expected)
