import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from saletide.llm.repeated_passages import remove_repeated_passages
from saletide.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import make_documents, replace_random_words, generate_text


def brute_force_removal(texts, length):
    encoded = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        data[n : n + length] for data in encoded for n in range(len(data) - length + 1)
    )
    for text, data in zip(texts, encoded):
        removal_mask = bytearray(len(data))
        for n in range(len(data) - length + 1):
            if substring_counts[data[n : n + length]] > 1:
                removal_mask[n : n + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield text, tuple(
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ), kept_bytes


def assert_removal_matches_reference(docs_df, texts, length, **options):
    rows = remove_repeated_passages(docs_df, length, **options).collect()
    actual = Counter(
        (row.text, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in rows
    )
    assert actual == Counter(brute_force_removal(texts, length))


@settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.sampled_from([b"a" * 9, b"ab" * 7, b"\0", b"\xff", b"c"]),
        min_size=40,
        max_size=120,
    ),
    strategies.integers(8, 39),
)
def test_suffixes_are_sorted_within_buckets(fragments, length):
    data = b"".join(fragments)
    n_suffixes = len(data) - length + 1
    bucket_sizes = np.array([n_suffixes // 2, n_suffixes - n_suffixes // 2])
    order, ranks = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(n_suffixes), bucket_sizes, length
    )
    keys = [(start >= bucket_sizes[0], data[start : start + length]) for start in order]
    assert sorted(order) == list(range(n_suffixes)) and keys == sorted(keys)
    assert np.diff(ranks).tolist() == [
        int(prev_key != key) for prev_key, key in zip(keys, keys[1:])
    ]


@pytest.mark.parametrize(("length", "max_bucket_suffixes"), [(400, 40), (24, 100_000)])
def test_removal_matches_brute_force(spark, length, max_bucket_suffixes):
    rng = random.Random(0)
    original = generate_text(rng, 600)
    passage = generate_text(rng, 65)
    texts = [replace_random_words(rng, original, rng.randint(2, 12)) for _ in range(8)]
    texts += [
        f"{generate_text(rng, rng.randint(0, 60))} {passage} {generate_text(rng, rng.randint(0, 60))}"
        for _ in range(60)
    ]
    texts += [generate_text(rng, 200) for _ in range(20)]
    assert_removal_matches_reference(
        make_documents(spark, enumerate(texts)),
        texts,
        length,
        max_bucket_suffixes=max_bucket_suffixes,
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    at_threshold, below_threshold, split_passage, repeated_passage = (
        "".join(rng.choices("abcdef", k=size)) for size in (400, 399, 500, 450)
    )
    texts = [
        None,
        "",
        "x" * 400,
        "y" * 401,
        "uv" * 201,
        "z" * 50_000,
        generate_text(rng, 15) * 5,
        f"{repeated_passage}-{repeated_passage}",
    ]
    texts += [
        f"é{at_threshold}é",
        f"©{at_threshold}è",
        f"1{below_threshold}2",
        f"3{below_threshold}4",
    ]
    texts += [
        split_passage[:250],
        split_passage[250:],
        split_passage,
        f"{generate_text(rng, 40_000)} {at_threshold}",
    ]
    rows = [
        *enumerate(texts),
        (None, repeated_passage),
        (0, generate_text(rng, 100)),
        *[(99, generate_text(rng, 100))] * 2,
    ]
    conflicting_columns = {
        name: F.lit("extra")
        for name in ("key", "start", "bucket", "piece", "kept_bytes")
    }
    assert_removal_matches_reference(
        make_documents(spark, rows).coalesce(1).withColumns(conflicting_columns),
        [row[1] for row in rows],
        400,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_repeated_short_word_spans_match_brute_force_and_do_not_affect_removal(spark):
    rng = random.Random(7)
    passages = [rng.choices("abcdefghé", k=length) for length in (50, 51, 60)]
    texts = [
        f"{generate_text(rng, n)} {separator.join(words)} {generate_text(rng, 9)}"
        for words in passages
        for n, separator in enumerate(" \n\t")
    ]
    texts += [
        "so " * 52,
        "no " * 51,
        generate_text(rng, 500),
        *[generate_text(rng, 80)] * 2,
        "",
    ]
    ngram_counts = Counter(
        tuple(words[n : n + 51])
        for words in map(str.split, texts)
        for n in range(len(words) - 50)
    )

    def compute_expected_spans(words: list[str]) -> list[tuple]:
        starts = [
            n
            for n in range(len(words) - 50)
            if ngram_counts[tuple(words[n : n + 51])] > 1
        ]
        repeated_mask = bytes(
            any(start <= n < start + 51 for start in starts) for n in range(len(words))
        )
        return [match.span() for match in re.finditer(b"\1+", repeated_mask)]

    docs_df = make_documents(spark, enumerate(texts))
    rows = (
        remove_repeated_passages(docs_df, passage_words=51).orderBy("doc_id").collect()
    )
    assert [list(map(tuple, row.repeated_words)) for row in rows] == [
        compute_expected_spans(text.split()) for text in texts
    ]
    assert [bool(row.repeated_words) for row in rows[:9]] == [False] * 3 + [True] * 6
    assert_removal_matches_reference(docs_df, texts, 400, passage_words=51)
