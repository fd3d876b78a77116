import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from saletide.llm.pivotal_grams import (
    candidate_pairs,
    choose_pivots,
    find_one_edit_pairs,
)
from saletide.llm.spelling import (
    VariantRules,
    group_spelling_variants,
    extract_word_occurrences,
)
from tests.llm.corpora import make_documents
from tests.llm.variants import are_spelling_variants, compute_expected_variants


def make_words_df(spark, words):
    return spark.createDataFrame(pa.table({"word": pa.array(list(words), pa.string())}))


def random_words(
    rng: random.Random, alphabet: str, count: int, length_range: tuple[int, int]
) -> list[str]:
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(*length_range)))
            for _ in range(count)
        }
    )


def collect_variant_groups(occurrences_df, **options) -> set[tuple]:
    return set(map(tuple, group_spelling_variants(occurrences_df, **options).collect()))


@pytest.mark.parametrize("crowded_list", [1, 10**6])
def test_finds_all_pairs_with_repeated_bigrams_and_frequency_ties(spark, crowded_list):
    rng = random.Random(0)
    words = {
        *random_words(rng, "ab", 500, (4, 10)),
        *random_words(rng, "aé𝔸", 400, (4, 7)),
    }
    for word in random_words(rng, "cdefghijklmnopqrstuvwxyzßø", 150, (5, 14)):
        pos = rng.randrange(len(word))
        words |= {
            word,
            word[:pos] + word[pos + 1 :],
            f"{word[:pos]}q{word[pos:]}",
            f"{word[:pos]}ß{word[pos + 1 :]}",
        }
    actual = find_one_edit_pairs(
        make_words_df(spark, [*words, None, "aba"]), crowded_list
    ).collect()
    candidates = [
        pair
        for pair in combinations(sorted(words), 2)
        if abs(len(pair[0]) - len(pair[1])) < 2
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual) == [
        pair for pair in candidates if are_spelling_variants(*pair)
    ]


def test_pivots_are_lowest_cost_disjoint_pair(spark):
    rng = random.Random(1)
    prefixes = [
        [
            (position, "ab", rng.randint(1, 9))
            for position in sorted(rng.sample(range(7), rng.randint(3, 5)))
        ]
        for _ in range(200)
    ]
    schema = "prefix array<struct<position: int, gram: string, frequency: long>>"
    pivots_df = spark.createDataFrame([(grams,) for grams in prefixes], schema).select(
        "*", choose_pivots(F.col("prefix"))
    )
    for prefix, (first, second) in pivots_df.collect():
        costs = [
            a.frequency + b.frequency
            for a, b in combinations(prefix, 2)
            if b.position - a.position > 1
        ]
        assert (
            second.position - first.position > 1
            and first.frequency + second.frequency == min(costs)
        )


def test_words_sharing_rare_bigrams_avoid_all_pairs_comparison(spark):
    words = [
        f"wxyz{suffix}"
        for suffix in random_words(random.Random(2), "ab", 4000, (24, 24))
    ]
    assert candidate_pairs(make_words_df(spark, words)).count() < len(words)


def test_preferred_forms_and_roots_match_brute_force(spark):
    rng = random.Random(3)
    counts = Counter(
        {
            word: rng.choice([1, 2, 3, 3, 6, 12, 13, 40])
            for word in random_words(rng, "abÿ", 900, (4, 8))
        }
    )
    counts.update({"z" * length: 3 << length - 5 for length in range(5, 17)})
    result = collect_variant_groups(make_words_df(spark, counts.elements()))
    assert result == compute_expected_variants(counts)
    assert ("zzzzz", "zzzzzz", "z" * 16, 3, 1, 6) in result


def test_groups_known_variants_with_edge_case_rows(spark):
    long_word = "ab" * 10_000
    # The misspellings are intentional test data.
    rows = [
        (1, "Colour colour,COLOUR;color"),
        (1, "Colour colour,COLOUR;color"),
        (None, "color9Écran"),
        (2, None),
    ]
    rows += [
        (3, ""),
        (4, "Écran ÉCRAN écran four four four"),
        (5, f"{long_word} {long_word}a " * 3),
    ]
    docs_df = make_documents(spark, rows).withColumns(
        {"word": F.lit(1), "run": F.lit(2), "n": F.lit(3)}
    )
    assert collect_variant_groups(extract_word_occurrences(docs_df)) == {
        ("colour", None, "colour", 6, 1, None),
        ("color", "colour", "colour", 3, 1, 6),
        ("Écran", None, "Écran", 3, 0, None),
        (long_word, None, long_word, 3, 1, None),
        (f"{long_word}a", None, f"{long_word}a", 3, 1, None),
    }


def test_empty_corpus_returns_no_words(spark):
    assert (
        collect_variant_groups(extract_word_occurrences(make_documents(spark, [])))
        == set()
    )


@pytest.mark.parametrize("options", [{"min_length": 3}, {"dominance": 1}])
def test_rejects_rules_that_could_miss_pairs_or_form_cycles(options):
    with pytest.raises(ValueError):
        VariantRules(**options)
