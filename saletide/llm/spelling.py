"""Group the spelling variants in a corpus under more frequent words at edit distance 1."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saletide.llm.documents import find_matches, text_or_empty
from saletide.llm.pivotal_grams import (
    HOT_LIST_THRESHOLD,
    MIN_LENGTH,
    find_one_edit_pairs,
)
from saletide.operators.skew import repartition_for_compute
from saletide.workspace import materialize, temporary_tables

LATIN_LETTER = r"[A-Za-z\u00C0-\u00FF]"


@dataclass(frozen=True)
class VariantRules:
    """Minimum word length and count, and the minimum frequency ratio of a canonical form to its variant."""

    min_length: int = 5
    min_count: int = 3
    dominance: float = 2

    def __post_init__(self):
        if self.min_length < MIN_LENGTH or self.dominance <= 1:
            raise ValueError(
                f"Need a min_length of at least {MIN_LENGTH} and a dominance above 1: {self}"
            )


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 1, letter_regex: str = LATIN_LETTER
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row per maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Null and empty texts produce no rows. Input rows are not truncated or deduplicated, and other columns are ignored.
    """
    token = F.col("run")
    tokens = docs.select(
        "doc_id",
        F.explode_outer(
            find_matches(text_or_empty(), f"{letter_regex}{{{min_length},}}")
        ).alias("run"),
    )
    # Most tokens are already lowercase, and checking for that is much cheaper than calling translate.
    word = F.when(F.lower(token) == token, token).otherwise(
        F.translate(token, ascii_uppercase, ascii_lowercase)
    )
    return tokens.filter(token.isNotNull()).select("doc_id", word.alias("word"))


def _with_canonical_forms(
    words: DataFrame, pairs: DataFrame, min_frequency_ratio: float
) -> DataFrame:
    symmetric_pairs = pairs.union(pairs.select("other", "word")).join(
        words.toDF("other", "other_n"), "other"
    )
    most_frequent = F.min(F.struct(-F.col("other_n"), "other", "other_n"))
    neighbour_stats = symmetric_pairs.groupBy("word").agg(
        F.count("*").alias("n_near"), most_frequent.alias("commonest")
    )
    canonical = F.when(
        F.col("commonest.other_n") >= min_frequency_ratio * F.col("n"),
        F.col("commonest"),
    )
    return words.join(neighbour_stats, "word", "left").select(
        "word",
        canonical["other"].alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        canonical["other_n"].alias("form_n"),
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each variant's ``root`` by pointer jumping. Counts increase along every edge, so there are no cycles."""
    edges = forms.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    with temporary_tables() as store:
        while True:
            next_hops = store(edges.join(edges.toDF("root", "further"), "root", "left"))
            edges = next_hops.select(
                "word", F.coalesce("further", "root").alias("root")
            )
            if next_hops.filter(F.col("further").isNotNull()).isEmpty():
                return materialize(edges)


def group_spelling_variants(
    occurrences: DataFrame,
    rules: VariantRules = VariantRules(),
    hot_list_threshold: int = HOT_LIST_THRESHOLD,
) -> DataFrame:
    """Aggregate ``word`` occurrences into one row per word that meets the minimum length and count.

    ``n`` is the word's count and ``n_near`` is the number of words at edit distance 1 (one code point inserted,
    deleted or replaced). ``form`` is the most frequent of those, with ties broken by code-point order, provided its
    count ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. ``root`` is the last word in the
    chain of forms.

    Null words and other columns are ignored, and there is no maximum word length. Empty input gives empty output.
    Occurrences are partially aggregated before the shuffle, and all later steps operate on distinct words.
    """
    eligible = occurrences.select("word").filter(F.length("word") >= rules.min_length)
    counts = (
        eligible.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= rules.min_count)
    )
    with temporary_tables() as store:
        words = store(repartition_for_compute(counts, "word"))
        forms = materialize(
            _with_canonical_forms(
                words,
                store(find_one_edit_pairs(words, hot_list_threshold)),
                rules.dominance,
            )
        )
    with_roots = forms.join(_resolve_roots(forms), "word", "left")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )
