"""Brute-force reference implementation of spelling variant grouping."""

from collections import Counter, defaultdict
from os.path import commonprefix


def are_spelling_variants(word: str, other: str) -> bool:
    prefix_len = len(commonprefix([word, other]))
    suffix_pairs = [
        (word[prefix_len + 1 :], other[prefix_len + 1 :]),
        (word[prefix_len + 1 :], other[prefix_len:]),
        (word[prefix_len:], other[prefix_len + 1 :]),
    ]
    return word != other and any(left == right for left, right in suffix_pairs)


def compute_expected_variants(
    occurrences: Counter, min_length: int = 5, min_count: int = 3
) -> set[tuple]:
    """Return the expected rows of ``group_spelling_variants``.

    Words one edit apart share a prefix or suffix, so all such pairs of similar length are compared.
    """
    counts = {
        word: n
        for word, n in occurrences.items()
        if len(word) >= min_length and n >= min_count
    }
    blocking_index = defaultdict(set)
    for word in counts:
        for length in range(len(word) - 1, len(word) + 2):
            blocking_index["start", word[:2], length].add(word)
            blocking_index["end", word[-2:], length].add(word)
    neighbours, preferred_forms = {}, {}
    for word, n in counts.items():
        candidates = (
            blocking_index["start", word[:2], len(word)]
            | blocking_index["end", word[-2:], len(word)]
        )
        neighbours[word] = sorted(
            (other for other in candidates if are_spelling_variants(word, other)),
            key=lambda variant: (-counts[variant], variant),
        )
        preferred_forms[word] = (
            neighbours[word][0]
            if neighbours[word] and counts[neighbours[word][0]] >= 2 * n
            else None
        )

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if preferred_forms[word] else word

    return {
        (
            word,
            preferred_forms[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(preferred_forms[word]),
        )
        for word, n in counts.items()
    }
