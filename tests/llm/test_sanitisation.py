import random
import re
from collections import Counter, defaultdict
from math import log

import pytest
from pyspark.sql import functions as F

from saletide.llm.sanitisation import DisclosurePolicy, join_terms_to_entities, sanitise
from saletide.workspace import materialize
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    generate_text,
    generate_words,
)

# All names, addresses and numbers in this module are synthetic test data.


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + n % 2), 10))
        for n, digit in enumerate(reversed(extract_digits(match)))
    )
    return 13 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
]


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_pii_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *" ..--@+_(\né😀a07",
        "255",
        "256",
        "10.0.0.1",
        "x@y.org",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)]
    spans_by_doc_id = collect_by_doc_id(
        sanitise(make_documents(spark, enumerate(texts))), "spans"
    )
    pii_spans = {
        n: [tuple(span) for span in spans if span.kind != "term"]
        for n, spans in spans_by_doc_id.items()
    }
    assert pii_spans == dict(enumerate(map(plain_spans, texts)))


@pytest.mark.parametrize("sieve_slots", [1, 1000])
def test_terms_are_removed_or_generalised_by_disclosure_risk(
    spark, configure, sieve_slots
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(1)
    texts = [f"{n}: ask the baker Zorblat at z@example.org now" for n in range(4)]
    texts += ["😀 The Baker is in", *["lonely word q@example.org"] * 3]
    texts += [f"ask the {generate_text(rng, 3)} now" for _ in range(91)]
    # Disclosure risk for the address is 1 + log(4/5) / log(100/4) = 0.93 for "baker" and 1.0 for "Zorblat".
    policy = DisclosurePolicy(generalise_from=0.9, min_texts=2, sieve_slots=sieve_slots)
    result = collect_by_doc_id(
        sanitise(make_documents(spark, enumerate(texts)), policy), "sanitised", "spans"
    )
    assert result[0][0] == "0: ask the [EMAIL-RELATED]  at [EMAIL] now"
    assert [tuple(span) for span in result[0][1]] == [
        ("email", 28, 41),
        ("term", 11, 16),
        ("term", 17, 24),
    ]
    assert result[4][0] == "😀 The [EMAIL-RELATED] is in"
    assert result[5][0] == "lonely word [EMAIL]"
    assert all(result[n] == (texts[n], []) for n in range(8, 99))


def compute_worst_case_disclosures(texts):
    """Compute each term's maximum disclosure risk by brute force, given word lists with at most one email each."""
    doc_frequencies = Counter(word for text in texts for word in set(text))
    cooccurrences = Counter()
    max_disclosures = {}
    context_pairs = set()
    texts_by_pair = defaultdict(set)
    for text in texts:
        for index in (index for index, word in enumerate(text) if "@" in word):
            context_pairs.update(
                (text[index], term) for term in text[max(0, index - 5) : index + 6]
            )
            for term in set(text) - {text[index]}:
                cooccurrences[text[index], term] += 1
                texts_by_pair[text[index], term].add(tuple(text))
    for (address, term), pair_count in cooccurrences.items():
        if (
            len(texts_by_pair[address, term]) == 1
            and (address, term) not in context_pairs
        ):
            continue
        disclosure = 1 + log(pair_count / doc_frequencies[term]) / log(
            (len(texts) + 1) / doc_frequencies[address]
        )
        max_disclosures[term] = max(disclosure, max_disclosures.get(term, disclosure))
    return max_disclosures


def test_disclosures_match_brute_force(spark):
    rng = random.Random(2)
    vocabulary = ["the", *generate_words(rng, 999)]
    frequencies = [1 / rank for rank in range(1, 1001)]
    texts = [rng.choices(vocabulary, frequencies, k=14) for _ in range(400)]
    for text in texts[:250]:
        text.insert(
            rng.randint(0, 14), f"a{rng.choices(range(80), frequencies[:80])[0]}@b.cd"
        )
    max_disclosures = compute_worst_case_disclosures(texts)
    replacements = {
        term: "" if risk >= 0.85 else "[EMAIL-RELATED]"
        for term, risk in max_disclosures.items()
        if risk >= 0.6
    }
    assert (
        min(Counter(replacements.values()).values()) > 50 and "the" not in replacements
    )
    expected = [
        " ".join(
            "[EMAIL]" if "@" in word else replacements.get(word, word) for word in text
        )
        for text in texts
    ]
    result_df = sanitise(
        make_documents(spark, enumerate(map(" ".join, texts))),
        DisclosurePolicy(0.6, 0.85),
    )
    assert collect_by_doc_id(result_df, "sanitised") == dict(enumerate(expected))


def test_name_repeatedly_cooccurring_with_email_is_removed_at_any_distance(spark):
    filler = "one two three four five six seven"
    texts = [f"Zorblat {n} {filler} z@b.cd y@b.cd" for n in range(10)]
    texts += [
        f"{n} {filler} Quenby q@b.cd" if n % 2 else f"Quenby {n} {filler} q@b.cd"
        for n in range(10)
    ]
    texts += [texts[0], texts[10], *[filler] * 200]
    expected = [
        re.sub("Zorblat|Quenby", "", re.sub(r".@b\.cd", "[EMAIL]", text))
        for text in texts
    ]
    assert collect_by_doc_id(
        sanitise(make_documents(spark, enumerate(texts))), "sanitised"
    ) == dict(enumerate(expected))


def test_terms_near_card_are_removed_despite_intervening_numbers(spark):
    texts = [
        "Zorblat, 42, pays 4111 1111 1111 1111 until 12/30, Quenby",
        *["pays until"] * 50,
    ]
    result = collect_by_doc_id(
        sanitise(make_documents(spark, enumerate(texts))), "sanitised"
    )
    assert result[0] == ", 42, pays [CARD] until 12/30, "


def test_handles_edge_case_rows(spark):
    long_prefix = "a" * 300_000 + " " + "1" * 300_000 + " @ " + "nothing " * 5
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, "at 10.0.0.1", "at [IP]"),
        (3, "+4222222222222 é", "[PHONE] é"),
        (3, "nothing", "nothing"),
        (6, "Quenby <q@r.st>: nothing", " <[EMAIL]>: nothing"),
        (5, long_prefix + "a@b.cd " * 20_000, long_prefix + "[EMAIL] " * 20_000),
        *[(4, "to a@b.cd, a@b.cd", "to [EMAIL], [EMAIL]")] * 2,
    ]
    conflicting_columns = {
        name: F.lit("extra") for name in ("key", "kind", "term", "start", "spans")
    }
    result_df = sanitise(
        make_documents(spark, [case[:2] for case in cases]).withColumns(
            conflicting_columns
        )
    )
    assert sorted(
        map(tuple, result_df.select("doc_id", "text", "sanitised").collect()), key=str
    ) == sorted(cases, key=str)


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(("context_terms", "name"), [(5, "Zorblat"), (None, "")])
def test_distant_name_in_single_document_is_removed_with_unbounded_context(
    spark, context_terms, name
):
    filler = "one two three four five six seven"
    docs_df = make_documents(
        spark, enumerate([f"Zorblat {filler} z@b.cd {filler} y@b.cd", *[filler] * 200])
    )
    result = collect_by_doc_id(
        sanitise(docs_df, DisclosurePolicy(context_terms=context_terms)), "sanitised"
    )
    assert result == {0: f"{name} {filler} [EMAIL] {filler} [EMAIL]"} | dict.fromkeys(
        range(1, 201), filler
    )


def test_skewed_term_entity_join_is_spread_across_partitions(spark):
    page_df = materialize(spark.range(2000).select(F.lit(1).alias("version"), "id"))
    terms_df = page_df.toDF("version", "term")
    entities_df = page_df.toDF("version", "entity")
    partition_sizes = (
        join_terms_to_entities(terms_df, entities_df)
        .groupBy(F.spark_partition_id())
        .count()
        .toPandas()["count"]
    )
    assert (
        partition_sizes.sum() == 2000**2
        and partition_sizes.max() < partition_sizes.sum() / 3
    )
