import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from saletide.llm import near_duplicates
from saletide.llm.components import connected_components
from saletide.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    replace_random_words,
    generate_text,
    generate_words,
)


def brute_force_clusters(texts):
    tokenized_texts = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized_texts
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            labels[a] != labels[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= 75 * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return {n: (len(shingles[n]), label, label == n) for n, label in enumerate(labels)}


def test_clusters_match_brute_force(spark):
    rng = random.Random(0)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    words = generate_words(rng, 700)
    texts = [replace_random_words(rng, original, rng.randint(1, 5)) for _ in range(250)]
    texts += [replace_random_words(rng, text, 3) for text in texts[:100]]
    texts += [f"{passage} {generate_text(rng, rng.randint(8, 40))}" for _ in range(150)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 600, 12)]
    texts += [generate_text(rng, 50) for _ in range(50)]
    seven_words = generate_words(rng, 7)
    texts += [
        " ".join(seven_words),
        " ".join([*seven_words, "more"]),
        "Two words",
        "two\tWORDS ",
        "two words É",
        "two words é",
    ]
    rng.shuffle(texts)
    grouped_df = group_near_duplicates(
        make_documents(spark, enumerate(texts)), block_documents=16
    )
    assert collect_by_doc_id(
        grouped_df, "n_shingles", "component_id", "kept"
    ) == brute_force_clusters(texts)


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 150_000)
    cases = [
        (1, None, 1),
        (2, "", 2),
        (3, " \n", 3),
        (4, long_text, 4),
        (5, replace_random_words(rng, long_text, 100), 4),
        (5, "another text", 5),
        (None, "same row", 6),
        (None, "alone", None),
        *[(6, "same row", 6)] * 2,
    ]
    conflicting_columns = {
        name: F.lit("extra") for name in ("key", "node", "row", "copy", "kept")
    }
    docs_df = make_documents(spark, [case[:2] for case in cases]).withColumns(
        conflicting_columns
    )
    grouped_rows = (
        group_near_duplicates(docs_df)
        .select("doc_id", "text", "component_id", "kept")
        .collect()
    )
    assert Counter(map(tuple, grouped_rows)) == Counter(
        (*case, case[0] == case[2]) for case in cases
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 2, 3, 4, 5, 6, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []


def test_long_path_forms_single_component(spark):
    nodes = random.Random(2).sample(range(40), 40)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (71, 70), (80, 80)], "node long, parent long"
    )
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(1, 40), 0
    ) | {71: 70}


def test_templated_page_clusters_match_brute_force(spark):
    rng = random.Random(3)
    template = generate_text(rng, 84)
    snippets = [generate_text(rng, 7) for _ in range(12)]
    texts = [
        f"{template} {generate_text(rng, rng.choice([8, 12, 14, 15, 18, 20, 20, 20, 25]))}"
        for _ in range(300)
    ]
    texts += [" ".join([template, *rng.sample(snippets, 4)]) for _ in range(150)]
    texts += [replace_random_words(rng, text, 1) for text in texts[:60]]
    grouped_df = group_near_duplicates(
        make_documents(spark, enumerate(texts)), block_documents=32
    )
    assert collect_by_doc_id(
        grouped_df, "n_shingles", "component_id", "kept"
    ) == brute_force_clusters(texts)


def test_similar_pages_below_threshold_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    comparison_counts = []
    original_connect = near_duplicates._connect

    def connect_spy(candidates_df, *args):
        comparison_counts.append(
            candidates_df.agg(F.sum(F.size("partners"))).first()[0] or 0
        )
        return original_connect(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_connect", connect_spy)
    template = generate_text(rng, 84)
    pages_df = make_documents(
        spark, [(n, f"{template} {generate_text(rng, 20)}") for n in range(4000)]
    )
    assert group_near_duplicates(pages_df).filter("kept").count() == 4000
    assert sum(comparison_counts) < 10 * 4000


def test_isolated_pages_are_flagged_without_materializing_postings(spark, monkeypatch):
    rng = random.Random(5)
    materialized_columns = []
    original_remaining_candidates = near_duplicates._remaining_candidates

    def remaining_candidates_spy(*args):
        *other_args, materialize = args
        return original_remaining_candidates(
            *other_args,
            lambda df: materialized_columns.append(set(df.columns)) or materialize(df),
        )

    monkeypatch.setattr(
        near_duplicates, "_remaining_candidates", remaining_candidates_spy
    )
    template = generate_text(rng, 84)
    pages_df = make_documents(
        spark, [(n, f"{template} {generate_text(rng, 20)}") for n in range(100)]
    )
    assert (
        group_near_duplicates(pages_df, block_documents=8).filter("kept").count() == 100
    )
    assert {"node", "component"} in materialized_columns and not any(
        {"posting", "node"} <= columns for columns in materialized_columns
    )
