import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from saletide.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpora import collect_by_doc_id, make_documents, generate_text


@pytest.fixture(scope="module")
def corpus(spark):
    """Create sources of 100, 1,000, 4,000 and 900 words, weighted 5, 2, 1 and 5 in code-point order."""
    rng = random.Random(1)
    sources = ["Z"] * 10 + ["a"] * 100 + ["é"] * 400 + [None] * 90
    return make_documents(
        spark, [(n, generate_text(rng, 10), source) for n, source in enumerate(sources)]
    )


def test_caps_targets_at_three_epochs_and_meets_budgets_exactly(corpus):
    plan = plan_mix(corpus).collect()
    targets = {"Z": 300, "a": 2000, "é": 1000, None: 2700}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert {
        source: sum(row.taken for row in plan if row.source == source)
        for source in targets
    } == targets
    assert all(row.taken <= 3 * row.size for row in plan)


def test_assigns_weights_round_robin_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sources = [*sorted(f"host{n}" for n in range(299)), None]
    docs_df = make_documents(
        spark, [(n, "word " * 8, source) for n, source in enumerate(sources)]
    )
    assert collect_by_doc_id(plan_mix(docs_df.repartition(5)), "taken") == {
        n: (15, 6, 3)[n % 3] for n in range(300)
    }


def test_sampling_is_deterministic_across_partition_counts(corpus, configure):
    config = MixConfig({"é": 1}, share=4005 / 6000 + 0.2)
    ordered_rows = (
        corpus.filter("source = 'é'")
        .orderBy(F.xxhash64(F.lit(config.seed), "doc_id", "text"))
        .collect()
    )
    expected = {
        row.doc_id: 10 + min(10, max(0, 1205 - 10 * rank))
        for rank, row in enumerate(ordered_rows)
    }
    for n_partitions in (1, 13):
        configure("spark.sql.shuffle.partitions", n_partitions)
        assert (
            collect_by_doc_id(
                plan_mix(corpus.repartition(5), config).filter("taken > 0"), "taken"
            )
            == expected
        )


def test_mix_matches_planned_word_counts(corpus):
    texts = collect_by_doc_id(corpus, "text")
    mixed = mix_sources(corpus, MixConfig({"Z": 1, None: 3}, share=0.15)).collect()
    word_counts = Counter()
    for row in mixed:
        assert (
            texts[row.doc_id].startswith(row.text) and len(row.text.split()) == row.size
        )
        word_counts[row.source] += row.size
    assert word_counts == {"Z": 225, None: 675}
    assert len({(row.doc_id, row.epoch) for row in mixed}) == len(mixed)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \t", "a"),
        (3, "word " * 200_000, "b"),
        (None, "x y\nz", "c"),
    ]
    rows += [(4, "same row", "c")] * 2
    conflicting_cols = {
        name: F.lit(-1)
        for name in ("size", "target", "key", "range", "doc", "offset", "epoch")
    }
    docs_df = make_documents(spark, rows).withColumns(conflicting_cols)
    plan = Counter(
        (row.doc_id, row.size, row.taken, row.key)
        for row in plan_mix(docs_df).collect()
    )
    expected = [
        (1, 0, 0, -1),
        (2, 0, 0, -1),
        (3, 200_000, 199_988, -1),
        (None, 2, 6, -1),
        *[(4, 2, 6, -1)] * 2,
    ]
    assert plan == Counter(expected)
    assert (
        sum(
            len(row.text.split(" "))
            for row in mix_sources(docs_df).filter("source = 'b'").collect()
        )
        == 199_988
    )


def test_input_without_words_returns_empty_mix(spark):
    assert plan_mix(make_documents(spark, [])).collect() == []
    assert mix_sources(make_documents(spark, [(1, None), (2, "")])).collect() == []


def test_targets_match_iterative_redistribution_of_excess(spark):
    rng = random.Random(4)
    sizes = {f"s{n:02}": rng.choice([1, 5, 30, 60, 400]) for n in range(40)}
    weights = dict(zip(sizes, [5, 2, 1] * 14))
    targets = dict.fromkeys(sizes, 0.0)
    excess = sum(sizes.values())
    while excess > 1e-9:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if targets[source] < 3 * sizes[source]
        }
        for source, weight in uncapped.items():
            targets[source] = min(
                targets[source] + excess * weight / sum(uncapped.values()),
                3 * sizes[source],
            )
        excess = sum(sizes.values()) - sum(targets.values())
    docs_df = make_documents(
        spark,
        [(n, "word " * size, source) for n, (source, size) in enumerate(sizes.items())],
    )
    assert {
        row.source: row.target for row in plan_mix(docs_df).collect()
    } == pytest.approx(targets)
