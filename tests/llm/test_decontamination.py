import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from saletide.llm import decontamination
from saletide.llm.decontamination import OverlapRule, flag_contamination
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    replace_random_words,
    generate_text,
    make_df,
    generate_words,
)

ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def brute_force_overlaps(text, items):
    tokens = text.split()
    matched_ids = set()
    matched_positions = set()
    for item_id, item in items:
        item_tokens = item.split()
        width = min(len(item_tokens), 13)
        max_mismatches = 2 if width == 13 else 1 if width >= 7 else 0
        for offset in range(len(item_tokens) - width + 1):
            for start in range(len(tokens) - width + 1):
                if (
                    sum(
                        a != b
                        for a, b in zip(
                            tokens[start : start + width], item_tokens[offset:]
                        )
                    )
                    <= max_mismatches
                ):
                    matched_ids.add(item_id)
                    matched_positions.update(range(start, start + width))
    return bool(matched_ids), sorted(matched_ids), len(matched_positions)


@pytest.mark.parametrize("max_broadcast_rows", [0, 10_000])
def test_overlaps_match_brute_force(spark, configure, max_broadcast_rows):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(0)
    items = [(n, " ".join(rng.choices("abc", k=20))) for n in range(4)] + [
        (9, generate_text(rng, 13))
    ]
    texts = [" ".join(rng.choices("abc", k=rng.randint(5, 120))) for _ in range(150)]
    for replaced in [*combinations(range(13), 2), (0, 5, 12), (1, 2, 3)]:
        texts.append(
            " ".join(
                "other" if n in replaced else word
                for n, word in enumerate(items[-1][1].split())
            )
        )
    docs_df = make_documents(spark, enumerate(texts))
    benchmark_df = make_df(spark, items, ITEMS_SCHEMA)
    flagged_df = flag_contamination(
        docs_df, benchmark_df, max_broadcast_rows=max_broadcast_rows
    )
    expected = {n: brute_force_overlaps(text, items) for n, text in enumerate(texts)}
    assert 90 < sum(result[0] for result in expected.values()) < 200
    assert (
        collect_by_doc_id(flagged_df, "contaminated", "item_ids", "overlap_tokens")
        == expected
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 10_000])
def test_substitution_limit_scales_with_item_length(spark, max_broadcast_rows):
    rng = random.Random(2)
    items = [(length, generate_text(rng, length)) for length in range(1, 15)]
    texts = [
        "before " * rng.randint(0, 2)
        + " ".join(
            "x" if n in replaced else word for n, word in enumerate(item.split())
        )
        for length, item in items
        for count in range(3)
        for replaced in combinations(range(length), count)
    ]
    docs_df = make_documents(spark, enumerate(texts))
    benchmark_df = make_df(spark, items, ITEMS_SCHEMA)
    flagged_df = flag_contamination(
        docs_df, benchmark_df, max_broadcast_rows=max_broadcast_rows
    )
    expected = {n: brute_force_overlaps(text, items) for n, text in enumerate(texts)}
    assert (
        collect_by_doc_id(flagged_df, "contaminated", "item_ids", "overlap_tokens")
        == expected
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    item = generate_words(rng, 15)
    short_item = generate_words(rng, 8)
    null_id_text = generate_text(rng, 13)
    items = [(1, " ".join(item))] * 2 + [
        (2, " ".join(short_item)),
        (3, "too short"),
        (4, None),
        (5, ""),
        (None, null_id_text),
    ]
    cases = [
        (1, None, False, []),
        (2, "", False, []),
        (3, ",\n".join(item).upper(), True, [1]),
        (3, "too short", True, [3]),
        (None, " ".join(["see", *short_item]), True, [2]),
        (5, " ".join([*short_item[:-1], "changed"]), True, [2]),
        (5, " ".join([*short_item[:-2], "changed", "twice"]), False, []),
        (6, f"{generate_text(rng, 100_000)} {' '.join(item)}", True, [1]),
        *[(7, null_id_text, True, [])] * 2,
    ]
    conflicting_cols = {
        name: F.lit("extra")
        for name in ("key", "seed", "position", "item_id", "contaminated")
    }
    docs_df = make_documents(spark, [case[:2] for case in cases]).withColumns(
        conflicting_cols
    )
    flagged_df = flag_contamination(
        docs_df, make_df(spark, items, ITEMS_SCHEMA)
    ).select("doc_id", "text", "contaminated", "item_ids")
    assert sorted(map(tuple, flagged_df.collect()), key=str) == sorted(cases, key=str)


def test_empty_tables(spark):
    assert (
        flag_contamination(
            make_documents(spark, []), make_df(spark, [(1, "a " * 20)], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    result_df = flag_contamination(
        make_documents(spark, [(1, "a " * 20)]), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert collect_by_doc_id(result_df, "contaminated") == {1: False}


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError):
        OverlapRule(masks=("######",))


@pytest.mark.parametrize("max_broadcast_rows", [0, 300_000])
def test_common_prefix_does_not_cause_candidate_explosion(
    spark, monkeypatch, max_broadcast_rows
):
    rng = random.Random(5)
    candidate_counts = []
    original_match = decontamination._matched

    def match_spy(*args):
        candidate_counts.append(original_match(*args).count())
        return original_match(*args)

    monkeypatch.setattr(decontamination, "_matched", match_spy)
    prefix = generate_text(rng, 8)
    items = [
        (n, f"{prefix} {generate_text(rng, 7 if n % 2 else 2)}") for n in range(200)
    ]
    texts = [
        f"{generate_text(rng, n % 3)} {prefix} {generate_text(rng, 6)}"
        for n in range(200)
    ]
    texts += [replace_random_words(rng, item, n % 4) for n, item in items[:40]]
    docs_df = make_documents(spark, enumerate(texts))
    benchmark_df = make_df(spark, items, ITEMS_SCHEMA)
    flagged_df = flag_contamination(
        docs_df, benchmark_df, max_broadcast_rows=max_broadcast_rows
    )
    expected = {n: brute_force_overlaps(text, items) for n, text in enumerate(texts)}
    assert (
        collect_by_doc_id(flagged_df, "contaminated", "item_ids", "overlap_tokens")
        == expected
    )
    assert (
        sum(candidate_counts) < len(texts) * len(items) / 5
        and sum(result[0] for result in expected.values()) >= 20
    )
