import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from saletide.llm import jobs
from saletide.llm.boilerplate import drop_boilerplate
from tests.compare import assert_tables_equal, run_query
from tests.llm.corpora import collect_by_doc_id, make_documents


def test_detects_boilerplate_by_line_frequency_per_site(spark):
    shop = [(n, f"Menu\nitem {n}" if n < 3 else f"item {n}", "shop") for n in range(4)]
    blog = [
        (n, f"Menu\npost {n}" if n < 13 else f"post {n}", "blog") for n in range(10, 16)
    ]
    cleaned = collect_by_doc_id(
        drop_boilerplate(make_documents(spark, shop + blog), max_ratio=0.5),
        "text",
        "n_lines",
        "n_dropped",
    )
    assert cleaned[0] == ("item 0", 2, 1)
    assert cleaned[3] == ("item 3", 1, 0)
    assert cleaned[10] == ("Menu\npost 10", 2, 0)


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"Menu\nline {n}" for n in range(30_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "Menu"),
        (4, " Menu\r\n\nown\nown\nown\nMenu\n"),
        (5, long_text),
    ]
    rows += [
        (None, "Menu\nnameless"),
        (6, "Menu\nfirst"),
        (6, "second\nMenu"),
        (7, "twice\nMenu"),
        (7, "twice\nMenu"),
    ]
    conflicting_cols = {
        name: F.lit("extra")
        for name in ("key", "site", "line", "lines", "number", "n_lines")
    }
    cleaned = drop_boilerplate(
        make_documents(spark, rows).withColumns(conflicting_cols), max_ratio=0.3
    ).collect()
    expected = [
        (1, None, 0),
        (2, "", 0),
        (3, "", 1),
        (4, "\nown\nown\nown\n", 7),
        (None, "nameless", 2),
    ]
    expected += [
        (5, long_text.replace("Menu\n", ""), 60_000),
        (6, "first", 2),
        (6, "second", 2),
    ]
    expected += [(7, "twice", 2)] * 2
    assert sorted(
        ((row.doc_id, row.text, row.n_lines) for row in cleaned), key=str
    ) == sorted(expected, key=str)
    assert {(row.key, row.site, row.line) for row in cleaned} == {("extra",) * 3}


def test_accepts_host_parsed_from_url(spark):
    rows = [
        (n, f"Home\npage {n}", f"https://{'a' if n < 3 else n}.example.org/{n}")
        for n in range(5)
    ]
    host = F.try_parse_url("source", F.lit("HOST"))
    assert collect_by_doc_id(
        drop_boilerplate(make_documents(spark, rows), host), "n_dropped"
    ) == {0: 1, 1: 1, 2: 1, 3: 0, 4: 0}


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate(make_documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, corpus_dir):
    result = jobs.texts_without_boilerplate(spark, corpus_dir).toArrow()
    assert sum(result["n_dropped"].to_pylist()) > 0
    assert_tables_equal(
        result, run_query(corpus_dir, jobs.TEXTS_WITHOUT_BOILERPLATE_SQL)
    )


@pytest.mark.parametrize("max_loss", [1.0, 0.5])
def test_matches_brute_force_on_random_sites(spark, max_loss):
    rng = random.Random(0)
    lines = [f"line {n}" for n in range(60)]
    pages = [
        (rng.choices(lines, [1 / n for n in range(1, 61)], k=5), rng.choice("aaab"))
        for _ in range(300)
    ]
    page_counts = Counter(site for _, site in pages)
    doc_freq = Counter((site, line) for page, site in pages for line in set(page))

    def compute_expected(page_lines: list[str], site: str) -> tuple:
        retained = [
            line
            for line in page_lines
            if doc_freq[site, line] / page_counts[site] <= 0.15
        ]
        retained = (
            retained
            if len("\n".join(retained)) >= (1 - max_loss) * len("\n".join(page_lines))
            else page_lines
        )
        return "\n".join(retained), len(page_lines) - len(retained)

    docs_df = make_documents(
        spark,
        [
            (n, "\n".join(page_lines), site)
            for n, (page_lines, site) in enumerate(pages)
        ],
    )
    cleaned = collect_by_doc_id(
        drop_boilerplate(docs_df, max_ratio=0.15, max_loss=max_loss),
        "text",
        "n_dropped",
    )
    assert cleaned == {n: compute_expected(*page) for n, page in enumerate(pages)}
