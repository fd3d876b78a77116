import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from saletide.workspace import materialize
from tests.llm.corpora import DOCUMENTS_SCHEMA, replace_random_words, generate_text

# Extra input columns whose names collide with columns the operators add or use.
CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "n_lines",
    "kept",
    "contaminated",
    "row",
    "key",
    "source_size",
    "target",
    "taken",
)
SCHEMA = pa.schema(
    [
        *DOCUMENTS_SCHEMA,
        ("n_chars", pa.int64()),
        *[(name, pa.string()) for name in CONFLICTING_COLUMNS],
    ]
)


def write_corpus(output_dir, rows, benchmark_text: str) -> str:
    records = [
        dict(zip(SCHEMA.names, row)) | dict.fromkeys(CONFLICTING_COLUMNS, "extra")
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, SCHEMA), output_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "toxic": [0, 0, None]}),
        output_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, 60) for _ in range(60)]
    benchmark_text = generate_text(rng, 20)
    rows = [
        (n, f"Cookie notice\n{text}", "ab"[n % 2]) for n, text in enumerate(clean_texts)
    ]
    # The toxic text is synthetic test data.
    rows += [
        (100 + n, f"{generate_text(rng, 30)} you idiot, loser and scum", "a")
        for n in range(6)
    ]
    rows += [
        (200, clean_texts[0], "b"),
        (201, replace_random_words(rng, clean_texts[1], 1), "a"),
        (300, f"{generate_text(rng, 40)} {benchmark_text}", "b"),
    ]
    rows += [
        (400, None, None),
        (401, "", "a"),
        (None, generate_text(rng, 9), "a"),
        (402, generate_text(rng, 50_000), "b"),
    ]
    rows += [(403, "the same row", None)] * 2
    data_dir = write_corpus(tmp_path, rows, benchmark_text)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids = [row[0] for row in rows]

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        filter_stages, (range(100, 106), (), (200, 201, 403), (300,)), strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        retained_rows = docs_df.collect()
        assert docs_df.columns == SCHEMA.names and {
            row[4:] for row in retained_rows
        } == {("extra",) * len(CONFLICTING_COLUMNS)}, name
        assert sorted((row.doc_id for row in retained_rows), key=str) == sorted(
            expected_ids, key=str
        ), name
    assert [(row.text, row.n_chars) for row in retained_rows if row.doc_id == 5] == [
        (clean_texts[5], len(clean_texts[5]))
    ]

    mixed_rows = mix_stage(spark, docs_df, data_dir).collect()
    assert sum(len(row.text.split()) for row in mixed_rows) == sum(
        len((row.text or "").split()) for row in retained_rows
    )
    assert sorted(row.epoch for row in mixed_rows if row.doc_id == 403) == [0, 1, 2]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], "an item")).collect()
        == []
    )


def test_keeps_one_document_per_duplicate_group_with_text_and_columns_intact(
    spark, tmp_path
):
    rng = random.Random(1)
    exact_dup_text, near_dup_text = (
        "\n".join(generate_text(rng, 30) for _ in range(8)) for _ in range(2)
    )
    rows = [(n, f"Cookie notice\n{generate_text(rng, 60)}", "a") for n in range(200)]
    rows += [(300 + n, exact_dup_text, "a") for n in range(3)] + [
        (400 + n, replace_random_words(rng, near_dup_text, 1), "a") for n in range(50)
    ]
    mixed_rows = corpus_pipeline.run(
        spark, write_corpus(tmp_path, rows, "an item")
    ).collect()
    assert {row.doc_id: row.text for row in mixed_rows if row.doc_id >= 300} == {
        300: exact_dup_text,
        400: rows[203][1],
    }
    assert len(mixed_rows) == 202 and not any(
        "Cookie" in row.text for row in mixed_rows
    )
    assert {row[name] for row in mixed_rows for name in CONFLICTING_COLUMNS} == {
        "extra"
    }
