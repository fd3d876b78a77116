import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from saletide.llm import jobs
from saletide.llm.token_counts import count_tokens
from tests.llm.corpora import collect_by_doc_id, make_documents, generate_text


def tokenizer_path(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_reference_tokens(path, texts):
    if path.endswith(".model"):
        return [
            len(ids) for ids in SentencePieceProcessor(model_file=path).encode(texts)
        ]
    return [
        len(ids)
        for ids in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_counts_match_full_text_tokenization(spark, name):
    rng = random.Random(0)
    fragments = [*"    \n\t\r▁\u00a0\u3000\u200b\x85\x00.'é語😀1"]
    fragments += ["the", "ing", "'s", "<s>", "</s>", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += [generate_text(rng, 30_000), "語" * 5000, " " * 1000]
    counts_df = count_tokens(
        make_documents(spark, enumerate(texts)), tokenizer_path(name), batch_bytes=4000
    )
    expected = zip(
        (len(text.encode()) for text in texts),
        count_reference_tokens(tokenizer_path(name), texts),
    )
    assert collect_by_doc_id(counts_df, "n_bytes", "n_tokens") == dict(
        enumerate(expected)
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_documents(
        spark, [(1, None), (2, ""), (None, "a b"), (3, "a"), (3, "a")]
    ).withColumn("n_tokens", F.lit("x"))
    rows = (
        count_tokens(docs_df, tokenizer_path())
        .select("doc_id", "n_bytes", "n_tokens")
        .collect()
    )
    assert [tuple(row) for row in rows] == [
        (1, 0, 0),
        (2, 0, 0),
        (None, 3, 2),
        (3, 1, 1),
        (3, 1, 1),
    ]
    assert count_tokens(make_documents(spark, []), tokenizer_path()).collect() == []


def test_rejects_unknown_tokenizer_format(spark):
    with pytest.raises(ValueError):
        count_tokens(make_documents(spark, []), tokenizer_path("byte_bpe_50k.tiktoken"))


def test_job_flags_documents_exceeding_context_length(spark, corpus_dir):
    texts = collect_by_doc_id(jobs.read_table(spark, corpus_dir, "documents"), "text")
    counts = count_reference_tokens(tokenizer_path(), list(texts.values()))
    expected = {doc_id: (count, count > 4096) for doc_id, count in zip(texts, counts)}
    assert (
        collect_by_doc_id(
            jobs.document_token_counts(spark, corpus_dir), "n_tokens", "over_limit"
        )
        == expected
    )
