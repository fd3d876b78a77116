import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from saletide.llm import byte_pairs
from saletide.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairModel,
    decode_tokens,
    encode_texts,
    serialise_model,
)
from saletide.llm.jobs import RANK_FILE, token_round_trip
from tests.llm.corpora import collect_by_doc_id, make_documents, generate_text

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def load_ranks(filename: str) -> dict[bytes, int]:
    lines = Path(os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def make_tiktoken_encoding(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def round_trip(docs_df, model) -> dict:
    return collect_by_doc_id(
        decode_tokens(encode_texts(docs_df, model), model), "token_ids", "decoded"
    )


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_50k.tiktoken"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(0)
    code_points = [
        chr(point) for point in range(0x40000) if not 0xD800 <= point < 0xE000
    ]
    texts = [
        None,
        "",
        " ",
        "a  b   \n\n c\t\r\n",
        "I'll say it's DON'T",
        "<|endoftext|> <unk> ▁ \x00\x1c\x85\xa0",
    ]
    texts += ["a" * 3001, " " * 500 + "x", generate_text(rng, 30_000), "a1" * 300_000]
    texts += ["naïve 中文 ١٢٣ 👩‍👩‍👧", "\U000323b0's a\u088f's \uffff's"]
    texts += [
        "".join(
            rng.choice([point, f" {point}'s", f"a{point}1"])
            for point in rng.sample(code_points, 20_000)
        )
    ]
    model = BytePairModel.from_rank_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
    encode = make_tiktoken_encoding(load_ranks(name)).encode_ordinary
    expected = {
        doc_id: (encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    }
    assert round_trip(make_documents(spark, list(enumerate(texts))), model) == expected


def test_merges_by_rank_with_gaps_unreachable_tokens_and_capture_groups(spark):
    rng, pattern = random.Random(1), r"(a|b|c)+| "
    tokens = sorted(
        {"".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(40)}
    )
    ranks = BYTE_RANKS | dict(zip(tokens, rng.sample(range(256, 9000), len(tokens))))
    texts = [token.decode() for token in tokens] + [
        "".join(rng.choices("aabbcc ", k=200)) for _ in range(50)
    ]
    result = round_trip(
        make_documents(spark, list(enumerate(texts))),
        BytePairModel(serialise_model(ranks), pattern),
    )
    encode = make_tiktoken_encoding(ranks, pattern).encode_ordinary
    assert result == {
        doc_id: (encode(text), text.encode()) for doc_id, text in enumerate(texts)
    }


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.text("as' \n1é\xa0", max_size=30), min_size=1, max_size=5),
    st.randoms(use_true_random=False),
)
def test_random_byte_ngram_vocabulary_matches_tiktoken(texts, rng):
    data = "".join(texts).encode()
    ngrams = sorted(
        {
            data[start : start + size]
            for size in (2, 3, 4)
            for start in range(len(data) - size + 1)
        }
    )
    ranks = BYTE_RANKS | {
        token: rank
        for rank, token in enumerate(rng.sample(ngrams, len(ngrams) * 2 // 3), 256)
    }
    model = BytePairModel(serialise_model(ranks))
    ids = byte_pairs._Encoder(model)(pa.array(texts))
    assert ids.to_pylist() == list(
        map(make_tiktoken_encoding(ranks).encode_ordinary, texts)
    )
    assert byte_pairs._Decoder(model)(ids).to_pylist() == [
        text.encode() for text in texts
    ]


def test_piece_score_is_negative_rank():
    model = SentencePieceProcessor(
        model_proto=serialise_model(BYTE_RANKS | {b"ab": 700, b" ab": 300})
    )
    assert model.get_score([0, 255, 256, 257]) == [0, -255, -300, -700]


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, BYTE_RANKS | {b"ab": 5}, BYTE_RANKS | {b"ab": 1 << 30}]
)
def test_rejects_invalid_vocabulary(ranks):
    with pytest.raises(ValueError):
        serialise_model(ranks)


def test_unknown_and_null_ids_decode_to_null(spark):
    rows = [
        (0, [104, 105]),
        (1, []),
        (2, None),
        (3, [104, None]),
        (4, [256]),
        (5, [-1]),
        (6, [0xC3]),
    ]
    tokens_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    decoded = collect_by_doc_id(
        decode_tokens(tokens_df, BytePairModel(serialise_model(BYTE_RANKS))), "decoded"
    )
    assert decoded == {0: b"hi", 1: b"", 2: None, 3: None, 4: None, 5: None, 6: b"\xc3"}


def test_handles_duplicates_column_conflicts_invalid_utf8_and_empty_input(spark):
    model = BytePairModel(serialise_model(BYTE_RANKS))
    docs_df = make_documents(spark, [(None, "a"), (None, "a")]).withColumns(
        {"token_ids": F.lit("old"), "extra": F.lit(7)}
    )
    assert [
        (row.token_ids, row.extra) for row in encode_texts(docs_df, model).collect()
    ] == [([97], 7)] * 2
    # The invalid UTF-8 text is synthetic test data.
    malformed_df = docs_df.withColumn("text", F.unhex(F.lit("61FF")).cast("string"))
    assert round_trip(malformed_df, model)[None][1] == "a\ufffd".encode()
    assert round_trip(make_documents(spark, [(1, None)]), model) == {1: ([], b"")}
    assert round_trip(make_documents(spark, []), model) == {}


def test_job_matches_tiktoken_digests_and_encodes_once(spark, corpus_dir):
    encode = make_tiktoken_encoding(load_ranks(RANK_FILE)).encode_ordinary

    def compute_expected(text: str) -> tuple:
        ids = encode(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    result_df = token_round_trip(spark, corpus_dir)
    assert collect_by_doc_id(result_df, *result_df.columns[1:]) == {
        row["doc_id"]: compute_expected(row["text"] or "") for row in rows
    }
    plan = result_df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("token_ids(") == 1 and "Exchange" not in plan
