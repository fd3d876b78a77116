"""Byte-level BPE tokenization from a rank file, using a SentencePiece model serialized directly from the ranks.

SentencePiece merges the adjacent pair whose merged piece has the highest score, leftmost first, while a rank file
prioritizes the lowest rank. To match, each byte is mapped to one character, each token becomes a piece scored by
its negated rank, and normalization is disabled. No model is trained.
"""

import base64
import codecs
import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from saletide.llm.batches import to_list_array, text_slices
from saletide.llm.documents import temp_column_name, text_or_empty
from saletide.workspace import ship_package

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_RANK_FILE_BYTES = 64 << 20
OUTPUT_TYPES = {"token_ids": "array<int>", "packed_ids": "binary", "decoded": "binary"}

# Letters and numbers added after Unicode 16. Common tokenizers treat them as unassigned code points when splitting.
_RECENT_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_CODE_POINT_PATTERN = (
    "[" + regex.sub(r"\s*(\w+)\s*", r"\\x{\1}", _RECENT_CODE_POINTS) + "]"
)
_UNASSIGNED_CHAR = "\uffff"

# Byte b maps to code point 256 + b. SentencePiece treats no character in this range specially.
_BYTE_CHARACTERS = "".join(map(chr, range(256, 512)))
_UNKNOWN_PIECE = "<unk>"
# Scores are float32, which represents integers exactly up to this value.
_MAX_RANK = 1 << 24
_PRE_TOKEN_BATCH_SIZE = 1 << 19
_ID_LIST_TYPE = pa.list_(pa.int32())


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_message(
    fields: Iterable[tuple[int, int | float | bytes]],
) -> bytes:
    """Encode (field number, value) pairs in the protobuf wire format."""

    def encode_field(field_number: int, value: int | float | bytes) -> bytes:
        if isinstance(value, bytes):
            return (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
        if isinstance(value, float):
            return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        return _encode_varint(field_number << 3) + _encode_varint(value)

    return b"".join(encode_field(*field) for field in fields)


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_CHARACTERS)[0]


def _piece_to_token(piece: str) -> bytes:
    return bytes(map(_BYTE_CHARACTERS.index, piece))


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialize a SentencePiece BPE model whose merge order follows ``ranks``."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for every byte")
    if len(set(ranks.values())) < len(ranks) or not all(
        0 <= rank <= _MAX_RANK for rank in ranks.values()
    ):
        raise ValueError(f"Ranks have to be distinct and lie in 0..{_MAX_RANK}")
    # Field numbers follow the public SentencePiece model schema. A piece has a text (1), a score (2) and a type (3).
    tokens = sorted(filter(None, ranks), key=ranks.get)
    pieces = [
        _encode_protobuf_message(
            [(1, _token_to_piece(token).encode()), (2, -float(ranks[token]))]
        )
        for token in tokens
    ]
    unk_piece = _encode_protobuf_message([(1, _UNKNOWN_PIECE.encode()), (3, 2)])
    bpe_spec = _encode_protobuf_message([(3, 2)])
    # Disable the dummy prefix (3), whitespace collapsing (4) and whitespace escaping (5).
    normalizer = _encode_protobuf_message([(1, b"identity"), (3, 0), (4, 0), (5, 0)])
    return _encode_protobuf_message(
        [
            *[(1, piece) for piece in (*pieces, unk_piece)],
            (2, bpe_spec),
            (3, normalizer),
        ]
    )


@dataclass(frozen=True)
class BytePairModel:
    """A serialized BPE model and its pre-tokenization pattern. Each match of the pattern is encoded separately."""

    serialised: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairModel":
        """Load a local rank file. Each line holds a Base64-encoded token and its rank, which is also its token ID."""
        if Path(path).stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(
                f"Expected a rank file of at most {MAX_RANK_FILE_BYTES} bytes: {path}"
            )
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            serialise_model(
                {base64.b64decode(token): int(rank) for token, rank in lines}
            ),
            pattern,
        )


class _PieceModel:
    """A loaded SentencePiece model with a mapping from piece IDs to token IDs."""

    def __init__(self, model: BytePairModel):
        self.processor = SentencePieceProcessor(model_proto=model.serialised)
        piece_ids = list(range(self.processor.unk_id()))
        self.pieces = self.processor.id_to_piece(piece_ids)
        self.token_ids = -np.array(self.processor.get_score(piece_ids)).astype(np.int32)


class _Encoder(_PieceModel):
    def __init__(self, model: BytePairModel):
        super().__init__(model)
        self._pattern = regex.compile(model.pattern)
        self._whole = {piece: [piece_id] for piece_id, piece in enumerate(self.pieces)}

    def _split(self, text: str, masked_text: str) -> Iterable[Sequence[str]]:
        """Split ``text`` into batches of pre-tokens, using match offsets from the equal-length ``masked_text``."""
        if (
            len(text) <= _PRE_TOKEN_BATCH_SIZE
            and text == masked_text
            and not self._pattern.groups
        ):
            return [self._pattern.findall(text, concurrent=False)]
        matches = self._pattern.finditer(masked_text, concurrent=False)
        return batched(
            (text[match.start() : match.end()] for match in matches),
            _PRE_TOKEN_BATCH_SIZE,
        )

    def _merge(self, pre_tokens: Sequence[str]) -> pa.ListArray:
        """Return each pre-token's piece IDs. One already in the vocabulary stays whole, even if no merges reach it."""
        dict_array = pa.array(pre_tokens, pa.binary()).dictionary_encode()
        distinct = list(
            map(_token_to_piece, dict_array.dictionary.to_numpy(zero_copy_only=False))
        )
        piece_ids = list(
            map(
                self._whole.get,
                distinct,
                self.processor.encode(distinct, num_threads=1),
            )
        )
        return pa.array(piece_ids, _ID_LIST_TYPE).take(dict_array.indices)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        n_pre_tokens = [0] * (1 + len(texts))

        def iter_pre_token_batches() -> Iterator[Sequence[str]]:
            masked_texts = pc.replace_substring_regex(
                texts, _RECENT_CODE_POINT_PATTERN, _UNASSIGNED_CHAR
            )
            for i, text_pair in enumerate(
                zip(texts.to_pylist(), masked_texts.to_pylist()), 1
            ):
                for batch in self._split(*text_pair):
                    n_pre_tokens[i] += len(batch)
                    yield batch

        merged = map(
            self._merge,
            batched(
                chain.from_iterable(iter_pre_token_batches()), _PRE_TOKEN_BATCH_SIZE
            ),
        )
        piece_ids = pa.chunked_array(merged, _ID_LIST_TYPE).combine_chunks()
        text_offsets = piece_ids.offsets.to_numpy()[np.cumsum(n_pre_tokens)]
        return to_list_array(
            self.token_ids[piece_ids.values.to_numpy()], np.diff(text_offsets)
        )


class _Decoder(_PieceModel):
    def __init__(self, model: BytePairModel):
        super().__init__(model)
        self._tokens = pa.array(map(_piece_to_token, self.pieces), pa.binary())

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        tokens = self._tokens.take(pc.index_in(ids.flatten(), pa.array(self.token_ids)))
        decoded = pc.binary_join(
            to_list_array(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
        )
        return pc.if_else(ids.is_valid(), decoded, None)


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    offsets = 4 * ids.offsets.to_numpy()
    data = ids.values.to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def encode_texts(
    docs_df: DataFrame, model: BytePairModel, outputs: Sequence[str] = ("token_ids",)
) -> DataFrame:
    """Tokenize each text in full, encoding each match of the model's pattern separately, and add the ``outputs``.

    The available columns are ``token_ids``, ``packed_ids`` (the same IDs as little-endian uint32, the format of
    training shards) and ``decoded`` (the IDs decoded back to bytes). There are no special tokens, so their strings
    are encoded as ordinary text. No shuffle is needed, and a long text's pre-tokens are never all in memory at once.

    Null and empty texts produce no tokens. Invalid UTF-8 is replaced with U+FFFD. Every row, including duplicates,
    is encoded independently of other rows and columns. Empty input produces an empty DataFrame.
    """
    model_bc = docs_df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(
        StructType.fromDDL(
            ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
        )
    )
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(model_bc.value)
        builders = {
            "token_ids": lambda ids: ids,
            "packed_ids": _pack_token_ids,
            "decoded": _Decoder(model_bc.value),
        }
        for texts in batches:
            chunks = (encoder(texts[text_slice]) for text_slice in text_slices(texts))
            results = (
                pa.StructArray.from_arrays(
                    [builders[name](ids) for name in outputs], outputs
                )
                for ids in chunks
            )
            yield pa.concat_arrays(list(results))

    ship_package(docs_df.sparkSession)
    # Mark the UDF as nondeterministic so the optimizer doesn't re-evaluate it for each reference to the result.
    result_col = temp_column_name()
    nondeterministic_udf = encode_udf.asNondeterministic()
    encoded_df = docs_df.withColumn(
        result_col, nondeterministic_udf(F.make_valid_utf8(text_or_empty()))
    )
    return encoded_df.withColumns(
        {name: F.col(result_col)[name] for name in outputs}
    ).drop(result_col)


def decode_tokens(df: DataFrame, model: BytePairModel) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may be invalid UTF-8 if the IDs were truncated.

    The result is empty for an empty list, and null if the list is null or contains a null or out-of-vocabulary ID.
    """
    model_bc = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Decoder(model_bc.value), batches)

    ship_package(df.sparkSession)
    return df.withColumn("decoded", decode_udf("token_ids"))
