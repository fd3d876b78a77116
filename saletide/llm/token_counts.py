"""Count tokens by batch encoding in an Arrow UDF that returns only the counts."""

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from saletide.llm.batches import get_bytes_and_offsets, text_slices
from saletide.llm.documents import text_or_empty
from saletide.workspace import ship_package

BATCH_BYTES = 4 << 20
MAX_TOKENIZER_BYTES = 64 << 20

# UTF-8 lead bytes of multi-byte characters that may be whitespace or be removed by normalisation.
_TWO_BYTE_LEAD = 0xC2
_THREE_BYTE_LEADS = (0xE1, 0xE2, 0xE3, 0xEF)
# Prepended to segments after a split point so that the tokenizer doesn't treat them as the start of a text.
_DUMMY_PREFIX = "a"


class _SentencePieceTokenizer:
    """Wrapper for a SentencePiece model. Texts can be split before a space if no piece spans one."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        self.splits_at_spaces = not any(
            re.search("[^▁][▁ ]", piece) for piece in pieces
        )

    def lengths(self, texts: list[str]) -> np.ndarray:
        return np.fromiter(
            map(len, self._model.encode(texts, num_threads=1)), np.int64, len(texts)
        )


class _FastTokenizer:
    """Wrapper for a Hugging Face ``tokenizers`` file.

    Texts can be split before a space if the pre-tokenizer splits there and no added token contains a space or strips
    trailing whitespace.
    """

    def __init__(self, content: bytes):
        self._model = Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        pre_tokenizer = self._model.pre_tokenizer
        added_tokens = self._model.get_added_tokens_decoder().values()
        self.splits_at_spaces = (
            pre_tokenizer is not None
            and all(
                len(pre_tokenizer.pre_tokenize_str(f"{char} {char}")) > 1
                for char in "a1."
            )
            and not any(" " in token.content or token.rstrip for token in added_tokens)
        )

    def lengths(self, texts: list[str]) -> np.ndarray:
        encoded = self._model.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(map(len, encoded), np.int64, len(texts))


_ENCODERS = {".model": _SentencePieceTokenizer, ".json": _FastTokenizer}
_Encoder = _SentencePieceTokenizer | _FastTokenizer


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces that follow a visible character. No token spans these boundaries."""
    spaces = np.flatnonzero(data[3:] == ord(" ")) + 3
    previous_byte = data[spaces - 1]
    is_ambiguous = (data[spaces - 2] == _TWO_BYTE_LEAD) | np.isin(
        data[spaces - 3], _THREE_BYTE_LEADS
    )
    return spaces[(previous_byte > ord(" ")) & (previous_byte != 0x7F) & ~is_ambiguous]


def _count_segment_tokens(
    encoder: _Encoder, segments: pa.Array, prefix: str, batch_bytes: int
) -> np.ndarray:
    """Count the tokens that each segment adds to ``prefix``. Duplicate segments in a batch are encoded once."""
    lengths = np.empty(len(segments), np.int64)
    for chunk in text_slices(segments, batch_bytes):
        dict_encoded = segments[chunk].dictionary_encode()
        counts = encoder.lengths(
            [
                prefix,
                *(prefix + segment for segment in dict_encoded.dictionary.to_pylist()),
            ]
        )
        lengths[chunk] = counts[1:][dict_encoded.indices.to_numpy()] - counts[0]
    return lengths


def _count(encoder: _Encoder, texts: pa.Array, batch_bytes: int) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(texts)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    is_split_point = is_text_start.copy()
    if encoder.splits_at_spaces:
        is_split_point[_find_safe_split_points(data)] = True
    split_points = np.flatnonzero(is_split_point)
    segments = pa.LargeStringArray.from_buffers(
        len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
    )
    is_first = is_text_start[split_points[:-1]]
    lengths = np.empty(len(segments), np.int64)
    lengths[is_first] = _count_segment_tokens(
        encoder, segments.filter(is_first), "", batch_bytes
    )
    lengths[~is_first] = _count_segment_tokens(
        encoder, segments.filter(~is_first), _DUMMY_PREFIX, batch_bytes
    )
    return np.diff(
        np.concatenate(([0], np.cumsum(lengths)))[
            np.searchsorted(split_points, offsets)
        ]
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the token count of the full text without added special tokens.

    ``tokenizer_path`` is a local SentencePiece ``.model`` or ``tokenizers`` ``.json`` file, which is broadcast to
    the executors. Texts are split at boundaries that no token can span, and the segments are encoded in batches of
    about ``batch_bytes``, so the encoder's memory use doesn't depend on text length. A segment with no safe split
    point is encoded whole. No shuffle is needed, and only the counts are returned from Python.

    Null and empty texts have a count of 0. Each row is counted independently, regardless of duplicates or other
    columns. Empty input gives empty output.
    """
    path = Path(tokenizer_path)
    if path.suffix not in _ENCODERS or path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"Expected a .model or .json file of at most {MAX_TOKENIZER_BYTES} bytes: {path}"
        )
    encoder_cls = _ENCODERS[path.suffix]
    content = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_cls(content.value)
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            for chunk in text_slices(texts, batch_bytes):
                counts[chunk] = _count(encoder, texts[chunk], batch_bytes)
            yield pa.array(counts)

    ship_package(docs.sparkSession)
    text = text_or_empty()
    return docs.withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": token_count(text)}
    )
