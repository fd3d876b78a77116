"""Suffix-array deduplication: remove every byte of a long substring that also occurs at another position.

Equal substrings are adjacent in a suffix array. The array is built in buckets, with suffixes partitioned by
minimizer: the smallest hash among the long k-mers in their first ``length`` bytes. Equal substrings share a
minimizer, as do runs of consecutive suffixes, so each run is shuffled as a single chunk of text. Hashes are only
used for partitioning; every removal is based on a byte comparison.

Three optimizations reduce the sorting work. A bucket with a single chunk cannot contain a repeat, so its bytes are
never shuffled. Identical chunks are counted before the shuffle and sorted once. A bucket that is too large for one
task is repartitioned using longer k-mers, and ultimately the whole substring.

A passage of many short words can fall below the byte threshold. To detect these too, the same suffix array is built
over the texts with every word encoded as a fixed-width hash.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saletide.functions.arrays import bind_once
from saletide.llm.batches import (
    get_column_type,
    map_groups,
    map_texts,
    concat_ranges,
    get_bytes_and_offsets,
    find_run_starts,
    splitmix64,
    split_words,
)
from saletide.llm.documents import (
    ROW_KEY_COLUMN,
    row_key,
    text_or_empty,
    join_document_results,
)
from saletide.llm.suffix_sort import WORD_BYTES, sort_suffixes, read_uint64_words
from saletide.workspace import materialize, temporary_tables

MIN_REPEAT_BYTES = 400
PASSAGE_WORDS = 51
MAX_BUCKET_SUFFIXES = 100_000

# Number of k-mers per minimizer window, for the first pass and for each repartitioning of oversized buckets.
_MINIMIZER_WINDOWS = (256, 16, 1)
_CACHED_BYTES = 1 << 15
_WORD_HASH_BYTES = 4


def _doubling_shifts(current_width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a window to ``target_width`` by repeatedly combining it with a shifted copy."""
    shifts = []
    while current_width < target_width:
        shifts.append(min(current_width, target_width - current_width))
        current_width += shifts[-1]
    return shifts


def _minimizers(
    data: np.ndarray, length: int, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimizer of the substring at each position, and whether it is the hash of its first k-mer."""
    minimizers = np.zeros(len(data) + 1, np.uint64)
    is_first = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data) - length + 1, _CACHED_BYTES):
        kmer_hashes = splitmix64(
            read_uint64_words(data[start : start + _CACHED_BYTES + length - 1])
        )
        for level, shift in enumerate(_doubling_shifts(WORD_BYTES, length - reach + 1)):
            kmer_hashes = (
                kmer_hashes[:-shift] * pow(0x9E3779B97F4A7C15, 1 << level, 1 << 64)
                + kmer_hashes[shift:]
            )
        minima = kmer_hashes
        for shift in _doubling_shifts(1, reach):
            minima = np.minimum(minima[:-shift], minima[shift:])
        minimizers[start : start + len(minima)] = minima
        is_first[start : start + len(minima)] = minima == kmer_hashes[: len(minima)]
    return minimizers.view(np.int64), is_first


def _split_by_minimizer(
    batch: pa.RecordBatch, length: int, reach: int
) -> pa.RecordBatch:
    """Split texts into chunks of at most ``reach`` suffixes that share a minimizer.

    Only a ``periodic`` chunk can contain a repeat within itself.
    """
    data, offsets = get_bytes_and_offsets(batch["text"])
    minimizers, is_first = _minimizers(data, length, reach)
    suffix_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.unique(
        np.concatenate((find_run_starts(minimizers), offsets, suffix_ends))
    )
    starts, ends = boundaries[:-1], boundaries[1:]
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    # If the minimizer is unchanged after its k-mer leaves the window, it must occur twice.
    periodic = np.logical_or.reduceat(
        is_first[:-1] & (minimizers[1:] == minimizers[:-1]), starts
    )
    n_chunks = np.where(
        starts < suffix_ends[row_indices], -((starts - ends) // reach), 0
    )
    run_indices = np.repeat(np.arange(len(starts)), n_chunks)
    chunk_starts = starts[run_indices] + reach * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    return pa.record_batch(
        {
            ROW_KEY_COLUMN: batch[ROW_KEY_COLUMN].take(row_indices[run_indices]),
            "start": (chunk_starts - offsets[row_indices[run_indices]]).astype(
                np.int32
            ),
            "suffixes": np.minimum(ends[run_indices] - chunk_starts, reach).astype(
                np.int32
            ),
            "bucket": minimizers[chunk_starts],
            "periodic": periodic[run_indices],
        }
    )


def _sort_buckets(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """For each ``single`` chunk, return the runs of suffixes that tie with a neighbour in the bucket's suffix array.

    Duplicated chunks are already known to be repeats, so they are sorted only if their bucket also has a unique chunk.
    """
    data, offsets = get_bytes_and_offsets(batch["text"])
    buckets = batch["bucket"].to_numpy()
    suffix_counts = (np.diff(offsets) - length + 1) * np.isin(
        buckets, batch["bucket"].filter(batch["single"]).to_numpy()
    )
    bucket_sizes = np.add.reduceat(suffix_counts, find_run_starts(buckets))
    suffixes, ranks = sort_suffixes(
        data,
        concat_ranges(offsets[:-1], suffix_counts),
        bucket_sizes[bucket_sizes > 0],
        length,
    )
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffixes[np.bincount(ranks)[ranks] > 1]] = True
    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    runs = {
        ROW_KEY_COLUMN: batch[ROW_KEY_COLUMN].take(row_indices),
        "start": (starts - offsets[row_indices]).astype(np.int32),
        "suffixes": (ends - starts).astype(np.int32),
    }
    return pa.record_batch(runs).filter(batch["single"].take(row_indices))


def _find_candidate_pieces(texts: DataFrame, length: int, reach: int) -> DataFrame:
    """Return each text's chunks (``pieces``) whose bucket may contain a repeat, shuffling only hashes and positions."""
    schema = f"{ROW_KEY_COLUMN} {get_column_type(texts, ROW_KEY_COLUMN)}, start int, suffixes int, bucket long, periodic boolean"
    with temporary_tables() as store:
        chunks = store(
            map_texts(
                texts, partial(_split_by_minimizer, length=length, reach=reach), schema
            )
        )
        bucket_counts = chunks.groupBy("bucket").agg(
            F.sum(1 + F.col("periodic").cast("int")).alias("visits")
        )
        candidates = chunks.join(
            store(bucket_counts.filter(F.col("visits") > 1)), "bucket", "left_semi"
        )
        chunk_set = F.collect_set(F.struct("start", "suffixes", "bucket"))
        return materialize(
            candidates.groupBy(ROW_KEY_COLUMN).agg(chunk_set.alias("pieces"))
        )


def _find_repeated_runs(
    texts: DataFrame, length: int, window_sizes: list[int], max_suffixes: int
) -> DataFrame:
    """Return the runs of positions (``key``, ``start``, ``suffixes``) at which a repeated substring starts."""
    window_size, *smaller_windows = window_sizes
    chunk_text = F.substr("text", F.col("start") + 1, F.col("suffixes") + (length - 1))
    with temporary_tables() as store:
        candidates = _find_candidate_pieces(texts, length, window_size).hint(
            "shuffle_hash"
        )
        exploded = texts.join(candidates, ROW_KEY_COLUMN).select(
            ROW_KEY_COLUMN, "text", F.inline("pieces")
        )
        occurrences = store(
            exploded.withColumn("text", chunk_text).withColumn(
                "piece", F.unhex(F.sha2("text", 256))
            )
        )
        by_content = occurrences.groupBy(
            "bucket", F.col("piece").alias(ROW_KEY_COLUMN), "suffixes", "text"
        )
        chunks = store(by_content.agg((F.count("*") == 1).alias("single")))

        bucket_sizes = chunks.groupBy("bucket").agg(F.sum("suffixes").alias("size"))
        oversized_buckets = store(
            bucket_sizes.filter(
                (F.col("size") > max_suffixes) & F.lit(bool(smaller_windows))
            )
        )
        sortable_chunks = chunks.join(oversized_buckets, "bucket", "left_anti")
        schema = f"{ROW_KEY_COLUMN} binary, start int, suffixes int"
        runs = map_groups(
            sortable_chunks, "bucket", partial(_sort_buckets, length=length), schema
        )
        runs = runs.unionByName(
            chunks.filter(~F.col("single")).select(
                ROW_KEY_COLUMN, F.lit(0).alias("start"), "suffixes"
            )
        )
        if not oversized_buckets.isEmpty():
            overflow_chunks = store(
                chunks.join(oversized_buckets, "bucket", "left_semi").select(
                    ROW_KEY_COLUMN, "text"
                )
            )
            runs = runs.unionByName(
                _find_repeated_runs(
                    overflow_chunks, length, smaller_windows, max_suffixes
                )
            )

        offsets = occurrences.select(
            ROW_KEY_COLUMN, "piece", F.col("start").alias("offset")
        )
        runs_with_offsets = offsets.join(
            runs.withColumnRenamed(ROW_KEY_COLUMN, "piece"), "piece"
        )
        return materialize(
            runs_with_offsets.select(
                ROW_KEY_COLUMN,
                (F.col("offset") + F.col("start")).alias("start"),
                "suffixes",
            )
        )


def _merge_runs_into_spans(runs: DataFrame, length: int) -> DataFrame:
    """Return each text's sorted byte ranges of repeated substrings, merging overlapping and adjacent ranges."""
    window = Window.partitionBy(ROW_KEY_COLUMN).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        runs.withColumn("end", F.col("start") + F.col("suffixes") + (length - 1))
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(window))
        .groupBy(ROW_KEY_COLUMN, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(ROW_KEY_COLUMN)
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, max_bucket_suffixes: int
) -> DataFrame:
    eligible_texts = texts.filter(F.length("text") >= length)
    window_sizes = [
        size
        for size in _MINIMIZER_WINDOWS
        if length - size + 1 >= max(WORD_BYTES, length // 3)
    ]
    if _MINIMIZER_WINDOWS[1] < length // 2 and window_sizes[0] < _MINIMIZER_WINDOWS[0]:
        window_sizes.insert(0, length // 2)
    return materialize(
        _merge_runs_into_spans(
            _find_repeated_runs(
                eligible_texts, length, window_sizes, max_bucket_suffixes
            ),
            length,
        )
    )


def _hash_encode_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace each word in ``text`` with its hash, dropping the surrounding whitespace."""
    vocabulary, word_ids, row_indices = split_words(batch["text"])
    vocab_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, vocab_bytes), np.uint32, len(vocab_bytes)
    )[word_ids]
    offsets = _WORD_HASH_BYTES * row_indices.searchsorted(
        np.arange(len(batch) + 1)
    ).astype(np.int32)
    encoded = pa.Array.from_buffers(
        pa.binary(), len(batch), [None, pa.py_buffer(offsets), pa.py_buffer(hashes)]
    )
    return batch.drop_columns("text").append_column("text", encoded)


def _find_repeated_word_ranges(
    texts: DataFrame, min_words: int, max_bucket_suffixes: int
) -> DataFrame:
    """Return each text's ranges of ``words`` covered by a sequence of ``min_words`` words that also occurs elsewhere."""
    encoded = map_texts(
        texts,
        _hash_encode_words,
        f"{ROW_KEY_COLUMN} {get_column_type(texts, ROW_KEY_COLUMN)}, text binary",
    )

    def to_word_range(span: Column) -> Column:
        start = F.ceil(span["start"] / _WORD_HASH_BYTES)
        end = F.floor(span["end"] / _WORD_HASH_BYTES)
        return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))

    spans = _find_repeated_spans(
        encoded, _WORD_HASH_BYTES * min_words, max_bucket_suffixes
    )
    return spans.select(
        ROW_KEY_COLUMN, F.transform("spans", to_word_range).alias("words")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    # array_join only accepts strings; casting to string and back preserves the bytes.
    kept_segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substr(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(kept_segments, "").cast("binary")


def remove_repeated_passages(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    max_bucket_suffixes: int = MAX_BUCKET_SUFFIXES,
    passage_words: int | None = None,
) -> DataFrame:
    """Add ``removed_spans``, the maximal removed byte ranges (``start``, ``end``), and the remaining ``kept_bytes``.

    A byte of the UTF-8 encoded text is removed if it lies in a substring of ``length`` bytes that also occurs at
    another position, in the same text or a different one. All occurrences are removed. A span boundary may split a
    character, so ``kept_bytes`` is binary. ``max_bucket_suffixes`` bounds task memory and does not affect the result.

    If ``passage_words`` is set, ``repeated_words`` is also added: the maximal ranges of word positions covered by a
    repeated sequence of that many words, regardless of byte length. Words are split on ASCII whitespace and compared
    as 32-bit hashes. These ranges are only reported, so a hash collision cannot cause a removal.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Every row is a separate document
    regardless of ``doc_id``, so duplicate rows are treated like any other repeat. Empty input gives empty output.
    """
    if min(length, _WORD_HASH_BYTES * (passage_words or length)) < WORD_BYTES:
        raise ValueError(
            f"Strings have to be at least {WORD_BYTES} bytes long, and passages two words"
        )
    texts = docs.select(row_key().alias(ROW_KEY_COLUMN), text_or_empty().alias("text"))
    text_bytes = text_or_empty().cast("binary")
    repeats = _find_repeated_spans(
        texts.withColumn("text", text_bytes), length, max_bucket_suffixes
    )
    if passage_words:
        repeats = repeats.join(
            _find_repeated_word_ranges(texts, passage_words, max_bucket_suffixes),
            ROW_KEY_COLUMN,
            "full",
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = result["spans"]
        kept_bytes = F.when(spans.isNull(), text_bytes).otherwise(
            bind_once(text_bytes, lambda data: _remove_spans(data, spans))
        )
        word_columns = (
            {"repeated_words": F.coalesce(result["words"], F.array())}
            if passage_words
            else {}
        )
        return {
            "removed_spans": F.coalesce(spans, F.array()),
            "kept_bytes": kept_bytes,
            **word_columns,
        }

    return join_document_results(docs, repeats, build_output_columns)
