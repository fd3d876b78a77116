"""Utilities for running vectorized code over size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from saletide.operators.skew import repartition_for_compute
from saletide.workspace import ship_package

# Vectorized code needs several times its input size in memory, so batches are kept much smaller than Spark's.
BATCH_BYTES = 2 << 20

BatchFunction = Callable[[pa.RecordBatch], pa.RecordBatch]


def balanced_slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split a sequence into contiguous slices of about ``target_size`` each, exceeding it by at most one item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    return [
        slice(*bounds)
        for bounds in pairwise([*find_run_starts(slice_ids).tolist(), len(sizes)])
    ]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(([len(values) > 0], values[1:] != values[:-1]))
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), values
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace. Return the vocabulary and each occurrence's word and text index, in order."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    nonempty = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(nonempty).dictionary_encode()
    return (
        coded.dictionary,
        coded.indices.to_numpy(),
        pc.list_parent_indices(word_lists).filter(nonempty).to_numpy(),
    )


def text_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> list[slice]:
    """Split non-null texts into contiguous slices of about ``batch_bytes`` bytes each."""
    return balanced_slices(pc.binary_length(texts).to_numpy(), batch_bytes)


def map_texts(
    df: DataFrame, func: BatchFunction, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Apply ``func`` to batches with about ``batch_bytes`` bytes in the ``text`` column."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], batch_bytes):
                yield func(batch[chunk])

    ship_package(df.sparkSession)
    return df.mapInArrow(map_batches, schema)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch]) if pending else batch
        starts = find_run_starts(batch[key].to_numpy())
        rows_per_batch = max(1, batch_bytes * len(batch) // batch.nbytes)
        for group_slice in balanced_slices(np.diff(starts), rows_per_batch):
            yield batch[starts[group_slice.start] : starts[group_slice.stop]]
        pending = [batch[starts[-1] :]]
    yield from pending


def map_groups(
    df: DataFrame,
    key: str,
    func: BatchFunction,
    schema: str,
    order: Sequence[str] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the numeric ``key`` and then by ``order``.

    Each call processes many small groups, avoiding the per-group overhead of ``applyInArrow``. The caller must
    bound the group size.
    """
    ship_package(df.sparkSession)
    sorted_df = repartition_for_compute(df, key).sortWithinPartitions(key, *order)
    return sorted_df.mapInArrow(
        lambda batches: map(func, _rebatch_by_group(batches, key, batch_bytes)), schema
    )


def get_column_type(df: DataFrame, name: str) -> str:
    """Return a column's data type in the form used in schema strings."""
    return df.schema[name].dataType.simpleString()
