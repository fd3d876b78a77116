"""Convert DataFrame rows to blocks of NumPy matrices for iterative training."""

import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, Row

from saletide.session import configured
from saletide.workspace import ship_package

_BLOCK_BYTES = 4 << 20
_CODEC = "lz4"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_MAX_BATCH_ROWS = 10_000
_UNLIMITED_BATCH_BYTES = str(2**31 - 1)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one column per input row."""
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(flat.reshape(len(vectors), -1).T)


def row_indices_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> dict[tuple, np.ndarray]:
    """Map each key in a batch to its row indices."""
    if not keys:
        return {(): np.arange(batch.num_rows)}
    indexed = pa.table(batch.select(keys)).append_column(
        "_row", pa.array(np.arange(batch.num_rows))
    )
    groups = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
    key_values = zip(*[groups[key].to_pylist() for key in keys])
    return {
        key: indices.values.to_numpy()
        for key, indices in zip(key_values, groups["_row_list"])
    }


def _accumulate_blocks(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, list[np.ndarray]]]:
    buffers = defaultdict(list)

    def flush(key: tuple) -> tuple[tuple, list[np.ndarray]]:
        return key, [np.hstack(parts) for parts in zip(*buffers.pop(key))]

    for batch in batches:
        chunk_rows = max(1, batch.num_rows * _BLOCK_BYTES // max(batch.nbytes, 1))
        for chunk in (
            batch.slice(start, chunk_rows)
            for start in range(0, batch.num_rows, chunk_rows)
        ):
            matrices = [
                to_matrix(vectors) for vectors in chunk.drop_columns(keys).columns
            ]
            for key, indices in row_indices_by_key(chunk, keys).items():
                buffers[key].append(
                    [matrix.take(indices, axis=1) for matrix in matrices]
                )
                if (
                    sum(part.nbytes for parts in buffers[key] for part in parts)
                    >= _BLOCK_BYTES
                ):
                    yield flush(key)
    yield from map(flush, list(buffers))


def to_compressed_blocks(
    df: DataFrame, keys: Sequence[str] = (), row_bytes: int | None = None
) -> RDD:
    """Return the blocks of ``to_blocks`` compressed for caching. Decode them with ``decompressed``.

    Rows leave the JVM as Arrow batches, which is much faster than row-by-row serialization, and this is their only
    uncompressed transfer. Pass ``row_bytes``, if known, so that Spark doesn't recompute the batch size after each row.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _accumulate_blocks(batches, keys):
            content = pickle.dumps(block, pickle.HIGHEST_PROTOCOL)
            yield pa.record_batch(
                {
                    "content": [pa.compress(content, _CODEC, asbytes=True)],
                    "n_bytes": [len(content)],
                }
            )

    ship_package(df.sparkSession)
    batch_conf = {_BATCH_BYTES_SETTING: str(_BLOCK_BYTES)}
    if row_bytes:
        batch_rows = max(1, min(_MAX_BATCH_ROWS, _BLOCK_BYTES // row_bytes))
        batch_conf = {
            _BATCH_BYTES_SETTING: _UNLIMITED_BATCH_BYTES,
            _BATCH_ROWS_SETTING: str(batch_rows),
        }
    with configured(df.sparkSession, batch_conf):
        return df.mapInArrow(compress, "content binary, n_bytes long").rdd


def decompressed(block: Row) -> tuple[tuple, list[np.ndarray]]:
    """Decode a block from ``to_compressed_blocks`` into its key and matrices."""
    return pickle.loads(pa.decompress(block.content, block.n_bytes, _CODEC))


def to_blocks(
    df: DataFrame, keys: Sequence[str] = (), row_bytes: int | None = None
) -> RDD:
    """Return an RDD of ``(key, block)`` pairs without shuffling. Each block has one matrix per non-key column.

    Iterative training needs the RDD API for caching, checkpointing and tree aggregation. Block size is bounded in
    bytes, regardless of row width.
    """
    return to_compressed_blocks(df, keys, row_bytes).map(decompressed)
