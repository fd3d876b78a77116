"""A Bloom filter stored as a small table, used to drop most unmatched rows before a shuffle with no false negatives.

Each hash selects one 64-bit slot and a few bits within it (Putze, Sanders and Singler, "Cache-, hash- and
space-efficient Bloom filters", 2007), so the filter can be built with ``bit_or`` and probed with a broadcast join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saletide.llm.documents import temp_column_name

# Limits the broadcast to about 64 MB. The false positive rate is 1% with five million hashes in the filter
# and 5% with ten million.
BLOOM_FILTER_SLOTS = 1 << 20
_BITS_PER_HASH = 4
_BIT_INDEX_WIDTH = 6


def _slot_index(hash_col: Column, slots: int) -> Column:
    return F.pmod(
        F.shiftright(hash_col, _BITS_PER_HASH * _BIT_INDEX_WIDTH), F.lit(slots)
    )


def _bit_mask(hash_col: Column) -> Column:
    bit_positions = [
        F.shiftright(hash_col, i * _BIT_INDEX_WIDTH).bitwiseAND(63)
        for i in range(_BITS_PER_HASH)
    ]
    one = F.lit(1).cast("long")
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        [F.call_function("shiftleft", one, pos.cast("int")) for pos in bit_positions],
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, column: str, slots: int = BLOOM_FILTER_SLOTS
) -> DataFrame:
    """Keep the rows whose 64-bit hash in ``column`` may be in ``keys_df``, without shuffling ``df``.

    At most ``slots`` (index, bitmask) pairs are broadcast, regardless of the number of keys. The result can contain
    false positives, more of them with fewer slots, so follow this with an exact join. Rows with a null hash are
    dropped, and no row is duplicated.
    """
    hash_col = F.col(column)
    slot_name = temp_column_name()
    bits_name = temp_column_name()
    bloom_filter = keys_df.groupBy(_slot_index(hash_col, slots).alias(slot_name)).agg(
        F.bit_or(_bit_mask(hash_col)).alias(bits_name)
    )
    probed = df.withColumn(slot_name, _slot_index(hash_col, slots)).join(
        F.broadcast(bloom_filter), slot_name
    )
    return probed.filter(
        _bit_mask(hash_col).bitwiseAND(F.bitwise_not(bits_name)) == 0
    ).drop(slot_name, bits_name)
