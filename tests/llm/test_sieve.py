import pytest
from pyspark.sql import functions as F

from saletide.llm.sieve import bloom_prefilter


def hashes(spark, count):
    return spark.range(count).withColumn("hash", F.xxhash64("id"))


@pytest.mark.parametrize(
    ("slots", "most_others"), [(1, 95_000), (1024, 1_500), (1 << 20, 5)]
)
def test_keeps_each_matching_row_once_with_bounded_false_positives(
    spark, slots, most_others
):
    keys_df = hashes(spark, 5_000)
    result = bloom_prefilter(
        hashes(spark, 100_000), keys_df.union(keys_df), "hash", slots
    ).toArrow()
    ids = sorted(result["id"].to_pylist())
    assert result.column_names == ["id", "hash"]
    assert ids[:5_000] == list(range(5_000))
    assert len(ids) - 5_000 <= most_others


def test_null_hashes_and_empty_inputs_return_no_rows(spark):
    null_hashes_df = spark.range(3).withColumn("hash", F.lit(None).cast("long"))
    assert bloom_prefilter(
        null_hashes_df, null_hashes_df.union(hashes(spark, 500)), "hash", 1
    ).isEmpty()
    assert bloom_prefilter(hashes(spark, 5), hashes(spark, 0), "hash").isEmpty()
    assert bloom_prefilter(hashes(spark, 0), hashes(spark, 5), "hash").isEmpty()
