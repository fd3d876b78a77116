"""Weighted source mixing: order each source randomly, take prefix sums of sizes, and truncate at the exact budget."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saletide.llm.documents import WORD_PATTERN, temp_column_name, text_or_empty
from saletide.session import shuffle_partitions
from saletide.workspace import materialize

_PLAN_FIELDS = ("size", "source_size", "target", "taken")
_RANGES_PER_PARTITION = 16
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how much of each source is sampled into a mix.

    ``weights`` is either a mapping from source to weight, which excludes unlisted sources, or a sequence assigned
    round-robin to the sources in code-point order, nulls last. The mix contains ``share`` times the corpus word
    count, with each source capped at ``max_epochs`` epochs. Any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 42


def _source_sort_key() -> Column:
    """Return a non-null string key that sorts by source, nulls last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def _size_and_sampling_key(docs: DataFrame, seed: int) -> Column:
    """Return a struct of a document's source key, hash range, random sampling key and word count.

    Hashes are uniform, so fixed ranges balance a source of any size without sampling and are stable across retries.
    """
    range_bits = (
        _RANGES_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    ).bit_length()
    key = F.xxhash64(F.lit(seed), "doc_id", text_or_empty())
    return F.struct(
        _source_sort_key().alias("source"),
        F.shiftright(key, 64 - range_bits).alias("range"),
        key.alias("key"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
    )


def _preceding_size(partition_cols: Sequence[str], order: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _rank_sources(sources: DataFrame) -> DataFrame:
    """Add each source's zero-based ``rank``. Sources are range-partitioned, and only partition counts are collected."""
    partitioned = materialize(
        sources.repartitionByRange("source").withColumn("range", F.spark_partition_id())
    )
    counts = dict(partitioned.groupBy("range").count().collect())
    offsets = accumulate(
        (counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))),
        initial=0,
    )
    local_rank = F.row_number().over(Window.partitionBy("range").orderBy("source")) - 1
    return partitioned.withColumn(
        "rank", F.lit(list(offsets))[F.col("range")] + local_rank
    ).drop("range")


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        pairs = [
            ("1" if source is None else f"0{source}", float(weight))
            for source, weight in weights.items()
        ]
        weight_map = F.create_map(*[F.lit(value) for pair in pairs for value in pair])
        return sources.withColumn(
            "weight",
            F.coalesce(F.try_element_at(weight_map, F.col("source")), F.lit(0.0)),
        )
    round_robin_weight = F.lit([float(weight) for weight in weights])[
        (F.col("rank") % len(weights)).cast("int")
    ]
    return _rank_sources(sources).withColumn("weight", round_robin_weight)


def _compute_targets(range_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size and target, raising the words per unit weight until no more sources hit their cap."""
    sizes = range_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(_assign_weights(sizes, config.weights))
    max_words = F.col("source_size") * float(config.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= F.col("weight") * words_per_weight
        remaining_budget = F.sum("source_size") * config.share - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(max_words, F.col("weight") * words_per_weight).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _with_plan(docs: DataFrame, config: MixConfig, plan_col: str) -> DataFrame:
    """Add a struct column named ``plan_col`` that contains the ``_PLAN_FIELDS``."""
    keyed = docs.select(
        F.struct("*").alias("doc"),
        _size_and_sampling_key(docs, config.seed).alias("place"),
    )
    keyed = keyed.select("doc", "place.*")
    range_sizes = materialize(
        keyed.groupBy("source", "range").agg(F.sum("size").alias("size"))
    )
    offsets = range_sizes.select(
        "source", "range", _preceding_size(["source"], ["range"]).alias("offset")
    )
    ranges = materialize(offsets.join(_compute_targets(range_sizes, config), "source"))

    word_offset = F.col("offset") + _preceding_size(
        ["source", "range"], ["key", "size"]
    )
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    partial_epoch_words = F.least(
        F.col("size"), F.greatest(budget % epoch_size - word_offset, F.lit(0))
    )
    sampled_words = (
        F.call_function("div", budget, epoch_size) * F.col("size") + partial_epoch_words
    )
    planned = keyed.join(ranges, ["source", "range"]).withColumn("taken", sampled_words)
    return planned.select("doc.*", F.struct(*_PLAN_FIELDS).alias(plan_col))


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Add each document's word count (``size``), its source's ``source_size`` and ``target``, and the words ``taken``.

    A source's budget is its rounded target. The budget is met exactly, first with as many full epochs as fit and
    then with documents in random order, truncating the last one. The plan is deterministic given the rows and seed.

    Null and empty texts have size 0 and are never sampled. Null sources are treated as a single source. Rows with a
    null or duplicate ``doc_id`` get no special handling. Empty input produces empty output.

    Prefix sums are computed within ranges of the random key and offset by the sizes of preceding ranges, so a
    source of any size is distributed across all tasks. The documents are shuffled once.
    """
    plan_col = temp_column_name()
    return (
        _with_plan(docs, config, plan_col)
        .withColumns({name: F.col(plan_col)[name] for name in _PLAN_FIELDS})
        .drop(plan_col)
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Build the mix planned by ``plan_mix``: one row per document and zero-based ``epoch``, with its ``size`` in words.

    Unsampled documents are dropped. At most one row per source has its text truncated, at a word boundary.
    ``size`` and ``epoch`` overwrite input columns with those names; all other columns pass through.
    """
    plan_col = temp_column_name()
    size = F.col(plan_col)["size"]
    sampled_words = F.col(plan_col)["taken"]
    epochs = F.sequence(
        F.lit(0),
        F.call_function("div", sampled_words - 1, F.greatest(size, F.lit(1))).cast(
            "int"
        ),
    )
    exploded = (
        _with_plan(docs, config, plan_col)
        .filter(sampled_words > 0)
        .withColumn("epoch", F.explode(epochs))
    )
    n_words = F.least(size, sampled_words - F.col("epoch") * size)
    truncated_text = F.array_join(
        F.slice(F.split("text", _WORD_END_PATTERN), 1, n_words.cast("int")), ""
    )
    mixed = exploded.withColumns(
        {
            "text": F.when(n_words < size, truncated_text).otherwise(F.col("text")),
            "size": n_words,
        }
    )
    return mixed.drop(plan_col)
