"""Benchmark decontamination using spaced seeds, which detect overlaps even when a few words are substituted."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import comb
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saletide.functions.arrays import bind_once
from saletide.llm.documents import (
    ROW_KEY_COLUMN,
    find_matches,
    row_key,
    text_or_empty,
    join_document_results,
)
from saletide.llm.sieve import bloom_prefilter
from saletide.workspace import materialize

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Keeps the broadcast hash table of seeds under 100 MB.
MAX_BROADCAST_ROWS = 300_000


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive tokens of an item with at most ``substitutions`` replaced.

    A mask hashes the tokens at its ``#`` positions and skips those at ``.``. The masks must be lossless so that no
    overlap is missed: for any placement of the substitutions, some mask must fit in the window and avoid them all.

    An item shorter than ``window`` is treated as a single window, with its own mask and a proportional number of
    substitutions, rounded down.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("####.##", "###.#..##")

    def __post_init__(self):
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"The masks miss overlaps with substitutions at {replaced}"
                )

    def allowed(self, width: int) -> int:
        """Return the number of substitutions allowed in a window of ``width`` tokens."""
        return width * self.substitutions // self.window

    def masks_for(self, width: int) -> tuple[str, ...]:
        """Return lossless masks for windows of ``width`` tokens."""
        if width == self.window:
            return self.masks
        # Pigeonhole principle: with k substitutions, at least one of k + 1 equal segments is unchanged.
        return ("#" * (width // (self.allowed(width) + 1)),)

    def margin(self, widths: Sequence[int]) -> int:
        """Return the maximum offset of a seed from the start of its window, across the given window widths."""
        return max(
            width - len(mask) for width in widths for mask in self.masks_for(width)
        )


def _tokens() -> Column:
    return find_matches(F.lower(text_or_empty()), TOKEN_PATTERN)


def _extract_seeds(
    df: DataFrame, owner: Column, masks: Sequence[str], margin: int, window: int
) -> DataFrame:
    """Return one row per token position and mask, with the seed hash and its null-padded context tokens."""
    null_token = F.lit(None).cast("long")
    token_hashes = F.transform(_tokens(), lambda token: F.xxhash64(token))
    padded_hashes = F.concat(
        F.array_repeat(null_token, margin),
        token_hashes,
        F.array_repeat(null_token, window),
    )
    tokens = F.col("tokens")
    position = F.col("position")
    length = F.size(tokens) - margin - window

    def hash_seed(mask: str) -> Column:
        seed_tokens = [
            tokens[position + (margin + offset)] for offset in _mask_offsets(mask)
        ]
        return F.when(
            position + len(mask) <= length,
            F.xxhash64(F.lit(crc32(mask.encode())), *seed_tokens),
        )

    return (
        df.select(owner, padded_hashes.alias("tokens"))
        .withColumn("position", F.explode(F.sequence(F.lit(0), length)))
        .withColumn("seed", F.explode(F.array(*map(hash_seed, masks))))
        .withColumns(
            {"around": F.slice(tokens, position + 1, margin + window), "length": length}
        )
        .drop("tokens")
    )


def _verified_window_starts(rule: OverlapRule, margin: int) -> Column:
    """Return the start offsets, in a seed hit's context, of windows that match the item within the substitution limit."""

    def mismatch_cost(actual: Column, wanted: Column) -> Column:
        return F.coalesce((actual != wanted).cast("int"), F.lit(rule.window))

    max_substitutions = F.floor(F.col("width") * rule.substitutions / rule.window)
    return bind_once(
        F.zip_with("around", "item_around", mismatch_cost),
        lambda costs: F.filter(
            F.sequence(F.lit(0), F.lit(margin)),
            lambda start: F.reduce(
                F.slice(costs, start + 1, "width"), F.lit(0), lambda acc, x: acc + x
            )
            <= max_substitutions,
        ),
    )


def _explode_windows(rows: DataFrame, around: str, margin: int) -> DataFrame:
    """Explode the context column ``around`` into one row per ``start`` whose ``window`` lies fully within the text."""
    starts_df = rows.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(margin))))
    windows_df = starts_df.withColumn(
        "window", F.slice(around, F.col("start") + 1, "width")
    )
    return windows_df.filter(F.size(F.array_compact("window")) == F.col("width"))


def _with_full_seeds(
    windows: DataFrame, rule: OverlapRule, widths: Sequence[int]
) -> DataFrame:
    """Add a full-window ``seed`` for each placement of the allowed substitutions. Overlapping windows share a seed."""
    window, masks = F.col("window"), F.lit(None)
    for width in widths:
        placements = combinations(range(width), rule.allowed(width))
        width_masks = [
            "".join("." if offset in ignored else "#" for offset in range(width))
            for ignored in placements
        ]
        masks = F.when(F.size(window) == width, F.lit(width_masks)).otherwise(masks)
    seed_tokens = F.filter(
        window, lambda _, offset: F.substr("mask", offset + 1, F.lit(1)) == "#"
    )
    return (
        windows.withColumn("mask", F.explode(masks))
        .withColumn("seed", F.xxhash64("mask", seed_tokens))
        .drop("mask")
    )


def _matched(seeds: DataFrame, wanted: DataFrame, max_broadcast_rows: int) -> DataFrame:
    if wanted.count() <= max_broadcast_rows:
        return seeds.join(F.broadcast(wanted), "seed")
    return bloom_prefilter(seeds, wanted, "seed").join(wanted, "seed")


def _find_overlapping_windows(
    seeds: DataFrame,
    wanted: DataFrame,
    rule: OverlapRule,
    widths: Sequence[int],
    max_broadcast_rows: int,
) -> DataFrame:
    """Return the verified windows around document seeds: ``key``, ``item_id``, ``first`` token and ``width``.

    A phrase shared by many items is a hot join key: every occurrence in a document would be verified against each
    of those items. To avoid that fan-out, a hot seed only flags a candidate position, and the distinct windows
    there are rehashed with full-window masks.
    """
    margin = rule.margin(widths)
    location_cols = [
        ROW_KEY_COLUMN,
        (F.col("position") - margin + F.col("start")).alias("first"),
        "width",
    ]
    seed_counts_df = wanted.groupBy("seed", "width").count()
    hot_seeds_df = materialize(
        seed_counts_df.filter(
            F.col("count") > comb(rule.window, rule.substitutions)
        ).drop("count")
    )
    if hot_seeds_df.isEmpty():
        hits_df = _matched(seeds, wanted, max_broadcast_rows)
        return hits_df.withColumn(
            "start", F.explode(_verified_window_starts(rule, margin))
        ).select(*location_cols, "item_id")

    lookup_df = wanted.join(hot_seeds_df, ["seed", "width"], "left_anti").unionByName(
        hot_seeds_df, allowMissingColumns=True
    )
    is_hot = F.col("item_around").isNull()
    hits_df = _matched(seeds, materialize(lookup_df), max_broadcast_rows)
    starts = F.when(is_hot, F.array(F.lit(None))).otherwise(
        _verified_window_starts(rule, margin)
    )
    hits_df = materialize(hits_df.withColumn("start", F.explode(starts)))
    doc_windows_df = materialize(
        _explode_windows(hits_df.filter(is_hot), "around", margin)
        .select(*location_cols, "window")
        .distinct()
    )
    item_windows_df = _explode_windows(
        wanted.join(hot_seeds_df, ["seed", "width"], "left_semi"), "item_around", margin
    )
    item_seeds_df = _with_full_seeds(
        item_windows_df.select("item_id", "window").distinct(), rule, widths
    )
    doc_seeds_df = _with_full_seeds(
        doc_windows_df.select("window").distinct(), rule, widths
    )
    matches_df = _matched(
        doc_seeds_df,
        materialize(item_seeds_df.drop("window").distinct()),
        max_broadcast_rows,
    )
    hot_overlaps_df = doc_windows_df.join(
        materialize(matches_df.select("window", "item_id").distinct()), "window"
    ).drop("window")
    return (
        hits_df.filter(~is_hot)
        .select(*location_cols, "item_id")
        .unionByName(hot_overlaps_df)
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add a ``contaminated`` flag, the overlapping ``item_ids`` and an ``overlap_tokens`` count to each document.

    ``benchmark`` has ``item_id`` and ``text`` columns. Tokens are lowercased runs of letters and digits, so matching
    ignores case, punctuation and line breaks. An item shorter than the window must match in full: by default with
    at most one substitution if it has 7 to 12 tokens, and exactly if it has fewer. There is no minimum item length,
    so an item that is a common word or phrase flags every document containing it.

    Null and empty documents are never flagged, and null and empty items match nothing. An item with a null
    ``item_id`` flags documents but is omitted from ``item_ids``. Rows with a null or duplicate ``doc_id`` are
    evaluated on their own text, and duplicate items count once. An empty benchmark flags no documents; an empty
    corpus gives an empty result.

    Benchmark seeds are broadcast if there are at most ``max_broadcast_rows``, so only verified overlaps leave the
    scan stage. Otherwise a shuffle join gives the same result, with a Bloom filter dropping most non-matches first.
    """
    width = F.least(F.size(_tokens()), F.lit(rule.window))
    items_df = materialize(
        benchmark.select("item_id", text_or_empty().alias("text"), width.alias("width"))
    )
    widths = sorted(
        {row.width for row in items_df.select("width").distinct().collect()} - {0}
    ) or [rule.window]
    masks = sorted(
        {mask for item_width in widths for mask in rule.masks_for(item_width)}
    )
    margin = rule.margin(widths)

    def extract_item_seeds(item_width: int) -> DataFrame:
        seeds_df = _extract_seeds(
            items_df.filter(F.col("width") == item_width),
            F.col("item_id"),
            rule.masks_for(item_width),
            margin,
            rule.window,
        )
        return seeds_df.select(
            "item_id",
            "seed",
            F.col("around").alias("item_around"),
            F.lit(item_width).alias("width"),
        )

    all_seeds_df = reduce(lambda a, b: a.union(b), map(extract_item_seeds, widths))
    item_seeds_df = materialize(
        all_seeds_df.filter(F.col("seed").isNotNull()).distinct()
    )
    doc_seeds_df = _extract_seeds(
        docs, row_key().alias(ROW_KEY_COLUMN), masks, margin, rule.window
    )
    covered_positions = F.transform(
        "windows",
        lambda window: F.sequence(
            window["first"], window["first"] + window["width"] - 1
        ),
    )
    overlaps_df = (
        _find_overlapping_windows(
            doc_seeds_df, item_seeds_df, rule, widths, max_broadcast_rows
        )
        .groupBy(ROW_KEY_COLUMN)
        .agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
            F.collect_set(F.struct("first", "width")).alias("windows"),
        )
        .select(
            ROW_KEY_COLUMN,
            "item_ids",
            F.size(F.array_distinct(F.flatten(covered_positions))).alias("n_tokens"),
        )
    )
    return join_document_results(
        docs,
        materialize(overlaps_df),
        lambda overlap: {
            "contaminated": overlap.isNotNull(),
            "item_ids": F.coalesce(overlap["item_ids"], F.array()),
            "overlap_tokens": F.coalesce(overlap["n_tokens"], F.lit(0)).cast("long"),
        },
    )
