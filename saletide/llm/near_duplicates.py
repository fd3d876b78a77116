"""MinHash near-deduplication using an inverted index join on signature coordinates.

Each document is indexed under every (coordinate, value) pair of its signature, and two documents are candidates
if they collide in at least ``min_matches`` of these posting lists. This allows prefix filtering: candidates must
also collide in each document's shortest lists, meaning all but its ``min_matches - 1`` longest. Only that prefix is
joined. The long lists, caused by passages common to many documents, are only looked up to verify the resulting pairs.

A posting list is never expanded into all of its pairs. Its members (``followers``) are first compared with its most
central document (the ``head``), which connects a cluster of near-duplicates in linear time. Documents that remain
unconnected are then compared in size-bounded tiles, so no candidate is missed. Pages that share a template but are
too dissimilar to link are pruned from this step: counting the shingles unique to their component proves them
unlinkable (``aloof``) without pairwise comparison.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saletide.llm import signatures
from saletide.llm.batches import get_column_type, map_groups, map_texts
from saletide.llm.components import connected_components, relabel
from saletide.llm.documents import (
    ROW_KEY_COLUMN,
    row_key,
    text_or_empty,
    join_document_results,
)
from saletide.llm.signatures import BOTH, FIRST, SECOND, SimilarityConfig
from saletide.workspace import materialize, temporary_tables

BLOCK_DOCUMENTS = 256
# A document occupies one block slot per this many shingles, which bounds the size of the shingle sets in a tile.
_SHINGLES_PER_SLOT = 4096
# Sentinel part id that groups all unlinkable documents in a posting list. It never collides with a node id.
_UNLINKABLE_PART = -1

MaterializeFunction = Callable[[DataFrame], DataFrame]


def _index(
    texts: DataFrame, rule: SimilarityConfig, store_output: MaterializeFunction
) -> tuple[DataFrame, DataFrame]:
    """Return each row with the ``node`` representing its shingle set, and the nodes that can reach ``min_matches``.

    Each index entry includes the ``keys`` that the node shares with other documents, shortest posting list first.
    """
    schema = f"{ROW_KEY_COLUMN} {get_column_type(texts, ROW_KEY_COLUMN)}, n_shingles long, digest binary, signature array<long>"
    with temporary_tables() as store:
        sketched = map_texts(texts, partial(signatures.sketch, rule=rule), schema)
        sketches = store(sketched.withColumn("node", F.monotonically_increasing_id()))
        by_digest = sketches.filter(F.col("n_shingles") > 0).groupBy("digest")
        duplicate_sets = store(
            by_digest.agg(F.min("node").alias("first"), F.count("*").alias("n")).filter(
                F.col("n") > 1
            )
        )
        members = sketches.join(duplicate_sets, "digest", "left").select(
            ROW_KEY_COLUMN,
            "n_shingles",
            F.coalesce("first", "node").alias("node"),
            F.col("node").alias("own_node"),
        )
        members = store_output(members)

        postings = sketches.select("node", F.explode("signature").alias("posting"))
        shared_postings = store(
            postings.groupBy("posting").count().filter(F.col("count") > 1)
        )
        sorted_postings = F.array_sort(F.collect_list(F.struct("count", "posting")))
        entries = (
            postings.join(shared_postings, "posting")
            .groupBy("node")
            .agg(
                sorted_postings["posting"].alias("keys"),
                F.sum("count").alias("centrality"),
            )
            .filter(F.size("keys") >= rule.min_matches)
        )
        representatives = members.filter(F.col("node") == F.col("own_node")).drop(
            "own_node"
        )
        return members, store_output(entries.join(representatives, "node"))


def _build_head_candidates(
    followers: DataFrame, entries: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Build one tile per document, pairing it with its posting list heads that share at least ``min_matches`` keys."""
    keys = entries.select("node", "keys")
    pairs = (
        followers.select("node", "head")
        .distinct()
        .join(keys, "node")
        .join(keys.toDF("head", "head_keys"), "head")
    )
    candidate_pairs = pairs.filter(
        F.size(F.array_intersect("keys", "head_keys")) >= rule.min_matches
    )
    tiles = candidate_pairs.groupBy(F.col("node").alias("tile")).agg(
        F.collect_list("head").alias("heads")
    )
    return tiles.withColumn(
        "node", F.explode(F.array_append("heads", F.col("tile")))
    ).select(
        "tile",
        "node",
        F.col("node").alias("component"),
        F.when(F.col("node") == F.col("tile"), F.col("heads"))
        .otherwise(F.array())
        .alias("partners"),
    )


def _plan_tile_layouts(
    followers: DataFrame, aloof: DataFrame, block_documents: int
) -> DataFrame:
    """Return posting lists that need tiling, with their ``largest`` part and block counts ``inside``/``outside`` it.

    A part is a set of documents that need no mutual comparison: a component, or all unlinkable (``aloof``) nodes.
    """
    unlinkable = followers.join(aloof, "node", "left_semi").withColumn(
        "part", F.lit(_UNLINKABLE_PART)
    )
    part_members = followers.withColumn("part", F.col("component")).unionByName(
        unlinkable
    )
    part_sizes = part_members.groupBy("posting", "part").agg(F.sum("places").alias("n"))
    total_slots = F.sum(F.when(F.col("part") != _UNLINKABLE_PART, F.col("n")))
    layouts = part_sizes.groupBy("posting").agg(
        F.max(F.struct("n", "part"))["part"].alias("largest"),
        F.ceil((total_slots - F.max("n")) / block_documents).alias("outside"),
        F.ceil(F.max("n") / block_documents).alias("inside"),
    )
    return layouts.filter(F.col("outside") > 0)


def _find_unlinkable_nodes(
    members: DataFrame, sets: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return a subset of ``members`` in which no two nodes from different components can be linked.

    A shingle is private if no member of another component has it. The intersection of two documents contains only
    non-private shingles, while their union also contains the private shingles of both. In a linked pair, the document
    with fewer private shingles therefore has ``shared / (size + private)`` at or above the Jaccard threshold. Nodes
    below that threshold are flagged as unlinkable (``aloof``).
    """
    member_sets = sets.join(members.hint("shuffle_hash"), "node").withColumnRenamed(
        "shingles", "text"
    )
    node_shingles = map_texts(
        member_sets, signatures.list_shingles, "node long, component long, shingle long"
    )
    with temporary_tables() as store:
        shingle_flags = node_shingles.groupBy("shingle").agg(
            (F.min("component") < F.max("component")).alias("several")
        )
        flagged_shingles = node_shingles.join(
            store(shingle_flags.filter("several")), "shingle", "left"
        )
        n_shingles = F.count("*")
        n_shared = F.count("several")
        flagged_nodes = flagged_shingles.groupBy("node").agg(
            (100 * n_shared < rule.percent * (2 * n_shingles - n_shared)).alias("aloof")
        )
        return materialize(flagged_nodes.filter("aloof"))


def _remaining_candidates(
    followers: DataFrame,
    entries: DataFrame,
    sets: DataFrame,
    rule: SimilarityConfig,
    block_documents: int,
    store: MaterializeFunction,
) -> DataFrame:
    """Build tiles of cross-component candidate pairs, excluding pairs of unlinkable documents.

    Each posting list is split into blocks: first the documents outside its largest part, then those inside. Each
    outside block is compared with itself and every later block; inside blocks are never compared with each other.
    """
    unlinkable = entries.select("node", F.lit(True).alias("aloof")).limit(0)
    layouts = store(_plan_tile_layouts(followers, unlinkable, block_documents))
    oversized_lists = layouts.filter(F.col("outside") > 1)
    if not oversized_lists.isEmpty():
        members = store(
            followers.join(oversized_lists, "posting", "left_semi")
            .select("node", "component")
            .distinct()
        )
        unlinkable = _find_unlinkable_nodes(members, sets, rule)
        layouts = store(_plan_tile_layouts(followers, unlinkable, block_documents))
    flagged_entries = (
        entries.select("node", "keys")
        .join(unlinkable, "node", "left")
        .fillna({"aloof": False})
    )
    largest_part = F.col("largest")
    node_hash = F.xxhash64("node")
    is_inside = F.when(largest_part == _UNLINKABLE_PART, F.col("aloof")).otherwise(
        F.col("component") == largest_part
    )
    own_block = F.when(
        is_inside, F.col("outside") + F.pmod(node_hash, "inside")
    ).otherwise(F.pmod(node_hash, "outside"))
    last_paired_block = (
        F.col("outside") + F.when(is_inside, 0).otherwise(F.col("inside")) - 1
    )
    paired_block = F.col("met")
    tiled = (
        followers.join(layouts, "posting")
        .join(flagged_entries, "node")
        .withColumn("met", F.explode(F.sequence(F.lit(0), last_paired_block)))
        .select(
            F.xxhash64(
                "posting",
                F.least(own_block, paired_block),
                F.greatest(own_block, paired_block),
            ).alias("tile"),
            F.when(own_block < paired_block, FIRST)
            .when(own_block == paired_block, BOTH)
            .otherwise(SECOND)
            .alias("role"),
            "posting",
            "node",
            "component",
            "aloof",
            "keys",
        )
    )
    schema = "tile long, node long, component long, partners array<long>"
    return map_groups(
        tiled,
        "tile",
        partial(signatures.count_collisions, rule=rule),
        schema,
        order=["role"],
    )


def _connect(
    candidates: DataFrame, sets: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs against their full shingle sets and merge the components they link."""
    confirm_links = partial(signatures.confirm_links, rule=rule)
    return connected_components(
        map_groups(
            candidates.join(sets, "node"),
            "tile",
            confirm_links,
            "node long, parent long",
        )
    )


def _assign_components(
    docs: DataFrame, rule: SimilarityConfig, block_documents: int
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id`` for each row key."""
    texts = docs.select(row_key().alias(ROW_KEY_COLUMN), text_or_empty().alias("text"))
    with temporary_tables() as store:
        members, entries = _index(texts, rule, store)
        prefix = F.slice("keys", 1, F.size("keys") - rule.min_matches + 1)
        n_slots = F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT)
        prefix_postings = entries.select(
            "node",
            "centrality",
            n_slots.alias("places"),
            F.explode(prefix).alias("posting"),
        )
        head = F.max(F.struct("centrality", "node"))["node"]
        heads = (
            prefix_postings.groupBy("posting")
            .agg(head.alias("head"), F.count("*").alias("n"))
            .filter(F.col("n") > 1)
        )
        shared_postings = store(
            prefix_postings.join(store(heads), "posting").select(
                "posting", "node", "places", "head"
            )
        )
        followers = shared_postings.filter(F.col("node") != F.col("head"))

        candidate_nodes = store(
            entries.join(shared_postings.select("node").distinct(), "node").select(
                ROW_KEY_COLUMN, "node"
            )
        )
        candidate_texts = (
            texts.join(candidate_nodes.hint("shuffle_hash"), ROW_KEY_COLUMN)
            .dropDuplicates([ROW_KEY_COLUMN])
            .select("node", "text")
        )
        sets = store(
            map_texts(
                candidate_texts,
                partial(signatures.with_shingles, rule=rule),
                "node long, shingles binary",
            )
        )

        head_components = _connect(
            store(_build_head_candidates(followers, entries, rule)), sets, rule
        )
        labelled = store(
            relabel(
                followers.withColumn("component", F.col("node")),
                "component",
                head_components,
            )
        )
        remaining = store(
            _remaining_candidates(labelled, entries, sets, rule, block_documents, store)
        )
        merged_components = _connect(remaining, sets, rule)

        grouped = store(
            relabel(
                relabel(members, "node", head_components), "node", merged_components
            )
        )
        component_ids = store(
            grouped.groupBy("node").agg(
                F.min(f"{ROW_KEY_COLUMN}.doc_id").alias("component_id")
            )
        )
        return materialize(
            grouped.join(component_ids, "node")
            .select(ROW_KEY_COLUMN, "n_shingles", "component_id")
            .distinct()
        )


def group_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` is true for that document.
    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words forms a single shingle.
    Shingles are compared as 64-bit hashes, and texts with identical shingle sets are merged before any comparison.

    Null texts and texts without words have no shingles and are never linked. Each row is evaluated on its own text,
    so duplicate rows get identical results. A row with a null ``doc_id`` is kept only if every ``doc_id`` in its
    component is null. Empty input produces empty output.
    """
    return join_document_results(
        docs,
        _assign_components(docs, rule, block_documents),
        lambda result: {
            "n_shingles": result["n_shingles"],
            "component_id": result["component_id"],
            "kept": F.col("doc_id").eqNullSafe(result["component_id"]),
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` marks as ``kept``, unmodified and deduplicated by id and text."""
    representatives = _assign_components(docs, rule, block_documents).filter(
        F.col(f"{ROW_KEY_COLUMN}.doc_id").eqNullSafe(F.col("component_id"))
    )
    keyed = docs.select(row_key().alias(ROW_KEY_COLUMN), F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy(ROW_KEY_COLUMN).orderBy(ROW_KEY_COLUMN)
    )
    numbered = keyed.join(
        representatives.hint("shuffle_hash"), ROW_KEY_COLUMN, "left_semi"
    ).withColumn("copy", row_number)
    return numbered.filter(F.col("copy") == 1).select("row.*")
