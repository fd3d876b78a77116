"""Information-theoretic sanitisation: redact PII and the terms that disclose it.

The protected entities are the addresses and numbers detected by ``identifiers``. An entity ``c`` has information
content ``IC(c) = -log P(c)``, of which a term ``t`` reveals ``PMI(c; t) = log P(c | t) / P(c)``. The term's
disclosure score is the ratio PMI / IC, which is 1 for a term that never occurs without the entity (Sánchez and Batet,
"C-sanitized: a privacy model for document redaction and sanitization", 2016). Probabilities are estimated from
document frequencies in the corpus.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saletide.functions.arrays import bind_once
from saletide.llm.documents import (
    ROW_KEY_COLUMN,
    find_matches,
    row_key,
    text_or_empty,
    join_document_results,
)
from saletide.llm.identifiers import (
    PII_DETECTORS,
    PII_PREFILTER_PATTERN,
    PiiDetector,
    entity_key,
    locate_selected_match,
)
from saletide.llm.sieve import BLOOM_FILTER_SLOTS, bloom_prefilter
from saletide.session import shuffle_partitions
from saletide.workspace import materialize, temporary_tables

TERM_PATTERN = r"[\p{L}\p{M}]{3,}"
TERM_KIND = "term"
KINDS = (*(detector.kind for detector in PII_DETECTORS), TERM_KIND)
ENTITIES_PER_BLOCK = 64


@dataclass(frozen=True)
class DisclosurePolicy:
    """Disclosure thresholds for generalising or removing a term, and the rules for counting co-occurrences.

    A term co-occurs with an entity in every document that contains both, at any distance. Most identifiers occur
    once, and a name that appears only next to one is as revealing as the identifier itself. A single text is therefore
    sufficient evidence, unless ``min_texts`` requires more distinct texts. However, counts from a single text cannot
    distinguish a name from other rare words. So if a pair co-occurs in only one text, the term must be among the
    ``context_terms`` nearest terms on either side, with no other valid identifier of that kind in between. With
    ``context_terms=None`` the whole text is used, which misses no names but also masks every word unique to that text.

    Corpus terms are prefiltered with a Bloom filter of the candidate terms before any shuffle. ``sieve_slots`` sets
    the filter size and does not affect the result.
    """

    generalise_from: float = 0.95
    remove_from: float = 0.99
    context_terms: int | None = 5
    min_texts: int = 1
    sieve_slots: int = BLOOM_FILTER_SLOTS


def _term_id(term: Column) -> Column:
    return F.xxhash64(F.lower(term))


def _term_ids(terms: Column) -> Column:
    return F.array_distinct(F.transform(terms, _term_id))


def _terms_between(gaps: Column, start_index: Column, end_index: Column) -> Column:
    """Return the terms in the gaps between the matches at ``start_index`` and ``end_index``."""
    return find_matches(
        F.array_join(F.slice(gaps, start_index + 2, end_index - start_index), " "),
        TERM_PATTERN,
    )


def _extract_identifier_mentions(detector: PiiDetector, context_terms: int) -> Column:
    """Return a text's valid matches for one detector, each with its entity key and context terms."""
    text = F.col("text")

    def build_mentions(matches: Column, valid_indices: Column) -> Column:
        def build_mention(
            gaps: Column, match_index: Column, position: Column
        ) -> Column:
            prev_index = F.coalesce(F.get(valid_indices, position - 1), F.lit(-1))
            next_index = F.coalesce(F.get(valid_indices, position + 1), F.size(matches))
            sides = (
                F.reverse(_terms_between(gaps, prev_index, match_index)),
                _terms_between(gaps, match_index, next_index),
            )
            return F.struct(
                F.lit(detector.kind).alias("kind"),
                *locate_selected_match(position, valid_indices, matches, gaps),
                entity_key(detector.kind, matches[match_index]).alias("entity"),
                _term_ids(
                    F.concat(*[F.slice(side, 1, context_terms) for side in sides])
                ).alias("context"),
            )

        split_text = F.split(text, detector.pattern)
        return bind_once(
            split_text,
            lambda gaps: F.transform(
                valid_indices,
                lambda index, position: build_mention(gaps, index, position),
            ),
        )

    def extract_valid_mentions(matches: Column) -> Column:
        valid_indices = F.array_compact(
            F.transform(
                matches, lambda match, index: F.when(detector.is_valid(match), index)
            )
        )
        return bind_once(
            valid_indices,
            lambda indices: F.when(
                F.size(indices) > 0, build_mentions(matches, indices)
            ),
        )

    return bind_once(find_matches(text, detector.pattern), extract_valid_mentions)


def _extract_mentions(texts: DataFrame, context_terms: int) -> DataFrame:
    """Return one row per valid match, with ``copies`` counting the identical rows of its document."""
    by_kind = F.array(
        *[
            _extract_identifier_mentions(detector, context_terms)
            for detector in PII_DETECTORS
        ]
    )
    mentions = texts.filter(F.col("text").rlike(PII_PREFILTER_PATTERN)).select(
        ROW_KEY_COLUMN, F.inline(F.flatten(F.array_compact(by_kind)))
    )
    return mentions.groupBy(mentions.columns).agg(F.count("*").alias("copies"))


def _disclosure_score(n_both: Column, n_entity: Column, n_documents: int) -> Column:
    # Add one to the document count so that an entity present in every document has non-zero information content.
    information_content = F.log((n_documents + 1) / n_entity)
    return (F.log(n_both / F.col("n_term")) + information_content) / information_content


def _count_copies_per_text(mentions: DataFrame, *columns: str) -> DataFrame:
    """Count the ``copies`` of each text ``version``, once per distinct combination of values in ``columns``."""
    per_row = mentions.select(*columns, ROW_KEY_COLUMN, "copies").distinct()
    return per_row.groupBy(*columns, f"{ROW_KEY_COLUMN}.version").agg(
        F.sum("copies").alias("copies")
    )


def _count_cooccurrences(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.groupBy("entity", "kind", "term").agg(
        F.sum("copies").alias("n_both"), F.count("*").alias("n_texts")
    )


def join_terms_to_entities(terms: DataFrame, entities: DataFrame) -> DataFrame:
    """Join terms to entities on text ``version``, salting texts with many entities, such as contact directories.

    These texts produce far more output rows than input rows, so their join is spread across all shuffle partitions
    however small its inputs are.
    """
    n_blocks = F.col("n_blocks")
    join_keys = ["version", "block"]
    n_partitions = shuffle_partitions(terms.sparkSession)
    block_counts = entities.groupBy("version").agg(
        F.ceil(F.count("*") / ENTITIES_PER_BLOCK).alias("n_blocks")
    )
    skewed_texts = materialize(block_counts.filter(n_blocks > 1))
    if skewed_texts.isEmpty():
        return terms.join(entities, "version")
    salted_entities = entities.join(skewed_texts, "version").withColumn(
        "block", F.pmod(F.xxhash64("entity"), n_blocks)
    )
    replicated_terms = terms.join(skewed_texts, "version").withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    replicated_terms, salted_entities = (
        df.drop("n_blocks").repartition(n_partitions, *join_keys)
        for df in (replicated_terms, salted_entities)
    )
    unskewed_pairs = terms.join(
        entities.join(skewed_texts, "version", "left_anti"), "version"
    )
    return unskewed_pairs.unionByName(
        replicated_terms.join(salted_entities.hint("shuffle_hash"), join_keys).drop(
            "block"
        )
    )


def _find_disclosing_terms(
    texts: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return the terms that reach the disclosure threshold for any entity, each with its ``replacement``."""
    n_documents = texts.count()
    slots = policy.sieve_slots
    n_texts = F.col("n_texts")
    all_terms = _term_ids(find_matches(F.col("text"), TERM_PATTERN))
    # A term and an entity that share at least this many texts are counted regardless of their distance.
    min_shared_texts = max(policy.min_texts, 1 if policy.context_terms is None else 2)

    def can_reach_threshold(n_entity: Column) -> Column:
        """Check whether a term is rare enough to reach the threshold if it occurs in all of an entity's documents."""
        return (
            _disclosure_score(n_entity, n_entity, n_documents) >= policy.generalise_from
        )

    with temporary_tables() as store:
        context_pairs = _count_copies_per_text(
            mentions.withColumn("term", F.explode("context")), "entity", "kind", "term"
        )
        # Pairs that also co-occur in other texts are counted in full below, and the higher count takes precedence.
        single_text_pairs = store(
            _count_cooccurrences(context_pairs).filter(
                n_texts.between(policy.min_texts, 1)
            )
        )
        entity_texts = store(_count_copies_per_text(mentions, "entity", "kind"))
        aggregations = (
            F.sum("copies").alias("n_entity"),
            F.count("*").alias("n_texts"),
            F.bit_xor("version").alias("texts"),
        )
        entities = store(entity_texts.groupBy("entity", "kind").agg(*aggregations))

        # Entities of one kind that occur in exactly the same texts, as in a contact directory, are counted only once.
        entity_groups = entities.filter(n_texts >= min_shared_texts).groupBy(
            "kind", "texts", "n_entity"
        )
        representatives = entity_groups.agg(F.min("entity").alias("entity")).select(
            "entity", "n_entity"
        )
        representative_texts = store(entity_texts.join(representatives, "entity"))
        candidate_texts = bloom_prefilter(
            texts.select(f"{ROW_KEY_COLUMN}.version", "text"),
            representative_texts,
            "version",
            slots,
        )
        vocabularies = store(
            candidate_texts.select("version", all_terms.alias("terms")).dropDuplicates(
                ["version"]
            )
        )
        text_terms = vocabularies.select("version", F.explode("terms").alias("term"))

        candidate_terms = single_text_pairs.select("term").union(
            text_terms.select("term")
        )
        occurrences = bloom_prefilter(
            texts.select(F.explode(all_terms).alias("term")),
            candidate_terms,
            "term",
            slots,
        )
        term_counts = store(
            occurrences.groupBy("term").agg(F.count("*").alias("n_term"))
        )

        # A term that is too frequent to disclose the most frequent entity cannot disclose any other entity either.
        max_entity_count = representative_texts.agg(F.max("n_entity")).first()[0] or 1
        rare_terms = term_counts.filter(
            F.when(
                F.col("n_term") >= min_shared_texts,
                can_reach_threshold(F.lit(max_entity_count)),
            )
        )
        rare_text_terms = store(
            bloom_prefilter(text_terms, rare_terms, "term", slots).join(
                rare_terms, "term"
            )
        )
        cooccurrences = join_terms_to_entities(
            rare_text_terms, representative_texts
        ).filter(can_reach_threshold(F.col("n_entity")))
        pairs = single_text_pairs.unionByName(
            store(
                _count_cooccurrences(cooccurrences).filter(n_texts >= min_shared_texts)
            )
        )

        # For a given co-occurrence count, disclosure is highest for the rarest entity. Keeping only that entity avoids
        # skew in the join on terms: a word like "the", which appears next to most entities, is reduced to a few rows.
        pair_groups = pairs.join(
            entities.select("entity", "n_entity"), "entity"
        ).groupBy("term", "kind", "n_both")
        rarest_entities = pair_groups.agg(F.min("n_entity").alias("n_entity"))
        disclosure = _disclosure_score(F.col("n_both"), F.col("n_entity"), n_documents)
        scored = rarest_entities.join(term_counts, "term").withColumn(
            "disclosure", disclosure
        )
        max_disclosure = F.max(F.struct("disclosure", "kind"))
        placeholder = F.format_string("[%s-RELATED]", F.upper(max_disclosure["kind"]))
        replacement = F.when(
            max_disclosure["disclosure"] >= policy.remove_from, ""
        ).otherwise(placeholder)
        disclosing_terms = scored.filter(F.col("disclosure") >= policy.generalise_from)
        return materialize(
            disclosing_terms.groupBy("term").agg(replacement.alias("replacement"))
        )


def _find_term_occurrences(
    texts: DataFrame, disclosing_terms: DataFrame, bloom_slots: int
) -> DataFrame:
    """Return one row per occurrence of a disclosing term in the corpus, with the same position columns as a mention."""
    tokenized = texts.select(
        ROW_KEY_COLUMN, find_matches(F.col("text"), TERM_PATTERN).alias("terms")
    )
    occurrences = tokenized.select(
        ROW_KEY_COLUMN, F.posexplode_outer("terms").alias("number", "term")
    )
    hashed = occurrences.withColumn("term", _term_id(F.col("term")))
    hits = bloom_prefilter(hashed, disclosing_terms, "term", bloom_slots).join(
        disclosing_terms, "term"
    )
    hits_by_doc = hits.groupBy(ROW_KEY_COLUMN).agg(
        F.array_sort(F.collect_set(F.struct("number", "replacement"))).alias("hits")
    )
    split_texts = texts.join(
        materialize(hits_by_doc).hint("shuffle_hash"), ROW_KEY_COLUMN
    ).select(
        ROW_KEY_COLUMN,
        "hits",
        F.col("hits.number").alias("picks"),
        find_matches(F.col("text"), TERM_PATTERN).alias("found"),
        F.split("text", TERM_PATTERN).alias("gaps"),
    )

    def build_occurrence(hit: Column, position: Column) -> Column:
        location = locate_selected_match(
            position, F.col("picks"), F.col("found"), F.col("gaps")
        )
        return F.struct(
            F.lit(TERM_KIND).alias("kind"),
            *location,
            hit["replacement"].alias("replacement"),
        )

    return split_texts.select(
        ROW_KEY_COLUMN, F.inline(F.transform("hits", build_occurrence))
    )


def _collect_spans(matches: DataFrame) -> DataFrame:
    """Collect each document's spans in text order, with ``covered`` set to the maximum end of the preceding spans."""
    end = (
        F.sum("stride")
        .over(Window.partitionBy(ROW_KEY_COLUMN, "kind").orderBy("number"))
        .cast("int")
    )
    rank = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    with_offsets = matches.repartition(ROW_KEY_COLUMN).withColumns(
        {"end": end, "rank": rank}
    )
    preceding_window = (
        Window.partitionBy(ROW_KEY_COLUMN)
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct("start", "rank", "end", "kind", "covered", "replacement")
    return (
        with_offsets.withColumn("start", F.col("end") - F.col("length"))
        .withColumn(
            "covered", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
        )
        .filter((F.col("kind") != TERM_KIND) | (F.col("end") > F.col("covered")))
        .groupBy(ROW_KEY_COLUMN)
        .agg(F.array_sort(F.collect_list(span)).alias("spans"))
    )


def _redact_text(spans: Column) -> Column:
    def apply_replacements(chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(chars, start + 1, F.greatest(end - start, F.lit(0))), ""
            )

        def render_segment(span: Column) -> Column:
            return F.concat(
                slice_text(span["covered"], span["start"]), span["replacement"]
            )

        segments = F.transform(
            F.filter(spans, lambda span: span["end"] > span["covered"]), render_segment
        )
        return F.concat(
            F.array_join(segments, ""),
            slice_text(F.array_max(spans["end"]), F.size(chars)),
        )

    return bind_once(F.split("text", ""), apply_replacements)


def _sort_spans_by_kind(spans: Column) -> Column:
    fields = ("rank", "kind", "start", "end")
    ranked = F.transform(
        spans, lambda span: F.struct(*[span[name].alias(name) for name in fields])
    )
    return F.transform(F.array_sort(ranked), lambda span: span.dropFields("rank"))


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add the ``sanitised`` text and its ``spans`` (``kind``, ``start``, ``end``), sorted in ``KINDS`` order.

    Offsets are in code points of the original text, and ``end`` is exclusive. An identifier is replaced with its kind,
    such as ``[EMAIL]``. A disclosing term is either generalised to the kind it reveals, such as ``[EMAIL-RELATED]``, or
    removed, in every document that contains it. Overlapping identifiers of different kinds are all listed.

    Null and empty texts are unchanged and have no spans. Rows with a null or duplicate ``doc_id`` get the spans of
    their own text, and duplicate rows count as separate documents. Empty input gives empty output.
    """
    texts = docs.select(row_key().alias(ROW_KEY_COLUMN), text_or_empty().alias("text"))
    with temporary_tables() as store:
        mentions = store(_extract_mentions(texts, policy.context_terms or 0))
        term_occurrences = _find_term_occurrences(
            texts, _find_disclosing_terms(texts, mentions, policy), policy.sieve_slots
        )
        masked_mentions = mentions.withColumn(
            "replacement", F.format_string("[%s]", F.upper("kind"))
        )
        spans = materialize(
            _collect_spans(
                masked_mentions.select(term_occurrences.columns).unionByName(
                    term_occurrences
                )
            )
        )
    return join_document_results(
        docs,
        spans,
        lambda result: {
            "sanitised": F.when(result.isNull(), F.col("text")).otherwise(
                _redact_text(result["spans"])
            ),
            "spans": F.coalesce(_sort_spans_by_kind(result["spans"]), F.array()),
        },
    )
