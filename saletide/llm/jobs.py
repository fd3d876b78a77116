"""Jobs that run the corpus operators on a data directory with their production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.llm.boilerplate import MAX_RATIO, MIN_PAGES, drop_boilerplate
from saletide.llm.byte_pairs import BytePairModel, encode_texts
from saletide.llm.decontamination import flag_contamination
from saletide.llm.documents import text_or_empty
from saletide.llm.identifiers import PII_DETECTORS
from saletide.llm.lexical_search import rank_documents
from saletide.llm.mixing import plan_mix
from saletide.llm.near_duplicates import group_near_duplicates
from saletide.llm.neighbours import nearest_neighbours
from saletide.llm.repeated_passages import PASSAGE_WORDS, remove_repeated_passages
from saletide.llm.sanitisation import TERM_KIND, sanitise
from saletide.llm.token_counts import count_tokens
from saletide.llm.toxicity import score_toxicity, train_toxicity

TOKENIZER_FILE = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 4096
QUERY_ID_MODULUS = 100

TEXTS_WITHOUT_BOILERPLATE_SQL = rf"""
WITH lines AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS number
    FROM documents WHERE text <> ''
), trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines
), totals AS (
    SELECT source, count(*) AS total FROM documents GROUP BY source
), judged AS (
    SELECT doc_id, number, line, count(DISTINCT doc_id) OVER (PARTITION BY l.source, content) AS pages,
           content <> '' AND pages >= {MIN_PAGES} AND pages / total > {MAX_RATIO} AS dropped
    FROM trimmed l JOIN totals t ON l.source IS NOT DISTINCT FROM t.source
)
SELECT doc_id, source, count(number) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       if(text IS NULL, NULL, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, source, documents.text
"""

BEST_DOCUMENTS_PER_ITEM_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
    UNION ALL SELECT false, doc_id, text FROM documents
), occurrences AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM occurrences WHERE NOT is_item GROUP BY id, term
), totals AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings
), scores AS (
    SELECT id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (100 - 75 + 75 * n * n_documents // n_terms))))::BIGINT AS score
    FROM occurrences JOIN postings USING (term), totals WHERE is_item GROUP BY id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take from each document for a data mix with source weights 5, 2 and 1."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"))
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in too many documents from the same source."""
    cleaned_df = drop_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned_df.select("doc_id", "source", "n_lines", "n_dropped", "text")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag those over the context length. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document and return digests of both. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    model = BytePairModel.from_rank_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    return encode_texts(
        read_table(spark, data_dir, "documents"), model, ["packed_ids", "decoded"]
    ).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def best_documents_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring documents for each benchmark item, using the item as the search query."""
    return rank_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        "item_id",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    clusters_df = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters_df.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and report what was removed and retained per document.

    A repeated passage of over 50 words can be shorter than 400 bytes, so repeated words are counted separately.
    Either kind of repeat sets ``has_repeats``.
    """
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    n_words = F.aggregate(
        "repeated_words", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), passage_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        n_words.cast("long").alias("n_repeated_words"),
        (F.size("removed_spans") + F.size("repeated_words") > 0).alias("has_repeats"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitise all documents and report each one's PII matches and the terms that could reveal an identifier."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_spans(detector.kind) for detector in PII_DETECTORS],
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != TERM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that overlap a benchmark item."""
    flagged_df = flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.select(
        "doc_id", "contaminated", F.size("item_ids").alias("n_items"), "overlap_tokens"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose ID is a multiple of 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df, embeddings_df.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def is_held_out() -> Column:
    """Return a predicate selecting the third of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the held-out set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier without the held-out labels, and score every document."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs, train_toxicity(docs, training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
