"""Build a training mix from raw documents by removing toxicity, boilerplate, near-duplicates and contamination.

Each stage takes a session, the previous stage's output, and the data directory. All stages except the last
preserve the input schema. Edge cases follow each stage's operator: null and empty texts pass all filters and
contribute nothing to the mix, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.llm.boilerplate import drop_boilerplate
from saletide.llm.decontamination import flag_contamination
from saletide.llm.jobs import read_table, training_labels
from saletide.llm.mixing import mix_sources
from saletide.llm.near_duplicates import drop_near_duplicates
from saletide.llm.toxicity import score_toxicity, train_toxicity
from saletide.workspace import materialize, temporary_tables

# A document sharing more than this fraction of its text with others from the same source is treated as a duplicate.
MAX_BOILERPLATE_SHARE = 0.5


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack the original row into a struct so added columns can't overwrite it."""
    return docs.select("doc_id", "text", "source", F.struct("*").alias("row"))


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text."""
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and drop those it flags."""
    model = train_toxicity(docs, training_labels(spark, sf_dir))
    return (
        score_toxicity(_pack_rows(docs), model)
        .filter(F.col("predicted") == 0)
        .select("row.*")
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove per-source boilerplate lines without dropping any documents.

    Every line of a heavily duplicated document looks like boilerplate, so duplicates are left intact for the
    next stage to deduplicate.
    """
    cleaned = drop_boilerplate(_pack_rows(docs), max_loss=MAX_BOILERPLATE_SHARE)
    return _update_char_counts(
        cleaned.select(
            F.col("row").withField("text", F.col("text")).alias("row")
        ).select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap any benchmark item."""
    flagged = flag_contamination(
        _pack_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~F.col("contaminated")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to their target weights, returning one row per document and epoch.

    Adds ``size`` and ``epoch``, overwriting any input columns with those names. All other columns pass through.
    """
    return _update_char_counts(mix_sources(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate_lines),
    ("minhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = [stage for _, stage in STAGES]
    with temporary_tables() as write_temp_table:
        for stage in intermediate_stages:
            docs = write_temp_table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
