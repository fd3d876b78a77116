"""Weakly supervised toxicity scoring with labeling functions, a generative label model and a linear classifier.

1. Induce corpus-specific lexicons from labeled documents, if any, and add them to the labeling functions (LFs).
2. Apply all LFs to the whole corpus and fit the label model to the counts of their vote patterns.
3. Train a logistic regression on term features against the label model's posteriors, and score every document.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saletide.llm.batches import to_list_array, map_texts, text_slices
from saletide.llm.documents import text_or_empty
from saletide.llm.label_model import LabelModel, sigmoid
from saletide.llm.sieve import bloom_prefilter
from saletide.llm.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    STEM_WILDCARD,
    Lexicon,
    TermBatch,
    LabelingFunction,
)
from saletide.workspace import ship_package, temporary_tables

THRESHOLD = 0.7

_log = logging.getLogger(__name__)
# Limits the number of vote patterns collected to the driver for the label model.
_MAX_LABELING_FUNCTIONS = 20
_NOMINATIONS = 2
_DENSE_SHARE = 0.005
# Stems occasionally match benign words, so stem counts in long texts are normalized by word count.
_STEM_SHARE = 0.002
_L2_PENALTY = 0.01
_GRADIENT_STEPS = 500


@dataclass(frozen=True)
class TrainingLimits:
    """Limits on the data that training collects or broadcasts, regardless of corpus size.

    At most ``labelled_rows`` labels are used, and the classifier is trained on at most ``training_rows`` texts with
    their posteriors; both are sampled by hash. All terms selected from these texts are kept.
    """

    labelled_rows: int = 200_000
    training_rows: int = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression on log-scaled term counts and text length."""

    terms: Sequence[str]
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        row_indices, features, values = _features(TermBatch(texts), self.terms)
        return sigmoid(np.bincount(row_indices, self.weights[features] * values))


def _features(
    batch: TermBatch, terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse COO matrix, sorted by text, with one feature per term followed by the intercept and length."""
    row_indices, features, counts = batch.counts(terms)
    is_stem = np.array([term.endswith(STEM_WILDCARD) for term in terms], bool)
    counts = counts / np.maximum(
        1, is_stem[features] * batch.n_words[row_indices] * _STEM_SHARE
    )
    all_rows = np.arange(len(batch.texts))
    row_indices = np.concatenate((row_indices, all_rows, all_rows))
    features = np.concatenate(
        (features, np.repeat([len(terms), len(terms) + 1], len(all_rows)))
    )
    values = np.concatenate(
        (
            np.log1p(counts),
            np.ones(len(all_rows)),
            np.log1p(batch.n_words * _DENSE_SHARE),
        )
    )
    order = np.argsort(row_indices, kind="stable")
    return row_indices[order], features[order], values[order]


def _build_label_matrix(
    batch: TermBatch, lfs: Sequence[LabelingFunction]
) -> np.ndarray:
    return np.stack([lf.fires(batch) for lf in lfs], axis=1)


def _select_predictive_terms(texts: DataFrame) -> list[str]:
    """Select the terms that best predict the ``toxic`` probability of deduplicated texts.

    Terms are ranked by a lower confidence bound on the toxicity rate of the texts that contain them. Among the terms
    that pass the cutoff, only the top words and stems of each toxic text are selected. This stops the benign words of
    a toxic text with many near-duplicates from all being selected, or from displacing abusive terms in other texts.
    """

    def compute_term_stats(rows: pa.RecordBatch) -> pa.RecordBatch:
        batch = TermBatch(rows["text"])
        row_indices, term_indices, _ = batch.counts(batch.vocabulary)
        toxic = np.bincount(term_indices, rows["toxic"].to_numpy()[row_indices]).astype(
            float
        )
        return pa.record_batch(
            {"term": batch.vocabulary, "n": np.bincount(term_indices), "toxic": toxic}
        )

    def explode_terms(rows: pa.RecordBatch) -> pa.RecordBatch:
        batch = TermBatch(rows["text"])
        row_indices, term_indices, _ = batch.counts(batch.vocabulary)
        return pa.record_batch(
            {
                "owner": rows["owner"].take(row_indices),
                "term": batch.vocabulary.take(term_indices),
            }
        )

    by_term = (
        map_texts(texts, compute_term_stats, "term string, n long, toxic double")
        .filter(F.col("term") != "")
        .groupBy("term")
    )
    totals = by_term.agg(
        F.sum("n").alias("n"), F.round(F.sum("toxic"), 6).alias("toxic")
    )
    n, toxic = F.col("n"), F.col("toxic")
    # Lower bound of the Wilson score interval with z = 2.
    scored_terms = totals.withColumn(
        "bound", (toxic + 2 - 2 * F.sqrt(toxic * (n - toxic) / n + 1)) / (n + 4)
    )
    toxic_texts = texts.filter(toxic > 0.5).select(
        "text", F.xxhash64("text").alias("owner")
    )
    text_terms = map_texts(
        toxic_texts, explode_terms, "owner long, term string"
    ).withColumn("hash", F.xxhash64("term"))
    rank_window = Window.partitionBy(
        "owner", F.col("term").endswith(STEM_WILDCARD)
    ).orderBy(F.desc("bound"), "term")
    with temporary_tables() as store:
        candidates = store(
            scored_terms.filter(F.col("bound") > 0.4).withColumn(
                "hash", F.xxhash64("term")
            )
        )
        matched = bloom_prefilter(text_terms, candidates, "hash").join(
            candidates.select("term", "bound"), "term"
        )
        ranked = matched.withColumn("place", F.row_number().over(rank_window))
        top_terms = ranked.filter(F.col("place") <= _NOMINATIONS).select("term")
        return sorted(row.term for row in top_terms.distinct().collect())


def _split_words_and_stems(terms: Sequence[str]) -> list[list[str]]:
    return [
        [term for term in terms if term.endswith(STEM_WILDCARD) == is_stem]
        for is_stem in (False, True)
    ]


def _induce_lexicons(labeled: DataFrame) -> list[Lexicon]:
    with temporary_tables() as store:
        terms = _select_predictive_terms(
            store(labeled.groupBy("text").agg(F.avg("toxic").alias("toxic")))
        )
    return [
        Lexicon(f"{strictness}_corpus_{name}", lexicon, min_hits, max(min_share, floor))
        for name, lexicon, floor in zip(
            ("words", "stems"), _split_words_and_stems(terms), (0.0, _STEM_SHARE)
        )
        for strictness, min_hits, min_share in (
            ("any", 1, 0.0),
            ("several", 2, 0.0),
            ("dense", 1, _DENSE_SHARE),
        )
    ]


def _fit_label_model(texts: DataFrame, lfs: Sequence[LabelingFunction]) -> LabelModel:
    if len(lfs) > _MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"At most {_MAX_LABELING_FUNCTIONS} voters can be modelled, the induced ones included"
        )
    bits = 1 << np.arange(len(lfs))

    def apply_lfs(rows: pa.RecordBatch) -> pa.RecordBatch:
        return rows.drop_columns("text").append_column(
            "pattern",
            pa.array(_build_label_matrix(TermBatch(rows["text"]), lfs) @ bits),
        )

    hashed = texts.select("text", F.xxhash64("text").alias("owner"), "toxic")
    votes = map_texts(
        hashed, apply_lfs, "owner long, toxic double, pattern long"
    ).distinct()
    patterns = votes.groupBy("pattern", "toxic").count().toArrow()
    patterns = patterns.sort_by([("pattern", "ascending"), ("toxic", "ascending")])
    pattern, gold_label, count = (column.to_numpy() for column in patterns.columns)
    model = LabelModel.fit(pattern[:, None] & bits > 0, count, gold_label)
    for lf, precision, recall, parent in zip(
        lfs, model.precision, model.recall, model.parents
    ):
        parent_name = lfs[parent].name if parent >= 0 else "none"
        _log.info(
            "Voter %s: precision %.3f, recall %.3f, follows %s",
            lf.name,
            precision,
            recall,
            parent_name,
        )
    return model


def _fit_logistic(examples: pa.Table, n_features: int) -> np.ndarray:
    """Fit L2-regularized logistic regression to soft labels, using Nesterov momentum and per-feature step sizes."""
    targets = examples["toxic"].to_numpy()
    feature_lists = examples["features"].combine_chunks()
    row_indices = feature_lists.value_parent_indices().to_numpy()
    features = feature_lists.flatten().to_numpy()
    values = examples["values"].combine_chunks().flatten().to_numpy()
    curvature = (
        np.bincount(
            features, values * np.bincount(row_indices, values)[row_indices], n_features
        )
        / 4
        + _L2_PENALTY
    )
    # A negative prior on the intercept makes texts non-toxic by default.
    prior = np.where(np.arange(n_features) == n_features - 2, -3.0, 0.0)
    weights = lookahead = prior
    for step in range(_GRADIENT_STEPS):
        errors = (
            sigmoid(np.bincount(row_indices, lookahead[features] * values)) - targets
        )
        gradient = np.bincount(
            features, errors[row_indices] * values, n_features
        ) + _L2_PENALTY * (lookahead - prior)
        previous = weights
        weights = lookahead - gradient / curvature
        lookahead = weights + step / (step + 3) * (weights - previous)
    return weights


def _fit_classifier(
    texts: DataFrame,
    lfs: Sequence[LabelingFunction],
    label_model: LabelModel,
    bounds: TrainingLimits,
) -> ToxicityModel:
    hashed = texts.select("text", F.xxhash64("text").alias("draw"))
    n_distinct = hashed.select("draw").distinct().count()
    sample = hashed.filter(
        F.pmod("draw", F.lit(max(1, n_distinct))) < bounds.training_rows
    ).distinct()

    def add_soft_labels(rows: pa.RecordBatch) -> pa.RecordBatch:
        return rows.append_column(
            "toxic",
            pa.array(
                label_model.posterior(_build_label_matrix(TermBatch(rows["text"]), lfs))
            ),
        )

    def extract_features(rows: pa.RecordBatch) -> pa.RecordBatch:
        row_indices, features, values = _features(TermBatch(rows["text"]), terms)
        rows = rows.drop_columns("text")
        sizes = np.bincount(row_indices)
        return rows.append_column(
            "features", to_list_array(features, sizes)
        ).append_column("values", to_list_array(values, sizes))

    with temporary_tables() as store:
        labeled = store(
            map_texts(sample, add_soft_labels, "text string, draw long, toxic double")
        )
        lexicon_terms = {
            term for lf in lfs if isinstance(lf, Lexicon) for term in lf.terms
        }
        terms = sorted(lexicon_terms.union(_select_predictive_terms(labeled)))
        schema = "draw long, toxic double, features array<long>, values array<double>"
        examples = (
            map_texts(labeled, extract_features, schema)
            .orderBy("draw")
            .limit(bounds.training_rows)
        )
        return ToxicityModel(terms, _fit_logistic(examples.toArrow(), len(terms) + 2))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lfs: Sequence[LabelingFunction] = DEFAULT_LABELING_FUNCTIONS,
    bounds: TrainingLimits = TrainingLimits(),
) -> ToxicityModel:
    """Train a toxicity classifier. ``labels`` (``doc_id``, ``toxic`` as 0 or 1) are optional and may be partial.

    Null labels and labels with no matching document are ignored, and an id with conflicting labels counts as toxic.
    Duplicate texts count once, and every term in a labeling function's lexicon becomes a classifier feature.
    With no training signal, such as on an empty corpus, the classifier predicts every text as non-toxic.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    with temporary_tables() as store:
        if labels is None:
            texts_with_labels = texts.select(
                "text", F.lit(None).cast("double").alias("toxic")
            )
        else:
            gold_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
            gold_labels = gold_labels.agg(
                F.max(F.col("toxic").cast("double")).alias("toxic")
            )
            sampled_labels = store(
                gold_labels.orderBy(F.xxhash64("doc_id")).limit(bounds.labelled_rows)
            )
            texts_with_labels = texts.join(
                F.broadcast(sampled_labels), "doc_id", "left"
            ).drop("doc_id")
            lfs = [*lfs, *_induce_lexicons(texts_with_labels.dropna())]
        return _fit_classifier(
            texts, lfs, _fit_label_model(texts_with_labels, lfs), bounds
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, and ``predicted``: 1 if it is at least ``threshold``, else 0.

    Scores depend only on the text, so duplicates get the same score and nulls in other columns have no effect. Null
    and empty texts get the classifier's base rate. Empty input gives empty output. No shuffle is needed.
    """

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [model.score(texts[chunk]) for chunk in text_slices(texts)]
                )
            )

    ship_package(docs.sparkSession)
    scored = docs.withColumn("score", toxicity(text_or_empty()))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
