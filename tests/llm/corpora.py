"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples, filling missing trailing values with null."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return [
        "".join(rng.choices("abcdeghiklmnoprstué", k=rng.randint(4, 8)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text with random words."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_words(rng, 1)[0]
    return " ".join(words)


def collect_by_doc_id(df, *columns):
    """Collect a dict mapping each doc_id to its column value, or to a tuple for multiple columns."""
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
