"""Edit-distance-one self-join on words, using the pivotal prefix filter (Deng, Li and Feng, SIGMOD 2014).

A word's prefix is its three rarest bigrams, and its pivots are the two disjoint prefix bigrams with the lowest total
frequency. A single edit cannot change both pivots. So in a matching pair, the word with the rarer prefix has a pivot in
the other's prefix: its first pivot at the same offset from the start, or its second at the same offset from the end.

There are few distinct bigrams, so posting lists grow with the vocabulary. Hot lists are split without losing matches:
the part of the word that can contain the edit is divided into segments, and words join only if they are equal outside
one of those segments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saletide.functions.arrays import bind_once
from saletide.workspace import materialize, temporary_tables

MIN_LENGTH = 4
HOT_LIST_THRESHOLD = 64

_PREFIX_GRAMS = 3
# An edit creates at most two bigrams, so it shifts any other bigram by at most two ranks among frequency ties.
_PREFIX_GRAMS_WITH_TIES = _PREFIX_GRAMS + 2
_POSTING_LIST_KEYS = ["gram", "from_end", "offset", "length"]


def _gram_prefixes(words: DataFrame) -> DataFrame:
    """Return each word ``id`` with its ``prefix`` sorted by ``position`` and ``rarity``, its highest gram frequency."""

    def bigrams(chars: Column) -> Column:
        return F.transform(
            F.slice(chars, 2, F.size(chars)),
            lambda next_char, i: F.concat(chars[i], next_char),
        )

    grams = words.select(
        "id",
        F.posexplode(bind_once(F.split("word", ""), bigrams)).alias("position", "gram"),
    )
    # Materialize so that AQE knows the size and can split skewed grams if the table is too large to broadcast.
    frequencies = materialize(
        grams.groupBy("gram").agg(F.count("*").alias("frequency"))
    )
    by_frequency = F.sort_array(
        F.collect_list(F.struct("frequency", "position", "gram"))
    )
    sorted_grams = (
        grams.join(frequencies, "gram").groupBy("id").agg(by_frequency.alias("grams"))
    )
    rarity = F.col("grams")[_PREFIX_GRAMS - 1]["frequency"]
    prefix = F.filter(
        F.slice("grams", 1, _PREFIX_GRAMS_WITH_TIES),
        lambda gram: gram["frequency"] <= rarity,
    )
    fields = ("position", "gram", "frequency")
    by_position = F.sort_array(
        F.transform(
            prefix, lambda gram: F.struct(*[gram[name].alias(name) for name in fields])
        )
    )
    return sorted_grams.select(
        "id", by_position.alias("prefix"), rarity.alias("rarity")
    )


def choose_pivots(prefix: Column) -> Column:
    """Return the two disjoint bigrams with the lowest total ``frequency`` from an array sorted by ``position``.

    Uses left-to-right dynamic programming. The state tracks the best ``pair`` so far, the best ``single`` gram so far,
    and the best gram ``before`` the latest one, which is paired with any gram that overlaps the latest.
    """

    def make_candidate(cost: Column, grams: Column) -> Column:
        return F.struct(cost.alias("cost"), grams.alias("grams"))

    def make_state(
        pair: Column, single: Column, before: Column, latest: Column
    ) -> Column:
        return F.struct(
            pair.alias("pair"),
            single.alias("single"),
            before.alias("before"),
            latest.alias("latest"),
        )

    def update_state(acc: Column, gram: Column) -> Column:
        best_disjoint = F.when(
            gram["position"] == acc["latest"] + 1, acc["before"]
        ).otherwise(acc["single"])
        new_pair = make_candidate(
            best_disjoint["cost"] + gram["frequency"],
            F.array_append(best_disjoint["grams"], gram),
        )
        pair = F.least(acc["pair"], F.when(best_disjoint.isNotNull(), new_pair))
        single = F.least(
            acc["single"], make_candidate(gram["frequency"], F.array(gram))
        )
        return make_state(pair, single, acc["single"], gram["position"])

    unset = F.lit(None).cast(
        "struct<cost: long, grams: array<struct<position: int, gram: string, frequency: long>>>"
    )
    return F.aggregate(
        prefix, make_state(unset, unset, unset, F.lit(None).cast("int")), update_state
    )["pair"]["grams"]


def _index_entry(gram: Column, from_end: bool, length: Column) -> Column:
    """Build the posting list key for indexing or probing a gram of ``word`` among words of the given length."""
    offset = F.length("word") - 2 - gram["position"] if from_end else gram["position"]
    values = (gram["gram"], F.lit(from_end), offset, length)
    return F.struct(
        *[value.alias(name) for name, value in zip(_POSTING_LIST_KEYS, values)]
    )


def _with_join_keys(entries: DataFrame, segment_counts: DataFrame) -> DataFrame:
    """Return a join ``key`` per entry and segment: a hash of the posting list and the word outside that segment."""
    editable_start = F.col("offset") + 2

    def segment_start(index: Column) -> Column:
        relative_start = F.call_function(
            "div",
            index.cast("long") * (F.col("length") - editable_start),
            F.col("stretches"),
        )
        return editable_start + relative_start.cast("int")

    segment = F.col("stretch")
    word = F.when(F.col("from_end"), F.reverse("word")).otherwise(F.col("word"))
    outside_segment = F.left(word, segment_start(segment)), F.right(
        word, F.col("length") - segment_start(segment + 1)
    )
    exploded = entries.join(segment_counts, _POSTING_LIST_KEYS).withColumn(
        "stretch", F.explode(F.sequence(F.lit(0), F.col("stretches") - 1))
    )
    return exploded.select(
        F.xxhash64(*_POSTING_LIST_KEYS, segment, *outside_segment).alias("key"),
        "rarity",
        "word",
    )


def _candidates(signatures: DataFrame, hot_list_threshold: int) -> DataFrame:
    length = F.length("word")
    postings = bind_once(
        F.col("pivots"),
        lambda pair: F.array(
            _index_entry(pair[0], False, length), _index_entry(pair[1], True, length)
        ),
    )
    pivots = signatures.select("word", "rarity", F.inline(postings))

    def probe_entries(gram: Column) -> Column:
        return F.array(
            *[
                _index_entry(gram, from_end, length + delta)
                for from_end in (False, True)
                for delta in (-1, 0, 1)
            ]
        )

    probes = signatures.select(
        "word", "rarity", F.inline(F.flatten(F.transform("prefix", probe_entries)))
    )
    # Add a segment each time a posting list doubles in size, down to single-character segments.
    target_segments = 1 + F.greatest(
        F.ceil(F.log2(F.count("*") / hot_list_threshold)), F.lit(0)
    )
    max_segments = F.col("length") - F.col("offset") - 2
    segment_counts = materialize(
        pivots.groupBy(*_POSTING_LIST_KEYS).agg(
            F.least(target_segments, max_segments).cast("int").alias("stretches")
        )
    )
    joined = _with_join_keys(pivots, segment_counts).join(
        _with_join_keys(probes, segment_counts).toDF("key", "other_rarity", "other"),
        "key",
    )
    return joined.filter(
        F.struct("rarity", "word") < F.struct("other_rarity", "other")
    ).select("word", "other")


def candidate_pairs(
    words: DataFrame, hot_list_threshold: int = HOT_LIST_THRESHOLD
) -> DataFrame:
    """Return the (``word``, ``other``) pairs that pass the filter. Each match appears in one order, possibly duplicated."""
    with temporary_tables() as store:
        eligible_words = words.filter(F.length("word") >= MIN_LENGTH)
        words_with_ids = store(
            eligible_words.select(F.monotonically_increasing_id().alias("id"), "word")
        )
        signatures = words_with_ids.join(
            _gram_prefixes(words_with_ids), "id"
        ).withColumn("pivots", choose_pivots(F.col("prefix")))
        return _candidates(materialize(signatures), hot_list_threshold)


def find_one_edit_pairs(
    words: DataFrame, hot_list_threshold: int = HOT_LIST_THRESHOLD
) -> DataFrame:
    """Given distinct words, return the (``word``, ``other``) pairs that differ by one insertion, deletion or substitution.

    Each pair appears once. Null words and words shorter than ``MIN_LENGTH`` code points, which have no two disjoint
    bigrams, are ignored. Posting lists with more than ``hot_list_threshold`` pivots are split; the result is unaffected.
    """
    return (
        candidate_pairs(words, hot_list_threshold)
        .filter(F.levenshtein("word", "other", 1) == 1)
        .distinct()
    )
