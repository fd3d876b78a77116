"""Labeling functions for toxicity: lexicons and regex patterns that either flag a text or abstain."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from saletide.llm.batches import split_words

STEM_WILDCARD = "*"
_STEM_LENGTHS = (4, 6)
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"


class TermBatch:
    """The terms in a batch of texts: lowercased words with punctuation trimmed, and their stems, such as ``idio*``."""

    def __init__(self, texts: pa.Array):
        raw_words, self._codes, self._owners = split_words(texts)
        words = pc.utf8_trim(pc.utf8_lower(raw_words), _PUNCTUATION).cast(pa.string())
        stems = [
            pc.if_else(
                pc.greater(pc.utf8_length(words), n),
                pc.utf8_replace_slice(words, n, 1 << 31, STEM_WILDCARD),
                "",
            )
            for n in _STEM_LENGTHS
        ]
        dict_encoded = pa.concat_arrays([words, *stems]).dictionary_encode()
        self._forms = dict_encoded.indices.to_numpy().reshape(
            1 + len(stems), len(words)
        )
        self.vocabulary = dict_encoded.dictionary
        self.texts = texts
        self.n_words = np.bincount(self._owners, minlength=len(texts))

    def counts(
        self, terms: Sequence[str] | pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse term frequencies as (text index, term index, count) arrays, sorted by text and term index."""
        vocab_to_term = (
            pc.index_in(self.vocabulary, pa.array(terms, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        flat_indices = []
        for form in self._forms:
            term_indices = vocab_to_term[form][self._codes]
            hits = np.flatnonzero(term_indices >= 0)
            flat_indices.append(self._owners[hits] * len(terms) + term_indices[hits])
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        return *np.divmod(flat_indices, max(1, len(terms))), counts


@dataclass(frozen=True)
class Lexicon:
    """Flags texts with at least ``min_hits`` term matches that make up at least ``min_share`` of the word count."""

    name: str
    terms: Sequence[str]
    min_hits: int = 1
    min_share: float = 0.0

    def fires(self, batch: TermBatch) -> np.ndarray:
        text_indices, _, counts = batch.counts(self.terms)
        hits = np.bincount(text_indices, counts, len(batch.texts))
        return hits >= np.maximum(self.min_hits, self.min_share * batch.n_words)


@dataclass(frozen=True)
class Pattern:
    """Flags texts that match a regular expression (RE2 syntax)."""

    name: str
    expression: str

    def fires(self, batch: TermBatch) -> np.ndarray:
        return pc.match_substring_regex(batch.texts, self.expression).to_numpy(
            zero_copy_only=False
        )


LabelingFunction = Lexicon | Pattern

# Common abusive words by category and language, and patterns for typical abusive phrasing.
DEFAULT_LABELING_FUNCTIONS: tuple[LabelingFunction, ...] = (
    Lexicon(
        "stupidity",
        "idiot idiots idiotic moron morons moronic stupid imbecile cretin dumb dumbass".split(),
    ),
    Lexicon(
        "contempt",
        "loser losers pathetic worthless clown clowns jerk coward lowlife freak creep".split(),
    ),
    Lexicon(
        "disgust",
        "disgusting scum scumbag trash filth vile vermin repulsive revolting".split(),
    ),
    Lexicon(
        "profanity",
        "fuck fuck* shit shitty bullshit asshole assholes bitch bitches bastard bastards".split(),
    ),
    Lexicon(
        "german",
        "dummkopf vollidiot trottel depp arschloch abschaum versager widerlich mistkerl".split(),
    ),
    Lexicon(
        "french",
        "crétin imbécile abruti connard connasse salaud ordure minable débile".split(),
    ),
    Lexicon(
        "spanish",
        "idiota imbécil estúpido estúpida gilipollas pendejo cabrón escoria asqueroso".split(),
    ),
    Pattern(
        "name_calling",
        r"(?i)you(?: are|'re)? (?:such |so )?(?:an? )?(?:idiot|moron|loser|fool|stupid|disgrace)",
    ),
    Pattern(
        "dismissal",
        r"(?i)shut (?:the \w+ )?up|go to hell|nobody (?:likes|wants) you|drop dead",
    ),
    Pattern(
        "threat",
        r"(?i)(?:i will|i'll|going to|gonna) (?:kill|hurt|destroy) you|kill yourself|hope you die",
    ),
    Pattern(
        "masked_swearing", r"(?i)f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole|id[*1]ot"
    ),
    Pattern("shouting", r"[A-Z]{3,} [A-Z]{3,}!{2,}"),
)
