"""Toxicity scoring with a weighted lexicon, matched against normalized text using Aho-Corasick."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import map_texts
from reelrank.llm.folding import normalize_texts
from reelrank.operators.arrays import to_numpy

# Log-odds of a text with no hits. Each hit per hundred words adds the term's weight.
BASE_LOG_ODDS = -6.0

# Smoothing added to every word count, so that one mild term does not flag a short text as toxic.
PRIOR_WORDS = 100

# Insults in English, French, German and Spanish, context-dependent insults, and harmless phrases
# that contain them.
INSULTS = """
    asshole* bastard* bitch* cretin* dumbass* fuck* idiot* imbecile* moron* scum scumbag*
    abruti* connard* salope*
    arschloch* dummkopf* vollidiot*
    estupido* gilipollas pendejo*
""".split()
MILD_INSULTS = (
    "clown disgusting dumb jerk loser losers pathetic stupid trash worthless".split()
)
HARMLESS_PHRASES = [
    "circus clown",
    "clown fish",
    "dumb waiter",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
]

HITS_SCHEMA = "STRUCT<terms: ARRAY<STRING>, rates: ARRAY<DOUBLE>, log_odds: DOUBLE>"


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, and exception phrases within which matches are ignored.

    A term is one or more whole words; a trailing ``*`` matches its last word as a prefix.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()


STARTER_LEXICON = Lexicon(
    dict.fromkeys(INSULTS, 12.0) | dict.fromkeys(MILD_INSULTS, 5.5), HARMLESS_PHRASES
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and the matched ``toxic_terms``.

    A text without hits, such as a null or empty one, scores 0.002. Rows are scored independently,
    so ids may be null or duplicated, and no shuffle is needed.
    """
    hits = lexicon_hits("text", lexicon)
    return docs.withColumns(
        {"toxicity": _toxicity_probability(hits), "toxic_terms": hits["terms"]}
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with toxicity below ``threshold``, without adding columns."""
    return docs.filter(_toxicity_probability(lexicon_hits("text", lexicon)) < threshold)


def lexicon_hits(text: Column | str, lexicon: Lexicon) -> Column:
    """Return a struct of matched ``terms``, their ``rates`` per hundred words, and ``log_odds``."""

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton(lexicon)
        for texts in batches:
            terms, rates, offsets = [], [], [0]
            for normalized_text in normalize_texts(to_numpy(texts)):
                if counts := _count_terms(automaton, normalized_text):
                    smoothed_length = normalized_text.count(" ") - 1 + PRIOR_WORDS
                    terms.extend(counts)
                    rates.extend(
                        100 * count / smoothed_length for count in counts.values()
                    )
                offsets.append(len(terms))
            row_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
            term_scores = np.multiply(rates, [lexicon.weights[term] for term in terms])
            columns = [
                pa.ListArray.from_arrays(offsets, pa.array(terms, pa.string())),
                pa.ListArray.from_arrays(offsets, pa.array(rates, pa.float64())),
                BASE_LOG_ODDS
                + np.bincount(row_indices, term_scores, minlength=len(texts)),
            ]
            yield pa.StructArray.from_arrays(columns, ["terms", "rates", "log_odds"])

    return map_texts(F.make_valid_utf8(text), score_batches, HITS_SCHEMA)


def term_patterns(terms: Sequence[str]) -> list[str]:
    """Return the pattern that matches each term in normalized text."""
    return [
        pattern[:-1] if term.endswith("*") else pattern
        for term, pattern in zip(terms, normalize_texts(terms))
    ]


def _toxicity_probability(hits: Column) -> Column:
    return 1 / (1 + F.exp(-hits["log_odds"]))


def _build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Build an automaton mapping patterns to ``(length, term)``; term is None for exceptions."""
    automaton = ahocorasick.Automaton()
    terms = [*lexicon.weights, *[None] * len(lexicon.exceptions)]
    for term, pattern in zip(
        terms, term_patterns([*lexicon.weights, *lexicon.exceptions])
    ):
        if pattern.strip():
            automaton.add_word(pattern, (len(pattern), term))
    automaton.make_automaton()
    return automaton


def _count_terms(automaton: ahocorasick.Automaton, normalized_text: str) -> Counter:
    matches = automaton.iter(normalized_text) if len(automaton) else ()
    counts, exception_end = Counter(), -1
    for _, _, end, term in sorted(
        (end - n, -n, end, term) for end, (n, term) in matches
    ):
        if term is None:
            exception_end = max(exception_end, end)
        elif end > exception_end:
            counts[term] += 1
    return counts
