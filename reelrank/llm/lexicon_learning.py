"""Extending and reweighting a toxicity lexicon from labelled documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import map_texts
from reelrank.llm.corpus import sample_labelled_docs
from reelrank.llm.fingerprints import shingle_hashes
from reelrank.llm.folding import normalize_texts
from reelrank.llm.toxicity import (
    BASE_LOG_ODDS,
    PRIOR_WORDS,
    STARTER_LEXICON,
    Lexicon,
    lexicon_hits,
    term_patterns,
)
from reelrank.llm.words import words
from reelrank.operators.arrays import to_numpy
from reelrank.scratch import materialize

# Candidate terms are whole words and their prefixes of these lengths.
STEM_LENGTHS = (4, 5, 6, 7, 8)

# A candidate must occur in multiple toxic documents, at MIN_LIFT times its clean rate or more.
# The clean rate is smoothed by one pseudo-document with UNSEEN_RATE hits per hundred words.
MIN_LIFT = 8
UNSEEN_RATE = 0.15
MAX_CANDIDATES = 3_000

# Allowed term weights, and the minimum log-likelihood gain for a weight update. A new term must
# gain more than any single document can contribute.
WEIGHT_GRID = np.array([0.0, 3.0, 5.0, 7.0, 9.0, 12.0, 16.0])
MIN_GAIN = 0.1
NEW_TERM_GAIN = 0.5 - BASE_LOG_ODDS


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    initial: Lexicon = STARTER_LEXICON,
    per_label: int = 10_000,
) -> Lexicon:
    """Extend and reweight the ``initial`` lexicon to best fit ``labels`` (``doc_id, label``).

    Samples up to ``per_label`` documents from each of the toxic (1) and clean (0) classes, then
    removes most near-duplicates using MinHash. Returns ``initial`` if either class is empty.
    """
    min_hash = F.array_min(shingle_hashes("text")).alias("family")
    duplicate_groups = sample_labelled_docs(docs, labels, per_label).groupBy(
        "label", min_hash
    )
    sample = materialize(duplicate_groups.agg(F.min_by("text", "doc_id").alias("text")))
    class_counts = dict(sample.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return initial
    terms = _select_candidate_terms(
        sample, n_clean=class_counts[0], n_toxic=class_counts[1]
    )
    known = set(term_patterns(list(initial.weights)))
    new_terms = [
        term
        for term, pattern in zip(terms, term_patterns(terms))
        if pattern not in known
    ]
    extended = Lexicon(
        {**initial.weights, **dict.fromkeys(new_terms, 0.0)}, initial.exceptions
    )
    hits = sample.withColumn("hits", lexicon_hits("text", extended)).select(
        "label", "hits.*"
    )
    weights = _fit_weights(hits.toArrow(), extended)
    return Lexicon(
        {term: w for term, w in zip(extended.weights, weights) if w}, initial.exceptions
    )


def _select_candidate_terms(sample: DataFrame, n_clean: int, n_toxic: int) -> list[str]:
    """Return the words and stems most strongly associated with toxic documents."""

    def normalize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(normalize_texts(to_numpy(texts)), pa.string()) for texts in batches
        )

    normalized_words = words(
        map_texts(F.make_valid_utf8("text"), normalize_batches, "STRING")
    )
    is_toxic = F.col("label") == 1
    rate = 100 / (F.size("words") + PRIOR_WORDS)
    occurrences = sample.withColumn("words", normalized_words).select(
        F.when(is_toxic, rate).otherwise(0).alias("toxic"),
        F.when(is_toxic, 0).otherwise(rate).alias("clean"),
        *(F.when(is_toxic, F.col("family")).alias(name) for name in ("first", "last")),
        "words",
    )
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    aggregations = [*sums, F.min("first").alias("first"), F.max("last").alias("last")]
    stems = (
        F.expr(f"if(length(word) < {n}, NULL, left(word, {n}) || '*')")
        for n in STEM_LENGTHS
    )
    lift = (F.col("toxic") / n_toxic) / ((F.col("clean") + UNSEEN_RATE) / n_clean)
    ranked_terms = (
        occurrences.withColumn("word", F.explode_outer("words"))
        .groupBy("word")
        .agg(*aggregations)
        .withColumn("term", F.explode(F.array_compact(F.array("word", *stems))))
        .groupBy("term")
        .agg(*aggregations)
        .filter((F.col("first") < F.col("last")) & (lift >= MIN_LIFT))
        .orderBy(
            F.round(F.col("toxic") * F.log(lift), 6).desc(),
            F.length("term").desc(),
            "term",
        )
    )
    return [row.term for row in ranked_terms.take(MAX_CANDIDATES)]


def _fit_weights(hits: pa.Table, lexicon: Lexicon) -> list[float]:
    """Fit term weights by greedy coordinate ascent on the log-likelihood.

    A word that only co-occurs with toxic terms yields no gain once those terms are weighted.
    """
    weights = np.array(list(lexicon.weights.values()), dtype=float)
    doc_idx = to_numpy(pc.list_parent_indices(hits["terms"].combine_chunks()))
    if not len(doc_idx):
        return weights.tolist()
    term_idx = to_numpy(
        pc.index_in(pc.list_flatten(hits["terms"]), pa.array(list(lexicon.weights)))
    )
    rate = to_numpy(pc.list_flatten(hits["rates"]))
    sign = (1 - 2 * to_numpy(hits["label"]))[doc_idx]
    log_odds = BASE_LOG_ODDS + np.bincount(doc_idx, rate * weights[term_idx])

    def compute_gains(rows: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gain of each (term, weight) pair over the given hits."""
        current = log_odds[doc_idx[rows]]
        proposed = current + rate[rows] * (
            WEIGHT_GRID[:, None] - weights[term_idx[rows]]
        )
        deltas = np.logaddexp(0, sign[rows] * current) - np.logaddexp(
            0, sign[rows] * proposed
        )
        return np.column_stack(
            [np.bincount(term_idx[rows], d, len(weights)) for d in deltas]
        )

    gains = compute_gains(np.arange(len(doc_idx)))
    while (
        net_gains := gains - np.where(weights, MIN_GAIN, NEW_TERM_GAIN)[:, None]
    ).max() > 0:
        best_term, level = np.unravel_index(
            net_gains.round(6).argmax(), net_gains.shape
        )
        term_hits = np.flatnonzero(term_idx == best_term)
        affected_hits = np.flatnonzero(np.isin(doc_idx, doc_idx[term_hits]))
        gains -= compute_gains(affected_hits)
        log_odds[doc_idx[term_hits]] += rate[term_hits] * (
            WEIGHT_GRID[level] - weights[best_term]
        )
        weights[best_term] = WEIGHT_GRID[level]
        gains += compute_gains(affected_hits)
    return weights.tolist()
