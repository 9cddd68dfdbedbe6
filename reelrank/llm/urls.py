"""URL filtering with allow and block rules, falling back to logistic regression.

The model uses hashed character n-grams of the host and path. Parsing, matching and scoring are
built-in expressions in the scan stage, so there is no shuffle however many pages a host has.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.scratch import cached

ALLOW, BLOCK = "allow", "block"

NGRAM_SIZES = (3, 4, 5)
N_FEATURES = 2**15

# Bias magnitude used when the training data contains only one class.
SINGLE_CLASS_LOG_ODDS = 10.0

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
LETTERS = "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with a bias and one weight per hashed n-gram."""

    bias: float
    weights: Sequence[float] = ()

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        weights = F.from_json(F.lit(json.dumps(list(self.weights))), "ARRAY<DOUBLE>")

        def compute_margin(features: Column) -> Column:
            total = F.aggregate(
                features, F.lit(0.0), lambda acc, i: acc + F.get(weights, i)
            )
            return F.coalesce(F.try_divide(total, F.sqrt(F.size(features))), F.lit(0.0))

        # Bind the features to a lambda variable so that they are evaluated only once.
        return 1 / (
            1
            + F.exp(
                -self.bias
                - F.transform(F.array(_extract_features(host, path)), compute_margin)[0]
            )
        )


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return F.translate(_extract_url_part(url, 1), LETTERS.upper(), LETTERS)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def train_url_model(
    examples: DataFrame, max_examples: int = 100_000, reg_param: float = 1e-5
) -> UrlModel:
    """Fit a model on at most ``max_examples`` distinct ``url, verdict`` rows, sampled by hash.

    Rows with nulls or unknown verdicts are ignored. With only one class, the model always
    predicts that class; with no valid rows, it allows everything.
    """
    valid_df = (
        examples.select("url", "verdict")
        .dropna()
        .filter(F.col("verdict").isin(ALLOW, BLOCK))
    )
    sample_df = (
        valid_df.distinct().orderBy(F.xxhash64("url", "verdict")).limit(max_examples)
    )
    ngrams = (
        _extract_features(url_host("url"), url_path("url"))
        .cast("array<string>")
        .alias("grams")
    )
    label = (F.col("verdict") == BLOCK).cast("double").alias("label")
    with cached(sample_df.select(ngrams, label)) as train_df:
        min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return UrlModel(
                SINGLE_CLASS_LOG_ODDS if max_label else -SINGLE_CLASS_LOG_ODDS
            )
        vectorizer = CountVectorizer(inputCol="grams", outputCol="counts").fit(train_df)
        normalizer = Normalizer(inputCol="counts", outputCol="features")
        estimator = LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=40
        )
        model = estimator.fit(normalizer.transform(vectorizer.transform(train_df)))
    weights = dict(
        zip(map(int, vectorizer.vocabulary), model.coefficients.toArray().round(4))
    )
    return UrlModel(
        round(model.intercept, 4), [weights.get(i, 0) for i in range(N_FEATURES)]
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Classify the ``url`` column, adding ``host, path, rule, block_probability, verdict``.

    The longest matching rule applies, with ties broken by list order. If no rule matches,
    ``rule`` is null and the URL is blocked at a probability of 0.5 or more. A URL that is null or
    has no ``://`` gets an empty host and path. Rows are classified independently.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    prediction = F.when(F.col("block_probability") >= 0.5, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns({"host": url_host("url"), "path": url_path("url")})
        .withColumns(
            {
                "rule": best_match[0],
                "block_probability": model.block_probability(host, path),
            }
        )
        .withColumn("verdict", F.coalesce(best_match[1], prediction))
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS_PATTERN, group), F.lit(""))


def _extract_features(host: Column, path: Column) -> Column:
    """Return distinct hashed n-grams, normalizing separators so words match in any position."""
    text = F.lower(F.concat(F.lit("/"), host, path, F.lit("/")))
    normalized = F.regexp_replace(text, r"[^\p{L}\p{N}]+", "/")
    ngrams = F.concat(
        *(
            F.regexp_extract_all(normalized, F.lit(f"(?=(.{{{n}}}))."))
            for n in NGRAM_SIZES
        )
    )
    return F.array_distinct(
        F.transform(ngrams, lambda ngram: F.pmod(F.hash(ngram), N_FEATURES))
    )
