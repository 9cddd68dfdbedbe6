"""Predefined corpus queries with the signature ``(spark, data_dir)``, and their configuration."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import bpe
from reelrank.llm.corpus import read_corpus_table
from reelrank.llm.inner_products import quantize, top_inner_products
from reelrank.llm.lexicon_learning import learn_lexicon
from reelrank.llm.licenses import scan_licenses
from reelrank.llm.merge_replay import Vocabulary
from reelrank.llm.mixing import MixtureLevel, Mixture, mix_sources
from reelrank.llm.near_duplicates import find_near_duplicates
from reelrank.llm.quality import score_quality, train_quality_model
from reelrank.llm.substrings import remove_repeated_passages
from reelrank.llm.toxicity import Lexicon, score_toxicity
from reelrank.llm.url_examples import generate_starter_examples
from reelrank.llm.urls import ALLOW, BLOCK, Rule, classify_urls, train_url_model
from reelrank.llm.words import words

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

# Curated sources by domain (all others are "web"), and the target weights of the training mixture.
DOMAINS = {"books": ["src1", "src2"], "reference": ["src3", "src4", "src5", "src6"]}
DOMAIN_WEIGHTS = {"web": 0.5, "reference": 0.3, "books": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.15, "es": 0.15, "fr": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using :data:`URL_RULES`, falling back to the model."""
    model = train_url_model(generate_starter_examples(spark))
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), model, URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        _read_documents(spark, data_dir), load_multilingual_vocabulary()
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, with the position and text of each notice."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", "licenses", "notices"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return word counts and a digest of the rest."""
    deduped = remove_repeated_passages(_read_documents(spark, data_dir)).withColumn(
        "kept", words("text")
    )
    return deduped.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained with 20% of the labels held out."""
    docs = _read_documents(spark, data_dir)
    scored = score_toxicity(docs, learn_corpus_lexicon(docs, data_dir))
    return _select_predictions(
        scored, "toxicity", _is_toxicity_holdout(), threshold=0.5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the :func:`training_mixture`, returning one row per sampled document and epoch."""
    mixed = mix_sources(_read_documents(spark, data_dir), training_mixture())
    return mixed.select(
        "doc_id",
        _source_domain().alias("domain"),
        "lang",
        "source",
        "epoch",
        "n_tokens",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a network trained with 25% of the labels held out."""
    docs = _read_documents(spark, data_dir)
    is_holdout = _fold_index(4) == 2
    model = train_quality_model(
        docs, _read_labels(spark, data_dir, "quality").filter(~is_holdout)
    )
    return _select_predictions(
        score_quality(docs, model), "quality_score", is_holdout, threshold=0.7
    )


def load_multilingual_vocabulary(vocab_dir: str | None = None) -> Vocabulary:
    """Load :data:`VOCABULARY_FILE` from ``vocab_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        os.path.join(vocab_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def learn_corpus_lexicon(docs: DataFrame, data_dir: str) -> Lexicon:
    """Learn a toxicity lexicon from the labels in ``data_dir``, excluding the holdout set."""
    labels = _read_labels(docs.sparkSession, data_dir, "toxic")
    return learn_lexicon(docs, labels.filter(~_is_toxicity_holdout()))


def training_mixture() -> Mixture:
    """Return a mixture sized at 80% of the corpus's words, with at most two epochs per document."""
    languages = MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT)
    levels = [
        MixtureLevel(_source_domain(), DOMAIN_WEIGHTS),
        languages,
        MixtureLevel("source"),
    ]
    return Mixture(levels, share=0.8, max_epochs=2, seed=1)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _source_domain() -> Column:
    curated = (
        F.when(F.col("source").isin(sources), domain)
        for domain, sources in DOMAINS.items()
    )
    return F.coalesce(*curated, F.lit("web"))


def _fold_index(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _is_toxicity_holdout() -> Column:
    return _fold_index(5) == 0


def _select_predictions(
    scored: DataFrame, score_col: str, is_holdout: Column, threshold: float
) -> DataFrame:
    return scored.select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= threshold).cast("int").alias("predicted"),
    )
