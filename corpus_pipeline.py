"""Five-stage pipeline that turns raw documents into tokenized training data.

Each stage takes ``(spark, docs, folder)``, where ``folder`` contains the corpus tables, and processes
the full output of the previous stage. All but the last preserve the input columns. Like the underlying
operators, stages accept nulls in any column, duplicate rows, extra columns and empty tables.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import bpe
from reelrank.llm.mixing import mix_sources
from reelrank.llm.near_duplicates import drop_near_duplicates
from reelrank.llm.queries import (
    learn_corpus_lexicon,
    load_multilingual_vocabulary,
    training_mixture,
)
from reelrank.llm.substrings import remove_repeated_passages
from reelrank.llm.toxicity import drop_toxic
from reelrank.llm.words import WORD_PATTERN
from reelrank.scratch import new_scratch_path
from reelrank.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labels. Null and empty texts are kept."""
    return drop_toxic(docs, learn_corpus_lexicon(docs, folder))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Rows with no words or a null id are not clustered."""
    return drop_near_duplicates(docs)


def remove_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents, and drop documents that lose all their words."""
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return (
        deduped.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample the training mixture, one row per document and epoch. Texts with no words are dropped."""
    packed = docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("row"))
    return mix_sources(packed, training_mixture()).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return each row's token ids and whether they decode back to its text. Null is treated as empty."""
    return bpe.round_trip(docs, load_multilingual_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "round_trip"
        ),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_passages),
    ("mixing", mix_documents),
    ("bpe", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``.

    Each result is written to the shared folder and read again, so a lost executor never sets the
    work back by more than a stage.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scratch_path = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{scratch_path}/{name}")
        docs = spark.read.parquet(f"{scratch_path}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into tokenized training data."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
