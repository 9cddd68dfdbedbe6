"""Text quality classification with a byte-level convolutional network."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import map_texts, offsets
from reelrank.llm.byte_network import CHUNK_BYTES, ByteNetwork, Chunks, fit_network
from reelrank.llm.corpus import sample_labelled_docs
from reelrank.operators.arrays import to_numpy

# The network computes in single precision, so additional decimals would depend on the batching.
SCORE_DECIMALS = 5


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_label: int = 2_000,
    chunks_per_text: int = 64,
    steps: int = 800,
    seed: int = 1,
) -> ByteNetwork:
    """Train a classifier on ``labels`` (``doc_id, label``), where 1 is high quality and 0 is low.

    The sample is capped at ``docs_per_label`` documents per label and ``chunks_per_text`` evenly
    spaced chunks per document, or 33 MB by default. If either class has no examples, the model
    predicts the smoothed prior of label 1 for every text, which is 0.5 for an empty sample.
    """

    def downsample_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = Chunks.of(to_numpy(texts))
            by_text = np.split(chunks.rows, offsets(chunks.counts)[1:-1])
            yield pa.array(
                [
                    doc_chunks[:: -(-len(doc_chunks) // chunks_per_text)].tobytes()
                    for doc_chunks in by_text
                ]
            )

    sampled_chunks = map_texts(
        F.col("text").cast("binary"), downsample_chunks, "BINARY"
    ).alias("chunks")
    sample = sample_labelled_docs(docs, labels, docs_per_label).select(
        "doc_id", "label", sampled_chunks
    )
    sample = sample.toArrow().sort_by("doc_id")
    targets = to_numpy(sample["label"])
    texts = to_numpy(sample["chunks"])
    n_negative, n_positive = np.bincount(targets, minlength=2)
    if not (n_negative and n_positive):
        return ByteNetwork.untrained(seed, np.log((n_positive + 1) / (n_negative + 1)))
    rows = np.frombuffer(b"".join(texts), dtype=np.uint8).reshape(-1, CHUNK_BYTES)
    counts = np.array([len(text) // CHUNK_BYTES for text in texts])
    return fit_network(Chunks(rows, counts), targets, steps, seed)


def score_quality(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """Add ``quality_score``, the probability of high quality, computed over the full text.

    Null texts are scored as empty strings. Rows are scored independently, so ids may be null or
    duplicated, and no shuffle is needed.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                model.probabilities(Chunks.of(to_numpy(texts))).round(SCORE_DECIMALS)
            )

    return docs.withColumn(
        "quality_score",
        map_texts(F.col("text").cast("binary"), score_batches, "DOUBLE"),
    )
