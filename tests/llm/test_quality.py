"""Test the byte network with a reference forward pass, gradient checks and holdout recall."""

import os

import numpy as np
import pytest

from reelrank.llm import queries
from reelrank.llm.byte_network import CHUNK_BYTES, FILTER_BYTES, ByteNetwork, Chunks
from reelrank.llm.quality import score_quality, train_quality_model
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    compute_holdout_recall,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id BIGINT, label INT"


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    return ByteNetwork(
        *(rng.normal(0, 0.3, param.shape) for param in ByteNetwork.untrained(0))
    )


def get_byte_windows(data):
    return [
        data[start : start + FILTER_BYTES]
        for start in range(len(data) - FILTER_BYTES + 1)
    ]


@pytest.mark.parametrize("size", [CHUNK_BYTES, CHUNK_BYTES + 1, 249, 250, 5000])
def test_chunks_cover_every_window(size):
    text = np.random.default_rng(size).bytes(size)
    chunk_windows = {
        window
        for row in Chunks.of([text]).rows
        for window in get_byte_windows(row.tobytes())
    }
    assert chunk_windows == set(get_byte_windows(text))


def test_forward_pass_matches_reference(network):
    chunks = Chunks.of([generate_text(1, 70).encode()])
    chunk_logits = []
    for row in chunks.rows:
        pooled = np.max(
            [
                network.filters @ network.embedding[w].ravel()
                for w in get_byte_windows(row)
            ],
            0,
        )
        chunk_logits.append(
            np.tanh(pooled @ network.hidden + network.hidden_bias) @ network.output
        )
    expected = 1 / (1 + np.exp(-np.mean(chunk_logits) - network.output_bias))
    np.testing.assert_allclose(network.probabilities(chunks), expected)


@pytest.mark.parametrize("name", ByteNetwork._fields)
def test_gradients_match_finite_differences(network, name):
    chunks = Chunks.of([generate_text(1, 70).encode(), b"short"])
    labels = np.array([1, 0])
    direction = np.random.default_rng(2).normal(size=getattr(network, name).shape)

    def compute_loss(step):
        perturbed = network._replace(
            **{name: getattr(network, name) + step * direction}
        )
        return -np.log(np.abs(1 - labels - perturbed.probabilities(chunks))).mean()

    directional_derivative = (
        getattr(network.gradient(chunks, labels), name) * direction
    ).sum()
    assert directional_derivative == pytest.approx(
        (compute_loss(1e-7) - compute_loss(-1e-7)) / 2e-7, rel=1e-4
    )


def test_noise_after_clean_prefix_lowers_score(spark):
    # The low-quality text is synthetic test data.
    def generate_noisy_text(seed, n_words):
        return generate_text(seed, n_words).replace(" ", "#$ ")

    rows = [
        (n, (generate_text if n % 2 else generate_noisy_text)(n, 60))
        for n in range(10, 50)
    ] + make_edge_case_rows()[:3]
    labels_df = table(spark, [(n, n % 2) for n, _ in rows], LABEL_SCHEMA)
    model = train_quality_model(
        add_conflicting_columns(create_documents_df(spark, rows)), labels_df, steps=100
    )
    texts = [
        generate_text(1, 9000),
        f"{generate_text(1, 2000)} {generate_noisy_text(2, 7000)}",
    ]
    clean_row, noisy_row = sorted(
        score_quality(create_documents_df(spark, enumerate(texts)), model).collect()
    )
    assert clean_row.quality_score > 0.9 and noisy_row.quality_score < 0.3


def test_holdout_recall(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores_df = queries.quality_scores(spark, data_dir)
    assert min(compute_holdout_recall(spark, scores_df, data_dir, "quality")) > 0.97


@pytest.mark.parametrize(
    "labels, share", [([], 0.5), ([(1, 1), (7, 1), (2, None)], 0.75)]
)
def test_predicts_class_prior_when_a_class_is_missing(spark, labels, share):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    model = train_quality_model(docs_df, table(spark, labels, LABEL_SCHEMA))
    assert {row.quality_score for row in score_quality(docs_df, model).collect()} == {
        share
    }


def test_edge_case_rows_and_empty_table(spark, network):
    scored_rows = score_quality(
        add_conflicting_columns(create_documents_df(spark, make_edge_case_rows())),
        network,
    ).collect()
    assert sum(0 <= row.quality_score <= 1 for row in scored_rows) == len(
        make_edge_case_rows()
    )
    assert len({row.quality_score for row in scored_rows if not row.text}) == 1
    assert_conflicting_columns_preserved(scored_rows)
    assert score_quality(create_documents_df(spark, []), network).collect() == []
