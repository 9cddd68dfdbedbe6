"""Test text normalization, term matching and lexicon learning. Insults are synthetic test data."""

import math
import os

import pytest

from reelrank.llm import queries
from reelrank.llm.folding import normalize_texts
from reelrank.llm.lexicon_learning import learn_lexicon
from reelrank.llm.toxicity import STARTER_LEXICON, Lexicon, drop_toxic, score_toxicity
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
BASELINE_SCORE = pytest.approx(1 / (1 + math.exp(6)))


def compute_toxicity_scores(spark, texts, lexicon=STARTER_LEXICON):
    scored_df = score_toxicity(create_documents_df(spark, enumerate(texts)), lexicon)
    return [row.toxicity for row in sorted(scored_df.collect())]


@pytest.mark.parametrize(
    "disguised, plain",
    [
        ("1d10t 5tup1d 1053r", "idiot stupid loser"),
        ("\u0456d\u0456\u043et \u039c\u039fR\u039f\u039d", "idiot moron"),
        ("ｉｄｉｏｔ 𝐬𝐜𝐮𝐦 i\u0301dí\u200bot", "idiot scum idiot"),
        ("$tup!d tr@sh", "stupid trash"),
        ("@idiot!! trash$$$,\n\x00clown", "idiot trash clown"),
    ],
)
def test_normalizes_obfuscated_words(disguised, plain):
    assert normalize_texts([disguised]) == normalize_texts([plain])


def test_normalization_preserves_numbers_and_text_boundaries():
    assert normalize_texts(["455 a!", "", "\n", "1"]) == [" 455 a ", " ", " ", " 1 "]


def test_score_uses_weighted_matches_per_word(spark):
    lexicon = Lexicon({"grok": 3.0, "snarf*": 1.0, "wet sock": 2.0})
    text = f"grok grok groks snarfing unsnarf wet, sock {generate_text(1, 93)}"
    assert compute_toxicity_scores(spark, [text], lexicon) == [
        pytest.approx(1 / (1 + math.exp(6 - 9 / 2)))
    ]


def test_allowlisted_phrases_suppress_only_their_own_matches(spark):
    texts = ["the trash can", "pond scum; soap scum", "pond scum scum", "the scum can"]
    allowed_once, allowed_twice, partly_allowed, not_allowed = compute_toxicity_scores(
        spark, texts
    )
    assert (
        allowed_once == allowed_twice == BASELINE_SCORE
        and min(partly_allowed, not_allowed) > 0.5
    )


def test_detects_toxicity_at_end_of_long_text(spark):
    texts = [f"{generate_text(1, 20_000)} {'idiot ' * n}" for n in (1, 400)]
    assert [
        row.doc_id
        for row in drop_toxic(create_documents_df(spark, enumerate(texts))).collect()
    ] == [0]


def test_learning_adds_toxic_terms_and_removes_benign_terms(spark):
    toxic_rows = [
        (n, f"{generate_text(n, 80)} zorgs{n:x}x zorgs{n:x}y") for n in range(20)
    ]
    clean_rows = [(n, f"{generate_text(n, 80)} clown clown") for n in range(20, 80)]
    labels = [(n, int(n < 20)) for n in range(80)] + [
        (0, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (99, 1),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(
            spark, toxic_rows + clean_rows + toxic_rows[:1] + [(99, None), (None, "x")]
        )
    )
    lexicon = learn_lexicon(docs_df, table(spark, labels, LABEL_SCHEMA))
    assert set(lexicon.weights) ^ set(STARTER_LEXICON.weights) == {"zorgs*", "clown"}
    assert compute_toxicity_scores(spark, ["you z0rgsface"], lexicon)[0] > 0.5


def test_returns_starter_lexicon_when_a_class_is_missing(spark):
    labels_df = table(spark, [(4, 1)], LABEL_SCHEMA)
    for rows in (make_edge_case_rows(), []):
        assert (
            learn_lexicon(create_documents_df(spark, rows), labels_df)
            == STARTER_LEXICON
        )


def test_holdout_recall(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    clean_recall, toxic_recall = compute_holdout_recall(
        spark, scores_df, data_dir, "toxic"
    )
    assert clean_recall >= 0.99 and toxic_recall >= 0.9
    # Some low-quality documents are labelled toxic even though no toxic term remains in the text.
    high_quality_df = (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .filter("quality = 1")
        .select("doc_id")
    )
    assert (
        min(
            compute_holdout_recall(
                spark, scores_df.join(high_quality_df, "doc_id"), data_dir, "toxic"
            )
        )
        >= 0.95
    )


@pytest.mark.parametrize(
    "lexicon", [STARTER_LEXICON, Lexicon({})], ids=["starter", "no_terms"]
)
@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_rows_without_matches_get_baseline_score(spark, rows, lexicon):
    scored_rows = score_toxicity(
        add_conflicting_columns(create_documents_df(spark, rows)), lexicon
    ).collect()
    assert [(row.toxicity, row.toxic_terms) for row in scored_rows] == [
        (BASELINE_SCORE, [])
    ] * len(rows)
    assert_conflicting_columns_preserved(scored_rows)
