"""Test token budget allocation against hand-computed values, and sampling across epochs."""

import random

import pytest
from pyspark.sql import functions as F

from reelrank.llm import queries
from reelrank.llm.mixing import (
    MixtureLevel,
    Mixture,
    allocate_leaf_budgets,
    mix_sources,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    create_documents_df,
    make_edge_case_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

AVAILABLE_BY_GROUP = {
    "a/de/x": 10,
    "a/en/x": 20,
    "a/en/y": 100,
    "b/en/x": 1000,
    "b/fr/x": 1000,
}
LEVELS = [
    MixtureLevel("domain"),
    MixtureLevel("lang", {"en": 3, "b/fr": 0}),
    MixtureLevel("source"),
]


@pytest.mark.parametrize(
    "tokens, max_epochs, expected",
    [
        pytest.param(80, 1, [10, 15, 15, 40], id="no_shortage"),
        pytest.param(160, 1, [10, 20, 50, 80], id="siblings_make_up_for_it"),
        pytest.param(400, 1, [10, 20, 100, 270], id="then_the_other_domain"),
        pytest.param(400, 2, [20, 40, 140, 200], id="epochs_add_supply"),
        pytest.param(10**12, 1, [10, 20, 100, 1000], id="everything_runs_dry"),
        pytest.param(0, 1, [0, 0, 0, 0], id="nothing_wanted"),
    ],
)
def test_allocates_leaf_budgets(spark, tokens, max_epochs, expected):
    leaves = [(path.split("/"), size) for path, size in AVAILABLE_BY_GROUP.items()]
    available_df = table(spark, leaves, "path ARRAY<STRING>, supply BIGINT")
    budgets_df = allocate_leaf_budgets(
        available_df, Mixture(LEVELS, tokens, max_epochs=max_epochs)
    )
    assert [row[2] for row in collect_sorted_rows(budgets_df)] == expected


def test_source_mix_matches_target_weights(spark, sample_tables, capsys):
    mixed_df = queries.source_mix(spark, sample_tables)
    assert_no_python_udfs(mixed_df, capsys)
    tokens_by_domain = dict(mixed_df.groupBy("domain").sum("n_tokens").collect())
    fractions = {
        domain: n_tokens / sum(tokens_by_domain.values())
        for domain, n_tokens in tokens_by_domain.items()
    }
    assert fractions == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.03)


def test_edge_case_rows(spark):
    docs_df = add_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    mixed_df = mix_sources(
        docs_df,
        Mixture([MixtureLevel("lang"), MixtureLevel("source")], share=2, max_epochs=2),
    )
    non_blank_ids = [
        doc_id for doc_id, text in make_edge_case_rows() if (text or "").strip()
    ]
    expected = [(doc_id, epoch) for doc_id in non_blank_ids for epoch in (0, 1)]
    assert_same_rows(mixed_df.select("doc_id", "epoch").collect(), expected)
    assert_conflicting_columns_preserved(
        mixed_df.collect(), added=["epoch", "n_tokens"]
    )


def test_selects_all_tied_rows_with_custom_size_column(spark):
    docs_df = create_documents_df(
        spark, [(1, "a", "en", "x", 5)] * 3 + [(2, "b", "en", "x", None)]
    )
    mixed_df = mix_sources(
        docs_df, Mixture([MixtureLevel("source")], tokens=1), F.col("n_chars")
    )
    assert collect_sorted_rows(mixed_df.select("doc_id", "n_tokens")) == [(1, 5)] * 3


def test_empty_table(spark):
    assert (
        mix_sources(
            create_documents_df(spark, []), queries.training_mixture()
        ).collect()
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights"):
        MixtureLevel("lang", {"en": -1})
