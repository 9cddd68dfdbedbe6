"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from reelrank.llm import queries, queries_sql
from reelrank.llm.components import star_components
from reelrank.llm.minhash import MinHash
from reelrank.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_deduplicate(rows):
    doc_shingles = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    component_by_id = {doc_id: doc_id for doc_id, _ in rows}
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if shingles and doc_id is not None
    ]
    for (left_id, left), (right_id, right) in combinations(candidates, 2):
        intersection_size = len(left & right)
        if 100 * intersection_size >= 75 * (len(left) + len(right) - intersection_size):
            min_id, max_id = sorted(
                [component_by_id[left_id], component_by_id[right_id]]
            )
            component_by_id = {
                node: min_id if component == max_id else component
                for node, component in component_by_id.items()
            }
    return [
        (
            doc_id,
            len(shingles),
            component_by_id[doc_id],
            component_by_id[doc_id] == doc_id,
        )
        for doc_id, shingles in doc_shingles
    ]


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_near_duplicate_groups_match_sql(spark, sample_tables):
    result_df = queries.near_duplicate_groups(spark, sample_tables)
    assert_matches_sql(result_df, sample_tables, queries_sql.NEAR_DUPLICATE_GROUPS)


def test_edge_case_rows_and_threshold_boundary(spark):
    words = generate_text(1, 404).split()
    full_text, at_threshold, below_threshold = (
        " ".join(w) for w in (words, words[:304], words[101:])
    )
    rows = make_edge_case_rows() + [
        *[(10, full_text), (11, at_threshold), (12, below_threshold)],
        *[
            (20, "Few WORDS"),
            (21, " few\nwords "),
            (22, "É"),
            (23, "é"),
            (24, "few words few"),
        ],
        *[
            (30, "nameless"),
            (31, "one text"),
            (32, "another"),
            (33, "one text"),
            (33, "another"),
        ],
        *[(40, "a " * 9), (41, "a " * 500), (42, "a " * 4)],
    ]
    actual = find_near_duplicates(
        add_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert_same_rows(actual, brute_force_deduplicate(rows))
    assert {(11, 300, 10, False), (12, 299, 12, True)} <= set(map(tuple, actual))


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (3, None),
        (4, None),
        (None, "a"),
        (None, "a"),
    ]
    docs_df = add_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        None,
        None,
        1,
        3,
        4,
    ]
    assert_conflicting_columns_preserved(deduplicated_df.collect())


def test_empty_table(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_minhash_match_rate_approximates_jaccard_similarity():
    word_lists = [generate_text(n, 404).split() for n in range(200)]
    full_signatures, prefix_signatures = (
        MinHash()
        .sketch(pa.array([" ".join(words[:n]) for words in word_lists]))
        .field("signature")
        for n in (404, 304)
    )
    matches = np.equal(
        *(
            [list(signature) for signature in signatures.to_pylist()]
            for signatures in (full_signatures, prefix_signatures)
        )
    )
    assert abs(matches.mean() - 0.75) < 0.01
    assert abs(matches.reshape(-1, 5).all(axis=1).mean() - 0.75**5) < 0.02
    assert matches.mean(axis=1).std() < 0.035


def test_long_shuffled_path_forms_one_connected_component(spark):
    nodes = random.Random(2).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (301, 300)
    ] * 2
    components_df = star_components(table(spark, edges, "child BIGINT, parent BIGINT"))
    assert collect_sorted_rows(components_df) == [
        (node, 0) for node in range(1, 200)
    ] + [(301, 300)]
