"""Test substring deduplication against a brute-force index of all word n-grams."""

import random

from hypothesis import given
from hypothesis import strategies as st

from reelrank.llm import queries, queries_sql
from reelrank.llm.substrings import remove_repeated_passages
from reelrank.llm.suffix_automaton import (
    build_automaton,
    matching_statistics,
    maximal_spans,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

TEXT_STRATEGY = st.text("abc", max_size=12)


def brute_force_deduplicate(rows, width):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - width + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + width]), doc_id)
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - width + 1) if doc_id is not None else []
        duplicate_starts = [
            i
            for i in starts
            if first_doc_by_ngram[tuple(words[i : i + width])] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        yield doc_id, len(removed_positions), [
            w for position, w in enumerate(words) if position not in removed_positions
        ]


def assert_duplicate_spans_removed(docs_df, rows, width):
    deduplicated_rows = remove_repeated_passages(docs_df, width).collect()
    actual = [
        (row.doc_id, row.n_removed, (row.text or "").encode().split())
        for row in deduplicated_rows
    ]
    assert_same_rows(actual, brute_force_deduplicate(rows, width))
    return deduplicated_rows


@given(st.lists(TEXT_STRATEGY, max_size=4), TEXT_STRATEGY, st.integers(0, 4))
def test_matching_statistics_return_longest_matches_in_earlier_texts(
    texts, query, query_doc_id
):
    def get_longest_match_length(end):
        earlier_texts = ["", *texts[:query_doc_id]]
        return max(
            n
            for n in range(end + 1)
            if any(query[end - n : end] in t for t in earlier_texts)
        )

    automaton = build_automaton(
        (n, " ".join(text).encode()) for n, text in enumerate(texts)
    )
    actual = matching_statistics(automaton, " ".join(query).encode(), query_doc_id)
    assert list(actual) == [
        get_longest_match_length(end + 1) for end in range(len(query))
    ]


def test_merges_adjacent_spans():
    assert list(maximal_spans([1, 2, 3, 1, 2, 3, 0, 1, 2, 0, 1, 2, 3, 4], 3)) == [
        (0, 6),
        (10, 14),
    ]


def test_repeated_passages_match_sql(spark, sample_tables):
    result_df = queries.repeated_passages(spark, sample_tables)
    assert_matches_sql(result_df, sample_tables, queries_sql.REPEATED_PASSAGES)


def test_edge_case_rows(spark):
    passage = generate_text(1, 13)
    long_passage = generate_text(2, 20)
    rows = make_edge_case_rows() + [
        *[
            (None, passage),
            (10, passage),
            (11, passage),
            (11, passage),
            (12, generate_text(1, 12)),
        ],
        *[
            (20, f"{long_passage} {long_passage}"),
            (20, f"first {long_passage}"),
            (21, f"{long_passage} last"),
            (21, "other words"),
        ],
        (30, generate_text(0, 60_005)),
    ]
    deduplicated_rows = assert_duplicate_spans_removed(
        add_conflicting_columns(create_documents_df(spark, rows)), rows, width=13
    )
    assert_conflicting_columns_preserved(deduplicated_rows)
    assert {row.text for row in deduplicated_rows if row.doc_id in (1, 3)} == {
        None,
        " \t\r\n\x0b\x0c",
    }


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = create_documents_df(
        spark, [(1, "a b c"), (2, " é\n\na  b\tc d\ne a b c")]
    )
    _, second_row = sorted(remove_repeated_passages(docs_df, 3).collect())
    assert (second_row.text, second_row.removed_spans) == (
        " é\n\nd\ne ",
        [(1, 4), (6, 9)],
    )


def test_empty_table(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
