"""Test fingerprint sketches against the full shingle sets they approximate."""

import pytest
from pyspark.sql import functions as F

from reelrank.llm import fingerprints as fp
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)

CORPUS_WORDS = generate_text(1, 40_000).split()


def get_passage(start, end):
    return " ".join(CORPUS_WORDS[start:end])


def compute_sketches(spark, *texts):
    text_cols = [f"text_{n}" for n in range(len(texts))]
    texts_df = table(spark, [texts], ", ".join(f"{name} STRING" for name in text_cols))
    return texts_df.select(
        *(fp.sketch(name).alias(alias) for name, alias in zip(text_cols, "abc"))
    )


def test_sketch_contains_all_hashes_below_threshold(spark):
    docs_df = create_documents_df(
        spark, [(1, get_passage(0, 8004)), (2, "Four words ARE here"), (3, None)]
    )
    long_row, short_row, null_row = docs_df.select(
        fp.shingle_hashes("text"), fp.sketch("text")
    ).collect()
    assert [len(row[0]) for row in (long_row, short_row, null_row)] == [8000, 1, 0]
    assert long_row[1] == sorted(value for value in long_row[0] if value < 2**63 / 8)
    assert len(long_row[1]) == pytest.approx(1000, rel=0.1)


def test_estimates_containment_for_very_different_text_lengths(spark):
    half_quoted = f"{get_passage(900, 1700)} {generate_text(2, 800)}"
    sketches_df = compute_sketches(
        spark, get_passage(500, 700).upper(), half_quoted, get_passage(0, 40_000)
    )
    metrics = [
        fp.estimate_containment("a", "c"),
        fp.estimate_containment("b", "c"),
        fp.estimate_jaccard("a", "c"),
    ]
    full_containment, half_containment, jaccard = sketches_df.select(*metrics).first()
    assert (
        full_containment == 1
        and half_containment == pytest.approx(0.5, abs=0.1)
        and jaccard < 0.01
    )


def test_estimates_jaccard_similarity(spark):
    sketches_df = compute_sketches(
        spark, get_passage(0, 8000), get_passage(4000, 12_000)
    )
    assert sketches_df.select(fp.estimate_jaccard("a", "b")).first()[
        0
    ] == pytest.approx(1 / 3, abs=0.04)


def test_merged_sketches_and_hex_round_trip_match_full_sketch(spark):
    sketches_df = compute_sketches(
        spark, get_passage(0, 504), get_passage(500, 900), get_passage(0, 900)
    )
    merged, deserialized, expected = sketches_df.select(
        fp.merge_sketches("a", "b"), fp.sketch_from_hex(fp.sketch_to_hex("c")), "c"
    ).first()
    assert merged == deserialized == expected


def test_edge_case_rows(spark, capsys):
    versions = {"same_text": F.col("text"), "no_text": F.lit(None).cast("string")}
    docs_df = add_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    ).withColumns(versions)
    result_df = fp.compare_versions(docs_df, "same", "no")
    assert_no_python_udfs(result_df, capsys)
    rows = result_df.collect()
    assert len(rows) == len(make_edge_case_rows())
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        assert (row.same_fingerprint, row.near_same, row.no_fingerprint) == (
            row.fingerprint,
            1,
            "",
        )
        assert (row.near_no, row.within_no) == (
            (0, 0) if row.fingerprint else (1, None)
        )


def test_empty_table(spark):
    assert fp.compare_versions(create_documents_df(spark, [])).collect() == []
