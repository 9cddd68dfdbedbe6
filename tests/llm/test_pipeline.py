"""End-to-end tests of each corpus pipeline stage, including edge-case rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelrank.llm.corpus import SCHEMAS
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)

# The insults are synthetic test data.
INJECTED_DOCS = {
    10: generate_text(1, 200),
    11: generate_text(1, 200),
    12: f"{generate_text(1, 195)} altered",
    13: f"{generate_text(2, 100)} you stup1d m0ron",
    14: f"{generate_text(3, 100)} {generate_text(1, 60)}",
    15: generate_text(1, 60),
}
CLEAN_DOCS = {n: generate_text(n, 50) for n in range(20, 60)}


def write_tables(spark, data_dir, rows):
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    add_conflicting_columns(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, [], SCHEMAS["labels"]).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    rows = make_edge_case_rows() + [
        (doc_id, text, "en", f"src{doc_id % 5}")
        for doc_id, text in (INJECTED_DOCS | CLEAN_DOCS).items()
    ]
    data_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), rows)
    stage_outputs = {
        "input": (docs_df := spark.read.parquet(f"{data_dir}/documents.parquet"))
    }
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        stage_outputs[name] = docs_df = spark.read.parquet(f"{data_dir}/{name}")
    return stage_outputs


def ids(df):
    return Counter(row.doc_id for row in df.collect())


def test_all_stages_except_last_preserve_schema(results):
    for stage_df in list(results.values())[:-1]:
        assert stage_df.dtypes == results["input"].dtypes
        assert_conflicting_columns_preserved(stage_df.collect())


def test_drops_only_toxic_and_duplicate_documents(results):
    assert ids(results["input"]) - ids(results["toxicity"]) == {13: 1}
    assert ids(results["toxicity"]) - ids(results["near_dedup"]) == {7: 1, 11: 1, 12: 1}
    assert ids(results["near_dedup"]) - ids(results["substring_dedup"]) == {15: 1}


def test_substring_dedup_removes_only_repeated_passage(results):
    (changed_row,) = (
        results["substring_dedup"].exceptAll(results["near_dedup"]).collect()
    )
    assert (changed_row.text, changed_row.n_chars) == (
        f"{generate_text(3, 100)} ",
        len(changed_row.text),
    )


def test_upsamples_small_domains_and_tokenizes_all_sampled_rows(results):
    assert ids(results["mixing"])[21] == 2
    assert ids(results["bpe"].filter("round_trip AND n_tokens > 0")) == ids(
        results["mixing"]
    )


def test_pipeline_runs_on_sample_tables(spark, small_tables):
    tokenized_df = corpus_pipeline.run(spark, small_tables)
    assert tokenized_df.count() == tokenized_df.filter("round_trip").count() > 50


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
