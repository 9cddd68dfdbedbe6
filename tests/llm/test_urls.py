"""Test URL parsing, rule matching and the classifier's holdout recall."""

import pytest
from pyspark.sql import functions as F

from reelrank.llm import queries, queries_sql
from reelrank.llm.url_examples import generate_starter_examples
from reelrank.llm.urls import ALLOW, BLOCK, UrlModel, classify_urls, train_url_model
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    assert_no_python_udfs,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

EXAMPLE_SCHEMA = "url STRING, verdict STRING"

# These URLs are synthetic test data.
LONG_PATH = "/de/" + "x" * 50_000
URL_VERDICT_CASES = [
    (
        "https://A.Example.NET/en/x?q=/de/#/",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        ALLOW,
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("https://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
    ("x://net/a://org/fr/", "net", "/a://org/fr/", "net/", BLOCK),
    ("https://internet/", "internet", "/", None, ALLOW),
    ("https://example.net?/", "example.net", "", None, ALLOW),
    ("https://example.com:80/de/", "example.com:80", "/de/", None, ALLOW),
    ("://É.org/fr/\nx", "É.org", "/fr/\nx", "org/fr/", ALLOW),
    (f"a://example.com{LONG_PATH}", "example.com", LONG_PATH, "example.com/de/", BLOCK),
    ("example.net/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def test_verdicts_match_sql_rules_and_fall_back_to_model(spark, sample_tables, capsys):
    classified_df = queries.url_verdicts(spark, sample_tables)
    assert_no_python_udfs(classified_df, capsys)
    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict")).alias("verdict")
    rule_results_df = classified_df.select(
        "page_id", "host", "path", "rule", rule_verdict
    )
    assert_matches_sql(rule_results_df, sample_tables, queries_sql.URL_RULINGS)
    for row in classified_df.filter("rule IS NULL").collect():
        assert (row.verdict == BLOCK) == (row.block_probability >= 0.5)


def test_parses_and_classifies_edge_case_urls(spark):
    pages_df = add_conflicting_columns(table(spark, URL_VERDICT_CASES, "url STRING"))
    classified_df = classify_urls(pages_df, UrlModel(bias=-1), queries.URL_RULES)
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict").collect(),
        URL_VERDICT_CASES,
    )
    assert_conflicting_columns_preserved(
        classified_df.collect(), added=["path", "verdict"]
    )


def test_holdout_recall(spark):
    examples_df = generate_starter_examples(spark)
    is_holdout = F.crc32("url") % 5 == 0
    holdout_df = examples_df.filter(is_holdout).withColumnRenamed("verdict", "truth")
    classified_df = classify_urls(
        holdout_df, train_url_model(examples_df.filter(~is_holdout))
    )
    recall_expr = F.avg((F.col("verdict") == F.col("truth")).cast("int"))
    assert (
        min(
            recall
            for _, recall in classified_df.groupBy("truth").agg(recall_expr).collect()
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    "examples, verdict",
    [([], ALLOW), ([("a://b", BLOCK), (None, ALLOW), ("a://c", None)], BLOCK)],
)
def test_returns_constant_model_with_too_few_examples(spark, examples, verdict):
    model = train_url_model(table(spark, examples, EXAMPLE_SCHEMA))
    assert (
        classify_urls(table(spark, [("a://d",)], "url STRING"), model).first().verdict
        == verdict
    )


def test_empty_table(spark):
    assert classify_urls(table(spark, [], "url STRING"), UrlModel(0)).collect() == []
