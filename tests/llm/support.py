"""Helpers for building small synthetic corpora and comparing results with reference SQL."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.llm.corpus import SCHEMAS
from tests.support import assert_same_rows

# Names that operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """
    a.b bucket component cut epoch facts found hits key label n_tokens other parent path row score
    shard signature sketch spans start verdict
""".split()


def table(spark, rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def create_documents_df(spark, rows):
    """Create a documents DataFrame from (doc_id, text) rows, with optional language and source."""
    return table(spark, rows, SCHEMAS["documents"])


def add_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")))


def assert_conflicting_columns_preserved(rows, added=()):
    assert all(
        row[name] == "theirs"
        for row in rows
        for name in set(CONFLICTING_COLUMNS) - set(added)
    )


def generate_text(seed, n_words, vocab_size=5000):
    """Generate deterministic text made of random lowercase pseudo-words."""
    rng = random.Random(seed)
    syllables = [c + v for c in "bdfgkmnprt" for v in "aeiou"]
    word_ids = (rng.randrange(vocab_size) for _ in range(n_words))
    word_syllables = (
        (syllables[n // 50**i % 50] for i in range(2 + n // 2500)) for n in word_ids
    )
    return " ".join(map("".join, word_syllables))


def make_edge_case_rows():
    """Return rows with null, blank, long, Unicode or duplicate text and null, duplicate or extreme IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, generate_text(0, 60_000)),
        (5, "x" * 50_000),
        (6, "Ünïcödé 漢字 🙂 a\u00a0b\x1cc\x00d\u0085e"),
        (7, "twice"),
        (7, "twice"),
        (None, "nameless"),
        (None, None),
        (-(2**63), "lowest"),
        (2**63 - 1, "highest"),
    ]


def assert_matches_sql(result_df, data_dir, query):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    expected = connection.sql(query)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


def assert_no_python_udfs(df, capsys):
    df.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def compute_holdout_recall(spark, scores_df, data_dir, label_col):
    """Return per-class recall on held-out documents, ordered by label (0, then 1)."""
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    holdout_df = scores_df.where("held_out").join(labels_df, "doc_id")
    recall_expr = F.avg((F.col("predicted") == F.col(label_col)).cast("int"))
    return [
        recall
        for _, recall in sorted(
            holdout_df.groupBy(label_col).agg(recall_expr).collect()
        )
    ]
