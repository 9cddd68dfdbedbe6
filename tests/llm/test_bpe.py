"""Test BPE encoding against tiktoken and verify encode/decode round trips."""

import hashlib
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import bpe, queries
from reelrank.llm.merge_replay import MergeReplay, Vocabulary
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


def build_tiktoken_encoder(vocabulary):
    options = {"pat_str": bpe.SPLIT_PATTERN, "special_tokens": {}}
    return tiktoken.Encoding(
        "test", mergeable_ranks=vocabulary.ranks, **options
    ).encode_ordinary


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", min_size=1, max_size=30), max_size=6),
)
def test_merge_replay_matches_tiktoken_for_any_token_ranking(tokens, words):
    ranked_tokens = BYTE_TOKENS + [token.encode() for token in tokens]
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(ranked_tokens)})
    actual = MergeReplay([word.encode() for word in words], vocabulary).run()
    assert actual.to_pylist() == list(map(build_tiktoken_encoder(vocabulary), words))


def test_token_digests_match_tiktoken(spark, sample_tables, vocabulary):
    encode = build_tiktoken_encoder(vocabulary)

    def compute_digests(doc_id, text):
        token_ids = encode(text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode()
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    docs_df = spark.read.parquet(f"{sample_tables}/documents.parquet").select(
        "doc_id", "text"
    )
    expected = [compute_digests(*row) for row in collect_sorted_rows(docs_df)]
    assert collect_sorted_rows(queries.token_digests(spark, sample_tables)) == expected


def test_edge_case_rows_round_trip(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "LOOKUP_SIZE", 5)
    texts = [
        "I'll've  <|endoftext|>\n\n 12½ ",
        " " * 999,
        "-" * 4001,
        "ab" * 5000,
        "a \x1c\x1d b",
    ]
    texts.append(" ".join(chr(code_point) * 2 for code_point in range(0x800)))
    rows = make_edge_case_rows() + list(enumerate(texts, 10))
    docs_df = add_conflicting_columns(create_documents_df(spark, rows))
    actual = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).collect()
    encode = build_tiktoken_encoder(vocabulary)
    assert len(actual) == len(rows)
    assert bpe.round_trip(docs_df, vocabulary).drop("packed_ids").collect() == actual
    assert_conflicting_columns_preserved(actual)
    for row in actual:
        assert (row.token_ids, row.decoded) == (
            encode(row.text or ""),
            (row.text or "").encode(),
        )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [[vocabulary.ranks[b"a"]], [], None, [None], [-1], [10**6]]
    tokens_df = table(spark, enumerate(token_id_lists), "n INT, token_ids ARRAY<INT>")
    assert [
        row[2] for row in collect_sorted_rows(bpe.decode(tokens_df, vocabulary))
    ] == [b"a", b""] + [None] * 4


def test_empty_table(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
