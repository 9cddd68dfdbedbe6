"""Exact substring deduplication across documents using suffix automata.

The *reference* consists of the passages that :mod:`reelrank.llm.leads` identifies as candidate
matches for a later document. It is partitioned into shards of bounded size, each indexed by a
suffix automaton. Documents probe the shards that hold their candidates, and the resulting matching
statistics give the maximal spans to remove.

The shards with the most frequently probed passages are broadcast, up to a fixed number of words.
The full reference grows with the corpus, so the other shards are each built in one task and their
probe rows (flagged by ``visitor``) are shuffled to that task.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import map_rows
from reelrank.llm.corpus import MaterializedLookup, unique_column_name
from reelrank.llm.leads import find_candidate_matches
from reelrank.llm.suffix_automaton import (
    Automaton,
    build_automaton,
    matching_statistics,
    maximal_spans,
)
from reelrank.scratch import materialize_with_metrics
from reelrank.session import get_max_tasks

# Target words per shard, followed by limits on the total words, documents and bytes broadcast.
SHARD_WORDS = 50_000
BROADCAST_WORDS = 100_000
MAX_BROADCAST_SOURCES = 2_000
MAX_BROADCAST_TEXT_BYTES = 2 << 20

PASSAGES_SCHEMA = "shard INT, visitor BOOLEAN, doc_id BIGINT, text_hash BIGINT, start BIGINT, words BINARY"
SPANS_SCHEMA = "doc_id BIGINT, text_hash BIGINT, start BIGINT, end BIGINT"
REMOVAL_RESULT_SCHEMA = "STRUCT<text: BINARY, n_removed: BIGINT, spans: ARRAY<STRUCT<start: BIGINT, end: BIGINT>>>"


def remove_repeated_passages(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove every run of ``min_words`` words that also occurs in a document with a smaller id.

    Matches are computed on the original texts. Each removed word is dropped with its trailing
    whitespace; all other text is preserved. Adds ``n_removed`` and ``removed_spans``, which holds
    zero-based ``[start, end)`` word offsets into the input.

    Null texts stay null. Duplicates within a document, or among rows that share an id, are kept.
    Rows with a null id are neither modified nor matched against. ``docs`` is read several times,
    so it should be backed by files or a checkpoint.
    """
    texts = docs.select("doc_id", "text").dropna()
    passages = _extract_passages(
        texts,
        _build_shard_routes(
            MaterializedLookup(find_candidate_matches(texts, min_words)).rows
        ),
    )
    spans = MaterializedLookup(
        _find_matching_spans(passages, min_words)
        .groupBy(F.struct("doc_id", "text_hash").alias("key"))
        .agg(F.collect_set(F.array("start", "end")).alias("spans"))
    )
    match_col = unique_column_name(docs, "found")
    join_key = F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), _text_hash())
    affected_text = F.when(F.col(match_col).isNotNull(), F.col("text").cast("binary"))
    # Marked nondeterministic only to stop Catalyst evaluating the UDF twice for a later filter.
    remove_spans_udf = F.arrow_udf(
        _remove_spans_from_texts, REMOVAL_RESULT_SCHEMA
    ).asNondeterministic()
    match_struct = F.col(match_col)
    output_columns = {
        "text": F.coalesce(match_struct["text"].cast("string"), "text"),
        "n_removed": match_struct["n_removed"],
        "removed_spans": match_struct["spans"],
    }
    return (
        spans.attach_to(docs, join_key, match_col)
        .withColumn(match_col, remove_spans_udf(affected_text, match_struct["spans"]))
        .withColumns(output_columns)
        .drop(match_col)
    )


def _text_hash() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return F.xxhash64("text").alias("text_hash")


def _build_shard_routes(candidates: DataFrame) -> MaterializedLookup:
    """Map each document to the word ranges to index in, or probe against, each shard."""
    sources = MaterializedLookup(
        candidates.groupBy("source_id").agg(
            F.min("source_start").alias("start"),
            F.max("source_end").alias("end"),
            F.sum(F.col("end") - F.col("start")).alias("visiting_words"),
        )
    ).rows
    sources = sources.withColumn("shard", _assign_shard(sources))
    probes = (
        MaterializedLookup(sources.select("source_id", "shard"))
        .join_to(candidates, "source_id")
        .groupBy("doc_id", "shard", F.lit(1).alias("visitor"))
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    ranges = probes.union(
        sources.select("source_id", "shard", F.lit(0), "start", "end")
    )
    route = F.array("shard", "visitor", "start", "end")
    return MaterializedLookup(
        ranges.groupBy("doc_id").agg(F.collect_list(route).alias("routes"))
    )


def _assign_shard(sources: DataFrame) -> Column:
    """Return the shard id for each source. Negative ids mark shards to broadcast."""
    size = F.col("end") - F.col("start")
    hot_sources = (
        sources.filter(size <= BROADCAST_WORDS)
        .orderBy((F.col("visiting_words") / size).desc(), "source_id")
        .select("source_id", size)
        .take(MAX_BROADCAST_SOURCES)
    )
    totals = accumulate(n_words for _, n_words in hot_sources)
    broadcast_ids = [
        row[0] for row, total in zip(hot_sources, totals) if total <= BROADCAST_WORDS
    ]
    total_words = sources.agg(F.sum(size)).first()[0] or 0
    n_shards = max(
        math.ceil(total_words / SHARD_WORDS), get_max_tasks(sources.sparkSession)
    )
    source_hash = F.hash("source_id")
    broadcast_shard = -1 - F.pmod(source_hash, max(BROADCAST_WORDS // SHARD_WORDS, 1))
    is_broadcast = F.expr(
        f"source_id IN ({', '.join(map(str, broadcast_ids)) or 'NULL'})"
    )
    return F.when(is_broadcast, broadcast_shard).otherwise(
        F.pmod(source_hash, n_shards)
    )


def _extract_passages(texts: DataFrame, routes: MaterializedLookup) -> DataFrame:
    """Extract the words in each routed range."""

    def slice_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, text, ranges in rows:
            words = text.split()
            for shard, is_probe, start, end in ranges:
                yield shard, bool(is_probe), doc_id, text_hash, start, b" ".join(
                    words[start:end]
                )

    columns = ["doc_id", _text_hash(), F.col("text").cast("binary"), "routes"]
    return map_rows(
        routes.join_to(texts, "doc_id").select(*columns), slice_texts, PASSAGES_SCHEMA
    )


def _find_matching_spans(passages: DataFrame, min_words: int) -> DataFrame:
    def search(automaton: Automaton, probe_row: tuple) -> Iterator[tuple]:
        _, _, doc_id, text_hash, offset, words = probe_row
        for start, end in maximal_spans(
            matching_statistics(automaton, words, doc_id), min_words
        ):
            yield doc_id, text_hash, offset + start, offset + end

    def search_broadcast_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row in rows:
            yield from search(broadcast_automata.value[row[0]], row)

    def search_shuffled_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (_, is_probe), group in groupby(rows, itemgetter(0, 1)):
            if not is_probe:
                automaton = build_automaton(set(map(itemgetter(2, 5), group)))
                continue
            for row in group:
                yield from search(automaton, row)

    broadcast_size = F.expr(
        "sum(if(shard < 0 AND NOT visitor, octet_length(words), 0))"
    )
    passages, n_bytes = materialize_with_metrics(passages, broadcast_size)
    is_broadcast = (F.col("shard") < 0) & F.lit(
        (n_bytes or 0) <= MAX_BROADCAST_TEXT_BYTES
    )
    broadcast_df = passages.filter(is_broadcast)
    shuffle_df = passages.filter(~is_broadcast)
    reference = F.collect_set(F.struct("doc_id", "words"))
    shards = (
        broadcast_df.filter(~F.col("visitor")).groupBy("shard").agg(reference).collect()
    )
    automata = {
        shard: build_automaton((i, bytes(words)) for i, words in rows)
        for shard, rows in shards
    }
    broadcast_automata = passages.sparkSession.sparkContext.broadcast(automata)
    partitioned_df = shuffle_df.repartition("shard").sortWithinPartitions(
        "shard", "visitor"
    )
    broadcast_spans = map_rows(
        broadcast_df.filter("visitor"), search_broadcast_shards, SPANS_SCHEMA
    )
    return broadcast_spans.union(
        map_rows(partitioned_df, search_shuffled_shards, SPANS_SCHEMA)
    )


def _remove_spans_from_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    result_type = pa.struct(
        {"text": pa.binary(), "n_removed": pa.int64(), "spans": pa.list_(span_type)}
    )
    return pa.array(list(map(_cut, texts.to_pylist(), spans.to_pylist())), result_type)


def _cut(text: bytes | None, spans: list[list[int]] | None) -> tuple:
    """Return the remaining text (None if no spans), the removed word count and the merged spans."""
    if not spans:
        return None, 0, []
    merged = [min(spans)]
    for start, end in sorted(spans):
        if start > merged[-1][1]:
            merged.append([start, end])
        merged[-1][1] = max(merged[-1][1], end)
    codes = np.frombuffer(b" " + text, dtype=np.uint8)
    is_space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    word_starts = np.append(np.flatnonzero(is_space[:-1] > is_space[1:]), len(text))
    bounds = [0, *word_starts[np.ravel(merged)], len(text)]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return (
        remaining_text,
        sum(end - start for start, end in merged),
        list(map(tuple, merged)),
    )
