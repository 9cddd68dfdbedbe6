"""Near-duplicate detection with MinHash LSH, verified by exact Jaccard similarity.

1. Documents with identical shingle sets are linked directly and reduced to one representative.
2. LSH bands assign documents to buckets, which are split into *tiles* of bounded size.
3. Within a tile, documents with similar signatures form candidate groups (the ``circle`` column).
   Bands mostly find the same groups, so a text is shuffled a few times at most, never once per pair.
4. Within a group, full shingle sets are compared, and each task emits only a spanning forest.
5. The large-star/small-star algorithm merges the forests into connected components.

The tiles of an oversized bucket initially share only an anchor, the document with the smallest id.
Members left outside the bucket's largest component are then compared with all of its members, so
no pair is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import map_groups, map_texts
from reelrank.llm.components import star_components
from reelrank.llm.corpus import MaterializedLookup, unique_column_name
from reelrank.llm.minhash import SKETCH_SCHEMA, MinHash
from reelrank.llm.words import WORD_PATTERN
from reelrank.operators.components import EDGES_SCHEMA
from reelrank.scratch import materialize

# Target load per bucket split. Each document counts as 1, or more if it is long.
SHARE_LOAD = 1000
SHINGLES_PER_LOAD_UNIT = 1000


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row.

    Shingles are word n-grams with ASCII letters lowercased; a shorter text is a single shingle.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    Null or blank texts have no shingles and no edges. Rows that share an id form one node, which
    can match on any of their texts. Rows with a null id have no edges or component, and are kept.
    """
    texts = docs.select("doc_id", "text")
    sketch = map_texts(
        "text", lambda batches: map(minhash.sketch, batches), SKETCH_SCHEMA
    )
    sketches = materialize(
        texts.withColumn("sketch", sketch).select("doc_id", "sketch.*")
    )
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    by_set = valid_sketches.groupBy("set_key", "signature", "n_shingles")
    unique_sets = MaterializedLookup(
        by_set.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"))
    ).rows
    duplicated_sets = unique_sets.filter(F.col("n_copies") > 1).select(
        "set_key", F.col("doc_id").alias("parent")
    )
    exact_edges = (
        MaterializedLookup(duplicated_sets)
        .join_to(valid_sketches, "set_key")
        .filter(F.col("doc_id") > F.col("parent"))
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _verify_candidates(
            _find_candidate_groups(tiles, unique_sets, minhash), texts, minhash
        )

    members = _assign_lsh_buckets(unique_sets, minhash)
    buckets = MaterializedLookup(_find_candidate_buckets(members))
    edges = find_edges(_build_anchor_tiles(buckets.join_to(members, "bucket")))
    components = star_components(edges.union(exact_edges.select("doc_id", "parent")))
    oversized_buckets = MaterializedLookup(
        buckets.rows.filter(F.col("shares") > 1).select("bucket")
    )
    if oversized_buckets.count:
        labelled_members = materialize(
            _with_component(oversized_buckets.join_to(members, "bucket"), components)
        )
        components = star_components(
            components.union(find_edges(_build_unmatched_tiles(labelled_members)))
        )

    return _with_component(sketches.select("doc_id", "n_shingles"), components).select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("component").eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per near-duplicate group, with all columns. Rows with a null id are all kept.

    If several rows share the retained id, the one with the smallest hash is kept.
    """
    duplicate_ids = MaterializedLookup(
        find_near_duplicates(docs, minhash)
        .groupBy(F.col("doc_id").alias("key"))
        .agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n_rows"))
        .filter(~F.col("kept") | (F.col("n_rows") > 1))
        .drop("n_rows")
    )
    status_col = unique_column_name(docs, "verdict")
    flagged_docs = duplicate_ids.attach_to(docs, F.col("doc_id"), status_col)
    unique_docs = flagged_docs.filter(F.col(status_col).isNull()).drop(status_col)
    if not duplicate_ids.rows.filter("kept").count():
        return unique_docs
    tied_rows = (
        flagged_docs.filter(F.col(status_col)["kept"])
        .drop(status_col)
        .select(F.struct("*").alias("row"))
    )
    first_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("first")
    return unique_docs.union(
        tied_rows.groupBy("row.doc_id").agg(first_row).select("first.*")
    )


def _assign_lsh_buckets(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    start = F.explode(
        F.lit(list(range(1, minhash.bands * minhash.rows + 1, minhash.rows)))
    )
    band = F.substring("signature", F.col("start"), minhash.rows)
    return sketches.withColumn("start", start).select(
        F.xxhash64("start", band).alias("bucket"),
        "doc_id",
        (1 + F.floor(F.col("n_shingles") / SHINGLES_PER_LOAD_UNIT)).alias("load"),
    )


def _find_candidate_buckets(members: DataFrame) -> DataFrame:
    bucket_stats = members.groupBy("bucket").agg(
        F.min("doc_id").alias("anchor"),
        F.count("*").alias("size"),
        F.sum("load").alias("load"),
    )
    n_splits = _bucket_split_count(F.col("load")).alias("shares")
    return bucket_stats.filter(F.col("size") > 1).select("bucket", "anchor", n_splits)


def _bucket_split_count(load: Column) -> Column:
    """Return a power-of-two split count, so similarly sized buckets are split the same way."""
    return F.pow(2, F.ceil(F.log2(F.greatest(load / SHARE_LOAD, F.lit(1))))).cast("int")


def _build_anchor_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per bucket split, replicating the anchor document to each tile."""
    all_splits = F.sequence(F.lit(0), F.col("shares") - 1)
    assigned_split = F.array(F.pmod(F.hash("doc_id"), "shares"))
    part = F.explode(
        F.when(F.col("doc_id") == F.col("anchor"), all_splits).otherwise(assigned_split)
    )
    component = F.col("doc_id").alias("component")
    return members.select("bucket", part.alias("part"), "doc_id", component)


def _build_unmatched_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair members outside a bucket's largest component with all its members."""
    component_loads = members.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    bucket_stats = component_loads.groupBy("bucket").agg(
        F.max(F.struct("load", "component"))["component"].alias("main"),
        _bucket_split_count(F.max("load")).alias("main_shares"),
        _bucket_split_count(F.sum("load") - F.max("load")).alias("stray_shares"),
        F.count("*").alias("n_components"),
    )
    bucket_stats = MaterializedLookup(bucket_stats.filter(F.col("n_components") > 1))
    in_main = F.expr("component = main")
    main_splits = F.col("main_shares")
    unmatched_splits = F.col("stray_shares")
    # Splits of unmatched members are numbered from 0; those of the main component are negative.
    doc_hash = F.hash("doc_id")
    split = F.when(in_main, F.pmod(doc_hash, main_splits) - main_splits).otherwise(
        F.pmod(doc_hash, unmatched_splits)
    )
    other_split = F.explode(
        F.sequence(F.when(in_main, 0).otherwise(-main_splits), unmatched_splits - 1)
    )
    part = F.xxhash64(F.least(split, "other"), F.greatest(split, "other"))
    replicated = bucket_stats.join_to(members, "bucket").withColumn(
        "other", other_split
    )
    return replicated.select("bucket", part.alias("part"), "doc_id", "component")


def _find_candidate_groups(
    tiles: DataFrame, sketches: DataFrame, minhash: MinHash
) -> MaterializedLookup:
    """Group each tile by signature similarity, returning ``doc_id`` and the group id ``circle``."""
    with_signatures = tiles.join(sketches.select("doc_id", "signature"), "doc_id")
    keyed = with_signatures.withColumn("tile", F.xxhash64("bucket", "part")).drop(
        "bucket"
    )
    part = F.col("part").cast("bigint")
    schema = "doc_id BIGINT, part BIGINT, leader BIGINT"
    candidates = map_groups(
        keyed.withColumn("part", part), "tile", minhash.suspects, schema
    )
    group_id = F.xxhash64("leader", "part").alias("circle")
    return MaterializedLookup(candidates.select("doc_id", group_id).distinct())


def _verify_candidates(
    candidates: MaterializedLookup, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges for verified matches within candidate groups. Duplicate rows count once."""
    candidate_texts = candidates.join_to(
        texts.filter(F.col("text").rlike(WORD_PATTERN)), "doc_id"
    ).distinct()
    return map_groups(candidate_texts, "circle", minhash.links, EDGES_SCHEMA)


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = MaterializedLookup(components.toDF("doc_id", "component")).join_to(
        rows, "doc_id", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "doc_id"))
