"""Weighted source mixing with hierarchical token budget allocation.

Documents belong to the leaves of a hierarchy such as domain, language, source. Each node splits its
budget among its children by weight. A child's shortfall is redistributed to its siblings, and only
the shortfall of a whole subtree propagates upwards. Each leaf then fills its budget from a prefix
of its *epochs*, each of which contains all its documents in a seeded random order.

Only built-in expressions are used. Texts are never sorted: each leaf is reduced to a hash cutoff
for its last epoch, and every document's sampling hash is compared with that cutoff.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.corpus import MaterializedLookup, unique_column_name
from reelrank.llm.words import words
from reelrank.scratch import materialize

# Refine the cutoff over increasingly long prefixes of the 64-bit hash, so no task gets a whole leaf.
SAMPLING_HASH_SHIFTS = (54, 34, 0)


@dataclass(frozen=True)
class MixtureLevel:
    """A level of the hierarchy: the column that names a document's node, and the node weights.

    Weights are looked up by node path, such as ``web/en``, then by name, such as ``en``, falling
    back to ``default``. Only ratios among siblings matter, and a weight of 0 excludes a subtree.
    """

    name: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in [*self.weights.values(), self.default]
        ):
            raise ValueError("weights must be finite and not negative")

    def weight(self, path: Column) -> Column:
        """Return the weight of the node at ``path``."""
        pairs = ((name, float(weight)) for name, weight in self.weights.items())
        weight_map = F.create_map(*map(F.lit, chain(*pairs))).cast("map<string,double>")
        lookups = [
            weight_map[F.array_join(path, "/")],
            weight_map[F.element_at(path, -1)],
        ]
        return F.coalesce(*lookups, F.lit(float(self.default)))


@dataclass(frozen=True)
class Mixture:
    """Sampling config. The total budget is ``tokens`` if set, else ``share`` of the input tokens."""

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def mix_sources(
    docs: DataFrame, mixture: Mixture, n_tokens: Column | None = None
) -> DataFrame:
    """Return the sampled documents, with one row per zero-based ``epoch`` they are sampled in.

    ``n_tokens`` is the document length, by default in words, and is added as a column. Each leaf
    takes whole documents until its budget is reached, so it overshoots by less than one document.
    If the leaves cannot fill the total budget, all their epochs are included.

    A null name is treated as "". Documents without tokens are never sampled. Rows with the same id
    and text have the same sampling hash and are sampled together; the id may be null.
    """
    n_tokens = F.size(words("text")).cast("bigint") if n_tokens is None else n_tokens
    names = (F.array(level.name)[0].cast("string") for level in mixture.levels)
    path = F.array(*(F.coalesce(name, F.lit("")) for name in names))
    doc_hash = F.xxhash64("doc_id", "text")
    doc_sizes = docs.select(
        path.alias("path"), doc_hash.alias("identity"), n_tokens.alias("tokens")
    )
    doc_sizes = materialize(doc_sizes).filter(F.col("tokens") > 0)
    leaf_totals = MaterializedLookup(
        doc_sizes.groupBy("path").agg(F.sum("tokens").alias("supply"))
    ).rows
    cutoffs = _compute_epoch_cutoffs(
        doc_sizes, allocate_leaf_budgets(leaf_totals, mixture), mixture.seed
    )

    cutoff_col = unique_column_name(docs, "cut")
    full_epochs = F.col(cutoff_col)["full_epochs"]
    within_cutoff = (
        _sampling_hash(mixture.seed, full_epochs, doc_hash)
        <= F.col(cutoff_col)["last_place"]
    )
    n_epochs = full_epochs + F.when(within_cutoff, 1).otherwise(0)
    # Count tokens inside the generator so Catalyst does not re-evaluate the count for a filter.
    repeated_sizes = F.transform(
        F.filter(F.array(n_tokens), lambda size: size > 0),
        lambda size: F.array_repeat(size, n_epochs.cast("int")),
    )
    epoch_col = unique_column_name(docs, "drawn_epoch")
    size_col = unique_column_name(docs, "drawn_size")
    return (
        cutoffs.attach_to(docs, path, cutoff_col)
        .filter(n_epochs > 0)
        .select("*", F.posexplode(F.flatten(repeated_sizes)).alias(epoch_col, size_col))
        .withColumns({"epoch": F.col(epoch_col), "n_tokens": F.col(size_col)})
        .drop(cutoff_col, epoch_col, size_col)
    )


def allocate_leaf_budgets(leaf_totals: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a token ``budget`` to each leaf, given its ``path`` and ``supply`` (tokens per epoch).

    Leaves in a zero-weight subtree are excluded.
    """
    total_budget = (
        F.sum("supply") * mixture.share
        if mixture.tokens is None
        else F.lit(mixture.tokens)
    )
    root = F.slice("path", 1, 0).alias("path")
    budgets = leaf_totals.groupBy(root).agg(total_budget.cast("double").alias("budget"))
    for depth, level in enumerate(mixture.levels, 1):
        leaf_totals = leaf_totals.filter(level.weight(F.slice("path", 1, depth)) > 0)
    for depth, level in enumerate(mixture.levels, 1):
        nodes = (
            leaf_totals.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg((F.sum("supply") * mixture.max_epochs).alias("capacity"))
            .withColumn("parent", F.slice("path", 1, depth - 1))
            .withColumn("weight", level.weight(F.col("path")))
        )
        budgets = _allocate_sibling_budgets(
            nodes.join(budgets.toDF("parent", "allowance"), "parent")
        )
    return leaf_totals.join(budgets, "path").withColumn(
        "budget", F.rint("budget").cast("bigint")
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split the parent's budget by water-filling: each child gets ``min(capacity, rate * weight)``.

    Siblings saturate in order of capacity per weight. Each one yields a candidate rate by assuming
    that all earlier siblings are saturated. No candidate exceeds the true rate and one equals it,
    so the maximum is used.
    """
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(F.col("capacity") / F.col("weight"), "path")
    desc_window = sibling_window.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("path")
    )
    allocated = F.sum("capacity").over(asc_window) - F.col("capacity")
    rate = (F.col("allowance") - allocated) / F.sum("weight").over(desc_window)
    budget = F.least("capacity", F.max("rate").over(sibling_window) * F.col("weight"))
    return nodes.withColumn("rate", rate).select("path", budget.alias("budget"))


def _sampling_hash(seed: int, epoch: Column, doc_hash: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch, doc_hash)


def _compute_epoch_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> MaterializedLookup:
    """Return each leaf's ``full_epochs`` and the hash cutoff ``last_place`` of any partial epoch."""
    full_epochs = F.expr("budget DIV supply").alias("full_epochs")
    leaves = MaterializedLookup(
        budgets.select("path", full_epochs, F.expr("budget % supply AS missing"))
    )
    sampling_hash = _sampling_hash(seed, F.col("full_epochs"), F.col("identity"))
    search_state = leaves
    in_range = F.col("missing") > 0
    for shift in SAMPLING_HASH_SHIFTS:
        ranges = (
            search_state.join_to(doc_sizes, "path")
            .filter(in_range)
            .groupBy(
                "path",
                "full_epochs",
                "missing",
                F.shiftright(sampling_hash, shift).alias("prefix"),
            )
            .agg(F.sum("tokens").alias("tokens"))
        )
        running_total = F.sum("tokens").over(
            Window.partitionBy("path").orderBy("prefix")
        )
        remaining = ranges.withColumn(
            "missing", F.col("missing") - running_total + F.col("tokens")
        )
        cutoff_range = remaining.filter(F.col("missing").between(1, F.col("tokens")))
        search_state = MaterializedLookup(cutoff_range.drop("tokens"))
        in_range = F.shiftright(sampling_hash, shift) == F.col("prefix")
    hash_cutoffs = search_state.rows.select("path", F.col("prefix").alias("last_place"))
    cutoffs = leaves.rows.drop("missing").join(hash_cutoffs, "path", "left")
    return MaterializedLookup(cutoffs.withColumnRenamed("path", "key"))
