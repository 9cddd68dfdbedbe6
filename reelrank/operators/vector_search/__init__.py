"""Batch top-k vector search by dot product or cosine similarity, without a cross join.

:func:`build_index` chooses a strategy by the size of the items. Small sets are broadcast, so queries
need no routing. Larger ones are partitioned into regions of similar vectors, and a query is
shuffled only to the regions that can still improve its top k. In both cases a task prunes most of
its items with the same upper bounds and scores the rest with NumPy. Results are exact unless a
query opts into approximate search.

Items have ``item_id`` and ``vector``, and optionally ``tags`` (strings) and a ``year``. Queries have
key columns, a ``vector`` and the result count ``k``. They may also have the following filter
columns, where null means no restriction. All filters apply before top-k selection:

``shelf``
    a tag that hits must have; only the items with this tag are searched
``with_tag``, ``without_tag``
    an additional required tag, and an excluded tag
``year_from``, ``year_to``
    inclusive bounds on ``year``
``not_id``
    an item to exclude, usually the query item itself

An optional ``effort`` from 0 to 1 trades recall for speed. It interpolates the pruning bound of an
item group between the group's mean score (0) and its guaranteed upper bound (1), so 1 is exact and
lower values prune more groups. Scores, filters and result counts stay exact, since nothing is
pruned until a query has k hits. Pruning depends only on the index and the query, not on how the
queries are partitioned.
"""

from reelrank.operators.vector_search.geometry import COSINE, DOT
from reelrank.operators.vector_search.index import (
    PreparedItems,
    VectorIndex,
    build_index,
)

# The default effort achieves 99% recall on factor models of up to 100,000 movies.
EXACT, DEFAULT_EFFORT = 1.0, 0.85

__all__ = [
    "COSINE",
    "DEFAULT_EFFORT",
    "DOT",
    "EXACT",
    "PreparedItems",
    "VectorIndex",
    "build_index",
]
