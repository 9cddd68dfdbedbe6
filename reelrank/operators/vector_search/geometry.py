"""Score upper bounds for bounding boxes of vectors, used to prune boxes without scanning them.

A vector is represented as a *point*: its unit direction followed by its norm. For unit vectors u
and v, u.v = 1 - |u - v|^2 / 2, so the distance from a query's direction to a box, together with the
box's maximum norm, bounds every dot product in it.
"""

from typing import NamedTuple

import numpy as np

from reelrank.functions.vectors import SCORE_DECIMALS

DOT, COSINE = "dot", "cosine"

# Relative tolerance added to the bounds, well above their floating-point rounding error.
BOUND_TOLERANCE = 1e-9

# Ridge term added to covariances, relative to their mean variance, to keep them well conditioned.
RIDGE = 1e-3

# Items are scaled to this median norm so that splits balance norm against direction.
TYPICAL_NORM = 2.5


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores to ranking precision, with halves rounded away from zero as in SQL."""
    scale = 10.0**SCORE_DECIMALS
    quantized = np.trunc(scores * scale + np.copysign(0.5, scores))
    return np.where(np.isinf(quantized), scores, quantized / scale)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit norm without overflow. Zero vectors stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def normalize_for_metric(vectors: np.ndarray, metric: str) -> np.ndarray:
    """Normalize vectors if needed so that their dot product is the score under ``metric``."""
    return l2_normalize(vectors) if metric == COSINE else vectors


def outranks_threshold(
    score: np.ndarray,
    item_id: np.ndarray,
    threshold: np.ndarray,
    threshold_id: np.ndarray,
):
    """Return whether a rounded score outranks the current k-th hit. Ties go to the lower id."""
    return (score > threshold) | ((score == threshold) & (item_id < threshold_id))


class Frame(NamedTuple):
    """A coordinate frame that preserves dot products and tightens the score bounds."""

    origin: np.ndarray
    item_axes: np.ndarray
    query_axes: np.ndarray

    @classmethod
    def fit(
        cls, items: np.ndarray, query_sample: np.ndarray | None, metric: str
    ) -> "Frame":
        """Fit principal axes for cosine, or axes balancing item and query variance for dot product."""
        center = np.median(items, axis=0)
        item_moment = _compute_second_moment(items - center)
        if metric == COSINE:
            axes = np.linalg.eigh(item_moment).eigenvectors
            return cls(np.zeros_like(center), axes, axes)
        query_cholesky = np.linalg.cholesky(
            _compute_second_moment(
                l2_normalize(items if query_sample is None else query_sample)
            )
        )
        variances, rotation = np.linalg.eigh(
            query_cholesky.T @ item_moment @ query_cholesky
        )
        axes = query_cholesky @ rotation / variances**0.25
        axes *= TYPICAL_NORM / (
            np.median(np.linalg.norm((items - center) @ axes, axis=1)) or 1
        )
        return cls(center, axes, np.linalg.inv(axes).T)

    def points(self, items: np.ndarray) -> np.ndarray:
        """Return each item's unit direction in this frame, followed by its norm."""
        projected = (items - self.origin) @ self.item_axes
        return np.column_stack(
            [l2_normalize(projected), np.linalg.norm(projected, axis=1)]
        )


def _compute_second_moment(vectors: np.ndarray) -> np.ndarray:
    moment = vectors.T @ vectors
    return moment / (moment.diagonal().mean() or 1) + RIDGE * np.eye(len(moment))


class Splits(NamedTuple):
    """A k-d tree of median splits, stored as a complete binary tree in level order."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> tuple["Splits", list[np.ndarray]]:
        """Fit ``depth`` levels of splits on the highest-variance axis; also return each leaf's rows."""
        nodes = [np.arange(len(points))]
        axes = []
        split_values = []
        for node in range(2**depth - 1):
            rows, mid = nodes[node], len(nodes[node]) // 2
            axis = points[rows[:: len(rows) // 128 + 1]].var(axis=0).argmax()
            rows = rows[np.argpartition(points[rows, axis], mid)]
            nodes += [rows[:mid], rows[mid:]]
            axes.append(axis)
            split_values.append(points[rows[mid], axis])
        return (
            cls(np.array(axes, dtype=int), np.array(split_values)),
            nodes[len(axes) :],
        )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index of each point."""
        node = np.zeros(len(points), dtype=np.int32)
        rows = np.arange(len(points))
        for _ in range(len(self.axes).bit_length()):
            node = 2 * node + 1 + (points[rows, self.axes[node]] >= self.cuts[node])
        return node - len(self.axes)


class BoundingBoxes(NamedTuple):
    """The axis-aligned bounding box of each item group in a frame, and the group's mean vector."""

    frame: Frame
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray

    def bounds(
        self, queries: np.ndarray, effort: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a score upper bound and an estimated best score for each query and box.

        An ``effort`` below 1 shrinks a query's bounds towards the boxes' mean scores. This prunes
        more boxes, but the bounds are no longer guaranteed.
        """
        projected = queries @ self.frame.query_axes
        origin = self.frame.origin
        directions = l2_normalize(projected)
        max_cosines = (
            np.maximum(1 - self._squared_distances(directions) / 2, 0) + BOUND_TOLERANCE
        )
        norm_products = np.outer((directions * projected).sum(axis=1), self.high[:, -1])
        offset = queries @ origin + BOUND_TOLERANCE * (np.abs(queries) @ np.abs(origin))
        upper_bound = offset[:, None] + norm_products * max_cosines
        gap_to_mean = upper_bound - queries @ self.mean.T
        return (
            upper_bound - gap_to_mean * (1 - effort[:, None]),
            upper_bound - gap_to_mean / 2,
        )

    def _squared_distances(self, directions: np.ndarray) -> np.ndarray:
        """Return squared direction-to-box distances, using only axes that separate some boxes."""
        low = self.low[:, :-1].T.copy()
        high = self.high[:, :-1].T.copy()
        squared_distances = np.zeros((len(directions), len(self.low)))
        buffer = np.empty_like(squared_distances)
        for axis in np.flatnonzero(low.max(axis=1) >= high.min(axis=1)):
            coords = directions[:, axis, None]
            np.minimum(
                np.maximum(coords, low[axis], out=buffer), high[axis], out=buffer
            )
            squared_distances += np.square(
                np.subtract(buffer, coords, out=buffer), out=buffer
            )
        return squared_distances
