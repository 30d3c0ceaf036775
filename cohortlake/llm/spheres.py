"""Distance bounds that let k-means skip most vectors after a centroid update.

Each vector has an upper bound on the distance to its assigned centroid and a lower bound on the
distance to all others (Hamerly, "Making k-means Even Faster", 2010). When centroids move, the lower
bound need not drop by their full drift, only by the maximum decrease in their distance to any point
in the cluster's bounding sphere (Ryšavý and Hamerly, "Geometric Methods to Accelerate
k-means Algorithms", 2016). Bounds are doubles, but reassignment always uses exact distances.
"""

from dataclasses import dataclass

import numpy as np

# Relative margin that widens every bound, far larger than any floating-point rounding error.
_MARGIN = 1e-6

_DISTANCES_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class Drift:
    """Per-cluster adjustments to the distance bounds after a centroid update.

    Attributes:
        own: Distance moved by the cluster's centroid. Added to upper bounds.
        others: Maximum decrease in distance to any other centroid. Subtracted from lower bounds.
        safe: Half the distance to the nearest other centroid. Vectors within it keep their cluster.
    """

    own: np.ndarray
    others: np.ndarray
    safe: np.ndarray


@dataclass
class Bounds:
    """Each vector's ``cluster`` assignment and its ``upper`` and ``lower`` distance bounds."""

    cluster: np.ndarray
    upper: np.ndarray
    lower: np.ndarray


def max_distance_decrease(
    centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the decrease in each centroid's distance to any point in a sphere.

    The centroid's old and new positions and the sphere's centre define a plane. Taking the midpoint
    of the displacement as the origin, the decrease for a point is at most the displacement length
    times the cosine of the point's angle to it, and at most twice the point's projection onto it.
    The smallest angle over the sphere occurs at the tangent.
    """
    displacement = new - old
    offset = centre - (old + new) / 2
    length = np.linalg.norm(displacement, axis=1)
    distance = np.linalg.norm(offset, axis=1)
    direction = displacement / np.where(length > 0, length, 1)[:, None]
    parallel = (offset * direction).sum(axis=1)
    perpendicular = np.linalg.norm(offset - parallel[:, None] * direction, axis=1)
    is_outside = distance > radius
    half_angle = np.arcsin(radius / np.where(is_outside, distance, np.inf))
    angle = np.where(
        is_outside, np.maximum(np.arctan2(perpendicular, parallel) - half_angle, 0), 0
    )
    decrease = np.minimum(length * np.cos(angle), 2 * (parallel + radius))
    return np.maximum(decrease, 0) + _MARGIN * length


def compute_drift(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> Drift:
    """Compute the drift from ``old`` to ``new`` centroids, given each cluster's bounding radius."""
    old, new = old.astype(float), new.astype(float)
    max_decreases = np.zeros(len(old))
    safe_radii = np.zeros(len(old))
    for cluster, radius in enumerate(radii):
        decreases = max_distance_decrease(old[cluster], radius, old, new)
        diffs = new - new[cluster]
        max_decreases[cluster] = np.delete(decreases, cluster).max(initial=0)
        safe_radii[cluster] = (
            np.delete(np.linalg.norm(diffs, axis=1), cluster).min(initial=np.inf) / 2
        )
    return Drift(
        np.linalg.norm(new - old, axis=1) * (1 + _MARGIN),
        max_decreases,
        safe_radii * (1 - _MARGIN),
    )


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the exact row-wise squared distances between vectors and centroids."""
    diffs = vectors.astype(np.int64) - centroids
    return np.einsum("ij,ij->i", diffs, diffs)


def scan(vectors: np.ndarray, centroids: np.ndarray) -> Bounds:
    """Find each vector's nearest centroid by exact brute-force search. Ties go to the lowest index."""
    max_abs = max(int(np.abs(array).max(initial=0)) for array in (vectors, centroids))
    # Prefer float64: it multiplies much faster and represents integers exactly up to 2 ** 53.
    dtype = np.float64 if 4 * max_abs**2 * centroids.shape[1] < 2**53 else np.int64
    targets = centroids.astype(dtype)
    sq_norms = (targets**2).sum(axis=1)
    chunk_size = max(_DISTANCES_PER_CHUNK // len(targets), 1)
    bounds = Bounds(
        np.zeros(len(vectors), np.int32), *np.full((2, len(vectors)), np.inf)
    )
    for rows in (
        slice(start, start + chunk_size) for start in range(0, len(vectors), chunk_size)
    ):
        chunk = vectors[rows].astype(dtype)
        sq_distances = (
            (chunk**2).sum(axis=1)[:, None] - 2 * chunk @ targets.T + sq_norms
        )
        bounds.cluster[rows] = sq_distances.argmin(axis=1)
        bounds.upper[rows] = np.sqrt(sq_distances.min(axis=1)) * (1 + _MARGIN)
        if len(targets) > 1:
            bounds.lower[rows] = np.sqrt(np.partition(sq_distances, 1)[:, 1]) * (
                1 - _MARGIN
            )
    return bounds


def reassign(
    vectors: np.ndarray, centroids: np.ndarray, bounds: Bounds, drift: Drift
) -> int:
    """Update ``bounds`` in place for the new centroids and return the number of vectors rescanned."""
    bounds.upper += drift.own[bounds.cluster]
    bounds.lower -= drift.others[bounds.cluster]
    threshold = np.maximum(bounds.lower, drift.safe[bounds.cluster])

    candidates = np.flatnonzero(bounds.upper >= threshold)
    sq_distances = squared_distances(
        vectors[candidates], centroids[bounds.cluster[candidates]]
    )
    bounds.upper[candidates] = np.sqrt(sq_distances) * (1 + _MARGIN)

    ambiguous = candidates[bounds.upper[candidates] >= threshold[candidates]]
    new_bounds = scan(vectors[ambiguous], centroids)
    bounds.cluster[ambiguous] = new_bounds.cluster
    bounds.upper[ambiguous], bounds.lower[ambiguous] = (
        new_bounds.upper,
        new_bounds.lower,
    )
    return len(ambiguous)
