"""Exact nearest neighbor search over a small codebook, by slicing space along each axis.

An entry within a radius of a point is within that radius in every single coordinate (see Nene and
Nayar, "A simple algorithm for nearest neighbor search in high dimensions", 1997). Each dimension
stores the entries' sorted coordinates and, for each rank, a bitmask of the entries before it. A
range query is thus two binary searches and one XOR, and the AND over all dimensions gives the
entries in a hypercube around the point. Distances are computed only for those candidates.
"""

import numpy as np

# Sentinel distance for an entry that has not been inside any search hypercube.
_UNKNOWN_DISTANCE = np.iinfo(np.int64).max

# Limits the total number of candidate coordinates processed in one batch.
_BATCH_VALUES = 1 << 20


class SliceIndex:
    """An index of sorted coordinates and prefix bitmasks over entries that are integer vectors.

    Args:
        radius: the initial search radius; defaults to the median nearest neighbor distance between
            entries. It affects only performance.
    """

    def __init__(self, entries: np.ndarray, radius: int | None = None) -> None:
        self._entries = entries
        self._radius = _median_nearest_distance(entries) if radius is None else radius
        order = np.argsort(entries, axis=0).T
        self._coordinates = np.take_along_axis(entries.T, order, axis=1)

        n_bits = -(-len(entries) // 64) * 64
        entry_masks = np.packbits(
            np.eye(len(entries), n_bits, dtype=bool), axis=1, bitorder="little"
        )
        prefix_masks = np.bitwise_or.accumulate(
            entry_masks.view(np.uint64)[order], axis=1
        )
        self._prefixes = np.pad(prefix_masks, [(0, 0), (1, 0), (0, 0)])

    def within(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return uint64 bitmasks of the entries in each point's hypercube of the given radius."""
        masks = np.repeat(self._prefixes[:1, -1], len(points), axis=0)
        axes = zip(self._coordinates, self._prefixes, points.T, strict=True)
        for coordinates, prefix_masks, values in axes:
            start = coordinates.searchsorted(values - radii, "left")
            end = coordinates.searchsorted(values + radii, "right")
            masks &= prefix_masks[end] ^ prefix_masks[start]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry index (the lowest on ties) and squared distance."""
        indices, distances = np.zeros((2, len(points)), np.int64)
        batch_size = max(_BATCH_VALUES // self._entries.size, 1)
        for start in range(0, len(points), batch_size):
            batch_distances = self._measure_candidates(
                points[start : start + batch_size]
            )
            indices[start : start + batch_size] = batch_distances.argmin(axis=1)
            distances[start : start + batch_size] = batch_distances.min(axis=1)
        return indices, distances

    def _measure_candidates(self, points: np.ndarray) -> np.ndarray:
        """Compute squared distances, expanding each hypercube until it has all nearest entries."""
        distances = np.full((len(points), len(self._entries)), _UNKNOWN_DISTANCE)
        pending = np.arange(len(points))
        radii = np.full(len(points), self._radius)
        visited = np.zeros((len(points), self._prefixes.shape[2]), np.uint64)
        while len(pending):
            masks = self.within(points[pending], radii)
            is_new = np.unpackbits(
                (masks ^ visited).view(np.uint8), axis=1, bitorder="little"
            )
            rows, entry_indices = np.nonzero(is_new[:, : len(self._entries)])
            deltas = points[pending[rows]] - self._entries[entry_indices]
            distances[pending[rows], entry_indices] = np.einsum(
                "ij,ij->i", deltas, deltas
            )

            best = distances[pending].min(axis=1)
            needs_expansion = best >= (radii + 1) ** 2
            radii = (
                np.where(
                    best == _UNKNOWN_DISTANCE, 2 * radii, np.sqrt(best).astype(np.int64)
                )
                + 1
            )
            pending = pending[needs_expansion]
            radii = radii[needs_expansion]
            visited = masks[needs_expansion]
        return distances


def _median_nearest_distance(entries: np.ndarray) -> int:
    """Return the median distance from an entry to its nearest neighbor."""
    squared_distances = [
        np.sort(((entries - entry) ** 2).sum(axis=1))[:2].max() for entry in entries
    ]
    return int(np.median(squared_distances) ** 0.5)
