"""Weighted MinHash signatures and Jaccard similarity for shingle sets, computed within one task.

See Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching", ICDM 2010.
"""

from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np

from orderlake.llm.batches import GOLDEN_GAMMA, splitmix64_mix, concat_ranges

# Weights are stored as float32, so a similarity this close to the threshold counts as meeting it.
TOLERANCE = 1e-6

_FEATURE_BATCH_SIZE = 128


def compute_minhash_signature(
    features: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute a weighted MinHash signature of `num_hashes` samples, each hashed to 64 bits.

    The collision probability of each sample equals the weighted Jaccard similarity of the two sets.
    """
    seeds = splitmix64_mix(
        np.arange(1, num_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )[:, None]
    min_log_a = np.full(num_hashes, np.inf, np.float32)
    samples = np.zeros(num_hashes, np.uint64)
    hash_indices = np.arange(num_hashes)
    log_weights = np.log(weights).astype(np.float32)
    for start in range(0, len(features), _FEATURE_BATCH_SIZE):
        batch = slice(start, start + _FEATURE_BATCH_SIZE)
        u1, u2, u3, u4, beta = _hash_to_uniforms(features[batch] ^ seeds)
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        t = np.floor(log_weights[batch] / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        argmin = log_a.argmin(axis=1)
        batch_samples = (
            features[batch][argmin]
            + t[hash_indices, argmin].astype(np.int64).view(np.uint64) * GOLDEN_GAMMA
        )
        samples = np.where(
            log_a[hash_indices, argmin] < min_log_a, batch_samples, samples
        )
        min_log_a = np.minimum(log_a[hash_indices, argmin], min_log_a)
    return splitmix64_mix(samples ^ seeds[:, 0])


def link_similar_candidates(
    members: Sequence[dict[str, Any]], threshold: float
) -> Iterator[tuple]:
    """Merge the clusters of members that share an LSH band and meet the similarity threshold.

    Each member has its current cluster `root`, its `bands`, `shingles`, `weights` and `unshared`
    weight, and a `side`. If both sides are present, only cross-side pairs are compared. Pairs in
    the same cluster are skipped. Yields one (old root, new root) edge per merged cluster.
    """
    roots = sorted({member["root"] for member in members})
    root_to_label = {root: label for label, root in enumerate(roots)}
    initial_labels = np.array([root_to_label[member["root"]] for member in members])
    sides = np.array([member["side"] for member in members])
    bands = np.array([member["bands"] for member in members])
    vectors = _SparseVectors(members)
    labels = initial_labels.copy()
    is_single_side = len(set(sides)) == 1

    for row in range(len(members) - 1):
        is_eligible = (labels != labels[row]) & ((sides != sides[row]) | is_single_side)
        candidates = row + 1 + np.flatnonzero(is_eligible[row + 1 :])
        candidates = candidates[
            vectors.upper_bounds(row, candidates) >= threshold - TOLERANCE
        ]
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        if len(candidates):
            matches = candidates[
                vectors.similarities(row, candidates) >= threshold - TOLERANCE
            ]
            labels_to_merge = np.append(labels[matches], labels[row])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    for old_label, new_label in set(zip(initial_labels.tolist(), labels.tolist())):
        if old_label != new_label:
            yield roots[old_label], roots[new_label]


class _SparseVectors:
    """A sparse matrix of shingle weights, with one row per document."""

    def __init__(self, members: Sequence[dict[str, Any]]):
        shingles = np.frombuffer(
            b"".join(member["shingles"] for member in members), "<u8"
        )
        unique_shingles, self._columns = np.unique(shingles, return_inverse=True)
        self._weights = np.frombuffer(
            b"".join(member["weights"] for member in members), "<f4"
        )
        self._sizes = np.array([len(member["shingles"]) // 8 for member in members])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._shared = np.add.reduceat(self._weights, self._starts, dtype=np.float64)
        self._totals = self._shared + [member["unshared"] for member in members]
        self._dense = np.zeros(len(unique_shingles), np.float32)

    def upper_bounds(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return similarity upper bounds, assuming all shingles not unique to a document match."""
        return self._jaccard(
            row, candidates, np.minimum(self._shared[candidates], self._shared[row])
        )

    def similarities(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the weighted Jaccard similarity, sum(min) / sum(max), of `row` to each candidate."""
        row_slice = slice(self._starts[row], self._starts[row] + self._sizes[row])
        sizes = self._sizes[candidates]
        candidate_entries = concat_ranges(self._starts[candidates], sizes)
        self._dense[self._columns[row_slice]] = self._weights[row_slice]
        min_weights = np.minimum(
            self._dense[self._columns[candidate_entries]],
            self._weights[candidate_entries],
        )
        self._dense[self._columns[row_slice]] = 0
        intersection = np.add.reduceat(
            min_weights, np.cumsum(sizes) - sizes, dtype=np.float64
        )
        return self._jaccard(row, candidates, intersection)

    def _jaccard(
        self, row: int, candidates: np.ndarray, intersection: np.ndarray
    ) -> np.ndarray:
        return intersection / (
            self._totals[row] + self._totals[candidates] - intersection
        )


def _hash_to_uniforms(keys: np.ndarray) -> list[np.ndarray]:
    """Return five uniform values in the open interval (0, 1) per key, using 21 hash bits each."""
    hash1 = splitmix64_mix(keys)
    hash2 = splitmix64_mix(hash1 + GOLDEN_GAMMA)
    bit_fields = (hash1, hash1 >> 21, hash1 >> 42, hash2, hash2 >> 21)
    masked_values = [
        (field.astype(np.int32) & (2**21 - 1)).astype(np.float32)
        for field in bit_fields
    ]
    return [(value + 0.5) * 2.0**-21 for value in masked_values]
