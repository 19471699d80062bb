"""Pivot-based similarity search: vectors are compared when their sets of nearest pivots overlap."""

import math
from dataclasses import dataclass

import numpy as np

from txguard.llm.kernels.arrays import slice_by_size

MAX_PIVOTS = 1 << 15
"""Pivot ids are signed 16-bit integers."""

_CELLS_PER_BATCH = 1 << 21
_N_HYPERPLANES = 256


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_rows(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, keeping squares in range without changing cosines."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def choose_pivots(sample: np.ndarray, n_pivots: int, max_cosine: float) -> np.ndarray:
    """Select sample vectors that are not close to an earlier one, padding with random directions if needed.

    Pivots must be well separated: near-duplicates would rank close pivots by noise and end up sharing none.
    """
    directions = normalize_rows(sample).astype(np.float32)
    is_distinct = np.ones(len(sample), bool)
    for batch in slice_by_size(np.full(len(sample), len(sample)), _CELLS_PER_BATCH):
        is_distinct[batch] = ~np.tril(
            directions[batch] @ directions[: batch.stop].T > max_cosine, batch.start - 1
        ).any(axis=1)
    random_vectors = np.random.default_rng(0).standard_normal(
        (n_pivots, sample.shape[1])
    )
    return np.vstack(
        [directions[is_distinct], normalize_rows(random_vectors).astype(np.float32)]
    )[:n_pivots]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    """Return each vector's ``k`` nearest pivots in order. Pivots are truncated or tiled if dimensions differ."""
    resized = (
        pivots
        if vectors.shape[1] == pivots.shape[1]
        else pivots.take(range(vectors.shape[1]), 1, mode="wrap")
    )
    nearest = np.empty((len(vectors), k), np.int16)
    for batch in slice_by_size(np.full(len(vectors), len(pivots)), _CELLS_PER_BATCH):
        distances = -normalize_rows(vectors[batch]).astype(np.float32) @ resized.T
        top_k = np.argpartition(distances, k - 1)[:, :k]
        nearest[batch] = np.take_along_axis(
            top_k, np.take_along_axis(distances, top_k, 1).argsort(kind="stable"), 1
        )
    return nearest


def hyperplane_signatures(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's bit-packed SimHash signature, using a fixed set of random hyperplanes.

    A hyperplane separates two vectors with probability ``angle / pi`` (Charikar, 2002).
    """
    planes = np.random.default_rng(1).standard_normal(
        (vectors.shape[1], _N_HYPERPLANES), np.float32
    )
    return np.packbits(
        normalize_rows(vectors).astype(np.float32) @ planes > 0, axis=1
    ).view(np.uint64)


@dataclass(frozen=True)
class RetrievalSettings:
    """Settings for generating and verifying candidate pairs.

    A vector is represented by its ``described`` nearest pivots and indexed under the first ``listed`` of them.
    Candidates share at least two indexed pivots and ``min_shared`` pivots overall. They match if their cosine
    similarity is at least ``threshold``.
    """

    threshold: float = 0.9
    described: int = 24
    listed: int = 10
    min_shared: int = 5

    def candidates(
        self, nearest: np.ndarray, n_left: int, key_pivots: set[int]
    ) -> np.ndarray:
        """Return the row pairs in one tile of an inverted list that share enough pivots, one pair per column.

        The first ``n_left`` rows are compared with the remaining rows, or with each other if none remain.
        A pair occurs in several lists, but is emitted only by the list keyed on its lowest shared pivots.
        """
        pivots, local_ids = np.unique(nearest, return_inverse=True)
        right_start = n_left % len(nearest)
        left = local_ids[:n_left]
        right = local_ids[right_start:]
        # Bit flags per pivot and right-side vector: 1 for one of its nearest pivots, 3 if also indexed under it.
        flags = np.zeros((len(pivots), len(right)), np.uint8)
        flags[right, np.arange(len(right))[:, None]] = np.where(
            np.arange(self.described) < self.listed, 3, 1
        )

        n_indexed, n_lowest, n_shared = np.zeros((3, n_left, len(right)), np.uint8)
        for rank in range(self.described):
            hits = flags[left[:, rank]]
            n_shared += hits & 1
            if rank < self.listed:
                hits >>= 1
                n_indexed += hits
                n_lowest += hits & (nearest[:n_left, rank, None] <= max(key_pivots))
        is_candidate = (
            (n_indexed >= 2)
            & (n_lowest == len(key_pivots))
            & (n_shared >= self.min_shared)
        )
        left_rows, right_rows = np.nonzero(
            is_candidate if right_start else np.triu(is_candidate, 1)
        )
        return np.stack([left_rows, right_start + right_rows])

    def plausible(self, pairs: np.ndarray, signatures: np.ndarray) -> np.ndarray:
        """Prefilter pairs by signature Hamming distance. The false negative rate at the threshold is about 1e-6."""
        probability = math.acos(self.threshold) / math.pi
        max_distance = (
            _N_HYPERPLANES * probability
            + 5 * math.sqrt(_N_HYPERPLANES * probability * (1 - probability))
            + 1
        )
        distances = sum(
            np.bitwise_count(word[pairs[0]] ^ word[pairs[1]]).astype(np.int16)
            for word in signatures.T
        )
        return pairs[:, distances <= max_distance]

    def linked(self, pairs: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return the pairs whose cosine similarity, computed in double precision, meets the threshold."""
        scaled = _rescale_rows(vectors)
        norms = np.linalg.norm(scaled, axis=1)
        cosines = np.empty(pairs.shape[1])
        for batch in slice_by_size(
            np.full(len(cosines), vectors.shape[1]), _CELLS_PER_BATCH
        ):
            left, right = pairs[:, batch]
            cosines[batch] = np.einsum("ij,ij->i", scaled[left], scaled[right]) / (
                norms[left] * norms[right]
            )
        return pairs[:, cosines >= self.threshold]


def lowest_connected(n_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each row with the lowest row index in its connected component, using hooking and pointer jumping."""
    roots = np.arange(n_rows)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
