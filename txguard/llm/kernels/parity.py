"""Parity sketches of shingle sets, and similarity search within a bounded group of texts.

Each shingle flips the sketch bit indexed by its hash. Shingles shared by two sets flip the same bits, so the
Hamming distance between the sketches is at most the size of the sets' symmetric difference. The full sketch
has 2^64 bits and is stored as the sorted positions of the flipped bits. It is used in two forms:

* split into segments, each summarized by the XOR of its positions. Sketches within distance ``d`` differ in at
  most ``d`` segments, so by the pigeonhole principle they match in at least one of any ``d + 1``;
* XOR-folded into a few machine words for fast comparisons. Folding never increases the distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txguard.llm.kernels.arrays import (
    segment_unique,
    mix64,
    lengths_to_offsets,
    parent_indices,
    ranges,
    find_runs,
)
from txguard.llm.kernels.words import Words, split_words

_FOLDED_BITS_PER_SHINGLE = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

ShingleSets = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts are similar if their sets of ``width``-word shingles have a Jaccard index of at least ``percent``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words is a single
    shingle, and a text with no words never matches.
    """

    percent: int = 80
    width: int = 5

    def __post_init__(self):
        if not (0 < self.percent <= 100 and self.width > 0):
            raise ValueError(
                "the percentage must be from 1 to 100, and the width positive"
            )

    def words(self, texts: pa.Array) -> Words:
        return split_words(pc.ascii_lower(texts))

    def sketches(self, words: Words) -> ShingleSets:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        padded, starts, offsets = self._windows(
            words.hashes()[words.codes], words.offsets
        )
        hashes = padded.copy()
        for step in range(1, self.width):
            hashes *= _HASH_MULTIPLIER
            hashes[:-step] += padded[step:]
        return segment_unique(mix64(hashes[starts]), offsets)

    def exact_sets(self, words: Words) -> ShingleSets:
        """Return each text's distinct shingles as collision-free integer ids."""
        padded, starts, offsets = self._windows(
            words.codes.astype(np.int64) + 1, words.offsets
        )
        shingle_ids = padded[starts]
        for step in range(1, self.width):
            extended = pa.array(shingle_ids << 32 | padded[starts + step])
            shingle_ids = (
                extended.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        return segment_unique(shingle_ids, offsets)

    def _windows(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Zero-pad each text and return the padded words, shingle start positions and per-text shingle offsets."""
        pad_width = self.width - 1
        n_words = np.diff(offsets)
        n_shingles = np.maximum(n_words - pad_width, n_words > 0)
        padded = np.insert(words, np.repeat(offsets[1:], pad_width), 0)
        return (
            padded,
            ranges(offsets[:-1] + pad_width * np.arange(len(n_words)), n_shingles),
            lengths_to_offsets(n_shingles),
        )

    def max_distance(self, size, other_size):
        """Return the largest symmetric difference at which sets of these sizes are still similar."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def spare_keys(self, band):
        """Return the number of extra keys that similar sets share in a band, beyond the one needed to join them."""
        return self.max_distance(1 << band, 1 << band) // 3 + 1

    def keys(self, sketches: ShingleSets) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield join keys and the index of the set each belongs to. A key's lowest six bits are its band.

        A pair is joined in band ``b`` if its larger set has more than 2^(b-1) and at most 2^b shingles, so each
        set also emits keys for any higher bands that could contain a match.
        """
        sizes = np.diff(sketches[1])
        max_match_size = sizes * 100 // self.percent
        first_band, last_band = (
            np.frexp(size - 1)[1].astype(np.int64) for size in (sizes, max_match_size)
        )
        for step in count():
            set_ids = np.flatnonzero((sizes > 0) & (first_band + step <= last_band))
            if not len(set_ids):
                return
            bands = first_band[set_ids] + step
            distances = self.max_distance(
                sizes[set_ids], np.minimum(max_match_size[set_ids], 1 << bands)
            )
            n_keys = distances + 1 + self.spare_keys(bands)
            yield self._segment_keys(sketches, set_ids, bands, n_keys), np.repeat(
                set_ids, n_keys
            )

    def _segment_keys(
        self,
        sketches: ShingleSets,
        set_ids: np.ndarray,
        bands: np.ndarray,
        n_keys: np.ndarray,
    ) -> np.ndarray:
        """Return the join keys of each set's most populated segments.

        There are twice as many segments as can differ, so empty segments, on which unrelated sets would match,
        can be skipped. All sets select segments in the same order, which keeps the pigeonhole argument valid.
        """
        positions, offsets = sketches
        sizes = np.diff(offsets)[set_ids]
        hashes = positions[ranges(offsets[set_ids], sizes)]
        n_segments = 2 * self.max_distance(1 << bands, 1 << bands) + 2
        segment_offsets = lengths_to_offsets(n_segments)
        segments = np.repeat(segment_offsets[:-1], sizes) + (
            (hashes >> 33).view(np.int64) * np.repeat(n_segments, sizes) >> 31
        )

        starts, lengths = find_runs(segments)
        checksums = np.zeros(segment_offsets[-1], np.uint64)
        counts = np.zeros(segment_offsets[-1], np.int64)
        checksums[segments[starts]], counts[segments[starts]] = (
            np.bitwise_xor.reduceat(hashes, starts),
            lengths,
        )
        ranked = np.sort(
            (parent_indices(segment_offsets) * 16 + 15 - counts.clip(max=15)) << 32
            | np.arange(segment_offsets[-1])
        )
        selected = ranked[ranges(segment_offsets[:-1], n_keys)] & 0xFFFFFFFF
        keys = checksums[selected] ^ mix64(
            selected - np.repeat(segment_offsets[:-1], n_keys)
        )
        return keys.view(np.int64) << 6 | np.repeat(bands, n_keys)


class GroupSimilaritySearch:
    """Finds connected components of similar texts within row ranges of one batch."""

    def __init__(
        self, similarity: JaccardSimilarity, texts: pa.Array, buckets: ShingleSets
    ):
        words = similarity.words(texts)
        self._similarity = similarity
        self._buckets = buckets
        self._sketches = similarity.sketches(words)
        self._shingles, self._offsets = similarity.exact_sets(words)

    def components(self, start: int, stop: int) -> np.ndarray:
        """Label each row in ``[start, stop)`` with the lowest row index in its component, relative to ``start``.

        Each row is compared with the earlier rows that share a bucket with it, nearest sketch first. Rows already
        in the same component are skipped, so a cluster of near-duplicates takes one verification per duplicate.
        """
        sizes = np.diff(self._offsets[start : stop + 1])
        folded = self._folded(start, stop)
        roots = np.arange(stop - start)
        for row, shares_bucket in self._bucket_mates(start, stop):
            candidates = np.flatnonzero(shares_bucket & (roots[:row] != roots[row]))
            distances = np.bitwise_count(folded[candidates] ^ folded[row]).sum(
                axis=1, dtype=np.int64
            )
            is_close = distances <= self._similarity.max_distance(
                sizes[candidates], sizes[row]
            )
            candidates = candidates[is_close][distances[is_close].argsort()]
            while len(candidates):
                if self._verify(start + row, start + candidates[0]):
                    low, high = sorted((roots[row], roots[candidates[0]]))
                    roots[roots == high] = low
                    candidates = candidates[roots[candidates] != low]
                else:
                    candidates = candidates[1:]
        return roots

    def _bucket_mates(self, start: int, stop: int) -> Iterator[tuple[int, np.ndarray]]:
        buckets, offsets = _slice_sets(self._buckets, start, stop)
        order = buckets.argsort(kind="stable")
        members = parent_indices(offsets)[order]
        bucket_starts = buckets[order].searchsorted(buckets)
        n_earlier = order.argsort() - bucket_starts
        for row in range(1, stop - start):
            row_slice = slice(offsets[row], offsets[row + 1])
            shares_bucket = np.zeros(row, bool)
            shares_bucket[
                members[ranges(bucket_starts[row_slice], n_earlier[row_slice])]
            ] = True
            yield row, shares_bucket

    def _folded(self, start: int, stop: int) -> np.ndarray:
        positions, offsets = _slice_sets(self._sketches, start, stop)
        n_words = (
            len(positions) * _FOLDED_BITS_PER_SHINGLE // (64 * int(stop - start)) + 1
        )
        folded = np.zeros((stop - start) * n_words, np.uint64)
        word_indices = parent_indices(offsets) * n_words + (
            (positions >> 6) % n_words
        ).view(np.int64)
        np.bitwise_xor.at(folded, word_indices, 1 << (positions & 63))
        return folded.reshape(-1, n_words)

    def _verify(self, *rows: int) -> bool:
        left, right = (
            self._shingles[self._offsets[row] : self._offsets[row + 1]] for row in rows
        )
        n_shared = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * n_shared >= self._similarity.percent * (
            len(left) + len(right) - n_shared
        )


def _slice_sets(sets: ShingleSets, start: int, stop: int) -> ShingleSets:
    values, offsets = sets
    return (
        values[offsets[start] : offsets[stop]],
        offsets[start : stop + 1] - offsets[start],
    )
