"""Hashed n-gram features for batches of texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from txguard.llm.kernels.arrays import (
    segment_unique,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    slice_by_size,
    ranges,
    find_runs,
)
from txguard.llm.kernels.words import Words, split_words

N_WORD_FEATURES = 1 << 19
N_SHAPE_FEATURES = 1 << 16
N_FEATURES = N_WORD_FEATURES + N_SHAPE_FEATURES
N_TRIGRAMS = 1 << 16

_FEATURES_PER_BATCH = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Indicators(NamedTuple):
    """Sparse binary features. Text ``i`` has the sorted, distinct features ``features[offsets[i]:offsets[i + 1]]``."""

    features: np.ndarray
    offsets: np.ndarray

    def parts(self) -> Iterator[tuple[slice, "Indicators"]]:
        """Yield ``(row slice, indicators)`` batches to limit the size of temporary arrays."""
        for batch in slice_by_size(np.diff(self.offsets), _FEATURES_PER_BATCH):
            bounds = self.offsets[batch.start : batch.stop + 1]
            yield batch, Indicators(
                self.features[bounds[0] : bounds[-1]], bounds - bounds[0]
            )

    def values(self) -> np.ndarray:
        """Return the feature values, with each text's word and shape features L2-normalized separately."""
        cumulative_words = lengths_to_offsets(self.features < N_WORD_FEATURES)
        n_words = np.diff(cumulative_words[self.offsets])
        counts = np.column_stack([n_words, np.diff(self.offsets) - n_words]).ravel()
        return np.repeat(1 / np.sqrt(counts.clip(min=1)), counts).astype(np.float32)


def extract_binary_features(texts: pa.Array) -> Indicators:
    """Extract hashed word unigrams and bigrams, and word-shape n-grams of length 1 to 3, from each text.

    Shape features let a model generalize to texts that contain only unseen words.
    """
    words = split_words(texts)
    text_starts = words.offsets[:-1][np.diff(words.offsets) > 0]
    features = np.empty((len(words.codes), 5), np.int32)
    for column, ngrams in enumerate(
        _hash_ngrams(words.hashes()[words.codes], text_starts, 2)
    ):
        features[:, column] = ngrams >> 45
    for column, ngrams in enumerate(
        _hash_ngrams(_hash_word_shapes(words), text_starts, 3), 2
    ):
        features[:, column] = N_WORD_FEATURES + (ngrams >> 48)
    return Indicators(*segment_unique(features.ravel(), 5 * words.offsets))


def _hash_ngrams(
    hashes: np.ndarray, text_starts: np.ndarray, max_n: int
) -> list[np.ndarray]:
    """Hash the n-gram ending at each position, for each n up to ``max_n``. N-grams never cross text boundaries."""
    ngrams = [hashes]
    for _ in range(1, max_n):
        prefix_hashes = np.roll(ngrams[-1], 1)
        prefix_hashes[text_starts] = 1
        ngrams.append(prefix_hashes * _HASH_MULTIPLIER + hashes)
    return ngrams


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's first and last character class, length bucket and consecutive-repeat bucket."""
    char_classes = np.arange(256)
    char_classes[ord("a") : ord("z") + 1] = char_classes[128:] = ord("a")
    char_classes[ord("A") : ord("Z") + 1], char_classes[ord("0") : ord("9") + 1] = ord(
        "A"
    ), ord("0")
    data, offsets = flatten_bytes(words.spellings)
    length_buckets = np.searchsorted([5, 20], np.diff(offsets))
    shapes = mix64(
        1
        + (
            char_classes[data[offsets[:-1]]] << 16
            | char_classes[data[offsets[1:] - 1]] << 8
            | length_buckets
        )
    )

    is_text_start = np.zeros(len(words.codes) + 1, np.int64)
    is_text_start[words.offsets] = 1
    _, run_lengths = find_runs(is_text_start[:-1].cumsum() << 32 | words.codes)
    repeat_buckets = np.searchsorted(
        [3, 7, 15], ranges(np.zeros_like(run_lengths), run_lengths)
    )
    return shapes[words.codes] + mix64(np.arange(4))[repeat_buckets]


def byte_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed byte trigrams and per-text offsets. A run of ASCII non-letters is treated as one space."""
    byte_map = np.full(256, ord(" "), np.uint8)
    byte_map[128:] = range(128, 256)
    byte_map[ord("a") : ord("z") + 1] = byte_map[ord("A") : ord("Z") + 1] = range(
        ord("a"), ord("z") + 1
    )
    data, offsets = flatten_bytes(texts)
    padded = np.insert(byte_map[data], offsets, ord(" "))

    # Emit one trigram centered on each letter.
    letters = np.flatnonzero(padded != ord(" "))
    trigrams = (
        padded[letters - 1].astype(np.uint32) << 8 | padded[letters]
    ) << 8 | padded[letters + 1]
    return trigrams * np.uint32(0x9E3779B1) >> 16, letters.searchsorted(
        offsets + np.arange(len(offsets))
    )
