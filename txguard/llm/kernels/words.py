"""Word tokenization for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from txguard.llm.kernels.arrays import as_binaries, byte_strings, flatten_bytes

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class Words(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``spellings[codes[offsets[i]:offsets[i + 1]]]``."""

    codes: np.ndarray
    offsets: np.ndarray
    spellings: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word. Unlike dictionary codes, hashes are stable across batches."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, byte_strings(self.spellings)),
            np.uint64,
            len(self.spellings),
        )

    def counts(self) -> np.ndarray:
        return np.bincount(self.codes, minlength=len(self.spellings))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    is_empty = pc.binary_length(words).to_numpy() == 0
    return _dictionary_encode(
        words.filter(~is_empty),
        offsets - np.searchsorted(np.flatnonzero(is_empty), offsets),
    )


def split_words_with_whitespace(texts: pa.Array) -> Words:
    """Split texts into words as bytes, keeping each word's leading whitespace so the split is lossless.

    Splits occur at unambiguous transitions from non-whitespace to whitespace, and between a lowercase ASCII
    letter and a following comma or period.
    """
    data, offsets = flatten_bytes(texts)
    is_space = (data == 32) | (data - 9 < 5)
    split_points = np.flatnonzero(is_space[1:] & (data[:-1] > 32)) + 1
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[split_points] = (data[split_points - 1] < 128) | ~np.isin(
        data[split_points - 2], _WIDE_SPACE_BYTES
    )
    is_word_start[1:-1] |= (data[:-1] - ord("a") < 26) & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_word_start[offsets] = True
    bounds = np.flatnonzero(is_word_start)
    return _dictionary_encode(
        as_binaries(data, bounds), np.searchsorted(bounds, offsets)
    )


def _dictionary_encode(words: pa.Array, offsets: np.ndarray) -> Words:
    encoded = words.dictionary_encode()
    return Words(encoded.indices.to_numpy(), offsets, encoded.dictionary)
