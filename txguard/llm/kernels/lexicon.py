"""Word classes and within-class word probabilities.

The few most frequent words each get a dedicated class. All other words, including out-of-vocabulary ones, are
classified by form: initial capitalization, trailing punctuation, and a hash of the first two bytes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from txguard.llm.kernels.arrays import flatten_bytes, mix64
from txguard.llm.kernels.window_network import PADDING_ID
from txguard.llm.kernels.words import Words

N_DEDICATED_CLASSES = 32
N_WORD_FORMS = 2 * 3 * 12
SMOOTHING = 0.5
"""Pseudocount added to every word, and to one extra entry per form that represents all unseen words."""


def word_form_ids(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    first_byte = data[offsets[:-1]].astype(np.int64)
    last_byte = data[offsets[1:] - 1]
    second_byte = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
    is_capitalized = (first_byte >= ord("A")) & (first_byte <= ord("Z"))
    punct_class = np.isin(last_byte, list(b".!?")) + 2 * np.isin(
        last_byte, list(b",;:")
    )
    return (is_capitalized * 3 + punct_class) * 12 + (
        mix64((first_byte | 32) << 8 | second_byte | 32) % 12
    ).view(np.int64)


class LexiconEntries(NamedTuple):
    """Lookup results per distinct word in a batch. For ``rare`` words, ``within_class`` omits the word's own log count."""

    hashes: np.ndarray
    inputs: np.ndarray
    classes: np.ndarray
    within_class: np.ndarray
    rare: np.ndarray


class Lexicon:
    """Counts of a corpus's frequent words, plus per-form totals over all of its words."""

    def __init__(
        self, frequent_words: pa.Table, form_totals: pa.Table, n_embedded: int
    ):
        """``frequent_words`` has columns ``word``, ``form`` and ``n``; ``form_totals`` has ``form``, ``n`` and ``n_words``."""
        ranked = frequent_words.sort_by([("n", "descending"), ("word", "ascending")])
        hashes = ranked["word"].to_numpy()
        ranked_forms = ranked["form"].to_numpy()
        masses = ranked["n"].to_numpy() + SMOOTHING
        self._ranks = hashes.argsort()
        self._hashes = hashes[self._ranks]
        self._log_masses = np.append(np.log(masses), 0)
        self._n_embedded = min(n_embedded, len(hashes))

        top_masses = masses[:N_DEDICATED_CLASSES]
        form_masses = np.full(N_WORD_FORMS, SMOOTHING)
        form_ids, n, n_words = (
            form_totals[name].to_numpy() for name in ("form", "n", "n_words")
        )
        form_masses[form_ids] += n + SMOOTHING * n_words
        self.class_masses = np.append(
            form_masses
            - np.bincount(ranked_forms[: len(top_masses)], top_masses, N_WORD_FORMS),
            top_masses,
        )
        self.n_inputs = PADDING_ID + 1 + N_WORD_FORMS + self._n_embedded

    def entries(self, words: Words) -> LexiconEntries:
        hashes = words.hashes().view(np.int64)
        form_ids = word_form_ids(words.spellings)
        order = hashes.argsort()
        positions = np.empty(len(hashes), np.int64)
        positions[order] = self._hashes.searchsorted(
            hashes[order]
        )  # Search in sorted order for CPU cache locality.
        in_vocab = positions < len(self._hashes)
        in_vocab[in_vocab] = self._hashes[positions[in_vocab]] == hashes[in_vocab]
        ranks = np.full(len(hashes), len(self._hashes))
        ranks[in_vocab] = self._ranks[positions[in_vocab]]

        input_ids = (
            PADDING_ID
            + 1
            + np.where(ranks < self._n_embedded, N_WORD_FORMS + ranks, form_ids)
        )
        classes = np.where(
            in_vocab & (ranks < N_DEDICATED_CLASSES), N_WORD_FORMS + ranks, form_ids
        )
        return LexiconEntries(
            hashes,
            input_ids,
            classes,
            self._log_masses[ranks] - np.log(self.class_masses)[classes],
            ~in_vocab,
        )
