"""Vectorized byte-pair encoding (BPE) that replays merges in rank order across many words.

All words are stored in one doubly linked list of tokens. An inverted index maps each pair, keyed by the rank
of its merged token, to the positions where it occurs. Each merge is applied to all its positions in one step,
and only the adjacent pairs are reindexed.
"""

import heapq
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from txguard.llm.kernels.arrays import (
    as_lists,
    byte_strings,
    decode_utf8,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    parent_indices,
    find_runs,
)

_SENTINEL = (1 << 31) - 1


class MergeTable:
    """Lookup table from token pairs to their merged token, built from the BPE ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, self._merged = np.array(
            [*sorted(merges), (_SENTINEL, _SENTINEL, _SENTINEL)]
        ).T.copy()
        self._pairs = left << 32 | right
        self.parts_of_earlier = {
            *left[left > self._merged].tolist(),
            *right[right > self._merged].tolist(),
        }

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _SENTINEL)


class _MergeReplay:
    def __init__(self, table: MergeTable, data: np.ndarray, offsets: np.ndarray):
        self._table = table
        self._tokens = np.insert(
            table.byte_ids[data], offsets, _SENTINEL
        )  # Sentinels mark the word boundaries.
        self._gaps = offsets + np.arange(len(offsets))
        self._words = parent_indices(self._gaps)
        self._before, self._after = (
            np.arange(len(self._tokens)) - 1,
            np.arange(len(self._tokens)) + 1,
        )
        self._pair_ranks = np.full(len(self._tokens), _SENTINEL)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._agenda: list[int] = []
        self._index(np.arange(len(self._tokens) - 1))

    def run(self) -> pa.ListArray:
        while self._agenda:
            rank = heapq.heappop(self._agenda)
            positions = np.concatenate(self._positions.pop(rank))
            positions = positions[self._pair_ranks[positions] == rank]
            if len(positions):
                self._merge(
                    (
                        positions
                        if len(positions) == 1
                        else self._due(np.sort(positions), rank)
                    ),
                    rank,
                )
        remaining = np.flatnonzero(self._tokens != _SENTINEL)
        return as_lists(
            self._tokens[remaining].astype(np.int32), remaining.searchsorted(self._gaps)
        )

    def _index(self, positions: np.ndarray) -> None:
        """Look up the pairs starting at ``positions`` and add the mergeable ones to the inverted index."""
        ranks = self._pair_ranks[positions] = self._table.merged(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        starts = (
            [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
            if len(positions)
            else []
        )
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank != _SENTINEL:
                if rank not in self._positions:
                    heapq.heappush(self._agenda, rank)
                self._positions.setdefault(rank, []).append(positions[start:stop])

    def _due(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Return the positions to merge in this step, preserving leftmost-first order within each word."""
        first_in_word = np.append(
            True, self._words[positions[1:]] != self._words[positions[:-1]]
        )
        if first_in_word.all():
            return positions
        if rank in self._table.parts_of_earlier and self._enables_earlier_merge(
            positions, rank
        ):
            self._index(positions[~first_in_word])
            return positions[first_in_word]
        # Occurrences overlap in a run such as "aaaa", so only every other one is merged.
        starts, lengths = find_runs(
            np.append(0, np.cumsum(self._after[positions[:-1]] != positions[1:]))
        )
        return positions[
            (np.arange(len(positions)) - np.repeat(starts, lengths)) % 2 == 0
        ]

    def _enables_earlier_merge(self, positions: np.ndarray, rank: int) -> bool:
        new_tokens = np.full(len(positions), rank)
        left = np.concatenate(
            [self._tokens[self._before[positions]], new_tokens, new_tokens]
        )
        right = np.concatenate(
            [new_tokens, new_tokens, self._tokens[self._after[self._after[positions]]]]
        )
        return self._table.merged(left, right).min() < rank

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        removed = self._after[positions]
        self._tokens[positions] = rank
        self._tokens[removed] = self._pair_ranks[removed] = _SENTINEL
        next_positions = self._after[positions] = self._after[removed]
        self._before[next_positions] = positions
        prev_positions = self._before[positions]
        prev_is_merged = np.append(False, prev_positions[1:] == positions[:-1])
        self._index(np.append(prev_positions[~prev_is_merged], positions))


class ReplayEncoder:
    """Pre-tokenizes strings with a regex and encodes all distinct pieces in a single merge replay."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._table = MergeTable(ranks)
        self._pattern = regex.compile(pattern)

    def __call__(self, strings: pa.Array) -> pa.ListArray:
        matches = list(map(self._pattern.findall, decode_utf8(strings)))
        pieces = pa.array(chain.from_iterable(matches), pa.string()).dictionary_encode()
        ids, offsets = flatten_lists(
            self._encode_pieces(pieces.dictionary).take(pieces.indices)
        )
        return as_lists(ids, offsets[lengths_to_offsets(list(map(len, matches)))])

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece. In-vocabulary pieces map to a single token, even if no merge sequence produces it."""
        token_ids = np.array(
            [self._table.ranks.get(piece, -1) for piece in byte_strings(pieces)],
            np.int32,
        )
        in_vocab = np.flatnonzero(token_ids >= 0)
        out_of_vocab = np.flatnonzero(token_ids < 0)
        replayed = _MergeReplay(
            self._table, *flatten_bytes(pieces.take(out_of_vocab))
        ).run()
        encoded = pa.concat_arrays(
            [as_lists(token_ids[in_vocab], np.arange(len(in_vocab) + 1)), replayed]
        )
        return encoded.take(np.argsort(np.append(in_vocab, out_of_vocab)))
