"""Shard file format for token ids: fixed-width bit-packed blocks followed by an index.

All numbers are little-endian. A shard contains, in order:

* the blocks: ``block_ids`` ids each (fewer in the last), ``bits`` bits per id, least significant bit first;
* the byte offset of each block, plus the end offset of the last (int64);
* the document ids (int64), of which the first ``n_null_ids`` represent null;
* the token offset of each document, plus the end offset of the last (int64);
* the trailer: ``n_blocks``, ``n_docs``, ``n_null_ids``, ``block_ids`` and ``bits`` (int64), and the signature.
"""

import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa

from txguard.llm.kernels.arrays import lengths_to_offsets

_SIGNATURE = b"TOKBITS1"
_TRAILER = "<5q8s"
_TRAILER_SIZE = struct.calcsize(_TRAILER)
_LANES = 64


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids. Every 64 ids fill exactly ``bits`` machine words, so each lane is shifted as one array."""
    lanes = np.pad(ids.astype(np.uint64), (0, -len(ids) % _LANES)).reshape(-1, _LANES)
    words = np.zeros((len(lanes), bits), "<u8")
    for lane in range(_LANES):
        word, shift = divmod(lane * bits, 64)
        words[:, word] |= lanes[:, lane] << shift
        if shift + bits > 64:
            words[:, word + 1] |= lanes[:, lane] >> (64 - shift)
    return words.tobytes()[: -(-len(ids) * bits // 8)]


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    words = np.frombuffer(data + bytes(-len(data) % (8 * bits)), "<u8").reshape(
        -1, bits
    )
    lanes = np.empty((len(words), _LANES), "<u4")
    for lane in range(_LANES):
        word, shift = divmod(lane * bits, 64)
        values = words[:, word] >> shift
        if shift + bits > 64:
            values |= words[:, word + 1] << (64 - shift)
        lanes[:, lane] = values & ((1 << bits) - 1)
    return lanes.ravel()[:count]


class ShardWriter:
    """Streams documents into one shard. Input must be sorted by document id, ascending with nulls first."""

    def __init__(self, sink: pa.NativeFile, bits: int, block_ids: int):
        self._sink = sink
        self._bits = bits
        self._block_ids = block_ids
        self._block_offsets = [0]
        self._waiting = np.empty(0, np.uint32)
        self._doc_ids: list[pa.Array] = []
        self._lengths: list[np.ndarray] = []
        self.n_ids = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._doc_ids.append(
            pa.concat_arrays([doc_ids])
        )  # Copy so the source batch and its texts can be freed.
        self._lengths.append(np.diff(offsets))
        self.n_ids += len(token_ids)
        self._waiting = np.append(self._waiting, token_ids)
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> pa.Array:
        """Flush buffered tokens, write the index and trailer, and return the shard's document ids."""
        if len(self._waiting):
            self._write_block()
        doc_ids = pa.concat_arrays(self._doc_ids)
        for section in (
            self._block_offsets,
            doc_ids.fill_null(0),
            lengths_to_offsets(np.concatenate(self._lengths)),
        ):
            self._sink.write(np.asarray(section, "<i8").tobytes())
        counts = len(self._block_offsets) - 1, len(doc_ids), doc_ids.null_count
        self._sink.write(
            struct.pack(_TRAILER, *counts, self._block_ids, self._bits, _SIGNATURE)
        )
        return doc_ids

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_ids])
        self._block_offsets.append(
            self._block_offsets[-1] + self._sink.write(pack_bits(block, self._bits))
        )


class Shard:
    """Random-access shard reader. Document ``doc_ids[i]`` spans tokens ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, source: pa.NativeFile):
        trailer_offset = source.size() - _TRAILER_SIZE
        trailer = (
            source.read_at(_TRAILER_SIZE, trailer_offset)
            if trailer_offset >= 0
            else b""
        )
        if not trailer.endswith(_SIGNATURE):
            raise ValueError("not a complete token shard")
        n_blocks, n_docs, n_null_ids, self._block_ids, self.bits, _ = struct.unpack(
            _TRAILER, trailer
        )
        index_size = 8 * (n_blocks + 2 * n_docs + 2)
        index = np.frombuffer(
            source.read_at(index_size, trailer_offset - index_size), "<i8"
        )
        self._block_offsets, doc_ids, self.offsets = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_docs]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids)
        self._source = source

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, clamped to this shard. Only overlapping blocks are read."""
        start = max(start, 0)
        stop = min(stop, int(self.offsets[-1]))
        first_block, n_skipped = divmod(start, self._block_ids)
        bounds = self._block_offsets[
            first_block : -(-stop // self._block_ids) + 1
        ].tolist()
        blocks = [
            unpack_bits(
                self._source.read_at(block_end - block_start, block_start),
                self.bits,
                self._block_ids,
            )
            for block_start, block_end in pairwise(bounds)
        ]
        return np.concatenate([np.empty(0, "<u4"), *blocks])[
            n_skipped : n_skipped + max(stop - start, 0)
        ]
