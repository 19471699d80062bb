"""Byte-level BPE encoding and decoding for a corpus.

Spark computes word counts over the whole corpus, and the merges are replayed once for the most frequent words
(:mod:`txguard.llm.kernels.merge_replay`). That bounded lookup table is then broadcast to every task, which replays
the merges for the rare words in each batch. Texts are never shuffled.
"""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txguard.functions.scalars import columns
from txguard.llm.frames import (
    Batches,
    Columns,
    BroadcastModel,
    select_id_and_text,
    map_batches,
    map_texts,
    most_frequent,
)
from txguard.llm.kernels.arrays import (
    BATCH_BYTES,
    as_binaries,
    flatten_bytes,
    flatten_lists,
    text_batches,
)
from txguard.llm.kernels.encoders import WordwiseEncoder
from txguard.llm.kernels.merge_replay import ReplayEncoder
from txguard.llm.kernels.words import split_words_with_whitespace
from txguard.storage.scratch import materialize, scratch_scope

# Standard byte-level BPE pre-tokenization: contractions, letters, digits, other characters, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_SHARED_WORD_BYTES = 48


def read_ranks(path: str | os.PathLike) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has a Base64-encoded token and its rank on each line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ByteBpe:
    """A byte-level BPE tokenizer with no special tokens. Its ranked vocabulary must include all 256 single bytes."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = BroadcastModel(
            spark,
            pa.array(
                map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
            ),
        )
        self._replay = ReplayEncoder(ranks, SPLIT_PATTERN)

    def encode(
        self,
        docs_df: DataFrame,
        with_decoded: bool = False,
        max_shared_words: int = 1 << 19,
    ) -> DataFrame:
        """Tokenize each document, returning ``doc_id`` and token ``ids``. Null or empty text yields an empty array.

        ``with_decoded`` adds a ``decoded`` bytes column, computed in the same pass, for round-trip validation.
        ``max_shared_words`` caps the broadcast table of frequent words; it does not affect the ids.
        """
        texts_df = select_id_and_text(docs_df)
        vocab = self._tokens
        word_lookup = self._frequent_words(texts_df, max_shared_words)
        encoder = BroadcastModel(
            docs_df.sparkSession, WordwiseEncoder(self._replay, word_lookup)
        )

        def encode_texts(batch: pa.Array) -> Columns:
            ids = encoder.value(batch)
            return (ids, _decode(ids, vocab.value)) if with_decoded else (ids,)

        return map_texts(
            texts_df,
            encode_texts,
            "ids array<int>, decoded binary" if with_decoded else "ids array<int>",
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``ids``, returning ``doc_id`` and ``decoded``. A null array yields empty bytes; unknown ids raise."""
        vocab = self._tokens

        def decode_ids(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                yield batch["doc_id"], _decode(batch["ids"], vocab.value)

        ids_df = encoded_df.selectExpr(
            "CAST(doc_id AS bigint)",
            "coalesce(CAST(ids AS array<int>), array()) AS ids",
        )
        return map_batches(ids_df, decode_ids, "doc_id bigint, decoded binary")

    def _frequent_words(self, texts_df: DataFrame, max_words: int) -> pa.Table:
        """Return the most frequent words of at most ``_MAX_SHARED_WORD_BYTES`` bytes, with their token ids."""
        encoder = BroadcastModel(texts_df.sparkSession, self._replay)

        def count_words(batches: Batches) -> Iterator[Columns]:
            for batch in text_batches(batches, 4 * BATCH_BYTES):
                words = split_words_with_whitespace(batch["text"])
                yield words.spellings, words.counts()

        def encode_words(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                yield batch["word"], encoder.value(batch["word"])

        partial_counts_df = map_batches(
            texts_df.select("text"), count_words, "word binary, n bigint"
        )
        short_words_df = partial_counts_df.filter(
            f"length(word) <= {_MAX_SHARED_WORD_BYTES}"
        )
        with scratch_scope():
            counts_df = materialize(
                short_words_df.groupBy("word").agg(*columns({"n": "sum(n)"})),
                "word-counts",
            )
            frequent_words_df = most_frequent(counts_df, max_words).select("word")
            return map_batches(
                frequent_words_df, encode_words, "word binary, ids array<int>"
            ).toArrow()


def _decode(ids: pa.ListArray, vocab: pa.BinaryArray) -> pa.BinaryArray:
    flat_ids, offsets = flatten_lists(ids)
    tokens = vocab.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocab)))
    )
    if tokens.null_count:
        raise ValueError(
            f"id {flat_ids[np.argmax(tokens.is_null())]} is not in the vocabulary"
        )
    data, token_offsets = flatten_bytes(tokens)
    return as_binaries(data, token_offsets[offsets])
