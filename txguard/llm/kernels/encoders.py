"""Encoders that convert text to token ids by tokenizing each distinct word separately."""

from collections.abc import Callable
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from txguard.llm.kernels.arrays import (
    as_lists,
    decode_utf8,
    flatten_lists,
    lengths_to_offsets,
)
from txguard.llm.kernels.words import split_words_with_whitespace

Encoder = Callable[[pa.Array], pa.ListArray]

_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})
_CACHE_BYTES = 40 << 20
_STRINGS_PER_CALL = 512

# Covers every kind of word boundary.
_PROBE_TEXT = " One of the words,  two.\n\nIt's 3 000\xa0 é \u0301x;\r\n\t- in the end:\nso ? e.g.,x \n"


class LibraryEncoder:
    """Encodes each string independently with the ``tokenizers`` library. Special tokens are neither added nor parsed."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    def is_wordwise(self) -> bool:
        """Check on a probe text whether the pre-tokenizer splits wherever :func:`split_words_with_whitespace` does."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [token for token, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        words = split_words_with_whitespace(pa.array([_PROBE_TEXT]))
        per_word_tokens = (
            token
            for word in decode_utf8(words.spellings.take(words.codes))
            for token in pre_tokenize(word)
        )
        return pre_tokenizer is not None and list(per_word_tokens) == pre_tokenize(
            _PROBE_TEXT
        )

    def __call__(self, strings: pa.Array) -> pa.ListArray:
        ids, lengths = [], []
        for batch in batched(decode_utf8(strings), _STRINGS_PER_CALL):
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return as_lists(np.array(ids, np.int32), lengths_to_offsets(lengths))


class WordwiseEncoder:
    """Encodes texts word by word, calling the underlying encoder only on cache misses.

    The result is exact for any tokenizer whose tokens never cross a :func:`split_words_with_whitespace` boundary.
    Words are cached until the cache is full; by then it holds the frequent ones, and the rest are encoded once per batch.
    """

    def __init__(self, encode_words: Encoder, initial_cache: pa.Table | None = None):
        self._encode_words = encode_words
        self._cache = (
            initial_cache.cast(_CACHE_SCHEMA)
            if initial_cache
            else _CACHE_SCHEMA.empty_table()
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = split_words_with_whitespace(texts)
        ids, word_offsets = flatten_lists(
            self._look_up(words.spellings).take(words.codes)
        )
        return as_lists(ids, word_offsets[words.offsets])

    def _look_up(self, unique_words: pa.Array) -> pa.ListArray:
        match_indices = pc.index_in(self._cache["word"], value_set=unique_words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(unique_words)), hit_indices)
        new_words = unique_words.take(miss_indices)
        new_entries = pa.table(
            [new_words, self._encode_words(new_words)], schema=_CACHE_SCHEMA
        )
        ids = pa.concat_arrays(
            [
                *self._cache["ids"].filter(match_indices.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )
        if self._cache.nbytes < _CACHE_BYTES:
            self._cache = pa.concat_tables([self._cache, new_entries])
        return ids.take(np.argsort(np.append(hit_indices, miss_indices)))
