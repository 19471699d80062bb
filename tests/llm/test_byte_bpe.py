import hashlib
import random
import sys
import unicodedata
from itertools import product

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    sort_nulls_first,
    with_conflicting_columns,
)
from txguard.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, read_ranks
from txguard.llm.kernels.encoders import WordwiseEncoder
from txguard.llm.kernels.merge_replay import ReplayEncoder
from txguard.llm.production import BYTE_RANKS
from txguard.llm.queries import byte_bpe_round_trip
from txguard.llm.tokenization import get_tokenizer_path


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks(get_tokenizer_path(BYTE_RANKS))


def reference_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_replay_encoder_matches_tiktoken_on_edge_case_texts(ranks):
    encoder = WordwiseEncoder(ReplayEncoder(ranks, SPLIT_PATTERN))
    reference_encode = reference_encoder(ranks)
    fragments = [
        *"ae  Z9'.s\n\t\r\x1c\x1f\x85\xa0à́ 　星😀",
        "the",
        "'ll",
        "....",
        "aaaa",
        "00",
    ]

    @given(
        st.lists(
            st.lists(st.sampled_from(fragments), max_size=25).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    @settings(deadline=None, max_examples=300, database=None)
    def assert_matches_reference(texts):
        assert encoder(pa.array(texts)).to_pylist() == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()


def test_pre_tokenization_matches_tiktoken_across_unicode_categories(ranks):
    chars = (
        chr(code_point)
        for code_point in [*range(0x3100), *range(0x3100, sys.maxunicode, 37)]
    )
    texts = [
        f"a{c}'s  {c}1 {c} ."
        for c in chars
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    encoded = WordwiseEncoder(ReplayEncoder(ranks, SPLIT_PATTERN))(pa.array(texts))
    assert encoded.to_pylist() == list(map(reference_encoder(ranks), texts))


@pytest.mark.parametrize("seed", range(8))
def test_merge_can_enable_lower_rank_merge(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for length in (2, 3, 4)
        for letters in product(b"ab", repeat=length)
    ]
    vocabulary = [*(bytes([byte]) for byte in range(256)), *rng.sample(tokens, 18)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    texts = ["".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(300)]
    assert ReplayEncoder(ranks, SPLIT_PATTERN)(pa.array(texts)).to_pylist() == list(
        map(reference_encoder(ranks), texts)
    )


@pytest.mark.parametrize("max_shared_words", [0, 50])
def test_edge_case_rows_round_trip(spark, ranks, max_shared_words):
    bpe = ByteBpe(spark, ranks)
    reference_encode = reference_encoder(ranks)
    encoded = bpe.encode(
        with_conflicting_columns(create_corpus_df(spark, EDGE_CASE_ROWS)),
        max_shared_words=max_shared_words,
    )
    assert sort_nulls_first(encoded.collect()) == sort_nulls_first(
        (doc_id, reference_encode(text or "")) for doc_id, text in EDGE_CASE_ROWS
    )
    decoded = bpe.decode(encoded).collect()
    assert sort_nulls_first(decoded) == sort_nulls_first(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    )


def test_decode_handles_empty_and_null_input_and_rejects_unknown_ids(spark, ranks):
    bpe = ByteBpe(spark, ranks)
    assert bpe.decode(bpe.encode(create_corpus_df(spark, []))).isEmpty()
    assert bpe.decode(spark.sql("SELECT 1 AS doc_id, NULL AS ids")).collect() == [
        (1, b"")
    ]
    with pytest.raises(PythonException, match="id 99999 is not in the vocabulary"):
        bpe.decode(spark.sql("SELECT 1 AS doc_id, array(5, 99999) AS ids")).collect()


def test_byte_bpe_round_trip(spark, data_dir, ranks, sample_texts):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = dict(
        zip(sample_texts, map(reference_encoder(ranks), sample_texts.values()))
    )
    assert sorted(byte_bpe_round_trip(spark, data_dir).collect()) == sorted(
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(sample_texts[doc_id]),
        )
        for doc_id, ids in encoded.items()
    )
