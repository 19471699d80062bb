import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    reference_token_ids,
    sort_nulls_first,
    generate_text,
    unpack_token_ids,
    with_conflicting_columns,
)
from txguard.llm.kernels.encoders import LibraryEncoder, WordwiseEncoder
from txguard.llm.kernels.shards import Shard, pack_bits, unpack_bits
from txguard.llm.production import WORD_TOKENIZER
from txguard.llm.queries import stored_token_ids
from txguard.llm.token_files import TokenFiles
from txguard.llm.tokenization import DocumentTokenizer, get_tokenizer_path

EDGE_CASE_TEXT = st.text(
    st.sampled_from("ab Z9'.,s\n\t\r\x1c\x85\xa0à́ 　Σİ星😀"), max_size=30
)


@pytest.fixture(scope="module")
def tokenizer(spark) -> DocumentTokenizer:
    return DocumentTokenizer(spark, get_tokenizer_path(WORD_TOKENIZER), 1)


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
@pytest.mark.parametrize("count", [0, 1, 64, 1001])
def test_bit_packing_uses_exact_width_and_round_trips(bits, count):
    ids = np.random.default_rng(bits).integers(1 << bits, size=count)
    expected_int = sum(
        int(value) << (bits * position) for position, value in enumerate(ids)
    )
    packed = pack_bits(ids, bits)
    assert packed == expected_int.to_bytes(-(-count * bits // 8), "little")
    assert unpack_bits(packed, bits, count).tolist() == ids.tolist()


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_wordwise_encoding_matches_full_text_encoding(name):
    library_encoder = LibraryEncoder(
        get_tokenizer_path(name).read_text(encoding="utf-8")
    )
    wordwise_encoder = WordwiseEncoder(library_encoder)
    assert library_encoder.is_wordwise()

    @given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=4))
    @settings(deadline=None, max_examples=300, database=None)
    def assert_encodings_match(texts):
        expected = [
            library_encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert (
            wordwise_encoder(pa.array(["skipped", *texts])[1:]).to_pylist() == expected
        )

    assert_encodings_match()


def test_falls_back_to_full_text_encoding_when_tokens_span_spaces(spark, tmp_path):
    Tokenizer(BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(
        str(tmp_path / "tokenizer.json")
    )
    ids, offsets = DocumentTokenizer(spark, tmp_path / "tokenizer.json", 3).encode(
        pa.array(["a a", ""])
    )
    assert (ids.tolist(), offsets.tolist()) == ([2, 0, 3, 3], [0, 3, 4])


def test_edge_case_rows_round_trip_with_sequential_and_random_access(
    spark, tokenizer, tmp_path
):
    rows = [*EDGE_CASE_ROWS, *((100 - i, generate_text(i, i)) for i in range(60))]
    files = TokenFiles(spark, tmp_path / "a corpus")
    files.write(
        with_conflicting_columns(create_corpus_df(spark, rows)),
        tokenizer,
        shard_ids=300,
        block_ids=100,
    )

    stored_rows = sorted(files.read().collect(), key=lambda row: row.start)
    all_token_ids = list(
        chain.from_iterable(unpack_token_ids(row.ids) for row in stored_rows)
    )
    assert [(row.doc_id,) for row in stored_rows] == sort_nulls_first(
        (doc_id,) for doc_id, _ in rows
    )
    assert sort_nulls_first(
        (row.doc_id, all_token_ids[row.start : row.start + row.n_tokens])
        for row in stored_rows
    ) == sort_nulls_first(
        (doc_id, reference_token_ids(text, 1)) for doc_id, text in rows
    )
    assert files.manifest().count() > 8
    assert files.span(250, 9000).tolist() == all_token_ids[250:9000]
    assert files.document(70).tolist() == reference_token_ids(generate_text(30, 30), 1)
    with pytest.raises(KeyError):
        files.document(4)
    with pytest.raises(FileExistsError):
        files.write(create_corpus_df(spark, []), tokenizer)


def test_empty_corpus_writes_no_shards(spark, tokenizer, tmp_path):
    files = TokenFiles(spark, tmp_path).write(create_corpus_df(spark, []), tokenizer)
    assert (
        files.read().isEmpty()
        and not files.span(0, 5).size
        and not list(tmp_path.glob("*.tokens"))
    )


def test_bit_width_fits_max_id_and_truncated_shard_is_rejected(spark, tmp_path):
    large_id_tokenizer = DocumentTokenizer(
        spark, get_tokenizer_path(WORD_TOKENIZER), end_id=70_000
    )
    TokenFiles(spark, tmp_path).write(
        create_corpus_df(spark, [(1, "a b")]), large_id_tokenizer
    )
    (content,) = (path.read_bytes() for path in tmp_path.glob("*.tokens"))
    shard = Shard(pa.BufferReader(content))
    assert (shard.bits, shard.ids(0, 9).tolist()) == (
        17,
        reference_token_ids("a b", 70_000),
    )
    with pytest.raises(ValueError, match="not a complete"):
        Shard(pa.BufferReader(content[:-1]))


def test_stored_token_ids(spark, data_dir, sample_texts):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = reference_token_ids(text, 1)
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(stored_token_ids(spark, data_dir).collect()) == expected
