import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    reference_token_ids,
    sort_nulls_first,
    generate_text,
    unpack_token_ids,
    with_conflicting_columns,
)
from txguard.llm.kernels.cutting_stock import solve_cutting_stock
from txguard.llm.packing import assemble_sequences, split_into_chunks, pack_chunks
from txguard.llm.production import WORD_TOKENIZER
from txguard.llm.queries import packed_pieces
from txguard.llm.tokenization import DocumentTokenizer, get_tokenizer_path


@pytest.fixture(scope="module")
def tokenizer(spark) -> DocumentTokenizer:
    return DocumentTokenizer(spark, get_tokenizer_path(WORD_TOKENIZER), 2)


def validate_sequences(chunks, capacity: int) -> dict[int, list]:
    """Return each sequence's chunks in offset order, asserting that they are contiguous and fit within ``capacity``."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_chunks in sequences.values():
        *offsets, total = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert (
            offsets == [chunk.offset for chunk in sequence_chunks] and total <= capacity
        )
    return sequences


@given(st.dictionaries(st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**11)))
@settings(deadline=None, max_examples=200, database=None)
def test_packing_plan_meets_demand_exactly(demand):
    packed_counts = Counter()
    for pattern, n_bins in solve_cutting_stock(demand, 60):
        assert 0 < sum(size * count for size, count in pattern.items()) <= 60
        packed_counts.update({size: count * n_bins for size, count in pattern.items()})
    assert packed_counts == Counter(demand)


def test_column_generation_solves_first_fit_decreasing_worst_case():
    """First-fit decreasing needs 11,000 bins for this input (Johnson, 1973)."""
    plan = solve_cutting_stock({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100)
    assert sorted(plan, key=lambda entry: entry[1]) == [
        ({27: 2, 23: 2}, 3000),
        ({51: 1, 26: 1, 23: 1}, 6000),
    ]


def test_every_token_of_edge_case_rows_is_packed_exactly_once(
    spark, tokenizer, no_broadcasts
):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, generate_text(i if i % 3 else 7, 0)) for i in range(90)),
    ]
    chunks = split_into_chunks(
        with_conflicting_columns(create_corpus_df(spark, rows)), tokenizer, 250
    )
    packed = pack_chunks(
        chunks.selectExpr("*", "'mine' AS number", "'stale' AS offset"),
        250,
        max_sizes=100,
    )
    sequences = validate_sequences(packed.collect(), 250)

    actual_chunks = []
    for sequence in assemble_sequences(packed, 250, pad_id=9).collect():
        ids, sequence_chunks = (
            unpack_token_ids(sequence.ids),
            sequences[sequence.sequence_id],
        )
        assert ids[sequence.n_tokens :] == [9] * (
            0 if sequence.n_tokens.bit_count() == 1 else 250 - sequence.n_tokens
        )
        assert sequence.doc_ids == [chunk.doc_id for chunk in sequence_chunks] and {
            chunk.number for chunk in sequence_chunks
        } == {"mine"}
        actual_chunks += [
            (
                chunk.doc_id,
                chunk.start,
                chunk.doc_tokens,
                ids[chunk.offset : chunk.offset + chunk.length],
            )
            for chunk in sequence_chunks
        ]
    encoded = [(doc_id, reference_token_ids(text, 2)) for doc_id, text in rows]
    assert sort_nulls_first(actual_chunks) == sort_nulls_first(
        (doc_id, start, len(ids), ids[start : start + 250])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 250)
    )


def test_empty_input_returns_no_rows_and_oversized_chunks_raise(spark, tokenizer):
    assert pack_chunks(
        split_into_chunks(create_corpus_df(spark, []), tokenizer, 16), 16
    ).isEmpty()
    with pytest.raises(ValueError, match="length from 1 to 16"):
        pack_chunks(spark.sql("SELECT 1 AS doc_id, 0 AS start, 17 AS length"), 16)


def test_packed_pieces(spark, data_dir, sample_texts):
    chunks = packed_pieces(spark, data_dir).collect()
    encoded = {
        doc_id: np.array(reference_token_ids(text, 2), "<u4")
        for doc_id, text in sample_texts.items()
    }
    assert sorted(
        (chunk.doc_id, chunk.start, chunk.doc_tokens, chunk.ids_crc32)
        for chunk in chunks
    ) == sorted(
        (doc_id, start, len(ids), zlib.crc32(ids[start : start + 4096]))
        for doc_id, ids in encoded.items()
        for start in range(0, len(ids), 4096)
    )
    assert sum(map(len, encoded.values())) > 0.99 * 4096 * len(
        validate_sequences(chunks, 4096)
    )
