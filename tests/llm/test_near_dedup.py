import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    components,
    create_corpus_df,
    sort_nulls_first,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from txguard.llm import near_dedup
from txguard.llm.kernels.parity import JaccardSimilarity
from txguard.llm.near_dedup import drop_near_duplicates, near_duplicates
from txguard.llm.queries import load_reference_sql, near_duplicate_groups


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_duplicates(
    rows, similarity: JaccardSimilarity = JaccardSimilarity()
) -> list[tuple]:
    shingled_docs = [
        (doc_id, shingles(text, similarity.width)) for doc_id, text in rows
    ]
    docs_with_id = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingled_docs
        if doc_id is not None
    ]
    edges = (
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(docs_with_id, 2)
        if a and 100 * len(a & b) >= similarity.percent * (len(a) + len(b) - len(a & b))
    )
    component_ids = components(dict(docs_with_id), edges)
    return sort_nulls_first(
        (doc_id, len(shingle_set), component_ids.get(doc_id))
        for doc_id, shingle_set in shingled_docs
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [f"edit{rng.randrange(40)}"]
    return " ".join(words)


def generate_near_duplicates() -> list[tuple[int, str]]:
    """Generate copies around the threshold, a chain across size bands, a dense cluster, and texts with a shared prefix."""
    rng = random.Random(4)
    chain_words = generate_text(400, 50).split()
    sizes = [12, 36, 68, 133, 260] * 12
    texts = [
        apply_random_edits(
            generate_text(size, size), rng.randrange(size // 25 + 2), rng
        )
        for size in sizes
    ]
    texts += [
        " ".join(chain_words[: int(20 * 1.17**step)])
        for step in range(19)
        if step != 12
    ]
    texts += [
        apply_random_edits(generate_text(90, 51), rng.randrange(4), rng)
        for _ in range(120)
    ]
    texts += [
        f"{generate_text(60, 52)} {generate_text(rng.randrange(40), 100 + i)}"
        for i in range(90)
    ]
    texts += [
        "one two",
        "ONE\x0btwo ",
        "one two one",
        "Éa b",
        "éa b",
        "a a a a a",
        "a a a a a a a",
        "a\xa0b",
        "a b",
    ]
    return list(zip(rng.sample(range(10, 2000), len(texts)), texts))


@given(
    st.integers(1, 300),
    st.integers(0, 60),
    st.integers(0, 60),
    st.sampled_from([30, 80, 95, 100]),
)
@settings(deadline=None, max_examples=400, database=None)
def test_similar_sets_share_more_blocking_keys_than_spare_key_count(
    n_common, n_left_only, n_right_only, percent
):
    similarity = JaccardSimilarity(percent, width=1)
    texts = [
        " ".join(map(str, numbers))
        for numbers in (range(-n_left_only, n_common), range(n_common + n_right_only))
    ]
    keys, row_indices = map(
        np.concatenate,
        zip(*similarity.keys(similarity.sketches(similarity.words(pa.array(texts))))),
    )
    band = (n_common + max(n_left_only, n_right_only) - 1).bit_length()
    shared_keys = np.intersect1d(keys[row_indices == 0], keys[row_indices == 1])
    if 100 * n_common >= percent * (n_common + n_left_only + n_right_only):
        assert np.count_nonzero(shared_keys & 63 == band) > similarity.spare_keys(band)


def test_components_match_brute_force_on_edge_case_and_borderline_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *generate_near_duplicates(),
        (9, generate_text(30_000, 3) + " more"),
        (6, generate_text(30, 1)),
    ]
    result = near_duplicates(with_conflicting_columns(create_corpus_df(spark, rows)))
    assert sort_nulls_first(result.collect()) == brute_force_duplicates(rows)


def test_components_match_brute_force_with_small_blocks_and_custom_similarity(
    spark, no_broadcasts
):
    similarity = JaccardSimilarity(percent=85, width=3)
    result = near_duplicates(
        create_corpus_df(spark, generate_near_duplicates()).repartition(5),
        similarity,
        block_bytes=8000,
    )
    assert sort_nulls_first(result.collect()) == brute_force_duplicates(
        generate_near_duplicates(), similarity
    )


def test_dense_cluster_avoids_pairwise_block_comparisons(spark, monkeypatch):
    def materialize_spy(df, label):
        materialized = original_materialize(df, label)
        route_counts.append(materialized.count() if label == "routes" else 0)
        return materialized

    route_counts = []
    original_materialize = near_dedup.materialize
    monkeypatch.setattr(near_dedup, "materialize", materialize_spy)
    rows = [(doc_id, f"{generate_text(100, 1)} copy{doc_id}") for doc_id in range(1000)]
    result = near_duplicates(create_corpus_df(spark, rows), block_bytes=20_000)
    assert {row.component_id for row in result.collect()} == {0}
    assert len(rows) < sum(route_counts) < 4 * len(rows)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        create_corpus_df(
            spark, [*EDGE_CASE_ROWS, (7, generate_text(40, 2).upper() + " more")]
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sort_nulls_first(
        deduplicated.select("doc_id", "text").collect()
    ) == sort_nulls_first(set(EDGE_CASE_ROWS))


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(create_corpus_df(spark, [])).isEmpty()


def test_near_duplicate_groups(spark, data_dir, definitions):
    expected = (
        definitions(data_dir)
        .connection.sql(load_reference_sql("near_duplicate_groups"))
        .to_arrow_table()
    )
    assert_same_rows(near_duplicate_groups(spark, data_dir), expected)
