import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import components, sort_nulls_first, with_conflicting_columns
from tests.support import create_df
from txguard.llm import embedding_dedup
from txguard.llm.embedding_dedup import measure_recall, near_duplicate_vectors
from txguard.llm.kernels.pivots import (
    RetrievalSettings,
    hyperplane_signatures,
    normalize_rows,
)
from txguard.llm.queries import embedding_duplicate_groups


def create_embeddings_df(spark, rows):
    records = ({"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows)
    return create_df(spark, records, "vec_id bigint, embedding array<double>")


def generate_vectors_at_cosine(
    vectors: np.ndarray, cosines, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, generate a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    cosines = np.reshape(cosines, (-1, 1))
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_duplicates(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    component_ids = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (row, adjacency[row].sum() - 1, component_ids[row], component_ids[row] == row)
        for row in range(len(vectors))
    ]


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(1)
    originals = normalize_rows(rng.standard_normal((1500, 64)))
    vectors = np.vstack(
        [
            originals,
            7
            * generate_vectors_at_cosine(
                originals, [0.900001] * 1000 + [0.899999] * 500, rng
            ),
        ]
    )
    embeddings = create_embeddings_df(spark, enumerate(vectors.tolist()))
    result = near_duplicate_vectors(embeddings)
    n_links = np.array([row.n_links for row in sorted(result.collect())])
    true_links = np.array([row[1] for row in brute_force_duplicates(vectors)])
    assert (n_links <= true_links).all() and n_links.sum() >= 0.97 * true_links.sum()

    strict_result = near_duplicate_vectors(embeddings, RetrievalSettings(min_shared=16))
    expected_recall = (
        sum(row.n_links for row in strict_result.filter("vec_id % 3 = 0").collect())
        / true_links[::3].sum()
    )
    assert (
        measure_recall(embeddings, strict_result, every=3, block_rows=700)
        == expected_recall
        < 0.9
    )


@pytest.mark.parametrize(
    "block_rows", [1024, 50, 8], ids=["whole_lists", "tiles", "lists_per_pair"]
)
def test_dense_cluster_and_chain_match_brute_force_across_block_sizes(
    spark, block_rows, no_broadcasts
):
    rng = np.random.default_rng(2)
    background = normalize_rows(rng.standard_normal((800, 32)))
    cluster = generate_vectors_at_cosine(
        background[[0] * 100], rng.uniform(0.97, 1, 100), rng
    )
    chain = [
        math.cos(step / 4) * np.eye(32)[0] + math.sin(step / 4) * np.eye(32)[1]
        for step in range(12)
    ]
    vectors = rng.permutation(
        np.vstack([background, cluster, cluster[[0] * 400], chain])
    )
    result = near_duplicate_vectors(
        create_embeddings_df(spark, enumerate(vectors.tolist())), block_rows=block_rows
    )
    assert sorted(result.collect()) == brute_force_duplicates(vectors)


@pytest.mark.parametrize("dimension", [2, 64, 384])
def test_hyperplane_filter_keeps_pairs_at_threshold_and_prunes_distant_pairs(dimension):
    rng = np.random.default_rng(3)
    pairs = np.arange(20_000).reshape(2, -1)
    originals = normalize_rows(rng.standard_normal((10_000, dimension)))
    close_signatures, distant_signatures = (
        hyperplane_signatures(
            np.vstack([originals, generate_vectors_at_cosine(originals, cosine, rng)])
        )
        for cosine in (0.9, 0.3)
    )
    assert RetrievalSettings().plausible(pairs, close_signatures).shape == pairs.shape
    assert RetrievalSettings().plausible(pairs, distant_signatures).shape[1] < 10


def test_vectors_are_shuffled_only_to_tiles_of_their_candidate_pairs(
    spark, monkeypatch
):
    def materialize_spy(df, label):
        materialized = original_materialize(df, label)
        row_counts[label] = materialized.count()
        return materialized

    row_counts = {}
    original_materialize = embedding_dedup.materialize
    rng = np.random.default_rng(4)
    monkeypatch.setattr(embedding_dedup, "materialize", materialize_spy)
    originals = normalize_rows(rng.standard_normal((2000, 128)))
    vectors = np.vstack(
        [originals, generate_vectors_at_cosine(originals[:100], 0.98, rng)]
    )
    result = near_duplicate_vectors(
        create_embeddings_df(spark, enumerate(vectors.tolist()))
    )
    assert sorted(result.collect()) == brute_force_duplicates(vectors)
    assert 200 <= row_counts["places"] < 220


def test_different_vectors_may_share_an_id(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 0.1]),
        (2, [0.1, 1.0]),
        (3, [0.0, 1.0]),
        (4, [-1.0, 0.0]),
    ]
    result = near_duplicate_vectors(create_embeddings_df(spark, rows))
    assert sorted(result.collect()) == [
        (1, 1, 1, True),
        *[(2, 2, 1, False)] * 2,
        (3, 1, 1, False),
        (4, 0, 4, True),
    ]


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 10),
        (None, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (4, [1e300, 1e300]),
    ]
    rows += [
        (5, [1e-320, 1e-320]),
        (6, [-1.0, -1.0]),
        (7, [1.0, 1.0, 0.0]),
        (8, [1.0, 1.0, 0.1]),
    ]
    assert sort_nulls_first(
        near_duplicate_vectors(
            with_conflicting_columns(create_embeddings_df(spark, rows))
        ).collect()
    ) == [
        (None, 0, None, True),
        *[(3, 3, 3, True)] * 2,
        (4, 3, 3, False),
        (5, 3, 3, False),
        (6, 0, 6, True),
        (7, 1, 7, True),
        (8, 1, 7, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(10, 22)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(create_embeddings_df(spark, [])).isEmpty()


def test_embedding_duplicate_groups(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    expected = brute_force_duplicates(np.array(table["embedding"].to_pylist()))
    assert sorted(embedding_duplicate_groups(spark, data_dir).collect()) == expected
