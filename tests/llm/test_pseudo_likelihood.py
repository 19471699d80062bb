import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    sort_nulls_first,
    with_conflicting_columns,
)
from tests.support import index_by_key
from txguard.llm.kernels.window_network import (
    Architecture,
    WindowNetwork,
    compute_gradients,
)
from txguard.llm.kernels.words import split_words
from txguard.llm.pseudo_likelihood import fit_masked_model
from txguard.llm.queries import pseudo_likelihood_scores

# In these synthetic phrases, each word is determined by the previous or the next word.
PHRASES = [
    "the cat purrs",
    "a dog barks",
    "my cow moos",
    "one owl hoots",
    "this bee hums",
    "that hen clucks",
]


def generate_sentences(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice(PHRASES)} rare{rng.randrange(300)}" for _ in range(200)
    )


@pytest.fixture(scope="module")
def training(spark):
    return create_corpus_df(
        spark, ((seed, generate_sentences(seed)) for seed in range(400))
    ).repartition(2)


@pytest.fixture(scope="module")
def model(training):
    return fit_masked_model(training)


def test_gradients_match_finite_differences():
    architecture = Architecture(n_inputs=5, n_classes=4, width=3, hidden=6)
    rng = np.random.default_rng(0)
    weights = [rng.standard_normal(shape) for shape in architecture.shapes()]
    contexts = rng.integers(5, size=(7, 4))
    classes = rng.integers(4, size=7)

    def compute_loss() -> float:
        hidden = np.maximum(
            weights[0] @ weights[4][contexts].reshape(7, -1).T + weights[1], 0
        )
        logits = weights[2] @ hidden + weights[3]
        return (np.log(np.exp(logits).sum(axis=0)) - logits[classes, range(7)]).sum()

    numerical_grads, base_loss = [], compute_loss()
    for tensor in weights:
        for index in np.ndindex(tensor.shape):
            tensor[index] += 1e-7
            numerical_grads.append((compute_loss() - base_loss) / 1e-7)
            tensor[index] -= 1e-7
    dense_grads, context_grads = compute_gradients(weights, contexts, classes)
    embedding_grads = np.zeros((5, 3))
    np.add.at(embedding_grads, contexts, context_grads.reshape(7, 4, 3))
    assert np.append(dense_grads, embedding_grads) == pytest.approx(
        numerical_grads, abs=1e-4
    )


def test_context_excludes_target_word_and_other_documents():
    architecture = Architecture(n_inputs=5, n_classes=4)
    n_params = sum(map(math.prod, architecture.shapes()))
    network = WindowNetwork(
        architecture, np.random.default_rng(0).standard_normal(n_params) / 4
    )

    def predict_log_probs(inputs: list[int], class_id: int = 0) -> np.ndarray:
        return network.log_probabilities(
            np.array(inputs), np.full(7, class_id), np.array([0, 5, 5, 7])
        )

    changed = predict_log_probs([1, 1, 1, 1, 1, 1, 1]) != predict_log_probs(
        [1, 1, 1, 2, 1, 1, 1]
    )
    assert changed.tolist() == [False, True, True, False, True, False, False]
    assert sum(
        np.exp(predict_log_probs([1, 2, 3, 4, 1, 2, 3], class_id))
        for class_id in range(4)
    ) == pytest.approx([1] * 7, abs=1e-5)


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    words = generate_sentences(1000).split()
    shuffled = " ".join(random.Random(0).sample(words, len(words)))
    scores_by_id = index_by_key(
        model.score(
            create_corpus_df(spark, [(1, generate_sentences(1000)), (2, shuffled)])
        ),
        "doc_id",
    )
    # Only the rare word, drawn from 300 candidates, cannot be predicted from its context.
    assert scores_by_id[1]["pseudo_perplexity"] == pytest.approx(
        300 ** (1 / 4), rel=0.1
    )
    assert (
        scores_by_id[2]["pseudo_perplexity"] > 20 * scores_by_id[1]["pseudo_perplexity"]
    )


def test_within_class_probabilities_sum_to_one(model):
    vocabulary = " ".join([*PHRASES, *(f"rare{i}" for i in range(300))])
    entries = model.lexicon.entries(split_words(pa.array([vocabulary])))
    class_totals = np.bincount(entries.classes, np.exp(entries.within_class))
    assert class_totals[class_totals > 0] == pytest.approx(1, abs=1e-4)


def test_joined_and_broadcast_counts_produce_same_scores(spark, training):
    docs_df = create_corpus_df(spark, [(1, generate_sentences(1000) + " unseen")])
    scores = [
        fit_masked_model(training, n_embedded=18, max_shared_words=limit)
        .score(docs_df)
        .first()
        .log_likelihood
        for limit in (60, 1000)
    ]
    assert scores[0] == pytest.approx(scores[1], rel=1e-5)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = with_conflicting_columns(create_corpus_df(spark, EDGE_CASE_ROWS))
    empty_df = create_corpus_df(spark, [])
    untrained_model = fit_masked_model(empty_df)
    assert untrained_model.score(empty_df).isEmpty()
    for masked_model in (fit_masked_model(docs_df), untrained_model):
        scored_rows = masked_model.score(docs_df).collect()
        assert sort_nulls_first(row[:2] for row in scored_rows) == sort_nulls_first(
            (doc_id, len((text or "").encode().split()))
            for doc_id, text in EDGE_CASE_ROWS
        )
        for row in scored_rows:
            assert (
                row[2:] == (0, None)
                if row.n_tokens == 0
                else -math.inf < row.log_likelihood < 0
            )


def test_pseudo_likelihood_scores(spark, data_dir, sample_texts):
    scored_df = pseudo_likelihood_scores(spark, data_dir)
    assert dict(scored_df.select("doc_id", "n_tokens").collect()) == {
        doc_id: len(text.encode().split()) for doc_id, text in sample_texts.items()
    }
    labelled_df = scored_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    median_perplexity = dict(
        labelled_df.groupBy("quality").agg({"pseudo_perplexity": "median"}).collect()
    )
    assert median_perplexity[0] > median_perplexity[1]
