import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, index_by_key
from txguard.llm.kernels.ngrams import N_FEATURES, Indicators, extract_binary_features
from txguard.llm.kernels.support_vectors import (
    count_features_by_class,
    fit_linear_svm,
    fit_sigmoid,
    log_count_ratios,
    logistic,
)
from txguard.llm.quality import fit_quality_classifier
from txguard.llm.queries import quality_scores


def generate_low_quality_text(seed: int) -> str:
    """Generate deliberately low-quality text: all caps, symbol-heavy, or a single repeated word."""
    words = generate_text(60, seed).split()
    return ["!! ".join(words).upper(), "### ".join(words), f"word{seed} " * 60][
        seed % 3
    ]


def create_training_df(spark, rows):
    return create_df(
        spark,
        ({"text": text, "label": label} for text, label in rows),
        "text string, label int",
    )


def test_coordinate_descent_finds_maximum_margin():
    """For inputs (2, 0, 1) and (0, -1, 1), with the bias term last, the dual coefficients are 1/3 and 2/3."""
    features = Indicators(np.array([0, 1]), np.array([0, 1, 2]))
    ratios = np.zeros(N_FEATURES, np.float32)
    ratios[:2] = 2, -1
    model = fit_linear_svm(features, np.array([1, 0]), np.arange(2), ratios, cost=10)
    assert [*model.margins(features), model.bias] == pytest.approx(
        [1, -1, -1 / 3], abs=0.05
    )
    regularized_model = fit_linear_svm(
        features, np.array([1, 0]), np.arange(2), ratios, cost=0.1
    )
    assert regularized_model.margins(features) == pytest.approx([0.4, -0.1])


def test_log_count_ratios_favour_class_with_higher_feature_frequency():
    features = Indicators(np.array([0, 2, 0, 2, 0, 2, 1, 2]), np.array([0, 2, 4, 6, 8]))
    ratios = log_count_ratios(count_features_by_class(features, np.array([1, 1, 1, 0])))
    assert ratios[0] > ratios[2] > ratios[1] and ratios[1] < 0 == ratios[3]


def test_features_are_independent_of_batch_position():
    batched = extract_binary_features(pa.array(["a a a a a", "", "a a b"]))
    single = extract_binary_features(pa.array(["a a b"]))
    assert batched.features[batched.offsets[2] :].tolist() == single.features.tolist()


def test_calibration_recovers_known_sigmoid_parameters():
    rng = np.random.default_rng(0)
    margins = rng.standard_normal(20_000)
    assert fit_sigmoid(
        margins, rng.random(20_000) < logistic(3 * margins - 1)
    ) == pytest.approx((3, -1), abs=0.1)


def test_classifier_generalizes_from_small_sample_and_scores_edge_cases(spark):
    rows = [
        *((generate_text(60, seed), 1) for seed in range(300)),
        *((generate_low_quality_text(seed), 0) for seed in range(90)),
    ]
    classifier = fit_quality_classifier(
        create_training_df(spark, [*rows, (None, 1), ("x", None), ("y", 7)]),
        sample_rows=150,
    )
    unseen_rows = [
        *((n, generate_text(n - 990, n)) for n in range(1000, 1050)),
        *((-n, generate_low_quality_text(n)) for n in range(900, 930)),
    ]
    docs_df = with_conflicting_columns(create_corpus_df(spark, unseen_rows))
    filtered_df = classifier.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == list(range(1000, 1050))

    edge_case_df = create_corpus_df(spark, EDGE_CASE_ROWS)
    scores = dict(edge_case_df.select("text", classifier.score(edge_case_df)).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[None] == scores[""] == scores[" \t\r\n"]
    )
    assert (
        scores[generate_text(30_000, 3)] > 0.5
        and classifier.keep_good(create_corpus_df(spark, [])).isEmpty()
    )


@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([1, 1, 1], 0.8)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    classifier = fit_quality_classifier(
        create_training_df(spark, (("some text", label) for label in labels))
    )
    docs_df = create_corpus_df(spark, [(1, "any"), (2, None)])
    assert [
        score for (score,) in docs_df.select(classifier.score(docs_df)).collect()
    ] == pytest.approx([share] * 2)


def test_quality_scores(spark, data_dir, sample_texts, tmp_path):
    scores_by_id = index_by_key(quality_scores(spark, data_dir), "doc_id")
    assert {key: row["held_out"] for key, row in scores_by_id.items()} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in sample_texts
    }
    assert all(
        row["predicted"] == (row["score"] >= 0.3) for row in scores_by_id.values()
    )
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    held_out = [row for row in labels if scores_by_id[row["doc_id"]]["held_out"]]
    assert (
        np.mean(
            [
                scores_by_id[row["doc_id"]]["predicted"] == row["quality"]
                for row in held_out
            ]
        )
        >= 0.93
    )

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert index_by_key(quality_scores(spark, str(tmp_path)), "doc_id") == scores_by_id
