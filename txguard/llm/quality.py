"""Quality classifier: a linear SVM on binary n-gram features scaled by naive Bayes log-count ratios (NBSVM).

Feature counts are aggregated across the cluster over all labelled rows. The hinge-loss model is fitted on a
bounded sample of those rows. Scoring is map-only and uses broadcast weights, whose size is fixed by feature hashing.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from txguard.llm.frames import (
    TEXT,
    Batches,
    Columns,
    BroadcastModel,
    map_texts,
    sum_over_partitions,
    text_udf_column,
)
from txguard.llm.kernels.arrays import as_binaries, flatten_bytes, text_batches
from txguard.llm.kernels.ngrams import N_FEATURES, Indicators, extract_binary_features
from txguard.llm.kernels.support_vectors import (
    LinearModel,
    count_features_by_class,
    fit_calibrated,
)

KEEP_THRESHOLD = 0.3
"""Set below 0.5 because dropping a good document costs more than keeping a borderline one."""

_HASH_BUCKETS = 1 << 40


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality classifier. A row's score depends only on its text."""

    model: LinearModel

    def score(self, docs: DataFrame) -> Column:
        """Return the probability of label 1 for each row's ``text``. A text without words is scored by the bias alone."""
        broadcast_model = BroadcastModel(docs.sparkSession, self.model)
        return text_udf_column(
            lambda texts: pa.array(
                broadcast_model.value.probabilities(extract_binary_features(texts))
            ),
            "double",
        )

    def keep_good(
        self, docs: DataFrame, threshold: float = KEEP_THRESHOLD
    ) -> DataFrame:
        """Filter to the rows that score at least ``threshold``, preserving all columns."""
        return docs.filter(self.score(docs) >= threshold)


def fit_quality_classifier(
    examples: DataFrame,
    cost: float = 0.3,
    sample_rows: int = 20_000,
    sample_features: int = 12_000_000,
) -> QualityClassifier:
    """Fit a classifier on ``text`` and ``label``, skipping rows whose label is not 0 or 1.

    The training sample is hash-based and deduplicated on text and label. It has at most ``sample_rows``
    rows and about ``sample_features`` nonzero features in total. Unless both labels occur, every score is the
    smoothed fraction of rows with label 1, which is 0.5 when there are no examples.
    """
    labelled = examples.filter("label IN (0, 1)").selectExpr(
        "int(label) AS label", f"{TEXT} AS text"
    )

    def count_features(batches: Batches) -> np.ndarray:
        batch_counts = (
            count_features_by_class(
                extract_binary_features(batch["text"]), batch["label"].to_numpy()
            )
            for batch in text_batches(batches)
        )
        return sum(batch_counts, np.zeros((2, N_FEATURES + 1))).ravel()

    counts = sum_over_partitions(
        labelled, count_features, 2 * (N_FEATURES + 1)
    ).reshape(2, -1)
    fraction = min(
        1,
        sample_rows / max(counts[:, -1].sum(), 1),
        sample_features / max(counts[:, :-1].sum(), 1),
    )
    return QualityClassifier(
        fit_calibrated(counts, *_collect_sample(labelled, fraction, sample_rows), cost)
    )


def _collect_sample(
    labelled: DataFrame, fraction: float, max_rows: int
) -> tuple[Indicators, np.ndarray]:
    def extract_packed_features(texts: pa.Array) -> Columns:
        return [as_binaries(*extract_binary_features(texts))]

    hashed = labelled.selectExpr(
        f"pmod(xxhash64(label, text), {_HASH_BUCKETS}) AS lot", "label", "text"
    )
    featurized = map_texts(
        hashed.filter(f"lot < {int(fraction * _HASH_BUCKETS)}").distinct(),
        extract_packed_features,
        "features binary",
    )
    sample = featurized.toArrow().sort_by("lot")[:max_rows]
    data, offsets = flatten_bytes(sample["features"].combine_chunks())
    pa.default_memory_pool().release_unused()
    return Indicators(data.view(np.int32), offsets // 4), sample["label"].to_numpy()
