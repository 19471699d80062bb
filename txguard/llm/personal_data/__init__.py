"""Detect and redact personal data (PII) using gradient boosting over candidate spans.

Four unambiguous formats are always reported (:mod:`.spans`). In addition, high-recall generators propose
overlapping spans (:mod:`.candidates`), boosted trees score each by its format and context, and calibrated
thresholds select the redactions (:mod:`.detector`). The trees are trained on labelled texts; if none are available,
:func:`generate_synthetic_examples` builds them from the corpus. Inference is map-only and needs no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.llm.frames import (
    TEXT,
    Batches,
    Columns,
    sample_by_hash,
    select_id_and_text,
    map_batches,
    map_texts,
    text_udf_column,
)
from txguard.llm.kernels.arrays import decode_utf8, flatten_bytes
from txguard.llm.personal_data.candidates import extract_features, generate_candidates
from txguard.llm.personal_data.detector import Detector
from txguard.llm.personal_data.examples import make_example
from txguard.llm.personal_data.spans import Span, redact_spans
from txguard.storage.scratch import materialize, scratch_scope

_SPAN_SCHEMA = "kind: string, start: bigint, end: bigint"
_FILLER_WORDS = ("and", "of", "the", "with")


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 10_000, n_texts: int = 200, n_words: int = 2000
) -> DataFrame:
    """Generate ``text`` lines with labelled ``spans``, mixing synthetic values and hard negatives with filler words.

    The filler uses the ``n_words`` most common words of about ``n_texts`` documents, sampled by text hash.
    """
    sampled_docs = sample_by_hash(
        select_id_and_text(docs), "xxhash64(text)", n_texts, docs.count()
    )
    lowercase_words = sampled_docs.selectExpr(
        "explode(split(text, ' ')) AS word"
    ).filter(F.col("word").rlike(r"^[a-z]{1,20}\z"))
    top_words = (
        lowercase_words.groupBy("word")
        .count()
        .orderBy(["count", "word"], ascending=False)
        .limit(n_words)
    )
    vocabulary = sorted({*_FILLER_WORDS, *top_words.toArrow()["word"].to_pylist()})

    def generate_examples(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield list(
                zip(
                    *(
                        make_example(vocabulary, seed)
                        for seed in batch["id"].to_pylist()
                    )
                )
            )

    return map_batches(
        docs.sparkSession.range(n_examples),
        generate_examples,
        f"text string, spans array<struct<{_SPAN_SCHEMA}>>",
    )


def fit_detector(
    examples: DataFrame, precision: float = 0.95, max_candidates: int = 200_000
) -> Detector:
    """Train on rows of ``text`` and all its ``spans`` (``kind``, ``start``, ``end``); null means no spans.

    The trees are fitted on at most ``max_candidates`` labelled candidates, sampled by text hash. A quarter
    of the texts is held out to calibrate each kind's threshold to the target ``precision``. If there are
    no candidates, the detector finds only the base spans.
    """

    def label_candidates(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            rows = []
            for text_hash, text, spans in zip(
                batch["lot"].to_pylist(),
                decode_utf8(batch["text"]),
                batch["spans"].to_pylist(),
            ):
                ground_truth = [
                    Span(span["kind"], span["start"], span["end"])
                    for span in spans or ()
                ]
                for generator_id, span in generate_candidates(text):
                    rows.append(
                        (
                            text_hash,
                            span.kind,
                            int(_matches_ground_truth(span, ground_truth)),
                            extract_features(text, generator_id, span),
                        )
                    )
            if rows:
                yield list(zip(*rows))

    texts = examples.selectExpr(f"xxhash64({TEXT}) AS lot", f"{TEXT} AS text", "spans")
    candidates = map_batches(
        texts.distinct(),
        label_candidates,
        "lot bigint, kind string, label int, features binary",
    )
    with scratch_scope():
        candidates = materialize(candidates, "candidates")
        sampled_candidates = sample_by_hash(
            candidates, "lot", max_candidates, candidates.count()
        )
        sample = (
            sampled_candidates.orderBy("lot", "features", "label")
            .limit(max_candidates)
            .toArrow()
        )
    features = flatten_bytes(sample["features"].combine_chunks())[0].reshape(
        len(sample), -1 if len(sample) else 1
    )
    labels, kinds, text_hashes = (
        sample[name].to_numpy() for name in ("label", "kind", "lot")
    )
    return Detector.fit(features, labels, kinds, text_hashes % 4 == 0, precision)


def _matches_ground_truth(candidate: Span, ground_truth: list[Span]) -> bool:
    """Return whether the candidate matches a labelled span, allowing one trailing character such as a full stop."""
    return any(
        candidate in (span, span._replace(end=span.end + 1)) for span in ground_truth
    )


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, sorted by start and kind. An empty or null text has no spans.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``probability``, and a
    ``base`` flag for rule-based matches. Spans of different kinds may overlap.
    """

    def detect_spans(texts: pa.Array) -> Columns:
        findings_by_row = detector.find(texts)
        return [[findings_by_row.get(row, []) for row in range(len(texts))]]

    return map_texts(
        select_id_and_text(docs),
        detect_spans,
        f"spans array<struct<{_SPAN_SCHEMA}, probability: double, base: boolean>>",
    )


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each span in ``text`` with a placeholder for its kind, preserving all rows, columns and null texts."""

    def redact_texts(texts: pa.Array) -> pa.Array:
        findings_by_row = detector.find(texts)
        row_indices = np.array(sorted(findings_by_row), np.int64)
        redacted = [
            redact_spans(text, findings_by_row[row])
            for row, text in zip(
                row_indices.tolist(), decode_utf8(texts.take(row_indices))
            )
        ]
        return pc.replace_with_mask(
            texts,
            np.isin(np.arange(len(texts)), row_indices),
            pa.array(redacted, texts.type),
        )

    return docs.withColumn(
        "text",
        F.when(F.col("text").isNotNull(), text_udf_column(redact_texts, "string")),
    )
