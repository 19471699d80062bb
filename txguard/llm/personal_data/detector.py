"""Classify candidate spans with boosted trees and a calibrated threshold per kind."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txguard.llm.kernels.arrays import decode_utf8, lengths_to_offsets, parent_indices
from txguard.llm.kernels.boosting import BoostedTrees, fit_boosted_trees
from txguard.llm.kernels.support_vectors import fit_sigmoid, logistic
from txguard.llm.personal_data.candidates import (
    PREFILTER_PATTERN,
    extract_features,
    generate_candidates,
)
from txguard.llm.personal_data.spans import KINDS, find_base_spans, sort_spans

_SCORING_BATCH_SIZE = 20_000


class Finding(NamedTuple):
    """A detected span with its probability. ``base`` spans match an unambiguous format and bypass the model."""

    kind: str
    start: int
    end: int
    probability: float
    base: bool


@dataclass(frozen=True)
class Detector:
    """Boosted trees with a linear calibration from margins to log-odds and a probability threshold per kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        kinds: np.ndarray,
        holdout_mask: np.ndarray,
        precision: float,
    ) -> "Detector":
        """Fit the trees on the training split, then calibrate probabilities and thresholds on the holdout split."""
        trees = fit_boosted_trees(features[~holdout_mask], labels[~holdout_mask])
        margins, labels, kinds = (
            trees.margins(features[holdout_mask]),
            labels[holdout_mask],
            kinds[holdout_mask],
        )
        slope, intercept = fit_sigmoid(margins, labels)
        probabilities = logistic(slope * margins + intercept)
        thresholds = {
            kind: _find_threshold(
                probabilities[kinds == kind], labels[kinds == kind], precision
            )
            for kind in KINDS
        }
        return cls(trees, slope, intercept, thresholds)

    def find(self, texts: pa.Array) -> dict[int, list[Finding]]:
        """Return sorted findings keyed by row index, omitting texts that have none."""
        candidate_lines = _prefilter_lines(texts)
        lines = [line for _, _, line in candidate_lines]
        accepted_by_line = defaultdict(list)
        for line_index, finding in self._accepted(lines):
            accepted_by_line[line_index].append(finding)

        findings_by_row = defaultdict(list)
        for line_index, (row, offset, line) in enumerate(candidate_lines):
            for finding in _select_findings(line, accepted_by_line[line_index]):
                findings_by_row[row].append(
                    finding._replace(
                        start=offset + finding.start, end=offset + finding.end
                    )
                )
        return findings_by_row

    def _accepted(self, lines: list[str]) -> Iterator[tuple[int, Finding]]:
        candidates = (
            (line_index, *candidate)
            for line_index, line in enumerate(lines)
            for candidate in generate_candidates(line)
        )
        for batch in batched(candidates, _SCORING_BATCH_SIZE):
            features = b"".join(
                extract_features(lines[line_index], generator_id, span)
                for line_index, generator_id, span in batch
            )
            margins = self.trees.margins(
                np.frombuffer(features, np.uint8).reshape(len(batch), -1)
            )
            for (line_index, _, span), probability in zip(
                batch, logistic(self.slope * margins + self.intercept).tolist()
            ):
                if probability >= self.thresholds[span.kind]:
                    yield line_index, Finding(*span, probability, False)


def _find_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold above 0.5 that reaches the target precision, or 0.99 if none does."""
    for threshold in np.linspace(0.51, 0.99, 49).tolist():
        accepted_labels = labels[probabilities >= threshold]
        if accepted_labels.sum() >= precision * len(accepted_labels):
            break
    return threshold


def _prefilter_lines(texts: pa.Array) -> list[tuple[int, int, str]]:
    """Return (row index, offset in the text, line) for each line that may contain a span. Spans never cross lines."""
    row_indices = np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    lines_by_text = pc.split_pattern(
        pa.array(decode_utf8(texts.take(row_indices)), pa.string()), "\n"
    )
    lines = lines_by_text.flatten()
    list_offsets = lines_by_text.offsets.to_numpy()
    line_starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    text_indices = parent_indices(list_offsets)
    line_indices = np.flatnonzero(pc.match_substring_regex(lines, PREFILTER_PATTERN))
    offsets = (
        line_starts[line_indices]
        - line_starts[list_offsets[text_indices[line_indices]]]
    )
    return list(
        zip(
            row_indices[text_indices[line_indices]].tolist(),
            offsets.tolist(),
            decode_utf8(lines.take(line_indices)),
        )
    )


def _select_findings(line: str, accepted: list[Finding]) -> list[Finding]:
    """Return all base spans, plus the likeliest accepted ones that redact more text and do not overlap each other."""
    selected = [Finding(*span, 1.0, True) for span in find_base_spans(line)]
    base_positions = {
        position
        for finding in selected
        for position in range(finding.start, finding.end)
    }
    model_positions: set[int] = set()
    for finding in sorted(
        accepted, key=lambda f: (-round(f.probability, 1), f.start - f.end, f.start)
    ):
        positions = range(finding.start, finding.end)
        if model_positions.isdisjoint(positions) and any(
            line[i].isalnum() for i in positions if i not in base_positions
        ):
            selected.append(finding)
            model_positions.update(positions)
    return sort_spans(selected)
