"""Linear SVM on naive Bayes features (NBSVM; Wang and Manning, 2012), with calibrated probabilities."""

from dataclasses import dataclass

import numpy as np

from txguard.llm.kernels.arrays import segment_sums
from txguard.llm.kernels.ngrams import N_FEATURES, Indicators

_FOLDS = 3
_MAX_EPOCHS, _TOLERANCE = 30, 0.1
_PRIOR_ROWS = 8


@dataclass(frozen=True)
class LinearModel:
    """Models the log-odds of label 1 as a linear function of a text's indicator features."""

    weights: np.ndarray
    bias: float

    def margins(self, indicators: Indicators) -> np.ndarray:
        products = (
            segment_sums(self.weights[batch.features] * batch.values(), batch.offsets)
            for _, batch in indicators.parts()
        )
        return np.concatenate(list(products)) + self.bias

    def probabilities(self, indicators: Indicators) -> np.ndarray:
        return logistic(self.margins(indicators))


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def count_features_by_class(indicators: Indicators, labels: np.ndarray) -> np.ndarray:
    """Return document frequencies for labels 0 and 1, with class sizes in the last column. Other labels are skipped."""
    counts = np.zeros((2, N_FEATURES + 1), np.int64)
    for rows, batch in indicators.parts():
        for label in (0, 1):
            has_label = labels[rows] == label
            np.add.at(
                counts[label],
                batch.features[np.repeat(has_label, np.diff(batch.offsets))],
                1,
            )
            counts[label, -1] += has_label.sum()
    return counts


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of label 1 to label 0.

    Pseudocounts are proportional to the class priors, so an unseen feature has a log ratio of 0.
    """
    priors = (counts[:, -1:] + 1) / (counts[:, -1].sum() + 2)
    log_rates = np.log(counts[:, :-1] / priors + _PRIOR_ROWS)
    return (log_rates[1] - log_rates[0]).astype(np.float32)


def fit_calibrated(
    counts: np.ndarray, sample: Indicators, labels: np.ndarray, cost: float
) -> LinearModel:
    """Fit a calibrated model on a sample of the texts used to compute ``counts``.

    Calibration uses out-of-fold margins, with each held-out fold also excluded from the counts.
    If the sample is missing either label, the model predicts the smoothed prior of label 1 for every text.
    """
    if len(np.unique(labels)) < 2:
        return LinearModel(
            np.zeros(N_FEATURES, np.float32),
            float(np.log((counts[1, -1] + 1) / (counts[0, -1] + 1))),
        )
    folds = labels.argsort(kind="stable").argsort() % _FOLDS
    oof_margins = np.empty(len(labels))
    for fold in range(_FOLDS):
        ratios = log_count_ratios(
            counts
            - count_features_by_class(sample, np.where(folds == fold, labels, -1))
        )
        model = fit_linear_svm(
            sample, labels, np.flatnonzero(folds != fold), ratios, cost
        )
        oof_margins[folds == fold] = model.margins(sample)[folds == fold]
    slope, intercept = fit_sigmoid(oof_margins, labels)
    model = fit_linear_svm(
        sample, labels, np.arange(len(labels)), log_count_ratios(counts), cost
    )
    return LinearModel(slope * model.weights, slope * model.bias + intercept)


def fit_linear_svm(
    indicators: Indicators,
    labels: np.ndarray,
    rows: np.ndarray,
    ratios: np.ndarray,
    cost: float,
) -> LinearModel:
    """Fit a linear SVM on the given rows by dual coordinate descent (Hsieh et al., 2008).

    Minimizes ``0.5 * |w|^2 + cost * sum(hinge loss)``. The inputs are the indicators scaled by their log-count
    ratios, plus a constant 1 for the bias.
    """
    features, inputs = np.split(indicators.features, indicators.offsets[1:-1]), []
    for _, batch in indicators.parts():
        inputs += np.split(batch.values() * ratios[batch.features], batch.offsets[1:-1])
    signs = (2 * labels - 1).tolist()
    hessian_diag = [float(values @ values) + 1 for values in inputs]
    weights = np.zeros(N_FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(rows).tolist():
            gradient = (
                signs[row] * (float(weights.take(features[row]) @ inputs[row]) + bias)
                - 1
            )
            delta = (
                min(max(duals[row] - gradient / hessian_diag[row], 0), cost)
                - duals[row]
            )
            if delta:
                duals[row] += delta
                weights[features[row]] += signs[row] * delta * inputs[row]
                bias += signs[row] * delta
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return LinearModel(weights * ratios, bias)


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling by damped Newton steps and return the slope and intercept that map margins to log-odds."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = logistic(design @ coefficients)
        hessian = design.T * (predicted * (1 - predicted)) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (predicted - targets))
        coefficients -= step / max(1, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
