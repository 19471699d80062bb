"""Score historical payments with an isolation forest and derive thresholds, bands and calibration."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from txguard.functions.scalars import columns, literal, alias_exprs, stack_rows
from txguard.models.bands import HIGH_PERCENTILE, MEDIUM_PERCENTILE, Bands, ScoreRange
from txguard.models.isolation import AnomalyModel
from txguard.operators.percentiles import exact_percentiles, quantile_sketches
from txguard.plans import calibration
from txguard.plans.features import (
    as_received_exprs,
    engineer_features_with_given_velocity,
)
from txguard.plans.rules import BANK_RULES, Rule, with_rule_hits
from txguard.session import run_concurrently
from txguard.storage.scratch import materialize

VERDICT_COLUMNS = ("outlier_score", "rule_hit", "is_anomaly", "band")
REPORT_COLUMNS = (
    "transfer_id",
    "amount",
    "channel",
    "source_bic",
    "destination_bic",
    "device_id",
)

_THRESHOLD_PERCENTILES = {
    "threshold_medium": MEDIUM_PERCENTILE,
    "threshold_p95": 95,
    "threshold_high": HIGH_PERCENTILE,
}


class ScoredHistory:
    """Payments with ``raw_score`` and ``rule_hit``. Thresholds and calibration are computed lazily."""

    def __init__(
        self, raw_scores: DataFrame, model_id: str, rules: Sequence[Rule] = BANK_RULES
    ):
        """``raw_scores`` is scanned several times, so it should be materialized."""
        stats = raw_scores.selectExpr(
            "count(*)", "count_if(rule_hit = 1)", "min(raw_score)", "max(raw_score)"
        ).first()
        self.model_id = model_id
        self.rules = rules
        self.n_rows, self.n_rule_hits = stats[:2]
        self.range = ScoreRange(*stats[2:])
        self.rows = raw_scores.selectExpr(
            "*", f"{self.range.normalised()} AS outlier_score"
        )

    @classmethod
    def of(
        cls,
        features: DataFrame,
        model: AnomalyModel,
        keep: Sequence[str] = (),
        rules: Sequence[Rule] = BANK_RULES,
    ) -> "ScoredHistory":
        """Score, label and materialize payments, preserving the original ``row_id`` and ``keep`` column values."""
        scored = model.with_raw_score(with_rule_hits(features, rules))
        output_columns = list(dict.fromkeys(["row_id", *keep, "rule_hit", "raw_score"]))
        return cls(
            materialize(
                scored.selectExpr(*as_received_exprs(output_columns)), "raw-scores"
            ),
            model.version,
            rules,
        )

    @cached_property
    def thresholds(self) -> dict[str, float | None]:
        """The exact 90th, 95th and 98th percentiles of the score."""
        percentile_rows = exact_percentiles(
            self.rows, "outlier_score", _THRESHOLD_PERCENTILES
        ).collect()
        return {
            name: percentile_rows[0][name] if percentile_rows else None
            for name in _THRESHOLD_PERCENTILES
        }

    @property
    def bands(self) -> Bands:
        """The bands defined by this history's percentile thresholds."""
        return Bands.from_record(self.thresholds)

    def banded(self) -> DataFrame:
        """Return the rows with ``is_anomaly`` and ``band`` assigned from this history's percentile thresholds."""
        return self.bands.assign(self.rows)

    def strangest(self, limit: int = 10) -> DataFrame:
        """Return the highest-scoring payments, ranked from 1, with any available ``REPORT_COLUMNS``."""
        top_outliers = (
            self.banded()
            .orderBy(["outlier_score", "row_id"], ascending=[False, True])
            .limit(limit)
        )
        report_columns = [name for name in REPORT_COLUMNS if name in self.rows.columns]
        rank = "row_number() OVER (ORDER BY outlier_score DESC, row_id) AS rank_no"
        return top_outliers.selectExpr(
            rank, "row_id", *report_columns, "outlier_score", "band", "rule_hit"
        )

    def estimated_thresholds(self) -> DataFrame:
        """Estimate the three thresholds with a quantile sketch, and count exactly how many rows each would flag."""
        percentiles = list(_THRESHOLD_PERCENTILES.values())
        fractions = ", ".join(literal(percentile / 100) for percentile in percentiles)
        quantiles_expr = f"if(n_0 > 0, kll_sketch_get_quantile_double(sketch_0, array({fractions})), NULL)"
        sketch = quantile_sketches(self.rows, ["outlier_score"])
        thresholds = sketch.selectExpr(quantiles_expr).first()[0] or [None] * len(
            percentiles
        )
        thresholds = {
            percentile: f"double({literal(threshold)})"
            for percentile, threshold in zip(percentiles, thresholds)
        }
        count_exprs = {
            f"flagged_{percentile}": f"count_if(outlier_score >= {threshold})"
            for percentile, threshold in thresholds.items()
        }
        percentile_rows = [
            {
                "percentile_no": str(percentile),
                "threshold": threshold,
                "n_rows": literal(self.n_rows),
                "n_flagged": f"flagged_{percentile}",
            }
            for percentile, threshold in thresholds.items()
        ]
        return self.rows.agg(*columns(count_exprs)).selectExpr(
            stack_rows(percentile_rows)
        )

    def curve(self) -> DataFrame:
        """Return the precision-recall curve against the rule labels, with one point per distinct score."""
        return calibration.curve(self.rows, self.n_rule_hits)

    def calibration(self) -> DataFrame:
        """Return one row with the threshold that maximises F1 against the rule labels, or p95 if no rule hits."""
        if self.n_rule_hits:
            point = calibration.find_best_f1_point(self.curve(), self.n_rule_hits)
            method = "f1_max_vs_rules"
        else:
            null_metrics = dict.fromkeys(
                ("f1", "precision_value", "recall_value"), "double(NULL)"
            )
            fallback = {
                "threshold": f"double({literal(self.thresholds['threshold_p95'])})",
                **null_metrics,
            }
            point = self.rows.sparkSession.range(1).selectExpr(*alias_exprs(fallback))
            method = "fallback_p95"
        return point.selectExpr(
            "threshold AS calibrated_threshold",
            f"'{method}' AS calibration_method",
            "f1",
            "precision_value",
            "recall_value",
            f"{self.n_rule_hits}L AS n_pos_label",
        )

    def metadata(self) -> dict:
        """Return the metadata used to configure serving. Calibration is informational; percentiles set the bands."""

        def count_flagged() -> dict:
            count_exprs = {
                "n_outliers_med": "count_if(is_anomaly)",
                "n_outliers_high": "count_if(band = 'HIGH')",
            }
            return self.banded().selectExpr(*alias_exprs(count_exprs)).first().asDict()

        flagged_counts, calibration_rows = run_concurrently(
            self.rows.sparkSession, count_flagged, lambda: self.calibration().collect()
        )
        return {
            "model_id": self.model_id,
            "n_train": self.n_rows,
            **self.range._asdict(),
            **self.thresholds,
            **flagged_counts,
            **calibration_rows[0].asDict(),
            "bands": self.bands.ranges(),
            "rules": [rule._asdict() for rule in self.rules],
        }


def score_given_velocity(
    payments: DataFrame,
    model: AnomalyModel,
    metadata: Mapping,
    rules: Sequence[Rule] = BANK_RULES,
) -> DataFrame:
    """Score payments with precomputed velocity, using the isolation forest directly and training-time defaults.

    The score range and thresholds come from a run's saved ``metadata``, so no history or shuffle is needed.
    Adds ``n_given``, ``raw_score`` and the ``VERDICT_COLUMNS``. Missing velocity values default to 0.
    """
    payments = payments.drop("n_given", "raw_score", *VERDICT_COLUMNS)
    raw_scores = model.with_raw_score(
        with_rule_hits(engineer_features_with_given_velocity(payments), rules)
    )
    scored = raw_scores.selectExpr(
        "*",
        f"{ScoreRange(metadata['raw_min'], metadata['raw_max']).normalised()} AS outlier_score",
    )
    banded = Bands.from_record(metadata).assign(scored)
    return banded.selectExpr(
        *as_received_exprs(
            [*payments.columns, "n_given", "raw_score", *VERDICT_COLUMNS]
        )
    )
