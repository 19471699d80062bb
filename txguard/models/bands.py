"""Normalise raw scores to the range 0 to 1 and map them to decision bands."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from txguard.functions.scalars import literal, round_half_up

# About 10% of payments go to review, and about 2% are blocked.
MEDIUM_PERCENTILE = 90
HIGH_PERCENTILE = 98

SCORE_DECIMALS = 9
_MIN_RAW_SPREAD = 1e-12


class ScoreRange(NamedTuple):
    """The minimum and maximum raw score of the rows used for normalisation; null if there were no rows."""

    raw_min: float | None
    raw_max: float | None

    @classmethod
    def of(cls, df: DataFrame, raw_score: str = "raw_score") -> "ScoreRange":
        """Compute the range of a raw score column."""
        return cls(*df.selectExpr(f"min({raw_score})", f"max({raw_score})").first())

    def normalised(self, raw_score: str = "raw_score") -> str:
        """Build a SQL expression for the score from 0 (normal) to 1 (most anomalous), rounded so ties are well defined."""
        if self.raw_min is None or self.raw_max - self.raw_min < _MIN_RAW_SPREAD:
            return "0D"
        scaled_score = f"({literal(self.raw_max)} - {raw_score}) / {literal(self.raw_max - self.raw_min)}"
        return round_half_up(f"least(greatest({scaled_score}, 0D), 1D)", SCORE_DECIMALS)


class Bands(NamedTuple):
    """Score thresholds. Scores at or above ``medium`` are anomalies; without ``high``, they are flagged but get no band."""

    medium: float | None
    high: float | None = None

    @classmethod
    def from_record(cls, record: Mapping) -> "Bands":
        """Create bands from any record with ``threshold_medium`` and ``threshold_high``."""
        return cls(record["threshold_medium"], record["threshold_high"])

    def assign(self, scored: DataFrame) -> DataFrame:
        """Add ``is_anomaly`` and ``band`` to rows with an ``outlier_score``."""
        is_anomaly = f"outlier_score >= {literal(self.medium)}"
        return scored.selectExpr(
            "*", f"{is_anomaly} AS is_anomaly", f"{self.band()} AS band"
        )

    def band(self, score: str = "outlier_score") -> str:
        """Build a SQL expression that maps a score to its band."""
        return (
            "string(NULL)"
            if self.high is None
            else band(score, literal(self.medium), literal(self.high))
        )

    def as_record(self) -> dict[str, float | None]:
        return {"threshold_medium": self.medium, "threshold_high": self.high}

    def as_columns(self) -> list[str]:
        """Return ``selectExpr`` arguments for the two thresholds."""
        return [
            f"double({literal(threshold)}) AS {name}"
            for name, threshold in self.as_record().items()
        ]

    def ranges(self) -> list[dict]:
        """Return each band's score range (lower bound inclusive, upper bound exclusive) and payment action."""
        return [
            {"band": "LOW", "from": None, "below": self.medium, "action": "pass"},
            {
                "band": "MEDIUM",
                "from": self.medium,
                "below": self.high,
                "action": "review",
            },
            {"band": "HIGH", "from": self.high, "below": None, "action": "block"},
        ]


def band(score: str, medium: str, high: str) -> str:
    """Build a SQL expression that maps a score to its band, given expressions for the two thresholds."""
    return f"CASE WHEN {score} >= {high} THEN 'HIGH' WHEN {score} >= {medium} THEN 'MEDIUM' ELSE 'LOW' END"
