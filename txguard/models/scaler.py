"""Median imputation and robust scaling of the numeric features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from txguard.functions.scalars import (
    array_literal,
    finite_or_null,
    literal,
    alias_exprs,
    stack_rows,
)
from txguard.operators.percentiles import exact_percentiles, quantile_sketches
from txguard.schemas import NUMERIC_FEATURES
from txguard.storage.scratch import collect_bounded

_MAX_FEATURES = 10_000

# Quantile sketches are queried at rank intervals of 0.025%.
_SKETCH_STEPS = 4000


class ScaleParams(NamedTuple):
    """Per-feature parameters: impute ``median_value``, subtract ``center_value``, then divide by ``scale_value``."""

    feature: str
    median_value: float
    center_value: float
    scale_value: float


@dataclass(frozen=True)
class Scaler:
    """Scaling parameters for the numeric features, in slot order."""

    scales: tuple[ScaleParams, ...]

    @classmethod
    def from_table(cls, params_df: DataFrame) -> "Scaler":
        """Build a scaler from one row per feature with ``feature_no`` and the fields of :class:`ScaleParams`."""
        rows = collect_bounded(params_df, _MAX_FEATURES, "numeric features").sort_by(
            "feature_no"
        )
        return cls.from_json({"scales": rows.to_pylist()})

    @classmethod
    def from_json(cls, content: dict) -> "Scaler":
        return cls(
            tuple(
                ScaleParams(*(entry[field] for field in ScaleParams._fields))
                for entry in content["scales"]
            )
        )

    def to_json(self) -> dict:
        return {
            "scales": [
                {**scale._asdict(), "slot_name": name}
                for scale, name in zip(self.scales, self.slot_names)
            ]
        }

    @property
    def slot_names(self) -> list[str]:
        return numeric_slot_names([scale.feature for scale in self.scales])

    @property
    def scaled(self) -> str:
        """A SQL expression for the array of a row's imputed and scaled values."""
        value_exprs = (
            f"(coalesce({finite_or_null(f'double({feature})')}, {literal(median)}) - {literal(center)}) / {literal(scale)}"
            for feature, median, center, scale in self.scales
        )
        return f"CAST(array({', '.join(value_exprs)}) AS array<double>)"


def numeric_slot_names(features: Sequence[str]) -> list[str]:
    """Return the slot names that trees use to reference the numeric features."""
    return [f"num__{feature}" for feature in features]


def unpivot_features(
    features: DataFrame, names: Sequence[str], *passthrough_exprs: str
) -> DataFrame:
    """Unpivot to one row per input row and named feature, with ``passthrough_exprs``, ``feature_no`` and ``value``."""
    value_exprs = ", ".join(f"double({name})" for name in names)
    return features.selectExpr(
        *passthrough_exprs, f"posexplode(array({value_exprs})) AS (feature_no, value)"
    )


def feature_name(names: Sequence[str]) -> str:
    """Return a SQL expression that maps ``feature_no`` to its feature name."""
    return f"array({', '.join(map(literal, names))})[feature_no]"


def fit_scales(
    features: DataFrame, names: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute exact scaling parameters for every feature that has a value. Scans ``features`` at least twice."""
    quartiles = {"lower_quartile": 25, "median_value": 50, "upper_quartile": 75}
    values_df = unpivot_features(features, names)
    return _compute_scale_params(
        exact_percentiles(
            values_df, "value", quartiles, ["feature_no"], fill_missing=True
        ),
        names,
    )


def estimate_scales(
    features: DataFrame, names: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Approximate :func:`fit_scales` in a single pass with bounded memory and a rank error below 0.1%.

    Imputation only inserts a run of medians into the sorted values, so the quartiles after imputation can be
    derived from the sketch of the non-missing values.
    """
    probabilities = [step / _SKETCH_STEPS for step in range(_SKETCH_STEPS + 1)]
    grid_expr = f"if(n_values > 0, kll_sketch_get_quantile_double(sketch, {array_literal(probabilities, 'array<double>')}), NULL)"
    feature_rows = [
        {"feature_no": str(n), "n_values": f"n_{n}", "sketch": f"sketch_{n}"}
        for n in range(len(names))
    ]

    def value_at_rank(rank: str) -> str:
        step = f"int(rint(({rank}) / greatest(n_values - 1, 1) * {_SKETCH_STEPS}))"
        return f"if({rank} BETWEEN 0 AND n_values - 1, grid[{step}], NULL)"

    def imputed_quantile_expr(fraction: float) -> str:
        rank = f"rint({fraction}D * (n_values + n_missing - 1))"
        return f"greatest(least(grid[{_SKETCH_STEPS // 2}], {value_at_rank(rank)}), {value_at_rank(f'{rank} - n_missing')})"

    quartiles = {
        "lower_quartile": imputed_quantile_expr(0.25),
        "median_value": f"grid[{_SKETCH_STEPS // 2}]",
        "upper_quartile": imputed_quantile_expr(0.75),
    }
    sketches_df = quantile_sketches(features, names).selectExpr(
        "n_rows", stack_rows(feature_rows)
    )
    grids_df = sketches_df.selectExpr(
        "feature_no",
        "n_values",
        "n_rows - n_values AS n_missing",
        f"{grid_expr} AS grid",
    )
    return _compute_scale_params(
        grids_df.selectExpr("*", *alias_exprs(quartiles)), names
    )


def _compute_scale_params(quartiles_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Derive scaling parameters from quartiles. Imputation leaves the median unchanged, so it is also the center."""
    return quartiles_df.filter("n_values > 0").selectExpr(
        f"{feature_name(names)} AS feature",
        "feature_no",
        "n_missing",
        "median_value",
        "lower_quartile",
        "median_value AS center_value",
        "upper_quartile",
        "if(upper_quartile > lower_quartile, upper_quartile - lower_quartile, 1D) AS scale_value",
    )
