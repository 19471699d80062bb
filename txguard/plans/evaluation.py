"""Evaluate models against rule labels, other versions, their surrogates and an out-of-time holdout set."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from txguard.functions.scalars import columns, literal, alias_exprs, stack_rows
from txguard.functions.times import timestamp, to_micros
from txguard.models.bands import ScoreRange
from txguard.models.isolation import AnomalyModel, IsolationSettings
from txguard.models.preprocessing import VECTOR_COLUMNS
from txguard.models.surrogate import SurrogateForest
from txguard.plans.history import ScoredHistory
from txguard.plans.rules import BANK_RULES, Rule, hit_conditions, with_rule_hits
from txguard.schemas import CATEGORICAL_FEATURES
from txguard.session import run_concurrently
from txguard.storage.scratch import materialize, create_scratch_folder

FIT_METRICS = {
    "n_rows": "count(*)",
    "mae": "avg(abs(prediction - target))",
    "max_error": "max(abs(prediction - target))",
    "bias": "avg(prediction - target)",
    # ``corr`` raises an error in ANSI mode when either column is constant.
    "correlation": "try_divide(covar_pop(prediction, target), stddev_pop(prediction) * stddev_pop(target))",
}


def measure_fidelity(
    features: DataFrame, model_pairs: Sequence[tuple[AnomalyModel, SurrogateForest]]
) -> DataFrame:
    """Compute fit metrics per model version, comparing surrogate predictions with the forest's normalised score."""
    for i, (model, surrogate) in enumerate(model_pairs):
        scored = model.with_raw_score(features, f"raw_{i}")
        features = scored.withColumn(f"prediction_{i}", surrogate.prediction()).drop(
            *VECTOR_COLUMNS
        )
    score_columns = (
        f"{prefix}_{i}"
        for i in range(len(model_pairs))
        for prefix in ("raw", "prediction")
    )
    scores = materialize(features.selectExpr(*score_columns), "scores")
    version_rows = [
        {
            "model_version": literal(model.version),
            "target": ScoreRange.of(scores, f"raw_{i}").normalised(f"raw_{i}"),
            "prediction": f"prediction_{i}",
        }
        for i, (model, _) in enumerate(model_pairs)
    ]
    return (
        scores.selectExpr(stack_rows(version_rows))
        .groupBy("model_version")
        .agg(*columns(FIT_METRICS))
    )


def compare_surrogate_bands(
    features: DataFrame, model: AnomalyModel, surrogate: SurrogateForest
) -> DataFrame:
    """Cross-tabulate forest and surrogate bands, using the forest's thresholds for both.

    A regression forest shrinks extreme scores toward the mean, so even with a small mean error it can miss
    many of the payments that should be blocked.
    """
    predicted = model.with_raw_score(with_rule_hits(features)).withColumn(
        "prediction", surrogate.prediction()
    )
    scores = materialize(
        predicted.selectExpr("rule_hit", "raw_score", "prediction"), "scores"
    )
    history = ScoredHistory(scores, model.version)
    band_exprs = {
        "forest_band": history.bands.band(),
        "surrogate_band": history.bands.band("prediction"),
    }
    return (
        history.rows.groupBy(*columns(band_exprs))
        .agg(*columns({"n_rows": "count(*)", "n_rule_hits": "sum(rule_hit)"}))
        .selectExpr(
            "*",
            "n_rows / sum(n_rows) OVER (PARTITION BY forest_band) AS share_of_forest_band",
        )
    )


def compare_versions(
    features: DataFrame, old: AnomalyModel, new: AnomalyModel
) -> DataFrame:
    """Summarise transitions from ``band_old`` to ``band_new``, using each model's own percentile thresholds."""
    scored = new.with_raw_score(
        old.with_raw_score(with_rule_hits(features), "raw_old").drop(*VECTOR_COLUMNS),
        "raw_new",
    )
    raw_scores = materialize(
        scored.selectExpr("rule_hit", "raw_old", "raw_new"), "scores"
    )

    def build_exprs(model: AnomalyModel, suffix: str) -> dict[str, str]:
        history = ScoredHistory(
            raw_scores.withColumnRenamed(f"raw_{suffix}", "raw_score"), model.version
        )
        score = history.range.normalised(f"raw_{suffix}")
        return {f"score_{suffix}": score, f"band_{suffix}": history.bands.band(score)}

    old_exprs, new_exprs = run_concurrently(
        raw_scores.sparkSession,
        lambda: build_exprs(old, "old"),
        lambda: build_exprs(new, "new"),
    )
    agg_exprs = {
        "n_rows": "count(*)",
        "n_rule_hits": "sum(rule_hit)",
        "mean_score_old": "avg(score_old)",
        "mean_score_new": "avg(score_new)",
    }
    return (
        raw_scores.selectExpr("rule_hit", *alias_exprs({**old_exprs, **new_exprs}))
        .groupBy("band_old", "band_new")
        .agg(*columns(agg_exprs))
    )


def measure_rule_overlap(
    features: DataFrame, model: AnomalyModel, rules: Sequence[Rule] = BANK_RULES
) -> DataFrame:
    """Compute band counts, flagged share and mean score for payments matching each rule, any rule and no rule."""
    hit_columns = {feature: f"hit_{feature}" for feature in hit_conditions(rules)}
    banded = ScoredHistory.of(
        features, model, list(hit_columns.values()), rules
    ).banded()
    agg_exprs, group_rows = {}, []
    for group, condition in {
        **hit_columns,
        "any_rule": "rule_hit = 1",
        "no_rule": "rule_hit = 0",
    }.items():
        metrics = {
            **{
                f"n_{band.lower()}": f"count_if({condition} AND band = '{band}')"
                for band in ("LOW", "MEDIUM", "HIGH")
            },
            "flagged_share": f"avg(if({condition}, int(is_anomaly), NULL))",
            "mean_score": f"avg(if({condition}, outlier_score, NULL))",
        }
        agg_exprs |= {f"{group}_{metric}": expr for metric, expr in metrics.items()}
        group_rows.append(
            {
                "rule_name": f"'{group}'",
                **{metric: f"{group}_{metric}" for metric in metrics},
            }
        )
    return banded.selectExpr(*alias_exprs(agg_exprs)).selectExpr(stack_rows(group_rows))


def score_holdout(
    features: DataFrame,
    cutoff: datetime,
    settings: IsolationSettings = IsolationSettings(),
) -> DataFrame:
    """Train on payments before ``cutoff``, then score the holdout set with the model, range and bands frozen."""
    timestamped = with_rule_hits(features).filter("event_ts IS NOT NULL")
    holdout_flag = f"event_ts >= {timestamp(to_micros(cutoff))} AS is_later"
    inputs = materialize(
        timestamped.selectExpr(
            "row_id",
            "rule_hit",
            holdout_flag,
            *settings.numeric_features,
            *CATEGORICAL_FEATURES,
        ),
        "features",
    )
    folder = create_scratch_folder(inputs.sparkSession, "model")
    model = AnomalyModel.fit(inputs.filter("NOT is_later"), "holdout", folder, settings)
    scored = model.with_raw_score(inputs)
    raw_scores = materialize(
        scored.selectExpr("row_id", "rule_hit", "is_later", "raw_score"), "raw-scores"
    )
    training = ScoredHistory(raw_scores.filter("NOT is_later"), model.version)
    holdout = raw_scores.filter("is_later").selectExpr(
        "row_id", "rule_hit", f"{training.range.normalised()} AS outlier_score"
    )
    return holdout.selectExpr(
        "*", *training.bands.as_columns(), f"{training.bands.band()} AS band"
    )
