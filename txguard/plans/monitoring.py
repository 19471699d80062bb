"""Monitoring for a released model: decision distributions and data drift."""

from pyspark.sql import DataFrame

from txguard.functions.scalars import category, columns, literal
from txguard.functions.times import utc_date
from txguard.models.bands import HIGH_PERCENTILE, MEDIUM_PERCENTILE, band
from txguard.models.scaler import Scaler, feature_name, unpivot_features
from txguard.models.serving import ServingModel
from txguard.models.vocabulary import MIN_FREQUENCY, unpivot_categories
from txguard.operators.percentiles import exact_percentiles
from txguard.plans.lookup import enrich, enrich_as_of_arrival
from txguard.plans.serving import DOCUMENT_KEY, score_documents
from txguard.schemas import CATEGORICAL_FEATURES
from txguard.storage.scratch import materialize, materialize_summary


def measure_daily_drift(features: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute the median shift and IQR per arrival date and numeric feature, relative to the fitted scaler."""
    feature_names = [scale.feature for scale in scaler.scales]
    centers = f"array({', '.join(literal(scale.center_value) for scale in scaler.scales)})[feature_no]"
    scales = f"array({', '.join(literal(scale.scale_value) for scale in scaler.scales)})[feature_no]"
    dated_features = materialize(
        features.selectExpr(
            f"{utc_date('indexed_at')} AS arrival_date", *feature_names
        ),
        "features",
    )
    unpivoted = unpivot_features(dated_features, feature_names, "arrival_date")
    quartiles = {"lower": 25, "day_median": 50, "upper": 75}
    return exact_percentiles(
        unpivoted, "value", quartiles, ["arrival_date", "feature_no"]
    ).selectExpr(
        "arrival_date",
        f"{feature_name(feature_names)} AS feature",
        "n_values",
        "day_median",
        f"(day_median - {centers}) / {scales} AS median_shift",
        f"(upper - lower) / {scales} AS spread_ratio",
    )


def find_unseen_categories(
    payments: DataFrame, vocabulary: DataFrame, min_frequency: int = MIN_FREQUENCY
) -> DataFrame:
    """Find categories that are missing from the ``feature, category`` vocabulary and therefore encoded as zeros."""
    agg_exprs = {
        "n_rows": "count(*)",
        "n_accounts": "count(DISTINCT source_account)",
        "first_indexed_at": "min(indexed_at)",
    }
    return (
        unpivot_categories(payments, "source_account", "indexed_at")
        .selectExpr("*", f"{feature_name(CATEGORICAL_FEATURES)} AS feature")
        .join(vocabulary, ["feature", "category"], "left_anti")
        .groupBy("feature", "category")
        .agg(*columns(agg_exprs))
        .selectExpr("*", f"n_rows >= {min_frequency} AS earns_slot")
    )


def count_daily_bands(scored: DataFrame) -> DataFrame:
    """Count scored documents per date, channel and band, with each band's share of its date and channel."""
    group_keys = {
        "request_date": utc_date("received_at"),
        "channel": category("channel"),
        "band": "band",
    }
    return (
        scored.groupBy(*columns(group_keys))
        .agg(
            *columns({"n_docs": "count(*)", "amount_sum": "coalesce(sum(amount), 0D)"})
        )
        .selectExpr(
            "*",
            "n_docs / sum(n_docs) OVER (PARTITION BY request_date, channel) AS band_share",
        )
    )


def measure_lookup_staleness_impact(
    documents: DataFrame, snapshot: DataFrame, payments: DataFrame, model: ServingModel
) -> DataFrame:
    """Measure how bands and scores change when point-in-time lookups replace a frozen ``snapshot``."""
    documents = materialize(documents, "documents")
    frozen = score_documents(enrich(documents, snapshot), model)
    fresh = score_documents(enrich_as_of_arrival(documents, payments), model)
    agg_exprs = {
        "n_docs": "count(*)",
        "amount_sum": "coalesce(sum(amount), 0D)",
        "mean_score_change": "avg(fresh_score - frozen_score)",
    }
    return (
        frozen.selectExpr(
            *DOCUMENT_KEY,
            "amount",
            "band AS frozen_band",
            "outlier_score AS frozen_score",
        )
        .join(
            fresh.selectExpr(
                *DOCUMENT_KEY, "band AS fresh_band", "outlier_score AS fresh_score"
            ),
            list(DOCUMENT_KEY),
        )
        .groupBy("frozen_band", "fresh_band")
        .agg(*columns(agg_exprs))
    )


def recalibrate_bands(results: DataFrame) -> DataFrame:
    """Recompute each model's thresholds from its logged scores and count the resulting band transitions."""
    logged_scores = results.filter("model_id IS NOT NULL").selectExpr(
        "model_id",
        "coalesce(band, 'UNKNOWN') AS logged_band",
        "coalesce(outlier_score, 0D) AS score",
    )
    logged_scores = materialize(logged_scores, "logged-scores")
    percentiles = {
        "threshold_medium": MEDIUM_PERCENTILE,
        "threshold_high": HIGH_PERCENTILE,
    }
    thresholds = materialize_summary(
        exact_percentiles(logged_scores, "score", percentiles, ["model_id"]),
        "thresholds",
    )
    return (
        logged_scores.join(thresholds, "model_id")
        .groupBy(
            "model_id",
            "logged_band",
            *columns({"new_band": band("score", *percentiles)}),
            *percentiles,
        )
        .count()
        .selectExpr(
            "model_id", "logged_band", "new_band", "count AS n_docs", *percentiles
        )
    )
