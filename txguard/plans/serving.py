"""Serving pipeline: look up velocity, prepare features, apply the surrogate, assign a band and build the reply."""

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.functions import variants
from txguard.functions.scalars import (
    columns,
    pushdown_barrier,
    literal,
    alias_exprs,
    replace_column_exprs,
)
from txguard.models.preprocessing import VECTOR_COLUMNS, Preprocessor
from txguard.models.serving import OUTCOME_COLUMNS, ServingModel
from txguard.plans.features import as_received_exprs, with_row_features
from txguard.plans.ingest import land
from txguard.plans.lookup import enrich
from txguard.schemas import PAYLOAD_COLUMNS, VELOCITY_FEATURES
from txguard.sources.documents import LoadResult
from txguard.sources.requests import load_requests, request_elements, parse_documents

DOCUMENT_KEY = ("request_id", "doc_no")
SCORED_DOCUMENT_COLUMNS = (
    *DOCUMENT_KEY,
    "received_at",
    *PAYLOAD_COLUMNS,
    *VELOCITY_FEATURES,
    *OUTCOME_COLUMNS,
)

# In serving, a missing amount or fee defaults to zero. Other numeric features are imputed with the training median.
_SERVING_DEFAULTS = {"amount": "coalesce(amount, 0D)", "fee": "coalesce(fee, 0D)"}


def encode_documents(enriched: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Add the feature vector to enriched documents, preserving the input columns and their missing values."""
    features = with_row_features(enriched)
    backup_columns = {f"_sent_{name}": name for name in _SERVING_DEFAULTS}
    encoded = preprocessor.encode(
        features.selectExpr(
            *replace_column_exprs(
                features.columns, {**backup_columns, **_SERVING_DEFAULTS}
            )
        )
    )
    restored = encoded.drop(*_SERVING_DEFAULTS).withColumnsRenamed(backup_columns)
    return restored.selectExpr(*as_received_exprs([*enriched.columns, *VECTOR_COLUMNS]))


def score_documents(enriched: DataFrame, model: ServingModel) -> DataFrame:
    """Add only ``outlier_score``, ``is_anomaly``, ``band`` and ``model_id``. Requires no shuffle."""
    return model.decide(encode_documents(enriched, model.preprocessor)).drop(
        *VECTOR_COLUMNS
    )


def score_requests(
    requests: DataFrame, snapshot: DataFrame, model: ServingModel, stored: bool = False
) -> LoadResult:
    """Score every valid document in the requests using a velocity snapshot."""
    documents, rejected = load_requests(requests, stored)
    return LoadResult(score_documents(enrich(documents, snapshot), model), rejected)


def score_batch(
    requests: DataFrame,
    snapshot: DataFrame,
    model: ServingModel,
    output: str | os.PathLike,
) -> DataFrame:
    """Write scored documents to ``rows``, and invalid requests and elements to ``rejected``."""
    scored, rejected = score_requests(requests, snapshot, model, stored=True)
    return land(
        LoadResult(scored.selectExpr(*SCORED_DOCUMENT_COLUMNS), rejected), output
    )


def explain_anomalies(
    enriched: DataFrame, model: ServingModel, limit: int = 3
) -> DataFrame:
    """Return the features that raised each flagged document's score the most, ranked from 1."""
    flagged = (
        model.decide(encode_documents(enriched, model.preprocessor))
        .selectExpr(
            *DOCUMENT_KEY,
            *VECTOR_COLUMNS,
            f"{pushdown_barrier('struct(outlier_score, is_anomaly)')} AS outcome",
        )
        .filter("outcome.is_anomaly")
    )
    contributions = flagged.select(
        *DOCUMENT_KEY, "outcome", F.posexplode(model.surrogate.top_contributions(limit))
    )
    return contributions.selectExpr(
        *DOCUMENT_KEY, "pos + 1 AS rank_no", "col.*", "outcome.outlier_score"
    )


def answer(requests: DataFrame, snapshot: DataFrame, model: ServingModel) -> DataFrame:
    """Run :func:`build_replies` with a single snapshot and model."""
    return build_replies(
        requests, lambda documents: score_documents(enrich(documents, snapshot), model)
    )


def build_replies(
    requests: DataFrame, score_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build one JSON ``reply`` per request, with one entry per element in order; ``score_fn`` enriches and scores.

    An entry contains all the document's keys, its velocity features and the outcome under ``ml``, or an
    error if the element is not a JSON object. A request without elements gets status 400. Each reply
    aggregates the elements of a single input row, so every group fits in one task.
    """
    member_exprs = {
        "members": variants.members("document"),
        "verbatim": variants.verbatim_members("document"),
    }
    entries = _build_reply_entries(
        score_fn(
            parse_documents(
                request_elements(requests), ["reason", *alias_exprs(member_exprs)]
            )
        )
    )
    agg_exprs = {
        "entries": "sort_array(collect_list(if(doc_no >= 0, struct(doc_no, band, json), NULL)))",
        "reason": "coalesce(first(reason), 'empty_list')",
    }
    docs_json = """concat('{"docs":[', array_join(entries.json, ','), ']}')"""
    return (
        entries.groupBy("request_id", "received_at")
        .agg(*columns(agg_exprs))
        .selectExpr(
            "request_id",
            "received_at",
            "if(size(entries) > 0, 200, 400) AS http_status",
            "size(entries) AS n_docs",
            "entries.band AS bands",
            f"if(size(entries) > 0, {docs_json}, {_error_json_expr('reason')}) AS reply",
        )
    )


def _build_reply_entries(scored: DataFrame) -> DataFrame:
    """Return each element's ``band`` and ``json``, merging its original ``members`` with the scoring fields."""
    is_replaced = " OR ".join(
        [
            "key = 'ml'",
            *(f"(key = '{name}' AND {name} IS NOT NULL)" for name in VELOCITY_FEATURES),
        ]
    )
    scoring_struct = f"struct({', '.join(VELOCITY_FEATURES)}, struct({', '.join(OUTCOME_COLUMNS)}) AS ml)"
    verbatim, parsed = (
        f"map_filter({column}, (key, value) -> NOT ({is_replaced}))"
        for column in ("verbatim", "members")
    )
    serialized = scored.selectExpr(
        "*",
        f"coalesce({variants.verbatim_json(verbatim)}, to_json({parsed})) AS own",
        f"to_json({scoring_struct}, map('ignoreNullFields', 'true')) AS added",
    )
    merged_json = "if(own = '{}', added, concat(left(own, length(own) - 1), ',', substring(added, 2)))"
    return serialized.selectExpr(
        *DOCUMENT_KEY,
        "received_at",
        "reason",
        "if(own IS NULL, 'ERROR', band) AS band",
        f"if(own IS NULL, {_error_json_expr(literal('not_object'))}, {merged_json}) AS json",
    )


def _error_json_expr(error_type: str) -> str:
    return f"to_json(named_struct('error', named_struct('type', {error_type})))"
