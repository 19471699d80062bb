"""Loader for logged scoring service replies: ``{"docs": [{"doc": {"_source": result}}, ...]}``."""

from pyspark.sql import DataFrame

from txguard.functions import variants
from txguard.functions.scalars import alias_exprs, parse_number
from txguard.schemas import PAYLOAD_COLUMNS, VELOCITY_FEATURES
from txguard.sources.documents import LoadResult, explode_json_array, extract_fields
from txguard.storage.scratch import materialize

_OUTCOME_EXPRS = {
    "outlier_score": parse_number(variants.text_at("document", "$.ml.outlier_score")),
    "is_anomaly": variants.boolean_at("document", "$.ml.is_anomaly"),
    "band": variants.text_at("document", "$.ml.band"),
    "model_id": variants.text_at("document", "$.ml.model_id"),
    "error_type": variants.text_at("document", "$.error.type"),
}


def load_replies(replies_df: DataFrame, stored: bool = False) -> LoadResult:
    """Deduplicate replies and flatten them to one row per result, nested or not, including error entries.

    Failed calls and bodies without a results array are rejected and returned as the original input rows.
    """
    deduped_df = replies_df.dropDuplicates(["reply_id"]).selectExpr(
        "reply_id",
        "replied_at",
        "http_status",
        "if(http_status = 200, body, NULL) AS body",
        "if(http_status = 200, NULL, body) AS failure",
    )
    elements_df = explode_json_array(deduped_df, "docs", "doc._source").selectExpr(
        "*", "coalesce(content, element) AS document"
    )
    rejection_exprs = {
        "reason": "reason",
        "http_status": "http_status",
        "body": "coalesce(raw_text, failure)",
    }
    metadata_exprs = ("reply_id", "element_no AS doc_no", "replied_at")
    tagged_df = extract_fields(
        elements_df,
        metadata_exprs,
        PAYLOAD_COLUMNS + VELOCITY_FEATURES,
        alias_exprs({**_OUTCOME_EXPRS, **rejection_exprs}),
    )
    if stored:
        tagged_df = materialize(tagged_df, "parsed")
    return LoadResult(
        tagged_df.filter("doc_no >= 0").drop(*rejection_exprs),
        tagged_df.filter("reason IS NOT NULL").select(
            "reply_id", "replied_at", "http_status", "body"
        ),
    )
