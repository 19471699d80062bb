"""Loaders for scoring service requests: ``{"docs": [...]}``, each document optionally wrapped in ``_source``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txguard.schemas import PAYLOAD_COLUMNS, VELOCITY_FEATURES
from txguard.sources.documents import (
    REJECTION_COLUMNS,
    LoadResult,
    explode_json_array,
    extract_fields,
    reject_non_objects,
    split_rejected,
)


def request_elements(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and explode them into one row per element, adding ``wrapped`` and ``document``.

    An element is considered wrapped whenever it has a ``_source`` key, even if the value is null.
    """
    deduped_df = requests.select("request_id", "received_at", "body").dropDuplicates(
        ["request_id"]
    )
    elements_df = explode_json_array(deduped_df, "docs", "_source")
    return elements_df.selectExpr(
        "*", "content IS NOT NULL AS wrapped", "coalesce(content, element) AS document"
    )


def parse_documents(elements_df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Extract the payload columns and any velocity features supplied in the documents."""
    metadata_exprs = ("request_id", "element_no AS doc_no", "received_at", "wrapped")
    return extract_fields(
        elements_df, metadata_exprs, PAYLOAD_COLUMNS + VELOCITY_FEATURES, extra
    )


def load_requests(requests: DataFrame, stored: bool = False) -> LoadResult:
    """Load one typed row per valid document, keyed by ``request_id`` and ``doc_no``."""
    tagged_df = parse_documents(
        reject_non_objects(request_elements(requests)), REJECTION_COLUMNS
    )
    return split_rejected(tagged_df, "request_id", "doc_no", stored)
