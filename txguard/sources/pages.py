"""Loaders for index export pages: ``{"hits": {"hits": [{"_source": document}, ...]}}``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txguard.schemas import PAYLOAD_COLUMNS
from txguard.sources.documents import (
    REJECTION_COLUMNS,
    LoadResult,
    explode_json_array,
    extract_fields,
    reject_non_objects,
    split_rejected,
)

_HIT_KEY_COLUMNS = ("page_id", "hit_no")


def load_page_documents(pages: DataFrame) -> LoadResult:
    """Load the raw exported documents as ``page_id``, ``hit_no`` and the variant ``document``."""
    return split_rejected(_parse_hits(pages), *_HIT_KEY_COLUMNS)


def load_pages(
    pages: DataFrame, stored: bool = False, extra: Sequence[str] = ()
) -> LoadResult:
    """Load the exported documents as typed payments: ``page_id``, ``hit_no``, ``event_ts`` and the payload.

    ``extra`` expressions over the variant ``document`` are appended as additional columns.
    """
    return split_rejected(
        extract_fields(
            _parse_hits(pages),
            _HIT_KEY_COLUMNS,
            ("event_ts", *PAYLOAD_COLUMNS),
            (*extra, *REJECTION_COLUMNS),
        ),
        *_HIT_KEY_COLUMNS,
        stored
    )


def _parse_hits(pages: DataFrame) -> DataFrame:
    hits_df = explode_json_array(
        pages.select("page_id", "body"), "hits.hits", "_source"
    )
    tagged_df = reject_non_objects(hits_df.withColumnRenamed("content", "document"))
    return tagged_df.selectExpr(
        "page_id", "element_no AS hit_no", "document", *REJECTION_COLUMNS
    )
