"""Shared loader helpers for exploding JSON bodies into documents and casting document fields."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from txguard.functions import variants
from txguard.functions.scalars import (
    alias_exprs,
    parse_number,
    quoted,
    replace_column_exprs,
)
from txguard.functions.times import parse_timestamp
from txguard.kernels.verbatim import LOSSY_NUMBER, VerbatimJsonRewriter
from txguard.schemas import (
    NUMERIC_COLUMNS,
    PAYLOAD_COLUMNS,
    VELOCITY_FEATURES,
    document_key,
)
from txguard.storage.scratch import materialize

REJECTION_COLUMNS = ("reason", "raw_text")

_TEXT_KEYS = tuple(
    document_key(name) for name in PAYLOAD_COLUMNS if name not in NUMERIC_COLUMNS
)
# Match a text field, or a key with a Unicode-escaped letter, whose value is nested or a number Spark would reformat.
_TEXT_KEY_PATTERN = rf'"(?:{"|".join(_TEXT_KEYS)})"|\\u00[4-7][^"]{{1,24}}"'
_LOSSY_TEXT_PATTERN = (
    rf'"(?=\s*+:\s*+(?:[\[{{]|-0|-?[0-9]++[.eE]))(?<={_TEXT_KEY_PATTERN})'
)
_LOSSY_VALUE_PATTERN = rf"[:,\[]\s*+{LOSSY_NUMBER}"


class LoadResult(NamedTuple):
    """A loader's valid rows, and its rejected records as ``source_id, element_no, reason, raw_text``.

    Each DataFrame parses the input when evaluated. If the loader was called with ``stored=True``, the
    input is instead parsed once and materialized to a scratch table that backs both.
    """

    rows: DataFrame
    rejected: DataFrame


def explode_json_array(df: DataFrame, array_path: str, wrapper_path: str) -> DataFrame:
    """Explode the array at ``array_path`` (e.g. ``hits.hits``) in each JSON ``body`` into one row per element.

    Replaces ``body`` with ``element_no``, the variant ``element``, its ``content`` at ``wrapper_path`` (if
    present), ``reason`` and ``raw_text``. A body with no elements yields one row with ``element_no`` -1. If
    the array is missing or unparseable, ``reason`` holds the rejection reason and ``raw_text`` the body.
    """
    # Without this setting a duplicate key makes the whole body unparseable; with it, the last value is used.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    passthrough_columns = [name for name in df.columns if name != "body"]
    is_well_formed = variants.is_well_formed("_parsed")
    content_expr = f"{variants.value_at('element', f'$.{wrapper_path}')} AS content"
    return (
        df.withColumn("_rewritten", _rewrite_json_if_needed(array_path, wrapper_path))
        .selectExpr(
            "*", f"{variants.parse_json('coalesce(_rewritten, body)')} AS _parsed"
        )
        .selectExpr(
            *passthrough_columns,
            "body",
            f"{is_well_formed} AS _readable",
            f"if({is_well_formed}, {variants.array_at('_parsed', f'$[0].{array_path}')}, NULL) AS _elements",
        )
        .selectExpr(
            *passthrough_columns,
            "_elements",
            "CASE WHEN NOT _readable THEN 'unreadable' WHEN _elements IS NULL THEN 'no_list' END AS reason",
            "if(_elements IS NULL, body, NULL) AS raw_text",
        )
        .selectExpr(
            *passthrough_columns,
            *REJECTION_COLUMNS,
            "posexplode_outer(_elements) AS (element_no, element)",
        )
        .selectExpr(
            *passthrough_columns,
            "coalesce(element_no, -1) AS element_no",
            "element",
            content_expr,
            *REJECTION_COLUMNS,
        )
    )


def _rewrite_json_if_needed(array_path: str, wrapper_path: str) -> Column:
    """Rewrite bodies that Spark's parser might reject or alter. Other bodies are not sent to Python and yield null."""
    rewriter = VerbatimJsonRewriter(
        array_path.split("."),
        wrapper_path.split("."),
        frozenset(_TEXT_KEYS),
        variants.VERBATIM_KEY,
    )

    def rewrite(bodies: pa.Array) -> pa.Array:
        return rewriter.rewrite(bodies)

    body = F.col("body")
    return F.arrow_udf(rewrite, StringType())(
        F.when(body.rlike(_LOSSY_TEXT_PATTERN) | body.rlike(_LOSSY_VALUE_PATTERN), body)
    )


def reject_non_objects(elements_df: DataFrame) -> DataFrame:
    """Set ``reason`` and ``raw_text`` on elements whose variant ``document`` is not a JSON object."""
    is_non_object = f"if(element_no < 0, false, NOT {variants.is_object('document')})"
    rejection_exprs = {"reason": "'not_object'", "raw_text": "to_json(element)"}
    replacements = {
        name: f"if({is_non_object}, {expr}, {name})"
        for name, expr in rejection_exprs.items()
    }
    return elements_df.selectExpr(
        *replace_column_exprs(elements_df.columns, replacements)
    )


def split_rejected(
    tagged_df: DataFrame, id_column: str, position_column: str, stored: bool = False
) -> LoadResult:
    """Split the input into valid rows and rejected rows (those with a non-null ``reason``)."""
    if stored:
        tagged_df = materialize(tagged_df, "parsed")
    rejected_df = tagged_df.filter("reason IS NOT NULL")
    return LoadResult(
        tagged_df.filter(f"{position_column} >= 0 AND reason IS NULL").drop(
            *REJECTION_COLUMNS
        ),
        rejected_df.selectExpr(
            f"{id_column} AS source_id",
            f"{position_column} AS element_no",
            *REJECTION_COLUMNS,
        ),
    )


def build_cast_exprs(
    column_names: Iterable[str], get_text_expr: Callable[[str], str]
) -> list[str]:
    """Build ``selectExpr`` arguments that cast the given columns from strings; invalid values become null."""
    parsers = {
        "event_ts": parse_timestamp,
        **dict.fromkeys(NUMERIC_COLUMNS + VELOCITY_FEATURES, parse_number),
    }
    return alias_exprs(
        {name: parsers.get(name, str)(get_text_expr(name)) for name in column_names}
    )


def extract_fields(
    documents_df: DataFrame,
    leading_exprs: Sequence[str],
    column_names: Sequence[str],
    trailing_exprs: Sequence[str] = (),
) -> DataFrame:
    """Select typed columns from the variant ``document``, between ``leading_exprs`` and ``trailing_exprs``."""
    field_exprs = build_cast_exprs(
        column_names, lambda name: f"_texts.{quoted(document_key(name))}"
    )
    with_text_df = documents_df.selectExpr(
        "*",
        f"{variants.to_string_struct('document', map(document_key, column_names))} AS _texts",
    )
    return with_text_df.selectExpr(*leading_exprs, *field_exprs, *trailing_exprs)
