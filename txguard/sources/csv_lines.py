"""Parse CSV extracts in which each file has its own header.

Spark's CSV reader applies one column order to all files. This module instead joins a small table of
headers to the lines, so a file of any size is parsed in parallel with one task per input split.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from txguard.functions.scalars import columns, pushdown_barrier
from txguard.schemas import PAYLOAD_COLUMNS, document_key
from txguard.sources.documents import LoadResult, build_cast_exprs
from txguard.storage.scratch import materialize, materialize_summary

_COLUMNS = ("event_ts", *PAYLOAD_COLUMNS)

# Quoting can only begin at the start of a field. Possessive quantifiers avoid stack overflows on very long fields.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'
_FIELD_AND_COMMA_PATTERN = rf'\G((?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+),'


def load_csv_lines(lines: DataFrame, stored: bool = False) -> LoadResult:
    """Parse ``line_id, file_name, line_text`` rows into typed columns, using each file's first line as its header.

    A line is rejected if it is empty, has an unclosed quote or has a different field count from the
    header. Rejected rows also include their ``file_name``.
    """
    with_header = (
        lines.join(_parse_headers(lines), "file_name")
        .filter("line_id <> _header_id")
        .selectExpr("*", f"{pushdown_barrier(_fields('line_text'))} AS _fields")
    )
    is_valid_expr = f"coalesce({_is_fully_parsed('line_text', '_fields')} AND size(_fields) = _n_fields, false)"
    field_exprs = {
        name: f"get(_fields, _positions[{index}])"
        for index, name in enumerate(_COLUMNS)
    }
    metadata_columns = ("line_id", "file_name", "is_sound")
    parsed = (
        with_header.selectExpr(
            "*",
            f"{is_valid_expr} AS is_sound",
            *(f"{expr} AS {name}" for name, expr in field_exprs.items()),
        )
        .selectExpr(
            *metadata_columns,
            "line_text",
            *(f"{_unquote(name)} AS {name}" for name in _COLUMNS),
        )
        .selectExpr(
            *metadata_columns,
            "if(is_sound, NULL, line_text) AS raw_text",
            *build_cast_exprs(_COLUMNS, str),
        )
    )
    if stored:
        parsed = materialize(parsed, "parsed")
    rejected = parsed.filter("NOT is_sound").selectExpr(
        "line_id AS source_id",
        "-1 AS element_no",
        "'bad_line' AS reason",
        "raw_text",
        "file_name",
    )
    return LoadResult(parsed.filter("is_sound").drop("is_sound", "raw_text"), rejected)


def read_csv_lines(spark: SparkSession, path: str | os.PathLike) -> DataFrame:
    """Read the lines of the CSV files at ``path``, numbered from 1 in order of file name and position."""
    lines = spark.read.text(os.fspath(path)).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )
    lines = materialize(lines, "csv-lines")
    splits = lines.groupBy("file_name", "split_start").agg(
        *columns({"n": "count(*)", "last": "max(position)"})
    )
    offsets = splits.selectExpr(
        "file_name",
        "split_start",
        "sum(n) OVER (ORDER BY file_name, split_start) - last AS offset",
    )
    with_offsets = lines.join(
        materialize_summary(offsets, "csv-splits"), ["file_name", "split_start"]
    )
    return with_offsets.selectExpr(
        "position + offset AS line_id", "file_name", "line_text"
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line ID, field count (null if the header is malformed) and column positions."""
    first_lines = lines.groupBy("file_name").agg(
        *columns({"_header_id": "min(line_id)", "header": "min_by(line_text, line_id)"})
    )
    positions = ", ".join(
        f"int(array_position(names, '{document_key(name)}')) - 1" for name in _COLUMNS
    )
    headers = (
        first_lines.selectExpr("*", f"{_fields('header')} AS fields")
        .selectExpr("*", f"transform(fields, field -> {_unquote('field')}) AS names")
        .selectExpr(
            "file_name",
            "_header_id",
            f"if({_is_fully_parsed('header', 'fields')}, size(fields), NULL) AS _n_fields",
            f"array({positions}) AS _positions",
        )
    )
    return materialize_summary(headers, "csv-headers")


def _fields(line: str) -> str:
    """Build a SQL expression that splits a line into fields, keeping quotes and stopping at an unclosed quote."""
    return f"regexp_extract_all(concat({line}, ','), r'{_FIELD_AND_COMMA_PATTERN}', 1)"


def _is_fully_parsed(line: str, fields: str) -> str:
    return f"({line} <> '' AND array_join({fields}, ',') = {line})"


def _unquote(field: str) -> str:
    """Build a SQL expression that unquotes and unescapes a field, returning null if it is empty."""
    unquoted_expr = (
        f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    )
    return (
        f"""CASE WHEN {field} IN ('', '""') THEN NULL """
        f"""WHEN startswith({field}, '"') AND endswith({field}, '"') THEN {unquoted_expr} ELSE {field} END"""
    )
