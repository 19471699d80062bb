"""Data quality profiling: field types, missing or invalid values, and duplicate payments."""

from pyspark.sql import DataFrame

from txguard.functions import variants
from txguard.functions.scalars import (
    columns,
    finite_or_null,
    replace_column_exprs,
    stack_rows,
)
from txguard.functions.times import utc_date
from txguard.plans.ingest import HAS_ID, PAYMENT_COLUMNS
from txguard.schemas import NUMERIC_COLUMNS, PAYLOAD_COLUMNS
from txguard.storage.scratch import materialize, materialize_summary

_JSON_TYPES = ("text", "number", "boolean", "nested", "null")


def profile_field_types(documents: DataFrame) -> DataFrame:
    """For each top-level key in the ``document`` variant, count documents by JSON type and those missing the key."""
    count_exprs = {
        f"n_{json_type}": f"count_if(kind = '{json_type}')" for json_type in _JSON_TYPES
    }
    explode_expr = f"posexplode_outer({variants.members('document')}) AS (position, field_name, value)"
    type_counts = (
        documents.selectExpr(
            "*", f"{variants.verbatim_members('document')} AS verbatim"
        )
        .selectExpr("verbatim", explode_expr)
        .selectExpr(
            "field_name",
            "position",
            f"{variants.json_type('value', 'verbatim[field_name]')} AS kind",
        )
        .groupBy("field_name")
        .agg(
            *columns({**count_exprs, "n_first": "count_if(coalesce(position, 0) = 0)"})
        )
    )
    type_counts = materialize_summary(type_counts, "field-types")
    # Every document, even an empty one, explodes to exactly one first row, so counting those avoids reparsing.
    n_documents = type_counts.selectExpr("coalesce(sum(n_first), 0)").first()[0]
    absent_expr = f"{n_documents}L - ({' + '.join(count_exprs)}) AS n_absent"
    return type_counts.filter(f"field_name <> '{variants.VERBATIM_KEY}'").selectExpr(
        "field_name", *count_exprs, absent_expr
    )


def profile_daily_field_quality(payments: DataFrame) -> DataFrame:
    """Count null, empty and non-finite values per arrival date and field. Scoring replaces these with defaults."""
    checks = {
        "n_null": {name: f"{name} IS NULL" for name in PAYMENT_COLUMNS},
        "n_empty": {
            name: f"{name} = ''"
            for name in PAYLOAD_COLUMNS
            if name not in NUMERIC_COLUMNS
        },
        "n_non_finite": {
            name: f"abs({name}) >= double('inf')" for name in NUMERIC_COLUMNS
        },
    }
    count_exprs = {
        f"{metric}_{name}": f"count_if({expr})"
        for metric, predicates in checks.items()
        for name, expr in predicates.items()
    }
    field_rows = [
        {
            "column_name": f"'{name}'",
            **{
                metric: f"{metric}_{name}" if name in predicates else "0L"
                for metric, predicates in checks.items()
            },
        }
        for name in PAYMENT_COLUMNS
    ]
    return (
        payments.groupBy(*columns({"arrival_date": utc_date("indexed_at")}))
        .agg(*columns({"n_rows": "count(*)", **count_exprs}))
        .selectExpr("arrival_date", "n_rows", stack_rows(field_rows))
        .selectExpr(
            "arrival_date",
            "column_name",
            "n_rows",
            *checks,
            f"(n_rows - {' - '.join(checks)}) / n_rows AS usable_share",
        )
    )


def find_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Report the row count, version count and overcounted amount for each duplicated ``transfer_id``.

    A first pass over the ID columns finds the few duplicates, so only their rows are compared in full.
    """
    payments_with_id = payments.filter(HAS_ID)
    id_counts = payments_with_id.groupBy("transfer_id").agg(
        *columns({"n_rows": "count(*)", "first_row_id": "min(row_id)"})
    )
    agg_exprs = {
        "n_versions": f"count(DISTINCT struct({', '.join(PAYMENT_COLUMNS)}))",
        "surplus_amount": "coalesce(sum(if(row_id = first_row_id, NULL, amount)), 0D)",
        "last_indexed_at": "max(indexed_at)",
    }
    return (
        payments_with_id.selectExpr(
            *replace_column_exprs(
                payments.columns,
                {name: finite_or_null(name) for name in NUMERIC_COLUMNS},
            )
        )
        .join(
            materialize(id_counts.filter("n_rows > 1"), "repeated-ids"), "transfer_id"
        )
        .groupBy("transfer_id", "n_rows", "first_row_id")
        .agg(*columns(agg_exprs))
        .selectExpr(
            "transfer_id",
            "n_rows",
            "n_versions",
            "first_row_id",
            "surplus_amount",
            "last_indexed_at",
        )
    )
