"""Read the input tables with their declared schemas."""

import os

from pyspark.sql import DataFrame, SparkSession

from txguard.functions.scalars import parse_number, replace_column_exprs
from txguard.functions.times import parse_timestamp
from txguard.schemas import PAYLOAD_TYPES, TABLE_SCHEMAS
from txguard.session import apply_runtime_settings
from txguard.storage.files import Location

_RAW_TEXT_TABLES = ("export_pages", "csv_lines", "score_requests", "backend_replies")
_SMALL_BYTES_PER_CORE = 32 << 20


def read_input(spark: SparkSession, path: str | os.PathLike, table: str) -> DataFrame:
    """Read Parquet data using the schema of the named input table.

    Parsing is far more expensive than reading, so raw text tables too small to provide one row group
    per core are repartitioned across all cores first.
    """
    location = Location(spark, path)
    df = (
        apply_runtime_settings(spark)
        .read.schema(TABLE_SCHEMAS[table])
        .parquet(location.path)
    )
    if table in _RAW_TEXT_TABLES and location.exists():
        parallelism = spark.sparkContext.defaultParallelism
        if location.size() < parallelism * _SMALL_BYTES_PER_CORE:
            return df.repartition(parallelism, df.columns[0])
    return df


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir``."""
    return read_input(spark, f"{data_dir}/{table}.parquet", table)


def conform_to_schema(payments: DataFrame) -> DataFrame:
    """Cast ``event_ts`` and the payload columns to their declared types.

    Missing columns are added as nulls, and extra columns are left unchanged.
    """
    actual_types = dict(payments.dtypes)
    parsers = {"double": parse_number, "timestamp": parse_timestamp}
    cast_exprs = {}
    for name, data_type in {"event_ts": "timestamp", **PAYLOAD_TYPES}.items():
        if name not in actual_types:
            cast_exprs[name] = f"CAST(NULL AS {data_type})"
        elif actual_types[name] != data_type:
            string_expr = f"CAST({name} AS string)"
            cast_exprs[name] = (
                parsers[data_type](string_expr) if data_type in parsers else string_expr
            )
    return (
        payments.selectExpr(*replace_column_exprs(actual_types, cast_exprs))
        if cast_exprs
        else payments
    )
