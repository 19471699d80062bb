"""Helpers for building small inputs and comparing results. All payments in the tests are synthetic."""

import io
import json
import math
import random
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txguard.queries.catalog import resolve_sql_dependencies
from txguard.schemas import TABLE_SCHEMAS

START = datetime(2025, 3, 10, tzinfo=timezone.utc)


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def create_df(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    """Create a DataFrame with a DDL schema or a named input table's schema. Missing columns are null."""
    struct = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def payments(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a payments DataFrame, defaulting to sequential row IDs and `indexed_at` equal to the event time."""
    rows_with_defaults = (
        {"row_id": row_id, "indexed_at": row.get("event_ts") or START, **row}
        for row_id, row in enumerate(rows)
    )
    return create_df(spark, rows_with_defaults, "transfers")


def generate_payments(n_rows: int, seed: int = 1) -> list[dict]:
    """Generate three days of payments with bursts, account skew, late and future-dated rows, and invalid values."""
    rng = random.Random(seed)

    def maybe_replace(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.08 else value

    rows = []
    for row_id in rng.sample(range(n_rows), n_rows):
        seconds = 4 * 3600 * rng.randrange(18) + 30 * rng.randrange(14)
        rows.append(
            {
                "row_id": row_id,
                "indexed_at": timestamp_at(
                    seconds
                    + rng.choices(
                        [0, 1, 30, 31, 4000, 100_000, -20_000], [5, 20, 2, 2, 1, 1, 1]
                    )[0]
                ),
                "event_ts": maybe_replace(
                    timestamp_at(seconds),
                    None,
                    datetime(1970, 1, 1, tzinfo=timezone.utc),
                ),
                "transfer_id": maybe_replace(f"t{row_id}", None, "", "t1"),
                "source_account": maybe_replace(
                    rng.choice(["busy", f"a{row_id % 7}", f"b{row_id % 40}"]),
                    None,
                    "",
                    "-1",
                ),
                "destination_account": maybe_replace(f"a{row_id % 11}", None, "busy"),
                "channel": maybe_replace(
                    rng.choice(["APP", "WEB [OLD]", "WEB__OLD_"]),
                    None,
                    "",
                    "TELLER'S",
                    f"rare{row_id}",
                ),
                "source_bic": "HOME",
                "destination_bic": maybe_replace("HOME", None, "AWAY"),
                "amount": maybe_replace(
                    round(rng.lognormvariate(15, 2), 2),
                    None,
                    math.nan,
                    math.inf,
                    -2e8,
                    0.0,
                    4e8,
                ),
                "fee": maybe_replace(0.0, None, 2500.0),
                "device_id": maybe_replace("phone", None, "", "UNKNOWN", "tablet"),
                "ip_address": maybe_replace("10.0.0.1", None, f"10.0.1.{row_id}"),
                "latitude": maybe_replace(-31.625, None, -0.0, 0.0, math.nan),
                "longitude": maybe_replace(78.4, None, 78.401),
            }
        )
    return rows


def requests(spark: SparkSession, bodies: Iterable) -> DataFrame:
    """Create a requests DataFrame with sequential IDs. A list body is serialized as JSON under the `docs` key."""
    payloads = (
        json.dumps({"docs": body}) if isinstance(body, list) else body
        for body in bodies
    )
    rows = (
        {
            "request_id": request_id,
            "received_at": timestamp_at(request_id),
            "body": payload,
        }
        for request_id, payload in enumerate(payloads)
    )
    return create_df(spark, rows, "score_requests")


def page_body(*documents) -> str:
    return json.dumps(
        {"hits": {"hits": [{"_source": document} for document in documents]}}
    )


def pages(
    spark: SparkSession, bodies: Iterable[str | None], first_id: int = 0
) -> DataFrame:
    rows = (
        {"page_id": page_id, "fetched_at": timestamp_at(page_id), "body": body}
        for page_id, body in enumerate(bodies, first_id)
    )
    return create_df(spark, rows, "export_pages")


def to_rows(result: DataFrame | pa.Table | Sequence[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def index_by_key(result, *key_columns: str) -> dict:
    """Index rows by the key columns, asserting that the key is unique."""
    rows = to_rows(result)
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same multiset of rows, with a tolerance for doubles."""
    actual = to_rows(actual)
    expected = to_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_values = [
        str(v.timestamp() if isinstance(v, datetime) else v)
        for v in values
        if not isinstance(v, (float, list))
    ]
    return exact_values, [value for value in values if isinstance(value, float)]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=2 * tolerance) or (
            left != left and right != right
        )
    return left == right


def rank_correlation(left: dict, right: dict, column: str = "outlier_score") -> float:
    """Compute Spearman's rank correlation between two keyed results over the keys of `left`."""
    ranks = (
        pd.Series([result[key][column] for key in left]).rank()
        for result in (left, right)
    )
    return float(np.corrcoef(*ranks)[0, 1])


def explain_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and count the rows read by Parquet scans after pruning and predicate pushdown."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "Scan parquet" in scan.nodeName()
    )


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class SqlReference:
    """Runs the queries' reference SQL in DuckDB on a directory of tables, materializing each step once."""

    def __init__(self, data_dir: str):
        self.connection = duckdb.connect()
        self._done: set[str] = set()
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            self.connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")

    def __getitem__(self, name: str) -> pa.Table:
        for step, sql in resolve_sql_dependencies(name).items():
            if step not in self._done:
                self.connection.execute(f"CREATE TABLE {step} AS {sql}")
                self._done.add(step)
        return self.connection.sql(f"FROM {name}").to_arrow_table()
