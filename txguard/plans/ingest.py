"""Ingest raw exports, extracts and logs into tables, quarantining invalid records."""

import logging
import os
from collections.abc import Mapping, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from txguard.functions import variants
from txguard.functions.scalars import finite_or_null, literal, replace_column_exprs
from txguard.schemas import NUMERIC_COLUMNS, PAYLOAD_COLUMNS
from txguard.session import run_concurrently, clone_session
from txguard.sources.catalog import conform_to_schema
from txguard.sources.csv_lines import load_csv_lines, read_csv_lines
from txguard.sources.documents import LoadResult
from txguard.sources.pages import load_pages
from txguard.storage.files import Location
from txguard.storage.scratch import collect_bounded, materialize
from txguard.storage.tables import VersionedTable, publish

log = logging.getLogger(__name__)

PAYMENT_COLUMNS = ("event_ts", *PAYLOAD_COLUMNS)
HAS_ID = "coalesce(transfer_id <> '', false)"

# Exceeding this limit means data values were used as keys, which would make the table unusably wide.
_MAX_CSV_COLUMNS = 20_000


def land(result: LoadResult, output_path: str | os.PathLike) -> DataFrame:
    """Publish a load result as the ``rows`` and ``rejected`` tables, and return the published ``rows``."""
    folder = Location(result.rows.sparkSession, output_path)
    writes = (
        lambda: publish(result.rows, folder / "rows"),
        lambda: publish(result.rejected, folder / "rejected"),
    )
    return run_concurrently(folder.spark, *writes)[0]


def read_payments(
    spark: SparkSession, path: str | os.PathLike, file_format: str = "parquet"
) -> DataFrame:
    """Read payments from CSV extracts, Parquet files or a published table, deriving ``row_id`` if it is missing."""
    if file_format == "csv":
        payments, rejected = load_csv_lines(read_csv_lines(spark, path), stored=True)
        if n_rejected := rejected.count():
            log.warning(
                "%d broken lines in %s were skipped; load-csv sets them aside",
                n_rejected,
                path,
            )
    else:
        payments = read_published(spark, path)
    if "row_id" in payments.columns:
        return conform_to_schema(payments)
    if "line_id" in payments.columns:
        return conform_to_schema(payments.selectExpr("line_id AS row_id", "*"))
    if "hit_no" in payments.columns:
        page_size = payments.selectExpr("coalesce(max(hit_no), 0) + 1").first()[0]
        return conform_to_schema(
            payments.selectExpr(f"page_id * {page_size} + hit_no AS row_id", "*")
        )
    raise ValueError(
        f"the payments at {path} need a unique row_id to order equal times"
    )


def read_published(spark: SparkSession, path: str | os.PathLike) -> DataFrame:
    """Read the current version of a published table, falling back to plain Parquet."""
    table = VersionedTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(os.fspath(path))


def extract(pages: DataFrame, output_path: str | os.PathLike) -> DataFrame:
    """Parse export pages into a typed ``payments`` table, plus ``csv`` and ``json`` copies that keep every key.

    Invalid pages and hits are logged and written to ``rejected``. If no document is found, nothing is
    written and any previous extract is preserved. Returns the typed payments.
    """
    spark = pages.sparkSession
    folder = Location(spark, output_path)
    verbatim_json = variants.verbatim_json(variants.verbatim_members("document"))
    document_exprs = (
        f"coalesce({verbatim_json}, to_json(document)) AS json",
        f"{variants.to_string_map('document')} AS fields",
    )
    parsed, rejected = load_pages(pages, stored=True, extra=document_exprs)
    for reason, count in rejected.groupBy("reason").count().collect():
        log.warning("skipped %d pages or hits: %s", count, reason)
    payments = parsed.drop("json", "fields")
    if parsed.isEmpty():
        log.warning("the pages hold no document; nothing is written")
        return payments
    return run_concurrently(
        spark,
        lambda: publish(payments, folder / "payments"),
        lambda: VersionedTable(spark, folder / "rejected").replace(rejected),
        lambda: VersionedTable(spark, folder / "json").replace(
            parsed.selectExpr("json AS value"), "text"
        ),
        lambda: _write_csv(parsed.select("fields"), folder / "csv"),
    )[0]


def _write_csv(documents: DataFrame, output_path: Location) -> None:
    """Write one CSV column per distinct key. If there are no keys, write one unnamed empty field per document."""
    keys_df = documents.selectExpr("explode(map_keys(fields)) AS key").filter(
        f"key <> '{variants.VERBATIM_KEY}'"
    )
    keys = sorted(
        collect_bounded(keys_df.distinct(), _MAX_CSV_COLUMNS, "different keys")[
            "key"
        ].to_pylist()
    )
    if not keys:
        blank_rows = documents.selectExpr("'' AS value").toDF("")
        VersionedTable(documents.sparkSession, output_path).replace(
            blank_rows, "csv", options={"emptyValue": '""'}
        )
        return
    value_exprs = [f"fields[{literal(key)}]" for key in keys]

    # Keys may differ only in case, which the writer accepts only in a case-sensitive session.
    session = clone_session(documents.sparkSession, {"spark.sql.caseSensitive": "true"})
    view = f"documents_{uuid4().hex}"
    documents.createGlobalTempView(view)
    try:
        view_df = session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
        VersionedTable(session, output_path).replace(
            view_df.selectExpr(*value_exprs).toDF(*keys), "csv"
        )
    finally:
        session.catalog.dropGlobalTempView(view)


def quarantine(
    rejected: Mapping[str, DataFrame], output_path: str | os.PathLike
) -> DataFrame:
    """Publish rejected records, tagged by source table, with the raw text needed to repair and replay them."""
    tagged_dfs = (
        df.selectExpr(
            f"{literal(table)} AS source_table",
            "source_id",
            "element_no",
            "reason",
            "raw_text",
        )
        for table, df in rejected.items()
    )
    return publish(reduce(DataFrame.union, tagged_dfs), output_path)


def get_latest_versions(payments: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``transfer_id``, keeping the latest row by ``order_by`` and dropping rows without an id.

    Spark also applies the rank limit before the shuffle, so heavily duplicated payments do not cause skew.
    """
    rank = f"row_number() OVER (PARTITION BY transfer_id ORDER BY {', '.join(f'{name} DESC' for name in order_by)})"
    return (
        payments.filter(HAS_ID)
        .selectExpr("*", f"{rank} AS _rank")
        .filter("_rank = 1")
        .drop("_rank")
    )


class PaymentHistory:
    """Maintains the latest row per ``transfer_id`` in ``current``; rows without an id go to separate tables."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.folder = Location(spark, path)
        self.current = VersionedTable(spark, self.folder / "current")

    def rebuild(self, indexed: DataFrame) -> None:
        """Run a full refresh from the payment index, taking each payment's last row as its current version."""
        cleaned = indexed.selectExpr(
            *replace_column_exprs(
                ("row_id", *PAYMENT_COLUMNS),
                {name: finite_or_null(name) for name in NUMERIC_COLUMNS},
            )
        )
        run_concurrently(
            self.folder.spark,
            lambda: self.current.replace(
                get_latest_versions(cleaned, ["row_id"]).drop("row_id")
            ),
            lambda: publish(
                indexed.filter(f"NOT {HAS_ID}"), self.folder / "indexed_without_id"
            ),
        )

    def merge(self, extracted: DataFrame) -> DataFrame:
        """Upsert new and changed payments from an export, and return all payments with their ``merge_action``.

        The table is updated atomically at the end, so an interrupted merge is safe to retry.
        """
        extracted = materialize(extracted, "export")
        existing = self.current.read()
        row_struct = f"struct({', '.join(PAYMENT_COLUMNS)})"
        changes = (
            get_latest_versions(extracted, ["page_id", "hit_no"])
            .join(
                existing.selectExpr("transfer_id", f"{row_struct} AS old"),
                "transfer_id",
                "left",
            )
            .filter(f"NOT old <=> {row_struct}")
            .selectExpr(
                *PAYMENT_COLUMNS,
                "if(old IS NULL, 'inserted', 'updated') AS merge_action",
            )
        )
        missing_id_table = VersionedTable(
            self.folder.spark, self.folder / "exported_without_id"
        )
        changes, _ = run_concurrently(
            self.folder.spark,
            lambda: materialize(changes, "changed-payments"),
            lambda: missing_id_table.upsert(
                extracted.filter(f"NOT {HAS_ID}"), ["page_id", "hit_no"]
            ),
        )
        self.current.upsert(changes.drop("merge_action"), ["transfer_id"])
        unchanged = existing.join(changes, "transfer_id", "left_anti").selectExpr(
            "*", "'kept' AS merge_action"
        )
        return changes.unionByName(unchanged)
