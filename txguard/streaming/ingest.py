"""Incremental ingestion of export pages into the payments table."""

import os

from pyspark.sql import DataFrame, SparkSession

from txguard.plans.ingest import HAS_ID, get_latest_versions
from txguard.session import run_concurrently
from txguard.sources.pages import load_pages
from txguard.storage.scratch import materialize
from txguard.storage.tables import VersionedTable
from txguard.streaming.job import BatchLog, StreamingJob

_VERSION_COLUMNS = ("page_id", "hit_no")


class PageIngestJob(StreamingJob):
    """Upserts each payment's latest version by ``(page_id, hit_no)`` into ``payments``, regardless of arrival order."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        super().__init__(spark, path)
        self.payments = VersionedTable(spark, self.folder / "payments")
        self.rejected = BatchLog(self.folder / "rejected")
        self.without_id = BatchLog(self.folder / "without_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        extracted_df, rejected_df = load_pages(batch_df)
        extracted_df = materialize(extracted_df, "extracted")
        run_concurrently(
            self.spark,
            lambda: self.payments.upsert(
                get_latest_versions(extracted_df, _VERSION_COLUMNS),
                ["transfer_id"],
                _VERSION_COLUMNS,
            ),
            lambda: self.rejected.append(rejected_df, batch_id),
            lambda: self.without_id.append(
                extracted_df.filter(f"NOT {HAS_ID}"), batch_id
            ),
        )
