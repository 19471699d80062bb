"""Ingestion and profiling queries for raw exports, extracts, requests and replies."""

from pyspark.sql import DataFrame, SparkSession

from txguard.plans import ingest, quality
from txguard.sources.catalog import read_table
from txguard.sources.csv_lines import load_csv_lines
from txguard.sources.pages import load_pages, load_page_documents
from txguard.sources.replies import load_replies
from txguard.sources.requests import load_requests
from txguard.storage.scratch import create_scratch_folder


def extract_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each exported document into a typed row, and write CSV and JSON copies with all keys."""
    return ingest.extract(
        read_table(spark, data_dir, "export_pages"),
        create_scratch_folder(spark, "extract"),
    )


def load_transfers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid line of the CSV extracts into a typed row. Headers may differ between files."""
    load_result = load_csv_lines(read_table(spark, data_dir, "csv_lines"), stored=True)
    return ingest.land(load_result, create_scratch_folder(spark, "csv-payments"))


def unwrap_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document in the scoring requests into a typed row, with or without an envelope."""
    return load_requests(read_table(spark, data_dir, "score_requests")).rows


def flatten_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten logged scoring replies into one typed row per result, including error entries."""
    load_result = load_replies(
        read_table(spark, data_dir, "backend_replies"), stored=True
    )
    return ingest.land(load_result, create_scratch_folder(spark, "replies"))


def rejected_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records rejected by the page, request and CSV loaders, with reasons, and quarantine the raw text."""
    loaders = {
        "export_pages": load_pages,
        "score_requests": load_requests,
        "csv_lines": load_csv_lines,
    }
    rejected = {
        table: load(read_table(spark, data_dir, table)).rejected
        for table, load in loaders.items()
    }
    return ingest.quarantine(rejected, create_scratch_folder(spark, "quarantine")).drop(
        "raw_text"
    )


def merge_extract_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer export into the history and return the current row for each payment."""
    history = ingest.PaymentHistory(spark, create_scratch_folder(spark, "history"))
    history.rebuild(read_table(spark, data_dir, "transfers"))
    return history.merge(load_pages(read_table(spark, data_dir, "export_pages")).rows)


def document_schema_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every top-level key in the exported documents with its observed JSON types."""
    return quality.profile_field_types(
        load_page_documents(read_table(spark, data_dir, "export_pages")).rows
    )


def transfer_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and invalid values in the payment feed per day and field."""
    return quality.profile_daily_field_quality(read_table(spark, data_dir, "transfers"))


def repeated_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments, which inflate velocity features."""
    return quality.find_duplicate_payments(read_table(spark, data_dir, "transfers"))
