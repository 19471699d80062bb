"""Tests for the ingestion jobs, using synthetic pages, some of them deliberately malformed."""

import csv
import json
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    index_by_key,
    page_body,
    pages,
    payments,
    to_rows,
    generate_payments,
)
from txguard.plans import ingest, lookup
from txguard.sources.pages import load_pages
from txguard.storage.tables import VersionedTable

DOCUMENTS = [
    {"transferId": "t1", "amount": 5, "Amount": 1, "deviceId": ' 星草, 6" '},
    {"transferId": "t2", "client": {"app": "7.2"}, "a.b": None, "tags": ["x"]},
]


def read_part_files(spark, path: Path) -> list[str]:
    (version_dir,) = VersionedTable(spark, path).paths()
    return [
        file.read_text(encoding="utf-8") for file in Path(version_dir).glob("part-*")
    ]


def read_csv_records(spark, path: Path) -> dict:
    return index_by_key(
        [
            row
            for text in read_part_files(spark, path)
            for row in csv.DictReader(text.splitlines())
        ],
        "transferId",
    )


def test_extract_preserves_all_keys_in_csv_and_json(spark, tmp_path, caplog):
    assert (
        ingest.extract(pages(spark, [page_body(*DOCUMENTS), "{"]), tmp_path).count()
        == 2
    )
    assert "1 pages or hits: unreadable" in caplog.text
    assert VersionedTable(spark, tmp_path / "rejected").read().first().raw_text == "{"

    text = "".join(read_part_files(spark, tmp_path / "json"))
    assert "星草" in text
    assert index_by_key(
        [json.loads(line) for line in text.splitlines()], "transferId"
    ) == index_by_key(DOCUMENTS, "transferId")
    empty_record = dict.fromkeys({*DOCUMENTS[0], *DOCUMENTS[1]}, "")
    assert read_csv_records(spark, tmp_path / "csv") == {
        "t1": {
            **empty_record,
            **{key: str(value) for key, value in DOCUMENTS[0].items()},
        },
        "t2": {
            **empty_record,
            "transferId": "t2",
            "client": '{"app":"7.2"}',
            "tags": '["x"]',
        },
    }
    assert sorted(
        row.row_id
        for row in ingest.read_payments(spark, tmp_path / "payments").collect()
    ) == [0, 1]


def test_extract_rerun_overwrites_output_unless_input_is_empty(spark, tmp_path):
    assert ingest.extract(pages(spark, [None, page_body()]), tmp_path).isEmpty()
    assert not list(tmp_path.iterdir())

    assert ingest.extract(pages(spark, [page_body({}, {})]), tmp_path).count() == 2
    assert "".join(read_part_files(spark, tmp_path / "json")) == "{}\n{}\n"
    assert (
        sum(
            len(text.splitlines()) - 1
            for text in read_part_files(spark, tmp_path / "csv")
        )
        == 2
    )

    wide_document = {"transferId": "t3", **{f"key{i}": str(i) for i in range(1499)}}
    ingest.extract(pages(spark, [page_body(wide_document)]), tmp_path)
    assert read_csv_records(spark, tmp_path / "csv") == {"t3": wide_document}


def test_extract_preserves_numbers_outside_double_range(spark, tmp_path):
    document = (
        f'{{"amount":{"9" * 1200},"fee":1e999,"sourceAccount":1.0,"transferId":"t"}}'
    )
    ingest.extract(pages(spark, [page_body(None).replace("null", document)]), tmp_path)
    assert "".join(read_part_files(spark, tmp_path / "json")) == document + "\n"
    assert read_csv_records(spark, tmp_path / "csv") == {
        "t": {
            "transferId": "t",
            "sourceAccount": "1.0",
            "fee": "1e999",
            "amount": "9" * 1200,
        }
    }


def test_merge_upserts_whole_records_and_can_be_retried_after_failure(
    spark, tmp_path, monkeypatch
):
    history = ingest.PaymentHistory(spark, tmp_path)
    indexed_rows = [
        ("same", 1.0),
        ("same", float("nan")),
        ("emptied", 2.0),
        ("old", 3.0),
        ("", 4.0),
    ]
    history.rebuild(
        payments(
            spark,
            ({"transfer_id": key, "amount": amount} for key, amount in indexed_rows),
        )
    )
    bodies = [
        page_body({"transferId": "new", "amount": 1}, {}),
        page_body(*({"transferId": k} for k in ("new", "same", "emptied"))),
    ]
    export_df = load_pages(pages(spark, bodies)).rows

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(history.current, "_publish", lambda version: 1 / 0)
        history.merge(export_df)
    assert index_by_key(history.current.read(), "transfer_id").keys() == {
        "same",
        "emptied",
        "old",
    }

    merged_df = history.merge(export_df)
    actual = {
        key: (row["merge_action"], row["amount"])
        for key, row in index_by_key(merged_df, "transfer_id").items()
    }
    assert actual == {
        "same": ("kept", None),
        "emptied": ("updated", None),
        "old": ("kept", 3),
        "new": ("inserted", None),
    }
    assert {row.merge_action for row in history.merge(export_df).collect()} == {"kept"}
    assert_same_rows(history.current.read(), merged_df.drop("merge_action"))
    assert [
        VersionedTable(spark, tmp_path / f"{side}_without_id").read().count()
        for side in ("indexed", "exported")
    ] == [1, 1]


def test_incremental_refresh_resumes_from_last_watermark(spark, tmp_path):
    event_offsets = {"idle": -100, "recent": -10}
    payments_df = payments(
        spark,
        (
            {"source_account": key, "event_ts": timestamp_at(seconds), "amount": 1.0}
            for key, seconds in event_offsets.items()
        ),
    )
    table = VersionedTable(spark, tmp_path)
    table.replace(
        lookup.flatten_snapshot(
            lookup.build_snapshot(payments_df.limit(0), timestamp_at(0))
        )
    )

    def run_refresh(seconds: int) -> dict:
        return {
            row.source_account: row.merge_action
            for row in lookup.refresh_changed_accounts(
                table, payments_df, timestamp_at(seconds)
            ).collect()
        }

    assert [run_refresh(0), run_refresh(0), run_refresh(600)] == [
        {"idle": "inserted"},
        {"idle": "kept"},
        {"idle": "kept", "recent": "inserted"},
    ]
    assert {row.source_account: row.amt_sum_2min for row in table.read().collect()} == {
        "idle": 1,
        "recent": 0,
    }
    assert table.notes()["processed_until"] == timestamp_at(570).isoformat()


def test_snapshot_counts_future_payments_unless_excluded(spark):
    payments_df = payments(
        spark,
        [
            {"source_account": "a", "event_ts": timestamp_at(seconds), "amount": 1.0}
            for seconds in (0, 9999)
        ],
    )
    assert [
        lookup.build_snapshot(payments_df, timestamp_at(0), include_future)
        .first()
        .tx_count_5min
        for include_future in (True, False)
    ] == [2, 1]


def test_refresh_history_is_partitioned_by_date(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    lookup.write_refresh_history(payments(spark, generate_payments(100)), table)
    partition_rows = to_rows(
        spark.read.parquet(f"{table.paths()[0]}/as_of_date=2025-03-10")
    )
    assert partition_rows and all(
        timestamp_at(0) <= row["as_of"] < timestamp_at(86_400) for row in partition_rows
    )
