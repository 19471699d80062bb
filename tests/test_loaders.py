"""Tests for the JSON and CSV loaders, using synthetic inputs, many of them deliberately malformed."""

import json

import pytest

from tests.support import (
    timestamp_at,
    create_df,
    index_by_key,
    page_body,
    pages,
    requests,
    to_rows,
    settings,
)
from txguard.plans.quality import profile_field_types
from txguard.sources.catalog import conform_to_schema
from txguard.sources.csv_lines import load_csv_lines, read_csv_lines
from txguard.sources.pages import load_pages, load_page_documents
from txguard.sources.replies import load_replies
from txguard.sources.requests import load_requests


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "not_ansi"])
def ansi_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def non_null_fields(row: dict, *excluded: str) -> dict:
    return {
        name: value
        for name, value in row.items()
        if value is not None and name not in excluded
    }


def rejection_reasons(rejected_df) -> dict:
    return {
        key: row["reason"]
        for key, row in index_by_key(rejected_df, "source_id", "element_no").items()
    }


def test_invalid_field_does_not_reject_document_or_page(spark):
    document = {
        "@timestamp": "2025-03-10T07:00:05+07:00",
        "sourceAccount": 675459133656,
        "channel": "",
        "currency": True,
        "deviceId": {"make": ["星", 5]},
        "amount": " 600 ",
        "Amount": 1,
        "fee": "12,500",
        "latitude": [1],
        "longitude": True,
        "client": {"transferId": "nested"},
    }
    (row,) = to_rows(load_pages(pages(spark, [page_body(None, document)])).rows)
    assert non_null_fields(row, "page_id") == {
        "hit_no": 1,
        "event_ts": timestamp_at(5),
        "source_account": "675459133656",
        "channel": "",
        "currency": "true",
        "device_id": '{"make":["星",5]}',
        "amount": 600.0,
    }


def test_every_page_and_hit_is_either_loaded_or_rejected(spark):
    bodies = [
        None,
        page_body({})[:-2],
        page_body({}) + "}",
        '{"error": {"type": "expired"}}',
        '{"hits": {"hits": {"_source": {}}}}',
        page_body(),
        '{"hits": {"hits": [7, null, {}, {"_source": "{}"}, {"_source": {}}]}}',
    ]
    loaded = load_pages(pages(spark, bodies))
    assert set(index_by_key(loaded.rows, "page_id", "hit_no")) == {(6, 4)}
    assert rejection_reasons(loaded.rejected) == {
        **{(page, -1): "unreadable" for page in (0, 1, 2)},
        **{(page, -1): "no_list" for page in (3, 4)},
        **{(6, hit): "not_object" for hit in range(4)},
    }
    rejected = index_by_key(loaded.rejected, "source_id", "element_no")
    assert (rejected[1, -1]["raw_text"], rejected[6, 3]["raw_text"]) == (
        bodies[1],
        '{"_source":"{}"}',
    )


def test_keys_are_unescaped_and_duplicate_keys_use_last_value(spark):
    body = '{"hits": {"hits": [{"_source": {"amount": "x", "\\u0061mount": 2, "a b": null}}, {"_source": {}}]}}'
    assert (
        index_by_key(load_pages(pages(spark, [body])).rows, "hit_no")[0]["amount"] == 2
    )
    profile = index_by_key(
        profile_field_types(load_page_documents(pages(spark, [body])).rows),
        "field_name",
    )
    observed_types = {
        name: {column for column, count in row.items() if count == 1}
        for name, row in profile.items()
    }
    assert observed_types == {
        "amount": {"n_number", "n_absent"},
        "a b": {"n_null", "n_absent"},
    }


def test_non_string_values_in_string_fields_preserve_json_text(spark):
    numeric_fields = '"sourceAccount": 1234567890.0, "channel": 12e7, "currency": -0'
    body = page_body(None).replace(
        "null", "{" + numeric_fields + ', "d\\u0065viceId": {"z": 1.50, "a": "星"}}'
    )
    expected = {"source_account": "1234567890.0", "channel": "12e7", "currency": "-0"}
    (row,) = to_rows(load_pages(pages(spark, [body])).rows)
    assert non_null_fields(row, "page_id", "hit_no") == {
        **expected,
        "device_id": '{"z":1.50,"a":"星"}',
    }
    profile = index_by_key(
        profile_field_types(load_page_documents(pages(spark, [body])).rows),
        "field_name",
    )
    assert {
        name: (row["n_number"], row["n_nested"]) for name, row in profile.items()
    } == {
        "sourceAccount": (1, 0),
        "channel": (1, 0),
        "currency": (1, 0),
        "deviceId": (0, 1),
    }


@pytest.mark.parametrize("stored", [False, True])
def test_oversized_number_nulls_only_its_field_and_invalid_json_is_rejected(
    spark, stored
):
    overflow_body = f'{{"docs": [{{"amount": {"9" * 1200}, "fee": 2}}, {{"_source": {{"amount": 3}}}}]}}'
    malformed_bodies = [
        '{"docs": [{}]},"end of the body"',
        '{"docs": [{}]},"end of the body"]',
        '{"docs": [1e999, NaN]}',
    ]
    loaded = load_requests(requests(spark, [overflow_body, *malformed_bodies]), stored)
    assert sorted(
        loaded.rows.select("request_id", "doc_no", "amount", "fee").collect()
    ) == [(0, 0, None, 2), (0, 1, 3, None)]
    assert rejection_reasons(loaded.rejected) == {
        (request_id, -1): "unreadable" for request_id in (1, 2, 3)
    }


def test_request_element_is_wrapped_when_source_key_is_present(spark):
    document = {"amount": "1.5e+04", "tx_count_1h": "3"}
    elements = [
        document,
        {"_source": document, "fee": 1},
        {"_source": None, "amount": 1},
        "ping",
        {"_source": {}},
        {},
    ]
    requests_df = requests(
        spark, [elements, [], '{"docs": {"amount": 1}}', "amount=4000"]
    )
    loaded = load_requests(requests_df.union(requests_df))
    actual = {
        key: non_null_fields(row, "request_id", "doc_no", "received_at")
        for key, row in index_by_key(loaded.rows, "doc_no").items()
    }
    parsed_fields = {"amount": 15000.0, "tx_count_1h": 3.0}
    assert actual == {
        0: {"wrapped": False, **parsed_fields},
        1: {"wrapped": True, **parsed_fields},
        4: {"wrapped": True},
        5: {"wrapped": False},
    }
    assert rejection_reasons(loaded.rejected) == {
        (0, 2): "not_object",
        (0, 3): "not_object",
        (2, -1): "no_list",
        (3, -1): "unreadable",
    }


def test_wrapped_and_unwrapped_replies_flatten_identically(spark):
    result = {
        "amount": 5,
        "ml": {
            "outlier_score": "0.5",
            "is_anomaly": True,
            "band": "LOW",
            "model_id": "m",
        },
    }
    elements = [
        {"doc": {"_source": result}},
        result,
        None,
        {"error": {"type": "gone"}},
        {"ml": {"is_anomaly": "true"}},
    ]
    responses = [
        (200, json.dumps({"docs": elements})),
        (502, json.dumps({"docs": elements})),
        (200, "{"),
        (None, "{}"),
    ]
    rows = [
        dict(reply_id=n, replied_at=timestamp_at(n), http_status=status, body=body)
        for n, (status, body) in enumerate(responses)
    ]
    loaded = load_replies(create_df(spark, rows + rows, "backend_replies"))

    actual = {
        key: non_null_fields(row, "reply_id", "doc_no", "replied_at")
        for key, row in index_by_key(loaded.rows, "doc_no").items()
    }
    flattened = {
        "amount": 5.0,
        "outlier_score": 0.5,
        "is_anomaly": True,
        "band": "LOW",
        "model_id": "m",
    }
    assert actual == {
        0: flattened,
        1: flattened,
        2: {},
        3: {"error_type": "gone"},
        4: {},
    }
    assert index_by_key(loaded.rejected, "reply_id") == index_by_key(
        rows[1:], "reply_id"
    )


def test_each_csv_file_is_parsed_with_its_own_header(spark):
    long_text = '""x,' * 20_000
    files = {
        "a": [
            'amount,"deviceId",sourceAccount,amount',
            '5,"PELVO, 6""",007 ,9',
            'n/a,"",,',
            f'1,"{long_text}",6" disk,',
            '1,"cut off,,',
            "1,2,3",
            "1,2,3,4,5",
            "",
            None,
        ],
        "b": ["remark,@timestamp", "x,2025-03-10 00:00:01"],
        "unclosed header": ['"amount', "1"],
        "null header": [None, "1"],
    }
    file_lines = [(name, text) for name, texts in files.items() for text in texts]
    lines = [
        {"line_id": n, "file_name": name, "line_text": text}
        for n, (name, text) in enumerate(file_lines)
    ]
    loaded = load_csv_lines(create_df(spark, reversed(lines), "csv_lines"))
    assert {
        key: non_null_fields(row, "line_id", "file_name")
        for key, row in index_by_key(loaded.rows, "line_id").items()
    } == {
        1: {"amount": 5.0, "device_id": 'PELVO, 6"', "source_account": "007 "},
        2: {},
        3: {"amount": 1.0, "device_id": '"x,' * 20_000, "source_account": '6" disk'},
        10: {"event_ts": timestamp_at(1)},
    }
    assert rejection_reasons(loaded.rejected) == {
        (line_id, -1): "bad_line" for line_id in (4, 5, 6, 7, 8, 12, 14)
    }


def test_read_csv_lines_preserves_order_across_file_splits(spark, tmp_path):
    expected = []
    for name in ("a.csv", "b.csv"):
        lines = ["amount", *(f"{number}" for number in range(300))]
        (tmp_path / name).write_text("\r\n".join(lines))
        expected += lines
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines_by_id = index_by_key(read_csv_lines(spark, tmp_path), "line_id")
    assert {line_id: row["line_text"] for line_id, row in lines_by_id.items()} == dict(
        enumerate(expected, 1)
    )


def test_conform_to_schema_casts_loosely_typed_columns(spark):
    raw_df = spark.sql(
        "SELECT '15d' AS amount, 3 AS fee, 12 AS source_account, '2025-03-10 00:00:02' AS event_ts, 1 AS x"
    )
    assert non_null_fields(to_rows(conform_to_schema(raw_df))[0]) == {
        "fee": 3.0,
        "source_account": "12",
        "event_ts": timestamp_at(2),
        "x": 1,
    }
