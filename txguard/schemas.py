"""Payment column groups and input table schemas."""

PAYLOAD_COLUMNS = (
    "transfer_id",
    "transaction_id",
    "transaction_direction",
    "channel",
    "transaction_type",
    "source_bic",
    "source_account",
    "source_account_type",
    "source_country_code",
    "destination_bic",
    "destination_account",
    "destination_account_type",
    "destination_country_code",
    "currency",
    "amount",
    "fee",
    "charge_type",
    "charge_bearer",
    "country_code",
    "device_id",
    "ip_address",
    "latitude",
    "longitude",
)

# Model input features. Each group is listed in feature vector order.
NUMERIC_COLUMNS = ("amount", "fee", "latitude", "longitude")
DERIVED_FEATURES = (
    "log_amount",
    "log_fee",
    "fee_ratio",
    "has_geo",
    "has_device",
    "has_ip",
    "cross_bank",
    "cross_country",
)
VELOCITY_SUMS = ("amt_sum_2min", "amt_sum_5min", "amt_sum_1h", "amt_sum_1d")
VELOCITY_COUNTS = ("tx_count_5min", "tx_count_1h")
VELOCITY_DISTINCTS = (
    "distinct_device_5min",
    "distinct_ip_5min",
    "distinct_location_5min",
)
VELOCITY_FEATURES = VELOCITY_SUMS + VELOCITY_COUNTS + VELOCITY_DISTINCTS
NUMERIC_FEATURES = NUMERIC_COLUMNS + DERIVED_FEATURES + VELOCITY_FEATURES
CATEGORICAL_FEATURES = (
    "channel",
    "transaction_type",
    "device_id",
    "source_bic",
    "destination_bic",
    "source_account_type",
    "destination_account_type",
    "charge_bearer",
    "charge_type",
)

PAYLOAD_TYPES = {
    name: "double" if name in NUMERIC_COLUMNS else "string" for name in PAYLOAD_COLUMNS
}

# Exported snapshots wrap each value in a single-field struct.
_NESTED_VELOCITY_TYPES = {
    **dict.fromkeys(VELOCITY_SUMS, "struct<s: double>"),
    **dict.fromkeys(VELOCITY_COUNTS, "struct<c: bigint>"),
    **dict.fromkeys(VELOCITY_DISTINCTS, "struct<d: bigint>"),
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


TABLE_SCHEMAS = {
    "transfers": f"row_id bigint, indexed_at timestamp, event_ts timestamp, {to_ddl(PAYLOAD_TYPES)}",
    "export_pages": "page_id bigint, fetched_at timestamp, body string",
    "csv_lines": "line_id bigint, file_name string, line_text string",
    "score_requests": "request_id bigint, received_at timestamp, body string",
    "backend_replies": "reply_id bigint, replied_at timestamp, http_status int, body string",
    "stored_snapshot": f"source_account string, refreshed_at timestamp, {to_ddl(_NESTED_VELOCITY_TYPES)}",
    "scaler_params": (
        "model_version string, feature_no int, feature string, "
        "median_value double, center_value double, scale_value double"
    ),
    "category_params": "model_version string, feature_no int, feature string, category string, infrequent boolean",
    "model_trees": (
        "tree_id bigint, model_version string, model_kind string, nodes array<struct<"
        "feature_name: string, split_value: double, left_no: int, right_no: int, n_rows: int, mean_value: double>>"
    ),
    "rule_limits": "rule_id bigint, rule_set string, feature string, comparison string, limit_value double",
}


def document_key(column: str) -> str:
    """Return the field name used for ``column`` in JSON documents and CSV headers."""
    if column == "event_ts":
        return "@timestamp"
    if column in VELOCITY_FEATURES:
        return column
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)
