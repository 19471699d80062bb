"""Compare the four window operators with brute-force results on ties, window boundaries, gaps and extreme values."""

import math
import random
from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    index_by_key,
    to_rows,
    settings,
)
from txguard.functions.times import DAY, HOUR, MINUTE, to_micros
from txguard.operators import hot_keys, on_arrival, trailing
from txguard.operators.hot_keys import Cuts, find_hot_keys, compute_hot_key_threshold
from txguard.operators.measures import Count, Distinct, Sum
from txguard.operators.on_arrival import measure_on_arrival
from txguard.operators.past_snapshots import compute_point_in_time_snapshots
from txguard.operators.snapshots import compute_snapshot
from txguard.operators.trailing import with_trailing_measures

SCHEMA = "id bigint, key string, made timestamp, arrived timestamp, amount double, device string"
MEASURES = (
    Sum("sum_2min", 2 * MINUTE, "amount"),
    Sum("sum_1h", HOUR, "amount"),
    Count("rows_5min", 5 * MINUTE),
    Count("devices_1d", DAY, "device"),
    Distinct("distinct_5min", 5 * MINUTE, "device"),
    Distinct("distinct_1h", HOUR, "device"),
)
NAMES = [measure.name for measure in MEASURES]


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    rng = random.Random(7)
    edge_case_timestamps = [
        None,
        datetime(1969, 12, 31, 23, 59, 30, tzinfo=timezone.utc),
        datetime(2200, 1, 1, tzinfo=timezone.utc),
    ]
    edge_case_amounts = [None, math.nan, math.inf, 0.0, -250.75, 1e300, 3e19, 1e-7]
    rows = []
    for row_id in rng.sample(range(-500, 500), 700):
        seconds = rng.choice(
            [
                3600,
                60 * rng.randrange(180),
                60 * rng.randrange(180) + 1e-6,
                rng.uniform(0, 1e5),
            ]
        )
        rows.append(
            {
                "id": row_id,
                "key": rng.choices(["hot", "warm", "", f"k{row_id % 9}"], [5, 3, 1, 2])[
                    0
                ],
                "made": (
                    rng.choice(edge_case_timestamps)
                    if rng.random() < 0.05
                    else timestamp_at(seconds)
                ),
                "arrived": timestamp_at(
                    seconds + rng.choice([0, 0, 1, 1, 59, 200, 4000, -500, 90_000])
                ),
                "amount": (
                    rng.choice(edge_case_amounts)
                    if rng.random() < 0.05
                    else rng.randrange(10**9) / 100
                ),
                "device": rng.choice(
                    [None, "", "common", "common", f"d{row_id % 40}", f"own{row_id}"]
                ),
            }
        )
    return rows


def compute_expected_measures(
    candidates: list[dict], window_end: datetime | None
) -> dict:
    """Compute each measure over the candidates with an event time at or after ``window_end`` minus its width."""
    expected = {}
    for measure in MEASURES:
        window_rows = [
            row
            for row in candidates
            if row["made"] >= window_end - timedelta(microseconds=measure.width)
        ]
        non_null_values = [
            value
            for row in window_rows
            if (value := row.get(measure.value, 1)) is not None
        ]
        if isinstance(measure, Sum):
            expected[measure.name] = math.fsum(filter(math.isfinite, non_null_values))
        else:
            expected[measure.name] = len(
                set(non_null_values)
                if isinstance(measure, Distinct)
                else non_null_values
            )
    return expected


def filter_by_key(rows: list[dict], key: str) -> list[dict]:
    return [row for row in rows if row["key"] == key and row["made"]]


def get_preceding_rows(rows: list[dict], row: dict) -> list[dict]:
    sort_key = (row["made"], row["id"])
    return [
        other
        for other in filter_by_key(rows, row["key"])
        if row["made"] and (other["made"], other["id"]) < sort_key
    ]


def truncate_to_minute(timestamp: datetime) -> datetime:
    return timestamp.replace(second=0, microsecond=0)


@pytest.fixture(params=range(5))
def arbitrary_cuts(request, rows, monkeypatch):
    """Treat every key as hot, with random slice boundaries: sparse, clustered, and exactly on rows and window edges."""
    rng = random.Random(request.param)

    def generate_cuts(column: str) -> Cuts:
        sort_keys = sorted(
            (to_micros(row[column]), row["id"]) for row in rows if row[column]
        )
        boundaries = []
        for _ in range(rng.randint(1, 8)):
            start, offset = rng.randrange(len(sort_keys)), rng.choice(
                [0, 0, 1, -1, -HOUR, -DAY, 5 * MINUTE]
            )
            boundaries += [
                (time + offset, tiebreaker)
                for time, tiebreaker in sort_keys[start : start + rng.choice([1, 10])]
            ]
        return Cuts(tuple(sorted(boundaries)))

    all_keys_hot = SimpleNamespace(
        include=lambda key: "true",
        cuts=(generate_cuts("made"), generate_cuts("arrived")),
    )
    for module in (trailing, on_arrival):
        monkeypatch.setattr(module, "find_hot_keys", lambda *_, **__: all_keys_hot)


def test_window_results_are_independent_of_slice_boundaries(
    spark, rows, arbitrary_cuts
):
    check_trailing_windows(spark, rows)
    check_windows_on_arrival(spark, rows)


def test_rows_skipping_same_slices_can_differ_in_window_membership(spark, monkeypatch):
    """Both early rows are next needed in the last slice, but only the second is in the middle slice's 1h window."""
    event_seconds = [0, 3000, 5000]
    rows = [
        {
            "id": seconds,
            "key": "a",
            "made": timestamp_at(seconds),
            "amount": 1.0,
            "device": None,
        }
        for seconds in event_seconds
    ]
    cuts = Cuts(
        tuple((2 * to_micros(timestamp_at(seconds)), 0) for seconds in (4000, 6000))
    )
    all_keys_hot = SimpleNamespace(
        include=lambda key: "true", cuts=[SimpleNamespace(transformed=lambda *_: cuts)]
    )
    monkeypatch.setattr(trailing, "find_hot_keys", lambda *_: all_keys_hot)
    check_trailing_windows(spark, rows)


def test_trailing_windows(spark, rows, key_handling):
    check_trailing_windows(spark, rows)


def check_trailing_windows(spark, rows: list[dict]) -> None:
    result_df = with_trailing_measures(
        create_df(spark, rows, SCHEMA), "key", "made", "id", MEASURES, keep=["id"]
    )
    assert_same_rows(
        result_df,
        [
            {
                "id": row["id"],
                **compute_expected_measures(get_preceding_rows(rows, row), row["made"]),
            }
            for row in rows
        ],
        1e-15,
    )


@pytest.mark.parametrize(
    ("first", "last"),
    [(7200, 7200), (7140, 7320), (89_000, 91_000), (0, 9000), (-9, -1)],
)
def test_preaggregated_history_contributes_to_target_rows(
    spark, rows, key_handling, first, last
):
    target_rows = [
        row
        for row in rows
        if row["id"] % 5
        and (
            not row["made"] or timestamp_at(first) <= row["made"] <= timestamp_at(last)
        )
    ]
    condition = f"id IN ({', '.join(str(row['id']) for row in target_rows)})"
    result_df = with_trailing_measures(
        create_df(spark, rows, SCHEMA), "key", "made", "id", MEASURES, ["id"], condition
    )
    assert_same_rows(
        result_df,
        [
            {
                "id": row["id"],
                **compute_expected_measures(get_preceding_rows(rows, row), row["made"]),
            }
            for row in target_rows
        ],
        1e-15,
    )


@pytest.mark.parametrize(
    "measure", [MEASURES[1], MEASURES[-1]], ids=lambda measure: measure.name
)
def test_trailing_windows_with_single_measure_type(spark, rows, key_handling, measure):
    result_df = with_trailing_measures(
        create_df(spark, rows, SCHEMA), "key", "made", "id", [measure], keep=["id"]
    )
    expected = [
        {
            "id": row["id"],
            measure.name: compute_expected_measures(
                get_preceding_rows(rows, row), row["made"]
            )[measure.name],
        }
        for row in rows
    ]
    assert_same_rows(result_df, expected, 1e-15)


def test_windows_on_arrival(spark, rows, key_handling):
    check_windows_on_arrival(spark, rows)


def check_windows_on_arrival(spark, rows: list[dict]) -> None:
    expected = []
    for row in (row for row in rows if row["made"] and row["id"] > -300):
        min_event_time = row["arrived"] - timedelta(hours=2)
        visible_rows = [
            other
            for other in get_preceding_rows(rows, row)
            if (other["arrived"], other["id"]) < (row["arrived"], row["id"])
            and other["made"] >= min_event_time
        ]
        values = compute_expected_measures(visible_rows, row["made"])
        expected.append(
            {
                "id": row["id"],
                **{
                    n: min(v, 4) if n.startswith("distinct") else v
                    for n, v in values.items()
                },
            }
        )

    options = {
        "asks": "id > -300",
        "oldest": "arrived - INTERVAL 2 HOURS",
        "keep": ["id"],
        "count_distinct_to": 4,
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        result_df = measure_on_arrival(
            create_df(spark, rows, SCHEMA),
            "key",
            "made",
            "arrived",
            "id",
            MEASURES,
            **options,
        )
        assert_same_rows(result_df, expected, 1e-15)


def test_point_in_time_snapshots(spark, rows, key_handling):
    refreshes = [
        {
            "key": row["key"],
            "as_of": truncate_to_minute(row["arrived"])
            + timedelta(minutes=row["id"] % 8),
        }
        for row in rows
    ]
    refreshes += [
        {"key": "nobody", "as_of": timestamp_at(60)},
        {"key": None, "as_of": timestamp_at(60)},
    ]
    expected = []
    for key, as_of in {
        (refresh["key"], refresh["as_of"])
        for refresh in refreshes
        if refresh["key"] is not None
    }:
        visible_rows = [
            row for row in filter_by_key(rows, key) if row["arrived"] < as_of
        ]
        matched = any(row["made"] >= as_of - timedelta(days=1) for row in visible_rows)
        expected.append(
            {
                "key": key,
                "as_of": as_of,
                "matched": matched,
                **compute_expected_measures(visible_rows, as_of),
            }
        )

    refreshes_df = create_df(spark, refreshes, "key string, as_of timestamp")
    result_df = compute_point_in_time_snapshots(
        create_df(spark, rows, SCHEMA), "key", "made", "arrived", MEASURES, refreshes_df
    )
    assert_same_rows(result_df, expected, 1e-15)


@pytest.mark.parametrize("estimate", [False, True])
def test_snapshot_as_of_single_timestamp(spark, rows, estimate):
    as_of = timestamp_at(3640)
    null_key_rows = [{**rows[0], "key": None, "made": as_of}]
    expected = [
        {
            "key": key,
            "as_of": as_of,
            **compute_expected_measures(
                filter_by_key(rows, key), truncate_to_minute(as_of)
            ),
        }
        for key in {r["key"] for r in rows}
    ]
    assert_same_rows(
        compute_snapshot(
            create_df(spark, rows + null_key_rows, SCHEMA),
            "key",
            "made",
            as_of,
            MEASURES,
            estimate,
        ),
        expected,
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    devices_df = spark.range(100_000).selectExpr(
        "'a' AS key", "timestamp'2025-03-10 00:00:00Z' AS made", "string(id) AS device"
    )
    measures = [Distinct("n", HOUR, "device")]
    baseline_estimate, estimate_with_duplicates = (
        compute_snapshot(df, "key", "made", timestamp_at(0), measures, estimate=True)
        .first()
        .n
        for df in (
            devices_df,
            devices_df.union(devices_df).union(devices_df).repartition(5),
        )
    )
    assert (
        baseline_estimate
        == estimate_with_duplicates
        == pytest.approx(100_000, rel=0.05)
    )


def test_rejects_zero_window_width():
    with pytest.raises(ValueError, match="positive width"):
        Sum("nothing", 0, "amount")


def test_slice_index_counts_boundaries_at_or_before_sort_key(spark):
    boundaries = (
        (-(10**15), 0),
        *((100 * n, n % 3) for n in range(20)),
        (2000, 1),
        (2000, 4),
        (10**17, 0),
    )
    sort_keys = [
        (time + offset, tiebreaker)
        for time, _ in boundaries
        for offset in (-40, -1, 0, 1, 40)
        for tiebreaker in range(-1, 6)
    ]
    df = create_df(
        spark,
        ({"time": time, "tie": tiebreaker} for time, tiebreaker in sort_keys),
        "time bigint, tie bigint",
    )
    slice_indices = [
        row["slice"]
        for row in to_rows(
            df.selectExpr(f"{Cuts(boundaries).slice_of('time', 'tie')} AS slice")
        )
    ]
    assert slice_indices == [
        sum(boundary <= sort_key for boundary in boundaries) for sort_key in sort_keys
    ]


def test_hot_key_threshold_scales_with_table_size(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert [
            compute_hot_key_threshold(spark, 10**power) for power in (5, 8, 10, 12)
        ] == [20_000, 100_000, 2_000_000, 20_000_000]


def test_all_keys_are_sliced_when_non_hot_key_may_exceed_memory(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(hot_keys, "ROWS_IN_MEMORY", 10)
    with settings(spark, {hot_keys.MIN_HOT_ROWS_SETTING: "500"}):
        detected_hot_keys = find_hot_keys(
            create_df(spark, rows, SCHEMA),
            len(rows),
            "key",
            [("id", "id")],
            held_in_memory=True,
        )
        assert detected_hot_keys.include("key") == "true"
        check_windows_on_arrival(spark, rows)


def test_sums_stay_exact_when_extreme_value_count_exceeds_limit(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(trailing, "_MAX_EXTREMES", 1)
    check_trailing_windows(spark, rows)


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert (
        find_hot_keys(spark.range(100_000), 100_000, "id % 100", [("id", "id")]) is None
    )


@pytest.mark.parametrize(
    "seconds", ["id", "0", "NULL"], ids=["steady", "one_instant", "untimed"]
)
def test_hot_key_is_split_across_window_partitions(spark, monkeypatch, seconds):
    df = spark.range(90_000).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', string(id % 1000)) AS key",
        f"timestamp_seconds(bigint({seconds})) AS made",
        "1D AS amount",
        "'same' AS device",
    )
    monkeypatch.setattr(
        trailing,
        "_measure",
        lambda sliced_df, *_: sliced_df.withColumnRenamed("_key", "owner"),
    )
    sizes_df = (
        with_trailing_measures(df, "key", "made", "id", MEASURES)
        .groupBy("owner", "_part", "_untimed")
        .count()
    )
    assert sizes_df.selectExpr("max(count)").first()[0] < 30_000 / 5


def test_preserves_input_columns_and_overwrites_on_name_collision(spark):
    df = create_df(
        spark, [{"id": 1, "key": "a", "made": timestamp_at(0), "device": "x"}], SCHEMA
    ).selectExpr("*", "9 AS rows_5min")
    result_df = with_trailing_measures(df, "key", "made", "id", MEASURES)
    assert result_df.columns == [*df.columns[:-1], *NAMES]
    assert (
        index_by_key(result_df, "id")[1].items()
        >= {"device": "x", "rows_5min": 0}.items()
    )
