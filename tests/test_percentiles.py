import math
import random

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df, to_rows
from txguard.operators.percentiles import exact_percentiles
from txguard.operators.running import (
    RunningAggregate,
    with_running_aggregates,
    with_running_aggregates_by_range,
)

PERCENTS = {"lowest": 0, "lower": 25, "middle": 50, "high": 98, "highest": 100}


@pytest.fixture(scope="module")
def groups() -> dict[str, list]:
    rng = random.Random(3)
    return {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(300)
        ],
        "narrow": [
            78.4 + rng.randrange(50) * 1e-6 + rng.random() * 1e-11 for _ in range(900)
        ]
        + [78.41],
        "tied": [0.0] * 200 + [-0.0] * 50 + [1.0] * 51,
        "mostly missing": [None] * 30
        + [math.nan, math.inf]
        + [float(number) for number in range(40)],
        "two": [1.0, 2.0, None],
        "one": [5.0],
        "none": [None, math.nan],
    }


@pytest.mark.parametrize("fill_missing", [False, True])
@pytest.mark.parametrize("max_listed_values", [5, 100_000])
def test_percentiles_match_numpy(spark, groups, fill_missing, max_listed_values):
    expected = []
    for name, values in groups.items():
        finite = [
            value for value in values if value is not None and math.isfinite(value)
        ]
        n_missing = len(values) - len(finite)
        samples = (
            finite + [np.median(finite)] * n_missing
            if fill_missing and finite
            else finite
        )
        percentiles = {
            label: float(np.percentile(samples, percent)) if finite else None
            for label, percent in PERCENTS.items()
        }
        expected.append(
            {
                "name": name,
                "n_values": len(finite),
                "n_missing": n_missing,
                **percentiles,
            }
        )

    df = create_df(
        spark,
        ({"name": name, "x": x} for name, values in groups.items() for x in values),
        "name string, x double",
    )
    assert_same_rows(
        exact_percentiles(df, "x", PERCENTS, ["name"], fill_missing, max_listed_values),
        expected,
        1e-12,
    )


def test_integer_rank_returns_exact_value(spark):
    df = spark.range(51).selectExpr("if(id = 50, 1e18, id / 7) AS x")
    assert exact_percentiles(df, "x", {"p": 98}).first().p == 49 / 7


def test_empty_input_returns_no_groups(spark):
    assert exact_percentiles(spark.range(0), "id", PERCENTS).isEmpty()


def test_bucketed_running_aggregates_match_plain_windows(spark):
    df = spark.range(400).selectExpr(
        "id", "id % 3 AS team", "id * 7 % 11 AS a", "nullif(id * 13 % 101, 5) AS b"
    )
    aggregates = [
        RunningAggregate("sum_before", "sum", "a"),
        RunningAggregate("min_after", "min", "b", backward=True),
    ]
    expected = to_rows(with_running_aggregates(df, ["team"], ["id"], aggregates))
    assert {
        "id": 6,
        "team": 0,
        "a": 9,
        "b": 78,
        "sum_before": 10,
        "min_after": 0,
    } in expected
    assert_same_rows(
        with_running_aggregates(df, ["team"], ["id"], aggregates, "id div 17"), expected
    )
    assert_same_rows(
        with_running_aggregates_by_range(df, ["team"], ["id"], aggregates), expected
    )
