import math
from datetime import datetime, timezone
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import create_df, to_rows
from txguard.functions import variants
from txguard.functions.exact_sums import Limbs
from txguard.functions.scalars import category, finite_or_null, literal, parse_number
from txguard.functions.times import (
    MINUTE,
    from_micros,
    parse_timestamp,
    period_start,
    to_micros,
    utc_date,
)


def evaluate(spark, expression: str, values, data_type: str = "string") -> list:
    result_df = create_df(
        spark, ({"x": value} for value in values), f"x {data_type}"
    ).selectExpr(f"{expression} AS y")
    return [row["y"] for row in to_rows(result_df)]


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    valid_cases = {
        " 600 ": 600.0,
        "1.5e+04": 15000.0,
        "-.5": -0.5,
        "+7.": 7.0,
        "0": 0.0,
    }
    invalid_inputs = [
        "12,500",
        "nan",
        "Infinity",
        "15d",
        "1f",
        "0x10",
        "1e999",
        "",
        " ",
        "1 2",
        "5\n",
        "٣",
        None,
    ]
    assert evaluate(spark, parse_number("x"), valid_cases) == list(valid_cases.values())
    assert evaluate(spark, parse_number("x"), invalid_inputs) == [None] * len(
        invalid_inputs
    )


def test_parse_timestamp_requires_iso_8601_and_defaults_to_utc(spark):
    valid_cases = {
        "2025-03-03T07:00:00.250+07:00": utc(2025, 3, 3, 0, 0, 0, 250_000),
        "2025-03-02T20:30:00-0330": utc(2025, 3, 3),
        "2025-03-03 04:05:06": utc(2025, 3, 3, 4, 5, 6),
        "2025-03-03T04:05:06,5Z": utc(2025, 3, 3, 4, 5, 6, 500_000),
        "2025-03-03T04:05+01": utc(2025, 3, 3, 3, 5),
    }
    invalid_inputs = [
        "2025-03-03",
        "17/03/2025 08:00",
        "2025-03-11T25:61:00Z",
        "2025-02-30T00:00:00",
        "now",
        "",
        None,
    ]
    assert evaluate(spark, parse_timestamp("x"), valid_cases) == list(
        valid_cases.values()
    )
    assert evaluate(spark, parse_timestamp("x"), invalid_inputs) == [None] * len(
        invalid_inputs
    )


def test_period_start_and_utc_date_round_down_before_and_after_epoch(spark):
    timestamps = [utc(1969, 12, 31, 23, 59, 59, 999_999), utc(2025, 3, 3, 23, 59, 30)]
    assert evaluate(spark, period_start("x", MINUTE), timestamps, "timestamp") == [
        utc(1969, 12, 31, 23, 59),
        utc(2025, 3, 3, 23, 59),
    ]
    assert evaluate(spark, utc_date("x"), timestamps, "timestamp") == [
        timestamp.date() for timestamp in timestamps
    ]


def test_naive_datetime_is_treated_as_utc():
    assert from_micros(to_micros(datetime(2025, 3, 3, 1, 2, 3, 4))) == utc(
        2025, 3, 3, 1, 2, 3, 4
    )


def test_missing_values(spark):
    assert evaluate(
        spark, finite_or_null("x"), [1.0, math.nan, math.inf, -math.inf], "double"
    ) == [1.0, None, None, None]
    assert evaluate(spark, category("x"), [None, "", " ", "web"]) == [
        "UNKNOWN",
        "UNKNOWN",
        " ",
        "web",
    ]


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "星草 5",
        "",
        "a\n",
        0.1,
        -5e-324,
        2**62,
        True,
    ],
)
def test_sql_literals_round_trip(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value


def test_body_must_be_exactly_one_json_value(spark):
    # Synthetic bodies; all but the first three are deliberately malformed.
    bodies = [
        '{"a": 1}',
        " null ",
        "[]",
        '{"a": 1} x',
        '{"a": 1}}',
        "1, 2",
        "1] [",
        "{'a': 1}",
        '{"a": NaN}',
        "",
        None,
    ]
    well_formed = evaluate(
        spark, variants.is_well_formed(variants.parse_json("x")), bodies
    )
    assert well_formed == [True] * 3 + [False] * 8


@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1),
    st.integers(1, 10**13),
)
def test_limbs_are_lossless_and_cannot_overflow(numbers, n_rows):
    limbs = Limbs.covering(
        {math.floor(math.log2(abs(number))) for number in numbers if number}, n_rows
    )
    assert n_rows * 2**limbs.bits < 2**63
    for number in map(Fraction, map(abs, numbers)):
        units = [Fraction(2) ** start for start in limbs.starts]
        assert sum(number // unit % 2**limbs.bits * unit for unit in units) == number
