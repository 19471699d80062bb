"""Snapshots of per-key measures for a lookup table refreshed on minute boundaries.

At ``as_of``, a window of width W starts at ``as_of`` minus W, rounded down to the minute. It has no upper
bound, so future-dated rows are included. Rows with a null key or timestamp are excluded.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from txguard.functions.scalars import columns, alias_exprs, stack_rows
from txguard.functions.times import MINUTE, timestamp, to_micros
from txguard.operators.measures import Distinct, Measure, Sum

# A sketch is exact up to 2 ** 14 values and has a standard error of 0.8% above that.
SKETCH_SIZE_BITS = 14


def window_start(as_of: int, width: int) -> int:
    """Return the inclusive start, in microseconds, of the window with the given width."""
    return (as_of - width) // MINUTE * MINUTE


def compute_snapshot(
    df: DataFrame,
    key: str,
    time: str,
    as_of: datetime,
    measures: Sequence[Measure],
    estimate: bool = False,
) -> DataFrame:
    """Return the key, ``as_of`` and the measures for each key with a row in the widest window.

    With ``estimate``, distinct counts are approximated by bounded-size theta sketches. The estimates depend
    only on the set of values, not on duplicates or row order.
    """
    as_of_micros = to_micros(as_of)

    def mask_outside_window(measure: Measure, value: str) -> str:
        return f"if({time} >= {timestamp(window_start(as_of_micros, measure.width))}, {value}, NULL)"

    def filter_to_widest_window(selected_measures: Sequence[Measure]) -> DataFrame:
        start = window_start(
            as_of_micros, max(measure.width for measure in selected_measures)
        )
        return df.filter(f"{key} IS NOT NULL AND {time} >= {timestamp(start)}")

    input_exprs, agg_exprs = {}, {}
    for measure in measures:
        agg_exprs[measure.name] = f"count({measure.name})"
        if isinstance(measure, Sum):
            input_exprs[measure.name] = mask_outside_window(measure, measure.number)
            agg_exprs[measure.name] = f"coalesce(sum({measure.name}), 0D)"
        elif not isinstance(measure, Distinct):
            input_exprs[measure.name] = mask_outside_window(measure, measure.value)
        elif estimate:
            input_exprs[measure.name] = mask_outside_window(
                measure,
                f"if(({measure.value}) IS NULL, NULL, xxhash64({measure.value}))",
            )
            agg_exprs[measure.name] = (
                f"theta_sketch_estimate(theta_sketch_agg({measure.name}, {SKETCH_SIZE_BITS}))"
            )
    contributions = filter_to_widest_window(measures).selectExpr(
        key, *alias_exprs(input_exprs)
    )

    # Deduplicate values in a separate shuffle, which covers only their short windows and spreads out hot keys.
    if exact_distinct := [
        measure for measure in measures if measure.name not in input_exprs
    ]:
        values = stack_rows(
            [
                {measure.name: mask_outside_window(measure, measure.value)}
                for measure in exact_distinct
            ]
        )
        contributions = contributions.unionByName(
            filter_to_widest_window(exact_distinct).selectExpr(key, values).distinct(),
            True,
        )
    return (
        contributions.groupBy(key)
        .agg(*columns(agg_exprs))
        .selectExpr(key, f"{timestamp(as_of_micros)} AS as_of", *agg_exprs)
    )
