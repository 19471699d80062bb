"""Running aggregates over groups too large for one window partition."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from txguard.functions.scalars import columns, alias_exprs
from txguard.storage.scratch import materialize


class RunningAggregate(NamedTuple):
    """A ``function`` (sum, min or max) of ``column`` over strictly preceding rows, or following if ``backward``."""

    name: str
    function: str
    column: str
    backward: bool = False

    def over(
        self,
        partition_cols: Sequence[str],
        order_cols: Sequence[str],
        leading_keys: Sequence[str] = (),
    ) -> str:
        """Build the window expression; ``leading_keys`` come first in the sort order regardless of direction."""
        sort_keys = [
            *leading_keys,
            *(f"{column} DESC" if self.backward else column for column in order_cols),
        ]
        partition_clause = (
            f"PARTITION BY {', '.join(partition_cols)} " if partition_cols else ""
        )
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"{self.function}({self.column}) OVER ({partition_clause}ORDER BY {', '.join(sort_keys)} {frame})"


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Sequence[RunningAggregate],
    slice_expr: str | None = None,
) -> DataFrame:
    """Add running aggregates per group. Each needs its own input column and is null where no row contributes.

    ``slice_expr`` must be non-decreasing in ``order_cols`` order. If given, each slice of a group becomes a
    separate window partition, seeded with one carry-in row that summarizes all preceding slices (following
    slices for backward aggregates). Only these per-slice summaries are sorted across a whole group.
    """
    if slice_expr is None:
        return df.selectExpr(
            "*",
            *alias_exprs(
                {agg.name: agg.over(group_cols, order_cols) for agg in aggregates}
            ),
        )

    sliced = df.selectExpr("*", f"{slice_expr} AS _slice", "false AS _carried")
    slice_totals = sliced.groupBy(*group_cols, "_slice").agg(
        *columns({agg.column: f"{agg.function}({agg.column})" for agg in aggregates})
    )
    carry_in = slice_totals.selectExpr(
        *group_cols,
        "_slice",
        "true AS _carried",
        *alias_exprs(
            {agg.column: agg.over(group_cols, ["_slice"]) for agg in aggregates}
        ),
    )
    result_exprs = {
        agg.name: agg.over([*group_cols, "_slice"], order_cols, ["_carried DESC"])
        for agg in aggregates
    }
    return (
        sliced.unionByName(carry_in, allowMissingColumns=True)
        .selectExpr("*", *alias_exprs(result_exprs))
        .filter("NOT _carried")
        .drop("_slice", "_carried")
    )


def with_running_aggregates_by_range(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Sequence[RunningAggregate],
) -> DataFrame:
    """Apply :func:`with_running_aggregates` to sort keys with no natural slices, such as strings.

    The slices are range partitions. They are materialized because recomputing them could produce
    different range boundaries.
    """
    range_partitioned = df.repartitionByRange(*group_cols, *order_cols).selectExpr(
        "*", "spark_partition_id() AS _range"
    )
    return with_running_aggregates(
        materialize(range_partitioned, "ranges"),
        group_cols,
        order_cols,
        aggregates,
        "_range",
    ).drop("_range")
