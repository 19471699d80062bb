"""Exact percentiles without sorting the data or collecting a group into one task.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. Here each pass over the
data only builds a histogram. Its cumulative counts identify the few cells that contain the target ranks, and
the next pass refines only those cells, until they are small enough to enumerate. Most data needs two passes,
and no distribution of doubles needs more than six.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from txguard.functions.scalars import columns, finite_or_null, alias_exprs
from txguard.storage.scratch import materialize_summary

_MAX_LISTED_VALUES = 100_000
_CELLS_PER_PASS = 4096
_SKETCH_SIZE = 16_384
_SKETCH_BUCKETS = 256
_BUCKETS_PER_MERGE = 16

# Log-scale bucketing needs no data statistics: fewer than 200,000 buckets, each 1.6% wide, cover all doubles.
LOG_BUCKET_EXPR = (
    "int(signum(_value) * (coalesce(floor(ln(abs(_value)) * 64), 0) + 50000))"
)


def exact_percentiles(
    df: DataFrame,
    value_expr: str,
    percents: Mapping[str, int],
    group_cols: Sequence[str] = (),
    fill_missing: bool = False,
    max_listed_values: int = _MAX_LISTED_VALUES,
) -> DataFrame:
    """Return each group's ``n_values``, ``n_missing`` and a linearly interpolated percentile per ``percents`` entry.

    Null and non-finite values count as missing. They are excluded, or imputed with the group median if
    ``fill_missing`` is set. A group without values has null percentiles. Group columns must not be null.
    """
    if fill_missing:
        # Imputation inserts copies of the median in the middle of the sorted values, shifting the upper ranks up.
        size = "(n_values + n_missing)"
        ranks = [
            rank
            for percent in percents.values()
            for rank in _bounding_ranks(percent, size)
        ]
        ranks += [
            *(f"{rank} - n_missing" for rank in ranks),
            *_bounding_ranks(50, "n_values"),
        ]
        lookup_template = (
            "greatest(least(_median, _ranked[{rank}]), _ranked[{rank} - n_missing])"
        )
    else:
        size = "n_values"
        ranks = [
            rank
            for percent in percents.values()
            for rank in _bounding_ranks(percent, size)
        ]
        lookup_template = "_ranked[{rank}]"
    values = df.selectExpr(
        *group_cols, f"{finite_or_null(f'double({value_expr})')} AS _value"
    ).selectExpr("*", f"{LOG_BUCKET_EXPR} AS _band")
    return (
        _values_at_ranks(values, list(group_cols), ranks, max_listed_values)
        .selectExpr(
            "*", f"{_interpolation_expr(50, 'n_values', '_ranked[{rank}]')} AS _median"
        )
        .selectExpr(
            *group_cols,
            "n_values",
            "n_missing",
            *alias_exprs(
                {
                    name: _interpolation_expr(percent, size, lookup_template)
                    for name, percent in percents.items()
                }
            ),
        )
    )


def quantile_sketches(df: DataFrame, value_exprs: Sequence[str]) -> DataFrame:
    """Return one row with ``n_rows`` and the count ``n_i`` and KLL ``sketch_i`` of expression ``i``'s finite values.

    The rank error is about 0.01%. Per-partition sketches are merged in three stages to limit the number
    merged by any one task.
    """
    partial_aggs = {"n_rows": "count(*)"}
    merge_aggs = {"n_rows": "coalesce(sum(n_rows), 0)"}
    for i, value in enumerate(
        finite_or_null(f"double({value})") for value in value_exprs
    ):
        count_col, sketch_col = f"n_{i}", f"sketch_{i}"
        partial_aggs |= {
            count_col: f"count({value})",
            sketch_col: f"kll_sketch_agg_double({value}, {_SKETCH_SIZE})",
        }
        merge_aggs |= {
            count_col: f"coalesce(sum({count_col}), 0)",
            sketch_col: f"kll_merge_agg_double({sketch_col}, {_SKETCH_SIZE})",
        }
    bucketed = df.selectExpr("*", f"spark_partition_id() % {_SKETCH_BUCKETS} AS _lot")
    bucket_sketches = bucketed.groupBy("_lot").agg(*columns(partial_aggs))
    merged = bucket_sketches.groupBy(
        *columns({"_merge": f"_lot % {_BUCKETS_PER_MERGE}"})
    ).agg(*columns(merge_aggs))
    return merged.agg(*columns(merge_aggs))


def _bounding_ranks(percent: int, size: str) -> tuple[str, str]:
    """Return SQL for a percentile's floor and ceiling ranks, using integer arithmetic to avoid rounding errors."""
    return (
        f"({percent} * ({size} - 1)) div 100",
        f"({percent} * ({size} - 1) + 99) div 100",
    )


def _interpolation_expr(percent: int, size: str, lookup_template: str) -> str:
    low, high = (
        lookup_template.format(rank=rank) for rank in _bounding_ranks(percent, size)
    )
    return f"{low} + ({high} - {low}) * ({percent} * ({size} - 1) % 100 / 100D)"


def _values_at_ranks(
    values: DataFrame,
    group_cols: list[str],
    ranks: Sequence[str],
    max_listed_values: int,
) -> DataFrame:
    """Return each group's counts and ``_ranked``, a map from each in-range target rank to its value."""
    cells = materialize_summary(
        _build_initial_cells(values, group_cols, ranks), "percentile-cells"
    )
    while not cells.filter(f"_low < _high AND _size > {max_listed_values}").isEmpty():
        cells = materialize_summary(
            _refine_cells(values, group_cols, cells, max_listed_values),
            "percentile-cells",
        )
    rank_map_expr = "map_from_entries(flatten(collect_list(transform(_ranks, rank -> struct(rank, _low)))))"
    return (
        _refine_cells(values, group_cols, cells, max_listed_values)
        .groupBy(*group_cols, "n_values", "n_missing")
        .agg(*columns({"_ranked": rank_map_expr}))
    )


def _build_initial_cells(
    values: DataFrame, group_cols: list[str], ranks: Sequence[str]
) -> DataFrame:
    """Return the log buckets containing a target rank, plus the missing-value bucket so no group is dropped."""
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    return (
        values.groupBy(*group_cols, "_band")
        .agg(
            *columns(
                {
                    "_rows": "count(*)",
                    "_size": "count(_value)",
                    "_low": "min(_value)",
                    "_high": "max(_value)",
                }
            )
        )
        .selectExpr(
            "*",
            f"sum(_size) OVER ({partition_clause}) AS n_values",
            f"sum(_rows - _size) OVER ({partition_clause}) AS n_missing",
            f"sum(_size) OVER ({partition_clause} ORDER BY _band) - _size AS _below",
        )
        .selectExpr(
            *_cell_columns(group_cols, f"array_distinct(array({', '.join(ranks)}))")
        )
        .filter("size(_ranks) > 0 OR _band IS NULL")
    )


def _refine_cells(
    values: DataFrame, group_cols: list[str], cells: DataFrame, max_listed_values: int
) -> DataFrame:
    """Split each multi-valued cell into equal-width bins, or into individual values if it is small enough."""
    parents = cells.filter("_low < _high").selectExpr(
        *group_cols,
        "_band",
        "n_values",
        "n_missing",
        "struct(_below, _size, _low, _high, _ranks) AS _parent",
    )
    bin_expr = f"floor((_value - _parent._low) / (_parent._high - _parent._low) * {_CELLS_PER_PASS})"
    sibling_window = (
        f"PARTITION BY {', '.join([*group_cols, '_parent._below'])} ORDER BY _part"
    )
    children = (
        values.join(parents, [*group_cols, "_band"])
        .filter("_value BETWEEN _parent._low AND _parent._high")
        .selectExpr(
            "*",
            f"if(_parent._size <= {max_listed_values}, _value, {bin_expr}) AS _part",
        )
        .groupBy(*group_cols, "_band", "n_values", "n_missing", "_parent", "_part")
        .agg(
            *columns(
                {"_size": "count(*)", "_low": "min(_value)", "_high": "max(_value)"}
            )
        )
        .selectExpr(
            "*",
            f"_parent._below + sum(_size) OVER ({sibling_window}) - _size AS _below",
        )
        .selectExpr(*_cell_columns(group_cols, "_parent._ranks"))
        .filter("size(_ranks) > 0")
    )
    return children.union(cells.filter("_low <=> _high"))


def _cell_columns(group_cols: list[str], ranks: str) -> list[str]:
    """Return a cell's columns: ``_size`` values in ``[_low, _high]``, ``_below`` smaller values, and its ranks."""
    ranks_in_cell = (
        f"filter({ranks}, rank -> rank >= _below AND rank < _below + _size) AS _ranks"
    )
    return [
        *group_cols,
        "n_values",
        "n_missing",
        "_band",
        "_below",
        "_size",
        "_low",
        "_high",
        ranks_in_cell,
    ]
