"""Sums, counts and distinct counts over each row's trailing window.

Spark recomputes a sliding frame for every row, which is quadratic in the rows per key. Here each measure
is instead the difference of two single-pass cumulative sums: window entries minus window exits. A distinct
value enters with an occurrence that has no predecessor within the window width, and exits with one that
has no successor within it.

A non-hot key is one window partition. A hot key is split into slices, and each slice receives context rows
from earlier slices: copies of the rows that expire from a window during the slice, and pre-aggregated totals
of those that stay in a window throughout. Partitions stay small for any window width, and the payload is
shuffled only once. All context comes from one materialized projection of the hot rows, avoiding an input rescan.
The task count scales with the row count, so per-task memory does not grow with the table.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from txguard.functions.scalars import (
    MIN_LONG,
    columns,
    integers_between,
    alias_exprs,
    quoted,
    replace_column_exprs,
    stack_rows,
)
from txguard.operators.hot_keys import (
    HotKeys,
    compute_task_count,
    find_hot_keys,
    spread,
)
from txguard.operators.measures import Measure, Sum, FixedPointTerms, distinct_measures
from txguard.storage.scratch import materialize, materialize_summary

_SORT_COLUMNS = ("_key", "_at", "_tie")
_MAX_EXTREMES = 1000

# An unsplit key adds to its task's average load, so limit it to a fraction of a task's capacity.
_WHOLE_KEYS_PER_TASK = 4


def with_trailing_measures(
    df: DataFrame,
    key: str,
    time: str,
    tie: str,
    measures: Sequence[Measure],
    keep: Sequence[str] | None = None,
    output_filter: str | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (all by default) plus one per measure, replacing any column of the same name.

    A row's window contains the rows with the same ``key`` that precede it by ``(time, tie)`` and are at most the
    measure's width older, excluding the row itself. Rows with a null time get zeros and are in no window.
    ``key``, ``time`` and ``tie`` are SQL expressions; the tiebreaker ``tie`` must be a unique, non-null integer.

    If ``output_filter`` is given, only matching rows are returned and the others serve as their history.
    This is cheap when the output rows span a short time range, as in a micro-batch.
    """
    terms = FixedPointTerms(df, measures, _MAX_EXTREMES)
    distinct = distinct_measures(measures)
    passthrough_cols = [
        quoted(name)
        for name in keep or df.columns
        if name not in {measure.name for measure in measures}
    ]
    sort_exprs = alias_exprs(
        dict(zip(_SORT_COLUMNS, (key, f"unix_micros({time})", f"bigint({tie})")))
    )
    prepared = df.selectExpr(
        *passthrough_cols,
        *sort_exprs,
        f"coalesce({output_filter or 'true'}, false) AS _is_own",
        *alias_exprs(terms.columns),
        *alias_exprs({value: measure.value for value, measure in distinct.items()}),
    )
    n_rows = terms.n_rows
    if output_filter:
        prepared = materialize(
            _preaggregate_history(prepared, measures, terms), "condensed-history"
        )
        n_rows = prepared.count()
    n_splits = compute_task_count(df.sparkSession, n_rows * _WHOLE_KEYS_PER_TASK)
    if hot_keys := find_hot_keys(prepared, n_rows, "_key", [("_at", "_tie")], n_splits):
        slicer = _HotKeySlicer(prepared, measures, terms, hot_keys)
        parts = slicer.parts()
        n_rows = n_rows + slicer.max_copies
    else:
        parts = _assign_partitions(prepared, "0")
    result_df = _measure(parts, n_rows, passthrough_cols, measures, terms)
    for value_expr, extreme_expr in terms.extremes.items():
        sum_measures = [
            measure
            for measure in measures
            if isinstance(measure, Sum) and measure.number == value_expr
        ]
        result_df = _add_extremes(
            result_df,
            df.selectExpr(*sort_exprs, f"{extreme_expr} AS value"),
            sum_measures,
        )
    return result_df.drop(*_SORT_COLUMNS)


def _add_extremes(
    df: DataFrame, extremes: DataFrame, sum_measures: Sequence[Sum]
) -> DataFrame:
    """Add back the few outliers excluded from the fixed-point terms, largest magnitude first so opposites cancel."""
    sorted_extremes_expr = "sort_array(collect_list(struct(abs(value) AS size, value, _at AS at, _tie AS tie)), false)"
    grouped = extremes.filter("value IS NOT NULL").groupBy(*columns({"_owner": "_key"}))
    extremes_by_key = materialize_summary(
        grouped.agg(*columns({"_listed": sorted_extremes_expr})), "extremes"
    ).hint("broadcast")

    def adjusted_sum_expr(measure: Sum) -> str:
        in_window = f"one.at >= _at - {measure.width}L AND (one.at < _at OR one.at = _at AND one.tie < _tie)"
        total = f"aggregate(_listed, 0D, (total, one) -> if({in_window}, total + one.value, total))"
        return f"coalesce({total}, 0D) + {quoted(measure.name)}"

    joined = df.join(
        extremes_by_key, df["_key"].eqNullSafe(extremes_by_key["_owner"]), "left"
    )
    return joined.selectExpr(
        *replace_column_exprs(
            df.columns,
            {measure.name: adjusted_sum_expr(measure) for measure in sum_measures},
        )
    )


def _preaggregate_history(
    prepared: DataFrame, measures: Sequence[Measure], terms: FixedPointTerms
) -> DataFrame:
    """Pre-aggregate history to one row per key for each interval in which no output row's window starts."""
    min_time, max_time = (
        prepared.filter("_is_own").selectExpr("min(_at)", "max(_at)").first()
    )
    if min_time is None:
        return prepared.filter("_is_own")
    widths = sorted({measure.width for measure in measures})
    distinct_width = max(
        (measure.width for measure in distinct_measures(measures).values()), default=0
    )
    interval_cases = (
        f"WHEN _at >= {max_time - wider}L AND _at < {min_time - narrower}L THEN {wider}L"
        for narrower, wider in pairwise([0, *widths])
    )
    needs_row_detail = f"_is_own OR _at >= {min_time - distinct_width}L"
    relevant = prepared.filter(
        f"_is_own OR _at BETWEEN {min_time - widths[-1]}L AND {max_time}L"
    ).selectExpr(
        "*",
        f"CASE WHEN {needs_row_detail} THEN NULL {' '.join(interval_cases)} END AS _stretch",
    )
    agg_exprs = {
        "_at": "max(_at)",
        "_tie": "max(_tie)",
        **{term: f"sum({term})" for term in terms.columns},
    }
    preaggregated = (
        relevant.filter("_stretch IS NOT NULL")
        .groupBy("_key", "_stretch")
        .agg(*columns(agg_exprs))
    )
    return (
        relevant.filter("_stretch IS NULL")
        .unionByName(preaggregated, allowMissingColumns=True)
        .drop("_stretch")
    )


def _assign_partitions(prepared: DataFrame, part: str) -> DataFrame:
    """Add the window partition columns, giving each null-timestamp row its own partition to avoid skew."""
    return prepared.selectExpr(
        "*", f"{part} AS _part", "if(_at IS NULL, _tie, NULL) AS _untimed"
    )


def _measure(
    parts: DataFrame,
    n_rows: int,
    carried: Sequence[str],
    measures: Sequence[Measure],
    terms: FixedPointTerms,
) -> DataFrame:
    """Compute the trailing measures within each window partition.

    The rows are sorted several times. A leading hash key makes comparisons cheap, and packing the
    pass-through columns (``carried``) into a struct makes copying cheap.
    """
    packed_exprs = [
        f"* EXCEPT ({', '.join(carried)})",
        f"struct({', '.join(carried)}) AS _row",
    ]
    partition_clause = "PARTITION BY _hash, _key, _part, _untimed"
    entry_exit_cols = {
        measure: [(term, term) for term in terms.of(measure)] for measure in measures
    }
    delta_exprs = {}
    for value, measure in distinct_measures(measures).items():
        value_window = f"OVER ({partition_clause}, {value} ORDER BY _at, _tie)"
        has_predecessor = f"_at - lag(_at) {value_window} <= {measure.width}L"
        has_successor = f"lead(_at) {value_window} - _at <= {measure.width}L"
        carry_in_count = (
            f"{value}_staying" if f"{value}_staying" in parts.columns else "0L"
        )
        delta_exprs[f"{value}_enters"] = (
            f"if({value} IS NULL, {carry_in_count}, if({has_predecessor}, 0L, 1L))"
        )
        delta_exprs[f"{value}_leaves"] = (
            f"if({value} IS NULL OR {has_successor}, 0L, 1L)"
        )
        entry_exit_cols[measure] = [(f"{value}_enters", f"{value}_leaves")]

    preceding_window = f"OVER ({partition_clause} ORDER BY _at, _tie ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    entry_totals = {
        f"{entry_col}_total": f"sum({entry_col}) {preceding_window}"
        for pairs in entry_exit_cols.values()
        for entry_col, _ in pairs
    }
    result_exprs = {}
    for measure, pairs in entry_exit_cols.items():
        expired_window = f"OVER ({partition_clause} ORDER BY _at RANGE BETWEEN UNBOUNDED PRECEDING AND {measure.width + 1}L PRECEDING)"
        window_totals = [
            f"{entry_col}_total - coalesce(sum({exit_col}) {expired_window}, 0L)"
            for entry_col, exit_col in pairs
        ]
        result_exprs[measure.name] = terms.result(measure, window_totals)
    return (
        spread(
            parts.selectExpr(*packed_exprs, "xxhash64(_key, _part, _untimed) AS _hash"),
            n_rows,
            "_hash",
        )
        .selectExpr("*", *alias_exprs(delta_exprs))
        .selectExpr("*", *alias_exprs(entry_totals))
        .selectExpr("_row", "_is_own", *_SORT_COLUMNS, *alias_exprs(result_exprs))
        .filter("_is_own")
        .selectExpr("_row.*", *_SORT_COLUMNS, *map(quoted, result_exprs))
    )


class _HotKeySlicer:
    """Splits hot keys into slices and builds the context rows for each slice.

    Boundaries use half-microsecond ticks: a row is at an even tick, and its window exit is at the odd tick after
    the last timestamp whose window includes it. The boundaries balance the combined count of rows and exits.
    """

    def __init__(
        self,
        prepared: DataFrame,
        measures: Sequence[Measure],
        terms: FixedPointTerms,
        hot_keys: HotKeys,
    ):
        self._prepared = prepared
        self._is_hot = f"(_at IS NOT NULL AND {hot_keys.include('_key')})"
        self._terms = list(terms.columns)
        self._distinct = distinct_measures(measures)
        self._additive_widths = sorted(
            {measure.width for measure in measures if terms.of(measure)}
        )
        exit_offsets = {2 * measure.width + 1 for measure in measures}
        self._cuts = hot_keys.cuts[0].transformed(2, {0, *exit_offsets})
        projected = prepared.select(*_SORT_COLUMNS, *self._terms, *self._distinct)
        self._hot = materialize(projected.filter(self._is_hot), "hot-rows")
        self._n_hot = self._hot.count()

    @property
    def max_copies(self) -> int:
        """Upper bound on context copies added to the sort: one of each hot row per width and per distinct count."""
        return self._n_hot * (len(self._additive_widths) + len(self._distinct))

    def parts(self) -> DataFrame:
        parts = _assign_partitions(
            self._prepared, f"if({self._is_hot}, {self._slice_at('2 * _at')}, 0)"
        )
        for context in (*self._additive_context(), *self._distinct_context()):
            parts = parts.unionByName(context, allowMissingColumns=True)
        return parts

    def _additive_context(self) -> list[DataFrame]:
        """Replicate each row to the slices where it exits a window, and pre-aggregate it for intermediate slices."""
        if not self._additive_widths:
            return []
        slice_exprs = ", ".join(
            [self._slice_at("2 * _at"), *map(self._exit_slice, self._additive_widths)]
        )
        routed = self._hot.selectExpr(
            "_key", "_at", *self._terms, f"array({slice_exprs}) AS _stops"
        )
        expiring = routed.selectExpr(
            "*", "explode(array_except(_stops, array(_stops[0]))) AS _part"
        )
        # Rows with the same entry and exit slices are in the same windows in between, so any of their timestamps works.
        carry_in = (
            routed.groupBy("_key", "_stops")
            .agg(
                *columns(
                    {
                        "_at": "max(_at)",
                        **{term: f"sum({term})" for term in self._terms},
                    }
                )
            )
            .selectExpr(
                "*",
                "explode(array_except(sequence(_stops[0], array_max(_stops)), _stops)) AS _part",
            )
        )
        return [expiring.drop("_stops"), carry_in.drop("_stops")]

    def _distinct_context(self) -> list[DataFrame]:
        """Forward each value's last occurrence in a slice to the slice where it expires or next occurs.

        Intermediate slices receive only a count of these values. Rows more than one window width from
        both boundaries of their slice are skipped.
        """
        if not self._distinct:
            return []
        per_measure = [
            {
                value: value,
                "_start": self._cuts.slice_of(
                    f"2 * (_at - {measure.width}L) - 1", MIN_LONG
                ),
                "_exit": self._exit_slice(measure.width),
            }
            for value, measure in self._distinct.items()
        ]
        key_value_cols = ", ".join(["_key", *self._distinct])
        next_slice = (
            f"lead(_slice) OVER (PARTITION BY _hash, {key_value_cols} ORDER BY _slice)"
        )
        occurrences = (
            self._hot.selectExpr("*", f"{self._slice_at('2 * _at')} AS _slice")
            .selectExpr("_key", "_at", "_slice", stack_rows(per_measure))
            .filter("_start < _exit")
        )
        max_occurrences = self._n_hot * len(self._distinct)
        last_in_slice = (
            spread(occurrences, max_occurrences, "_key", "_slice")
            .groupBy("_key", *self._distinct, "_slice")
            .agg(*columns({"_at": "max(_at)", "_exit": "max(_exit)"}))
            .selectExpr("*", f"xxhash64({key_value_cols}) AS _hash")
        )
        forwarded = (
            spread(last_in_slice, max_occurrences, "_hash")
            .selectExpr(
                "_key",
                "_at",
                *self._distinct,
                "_slice",
                f"least(_exit, {next_slice}) AS _part",
            )
            .filter("_part > _slice")
        )
        count_exprs = {
            f"{value}_staying": f"count({value})" for value in self._distinct
        }
        carry_in = (
            forwarded.groupBy("_key", "_slice", "_part")
            .agg(*columns({"_at": "max(_at)", **count_exprs}))
            .selectExpr(
                "_key",
                "_at",
                *count_exprs,
                f"explode({integers_between('_slice', '_part')}) AS _part",
            )
        )
        return [forwarded.drop("_slice"), carry_in]

    def _exit_slice(self, width: int) -> str:
        return self._slice_at(f"2 * (_at + {width}L) + 1")

    def _slice_at(self, tick: str) -> str:
        return self._cuts.slice_of(tick, "_tie")
