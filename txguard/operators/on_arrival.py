"""Point-in-time trailing window aggregates, as of each row's arrival time.

A row's window includes only rows that precede it in both event time and arrival time. Window functions support
only one ordering and a self-join would be quadratic, so sorted partitions are processed by an array kernel.

A non-hot key is processed as one part. A hot key is sliced along both orderings, and each window is merged
from the partial aggregates of several parts. The event-time slices at the window's two ends contribute their
rows within it. The fully covered slices in between are aggregated within the row's arrival slice, where
data from earlier arrival slices is pre-aggregated to a few rows per event-time slice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from txguard.functions.scalars import (
    MAX_LONG,
    MIN_LONG,
    columns,
    alias_exprs,
    stack_rows,
)
from txguard.kernels.ranges import PartialWindowAggregator
from txguard.operators.hot_keys import Cuts, find_hot_keys
from txguard.operators.measures import (
    Measure,
    FixedPointTerms,
    change_columns,
    distinct_measures,
)

_TIME_SLICE = ("_key", "_time_slice")


def measure_on_arrival(
    df: DataFrame,
    key: str,
    time: str,
    arrival_time: str,
    tie: str,
    measures: Sequence[Measure],
    *,
    asks: str,
    oldest: str,
    keep: Sequence[str],
    count_distinct_to: int,
) -> DataFrame:
    """Return the ``keep`` columns and measures for query rows: those with a non-null time that satisfy ``asks``.

    Windows match :func:`txguard.operators.trailing.with_trailing_measures` for a non-null key, but include only
    rows that are earlier by ``(arrival_time, tie)`` and not older than the query row's ``oldest`` timestamp.
    Distinct counts are capped at ``count_distinct_to``, so comparisons with any limit up to that cap are exact.
    """
    df = df.filter(f"{time} IS NOT NULL")
    windows = _ArrivalWindows(
        measures, FixedPointTerms(df, measures), max(count_distinct_to, 1)
    )
    start_exprs = {
        start: f"greatest(unix_micros({time}) - {width}L, unix_micros({oldest}))"
        for width, start in windows.starts.items()
    }
    prepared_df = df.selectExpr(
        f"if({asks}, struct({', '.join(keep)}), NULL) AS _row",
        f"{key} AS _key",
        f"unix_micros({time}) AS _at",
        f"unix_micros({arrival_time}) AS _arrival",
        f"bigint({tie}) AS _tie",
        *alias_exprs(start_exprs),
        *alias_exprs(windows.terms.columns),
        *alias_exprs(
            {
                value_col: f"string({measure.value})"
                for value_col, measure in windows.distinct.items()
            }
        ),
    )
    orderings = [("_at", "_tie"), ("_arrival", "_tie")]
    hot_keys = find_hot_keys(
        prepared_df, windows.terms.n_rows, "_key", orderings, held_in_memory=True
    )
    is_hot = hot_keys.include("_key") if hot_keys else "false"
    aggregated_df = windows.shares(
        prepared_df.filter(f"NOT {is_hot}").selectExpr("*", "0 AS _part")
    )
    if hot_keys:
        parts_df = windows.divide(prepared_df.filter(is_hot), *hot_keys.cuts)
        aggregated_df = aggregated_df.union(windows.add_up(windows.shares(parts_df)))
    return aggregated_df.selectExpr("_row.*", *alias_exprs(windows.results()))


class _ArrivalWindows:
    """Intermediate columns and aggregation steps for point-in-time window measures."""

    def __init__(
        self, measures: Sequence[Measure], terms: FixedPointTerms, enough_values: int
    ):
        self.terms = terms
        self.enough_values = enough_values
        self.distinct = distinct_measures(measures)
        self.starts = {measure.width: f"_start{measure.width}" for measure in measures}
        self.totals = change_columns(
            [measure for measure in measures if terms.of(measure)], terms
        )

    def divide(
        self, prepared_df: DataFrame, time_cuts: Cuts, arrival_cuts: Cuts
    ) -> DataFrame:
        """Replicate each row to the parts that need it: event-time slices from 0 up, arrival slices from -1 down.

        Within an arrival slice, the event-time slice index is used in place of the timestamp.
        """
        start_cols = list(self.starts.values())
        sliced_df = prepared_df.selectExpr(
            "*",
            f"{time_cuts.slice_of('_at', '_tie')} AS _time_slice",
            f"{arrival_cuts.slice_of('_arrival', '_tie')} AS _arrival_slice",
            *(
                f"{time_cuts.slice_of(f'{start} - 1', MAX_LONG)} AS {start}_slice"
                for start in start_cols
            ),
        )
        payload = {name: name for name in (*self.terms.columns, *self.distinct)}
        event_row = {"_part": "_time_slice", "_at": "_at", **payload}
        arrival_row = {"_part": "-1 - _arrival_slice", "_at": "_time_slice", **payload}
        start_rows = []
        for start in start_cols:
            event_row[start], arrival_row[start] = start, f"{start}_slice + 1"
            is_needed = f"{start}_slice < _time_slice AND _row IS NOT NULL"
            start_rows.append(
                {
                    "_part": f"if({is_needed}, {start}_slice, NULL)",
                    "_at": "_at",
                    start: start,
                }
            )
        replicated_df = sliced_df.selectExpr(
            "_row",
            "_key",
            "_arrival",
            "_tie",
            stack_rows([event_row, arrival_row, *start_rows]),
        )
        summaries_df = self._summaries(
            sliced_df, last_slice=len(arrival_cuts.positions)
        )
        return replicated_df.filter("_part IS NOT NULL").unionByName(
            summaries_df, allowMissingColumns=True
        )

    def _summaries(self, sliced_df: DataFrame, last_slice: int) -> DataFrame:
        """For each arrival slice, pre-aggregate all earlier arrival slices by event-time slice."""
        summaries_df = self._totals_so_far(sliced_df, last_slice)
        if self.distinct:
            summaries_df = summaries_df.unionByName(
                self._first_values(sliced_df, last_slice), allowMissingColumns=True
            )
        return summaries_df.filter("_arrival_slice < _valid_until").selectExpr(
            "_key",
            "explode(sequence(-1 - _valid_until, -2 - _arrival_slice)) AS _part",
            "_time_slice AS _at",
            f"{MIN_LONG} AS _arrival",
            "0L AS _tie",
            *self.terms.columns,
            *self.distinct,
        )

    def _totals_so_far(self, sliced_df: DataFrame, last_slice: int) -> DataFrame:
        over_clause = (
            f"OVER (PARTITION BY {', '.join(_TIME_SLICE)} ORDER BY _arrival_slice)"
        )
        sum_exprs = {term: f"sum({term})" for term in self.terms.columns}
        totals_df = sliced_df.groupBy(*_TIME_SLICE, "_arrival_slice").agg(
            *columns({"_rows": "count(*)", **sum_exprs})
        )
        return totals_df.selectExpr(
            *_TIME_SLICE,
            "_arrival_slice",
            f"lead(_arrival_slice, 1, {last_slice}) {over_clause} AS _valid_until",
            *alias_exprs(
                {
                    term: f"{sum_expr} {over_clause}"
                    for term, sum_expr in sum_exprs.items()
                }
            ),
        )

    def _first_values(self, sliced_df: DataFrame, last_slice: int) -> DataFrame:
        measure_rows = [
            {"_measure": f"'{value_col}'", value_col: value_col}
            for value_col in self.distinct
        ]
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(_TIME_SLICE)}, _measure ORDER BY _arrival_slice)"
        return (
            sliced_df.selectExpr(
                *_TIME_SLICE, "_arrival_slice", stack_rows(measure_rows)
            )
            .filter(f"coalesce({', '.join(self.distinct)}) IS NOT NULL")
            .groupBy(*_TIME_SLICE, "_measure", *self.distinct)
            .agg(*columns({"_arrival_slice": "min(_arrival_slice)"}))
            .selectExpr("*", f"{rank_expr} AS _rank")
            .filter(f"_rank <= {self.enough_values}")
            .selectExpr(
                *_TIME_SLICE,
                "_arrival_slice",
                f"{last_slice} AS _valid_until",
                *self.distinct,
            )
        )

    def shares(self, df: DataFrame) -> DataFrame:
        """Compute each part's partial window aggregates for the query rows it contains."""
        aggregator = PartialWindowAggregator(
            totals={
                total_col: (term, self.starts[measure.width])
                for measure, total_cols in self.totals.items()
                for total_col, term in zip(total_cols, self.terms.of(measure))
            },
            values={
                value_col: self.starts[measure.width]
                for value_col, measure in self.distinct.items()
            },
            enough_values=self.enough_values,
        )
        schema = StructType([df.schema["_tie"], df.schema["_row"]])
        for total_col in aggregator.totals:
            schema.add(total_col, LongType())
        for value_col in aggregator.values:
            schema.add(value_col, ArrayType(StringType()))

        defaults = {
            **dict.fromkeys(self.starts.values(), MAX_LONG),
            **dict.fromkeys(self.terms.columns, "0L"),
        }
        fill_exprs = {
            name: f"coalesce({name}, {default})" for name, default in defaults.items()
        }
        return (
            df.selectExpr(
                "_key",
                "_part",
                "_at",
                "_tie",
                "_arrival",
                "_row",
                *alias_exprs(fill_exprs),
                *self.distinct,
            )
            .repartition("_key", "_part")
            .sortWithinPartitions("_key", "_part", "_at", "_tie")
            .mapInArrow(aggregator.evaluate, schema)
        )

    def add_up(self, partials_df: DataFrame) -> DataFrame:
        """Merge each row's partial aggregates. A row has at most one per window width, plus two."""
        agg_exprs = {
            "_row": "first(_row)",
            **{
                total_col: f"sum({total_col})"
                for total_cols in self.totals.values()
                for total_col in total_cols
            },
            **{
                value_col: f"array_distinct(flatten(collect_list({value_col})))"
                for value_col in self.distinct
            },
        }
        return partials_df.groupBy("_tie").agg(*columns(agg_exprs))

    def results(self) -> dict[str, str]:
        result_exprs = {
            measure.name: self.terms.result(measure, totals)
            for measure, totals in self.totals.items()
        }
        for value_col, measure in self.distinct.items():
            result_exprs[measure.name] = (
                f"least(size({value_col}), {self.enough_values}L)"
            )
        return result_exprs
