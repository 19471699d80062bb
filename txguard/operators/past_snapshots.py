"""Point-in-time reconstruction of :mod:`txguard.operators.snapshots` for past minutes, in a single pass.

A row counts in a window for one interval of minutes: from the first refresh after its arrival until it
expires from the window. Each row therefore becomes a delta at both ends of that interval, and a snapshot is
the cumulative sum of the deltas. A distinct value must count only once when its intervals overlap, so each
interval is trimmed to exclude the minutes that earlier ones cover.

Non-hot keys need a single shuffle. For hot keys, intervals and deltas are pre-aggregated by minute before
sorting, so a window partition has at most one row per minute regardless of skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from txguard.functions.scalars import columns, alias_exprs, stack_rows
from txguard.functions.times import MINUTE, period_index
from txguard.kernels.refreshes import RefreshAggregator
from txguard.operators.hot_keys import (
    ROWS_IN_MEMORY,
    compute_task_count,
    find_hot_keys,
    compute_hot_key_threshold,
    spread,
)
from txguard.operators.measures import (
    Count,
    Measure,
    FixedPointTerms,
    change_columns,
    distinct_measures,
)


def compute_point_in_time_snapshots(
    df: DataFrame,
    key: str,
    event_time: str,
    arrival_time: str,
    measures: Sequence[Measure],
    lookups: DataFrame,
) -> DataFrame:
    """Compute a snapshot for each distinct pair of non-null key and whole-minute ``as_of`` in ``lookups``.

    A snapshot includes only rows that arrived before it. The result contains the key, ``as_of``, the measures,
    and ``matched``, which indicates whether the key had any row in the widest window.
    """
    if any(measure.width % MINUTE for measure in measures):
        raise ValueError(
            "a lookup that is refreshed by the minute needs windows of whole minutes"
        )
    valid_df = df.filter(f"{key} IS NOT NULL AND {event_time} IS NOT NULL")
    timeline = _Timeline(
        valid_df,
        [*measures, Count("_n_rows", max(measure.width for measure in measures))],
    )
    prepared = valid_df.selectExpr(
        f"{key} AS _key",
        f"{period_index(arrival_time, MINUTE)} + 1 AS _seen",
        f"{period_index(event_time, MINUTE)} + 1 AS _dated",
        *alias_exprs(timeline.terms.columns),
        *alias_exprs(
            {
                value: f"string({measure.value})"
                for value, measure in timeline.distinct.items()
            }
        ),
    )
    refreshes = (
        lookups.filter(f"{key} IS NOT NULL")
        .selectExpr(
            f"{key} AS _key",
            f"{period_index('as_of', MINUTE)} AS _seen",
            "1L AS _wanted",
        )
        .distinct()
    )
    return timeline.answer(prepared, refreshes).selectExpr(
        f"_key AS {key}",
        f"timestamp_micros(_minute * {MINUTE}L) AS as_of",
        "_n_rows > 0 AS matched",
        *(measure.name for measure in measures),
    )


class _Timeline:
    """Holds the measures' delta columns and implements two strategies for computing their cumulative sums."""

    def __init__(self, df: DataFrame, measures: Sequence[Measure]):
        self.terms = FixedPointTerms(df, measures)
        self.distinct = distinct_measures(measures)
        self.changes = change_columns(measures, self.terms)

    def answer(self, df: DataFrame, refreshes: DataFrame) -> DataFrame:
        """Compute the snapshots, aggregating all keys by minute if even a non-hot key could exceed task memory."""
        if (
            compute_hot_key_threshold(df.sparkSession, self.terms.n_rows)
            > ROWS_IN_MEMORY
        ):
            return self._by_minute(df, refreshes)
        n_tasks = compute_task_count(df.sparkSession, self.terms.n_rows)
        hot_keys = find_hot_keys(df, self.terms.n_rows, "_key", [], n_tasks=n_tasks)
        if hot_keys is None:
            return self._by_whole_key(df, refreshes)
        is_hot = hot_keys.include("_key")
        non_hot_snapshots = self._by_whole_key(
            df.filter(f"NOT {is_hot}"), refreshes.filter(f"NOT {is_hot}")
        )
        return non_hot_snapshots.union(
            self._by_minute(df.filter(is_hot), refreshes.filter(is_hot))
        )

    def _by_whole_key(self, df: DataFrame, refreshes: DataFrame) -> DataFrame:
        """Use one sort and an Arrow kernel; window functions would need a sort per distinct count, plus one."""
        aggregator = RefreshAggregator(
            totals={
                delta_col: (term, measure.width // MINUTE)
                for measure, delta_cols in self.changes.items()
                for delta_col, term in zip(delta_cols, self.terms.of(measure))
            },
            distinct={
                self.changes[m][0]: (value, m.width // MINUTE)
                for value, m in self.distinct.items()
            },
        )
        long_fields = (
            StructField(name, LongType())
            for name in ("_minute", *aggregator.totals, *aggregator.distinct)
        )
        result_exprs = {
            measure.name: self.terms.result(measure, totals)
            for measure, totals in self.changes.items()
        }
        return (
            spread(
                df.unionByName(refreshes, allowMissingColumns=True),
                self.terms.n_rows,
                "_key",
            )
            .sortWithinPartitions("_key", "_seen", "_wanted")
            .mapInArrow(
                aggregator.evaluate, StructType([df.schema["_key"], *long_fields])
            )
            .selectExpr("_key", "_minute", *alias_exprs(result_exprs))
        )

    def _by_minute(self, df: DataFrame, refreshes: DataFrame) -> DataFrame:
        """Aggregate the deltas to one row per key and minute, then compute cumulative sums."""
        events = self._additive_events(df)
        if self.distinct:
            events = events.unionByName(
                self._distinct_events(df), allowMissingColumns=True
            )
        sum_cols = [
            "_wanted",
            *(
                delta_col
                for delta_cols in self.changes.values()
                for delta_col in delta_cols
            ),
        ]
        cumulative_window = (
            "OVER (PARTITION BY _key ORDER BY _minute ROWS UNBOUNDED PRECEDING)"
        )
        result_exprs = {
            measure.name: self.terms.result(
                measure,
                [f"sum({delta_col}) {cumulative_window}" for delta_col in delta_cols],
            )
            for measure, delta_cols in self.changes.items()
        }
        return (
            events.unionByName(
                refreshes.withColumnRenamed("_seen", "_minute"),
                allowMissingColumns=True,
            )
            .groupBy("_key", "_minute")
            .agg(*columns({name: f"sum({name})" for name in sum_cols}))
            .selectExpr("_key", "_minute", "_wanted", *alias_exprs(result_exprs))
            .filter("_wanted IS NOT NULL")
            .drop("_wanted")
        )

    def _additive_events(self, df: DataFrame) -> DataFrame:
        """Emit an entry delta on arrival and an exit delta per window; rows already expired exit immediately."""
        entry_event = {"_minute": "_seen"}
        exit_events = {}
        for measure, delta_cols in self.changes.items():
            for delta_col, term in zip(delta_cols, self.terms.of(measure)):
                exit_event = exit_events.setdefault(
                    measure.width,
                    {
                        "_minute": f"greatest(_seen, {_expiry_minute_expr(measure.width)})"
                    },
                )
                entry_event[delta_col], exit_event[delta_col] = term, f"-{term}"
        preaggregated = df.groupBy("_key", "_seen", "_dated").agg(
            *columns({t: f"sum({t})" for t in self.terms.columns})
        )
        return preaggregated.selectExpr(
            "_key", stack_rows([entry_event, *exit_events.values()])
        )

    def _distinct_events(self, df: DataFrame) -> DataFrame:
        intervals = [
            {"_until": _expiry_minute_expr(measure.width), value: value}
            for value, measure in self.distinct.items()
        ]
        endpoints = [
            {"_minute": "_from", "_sign": "1L"},
            {"_minute": "_until", "_sign": "-1L"},
        ]
        delta_exprs = {
            self.changes[measure][0]: f"if({value} IS NULL, NULL, _sign)"
            for value, measure in self.distinct.items()
        }
        return (
            df.selectExpr("_key", "_seen", stack_rows(intervals))
            .groupBy("_key", *self.distinct, "_seen")
            .agg(*columns({"_until": "max(_until)"}))
            .selectExpr(
                "*",
                f"{_trimmed_start_expr('_until', ['_key', *self.distinct])} AS _from",
            )
            .filter("_from < _until")
            .selectExpr("_key", *self.distinct, stack_rows(endpoints))
            .selectExpr("_key", "_minute", *alias_exprs(delta_exprs))
        )


def _expiry_minute_expr(width: int) -> str:
    """Return SQL for the first minute at which a row is no longer in a window of the given width."""
    return f"(_dated + {width // MINUTE})"


def _trimmed_start_expr(end_col: str, partition_cols: Sequence[str]) -> str:
    preceding_window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY _seen ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"greatest(_seen, max({end_col}) OVER ({preceding_window}))"
