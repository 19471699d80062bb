"""Breadth-first search over a temporal graph, with a maximum wait between consecutive edges."""

from itertools import count

from pyspark.sql import DataFrame

from txguard.functions.scalars import stack_rows
from txguard.functions.times import floor_div
from txguard.operators.hot_keys import find_hot_keys
from txguard.operators.joins import matching
from txguard.operators.running import RunningAggregate, with_running_aggregates
from txguard.storage.scratch import materialize, create_scratch_folder, write_and_read

_PARTITION_COLUMNS = ["source", "period"]


def find_reachable_edges(edges: DataFrame, max_wait: int) -> DataFrame:
    """Return the edges reachable from the start edges, with the minimum ``hops`` and the lowest ``origin`` id.

    ``edges`` has a unique ``id``, ``source``, ``target``, the time ``at`` in microseconds and the flag
    ``is_start``. Edge B follows A if it leaves A's target strictly after A and within ``max_wait``. The
    search has no depth limit.

    Joining arrivals to departures pairwise would be quadratic at a high-degree node. Instead, each departure
    gets its lowest origin from two running minimums.
    """
    spark = edges.sparkSession
    edges = materialize(
        edges.selectExpr("*", f"{floor_div('at', max_wait)} AS period"), "edges"
    )
    endpoints = edges.selectExpr("explode(array(source, target)) AS node", "at", "id")
    hot_keys = find_hot_keys(endpoints, 2 * edges.count(), "node", [("at", "id")])
    slice_expr = None
    if hot_keys:
        boundaries = hot_keys.cuts[0].transformed(2, (0, 1, 2 * max_wait + 1))
        slice_expr = (
            f"if({hot_keys.include('source')}, {boundaries.slice_of('tick', 'id')}, 0)"
        )

    # Every hop scans the candidates, so prune edges with no matching arrival up front.
    all_arrivals = _build_arrival_events(
        edges.selectExpr("*", "id AS origin"), max_wait
    )
    candidates = materialize(
        matching(edges.filter("NOT is_start"), all_arrivals, _PARTITION_COLUMNS),
        "candidates",
    )
    search_dir = create_scratch_folder(spark, "search")
    frontier = edges.filter("is_start").selectExpr(
        "id", "source", "target", "at", "period", "0 AS hops", "id AS origin"
    )
    for hops in count():
        frontier = write_and_read(frontier, search_dir / f"hop-{hops}")
        visited = (
            spark.read.schema(frontier.schema)
            .option("recursiveFileLookup", "true")
            .parquet(search_dir.path)
        )
        if frontier.isEmpty():
            return visited.drop("period")
        arrivals = _build_arrival_events(frontier, max_wait)
        adjacent_edges = (
            matching(candidates, arrivals, _PARTITION_COLUMNS)
            if hot_keys
            else candidates.join(arrivals, _PARTITION_COLUMNS, "left_semi")
        )
        frontier = _expand_frontier(
            arrivals,
            adjacent_edges.join(visited, "id", "left_anti"),
            hops + 1,
            slice_expr,
        )


def _build_arrival_events(frontier: DataFrame, max_wait: int) -> DataFrame:
    """Emit an arrival event in each edge's own period and an expiry event ``max_wait`` later, in the next period.

    Departures use even ticks, so both events sort immediately after departures with the same timestamp.
    """
    events = [
        {"period": "period", "tick": "2 * at + 1", "arrives": "origin"},
        {
            "period": "period + 1",
            "tick": f"2 * (at + {max_wait}L) + 1",
            "expires": "origin",
        },
    ]
    return frontier.selectExpr("id", "target AS source", stack_rows(events))


def _expand_frontier(
    arrivals: DataFrame, departures: DataFrame, hops: int, slice_expr: str | None
) -> DataFrame:
    timeline = departures.selectExpr("*", "2 * at AS tick").unionByName(
        arrivals, allowMissingColumns=True
    )
    running_mins = [
        RunningAggregate("arrived", "min", "arrives"),
        RunningAggregate("waiting", "min", "expires", backward=True),
    ]
    return (
        with_running_aggregates(
            timeline, _PARTITION_COLUMNS, ["tick", "id"], running_mins, slice_expr
        )
        .selectExpr(
            "id",
            "source",
            "target",
            "at",
            "period",
            f"{hops} AS hops",
            "least(arrived, waiting) AS origin",
        )
        .filter("at IS NOT NULL AND origin IS NOT NULL")
    )
