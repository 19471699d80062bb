"""Test sessionization, connected components and temporal reachability against brute-force results."""

import random

import pytest

from tests.support import assert_same_rows, timestamp_at, create_df, payments
from txguard.operators.components import connected_components, unique_links
from txguard.operators.reachability import find_reachable_edges
from txguard.plans import cases


def test_gap_of_exactly_five_minutes_does_not_split_session(spark):
    event_offsets = [0, 0, 300, 600.000001, 700, 950, 1100]
    rows = [
        {"event_ts": timestamp_at(seconds), "amount": 10.0 if seconds else float("nan")}
        for seconds in event_offsets
    ]
    labelled_df = payments(spark, rows).selectExpr("*", "int(row_id <> 5) AS rule_hit")
    expected = [
        (0, 0, 300, 3, 10.0),
        (3, 600.000001, 700, 2, 20.0),
        (6, 1100, 1100, 1, 10.0),
    ]
    assert_same_rows(
        cases.sessionize_rule_hits(labelled_df),
        [
            dict(
                first_row_id=first_row_id,
                source_account="-1",
                started_at=timestamp_at(start),
                ended_at=timestamp_at(end),
                n_hits=n_hits,
                amount_sum=total,
            )
            for first_row_id, start, end, n_hits, total in expected
        ],
    )


@pytest.mark.parametrize("max_remainder_links", [0, 1000])
def test_connected_components_on_chain_star_and_random_edges(
    spark, max_remainder_links
):
    rng = random.Random(5)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(60)] + [
        (f"spoke{n}", "hub") for n in range(80)
    ]
    edges += [(f"n{rng.randrange(90)}", f"n{rng.randrange(90)}") for _ in range(50)] + [
        ("hub", "spoke1"),
        ("z", "z"),
    ]
    neighbours: dict[str, set[str]] = {}
    for source, target in (edge for edge in edges if edge[0] != edge[1]):
        neighbours.setdefault(source, set()).add(target)
        neighbours.setdefault(target, set()).add(source)
    expected = []
    for node in neighbours:
        component = {node}
        while (
            frontier := {
                neighbour for member in component for neighbour in neighbours[member]
            }
            - component
        ):
            component |= frontier
        expected.append(
            {
                "node": node,
                "lowest": min(component),
                "size": len(component),
                "degree": len(neighbours[node]),
            }
        )

    edges_df = unique_links(
        create_df(spark, ({"x": x, "y": y} for x, y in edges), "x string, y string"),
        "x",
        "y",
    )
    assert_same_rows(connected_components(edges_df, max_remainder_links), expected)


def test_reachable_edges_report_min_hops_and_lowest_origin(spark, key_handling):
    rng, max_wait = random.Random(11), 10
    nodes = ["hub"] * 4 + list("abcdef")
    edges = [
        {
            "id": edge_id,
            "source": rng.choice(nodes),
            "target": rng.choice(nodes),
            "at": rng.randrange(-15, 20),
        }
        for edge_id in range(150)
    ]
    frontier = [
        {**edge, "hops": 0, "origin": edge["id"]}
        for edge in edges
        if edge["id"] % 25 == 0
    ]
    visited: list[dict] = []
    while frontier:
        visited += frontier
        next_frontier = []
        for edge in (
            edge
            for edge in edges
            if all(edge["id"] != visited_edge["id"] for visited_edge in visited)
        ):
            predecessors = [
                prev
                for prev in frontier
                if prev["target"] == edge["source"]
                and 0 < edge["at"] - prev["at"] <= max_wait
            ]
            if predecessors:
                next_frontier.append(
                    {
                        **edge,
                        "hops": predecessors[0]["hops"] + 1,
                        "origin": min(prev["origin"] for prev in predecessors),
                    }
                )
        frontier = next_frontier

    edges_df = create_df(
        spark, edges, "id bigint, source string, target string, at bigint"
    ).selectExpr("*", "id % 25 = 0 AS is_start")
    assert max(edge["hops"] for edge in visited) >= 3
    assert_same_rows(find_reachable_edges(edges_df, max_wait), visited)
