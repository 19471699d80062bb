"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration rehashes the nodes with a new seed. Every node picks the lowest hash among itself and its
neighbours as its leader, and edges between nodes with the same leader are dropped. The graph shrinks
geometrically, even along long chains. Leader selection is a ``min`` aggregate, so a high-degree node's edges
are partially aggregated before that shuffle. Relabelling is a salted join with a materialised table, which
distributes those edges, and the members of a giant component, across many tasks.
"""

from itertools import count

from pyspark.sql import DataFrame

from txguard.functions.scalars import columns
from txguard.kernels.graphs import merge_remainder
from txguard.operators.joins import salted_lookup_join
from txguard.storage.scratch import materialize

_MAX_REMAINDER_LINKS = 200_000


def unique_links(pairs: DataFrame, one: str, other: str) -> DataFrame:
    """Deduplicate node pairs into undirected edges with ``a < b``, dropping self-loops."""
    edges_df = pairs.filter(f"{one} <> {other}")
    return edges_df.selectExpr(
        f"least({one}, {other}) AS a", f"greatest({one}, {other}) AS b"
    ).distinct()


def connected_components(
    edges_df: DataFrame, max_remaining_edges: int = _MAX_REMAINDER_LINKS
) -> DataFrame:
    """Compute the connected components of an edge list from :func:`unique_links`.

    Returns one row per ``node``, with its component's ``lowest`` node and ``size``, and its own ``degree``.
    Once contraction leaves at most ``max_remaining_edges`` edges, a single task merges the remaining graph.
    """
    edges_df = materialize(edges_df, "links")
    n_edges = edges_df.count()
    mappings = []
    for seed in count():
        mapping_df = materialize(_choose_leaders(edges_df, seed), "leaders")
        max_nodes = 2 * n_edges
        mappings.append((mapping_df, max_nodes))
        edges_df = materialize(_contract(edges_df, mapping_df, max_nodes), "links")
        n_edges = edges_df.count()
        if n_edges <= max_remaining_edges:
            break

    node_type = edges_df.schema["a"].dataType.simpleString()
    leaders_df = edges_df.coalesce(1).mapInArrow(
        merge_remainder, f"node {node_type}, leader {node_type}"
    )
    for mapping_df, max_nodes in reversed(mappings):
        final_leaders_df = leaders_df.selectExpr("node AS leader", "leader AS final")
        resolved_df = salted_lookup_join(
            mapping_df, final_leaders_df, "leader", max_nodes, "left"
        ).selectExpr("node", "coalesce(final, leader) AS leader", "degree")
        leaders_df = materialize(resolved_df, "components")

    components_df = leaders_df.groupBy("leader").agg(
        *columns({"lowest": "min(node)", "size": "count(*)"})
    )
    members_df = salted_lookup_join(
        leaders_df, materialize(components_df, "component-sizes"), "leader", max_nodes
    )
    return members_df.select("node", "lowest", "size", "degree")


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    preferred_expr = (
        f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS preferred"
    )
    return (
        edges_df.selectExpr(preferred_expr, "explode(array(a, b)) AS node")
        .groupBy("node")
        .agg(
            *columns(
                {
                    "leader": f"min_by(preferred, xxhash64({seed}, preferred))",
                    "degree": "count(*)",
                }
            )
        )
    )


def _contract(edges_df: DataFrame, leaders_df: DataFrame, max_nodes: int) -> DataFrame:
    relabelled_df = edges_df
    for endpoint in ("a", "b"):
        lookup_df = leaders_df.selectExpr(
            f"node AS {endpoint}", f"leader AS leader_{endpoint}"
        )
        relabelled_df = salted_lookup_join(
            relabelled_df, lookup_df, endpoint, max_nodes, sampled=edges_df
        )
    return unique_links(relabelled_df, "leader_a", "leader_b")
