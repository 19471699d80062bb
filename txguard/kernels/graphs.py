"""Final step of finding connected components by graph contraction."""

from collections.abc import Iterator

import pyarrow as pa


def merge_remainder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find over a small set of edges ``a, b`` and map each node to its component root (``leader``)."""
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    node_type = None
    for batch in batches:
        node_type = batch.column("a").type
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            parents[find_root(a)] = find_root(b)
    if parents:
        nodes = list(parents)
        yield pa.record_batch(
            [pa.array(nodes, node_type), pa.array(map(find_root, nodes), node_type)],
            ["node", "leader"],
        )
